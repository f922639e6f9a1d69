"""Derived levels, ids and merges by value, against plain Python over the same tables."""

import datetime as dt
import os

import pytest

from kalends.plans import calendar_reports, hierarchy_jobs, posting_reports
from kalends.sources.tables import LEVELS, PARENT, read_table
from tests import plain_calendar as P

MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November",
          "December"]


def ids(d):
    year, month = f"{d.year:04}", f"{d.month:02}"
    return {"year": year, "half": f"{year}0{(d.month + 5) // 6}", "quarter": f"{year}0{(d.month + 2) // 3}",
            "month": year + month, "week": f"{year}{month}{P.week_of_year(d):02}", "day": f"{year}{month}{d.day:02}"}


def names(d):
    suffix = "th" if 10 <= d.day <= 19 else {1: "st", 2: "nd", 3: "rd"}.get(d.day % 10, "th")
    return {"year": str(d.year), "half": f"H{(d.month + 5) // 6} {d.year}", "quarter": f"Q{(d.month + 2) // 3} {d.year}",
            "month": f"{MONTHS[d.month - 1]} {d.year}", "week": f"W{P.week_of_year(d)} {d.year}",
            "day": f"{d.day}{suffix} {MONTHS[d.month - 1]} {d.year}"}


BUILT = [dt.date(1995, 1, 1) + i * P.ONE for i in range((dt.date(2002, 1, 1) - dt.date(1995, 1, 1)).days)]


def day_values(d):
    holiday = P.holiday_of("USA", d)
    return P.weekday(d), P.weekday(d) in (1, 7), holiday and holiday[0]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def keys(spark, folder, level):
    found = {}
    for r in read_table(spark, folder, f"cal_{level}").collect():
        if r.id is not None:
            found[r.id] = min(r.key, found.get(r.id, r.key))
    return found


@pytest.mark.parametrize("level", LEVELS[1:])
def test_levels_hang_below_their_published_parents(spark, folder, level):
    parents = keys(spark, folder, PARENT[level])
    want = set()
    for d in BUILT:
        if ids(d)[PARENT[level]] in parents:
            extra = day_values(d) if level == "day" else ()
            want.add((ids(d)[level], names(d)[level], parents[ids(d)[PARENT[level]]], *extra))
    rows = getattr(hierarchy_jobs, f"{level}_level")(spark, folder).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_merged_days_keep_their_keys(spark, folder):
    held = {}
    for r in read_table(spark, folder, "cal_day").collect():
        if r.id is not None and (r.id not in held or r.key < held[r.id].key):
            held[r.id] = r
    top = max(r.key for r in read_table(spark, folder, "cal_day").collect())
    weeks = keys(spark, folder, "week")
    days = [d for d in BUILT if ids(d)["week"] in weeks]
    new = sorted(ids(d)["day"] for d in days if ids(d)["day"] not in held)
    got = {r.id: r for r in hierarchy_jobs.sync_day_dimension(spark, folder).collect()}
    assert got.keys() == {ids(d)["day"] for d in days}
    for d in days:
        r = got[ids(d)["day"]]
        key = held[r.id].key if r.id in held else top + 1 + new.index(r.id)
        assert (r.key, r.name, r.week, r.weekday, r.is_weekend, r.holiday_name) == (
            key, names(d)["day"], weeks[ids(d)["week"]], *day_values(d))
        assert r.id not in held or r.modified_timestamp == held[r.id].modified_timestamp


def test_posting_periods(spark, folder):
    for r in posting_reports.hierarchy_ids(spark, folder).collect():
        assert (r.half, *r[4:]) == ((r.booking_date.month + 5) // 6, *ids(r.booking_date).values())
    for r in posting_reports.period_starts(spark, folder).collect():
        d, later = r.value_date, (None, None)
        if d is not None and d.year < 9999:
            later = dt.date(d.year + d.month // 12, d.month % 12 + 1, 1), dt.date(d.year + 1, 1, 1)
            assert tuple(r[3:]) == (d.replace(day=1), later[0], d.replace(month=1, day=1), later[1])
        elif d is None:
            assert tuple(r[3:]) == (None,) * 4


def test_floating_holidays(spark, folder):
    years = {r.booking_ts.year for r in read_table(spark, folder, "postings").select("booking_ts").collect()}
    floating = {"Martin Luther King Day", "President Day", "Memorial Day", "Labour Day", "Columbus Day", "Thanksgiving Day"}
    want = {(d, name) for y in range(min(years), max(years) + 1) for d, (name, _) in P.holidays("USA", y).items() if name in floating}
    got = calendar_reports.floating_holidays(spark, folder).collect()
    assert len(got) == len(want) and {(r.date, r.holiday_text) for r in got} == want and {r.country for r in got} == {"USA"}


def test_working_days_between_any_dates(spark, folder):
    rows = posting_reports.value_date_working_days(spark, folder).collect()
    assert len(rows) == read_table(spark, folder, "postings").count()
    for r in rows:
        if None in (r.code, r.from_date, r.to_date):
            assert r.working_days is None
        elif abs((r.to_date - r.from_date).days) < 100:
            assert r.working_days == P.working_days_between(r.code, r.from_date, r.to_date)
    assert any(r.from_date and r.from_date.year in (1899, 9999) and r.working_days for r in rows)
