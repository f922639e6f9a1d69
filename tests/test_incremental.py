"""Totals kept batch by batch, calendars in force and account pauses, against independent computations."""

import bisect
import datetime as dt
import itertools
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from kalends.operators.as_of import join_in_force
from kalends.plans import account_reports, calendar_history, calendar_reports, period_totals
from kalends.sources.tables import read_table
from tests import plain_calendar as P

UTC = dt.timezone.utc
FEED_SCHEMA = "posting_id long, revision int, calendar string, booking_ts timestamp, amount decimal(18,2), sent_at timestamp"


def at(day, month=1, year=2024):
    return dt.datetime(year, month, day, 12, tzinfo=UTC)


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_refreshed_totals_match_sql(spark, folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW postings AS SELECT * FROM '{folder}/postings.parquet'")
    got = [tuple(r) for r in period_totals.refresh_period_totals(spark, folder).collect()]
    assert got and sorted(got) == sorted(con.execute(period_totals.REFRESH_PERIOD_TOTALS_SQL).fetchall())


def test_batches_move_postings_between_months_once(spark, tmp_path):
    # Made-up postings: one is corrected into another month and code, one is resent, one gets a late lower revision.
    feed = spark.createDataFrame([
        (1, 0, "ITA", at(5), 10, at(5)), (2, 1, "usa ", at(6), 20, at(6)), (3, 0, "ITA", at(7, 3), 5, at(7, 3)),
        (1, 1, "USA", at(5, 2), 11, at(1, 6)), (2, 0, "USA", at(6), 99, at(2, 6)), (3, 0, "ITA", at(7, 3), 5, at(3, 6)),
        (4, 0, None, at(8), 7, at(4, 6)), (5, 0, "ITA", at(9, 4), 0, at(5, 6)), (1, 2, None, at(5), 11, at(1, 8)),
    ], FEED_SCHEMA.replace("decimal(18,2)", "int")).withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    path = str(tmp_path / "totals")

    def totals():
        rows = period_totals.read_totals(spark, path).where("postings != 0").collect()
        return {(r.code, r.month_id): (r.postings, int(r.amount)) for r in rows}

    period_totals.publish_totals(feed, path, at(1, 5))
    assert totals() == {("ITA", "202401"): (1, 10), ("USA", "202401"): (1, 20), ("ITA", "202403"): (1, 5)}
    changes = period_totals.refresh_totals(feed, path, at(1, 5), at(1, 7)).collect()
    assert {(r.code, r.month_id, r.old_postings, r.new_postings) for r in changes} == {
        ("ITA", "202401", 1, 0), ("USA", "202402", 0, 1), ("ITA", "202404", 0, 1)}
    after = totals()
    assert after == {("USA", "202402"): (1, 11), ("USA", "202401"): (1, 20), ("ITA", "202403"): (1, 5), ("ITA", "202404"): (1, 0)}
    files = set(os.listdir(path))
    assert period_totals.refresh_totals(feed, path, at(1, 5), at(1, 7)).isEmpty()
    assert totals() == after and set(os.listdir(path)) == files
    period_totals.refresh_totals(feed, path, at(1, 7), at(1, 9))
    assert totals() == {k: v for k, v in after.items() if k != ("USA", "202402")}


def test_as_of_join_takes_the_last_version(spark):
    begins = [at(3), at(3), at(3) + dt.timedelta(hours=1), at(9), at(20)]
    versions = spark.createDataFrame([(i, b) for i, b in enumerate(begins)], "run int, begins timestamp")
    times = [None, at(1), at(3) - dt.timedelta(microseconds=1), *begins, at(4), at(9) - dt.timedelta(hours=1), at(21), at(1, 9)]
    facts = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "n int, t timestamp")
    got = {r.n: r.run for r in join_in_force(facts, F.col("t"), versions, "begins", "run").collect()}
    want = {i: (bisect.bisect_right(begins, t) or 0) - 1 if t else -1 for i, t in enumerate(times)}
    assert got == {i: None if w < 0 else w for i, w in want.items()}
    empty = join_in_force(facts, F.col("t"), versions.limit(0), "begins", "run").collect()
    assert len(empty) == len(times) and {r.run for r in empty} == {None}


def test_calendar_in_force_equals_the_requested_calendars(spark, folder):
    got = calendar_history.postings_calendar_in_force(spark, folder).cache()
    builds = sorted(calendar_history.applied_builds(spark, folder).collect(), key=lambda r: (r.requested_at, r.run_id))
    starts = [b.requested_at for b in builds]
    sent = {(r.posting_id, r.revision): r.sent_at for r in read_table(spark, folder, "postings").collect()}
    rows = got.collect()
    assert len(rows) == len(sent)
    for r in rows:
        i = bisect.bisect_right(starts, sent[r.posting_id, r.revision])
        assert (r.run_id, r.country) == ((builds[i - 1].run_id, builds[i - 1].country) if i else (None, None))
    days = calendar_reports.build_requested_calendars(spark, folder).select(
        "run_id", F.col("date").alias("booking_date"), "is_weekend", "is_holiday", "holiday_text")
    keys = got.select("posting_id", "revision", "run_id", "country", "booking_date")
    want = keys.join(days, ["run_id", "booking_date"], "left").select(got.columns)
    assert got.exceptAll(want).isEmpty() and got.where("is_holiday").count() > 0


def test_account_pauses_match_plain_python(spark, folder):
    rows = read_table(spark, folder, "postings").select("posting_id", "revision", "account_id", "calendar", "booking_ts").collect()
    current = {}
    for r in sorted(rows, key=lambda r: r.revision):
        current[r.posting_id] = r
    active = {}
    for r in current.values():
        code = (r.calendar or "").strip(" \t\r\n").upper()
        if code in ("ITA", "USA"):
            active.setdefault((r.account_id, code), set()).add(r.booking_ts.date())
    upto = max(r.booking_ts.date() for r in rows)
    got = {(r.account_id, r.code): tuple(r[2:]) for r in account_reports.account_inactivity(spark, folder).collect()}
    assert got.keys() == active.keys()
    for key in list(active)[:400]:
        days = sorted(active[key])
        pauses = [(P.working_days_between(key[1], a, b - P.ONE), -a.toordinal()) for a, b in itertools.pairwise(days)]
        pause, start = max(pauses, default=(None, None))
        assert got[key] == (len(days), pause, start and dt.date.fromordinal(-start), days[-1],
                            P.working_days_between(key[1], days[-1], upto))
