"""Queries with a plain SQL statement are compared with DuckDB over the same tables."""

import datetime as dt
import glob
import os

import duckdb
import pytest

from kalends.plans import calendar_reports as CR
from kalends.plans import hierarchy_jobs as HJ
from kalends.plans import posting_reports as PR
from kalends.plans import trade_reports as TR

CASES = [
    (TR.date_parts, TR.DATE_PARTS_SQL), (TR.week_numbers, TR.WEEK_NUMBERS_SQL),
    (TR.weekday_occurrence, TR.WEEKDAY_OCCURRENCE_SQL), (TR.week_of_month, TR.WEEK_OF_MONTH_SQL),
    (TR.period_bounds, TR.PERIOD_BOUNDS_SQL), (TR.calendar_labels, TR.CALENDAR_LABELS_SQL),
    (TR.weekday_attributes, TR.WEEKDAY_ATTRIBUTES_SQL), (TR.orders_day_type_by_quarter, TR.ORDERS_DAY_TYPE_BY_QUARTER_SQL),
    (PR.calendar_coverage_gaps, PR.CALENDAR_COVERAGE_GAPS_SQL), (PR.posting_key_map, PR.POSTING_KEY_MAP_SQL),
    (PR.rollup_postings, PR.ROLLUP_BY_PERIOD_SQL), (PR.rollup_six_levels, PR.ROLLUP_SIX_LEVELS_SQL), (CR.date_spine, CR.DATE_SPINE_SQL),
    (CR.easter_holidays, CR.EASTER_HOLIDAYS_SQL), (CR.fixed_holidays, CR.FIXED_HOLIDAYS_SQL),
    (HJ.year_level, HJ.YEAR_LEVEL_SQL), (HJ.weekday_names, HJ.WEEKDAY_NAMES_SQL),
    (HJ.high_water_marks, HJ.HIGH_WATER_MARKS_SQL), (HJ.check_foreign_keys, HJ.CHECK_FOREIGN_KEYS_SQL),
    (HJ.check_unique, HJ.CHECK_UNIQUE_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(t):
    return tuple("" if v is None else str(v) for v in t)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return folder, con


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_sql(spark, tables, query, sql):
    folder, con = tables
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in query(spark, folder).collect()), key=_key)
    assert len(got) == len(want)
    assert got == want
