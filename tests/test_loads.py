"""Checked loads, the order-line fact table and the exported holidays."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from kalends.operators.checks import check_columns, checked_rows
from kalends.plans import calendar_history, calendar_reports, hierarchy_jobs, warehouse_loads
from kalends.sources.tables import LEVELS, PARENT, read_levels


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def plain_reasons(levels):
    """The same rules, row by row."""
    out, accepted = {}, set()
    for level in LEVELS:
        rows, first = levels[level], {}
        for r in sorted(rows, key=lambda r: (r["key"] is None, r["key"])):
            tests = [("key_not_null", r["key"] is None), ("id_not_null", r["id"] is None),
                     ("id_max_32", len(r["id"] or "") > 32), ("name_max_128", len(r["name"] or "") > 128)]
            if level in PARENT:
                tests.append(("parent_not_null", r[PARENT[level]] is None))
            if level == "day":
                tests += [("weekday_not_null", r["weekday"] is None), ("weekday_1_to_7", r["weekday"] not in (None, *range(1, 8))),
                          ("is_weekend_not_null", r["is_weekend"] is None),
                          ("holiday_name_max_128", len(r["holiday_name"] or "") > 128)]
            if level in PARENT:
                tests.append(("orphan", (PARENT[level], r[PARENT[level]]) not in accepted))
            reason = next((name for name, broken in tests if broken), None)
            if reason is None and first.setdefault(r["id"], r["key"]) < r["key"]:
                reason = "duplicate_id"
            out[level, r["key"]] = reason
            if reason is None:
                accepted.add((level, r["key"]))
    return out


def test_checked_load_matches_plain_rules(spark, folder):
    levels = read_levels(spark, folder)
    want = plain_reasons({level: [r.asDict() for r in df.collect()] for level, df in levels.items()})
    got = {(r.level, r.key): (r.accepted, r.reason) for r in hierarchy_jobs.load_hierarchy_checked(spark, folder).collect()}
    assert got == {key: (reason is None, reason) for key, reason in want.items()}
    assert {"orphan", "duplicate_id", "weekday_1_to_7"} <= {reason for _, reason in got.values()}
    again = checked_rows({level: rows.where("reason IS NULL").drop("reason") for level, rows in checked_rows(levels).items()})
    assert all(rows.where("reason IS NOT NULL").isEmpty() for rows in again.values())
    assert check_columns({level: rows.where("reason IS NULL") for level, rows in again.items()}).where("violations > 0").isEmpty()


def test_order_line_fact_matches_sql(spark, folder):
    con = duckdb.connect()
    for name in ("lineitem", "orders", "cal_day"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    got = [tuple(r) for r in warehouse_loads.load_order_line_fact(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(con.execute(warehouse_loads.ORDER_LINE_FACT_SQL).fetchall(), key=str)


def test_export_equals_the_holiday_table_and_repeats_nothing(spark, folder):
    first = warehouse_loads.holiday_calendar_export(spark, folder)
    rows = first.count()
    assert warehouse_loads.holiday_calendar_export(spark, folder).count() == rows > 0
    runs = calendar_history.applied_builds(spark, folder).select("run_id", "start_date", "last_date")
    table = calendar_reports.holiday_table(spark, folder).select("country", "date", "holiday_text", "is_holiday")
    want = runs.join(table, F.year("date").between(F.year("start_date"), F.year("last_date"))).select(first.columns)
    assert first.exceptAll(want).isEmpty() and want.count() == rows
