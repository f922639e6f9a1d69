import datetime as dt

import pytest
from pyspark.sql import functions as F

from kalends.operators import checks as C
from kalends.operators import hierarchy as H
from kalends.operators.dimension import date_dimension
from kalends.operators.facts import rollup_by_period
from kalends.operators.keys import assign_keys
from kalends.operators.sync import apply_runs, preview
from kalends.sources.tables import LEVEL_SCHEMAS, LEVELS

NOW1 = dt.datetime(2027, 1, 1, 0, 0)
NOW2 = dt.datetime(2027, 2, 1, 0, 0)


def _empty(spark):
    return H.unify({lv: spark.createDataFrame([], LEVEL_SCHEMAS[lv]) for lv in LEVELS})


def _runs(spark, *runs):
    rows = [(i, s, e, c, n) for i, (s, e, c, n) in enumerate(runs, start=1)]
    return spark.createDataFrame(rows, "seq INT, start_date DATE, last_date DATE, country STRING, now TIMESTAMP")


def _days(unified):
    return {r.id: (r.key, r.modified_timestamp, r.holiday_name) for r in unified.where("level = 'day'").collect()}


Y19, Y20_END, Y21_END = dt.date(2019, 1, 1), dt.date(2020, 12, 31), dt.date(2021, 12, 31)


def test_first_load_and_rerun_keep_everything(spark):
    first, _ = apply_runs(_empty(spark), _runs(spark, (Y19, Y20_END, "ITA", NOW1)))
    first = first.cache()
    days = _days(first)
    assert sorted(k for k, _, _ in days.values()) == list(range(1, 732))
    assert days["20190101"][0] == 1 and days["20201231"][0] == 731
    again, _ = apply_runs(first, _runs(spark, (Y19, Y20_END, "ITA", NOW2)))
    assert sorted(again.collect()) == sorted(first.collect())


def test_shifted_range_deletes_and_inserts(spark):
    first, _ = apply_runs(_empty(spark), _runs(spark, (Y19, Y20_END, "ITA", NOW1)))
    shifted, hw = apply_runs(first.cache(), _runs(spark, (dt.date(2020, 1, 1), Y21_END, "ITA", NOW2)))
    days = _days(shifted)
    assert len(days) == 731
    kept = [days[i][0] for i in days if i.startswith("2020")]
    new = [days[i][0] for i in days if i.startswith("2021")]
    assert sorted(kept) == list(range(366, 732)) and sorted(new) == list(range(732, 1097))
    assert all(days[i][1] == NOW2 for i in days if i.startswith("2021"))
    assert {r.level: r.high_water for r in hw.collect()}["day"] == 1096


def test_keys_are_never_reused(spark):
    runs = _runs(spark, (Y19, Y20_END, "ITA", NOW1), (Y19, dt.date(2019, 12, 31), "ITA", NOW1),
                 (Y19, Y20_END, "ITA", NOW2))
    final, _ = apply_runs(_empty(spark), runs)
    days = _days(final)
    back = sorted(days[i][0] for i in days if i.startswith("2020"))
    assert back == list(range(732, 1098))


def test_country_switch_changes_only_holiday_names(spark):
    ita, _ = apply_runs(_empty(spark), _runs(spark, (Y19, dt.date(2019, 12, 31), "ITA", NOW1)))
    ita = ita.cache()
    usa, _ = apply_runs(ita, _runs(spark, (Y19, dt.date(2019, 12, 31), "USA", NOW2)))
    a, b = _days(ita), _days(usa)
    changed = [i for i in a if a[i][2] != b[i][2]]
    cleared = [i for i in changed if b[i][2] is None]
    assert len(changed) == 17 and len(cleared) == 8
    assert all(a[i][:2] == b[i][:2] for i in a)


def test_preview_reports_without_writing(spark):
    published, _ = apply_runs(_empty(spark), _runs(spark, (Y19, dt.date(2019, 12, 31), "ITA", NOW1)))
    published = published.cache()
    source = H.derived_levels(date_dimension(spark, dt.date(2019, 1, 1), 1, "USA"))
    actions = {(r.level, r.action): r["count"] for r in preview(published, source).groupBy("level", "action").count().collect()}
    assert actions[("day", "update")] == 17 and actions[("day", "unchanged")] == 348
    assert ("day", "insert") not in actions and ("day", "delete") not in actions


def _levels_2019(spark):
    unified, _ = apply_runs(_empty(spark), _runs(spark, (Y19, dt.date(2019, 12, 31), "ITA", NOW1)))
    return H.split(unified.cache())


def test_cascade_delete_of_a_quarter(spark):
    levels = _levels_2019(spark)
    remaining, removed = H.cascade_delete(levels, "quarter", F.col("id") == "201901")
    counts = {r.level: r["count"] for r in removed.groupBy("level").count().collect()}
    assert counts == {"quarter": 1, "month": 3, "week": 16, "day": 90}
    assert remaining["day"].count() == 365 - 90 and remaining["year"].count() == 1


def test_checks_find_injected_faults(spark):
    levels = _levels_2019(spark)
    assert C.check_unique(levels).count() == 0 and C.check_foreign_keys(levels).count() == 0
    day = levels["day"]
    # made-up faults for the test: a repeated id, an orphan and bad weekdays
    dup = day.where("id = '20190105'").withColumn("key", F.lit(9999).cast("long"))
    orphan = F.when(F.col("id") == "20190106", F.lit(99999).cast("long")).otherwise(F.col("week"))
    bad_wd = (F.when(F.col("id") == "20190107", F.lit(0)).when(F.col("id") == "20190108", F.lit(8))
              .when(F.col("id") == "20190109", F.lit(None)).otherwise(F.col("weekday")))
    broken = dict(levels)
    broken["day"] = day.unionByName(dup).withColumn("week", orphan).withColumn("weekday", bad_wd)
    uniq = C.check_unique(broken).collect()
    assert [(r.level, r.column_name, r.value, r.occurrences) for r in uniq] == [("day", "id", "20190105", 2)]
    fk = C.check_foreign_keys(broken).collect()
    assert [(r.level, r.id) for r in fk] == [("day", "20190106")]
    cols = {(r.level, r.rule): r.violations for r in C.check_columns(broken).collect()}
    assert cols[("day", "weekday_1_to_7")] == 2 and cols[("day", "weekday_not_null")] == 1
    assert sum(cols.values()) == 3
    report = {(r.id, r.check) for r in C.integrity_report(broken).collect()}
    assert {("20190105", "duplicate_id"), ("20190106", "orphan"), ("20190107", "wrong_weekday"),
            ("20190108", "weekday_1_to_7")} <= report


def test_flatten_restores_every_day(spark):
    levels = _levels_2019(spark)
    flat = H.flatten_hierarchy(levels)
    rows = flat.collect()
    assert len(rows) == 365 and all(r.year_id == "2019" and r.date is not None for r in rows)
    r = [x for x in rows if x.day_id == "20190201"][0]
    assert (r.week_id, r.month_id, r.quarter_id, r.half_id, r.weekday_name) == ("20190205", "201902", "201901",
                                                                                  "201901", "Friday")


def test_assign_keys_is_dense_and_ordered(spark):
    ids = spark.createDataFrame([(i,) for i in [50, 3, 3, 17, None, 99, 4, 50]], "x long").repartition(3)
    got = [(r.x, r.key) for r in assign_keys(ids, "x", high_water=10, partitions=4).orderBy("x").collect()]
    assert got == [(3, 11), (4, 12), (17, 13), (50, 14), (99, 15)]


def test_unified_key_check_counts_faults(spark):
    levels = _levels_2019(spark)
    assert C.unified_key_problems(H.unify(levels)) == 0
    # made-up faults for the test: a repeated day id and a week pointing nowhere
    broken = dict(levels)
    broken["day"] = levels["day"].unionByName(
        levels["day"].where("id = '20190301'").withColumn("key", F.lit(99999).cast("long")))
    broken["week"] = levels["week"].withColumn(
        "month", F.when(F.col("id") == "20190310", F.lit(-5).cast("long")).otherwise(F.col("month")))
    assert C.unified_key_problems(H.unify(broken)) == C.key_problems(broken) == 2


def test_builds_reject_rows_that_break_column_rules(spark):
    unified = H.unify(_levels_2019(spark))
    C.require_valid(unified)
    first = (F.col("level") == "day") & (F.col("id") == "20190101")
    for column, value, rule in (("weekday", F.lit(8), "weekday_1_to_7"), ("is_weekend", F.lit(None), "is_weekend_not_null"),
                                ("name", F.repeat(F.lit("x"), F.lit(129)), "name_max_128")):
        broken = unified.withColumn(column, F.when(first, value).otherwise(F.col(column)))
        with pytest.raises(RuntimeError, match=f"{rule}': 1"):
            C.require_valid(broken)


def test_rollup_along_all_levels(spark):
    days = [dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 1), dt.date(2024, 7, 1)]
    facts = spark.createDataFrame([(d,) for d in days], "d date")
    rows = rollup_by_period(facts, F.col("d"), [F.count("*").alias("n")], LEVELS).collect()
    grains = {level: sorted(r.n for r in rows if r.grouping_level == level) for level in (*LEVELS, "total")}
    assert grains == {"year": [4], "half": [1, 3], "quarter": [1, 3], "month": [1, 1, 2], "week": [1, 1, 2],
                      "day": [1, 1, 2], "total": [4]}
    assert {(r.half_id, r.day_id) for r in rows if r.grouping_level == "half"} == {("202401", None), ("202402", None)}
