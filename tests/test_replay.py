"""Lists of calendar builds, applied by range arithmetic, against merging them one by one. The builds are made up."""

import datetime as dt
import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from kalends.operators.hierarchy import split, unify
from kalends.operators.replay import period_numbers, replay_runs
from kalends.operators.sync import apply_runs, built_levels, preview
from kalends.plans import calendar_history, calendar_store, hierarchy_jobs
from kalends.sources.publish import complete_runs, read_run
from kalends.sources.tables import LEVELS, read_levels

SCHEMA = "seq INT, run_id LONG, start_date DATE, last_date DATE, country STRING, now TIMESTAMP"


def builds(spark, count, seed=1):
    rng, rows = random.Random(seed), []
    for i in range(1, count + 1):
        start = dt.date(2000 + rng.randint(0, 5), rng.choice([1, 3, 11]), rng.choice([1, 17]))
        last = start.replace(year=start.year + rng.choice([1, 2, 4])) - dt.timedelta(days=1)
        rows.append((i, 100 + i, start, last, rng.choice(["ITA", "USA"]), dt.datetime(2025, 1, i)))
    return spark.createDataFrame(rows, SCHEMA)


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_periods_are_numbered_without_gaps(spark):
    days = spark.range(-200000, 300000, 1).select(F.date_from_unix_date(F.col("id").cast("int")).alias("d"))
    numbers = days.select("d", *[n.alias(level) for level, n in period_numbers(F.col("d")).items()])
    from kalends.operators.hierarchy import level_ids
    for level in LEVELS:
        ids = numbers.select(level, F.filter(level_ids(F.col("d")), lambda x: x["level"] == level)[0]["id"].alias("id"))
        row = ids.distinct().agg(F.count("*"), F.count_distinct(level), F.count_distinct("id"), F.max(level) - F.min(level) + 1).first()
        assert len(set(row)) == 1, level


def test_replay_and_its_log_equal_single_merges(spark, odd):
    runs = builds(spark, 4).checkpoint()
    levels = start = unify(read_levels(spark, odd)).checkpoint()
    replayed, log = replay_runs(start, runs)
    log = {(r.seq, r.level): r for r in log.collect()}
    marks = {r.level: r.top for r in start.groupBy("level").agg(F.max("key").alias("top")).collect()}
    for seq in range(1, 5):
        run = runs.where(F.col("seq") == seq).withColumn("seq", F.lit(1))
        actions = {(r.level, r.action): r["count"] for r in
                   preview(levels, built_levels(run)).groupBy("level", "action").count().collect()}
        before = marks
        levels, high = apply_runs(levels, run, marks)
        levels = levels.checkpoint()
        marks = {r.level: r.high_water for r in high.collect()}
        for level in LEVELS:
            r = log[seq, level]
            assert (r.inserted, r.updated, r.deleted, r.unchanged) == tuple(
                actions.get((level, a), 0) for a in ("insert", "update", "delete", "unchanged"))
            assert r.high_water == marks[level]
            assert (r.first_key, r.last_key) == ((before[level] + 1, marks[level]) if r.inserted else (None, None))
    assert same(replayed, levels)


def test_replay_goes_on_after_the_last_complete_run(spark, odd, tmp_path):
    runs, published, root = builds(spark, 3).checkpoint(), unify(read_levels(spark, odd)), str(tmp_path / "replay")
    whole = replay_runs(published, runs)[0]
    calendar_history.replay_requests(spark, root, published, runs.where("seq <= 2"), step=1)
    done = {name: os.stat(f"{root}/{name}/day").st_mtime_ns for name in complete_runs(spark, root)}
    assert len(done) == 2
    last = calendar_history.replay_requests(spark, root, published, runs, step=1)
    assert same(unify(read_run(spark, last)), whole)
    assert len(complete_runs(spark, root)) == 3
    assert all(os.stat(f"{root}/{name}/day").st_mtime_ns == at for name, at in done.items())
    changed = runs.withColumn("country", F.when(F.col("seq") == 2, "ITA").otherwise("USA")).checkpoint()
    other = calendar_history.replay_requests(spark, root, published, changed, step=3)
    assert same(unify(read_run(spark, other)), replay_runs(published, changed)[0])


def test_replay_follows_changed_requests(spark, sf0001, tmp_path):
    for level in LEVELS:
        shutil.copy(f"{sf0001}/cal_{level}.parquet", tmp_path)
    requests = spark.read.parquet(f"{sf0001}/calendar_requests.parquet")
    builds = sorted(calendar_history.applied_builds(spark, sf0001).collect(), key=lambda r: (r.requested_at, r.run_id))
    for place in (-1, -2):
        path = tmp_path / "calendar_requests.parquet"
        requests.where(F.col("requested_at") <= F.lit(builds[place].requested_at)).write.mode("overwrite").parquet(str(path))
        days = calendar_history.replay_calendar_requests(spark, str(tmp_path)).where("level = 'day'")
        first, last = days.agg(F.min("id"), F.max("id")).first()
        assert (first, last) == (builds[place].start_date.strftime("%Y%m%d"), builds[place].last_date.strftime("%Y%m%d"))


def test_bad_published_row_stops_a_build(spark, sf0001, tmp_path):
    for level in LEVELS:
        shutil.copy(f"{sf0001}/cal_{level}.parquet", tmp_path)
    days = spark.read.parquet(f"{sf0001}/cal_day.parquet")
    os.remove(tmp_path / "cal_day.parquet")
    days.withColumn("key", F.when(F.col("id") != "19960301", F.col("key"))).write.parquet(str(tmp_path / "cal_day.parquet"))
    with pytest.raises(RuntimeError, match="key_not_null"):
        hierarchy_jobs.initialize_calendar(spark, str(tmp_path))


def test_mid_month_start_with_and_without_clipping(spark, tmp_path):
    # Columbus Day 2024 is 14 October, the second Monday; counted from the 10th it is the first one.
    for clip, second_monday in ((True, "20241021"), (False, "20241014")):
        store = str(tmp_path / str(clip))
        run = calendar_store.initialize(spark, store, dt.date(2024, 10, 10), 1, "USA", dt.datetime(2024, 10, 1), clip)
        named = read_run(spark, run)["day"].where("holiday_name = 'Columbus Day'").orderBy("id").collect()
        assert [r.id for r in named][0] == second_monday
    assert split(unify(read_run(spark, run)))["day"].count() == 365
