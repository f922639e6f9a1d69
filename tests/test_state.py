"""Jobs that keep state: nothing is lost, reused or stale. All rows are made up for the tests."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from kalends.plans import calendar_history, calendar_store, hierarchy_jobs, posting_reports
from kalends.operators.hierarchy import parse_day_id
from kalends.streaming import postings_stream


def test_dedupe_delivers_every_revision_once_in_any_order(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(postings_stream, "FILES_PER_BATCH", 1)
    rows = spark.read.parquet(f"{sf0001}/postings.parquet")
    feed = tmp_path / "postings.parquet"
    months = F.month("sent_at")
    for part in (months > 8, months < 5, months.between(5, 8)):
        rows.where(part).coalesce(1).write.mode("append").parquet(str(feed))
    got = postings_stream.stream_dedupe_postings(spark, str(tmp_path))
    want = rows.select("posting_id", "revision").distinct()
    assert got.count() == want.count()
    assert got.select("posting_id", "revision").exceptAll(want).isEmpty()


def test_keys_of_deleted_days_are_not_used_again(spark, tmp_path):
    store, now = str(tmp_path / "store"), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    for years in (2, 1, 2):
        calendar_store.initialize(spark, store, dt.date(2019, 1, 1), years, "ITA", now)
        now += dt.timedelta(days=1)
    days = calendar_store.published_levels(spark, store)["day"].where("id like '2020%'")
    assert days.agg(F.min("key"), F.count("*")).first() == (732, 366)


def test_publication_follows_changed_input(spark, sf0001, tmp_path):
    folder = tmp_path / "tables"
    folder.mkdir()
    for level in ("year", "half", "quarter", "month", "week", "day"):
        shutil.copy(f"{sf0001}/cal_{level}.parquet", folder)
    before = hierarchy_jobs.publish_hierarchy(spark, str(folder)).count()
    years = spark.read.parquet(f"{sf0001}/cal_year.parquet")
    one = years.limit(1).withColumns({"key": F.lit(999).cast("long"), "id": F.lit("2050")})
    os.remove(folder / "cal_year.parquet")
    years.union(one).coalesce(1).write.parquet(str(folder / "cal_year.parquet"))
    assert hierarchy_jobs.publish_hierarchy(spark, str(folder)).count() == before + 1


def test_day_id_with_a_newline_is_no_date(spark):
    ids = spark.createDataFrame([("20240229",), ("20240229\n",)], "id string")
    assert [r[0] for r in ids.select(parse_day_id(F.col("id"))).collect()] == [dt.date(2024, 2, 29), None]


def test_restatements_only_count_postings_without_first_revision(spark, sf0001, tmp_path):
    rows = spark.read.parquet(f"{sf0001}/postings.parquet")
    late = rows.where("calendar = 'ITA' and revision = 0").limit(1).withColumns(
        {"posting_id": F.lit(-5).cast("long"), "revision": F.lit(2)})
    rows.union(late).write.parquet(str(tmp_path / "postings.parquet"))
    want = {r[:2]: r for r in posting_reports.period_restatements(spark, sf0001).collect()}
    got = {r[:2]: r for r in posting_reports.period_restatements(spark, str(tmp_path)).collect()}
    assert {k: r[2:5] for k, r in got.items()} == {k: r[2:5] for k, r in want.items()}
    assert sorted(r.corrected - want[k].corrected for k, r in got.items())[-2:] == [0, 1]


def test_replay_of_previews_alone_keeps_the_published_levels(spark, sf0001, tmp_path):
    for level in ("year", "half", "quarter", "month", "week", "day"):
        shutil.copy(f"{sf0001}/cal_{level}.parquet", tmp_path)
    requests = spark.read.parquet(f"{sf0001}/calendar_requests.parquet")
    requests.withColumn("debug", F.lit(True)).write.parquet(str(tmp_path / "calendar_requests.parquet"))
    rows = calendar_history.replay_calendar_requests(spark, str(tmp_path))
    assert rows.where("level = 'day'").count() == spark.read.parquet(f"{sf0001}/cal_day.parquet").count() > 0
