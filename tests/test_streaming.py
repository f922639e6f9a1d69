"""Streaming jobs agree with their batch counterparts, batch boundaries do not
matter, and a restart changes nothing."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from kalends.plans import posting_reports as PR
from kalends.plans import trade_reports as TR
from kalends.session import fs_write_text
from kalends.sources import current_table
from kalends.sources.tables import POSTINGS_SCHEMA
from kalends.streaming import postings_stream as S


@pytest.fixture(scope="module")
def feed(spark, odd):
    """The odd postings and events written as folders of several files in arrival order."""
    folder = tempfile.mkdtemp(prefix="kalends-feed-")
    postings = spark.read.parquet(f"{odd}/postings.parquet")
    ordered = postings.withColumn("_part", F.ntile(5).over(Window.orderBy("sent_at")))
    for part in range(1, 6):
        # files arrive one after another, in sent_at order, as a live feed would
        (ordered.where(F.col("_part") == part).drop("_part").coalesce(1).sortWithinPartitions("sent_at")
         .write.mode("append").parquet(f"{folder}/postings.parquet"))
    events = spark.read.parquet(f"{odd}/events.parquet")
    ev = events.withColumn("_part", F.ntile(4).over(Window.orderBy("ts")))
    for part in range(1, 5):
        (ev.where(F.col("_part") == part).drop("_part").coalesce(1)
         .write.mode("append").parquet(f"{folder}/events.parquet"))
    assert len(os.listdir(f"{folder}/postings.parquet")) >= 5
    return folder


def _rows(df, cols):
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return sorted(rows, key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_stream_tagging_equals_batch(spark, feed):
    got = S.stream_postings_tagging(spark, feed)
    want = PR.postings_calendar_tagging(spark, feed)
    cols = want.columns
    assert _rows(got, cols) == _rows(want, cols)
    again = S.stream_postings_tagging(spark, feed)
    assert again.count() == want.count()


def test_stream_dedupe_and_current_state(spark, feed):
    raw = spark.read.parquet(f"{feed}/postings.parquet")
    dedup = S.stream_dedupe_postings(spark, feed)
    assert dedup.count() == raw.select("posting_id", "revision").distinct().count()
    assert dedup.groupBy("posting_id", "revision").count().where("count > 1").count() == 0
    current = S.stream_current_postings_upsert(spark, feed)
    batch = S.upsert_postings(spark, feed)
    cols = S.CURRENT_COLUMNS
    assert _rows(current, cols) == _rows(batch, cols)
    top = raw.groupBy("posting_id").agg(F.max("revision").alias("revision"))
    assert _rows(current, ["posting_id", "revision"]) == _rows(top, ["posting_id", "revision"])
    assert _rows(S.stream_current_postings_upsert(spark, feed), cols) == _rows(batch, cols)


@pytest.mark.parametrize("fan_in, rewrites", [(16, 1), (3, 3)])
def test_merges_do_not_rewrite_the_whole_table(spark, monkeypatch, fan_in, rewrites):
    monkeypatch.setattr(current_table, "FAN_IN", fan_in)
    root, want = tempfile.mkdtemp(prefix="kalends-merge-"), {}
    for batch in range(9):
        # ten new ids a batch, a higher revision of id 0 and a lower one of id 1
        rows = [(10 * batch + i, 1) for i in range(2, 12)] + [(0, batch), (1, -batch)]
        want |= {key: max(revision, want.get(key, revision)) for key, revision in rows}
        df = spark.createDataFrame(rows, "posting_id long, revision int")
        current_table.merge_latest(spark, root, df)
    for _ in range(2):
        got = current_table.read_current(spark, root, df.schema).collect()
        assert len(got) == len(want) and {r.posting_id: r.revision for r in got} == want
        current_table.merge_latest(spark, root, df)
    written = spark.read.schema(df.schema).parquet(f"{root}/data").where("posting_id > 1").count()
    assert written <= 110 * rewrites


def test_tables_of_the_earlier_layout_are_read_and_merged(spark):
    root = tempfile.mkdtemp(prefix="kalends-merge-")
    for bucket in (0, 1):
        spark.createDataFrame([(bucket, 1)], "posting_id long, revision int").write.parquet(f"{root}/data/v=1/bucket={bucket}")
    fs_write_text(spark, f"{root}/_manifest_1.json", '{"bucket_count": 2, "buckets": {"0": 1, "1": 1}}')
    df = spark.createDataFrame([(1, 2), (2, 1)], "posting_id long, revision int")
    assert current_table.merge_latest(spark, root, df) == 2
    assert _rows(current_table.read_current(spark, root, df.schema), df.columns) == [(0, 1), (1, 2), (2, 1)]


def test_daily_totals_and_late_rows(spark, feed):
    raw = spark.read.parquet(f"{feed}/postings.parquet")
    hours = (F.unix_micros("sent_at") - F.unix_micros("booking_ts")) / 3.6e9
    late_want = raw.where(hours > 48).select("posting_id", "revision").distinct()
    late = S.stream_late_postings(spark, feed)
    assert _rows(late, ["posting_id", "revision"]) == _rows(late_want, ["posting_id", "revision"])
    on_time = raw.where(hours <= 48)
    cur = PR.latest_per_key(on_time, ["posting_id"], "revision")
    tagged = PR.tagged(cur).where("code is not null")
    want = tagged.groupBy("code", "booking_date", "day_type").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("amount").cast("decimal(18,2)").alias("amount"))
    got = S.stream_daily_day_type_totals(spark, feed)
    cols = ["code", "booking_date", "day_type", "postings", "amount"]
    assert _rows(got, cols) == _rows(want, cols)


def test_stream_event_counts_equal_batch(spark, feed):
    got = S.stream_events_day_type_counts(spark, feed)
    want = TR.events_by_day_type(spark, feed).where("country = 'USA'")
    cols = ["event_date", "day_type", "events", "users"]
    assert _rows(got, cols) == _rows(want, cols)


def test_ingest_quarantines_and_is_restart_safe(spark, odd):
    accepted = S.ingest_postings(spark, odd)
    raw = spark.read.parquet(f"{odd}/postings.parquet")
    distinct = raw.select("posting_id", "revision").distinct().count()
    n = accepted.count()
    assert 0 < n < distinct
    assert accepted.groupBy("posting_id", "revision").count().where("count > 1").count() == 0
    assert accepted.where("calendar not in ('ITA', 'USA') or entry_date is null").count() == 0
    assert S.ingest_postings(spark, odd).count() == n


def test_ingest_fills_both_tables_in_one_write(spark, monkeypatch):
    # made-up postings for the test: a resend, two rejected rows, one with nulls where they are allowed
    at = dt.datetime(2023, 12, 31, 23, 30)
    sent = [(1, " ita ", "20231229", " eur "), (1, " ita ", "20231229", " eur "), (2, "fra", "n/a", " eur "),
            (3, "USA", " 31/12/2023", None), (4, "USA", "12/31/2023", None), (5, None, "20231229", "")]
    rows = [(i, 7, 0, None, code, at, None, text, Decimal("1.50"), currency, "web", None, at)
            for i, code, text, currency in sent]
    folder, empty = tempfile.mkdtemp(prefix="kalends-feed-"), tempfile.mkdtemp(prefix="kalends-feed-")
    spark.createDataFrame(rows, POSTINGS_SCHEMA).write.parquet(f"{folder}/postings.parquet")
    spark.createDataFrame([], POSTINGS_SCHEMA).write.parquet(f"{empty}/postings.parquet")
    writes, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **b: (writes.append(path), write(self, path, *a, **b)))
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    accepted = S.ingest_postings(spark, folder)
    assert len(writes) == 1 and spark.conf.get(setting) == before
    assert _rows(accepted, ["posting_id", "calendar", "booking_date", "entry_date", "currency"]) == [
        (1, "ITA", at.date(), dt.date(2023, 12, 29), "EUR"), (4, "USA", at.date(), dt.date(2023, 12, 31), None)]
    rejected = spark.read.parquet(f"{writes[0]}/outcome=quarantine")
    assert _rows(rejected, ["posting_id", "calendar", "entry_date_text", "currency", "reason"]) == [
        (2, "fra", "n/a", " eur ", "calendar"), (3, "USA", " 31/12/2023", None, "entry_date"),
        (5, None, "20231229", "", "calendar")]
    assert S.ingest_postings(spark, empty).count() == 0


def test_entry_date_formats(spark):
    # made-up business-date texts for the test, valid and malformed
    rows = [("20231124",), ("  2024-07-04  ",), ("12/31/2023",), ("31/12/2023",), ("2023-02-30",), ("N/A",),
            ("",), (None,), ("٢٠٢٣٠١٠٥",), (" 20230105",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r.d for r in df.select(S.parse_entry_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2023, 11, 24), dt.date(2024, 7, 4), dt.date(2023, 12, 31), None, None, None, None, None,
                   None, dt.date(2023, 1, 5)]
