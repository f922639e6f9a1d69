"""Monthly posting totals that are kept up to date batch by batch.

The totals table is only ever appended to: each row holds a month's totals and the moment up to which the feed is
covered by them, and readers take the latest row of a month. A batch therefore writes only the months that it changes,
and applying it again, after a stop or by mistake, finds them covered and writes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.operators.facts import latest_per_key, normalise_code
from kalends.session import fs_exists, shared_dir, work_path
from kalends.sources.tables import read_table

TOTALS_SCHEMA = "code STRING, month_id STRING, postings BIGINT, amount DECIMAL(18,2), covered_until TIMESTAMP"

#: Postings sent before this moment are in the published totals; later ones arrive as a batch.
BATCH_START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _keyed(current: DataFrame, sign: int = 1) -> DataFrame:
    """What each current posting adds to the totals of its month."""
    return current.select(normalise_code(F.col("calendar")).alias("code"),
                          D.month_id(D.utc_date(F.col("booking_ts"))).alias("month_id"),
                          F.lit(sign).alias("postings"), (F.col("amount") * sign).alias("amount")).where("code IS NOT NULL")


def _summed(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("code", "month_id").agg(F.sum("postings").alias("postings"),
                                                 F.sum("amount").cast("decimal(18,2)").alias("amount"))


def _append(totals: DataFrame, path: str, covered_until: dt.datetime) -> None:
    # Two countries times 9,999 years of months at most: one small file, which appears as a whole or not at all.
    totals.select("code", "month_id", "postings", "amount", F.lit(covered_until).alias("covered_until")) \
        .coalesce(1).write.mode("append").parquet(path)


def publish_totals(feed: DataFrame, path: str, until: dt.datetime) -> None:
    """Write the totals of all current postings among the rows sent before ``until``."""
    feed = feed.select("posting_id", "revision", "calendar", "booking_ts", "amount", "sent_at")
    _append(_summed(_keyed(latest_per_key(feed.where(F.col("sent_at") < F.lit(until)), ["posting_id"], "revision"))),
            path, until)


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The latest totals of every month, zero ones included, with the moment they cover the feed up to."""
    if not fs_exists(spark, path):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    rows = spark.read.schema(TOTALS_SCHEMA).parquet(path)
    latest = F.max_by(F.struct("postings", "amount", "covered_until"), "covered_until")
    return rows.groupBy("code", "month_id").agg(latest.alias("t")).select("code", "month_id", "t.*")


def refresh_totals(feed: DataFrame, path: str, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Bring the totals at ``path`` up to date with the rows sent from ``since`` on and before ``until``.

    Returns the months that changed, with old and new values. Only earlier revisions of the batch's own postings are
    looked up; a correction takes its posting out of the old total and adds it to the new one.
    """
    spark = feed.sparkSession
    feed = feed.select("posting_id", "revision", "calendar", "booking_ts", "amount", "sent_at")
    batch = feed.where((F.col("sent_at") >= F.lit(since)) & (F.col("sent_at") < F.lit(until)))
    before = feed.where(F.col("sent_at") < F.lit(since)).join(batch.select("posting_id").distinct(), "posting_id", "left_semi")
    old = latest_per_key(before, ["posting_id"], "revision")
    new = latest_per_key(old.unionByName(batch), ["posting_id"], "revision")
    delta = _summed(_keyed(old, -1).unionByName(_keyed(new))).select(
        "code", "month_id", F.col("postings").alias("_postings"), F.col("amount").alias("_amount"))
    published = read_totals(spark, path)
    # A month that already covers the batch was written by an earlier attempt.
    months = delta.where("_postings != 0 OR _amount != 0").join(published, ["code", "month_id"], "left") \
        .where(F.col("covered_until").isNull() | (F.col("covered_until") < F.lit(until)))
    count, amount = F.coalesce("postings", F.lit(0)), F.coalesce("amount", F.lit(0).cast("decimal(18,2)"))
    shared_dir(spark)
    changes = months.select(
        "code", "month_id", count.cast("long").alias("old_postings"), (count + F.col("_postings")).cast("long").alias("new_postings"),
        amount.cast("decimal(18,2)").alias("old_amount"), (amount + F.col("_amount")).cast("decimal(18,2)").alias("new_amount"),
    ).checkpoint()
    if not changes.isEmpty():
        _append(changes.select("code", "month_id", F.col("new_postings").alias("postings"), F.col("new_amount").alias("amount")),
                path, until)
    return changes


def refresh_period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose published totals change when the postings sent since 2024 arrive, with old and new values."""
    feed = read_table(spark, folder, "postings")
    path = work_path(spark, "period_totals", uuid.uuid4().hex)
    publish_totals(feed, path, BATCH_START)
    micros = feed.agg(F.max(F.unix_micros("sent_at"))).first()[0] or 0
    end = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros + 1)
    return refresh_totals(feed, path, BATCH_START, max(end, BATCH_START))


# DuckDB: the totals before and after, each computed from all rows.
REFRESH_PERIOD_TOTALS_SQL = """
WITH rows AS (
  SELECT *, upper(trim(calendar, ' ' || chr(9) || chr(10) || chr(13))) AS code,
         strftime(timezone('UTC', booking_ts), '%Y%m') AS month_id, sent_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' AS early
  FROM postings
), totals AS (
  SELECT code, month_id, phase, COUNT(*) AS n, SUM(amount) AS amount FROM (
    SELECT *, 1 AS phase, row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) AS rn FROM rows WHERE early
    UNION ALL
    SELECT *, 2 AS phase, row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) AS rn FROM rows)
  WHERE rn = 1 AND code IN ('ITA', 'USA') GROUP BY ALL
), months AS (
  SELECT code, month_id, coalesce(sum(n) FILTER (phase = 1), 0) AS old_n, coalesce(sum(n) FILTER (phase = 2), 0) AS new_n,
         coalesce(sum(amount) FILTER (phase = 1), 0) AS old_amount, coalesce(sum(amount) FILTER (phase = 2), 0) AS new_amount
  FROM totals GROUP BY ALL
)
SELECT code, month_id, CAST(old_n AS BIGINT), CAST(new_n AS BIGINT), CAST(old_amount AS DECIMAL(18,2)),
       CAST(new_amount AS DECIMAL(18,2))
FROM months WHERE old_n != new_n OR old_amount != new_amount
"""
