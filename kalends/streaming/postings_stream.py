"""The postings feed as a stream, and batch ingestion of the raw feed.

Every streaming job reads its table with a declared schema as a file stream,
runs with ``trigger(availableNow=True)`` and keeps its progress in a
checkpoint below the shared folder, so a restart resumes without losing or
repeating rows. Sinks are the exactly-once Parquet file sink, or a
``foreachBatch`` step whose writes are idempotent per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.operators.facts import BLANKS, normalise_code, tag_calendar
from kalends.session import fs_exists, fs_is_dir, fs_write_text, sql_setting, work_path
from kalends.sources.current_table import merge_latest, read_current
from kalends.sources.publish import input_token, run_token
from kalends.sources.tables import EVENTS_SCHEMA, POSTINGS_SCHEMA, read_table, table_path

CURRENT_COLUMNS = ["posting_id", "revision", "account_id", "calendar", "booking_ts", "value_date", "amount",
                   "sent_at"]
LATE_AFTER_HOURS = 48
FILES_PER_BATCH = 100
AMOUNT = "decimal(18,2)"


def _stream(spark: SparkSession, folder: str, name: str, schema) -> DataFrame:
    """A file stream over table ``name`` in ``folder``, up to 100 files per micro-batch.

    The table is either a folder of Parquet files (a live feed) or a single
    file; files are taken in the order the file source lists them.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    if fs_is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(folder)


def _root(spark: SparkSession, job: str, folder: str) -> str:
    return work_path(spark, "streams", job, run_token(folder))


def _run(query_writer) -> None:
    query = query_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ stateless tagging

def tag_postings(df: DataFrame) -> DataFrame:
    """The tagging projection of the postings feed (row by row)."""
    base = df.select("posting_id", "revision", normalise_code(F.col("calendar")).alias("code"),
                     D.utc_date(F.col("booking_ts")).alias("booking_date"))
    return tag_calendar(base, F.col("booking_date"), F.col("code"))


def stream_postings_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Tag postings as they arrive and append them to a Parquet sink."""
    root = _root(spark, "tagging", folder)
    tagged = tag_postings(_stream(spark, folder, "postings", POSTINGS_SCHEMA))
    _run(tagged.writeStream.format("parquet").option("path", root + "/out")
         .option("checkpointLocation", root + "/checkpoint").outputMode("append"))
    return spark.read.parquet(root + "/out")


# ------------------------------------------------------------------ dedupe

def stream_dedupe_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Drop resent copies on the stream: each posting revision is emitted once.

    A resend repeats ``sent_at``, so a batch is compared with the rows that
    earlier batches delivered for the days it touches, however late it comes.
    Each batch has a folder of its own, which a replay writes again.
    """
    root = _root(spark, "dedupe", folder)
    s = _stream(spark, folder, "postings", POSTINGS_SCHEMA).select(*CURRENT_COLUMNS)
    layout = s.schema.add("sent_day", "string").add("batch", "long")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(F.date_format(D.utc_date(F.col("sent_at")), "yyyy-MM-dd"), F.lit("none"))
        rows = batch.dropDuplicates(["posting_id", "revision"]).withColumn("sent_day", day)
        if batch_id:
            days = [r[0] for r in rows.select("sent_day").distinct().collect()]
            known = batch.sparkSession.read.schema(layout).parquet(root + "/out").where(
                (F.col("batch") < batch_id) & F.col("sent_day").isin(days)).select(
                F.col("posting_id").alias("_id"), F.col("revision").alias("_revision"))
            rows = rows.join(known, F.col("posting_id").eqNullSafe(F.col("_id"))
                             & F.col("revision").eqNullSafe(F.col("_revision")), "left_anti")
        rows.write.mode("overwrite").partitionBy("sent_day").parquet(f"{root}/out/batch={batch_id}")

    _run(s.writeStream.foreachBatch(deliver).option("checkpointLocation", root + "/checkpoint"))
    return spark.read.schema(layout).parquet(root + "/out").select(*CURRENT_COLUMNS)


# ------------------------------------------------------------------ current state

def stream_current_postings_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the highest revision per posting from the stream, merged batch by batch."""
    root = _root(spark, "current", folder)
    table = root + "/table"
    s = _stream(spark, folder, "postings", POSTINGS_SCHEMA).select(*CURRENT_COLUMNS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, table, batch)

    _run(s.writeStream.foreachBatch(merge).option("checkpointLocation", root + "/checkpoint"))
    return read_current(spark, table, s.schema)


# 2024-01-01 00:00:00 UTC, as seconds since the epoch.
UPSERT_CUTOFF_SECONDS = 1_704_067_200


def upsert_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Build the current-state table from rows sent before the cutoff, then
    merge the rows sent later into it as one batch."""
    p = read_table(spark, folder, "postings").select(*CURRENT_COLUMNS)
    root = work_path(spark, "upsert", input_token(spark, folder, ["postings"]))
    table = root + "/table"
    cutoff = F.timestamp_seconds(F.lit(UPSERT_CUTOFF_SECONDS))
    marker = root + "/_initial_loaded"
    if not fs_exists(spark, marker):
        merge_latest(spark, table, p.where(F.col("sent_at") < cutoff))
        fs_write_text(spark, marker, "1")
    merge_latest(spark, table, p.where(F.col("sent_at") >= cutoff))
    return read_current(spark, table, p.schema)


# ------------------------------------------------------------------ daily totals and late rows

def _late(df: DataFrame) -> DataFrame:
    lateness = (F.unix_micros("sent_at") - F.unix_micros("booking_ts")) / F.lit(3_600_000_000)
    return df.withColumn("lateness_hours", lateness.cast("double"))


def _daily_pipeline(spark: SparkSession, folder: str) -> str:
    """Route late rows to their own table and keep on-time current revisions."""
    root = _root(spark, "daily", folder)
    s = _stream(spark, folder, "postings", POSTINGS_SCHEMA).select(*CURRENT_COLUMNS)

    def step(batch: DataFrame, batch_id: int) -> None:
        b = _late(batch).withColumn("code", normalise_code(F.col("calendar")))
        on_time = b.where(F.col("lateness_hours") <= LATE_AFTER_HOURS)
        late = b.where(F.col("lateness_hours") > LATE_AFTER_HOURS).dropDuplicates(["posting_id", "revision"])
        late.select("posting_id", "revision", "code", "booking_ts", "sent_at", "lateness_hours") \
            .write.mode("overwrite").parquet(f"{root}/late/batch={batch_id}")
        merge_latest(batch.sparkSession, root + "/on_time", on_time.select(*CURRENT_COLUMNS))

    _run(s.writeStream.foreachBatch(step).option("checkpointLocation", root + "/checkpoint"))
    return root


def stream_daily_day_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals per code and day type over on-time rows (sent within 48 hours)."""
    root = _daily_pipeline(spark, folder)
    schema = read_table(spark, folder, "postings").select(*CURRENT_COLUMNS).schema
    cur = read_current(spark, root + "/on_time", schema)
    tagged = tag_postings(cur.select("posting_id", "revision", "calendar", "booking_ts")).join(
        cur.select("posting_id", "amount"), "posting_id")
    return (tagged.where(F.col("code").isNotNull()).groupBy("code", "booking_date", "day_type")
            .agg(F.count(F.lit(1)).alias("postings"), F.sum("amount").cast(AMOUNT).alias("amount")))


def stream_late_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions sent more than 48 hours after booking, captured as a side table."""
    root = _daily_pipeline(spark, folder)
    late = spark.read.parquet(root + "/late")
    return late.dropDuplicates(["posting_id", "revision"]).select(
        "posting_id", "revision", "code", "booking_ts", "sent_at", "lateness_hours")


# ------------------------------------------------------------------ events

def stream_events_day_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct users per day (US day type), counted on the stream.

    Each micro-batch writes its partial counts per day and user, keyed by the
    batch id (idempotent on replay); the daily result combines the partials,
    so distinct users stay exact across batches.
    """
    root = _root(spark, "events", folder)
    s = _stream(spark, folder, "events", EVENTS_SCHEMA)

    def step(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("ts").isNotNull()).select(F.to_date("ts").alias("event_date"), "user_id")
         .groupBy("event_date", "user_id").agg(F.count(F.lit(1)).alias("events"))
         .write.mode("overwrite").parquet(f"{root}/partials/batch={batch_id}"))

    _run(s.writeStream.foreachBatch(step).option("checkpointLocation", root + "/checkpoint"))
    partials = spark.read.parquet(root + "/partials")
    daily = partials.groupBy("event_date").agg(F.sum("events").cast("long").alias("events"),
                                               F.count_distinct("user_id").alias("users"))
    return tag_calendar(daily, F.col("event_date"), "USA", only=["day_type"]).select(
        "event_date", "day_type", "events", "users")


# ------------------------------------------------------------------ batch ingestion

def parse_entry_date(text):
    """Business date from ``yyyyMMdd``, ``MM/dd/yyyy`` or ``yyyy-MM-dd`` text."""
    t = F.btrim(text, F.lit(BLANKS))
    compact = t.rlike(r"^[0-9]{8}\z")
    us = t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z")
    iso = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    y = (F.when(compact | iso, F.substring(t, 1, 4)).when(us, F.substring(t, 7, 4))).cast("int")
    m = (F.when(compact, F.substring(t, 5, 2)).when(iso, F.substring(t, 6, 2))
         .when(us, F.substring(t, 1, 2))).cast("int")
    d = (F.when(compact, F.substring(t, 7, 2)).when(iso, F.substring(t, 9, 2))
         .when(us, F.substring(t, 4, 2))).cast("int")
    ok = y.between(1, 9999) & m.between(1, 12) & (d >= 1)
    first = F.make_date(F.when(ok, y), F.when(ok, m), F.lit(1))
    return F.when(ok & (d <= F.dayofmonth(F.last_day(first))), F.make_date(y, m, d))


#: What the accepted postings table holds; quarantined rows keep their texts as sent, with a reason.
ACCEPTED_COLUMNS = ["posting_id", "revision", "account_id", "counterparty_id", "calendar", "booking_ts", "booking_date",
                    "value_date", "entry_date", "amount", "currency", "source", "memo", "sent_at"]


def ingest_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw feed with its declared schema, normalise it, drop resends,
    quarantine bad rows with a reason and write the accepted postings.

    One write fills both tables, ``outcome=accepted`` and ``outcome=quarantine``. The output folder is named after the
    input's files, written whole, and sealed by a marker written last: a restart rewrites an unsealed output and
    leaves a sealed one alone, so no row is lost or repeated.
    """
    raw = read_table(spark, folder, "postings").dropDuplicates(["posting_id", "revision"])
    parsed = raw.withColumns({"_code": normalise_code(F.col("calendar")),
                              "entry_date": parse_entry_date(F.col("entry_date_text"))})
    accepted = F.col("_code").isNotNull() & F.col("entry_date").isNotNull()
    currency = F.upper(F.btrim(F.col("currency"), F.lit(BLANKS)))
    rows = parsed.withColumns({
        "calendar": F.when(accepted, F.col("_code")).otherwise(F.col("calendar")),
        "booking_date": D.utc_date(F.col("booking_ts")),
        "currency": F.when(accepted, currency).otherwise(F.col("currency")),
        "entry_date_text": F.when(~accepted, F.col("entry_date_text")),
        "reason": F.when(F.col("_code").isNull(), F.lit("calendar")).when(~accepted, F.lit("entry_date")),
        "outcome": F.when(accepted, F.lit("accepted")).otherwise(F.lit("quarantine")),
    }).select(*ACCEPTED_COLUMNS, "entry_date_text", "reason", "outcome")
    out = work_path(spark, "ingest", input_token(spark, folder, ["postings"]), "by_outcome")
    if not fs_exists(spark, out + "/_SEALED"):
        # Each task keeps a file of both tables open; with one at a time it would have to sort its rows by outcome first.
        with sql_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"):
            rows.write.mode("overwrite").partitionBy("outcome").parquet(out)
        fs_write_text(spark, out + "/_SEALED", "1")
    return spark.read.schema(rows.schema).parquet(out).where("outcome = 'accepted'").select(*ACCEPTED_COLUMNS)
