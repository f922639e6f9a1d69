"""The published calendar over time: its builds in order, what they changed, and which was in force when."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.operators.as_of import join_in_force
from kalends.operators.checks import require_valid
from kalends.operators.facts import distinct_revisions, tag_calendar
from kalends.operators.hierarchy import split, unify
from kalends.operators.keys import assign_keys
from kalends.operators.replay import build_log, replay_runs
from kalends.operators.spine import spread_days
from kalends.plans.calendar_reports import validate_requests
from kalends.session import shared_dir, work_path
from kalends.sources.publish import complete_runs, input_token, publish_levels, read_run, run_notes, run_token
from kalends.sources.tables import LEVELS, read_levels, read_table

LOG_SCHEMA = """run_id BIGINT, level STRING, inserted BIGINT, updated BIGINT, deleted BIGINT, unchanged BIGINT, first_key BIGINT,
    last_key BIGINT, high_water BIGINT"""


def applied_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid calendar request that was not a preview, once each.

    The checked requests are checkpointed: a filter that moves below the checks would repeat them many times over.
    """
    shared_dir(spark)
    checked = validate_requests(read_table(spark, folder, "calendar_requests")).checkpoint()
    return checked.where("status = 'valid' AND NOT preview")


def ordered_builds(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`applied_builds` as runs: ``seq`` (from 1, by time and id), ``run_id, start_date, last_date, country, now``."""
    builds = applied_builds(spark, folder).withColumn("_order", F.struct("requested_at", "run_id"))
    return builds.join(assign_keys(builds, "_order", key_col="seq"), "_order").select(
        F.col("seq").cast("int").alias("seq"), "run_id", "start_date", "last_date", "country", F.col("requested_at").alias("now"))


def calendar_build_log(spark: SparkSession, folder: str) -> DataFrame:
    """What each calendar build changed in every published level, and which surrogate keys it handed out."""
    runs = ordered_builds(spark, folder).checkpoint()
    if runs.isEmpty():
        return spark.createDataFrame([], LOG_SCHEMA)
    log = build_log(unify(read_levels(spark, folder)), runs)
    return log.join(runs.select("seq", "run_id"), "seq").select("run_id", *log.drop("seq").columns)


def applied_part(runs: DataFrame) -> str:
    """A mark of which runs these are and in which order; the same for the same runs only."""
    row = runs.agg(F.count("*"), F.sum(F.xxhash64(*sorted(runs.columns)).cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def replay_requests(spark: SparkSession, root: str, published: DataFrame, runs: DataFrame, step: int = 1000) -> str:
    """Apply ``runs`` in order to the published levels, publishing a complete run below ``root`` after every ``step``.

    A restart, or a call with later requests added, goes on from the last complete run whose requests are the first of
    ``runs``. Each run folder holds the log of its builds. Returns the folder of the last one.
    """
    total = runs.count()
    done, levels, marks, folder = 0, published, None, None
    for name in reversed(complete_runs(spark, root)):
        notes = run_notes(spark, f"{root}/{name}")
        if notes["builds"] <= total and notes["applied"] == applied_part(runs.where(F.col("seq") <= notes["builds"])):
            done, marks, folder = notes["builds"], notes["high_water"], f"{root}/{name}"
            levels = unify(read_run(spark, folder))
            break
    while done < total:
        part = runs.where(F.col("seq").between(done + 1, done + step)).withColumn("seq", F.col("seq") - done).checkpoint()
        merged, log = replay_runs(levels, part, marks)
        require_valid(merged)
        marks = {r["level"]: r["top"] for r in log.groupBy("level").agg(F.max("high_water").alias("top")).collect()}
        done = min(done + step, total)
        applied = applied_part(runs.where(F.col("seq") <= done))
        folder = publish_levels(spark, root, split(merged), run_token(applied), marks, log, {"builds": done, "applied": applied})
        levels = unify(read_run(spark, folder))
    return folder


def replay_calendar_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every valid non-preview calendar request in request order and publish the result.

    Without such a request the published levels stay as they are.
    """
    published = unify(read_levels(spark, folder))
    runs = ordered_builds(spark, folder).checkpoint()
    if runs.isEmpty():
        return published
    root = work_path(spark, "replay", input_token(spark, folder, [f"cal_{level}" for level in LEVELS]))
    return unify(read_run(spark, replay_requests(spark, root, published, runs)))


def day_versions(runs: DataFrame) -> DataFrame:
    """How long each calendar day held which holiday while ``runs`` replaced one another.

    A version is a longest run of consecutive builds that all hold the date with the same name and flag: ``date``,
    ``run_id`` (its first build), ``holiday_text``, ``is_holiday``, ``valid_from`` and ``valid_to`` (null if it still holds).
    """
    days = tag_calendar(spread_days(runs, "start_date", "last_date"), F.col("date"), F.col("country"),
                        bounds=(F.col("start_date"), F.col("last_date")), only=["holiday_text", "is_holiday"])
    order = Window.partitionBy("date").orderBy("seq")
    state = F.struct("holiday_text", "is_holiday")
    follows = (F.lag("seq").over(order) == F.col("seq") - 1) & F.lag(state).over(order).eqNullSafe(state)
    days = days.select("date", "seq", "run_id", "now", "holiday_text", "is_holiday", F.coalesce(follows, F.lit(False)).alias("_same"))
    days = days.withColumn("_version", F.count_if(~F.col("_same")).over(order))
    versions = days.groupBy("date", "_version").agg(
        F.min_by(F.struct("run_id", "holiday_text", "is_holiday", F.col("now").alias("valid_from")), "seq").alias("v"),
        (F.max("seq") + 1).alias("seq"))
    return versions.join(runs.select("seq", F.col("now").alias("valid_to")), "seq", "left").select("date", "v.*", "valid_to")


def calendar_day_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back every version of every calendar day across all builds, with its period of validity."""
    history = day_versions(ordered_builds(spark, folder).checkpoint())
    path = work_path(spark, "day_history", uuid.uuid4().hex)
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def postings_calendar_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Every posting revision with the booking day's attributes in the calendar that was in force when it was sent.

    Each build replaces the one before. Days outside the build's range have no attributes, even if an earlier build held
    them, and neither have revisions sent before the first build.
    """
    builds = applied_builds(spark, folder).select(
        "run_id", "requested_at", "country", F.col("start_date").alias("first_day"), F.col("last_date").alias("last_day"))
    rows = distinct_revisions(read_table(spark, folder, "postings").select("posting_id", "revision", "booking_ts", "sent_at"))
    rows = join_in_force(rows, F.col("sent_at"), builds, "requested_at", "run_id").withColumn(
        "booking_date", D.utc_date(F.col("booking_ts")))
    inside = F.col("booking_date").between(F.col("first_day"), F.col("last_day"))
    tagged = tag_calendar(rows, F.col("booking_date"), F.col("country"), bounds=(F.col("first_day"), F.col("last_day")),
                          only=["is_weekend", "is_holiday", "holiday_text"])
    return tagged.select("posting_id", "revision", "run_id", "country", "booking_date",
                         *[F.when(inside, F.col(c)).alias(c) for c in ("is_weekend", "is_holiday", "holiday_text")])
