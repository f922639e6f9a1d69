"""Jobs over the published six-level calendar hierarchy.

The published levels are the ``cal_*`` tables of a folder. Jobs derive new
levels from a generated dimension, check integrity, merge a build into the
published levels and publish the result as a complete run. Written tables go
below the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.functions.holidays import holiday_text, normalise_country
from kalends.operators import checks as C
from kalends.operators import hierarchy as H
from kalends.operators.attributes import weekday_names as decode_weekdays
from kalends.operators.dimension import date_dimension
from kalends.operators.keys import assign_keys as rank_keys
from kalends.operators.spine import range_end
from kalends.operators.sync import apply_runs, preview, sync_dimension as merge_level
from kalends.session import work_path
from kalends.sources.publish import input_token, publish_levels, read_run, run_token
from kalends.sources.tables import LEVELS, PARENT, read_levels, read_table

LEVEL_TABLES = [f"cal_{level}" for level in LEVELS]

BUILD_START, BUILD_YEARS, BUILD_COUNTRY = dt.date(1995, 1, 1), 7, "USA"
BUILD_NOW = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def _derived(spark: SparkSession) -> DataFrame:
    dim = date_dimension(spark, BUILD_START, BUILD_YEARS, BUILD_COUNTRY, clip=True)
    return H.derived_levels(dim)


def _level_job(spark: SparkSession, folder: str, level: str) -> DataFrame:
    parent = PARENT[level]
    rows = H.level_of(_derived(spark), level)
    published_parent = read_table(spark, folder, "cal_" + parent)
    attached = H.attach_parent(rows, published_parent, parent)
    cols = ["id", "name", parent] + (["weekday", "is_weekend", "holiday_name"] if level == "day" else [])
    return attached.select(*cols)


def year_level(spark: SparkSession, folder: str) -> DataFrame:
    """One row per year the postings' booking dates touch."""
    p = read_table(spark, folder, "postings")
    y = D.year_id(D.utc_date(F.col("booking_ts")))
    return p.select(y.alias("id")).where(F.col("id").isNotNull()).distinct().select("id", F.col("id").alias("name"))


def half_level(spark, folder):
    """Half-years of the 1995-2001 US calendar attached to published year keys."""
    return _level_job(spark, folder, "half")


def quarter_level(spark, folder):
    """Quarters of the 1995-2001 US calendar attached to published half keys."""
    return _level_job(spark, folder, "quarter")


def month_level(spark, folder):
    """Months of the 1995-2001 US calendar attached to published quarter keys."""
    return _level_job(spark, folder, "month")


def week_level(spark, folder):
    """Month-and-week rows of the 1995-2001 US calendar attached to published month keys."""
    return _level_job(spark, folder, "week")


def day_level(spark, folder):
    """Days of the 1995-2001 US calendar attached to published week keys."""
    return _level_job(spark, folder, "day")


def flatten_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """One row per published day with its date and all ancestors' ids and names."""
    return H.flatten_hierarchy(read_levels(spark, folder))


def weekday_names(spark: SparkSession, folder: str) -> DataFrame:
    """Published days with the English name of their weekday number."""
    day = read_table(spark, folder, "cal_day").select("key", "weekday")
    return decode_weekdays(day, "weekday")


NEW_DAYS = (dt.date(2008, 1, 1), dt.date(2012, 12, 31))


def _max_key(df: DataFrame) -> int:
    row = df.agg(F.max("key")).first()
    return int(row[0]) if row[0] is not None else 0


def assign_day_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys above the published high-water mark for day ids not yet published."""
    day = read_table(spark, folder, "cal_day")
    n = (NEW_DAYS[1] - NEW_DAYS[0]).days + 1
    ids = spark.range(0, n).select(D.day_id(F.date_add(F.lit(NEW_DAYS[0]), F.col("id").cast("int"))).alias("id"))
    new = ids.join(day.select("id"), "id", "left_anti")
    return rank_keys(new, "id", high_water=_max_key(day))


def high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct ids and the highest key of every published level."""
    parts = []
    for level, df in read_levels(spark, folder).items():
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids"),
                            F.max("key").alias("high_water")).select(F.lit(level).alias("level"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sync_day_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the freshly derived 1995-2001 US day level into the published days."""
    target = read_table(spark, folder, "cal_day")
    source = day_level(spark, folder)
    return merge_level(target, source, ["name", "week", "weekday", "is_weekend", "holiday_name"], "week",
                       _max_key(target), BUILD_NOW)


def switch_holiday_country(spark: SparkSession, folder: str) -> DataFrame:
    """Published days whose holiday name differs from the US rules' name."""
    day = read_table(spark, folder, "cal_day").withColumn("_d", H.parse_day_id(F.col("id")))
    w = Window.partitionBy("id").orderBy("key")
    day = day.where(F.col("_d").isNotNull()).withColumn("_r", F.row_number().over(w)).where("_r = 1")
    new = holiday_text(F.col("_d"), "USA")
    return (day.select("id", F.col("holiday_name").alias("old_holiday_name"), new.alias("new_holiday_name"))
            .where(~F.col("old_holiday_name").eqNullSafe(F.col("new_holiday_name"))))


def check_unique(spark, folder):
    """Keys and ids held by more than one row of a published level."""
    return C.check_unique(read_levels(spark, folder))


def check_foreign_keys(spark, folder):
    """Published child rows whose parent key matches no parent row."""
    return C.check_foreign_keys(read_levels(spark, folder))


def check_columns(spark, folder):
    """Breach counts of the not-null, length and weekday-range rules per level."""
    return C.check_columns(read_levels(spark, folder))


def hierarchy_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed check of every published row; offending rows are quarantined."""
    levels = read_levels(spark, folder)
    out = work_path(spark, "quarantine", "hierarchy", run_token(folder))
    report = C.integrity_report(levels).checkpoint(eager=True)
    found = report.select(F.col("level").alias("_level"), F.col("key").alias("_key"), "check")
    offending = H.unify(levels).join(found, (F.col("level") == F.col("_level")) & F.col("key").eqNullSafe(F.col("_key")))
    offending = offending.drop("_level", "_key")
    offending.write.mode("overwrite").parquet(out)
    return report


CASCADE_LEVEL, CASCADE_ID = "quarter", "199501"


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete quarter 199501 and its descendants; publish the remaining levels."""
    levels = read_levels(spark, folder)
    remaining, removed = H.cascade_delete(levels, CASCADE_LEVEL, F.col("id") == CASCADE_ID)
    root = work_path(spark, "cascade", run_token(folder))
    publish_levels(spark, root, remaining, input_token(spark, folder, LEVEL_TABLES, CASCADE_LEVEL, CASCADE_ID))
    return removed


def publish_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six levels as they are and read them back by name."""
    levels = read_levels(spark, folder)
    root = work_path(spark, "published", run_token(folder))
    return H.unify(read_run(spark, publish_levels(spark, root, levels, input_token(spark, folder, LEVEL_TABLES))))


def load_hierarchy_checked(spark: SparkSession, folder: str) -> DataFrame:
    """Load six delivered levels, turning away every row that breaks a column, parent or id rule.

    Accepted rows are published as a complete run. Rejected ones are written with their reason to a quarantine table
    beside it. Returns every row with its verdict.
    """
    checked = C.checked_rows(read_levels(spark, folder))
    root = work_path(spark, "loads", uuid.uuid4().hex)
    publish_levels(spark, root, {level: rows.where("reason IS NULL") for level, rows in checked.items()}, "accepted")
    reasons = reduce(DataFrame.unionByName, [
        rows.select(F.lit(level).alias("level"), "key", "id",
                    (F.col(PARENT[level]) if level in PARENT else F.lit(None)).cast("long").alias("parent_key"),
                    F.col("reason").isNull().alias("accepted"), "reason") for level, rows in checked.items()])
    reasons.where("NOT accepted").write.parquet(f"{root}/rejected")
    return reasons


# ------------------------------------------------------------------ builds

def _runs_frame(spark: SparkSession, runs: list[tuple[dt.date, int, str, dt.datetime]]) -> DataFrame:
    rows = []
    for seq, (start, years, country, now) in enumerate(runs, start=1):
        rows.append((seq, start, range_end(start, years), normalise_country(country), now))
    return spark.createDataFrame(rows, "seq INT, start_date DATE, last_date DATE, country STRING, now TIMESTAMP")


def build_and_publish(spark: SparkSession, folder: str, runs: DataFrame, token: str) -> DataFrame:
    """Merge runs into the published levels, check the result, publish it as
    one complete run (with high-water marks) and return it read back."""
    published = H.unify(read_levels(spark, folder))
    merged, high_water = apply_runs(published, runs)
    merged = merged.checkpoint(eager=True)
    levels = H.split(merged)
    C.require_valid(merged)
    last = high_water.groupBy("level").agg(F.max_by("high_water", "seq").alias("hw")).collect()
    marks = {r["level"]: int(r["hw"]) for r in last}
    root = work_path(spark, "builds", run_token(folder))
    token = input_token(spark, folder, [*LEVEL_TABLES, "calendar_requests"], token)
    folder_out = publish_levels(spark, root, levels, token, marks)
    return H.unify(read_run(spark, folder_out))


def initialize_calendar(spark: SparkSession, folder: str, start: dt.date = BUILD_START, years: int = BUILD_YEARS,
                        country: str = BUILD_COUNTRY, now: dt.datetime = BUILD_NOW) -> DataFrame:
    """Build a calendar, merge it into the published levels, check and publish it.

    Arguments are validated before anything is read or written.
    """
    runs = _runs_frame(spark, [(start, years, country, now)])
    return build_and_publish(spark, folder, runs, run_token(start, years, country, now))


DEPLOY_NOW = dt.datetime(2027, 1, 9, 12, 0, 0, tzinfo=dt.timezone.utc)


def deploy_default_calendar(spark: SparkSession, folder: str, now: dt.datetime = DEPLOY_NOW) -> DataFrame:
    """The run each deployment makes: the current UTC year with Italian holidays."""
    return initialize_calendar(spark, folder, dt.date(now.year, 1, 1), 1, "ITA", now)


def preview_calendar_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run of the 1995-2001 US build: per level, insert, update, delete or unchanged."""
    published = H.unify(read_levels(spark, folder))
    return preview(published, _derived(spark))


# DuckDB statements of the reports over the published levels.
YEAR_LEVEL_SQL = """
SELECT DISTINCT strftime(timezone('UTC', booking_ts), '%Y') AS id, strftime(timezone('UTC', booking_ts), '%Y') AS name
FROM postings
"""

WEEKDAY_NAMES_SQL = """
SELECT key, weekday, CASE weekday WHEN 1 THEN 'Sunday' WHEN 2 THEN 'Monday' WHEN 3 THEN 'Tuesday'
  WHEN 4 THEN 'Wednesday' WHEN 5 THEN 'Thursday' WHEN 6 THEN 'Friday' WHEN 7 THEN 'Saturday' END AS weekday_name
FROM cal_day
"""

HIGH_WATER_MARKS_SQL = """
SELECT 'year' AS level, COUNT(*) AS rows, COUNT(DISTINCT id) AS distinct_ids, max(key) AS high_water FROM cal_year
UNION ALL SELECT 'half', COUNT(*), COUNT(DISTINCT id), max(key) FROM cal_half
UNION ALL SELECT 'quarter', COUNT(*), COUNT(DISTINCT id), max(key) FROM cal_quarter
UNION ALL SELECT 'month', COUNT(*), COUNT(DISTINCT id), max(key) FROM cal_month
UNION ALL SELECT 'week', COUNT(*), COUNT(DISTINCT id), max(key) FROM cal_week
UNION ALL SELECT 'day', COUNT(*), COUNT(DISTINCT id), max(key) FROM cal_day
"""

CHECK_FOREIGN_KEYS_SQL = """
SELECT 'half' AS level, c.key, c.id, c.year AS parent_key FROM cal_half c
  WHERE NOT EXISTS (SELECT 1 FROM cal_year p WHERE p.key = c.year)
UNION ALL SELECT 'quarter', c.key, c.id, c.half FROM cal_quarter c
  WHERE NOT EXISTS (SELECT 1 FROM cal_half p WHERE p.key = c.half)
UNION ALL SELECT 'month', c.key, c.id, c.quarter FROM cal_month c
  WHERE NOT EXISTS (SELECT 1 FROM cal_quarter p WHERE p.key = c.quarter)
UNION ALL SELECT 'week', c.key, c.id, c.month FROM cal_week c
  WHERE NOT EXISTS (SELECT 1 FROM cal_month p WHERE p.key = c.month)
UNION ALL SELECT 'day', c.key, c.id, c.week FROM cal_day c
  WHERE NOT EXISTS (SELECT 1 FROM cal_week p WHERE p.key = c.week)
"""

CHECK_UNIQUE_SQL = " UNION ALL ".join(
    f"SELECT '{lv}' AS level, '{col}' AS column_name, CAST({col} AS VARCHAR) AS value, COUNT(*) AS occurrences "
    f"FROM cal_{lv} WHERE {col} IS NOT NULL GROUP BY {col} HAVING COUNT(*) > 1"
    for lv in ("year", "half", "quarter", "month", "week", "day") for col in ("key", "id"))
