"""Reports on the behaviour of single accounts, measured in working days.

An account may hold a large share of all postings. Its postings are reduced to distinct booking days before they meet in
one task, so a group never has more rows than the calendar has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.functions.holidays import COUNTRIES
from kalends.functions.workdays import shared_holiday_years, with_working_day_index
from kalends.operators.facts import latest_per_key, normalise_code
from kalends.sources.tables import read_table


def longest_pauses(days: DataFrame, keys: list[str], date: str, country: str, upto) -> DataFrame:
    """Per key and country: active days, the longest pause between two of them, the last one and the idle time since.

    ``days`` has one row per key, country and active date. Pauses count the working days strictly between two dates, the
    idle time those after the last date up to ``upto``. The earliest of equally long pauses counts; a single active day
    has none.
    """
    spark = days.sparkSession
    years = shared_holiday_years(spark, COUNTRIES)
    rows = days.select(*keys, country, F.col(date).alias("_d"), F.date_sub(date, 1).alias("_before"))
    rows = with_working_day_index(rows, "_d", country, "_upto_day", years)
    rows = with_working_day_index(rows, "_before", country, "_upto_before", years)
    order = Window.partitionBy(*keys, country).orderBy("_d")
    rows = rows.withColumns({"_previous": F.lag("_d").over(order),
                             "_pause": F.col("_upto_before") - F.lag("_upto_day").over(order)})
    best = F.max_by(F.struct("_pause", "_previous"), F.when(F.col("_pause").isNotNull(), F.struct(
        F.col("_pause"), (-F.unix_date("_previous")).alias("_early"))))
    out = rows.groupBy(*keys, country).agg(F.count("*").alias("active_days"), best.alias("_best"),
                                           F.max("_d").alias("last_active"), F.max("_upto_day").alias("_upto_last"))
    out = with_working_day_index(out.withColumn("_end", F.lit(upto).cast("date")), "_end", country, "_upto_end", years)
    return out.select(*keys, country, "active_days", F.col("_best._pause").cast("int").alias("longest_pause"),
                      F.col("_best._previous").alias("pause_start"), "last_active",
                      (F.col("_upto_end") - F.col("_upto_last")).cast("int").alias("idle_days"))


def account_inactivity(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's longest pause between current postings and its idle time up to the feed's last booking day."""
    feed = read_table(spark, folder, "postings")
    upto = feed.agg(F.max(D.utc_date(F.col("booking_ts")))).first()[0]
    current = latest_per_key(feed.select("posting_id", "revision", "account_id", "calendar", "booking_ts"),
                             ["posting_id"], "revision")
    days = current.select("account_id", normalise_code(F.col("calendar")).alias("code"),
                          D.utc_date(F.col("booking_ts")).alias("date")).where("code IS NOT NULL").distinct()
    return longest_pauses(days, ["account_id"], "date", "code", upto)


TRAILING_DAYS = 20


def with_trailing_activity(days: DataFrame, keys: list[str], date: str, country: str, length: int = TRAILING_DAYS) -> DataFrame:
    """Add what each key did in the ``length`` working days before each of its active dates, and on days off in between.

    ``days`` has one row per key, country and active date, with ``postings`` and ``amount``. Adds ``trailing_postings``,
    ``trailing_amount`` and ``trailing_active_days``.
    """
    years = shared_holiday_years(days.sparkSession, COUNTRIES)
    rows = with_working_day_index(days.withColumn("_eve", F.date_sub(date, 1)), date, country, "_n", years)
    rows = with_working_day_index(rows, "_eve", country, "_n_eve", years)
    # A day off carries the number of the working day before it. So a working day looks back at whole numbers only, a day
    # off also at the earlier dates of its own number.
    group = Window.partitionBy(*keys, country)
    back, less = (group.orderBy("_n").rangeBetween(-n, -1) for n in (length, length - 1))
    same = Window.partitionBy(*keys, country, "_n").orderBy(date).rowsBetween(Window.unboundedPreceding, -1)
    works = F.col("_n") > F.col("_n_eve")
    zero = F.lit(0)

    def trailing(total):
        own = F.coalesce(total.over(less), zero) + F.coalesce(total.over(same), zero)
        return F.when(works, F.coalesce(total.over(back), zero)).otherwise(own)

    return rows.withColumns({
        "trailing_postings": trailing(F.sum("postings")), "trailing_amount": trailing(F.sum("amount")).cast("decimal(18,2)"),
        "trailing_active_days": trailing(F.count("*"))}).drop("_eve", "_n", "_n_eve")


def account_trailing_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's current postings on a day beside those of the 20 working days before."""
    feed = read_table(spark, folder, "postings").select("posting_id", "revision", "account_id", "calendar", "booking_ts", "amount")
    days = latest_per_key(feed, ["posting_id"], "revision").groupBy(
        "account_id", normalise_code(F.col("calendar")).alias("code"), D.utc_date(F.col("booking_ts")).alias("booking_date")) \
        .agg(F.count("*").alias("postings"), F.sum("amount").cast("decimal(18,2)").alias("amount")).where("code IS NOT NULL")
    return with_trailing_activity(days, ["account_id"], "booking_date", "code")
