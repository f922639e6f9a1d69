"""Reports over the postings ledger feed, tagged with each row's own calendar.

The feed repeats rows: every revision of a posting, and exact resends. The
*current* posting is the row of highest revision per ``posting_id``. A row's
calendar code is its ``calendar`` text trimmed and upper-cased, kept only when
it is ITA or USA. The booking date is the UTC date of ``booking_ts``.

Scale notes: the postings table is the large input. Tagging is a projection;
the only full-data shuffle is the one on ``posting_id`` that picks current
rows (posting ids are evenly spread). Groupings by account or day aggregate
map-side first, so the account holding a tenth of all rows never reaches a
single task unaggregated. Calendar tables joined to the facts are bounded by
their year range and are broadcast.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kalends.functions import dates as D
from kalends.functions.holidays import COUNTRIES
from kalends.functions.workdays import shared_holiday_years, with_working_day_index
from kalends.operators import attributes as A
from kalends.operators.facts import latest_per_key, normalise_code, rollup_by_period, tag_calendar
from kalends.operators.hierarchy import level_entries
from kalends.operators.keys import assign_keys
from kalends.operators.spine import whole_years_spine, year_bounds
from kalends.operators.workday_tables import (business_calendar, country_days, join_business_calendar,
                                              month_working_days, nth_working_day, working_days_between, years_present)
from kalends.session import shared_dir
from kalends.sources.tables import LEVELS, read_table

# The reporting range of the daily series: every day from the first to the last.
SERIES_FIRST, SERIES_LAST = dt.date(2018, 1, 1), dt.date(2025, 12, 31)
AMOUNT = T.DecimalType(18, 2)


def postings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "postings")


def with_code(df: DataFrame) -> DataFrame:
    """Add ``code`` and ``booking_date``."""
    return df.withColumns({"code": normalise_code(F.col("calendar")),
                           "booking_date": D.utc_date(F.col("booking_ts"))})


def current(df: DataFrame, cols: list[str]) -> DataFrame:
    """The current row per posting (highest revision), restricted to ``cols``."""
    needed = list(dict.fromkeys(["posting_id", "revision", *cols]))
    return latest_per_key(df.select(*needed), ["posting_id"], "revision")


def tagged(df: DataFrame) -> DataFrame:
    """Add code, booking date and the calendar attributes of the booking day."""
    df = with_code(df)
    return tag_calendar(df, F.col("booking_date"), F.col("code"))


def current_tagged(spark: SparkSession, folder: str, cols: list[str]) -> DataFrame:
    """Current postings with a known code, tagged on their booking day."""
    cur = current(postings(spark, folder), ["calendar", "booking_ts", *cols])
    return tagged(cur).where(F.col("code").isNotNull())


def _sum_amount(c="amount"):
    return F.sum(c).cast(AMOUNT)


# --------------------------------------------------------------------- row-level

def postings_calendar_tagging(spark: SparkSession, folder: str) -> DataFrame:
    """Every postings row with the weekday and holiday attributes of its booking day."""
    df = tagged(postings(spark, folder).select("posting_id", "revision", "calendar", "booking_ts"))
    return df.select("posting_id", "revision", "code", "booking_date", "weekday", "is_weekend",
                     "is_holiday", "holiday_text", "day_type", "is_working_day")


def period_starts(spark: SparkSession, folder: str) -> DataFrame:
    """First day of this and the next month and year of every value date."""
    df = postings(spark, folder).select("posting_id", "revision", "value_date")
    return A.period_starts(df, F.col("value_date")).select(
        "posting_id", "revision", "value_date", "first_day_of_month", "first_day_of_next_month",
        "first_day_of_year", "first_day_of_next_year")


def hierarchy_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Half number and the six hierarchy ids of every posting's booking date."""
    df = postings(spark, folder).select("posting_id", "revision",
                                        D.utc_date(F.col("booking_ts")).alias("booking_date"))
    return A.hierarchy_ids(df, F.col("booking_date")).select(
        "posting_id", "revision", "booking_date", "half", "year_id", "half_id", "quarter_id",
        "month_id", "week_id", "day_id")


def next_working_value_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each current posting's value date rolled forward to a working day.

    The roll is looked up in a business-day calendar of the value dates' years
    (one broadcast hash join, sized before it is built).
    """
    cur = with_code(current(postings(spark, folder), ["calendar", "booking_ts", "value_date"]))
    years = years_present(postings(spark, folder), F.col("value_date"))
    cal = business_calendar(spark, years)
    out = join_business_calendar(cur, F.col("code"), F.col("value_date"), cal, years, ["next_working_day"])
    return out.select("posting_id", "code", "value_date", F.col("next_working_day").alias("adjusted_value_date")) \
        .withColumn("rolled", F.when(F.col("adjusted_value_date").isNotNull(),
                                     F.col("adjusted_value_date") != F.col("value_date")))


DUE_DAYS = 5


def due_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each current posting's due date, five working days after its booking day."""
    cur = with_code(current(postings(spark, folder), ["calendar", "booking_ts"]))
    years = years_present(postings(spark, folder), D.utc_date(F.col("booking_ts")))
    cal = business_calendar(spark, years, steps=DUE_DAYS)
    out = join_business_calendar(cur, F.col("code"), F.col("booking_date"), cal, years, ["plus_working_days"])
    return out.select("posting_id", "code", "booking_date", F.col("plus_working_days").alias("due_date"))


LAG_FIRST, LAG_LAST = dt.date(1900, 1, 1), dt.date(2099, 12, 31)


def value_date_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Working days from each current posting's booking day to its value date."""
    cur = with_code(current(postings(spark, folder), ["calendar", "booking_ts", "value_date"]))
    years = shared_holiday_years(spark, COUNTRIES)
    ok = F.col("value_date").between(F.lit(LAG_FIRST), F.lit(LAG_LAST)) & F.col("code").isNotNull()
    cur = cur.withColumn("_vd", F.when(ok, F.col("value_date")))
    cur = with_working_day_index(cur, "booking_date", "code", "_ib", years)
    cur = with_working_day_index(cur, "_vd", "code", "_iv", years)
    return cur.select("posting_id", "code", "booking_date", "value_date",
                      F.when(ok, F.col("_iv") - F.col("_ib")).alias("lag"))


def working_day_of_month(spark: SparkSession, folder: str) -> DataFrame:
    """Position of each current posting's booking day among its month's working days."""
    cur = with_code(current(postings(spark, folder), ["calendar", "booking_ts"]))
    cur = tag_calendar(cur, F.col("booking_date"), F.col("code"), only=["is_working_day"])
    years = shared_holiday_years(spark, COUNTRIES)
    cur = cur.withColumns({"_prev_end": F.date_sub(F.trunc("booking_date", "month"), 1),
                           "_end": F.last_day("booking_date")})
    cur = with_working_day_index(cur, "booking_date", "code", "_i", years)
    cur = with_working_day_index(cur, "_prev_end", "code", "_ip", years)
    cur = with_working_day_index(cur, "_end", "code", "_ie", years)
    works = F.coalesce(F.col("is_working_day"), F.lit(False))
    return cur.select("posting_id", "code", "booking_date",
                      F.when(works, F.col("_i") - F.col("_ip")).alias("wd_of_month"),
                      F.when(works, F.col("_ie") - F.col("_i") + 1).alias("wd_to_month_end"))


# ------------------------------------------------------------------ aggregations

def postings_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Current postings, amount and accounts per code, quarter and day type."""
    cur = current_tagged(spark, folder, ["account_id", "amount"])
    return (cur.groupBy("code", D.quarter_id(F.col("booking_date")).alias("quarter_id"), "day_type")
            .agg(F.count(F.lit(1)).alias("postings"), _sum_amount().alias("amount"),
                 F.count_distinct("account_id").alias("accounts")))


def calendar_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """How many value dates fall before, inside or after the calendar, or are null."""
    v = F.col("value_date")
    reason = (F.when(v.isNull(), F.lit("null")).when(v < F.lit(SERIES_FIRST), F.lit("before"))
              .when(v > F.lit(SERIES_LAST), F.lit("after")).otherwise(F.lit("inside")))
    return (postings(spark, folder).select(reason.alias("reason"), v)
            .groupBy("reason").agg(F.count(F.lit(1)).alias("rows"), F.min(v).alias("min_date"),
                                   F.max(v).alias("max_date")))


def series_days(spark: SparkSession) -> DataFrame:
    """Every (code, date) of the reporting range with its day type (bounded table)."""
    n = (SERIES_LAST - SERIES_FIRST).days + 1
    spine = spark.range(0, n).select(F.date_add(F.lit(SERIES_FIRST), F.col("id").cast("int")).alias("date"))
    return country_days(spine).withColumnRenamed("country", "code")


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Current postings per code and booking date: count and exact amount."""
    cur = with_code(current(postings(spark, folder), ["calendar", "booking_ts", "amount"]))
    return (cur.where(F.col("code").isNotNull()).groupBy("code", F.col("booking_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("postings"), _sum_amount().alias("amount")))


def dense_daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free daily current-posting counts and amounts per code, zero days included."""
    days = series_days(spark)
    totals = daily_totals(spark, folder)
    out = days.join(totals, ["code", "date"], "left")
    return out.select("code", "date", "day_type",
                      F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
                      F.coalesce("amount", F.lit(0).cast(AMOUNT)).cast(AMOUNT).alias("amount"),
                      "is_holiday")


def dense_daily_series_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free daily series of current postings per code, with each day's type."""
    return dense_daily_series(spark, folder).drop("is_holiday")


def rollup_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Current posting counts and amounts by year, quarter and month with subtotals."""
    cur = current(postings(spark, folder), ["booking_ts", "amount"]).withColumn(
        "booking_date", D.utc_date(F.col("booking_ts")))
    return rollup_by_period(cur, F.col("booking_date"),
                            [F.count(F.lit(1)).alias("postings"), _sum_amount().alias("amount")])


def rollup_six_levels(spark: SparkSession, folder: str, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    """Current posting counts and amounts of every period of the chosen hierarchy levels, with its parent's id.

    Postings are totalled by day first, so only one row per day is spread over the levels.
    """
    days = current(postings(spark, folder), ["booking_ts", "amount"]).groupBy(
        D.utc_date(F.col("booking_ts")).alias("date")).agg(F.count(F.lit(1)).alias("postings"), _sum_amount().alias("amount"))
    rows = days.select("postings", "amount", F.inline(level_entries(F.col("date")))).where(F.col("level").isin(*levels))
    return rows.groupBy("level", "id", "name", "parent_id").agg(F.sum("postings").alias("postings"), _sum_amount().alias("amount"))


def value_date_working_days(spark: SparkSession, folder: str) -> DataFrame:
    """Working days between the value date and the sending date of every posting row, in its own country."""
    rows = postings(spark, folder).select("posting_id", "revision", "calendar", "value_date", "sent_at")
    return working_days_between(rows, "value_date", "sent_at", "calendar").select(
        "posting_id", "revision", normalise_code(F.col("calendar")).alias("code"), F.col("value_date").alias("from_date"),
        D.utc_date(F.col("sent_at")).alias("to_date"), "working_days")


def _posting_years(spark: SparkSession, folder: str) -> DataFrame:
    df = postings(spark, folder)
    return year_bounds(df, D.utc_date(F.col("booking_ts")))


def booking_year_days(spark: SparkSession, folder: str) -> DataFrame:
    """Both countries' calendars over the whole years the booking dates touch."""
    return country_days(whole_years_spine(_posting_years(spark, folder)))


def working_days_per_period(spark: SparkSession, folder: str) -> DataFrame:
    """Days, weekend days, holidays and working days per country and month."""
    months = month_working_days(booking_year_days(spark, folder))
    return months.select("country", "month_id", "days", "weekend_days", "holidays", "working_days")


def first_last_working_day(spark: SparkSession, folder: str) -> DataFrame:
    """First and last working day and the working-day count of every month."""
    months = month_working_days(booking_year_days(spark, folder))
    return months.select("country", "month_id", nth_working_day(F.col("working_dates"), 1).alias("first_working_day"),
                         nth_working_day(F.col("working_dates"), -1).alias("last_working_day"),
                         "working_days")


def month_end_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Current postings booked on each month's last working day, per code."""
    cur = current_tagged(spark, folder, ["amount"]).withColumn("month_id", D.month_id(F.col("booking_date")))
    months = month_working_days(booking_year_days(spark, folder)).select(
        F.col("country").alias("code"), "month_id",
        nth_working_day(F.col("working_dates"), -1).alias("last_working_day"))
    j = cur.join(F.broadcast(months), ["code", "month_id"], "left")
    on_last = F.col("booking_date") == F.col("last_working_day")
    agg = j.groupBy("code", "month_id").agg(
        F.max(F.when(on_last, F.col("last_working_day"))).alias("last_working_day"),
        F.count_if(on_last).alias("postings"),
        F.sum(F.when(on_last, F.col("amount"))).cast(AMOUNT).alias("amount"),
        F.count(F.lit(1)).alias("_all"))
    return agg.where(F.col("postings") > 0).select(
        "code", "month_id", "last_working_day", "postings", "amount",
        (F.col("postings") / F.col("_all")).cast("double").alias("share"))


def _monthly_series(spark: SparkSession, folder: str) -> DataFrame:
    series = dense_daily_series(spark, folder)
    return (series.groupBy("code", D.month_id(F.col("date")).alias("month_id"))
            .agg(F.sum("postings").alias("postings"), _sum_amount().alias("amount"),
                 F.count_if(F.col("day_type") == "working").cast("int").alias("working_days")))


def amount_per_working_day(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly current amount and count divided by the month's working days."""
    m = _monthly_series(spark, folder)
    return m.select("code", "month_id", "postings", "amount", "working_days",
                    (F.col("postings") / F.col("working_days")).cast("double").alias("postings_per_working_day"),
                    (F.col("amount").cast("double") / F.col("working_days")).alias("amount_per_working_day"))


def year_over_year_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly amount per working day against the same month a year before."""
    m = _monthly_series(spark, folder).withColumn("_ym", F.col("month_id").cast("int"))
    prev = m.select("code", (F.col("_ym") + 100).alias("_ym"), F.col("amount").alias("prev_amount"),
                    F.col("working_days").alias("prev_working_days"))
    j = m.join(prev, ["code", "_ym"], "inner")
    growth = F.when(F.col("prev_amount") != 0,
                    (F.col("amount").cast("double") / F.col("working_days"))
                    / (F.col("prev_amount").cast("double") / F.col("prev_working_days")) - 1)
    return j.select("code", "month_id", "amount", "working_days", "prev_amount", "prev_working_days",
                    growth.alias("growth"))


def holiday_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily postings on holidays and weekends relative to working days."""
    s = dense_daily_series(spark, folder)
    t = F.col("day_type")
    agg = s.groupBy("code", F.year("date").alias("year")).agg(
        F.count_if(t == "holiday").cast("int").alias("holiday_days"),
        F.count_if(t == "weekend").cast("int").alias("weekend_days"),
        F.count_if(t == "working").cast("int").alias("working_days"),
        F.avg(F.when(t == "holiday", F.col("postings"))).alias("_h"),
        F.avg(F.when(t == "weekend", F.col("postings"))).alias("_w"),
        F.avg(F.when(t == "working", F.col("postings"))).alias("_k"))

    def lift(c):
        return F.when(F.col("_k") != 0, F.col(c) / F.col("_k"))

    return agg.select("code", "year", "holiday_days", "weekend_days", "working_days",
                      lift("_h").alias("holiday_lift"), lift("_w").alias("weekend_lift"))


def period_to_date_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running month-, quarter- and year-to-date current amounts per code and day.

    The windows partition by code and year (at most 366 rows each).
    """
    s = dense_daily_series(spark, folder).withColumns(
        {"_y": F.year("date"), "_q": F.quarter("date"), "_m": F.month("date")})
    upto = Window.unboundedPreceding, Window.currentRow
    w_y = Window.partitionBy("code", "_y").orderBy("date").rowsBetween(*upto)
    w_q = Window.partitionBy("code", "_y", "_q").orderBy("date").rowsBetween(*upto)
    w_m = Window.partitionBy("code", "_y", "_m").orderBy("date").rowsBetween(*upto)
    return s.select("code", "date", F.sum("amount").over(w_m).cast(AMOUNT).alias("mtd"),
                    F.sum("amount").over(w_q).cast(AMOUNT).alias("qtd"),
                    F.sum("amount").over(w_y).cast(AMOUNT).alias("ytd"))


def posting_delay_working_days(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of how many working days after booking each revision was sent."""
    df = with_code(postings(spark, folder).select("posting_id", "revision", "calendar", "booking_ts", "sent_at")
                   .dropDuplicates(["posting_id", "revision"]))
    df = df.where(F.col("code").isNotNull()).withColumn("_sent", D.utc_date(F.col("sent_at")))
    years = shared_holiday_years(spark, COUNTRIES)
    df = with_working_day_index(df, "booking_date", "code", "_ib", years)
    df = with_working_day_index(df, "_sent", "code", "_is", years)
    delay = F.greatest(F.col("_is") - F.col("_ib"), F.lit(0))
    bucket = (F.when(delay <= 2, delay.cast("string")).when(delay <= 5, F.lit("3-5"))
              .when(delay <= 20, F.lit("6-20")).otherwise(F.lit("21+")))
    counts = df.groupBy("code", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("code")
    return counts.withColumn("share", (F.col("rows") / F.sum("rows").over(w)).cast("double"))


def period_close_late_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Revisions per month that arrived after the month closed (third working
    day of the next month)."""
    df = with_code(postings(spark, folder).select("posting_id", "revision", "calendar", "booking_ts",
                                                  "sent_at", "amount")
                   .dropDuplicates(["posting_id", "revision"])).where(F.col("code").isNotNull())
    df = df.withColumns({"month_id": D.month_id(F.col("booking_date")),
                         "_next": D.month_id(F.add_months(F.trunc("booking_date", "month"), 1)),
                         "_sent": D.utc_date(F.col("sent_at"))})
    bounds = _posting_years(spark, folder).select("first_year", (F.col("last_year") + 1).alias("last_year"))
    months = month_working_days(country_days(whole_years_spine(bounds))).select(
        F.col("country").alias("code"), F.col("month_id").alias("_next"),
        nth_working_day(F.col("working_dates"), 3).alias("close_date"))
    j = df.join(F.broadcast(months), ["code", "_next"], "left")
    late = F.col("_sent") > F.col("close_date")
    return j.groupBy("code", "month_id").agg(
        F.first("close_date").alias("close_date"), F.count(F.lit(1)).alias("revisions"),
        F.count_if(late).alias("late_revisions"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0)).cast(AMOUNT).alias("late_amount"))


def period_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's total as first sent (revision 0) against after corrections.

    A posting that has no revision 0 is in neither total, but counts as corrected.
    """
    df = postings(spark, folder).select("posting_id", "revision", "calendar", "booking_ts", "amount")
    per_post = (with_code(df).groupBy("posting_id", "revision")
                .agg(F.first("code").alias("code"), F.first("booking_date").alias("booking_date"),
                     F.first("amount").alias("amount")))
    w = Window.partitionBy("posting_id")
    ranked = per_post.withColumns({"_top": F.max("revision").over(w), "_first": F.min("revision").over(w)})
    ranked = ranked.where(F.col("code").isNotNull()).withColumn("month_id", D.month_id(F.col("booking_date")))
    is_cur = F.col("revision") == F.col("_top")
    has_first = F.col("_first") == 0
    agg = ranked.groupBy("code", "month_id").agg(
        F.coalesce(F.sum(F.when(F.col("revision") == 0, F.col("amount"))), F.lit(0)).cast(AMOUNT)
        .alias("original_amount"),
        F.coalesce(F.sum(F.when(is_cur & has_first, F.col("amount"))), F.lit(0)).cast(AMOUNT).alias("current_amount"),
        F.count_if(is_cur & (F.col("revision") > 0)).alias("corrected"))
    return agg.select("code", "month_id", "original_amount", "current_amount",
                      (F.col("current_amount") - F.col("original_amount")).cast(AMOUNT).alias("delta"),
                      "corrected")


def account_day_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per account, code and day type: current postings, amount, first and last
    booking and share of the account's postings in that code."""
    cur = current_tagged(spark, folder, ["account_id", "amount"])
    agg = cur.groupBy("account_id", "code", "day_type").agg(
        F.count(F.lit(1)).alias("postings"), _sum_amount().alias("amount"),
        F.min("booking_ts").alias("first_booking"), F.max("booking_ts").alias("last_booking"))
    w = Window.partitionBy("account_id", "code")
    return agg.withColumn("share", (F.col("postings") / F.sum("postings").over(w)).cast("double"))


def posting_key_map(spark: SparkSession, folder: str) -> DataFrame:
    """Compact surrogate keys for posting ids, in id order, from 1 (no earlier map)."""
    ids = postings(spark, folder).select("posting_id")
    return assign_keys(ids, "posting_id", high_water=0, key_col="posting_key")


# ------------------------------------------------------------ approximate answers

def approx_distinct_accounts_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct accounts per code, year and day type by HyperLogLog++ (1% rsd)."""
    cur = current_tagged(spark, folder, ["account_id"])
    return cur.groupBy("code", F.year("booking_date").alias("year"), "day_type").agg(
        F.approx_count_distinct("account_id", 0.01).cast("double").alias("accounts_estimate"),
        F.count(F.lit(1)).alias("exact_postings"))


def approx_amount_quantiles_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile amounts per code and day type (GK sketch)."""
    cur = current_tagged(spark, folder, ["amount"])
    q = F.percentile_approx(F.col("amount"), [0.5, 0.9, 0.99], 10000)
    agg = cur.groupBy("code", "day_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("code", "day_type", "n", *[F.col("_q")[i].cast(AMOUNT).alias(n)
                                                  for i, n in enumerate(["p50", "p90", "p99"])])


HEAVY_SHARE = 0.01


def approx_heavy_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts holding more than 1% of a (code, day type) group's current postings.

    Counts per account are combined map-side, so the very large account is
    pre-aggregated in every task; group sizes are a six-row table, broadcast.
    """
    cur = current_tagged(spark, folder, ["account_id"])
    per_acct = cur.groupBy("code", "day_type", "account_id").agg(F.count(F.lit(1)).alias("_c"))
    # Counts per account are far fewer than postings; keep them once in the
    # shared folder so the group sizes and the filter read the same result.
    shared_dir(spark)
    per_acct = per_acct.checkpoint(eager=True)
    sizes = per_acct.groupBy("code", "day_type").agg(F.sum("_c").alias("_n"))
    j = per_acct.join(F.broadcast(sizes), ["code", "day_type"])
    return j.where(F.col("_c") > HEAVY_SHARE * F.col("_n")).select(
        "code", "day_type", "account_id", F.col("_c").cast("double").alias("count_estimate"),
        (F.col("_c") / F.col("_n")).cast("double").alias("share_estimate"))


# ------------------------------------------------------------ calendar model

TERMS = ["intercept", "mon", "tue", "wed", "thu", "fri", "sat", "holiday", "month_end"]


def model_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The daily series with the nine model features per code and date."""
    s = dense_daily_series(spark, folder)
    months = month_working_days(series_days(spark).withColumnRenamed("code", "country")).select(
        F.col("country").alias("code"), "month_id", nth_working_day(F.col("working_dates"), -1).alias("_lwd"))
    s = s.withColumn("month_id", D.month_id(F.col("date"))).join(F.broadcast(months), ["code", "month_id"], "left")
    dow = F.dayofweek("date")
    feats = {"intercept": F.lit(1.0)}
    for i, name in enumerate(["mon", "tue", "wed", "thu", "fri", "sat"], start=2):
        feats[name] = (dow == i).cast("double")
    feats["holiday"] = F.col("is_holiday").cast("double")
    feats["month_end"] = (F.col("date") == F.col("_lwd")).cast("double")
    return s.select("code", "date", "day_type", F.col("postings").cast("double").alias("y"),
                    *[v.alias(k) for k, v in feats.items()])


def fit_calendar_model(frame: DataFrame) -> DataFrame:
    """Least-squares coefficients per code from the normal equations.

    Spark aggregates the 45 cross products and 9 moments per code; only those
    (a 9 x 9 matrix per code) reach the driver, whatever the data size.
    """
    aggs = []
    for i, a in enumerate(TERMS):
        aggs.append(F.sum(F.col(a) * F.col("y")).alias(f"xy_{i}"))
        for j in range(i, len(TERMS)):
            aggs.append(F.sum(F.col(a) * F.col(TERMS[j])).alias(f"xx_{i}_{j}"))
    rows = frame.groupBy("code").agg(*aggs).collect()
    out = []
    for r in rows:
        k = len(TERMS)
        xtx = np.zeros((k, k))
        xty = np.zeros(k)
        for i in range(k):
            xty[i] = r[f"xy_{i}"]
            for j in range(i, k):
                xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"]
        beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
        out.extend((r["code"], t, float(b)) for t, b in zip(TERMS, beta))
    spark = frame.sparkSession
    return spark.createDataFrame(out, "code STRING, term STRING, coefficient DOUBLE")


def daily_volume_calendar_model(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of daily posting counts on weekday, holiday and month-end terms."""
    return fit_calendar_model(model_frame(spark, folder))


def _fitted(frame: DataFrame, coefs: DataFrame) -> DataFrame:
    wide = coefs.groupBy("code").pivot("term", TERMS).agg(F.first("coefficient"))
    wide = wide.select("code", *[F.col(t).alias("b_" + t) for t in TERMS])
    j = frame.join(F.broadcast(wide), "code")
    fitted = sum((F.col(t) * F.col("b_" + t) for t in TERMS[1:]), F.col("intercept") * F.col("b_intercept"))
    return j.withColumn("fitted", fitted)


def calendar_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose posting count departs from the model by more than three sigma."""
    frame = model_frame(spark, folder).cache()
    fitted = _fitted(frame, fit_calendar_model(frame)).withColumn("residual", F.col("y") - F.col("fitted"))
    sig = fitted.groupBy("code").agg(
        F.sqrt(F.sum(F.col("residual") ** 2) / (F.count(F.lit(1)) - len(TERMS))).alias("s"))
    j = fitted.join(F.broadcast(sig), "code")
    return j.where(F.abs("residual") > 3 * F.col("s")).select(
        "code", "date", F.col("y").cast("long").alias("postings"), "fitted", "residual",
        (F.col("residual") / F.col("s")).alias("z"))


def daily_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected daily posting counts per code for the year after the series,
    from the calendar model fitted on the past years."""
    frame = model_frame(spark, folder)
    coefs = fit_calendar_model(frame)
    year = SERIES_LAST.year + 1
    first, last = dt.date(year, 1, 1), dt.date(year, 12, 31)
    n = (last - first).days + 1
    spine = spark.range(0, n).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    days = country_days(spine).withColumnRenamed("country", "code")
    months = month_working_days(days.withColumnRenamed("code", "country")).select(
        F.col("country").alias("code"), "month_id", nth_working_day(F.col("working_dates"), -1).alias("_lwd"))
    days = days.withColumn("month_id", D.month_id(F.col("date"))).join(months, ["code", "month_id"], "left")
    dow = F.dayofweek("date")
    feats = {"intercept": F.lit(1.0)}
    for i, name in enumerate(["mon", "tue", "wed", "thu", "fri", "sat"], start=2):
        feats[name] = (dow == i).cast("double")
    feats["holiday"] = F.col("is_holiday").cast("double")
    feats["month_end"] = (F.col("date") == F.col("_lwd")).cast("double")
    future = days.select("code", "date", "day_type", *[v.alias(k) for k, v in feats.items()])
    return _fitted(future, coefs).select("code", "date", "day_type",
                                         F.greatest(F.col("fitted"), F.lit(0.0)).alias("forecast_postings"))


# DuckDB statements of the reports that need no holiday rules.
CALENDAR_COVERAGE_GAPS_SQL = """
SELECT reason, COUNT(*) AS rows, min(value_date) AS min_date, max(value_date) AS max_date FROM (
  SELECT value_date, CASE WHEN value_date IS NULL THEN 'null' WHEN value_date < DATE '2018-01-01' THEN 'before'
                          WHEN value_date > DATE '2025-12-31' THEN 'after' ELSE 'inside' END AS reason
  FROM postings) GROUP BY reason
"""

POSTING_KEY_MAP_SQL = """
SELECT posting_id, CAST(dense_rank() OVER (ORDER BY posting_id) AS BIGINT) AS posting_key
FROM (SELECT DISTINCT posting_id FROM postings)
"""

ROLLUP_BY_PERIOD_SQL = """
WITH cur AS (
  SELECT CAST(timezone('UTC', booking_ts) AS DATE) AS d, amount
  FROM (SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) AS rn FROM postings)
  WHERE rn = 1
), keyed AS (
  SELECT strftime(d, '%Y') AS year_id, strftime(d, '%Y') || '0' || CAST(quarter(d) AS VARCHAR) AS quarter_id,
         strftime(d, '%Y%m') AS month_id, amount FROM cur
)
SELECT CASE GROUPING(year_id, quarter_id, month_id) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'total' END AS grouping_level,
       year_id, quarter_id, month_id, COUNT(*) AS postings, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount
FROM keyed GROUP BY ROLLUP (year_id, quarter_id, month_id)
"""

ROLLUP_SIX_LEVELS_SQL = """
WITH cur AS (
  SELECT CAST(timezone('UTC', booking_ts) AS DATE) AS d, amount
  FROM (SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) AS rn FROM postings) WHERE rn = 1
), parts AS (
  SELECT amount, year(d) AS yr, strftime(d, '%Y') AS y, month(d) AS m, day(d) AS n, strftime(d, '%B') AS mon,
         strftime(d, '%Y0') || (month(d) + 5) // 6 AS h, strftime(d, '%Y0') || quarter(d) AS q, strftime(d, '%Y%m') AS ym,
         (dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS w, strftime(d, '%Y%m%d') AS day_id
  FROM cur
), periods AS (
  SELECT 'year' AS level, y AS id, y AS name, NULL AS parent_id, amount FROM parts
  UNION ALL SELECT 'half', h, 'H' || (m + 5) // 6 || ' ' || y, y, amount FROM parts
  UNION ALL SELECT 'quarter', q, 'Q' || (m + 2) // 3 || ' ' || y, h, amount FROM parts
  UNION ALL SELECT 'month', ym, mon || ' ' || y, q, amount FROM parts
  UNION ALL SELECT 'week', ym || lpad(CAST(w AS VARCHAR), 2, '0'), 'W' || w || ' ' || y, ym, amount FROM parts
  UNION ALL SELECT 'day', day_id, n || CASE WHEN n BETWEEN 10 AND 19 THEN 'th' WHEN n % 10 = 1 THEN 'st' WHEN n % 10 = 2 THEN 'nd'
                                            WHEN n % 10 = 3 THEN 'rd' ELSE 'th' END || ' ' || mon || ' ' || y,
                   ym || lpad(CAST(w AS VARCHAR), 2, '0'), amount FROM parts
)
SELECT level, id, name, parent_id, COUNT(*) AS postings, CAST(SUM(amount) AS DECIMAL(18,2)) AS amount FROM periods GROUP BY ALL
"""
