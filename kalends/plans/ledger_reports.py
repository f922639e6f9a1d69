"""Ledger statements: balances by month, cash by settlement date, and months that never change once closed.

Postings are summed by day or month before any calendar is looked up, so calendar work grows with the days of the feed,
not with its rows, and a very large account is reduced map-side.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.functions.holidays import COUNTRIES
from kalends.functions.workdays import add_common_working_days, shared_holiday_years, with_working_day_index
from kalends.operators.facts import BLANKS, latest_per_key, normalise_code
from kalends.session import work_path
from kalends.sources.tables import read_table

SETTLEMENT_DAYS = 2
#: A month is closed at the end of this working day of the next one.
CLOSING_DAY = 3


def money(c: Column) -> Column:
    """An exact sum as an amount, 0.00 where there is nothing to sum."""
    return F.coalesce(c, F.lit(0)).cast("decimal(18,2)")


def _current(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The highest revision of every posting with its booking date and tidied currency."""
    feed = read_table(spark, folder, "postings").select("posting_id", "revision", "booking_ts", "currency", "amount", *columns)
    return latest_per_key(feed, ["posting_id"], "revision").select(
        *columns, "amount", D.utc_date(F.col("booking_ts")).alias("booking_date"),
        F.upper(F.btrim("currency", F.lit(BLANKS))).alias("currency"))


def settlement_positions(spark: SparkSession, folder: str, days: int = SETTLEMENT_DAYS) -> DataFrame:
    """Cash flows and the running position of each currency by settlement date.

    A posting settles ``days`` days after booking, counting only those on which both countries work.
    """
    amount = F.col("amount")
    booked = _current(spark, folder).groupBy("currency", "booking_date").agg(
        F.count("*").alias("postings"), F.sum(F.when(amount > 0, amount)).alias("inflow"),
        F.sum(F.when(amount < 0, amount)).alias("outflow"))
    settled = booked.groupBy("currency", add_common_working_days(F.col("booking_date"), days, COUNTRIES).alias("settlement_date")) \
        .agg(F.sum("postings").alias("postings"), money(F.sum("inflow")).alias("inflow"), money(F.sum("outflow")).alias("outflow"))
    so_far = Window.partitionBy("currency").orderBy("settlement_date").rowsBetween(Window.unboundedPreceding, 0)
    return settled.withColumn("position", money(F.sum(F.col("inflow") + F.col("outflow")).over(so_far)))


def account_month_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statements of every account and currency, from its first posting to the feed's last month.

    An amount counts towards the average from its booking day to the month's end, so no daily rows are needed. Months
    without postings are filled in after the last one before them.
    """
    upto = read_table(spark, folder, "postings").agg(F.max(D.utc_date(F.col("booking_ts")))).first()[0]
    rows = _current(spark, folder, "account_id").withColumn("month", F.trunc("booking_date", "month"))
    held = F.datediff(F.last_day("booking_date"), "booking_date") + 1
    months = rows.groupBy("account_id", "currency", "month").agg(
        F.count("*").alias("postings"), F.sum("amount").alias("turnover"), F.sum(F.col("amount") * held).alias("held"))
    order = Window.partitionBy("account_id", "currency").orderBy("month")
    months = months.withColumns({
        "closing": money(F.sum("turnover").over(order.rowsBetween(Window.unboundedPreceding, 0))),
        "until": F.coalesce(F.add_months(F.lead("month").over(order), -1), F.trunc(F.lit(upto).cast("date"), "month"))})
    filled = months.select("*", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("shown"))
    active, length = F.col("shown") == F.col("month"), F.dayofmonth(F.last_day("shown"))
    filled = filled.withColumns({"turnover": money(F.when(active, F.col("turnover"))),
                                 "held": F.when(active, F.col("held")).otherwise(0)})
    opening = F.col("closing") - F.col("turnover")
    return filled.select(
        "account_id", "currency", D.month_id(F.col("shown")).alias("month_id"),
        F.when(active, F.col("postings")).otherwise(0).alias("postings"), money(opening).alias("opening"), "turnover", "closing",
        ((opening * length + F.col("held")).cast("double") / length).alias("average_balance"))


def ledger_entries(feed: DataFrame) -> DataFrame:
    """What each revision adds to the ledger when it arrives: ``code, month, sent, amount``.

    A revision counts if it is higher than all that were sent before it; a resend never is. It enters its own amount and
    takes back that of the revision it replaces, each in the calendar and month of the row that the amount comes from.
    """
    row = F.struct(normalise_code(F.col("calendar")).alias("code"),
                   F.trunc(D.utc_date(F.col("booking_ts")), "month").alias("month"), "amount")
    order = Window.partitionBy("posting_id").orderBy("sent_at", "revision")
    rows = feed.select("posting_id", "revision", "sent_at", row.alias("new"))
    rows = rows.withColumn("_top", F.max("revision").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    counted = rows.where("_top IS NULL OR revision > _top").withColumn("old", F.lag("new").over(order))
    back = F.when(F.col("old").isNotNull(), F.struct("old.code", "old.month", (-F.col("old.amount")).alias("amount")))
    entries = counted.select(D.utc_date(F.col("sent_at")).alias("sent"), F.explode(F.array("new", back)).alias("e"))
    return entries.select("e.code", "e.month", "sent", "e.amount").where("code IS NOT NULL")


def charge_open_months(entries: DataFrame, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Total :func:`ledger_entries` by the first month, from their own on, that was still open on the day they were sent."""
    daily = entries.groupBy("code", "month", "sent").agg(F.sum("amount").alias("amount"))
    years = shared_holiday_years(entries.sparkSession, COUNTRIES)
    daily = daily.withColumns({"_first": F.trunc("sent", "month"), "_eve": F.date_sub("sent", 1)})
    daily = with_working_day_index(daily.withColumn("_start", F.date_sub("_first", 1)), "_eve", "code", "_worked", years)
    daily = with_working_day_index(daily, "_start", "code", "_before", years)
    # The month before stays open while fewer working days than closing_day have passed in this one.
    still_open = F.col("_worked") - F.col("_before") < closing_day
    charged = F.greatest("month", F.when(still_open, F.add_months("_first", -1)).otherwise(F.col("_first")))
    own = charged == F.col("month")
    return daily.groupBy("code", D.month_id(charged).alias("month_id")).agg(
        money(F.sum(F.when(own, F.col("amount")))).alias("own_amount"),
        money(F.sum(F.when(~own, F.col("amount")))).alias("prior_amount"), money(F.sum("amount")).alias("amount"))


def close_ledger_months(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back the ledger months of each calendar, every posting and correction charged to an open month."""
    months = charge_open_months(ledger_entries(read_table(spark, folder, "postings")))
    path = work_path(spark, "ledger_months", uuid.uuid4().hex)
    months.write.parquet(path)
    return spark.read.schema(months.schema).parquet(path)


# DuckDB statement of the monthly statements, from a balance for every single day.
ACCOUNT_MONTH_BALANCES_SQL = """
WITH cur AS (
  SELECT account_id, upper(trim(currency, ' ' || chr(9) || chr(10) || chr(13))) AS currency, amount,
         CAST(timezone('UTC', booking_ts) AS DATE) AS d
  FROM postings QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY revision DESC) = 1
), span AS (
  SELECT account_id, currency, date_trunc('month', min(d)) AS a,
         (SELECT last_day(max(CAST(timezone('UTC', booking_ts) AS DATE))) FROM postings) AS b
  FROM cur GROUP BY ALL
), days AS (
  SELECT account_id, currency, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS d FROM span
), daily AS (
  SELECT days.account_id, days.currency, days.d, count(amount) AS n, coalesce(sum(amount), 0) AS amount
  FROM days LEFT JOIN cur ON cur.account_id = days.account_id AND cur.d = days.d
    AND cur.currency IS NOT DISTINCT FROM days.currency
  GROUP BY ALL
), balances AS (
  SELECT *, sum(amount) OVER (PARTITION BY account_id, currency ORDER BY d) AS balance FROM daily
)
SELECT account_id, currency, strftime(d, '%Y%m') AS month_id, CAST(sum(n) AS BIGINT), CAST(arg_max(balance, d) - sum(amount) AS DECIMAL(18,2)),
       CAST(sum(amount) AS DECIMAL(18,2)), CAST(arg_max(balance, d) AS DECIMAL(18,2)), CAST(sum(balance) AS DOUBLE) / count(*)
FROM balances GROUP BY ALL
"""
