"""Calendar reports over orders, line items and events.

Orders and line items carry ``TIMESTAMP_NTZ`` dates, read as the stored
wall-clock date. The calendar these reports use is the US
calendar of 1995-01-01 for seven years, clipped to that range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.functions.holidays import holiday_text
from kalends.functions.workdays import shared_holiday_years, with_working_day_index
from kalends.operators import attributes as A
from kalends.operators.dimension import date_dimension
from kalends.operators.facts import enrich_with_calendar, tag_calendar
from kalends.operators.holiday_tables import holiday_table
from kalends.operators.spine import range_end
from kalends.session import shared_dir
from kalends.sources.tables import read_table

TRADE_START = dt.date(1995, 1, 1)
TRADE_YEARS = 7
TRADE_COUNTRY = "USA"
#: Most named days that can follow each other a week apart; Christmas and New Year Day do.
MAX_NAMED_WEEKS = 5


def _trade_dates() -> tuple[dt.date, dt.date]:
    return TRADE_START, range_end(TRADE_START, TRADE_YEARS)


def _trade_bounds():
    last = range_end(TRADE_START, TRADE_YEARS)
    return F.lit(TRADE_START), F.lit(last)


def _order_day(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_date", D.calendar_date(orders, "o_orderdate"))


# Revenue per quarter and US day type, written for DuckDB over the orders table.
ORDERS_DAY_TYPE_BY_QUARTER_SQL = """
WITH o AS (
  SELECT CAST(o_orderdate AS DATE) AS d, CAST(o_totalprice AS DECIMAL(18,2)) AS price,
         CAST(o_orderdate AS DATE) BETWEEN DATE '1995-01-01' AND DATE '2001-12-31' AS ok
  FROM orders
), y AS (
  SELECT r.range AS y, r.range % 19 AS a, r.range // 100 AS b, r.range % 100 AS c FROM range(1995, 2002) r
), hh AS (
  SELECT y, a, b, c, (19 * a + b - b // 4 - (8 * b + 13) // 25 + 15) % 30 AS h FROM y
), ll AS (
  SELECT y, a, h, (32 + 2 * (b % 4) + 2 * (c // 4) - h - c % 4) % 7 AS l FROM hh
), easter AS (
  SELECT y, make_date(CAST(y AS INTEGER), 3, 22) + CAST(h + l - 7 * ((a + 11 * h + 22 * l) // 451) AS INTEGER) AS e
  FROM ll
), easter_days AS (
  SELECT e AS d FROM easter UNION ALL SELECT e - 2 FROM easter UNION ALL SELECT e + 1 FROM easter
), tagged AS (
  SELECT o.*, CASE
    WHEN ok IS NOT TRUE THEN NULL
    WHEN month(d) * 100 + day(d) IN (101, 704, 1111, 1225) THEN 'holiday'
    WHEN dayofweek(d) = 1 AND ((month(d) IN (1, 2) AND (day(d) - 1) // 7 = 2)
      OR (month(d) = 9 AND day(d) <= 7) OR (month(d) = 10 AND (day(d) - 1) // 7 = 1)
      OR (month(d) = 5 AND day(d) > 24)) THEN 'holiday'
    WHEN dayofweek(d) = 4 AND month(d) = 11 AND (day(d) - 1) // 7 = 3 THEN 'holiday'
    WHEN d IN (SELECT d FROM easter_days) THEN 'holiday'
    WHEN dayofweek(d) IN (0, 6) THEN 'weekend'
    ELSE 'working' END AS day_type
  FROM o
)
SELECT CASE WHEN ok IS TRUE THEN CAST(year(d) AS VARCHAR) || '0' || CAST(quarter(d) AS VARCHAR) END AS quarter_id,
       day_type, COUNT(*) AS orders, CAST(SUM(price) AS DECIMAL(18,2)) AS revenue
FROM tagged GROUP BY 1, 2
"""


def orders_day_type_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per quarter on US holidays, weekends and working days.

    The day type comes from closed-form calendar expressions evaluated on each
    order (no dimension join); orders outside 1995-2001 form a null group.
    The plan is one scan of two columns, a projection, and a partial plus
    final aggregation with a single small shuffle.
    """
    orders = read_table(spark, folder, "orders")
    lo, hi = _trade_bounds()
    d = D.calendar_date(orders, "o_orderdate")
    days = orders.select(d.alias("_d"), F.col("o_totalprice").cast("decimal(18,2)").alias("price"))
    tagged = tag_calendar(days, F.col("_d"), TRADE_COUNTRY, bounds=_trade_dates(), only=["day_type"])
    inside = (F.col("_d") >= lo) & (F.col("_d") <= hi)
    keyed = tagged.select(F.when(inside, D.quarter_id(F.col("_d"))).alias("quarter_id"), "day_type", "price")
    return keyed.groupBy("quarter_id", "day_type").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").cast("decimal(18,2)").alias("revenue"))


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Day, month, quarter, year and day of year of every order date."""
    orders = _order_day(read_table(spark, folder, "orders"))
    return A.date_parts(orders, F.col("order_date")).select(
        "o_orderkey", "order_date", "day", "month", "quarter", "year", "day_of_year")


def week_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Sunday-start and ISO week of year of every order date."""
    orders = _order_day(read_table(spark, folder, "orders"))
    return A.week_numbers(orders, F.col("order_date")).select(
        "o_orderkey", "order_date", "week_of_year", "iso_week_of_year")


def calendar_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal suffix, month and quarter names and short labels of every order."""
    orders = _order_day(read_table(spark, folder, "orders"))
    return A.calendar_labels(orders, F.col("order_date")).select(
        "o_orderkey", "day_suffix", "month_name", "quarter_name", "mmyyyy", "month_year")


def weekday_occurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrence of each order date's weekday from the start and end of its month."""
    orders = _order_day(read_table(spark, folder, "orders"))
    return A.weekday_occurrence(orders, F.col("order_date")).select(
        "o_orderkey", "order_date", "dow_in_month", "last_dow_in_month")


def week_of_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sunday-start week of the month of every order date."""
    orders = _order_day(read_table(spark, folder, "orders"))
    return A.week_of_month(orders, F.col("order_date")).select("o_orderkey", "order_date", "week_of_month")


PERIOD_BOUNDS = (dt.date(1995, 3, 15), dt.date(2001, 6, 30))


def period_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter start and month, quarter and year ends of each order, clipped."""
    orders = _order_day(read_table(spark, folder, "orders"))
    return A.period_bounds(orders, F.col("order_date"), PERIOD_BOUNDS).select(
        "o_orderkey", "order_date", "last_day_of_month", "first_day_of_quarter",
        "last_day_of_quarter", "last_day_of_year")


def weekday_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Weekday number, name and weekend flag of every event."""
    events = read_table(spark, folder, "events")
    return A.weekday_attributes(events, "ts").select("event_id", "ts", "weekday", "weekday_name", "is_weekend")


def enrich_lineitems(spark: SparkSession, folder: str) -> DataFrame:
    """Every line item with the US calendar attributes of its ship date.

    The dimension (2,557 days) is broadcast; line items are never shuffled.
    """
    lines = read_table(spark, folder, "lineitem")
    dim = date_dimension(spark, TRADE_START, TRADE_YEARS, TRADE_COUNTRY, clip=True)
    dim = dim.select("date", "weekday", "weekday_name", "is_weekend", "is_holiday", "holiday_text",
                     D.quarter_id(F.col("date")).alias("quarter_id"), D.month_id(F.col("date")).alias("month_id"))
    lines = lines.select("l_orderkey", "l_linenumber", D.calendar_date(lines, "l_shipdate").alias("ship_date"))
    return enrich_with_calendar(lines, F.col("ship_date"), dim,
                                ["weekday", "weekday_name", "is_weekend", "is_holiday", "holiday_text",
                                 "quarter_id", "month_id"])


def lineitem_ship_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Line items and net revenue per year and US day type of the ship date.

    Lines are totalled per day of the calendar first, so each day is tagged once and not each line.
    """
    lines = read_table(spark, folder, "lineitem")
    lo, hi = _trade_bounds()
    d = D.calendar_date(lines, "l_shipdate")
    days = lines.select(F.when((d >= lo) & (d <= hi), d).alias("_d"),
                        (F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("net"))
    totals = days.groupBy("_d").agg(F.count(F.lit(1)).alias("lines"), F.sum("net").alias("net"))
    tagged = tag_calendar(totals, F.col("_d"), TRADE_COUNTRY, bounds=_trade_dates(), only=["day_type"])
    return tagged.groupBy(F.year("_d").alias("year"), "day_type").agg(F.sum("lines").alias("lines"),
                                                                      F.sum("net").alias("net_revenue"))


def order_to_ship_working_days(spark: SparkSession, folder: str) -> DataFrame:
    """US working days between each line item's order date and ship date.

    Working days are counted with a closed-form index (weekdays minus weekday
    holidays) and a fixed-size per-year holiday table that is broadcast; the
    line-to-order join is the only shuffle.
    """
    lines = read_table(spark, folder, "lineitem")
    orders = read_table(spark, folder, "orders")
    joined = (lines.select("l_orderkey", "l_linenumber", D.calendar_date(lines, "l_shipdate").alias("ship_date"))
              .join(orders.select(F.col("o_orderkey").alias("l_orderkey"),
                                  D.calendar_date(orders, "o_orderdate").alias("order_date")),
                    "l_orderkey", "inner")
              .withColumn("_c", F.lit(TRADE_COUNTRY)))
    years = shared_holiday_years(spark, (TRADE_COUNTRY,))
    joined = with_working_day_index(joined, "order_date", "_c", "_io", years)
    joined = with_working_day_index(joined, "ship_date", "_c", "_is", years)
    return joined.select("l_orderkey", "l_linenumber", "order_date", "ship_date",
                         F.datediff("ship_date", "order_date").alias("calendar_days"),
                         (F.col("_is") - F.col("_io")).alias("working_days"))


def comparable_dates(days: DataFrame, date: str, country: str = TRADE_COUNTRY) -> DataFrame:
    """Add ``comparable_date`` to a table of distinct dates: the day a year before that trade is best compared with.

    A named day has the day of that name in the calendar year before. Any other has the same weekday 52 weeks earlier,
    moved back by whole weeks while that is a named day.
    """
    rows = tag_calendar(days, F.col(date), country, only=["holiday_text"])
    years = rows.where("holiday_text IS NOT NULL").select((F.year(date) - 1).alias("year")).distinct()
    named = holiday_table(years, countries=(country,)).select(
        F.col("holiday_text").alias("_name"), (F.year("date") + 1).alias("_year"), F.col("date").alias("_named"))
    weeks = F.array(*[F.date_sub(date, 364 + 7 * k) for k in range(MAX_NAMED_WEEKS + 1)])
    plain = F.try_element_at(F.filter(weeks, lambda d: holiday_text(d, country).isNull()), F.lit(1))
    # At most 9,999 years of the country's rules.
    joined = rows.join(F.broadcast(named), (F.col("holiday_text") == F.col("_name")) & (F.year(date) == F.col("_year")), "left")
    return joined.withColumn("comparable_date", F.when(F.col("holiday_text").isNull(), plain).otherwise(F.col("_named"))) \
        .drop("holiday_text", "_name", "_year", "_named")


def comparable_day_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue of each day beside those of its comparable day a year before."""
    orders = _order_day(read_table(spark, folder, "orders").select("o_orderdate", "o_totalprice"))
    shared_dir(spark)
    days = orders.where("order_date IS NOT NULL").groupBy("order_date").agg(
        F.count("*").alias("orders"), F.sum("o_totalprice").alias("revenue")).checkpoint()
    before = days.select(F.col("order_date").alias("comparable_date"), F.col("orders").alias("previous_orders"),
                         F.col("revenue").alias("previous_revenue"))
    ratio = F.when(F.col("previous_revenue") != 0, F.col("revenue") / F.col("previous_revenue"))
    return comparable_dates(days, "order_date").join(before, "comparable_date", "left").select(
        "order_date", "comparable_date", "orders", "revenue", F.coalesce("previous_orders", F.lit(0)).alias("previous_orders"),
        "previous_revenue", ratio.alias("ratio"))


def events_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    """Events, users and value per day under the Italian and the US calendar.

    Events are aggregated per day once, then each daily row is tagged for
    both countries with a generator, so the events table is read and shuffled once.
    """
    events = read_table(spark, folder, "events")
    daily = (events.select(D.calendar_date(events, "ts").alias("event_date"), "user_id", "value")
             .where(F.col("event_date").isNotNull())
             .groupBy("event_date")
             .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("users"),
                  F.sum("value").alias("value")))
    both = daily.select("*", F.explode(F.array(F.lit("ITA"), F.lit("USA"))).alias("country"))
    tagged = tag_calendar(both, F.col("event_date"), F.col("country"), only=["day_type"])
    return tagged.select("country", "event_date", "day_type", "events", "users", "value")


# DuckDB statements of the order, event and line attribute reports (dayofweek
# there counts Sunday as 0).
DATE_PARTS_SQL = """
SELECT o_orderkey, CAST(o_orderdate AS DATE) AS order_date, CAST(day(o_orderdate) AS INTEGER) AS day,
       CAST(month(o_orderdate) AS INTEGER) AS month, CAST(quarter(o_orderdate) AS INTEGER) AS quarter,
       CAST(year(o_orderdate) AS INTEGER) AS year, CAST(dayofyear(o_orderdate) AS INTEGER) AS day_of_year
FROM orders
"""

WEEK_NUMBERS_SQL = """
SELECT o_orderkey, CAST(o_orderdate AS DATE) AS order_date,
       CAST((dayofyear(o_orderdate) + dayofweek(date_trunc('year', o_orderdate)) - 1) // 7 + 1 AS INTEGER)
         AS week_of_year,
       CAST(weekofyear(o_orderdate) AS INTEGER) AS iso_week_of_year
FROM orders
"""

WEEKDAY_OCCURRENCE_SQL = """
SELECT o_orderkey, CAST(o_orderdate AS DATE) AS order_date,
       CAST((day(o_orderdate) - 1) // 7 + 1 AS INTEGER) AS dow_in_month,
       CAST((day(last_day(CAST(o_orderdate AS DATE))) - day(o_orderdate)) // 7 + 1 AS INTEGER) AS last_dow_in_month
FROM orders
"""

WEEK_OF_MONTH_SQL = """
SELECT o_orderkey, CAST(o_orderdate AS DATE) AS order_date,
       CAST((day(o_orderdate) - 1 + dayofweek(date_trunc('month', o_orderdate))) // 7 + 1 AS INTEGER) AS week_of_month
FROM orders
"""

PERIOD_BOUNDS_SQL = """
WITH o AS (
  SELECT o_orderkey, CAST(o_orderdate AS DATE) AS d,
         CAST(o_orderdate AS DATE) BETWEEN DATE '1995-03-15' AND DATE '2001-06-30' AS ok FROM orders
)
SELECT o_orderkey, d AS order_date,
       CASE WHEN ok THEN least(last_day(d), DATE '2001-06-30') END AS last_day_of_month,
       CASE WHEN ok THEN greatest(CAST(date_trunc('quarter', d) AS DATE), DATE '1995-03-15') END
         AS first_day_of_quarter,
       CASE WHEN ok THEN least(CAST(date_trunc('quarter', d) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE),
                               DATE '2001-06-30') END AS last_day_of_quarter,
       CASE WHEN ok THEN least(make_date(year(d), 12, 31), DATE '2001-06-30') END AS last_day_of_year
FROM o
"""

CALENDAR_LABELS_SQL = """
SELECT o_orderkey,
       CASE WHEN o_orderdate IS NULL THEN NULL
            WHEN day(o_orderdate) BETWEEN 10 AND 19 THEN 'th'
            WHEN day(o_orderdate) % 10 = 1 THEN 'st' WHEN day(o_orderdate) % 10 = 2 THEN 'nd'
            WHEN day(o_orderdate) % 10 = 3 THEN 'rd' ELSE 'th' END AS day_suffix,
       strftime(o_orderdate, '%B') AS month_name,
       CASE quarter(o_orderdate) WHEN 1 THEN 'First' WHEN 2 THEN 'Second' WHEN 3 THEN 'Third'
            WHEN 4 THEN 'Fourth' END AS quarter_name,
       strftime(o_orderdate, '%m%Y') AS mmyyyy, strftime(o_orderdate, '%b%Y') AS month_year
FROM orders
"""

WEEKDAY_ATTRIBUTES_SQL = """
SELECT event_id, ts, CAST(dayofweek(ts) + 1 AS INTEGER) AS weekday, strftime(ts, '%A') AS weekday_name,
       dayofweek(ts) IN (0, 6) AS is_weekend
FROM events
"""
