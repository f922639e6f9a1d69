"""Calendar tables per country: day types and working days by month.

They are built from a spine of whole years, so their size is set by the year
range and the number of countries (about 730 rows per country and year),
never by a fact table. That bound is what makes them safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.functions.holidays import BUILTIN_RULES, COUNTRIES, HolidayRule
from kalends.functions.workdays import shared_holiday_years, with_working_day_index
from kalends.operators.facts import normalise_code, tag_calendar


def country_days(spine: DataFrame, countries: tuple[str, ...] = COUNTRIES, date_col: str = "date",
                 rules: tuple[HolidayRule, ...] = BUILTIN_RULES) -> DataFrame:
    """Every spine date once per country, with weekday and holiday attributes."""
    both = spine.select(F.col(date_col).alias("date"),
                        F.explode(F.array(*[F.lit(c) for c in countries])).alias("country"))
    return tag_calendar(both, F.col("date"), F.col("country"), rules=rules)


def month_working_days(days: DataFrame) -> DataFrame:
    """Per country and month: day counts by type and the working-day list.

    ``working_dates`` holds the month's working days in order (at most 23), so
    the first, last or nth working day is an array lookup.
    """
    working = F.col("day_type") == "working"
    return (days.groupBy("country", D.month_id(F.col("date")).alias("month_id"))
            .agg(F.count(F.lit(1)).cast("int").alias("days"),
                 F.count_if(F.col("is_weekend")).cast("int").alias("weekend_days"),
                 F.count_if(F.col("is_holiday")).cast("int").alias("holidays"),
                 F.count_if(working).cast("int").alias("working_days"),
                 F.array_sort(F.collect_list(F.when(working, F.col("date")))).alias("working_dates")))


def nth_working_day(working_dates: Column, n: int) -> Column:
    """The nth (1-based; negative counts from the end) working day of a month."""
    return F.try_element_at(working_dates, F.lit(n))


# Largest business-day calendar (rows) joined to facts by broadcast; a larger
# one is joined with a shuffle instead.
BROADCAST_CALENDAR_ROWS = 2_000_000


def years_present(df: DataFrame, date_col: Column) -> list[int]:
    """Distinct years of a date column (at most 9999 values)."""
    return sorted(r[0] for r in df.select(F.year(date_col).alias("y")).where(F.col("y").isNotNull())
                  .distinct().collect())


def business_calendar(spark, years: list[int], countries: tuple[str, ...] = COUNTRIES, steps: int = 0,
                      rules: tuple[HolidayRule, ...] = BUILTIN_RULES) -> DataFrame:
    """Every date of the given years and the year after each, per country, with
    ``is_working``, ``next_working_day`` and, when ``steps > 0``,
    ``plus_working_days`` (the date ``steps`` working days later).

    Working days are numbered with a running count per country; only
    differences inside one contiguous stretch of years are used, and every
    lookup stays within a date's year and the next.
    """
    wanted = sorted({y for y in years} | {y + 1 for y in years if y < 9999})
    year_rows = spark.createDataFrame([(y,) for y in wanted], "year INT")
    spine = year_rows.select(F.explode(F.sequence(F.make_date("year", F.lit(1), F.lit(1)),
                                                  F.make_date("year", F.lit(12), F.lit(31)))).alias("date"))
    days = country_days(spine, countries, rules=rules)
    w = Window.partitionBy("country").orderBy("date")
    days = days.withColumn("_n", F.sum(F.col("is_working_day").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # From the last date back, each row adds one date to the minimum so far.
    ahead = Window.partitionBy("country").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = days.withColumn("next_working_day", F.min(F.when(F.col("is_working_day"), F.col("date"))).over(ahead))
    if steps > 0:
        working = days.where("is_working_day").select(F.col("country").alias("_c"), (F.col("_n") - steps).alias("_k"),
                                                       F.col("date").alias("plus_working_days"))
        days = days.join(working, (F.col("country") == F.col("_c")) & (F.col("_n") == F.col("_k")), "left") \
            .drop("_c", "_k")
    return days.drop("_n")


def join_business_calendar(facts: DataFrame, country: Column, day: Column, calendar: DataFrame,
                           years: list[int], columns: list[str]) -> DataFrame:
    """Left-join calendar columns to facts on (country, date).

    The calendar's size is known before it is built (days of its years times
    countries); below :data:`BROADCAST_CALENDAR_ROWS` it is broadcast and the
    facts are not shuffled, above it a shuffle join is used.
    """
    side = calendar.select(F.col("country").alias("_bc_country"), F.col("date").alias("_bc_date"), *columns)
    rows = 366 * 2 * len(years) * len(COUNTRIES)
    if rows <= BROADCAST_CALENDAR_ROWS:
        side = F.broadcast(side)
    joined = facts.join(side, (country == F.col("_bc_country")) & (day == F.col("_bc_date")), "left")
    return joined.drop("_bc_country", "_bc_date")


def working_days_between(df: DataFrame, first: str, last: str, country: str, out: str = "working_days") -> DataFrame:
    """Add ``out``: the working days after ``first`` up to and including ``last`` in each row's country.

    Both columns may be dates or timestamps. If ``first`` is the later one, the number is that of the swapped dates with
    a minus sign. It is null if a date is, or the country is neither ITA nor USA in any case and spacing.
    """
    years = shared_holiday_years(df.sparkSession, COUNTRIES)
    rows = df.withColumns({"_first": D.calendar_date(df, first), "_last": D.calendar_date(df, last),
                           "_country": normalise_code(F.col(country))})
    rows = with_working_day_index(rows, "_first", "_country", "_upto_first", years)
    rows = with_working_day_index(rows, "_last", "_country", "_upto_last", years)
    days = (F.col("_upto_last") - F.col("_upto_first")).cast("int")
    return rows.withColumn(out, days).drop("_first", "_last", "_country", "_upto_first", "_upto_last")
