"""Date spines: one row per day, generated by Spark, never collected.

A spine is the skeleton of every calendar. Its size is set by its date range
(at most 3,652,059 days from year 1 to 9999), never by a fact table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


LAST_DAY = dt.date(9999, 12, 31)


def add_years(start: dt.date, years: int) -> dt.date:
    """``add_months(start, 12 * years)``: 29 February falls back to the 28th."""
    year = start.year + years
    if not 1 <= year <= 9999:
        raise ValueError(f"{years} years from {start} leave the calendar")
    try:
        return start.replace(year=year)
    except ValueError:
        return start.replace(year=year, day=28)


def range_end(start: dt.date, years: int) -> dt.date:
    """Last day of ``[start, add_months(start, 12 * years))``; checks the arguments."""
    if years is None or years < 1:
        raise ValueError("years must be at least 1")
    if start.year + years > 10000 or (start.year + years == 10000 and (start.month, start.day) > (1, 1)):
        raise ValueError("the range passes 9999-12-31")
    if start.year + years == 10000:
        return LAST_DAY
    return add_years(start, years) - dt.timedelta(days=1)


def date_spine(spark: SparkSession, start: dt.date, years: int, partitions: int | None = None) -> DataFrame:
    """One row per date in ``[start, start + years)``, column ``date``.

    Raises ValueError for ``years < 1`` or a range passing 9999-12-31, before
    anything runs.
    """
    last = range_end(start, years)
    n = (last - start).days + 1
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    return ids.select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def year_bounds(df: DataFrame, date_col: Column) -> DataFrame:
    """One row: the earliest and latest year of a date column (nulls ignored)."""
    return df.agg(F.min(F.year(date_col)).alias("first_year"), F.max(F.year(date_col)).alias("last_year"))


def whole_years_spine(bounds: DataFrame) -> DataFrame:
    """Every date of the whole years ``first_year`` .. ``last_year`` of ``bounds``.

    The single bounds row expands to at most 3.65 million dates; the result is
    spread over partitions so later projections run in parallel.
    """
    lo = F.make_date(F.col("first_year"), F.lit(1), F.lit(1))
    hi = F.make_date(F.col("last_year"), F.lit(12), F.lit(31))
    return (bounds.where(F.col("first_year").isNotNull())
            .select(F.explode(F.sequence(lo, hi)).alias("date"), lo.alias("lo"), hi.alias("hi")))


def spread_days(ranges: DataFrame, first_col: str, last_col: str, partitions: int | None = None) -> DataFrame:
    """Every date of each row's ``[first_col, last_col]`` range, in column ``date``.

    Ranges are first cut into calendar years and those (few) year rows are
    spread over partitions, so a long range is generated by many tasks instead
    of one. Other columns of ``ranges`` are kept.
    """
    first, last = F.col(first_col), F.col(last_col)
    years = ranges.withColumn("_sy", F.explode(F.sequence(F.year(first), F.year(last))))
    n = partitions or int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    years = years.repartition(n)
    lo = F.greatest(first, F.make_date(F.col("_sy"), F.lit(1), F.lit(1)))
    hi = F.least(last, F.make_date(F.col("_sy"), F.lit(12), F.lit(31)))
    return years.withColumn("date", F.explode(F.sequence(lo, hi))).drop("_sy")
