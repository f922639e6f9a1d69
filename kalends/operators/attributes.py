"""Projections that add calendar attributes to any table with a date column.

None of them shuffles: each is a ``select`` of built-in expressions, so they
work on fact tables of any size and on streaming DataFrames. A null date gives
null attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kalends.functions import dates as D


def _date(df: DataFrame, col: str | Column) -> Column:
    return D.calendar_date(df, col) if isinstance(col, str) else col


def date_parts(df: DataFrame, col: str | Column) -> DataFrame:
    """Add ``day``, ``month``, ``quarter``, ``year`` and ``day_of_year``."""
    d = _date(df, col)
    return df.withColumns({
        "day": F.dayofmonth(d), "month": F.month(d), "quarter": F.quarter(d),
        "year": F.year(d), "day_of_year": F.dayofyear(d),
    })


def week_numbers(df: DataFrame, col: str | Column) -> DataFrame:
    """Add the Sunday-start ``week_of_year`` and the ISO ``iso_week_of_year``."""
    d = _date(df, col)
    return df.withColumns({"week_of_year": D.week_of_year(d), "iso_week_of_year": D.iso_week_of_year(d)})


def weekday_attributes(df: DataFrame, col: str | Column) -> DataFrame:
    """Add ``weekday`` (1 = Sunday), ``weekday_name`` and ``is_weekend``."""
    d = _date(df, col)
    return df.withColumns({"weekday": D.weekday(d), "weekday_name": D.weekday_name(d),
                           "is_weekend": D.is_weekend(d)})


def calendar_labels(df: DataFrame, col: str | Column) -> DataFrame:
    """Add ``day_suffix``, ``month_name``, ``quarter_name``, ``mmyyyy``, ``month_year``."""
    d = _date(df, col)
    return df.withColumns({
        "day_suffix": D.day_suffix(d), "month_name": D.month_name(d),
        "quarter_name": D.quarter_name(d), "mmyyyy": D.mmyyyy(d), "month_year": D.month_year(d),
    })


def period_starts(df: DataFrame, col: str | Column) -> DataFrame:
    """Add the first day of this and the next month and year (null past 9999)."""
    d = _date(df, col)
    ms, ys = F.trunc(d, "month"), F.trunc(d, "year")
    return df.withColumns({
        "first_day_of_month": ms, "first_day_of_next_month": D.safe_add_months(ms, 1),
        "first_day_of_year": ys, "first_day_of_next_year": D.safe_add_months(ys, 12),
    })


def hierarchy_ids(df: DataFrame, col: str | Column) -> DataFrame:
    """Add ``half`` and the year, half, quarter, month, week and day ids."""
    d = _date(df, col)
    return df.withColumns({
        "half": D.half_of_year(d), "year_id": D.year_id(d), "half_id": D.half_id(d),
        "quarter_id": D.quarter_id(d), "month_id": D.month_id(d), "week_id": D.week_id(d),
        "day_id": D.day_id(d),
    })


def _bounded(d: Column, bounds) -> tuple[Column | None, Column | None, Column]:
    if bounds is None:
        return None, None, F.lit(True)
    lo, hi = (F.lit(b).cast("date") if not isinstance(b, Column) else b for b in bounds)
    return lo, hi, (d >= lo) & (d <= hi)


def weekday_occurrence(df: DataFrame, col: str | Column, bounds=None) -> DataFrame:
    """Add ``dow_in_month`` and ``last_dow_in_month``.

    These are the values a ``row_number`` over (month, weekday) gives on a
    dense calendar, in closed form, so they hold on tables with gaps and
    repeats too. ``bounds=(lo, hi)`` counts only dates inside the range and
    gives nulls outside it.
    """
    d = _date(df, col)
    lo, hi, inside = _bounded(d, bounds)
    return df.withColumns({
        "dow_in_month": F.when(inside, D.dow_in_month(d, lo)),
        "last_dow_in_month": F.when(inside, D.last_dow_in_month(d, hi)),
    })


def week_of_month(df: DataFrame, col: str | Column, bounds=None) -> DataFrame:
    """Add ``week_of_month``: the dense rank of the Sunday-start week in the month."""
    d = _date(df, col)
    lo, _, inside = _bounded(d, bounds)
    return df.withColumn("week_of_month", F.when(inside, D.week_of_month(d, lo)))


def period_bounds(df: DataFrame, col: str | Column, bounds=None) -> DataFrame:
    """Add ``last_day_of_month``, ``first_day_of_quarter``, ``last_day_of_quarter``
    and ``last_day_of_year``, clipped to ``bounds`` and null outside them."""
    d = _date(df, col)
    lo, hi, inside = _bounded(d, bounds)
    qs = F.trunc(d, "quarter")
    cols = {
        "last_day_of_month": F.last_day(d),
        "first_day_of_quarter": qs,
        "last_day_of_quarter": F.last_day(F.add_months(qs, 2)),
        "last_day_of_year": F.make_date(F.year(d), F.lit(12), F.lit(31)),
    }
    if bounds is not None:
        cols = {k: (F.greatest(v, lo) if k.startswith("first") else F.least(v, hi)) for k, v in cols.items()}
    return df.withColumns({k: F.when(inside, v) for k, v in cols.items()})


def weekday_lookup(spark) -> DataFrame:
    """The seven-row weekday lookup ``(id, name)``, 1 = Sunday."""
    return spark.createDataFrame(list(enumerate(D.WEEKDAY_NAMES, start=1)), "id INT, name STRING")


def weekday_names(df: DataFrame, weekday_col: str, out_col: str = "weekday_name") -> DataFrame:
    """Decode weekday numbers with the seven-row lookup (broadcast, 7 rows).

    Numbers outside 1 to 7, or null, get a null name; every row is kept.
    """
    lookup = weekday_lookup(df.sparkSession).select(F.col("id").alias("_wd_id"),
                                                    F.col("name").alias(out_col))
    return (df.join(F.broadcast(lookup), F.col(weekday_col) == F.col("_wd_id"), "left")
            .drop("_wd_id"))
