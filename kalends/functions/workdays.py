"""Working-day arithmetic as column expressions and one bounded lookup table.

A working day is Monday to Friday and not a holiday of the country (a named
working day such as Black Friday still works).

* :func:`next_working_day` and :func:`add_working_days` step over a short,
  fixed horizon with a CASE chain, so they stay inside generated code.
* :func:`with_working_day_index` numbers working days with a closed form: the
  weekdays up to a date, minus the weekday holidays up to it. The holidays of
  earlier years come from a per-(country, year) table that holds one row per
  country and Gregorian year, so its size is fixed and it is safe to broadcast.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalends.functions.dates import MAX_DATE, idiv
from kalends.functions.holidays import BUILTIN_RULES, HolidayRule, is_working_day, rule_date, rules_for

# Longest run of consecutive non-working days the horizon must cover. With the
# built-in rules the longest run is five days (Good Friday to an Easter Tuesday
# that is Liberation Day); tests check this bound over a thousand years.
MAX_NON_WORKING_RUN = 7
FIRST_YEAR, LAST_YEAR = 1, 9999


def _window(d: Column, first: int, last: int) -> Column:
    """Dates ``d + first`` .. ``d + last``, cut at 9999-12-31 (empty past it)."""
    limit = F.lit(MAX_DATE).cast("date")
    start = F.when(d <= F.date_sub(limit, first), F.date_add(d, first))
    stop = F.when(d <= F.date_sub(limit, last), F.date_add(d, last)).otherwise(limit)
    return F.when(start.isNotNull(), F.sequence(start, stop))


def next_working_day(d: Column, country: str | Column,
                     rules: tuple[HolidayRule, ...] = BUILTIN_RULES,
                     horizon: int = MAX_NON_WORKING_RUN) -> Column:
    """``d`` if it is a working day, else the first working day after it.

    Null for a null date, and when the result would pass 9999-12-31.
    """
    works = F.filter(_window(d, 0, horizon), lambda x: is_working_day(x, country, rules))
    return F.try_element_at(works, F.lit(1))


def horizon_for(n: int, holidays_per_year: int = 16) -> int:
    """Days after a date that surely hold ``n`` working days.

    In 7k consecutive days there are 5k weekdays, and at most
    ``holidays_per_year`` holidays per started year plus one can remove some.
    """
    k = 1
    while 5 * k - holidays_per_year * (math.ceil(7 * k / 365) + 1) < n:
        k += 1
    return 7 * k


def add_working_days(d: Column, n: int, country: str | Column,
                     rules: tuple[HolidayRule, ...] = BUILTIN_RULES) -> Column:
    """The date reached after counting ``n`` working days after ``d`` (n >= 1)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    per_year = max(len(rules_for(c, rules)) for c in {r.country for r in rules})
    horizon = horizon_for(n, per_year)
    works = F.filter(_window(d, 1, horizon), lambda x: is_working_day(x, country, rules))
    return F.try_element_at(works, F.lit(n))


def add_common_working_days(d: Column, n: int, countries: tuple[str, ...],
                            rules: tuple[HolidayRule, ...] = BUILTIN_RULES) -> Column:
    """The ``n``-th date after ``d`` on which all ``countries`` work (n >= 1)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    works = F.filter(_window(d, 1, n * (MAX_NON_WORKING_RUN + 1)),
                     lambda x: reduce(Column.__and__, [is_working_day(x, c, rules) for c in countries]))
    return F.try_element_at(works, F.lit(n))


def weekdays_through(d: Column) -> Column:
    """Number of Monday-to-Friday dates from 1969-12-29 (a Monday) to ``d``.

    Negative before that date; only differences are meaningful.
    """
    n = F.unix_date(d) + 3
    return 5 * idiv(n, 7) + F.least(F.pmod(n, F.lit(7)) + 1, F.lit(5))


def holiday_years(spark: SparkSession, countries: tuple[str, ...],
                  rules: tuple[HolidayRule, ...] = BUILTIN_RULES,
                  first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """One row per country and year: the sorted weekday holidays of the year
    (``dates``) and how many weekday holidays all earlier years hold
    (``before``).

    The table has ``len(countries) * (last_year - first_year + 1)`` rows, a
    size fixed by its arguments, never by any fact table.
    """
    from kalends.functions.holidays import is_holiday

    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    parts = []
    for code in countries:
        own = rules_for(code, rules)
        cands = []
        for r in own:
            for shift in ((0,) if _stays_in_year(r, rules) else (-1, 0, 1)):
                y = F.greatest(F.least(F.col("year") + shift, F.lit(LAST_YEAR)), F.lit(FIRST_YEAR))
                cands.append(rule_date(r, y, rules))
        arr = F.array_distinct(F.filter(
            F.array(*cands),
            lambda x: x.isNotNull() & (F.year(x) == F.col("year")) & F.dayofweek(x).between(2, 6)
            & is_holiday(x, code, rules)))
        parts.append(years.select(F.lit(code).alias("country"), "year",
                                  F.array_sort(arr).alias("dates")))
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    w = Window.partitionBy("country").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return table.withColumn("before", F.coalesce(F.sum(F.size("dates")).over(w), F.lit(0)).cast("int"))


def _stays_in_year(rule: HolidayRule, rules: tuple[HolidayRule, ...]) -> bool:
    """Whether the date a rule gives for a year always lies in that year."""
    if rule.kind in ("fixed", "floating"):
        return True
    if rule.kind == "easter":
        return abs(rule.offset_days) < 60
    if rule.kind == "offset":
        anchor = next((r for r in rules if r.country == rule.country and r.holiday_text == rule.anchor
                       and r.kind != "offset"), None)
        if anchor is None:
            return True
        if anchor.kind == "easter":
            return abs(anchor.offset_days + rule.offset_days) < 60
        if anchor.kind in ("fixed", "floating") and anchor.month is not None:
            return 2 <= anchor.month <= 11 and abs(rule.offset_days) < 28
    return False


_YEARS_CACHE: dict = {}


def shared_holiday_years(spark: SparkSession, countries: tuple[str, ...],
                         rules: tuple[HolidayRule, ...] = BUILTIN_RULES) -> DataFrame:
    """:func:`holiday_years` built once per session and kept as a checkpoint
    in the shared folder (it depends only on the rules, not on any data)."""
    from kalends.session import shared_dir

    key = (spark.sparkContext.applicationId, tuple(countries), rules)
    if key not in _YEARS_CACHE:
        shared_dir(spark)
        _YEARS_CACHE[key] = holiday_years(spark, countries, rules).checkpoint(eager=True)
    return _YEARS_CACHE[key]


def with_working_day_index(df: DataFrame, date_col: str, country_col: str, out_col: str,
                           years: DataFrame) -> DataFrame:
    """Add ``out_col``: the number of working days up to and including the date.

    ``years`` is :func:`holiday_years` for the countries that occur; it is
    broadcast, which its fixed size allows. The difference of two indexes is
    the number of working days in the half-open interval between the dates.
    """
    y = years.select(F.col("country").alias("_hy_country"), F.col("year").alias("_hy_year"),
                     F.col("dates").alias("_hy_dates"), F.col("before").alias("_hy_before"))
    d = F.col(date_col)
    joined = df.join(F.broadcast(y), (F.col(country_col) == F.col("_hy_country"))
                     & (F.year(d) == F.col("_hy_year")), "left")
    upto = F.col("_hy_before") + F.size(F.filter(F.col("_hy_dates"), lambda x: x <= d))
    return (joined.withColumn(out_col, (weekdays_through(d) - upto).cast("int"))
            .drop("_hy_country", "_hy_year", "_hy_dates", "_hy_before"))
