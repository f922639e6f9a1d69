"""Calendar attributes of a date column, as built-in Spark expressions.

Weekdays follow the convention 1 = Sunday ... 7 = Saturday throughout, as
Spark's ``dayofweek`` does. Weeks of the year start on Sunday and week 1 is the
week holding 1 January; the ISO week is available separately.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_DAY = 86_400_000_000

# The four quarter names, in quarter order.
QUARTER_NAMES = ("First", "Second", "Third", "Fourth")
# Full English weekday names, 1 = Sunday to 7 = Saturday.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column, b: int) -> Column:
    """Floor division of an integer column by a positive constant, as INT."""
    return F.floor(a / F.lit(b)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP instant, whatever the session zone."""
    micros = F.unix_micros(col_of(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def calendar_date(df: DataFrame, name: str) -> Column:
    """The calendar date of column ``name`` of ``df``.

    DATE stays as it is; TIMESTAMP_NTZ keeps its stored wall-clock date; a
    TIMESTAMP instant is read in UTC, so no session time zone shifts a row.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_date(c)
    if isinstance(dtype, T.TimestampType):
        return utc_date(c)
    return F.to_date(c)


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def weekday(d: Column) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(d)


def is_weekend(d: Column) -> Column:
    return F.dayofweek(d).isin(1, 7)


def weekday_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def day_suffix(d: Column) -> Column:
    """Ordinal suffix of the day of month: st, nd, rd or th (th for 10-19)."""
    day = F.dayofmonth(d)
    last = F.pmod(day, F.lit(10))
    return (F.when(day.isNull(), F.lit(None).cast("string"))
            .when(idiv(day, 10) == 1, F.lit("th"))
            .when(last == 1, F.lit("st"))
            .when(last == 2, F.lit("nd"))
            .when(last == 3, F.lit("rd"))
            .otherwise(F.lit("th")))


def quarter_name(d: Column) -> Column:
    q = F.quarter(d)
    out = F.lit(None).cast("string")
    expr = None
    for i, name in enumerate(QUARTER_NAMES, start=1):
        expr = (F.when(q == i, F.lit(name)) if expr is None else expr.when(q == i, F.lit(name)))
    return expr.otherwise(out)


def week_of_year(d: Column) -> Column:
    """Sunday-start week of year, week 1 holding 1 January (1 to 54)."""
    return idiv(F.dayofyear(d) + F.dayofweek(F.trunc(d, "year")) - 2, 7) + 1


def iso_week_of_year(d: Column) -> Column:
    return F.weekofyear(d)


def dow_in_month(d: Column, lo: Column | None = None) -> Column:
    """Occurrence of the date's weekday in its month, counted from the start.

    With ``lo`` the count starts at ``greatest(first of month, lo)``, which is
    the value a dense table starting at ``lo`` gives.
    """
    start = month_start(d) if lo is None else F.greatest(month_start(d), lo)
    return idiv(F.datediff(d, start), 7) + 1


def last_dow_in_month(d: Column, hi: Column | None = None) -> Column:
    """Occurrence of the date's weekday counted back from the end of its month."""
    end = F.last_day(d) if hi is None else F.least(F.last_day(d), hi)
    return idiv(F.datediff(end, d), 7) + 1


def week_of_month(d: Column, lo: Column | None = None) -> Column:
    """Sunday-start week of the month, the week holding the 1st being 1."""
    start = month_start(d) if lo is None else F.greatest(month_start(d), lo)
    return idiv(F.datediff(d, start) + F.dayofweek(start) - 1, 7) + 1


def half_of_year(d: Column) -> Column:
    return F.when(F.month(d) <= 6, F.lit(1)).when(F.month(d).isNotNull(), F.lit(2))


def _pad(c: Column, width: int) -> Column:
    return F.lpad(c.cast("string"), width, "0")


def year_id(d: Column) -> Column:
    return _pad(F.year(d), 4)


def half_id(d: Column) -> Column:
    return F.concat(year_id(d), F.lit("0"), half_of_year(d).cast("string"))


def quarter_id(d: Column) -> Column:
    return F.concat(year_id(d), F.lit("0"), F.quarter(d).cast("string"))


def month_id(d: Column) -> Column:
    return F.concat(year_id(d), _pad(F.month(d), 2))


def week_id(d: Column) -> Column:
    return F.concat(month_id(d), _pad(week_of_year(d), 2))


def day_id(d: Column) -> Column:
    return F.concat(month_id(d), _pad(F.dayofmonth(d), 2))


def year_name(d: Column) -> Column:
    return year_id(d)


def half_name(d: Column) -> Column:
    return F.concat(F.lit("H"), half_of_year(d).cast("string"), F.lit(" "), year_id(d))


def quarter_label(d: Column) -> Column:
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), year_id(d))


def month_label(d: Column) -> Column:
    return F.concat(month_name(d), F.lit(" "), year_id(d))


def week_label(d: Column) -> Column:
    return F.concat(F.lit("W"), week_of_year(d).cast("string"), F.lit(" "), year_id(d))


def day_label(d: Column) -> Column:
    return F.concat(F.dayofmonth(d).cast("string"), day_suffix(d), F.lit(" "), month_name(d),
                    F.lit(" "), year_id(d))


def mmyyyy(d: Column) -> Column:
    return F.concat(_pad(F.month(d), 2), year_id(d))


def month_year(d: Column) -> Column:
    return F.concat(F.date_format(d, "MMM"), year_id(d))


MAX_DATE = "9999-12-31"


def safe_add_months(d: Column, months: int) -> Column:
    """``add_months`` that gives null instead of failing past 9999-12-31."""
    limit = F.add_months(F.lit(MAX_DATE).cast("date"), -months) if months > 0 else None
    if limit is None:
        return F.add_months(d, months)
    return F.when(d <= limit, F.add_months(d, months))
