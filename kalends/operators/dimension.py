"""The wide date dimension: 28 attributes per date, holidays included.

Every column is a closed-form expression of the date and the range bounds
``lo`` and ``hi``. With ``clip=True`` six columns and the floating holidays see
only dates inside the range, as a dense calendar built with window functions
over its own rows would; with ``clip=False`` they take whole-calendar values.
No window, join or shuffle is involved, so building the dimension costs one
projection over the spine.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.functions.holidays import BUILTIN_RULES, HolidayRule, flag_of, holiday_index, normalise_country, text_of
from kalends.operators.spine import date_spine, range_end

DIMENSION_COLUMNS = [
    "date", "day", "day_suffix", "weekday", "weekday_name", "is_weekend", "is_holiday",
    "holiday_text", "dow_in_month", "day_of_year", "week_of_month", "week_of_year",
    "iso_week_of_year", "month", "month_name", "quarter", "quarter_name", "year", "mmyyyy",
    "month_year", "first_day_of_month", "last_day_of_month", "first_day_of_quarter",
    "last_day_of_quarter", "first_day_of_year", "last_day_of_year", "first_day_of_next_month",
    "first_day_of_next_year",
]


def dimension_columns(d: Column, lo: Column, hi: Column, country: str | Column,
                      clip: bool = True, rules: tuple[HolidayRule, ...] = BUILTIN_RULES) -> dict[str, Column]:
    """The 28 dimension columns of date ``d`` in a range ``[lo, hi]``."""
    ms, qs, ys = F.trunc(d, "month"), F.trunc(d, "quarter"), F.trunc(d, "year")
    clip_lo = lo if clip else None
    clip_hi = hi if clip else None
    idx = holiday_index(d, country, rules, (lo, hi) if clip else None)
    last_month = F.last_day(d)
    last_quarter = F.last_day(F.add_months(qs, 2))
    last_year = F.make_date(F.year(d), F.lit(12), F.lit(31))
    return {
        "date": d,
        "day": F.dayofmonth(d),
        "day_suffix": D.day_suffix(d),
        "weekday": D.weekday(d),
        "weekday_name": D.weekday_name(d),
        "is_weekend": D.is_weekend(d),
        "is_holiday": F.coalesce(flag_of(idx, rules), F.lit(False)),
        "holiday_text": text_of(idx, rules),
        "dow_in_month": D.dow_in_month(d, clip_lo),
        "day_of_year": F.dayofyear(d),
        "week_of_month": D.week_of_month(d, clip_lo),
        "week_of_year": D.week_of_year(d),
        "iso_week_of_year": D.iso_week_of_year(d),
        "month": F.month(d),
        "month_name": D.month_name(d),
        "quarter": F.quarter(d),
        "quarter_name": D.quarter_name(d),
        "year": F.year(d),
        "mmyyyy": D.mmyyyy(d),
        "month_year": D.month_year(d),
        "first_day_of_month": ms,
        "last_day_of_month": F.least(last_month, clip_hi) if clip else last_month,
        "first_day_of_quarter": F.greatest(qs, clip_lo) if clip else qs,
        "last_day_of_quarter": F.least(last_quarter, clip_hi) if clip else last_quarter,
        "first_day_of_year": ys,
        "last_day_of_year": F.least(last_year, clip_hi) if clip else last_year,
        "first_day_of_next_month": D.safe_add_months(ms, 1),
        "first_day_of_next_year": D.safe_add_months(ys, 12),
    }


def dimension_of(spine: DataFrame, country: str | Column, clip: bool = True,
                 date_col: str = "date", lo_col: str = "lo", hi_col: str = "hi",
                 rules: tuple[HolidayRule, ...] = BUILTIN_RULES, keep: list[str] | None = None) -> DataFrame:
    """Project a spine with range bounds per row into the wide dimension.

    ``keep`` lists spine columns to carry along (for example a request id).
    """
    cols = dimension_columns(F.col(date_col), F.col(lo_col), F.col(hi_col), country, clip, rules)
    carried = [F.col(c) for c in (keep or [])]
    return spine.select(*carried, *[v.alias(k) for k, v in cols.items()])


def resolve_start(start: dt.date | None, now: dt.datetime | None = None) -> dt.date:
    """``None`` means 1 January of the current UTC year (or of ``now``)."""
    if start is not None:
        return start
    now = now or dt.datetime.now(dt.timezone.utc)
    return dt.date(now.year, 1, 1)


def date_dimension(spark: SparkSession, start: dt.date | None = None, years: int = 1,
                   country: str = "ITA", clip: bool = True, now: dt.datetime | None = None,
                   rules: tuple[HolidayRule, ...] = BUILTIN_RULES) -> DataFrame:
    """The 28-column dimension for ``[start, start + years)`` and one country.

    Arguments are checked before anything runs: the country is trimmed and
    upper-cased and must be ITA or USA; ``years`` must be at least 1 and the
    range must end by 9999-12-31. Otherwise ValueError.
    """
    code = normalise_country(country)
    first = resolve_start(start, now)
    last = range_end(first, years)
    spine = date_spine(spark, first, years).withColumns(
        {"lo": F.lit(first), "hi": F.lit(last)})
    return dimension_of(spine, code, clip, rules=rules)
