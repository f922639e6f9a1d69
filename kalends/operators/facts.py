"""Fact-side operators: tag, deduplicate, enrich and roll up large tables.

These meet the data at scale. Tagging is a projection of built-in expressions
(no join, no shuffle). Deduplication and "current revision" selection shuffle
once on the posting key, which is evenly spread; aggregations by account or
day combine map-side first, so a hot account or a peak day never lands whole
in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.functions.holidays import BUILTIN_RULES, COUNTRIES, HolidayRule, day_type, flag_of, holiday_index, text_of

BLANKS = " \t\r\n"


def normalise_code(c: Column, allowed: tuple[str, ...] = COUNTRIES) -> Column:
    """Trim blanks and upper-case a calendar code; null unless it is allowed."""
    code = F.upper(F.btrim(c, F.lit(BLANKS)))
    return F.when(code.isin(*allowed), code)


def calendar_tags(d: Column, country: str | Column, rules: tuple[HolidayRule, ...] = BUILTIN_RULES,
                  bounds: tuple[Column, Column] | None = None, index: Column | None = None) -> dict[str, Column]:
    """Weekday and holiday attributes of date ``d`` in ``country``.

    With a country column, rows with a null code get null holiday attributes.
    With ``bounds``, dates outside ``[lo, hi]`` get null holiday attributes and
    floating rules count only dates inside the range.
    """
    idx = holiday_index(d, country, rules, bounds) if index is None else index
    known = d.isNotNull()
    if not isinstance(country, str):
        known = known & country.isNotNull()
    if bounds is not None:
        known = known & (d >= bounds[0]) & (d <= bounds[1])
    flag = F.when(known, F.coalesce(flag_of(idx, rules), F.lit(False)))
    kind = day_type(d, flag)
    return {
        "weekday": D.weekday(d),
        "is_weekend": D.is_weekend(d),
        "is_holiday": flag,
        "holiday_text": F.when(known, text_of(idx, rules)),
        "day_type": kind,
        "is_working_day": kind == "working",
    }


def tag_calendar(df: DataFrame, d: Column, country: str | Column, prefix: str = "",
                 rules: tuple[HolidayRule, ...] = BUILTIN_RULES,
                 bounds: tuple[Column, Column] | None = None, only: list[str] | None = None) -> DataFrame:
    """Add weekday, weekend, holiday, day-type and working-day columns.

    The winning-rule index is computed once in its own projection and every
    tag reads that column, which keeps the generated code small enough for
    whole-stage code generation (Catalyst does not merge a costly expression
    into a projection that uses it several times).
    """
    staged = df.withColumn("_tag_d", d)
    code = country
    if not isinstance(country, str):
        staged = staged.withColumn("_tag_c", country)
        code = None
    lit_bounds = None
    if bounds is not None and all(isinstance(b, dt.date) for b in bounds):
        lit_bounds = tuple(bounds)
    key = (df.sparkSession.sparkContext.applicationId, code, rules, lit_bounds, bounds is None)
    built = _TAG_CACHE.get(key) if (bounds is None or lit_bounds is not None) else None
    if built is None:
        day = F.col("_tag_d")
        where = F.col("_tag_c") if code is None else code
        if bounds is None:
            col_bounds = None
        else:
            col_bounds = tuple(F.lit(b) if isinstance(b, dt.date) else b for b in bounds)
        built = (holiday_index(day, where, rules, col_bounds),
                 calendar_tags(day, where, rules, col_bounds, index=F.col("_hidx")))
        if bounds is None or lit_bounds is not None:
            _TAG_CACHE[key] = built
    index, tags = built
    staged = staged.withColumn("_hidx", index)
    if only is not None:
        tags = {k: v for k, v in tags.items() if k in only}
    return (staged.withColumns({prefix + k: v for k, v in tags.items()})
            .drop("_hidx", "_tag_d", "_tag_c"))


# Built tag expressions per session and calendar: they only reference the
# staged columns, so they can be reused by every DataFrame of the session.
_TAG_CACHE: dict = {}


def latest_per_key(df: DataFrame, key: list[str], order: str) -> DataFrame:
    """Per key, the row with the largest ``order`` value (one row per key).

    Implemented as a window ``row_number`` on the key; Spark inserts a partial
    group limit before the shuffle, so only candidate rows cross the network.
    Rows tied on ``order`` are exact copies here, so any of them is the answer.
    """
    w = Window.partitionBy(*key).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def distinct_revisions(df: DataFrame, key: tuple[str, ...] = ("posting_id", "revision")) -> DataFrame:
    """Collapse exact resends: one row per posting revision."""
    return df.dropDuplicates(list(key))


def enrich_with_calendar(facts: DataFrame, day: Column, dim: DataFrame, attributes: list[str],
                         dim_date: str = "date") -> DataFrame:
    """Add dimension attributes to every fact row by calendar date.

    A left join keeps rows outside the calendar, with nulls. A dimension has
    one row per date (at most 3.65 million); it is counted first and, below
    ``BROADCAST_DIMENSION_ROWS``, broadcast so the fact side is never
    shuffled. A larger dimension is joined with a shuffle.
    """
    side = dim.select(F.col(dim_date).alias("_dim_date"), *attributes)
    if side.count() <= BROADCAST_DIMENSION_ROWS:
        side = F.broadcast(side)
    return facts.join(side, day == F.col("_dim_date"), "left").drop("_dim_date")


# Largest dimension (rows) that enrichment broadcasts; 200 years is 73,049 rows.
BROADCAST_DIMENSION_ROWS = 1_000_000


def rollup_by_period(facts: DataFrame, d: Column, aggs: list[Column],
                     levels: tuple[str, ...] = ("year", "quarter", "month")) -> DataFrame:
    """Aggregate along calendar levels of date ``d``, with subtotals.

    ``levels`` are any of year, half, quarter, month, week and day, widest
    first. ``grouping_level`` names the grain of each row (a level or total);
    ids below that grain are null. ``rollup`` expands the grouping sets before
    a single partial-and-final aggregation.
    """
    keys = {level: f"_{level}" for level in levels}
    keyed = facts.withColumns({key: PERIOD_IDS[level](d) for level, key in keys.items()})
    grain = F.lit("total")
    for depth, level in enumerate(levels, start=1):
        grain = F.when(F.col("_g") == 2 ** (len(levels) - depth) - 1, F.lit(level)).otherwise(grain)
    out = keyed.rollup(*keys.values()).agg(*aggs, F.grouping_id(*keys.values()).alias("_g"))
    names = [c for c in out.columns if c not in (*keys.values(), "_g")]
    return out.select(grain.alias("grouping_level"), *[F.col(key).alias(f"{level}_id") for level, key in keys.items()], *names)


PERIOD_IDS = {"year": D.year_id, "half": D.half_id, "quarter": D.quarter_id, "month": D.month_id, "week": D.week_id,
              "day": D.day_id}
