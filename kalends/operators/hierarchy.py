"""The six-level calendar hierarchy: derive, attach, merge, flatten, delete.

Levels are year, half, quarter, month, week and day. Each row has a
surrogate ``key``, a natural ``id`` and a ``name``; a child row points at its
parent's key. A week that spans two months is two week rows, one per month,
so the hierarchy is a strict tree.

All tables here are bounded by the calendar (at most 3.65 million days for
the whole Gregorian range), so joins among levels are left to the planner.

The *unified* form puts all levels in one relation with the columns
``level, key, id, name, parent_key, weekday, is_weekend, holiday_name,
modified_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kalends.functions import dates as D
from kalends.sources.tables import LEVELS, PARENT

UNIFIED_COLUMNS = ["level", "key", "id", "name", "parent_key", "weekday", "is_weekend", "holiday_name",
                   "modified_timestamp"]
DAY_EXTRAS = ["weekday", "is_weekend", "holiday_name"]


def level_entries(d: Column, holiday_text: Column | None = None) -> Column:
    """Array of (level, id, name, parent_id, weekday, is_weekend, holiday_name)
    structs: the six hierarchy rows date ``d`` belongs to."""
    null_s = F.lit(None).cast("string")
    null_i = F.lit(None).cast("int")
    null_b = F.lit(None).cast("boolean")
    text = holiday_text if holiday_text is not None else null_s

    def entry(level, id_, name, parent, wd=null_i, we=null_b, hn=null_s):
        return F.struct(F.lit(level).alias("level"), id_.alias("id"), name.alias("name"),
                        parent.alias("parent_id"), wd.alias("weekday"), we.alias("is_weekend"),
                        hn.alias("holiday_name"))

    return F.array(
        entry("year", D.year_id(d), D.year_name(d), null_s),
        entry("half", D.half_id(d), D.half_name(d), D.year_id(d)),
        entry("quarter", D.quarter_id(d), D.quarter_label(d), D.half_id(d)),
        entry("month", D.month_id(d), D.month_label(d), D.quarter_id(d)),
        entry("week", D.week_id(d), D.week_label(d), D.month_id(d)),
        entry("day", D.day_id(d), D.day_label(d), D.week_id(d), D.weekday(d), D.is_weekend(d), text),
    )


def level_ids(d: Column) -> Column:
    """Array of (level, id) structs: the ids of the six rows date ``d`` belongs to."""
    y = D.year_id(d)
    m = F.lpad(F.month(d).cast("string"), 2, "0")
    return F.array(
        F.struct(F.lit("year").alias("level"), y.alias("id")),
        F.struct(F.lit("half").alias("level"), F.concat(y, F.lit("0"), D.half_of_year(d).cast("string")).alias("id")),
        F.struct(F.lit("quarter").alias("level"), F.concat(y, F.lit("0"), F.quarter(d).cast("string")).alias("id")),
        F.struct(F.lit("month").alias("level"), F.concat(y, m).alias("id")),
        F.struct(F.lit("week").alias("level"),
                 F.concat(y, m, F.lpad(D.week_of_year(d).cast("string"), 2, "0")).alias("id")),
        F.struct(F.lit("day").alias("level"),
                 F.concat(y, m, F.lpad(F.dayofmonth(d).cast("string"), 2, "0")).alias("id")),
    )


def derived_levels(dim: DataFrame, date_col: str = "date", text_col: str | None = "holiday_text") -> DataFrame:
    """Distinct hierarchy rows of a dimension: ``level, id, name, parent_id`` and day extras."""
    text = F.col(text_col) if text_col else None
    rows = dim.select(F.inline(level_entries(F.col(date_col), text)))
    return rows.dropDuplicates(["level", "id"])


def level_of(derived: DataFrame, level: str) -> DataFrame:
    return derived.where(F.col("level") == level).drop("level")


def lowest_key_by_id(published: DataFrame) -> DataFrame:
    """``(id, key)``: the lowest key among rows sharing an id."""
    return published.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("key").alias("key"))


def attach_parent(rows: DataFrame, parent_published: DataFrame, parent_name: str) -> DataFrame:
    """Replace ``parent_id`` by the key of the published parent with that id.

    The lowest key wins when several parent rows share the id; rows whose
    parent id has no published row are dropped.
    """
    parents = lowest_key_by_id(parent_published).select(F.col("id").alias("parent_id"),
                                                        F.col("key").alias(parent_name))
    return rows.join(parents, "parent_id", "inner").drop("parent_id")


# ------------------------------------------------------------------ unified form

def unify(levels: dict[str, DataFrame]) -> DataFrame:
    """Stack level tables (with their own parent column names) into one relation."""
    parts = []
    for level in LEVELS:
        df = levels[level]
        parent = PARENT.get(level)
        cols = [F.lit(level).alias("level"), F.col("key").cast("long").alias("key"), F.col("id"), F.col("name"),
                (F.col(parent) if parent else F.lit(None)).cast("long").alias("parent_key")]
        for extra, kind in (("weekday", "int"), ("is_weekend", "boolean"), ("holiday_name", "string")):
            cols.append((F.col(extra) if level == "day" else F.lit(None)).cast(kind).alias(extra))
        cols.append(F.col("modified_timestamp").cast("timestamp").alias("modified_timestamp"))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split(unified: DataFrame) -> dict[str, DataFrame]:
    """Inverse of :func:`unify`: one table per level with its own column names."""
    out = {}
    for level in LEVELS:
        rows = unified.where(F.col("level") == level)
        cols = [F.col("key"), F.col("id"), F.col("name")]
        if level in PARENT:
            cols.append(F.col("parent_key").alias(PARENT[level]))
        if level == "day":
            cols += [F.col(c) for c in DAY_EXTRAS]
        cols.append(F.col("modified_timestamp"))
        out[level] = rows.select(*cols)
    return out


# ------------------------------------------------------------------ flatten

def flatten_hierarchy(levels: dict[str, DataFrame]) -> DataFrame:
    """One row per day row with its date and the ids and names of all ancestors.

    Links are followed by key; a missing link nulls that level and all above
    it. Upper levels are tiny (at most ~640 thousand weeks) and joined left.
    """
    day = levels["day"].select(F.col("key").alias("day_key"), F.col("id").alias("day_id"),
                               F.col("name").alias("day_name"), F.col("week").alias("_wk"),
                               "weekday", "is_weekend", "holiday_name")
    out = day
    chain = [("week", "_wk", "_mo", "month"), ("month", "_mo", "_qu", "quarter"),
             ("quarter", "_qu", "_ha", "half"), ("half", "_ha", "_ye", "year")]
    for level, link, nxt, parent_col in chain:
        side = levels[level].select(F.col("key").alias(link), F.col("id").alias(f"{level}_id"),
                                    F.col("name").alias(f"{level}_name"), F.col(parent_col).alias(nxt))
        out = out.join(side, link, "left")
    year = levels["year"].select(F.col("key").alias("_ye"), F.col("id").alias("year_id"),
                                 F.col("name").alias("year_name"))
    out = out.join(year, "_ye", "left")
    names = F.create_map(*[F.lit(x) for i, n in enumerate(D.WEEKDAY_NAMES, start=1) for x in (i, n)])
    return out.select("day_key", parse_day_id(F.col("day_id")).alias("date"), "day_id", "day_name", "weekday",
                      F.try_element_at(names, F.col("weekday")).alias("weekday_name"), "is_weekend",
                      "holiday_name", "week_id", "week_name", "month_id", "month_name", "quarter_id",
                      "quarter_name", "half_id", "half_name", "year_id", "year_name")


# ------------------------------------------------------------------ id parsing

def _digits(c: Column, n: int) -> Column:
    return c.rlike(rf"^[0-9]{{{n}}}\z")


def _safe_date(y: Column, m: Column, d: Column) -> Column:
    ok = y.between(1, 9999) & m.between(1, 12) & (d >= 1)
    first = F.make_date(F.when(ok, y), F.when(ok, m), F.lit(1))
    return F.when(ok & (d <= F.dayofmonth(F.last_day(first))), F.make_date(y, m, d))


def parse_day_id(c: Column) -> Column:
    """The date of a ``yyyyMMdd`` id, null unless it is a real date."""
    ok = _digits(c, 8)
    y = F.when(ok, F.substring(c, 1, 4).cast("int"))
    m = F.when(ok, F.substring(c, 5, 2).cast("int"))
    d = F.when(ok, F.substring(c, 7, 2).cast("int"))
    return _safe_date(y, m, d)


def period_of_id(level: str, c: Column) -> tuple[Column, Column]:
    """For an id of ``level``: (a representative date, validity flag).

    The date is the first day of the period (for weeks: the first day of the
    week inside its month); the flag is false for ids that name no real period.
    """
    if level == "year":
        ok = _digits(c, 4)
        y = F.when(ok, c.cast("int"))
        dte = _safe_date(y, F.lit(1), F.lit(1))
    elif level in ("half", "quarter"):
        ok = _digits(c, 6) & (F.substring(c, 5, 1) == "0")
        y = F.when(ok, F.substring(c, 1, 4).cast("int"))
        p = F.when(ok, F.substring(c, 6, 1).cast("int"))
        limit = 2 if level == "half" else 4
        per = 6 if level == "half" else 3
        ok = ok & p.between(1, limit)
        dte = _safe_date(y, F.when(ok, (p - 1) * per + 1), F.lit(1))
    elif level == "month":
        ok = _digits(c, 6)
        dte = _safe_date(F.when(ok, F.substring(c, 1, 4).cast("int")),
                         F.when(ok, F.substring(c, 5, 2).cast("int")), F.lit(1))
    elif level == "week":
        ok = _digits(c, 8)
        first = _safe_date(F.when(ok, F.substring(c, 1, 4).cast("int")),
                           F.when(ok, F.substring(c, 5, 2).cast("int")), F.lit(1))
        w = F.when(ok, F.substring(c, 7, 2).cast("int"))
        w_first, w_last = D.week_of_year(first), D.week_of_year(F.last_day(first))
        inside = w.between(w_first, w_last)
        # first day of week w inside the month
        start = F.date_add(first, F.greatest((w - w_first) * 7 - F.dayofweek(first) + 1, F.lit(0)).cast("int"))
        dte = F.when(inside, start)
    else:
        dte = parse_day_id(c)
    return dte, dte.isNotNull()


def expected_name(level: str, d: Column) -> Column:
    return {"year": D.year_name, "half": D.half_name, "quarter": D.quarter_label, "month": D.month_label,
            "week": D.week_label, "day": D.day_label}[level](d)


def expected_parent_id(level: str, d: Column) -> Column:
    return {"half": D.year_id, "quarter": D.half_id, "month": D.quarter_id, "week": D.month_id,
            "day": D.week_id}[level](d)


# ------------------------------------------------------------------ cascade delete

def cascade_delete(levels: dict[str, DataFrame], level: str, predicate: Column) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove the rows of ``level`` matching ``predicate`` and all descendants.

    Returns the remaining levels and the removed rows ``(level, key, id)``.
    Descendants are found by key with a left-semi join per lower level.
    """
    removed = {level: levels[level].where(predicate)}
    order = list(LEVELS)
    for child in order[order.index(level) + 1:]:
        parent = PARENT[child]
        gone_keys = removed[parent].select(F.col("key").alias("_gk")).distinct()
        removed[child] = levels[child].join(gone_keys, F.col(parent) == F.col("_gk"), "left_semi")
    remaining = {}
    for name, df in levels.items():
        if name in removed:
            gone = removed[name].select(F.col("key").alias("_rk")).distinct()
            remaining[name] = df.join(gone, F.col("key").eqNullSafe(F.col("_rk")), "left_anti")
        else:
            remaining[name] = df
    out = None
    for name in order[order.index(level):]:
        part = removed[name].select(F.lit(name).alias("level"), "key", "id")
        out = part if out is None else out.unionByName(part)
    return remaining, out


# ------------------------------------------------------------------ one level at a time

def year_level(dim: DataFrame) -> DataFrame:
    """``(id, name)``: one row per year the dimension touches."""
    return level_of(derived_levels(dim), "year").select("id", "name")


def _child_level(dim: DataFrame, level: str, parent: DataFrame) -> DataFrame:
    rows = level_of(derived_levels(dim), level)
    attached = attach_parent(rows, parent, PARENT[level])
    extras = DAY_EXTRAS if level == "day" else []
    return attached.select("id", "name", PARENT[level], *extras)


def half_level(dim: DataFrame, year: DataFrame) -> DataFrame:
    """``(id, name, year)``: half-years attached to the key of their year row."""
    return _child_level(dim, "half", year)


def quarter_level(dim: DataFrame, half: DataFrame) -> DataFrame:
    """``(id, name, half)``: quarters attached to the key of their half row."""
    return _child_level(dim, "quarter", half)


def month_level(dim: DataFrame, quarter: DataFrame) -> DataFrame:
    """``(id, name, quarter)``: months attached to the key of their quarter row."""
    return _child_level(dim, "month", quarter)


def week_level(dim: DataFrame, month: DataFrame) -> DataFrame:
    """``(id, name, month)``: one row per month and Sunday-start week pair."""
    return _child_level(dim, "week", month)


def day_level(dim: DataFrame, week: DataFrame) -> DataFrame:
    """``(id, name, week, weekday, is_weekend, holiday_name)``: one row per day."""
    return _child_level(dim, "day", week)
