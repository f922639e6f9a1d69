"""Integrity checks over published hierarchy levels.

Parquet enforces no keys or constraints, so uniqueness, foreign keys and
column rules are checked by jobs. Every check is a grouping or an anti join
over tables bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kalends.operators.hierarchy import expected_name, expected_parent_id, period_of_id
from kalends.session import shared_dir
from kalends.sources.tables import LEVELS, PARENT


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique(levels: dict[str, DataFrame], columns: tuple[str, ...] = ("key", "id")) -> DataFrame:
    """Values held by two or more rows of a level: ``(level, column_name, value, occurrences)``."""
    parts = []
    for level in LEVELS:
        for col in columns:
            parts.append(levels[level].where(F.col(col).isNotNull())
                         .groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("occurrences"))
                         .where(F.col("occurrences") > 1)
                         .select(F.lit(level).alias("level"), F.lit(col).alias("column_name"), "value", "occurrences"))
    return _union(parts)


def check_foreign_keys(levels: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose parent key is null or matches no parent row."""
    parts = []
    for child, parent in PARENT.items():
        keys = levels[parent].select(F.col("key").alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
        rows = levels[child].join(keys, F.col(parent) == F.col("_pk"), "left_anti")
        parts.append(rows.select(F.lit(child).alias("level"), "key", "id", F.col(parent).alias("parent_key")))
    return _union(parts)


def column_rules(level: str) -> dict[str, object]:
    """Name -> boolean column that is true when a row breaks the rule."""
    rules = {
        "key_not_null": F.col("key").isNull(),
        "id_not_null": F.col("id").isNull(),
        "id_max_32": F.coalesce(F.char_length("id") > 32, F.lit(False)),
        "name_max_128": F.coalesce(F.char_length("name") > 128, F.lit(False)),
    }
    if level in PARENT:
        rules["parent_not_null"] = F.col(PARENT[level]).isNull()
    if level == "day":
        rules["weekday_not_null"] = F.col("weekday").isNull()
        rules["weekday_1_to_7"] = F.coalesce(~F.col("weekday").between(1, 7), F.lit(False))
        rules["is_weekend_not_null"] = F.col("is_weekend").isNull()
        rules["holiday_name_max_128"] = F.coalesce(F.char_length("holiday_name") > 128, F.lit(False))
    return rules


def check_columns(levels: dict[str, DataFrame]) -> DataFrame:
    """Breach counts per level and rule, zero counts included (one pass per level)."""
    parts = []
    for level in LEVELS:
        rules = column_rules(level)
        counts = levels[level].agg(*[F.count_if(v).alias(k) for k, v in rules.items()])
        stacked = counts.select(F.inline(F.array(*[
            F.struct(F.lit(k).alias("rule"), F.col(k).alias("violations")) for k in rules])))
        parts.append(stacked.select(F.lit(level).alias("level"), "rule", "violations"))
    return _union(parts)


def unified_column_rules() -> dict[str, object]:
    """:func:`column_rules` of every level, as columns of the unified relation of all levels."""
    has_parent, is_day, false = F.col("level") != "year", F.col("level") == "day", F.lit(False)
    return {
        "key_not_null": F.col("key").isNull(),
        "id_not_null": F.col("id").isNull(),
        "id_max_32": F.coalesce(F.char_length("id") > 32, false),
        "name_max_128": F.coalesce(F.char_length("name") > 128, false),
        "parent_not_null": has_parent & F.col("parent_key").isNull(),
        "weekday_not_null": is_day & F.col("weekday").isNull(),
        "weekday_1_to_7": is_day & F.coalesce(~F.col("weekday").between(1, 7), false),
        "is_weekend_not_null": is_day & F.col("is_weekend").isNull(),
        "holiday_name_max_128": is_day & F.coalesce(F.char_length("holiday_name") > 128, false),
    }


def integrity_report(levels: dict[str, DataFrame]) -> DataFrame:
    """Every failed check of every row: ``(level, key, id, check)``.

    Checks: ``duplicate_id``, ``orphan``, each column rule, ``bad_id`` (the id
    names no real period of its level), ``wrong_name``, ``wrong_parent`` (the
    parent row's id is not the one the child's id implies), ``wrong_weekday``
    and ``wrong_weekend``. Rows with a bad id skip the checks that need it.
    All levels are checked in one pass: one grouping finds duplicate ids and
    one join finds parents.
    """
    from kalends.operators.hierarchy import unify

    u = unify(levels)
    lvl = F.col("level")
    dups = (u.where(F.col("id").isNotNull()).groupBy("level", "id").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1).select("level", "id", F.lit(True).alias("_dup")))
    parents = (u.where(F.col("key").isNotNull())
               .select(F.col("level").alias("_pl"), F.col("key").alias("_pk"), F.col("id").alias("_pid"))
               .dropDuplicates(["_pl", "_pk"]))
    child_of = F.create_map(*[F.lit(x) for c, p in PARENT.items() for x in (c, p)])
    u = (u.join(dups, ["level", "id"], "left")
         .withColumn("_plevel", F.try_element_at(child_of, lvl))
         .join(parents, (F.col("_plevel") == F.col("_pl")) & (F.col("parent_key") == F.col("_pk")), "left"))

    def by_level(make):
        expr = None
        for level in LEVELS:
            value = make(level)
            if value is None:
                continue
            expr = F.when(lvl == level, value) if expr is None else expr.when(lvl == level, value)
        return expr

    u = u.withColumn("_d", by_level(lambda level: period_of_id(level, F.col("id"))[0]))
    d = F.col("_d")
    ok = d.isNotNull()
    has_parent = lvl != "year"
    is_day = lvl == "day"
    false = F.lit(False)
    checks = {
        "duplicate_id": F.coalesce(F.col("_dup"), false),
        "orphan": has_parent & F.col("_pk").isNull(),
        **unified_column_rules(),
        "bad_id": ~ok,
        "wrong_name": ok & ~F.coalesce(F.col("name") == by_level(lambda level: expected_name(level, d)), false),
        "wrong_parent": ok & has_parent & F.col("_pk").isNotNull() & ~F.coalesce(
            F.col("_pid") == by_level(lambda level: expected_parent_id(level, d) if level in PARENT else None), false),
        "wrong_weekday": is_day & ok & F.coalesce(F.col("weekday") != F.dayofweek(d), false),
        "wrong_weekend": is_day & F.coalesce(F.col("is_weekend") != F.col("weekday").isin(1, 7), false),
    }
    failed = F.filter(F.array(*[F.when(v, F.lit(k)) for k, v in checks.items()]), lambda x: x.isNotNull())
    out = u.select("level", "key", "id", F.explode(failed).alias("check"))
    return out.dropDuplicates(["level", "key", "id", "check"])


def key_problems(levels: dict[str, DataFrame]) -> int:
    """Number of duplicate keys or ids plus orphan rows, counted in one job."""
    unique = check_unique(levels).select(F.lit(1).alias("_p"))
    orphans = check_foreign_keys(levels).select(F.lit(1).alias("_p"))
    return unique.unionByName(orphans).count()


def unified_key_problems(unified: DataFrame) -> int:
    """:func:`key_problems` on the unified relation of all levels: one grouping
    per key column and one anti join for orphans."""
    dup_keys = (unified.where(F.col("key").isNotNull()).groupBy("level", "key").count()
                .where(F.col("count") > 1).select(F.lit(1).alias("_p")))
    dup_ids = (unified.where(F.col("id").isNotNull()).groupBy("level", "id").count()
               .where(F.col("count") > 1).select(F.lit(1).alias("_p")))
    child_of = F.create_map(*[F.lit(x) for c, p in PARENT.items() for x in (c, p)])
    parents = unified.select(F.col("level").alias("_pl"), F.col("key").alias("_pk")).where(F.col("_pk").isNotNull())
    children = unified.where(F.col("level") != "year").withColumn("_plevel", F.try_element_at(child_of, F.col("level")))
    orphans = children.join(parents, (F.col("_plevel") == F.col("_pl")) & (F.col("parent_key") == F.col("_pk")),
                            "left_anti").select(F.lit(1).alias("_p"))
    return dup_keys.unionByName(dup_ids).unionByName(orphans).count()


def require_valid(unified: DataFrame) -> None:
    """Raise an error if the unified relation breaks a key, parent or column rule."""
    problems = unified_key_problems(unified)
    if problems:
        raise RuntimeError(f"merged hierarchy fails {problems} key or foreign-key checks")
    counts = unified.agg(*[F.count_if(rule).alias(name) for name, rule in unified_column_rules().items()]).first()
    broken = {name: n for name, n in counts.asDict().items() if n}
    if broken:
        raise RuntimeError(f"merged hierarchy breaks column rules: {broken}")


def checked_rows(levels: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every row of the six levels with ``reason``, the first rule it breaks; null if it is accepted.

    Rules are the column rules of its level, ``orphan`` (its parent is not an accepted row one level up) and
    ``duplicate_id`` (an otherwise sound row with a lower key has the same id). Levels are checked from year to day, so
    a rejected row takes all its descendants with it. Loading the accepted rows again accepts them all.
    """
    shared_dir(levels["year"].sparkSession)
    out: dict[str, DataFrame] = {}
    for level in LEVELS:
        reason = F.coalesce(*[F.when(broken, F.lit(name)) for name, broken in column_rules(level).items()])
        rows = levels[level].withColumn("reason", reason)
        if level in PARENT:
            parents = out[PARENT[level]].where("reason IS NULL").select(F.col("key").alias("_parent")).distinct()
            rows = rows.join(parents, F.col(PARENT[level]) == F.col("_parent"), "left").withColumn(
                "reason", F.coalesce("reason", F.when(F.col("_parent").isNull(), F.lit("orphan")))).drop("_parent")
        lowest = rows.where("reason IS NULL").groupBy(F.col("id").alias("_id")).agg(F.min("key").alias("_lowest"))
        rows = rows.join(lowest, F.col("id") == F.col("_id"), "left").withColumn(
            "reason", F.coalesce("reason", F.when(F.col("key") > F.col("_lowest"), F.lit("duplicate_id"))))
        out[level] = rows.drop("_id", "_lowest").checkpoint()
    return out
