"""Merging freshly derived calendar rows into published hierarchy levels.

The merge is a full ``MERGE``: rows whose id is in the source keep their key
and stamp and take the source values; source ids without a published row get
new keys above the level's high-water mark, in id order; published ids absent
from the source are deleted, and of rows sharing one id only the lowest key
survives.

:func:`apply_runs` merges a whole sequence of runs at once. A row's key is
fixed by the last run in which its id was new (absent the run before), plus
the high-water mark reached before that run, so the result of N sequential
merges is one declarative plan instead of N dependent jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kalends.operators.dimension import dimension_of
from kalends.operators.hierarchy import UNIFIED_COLUMNS, derived_levels, level_ids
from kalends.operators.keys import assign_keys
from kalends.operators.spine import spread_days
from kalends.session import shared_dir
from kalends.sources.tables import LEVELS, PARENT


def _survivors(unified: DataFrame) -> DataFrame:
    """Published rows that take part: the lowest key per (level, id)."""
    w = Window.partitionBy("level", "id").orderBy(F.col("key").asc_nulls_last())
    return (unified.where(F.col("id").isNotNull()).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") == 1).drop("_r"))


def apply_runs(published: DataFrame, runs: DataFrame, marks: dict[str, int] | None = None,
               clip: bool = True) -> tuple[DataFrame, DataFrame]:
    """Merge runs into published levels, in ``seq`` order.

    ``published`` is the unified relation. ``runs`` has one row per run with
    ``seq`` (1, 2, ... in application order), ``start_date``, ``last_date``,
    ``country`` and ``now``. ``marks`` holds the highest key each level ever
    had, so that keys of deleted rows aren't used again. Without ``clip``, holidays
    are those of whole years. Returns the unified levels after the last run and
    the high-water mark of every level after every run
    ``(seq, level, high_water)``.
    """
    spark = published.sparkSession
    last_seq = runs.agg(F.max("seq").alias("_last"))
    days = spread_days(runs.select("seq", "start_date", "last_date"), "start_date", "last_date")
    ids = days.select("seq", F.inline(level_ids(F.col("date")))).distinct()
    # Every later step reads the run-id table several times: materialise it
    # once in the shared checkpoint folder (this also cuts the lineage).
    shared_dir(spark)
    ids = ids.checkpoint(eager=True)
    survivors = _survivors(published)
    present0 = survivors.select(F.lit(0).alias("seq"), "level", "id")
    present = ids.unionByName(present0)
    prev = present.select((F.col("seq") + 1).alias("seq"), "level", "id")
    new = ids.join(prev, ["seq", "level", "id"], "left_anti")
    w_rank = Window.partitionBy("level", "seq").orderBy("id")
    new = new.withColumn("_rank", F.row_number().over(w_rank)).checkpoint(eager=True)

    base = published.groupBy("level").agg(F.max("key").alias("_hw0"))
    levels = spark.createDataFrame([(lv, (marks or {}).get(lv, 0)) for lv in LEVELS], "level STRING, _mark LONG")
    base = levels.join(base, "level", "left").select("level", F.greatest("_hw0", "_mark").alias("_hw0"))
    counts = new.groupBy("level", "seq").agg(F.count(F.lit(1)).alias("_n"))
    per_run = (runs.select("seq", F.explode(F.array(*[F.lit(lv) for lv in LEVELS])).alias("level"))
               .join(counts, ["level", "seq"], "left").join(F.broadcast(base), "level"))
    w_cum = Window.partitionBy("level").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_run = per_run.withColumn("high_water", F.col("_hw0") + F.sum(F.coalesce("_n", F.lit(0))).over(w_cum))
    per_run = per_run.withColumn("_hw_before", F.col("high_water") - F.coalesce("_n", F.lit(0)))
    high_water = per_run.select("seq", "level", F.col("high_water").cast("long").alias("high_water"))

    final_ids = ids.join(F.broadcast(last_seq), F.col("seq") == F.col("_last")).select("level", "id")
    inserted = (new.groupBy("level", "id").agg(F.max_by(F.struct("seq", "_rank"), "seq").alias("_ins"))
                .select("level", "id", F.col("_ins.seq").alias("_ins_seq"), F.col("_ins._rank").alias("_ins_rank")))
    stamps = runs.select(F.col("seq").alias("_ins_seq"), F.col("now").alias("_ins_now"))
    hw = per_run.select("level", F.col("seq").alias("_ins_seq"), "_hw_before")
    kept = survivors.select("level", "id", F.col("key").alias("_old_key"),
                            F.col("modified_timestamp").alias("_old_stamp"))
    keyed = (final_ids.join(inserted, ["level", "id"], "left").join(kept, ["level", "id"], "left")
             .join(stamps, "_ins_seq", "left").join(hw, ["level", "_ins_seq"], "left"))
    keyed = keyed.select(
        "level", "id",
        F.when(F.col("_ins_seq").isNull(), F.col("_old_key"))
        .otherwise(F.col("_hw_before") + F.col("_ins_rank")).cast("long").alias("key"),
        F.when(F.col("_ins_seq").isNull(), F.col("_old_stamp")).otherwise(F.col("_ins_now"))
        .cast("timestamp").alias("modified_timestamp"))

    return keyed_rows(built_levels(runs.join(F.broadcast(last_seq), F.col("seq") == F.col("_last")), clip), keyed), high_water


def built_levels(run: DataFrame, clip: bool = True) -> DataFrame:
    """:func:`derived_levels` of the calendar that one run (``start_date``, ``last_date``, ``country``) builds."""
    spine = run.select(F.explode(F.sequence("start_date", "last_date")).alias("date"),
                       F.col("start_date").alias("lo"), F.col("last_date").alias("hi"), "country")
    return derived_levels(dimension_of(spine, F.col("country"), clip, keep=[]))


def keyed_rows(derived: DataFrame, keyed: DataFrame) -> DataFrame:
    """The unified relation of ``derived`` rows with the keys and stamps of ``keyed`` (``level, id, key, modified_timestamp``)."""
    rows = derived.join(keyed, ["level", "id"], "inner")
    parent_keys = keyed.select(F.col("level").alias("_plevel"), F.col("id").alias("parent_id"),
                               F.col("key").alias("parent_key"))
    child_of = F.create_map(*[F.lit(x) for c, p in PARENT.items() for x in (c, p)])
    rows = rows.withColumn("_plevel", F.try_element_at(child_of, F.col("level")))
    rows = rows.join(parent_keys, ["_plevel", "parent_id"], "left")
    return rows.select(*UNIFIED_COLUMNS)


def preview(published: DataFrame, source: DataFrame) -> DataFrame:
    """Dry run of one merge: ``(level, id, target_key, action)`` per row.

    ``source`` is :func:`derived_levels` output. Each source id without a
    published row is an insert; each published row is a delete (id absent, or
    a higher-key duplicate), an update (name, day values or parent differ,
    exact and null-safe) or unchanged.
    """
    w = Window.partitionBy("level", "id").orderBy(F.col("key").asc_nulls_last())
    target = published.withColumn("_r", F.row_number().over(w))
    parents = published.select(F.col("level").alias("_plevel"), F.col("key").alias("parent_key"),
                               F.col("id").alias("_parent_row_id")).dropDuplicates(["_plevel", "parent_key"])
    child_of = F.create_map(*[F.lit(x) for c, p in PARENT.items() for x in (c, p)])
    target = target.withColumn("_plevel", F.try_element_at(child_of, F.col("level")))
    target = target.join(parents, ["_plevel", "parent_key"], "left")
    src = source.select("level", "id", F.col("name").alias("_s_name"), F.col("parent_id").alias("_s_parent"),
                        F.col("weekday").alias("_s_wd"), F.col("is_weekend").alias("_s_we"),
                        F.col("holiday_name").alias("_s_hn"))
    j = target.join(src, ["level", "id"], "left")
    is_day = F.col("level") == "day"
    differs = (~F.col("name").eqNullSafe(F.col("_s_name"))
               | (F.col("level") != "year") & ~F.coalesce(F.col("_parent_row_id") == F.col("_s_parent"), F.lit(False))
               | is_day & (~F.col("weekday").eqNullSafe(F.col("_s_wd")) | ~F.col("is_weekend").eqNullSafe(F.col("_s_we"))
                           | ~F.col("holiday_name").eqNullSafe(F.col("_s_hn"))))
    present = F.col("_src_hit")
    j = j.join(src.select("level", "id", F.lit(True).alias("_src_hit")), ["level", "id"], "left")
    action = (F.when(present.isNull() | (F.col("_r") > 1), F.lit("delete"))
              .when(differs, F.lit("update")).otherwise(F.lit("unchanged")))
    existing = j.select("level", "id", F.col("key").alias("target_key"), action.alias("action"))
    inserts = (src.join(published.select("level", "id"), ["level", "id"], "left_anti")
               .select("level", "id", F.lit(None).cast("long").alias("target_key"), F.lit("insert").alias("action")))
    return existing.unionByName(inserts)


def sync_dimension(target: DataFrame, source: DataFrame, update_cols: list[str], parent_col: str | None,
                   high_water: int, now) -> DataFrame:
    """Merge one level: ``source`` has ``id`` and ``update_cols``; ``target``
    is the published level. Returns the merged level."""
    w = Window.partitionBy("id").orderBy(F.col("key").asc_nulls_last())
    surv = target.where(F.col("id").isNotNull()).withColumn("_r", F.row_number().over(w)).where("_r = 1")
    matched = surv.select("id", "key", "modified_timestamp").join(source, "id", "inner")
    new_ids = source.join(surv.select("id"), "id", "left_anti")
    keys = assign_keys(new_ids, "id", high_water=high_water)
    new = new_ids.join(keys, "id").withColumn("modified_timestamp", F.lit(now).cast("timestamp"))
    cols = ["key", "id", *update_cols, "modified_timestamp"]
    return matched.select(*cols).unionByName(new.select(*cols))
