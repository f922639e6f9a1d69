"""Surrogate keys that increase with the natural id and are never reused.

Ranking ids globally is done without a single-partition window: the distinct
ids are range-partitioned and sorted, then written to the shared checkpoint
folder. That fixes every partition's content and order, so the position of a
row inside its partition (the low bits of ``monotonically_increasing_id`` on
the checkpointed data) plus the number of ids in all lower partitions is its
exact global rank. Only one count per partition (at most the number of
partitions) reaches the driver, and returns as a small broadcast table.
The result does not depend on input order or on how the input is
partitioned, and the checkpoint survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kalends.session import shared_dir

_ROW_BITS = 33


def assign_keys(df: DataFrame, id_col: str, high_water: int = 0, key_col: str = "key",
                partitions: int | None = None) -> DataFrame:
    """One row per distinct non-null ``id_col``: ``key = high_water + rank``.

    Ranks follow ascending id order and run 1, 2, ... without gaps.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = df.select(F.col(id_col)).where(F.col(id_col).isNotNull()).distinct()
    ranged = ids.repartitionByRange(n, F.col(id_col)).sortWithinPartitions(id_col).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    local = ranged.select(F.col(id_col), F.shiftright(mid, _ROW_BITS).alias("_pid"),
                          (mid.bitwiseAND(F.lit((1 << _ROW_BITS) - 1))).alias("_row"))
    # One count per partition (at most ``n`` numbers) gives every partition's offset.
    sizes = sorted((r["_pid"], r["_n"]) for r in local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, total = [], 0
    for pid, size in sizes:
        offsets.append((pid, total))
        total += size
    table = spark.createDataFrame(offsets or [(0, 0)], "_pid BIGINT, _off BIGINT")
    out = local.join(F.broadcast(table), "_pid")
    return out.select(F.col(id_col), (F.lit(high_water) + F.col("_off") + F.col("_row") + 1)
                      .cast("long").alias(key_col))
