"""Stable shards by jump consistent hashing (Lamping and Veach, 2014).

The shard of a row depends on its key and the number of shards alone. One more shard takes over its fair share of the
rows and no other row moves. There is no ring table to store or broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from kalends.session import shared_dir


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, 0 to ``shards`` - 1, of each 64-bit key."""
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        target = ((shard[moving] + 1) * (2.0**31 / step)).astype(np.int64)
        moving, target = moving[target < shards], target[target < shards]
        shard[moving] = target
    return shard.astype(np.int32)


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (gapless from 0 in each shard) and ``grown_shard`` (the shard if there were one more).

    Equal keys, null ones too, share a shard; every row has a slot of its own. Columns of ``df`` with these names are
    replaced. Slots come from a row's place in its partition and the counts of the partitions before it, so no shard is
    ever gathered in one task. The rows are checkpointed in between: pass only the columns that are needed.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    shared_dir(df.sparkSession)
    rows = df.drop("shard", "slot", "grown_shard")
    added = "shard int, grown_shard int, _part int, _place long"
    keyed = rows.select(F.struct("*").alias("_row"), F.xxhash64(rows[key]).alias("_key"), F.spark_partition_id().alias("_part"))
    schema = keyed.limit(0).selectExpr("_row", *(f"cast(null as {c.split()[1]}) as {c.split()[0]}" for c in added.split(", "))).schema
    arrow_schema = to_arrow_schema(schema)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = np.zeros(shards, np.int64)
        for batch in batches:
            keys = batch.column("_key").to_numpy().view(np.uint64)
            shard = jump_shards(keys, shards)
            order = np.argsort(shard, kind="stable")
            counts = np.bincount(shard, minlength=shards)
            slot = np.empty(len(shard), np.int64)
            slot[order] = np.arange(len(shard)) - np.repeat(np.cumsum(counts) - counts, counts)
            new = [shard, jump_shards(keys, shards + 1), batch.column("_part"), slot + filled[shard]]
            filled += counts
            yield pa.RecordBatch.from_arrays([batch.column("_row"), *map(pa.array, new)], schema=arrow_schema)

    placed = keyed.mapInArrow(place, schema).checkpoint()
    sizes = placed.groupBy("_part", "shard").agg(F.count("*").alias("_rows"))
    sizes = sizes.select("_part", "shard", F.expr("sum(_rows) over (partition by shard order by _part) - _rows").alias("_before"))
    return placed.join(sizes, ["_part", "shard"]).select(
        "_row.*", "shard", (F.col("_before") + F.col("_place")).alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 16 by its id, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    sharded = assign_shards(docs, "doc_id", 16)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
