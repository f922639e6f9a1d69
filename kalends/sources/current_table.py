"""A current-state table keyed by posting id, merged batch by batch.

Each merge writes the newest rows of its batch as one run, a folder
``<root>/data/v=<version>/``, and then a manifest naming the runs that make up
the table. The manifest is written last, so readers see the previous state or
the new one. Readers keep the highest revision per key over all runs.

Once ``FAN_IN`` runs of one tier have come together, they are merged into a run
of the next tier. So few runs have to be read, and a row is rewritten only as
often as the number of batches has digits to the base ``FAN_IN``.

Merging is idempotent (a row replaces the held row only when its revision is
higher), so replaying a batch after a restart changes nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kalends.session import fs_list, fs_read_text, fs_write_text

FAN_IN = 16


def _manifests(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n[len("_manifest_"):-len(".json")]) for n in fs_list(spark, root)
                  if n.startswith("_manifest_") and n.endswith(".json"))


def _manifest(spark: SparkSession, root: str) -> tuple[int, list[dict]]:
    """The newest version and its runs, each with its ``tier`` and the ``paths`` below ``root`` that hold it."""
    versions = _manifests(spark, root)
    if not versions:
        return 0, []
    doc = json.loads(fs_read_text(spark, f"{root}/_manifest_{versions[-1]}.json"))
    if "buckets" in doc:  # a table of the earlier layout: one run, dealt out by hash buckets
        return versions[-1], [{"tier": 1, "paths": [f"data/v={v}/bucket={b}" for b, v in doc["buckets"].items()]}]
    return versions[-1], doc["runs"]


def _read(spark: SparkSession, root: str, runs: list[dict], schema) -> DataFrame:
    return spark.read.schema(schema).parquet(*(f"{root}/{path}" for run in runs for path in run["paths"]))


def _newest(df: DataFrame, key: str, order: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def read_current(spark: SparkSession, root: str, schema, key: str = "posting_id", order: str = "revision") -> DataFrame:
    """The table's rows as of the newest manifest (empty before the first merge)."""
    _, runs = _manifest(spark, root)
    if not runs:
        return spark.createDataFrame([], schema)
    rows = _read(spark, root, runs, schema)
    return rows if len(runs) == 1 else _newest(rows, key, order)


def merge_latest(spark: SparkSession, root: str, batch: DataFrame, key: str = "posting_id",
                 order: str = "revision") -> int:
    """Merge ``batch`` into the table at ``root``; return the new version."""
    version, runs = _manifest(spark, root)
    if batch.isEmpty():
        return version
    tier, full = 0, []
    while len(same := [run for run in runs if run["tier"] == tier]) >= FAN_IN - 1:
        full += same
        tier += 1
    rows = batch.unionByName(_read(spark, root, full, batch.schema)) if full else batch
    new_version = version + 1
    _newest(rows, key, order).write.mode("overwrite").parquet(f"{root}/data/v={new_version}")
    runs = [run for run in runs if run not in full] + [{"tier": tier, "paths": [f"data/v={new_version}"]}]
    fs_write_text(spark, f"{root}/_manifest_{new_version}.json", json.dumps({"runs": runs}))
    return new_version
