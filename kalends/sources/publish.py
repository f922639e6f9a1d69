"""Publishing the hierarchy as complete runs, and reading the newest one back.

Parquet files cannot be updated in place, and overwriting a folder while
reading it destroys it. So every publication writes all six levels to a new
run folder ``run-<seq>-<token>`` below a root, then writes a completion
marker (holding each level's key high-water mark) last. Readers take the
newest run that has a marker, so they see the previous complete run or the
new one, never a mix. The token is derived from the run's inputs: a restart
of the same run finds its folder, rewrites it if the marker is missing, and
publishes it once.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kalends.session import fs_exists, fs_list, fs_read_text, fs_stamp, fs_write_text
from kalends.sources.tables import LEVEL_SCHEMAS, LEVELS

MARKER = "_COMPLETE"


def run_token(*parts: object) -> str:
    """A stable token for a run's inputs."""
    return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()[:16]


def input_token(spark: SparkSession, folder: str, tables: list[str], *parts: object) -> str:
    """A token for a run over tables of ``folder`` that changes with their files."""
    return run_token(folder, *(fs_stamp(spark, f"{folder}/{name}.parquet") for name in tables), *parts)


def complete_runs(spark: SparkSession, root: str) -> list[str]:
    """Run folder names under ``root`` that carry a completion marker, oldest first."""
    return [n for n in fs_list(spark, root) if n.startswith("run-") and fs_exists(spark, f"{root}/{n}/{MARKER}")]


def latest_run(spark: SparkSession, root: str) -> str | None:
    runs = complete_runs(spark, root)
    return f"{root}/{runs[-1]}" if runs else None


def publish_levels(spark: SparkSession, root: str, levels: dict[str, DataFrame], token: str,
                   high_water: dict[str, int] | None = None, log: DataFrame | None = None, notes: dict | None = None) -> str:
    """Write the six levels as one run (marker last); return the run folder.

    ``log`` is written beside the levels and ``notes`` into the marker. A run with the same token that is already
    complete is left as it is.
    """
    existing = [n for n in fs_list(spark, root) if n.startswith("run-") and n.endswith("-" + token)]
    if existing:
        folder = f"{root}/{existing[-1]}"
        if fs_exists(spark, f"{folder}/{MARKER}"):
            return folder
    else:
        seqs = [int(n.split("-")[1]) for n in fs_list(spark, root) if n.startswith("run-")]
        folder = f"{root}/run-{(max(seqs) + 1 if seqs else 1):08d}-{token}"
    for level in LEVELS:
        df = levels[level]
        schema = LEVEL_SCHEMAS[level]
        df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]) \
            .write.mode("overwrite").parquet(f"{folder}/{level}")
    if log is not None:
        log.write.mode("overwrite").parquet(f"{folder}/log")
    if high_water is None:
        high_water = {}
        for level in LEVELS:
            row = spark.read.schema(LEVEL_SCHEMAS[level]).parquet(f"{folder}/{level}").agg(F.max("key")).first()
            high_water[level] = int(row[0]) if row[0] is not None else 0
    fs_write_text(spark, f"{folder}/{MARKER}", json.dumps({"high_water": high_water, **(notes or {})}))
    return folder


def read_run(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six levels of a run folder, read with their declared schemas."""
    return {level: spark.read.schema(LEVEL_SCHEMAS[level]).parquet(f"{folder}/{level}") for level in LEVELS}


def run_notes(spark: SparkSession, folder: str) -> dict:
    """What the completion marker of a run says."""
    return json.loads(fs_read_text(spark, f"{folder}/{MARKER}"))


def run_high_water(spark: SparkSession, folder: str) -> dict[str, int]:
    return run_notes(spark, folder)["high_water"]


def publish_hierarchy(tables: dict[str, DataFrame], path: str, token: str | None = None) -> DataFrame:
    """Publish the six level tables under ``path`` as one complete run and
    return them read back, unified, from the newest complete run."""
    from kalends.operators.hierarchy import unify

    spark = next(iter(tables.values())).sparkSession
    publish_levels(spark, path, tables, token or run_token(*sorted(tables)))
    return unify(read_run(spark, latest_run(spark, path)))
