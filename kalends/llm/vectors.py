"""Arrow batches of vectors as whole-number matrices, for the vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components count in steps of 1 / STEPS.
STEPS = 1024

#: Vectors with a component beyond this size are left out: their squared distances might not fit in 64 bits.
LARGEST = 2.0**17

#: Row groups of so many partitions are cut to their first rows before the rest meets in one task.
PARTITIONS_PER_GROUP = 64


def grid_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and ``floor(STEPS * x)`` of the vectors that have ``size`` components, all of them finite numbers."""
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = flat.reshape(-1, size)
    fits = (np.abs(values) <= LARGEST).all(axis=1)
    return rows[fits], np.floor(values[fits] * STEPS).astype(np.int64)


def group_sums(values: np.ndarray, group: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Exact column sums and row counts of each group 0 to ``groups`` - 1."""
    counts = np.bincount(group, minlength=groups)
    used = np.flatnonzero(counts)
    sums = np.zeros((groups, values.shape[1]), np.int64)
    if len(used):
        starts = (np.cumsum(counts) - counts)[used]
        sums[used] = np.add.reduceat(values[np.argsort(group, kind="stable")], starts, axis=0)
    return sums, counts


def first_rows(df: DataFrame, order: Column, count: int) -> DataFrame:
    """The ``count`` first rows by ``order``. No task reads more than ``count`` rows of each group of partitions."""
    group = F.floor(F.spark_partition_id() / PARTITIONS_PER_GROUP)
    keyed = df.withColumns({"_order": order, "_group": group})
    place = F.row_number().over(Window.partitionBy("_group").orderBy("_order"))
    return keyed.withColumn("_place", place).where(F.col("_place") <= count).orderBy("_order").limit(count).drop(
        "_order", "_group", "_place")
