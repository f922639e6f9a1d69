"""Tables whose size is only known once they are computed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kalends.session import shared_dir

#: Tables of up to so many narrow rows are broadcast.
BROADCAST_ROWS = 500_000
#: Rows that are worth a task of their own.
TASK_ROWS = 4_000


def sized_side(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` checkpointed, to be broadcast if it has at most ``most`` rows and joined by a shuffle otherwise."""
    shared_dir(df.sparkSession)
    held = df.checkpoint()
    return F.broadcast(held) if held.count() <= most else held


def in_few_tasks(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in no more partitions than about so many ``rows`` are worth.

    Each task of a shuffle writes files and a block for every reader, which outweigh the rows of a small table.
    Not for the result of a sort-merge join, whose sorters would hold their memory until the larger task ends.
    """
    return df.coalesce(1 + rows // TASK_ROWS)
