"""As-of join: each fact meets the last version that was in force at its time.

Versions replace one another in time order and have no other key in common with the facts. So that neither all pairs are
compared nor all facts sorted together, the versions are laid out by calendar day: a day's rows are the version carried
over from the day before and those that began on it, each with its end. Facts find their row by day and time. That table
has one row per day and version, whatever the number of facts, and they are not shuffled while it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kalends.functions import dates as D


def _by_day(versions: DataFrame, begins: str, order: str) -> DataFrame:
    """The versions with ``_day, _from, _until``: which is in force when on each day; the last one also on the day after
    it began, which stands for all later days."""
    names = versions.columns
    own = versions.select(D.utc_date(F.col(begins)).alias("_day"), F.col(begins).alias("_from"),
                          F.col(order).alias("_order"), *names)
    # One row per calendar day at most, so the window over all of them is bounded however many versions there are.
    latest = Window.partitionBy("_day").orderBy(F.desc("_from"), F.desc("_order"))
    last = own.withColumn("_place", F.row_number().over(latest)).where("_place = 1")
    last = last.withColumn("_next", F.lead("_day").over(Window.orderBy("_day")))
    days = F.sequence(F.date_add("_day", 1), F.coalesce("_next", F.date_add("_day", 1)))
    carried = last.select(F.explode(days).alias("_day"), F.lit(None).cast("timestamp").alias("_from"), "_order", *names)
    within = Window.partitionBy("_day").orderBy(F.asc_nulls_first("_from"), "_order")
    return own.union(carried).withColumn("_until", F.lead("_from").over(within)).drop("_order")


def join_in_force(facts: DataFrame, at: Column, versions: DataFrame, begins: str, order: str) -> DataFrame:
    """Add the columns of the last version with ``begins`` no later than ``at``; of equally late ones the highest ``order``.

    Facts before the first version, or without a time, are kept with nulls. Columns of ``facts`` must not have the names
    of those of ``versions``.
    """
    last_day = versions.agg(F.max(D.utc_date(F.col(begins)))).first()[0]
    day = D.utc_date(F.col("_at"))
    if last_day is not None:
        day = F.when(F.col("_at").isNotNull(), F.least(day, F.date_add(F.lit(last_day), 1)))
    table = _by_day(versions, begins, order)
    keyed = facts.withColumn("_at", at).withColumn("_fact_day", day)
    found = (F.col("_fact_day") == F.col("_day")) & (F.col("_from").isNull() | (F.col("_from") <= F.col("_at"))) & (
        F.col("_until").isNull() | (F.col("_at") < F.col("_until")))
    joined = keyed.join(table, found, "left")
    return joined.select(*facts.columns, *versions.columns)
