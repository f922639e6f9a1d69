"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kalends.llm.sized import in_few_tasks
from kalends.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Every node of ``links`` (``a``, ``b``) with ``component``, the smallest node it is connected to.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until each node is linked to its smallest one
    alone. A step moves as many rows as there are links, however many a node has, and is checkpointed.
    """
    shared_dir(links.sparkSession)
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    size, rows = None, stars.count()
    stars = in_few_tasks(stars, rows)
    while True:
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        stars = in_few_tasks(small.where("a != b").distinct(), rows).checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == size:
            break
        size, rows = now, now[0]
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
