"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmetrics.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of each node's component.

    ``links`` has a and b, comparable values of one type; order and repeats
    don't matter, and NULL links nothing. Returns node and component for every
    node that has a link to another one.

    Each round first ties every node's larger neighbours, then its smaller
    ones, to the smallest node next to it. Paths shrink by a factor per round,
    so long chains take few rounds; it ends when nothing changes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    tied = links.select("a", "b").where("a <> b").distinct()
    before = None
    while True:
        both = tied.union(tied.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        tied = small.union(least).distinct().checkpoint()
        now = tied.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return tied.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tied.select("b", "b").distinct())
        before = now
