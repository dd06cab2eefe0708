"""Connected components of a graph that no task or driver holds whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from baobab.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node (except that one itself) is connected with.

    ``edges`` has columns ``a`` and ``b`` (bigint).  In turn, every node links its
    larger neighbours to the smallest node around it, and then its smaller ones;
    the graph becomes a set of stars after a number of rounds that grows with the
    logarithm of its size.  Returns ``node`` and ``component``.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = cut_lineage(links), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        centre = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(centre, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = cut_lineage(least.select("a", F.col("m").alias("b")).unionByName(small).distinct())
