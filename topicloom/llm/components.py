"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node that has an edge.

    ``edges`` has long columns ``a`` and ``b``. Returns ``id`` and
    ``component``. Edges with a null end, loops and repeats change nothing.
    Each round links a node's neighbours to its smallest one, first those above
    the node, then those below it, until every component is a star; the rounds
    grow with the logarithm of the longest path. Each round is written to the
    shared checkpoint folder; only two sums per round reach the driver.
    """
    pairs = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        sizes = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sizes == before:
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                pairs.select("b", "b").distinct())
        before = sizes
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        large = materialize(large)
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        pairs = materialize(small.select("a", F.col("low").alias("b"))
                            .union(small.where("b <> low").select("b", "low")).distinct())
