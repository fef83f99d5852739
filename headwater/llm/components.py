"""Connected components of a graph given as edges, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headwater.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``).

    ``component`` is the smallest node that can be reached. Each round ties every node's larger
    neighbours, then its smaller ones, to the smallest; rounds grow with the logarithm of the
    longest chain. Edges are written to the checkpoint folder after each round, and no node's
    neighbours are gathered in one place.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    pairs = pairs.checkpoint()
    before = None
    while True:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        # Larger neighbours of a node move to its smallest neighbour.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # So do the node itself and its smaller neighbours.
        lows = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(lows, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionAll(lows.select("a", F.col("low").alias("b")))
            .where("a > b")
            .distinct()
        )
        pairs = small.checkpoint()
        state = pairs.agg(
            F.count("*"), F.countDistinct("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).collect()[0]
        if state == before:
            break
        before = state
    roots = pairs.select(F.col("b").alias("node")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        roots.select("node", F.col("node").alias("component"))
    )
