"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepulse.llm.corpus import stored


def _nearest(links: DataFrame, far: str, near: str) -> DataFrame:
    """Each `far` node with the smallest `near` node it is linked to."""
    return links.groupBy(F.col(far).alias("hub")).agg(F.min(near).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, root.

    `links` has columns a and b. Rounds alternate between tying a node's larger neighbours and
    its smaller ones to the smallest node next to it, until every node hangs on its root; the
    number of rounds grows with the logarithm of the longest chain. Minima are taken before
    rows are shuffled and joins carry single links, so a node with very many neighbours is no
    group that one task must hold. Each round is stored, which keeps plans short.
    """
    tied = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct()
    tied = stored(tied, "components")
    while True:
        # Larger neighbours of each node move to the smallest node in its neighbourhood.
        both = tied.union(tied.select(F.col("low"), F.col("high"))).toDF("hub", "other")
        least = _nearest(both, "hub", "other").select("hub", F.least("hub", "least").alias("least"))
        moved = both.where("other > hub").join(least, "hub").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        # Each node and its smaller neighbours then move to the smallest of them.
        lowest = _nearest(moved, "high", "low")
        joined = moved.join(lowest, moved["high"] == lowest["hub"])
        down = joined.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        new = stored(down.union(lowest.select("hub", "least")).distinct(), "components")
        # Done when no root hangs on another node and each node has one root.
        roots = new.select(F.col("low").alias("high")).distinct()
        if new.join(roots, "high", "left_semi").isEmpty() and new.groupBy("high").count().where("count > 1").isEmpty():
            return new.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots.select("high", "high"))
        tied = new
