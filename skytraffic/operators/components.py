"""Connected components of a graph that is held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytraffic.session import landed


def _nearest(links: DataFrame) -> DataFrame:
    """For each node `a` the smallest node among itself and its neighbours `b`."""
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def component_roots(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    `links` has the columns a and b; direction, repeats and links of a node to
    itself don't matter. Returns one row (node, root) per node that has a link
    to another; nodes without one are not in the result. Empty links give an
    empty result.

    Larger and smaller neighbours are attached to the smallest neighbour in
    turn, which needs about log(n) steps for n nodes and never more links than
    the input has. Minima are taken before rows move and written first, so that
    Spark can split a hub's links when it joins them; no group has to fit in one task.
    """
    tree = landed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "components")
    before = None
    while True:
        state = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return tree.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                tree.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(landed(_nearest(both), "components"), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        tree = landed(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "components")
