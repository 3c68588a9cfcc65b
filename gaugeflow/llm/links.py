"""Groups of linked things, found with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.session import materialize


def groups(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """``node`` and ``root`` of every node in the links (a, b); linked nodes share the smallest node as root.

    Every round takes the smallest root among a node's neighbours and then that root's own root, so
    the number of rounds grows with the logarithm of the longest chain. With ``rounds`` it stops after
    so many; then far nodes of a group may have different roots.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    roots = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")))
    done = 0
    while True:
        near = both.join(roots.withColumnsRenamed({"node": "b", "root": "near"}), "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        lower = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        new = materialize(lower.join(above, "root").select("node", "old", F.least("root", "above").alias("root")))
        roots = new.select("node", "root")
        done += 1
        if done == rounds or new.where("old != root").isEmpty():
            return roots
