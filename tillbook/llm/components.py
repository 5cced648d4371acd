"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (src, dst); a root stands for its component.

    Each round joins every node to its first neighbour in a random order that
    changes with the round, and keeps only links between the joined parts.
    Their number falls by a constant factor a round, for long chains too.  Links
    stay distributed.  A table without links gives a table without rows.
    """
    links = links.where("src != dst").select("src", "dst").distinct().checkpoint()
    names: DataFrame | None = None
    step = 0
    while not links.isEmpty():
        order = F.xxhash64("other", F.lit(step))
        ends = links.select(F.col("src").alias("node"), F.col("dst").alias("other")).unionAll(
            links.select(F.col("dst").alias("node"), F.col("src").alias("other")))
        ends = ends.unionAll(ends.select("node", F.col("node").alias("other")))
        parents = (ends.groupBy("node").agg(F.min(F.struct(order.alias("o"), F.col("other"))).alias("first"))
                   .select("node", F.col("first.other").alias("parent"))).checkpoint()
        for end in ("src", "dst"):
            links = (links.join(parents.withColumnRenamed("node", end), end, "left")
                     .withColumn(end, F.coalesce("parent", end)).drop("parent"))
        links = links.where("src != dst").distinct().checkpoint()
        if names is None:
            names = parents.withColumnRenamed("parent", "root")
        else:
            moved = parents.select(F.col("node").alias("root"), "parent")
            names = names.join(moved, "root", "left").select("node", F.coalesce("parent", "root").alias("root"))
        names = names.checkpoint()
        step += 1
    if names is None:
        return links.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    return names
