"""Connected components of links that may not fit any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every linked
    node but the roots themselves. ``links`` has two long columns.

    A distributed union-find: each round hangs a node's smaller neighbours
    under the smallest of them, then lifts every node to its parent's parent.
    Both steps work on links alone, keep the components, and halve the depth;
    the end is reached when each node hangs under a root.
    """
    a, b = links.columns
    tree = stored(links.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct(), "links")
    while True:
        least = tree.groupBy("node").agg(F.min("root").alias("least"))
        hung = tree.join(least, "node").select(F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"),
                                               F.col("least").alias("root"))
        hung = stored(hung.distinct(), "links")
        up = hung.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("up"))
        tree = hung.join(up, "root", "left").select("node", F.coalesce("up", "root").alias("root"), F.col("up").isNotNull().alias("lifted"))
        tree = stored(tree, "links")
        state = tree.groupBy("node").agg(F.count("*").alias("n"), F.max("lifted").alias("lifted")).filter("n > 1 OR lifted")
        if state.isEmpty():
            return tree.select("node", "root")
        tree = tree.select("node", "root").distinct()
