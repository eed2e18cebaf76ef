"""Connected components of large, skewed graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.storage import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """(node, component): for each node of `edges` (a, b) the smallest node it
    can reach. Nodes are longs; repeated edges and loops are harmless.

    Each round first points the larger neighbours of a node at its smallest
    neighbour, then does the same among its smaller neighbours, until every
    component is a star. A node's smallest neighbour is a pre-aggregated
    minimum, so no task gathers a node's neighbours.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = workspace.write("links-0", pairs)
    seen, step = None, 0
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == seen or state[0] == 0:
            break
        seen, step = state, step + 1
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = workspace.write(f"links-{step}-large", large)
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(lowest).distinct())
        pairs = workspace.write(f"links-{step}", small)
    ends = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(ends)
