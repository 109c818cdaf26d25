"""Breadth-first reachability over an edge table.

Each round joins the current frontier to the edges, removes nodes already reached
(``left_anti``) and appends the rest with the next depth. Rounds stop when the frontier
is empty, so cycles terminate and every node is reported once with its shortest
distance. Each round's new nodes are checkpointed to the session's shared checkpoint
folder, so the reached set is a union of materialised rounds: the plan stays small
however deep the graph is, and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import checkpoint_dir


def shortest_distances(seeds: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Distance from every node that can reach a seed.

    ``seeds``: node. ``edges``: src, dst (src → dst). A node is reported when following
    edges forward from it reaches a seed; seeds have depth 0.
    Returns node, depth.
    """
    spark = seeds.sparkSession
    checkpoint_dir(spark)
    edges = edges.select("src", "dst").distinct().checkpoint(eager=True)  # read in every round
    reached = seeds.select("node").distinct().withColumn("depth", F.lit(0)).checkpoint(eager=True)
    frontier = reached
    depth = 0
    while max_rounds is None or depth < max_rounds:
        depth += 1
        step = (
            frontier.select(F.col("node").alias("dst"))
            .join(edges, "dst")
            .select(F.col("src").alias("node"))
            .distinct()
            .join(reached.select("node"), "node", "left_anti")
            .withColumn("depth", F.lit(depth))
        ).checkpoint(eager=True)
        if step.isEmpty():
            break
        # The reached set stays a union of checkpointed rounds: its lineage is a list of
        # materialised leaves, so it needs no checkpoint of its own.
        reached = reached.unionByName(step)
        frontier = step
    return reached


def reachable_pairs(edges: DataFrame) -> DataFrame:
    """(src, dst) for every two nodes joined by a path of one or more edges, each pair once.

    Each round extends only the pairs that the last one found, so cycles end. A node on a cycle
    reaches itself.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select("src", "dst").distinct().checkpoint()
    reached = fresh = edges
    while not fresh.isEmpty():
        further = fresh.select("src", F.col("dst").alias("via")).join(edges.withColumnRenamed("src", "via"), "via").select("src", "dst").distinct()
        fresh = further.join(reached, ["src", "dst"], "left_anti").checkpoint()
        reached = reached.unionByName(fresh)
    return reached
