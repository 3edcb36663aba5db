"""Connected components of a large graph with DataFrame operations only.

The alternating large-star / small-star method (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014) turns the edge list into stars around each component's smallest node in a logarithmic
number of rounds.  Each round is a few aggregations and joins; a node of huge degree is combined map-side by
the ``min`` aggregation.  Lineage is cut every round with a reliable checkpoint in the session's
checkpoint folder, so a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 64


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    out = (both.filter(F.col("v") > F.col("u")).join(mins, "u")
           .select(F.col("v").alias("u"), F.col("m").alias("v")))
    return out.filter(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    directed = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    mins = directed.groupBy("u").agg(F.min("v").alias("m"))
    joined = directed.join(mins, "u")
    neighbours = joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = joined.select("u", F.col("m").alias("v"))
    out = neighbours.unionByName(centre)
    return out.filter(F.col("u") != F.col("v")).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node points at one smaller node at most, and at none that points on."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("points"), F.lit(0).alias("is_centre")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("points"), F.lit(1).alias("is_centre")))
    ends = ends.groupBy("node").agg(F.sum("points").alias("points"), F.max("is_centre").alias("is_centre"))
    return ends.filter("points > 1 or points = 1 and is_centre = 1").isEmpty()


def _stars(edges: DataFrame, max_rounds: int) -> DataFrame:
    """``u, v`` for each node ``u`` of a component but its smallest one, ``v``."""
    current = (edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
               .filter(F.col("u") != F.col("v")).distinct())
    current = current.checkpoint()
    rounds = 0
    while not _are_stars(current):
        if rounds == max_rounds:
            raise RuntimeError("connected components did not converge")
        current = _small_star(_large_star(current)).checkpoint()
        rounds += 1
    return current


def linked_nodes(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``node, component`` of the nodes that have an edge to another one."""
    stars = _stars(edges, max_rounds)
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """The distinct ``nodes`` with their ``component``, the smallest node of it.

    ``nodes``: column ``node`` and any others; ``edges``: columns ``u``, ``v`` (direction and repeats do not matter).
    """
    # Each node has one label at most, and few nodes have any, so labels are looked up without sorting the nodes.
    labels = _stars(edges, max_rounds).groupBy("u").agg(F.min("v").alias("component")).hint("shuffle_hash")
    # Distinct after the join, as rows of one node are then together already.
    return (nodes.join(labels.withColumnRenamed("u", "node"), "node", "left")
            .select(*nodes.columns, F.least(F.coalesce("component", F.col("node")), F.col("node")).alias("component")).distinct())
