"""How many nodes lie before and after every node of a graph, without a row for every pair of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.lineage import reversed_edges
from tessera.session import cut_lineage

#: Hashes kept for a node. Up to as many reachable nodes are counted exactly; beyond, the standard error is 1 / sqrt(KEPT).
KEPT = 2048


def count_reachable(edges: DataFrame, nodes: DataFrame, kept: int = KEPT) -> DataFrame:
    """(node, reachable): how many other nodes can be reached from each node along ``edges(source, target)``.

    Every node keeps the least ``kept`` hashes among the nodes that it reaches, itself included. New hashes go one edge
    back in each round. A hash that doesn't fit into a node's list can't fit into those of the nodes before it, so it
    ends there, and the lists hold ``kept`` rows a node at most, however large the graph. The rounds are as many as the
    longest of all shortest paths has edges. From a full list, the number follows from how densely its hashes lie.
    """
    steps = cut_lineage(edges.filter("source != target").select("source", "target").distinct())
    own = nodes.select(F.col("name").alias("node"), F.xxhash64("name").alias("hash"), F.lit(True).alias("fresh"))
    lists = cut_lineage(own.distinct())
    least = Window.partitionBy("node").orderBy("hash")
    while not (fresh := lists.filter("fresh")).isEmpty():
        # A merge join: broadcasting the edges would send them through the driver again in every round.
        offered = fresh.join(steps.hint("merge"), F.col("node") == F.col("target")).select(F.col("source").alias("node"), "hash", "fresh")
        # A hash that a node already has isn't fresh, though it may be offered again.
        known = lists.withColumn("fresh", F.lit(False)).unionByName(offered).groupBy("node", "hash").agg(F.min("fresh").alias("fresh"))
        lists = cut_lineage(known.withColumn("place", F.row_number().over(least)).filter(F.col("place") <= kept).drop("place"))
    # Hashes are spread evenly over 2^64 values from -2^63 on.
    share = (F.max("hash").cast("double") + 2.0**63) / 2.0**64
    found = F.when(F.count("*") < kept, F.count("*")).otherwise(F.round((kept - 1) / share).cast("bigint"))
    return lists.groupBy("node").agg((found - 1).alias("reachable"))


def lineage_reach(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Number of other nodes upstream and downstream of every node, those on cycles with it included once."""
    up = count_reachable(reversed_edges(edges), nodes).withColumnRenamed("reachable", "upstream")
    return up.join(count_reachable(edges, nodes).withColumnRenamed("reachable", "downstream"), "node")
