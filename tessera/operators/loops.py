"""Loops of the lineage graph: nodes that wait on each other, and the order in which all others can be rebuilt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def cycle_core(edges: DataFrame) -> DataFrame:
    """Edges left after repeatedly removing nodes without incoming or without outgoing edges."""
    e = cut_lineage(edges.select("source", "target").filter(F.col("source") != F.col("target")).distinct())
    left = e.count()
    while left:
        e = cut_lineage(e.join(e.select(F.col("target").alias("source")).distinct(), "source", "left_semi")
                        .join(e.select(F.col("source").alias("target")).distinct(), "target", "left_semi").select("source", "target"))
        before, left = left, e.count()
        if left == before:
            break
    return e


def _least_ancestor(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` the smallest name among those that lead to it, itself included, as its ``colour``."""
    colours = cut_lineage(edges.select(F.explode(F.array("source", "target")).alias("node")).distinct().withColumn("colour", F.col("node")))
    turn = colours
    while not turn.isEmpty():
        offered = edges.join(turn, F.col("source") == F.col("node")).groupBy(F.col("target").alias("node")).agg(F.min("colour").alias("colour"))
        turn = cut_lineage(offered.join(colours.withColumnRenamed("colour", "own"), "node").filter("colour < own").select("node", "colour"))
        colours = cut_lineage(colours.join(turn, "node", "left_anti").unionByName(turn))
    return colours


def find_loops(edges: DataFrame) -> DataFrame:
    """``node`` and ``loop``, the smallest name in its loop, for all nodes on a cycle. A node with an edge to itself is a loop.

    In every round each node takes the smallest name that leads to it. The nodes that lead back to that name without leaving
    its colour form its loop; the others stay for the next round, and their edges between different colours go.
    """
    found = edges.filter("source = target").select(F.col("source").alias("node"), F.col("source").alias("loop")).distinct()
    rest = cycle_core(edges)
    while not rest.isEmpty():
        colours = _least_ancestor(rest)
        named = rest.join(colours.select(F.col("node").alias("source"), "colour"), "source").join(
            colours.select(F.col("node").alias("target"), F.col("colour").alias("other")), "target")
        inside = cut_lineage(named.filter("colour = other").select("source", "target", "colour"))
        back = turn = cut_lineage(colours.filter("node = colour").select("node"))
        while not turn.isEmpty():
            turn = cut_lineage(inside.join(turn.withColumnRenamed("node", "target"), "target", "left_semi").select(F.col("source").alias("node")).distinct()
                               .join(back, "node", "left_anti"))
            back = cut_lineage(back.unionByName(turn))
        loops = colours.join(back, "node", "left_semi").select("node", F.col("colour").alias("loop"))
        real = loops.join(loops.groupBy("loop").count().filter("count > 1"), "loop", "left_semi").select("node", "loop")
        found = cut_lineage(found.join(real, "node", "left_anti").unionByName(real))
        ends = [back.withColumnRenamed("node", end) for end in ("source", "target")]
        rest = cycle_core(inside.join(ends[0], "source", "left_anti").join(ends[1], "target", "left_anti"))
    return found


def refresh_plan(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every node's ``stage``, its ``loop`` if it is in one, and whether it is ``blocked``, by a loop before it or its own.

    A node is rebuilt after the sources of its edges, so its stage is one above the highest of theirs. The nodes of a loop
    share a stage. In each round all nodes that wait for nothing are placed.
    """
    loops = cut_lineage(find_loops(edges))
    member = cut_lineage(nodes.select(F.col("name").alias("node")).distinct().join(loops, "node", "left").withColumn("part", F.coalesce("loop", "node")))
    part = lambda end: member.select(F.col("node").alias(end), F.col("part").alias(f"{end}_part"))
    waits = edges.join(part("source"), "source").join(part("target"), "target").filter("source_part != target_part")
    waits = cut_lineage(waits.select(F.col("source_part").alias("source"), F.col("target_part").alias("part")).distinct())
    left = cut_lineage(member.groupBy("part").agg(F.max(F.col("loop").isNotNull()).alias("blocked")))
    placed, stage = [], 0
    while not left.isEmpty():
        ready = cut_lineage(left.join(waits, "part", "left_anti").withColumn("stage", F.lit(stage)))
        placed.append(ready)
        done = waits.join(ready.select(F.col("part").alias("source"), F.col("blocked").alias("behind")), "source")
        behind = done.groupBy("part").agg(F.max("behind").alias("behind"))
        left = cut_lineage(left.join(ready, "part", "left_anti").join(behind, "part", "left").select(
            "part", (F.col("blocked") | F.coalesce("behind", F.lit(False))).alias("blocked")))
        waits = cut_lineage(waits.join(ready.select(F.col("part").alias("source")), "source", "left_anti"))
        stage += 1
    stages = placed[0] if placed else left.withColumn("stage", F.lit(0))
    for more in placed[1:]:
        stages = stages.unionByName(more)
    return member.join(stages, "part").select("node", "stage", "loop", "blocked")
