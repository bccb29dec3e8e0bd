"""Impact level of every lineage node, kept current as node and edge writes land.

A level only tells whether more than two or more than five other nodes can be reached, so six names for each node decide it,
whatever the size of the graph. New edges offer names to their sources, which pass on what they gained to the nodes before
them. Sets only grow, so the result depends neither on the order of the writes nor on how they were split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.lineage import HIGH_IMPACT, impact_level, known_endpoints
from tessera.session import cut_lineage
from tessera.sources.schemas import LINEAGE_EDGES, LINEAGE_NODES
from tessera.streaming.tables import KeyedTable, run_available

#: One name more than a high level needs to be exceeded.
HELD_NAMES = HIGH_IMPACT + 1

_NAME = T.StructType().add("name", "string")
_EDGE = T.StructType().add("source", "string").add("target", "string")
_REACH = T.StructType().add("name", "string").add("reached", T.ArrayType(T.StringType()))


class ImpactTables:
    """Distinct nodes and edges written so far, and up to six names that each node reaches."""

    def __init__(self, spark: SparkSession, out: str):
        self.nodes = KeyedTable(spark, f"{out}/nodes", ["name"], _NAME)
        self.edges = KeyedTable(spark, f"{out}/edges", ["source", "target"], _EDGE)
        self.reach = KeyedTable(spark, f"{out}/reach", ["name"], _REACH)

    def levels(self) -> DataFrame:
        reached = self.nodes.current().join(self.reach.current(), "name", "left")
        return reached.select(F.col("name").alias("node"), impact_level(F.coalesce(F.size("reached"), F.lit(0))).alias("impact_level"))

    def update(self, writes: DataFrame, epoch: int) -> None:
        """Take in writes of nodes (``source`` alone) and edges (``source`` and ``target``)."""
        writes = cut_lineage(writes.distinct())
        named = writes.filter("target is null").select(F.col("source").alias("name"))
        pairs = writes.filter("target is not null")
        new_nodes = cut_lineage(named.join(self.nodes.rows_for(named, epoch), "name", "left_anti"))
        new_edges = cut_lineage(pairs.join(self.edges.rows_for(pairs, epoch), ["source", "target"], "left_anti"))
        self.nodes.write(epoch, new_nodes)
        self.edges.write(epoch, new_edges)

        # An edge counts from when it and both its nodes are known.
        live = cut_lineage(known_endpoints(self.edges.current(before=epoch + 1), self.nodes.current(before=epoch + 1)).filter("source != target"))
        started = live.join(new_edges, ["source", "target"], "left_semi")
        for end in ("source", "target"):
            started = started.unionByName(live.join(new_nodes.withColumnRenamed("name", end), end, "left_semi").select("source", "target"))
        before = cut_lineage(self.reach.current(before=epoch))
        gained = cut_lineage(before.limit(0))
        turn = cut_lineage(started.select(F.col("source").alias("name")).distinct())
        while not turn.isEmpty():
            known = gained.unionByName(before.join(gained, "name", "left_anti"))
            grown = cut_lineage(_grown(turn, live, known))
            gained = cut_lineage(grown.unionByName(gained.join(grown, "name", "left_anti")))
            turn = cut_lineage(live.join(grown.select(F.col("name").alias("target")), "target", "left_semi").select(F.col("source").alias("name")).distinct())
        self.reach.write(epoch, gained)


def _grown(turn: DataFrame, live: DataFrame, known: DataFrame) -> DataFrame:
    """Those nodes of ``turn`` that reach more names than before, with the names: their targets and what these reach."""
    near = live.join(turn.withColumnRenamed("name", "source"), "source", "left_semi").select(F.col("source").alias("name"), "target")
    own = known.join(turn, "name", "left_semi")
    through = near.join(known.withColumnRenamed("name", "target"), "target").select("name", F.explode("reached").alias("reached"))
    offered = near.select("name", F.col("target").alias("reached")).unionByName(through).unionByName(own.select("name", F.explode("reached").alias("reached")))
    place = F.row_number().over(Window.partitionBy("name").orderBy("reached"))
    held = offered.filter("name != reached").distinct().withColumn("place", place).filter(F.col("place") <= HELD_NAMES)
    sets = held.groupBy("name").agg(F.collect_list("reached").alias("reached"))
    sizes = own.select("name", F.size("reached").alias("size"))
    return sets.join(sizes, "name", "left").filter(F.size("reached") > F.coalesce("size", F.lit(0))).select("name", "reached")


def lineage_impact_stream(spark: SparkSession, landing: str, out: str, files_per_trigger: int = 1) -> DataFrame:
    """Bring the levels up to date with the writes landed in ``<landing>/nodes`` and ``<landing>/edges``; returns all levels."""
    read = lambda schema, name: spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(f"{landing}/{name}")
    named = read(LINEAGE_NODES, "nodes").select(F.col("name").alias("source"), F.lit(None).cast("string").alias("target"))
    tables = ImpactTables(spark, out)
    run_available(named.unionByName(read(LINEAGE_EDGES, "edges").select("source", "target")), f"{out}/_checkpoints/lineage_impact", tables.update)
    return tables.levels()
