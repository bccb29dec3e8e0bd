"""Assigns rows to shards on a consistent-hash ring with bounded loads.

Every shard stands at many places of the ring, and a row belongs to the next one clockwise. Where that shard is full,
the row goes on to the next that has room, so that sizes stay near equal and few rows move when shards change.
Rows travel in ring segments, whose number is fixed: all decisions are taken over one small table of segment sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = 8192
PLACES_PER_SHARD = 64
#: Part by which a shard may exceed the mean size.
SLACK = 0.002


def clockwise(segment: Column, shards: int) -> Column:
    """All shards in the order in which they are met clockwise from a segment."""
    places = F.array_sort(F.flatten(F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.transform(
            F.sequence(F.lit(1), F.lit(PLACES_PER_SHARD)),
            lambda k: F.struct(F.pmod(F.xxhash64(s, k), F.lit(SEGMENTS)).alias("at"), s.alias("shard")),
        ),
    )))
    ahead = F.filter(places, lambda p: p["at"] >= segment)
    behind = F.filter(places, lambda p: p["at"] < segment)
    return F.array_distinct(F.transform(F.concat(ahead, behind), lambda p: p["shard"]))


def place_segments(sizes: DataFrame, shards: int, slack: float = SLACK) -> DataFrame:
    """Shard of every ring segment. ``sizes`` has ``segment`` and ``size``, at most SEGMENTS rows.

    Large segments choose first. A shard takes segments while it is below the mean size plus ``slack``, so at most
    its last segment exceeds that.
    """
    met = sizes.select("size", "segment", clockwise(F.col("segment"), shards).alias("shards"))
    in_order = F.sort_array(F.collect_list(F.struct("size", "segment", "shards")), asc=False)
    room = F.ceil(F.sum("size") / shards * (1 + slack))
    start = F.struct(F.array_repeat(F.lit(0).cast("bigint"), shards).alias("loads"), F.expr("cast(array() as array<int>)").alias("chosen"))

    def place(state: Column, part: Column, most: Column) -> Column:
        shard = F.filter(part["shards"], lambda s: F.get(state["loads"], s) < most)[0]
        loads = F.transform(state["loads"], lambda load, i: F.when(i == shard, load + part["size"]).otherwise(load))
        return F.struct(loads.alias("loads"), F.concat(state["chosen"], F.array(shard)).alias("chosen"))

    ring = met.agg(in_order.alias("parts"), room.alias("room"))
    chosen = F.aggregate("parts", start, lambda state, part: place(state, part, F.col("room")), lambda state: state["chosen"])
    placed = ring.select(F.explode(F.arrays_zip(F.col("parts.segment").alias("segment"), chosen.alias("shard"))).alias("p"))
    return placed.select("p.segment", "p.shard")


def assign_shards(rows: DataFrame, key: str, size: Column, shards: int, slack: float = SLACK) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot``, the row's gapless place in its shard, to every row.

    ``size`` is a positive whole number computed from a row. A NULL key is a key like others. Rows with equal keys
    share a shard. Input columns of these names are replaced after ``size`` is computed.
    """
    point = F.pmod(F.xxhash64(F.col(key)), F.lit(SEGMENTS)).cast("int")
    rest = [c for c in rows.columns if c not in ("size", "shard", "slot")]
    sized = rows.select(*rest, size.cast("bigint").alias("size"), point.alias("_segment"))
    sizes = sized.groupBy(F.col("_segment").alias("segment")).agg(F.sum("size").alias("size"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ring = sizes.join(place_segments(sizes, shards, slack), "segment").select(F.col("segment").alias("_segment"), "shard", before.alias("_before"))
    own = F.row_number().over(Window.partitionBy("_segment").orderBy(key, "size")) - 1
    return sized.withColumn("_own", own).join(F.broadcast(ring), "_segment").select(
        *rest, "size", "shard", (F.col("_before") + F.col("_own")).alias("slot"))
