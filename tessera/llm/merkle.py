"""Merkle trees over grouped rows, with a proof for every row that it belongs to the one root of the table.

Rows of a group are leaves in order of their key. Runs of aligned leaves form blocks, each hashed by one task. The blocks
then climb together: in every round a block swaps subtree roots with one block of each neighbouring subtree and hashes
their common ancestor itself. So every block ends up with its own upper proof, and nothing has to be handed down again.
The groups' roots form a last tree in the same way.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tessera.session import cut_lineage

FANOUT = 3
#: Levels of a tree that one task hashes: a block has up to ``FANOUT ** BLOCK_LEVELS`` leaves.
BLOCK_LEVELS = 7

PROOF = ArrayType(StructType().add("before", "string").add("after", "string"))


def row_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of a row's values, each written as its length in bytes, a colon and its text, or ``-`` if NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that ``digest`` leads to along ``proof``."""
    return F.aggregate(proof, digest, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def climb(digests: list[str], levels: int | None = None) -> list[list[str]]:
    """Levels of the tree above ``digests``, them included: so many, or up to a single root."""
    tree = [digests]
    while len(tree) <= levels if levels is not None else len(tree[-1]) > 1:
        below = tree[-1]
        tree.append([sha256("".join(below[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(below), FANOUT)])
    return tree


def _numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add ``_place``, the number of rows before each in its group, and ``_size``, the group's. No group needs a task of its own."""
    at = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn("_at", F.monotonically_increasing_id())
    at = cut_lineage(at.withColumn("_part", F.shiftright("_at", 33)))
    runs = at.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    every = Window.partitionBy(group)
    before = F.coalesce(F.sum("_n").over(every.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = runs.select(group, "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(every).alias("_size"))
    return at.join(offsets, [group, "_part"]).withColumn("_place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def exchange(nodes: DataFrame) -> DataFrame:
    """Roots of groups of nodes, with each node's proof.

    ``nodes``: ``group``, ``place`` (from 0, without gaps), ``size`` of the group, and ``digest``. Adds ``proof``;
    ``digest`` becomes the group's root. A lone node is its own root.
    """
    state = cut_lineage(nodes.select("group", "place", "size", "digest", F.array().cast(PROOF).alias("proof")))
    most = state.agg(F.max("size")).first()[0] or 0
    span = 1
    while span < most:
        # One subtree has ``span`` nodes, the last one fewer, whose nodes then answer several others.
        within = F.col("place") % span
        first = F.col("place") - F.col("place") % (FANOUT * span) + F.col("side") * span
        asked = state.select("group", "place", "size", F.explode(F.sequence(F.lit(0), F.lit(FANOUT - 1))).alias("side")).withColumn("first", first)
        partner = F.col("first") + within % F.least(F.lit(span), F.col("size") - F.col("first"))
        asked = asked.filter(F.col("first") < F.col("size")).select("group", "place", "side", partner.alias("partner"))
        roots = state.select("group", F.col("place").alias("partner"), "digest")
        runs = asked.join(roots, ["group", "partner"]).groupBy("group", "place").agg(F.sort_array(F.collect_list(F.struct("side", "digest"))).alias("run"))
        side = F.floor(F.col("place") % (FANOUT * span) / span)
        text = lambda wanted: F.array_join(F.transform(F.filter("run", wanted), lambda x: x["digest"]), "")
        step = F.struct(text(lambda x: x["side"] < side).alias("before"), text(lambda x: x["side"] > side).alias("after"))
        grows = F.col("size") > span
        state = cut_lineage(state.join(runs, ["group", "place"]).select(
            "group", "place", "size", F.when(grows, F.sha2(text(lambda x: F.lit(True)), 256)).otherwise(F.col("digest")).alias("digest"),
            F.when(grows, F.array_append("proof", step)).otherwise(F.col("proof")).alias("proof")))
        span *= FANOUT
    return state.drop("size")


def prove(rows: DataFrame, digest: str, key: str, group: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows whose column ``digest`` holds their leaves.

    Leaves ascend by ``key`` within each value of the text column ``group``; every three neighbours, or fewer at the end,
    become their hash until one node is left, the group's subroot. Subroots, ordered by group, lead to the root in the same
    way. NULL keys and groups come first; rows with equal keys are ordered by their digest. ``proof`` has one entry for each
    level, with the siblings ``before`` and ``after``. Input columns of these names are replaced.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    named = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), F.col(digest).alias("_digest"), F.col(key).alias("_key"),
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("_group"))
    leaves = _numbered(named, "_group", "_key", "_digest").drop("_key")
    leaves = leaves.withColumn("_block", F.floor(F.col("_place") / FANOUT**BLOCK_LEVELS))

    def tree(block: pa.Table) -> tuple[pa.Table, list[list[str]]]:
        block = block.sort_by("_place")
        whole = block["_size"][0].as_py() <= FANOUT**BLOCK_LEVELS
        return block, climb(block["_digest"].to_pylist(), None if whole else BLOCK_LEVELS)

    def root_of(block: pa.Table) -> pa.Table:
        top = block.select(["_group", "_block", "_size"]).slice(0, 1)
        return top.append_column("digest", pa.array([tree(block)[1][-1][0]]))

    tops = leaves.select("_group", "_block", "_size", "_place", "_digest").groupBy("_group", "_block").applyInArrow(
        root_of, "_group string, _block bigint, _size bigint, digest string")
    blocks = exchange(tops.select(
        F.col("_group").alias("group"), F.col("_block").alias("place"), F.ceil(F.col("_size") / FANOUT**BLOCK_LEVELS).alias("size"), "digest"))

    subroots = _numbered(blocks.filter("place = 0").select("group", "digest", F.lit(0).alias("all")), "all", "group")
    names = subroots.select("group", F.col("_place").alias("place"), F.col("digest").alias("subroot"))
    roots = exchange(subroots.select(F.col("all").alias("group"), F.col("_place").alias("place"), F.col("_size").alias("size"), "digest"))
    roots = names.join(roots.select("place", F.col("digest").alias("root"), F.col("proof").alias("above")), "place").drop("place")
    upper = blocks.drop("digest").join(roots, "group").select(
        F.col("group").alias("_group"), F.col("place").alias("_block"), "subroot", "root", F.concat("proof", "above").alias("proof"))

    def proofs(block: pa.Table, above: pa.Table) -> pa.Table:
        block, levels = tree(block)
        above = above.to_pylist()[0]
        before, after, steps, first = [], [], [], 0
        place = np.arange(len(block))
        for level in levels[:-1]:
            for i in range(len(level)):
                start = i - i % FANOUT
                before.append("".join(level[start:i]))
                after.append("".join(level[i + 1 : start + FANOUT]))
            steps.append(first + place)
            first, place = first + len(level), place // FANOUT
        for run in above["proof"]:
            before.append(run["before"])
            after.append(run["after"])
            steps.append(np.full(len(block), len(before) - 1))
        runs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
        at = np.stack(steps, 1).ravel() if steps else np.zeros(0, np.int64)
        ends = pa.array(np.arange(len(block) + 1, dtype=np.int32) * len(steps))
        columns = [pa.array([above[c]] * len(block)) for c in ("subroot", "root")]
        return pa.table([block["_row"], *columns, pa.ListArray.from_arrays(ends, runs.take(pa.array(at)))], ["_row", "subroot", "root", "proof"])

    schema = StructType([named.schema["_row"]]).add("subroot", "string").add("root", "string").add("proof", PROOF)
    found = leaves.groupBy("_group", "_block").cogroup(upper.groupBy("_group", "_block")).applyInArrow(proofs, schema)
    return found.select("_row.*", "subroot", "root", "proof")
