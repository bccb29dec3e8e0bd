"""Joins texts whose sets of five-word shingles overlap by a Jaccard similarity of at least 0.8.

MinHash bands propose candidates: texts that share all minimum hashes of a band meet. Bands are as long as they can be
while a pair at the threshold meets with the wanted probability. All pairs among texts that met, directly or through
others, are then compared by their full shingle sets, block by block inside tasks, so that no pair is ever a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import add_result
from tessera.llm.words import mix, over_slices, slices, split_words, windows, word_hashes
from tessera.operators.lineage import connected_components
from tessera.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES = 32
DEPTH = 8
TARGET_RECALL = 0.9999
#: Most shingles and texts in one block, by expectation; two blocks are compared at a time.
BLOCK_SHINGLES, BLOCK_TEXTS = 1 << 18, 2048
_CELLS = 1 << 22
#: Rows of a matrix of text pairs that are worked on at a time.
_STRIP = 256

_SEEDS = np.random.default_rng(8).integers(0, 2**32, (2, TREES * DEPTH), dtype=np.uint32) | np.array([[0], [1]], np.uint32)


def prefix_length(similarity: float = SIMILARITY, recall: float = TARGET_RECALL) -> int:
    """The longest prefix at which a pair of that similarity meets in some tree with probability ``recall``."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Distinct shingle fingerprints of each text, sorted. A text of one to four words is one shingle."""
    words = split_words(texts)
    hashes = word_hashes(words)
    shingles, at = windows(words, hashes, SHINGLE_WORDS)
    bounds = np.searchsorted(at, words.first)
    sets = [np.unique(shingles[a:b]) for a, b in zip(bounds, bounds[1:])]
    for i in np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE_WORDS)):
        value = np.zeros(1, np.uint64)
        for h in hashes[words.first[i] : words.first[i + 1]]:
            value = mix(value * np.uint64(31) + h)
        sets[i] = value
    return sets


def _fingerprints(sets: list[np.ndarray]) -> np.ndarray:
    """One number for each shingle set; equal sets have equal numbers."""
    return np.array([mix(mix(s).sum(keepdims=True))[0] for s in sets], np.uint64).view(np.int64)


def tree_prefixes(sets: list[np.ndarray], length: int) -> np.ndarray:
    """For each set and tree, a number that stands for the tree and the first ``length`` minimum hashes."""
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    starts = np.cumsum(sizes) - sizes
    prefixes = np.zeros((len(sets), TREES), np.uint64)
    for tree in range(TREES):
        value = np.full(len(sets), tree + 1, np.uint64)
        for k in range(length):
            flip, times = _SEEDS[:, tree * DEPTH + k]
            value = mix(value * np.uint64(31) + np.minimum.reduceat((shingles ^ flip) * times, starts))
        prefixes[:, tree] = value
    return prefixes.view(np.int64)


def _sketch(length: int):
    def build(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts)
        some = np.flatnonzero([len(s) for s in sets])
        place = np.full(len(sets), -1)
        place[some] = np.arange(len(some))
        own = [sets[i] for i in some]
        take = pa.array(place, mask=place < 0)
        prefixes = tree_prefixes(own, length) if own else np.zeros((0, TREES), np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1, dtype=np.int32) * TREES), pa.array(prefixes.ravel()))
        return pa.StructArray.from_arrays([pa.array(_fingerprints(own)).take(take), lists.take(take)], ["node", "prefixes"])

    @F.arrow_udf("struct<node: bigint, prefixes: array<bigint>>")
    def sketch(column: pa.Array) -> pa.Array:
        return over_slices(column, build)

    return sketch


def shared_shingles(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set in ``a`` shares with each in ``b``."""
    codes = np.concatenate(a + b)
    owner = np.repeat(np.arange(len(a) + len(b)), [len(s) for s in a + b])
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    first = np.concatenate([[True], codes[1:] != codes[:-1]])
    column = np.cumsum(first) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    column = np.cumsum(np.diff(column, prepend=-1) > 0) - 1
    total = np.zeros((len(a), len(b)), np.float32)
    width = max(1, _CELLS // (len(a) + len(b)))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [at, at + width])
        has = np.zeros((len(a) + len(b), width), np.float32)
        has[owner[low:high], column[low:high] - at] = 1
        for rows in _strips(len(a)):
            total[rows] += has[: len(a)][rows] @ has[len(a) :].T
    return total


def _strips(n: int) -> list[slice]:
    return [slice(at, min(at + _STRIP, n)) for at in range(0, n, _STRIP)]


def compare_blocks(a: tuple[np.ndarray, np.ndarray, list[np.ndarray]], b: tuple[np.ndarray, np.ndarray, list[np.ndarray]], same: bool, similarity: float):
    """Links between two blocks of (nodes, copies, shingle sets): node, a node of its component, texts linked.

    Nearly all pairs of a large group of near copies are links, so they stay flags of one byte and are never listed.
    """
    sizes = [np.array([len(s) for s in block[2]]) for block in (a, b)]
    both = shared_shingles(a[2], b[2])
    linked = np.zeros(both.shape, bool)
    for rows in _strips(len(linked)):
        linked[rows] = both[rows] >= similarity * (sizes[0][rows, None] + sizes[1][None, :] - both[rows]) - 1e-6
    del both
    if same:
        np.fill_diagonal(linked, False)
    left, right = np.zeros(len(a[0]), np.int64), np.zeros(len(b[0]), np.int64)
    for rows in _strips(len(linked)):
        left[rows] = linked[rows] @ b[1]
        right += a[1][rows] @ linked[rows]
    nodes, counts = (a[0], left) if same else (np.concatenate([a[0], b[0]]), np.concatenate([left, right]))
    label, other = np.arange(len(nodes)), 0 if same else len(a[0])
    while True:
        new = label.copy()
        for rows in _strips(len(linked)):
            new[rows] = np.minimum(new[rows], np.where(linked[rows], label[other:], len(nodes)).min(axis=1))
            new[other:] = np.minimum(new[other:], np.where(linked[rows], label[rows, None], len(nodes)).min(axis=0))
        new = new[new]
        if (new == label).all():
            return nodes, nodes[label], counts
        label = new


def _verify(members: DataFrame, similarity: float) -> DataFrame:
    """Compare all pairs inside every group. ``members``: group, node, copies, shingles."""
    fill = F.greatest(F.sum(F.octet_length("shingles")) / (8 * BLOCK_SHINGLES), F.count("*") / BLOCK_TEXTS)
    sizes = members.groupBy("group").agg(F.ceil(fill).alias("blocks"))
    placed = members.join(sizes, "group").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    pairs = placed.withColumn("other", other).select(
        "node", "copies", "shingles", "own", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        at = None
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if at != (key := (row["group"], row["low"], row["high"])) and held:
                    out.append(links(held, at))
                    held = []
                at = key
                held.append(row)
            yield from merged(out)
        if held:
            yield from merged([links(held, at)])

    def links(rows: list[dict], key: tuple[int, int, int]):
        def block(number: int):
            own = [r for r in rows if r["own"] == number]
            return np.array([r["node"] for r in own]), np.array([r["copies"] for r in own]), [np.frombuffer(r["shingles"], np.uint64) for r in own]

        low = block(key[1])
        high = low if key[1] == key[2] else block(key[2])
        return compare_blocks(low, high, key[1] == key[2], similarity) if len(low[0]) and len(high[0]) else None

    def merged(found: list) -> Iterator[pa.RecordBatch]:
        found = [x for x in found if x]
        if found:
            nodes, labels, counts = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(labels), pa.array(counts.astype(np.int64))], ["node", "label", "links"])

    together = pairs.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
    return together.mapInArrow(compare, "node bigint, label bigint, links bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Add ``class_id`` and ``n_links`` to the keys of all documents.

    ``n_links`` counts the other documents at the given similarity or more, equal texts included. Linked documents,
    also those linked through others, share ``class_id``, the least key among them. A NULL or empty text links to
    nothing and is a class of its own. Rows with equal keys are documents of their own.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    length = prefix_length(similarity)
    sketched = cut_lineage(add_result(rows, _sketch(length)("text"), "node", "prefixes").drop("text"))
    nodes = sketched.filter("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("key").alias("least"), F.first("prefixes").alias("prefixes"))
    nodes = cut_lineage(nodes)

    met = nodes.select("node", F.explode("prefixes").alias("prefix"))
    shared = met.groupBy("prefix").agg(F.min("node").alias("first"), F.count("*").alias("n")).filter("n > 1")
    # A text is linked to the least of the heads it met, and so is every other head, which joins all that met.
    heads = met.join(shared, "prefix").groupBy("node").agg(F.collect_set("first").alias("heads"), F.min("first").alias("target"))
    linked = heads.select(F.explode(F.array_append("heads", F.col("node"))).alias("source"), "target")
    stars = cut_lineage(linked.filter("source != target").distinct())
    ends = stars.select(F.explode(F.array("source", "target")).alias("name")).distinct()
    groups = connected_components(ends, stars).select("node", F.col("component").alias("group"))

    members = cut_lineage(groups.join(nodes.select("node", "copies", "least"), "node"))
    found = cut_lineage(_verify(_with_shingles(rows, members), similarity))
    linked = found.filter("links > 0")
    edges = linked.filter("node != label").select(F.col("node").alias("source"), F.col("label").alias("target"))
    classes = connected_components(linked.select(F.col("node").alias("name")).distinct(), edges)
    counted = linked.groupBy("node").agg(F.sum("links").alias("links")).join(classes, "node")

    known = nodes.select("node", "copies", "least").join(counted, "node", "left").select(
        "node", F.coalesce("component", "node").alias("class"), "least",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    named = known.join(known.groupBy("class").agg(F.min("least").alias("class_id")), "class").select("node", "class_id", "n_links")
    named = cut_lineage(named)
    return sketched.select("key", "node").join(named, "node", "left").select(
        F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _with_shingles(rows: DataFrame, members: DataFrame) -> DataFrame:
    """The members with the shingles of one text that has them."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(0)):
                sets = [s for s in shingle_sets(texts) if len(s)]
                yield pa.RecordBatch.from_arrays([pa.array(_fingerprints(sets)), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    texts = rows.join(members.select(F.col("least").alias("_least")).distinct(), F.col("key").eqNullSafe(F.col("_least")), "left_semi")
    sets = texts.select("text").mapInArrow(read, "node bigint, shingles binary").dropDuplicates(["node"])
    return members.select("node", "group", "copies").join(sets, "node")
