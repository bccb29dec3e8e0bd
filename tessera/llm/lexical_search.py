"""Ranks documents for search items by their terms, without scoring equal documents twice.

Of every document only the terms that some item has are kept, with their counts: its bag. Documents whose bags and length
marks are identical score alike for every item, so they form a class that is scored once. A class keeps its documents with
the least keys, as many as an item can report, and the best classes of each item are expanded by them.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import Words, slices, split_words, word_hashes
from tessera.session import cut_lineage

#: Bytes of item texts that are sought at a time; more items take several passes over the documents.
BLOCK_BYTES = 16 << 20
#: Scores, and parts of scores, that one step of a task computes.
STEP_SCORES = 1 << 20

_GAP = np.ones(256, bool)
_GAP[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Terms of each text, runs of ASCII letters, digits and all characters beyond ASCII, and their fingerprints; A to Z are lower-cased."""
    words = split_words(texts, _GAP)
    return words, word_hashes(Words(_LOWER[words.data], words.offsets, words.start, words.end, words.first))


def _bags(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """For each text how many terms it has, and the places in ``known`` and counts of those that are there."""
    words, hashes = terms(texts)
    place = np.searchsorted(known, hashes)
    place[place == len(known)] = 0
    hit = known[place] == hashes
    found, counts = np.unique(words.text_of[hit] * len(known) + place[hit], return_counts=True)
    pairs = np.stack([found % len(known), counts], 1).astype(np.int32)
    bounds = np.searchsorted(found, np.arange(len(texts) + 1) * len(known))
    return words.counts, [pairs[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


def _bags_of(docs: DataFrame, known: np.ndarray) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                counts, bags = _bags(part, known)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), pa.array(counts, pa.int64()), pa.array(bags, pa.binary())], ["key", "n", "bag"])
                at += len(part)

    return docs.mapInArrow(read, "key bigint, n bigint, bag binary").filter("n > 0")


def _holders(bags: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each sought term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32)
            total += np.bincount(pairs[::2], minlength=n_terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    total = np.zeros(n_terms, np.int64)
    for row in bags.select("bag").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[row.term] = row.n
    return total


class _Postings:
    """Items and weights of every term, term after term."""

    def __init__(self, term: np.ndarray, item: np.ndarray, weight: np.ndarray, n_terms: int, n_items: int):
        order = np.argsort(term, kind="stable")
        self.item, self.weight, self.n_items = item[order], weight[order], n_items
        self.first = np.searchsorted(term[order], np.arange(n_terms + 1))

    def scores(self, bags: list[np.ndarray], marks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Scores of runs of classes: the first class of a run, and a row of scores for each. All are exact below 2**53."""
        sizes = np.cumsum([0, *[(self.first[b[:, 0] + 1] - self.first[b[:, 0]]).sum() + self.n_items for b in bags]])
        at = 0
        while at < len(bags):
            to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + STEP_SCORES, "right")) - 1)
            pairs = np.concatenate(bags[at:to]).astype(np.int64)
            own = np.repeat(np.arange(to - at), [len(b) for b in bags[at:to]])
            share = 10**9 * pairs[:, 1] // (1000 * pairs[:, 1] + 8 * marks[at:to][own])
            first = self.first[pairs[:, 0]]
            times = self.first[pairs[:, 0] + 1] - first
            post = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            cell = np.repeat(own * self.n_items, times) + self.item[post]
            total = np.bincount(cell, self.weight[post] * np.repeat(share, times), (to - at) * self.n_items)
            yield at, total.astype(np.int64).reshape(to - at, self.n_items)
            at = to


def _best_classes(classes: DataFrame, postings: _Postings, k: int) -> DataFrame:
    """The ``k`` best classes for each item among those of each task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item, score, least = np.zeros((3, 0), np.int64)
        keys = np.zeros(0, object)
        bar = np.ones(postings.n_items, np.int64)
        for batch in batches:
            bags = [np.frombuffer(x, np.int32).reshape(-1, 2) for x in batch.column(0).to_pylist()]
            members = np.empty(len(bags), object)
            members[:] = batch.column(2).to_pylist()
            heads = np.array([np.iinfo(np.int64).min if m[0] is None else m[0] for m in members], np.int64)
            for at, scores in postings.scores(bags, batch.column(1).to_numpy()):
                own, new = np.nonzero(scores >= bar)
                item, score = np.concatenate([item, new]), np.concatenate([score, scores[own, new]])
                least, keys = np.concatenate([least, heads[at + own]]), np.concatenate([keys, members[at + own]])
                order = np.lexsort((least, -score, item))
                place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
                order = order[place < k]
                item, score, least, keys = item[order], score[order], least[order], keys[order]
                full = np.flatnonzero(np.bincount(item, minlength=postings.n_items) == k)
                bar[full] = score[np.searchsorted(item, full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(score), pa.array(list(keys), pa.list_(pa.int64()))], ["item", "score", "keys"])

    return classes.select("bag", "mark", "keys").mapInArrow(search, "item bigint, score bigint, keys array<bigint>")


def rank_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: ``item``, ``rank`` from 1, ``key`` and ``score``.

    A score sums, over the terms that an item shares with a document, a weight that falls with the number of documents
    holding the term, times a share that grows with its count there and falls with the document's length. Equal scores are
    ranked by ascending key, NULL first. A document scores above 0 or isn't reported, so NULL and empty texts never are. Rows
    with equal keys are documents of their own; rows with equal item ids are one item. Ids and keys are whole numbers.
    """
    size = F.ceil(F.coalesce(F.sum(F.octet_length(item_text)), F.lit(0)) / BLOCK_BYTES)
    blocks = max(1, items.agg(size.alias("n")).first().n)
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).filter("text != ''")
    wanted = items.select(F.col(item).cast("bigint").alias("item"), F.col(item_text).alias("text"))
    found = None
    for block in range(blocks):
        own = wanted.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toArrow()
        part = _rank(rows, own, k)
        found = part if found is None else found.unionByName(part)
    return found.select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")


def _rank(rows: DataFrame, items: pa.Table, k: int) -> DataFrame:
    words, hashes = terms(items["text"])
    ids = {x: i for i, x in enumerate(dict.fromkeys(items["item"].to_pylist()))}
    number = np.array([ids[x] for x in items["item"].to_pylist()], np.int64)
    known, term = np.unique(hashes, return_inverse=True)
    pairs = np.unique(np.stack([number[words.text_of], term], 1), axis=0) if len(known) else np.zeros((0, 2), np.int64)
    if not len(known):
        return rows.sparkSession.createDataFrame([], "item bigint, rank int, key bigint, score bigint")

    bags = cut_lineage(_bags_of(rows, known))
    total = bags.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    weights = np.array([floor(1000 * log((2 * total.docs + 2) / (2 * n + 1))) for n in _holders(bags, len(known)).tolist()], np.int64)
    postings = _Postings(pairs[:, 1], pairs[:, 0], weights[pairs[:, 1]], len(known), len(ids))

    mark = F.expr(f"10L + (90L * n * {total.docs}L) div {total.terms}L")
    marked = bags.filter(F.octet_length("bag") > 0).select("key", "bag", mark.alias("mark"))
    same = marked.withColumn("print", F.xxhash64("bag", "mark"))
    first = F.row_number().over(Window.partitionBy("print", "mark", "bag").orderBy("key"))
    members = same.withColumn("place", first).filter(F.col("place") <= k)
    classes = members.groupBy("print", "mark", "bag").agg(F.sort_array(F.collect_list(F.struct("place", "key"))).alias("keys"))

    best = _best_classes(classes.select("bag", "mark", F.transform("keys", lambda x: x["key"]).alias("keys")), postings, k)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "key"))
    ranked = best.select("item", "score", F.explode("keys").alias("key")).withColumn("rank", rank).filter(F.col("rank") <= k)
    names = F.get(F.lit(list(ids)).cast("array<bigint>"), F.col("item").cast("int"))
    return ranked.select(names.alias("item"), "rank", "key", "score")
