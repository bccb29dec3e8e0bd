"""Finds copies of benchmark items in documents, edited ones included.

Every item is known by its word trigrams. Those that the corpus has, the rarest in every part of the item, serve as
seeds: a document that holds one is aligned with the item around the seed by the Smith-Waterman recurrence over words, which bridges words that
were changed, added or left out.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import Words, slices, text_bytes, windows, word_hashes

SEED_WORDS = 3
#: Trigrams in one part of an item, and how many of them, the rarest that the corpus has, are seeds.
PART_GRAMS, PART_SEEDS = 4, 2
#: Least alignment score of a copy; 1 is an exact one.
MIN_SCORE = 0.5
#: Bytes of item texts that are held at a time; a larger benchmark takes several passes over the documents.
BLOCK_BYTES = 16 << 20

_MATCH, _MISMATCH, _SKIP = 2, -1, 1

#: Code points of scripts that put no blanks between words: Thai, Lao, Myanmar, Khmer, Tai, kana and Han.
_UNSPACED = [
    (0x0E00, 0x0F00), (0x1000, 0x10A0), (0x1780, 0x1800), (0x1950, 0x1A00), (0x1A20, 0x1AB0), (0x3005, 0x3008), (0x3031, 0x3036),
    (0x3040, 0x3130), (0x31A0, 0x31C0), (0x31F0, 0x3200), (0x3400, 0x4DC0), (0x4E00, 0xA000), (0xA9E0, 0xAA00), (0xAA60, 0xAAE0),
    (0xF900, 0xFB00), (0xFF66, 0xFFA0), (0x1AFF0, 0x1B170), (0x20000, 0x40000),
]
#: No letter, digit or mark that belongs to a word lies beyond.
_LAST_LETTER = 0x40000


@cache
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every code point: its form without regard to case, whether it is part of a word, and whether it is one alone."""
    folded = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    inside, alone = np.zeros((2, len(folded)), bool)
    for code in range(_LAST_LETTER):
        char = chr(code)
        if unicodedata.category(char)[0] in "LMN":
            inside[code] = True
            plain = char.casefold()
            folded[code] = ord(plain if len(plain) == 1 else char.lower()[0])
    for start, end in _UNSPACED:
        alone[start:end] = inside[start:end]
    return folded, inside, alone


def plain_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words of letters, marks and digits, and their fingerprints without regard to case.

    Everything else stands between words. In scripts without blanks every character is a word.
    """
    data, offsets = text_bytes(texts)
    table, inside, alone = _characters()
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    at = _character_starts(data)
    inside, alone = inside[points], alone[points]
    joined = np.zeros(len(points) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1] & ~alone[1:] & ~alone[:-1]
    joined[np.searchsorted(at, offsets)] = False
    start, end = np.flatnonzero(inside & ~joined[:-1]), np.flatnonzero(inside & ~joined[1:]) + 1
    folded = np.frombuffer(table[points].tobytes().decode("utf-32-le").encode(), np.uint8)
    place = _character_starts(folded)
    hashes = word_hashes(Words(folded, offsets, place[start], place[end], offsets))
    return Words(data, offsets, at[start], at[end], np.searchsorted(at[start], offsets)), hashes


def _character_starts(data: np.ndarray) -> np.ndarray:
    """Where each character of UTF-8 bytes begins, and the end of the last."""
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


@dataclass(frozen=True)
class Items:
    """A block of benchmark items: the words of each, and the item and part of every trigram in ascending order."""

    ids: list[int]
    words: list[np.ndarray]
    grams: np.ndarray
    item: np.ndarray
    part: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[int, str]]) -> Items:
        words, hashes = plain_words(pa.array([text for _, text in rows], pa.string()))
        grams, at = windows(words, hashes, SEED_WORDS)
        item = words.text_of[at]
        order = np.lexsort((at, item, grams))
        grams, item, at = grams[order], item[order], at[order]
        first = np.flatnonzero(np.concatenate([[True], (np.diff(grams) != 0) | (np.diff(item) != 0)])[: len(grams)])
        part = (at - words.first[item]) // PART_GRAMS
        return cls([i for i, _ in rows], np.split(hashes, words.first[1:-1]), grams[first], item[first], part[first])

    def rarest(self, found: dict[int, int]) -> Items:
        """The same items with the seeds alone. ``found``: how often the corpus has each trigram that it has.

        Trigrams that edits have removed from the corpus find nothing, so they take no seed's place.
        """
        counts = np.fromiter((found.get(int(g), 0) for g in self.grams.view(np.int64)), np.int64, len(self.grams))
        order = np.lexsort((self.grams, counts, self.part, self.item))
        order = order[counts[order] > 0]
        item, part = self.item[order], self.part[order]
        starts = np.concatenate([[True], (np.diff(item) != 0) | (np.diff(part) != 0)])[: len(order)]
        place = np.arange(len(order)) - np.maximum.accumulate(np.where(starts, np.arange(len(order)), 0))
        seeds = np.sort(order[place < PART_SEEDS])
        return Items(self.ids, self.words, self.grams[seeds], self.item[seeds], self.part[seeds])

    def within_reach(self, chosen: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Which of the chosen items could score ``MIN_SCORE`` in a text, given how many of their words it has at all."""
        words = [self.words[i] for i in chosen]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        known, words = np.unique(text), np.concatenate(words)
        place = np.minimum(np.searchsorted(known, words), len(known) - 1)
        shared = np.add.reduceat((known[place] == words).astype(np.int64), np.cumsum(sizes) - sizes)
        return shared >= MIN_SCORE * sizes


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment of two word sequences: its score, and the ends (exclusive) in ``item`` and ``text``.

    A row's dependence on its own left neighbour is a running maximum, so each item word takes a few array steps.
    """
    slope = _SKIP * np.arange(len(text) + 1)
    row, best = np.zeros(len(text) + 1, np.int64), (0, 0, 0)
    for i, word in enumerate(item):
        step = np.zeros_like(row)
        step[1:] = np.maximum(row[:-1] + np.where(text == word, _MATCH, _MISMATCH), row[1:] - _SKIP)
        row = np.maximum.accumulate(np.maximum(step, 0) + slope) - slope
        j = int(np.argmax(row))
        if row[j] > best[0]:
            best = (int(row[j]), i + 1, j)
    return best[0] / (_MATCH * len(item)), best[1], best[2]


def _stretches(at: np.ndarray, reach: int) -> Iterator[tuple[int, int]]:
    """Word ranges around hits, joined where they touch."""
    for part in np.split(at, np.flatnonzero(np.diff(at) > 2 * reach) + 1):
        yield int(part[0]) - reach, int(part[-1]) + reach + SEED_WORDS


def _reach(sought: np.ndarray) -> int:
    """How many words before and after a hit can belong to a copy of an item."""
    return len(sought) + len(sought) // 2


def _likely(items: Items, words: Words, hashes: np.ndarray, text, item, place, starts, ends) -> Iterator[tuple[int, int]]:
    """The runs of hits, each of one text and item, around which the text has enough of the item's words."""
    runs = np.flatnonzero(np.diff(text[starts], prepend=-1)) if len(starts) else []
    for first, last in zip(runs, [*runs[1:], len(starts)]):
        t, chosen = int(text[starts[first]]), item[starts[first:last]]
        reach = max(_reach(items.words[i]) for i in chosen)
        around = _stretches(np.unique(place[starts[first] : ends[last - 1]]), reach)
        near = np.concatenate([hashes[max(a, int(words.first[t])) : min(b, int(words.first[t + 1]))] for a, b in around])
        likely = np.flatnonzero(items.within_reach(chosen, near)) + first
        yield from zip(starts[likely], ends[likely])


def _copies(texts: pa.Array, items: Items) -> Iterator[tuple[int, int, float, str]]:
    """Copies in a run of texts: text, item, score and the passage.

    Items that share an opening meet in every document that has it. One count of common words for all of them leaves
    those that can be copies, and only these are aligned.
    """
    words, hashes = plain_words(texts)
    grams, at = windows(words, hashes, SEED_WORDS)
    low, high = np.searchsorted(items.grams, grams, "left"), np.searchsorted(items.grams, grams, "right")
    hit = np.flatnonzero(high > low)
    times = (high - low)[hit]
    within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    item, place = items.item[np.repeat(low[hit], times) + within], np.repeat(at[hit], times)
    text = words.text_of[place]
    order = np.lexsort((place, item, text))
    text, item, place = text[order], item[order], place[order]
    starts = np.flatnonzero(np.concatenate([[True], (np.diff(text) != 0) | (np.diff(item) != 0)])) if len(order) else []
    ends = np.append(starts[1:], len(order)) if len(order) else []
    data = texts.to_pylist() if len(order) else []
    for start, end in _likely(items, words, hashes, text, item, place, starts, ends):
        t, i = int(text[start]), int(item[start])
        sought, found = items.words[i], (0.0, 0, 0)
        for a, b in _stretches(place[start:end], _reach(sought)):
            a, b = max(a, int(words.first[t])), min(b, int(words.first[t + 1]))
            if not items.within_reach(np.array([i]), hashes[a:b])[0]:
                continue
            score, to_item, to_text = align(sought, hashes[a:b])
            if score > found[0]:
                _, _, back = align(sought[:to_item][::-1], hashes[a : a + to_text][::-1])
                found = (score, a + to_text - back, a + to_text)
        if found[0] >= MIN_SCORE:
            base = int(words.offsets[t])
            passage = data[t].encode()[words.start[found[1]] - base : words.end[found[2] - 1] - base]
            yield t, i, found[0], passage.decode()


def find_copies(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it holds a copy of.

    Returns ``key``, ``item``, ``score`` (the best alignment's, at most 1) and ``passage``, the copied text. Rows
    with NULL or empty texts and items under three words match nothing; equal items are all reported, and rows
    with equal keys are reported each. Item ids and keys are whole numbers.
    """
    size = F.ceil(F.coalesce(F.sum(F.octet_length(item_text)), F.lit(0)) / BLOCK_BYTES)
    blocks = max(1, benchmark.agg(size.alias("n")).first().n)
    rows = docs.select(F.col(key).cast("bigint").alias(key), F.col(text).alias("text")).filter(F.col("text") != "")
    found = None
    for block in range(blocks):
        own = benchmark.filter(F.pmod(F.xxhash64(item, item_text), F.lit(blocks)) == block)
        sought = Items.of([(r[0], r[1] or "") for r in own.select(F.col(item).cast("bigint"), item_text).orderBy(item).collect()])
        part = _find(rows, sought.rarest(_occurrences(rows, sought)), key, item)
        found = part if found is None else found.unionByName(part)
    return found


def _occurrences(rows: DataFrame, items: Items) -> dict[int, int]:
    """How often the documents have each trigram of the items."""
    known = np.unique(items.grams)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for texts in slices(batch.column(0)):
                grams, _ = windows(*plain_words(texts), SEED_WORDS)
                place = np.searchsorted(known, grams)
                place[place == len(known)] = 0
                total += np.bincount(place[known[place] == grams], minlength=len(known))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(known[some].view(np.int64)), pa.array(total[some])], ["gram", "n"])

    if not len(known):
        return {}
    counts = rows.select("text").mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r.gram: r.n for r in counts.collect()}


def _find(rows: DataFrame, items: Items, key: str, item: str) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                keys = batch.column(0).slice(at, len(texts))
                at += len(texts)
                hits = list(_copies(texts, items))
                yield pa.RecordBatch.from_arrays([
                    keys.take(pa.array([h[0] for h in hits], pa.int64())), pa.array([items.ids[h[1]] for h in hits], pa.int64()),
                    pa.array([h[2] for h in hits], pa.float64()), pa.array([h[3] for h in hits], pa.string()),
                ], [key, item, "score", "passage"])

    return rows.mapInArrow(search, f"`{key}` bigint, `{item}` bigint, score double, passage string")
