"""Quality rules as a short-circuit cascade.

Every rule is timed and counted on a few batches of texts; the cascade then runs the rules in descending order of
rejections per second, each only on the texts that all earlier rules kept. The order decides how much work is
done, never which texts are kept.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import add_result
from tessera.llm.words import WHITE_SPACE, Words, over_slices, split_words, text_bytes, windows, word_hashes

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"
LINE_BLANKS = " \t\n\v\f\r"

#: Texts of each batch that are timed, and batches that are asked for.
SAMPLE_TEXTS = 300
SAMPLE_BATCHES = 4


def _bytes_in(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SYMBOL = _bytes_in(SYMBOLS)
_UPPER = _bytes_in(bytes(range(ord("A"), ord("Z") + 1)))
_LETTER = _UPPER | _bytes_in(bytes(range(ord("a"), ord("z") + 1))) | (np.arange(256) >= 0x80)
_CONTINUATION = (np.arange(256) & 0xC0) == 0x80


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[offsets])


def many_symbols(texts: pa.Array) -> np.ndarray:
    """More than one markup symbol for ten words."""
    words = split_words(texts)
    return 10 * _per_text(_SYMBOL[words.data], words.offsets) > words.counts


def odd_word_length(texts: pa.Array) -> np.ndarray:
    """A mean word length below 3 or above 12 characters."""
    words = split_words(texts)
    chars = _per_text(~WHITE_SPACE[words.data] & ~_CONTINUATION[words.data], words.offsets)
    return (chars < 3 * words.counts) | (chars > 12 * words.counts)


def few_letters(texts: pa.Array) -> np.ndarray:
    """Letters make up less than 70 percent of the bytes that are no white space."""
    data, offsets = text_bytes(texts)
    return 10 * _per_text(_LETTER[data], offsets) < 7 * _per_text(~WHITE_SPACE[data], offsets)


def mostly_capitals(texts: pa.Array) -> np.ndarray:
    """More than 30 percent of the letters are capitals A to Z."""
    data, offsets = text_bytes(texts)
    return 10 * _per_text(_UPPER[data], offsets) > 3 * _per_text(_LETTER[data], offsets)


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """At least 4 lines, and more than 40 percent of those with a word, repeat an earlier one."""
    repeated, total = _line_counts(texts)
    return (repeated >= 4) & (10 * repeated > 4 * total)


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    repeated, total = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts.to_pylist()):
        if text and "\n" in text:
            lines = [x for x in text.split("\n") if x.strip(LINE_BLANKS)]
            total[i], repeated[i] = len(lines), len(lines) - len(set(lines))
        else:
            total[i] = 1
    return repeated, total


@dataclass(frozen=True)
class Rule:
    """``rejects`` takes a column of texts and tells for each whether the rule rejects it."""

    name: str
    rejects: Callable[[pa.Array], np.ndarray]


RULES = tuple(Rule(f.__name__, f) for f in (many_symbols, odd_word_length, few_letters, mostly_capitals, duplicate_lines))


def repeated_words(words: Words) -> np.ndarray:
    """Words of each text that stand in a window of five words found twice or more in that text."""
    window, at = windows(words, word_hashes(words), REPEAT_WINDOW)
    window = window ^ (words.text_of[at].astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))
    ranked = np.sort(window)
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    covered = np.zeros(len(words.start), bool)
    if len(twice):
        hit = at[twice[np.minimum(np.searchsorted(twice, window), len(twice) - 1)] == window]
        for k in range(REPEAT_WINDOW):
            covered[hit + k] = True
    return _per_text(covered, words.first)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of each whole text: words, their characters, symbols, duplicate lines and repeated words."""
    words = split_words(texts)
    return {
        "n_words": words.counts,
        "word_chars": _per_text(~WHITE_SPACE[words.data] & ~_CONTINUATION[words.data], words.offsets),
        "n_symbols": _per_text(_SYMBOL[words.data], words.offsets),
        "n_dup_lines": _line_counts(texts)[0],
        "n_repeat_words": repeated_words(words),
    }


def order_rules(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """Order ``rules`` by rejections per second, measured on the first texts of a few batches.

    The measuring runs where the data is and reads no more than the first batches; only times and counts return.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).slice(0, SAMPLE_TEXTS)
            rows = []
            for i, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = int(rule.rejects(texts).sum())
                rows.append((i, time.perf_counter() - began, rejected))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["rule", "seconds", "rejected"])

    measured = docs.select(text).mapInArrow(measure, "rule bigint, seconds double, rejected bigint")
    seconds, rejected = [1e-9] * len(rules), [0] * len(rules)
    for row in measured.take(SAMPLE_BATCHES * len(rules)):
        seconds[row.rule] += row.seconds
        rejected[row.rule] += row.rejected
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -rejected[i] / seconds[i]))


def run_cascade(texts: pa.Array, rules: tuple[Rule, ...], open_: np.ndarray) -> np.ndarray:
    """Name of the first rule that rejects each text flagged in ``open_``; None where all keep it."""
    verdict = np.full(len(texts), None, object)
    left = np.flatnonzero(open_)
    for rule in rules:
        if not len(left):
            break
        rejected = rule.rejects(texts.take(pa.array(left)))
        verdict[left[rejected]] = rule.name
        left = left[~rejected]
    return verdict


def judge_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add text statistics, ``base_failed``, ``kept`` and ``rejected_by`` to every document.

    ``base_failed`` marks texts under 10 words or with over 20 percent of their words in repeated windows; the
    cascade skips them. ``rejected_by`` names the first rule, in the cascade's measured order, that rejected the
    text. A NULL or empty text has no words and fails. Columns of these names in the input are replaced.
    """
    ordered = order_rules(docs, text, rules)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kind = "struct<" + ", ".join(f"{c}: bigint" for c in counts) + ", base_failed: boolean, kept: boolean, rejected_by: string>"

    def verdicts(texts: pa.Array) -> pa.Array:
        stats = text_statistics(texts)
        failed = (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])
        rejected_by = run_cascade(texts, ordered, ~failed)
        kept = ~failed & np.equal(rejected_by, None).astype(bool)
        columns = [*(pa.array(stats[c], pa.int64()) for c in counts), pa.array(failed), pa.array(kept), pa.array(rejected_by, pa.string())]
        return pa.StructArray.from_arrays(columns, [*counts, "base_failed", "kept", "rejected_by"])

    @F.arrow_udf(kind)
    def judge(column: pa.Array) -> pa.Array:
        return over_slices(column, verdicts)

    return add_result(docs, judge(text), *counts, "base_failed", "kept", "rejected_by")
