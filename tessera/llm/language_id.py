"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams in order. A text gets the language whose profile has the text's
own most frequent n-grams least out of place.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import add_result
from tessera.llm.words import over_slices, slices

PROFILE_SIZE = 300
UNDETERMINED = "und"

#: Distinct n-grams that a task holds before it passes their counts on.
HELD_GRAMS = 1 << 20
_SLICE_BYTES = 1 << 20
#: Up to about 2**17 characters of a text, to the end of a word.
_PIECE = re.compile(r"\S.{0,131072}\S*", re.DOTALL)


@dataclass(frozen=True)
class Profiles:
    """``places[i, j]``: rank of n-gram ``grams[i]`` in language j, or PROFILE_SIZE where the profile lacks it."""

    languages: tuple[str, ...]
    grams: np.ndarray
    places: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Flags the code points that are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of a text's distinct n-grams of one to three characters in ascending order, and how often each occurs.

    The text is lower-cased and every run of other characters than letters counts as one blank. An n-gram may begin
    or end with a blank, which marks where words begin and end, but has none inside. So a long text can be counted
    in pieces that end between words.
    """
    return _merged([_count_piece(x) for x in _PIECE.findall(text)])


def _count_piece(text: str) -> tuple[np.ndarray, np.ndarray]:
    chars = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    chars = np.where(_letters()[chars], chars, 0).astype(np.int64)
    chars = chars[np.concatenate([[True], (chars[1:] != 0) | (chars[:-1] != 0)])]
    shifted = chars + 1
    pairs = shifted[:-1] | shifted[1:] << 21
    codes = np.concatenate([chars, pairs[(chars[:-1] != 0) | (chars[1:] != 0)], (pairs[:-1] | shifted[2:] << 42)[chars[1:-1] != 0]])
    codes.sort()
    codes = codes[np.searchsorted(codes, 1) :]
    starts = np.flatnonzero(np.diff(codes, prepend=0))
    return codes[starts], np.diff(starts, append=len(codes))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The sum of several counts."""
    if len(parts) == 1:
        return parts[0]
    grams, counts = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*parts) if parts else ((), ())))
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    starts = np.flatnonzero(np.diff(grams, prepend=0))
    return grams[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def learn_profiles(labelled: DataFrame, text: str = "text", language: str = "lang", size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of every non-null value of ``language``, counted over all its whole texts.

    Only each language's ``size`` most frequent n-grams come to the driver. Without labelled texts there is no
    profile, and every text is undetermined.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part in slices(batch.column(1), _SLICE_BYTES):
                at = part.offset - batch.column(1).offset
                names, texts = batch.column(0).slice(at, len(part)).to_pylist(), part.to_pylist()
                for name in set(names):
                    fresh = count_grams(" ".join(x for x, n in zip(texts, names) if n == name))
                    held[name] = _merged([held[name], fresh]) if name in held else fresh
            if sum(len(g) for g, _ in held.values()) > HELD_GRAMS:
                yield from _rows(held)
                held = {}
        yield from _rows(held)

    rows = labelled.filter(F.col(language).isNotNull() & F.col(text).isNotNull()).select(F.col(language).alias("lang"), F.col(text).alias("text"))
    counts = rows.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size).collect()
    languages = tuple(sorted({r.lang for r in top}))
    grams = np.array(sorted({r.gram for r in top}), np.int64)
    places = np.full((len(grams), len(languages)), size, np.int64)
    for r in top:
        places[np.searchsorted(grams, r.gram), languages.index(r.lang)] = r.rank - 1
    return Profiles(languages, grams, places)


def _rows(held: dict[str, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for name, (grams, counts) in held.items():
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])


def nearest_language(grams: np.ndarray, counts: np.ndarray, profiles: Profiles, size: int) -> tuple[int, float]:
    """The language at the least out-of-place distance, and 1 minus that distance over the greatest possible one.

    The text's n-grams are ranked by their counts; ties go to the smaller code.
    """
    top = grams[np.argsort(-counts, kind="stable")[:size]]
    at = np.minimum(np.searchsorted(profiles.grams, top), len(profiles.grams) - 1)
    found = profiles.grams[at] == top
    places = np.where(found[:, None], profiles.places[at], size)
    apart = np.where(places < size, np.abs(places - np.arange(len(top))[:, None]), size).sum(axis=0)
    best = int(np.argmin(apart))
    return best, 1 - float(apart[best]) / (size * len(top))


def identify_language(docs: DataFrame, profiles: Profiles, text: str = "text", size: int = PROFILE_SIZE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every document, from the whole text alone.

    A NULL text, one without a letter, and any text when there are no profiles get ``und`` and score 0. Equal
    distances go to the first language by name. Columns of these names in the input are replaced.
    """

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        for i, whole in enumerate(texts.to_pylist()):
            grams, counts = count_grams(whole or "")
            if len(grams) and profiles.languages:
                best, scores[i] = nearest_language(grams, counts, profiles, size)
                names[i] = profiles.languages[best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(column: pa.Array) -> pa.Array:
        return over_slices(column, predict, _SLICE_BYTES)

    return add_result(docs, identify(text), "lang_pred", "score")
