"""Words of whole texts as arrays: vectorised splitting and fingerprints over Arrow string columns.

A word is a run of bytes other than space and the controls 0x09 to 0x0D. UTF-8 never uses those bytes inside
a longer character, so splitting the raw bytes gives the same words as splitting the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
LONG_WORD = 64

#: Byte values that separate words.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MIX = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Words:
    """Words of a run of texts. ``first[i]:first[i + 1]`` are the words of text i."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES, most: int = 1 << 30) -> Iterator[pa.Array]:
    """Cut a column into runs of at most ``limit`` bytes and ``most`` texts; a longer text stands alone."""
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        to = min(to, at + most, len(texts))
        yield texts.slice(at, to - at)
        at = to


def over_slices(texts: pa.Array, build: Callable[[pa.Array], pa.Array], limit: int = SLICE_BYTES) -> pa.Array:
    """``build`` run over bounded runs of a column, so that its memory follows the slice and not the batch."""
    return pa.concat_arrays([build(x) for x in slices(texts, limit)] or [build(texts)])


def split_words(texts: pa.Array, gap: np.ndarray = WHITE_SPACE) -> Words:
    """Words of every text; ``gap`` flags the byte values that stand between words."""
    data, offsets = text_bytes(texts)
    inside = ~gap[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~inside[:-1]
    after[:-1] |= ~inside[1:]
    start = np.flatnonzero(inside & before)
    end = np.flatnonzero(inside & after) + 1
    return Words(data, offsets, start, end, np.searchsorted(start, offsets))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit fingerprint of each word's bytes, the same in every process."""
    length = words.end - words.start
    order = np.argsort(-length, kind="stable")
    start, sizes = words.start[order], -length[order]
    value = np.zeros(len(order), np.uint64)
    n_long = int(np.searchsorted(sizes, -LONG_WORD))
    for k in range(int(-sizes[n_long]) if n_long < len(order) else 0):
        to = int(np.searchsorted(sizes, -k))
        value[n_long:to] = value[n_long:to] * _STEP + _MIX[words.data[start[n_long:to] + k]]
    for i in range(n_long):
        word = words.data[start[i] : start[i] - sizes[i]].tobytes()
        value[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
    out = np.empty_like(value)
    out[order] = value
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def windows(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all runs of ``size`` words inside one text, and the index of each run's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = words.text_of
    at = np.flatnonzero(text[:n] == text[size - 1 :])
    value = np.zeros(len(at), np.uint64)
    for k in range(size):
        value = mix(value * _STEP + hashes[at + k])
    return value, at
