"""Byte-level BPE that encodes passages once, however many documents share them.

A rolling hash over the bytes cuts every text where its content says so, and thus at the same places wherever a passage
stands. Chunks that occur more than once are encoded a single time and looked up by all documents that hold them. A
chunk's ends may split a pre-token, so its ids hold only from its first to its last blank after a visible character: no
pre-token reaches across such a place, whatever stands around it, and the encodings of chunk and document agree there. What
lies between the two nearest such places around a join is encoded again.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokenizer_files import decode, encode
from tessera.llm.words import WHITE_SPACE, over_slices, slices, text_bytes

#: Bytes that the rolling hash looks back on (a power of two), and the mean distance of two cuts (a power of two).
WINDOW_BYTES, CHUNK_BYTES = 32, 1024
#: Bits of the filter that tells repeated chunks from others. Where it errs, a chunk takes the way of the repeated ones.
FILTER_BITS = 1 << 26

_GEAR = np.random.default_rng(12).integers(0, 2**32, 256, dtype=np.uint32)
#: 1 for white space, 2 for visible ASCII characters, 0 for all other bytes.
_KIND = WHITE_SPACE.astype(np.uint8)
_KIND[0x21:0x7F] = 2


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """For each byte a hash of it and those before it, ``WINDOW_BYTES`` in all, built by doubling the window."""
    value, width = _GEAR[data], 1
    while width < WINDOW_BYTES:
        value[width:] = value[width:] + (value[:-width] << np.uint32(width))
        width *= 2
    return value


def chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Parts of chunks whose ids hold in any surrounding: text, start and end in ``data``, and ``data`` itself."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return *np.zeros((3, 0), np.int64), data
    hit = rolling_hashes(data) < 2**32 // CHUNK_BYTES
    cuts = np.flatnonzero(hit[1:] & ~hit[:-1]) + 2
    cuts = cuts[cuts - offsets[np.searchsorted(offsets, cuts - 1, "right") - 1] >= WINDOW_BYTES]
    bounds = np.union1d(offsets, cuts)
    safe = np.zeros(len(data) + 1, bool)
    safe[1:-1] = (_KIND[data[1:]] & 1) & (_KIND[data[:-1]] >> 1)
    safe[offsets] = True
    safe = np.flatnonzero(safe)
    start = safe[np.searchsorted(safe, bounds[:-1], "left")]
    end = safe[np.searchsorted(safe, bounds[1:], "right") - 1]
    some = start < end
    return np.searchsorted(offsets, start[some], "right") - 1, start[some], end[some], data


def _key(passage: bytes) -> bytes:
    return blake2b(passage, digest_size=16).digest()


def _slot(key: bytes) -> int:
    return int.from_bytes(key[:8], "little") % FILTER_BITS


def repeated_chunks(texts: DataFrame) -> np.ndarray:
    """A filter of fixed size with a bit set for every chunk that occurs more than once in the one column of ``texts``."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                _, start, end, data = chunks(part)
                found = [_key(data[a:b].tobytes()) for a, b in zip(start, end)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array([_slot(k) + 1 for k in found], pa.int64())], ["key", "slot"])

    repeated = texts.mapInArrow(keys, "key binary, slot bigint").groupBy("key", "slot").count().filter("count > 1")
    filled = repeated.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in filled.toLocalIterator():
        bits[(row.bucket - 1) * len(row.bits) : row.bucket * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


def _shared(texts: pa.Array, bits: np.ndarray) -> Iterator[tuple[int, int, int, bytes, np.ndarray]]:
    """Chunks that the filter takes for repeated ones: text, start, end, key, and the bytes of all texts."""
    text, start, end, data = chunks(texts)
    for t, a, b in zip(text.tolist(), start.tolist(), end.tolist()):
        slot = _slot(key := _key(data[a:b].tobytes()))
        if bits[slot >> 3] >> (slot & 7) & 1:
            yield t, a, b, key, data


def _codes_of_shared(texts: DataFrame, bits: np.ndarray, tokenizer: str) -> DataFrame:
    """``key`` and ``ids`` of every repeated chunk, each encoded once."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                found = {key: data[a:b].tobytes() for _, a, b, key, data in _shared(part, bits)}
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.binary())], ["key", "passage"])

    @F.arrow_udf("binary")
    def ids(column: pa.Array) -> pa.Array:
        return pa.array([encode(tokenizer, x.as_py().decode()) for x in column], pa.binary())

    once = texts.mapInArrow(passages, "key binary, passage binary").groupBy("key").agg(F.first("passage").alias("passage"))
    return once.select("key", ids("passage").alias("ids"))


def encode_once(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Replace each whole text by ``tokens``, its ids as little-endian unsigned 32-bit integers.

    ``tokenizer`` is a file of the ``tokenizers`` library that every machine can read; the ids are those that the library
    gives for the text in one go, without special tokens. A NULL or empty text has no ids. An input column ``tokens`` is
    replaced.
    """
    texts = docs.select(text)
    bits = repeated_chunks(texts)

    def own_parts(part: pa.Array) -> pa.Array:
        """For each text its shared chunks' keys, and the ids before, between and after them."""
        data, offsets = text_bytes(part)
        keys, own = [[] for _ in part], [[] for _ in part]
        at = offsets.copy()
        for t, a, b, key, _ in _shared(part, bits):
            keys[t].append(key)
            own[t].append(encode(tokenizer, data[at[t] : a].tobytes().decode()))
            at[t] = b
        for t, end in enumerate(offsets[1:]):
            own[t].append(encode(tokenizer, data[at[t] : end].tobytes().decode()))
        return pa.StructArray.from_arrays([pa.array(keys, pa.list_(pa.binary())), pa.array(own, pa.list_(pa.binary()))], ["keys", "own"])

    @F.arrow_udf("boolean")
    def shares(column: pa.Array) -> pa.Array:
        def of(part: pa.Array) -> pa.Array:
            found = np.zeros(len(part), bool)
            found[[t for t, *_ in _shared(part, bits)]] = True
            return pa.array(found)

        return over_slices(column, of)

    @F.arrow_udf("struct<keys: array<binary>, own: array<binary>>")
    def parts(column: pa.Array) -> pa.Array:
        return over_slices(column, own_parts)

    @F.arrow_udf("binary")
    def whole(column: pa.Array) -> pa.Array:
        return pa.array([encode(tokenizer, x.as_py() or "") for x in column], pa.binary())

    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "tokens")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *rest).alias("_doc"), F.col(text).alias("_text")).withColumn("_shares", shares("_text"))
    alone = rows.filter("not _shares").select("_doc", whole("_text").alias("tokens"))
    cut = rows.filter("_shares").select(F.monotonically_increasing_id().alias("_row"), "_doc", parts("_text").alias("_parts"))
    places = cut.select("_row", "_doc", "_parts.own", F.posexplode("_parts.keys").alias("_no", "key"))
    last = F.when(F.col("_no") == F.size("own") - 2, F.element_at("own", -1)).otherwise(F.lit(b""))
    needed = places.select("_row", "_no", "key", F.when(F.col("_no") == 0, F.col("_doc")).alias("_doc"), F.get("own", "_no").alias("before"), last.alias("after"))
    filled = needed.join(_codes_of_shared(texts, bits, tokenizer), "key").select("_row", "_no", "_doc", F.concat("before", "ids", "after").alias("ids"))
    joined = filled.groupBy("_row").agg(F.first("_doc", True).alias("_doc"), F.expr("listagg(ids) WITHIN GROUP (ORDER BY _no)").alias("tokens"))
    return alone.unionByName(joined.select("_doc", "tokens")).select("_doc.*", "tokens").drop("_")


def decode_texts(rows: DataFrame, tokenizer: str, tokens: str = "tokens") -> DataFrame:
    """Add ``decoded``, the text of all ids in ``tokens``. No ids or NULL give an empty text."""

    @F.arrow_udf("string")
    def text_of(column: pa.Array) -> pa.Array:
        return pa.array([decode(tokenizer, x.as_py() or b"") for x in column], pa.string())

    return rows.withColumn("decoded", text_of(tokens))
