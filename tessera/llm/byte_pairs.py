"""Byte-level BPE: exact encoding of whole texts, long ones in parallel, and decoding by joining raw bytes.

A long text is cut into chunks that overlap. Each chunk is pre-tokenised on its own; where the boundaries of two
neighbours meet inside their overlap, both agree on everything after, so the text can be cut there for good. The
pieces between such seams are encoded wherever there is room and put together again.
"""

from __future__ import annotations

import base64
import re
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import add_result
from tessera.llm.words import over_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 1_000

#: Characters that only some engines take for white space.
_RARE_BLANK = re.compile(r"[\x1c-\x1f\x85\xa0 ᠎ -‍    ⁠　﻿]")


@cache
def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@cache
def load_encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


@cache
def _token_bytes(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


@cache
def _pattern() -> regex.Pattern:
    return regex.compile(SPLIT_PATTERN)


def boundaries(text: str) -> list[int]:
    """Ends of the pre-tokens that text beyond the end can't move.

    They follow a character that isn't white space and keep clear of the last two characters, where a longer
    contraction might begin.
    """
    ends = (m.end() for m in _pattern().finditer(text))
    return [b for b in ends if b < len(text) - 2 and not text[b - 1].isspace() and not _RARE_BLANK.search(text[b - 1 : b + 1])]


def cut_long_texts(long: DataFrame, text: str, chunk: int, overlap: int) -> DataFrame:
    """Pieces of each text in ``long``: its ``_row``, the piece's number ``_no``, ``_piece`` and, in one, ``_doc``.

    Where two neighbours share no boundary in their overlap (one run of letters fills it, say), what follows is
    not known to be in step with the text before, so the rest of the text stays one piece.
    """
    starts = F.sequence(F.lit(0), F.floor((F.length(text) - 1) / chunk).cast("int"))
    chunks = long.select("_row", "_doc", F.col(text).alias("_text"), F.explode(starts).alias("_no")).select(
        "_row", "_no", F.when(F.col("_no") == 0, F.col("_doc")).alias("_doc"), F.expr(f"substring(_text, _no * {chunk} + 1, {chunk + overlap})").alias("_chunk")
    )

    @F.arrow_udf("struct<head: array<int>, tail: array<int>>")
    def ends(column: pa.Array) -> pa.Array:
        found = [boundaries(x) for x in column.to_pylist()]
        head = [[b for b in bounds if b <= overlap] for bounds in found]
        tail = [[b - chunk for b in bounds if b > chunk] for bounds in found]
        return pa.StructArray.from_arrays([pa.array(head, pa.list_(pa.int32())), pa.array(tail, pa.list_(pa.int32()))], ["head", "tail"])

    order = Window.partitionBy("_row").orderBy("_no")
    met = F.array_min(F.array_intersect("_ends.head", F.lag("_ends.tail").over(order)))
    shared = chunks.repartition("_row", "_no").withColumn("_ends", ends("_chunk")).withColumn("_met", met)
    in_step = F.min(F.col("_met").isNotNull() | (F.col("_no") == 0)).over(order)
    seams = shared.withColumn("_seam", F.when(in_step, F.col("_met")))
    cut = seams.withColumn("_to", F.coalesce(F.lead(F.coalesce("_seam", F.lit(0))).over(order) + chunk, F.length("_chunk")))
    begin = F.coalesce("_seam", F.lit(0))
    part = cut.select(
        "_row", "_no", "_doc", F.count("_seam").over(order).alias("_group"),
        F.col("_chunk").substr(begin + 1, F.col("_to") - begin).alias("_part"),
    )
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_no", "_part"))), lambda x: x["_part"]), "")
    return part.groupBy("_row", F.col("_group").alias("_no")).agg(joined.alias("_piece"), F.first("_doc", True).alias("_doc"))


def encode_texts(docs: DataFrame, ranks: str, text: str = "text", chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Add ``tokens``, the ids of each whole text as little-endian unsigned 32-bit integers.

    ``ranks`` is a rank file that every machine can read. The ids equal those of encoding each text in one go,
    without special tokens. A NULL or empty text has no ids. An input column ``tokens`` is replaced.
    """

    def ids_of(texts: pa.Array) -> pa.Array:
        encoding = load_encoding(ranks)
        return pa.array([np.array(encoding.encode_ordinary(x or ""), "<u4").tobytes() for x in texts.to_pylist()], pa.binary())

    @F.arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        return over_slices(column, ids_of)

    docs = docs.select(*[c for c in docs.columns if c != "tokens"])
    is_long = F.coalesce(F.length(text) > chunk + overlap, F.lit(False))
    short = docs.filter(~is_long).withColumn("tokens", encode(text))
    long = docs.filter(is_long).select(F.monotonically_increasing_id().alias("_row"), text, F.struct("*").alias("_doc"))
    pieces = cut_long_texts(long, text, chunk, overlap).repartition("_row", "_no").withColumn("_ids", encode("_piece"))
    in_order = F.array_sort(F.collect_list(F.struct("_no", F.hex("_ids").alias("ids"))))
    ids = F.unhex(F.array_join(F.transform(in_order, lambda x: x["ids"]), "")).alias("tokens")
    whole = pieces.groupBy("_row").agg(ids, F.first("_doc", True).alias("_doc")).select("_doc.*", "tokens")
    return short.unionByName(whole)


def decode_tokens(tokens: DataFrame, ranks: str, column: str = "tokens") -> DataFrame:
    """Add ``decoded``: the raw bytes of all ids in ``column``, joined. No ids or NULL give no bytes."""

    def of(ids: bytes | None) -> bytes:
        table = _token_bytes(ranks)
        return b"".join(map(table.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))

    @F.arrow_udf("struct<decoded: binary>")
    def decode(values: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(map(of, values.to_pylist()), pa.binary())], ["decoded"])

    return add_result(tokens, decode(column), "decoded")
