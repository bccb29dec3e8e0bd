"""Token ids in directly addressable codes, with random access to any token.

Ids are split into chunks of eight bits. Level 0 holds the lowest chunk of every id, level 1 the next chunk of
those ids that have one, and so on. A bitmap beside each level tells which ids continue, and a directory holds the
number of set bits before every 512th bit, so the place of an id's next chunk is one count away.

A store is a folder of two Parquet tables: ``segments``, each row a run of whole documents with its levels, and
``parts``, the number of ids before each part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokenizer_files import encode

BLOCK_BITS = 512
SEGMENT_TOKENS = 1 << 20
END_ID = 0

LEVEL = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
SEGMENT = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("levels", pa.list_(LEVEL)),
])
SEGMENT_DDL = (
    "part int, segment int, first bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "levels array<struct<chunks: binary, more: binary, ranks: binary>>"
)


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Levels of a run of ids, lowest chunk first."""
    levels = []
    while len(ids):
        rest = ids >> 8
        more = rest > 0
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(ids), BLOCK_BITS), dtype=np.int64)
        before = np.concatenate([[0], np.cumsum(blocks)[:-1]])
        levels.append({"chunks": ids.astype(np.uint8).tobytes(), "more": bits.tobytes(), "ranks": before.astype("<u8").tobytes()})
        ids = rest[more]
    return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a run."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").astype(bool)
        chunks[more] |= ids << np.uint32(8)
        ids = chunks
    return ids


def token_at(levels: list[dict[str, bytes]], place: int) -> int:
    """The id at ``place``, read from one chunk and one directory entry of each level it has."""
    value = 0
    for k, level in enumerate(levels):
        value |= level["chunks"][place] << (8 * k)
        more = level["more"]
        if not more[place >> 3] >> (place & 7) & 1:
            break
        block = place // BLOCK_BITS
        before = int.from_bytes(level["ranks"][8 * block : 8 * block + 8], "little")
        near = int.from_bytes(more[block * BLOCK_BITS // 8 : (place >> 3) + 1], "little")
        place = before + (near & ((1 << place % BLOCK_BITS) - 1)).bit_count()
    return value


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text") -> str:
    """Encode every whole text, end it with id 0 and write all ids in ascending order of ``key``.

    ``tokenizer`` is a tokenizer file that every machine can read. A NULL text has only its end id. A NULL key
    comes first; rows with equal keys follow each other in the order of a hash of their text. ``folder`` must not
    exist yet. Other columns are left out.
    """

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([END_ID], "<u4").tobytes()
        part, number, first = TaskContext.get().partitionId(), 0, 0
        keys: list[int | None] = []
        runs: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            counts = [len(x) // 4 for x in runs]
            row = {"part": part, "segment": number, "first": first, "n_tokens": sum(counts), "doc_ids": keys, "doc_tokens": counts}
            return pa.RecordBatch.from_pylist([row | {"levels": pack(np.frombuffer(b"".join(runs), "<u4"))}], SEGMENT)

        for batch in batches:
            for value, x in zip(batch.column(0), batch.column(1)):
                keys.append(value.as_py())
                runs.append(encode(tokenizer, x.as_py() or "") + end)
                held += len(runs[-1]) // 4
                if held >= SEGMENT_TOKENS:
                    yield close()
                    keys, runs, number, first, held = [], [], number + 1, first + held, 0
        if keys:
            yield close()

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")
    ordered.mapInArrow(segments, SEGMENT_DDL).write.parquet(f"{folder}/segments")
    spark = docs.sparkSession
    sizes = spark.read.schema(SEGMENT_DDL).parquet(f"{folder}/segments").groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before = accumulate((r.n for r in sizes), initial=0)
    starts = [(r.part, start) for r, start in zip(sizes, before)]
    spark.createDataFrame(starts, "part int, before bigint").coalesce(1).write.parquet(f"{folder}/parts")
    return folder


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segments with ``start``, the number of ids before each. There is one row of ``parts`` for each write task."""
    parts = spark.read.schema("part int, before bigint").parquet(f"{folder}/parts")
    rows = spark.read.schema(SEGMENT_DDL).parquet(f"{folder}/segments").join(F.broadcast(parts), "part")
    return rows.withColumn("start", F.col("before") + F.col("first")).drop("before", "first", "part", "segment")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a store: ``doc_id``, ``start``, ``n_tokens`` and ``tokens`` (32-bit little-endian ids)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                ids = unpack(row["levels"]).astype("<u4")
                tokens = [x.tobytes() for x in np.split(ids, ends[:-1])]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - counts), pa.array(counts), pa.array(tokens, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "tokens"])

    return _segments(spark, folder).mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, tokens binary")


def tokens_at(spark: SparkSession, folder: str, places: list[int]) -> dict[int, int]:
    """Ids at the given places of the whole store. Only the segments that hold one are read; none is decoded."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                own = [p for p in places if row["start"] <= p < row["start"] + row["n_tokens"]]
                ids = [token_at(row["levels"], p - row["start"]) for p in own]
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(ids, pa.int64())], ["place", "id"])

    inside = F.exists(F.lit(places).cast("array<bigint>"), lambda p: (p >= F.col("start")) & (p < F.col("start") + F.col("n_tokens")))
    found = _segments(spark, folder).filter(inside).mapInArrow(look_up, "place bigint, id bigint")
    return {r.place: r.id for r in found.collect()}
