"""Keyed tables that streaming micro-batches upsert into, and helpers to run a stream to completion.

A keyed table is a folder of immutable epoch folders, ``<path>/batch=<epoch>``. Each holds the new row,
or a tombstone, for every key that epoch changed; the current table is the newest row per key. A
micro-batch reads only epochs before its own (a partition filter), so when Spark replays an epoch after
a failure it computes the same rows from the same state. A committed epoch (``_SUCCESS`` present) is
never written again, which makes replays idempotent without ever deleting data. Reading the current table
is one partial aggregate (``max_by`` on the epoch) per key.

Every ``compact_every`` epochs the epoch folder holds the whole current table instead of only its changes,
and a marker under ``_bases`` records it; readers start from the newest such base, so the history a
micro-batch reduces stays bounded however long the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.store import list_subfolders

EPOCH = "batch"
DELETED = "_deleted"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, folder: str) -> bool:
    p, fs = _fs(spark, folder + "/_SUCCESS")
    return bool(fs.exists(p))


def write_epoch(df: DataFrame, folder: str, fmt: str = "parquet") -> bool:
    """Write ``df`` to ``folder`` once: skipped when an earlier attempt of the epoch already committed."""
    if committed(df.sparkSession, folder):
        return False
    df.write.mode("overwrite").format(fmt).save(folder)
    return True


def keyed_join(left: DataFrame, right: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join on ``on`` treating NULL keys as equal (a NULL key is a key like any other here)."""
    renamed = right.select(*[F.col(c).alias(f"_k_{c}") for c in on],
                           *[c for c in right.columns if c not in on])
    cond = None
    for c in on:
        part = left[c].eqNullSafe(renamed[f"_k_{c}"])
        cond = part if cond is None else cond & part
    joined = left.join(renamed, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[f"_k_{c}" for c in on])


class KeyedTable:
    """Upsert target keyed by ``key`` with a fixed ``schema`` (the value columns include the key)."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: T.StructType,
                 compact_every: int = 100):
        self.spark, self.path, self.key, self.schema = spark, path.rstrip("/"), list(key), schema
        self.compact_every = compact_every
        self.stored = T.StructType(schema.fields + [T.StructField(DELETED, T.BooleanType()),
                                                    T.StructField(EPOCH, T.LongType())])

    def _bases(self) -> list[int]:
        return sorted(int(f) for f in list_subfolders(self.spark, f"{self.path}/_bases"))

    def log(self, before: int | None = None) -> DataFrame:
        """Every stored change since the newest base, superseded rows included."""
        if not any(f.startswith(EPOCH + "=") for f in list_subfolders(self.spark, self.path)):
            return self.spark.createDataFrame([], self.stored).limit(0)
        log = self.spark.read.schema(self.stored).parquet(self.path)
        bases = [b for b in self._bases() if before is None or b < before]
        if bases:
            log = log.filter(F.col(EPOCH) >= bases[-1])
        return log if before is None else log.filter(F.col(EPOCH) < before)

    def current(self, before: int | None = None) -> DataFrame:
        """The table as of the end of the last epoch before ``before`` (all epochs when None)."""
        values = [c for c in self.stored.fieldNames() if c not in self.key and c != EPOCH]
        latest = F.max_by(F.struct(*values), EPOCH)
        newest = self.log(before).groupBy(*self.key).agg(latest.alias("_v")).select(*self.key, "_v.*")
        return newest.filter(~F.col(DELETED)).select(*self.schema.fieldNames())

    def rows_for(self, keys: DataFrame, before: int, on: list[str] | None = None) -> DataFrame:
        """Current rows (as of ``before``) matching ``keys`` on ``on`` (the key by default).

        The log is semi-joined with the keys before the newest-row aggregate, so a micro-batch only
        reduces the history of the keys it touches.
        """
        on = on or self.key
        log = keyed_join(self.log(before), keys.select(*on).distinct(), on, "left_semi")
        values = [c for c in self.stored.fieldNames() if c not in self.key and c != EPOCH]
        newest = log.groupBy(*self.key).agg(F.max_by(F.struct(*values), EPOCH).alias("_v")).select(*self.key, "_v.*")
        return newest.filter(~F.col(DELETED)).select(*self.schema.fieldNames())

    def written(self, epoch: int) -> DataFrame:
        """The rows that ``epoch`` stored, without those it removed; the whole table if the epoch is a base."""
        rows = self.spark.read.schema(self.stored).parquet(f"{self.path}/{EPOCH}={epoch}")
        return rows.filter(~F.col(DELETED)).select(*self.schema.fieldNames())

    def write(self, epoch: int, upserts: DataFrame, deletes: DataFrame | None = None) -> bool:
        """Record the rows changed in ``epoch``: ``upserts`` replace, keys in ``deletes`` are removed.

        On a compaction epoch the folder receives the whole table as of the end of ``epoch``.
        """
        rows = upserts.select(*self.schema.fieldNames()).withColumn(DELETED, F.lit(False))
        if deletes is not None:
            nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields if f.name not in self.key]
            gone = deletes.select(*self.key).distinct().select(*self.key, *nulls)
            rows = rows.unionByName(gone.select(*self.schema.fieldNames()).withColumn(DELETED, F.lit(True)))
        base = self.compact_every > 0 and epoch > 0 and epoch % self.compact_every == 0
        if base:
            older = keyed_join(self.current(before=epoch), rows.select(*self.key), self.key, "left_anti")
            rows = older.withColumn(DELETED, F.lit(False)).unionByName(rows.filter(~F.col(DELETED)))
        written = write_epoch(rows, f"{self.path}/{EPOCH}={epoch}")
        if base:
            p, fs = _fs(self.spark, f"{self.path}/_bases/{epoch}")
            fs.mkdirs(p)
        return written


class EpochLog:
    """Append-only log written once per epoch (outboxes, quarantines, emitted notifications)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def append(self, epoch: int, rows: DataFrame) -> bool:
        return write_epoch(rows.select(*self.schema.fieldNames()), f"{self.path}/{EPOCH}={epoch}")

    def written(self, epoch: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{EPOCH}={epoch}")

    def read(self, before: int | None = None) -> DataFrame:
        if not any(f.startswith(EPOCH + "=") for f in list_subfolders(self.spark, self.path)):
            return self.spark.createDataFrame([], self.schema).limit(0)
        full = T.StructType(self.schema.fields + [T.StructField(EPOCH, T.LongType())])
        log = self.spark.read.schema(full).parquet(self.path)
        log = log if before is None else log.filter(F.col(EPOCH) < before)
        return log.select(*self.schema.fieldNames())


def run_available(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None,
                  output_mode: str = "append", name: str | None = None, path: str | None = None,
                  state_partitions: int = 24) -> StreamingQuery:
    """Process everything landed so far in micro-batches, then stop; progress lives in ``checkpoint``.

    Running it again later resumes from the checkpoint and only sees what landed since. Rows go to ``handler``, or
    as Parquet files to ``path``. Returns the ended query, which knows its progress.

    Every partition of a stream's state writes files of its own in each batch, however little it holds, so there are
    ``state_partitions`` at most and not as many as the session's shuffles have. A checkpoint keeps the number it began with.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    if path is not None:
        writer = writer.format("parquet").option("path", path)
    conf, partitions = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(partitions)
    conf.set(partitions, min(int(before), state_partitions))
    try:
        # The query takes the settings as they are when it starts.
        query = writer.trigger(availableNow=True).start()
    finally:
        conf.set(partitions, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
