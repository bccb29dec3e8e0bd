"""Component and operation counts per error pattern, kept current as error events land.

Each micro-batch merges its events into a table with the latest write of every error, which tells the contexts that gained
or lost an error. Only their counts are worked out again and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import none_text
from tessera.operators import errors as er
from tessera.streaming.errors import L, S, TS, _schema, event_stream, merge_records, moved_records, touched_groups
from tessera.streaming.tables import KeyedTable, run_available

CONTEXT_RECORD = _schema(("error_id", S), ("logged_at", TS), ("pattern", S), ("context", S), ("resolved_at", TS), ("ingested_at", TS))
FIRST = T.StructType([T.StructField("logged_at", TS), T.StructField("error_id", S)])
CONTEXT_COUNT = _schema(("pattern", S), ("context", S), ("count", L), ("first", FIRST))


def context_counts(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(spark, f"{out}/error_context_counts", ["pattern", "context"], CONTEXT_COUNT)


def context_batch(spark: SparkSession, out: str):
    records = KeyedTable(spark, f"{out}/error_context_records", ["error_id"], CONTEXT_RECORD)
    counts = context_counts(spark, out)

    def handle(batch: DataFrame, epoch: int) -> None:
        context = F.concat_ws("_", none_text("component"), none_text("operation"))
        changed = merge_records(records, er.with_pattern(er.normalise(batch)).withColumn("context", context), epoch)
        touched = touched_groups(moved_records(changed, ["pattern", "context", "logged_at"]), ["pattern", "context"])
        now = (records.current(before=epoch + 1).join(touched, ["pattern", "context"], "left_semi").groupBy("pattern", "context")
               .agg(F.count(F.lit(1)).alias("count"), F.min(F.struct("logged_at", "error_id")).alias("first")))
        counts.write(epoch, touched.join(now, ["pattern", "context"], "left").fillna(0, ["count"]))

    return handle


def current_contexts(spark: SparkSession, out: str) -> DataFrame:
    """Every pattern that has errors, with its contexts and their counts in the order in which they first occurred."""
    ordered = F.array_sort(F.collect_list(F.struct("first", "context", "count")))
    return context_counts(spark, out).current().filter("count > 0").groupBy("pattern").agg(ordered.alias("all")).select(
        "pattern", F.transform("all", lambda c: F.struct(c["context"].alias("context"), c["count"].alias("count"))).alias("contexts"))


def stream_error_contexts(spark: SparkSession, landing: str, out: str, files_per_trigger: int = 1) -> DataFrame:
    """Bring the context counts up to date with all landed events; returns the contexts of every pattern.

    The result doesn't depend on how the events were split into files and runs. A later write of an error moves its count.
    """
    run_available(event_stream(spark, landing, files_per_trigger), f"{out}/_checkpoints/stream_error_contexts", context_batch(spark, out))
    return current_contexts(spark, out)
