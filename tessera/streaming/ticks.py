"""Streaming minute bars from landed tick files, corrected in place as late and replayed prints arrive.

Each micro-batch stores its prints, leaves out those whose id an earlier batch has stored, and adds the others to their
bars. A bar keeps the moments of its first and last print, so a late print rewrites its bar and never adds a second one.
The stored ids and bars are ordinary tables: neither has to fit into the memory of the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.ticks import bucket_start
from tessera.plans.ticks import resample_sql
from tessera.sources.schemas import TICKS
from tessera.streaming.tables import EpochLog, KeyedTable, keyed_join, run_available

BAR_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("symbol", T.StringType()), ("bucket_start", T.TimestampNTZType()), ("open", T.DoubleType()),
    ("high", T.DoubleType()), ("low", T.DoubleType()), ("close", T.DoubleType()), ("volume", T.LongType()),
    ("trade_count", T.LongType())]])
MOMENT = T.StructType([T.StructField("trade_ts", T.TimestampNTZType()), T.StructField("tick_id", TICKS["tick_id"].dataType)])
BAR_STATE = T.StructType(BAR_SCHEMA.fields + [T.StructField("opened", MOMENT), T.StructField("closed", MOMENT)])
PRINT = T.StructType([TICKS[c] for c in ("tick_id", "symbol", "trade_ts", "price", "size")])


def tick_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(TICKS).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def bars_of(parts: DataFrame) -> DataFrame:
    """One bar per symbol and bucket from parts of bars; a single print is a part as well."""
    return parts.groupBy("symbol", "bucket_start").agg(
        F.min_by("open", "opened").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "closed").alias("close"), F.sum("volume").alias("volume"), F.sum("trade_count").alias("trade_count"),
        F.min("opened").alias("opened"), F.max("closed").alias("closed"), F.max("landed").alias("landed"))


def bar_batch(spark: SparkSession, out: str, interval: str = "1 minute"):
    bars = KeyedTable(spark, f"{out}/tick_bars", ["symbol", "bucket_start"], BAR_STATE)
    prints = EpochLog(spark, f"{out}/tick_prints", PRINT)

    def handle(batch: DataFrame, epoch: int) -> None:
        # The batch is stored and read back: Spark doesn't fit the number of tasks to the data in plans that read a stream.
        prints.append(epoch, batch.filter("price > 0"))
        new = keyed_join(prints.written(epoch).dropDuplicates(["tick_id"]), prints.read(before=epoch).select("tick_id"), ["tick_id"], "left_anti")
        moment, price = F.struct("trade_ts", "tick_id"), F.col("price")
        single = new.select("symbol", bucket_start(F.col("trade_ts"), interval).alias("bucket_start"), price.alias("open"), price.alias("high"),
                            price.alias("low"), price.alias("close"), F.coalesce("size", F.lit(0).cast("bigint")).alias("volume"),
                            F.lit(1).cast("bigint").alias("trade_count"), moment.alias("opened"), moment.alias("closed"), F.lit(True).alias("landed"))
        known = bars.current(before=epoch).withColumn("landed", F.lit(False))
        bars.write(epoch, bars_of(known.unionByName(single)).filter("landed"))

    return handle, bars


def stream_tick_bars(spark: SparkSession, landing: str, out: str, interval: str = "1 minute",
                     files_per_trigger: int = 1) -> DataFrame:
    """Run the bar stream over everything landed so far; returns the bar table after the last file."""
    handle, bars = bar_batch(spark, out, interval)
    run_available(tick_stream(spark, landing, files_per_trigger), f"{out}/_checkpoints/stream_tick_bars", handle)
    return bars.current().select(*BAR_SCHEMA.fieldNames())


# Reference SQL (DuckDB) of the final bar table: the batch resampler over every landed tick.
STREAM_TICK_BARS_SQL = resample_sql("1 minute")
