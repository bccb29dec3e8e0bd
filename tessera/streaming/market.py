"""Market alert rules re-evaluated as new bar files land.

Each trigger reads only the files landed since the last one. The symbols in those files have their
recent-bar state (a keyed table) merged with the new rows, the latest fetch per (symbol, date) winning as
in the batch bar loader; the state keeps the newest ``keep`` priced bars per symbol, enough for every
rule's longest window, so its size does not grow with history. The alert rules then run on the merged
bars of those symbols only, replace their rows in the current alert table, and the trigger's alerts are
appended to the outbox.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tessera.operators import bars as bm
from tessera.operators import monitor as mon
from tessera.plans.market import MARKET_ANOMALIES_SQL
from tessera.sources.schemas import BARS
from tessera.streaming.tables import EpochLog, KeyedTable, run_available

# The longest trailing window any reported indicator needs is 50 priced bars; a few more are kept.
RECENT_BARS = 60

ALERT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("symbol", T.StringType()), ("alert_type", T.StringType()), ("severity", T.StringType()),
    ("value", T.DoubleType()), ("threshold", T.DoubleType())]])
OUTBOX_SCHEMA = T.StructType([T.StructField(n, t) for n, t in [
    ("alert_id", T.StringType()), ("alert_type", T.StringType()), ("severity", T.StringType()),
    ("title", T.StringType()), ("created_at", T.TimestampNTZType()), ("symbol", T.StringType()),
    ("rule", T.StringType()), ("value", T.DoubleType()), ("threshold", T.DoubleType()),
    ("message", T.StringType())]])


def bar_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(BARS).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def latest_fetches(raw: DataFrame) -> DataFrame:
    """Raw rows reduced to the winning fetch per (symbol, date), keeping the raw columns."""
    keyed = raw.filter(F.col("symbol").isNotNull() & F.col("date").isNotNull())
    clean = bm.clean_prices(keyed)
    order = F.struct("data_fetched_at", "close_price", "volume")
    payload = F.struct(*[F.col(c) for c in BARS.fieldNames() if c not in ("symbol", "date")])
    return (clean.groupBy("symbol", "date").agg(F.max_by(payload, order).alias("b"))
            .select("symbol", "date", "b.*").select(*BARS.fieldNames()))


def recent_window(bars: DataFrame, keep: int) -> DataFrame:
    """Rows dated on or after each symbol's ``keep``-th newest priced bar (all rows when fewer)."""
    priced = Window.partitionBy("symbol").orderBy(F.col("_priced").desc(), F.col("date").desc())
    ranked = bars.withColumn("_priced", F.col("close_price").isNotNull()).withColumn("_rk", F.row_number().over(priced))
    cutoff = (ranked.filter(F.col("_priced") & (F.col("_rk") == keep)).select("symbol", F.col("date").alias("_cut")))
    return (ranked.join(cutoff, "symbol", "left").filter(F.col("_cut").isNull() | (F.col("date") >= F.col("_cut")))
            .select(*BARS.fieldNames()))


def stream_market_alerts(spark: SparkSession, landing: str, out: str, keep: int = RECENT_BARS,
                         files_per_trigger: int = 1) -> DataFrame:
    """Run the alert stream over everything landed so far; returns the current alert table."""
    state = KeyedTable(spark, f"{out}/recent_bars", ["symbol", "date"], BARS)
    alerts = KeyedTable(spark, f"{out}/market_alerts", ["symbol", "alert_type"], ALERT_SCHEMA)
    outbox = EpochLog(spark, f"{out}/market_alert_outbox", OUTBOX_SCHEMA)

    def handle(batch: DataFrame, epoch: int) -> None:
        landed = latest_fetches(batch).persist(StorageLevel.MEMORY_AND_DISK)
        symbols = landed.select("symbol").distinct()
        before = state.rows_for(symbols, epoch, on=["symbol"]).persist(StorageLevel.MEMORY_AND_DISK)
        merged = recent_window(latest_fetches(before.unionByName(landed)), keep).persist(StorageLevel.MEMORY_AND_DISK)
        state.write(epoch, merged.subtract(before), deletes=before.join(merged, ["symbol", "date"], "left_anti"))
        raised = mon.market_anomalies(mon.latest_metrics(mon.analysed(bm.load_bars(merged))))
        raised = raised.select(*ALERT_SCHEMA.fieldNames()).persist(StorageLevel.MEMORY_AND_DISK)
        old = alerts.rows_for(symbols, epoch, on=["symbol"])
        alerts.write(epoch, raised, deletes=old.join(raised, ["symbol", "alert_type"], "left_anti"))
        stamp = landed.agg(F.max("data_fetched_at")).first()[0]
        outbox.append(epoch, mon.market_alert_records(raised, stamp or "1970-01-01 00:00:00"))
        for df in (landed, before, merged, raised):
            df.unpersist()

    run_available(bar_stream(spark, landing, files_per_trigger), f"{out}/_checkpoints/stream_market_alerts", handle)
    return alerts.current()


# Reference SQL (DuckDB) of the final alert table: the batch alert rules over every landed bar.
STREAM_MARKET_ALERTS_SQL = MARKET_ANOMALIES_SQL
