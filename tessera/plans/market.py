"""Market jobs over a folder of tables: bar loading, staging and fact models, indicators, monitor runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import bars as bm
from tessera.operators import monitor as mon
from tessera.operators import quality as dq
from tessera.operators.indicators import INDICATOR_COLUMNS
from tessera.operators.profiles import company_profiles as profiles_op
from tessera.operators.profiles import unreadable_documents
from tessera.session import run_folder, warehouse_dir
from tessera.sources import files, store
from tessera.sources.tables import read_source

# Run time of the market jobs over the landed bar history (bars end on 2025-12-31).
MARKET_AS_OF = "2025-12-31 18:00:00"
# The most recent scheduled slot of the landed bar history (Wednesday 2025-12-31, 15:00).
LAST_SLOT = "2025-12-31 15:00:00"
MARKET_AS_OF_DATE = "2025-12-31"


def raw_bars(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "bars")


def bars(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated bars, without side effects (the building block of every other market job)."""
    return bm.load_bars(raw_bars(spark, root))


def watchlist(spark: SparkSession, root: str) -> DataFrame:
    """Symbols the platform follows: those with a landed company profile document."""
    return read_source(spark, root, "profile_docs").select("symbol").filter(F.col("symbol").isNotNull()).distinct()


def load_bars(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the deduplicated bar table, quarantine rows without key, and log the superseded count."""
    raw = raw_bars(spark, root)
    out = warehouse or warehouse_dir(spark)
    version = store.publish(bm.load_bars(raw), out, "bars")
    store.append(bm.quarantined_bars(raw), out, "bars_quarantine")
    store.append(bm.superseded_fetches(raw), out, "bars_superseded")
    return spark.read.parquet(version)


def select_bars(spark: SparkSession, root: str, period: str = "1mo", as_of: str = MARKET_AS_OF_DATE) -> DataFrame:
    return bm.select_bars(bars(spark, root), watchlist(spark, root), period, as_of)


def bar_rollups(spark: SparkSession, root: str) -> DataFrame:
    """Weekly, monthly and quarterly bars rolled up from the deduplicated daily bars."""
    return bm.bar_rollups(bars(spark, root))


def stg_bars(spark: SparkSession, root: str, as_of: str = MARKET_AS_OF) -> DataFrame:
    return bm.stg_bars(bars(spark, root), as_of)


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return bm.bar_labels(bm.window_stats(bm.candle_metrics(bm.staged_input(bars(spark, root)))))


def bar_candles(spark: SparkSession, root: str) -> DataFrame:
    return bm.candle_metrics(bm.staged_input(bars(spark, root))).select(
        "symbol", "trading_date", "daily_change", "daily_change_percent", "daily_range", "daily_range_percent",
        "volume_millions", "candle_color", "market_session")


def bar_window_stats(spark: SparkSession, root: str) -> DataFrame:
    return bm.window_stats(bm.candle_metrics(bm.staged_input(bars(spark, root)))).select(
        "symbol", "trading_date", "ma_5", "ma_20", "ma_50", "volume_ma_20", "volatility_20d", "rsi_14", "bb_upper",
        "bb_lower", "bb_middle", "bb_position", "volume_ratio")


def bar_labels(spark: SparkSession, root: str) -> DataFrame:
    return _staged(spark, root).select("symbol", "trading_date", "trend_direction", "rsi_signal",
                                       "volatility_level", "volume_classification")


def fct_performance(spark: SparkSession, root: str, as_of: str = MARKET_AS_OF) -> DataFrame:
    return bm.fct_performance(bm.stg_bars(bars(spark, root), as_of), as_of)


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return bm.trading_signals(bm.performance_labels(bm.price_changes(_staged(spark, root))))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    return bm.price_changes(_staged(spark, root)).select(
        "symbol", "trading_date", "price_change_1d", "price_change_5d", "price_change_20d",
        "price_change_1d_percent", "price_change_5d_percent", "price_change_20d_percent", "volume_change_1d",
        "avg_volume_20d", "above_ma_20", "above_ma_50", "ma_20_above_ma_50")


def performance_labels(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root).select("symbol", "trading_date", "daily_performance", "trend_strength",
                                     "risk_level", "volume_significance")


def trading_signals(spark: SparkSession, root: str) -> DataFrame:
    return _fact(spark, root).select("symbol", "trading_date", "trading_signal", "signal_confidence")


def bar_source_tests(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Sixteen declared tests on raw bars; accepted symbols are the watch list. Failing rows are kept."""
    raw = raw_bars(spark, root)
    rules = bm.source_test_rules()
    out = warehouse or run_folder(spark, "bar_source_tests")
    failing = dq.failing_row_tags(raw, rules)
    failing.write.partitionBy("test_name").parquet(f"{out}/failures")
    bad_symbols = (raw.select("symbol").filter(F.col("symbol").isNotNull()).distinct()
                   .join(watchlist(spark, root), "symbol", "left_anti"))
    bad_symbols.write.parquet(f"{out}/failures_symbols")
    counts = dq.row_rule_failures(raw, rules).unionByName(
        spark.read.parquet(f"{out}/failures_symbols").agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit("bars_symbol_accepted_values").alias("test_name"), "failures"))
    return dq.rule_verdicts(counts, with_severity=False)


def _analysed(spark: SparkSession, root: str) -> DataFrame:
    return mon.analysed(bars(spark, root))


def technical_indicators(spark: SparkSession, root: str) -> DataFrame:
    return _analysed(spark, root).select("symbol", "trading_date", *INDICATOR_COLUMNS)


def latest_metrics(spark: SparkSession, root: str) -> DataFrame:
    return mon.latest_metrics(_analysed(spark, root))


def market_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return mon.market_anomalies(latest_metrics(spark, root))


def performance_summary(spark: SparkSession, root: str) -> DataFrame:
    return mon.performance_summary(_analysed(spark, root))


def technical_summary(spark: SparkSession, root: str) -> DataFrame:
    return mon.technical_summary(_analysed(spark, root))


def recommendations(spark: SparkSession, root: str) -> DataFrame:
    ind = _analysed(spark, root)
    return mon.recommendations(mon.technical_summary(ind), mon.performance_summary(ind),
                               mon.market_anomalies(mon.latest_metrics(ind)))


def portfolio_summary(spark: SparkSession, root: str) -> DataFrame:
    latest = latest_metrics(spark, root)
    return mon.portfolio_summary(latest, mon.market_anomalies(latest))


def company_profiles(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    docs = read_source(spark, root, "profile_docs")
    out = warehouse or warehouse_dir(spark)
    store.append(unreadable_documents(docs).agg(F.count(F.lit(1)).alias("skipped_documents")), out,
                 "profile_docs_skipped")
    return profiles_op(docs)


def analysis_report(spark: SparkSession, root: str, as_of: str = MARKET_AS_OF, warehouse: str | None = None):
    """Nested report per symbol, written as one JSON document per symbol and read back."""
    report = mon.analysis_report(_analysed(spark, root), profiles_op(read_source(spark, root, "profile_docs")), as_of)
    out = warehouse or run_folder(spark, "analysis_report")
    path = files.write_json(report.repartition("symbol"), f"{out}/reports")
    return spark.read.schema(report.schema).options(**files.JSON_TIME_OPTIONS).json(path)


def market_alert_records(spark: SparkSession, root: str, as_of: str = MARKET_AS_OF,
                         warehouse: str | None = None) -> DataFrame:
    alerts = mon.market_alert_records(market_anomalies(spark, root), as_of)
    out = warehouse or warehouse_dir(spark)
    return spark.read.parquet(store.append(alerts, out, "alert_outbox_market"))


def bar_snapshot_manifest(spark: SparkSession, root: str, as_of: str = MARKET_AS_OF,
                          warehouse: str | None = None) -> DataFrame:
    manifest = mon.snapshot_manifest(bars(spark, root), as_of)
    out = warehouse or run_folder(spark, "bar_snapshot_manifest")
    files.write_json(manifest.repartition("symbol"), f"{out}/manifests")
    return manifest


SNAPSHOT_SCHEMA_COLUMNS = bm.BAR_COLS + INDICATOR_COLUMNS


def csv_snapshot(spark: SparkSession, root: str, as_of: str = MARKET_AS_OF, warehouse: str | None = None):
    """Write one CSV per symbol (bars with indicators) and read all files back with the declared schema."""
    snap = _analysed(spark, root).select(*SNAPSHOT_SCHEMA_COLUMNS)
    return _write_snapshots(snap, as_of, warehouse or run_folder(spark, "csv_snapshot"))


def _write_snapshots(snap: DataFrame, as_of: str, out: str) -> DataFrame:
    stamp = F.date_format(F.lit(str(as_of)).cast("timestamp_ntz"), "yyyyMMdd_HHmmss")
    name = F.concat(files.safe_file_part(F.col("symbol")), F.lit("_stock_data_"), stamp, F.lit(".csv"))
    paths = files.write_keyed_csv(snap, out, name)
    return files.read_csv_files(snap.sparkSession, paths, snap.schema)


def incomplete_dates(cold: DataFrame, archived: DataFrame) -> DataFrame:
    """Fetch dates of which the archive lacks rows. There is one row a date at most, so the result may be broadcast."""
    counts = [df.groupBy("fetch_date").agg(F.count("*").alias(name)) for df, name in ((cold, "wanted"), (archived, "held"))]
    missing = counts[0].join(counts[1], "fetch_date", "left").filter(F.col("wanted") > F.coalesce("held", F.lit(0)))
    return F.broadcast(missing.select("fetch_date"))


def archive_aged_snapshots(spark: SparkSession, root: str, as_of: str = MARKET_AS_OF, days: int = 30,
                           warehouse: str | None = None) -> DataFrame:
    """Split raw bar rows into hot and cold by fetch age; cold rows go gzip-compressed to the archive.

    The archive has a folder for each fetch date. Archived rows come from the same table, so a date with as many
    archived as cold rows is complete, and only the rows of other dates are read and compared. They are compared with
    their repeats, so no row is archived twice and one that an interrupted run left out is added by the next.
    """
    raw = raw_bars(spark, root)
    cutoff = F.lit(str(as_of)).cast("timestamp_ntz") - F.expr(f"make_dt_interval({int(days)})")
    cold = F.col("data_fetched_at") < cutoff
    out = warehouse or warehouse_dir(spark)
    fresh = raw.filter(cold).withColumn("fetch_date", F.to_date("data_fetched_at"))
    if store.list_subfolders(spark, f"{out}/bars_archive"):
        archived = spark.read.schema(fresh.schema).parquet(f"{out}/bars_archive").select(*fresh.columns)
        open_dates = incomplete_dates(fresh, archived)
        fresh = (fresh.join(open_dates, "fetch_date", "left_semi")
                 .exceptAll(archived.join(open_dates, "fetch_date", "left_semi")))
    store.append(fresh.hint("rebalance", "fetch_date"), out, "bars_archive", folders=["fetch_date"], compression="gzip")
    tiers = spark.createDataFrame([("hot",), ("cold",)], "tier string")
    counts = raw.groupBy(F.when(F.coalesce(cold, F.lit(False)), "cold").otherwise("hot").alias("tier")).agg(
        F.count(F.lit(1)).alias("rows"))
    return tiers.join(counts, "tier", "left").select("tier", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


ALERT_OUTBOX = "alert_outbox_monitor"


def market_alert_outbox(spark: SparkSession, warehouse: str | None = None) -> DataFrame | None:
    """Alerts of every monitor run, each as its latest rerun left them; None before the first run."""
    out = f"{warehouse or warehouse_dir(spark)}/{ALERT_OUTBOX}"
    runs = [store.read_latest(spark, out, run) for run in store.list_subfolders(spark, out)]
    return reduce(DataFrame.unionByName, runs) if runs else None


def run_name(as_of: str) -> str:
    """Folder name of the monitor run of that time, in the outbox and in the logs that follow from it."""
    return f"run={str(as_of).replace(' ', 'T').replace(':', '')}"


def market_monitor_run(spark: SparkSession, root: str, as_of: str = MARKET_AS_OF, period: str = "1mo",
                       warehouse: str | None = None) -> DataFrame:
    """Scheduled monitor: recent bars -> indicators and alerts -> snapshots, manifests, reports, outbox.

    Outputs are keyed by the run time, so a rerun with the same ``as_of`` writes a newer version of the
    same outputs (readers take the newest), and alerts that are no longer raised leave the outbox.
    """
    as_of_date = str(as_of)[:10]
    recent = bm.select_bars(bars(spark, root), None, period, as_of_date).filter(F.col("close_price").isNotNull())
    out = f"{warehouse or warehouse_dir(spark)}/market_monitor/as_of={str(as_of).replace(' ', 'T').replace(':', '')}"
    ind = store.publish(mon.analysed(recent), out, "analysed")
    ind = spark.read.parquet(ind)
    _write_snapshots(ind.select(*SNAPSHOT_SCHEMA_COLUMNS), as_of, f"{out}/snapshots/{store._stamp()}")
    store.publish(mon.snapshot_manifest(ind, as_of), out, "manifests", fmt="json")
    profiles = profiles_op(read_source(spark, root, "profile_docs"))
    store.publish(mon.analysis_report(ind, profiles, as_of), out, "reports", fmt="json")
    latest = mon.latest_metrics(ind)
    anomalies = mon.market_anomalies(latest)
    store.publish(mon.portfolio_summary(latest, anomalies), out, "portfolio_summary", fmt="json")
    store.publish(mon.market_alert_records(anomalies, as_of), f"{warehouse or warehouse_dir(spark)}/{ALERT_OUTBOX}",
                  run_name(as_of))
    alert_counts = anomalies.groupBy("symbol").agg(F.count(F.lit(1)).alias("alert_count"))
    status = (ind.groupBy("symbol").agg(F.count(F.lit(1)).alias("records_count"),
                                        F.min("trading_date").alias("first_date"),
                                        F.max("trading_date").alias("last_date"))
              .join(alert_counts, "symbol", "left")
              .join(mon.technical_summary(ind).select("symbol", "risk_level"), "symbol"))
    return status.select("symbol", "records_count", "first_date", "last_date",
                         F.coalesce("alert_count", F.lit(0)).cast("bigint").alias("alert_count"), "risk_level")


# ---- reference SQL (DuckDB) of the market jobs, run over the landed tables ----------------------------

_IND_COLS = ", ".join(INDICATOR_COLUMNS)
TECHNICAL_INDICATORS_SQL = mon.analysis_sql(bm.LOAD_BARS_SQL, f"select symbol, trading_date, {_IND_COLS} from ind")
LATEST_METRICS_SQL = mon.analysis_sql(bm.LOAD_BARS_SQL, "select * from latest")
MARKET_ANOMALIES_SQL = mon.analysis_sql(bm.LOAD_BARS_SQL, "select * from anomalies")
PERFORMANCE_SUMMARY_SQL = mon.analysis_sql(bm.LOAD_BARS_SQL, "select * from perf")
TECHNICAL_SUMMARY_SQL = mon.analysis_sql(bm.LOAD_BARS_SQL, "select * from tech")
PORTFOLIO_SUMMARY_SQL = mon.analysis_sql(bm.LOAD_BARS_SQL, mon.PORTFOLIO_SELECT)
RECOMMENDATIONS_SQL = mon.analysis_sql(bm.LOAD_BARS_SQL, mon.RECOMMENDATIONS_SELECT)
CSV_SNAPSHOT_SQL = mon.analysis_sql(
    bm.LOAD_BARS_SQL, f"select {', '.join(bm.BAR_COLS)}, {_IND_COLS} from ind")
BAR_SNAPSHOT_MANIFEST_SQL = f"""
select symbol, 'stock_data' as data_type, strftime(timestamp '{MARKET_AS_OF}', '%Y%m%d_%H%M%S') as stamp,
       count(*) as records_count, min(trading_date) as start_date, max(trading_date) as end_date
from ({bm.LOAD_BARS_SQL}) b group by symbol
"""
MARKET_MONITOR_RUN_SQL = mon.analysis_sql(
    f"""select * from ({bm.LOAD_BARS_SQL}) b where close_price is not null
        and trading_date > date '{MARKET_AS_OF_DATE}' - interval 1 month
        and trading_date <= date '{MARKET_AS_OF_DATE}'""",
    """select symbol, count(*) as records_count, min(trading_date) as first_date, max(trading_date) as last_date,
              coalesce(max(a.k), 0) as alert_count, max(t.risk_level) as risk_level
       from ind left join (select symbol, count(*) as k from anomalies group by symbol) a using (symbol)
       join tech t using (symbol) group by symbol""")
ARCHIVE_AGED_SNAPSHOTS_SQL = f"""
select t.tier, coalesce(c.n, 0) as rows
from (values ('hot'), ('cold')) t(tier)
left join (select case when data_fetched_at < timestamp '{MARKET_AS_OF}' - interval 30 day then 'cold' else 'hot' end
                  as tier, count(*) as n from bars group by 1) c using (tier)
"""
COMPANY_PROFILES_SQL = """
with ok as (select * from profile_docs
            where payload is not null and json_valid(payload) and json_type(payload::json) = 'OBJECT'),
latest as (select *, row_number() over (partition by symbol order by fetched_at desc, doc_id desc) as rn from ok)
select symbol, coalesce(payload->>'longName', 'N/A') as name, coalesce(payload->>'sector', 'N/A') as sector,
       coalesce(payload->>'industry', 'N/A') as industry,
       coalesce(cast(cast(payload->>'marketCap' as decimal(38, 0)) as bigint), 0) as market_cap,
       coalesce(cast(cast(payload->>'fullTimeEmployees' as decimal(38, 0)) as bigint), 0) as employees,
       coalesce(payload->>'website', 'N/A') as website,
       coalesce(payload->>'longBusinessSummary', 'N/A') as description,
       coalesce(payload->>'country', 'N/A') as country, coalesce(payload->>'currency', 'N/A') as currency,
       coalesce(payload->>'exchange', 'N/A') as exchange, fetched_at
from latest where rn = 1
"""
