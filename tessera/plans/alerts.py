"""Alert jobs: pipeline-failure alerts, the combined outbox, routing and channel payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import alerts as al
from tessera.operators import errors as er
from tessera.operators import monitor as mon
from tessera.operators import quality as dq
from tessera.plans.market import ALERT_OUTBOX, LAST_SLOT, MARKET_AS_OF, bars, market_monitor_run, run_name
from tessera.session import cut_lineage, warehouse_dir
from tessera.sources import store
from tessera.sources.tables import read_source

# Channels switched on, and who gets email per severity (comma-separated, as kept in configuration).
DEFAULT_CHANNELS = ["email", "chat", "chat_alt", "pager"]
DEFAULT_RECIPIENTS = {
    "critical": "oncall@corp.example, platform-leads@corp.example",
    "high": "oncall@corp.example",
    "medium": "data-team@corp.example, ,",
    "low": "",
}


def failure_alert_records(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    alerts = al.failure_alert_records(read_source(spark, root, "task_runs"))
    return spark.read.parquet(store.append(alerts, warehouse or warehouse_dir(spark), "alert_outbox_failures"))


def outbox(spark: SparkSession, root: str, as_of: str = MARKET_AS_OF) -> DataFrame:
    """Market, quality, pipeline-failure and error alerts in one outbox shape."""
    ind = mon.analysed(bars(spark, root))
    market = mon.market_alert_records(mon.market_anomalies(mon.latest_metrics(ind)), as_of)
    results = read_source(spark, root, "check_results")
    run_times = results.groupBy("run_id").agg(F.max("run_ts").alias("run_ts"))
    quality = dq.quality_alert_records(results).join(run_times, "run_id")
    failures = al.failure_alert_records(read_source(spark, root, "task_runs"))
    plain, records = er.alert_sources(read_source(spark, root, "error_events"))
    errors = er.error_alert_records(records, er.errors_to_notify(plain), er.error_rate_breaches(plain))
    return al.outbox(market, quality, failures, errors)


def route_alerts(spark: SparkSession, root: str, channels: list[str] | None = None,
                 recipients: dict[str, str] | None = None) -> DataFrame:
    cfg = al.recipient_table(spark, recipients or DEFAULT_RECIPIENTS)
    return al.route_alerts(outbox(spark, root), channels or DEFAULT_CHANNELS, cfg)


FAILURE_ALERT_RECORDS_SQL = """
select attempt_id, 'pipeline_failure' as alert_type, 'high' as severity,
       'Pipeline Failure: ' || coalesce(dag_id, 'None') as title,
       'Task ''' || coalesce(task_id, 'None') || ''' failed with error: ' || coalesce(error_message, 'None') as message,
       dag_id, task_id, error_message, coalesce(end_ts, start_ts) as created_at
from task_runs where state = 'failed'
"""


def alert_payloads(spark: SparkSession, root: str) -> DataFrame:
    alerts = cut_lineage(outbox(spark, root))
    routed = al.route_alerts(alerts, DEFAULT_CHANNELS, al.recipient_table(spark, DEFAULT_RECIPIENTS))
    return al.alert_payloads(routed, alerts)


def deliver_stored_alerts(spark: SparkSession, as_of: str = MARKET_AS_OF, channels: list[str] | None = None,
                          recipients: dict[str, str] | None = None, warehouse: str | None = None) -> DataFrame:
    """Deliver the alerts that the monitor run of ``as_of`` left in the outbox, and store one receipt for each delivery.

    Receipts are kept per run: those of a rerun replace the earlier ones.
    """
    base = warehouse or warehouse_dir(spark)
    raised = store.read_latest(spark, f"{base}/{ALERT_OUTBOX}", run_name(as_of))
    if raised is None:
        raise ValueError(f"no monitor run of {as_of} in the outbox")
    routed = al.route_alerts(al.outbox(raised), DEFAULT_CHANNELS if channels is None else channels, al.recipient_table(spark, recipients or {}))
    return spark.read.parquet(store.publish(al.market_messages(routed, raised), f"{base}/alert_receipts", run_name(as_of)))


def deliver_market_alerts(spark: SparkSession, root: str, as_of: str = LAST_SLOT, period: str = "1mo", channels: list[str] | None = None,
                          recipients: dict[str, str] | None = None, warehouse: str | None = None) -> DataFrame:
    """Run the market monitor for ``as_of`` and deliver the alerts that this run raised, and no others."""
    market_monitor_run(spark, root, as_of, period, warehouse)
    return deliver_stored_alerts(spark, as_of, channels, recipients, warehouse)
