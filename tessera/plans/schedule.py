"""The market monitoring schedule: weekdays at 09:00 and 15:00.

Each scheduled run executes, in order, the market monitor, the data-quality run over the order tables,
delivery of the alerts that this monitor run raised, and the archiving of bar snapshots older than 30 days. A
step that fails is reported and the later steps still run, so one broken source does not hide the others. The
quality step stores its results first and fails when their verdict is FAIL.
"""

from __future__ import annotations

import traceback
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import task_runs
from tessera.plans import alerts as alert_jobs
from tessera.plans import market as market_jobs
from tessera.plans import quality as quality_jobs
from tessera.plans.market import LAST_SLOT
from tessera.sources.tables import read_source

RUN_HOURS = (9, 15)
ARCHIVE_DAYS = 30


def is_scheduled(ts: datetime) -> bool:
    return ts.weekday() < 5 and ts.hour in RUN_HOURS and ts.minute == 0 and ts.second == 0


def next_run(after: datetime) -> datetime:
    """The first scheduled time strictly after ``after``."""
    t = after.replace(minute=0, second=0, microsecond=0) + timedelta(hours=1)
    while not is_scheduled(t):
        t += timedelta(hours=1)
    return t


def market_monitoring_schedule(spark: SparkSession, root: str, as_of: str = LAST_SLOT,
                               warehouse: str | None = None) -> DataFrame:
    """Run the four scheduled steps for the slot ``as_of``; one status row per step.

    Columns: slot, step, status ('success' or 'failed'), rows (output rows of the step, NULL
    when it failed) and detail (the verdict or the error).
    """
    slot = datetime.fromisoformat(str(as_of))
    if not is_scheduled(slot):
        raise ValueError(f"{as_of} is not a scheduled slot (weekdays at {RUN_HOURS[0]}:00 and {RUN_HOURS[1]}:00)")
    steps = [
        ("market_monitor", lambda: market_jobs.market_monitor_run(spark, root, as_of, warehouse=warehouse), None),
        ("quality_checks", lambda: quality_jobs.quality_run(spark, root, as_of, warehouse, raise_on_fail=True), "overall"),
        ("alert_delivery", lambda: alert_jobs.deliver_stored_alerts(
            spark, as_of, recipients=alert_jobs.DEFAULT_RECIPIENTS, warehouse=warehouse), None),
        ("archive_snapshots", lambda: market_jobs.archive_aged_snapshots(
            spark, root, as_of, ARCHIVE_DAYS, warehouse=warehouse), None),
    ]
    status = []
    for name, run, verdict_col in steps:
        try:
            df = run()
            rows = df.count()
            detail = None
            if verdict_col:
                first = df.select(verdict_col).first()
                detail = None if first is None else str(first[0])
            status.append((slot, name, "success", rows, detail))
        except Exception as exc:  # a failed step is reported; the schedule goes on with the next one
            status.append((slot, name, "failed", None, "".join(traceback.format_exception_only(exc)).strip()))
    return spark.createDataFrame(status, "slot timestamp_ntz, step string, status string, rows bigint, detail string")


def schedule_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Outcome, duration and retries of every scheduled run, with the task that broke it."""
    return task_runs.schedule_run_summary(read_source(spark, root, "task_runs"))
