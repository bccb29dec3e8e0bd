"""What jobs store: nothing lost, nothing stored twice, and filters that reach the scan."""

from __future__ import annotations

import pytest
from tessera.plans import market as market_jobs


def test_archive_holds_each_cold_row_once(spark, root_small, tmp_path):
    raw = market_jobs.raw_bars(spark, root_small)
    for as_of in ("2025-06-30 09:00:00", "2025-12-31 09:00:00", "2025-12-31 15:00:00"):
        cold = {r.tier: r.rows for r in market_jobs.archive_aged_snapshots(spark, root_small, as_of, warehouse=str(tmp_path)).collect()}["cold"]
        archived = spark.read.schema(raw.schema).parquet(f"{tmp_path}/bars_archive")
        assert archived.count() == cold > 0
    assert archived.select(raw.columns).exceptAll(raw).isEmpty()


def test_monitor_rerun_replaces_its_alerts(spark, root_small, tmp_path):
    for _ in range(2):
        market_jobs.market_monitor_run(spark, root_small, warehouse=str(tmp_path)).count()
    outbox = market_jobs.market_alert_outbox(spark, str(tmp_path))
    assert outbox.count() == outbox.select("alert_id").distinct().count() > 0


def test_date_range_reaches_the_bar_scan(spark, root_small):
    plan = market_jobs.select_bars(spark, root_small)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(date," in plan and "LessThanOrEqual(date," in plan
