"""The monitoring schedule: weekday slots at 09:00 and 15:00, and the step report of one run."""

from __future__ import annotations

from datetime import datetime

import pytest

from comparing import data_root
from tessera.plans import schedule


def test_next_run_skips_weekends_and_off_hours():
    assert schedule.next_run(datetime(2025, 12, 31, 9, 0)) == datetime(2025, 12, 31, 15, 0)
    assert schedule.next_run(datetime(2025, 12, 31, 15, 30)) == datetime(2026, 1, 1, 9, 0)
    assert schedule.next_run(datetime(2026, 1, 2, 16, 0)) == datetime(2026, 1, 5, 9, 0)  # Friday -> Monday
    assert not schedule.is_scheduled(datetime(2026, 1, 3, 9, 0))  # Saturday


def test_run_reports_every_step(spark, tmp_path):
    out = schedule.market_monitoring_schedule(spark, data_root("sf0.001"), warehouse=str(tmp_path / "wh"))
    rows = {r.step: r for r in out.collect()}
    assert list(rows) == ["market_monitor", "quality_checks", "alert_delivery", "archive_snapshots"]
    quality = rows.pop("quality_checks")  # the orders end years before the slot, so they are stale
    assert quality.status == "failed" and "QualityRunFailed" in quality.detail
    assert all(r.status == "success" and r.rows is not None for r in rows.values())
    stored = spark.read.parquet(str(tmp_path / "wh" / "check_results"))
    assert stored.filter("status = 'FAIL'").count() > 0
    with pytest.raises(ValueError):
        schedule.market_monitoring_schedule(spark, data_root("sf0.001"), as_of="2025-12-31 10:00:00")
