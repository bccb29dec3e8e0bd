"""Market data verdicts, label back-tests and run outcomes over hand-made rows and the small tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from comparing import assert_matches_sql, data_root, duck_for
from tessera.operators import backtest
from tessera.operators import bar_checks
from tessera.operators import risk
from tessera.operators import task_runs as tr
from tessera.plans import market as market_jobs
from tessera.plans import market_checks as jobs
from tessera.plans import schedule as schedule_jobs
from tessera.sources import store
from tessera.sources.schemas import TASK_RUNS

BARS = "symbol string, trading_date date, open_price double, high_price double, low_price double, close_price double, volume long"


def test_verdicts_of_made_up_bars(spark):
    days = [dt.date(2025, 3, d) for d in (3, 4, 5, 6)]
    rows = [("good", d, 2.0, 3.0, 1.0, 2.0, 5) for d in days]
    rows += [("late", d, 2.0, 3.0, 1.0, 2.0, 5) for d in days[:3]]
    rows += [("gap", d, 2.0, 3.0, 1.0, None if d == days[2] else 2.0, 5) for d in days[1:]]
    rows += [("bad", d, 2.0, 3.0, 1.0, 4.0 if d == days[3] else None, 5) for d in days[2:]]
    got = {r.symbol: tuple(r)[3:] for r in bar_checks.market_data_quality(spark.createDataFrame(rows, BARS)).collect()}
    assert got == {"good": (4, 1.0, 1.0, 0, "PASS"), "late": (4, 0.75, 1.0, 1, "FAIL"),
                   "gap": (3, pytest.approx(2 / 3), 1.0, 0, "FAIL"), "bad": (2, 0.5, 0.5, 0, "FAIL")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_verdicts_match_sql_and_are_logged(spark, tmp_path, folder):
    root = data_root(folder)
    verdicts = jobs.market_data_quality(spark, root, warehouse=str(tmp_path))
    assert_matches_sql(verdicts, duck_for(root), bar_checks.MARKET_DATA_QUALITY_SQL)
    logged = store.read_log(spark, str(tmp_path), "check_results")
    assert logged.count() == verdicts.count() and logged.select("run_id").distinct().count() == 1


def test_backtest_against_a_plain_loop(spark, root_small):
    fact = market_jobs.fct_performance(spark, root_small).collect()
    by_symbol, want = defaultdict(list), defaultdict(list)
    for r in sorted(fact, key=lambda r: r.trading_date):
        by_symbol[r.symbol].append(r)
    for rows in by_symbol.values():
        for i, r in enumerate(rows):
            for h in (1, 5, 20):
                if i + h < len(rows):
                    gain = (rows[i + h].close_price - r.close_price) / r.close_price * 100
                    for kind in backtest.LABEL_TYPES:
                        want[(kind, r[kind], h)].append(gain)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.signal_backtest(spark, root_small).collect()}
    assert got.keys() == want.keys()
    for key, gains in want.items():
        hits = sum(g > 0 for g in gains) / len(gains)
        assert got[key] == (len(gains), pytest.approx(sum(gains) / len(gains), abs=1e-9), pytest.approx(hits))


def test_outcomes_of_made_up_runs(spark):
    def attempt(number, run, task, tries, state, start, end):
        at = [None if m is None else dt.datetime(2025, 3, 3, 9, m) for m in (start, end)]
        return number, "dag", task, run, dt.datetime(2025, 3, 3), tries, state, *at, None
    rows = [attempt(1, "ok", "a", 1, "failed", 0, 1), attempt(2, "ok", "a", 2, "success", 2, 4),
            attempt(3, "ok", "b", 1, "skipped", None, None),
            attempt(4, "broken", "a", 1, "failed", 0, 5), attempt(5, "broken", "b", 1, "failed", 0, 3),
            attempt(6, "broken", "c", 1, "upstream_failed", None, None), attempt(7, "broken", "d", 1, "failed", 0, None),
            attempt(8, "waiting", "a", 1, "up_for_retry", 0, 1), attempt(9, "unknown", "a", 1, None, 0, None)]
    got = {r.run_id: r for r in tr.schedule_run_summary(spark.createDataFrame(rows, TASK_RUNS)).collect()}
    assert {k: (r.tasks, r.attempts, r.retried_tasks, r.outcome, r.duration_seconds, r.broken_by) for k, r in got.items()} == {
        "ok": (2, 3, 1, "success", 240.0, None), "broken": (4, 4, 0, "failed", 300.0, "b"),
        "waiting": (1, 1, 0, "open", 60.0, None), "unknown": (1, 1, 0, "open", None, None)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_run_summary_matches_sql(spark, folder):
    root = data_root(folder)
    assert_matches_sql(schedule_jobs.schedule_run_summary(spark, root), duck_for(root), tr.SCHEDULE_RUN_SUMMARY_SQL)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_risk_matches_sql(spark, folder):
    root = data_root(folder)
    assert_matches_sql(jobs.market_risk(spark, root), duck_for(root), jobs.MARKET_RISK_SQL)


def test_risk_of_made_up_prices(spark):
    closes = {"up": [100.0, 110.0, 99.0, None, 118.8], "flat": [5.0, 5.0, 5.0, None, 5.0], "short": [1.0, 2.0], "faulty": [float("nan"), -1.0, 0.0]}
    rows = [(s, dt.date(2025, 3, 3 + i), c) for s, prices in closes.items() for i, c in enumerate(prices)]
    found = {r.symbol: r for r in risk.market_risk(spark.createDataFrame(rows, "symbol string, trading_date date, close_price double")).collect()}
    assert found.keys() == {"up", "flat"}
    # Returns of the market: (0.1 + 0 + 1) / 3, (-0.1 + 0) / 2 and (0.2 + 0) / 2.
    own, market = [0.1, -0.1, 0.2], [1.1 / 3, -0.05, 0.1]
    mean = [sum(x) / 3 for x in (own, market)]
    spread = [sum((a - mean[0]) * (b - mean[1]) for a, b in zip(own, market)), sum((b - mean[1]) ** 2 for b in market), sum((a - mean[0]) ** 2 for a in own)]
    up = found["up"]
    assert up.returns == 3 and up.beta == pytest.approx(spread[0] / spread[1]) and up.max_drawdown == pytest.approx(0.1)
    assert up.market_correlation == pytest.approx(spread[0] / (spread[1] * spread[2]) ** 0.5) and up.value_at_risk == pytest.approx(0.1)
    flat = found["flat"]
    assert (flat.returns, flat.beta, flat.market_correlation, flat.max_drawdown, flat.value_at_risk) == (3, pytest.approx(0), None, 0, 0)
