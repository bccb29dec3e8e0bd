"""Streaming jobs over hand-built landed files: each final table equals its batch twin after a restart.

Every test lands a first file, runs the job, lands a second file with late, replayed or rewritten rows,
and runs the job again from the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from comparing import rows_of
from tessera.operators import errors as er
from tessera.operators.ticks import resample_ticks
from tessera.sources.schemas import ERROR_EVENTS, TICKS
from tessera.streaming import contexts as sc
from tessera.streaming import errors as se
from tessera.streaming import ticks as st


def land(spark, rows, schema, landing, n):
    """Write ``rows`` as one parquet file named ``<n>-...`` directly in ``landing``."""
    staged = tempfile.mkdtemp(prefix="run-stage-", dir="/tmp") + "/part"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(staged)
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(staged).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(landing))
    for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staged)):
        if s.getPath().getName().startswith("part-"):
            fs.rename(s.getPath(), jvm.org.apache.hadoop.fs.Path(f"{landing}/{n:04d}-{s.getPath().getName()}"))


def folders():
    run = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    return f"{run}/landing", f"{run}/out"


def t(minute, second=0, hour=10):
    return dt.datetime(2025, 12, 1, hour, minute, second)


def test_tick_bars_with_late_replayed_and_bad_prints(spark):
    landing, out = folders()
    first = [(1, "AAA", t(0, 5), 10.0, 5, "XN", t(0, 6)), (2, "AAA", t(0, 30), 11.0, None, "XN", t(0, 31)),
             (3, "BBB", t(1, 0), 20.0, 3, "XB", t(1, 1)), (4, "AAA", t(0, 40), None, 9, "XN", t(0, 41)),
             (5, "AAA", t(0, 50), -1.0, 9, "XN", t(0, 51))]
    # Second file: a replay of tick 1, a late print for the first AAA minute, a tie on trade_ts.
    second = [(1, "AAA", t(0, 5), 10.0, 5, "XN", t(0, 6)), (6, "AAA", t(0, 1), 9.5, 2, "XN", t(3, 0)),
              (7, "AAA", t(0, 30), 12.0, 1, "XN", t(3, 1)), (8, "BBB", t(2, 0), 21.0, 4, "XB", t(3, 2))]
    land(spark, first, TICKS, landing, 0)
    st.stream_tick_bars(spark, landing, out)
    land(spark, second, TICKS, landing, 1)
    got = st.stream_tick_bars(spark, landing, out)
    want = resample_ticks(spark.createDataFrame(first + second, TICKS))
    assert rows_of(got) == rows_of(want.select(*got.columns))
    aaa = got.filter((F.col("symbol") == "AAA")).first()
    assert (aaa.open, aaa.close, aaa.volume, aaa.trade_count) == (9.5, 12.0, 8, 4)


def _event(eid, logged, sev, cat, etype, msg, ingested, resolution=None, resolved=None):
    ctx = ("u1", "s1", "r1", "api", "read", "prod", "1.0")
    return (eid, logged, sev, cat, etype, msg, None, ctx, None, [], None, resolution, resolved, None, ingested)


def _events():
    # Made-up error events: a burst of one pattern, a rewrite with a resolution days later, and bad rows.
    first = [_event(f"E{i}", t(i), None, None, "ValueError", "bad data row", t(i, 1)) for i in range(7)]
    first += [_event("H1", t(10), "high", "network", "TimeoutError", "timeout calling api", t(10, 2)),
              _event(None, t(11), "low", None, "KeyError", "x", t(11, 1)),
              _event("Q1", t(12), "urgent", None, "KeyError", "x", t(12, 1))]
    second = [_event("E3", t(3), None, None, "ValueError", "bad data row", dt.datetime(2025, 12, 3, 9, 0),
                     "fixed", dt.datetime(2025, 12, 3, 8, 59)),
              _event("E0", t(0), None, None, "ValueError", "bad data row", t(0, 1)),
              _event("L1", t(0, 30), None, None, "ValueError", "bad data row", t(20, 0)),
              _event("C1", t(5), "critical", "system", "MemoryError", "out of memory", t(5, 30))]
    return first, second


def _run_twice(spark, job):
    landing, out = folders()
    first, second = _events()
    land(spark, first, ERROR_EVENTS, landing, 0)
    job(spark, landing, out)
    land(spark, second, ERROR_EVENTS, landing, 1)
    return job(spark, landing, out), out, spark.createDataFrame(first + second, ERROR_EVENTS)


def test_error_ingest_quarantines_and_merges(spark):
    got, out, events = _run_twice(spark, se.error_log_ingest)
    valid = events.filter(se.quarantine_reason(events).isNull())
    assert rows_of(got) == rows_of(er.error_records(valid).select(*got.columns))
    quarantined = spark.read.parquet(f"{out}/error_quarantine").select("reason").collect()
    assert sorted(r.reason for r in quarantined) == ["missing error_id", "severity not allowed"]
    assert got.filter("error_id = 'E3'").first().resolution == "fixed"


def test_error_patterns_and_notifications(spark):
    got, out, events = _run_twice(spark, se.stream_error_patterns)
    records = er.error_records(events)
    assert rows_of(got) == rows_of(er.error_patterns(records).select(*got.columns))
    notified = {r.error_id for r in se.notified_errors(spark, out).collect()}
    assert notified == {r.error_id for r in er.errors_to_notify(records).collect()}
    emitted = [r.error_id for r in spark.read.parquet(f"{out}/error_notifications").collect()]
    assert len(emitted) == len(set(emitted))


@pytest.mark.parametrize("job, rows, schema", [
    (se.stream_error_patterns, _events()[0], ERROR_EVENTS),
    (sc.stream_error_contexts, _events()[0], ERROR_EVENTS),
    (st.stream_tick_bars, [(i, f"S{i}", t(i), 10.0, 5, "XN", t(i)) for i in range(20)], TICKS),
])
def test_a_small_batch_takes_few_tasks(spark, job, rows, schema):
    landing, out = folders()
    land(spark, rows, schema, landing, 0)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        job(spark, landing, out)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    # Every task with rows writes a file of its own.
    files = [len(list(epoch.glob("part-*"))) for epoch in Path(out).glob("*/batch=0")]
    assert files and max(files) <= 2


def test_error_rates_only_grow(spark):
    got, out, events = _run_twice(spark, se.stream_error_rates)
    on_time = er.normalise(events).filter(F.timestamp_diff("MICROSECOND", "logged_at", "ingested_at") <= 3_600_000_000)
    want = (se.window_starts(on_time, "5 minutes", "1 hour").groupBy("window_start", "severity")
            .agg(F.count_distinct("error_id").alias("count")))
    assert rows_of(got.select("window_start", "severity", "count")) == rows_of(want)
    # E0 to E6 and L1 were logged from 10:00 to 10:06; the resolution of E3, written two days later, takes nothing back.
    assert got.filter(F.col("window_start") == t(0)).filter("severity = 'medium'").first()["count"] == 8
    assert got.filter("breach").count() == 0


def test_breaches_are_sent_once_and_old_windows_leave_the_state(spark):
    landing, out = folders()
    days = [[_event(f"{d}-{i}", t(i) + dt.timedelta(days=d), "high", None, "KeyError", "x", t(i, 1) + dt.timedelta(days=d)) for i in range(4)] for d in range(4)]
    for n, rows in enumerate(days):
        land(spark, rows, ERROR_EVENTS, landing, n)
        handle, rates = se.rate_batch(spark, out, {"high": 3})
        query = se.run_available(se.error_rates(se.event_stream(spark, landing), "5 minutes", "1 hour", "1 hour"), f"{out}/_checkpoints/rates", handle, "update")
        held = max(state.numRowsTotal for state in query.lastProgress.stateOperators)
    alerts = spark.read.parquet(f"{out}/error_rate_alerts").select("window_start", "severity").collect()
    assert len(alerts) == len(set(alerts)) == rates.current().filter("breach").count() == 4 * 12
    assert held <= 4 * 12  # the last day's alone


def test_an_error_moved_in_time_counts_once_in_a_window(spark):
    landing, out = folders()
    event = lambda eid, logged, ingested: _event(eid, logged, "high", None, "KeyError", "x", ingested)
    first = [event("A", t(20), t(21)), event("B", t(20), t(21)), event("C", t(0), t(22)), event("C", t(22), t(22)), event(None, t(20), t(21))]
    second = [event("A", t(40), t(41)), event("B", t(2), t(41)), event("C", t(11), t(42)), event("D", t(40), t(42)), event(None, t(41), t(42)),
              event("A", t(20), t(43))]
    for n, rows in enumerate((first, second)):
        land(spark, rows, ERROR_EVENTS, landing, n)
        handle, rates = se.rate_batch(spark, out)
        query = se.run_available(se.error_rates(se.event_stream(spark, landing), "5 minutes", "1 hour", "1 hour"), f"{out}/_checkpoints/rates", handle, "update")
    want = (se.window_starts(er.normalise(spark.createDataFrame(first + second, ERROR_EVENTS)), "5 minutes", "1 hour")
            .groupBy("window_start", "severity").agg(F.count_distinct("error_id").alias("count")))
    assert rows_of(rates.current().select("window_start", "severity", "count")) == rows_of(want)
    # One row for each event and not for each window that holds it.
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) <= len(first + second)


def test_state_partitions_do_not_follow_those_of_shuffles(spark):
    landing, out = folders()
    land(spark, _events()[0], ERROR_EVENTS, landing, 0)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 60)
    try:
        handle, _ = se.rate_batch(spark, out)
        query = se.run_available(se.error_rates(se.event_stream(spark, landing), "5 minutes", "1 hour", "1 hour"), f"{out}/_checkpoints/rates", handle, "update")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "60"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert [state.numShufflePartitions for state in query.lastProgress.stateOperators] == [24]


@pytest.mark.parametrize("slide, length", [("5 minutes", "1 hour"), ("15 minutes", "20 minutes"), ("10 minutes", "5 minutes")])
def test_error_rates_for_windows_of_other_lengths(spark, slide, length):
    landing, out = folders()
    # Errors that are logged again before, after and between their earlier moments.
    event = lambda i, minute, ingested: _event(f"E{i}", t(minute), "high", None, "KeyError", "x", t(ingested))
    first = [event(i, 7 * i % 50, 50) for i in range(9)] + [event(1, 31, 50), event(2, 0, 50)]
    second = [event(i, 11 * i % 55, 55) for i in range(9)] + [event(1, 20, 55), event(2, 7, 55)]
    for n, rows in enumerate((first, second)):
        land(spark, rows, ERROR_EVENTS, landing, n)
        got = se.stream_error_rates(spark, landing, out, slide=slide, length=length)
    want = (se.window_starts(er.normalise(spark.createDataFrame(first + second, ERROR_EVENTS)), slide, length)
            .groupBy("window_start", "severity").agg(F.count_distinct("error_id").alias("count")))
    assert rows_of(got.select("window_start", "severity", "count")) == rows_of(want)


def test_error_contexts_follow_later_writes(spark):
    landing, out = folders()
    first, second = _events()
    context = lambda event, component, operation, **other: (*event[:7], ("u", "s", "r", component, operation, "prod", "1"), *event[8:])
    second += [context(_event("E0", t(0), None, None, "ValueError", "bad data row", t(30)), "web", None),
               context(_event("H1", t(10), "high", "network", "KeyError", "timeout", t(31)), "web", "read"),
               context(_event("E1", t(1), None, None, "ValueError", "bad data row", t(0)), "older", "write")]
    third = [context(_event("E0", t(0), None, None, "ValueError", "bad data row", t(40)), "web", "read"), second[-2]]
    for n, rows in enumerate((first, second, third)):
        land(spark, rows, ERROR_EVENTS, landing, n)
        got = sc.stream_error_contexts(spark, landing, out)
    events = spark.createDataFrame(first + second + third, ERROR_EVENTS)
    assert rows_of(got) == rows_of(er.error_contexts(er.error_records(events)).select(*got.columns))
    assert {r.pattern for r in got.collect()} >= {"network_KeyError"} and got.filter("pattern = 'network_TimeoutError'").isEmpty()


def _bar(sym, day, close, volume, fetched):
    d = dt.date(2025, 10, 1) + dt.timedelta(days=day)
    return (sym, d, close, close + 1, close - 1, close, close, volume, fetched)


def test_keyed_table_compaction_keeps_current_rows(spark):
    from tessera.streaming.tables import KeyedTable
    import random
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="run-keyed-", dir="/tmp") + "/t", ["k"], schema,
                       compact_every=3)
    rng, expect = random.Random(3), {}
    for epoch in range(8):
        ups = {f"k{rng.randint(0, 5)}": epoch for _ in range(3)}
        gone = {f"k{rng.randint(0, 5)}"} - set(ups)
        table.write(epoch, spark.createDataFrame(list(ups.items()), schema),
                    spark.createDataFrame([(g, None) for g in gone], schema))
        expect.update(ups)
        for g in gone:
            expect.pop(g, None)
        assert {r.k: r.v for r in table.current().collect()} == expect
    assert table._bases() == [3, 6]
    # A replayed epoch is not written twice.
    assert not table.write(7, spark.createDataFrame([("k9", 1)], schema))
