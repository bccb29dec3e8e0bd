"""Checks without reference SQL: freshness, volume, the expectation suite, run verdicts, the category model."""

from __future__ import annotations

import datetime as dt
from tessera.operators import quality as dq


def test_freshness_truncates_to_hours_and_flags_empty_tables(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 10, 59),), (dt.datetime(2025, 1, 1, 8, 0),)], "ts timestamp_ntz")
    row = dq.check_freshness(df, "ts", 24, "2025-01-02 10:01:00", "f").first()
    assert (row.hours_old, row.status) == (24, "PASS")
    row = dq.check_freshness(df, "ts", 23, "2025-01-02 10:01:00", "f").first()
    assert row.status == "FAIL"
    empty = spark.createDataFrame([], "ts timestamp_ntz")
    assert dq.check_freshness(empty, "ts", 24, "2025-01-02 10:00:00", "f").first().status == "ERROR"


def test_volume_bounds_are_inclusive_and_repeats_count(spark):
    df = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    assert dq.check_volume(df, "v", lo=3, hi=3).first().status == "PASS"
    assert dq.check_volume(df, "v", lo=4, hi=10).first().status == "FAIL"


def test_expectation_suite_counts_each_rule(spark):
    # Made-up staged orders: a repeated key, a NULL key, a bad status and an out-of-range price.
    rows = [(1, "P", 10.0), (1, "O", 20.0), (None, "F", 5.0), (3, "X", 7.0), (4, None, 2_000_000.0), (5, "F", None)]
    stg = spark.createDataFrame(rows, "order_key long, status_code string, total_price double")
    got = {r.rule: (r.success, r.unexpected_count) for r in dq.expectation_suite(stg).collect()}
    assert got == {"order_key_exists": (True, 0), "order_key_not_null": (False, 1), "order_key_unique": (False, 2),
                   "status_code_in_set": (False, 1), "total_price_between": (False, 1)}


def test_run_verdict_fails_when_any_check_fails(spark):
    checks = spark.createDataFrame([("a", "PASS", None), ("b", "FAIL", None), ("c", None, True)],
                                   "check_name string, status string, success boolean")
    assert {r.overall for r in dq.run_checks(checks).collect()} == {"FAIL"}
    ok = spark.createDataFrame([("a", "PASS", None), ("c", None, True), ("d", "ERROR", None)],
                               "check_name string, status string, success boolean")
    assert {r.overall for r in dq.run_checks(ok).collect()} == {"PASS"}
    assert {r.overall for r in dq.run_checks(ok, fail_on_error=True).collect()} == {"FAIL"}


def test_a_missing_key_column_fails_its_rule(spark):
    stg = spark.createDataFrame([("P", 10.0), ("O", 20.0)], "status_code string, total_price double")
    got = {r.rule: (r.success, r.unexpected_count) for r in dq.expectation_suite(stg).collect()}
    assert got["order_key_exists"] == (False, 0) and got["order_key_not_null"] == (False, 2)
    assert got["status_code_in_set"] == (True, 0)
