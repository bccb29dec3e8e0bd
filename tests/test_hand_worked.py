"""Results worked out by hand for reports, alerts and lineage totals, over rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from tessera.operators import errors as er
from tessera.operators import lineage as ln


def test_full_lineage_counts_both_directions(spark):
    # a -> b -> d -> e and a -> c -> d, with f apart and a cycle e -> d.
    edges = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("d", "e"), ("e", "d")], "source string, target string")
    nodes = spark.createDataFrame([(x,) for x in "abcdef"], "name string")
    found = {r.start: tuple(r)[1:] for r in ln.full_lineage(edges, nodes, nodes.filter("name in ('a', 'd', 'f')")).collect()}
    assert found == {"a": (0, 4, 5, 0, 6), "d": (4, 1, 6, 6, 2), "f": (0, 0, 1, 0, 0)}


def test_error_alerts_name_the_error_or_the_breach(spark):
    at = dt.datetime(2025, 12, 1, 10)
    records = spark.createDataFrame([("E1", "high", "KeyError", "no key", at, "t" * 600), ("E2", "low", None, "quiet", at, None)],
                                    "error_id string, severity string, error_type string, message string, logged_at timestamp_ntz, stack_trace string")
    breaches = spark.createDataFrame([("E2", at, "medium", 50, 50)], "error_id string, logged_at timestamp_ntz, severity string, count bigint, threshold int")
    found = {r.ref: (r.severity, r.title, r.message, r.trace) for r in er.error_alert_records(records, records.filter("severity = 'high'"), breaches).collect()}
    assert found == {"E1": ("high", "Error: KeyError", "no key", "t" * 500),
                     "E2:medium": ("high", "Error threshold exceeded", "Error threshold exceeded: 50 medium errors in the last hour (threshold: 50)", None)}
