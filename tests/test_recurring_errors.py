"""Recurring error messages by daily summaries, against exact counts."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from tessera.operators import recurring


def exact_counts(records):
    counts, totals = Counter(), Counter()
    for logged_at, message in records:
        day = logged_at.date()
        for key in (("week", day - dt.timedelta(days=day.weekday())), ("month", day.replace(day=1))):
            totals[key] += 1
            if message is not None:
                counts[key, message.lower().strip(" ")] += 1
    return counts, totals


def assert_within_bounds(found, records, share):
    counts, totals = exact_counts(records)
    got = {((r.period, r.period_start), r.message): (r.occurrences, r.records) for r in found.collect()}
    for (period, message), (occurrences, n) in got.items():
        assert n == totals[period]
        assert 0 <= counts[period, message] - occurrences <= 0.1 * share * n and counts[period, message] >= 0.5 * share * n
    assert {k for k, n in counts.items() if n >= share * totals[k[0]]} <= got.keys()


def test_rare_messages_leave_the_summaries_and_frequent_ones_stay(spark):
    # Messages made up for this test: a few that come back among thousands that come once.
    rng = random.Random(3)
    start = dt.datetime(2025, 6, 26)
    rows = [(start + dt.timedelta(minutes=rng.randrange(14 * 1440)), rng.choice([f"once {i}", " Disk FULL ", "disk full", f"Timeout {int(rng.expovariate(0.1))}", None]))
            for i in range(20000)]
    summaries = recurring.daily_summaries(spark.createDataFrame(rows, "logged_at timestamp_ntz, message string"), share=0.02)
    assert summaries.selectExpr("max(size(messages))").first()[0] <= 1 / (0.02 * recurring.TOLERANCE)
    assert summaries.filter("exists(messages, m -> m.message like 'once %')").isEmpty()
    assert_within_bounds(recurring.recurring_errors(summaries, share=0.02), rows, 0.02)
