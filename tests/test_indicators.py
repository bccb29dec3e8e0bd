"""The block-decomposed EMA against a brute-force adjusted EMA over long series."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tessera.operators import indicators as ind


def brute_ema(xs, span):
    r = 1.0 - 2.0 / (span + 1)
    out = []
    for t in range(len(xs)):
        num = sum(xs[t - i] * r ** i for i in range(t + 1))
        den = sum(r ** i for i in range(t + 1))
        out.append(num / den)
    return out


def test_ema_matches_full_history_sum_across_blocks(spark):
    random.seed(7)
    # Two made-up series longer than several blocks, one with a price jump, and a one-row series.
    series = {"AAA": [100 + random.gauss(0, 1) for _ in range(700)],
              "BBB": [50.0] * 300 + [80.0] * 200, "CCC": [10.0]}
    rows = [(s, d, x) for s, xs in series.items() for d, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "symbol string, day int, x double")
    pos = ind.with_positions(df, "symbol", "day", block=64)
    for span in (2, 9, 26):
        got = ind.add_ema(pos, "e", F.col("x"), span, "symbol", "day", block=64).select("symbol", "day", "e")
        by_key = {(r.symbol, r.day): r.e for r in got.collect()}
        for s, xs in series.items():
            want = brute_ema(xs, span)
            for d, w in enumerate(want):
                assert math.isclose(by_key[(s, d)], w, rel_tol=1e-9, abs_tol=1e-9), (s, d, span)
