"""Exact membership of URL hosts in a list, by a cascade of Bloom filters.

The first filter holds the listed keys. The second holds those other keys of the corpus that the first lets pass by
mistake, the third the listed keys that the second lets pass, and so on until no mistake is left. Over the keys it was
built for, the number of filters that a key passes tells for certain whether it is listed, and rows need no join.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix
from tessera.session import cut_lineage

#: Greatest size of a cascade that is sent to every task; a longer list is joined.
MAX_BYTES = 32 << 20


def places(one: np.ndarray, two: np.ndarray, level: int, bits: int, times: int) -> np.ndarray:
    """Bit numbers of keys, given as two hashes each, in the filter of a level."""
    salt = np.array([level + 1], np.uint64)
    steps = mix(two + salt)[:, None] * np.arange(1, times + 1, dtype=np.uint64)
    return mix(mix(one ^ mix(salt))[:, None] + steps) % np.uint64(bits)


@dataclass
class FilterCascade:
    """``filters[k]``: a bit array and its number of hash functions. Even ones hold listed keys."""

    filters: list[tuple[np.ndarray, int]] = field(default_factory=list)

    def passed(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """How many filters each key passes before the first that lacks it. Odd: the key is listed."""
        depth = np.zeros(len(one), np.int64)
        left = np.arange(len(one))
        for level, (words, times) in enumerate(self.filters):
            at = places(one[left], two[left], level, 64 * len(words), times)
            held = (words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).all(axis=1)
            left = left[held]
            depth[left] += 1
        return depth


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("one"), F.xxhash64(F.lit(1), key).alias("two")]


def _passed(cascade: FilterCascade, *hashes: Column) -> Column:
    @F.arrow_udf("bigint")
    def passed(one: pa.Array, two: pa.Array) -> pa.Array:
        return pa.array(cascade.passed(one.to_numpy().view(np.uint64), two.to_numpy().view(np.uint64)))

    return passed(*hashes)


def filter_bits(n: int, mistakes: float) -> tuple[int, int]:
    """Bits (a multiple of 64) and hash functions of a filter for ``n`` keys with that share of mistakes."""
    times = max(1, round(log2(1 / mistakes)))
    return 64 * ceil(max(1, n * log2(1 / mistakes) * 1.4427) / 64), times


def build_cascade(universe: DataFrame, max_bytes: int = MAX_BYTES) -> FilterCascade | None:
    """A cascade for ``universe``, which has every distinct ``key`` and whether it is ``listed``.

    None if its first filter would take over ``max_bytes``; the later ones together stay below the first's size.
    """
    keys = cut_lineage(universe.select(*_hashes(F.col("key")), "listed"))
    counts = {r.listed: r["count"] for r in keys.groupBy("listed").count().collect()}
    listed, others = counts.get(True, 0), counts.get(False, 0)
    mistakes = min(0.5, max(1, listed) / (1.4142 * max(1, others)))
    if filter_bits(listed, mistakes)[0] > 8 * max_bytes:
        return None
    cascade = FilterCascade()
    while True:
        level = len(cascade.filters)
        members = keys.filter(F.col("listed") == (level % 2 == 0)).filter(_passed(cascade, F.col("one"), F.col("two")) == level)
        n = members.count()
        if not n:
            return cascade
        bits, times = filter_bits(n, mistakes if level == 0 else 0.5)
        cascade.filters.append((_fill(members, level, bits, times), times))


def _fill(members: DataFrame, level: int, bits: int, times: int) -> np.ndarray:
    @F.arrow_udf("array<bigint>")
    def bit_numbers(one: pa.Array, two: pa.Array) -> pa.Array:
        at = places(one.to_numpy().view(np.uint64), two.to_numpy().view(np.uint64), level, bits, times)
        return pa.array(list(at.astype(np.int64)), pa.list_(pa.int64()))

    at = members.select(F.explode(bit_numbers("one", "two")).alias("at"))
    word = F.shiftright("at", 6).alias("word")
    filled = at.groupBy(word).agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits")).toArrow()
    words = np.zeros(bits // 64, np.uint64)
    words[filled["word"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return words


def flag_listed(rows: DataFrame, key: str, listed: DataFrame, flag: str = "listed", max_bytes: int = MAX_BYTES) -> DataFrame:
    """Add whether each row's ``key`` is among those of ``listed`` (one column of keys, repeats allowed).

    A NULL key is never listed. An input column named ``flag`` is replaced.
    """
    rows = rows.select(*[c for c in rows.columns if c != flag])
    known = listed.select(F.col(listed.columns[0]).alias("key")).filter("key is not null").distinct().withColumn("listed", F.lit(True))
    universe = rows.select(F.col(key).alias("key")).filter("key is not null").distinct().join(known, "key", "left").fillna(False, ["listed"])
    cascade = build_cascade(universe, max_bytes)
    if cascade is None:
        joined = rows.join(known.select(F.col("key").alias("_key"), F.col("listed").alias(flag)), F.col(key) == F.col("_key"), "left")
        return joined.drop("_key").fillna(False, [flag])
    return rows.withColumn(flag, F.col(key).isNotNull() & (_passed(cascade, *_hashes(F.col(key))) % 2 == 1))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path of a URL; both empty if it is NULL or has no ``://``."""
    host = F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL. A rule, like ``example.com/en/``, fits its host and all subdomains."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, url: str, rules: dict[str, str], blocked_hosts: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every page.

    The longest fitting rule decides; without one, a host in ``blocked_hosts`` is blocked and any other allowed.
    ``rules`` gives the verdict of each rule. Columns of these names in the input are replaced.
    """
    host, path = split_url(F.col(url))
    rest = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(*rest, host.alias("host"), path.alias("path"))
    flagged = flag_listed(split.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)), "host", blocked_hosts, "_blocked")
    verdict = F.when(F.col("_blocked"), "block").otherwise("allow")
    for rule, own in rules.items():
        verdict = F.when(F.col("rule") == rule, own).otherwise(verdict)
    return flagged.withColumn("verdict", verdict).drop("_blocked")
