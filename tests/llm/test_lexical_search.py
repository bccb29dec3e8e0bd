"""Ranked documents against scores worked out term by term."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tessera.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs: list[tuple], items: dict) -> set[tuple]:
    bags = [(i, Counter(terms(x))) for i, x in docs]
    bags = [(i, bag) for i, bag in bags if bag]
    n_docs, n_terms = len(bags), sum(sum(bag.values()) for _, bag in bags)
    held = Counter(t for _, bag in bags for t in bag)
    out = set()
    for item, sought in items.items():
        scores = []
        for i, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in sought & bag.keys())
            scores.append((-score, i is not None, i or 0))
        out |= {(item, rank, i if known else None, -score) for rank, (score, known, i) in enumerate(sorted(scores)[:10], 1) if score < 0}
    return out


@pytest.mark.parametrize("step", [50, lexical_search.STEP_SCORES])
def test_ranks_equal_a_plain_search(spark, texts, monkeypatch, step):
    monkeypatch.setattr(lexical_search, "STEP_SCORES", step)
    rng = random.Random(7)
    rows = [*texts.items(), *[(1000 + i, texts[i % 3]) for i in range(60)], (None, texts[5]), (7, texts[5]), (7, texts[5])]
    rng.shuffle(rows)
    items = [(1, texts[0][:80]), (2, "Kestrel KESTREL über 日本語の文章です"), (2, "moss"), (3, None), (4, ""), (5, "nowhere"), (None, "fell lichen"), (6, "# x 12")]
    docs = spark.createDataFrame([(i, x, 1, "clash") for i, x in rows], "doc_id bigint, text string, score int, item string").repartition(5)
    found = lexical_search.rank_documents(docs, spark.createDataFrame(items, "item_id bigint, text string"))
    sought: dict = {}
    for item, text in items:
        sought.setdefault(item, set()).update(terms(text))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_ranks(rows, sought)


def test_terms_of_every_document_weigh_nothing(spark, texts):
    docs = spark.createDataFrame([(i, texts[0] + " " + "other" * (i % 5 + 1)) for i in range(500)], "doc_id bigint, text string").repartition(5)
    found = lexical_search.rank_documents(docs, spark.createDataFrame([(1, texts[0])], "item_id bigint, text string"))
    assert [r.doc_id for r in found.orderBy("rank").collect()] == []


def test_empty_tables(spark, no_docs):
    item = spark.createDataFrame([(1, "fell")], "item_id bigint, text string")
    assert lexical_search.rank_documents(no_docs, item).isEmpty()
    assert lexical_search.rank_documents(no_docs.limit(0), item.limit(0)).isEmpty()
