"""Quality rules, URL filters and language identification against plain versions."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm import language_id, quality_rules, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def test_quality_counts_and_verdicts(docs, texts):
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        r, want = found[i], plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, i
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.kept == (not r.base_failed and r.rejected_by is None)
        assert r.score == 7
    assert all(found[i].kept for i in range(40))
    assert found[53].rejected_by == "mostly_capitals"


def test_rule_order_does_not_change_what_is_kept(docs):
    kept = [
        {r.doc_id for r in quality_rules.judge_quality(docs, rules=rules).filter("kept").collect()}
        for rules in (quality_rules.RULES, quality_rules.RULES[::-1])
    ]
    assert kept[0] == kept[1]


def test_filters_take_empty_tables(no_docs):
    assert quality_rules.judge_quality(no_docs).count() == 0
    assert language_id.identify_language(no_docs, language_id.learn_profiles(no_docs)).count() == 0


@pytest.mark.parametrize("max_bytes", [1 << 20, 1])
def test_listed_keys_are_told_exactly(spark, max_bytes):
    keys = [f"host{i}" for i in range(3000)] + ["host1"] * 500 + [None, ""]
    rows = spark.createDataFrame([(k, 1) for k in keys], "host string, one int")
    listed = {f"host{i}" for i in range(0, 3000, 7)} | {"elsewhere", ""}
    found = url_filter.flag_listed(rows, "host", spark.createDataFrame([(k,) for k in [*listed, "host0"]], "h string"), max_bytes=max_bytes).collect()
    assert Counter(r.host for r in found) == Counter(keys)
    assert all(r.listed == (r.host in listed) and r.one == 1 for r in found)


def test_longest_url_rule_decides(spark):
    rules = {"com/": "allow", "shop.com/en/": "block", "www.shop.com/en/": "allow"}
    want = {
        "http://SHOP.com/en/1?x": ("shop.com", "/en/1", "shop.com/en/", "block"), "https://www.shop.com/en/": ("www.shop.com", "/en/", "www.shop.com/en/", "allow"),
        "http://myshop.com/en/1": ("myshop.com", "/en/1", "com/", "allow"), "http://shop.com": ("shop.com", "", None, "block"),
        "ftp://bad.org/a#b://c": ("bad.org", "/a", None, "block"), "no address": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in want], "url string")
    blocked = spark.createDataFrame([("bad.org",), ("shop.com",)], "host string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, "url", rules, blocked).collect()}
    assert found == want


def test_language_by_profiles(spark):
    words = {"en": "the house and the garden with old trees where we went", "de": "das haus und der garten mit alten bäumen wohin wir gingen"}
    rows = [(i, f"{words[lang]} {i} " * (1 + i % 5), lang) for i in range(40) for lang in words]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    profiles = language_id.learn_profiles(docs.filter("doc_id % 2 = 0"))
    assert profiles.languages == ("de", "en")
    found = language_id.identify_language(docs.filter("doc_id % 2 = 1"), profiles)
    assert found.filter("lang != lang_pred or not score between 0 and 1").count() == 0
    odd = language_id.identify_language(docs.limit(1).select(F.explode(F.array(F.lit(None), F.lit(""), F.lit("12 !"))).alias("text")), profiles)
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}


def test_grams_of_long_and_odd_texts(texts):
    for text in [*texts.values(), "Größe 12, été! " * 20000]:
        blank = re.sub(r"[\W\d_]+", " ", f" {(text or '').lower()} ")
        plain = Counter(blank[i : i + n] for n in (1, 2, 3) for i in range(len(blank) - n + 1))
        plain = {g: n for g, n in plain.items() if g.strip() and " " not in g[1:-1]}
        grams, counts = language_id.count_grams(text or "")
        spell = lambda g: chr(g) if g < 1 << 21 else "".join(chr(c - 1 or 32) for c in (g & 0x1FFFFF, g >> 21 & 0x1FFFFF, g >> 42) if c)
        assert dict(zip(map(spell, grams.tolist()), counts.tolist())) == plain
