"""Near duplicates, benchmark copies, the language model, shards and conversations against plain versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import decontamination, katz_model, near_duplicates, quoted_replies, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 100])
def test_near_duplicates_find_every_link(docs, texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    near = {i: {j for j, b in sets.items() if j != i and a and len(a & b) >= 0.8 * len(a | b)} for i, a in sets.items()}
    least = {i: min({i} | near[i]) for i in sets}
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (least[i], len(near[i])) for i in sets}


def test_thousands_of_short_near_copies_are_one_class(spark):
    # A letter of 40 words, made up for this test, of which each copy ends in a number of its own.
    letter = " ".join(f"word{i}" for i in range(40))
    docs = spark.range(5000).selectExpr("id as doc_id", f"concat('{letter} ', id) as text").repartition(4)
    found = near_duplicates.near_duplicates(docs).groupBy("class_id", "n_links").count().collect()
    assert [tuple(r) for r in found] == [(0, 4999, 5000)]


def test_edited_benchmark_copies_are_found(spark, texts):
    item = "a kestrel hung above the silent quarry while four surveyors measured its northern wall with brass chains and cursed the rain"
    edited = item.replace("silent", "quiet").replace("four", "five old").replace("brass ", "").upper()
    rows = {**texts, 100: f"{texts[1]} {item}. {texts[2]}", 101: f"{texts[3]}\n{edited}", 102: item, 103: item[:40]}
    docs = spark.createDataFrame(list(rows.items()), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "brass chains"), (5, item)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_copies(docs, benchmark).collect()}
    assert found.keys() == {(d, i) for d in (100, 101, 102) for i in (1, 5)}
    assert found[100, 1].passage == item and found[100, 1].score == 1
    assert 0.5 <= found[101, 1].score < 1
    assert decontamination.find_copies(docs, benchmark.limit(0)).count() == 0


def test_an_edited_copy_is_found_where_the_corpus_has_no_other(spark, texts):
    # Item and copy are made up for this test; the edits leave less than half of the item's trigrams.
    words = [f"word{i}" for i in range(24)]
    edited = [f"new{i}" if i in (3, 7, 11, 15) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([*texts.items(), (100, " ".join(edited))], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, " ".join(words))], "item_id bigint, text string")
    found = decontamination.find_copies(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.score) for r in found] == [(100, 1, 0.75)]


def test_items_with_one_opening_are_aligned_only_where_they_can_match(monkeypatch):
    # Items with one opening sentence, and texts that hold it alone or with an edited item; all made up for this test.
    rng = random.Random(5)
    opening = "read the passage below and then choose the best answer"
    endings = [[f"w{rng.randrange(3000)}" for _ in range(25)] for _ in range(2000)]
    items = decontamination.Items.of([(i, " ".join([opening, *e])) for i, e in enumerate(endings)])
    edited = [" ".join([opening, *(w if rng.random() > 0.2 else "new" for w in endings[i])]) for i in range(0, 2000, 200)]
    texts = pa.array([f"before {x} after" for x in [*edited, opening, opening + " of all"]])
    words, hashes = decontamination.plain_words(texts)
    spans = [hashes[a:b] for a, b in zip(words.first, words.first[1:])]
    grams = Counter(decontamination.windows(words, hashes, 3)[0].view("int64").tolist())
    align, calls = decontamination.align, []
    wanted = {(t, i) for t in range(0, 12, 3) for i in range(len(items.ids)) if align(items.words[i], spans[t])[0] >= decontamination.MIN_SCORE}
    monkeypatch.setattr(decontamination, "align", lambda *x: calls.append(1) or align(*x))
    found = {(t, i) for t, i, _, _ in decontamination._copies(texts, items.rarest(grams))}
    assert {x for x in found if x[0] % 3 == 0} == wanted and {(t, 200 * t) for t in range(10)} <= found
    assert len(calls) < 100


def test_copies_are_found_in_every_script(spark):
    # Items and copies are made up for this test.
    pairs = [
        ("Élodie préfère les forêts brûlées près de l'étang où dort Zoë", "ÉLODIE PRÉFÈRE LES FORÊTS BRÛLÉES PRÈS DE L’ÉTANG OÙ DORT ZOË"),
        ('"Seven herons" - so the warden said - "left the tarn"', "“Seven herons”—so the warden said—“left the tarn”"),
        ("七羽の鷺が湖を離れたと番人は言った。", "昨日、七羽の鷺が湖を離れたと番人は言った！"), ("Οι επτά ερωδιοί έφυγαν χθες", "ΟΙ ΕΠΤΆ ΕΡΩΔΙΟΊ ΈΦΥΓΑΝ ΧΘΕΣ"),
    ]
    docs, benchmark = (spark.createDataFrame([(i, p[k]) for i, p in enumerate(pairs)], f"{name} bigint, text string") for k, name in ((1, "doc_id"), (0, "item_id")))
    found = {(r.doc_id, r.item_id): (r.score, r.passage) for r in decontamination.find_copies(docs, benchmark).collect()}
    assert found.keys() == {(i, i) for i in range(len(pairs))} and all(score == 1 for score, _ in found.values())
    assert found[2, 2][1] == "七羽の鷺が湖を離れたと番人は言った"


def test_model_equals_a_plain_one_and_sums_to_one(docs, texts):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*WORD.findall((x or "").translate(fold)), None] for i, x in texts.items()}
    single, pairs = Counter(), Counter()
    for i, words in tokens.items():
        if i % 3:
            single.update(words)
            pairs.update(zip([None, *words], words))
    total, sizes = single.total(), range(katz_model.LAST_ESTIMATE + 3)
    values = [katz_model.good_turing([sum(min(n, sizes[-1]) == r for n in c.values()) for r in sizes]) for c in (single, pairs)]
    lower = lambda n, v: n - v[0] if n > katz_model.LAST_ESTIMATE else v[n]
    unknown = sum(n - lower(n, values[0]) for n in single.values()) / total
    word = lambda w: lower(single[w], values[0]) / total if single[w] else unknown
    left, share = defaultdict(float), defaultdict(float)
    for (a, b), n in pairs.items():
        left[a] += n - lower(n, values[1])
        share[a] += word(b)

    def probability(a, b):
        if pairs[a, b]:
            return lower(pairs[a, b], values[1]) / single[a]
        return word(b) * (left[a] / single[a] / (1 - share[a]) if single[a] else 1)

    for context in ("the", "wren,", None):
        assert math.isclose(sum(probability(context, w) for w in single) + probability(context, "never seen"), 1, rel_tol=1e-9)
    found = {r.doc_id: r for r in katz_model.score_texts(docs, F.col("doc_id") % 3 == 0).collect()}
    assert found.keys() == texts.keys()
    for i, words in tokens.items():
        r = found[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 3 == 0, len(words), sum(single[w] > 0 for w in words), total)
        assert math.isclose(r.score, sum(math.log10(probability(a, b)) for a, b in zip([None, *words], words)), rel_tol=1e-5)
        assert math.isclose(r.base_score, sum(math.log10((single[w] + 0.5) / (total + 0.5 * (len(single) + 1))) for w in words), rel_tol=1e-9)


def test_shards_are_even_and_few_rows_move(spark):
    rows = spark.range(4000).select("id", (F.col("id") % 97 + 1).alias("weight"))
    placed = [{r.id: r for r in sharding.assign_shards(rows, "id", F.col("weight"), n).collect()} for n in (8, 9)]
    assert placed[0].keys() == placed[1].keys() == set(range(4000))
    for n, shards in zip((8, 9), placed):
        loads, slots = Counter(), defaultdict(list)
        for r in shards.values():
            loads[r.shard] += r.size
            slots[r.shard].append(r.slot)
        assert len(loads) == n and max(loads.values()) < 1.03 * loads.total() / n and min(loads.values()) > 0.9 * loads.total() / n
        assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert sum(placed[0][i].shard != placed[1][i].shard for i in range(4000)) < 0.4 * 4000
    assert sharding.assign_shards(rows.limit(0), "id", F.col("weight"), 8).count() == 0


def test_conversations_from_quotes(spark):
    # Messages made up for this test.
    rows = [
        (1, "user", "Where is the tarn?\nI can't find it."), (2, "assistant", "> where is the  tarn?\n> I can't find it.\n\nBehind the fell."),
        (3, "user", ">> Where is the tarn?\n>> I can't find it.\n> Behind the fell.\nThanks!"), (4, None, "> words nobody wrote\nHello"),
        (5, "user", None), (6, "user", "> > Where is the tarn?\n> > I can't find it.\n> Lost reply\nMe too"), (6, "user", "> > Where is the tarn?\n> > I can't find it.\n> Lost reply\nMe too"),
    ]
    messages = spark.createDataFrame(rows, "message_id bigint, role string, text string")
    found = {r.message_id: (r.conversation_id, r.turn, r.parent_id, r.text) for r in quoted_replies.build_conversations(messages).collect()}
    assert found == {
        1: (1, 0, None, "Where is the tarn?\nI can't find it."), 2: (1, 1, 1, "Behind the fell."), 3: (1, 2, 2, "Thanks!"),
        4: (4, 0, None, "Hello"), 5: (5, 0, None, ""), 6: (1, 1, 1, "Me too"),
    }
    assert quoted_replies.build_conversations(messages.limit(0)).count() == 0


def parents(spark, rows):
    messages = spark.createDataFrame([(i, "user", text) for i, text in rows], "message_id bigint, role string, text string")
    return {r.message_id: r.parent_id for r in quoted_replies.build_conversations(messages).collect()}


def test_trimmed_and_interleaved_quotes_link(spark):
    # Messages made up for this test.
    long = "The tarn is frozen.\nBring boots.\n\nWho has the\nmap of the fell?\n\nWe leave at six."
    assert parents(spark, [
        (1, long), (2, "> Bring boots.\nI will."), (3, "> Who has the map\n> of the fell?\nI have."),
        (4, "> The tarn is frozen.\n> Bring boots.\n\nYes.\n\n> We leave at six.\n\nToo early."), (5, ">> We leave at six.\n> Too early.\nSeven, then."),
    ]) == {1: None, 2: 1, 3: 1, 4: 1, 5: 4}


def test_shared_passages_link_within_their_conversation(spark):
    # Messages made up for this test: conversations with the same short answers, one of them copied.
    asked = {10: "Where is the tarn?", 20: "Who has the map?", 30: "Where is the tarn?"}
    rows = [(i + k, text) for i, q in asked.items() for k, text in enumerate([q, f"> {q}\nNo idea.", f">> {q}\n> No idea.\nThanks!", "> Thanks!\nBye"])]
    late = [(40, ">> Who has the map?\n> No idea.\nAsk the warden.")]
    assert parents(spark, rows + late) == {i + k: i + k - 1 if k else None for i in asked for k in range(4)} | {40: 21}


def test_a_passage_that_most_messages_share_finds_the_last_writer(spark):
    units = spark.range(20000).select(F.col("id").alias("message_id"), F.when(F.col("id") % 5 == 0, 0).otherwise(1).alias("level"), F.lit(7).cast("bigint").alias("hash"))
    found = quoted_replies.nearest_writers(units)
    assert found.count() == 16000 and found.filter("writer != message_id - message_id % 5").isEmpty()
