"""Stages of the corpus pipeline on texts made up for the tests."""

from __future__ import annotations

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
ENGLISH = "the herons left the lake in the morning and the warden wrote down that they had not come back before the night"
FRENCH = "les hérons ont quitté le lac dans la matinée et le gardien a noté qu'ils n'étaient pas revenus avant la nuit"


def test_texts_in_languages_without_labels_go(spark):
    rows = [(1, ENGLISH, "en"), (2, FRENCH, "fr"), (3, "the warden had left the lake before the morning", None), (4, "семь цапель покинули озеро и не вернулись", None),
            (5, "επτά ερωδιοί έφυγαν από τη λίμνη", None), (6, "семь цапель покинули озеро, the end", None), (7, "12 !", None), (8, None, None)]
    docs = spark.createDataFrame([(*r, "web", 1) for r in rows], COLUMNS)
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {1: "en", 2: "fr", 3: "en"}


def test_one_row_of_each_group_stays(spark):
    other = "a kestrel hung above the quarry while four surveyors measured its northern wall with brass chains"
    rows = [(1, ENGLISH), (1, ENGLISH), (2, ENGLISH), (2, FRENCH), (None, FRENCH), (None, other), (None, other), (None, "a text that no other row has"), (3, ""), (3, "")]
    docs = spark.createDataFrame([(*r, "en", "web", 1) for r in rows], COLUMNS)
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, ENGLISH), (2, FRENCH), (None, other), (None, "a text that no other row has"), (3, "")], key=str)


def test_benchmark_copies_go_whatever_their_id(spark, tmp_path):
    spark.createDataFrame([(1, ENGLISH)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(i, x, "en", "web", 1) for i in (1, None) for x in (ENGLISH, FRENCH)], COLUMNS)
    kept = corpus_pipeline.keep_uncontaminated(spark, docs, str(tmp_path)).collect()
    assert [(r.doc_id, r.text) for r in kept] in ([(1, FRENCH), (None, FRENCH)], [(None, FRENCH), (1, FRENCH)])
