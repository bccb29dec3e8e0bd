"""Ids of texts that share passages, against the tokenizer library."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import shared_passages, tokenizer_files


@pytest.fixture(scope="module")
def vocabulary(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.json")


def test_ids_equal_the_library_and_decode(spark, texts, vocabulary):
    rng = random.Random(5)
    long = texts[48]
    shared = {100 + i: long[rng.randrange(3000) : -rng.randrange(1, 3000)] + rng.choice(["", "ing", " é", "\n\n", "'s"]) for i in range(30)}
    shared |= {200 + i: (texts[i] or "") + long + "'ll\xa0" + long for i in range(40)}
    rows = [(i, x, "clash", 3) for i, x in (texts | shared).items()]
    docs = spark.createDataFrame([*rows, (None, long, None, None)], "doc_id bigint, text string, tokens string, `a.b` int").repartition(4)
    encoded = shared_passages.encode_once(docs, vocabulary)
    assert encoded.columns == ["doc_id", "a.b", "tokens"]
    found = {r.doc_id: r for r in shared_passages.decode_texts(encoded, vocabulary).collect()}
    library = Tokenizer.from_file(vocabulary)
    library.encode_special_tokens = True
    assert len(found) == len(rows) + 1
    for i, text in (texts | shared | {None: long}).items():
        ids = np.frombuffer(found[i].tokens, "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids, i
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_shared_passages_are_encoded_once(spark, texts, vocabulary):
    docs = spark.createDataFrame([(f"{i} {texts[48]}",) for i in range(50)], "text string").repartition(4)
    bits = shared_passages.repeated_chunks(docs)
    once = shared_passages._codes_of_shared(docs, bits, vocabulary).count()
    _, start, end, _ = shared_passages.chunks(pa.array([texts[48]]))
    assert 5 < once <= len(start) and (end - start).sum() > 0.8 * len(texts[48].encode())


def test_vocabulary_equals_the_library_on_odd_texts(vocabulary):
    library, rng = Tokenizer.from_file(vocabulary), random.Random(3)
    library.encode_special_tokens = True
    parts = ["a", "é.", "'ll", " ", "  ", "\n", "\t", "'s", "1", "²", "...", "\x1c", "\x85", "\xa0", "​", "　", "中文", "😀", "<|endoftext|>", " the"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 20)))
        ids = tokenizer_files.encode(vocabulary, text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)
        assert tokenizer_files.decode(vocabulary, ids) == text


def test_no_documents(no_docs, vocabulary):
    assert shared_passages.encode_once(no_docs, vocabulary).isEmpty()
