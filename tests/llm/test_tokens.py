"""Token ids against the tokenizer libraries, and exact round trips."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import byte_pairs, token_store


@pytest.mark.parametrize(("chunk", "overlap"), [(300, 60), (50_000, 1_000)])
def test_encoding_equals_the_library_and_decodes(docs, texts, tokenizers, chunk, overlap):
    ranks = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    library = byte_pairs.load_encoding(ranks)
    encoded = byte_pairs.encode_texts(docs, ranks, chunk=chunk, overlap=overlap)
    found = {r.doc_id: r for r in byte_pairs.decode_tokens(encoded, ranks).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        assert np.frombuffer(found[i].tokens, "<u4").tolist() == library.encode_ordinary(text or ""), i
        assert found[i].decoded.decode() == (text or "")


def test_token_store_round_trip_and_random_access(spark, docs, texts, tokenizers, tmp_path):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    folder = token_store.write_tokens(docs, f"{tmp_path}/store", path)
    found = {r.doc_id: r for r in token_store.read_tokens(spark, folder).collect()}
    every = []
    for i in sorted(texts):
        ids = library.encode(texts[i] or "", add_special_tokens=False).ids + [token_store.END_ID]
        assert (found[i].start, found[i].n_tokens, np.frombuffer(found[i].tokens, "<u4").tolist()) == (len(every), len(ids), ids)
        every += ids
    places = [0, 1, len(every) // 2, len(every) - 1]
    assert token_store.tokens_at(spark, folder, places) == {p: every[p] for p in places}


def test_packed_ids_of_any_size():
    ids = np.random.default_rng(1).integers(0, 2**32, 3000, dtype=np.uint32) >> np.arange(3000, dtype=np.uint32) % 32
    levels = token_store.pack(ids)
    assert token_store.unpack(levels).tolist() == ids.tolist()
    assert [token_store.token_at(levels, i) for i in range(len(ids))] == ids.tolist()


def test_empty_tables(no_docs, tokenizers):
    assert byte_pairs.encode_texts(no_docs, os.path.join(tokenizers, "byte_bpe_50k.tiktoken")).count() == 0
