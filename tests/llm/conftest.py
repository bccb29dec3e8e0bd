"""Small texts made up for the tests: ordinary, empty, NULL, repeated, very long and oddly spaced ones."""

from __future__ import annotations

import os
import random

import pytest


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("the of and wren kestrel heron tarn fell beck ghyll sedge rush fern moss lichen".split()) + rng.choice(["", "", "", ","]) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    rng = random.Random(11)
    rows = {i: sentence(rng, rng.randint(12, 90)) for i in range(40)}
    rows |= {
        40: None, 41: "", 42: " \n\t ", 43: "Two words", 44: rows[0], 45: rows[0], 46: rows[0].replace("wren", "crane", 1),
        47: "x" * 3000, 48: sentence(rng, 4000), 49: "# $ % | < > & * " * 20, 50: "Fell, fell\x1c\xa0 über\x85 don't 'll 12 34\r\n\r\n  end",
        51: "same line of text here now\n" * 9, 52: "日本語の文章です。" * 30, 53: "SHOUTING ALL THE WAY DOWN THE FELL AND BACK AGAIN TO THE TARN",
    }
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns that bear the names of results."""
    rows = [(i, x, 7, "other", "clash") for i, x in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score int, tokens string, kept string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id bigint, text string, lang string")


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]
