"""Byte-level BPE read from a file of the ``tokenizers`` library: fast encoding to the same ids, and decoding."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken

from tessera.llm.byte_pairs import SPLIT_PATTERN


def _byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, and the other bytes, in ascending order, take those from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def load_vocabulary(path: str) -> tiktoken.Encoding:
    """An encoder that gives the ids of the library. Strings of special tokens in a text are ordinary text.

    The file must hold a plain byte-level BPE whose ids ascend in the order of its merges, so that they can serve as ranks.
    """
    with open(path, encoding="utf-8") as f:
        parts = json.load(f)
    model, split = parts["model"], parts["pre_tokenizer"]
    merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    merged = [model["vocab"]["".join(m)] for m in merges]
    if merged != sorted(merged) or parts["normalizer"] or (split["type"], split["use_regex"], split["add_prefix_space"]) != ("ByteLevel", True, False):
        raise ValueError(f"{path} holds no byte-level BPE with ids in the order of its merges")
    letters = _byte_of_letter()
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items()}
    special = {t["content"]: t["id"] for t in parts["added_tokens"] if t["id"] not in ranks.values()}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode(path: str, text: str) -> bytes:
    """Ids of a whole text as little-endian unsigned 32-bit integers."""
    return np.array(load_vocabulary(path).encode_ordinary(text), "<u4").tobytes()


def decode(path: str, ids: bytes) -> str:
    """The text that the ids stand for; bytes that are no UTF-8 become replacement characters."""
    return load_vocabulary(path).decode(np.frombuffer(ids, "<u4").tolist())
