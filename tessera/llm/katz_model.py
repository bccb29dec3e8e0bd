"""Katz back-off bigram model: counts of the whole training text, evaluated for every token of every text.

A bigram seen in training has its Good-Turing discounted share of its context's count. For others the context's
back-off weight scales the word's own probability, which in turn is discounted and leaves a share for unknown words.
The weights make the probabilities after any context sum to one.

The counts are too many for one machine. Each task therefore turns its texts into packed arrays of distinct bigrams
with the texts they stand in, and sends each word's part to the partition that counts the word. What depends on the
context goes on to the context's partition, and the sums return to the texts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix, slices, split_words, word_hashes

#: Counts up to this one are discounted by Good-Turing estimates; larger ones lose a constant.
LAST_ESTIMATE = 5
#: Texts that are packed together.
BLOCK_BYTES = 4 << 20
BLOCK_TEXTS = 1 << 15
#: Most text whose n-grams one task holds, on average; with more text there are more partitions.
PARTITION_BYTES = 32 << 20
#: Words that make up more than this part of a partition's share are spread over several partitions.
SPREAD_SHARE = 0.5
SAMPLE_BLOCKS = 4
MOST_SPREAD = 256

END = np.uint64(0x1D8E4E27C47D124F)
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32

PACKED = "bucket int, kind int, block bigint, a binary, b binary, c binary, d binary, e binary, f binary"
_NAMES = [part.split()[0] for part in PACKED.split(", ")]
BIGRAMS, TEXTS, WEIGHTS, UNSEEN, SUMS = range(5)


def good_turing(counts_of_counts: np.ndarray) -> np.ndarray:
    """Discounted values of the counts 1 to LAST_ESTIMATE; at 0, what larger counts lose.

    ``counts_of_counts[r]`` tells how many n-grams occur r times. Where sparse counts give an estimate that loses
    nothing or more than one, the count loses as much as larger ones do.
    """
    n = np.maximum(np.asarray(counts_of_counts, float), 1e-9)
    values = np.zeros(LAST_ESTIMATE + 1)
    values[0] = n[1] / (n[1] + 2 * n[2]) if counts_of_counts[1] and counts_of_counts[2] else 0.5
    top = (LAST_ESTIMATE + 1) * n[LAST_ESTIMATE + 1] / n[1]
    for r in range(1, LAST_ESTIMATE + 1):
        estimate = ((r + 1) * n[r + 1] / n[r] - r * top) / (1 - top) if top < 1 else 0
        values[r] = estimate if 0 < r - estimate < 1 else r - values[0]
    return values


def discounted(counts: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.where(counts > LAST_ESTIMATE, counts - values[0], values[np.minimum(counts, LAST_ESTIMATE)])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each text's words, A to Z lower-cased, and its end; and the text of each."""
    words = split_words(texts)
    words.data = _FOLDED[words.data]
    tokens = np.insert(word_hashes(words), words.first[1:], END)
    return tokens, np.repeat(np.arange(len(texts)), words.counts + 1)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*(row + (None,) * (len(_NAMES) - len(row)) for row in rows))) or [[]] * len(_NAMES)
    kinds = [pa.int32(), pa.int32(), pa.int64()] + [pa.binary()] * 6
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], _NAMES)


def _starts(*sorted_keys: np.ndarray) -> np.ndarray:
    changed = np.zeros(len(sorted_keys[0]), bool)
    changed[:1] = True
    for key in sorted_keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


class Spread:
    """Partitions of words. A frequent word has several, and what it meets decides between them."""

    def __init__(self, partitions: int, shares: dict[int, float]):
        self.partitions = partitions
        wide = {w: min(partitions, int(2 * s * partitions) + 1) for w, s in shares.items() if s * partitions > SPREAD_SHARE}
        self.words = np.array(sorted(wide), np.uint64)
        self.widths = np.array([wide[w] for w in sorted(wide)], np.int64)

    def width(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.ones(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.widths[at], 1)

    def bucket(self, words: np.ndarray, other: np.ndarray) -> np.ndarray:
        base = (mix(words) % np.uint64(self.partitions)).astype(np.int64)
        return (base + (mix(other) % self.width(words).astype(np.uint64)).astype(np.int64)) % self.partitions


def _frequent(rows: DataFrame) -> dict[int, float]:
    """Shares of the most frequent words in a few blocks of text. They only decide how work is spread."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(2), BLOCK_BYTES, BLOCK_TEXTS):
                words, n = np.unique(_tokens(texts)[0], return_counts=True)
                top = np.argsort(-n)[:MOST_SPREAD]
                share = pa.array([(n[top] / n.sum()).tolist()])
                yield pa.RecordBatch.from_arrays([pa.array([words[top].view(np.int64).tolist()]), share], ["words", "shares"])

    found = rows.mapInArrow(count, "words array<bigint>, shares array<double>").take(SAMPLE_BLOCKS)
    shares: dict[int, float] = {}
    for row in found:
        for word, share in zip(row.words, row.shares):
            shares[word % 2**64] = max(shares.get(word % 2**64, 0), share)
    return dict(sorted(shares.items(), key=lambda x: -x[1])[:MOST_SPREAD])


def _pack(spread: Spread):
    """Texts to packed bigrams: word, context, training count, number of texts; then text and times in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in slices(batch.column(2), BLOCK_BYTES, BLOCK_TEXTS):
                keys, train = (batch.column(i).slice(at, len(texts)) for i in (0, 1))
                at += len(texts)
                train = train.to_numpy(zero_copy_only=False)
                tokens, text = _tokens(texts)
                context = np.concatenate([[END], tokens[:-1]])
                order = np.lexsort((context, tokens))
                word, context, text = tokens[order], context[order], text[order]
                first = _starts(word, context, text)
                times = np.diff(first, append=len(text))
                word, context, text = word[first], context[first], text[first]
                pair = _starts(word, context)
                sizes = np.diff(pair, append=len(text))
                learnt = np.add.reduceat(times * train[text], pair)
                word, context = word[pair], context[pair]
                bucket = spread.bucket(word, context)
                by_bucket = np.argsort(bucket, kind="stable")
                ends = np.cumsum(sizes)
                rows = []
                for part in np.split(by_bucket, _starts(bucket[by_bucket])[1:]):
                    size = sizes[part]
                    held = np.repeat(ends[part] - np.cumsum(size), size) + np.arange(size.sum())
                    arrays = word[part], context[part], learnt[part].astype("u4"), size.astype("u4"), text[held].astype("u2"), times[held].astype("u4")
                    rows.append((int(bucket[part[0]]), BIGRAMS, block, *(x.tobytes() for x in arrays)))
                n_tokens = split_words(texts).counts + 1
                rows.append((block % spread.partitions, TEXTS, block, _keys(keys), train.tobytes(), n_tokens.astype("i8").tobytes()))
                yield _batch(rows)
                block += 1

    return run


def _keys(keys: pa.Array) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays([keys], ["key"])
    with pa.ipc.new_stream(sink, batch.schema) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[dict]]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for bucket, own in groupby(rows, key=lambda r: r["bucket"]):
        yield bucket, list(own)


def _column(rows: list[dict], name: str, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(r[name], kind) for r in rows]) if rows else np.zeros(0, kind)


def _counted(rows: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a partition's bigrams: words, their place among ``words``; first of each distinct bigram, place, count."""
    word, context, learnt = _column(rows, "a", "u8"), _column(rows, "b", "u8"), _column(rows, "c", "u4")
    _, first, place = np.unique(mix(word) * np.uint64(31) + context, return_index=True, return_inverse=True)
    return word, context, first, place, np.bincount(place, learnt, len(first)).astype(np.int64)


def _tally(spread: Spread):
    """Counts of counts of a partition's bigrams and words, and its part of the spread words' counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _grouped(batches):
            word, _, first, _, count = _counted([r for r in rows if r["kind"] == BIGRAMS])
            words, place = np.unique(word[first], return_inverse=True)
            total = np.bincount(place, count, len(words)).astype(np.int64)
            wide = spread.width(words) > 1
            classes = [np.bincount(np.minimum(x, LAST_ESTIMATE + 2), minlength=LAST_ESTIMATE + 3) for x in (count, total[~wide])]
            some = [(int(w), int(n)) for w, n in zip(words[wide].view(np.int64), total[wide])]
            yield pa.RecordBatch.from_arrays([
                pa.array([classes[0].tolist()]), pa.array([classes[1].tolist()]), pa.array([int(total[~wide].sum())]),
                pa.array([[{"word": w, "n": n} for w, n in some]], pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))),
            ], ["bigrams", "words", "tokens", "wide"])

    return run


def _totals(packed: DataFrame, spread: Spread) -> DataFrame:
    """One row for the whole training text. The spread words are at most MOST_SPREAD."""
    tallies = packed.mapInArrow(_tally(spread), "bigrams array<bigint>, words array<bigint>, tokens bigint, wide array<struct<word: bigint, n: bigint>>")

    def summed(name: str) -> Column:
        return F.array(*(F.coalesce(F.sum(F.col(name)[r]), F.lit(0)) for r in range(LAST_ESTIMATE + 3))).alias(name)

    return tallies.agg(summed("bigrams"), summed("words"), F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"), F.flatten(F.collect_list("wide")).alias("wide"))


class Totals:
    """Sizes and discounts of the trained model."""

    def __init__(self, row: dict):
        wide: dict[int, int] = {}
        for x in row["wide"]:
            wide[x["word"] % 2**64] = wide.get(x["word"] % 2**64, 0) + x["n"]
        self.wide = wide
        words = np.array(row["words"], np.int64)
        for n in wide.values():
            words[min(n, LAST_ESTIMATE + 2)] += 1
        self.tokens = row["tokens"] + sum(wide.values())
        self.vocabulary = int(words[1:].sum())
        self.bigram_values, self.word_values = good_turing(np.array(row["bigrams"])), good_turing(words)
        few = words[1 : LAST_ESTIMATE + 1]
        lost = (few * (np.arange(1, LAST_ESTIMATE + 1) - self.word_values[1:])).sum()
        self.unknown = (lost + (self.vocabulary - few.sum()) * self.word_values[0]) / max(1, self.tokens) if self.tokens else 1.0

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, discounted(counts, self.word_values) / max(1, self.tokens), self.unknown)


def _score_words(spread: Spread):
    """Add up, for every text, what a partition's words contribute; send contexts what they need for their weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _grouped(batches):
            model = Totals(rows[0])
            for r in rows:
                if r["kind"] == TEXTS:
                    yield _batch([(r["bucket"], TEXTS, r["block"], r["a"], r["b"], r["c"], np.array([model.tokens], "i8").tobytes())])
            rows = [r for r in rows if r["kind"] == BIGRAMS]
            if rows:
                yield from score([{k: r[k] for k in _NAMES} for r in rows], model)

    def score(rows: list[dict], model: Totals) -> Iterator[pa.RecordBatch]:
        word, context, first, place, count = _counted(rows)
        words, of_pair = np.unique(word[first], return_inverse=True)
        total = np.bincount(of_pair, count, len(words)).astype(np.int64)
        for w, n in model.wide.items():
            total[words == np.uint64(w)] = n
        total = total[of_pair]
        probability = model.word_probability(total)
        seen = count > 0
        value = np.log10(np.where(seen, discounted(np.maximum(count, 1), model.bigram_values), probability))
        value -= np.log10(np.maximum(total, 1))
        base = np.log10((total + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1)))

        contexts, at = np.unique(context[first[seen]], return_inverse=True)
        left = np.bincount(at, (count - discounted(count, model.bigram_values))[seen], len(contexts))
        share = np.bincount(at, probability[seen], len(contexts))
        width = spread.width(contexts)
        copy = np.repeat(np.arange(len(contexts)), width)
        turn = np.arange(len(copy)) - np.repeat(np.cumsum(width) - width, width)
        bucket = ((mix(contexts) % np.uint64(spread.partitions)).astype(np.int64)[copy] + turn) % spread.partitions
        yield _batch(_by_bucket(bucket, WEIGHTS, 0, contexts[copy], left[copy].astype("f4"), share[copy].astype("f4")))

        start, unseen = 0, []
        for r in rows:
            size = np.frombuffer(r["d"], "u4")
            pair = np.repeat(place[start : start + len(size)], size)
            own = np.repeat(context[start : start + len(size)], size)
            start += len(size)
            text, times = np.frombuffer(r["e"], "u2"), np.frombuffer(r["f"], "u4")
            parts = [(text, times * value[pair], times * base[pair], times * (total > 0)[pair])]
            yield _batch([_text_sums(r["block"] % spread.partitions, r["block"], parts)])
            new = np.flatnonzero(~seen[pair])
            unseen.append((own[new], np.full(len(new), r["block"]), text[new], times[new]))
        own, block, text, times = (np.concatenate(x) for x in zip(*unseen))
        goes = spread.bucket(own, (block + text).astype(np.uint64))
        yield _batch(_by_bucket(goes, UNSEEN, 0, own, block, text, times))

    return run


def _text_sums(bucket: int, block: int, parts: list[tuple[np.ndarray, ...]]) -> tuple:
    """One row of a block's sums by text: score, base score and known tokens."""
    text, *values = (np.concatenate(x) for x in zip(*parts))
    texts = np.unique(text)
    sums = [np.bincount(text, x)[texts].astype(kind).tobytes() for x, kind in zip(values, ("f4", "f8", "u4"))]
    return bucket, SUMS, block, texts.astype("u2").tobytes(), *sums


def _by_bucket(bucket: np.ndarray, kind: int, block: int, *arrays: np.ndarray) -> list[tuple]:
    order = np.argsort(bucket, kind="stable")
    parts = np.split(order, _starts(bucket[order])[1:]) if len(order) else []
    return [(int(bucket[p[0]]), kind, block, *(x[p].tobytes() for x in arrays)) for p in parts]


def _back_off(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give every unseen bigram its context's back-off weight, and add up the sums that meet here."""
    for bucket, rows in _grouped(batches):
        kinds = {kind: [r for r in rows if r["kind"] == kind] for kind in (TEXTS, WEIGHTS, UNSEEN, SUMS)}
        contexts, at = np.unique(_column(kinds[WEIGHTS], "a", "u8"), return_inverse=True)
        left, share = (np.bincount(at, _column(kinds[WEIGHTS], name, "f4"), len(contexts)) for name in "bc")
        weight = np.log10(left / np.maximum(1 - share, 1e-12))
        context, block, text, times = (_column(kinds[UNSEEN], name, kind) for name, kind in zip("abcd", ("u8", "i8", "u2", "u4")))
        value = np.zeros(len(context))
        if len(contexts):
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            value = np.where(contexts[at] == context, times * weight[at], 0)

        sums = defaultdict(list)
        for r in kinds[SUMS]:
            sums[r["block"]].append(tuple(np.frombuffer(r[name], kind) for name, kind in zip("abcd", ("u2", "f4", "f8", "u4"))))
        order = np.argsort(block, kind="stable")
        for part in np.split(order, _starts(block[order])[1:]) if len(order) else ():
            none = np.zeros(len(part))
            sums[int(block[part[0]])].append((text[part], value[part], none, none))
        yield _batch([tuple(r[name] for name in _NAMES) for r in kinds[TEXTS]] + [_text_sums(bucket, b, parts) for b, parts in sums.items()])


def _finish(key: str):
    """Sum up each text's parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, own in groupby(rows, key=lambda r: r["block"]):
            head, sums = None, None
            for r in own:
                if r["kind"] == TEXTS:
                    head = r
                    sums = np.zeros((3, len(np.frombuffer(r["b"], bool))))
                else:
                    texts = np.frombuffer(r["a"], "u2")
                    for i, (name, kind) in enumerate((("b", "f4"), ("c", "f8"), ("d", "u4"))):
                        sums[i, texts] += np.frombuffer(r[name], kind)
            keys = pa.ipc.open_stream(head["a"]).read_all().column(0).combine_chunks()
            train, n_tokens = np.frombuffer(head["b"], bool), np.frombuffer(head["c"], "i8")
            total = np.full(len(train), np.frombuffer(head["d"], "i8")[0])
            columns = [keys, pa.array(~train), pa.array(n_tokens), pa.array(sums[2].astype(np.int64)), pa.array(total), pa.array(sums[1]), pa.array(sums[0])]
            yield pa.RecordBatch.from_arrays(columns, [key, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, held_out: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the texts that aren't ``held_out`` and score all.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by words alone, half a count added to each) and ``score``
    (log10 probability by the model). A NULL text counts as empty and has only its end. A NULL ``held_out`` trains.
    Rows with equal keys are texts of their own.
    """
    rows = docs.select(F.col(key).alias("key"), ~F.coalesce(held_out, F.lit(False)).alias("train"), F.col(text).alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first().bytes
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // PARTITION_BYTES))
    spread = Spread(partitions, _frequent(rows))
    packed = rows.mapInArrow(_pack(spread), PACKED).repartitionById(partitions, "bucket")
    totals = F.broadcast(_totals(packed.sortWithinPartitions("bucket"), spread))
    scored = packed.crossJoin(totals).sortWithinPartitions("bucket").mapInArrow(_score_words(spread), PACKED)
    weighted = scored.repartitionById(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(_back_off, PACKED)
    kind = dict(docs.dtypes)[key]
    return weighted.repartition("block").sortWithinPartitions("block", "kind").mapInArrow(
        _finish(key), f"`{key}` {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
