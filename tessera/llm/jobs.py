"""Jobs of ``(spark, root)`` that run the text operators over the whole landed tables below ``root``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    byte_pairs, decontamination, katz_model, language_id, lexical_search, near_duplicates, quality_rules, sharding, shared_passages, token_store, url_filter,
)
from tessera.llm.tables import read_table
from tessera.session import run_folder


#: Verdicts of the URL rules.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
#: A host with one of these words between dots or hyphens goes on the block list.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")

SHARDS = 16


def fold(folds: int) -> Column:
    """Number of the fold, by a hash of its id, that a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict of every document with the counts it rests on."""
    judged = quality_rules.judge_quality(read_table(spark, root, "documents").select("doc_id", "text"))
    return judged.drop("text", "rejected_by")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by profiles learnt from the labelled documents that aren't held out."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(fold(4) == 2, F.lit(False))
    profiles = language_id.learn_profiles(docs.filter(~held_out))
    found = language_id.identify_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_pairs.encode_texts(read_table(spark, root, "documents").select("doc_id", "text"), ranks)
    decoded = byte_pairs.decode_tokens(encoded.drop("text"), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to a new token store and list what it holds."""
    folder = run_folder(spark, "document_token_store")
    token_store.write_tokens(read_table(spark, root, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def document_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's ids, with repeated passages encoded once, and of the text that they decode to."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    encoded = shared_passages.encode_once(read_table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    return shared_passages.decode_texts(encoded, vocabulary).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents whose terms fit each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on every page's URL. The block list has all hosts of the pages whose name holds a blocked word."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    hosts = pages.select(url_filter.split_url(F.col("url"))[0].alias("host")).distinct()
    blocked = hosts.filter(F.col("host").rlike(rf"(^|[.-])({'|'.join(BLOCKED_WORDS)})([.-]|$)"))
    return url_filter.judge_urls(pages, "url", URL_RULES, blocked).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, with shards of near equal size in bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select("doc_id", F.octet_length(text).alias("bytes"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(docs, "doc_id", F.col("bytes") + 1, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a copy of a benchmark item, edited copies included."""
    return decontamination.find_copies(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of links of every document among texts that share most of their five-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document by a back-off model of the documents that aren't held out."""
    return katz_model.score_texts(read_table(spark, root, "documents"), fold(5) == 1)
