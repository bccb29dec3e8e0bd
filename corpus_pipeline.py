"""Turns raw documents into training tokens: low quality, unknown languages, near copies and benchmark leaks go.

Every stage takes the documents that the stage before it kept and returns those it keeps; the last returns ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_pairs import encode_texts
from tessera.llm.decontamination import find_copies
from tessera.llm.jobs import tokenizer_file
from tessera.llm.language_id import identify_language, learn_profiles
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.quality_rules import judge_quality
from tessera.llm.tables import read_table
from tessera.session import run_folder

TOKEN_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Least score of a text in a language that the labelled ones teach. Labelled texts in English, French, German and
#: Spanish scored 0.43 or more; with their language left out of the profiles, 95% scored under 0.37.
LEAST_LANGUAGE_SCORE = 0.4


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs).filter("kept").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; a missing label is filled in.

    A text in any other language is far from all profiles and goes, whatever its label.
    """
    found = identify_language(docs, learn_profiles(docs)).filter(F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of every group of near copies: that with the least id; rows without an id come last.

    Ids needn't be unique. Rows that share one are told apart by their content, and of wholly equal rows one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(*docs.columns).alias("content"))
    rows = docs.withColumn("_row", row)
    first = near_duplicates(rows, "_row").filter(F.col("_row") == F.col("class_id")).select("_row")
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a copy of a benchmark item, each judged by its own text, also where ids repeat or are missing."""
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    return rows.join(find_copies(rows, read_table(spark, sf_dir, "benchmark"), "_row"), "_row", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Ids of every document as little-endian unsigned 32-bit integers."""
    encoded = encode_texts(docs, tokenizer_file(TOKEN_RANKS))
    return encoded.select("doc_id", "lang", "source", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), "tokens")


STAGES = [
    ("quality rules", keep_quality),
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_uncontaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents below ``sf_dir``, each written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
