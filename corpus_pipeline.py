"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), works on everything the stage before it kept,
and all but the last return the columns of the documents. Stages run one after the
other over written tables, so a lost executor costs only the running stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.decontamination import benchmark_matches
from martlens.llm.jobs import pack_texts
from martlens.llm.language import in_known_language, learn_languages
from martlens.llm.scratch import materialize, settings
from martlens.llm.secrets import find_secrets, learn_random_strings, redact
from martlens.llm.simhash import drop_near_duplicates


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no learned language: null and empty texts, those without a letter,
    and those whose n-grams no language holds. Texts too short to tell stay."""
    return docs.where(in_known_language(F.col("text"), learn_languages(docs), spark))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, or any one
    if several rows have that id or none has an id."""
    return drop_near_duplicates(docs, shingle=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Null texts hold none."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return docs.where(F.size(benchmark_matches(F.col("text"), benchmark)) == 0)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a mark in place of every secret; all documents stay, and null texts stay null."""
    spans = find_secrets(F.col("text"), learn_random_strings(docs))
    clean = docs.withColumn("text", redact(F.col("text"), spans))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences; a null text is its end id only."""
    return pack_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


# Whole rows pass through Python in every stage; batches of this size keep its workers small.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    with settings(spark, BATCH_SETTINGS):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
