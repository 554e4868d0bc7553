"""Runnable corpus jobs: each takes a Spark session and the folder of corpus tables
(``documents.parquet``, ``benchmark.parquet``, ``embeddings.parquet``) and returns its
result as a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .bytepairs import decode_ids, encode_text
from .codes import encode_vectors, learn_codebooks
from .decontamination import benchmark_matches
from .language import learn_languages, predict_language
from .lexical import rank_documents
from .packing import pack_documents
from .repeats import remove_repeated_passages
from .scratch import materialize
from .search import top_inner_products, usable
from .secrets import find_secrets, learn_random_strings
from .simhash import near_duplicate_groups
from .tokenfiles import read_token_files, token_counts, write_token_files


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many of them stand in passages of 13 words or more that
    an earlier document holds, and the SHA-256 of the others."""
    cleaned = remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed",
                          F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned without the third of the documents held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       predict_language(F.col("text"), model, spark).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read back each document's place, size and checksum."""
    files = write_token_files(_table(spark, folder, "documents"), scratch_path(spark, "tokens"), _tokenizer())
    return read_token_files(files).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences."""
    return pack_texts(_table(spark, folder, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """Pack documents by their token ids, as many as their token files hold."""
    return pack_documents(token_counts(docs, _tokenizer()), "n_tokens")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector, over vectors in steps of 1/64."""
    steps = _table(spark, folder, "embeddings").where(usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(F.lit(64.0) * x).cast("double")).alias("embedding"))
    best = top_inner_products(steps, steps.where(F.col("vec_id") % 20 == 0))
    return best.select("query_id", "rank", "vec_id", F.col("score").cast("bigint").alias("score"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Number of secrets of each kind in each document, and where they are."""
    docs = _table(spark, folder, "documents")
    ratios = learn_random_strings(docs)
    spans = docs.select("doc_id", find_secrets(F.col("text"), ratios).alias("spans"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = listed(F.filter("spans", lambda s: s["kind"] != "random"))
    return spans.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(by_pattern.cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, with the share of its shingles found there."""
    docs = _table(spark, folder, "documents")
    found = benchmark_matches(F.col("text"), _table(spark, folder, "benchmark"))
    return docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.item_id", "leak.containment")


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and SHA-256 of each document's byte-pair token ids, and the SHA-256 of the text decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = _table(spark, folder, "documents").select("doc_id", encode_text(F.col("text"), ranks).alias("ids"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The 16-byte code of each vector in steps of 1/256, its error and that of all vectors
    with its label, and the checksum of the codebooks."""
    vectors = _table(spark, folder, "embeddings").where(usable(F.col("embedding"))).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(F.lit(256.0) * x)).alias("vector"))
    books = learn_codebooks(vectors)
    if books is None:
        return spark.createDataFrame(
            [], "vec_id bigint, code string, error bigint, label_error bigint, codebooks_sha256 string")
    coded = materialize(encode_vectors(vectors, books), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
