"""The operators applied to the standard tables below one folder.

Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names on the driver and on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.llm.contamination import find_benchmark
from streamlytics.llm.jaccard_join import near_duplicates
from streamlytics.llm.language_id import fit_languages, predict_languages
from streamlytics.llm.lexical_search import rank_documents
from streamlytics.llm.mixing import mix_documents
from streamlytics.llm.packing import pack_documents
from streamlytics.llm.quality import fit_quality, score_quality
from streamlytics.llm.token_count import count_tokens
from streamlytics.llm.topk_index import top_k, whole_numbers
from streamlytics.llm.warc import read_archive, write_archive
from streamlytics.llm.whitening import whiten
from streamlytics.session import run_folder, table_path


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of the id as text leaves ``fold`` when divided by ``folds``."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) == fold


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 4,096 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes 4,096 tokens."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned without one fold in four of the labels."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    weights = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned without one fold in three of them."""
    docs = table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    rows = table(spark, folder, "embeddings")
    vectors = rows.select("vec_id", whole_numbers(F.col("embedding")).alias("vector"))
    return top_k(vectors, F.col("vec_id") % 100 == 0, 10)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and read back: sizes, digests and revisits."""
    archive = run_folder(spark, "archive")
    write_archive(table(spark, folder, "pages"), archive)
    return read_archive(spark, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often to take each document so that small sources gain weight."""
    return mix_documents(table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document under a shingle similarity of 0.75 or more."""
    return near_duplicates(table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along the four leading components of their covariance."""
    return whiten(table(spark, folder, "embeddings"), whole_numbers(F.col("embedding"), 256), 4)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by weighted terms."""
    return rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 10)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in passages of ten words from benchmark items."""
    found = find_benchmark(table(spark, folder, "documents"), table(spark, folder, "benchmark"), 10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
