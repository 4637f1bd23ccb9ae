"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents that go on,
with the columns of the table ``documents``; the last returns the pieces of the
packed sequences. ``folder`` holds the tables, of which the quality classifier
reads ``labels``. Further columns go along, whatever their names. Repeated rows
and null texts are documents like others; tables without rows give none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.llm.jaccard_join import near_duplicates
from streamlytics.llm.language_id import UNDETERMINED, fit_languages, predict_languages
from streamlytics.llm.mixing import mix_documents
from streamlytics.llm.packing import pack_documents
from streamlytics.llm.quality import fit_quality, score_quality
from streamlytics.llm.queries import table, tokenizer_file
from streamlytics.session import run_folder


def _document(docs: DataFrame) -> Column:
    """All columns of a row in one, so that none can clash with a stage's own."""
    return F.struct(*[docs[c] for c in docs.columns]).alias("document")


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier finds likelier good than bad."""
    weights = fit_quality(docs, table(spark, folder, "labels"))
    return score_quality(docs, weights, _document(docs)).where("score >= 0.5").select("document.*")


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text has a letter; all others have no language.

    A text in a language that the corpus does not teach counts as the nearest one and stays.
    """
    found = predict_languages(docs, fit_languages(docs), _document(docs))
    return found.where(F.col("lang_pred") != UNDETERMINED).select("document.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = near_duplicates(docs).where("doc_id <> component_id")
    return (docs.join(groups.select("doc_id").distinct(), "doc_id", "left_anti")
            .dropDuplicates(["doc_id", "text"]).select(docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mixture of sources wants it, once at least."""
    copies = mix_documents(docs).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    times = F.greatest(F.lit(1), F.coalesce("copies", F.lit(1)))
    return (docs.select("doc_id", _document(docs)).join(copies, "doc_id", "left")
            .select(F.explode(F.array_repeat("document", times)).alias("document")).select("document.*"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of full training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("mixing sources to target weights", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents below ``folder``, each written and read again."""
    docs, out = table(spark, folder, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
