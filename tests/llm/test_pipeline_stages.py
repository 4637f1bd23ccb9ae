"""Stages of the corpus pipeline on tables with clashing columns and without rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamlytics.llm.queries import table

CLASHING = ["score", "lang_pred", "copies", "copy", "document", "rate", "domain", "turn", "share", "name"]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage_keeps_columns_that_share_its_names(spark, data_dir, name, stage):
    folder = os.path.join(data_dir, "sf0.001")
    docs = table(spark, folder, "documents")
    more = docs.select("*", *[F.lit(c).alias(c) for c in CLASHING])
    plain, got = stage(spark, docs, folder), stage(spark, more, folder)
    if name == "packing":
        assert got.agg(F.sum("length")).first() == plain.agg(F.sum("length")).first()
    else:
        assert got.columns == more.columns
        assert sorted(r.doc_id for r in got.collect()) == sorted(r.doc_id for r in plain.collect())
        assert got.select(CLASHING).distinct().collect() == [tuple(CLASHING)]
    assert stage(spark, more.limit(0), folder).count() == 0
