"""The corpus pipeline, stage by stage, on odd rows and columns whose names clash with its own."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLASHING = ("_doc_id", "_kept", "_size", "_row", "_copy", "others", "ranges", "score", "key", "component_id")


@pytest.fixture(scope="module")
def clashing(docs):
    """The odd documents with further columns, holding their row's doc_id."""
    return docs.select("*", *[F.col("doc_id").alias(c) for c in CLASHING])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_rows_whole(spark, clashing, sf0001, name, stage):
    out = stage(spark, clashing, sf0001)
    assert out.columns == clashing.columns
    rows = out.collect()
    ids = Counter(r.doc_id for r in rows)
    assert all(r[c] == r.doc_id for r in rows for c in CLASHING)
    before = {r.doc_id: r.text for r in clashing.collect()}
    assert set(ids) <= set(before) and len(ids) > 20
    if name == "line deduplication":
        assert len(ids) == len(before)
        assert all((r.text is None) == (before[r.doc_id] is None) and r.n_chars in (None, len(r.text or "")) for r in rows)
        assert any(r.text != before[r.doc_id] for r in rows)
    else:
        assert all(r.text == before[r.doc_id] for r in rows)
    if name == "source mixing":
        repeats = Counter(r.doc_id for r in clashing.select("doc_id").collect())
        assert max(ids[i] / repeats[i] for i in ids) == 2
    assert stage(spark, clashing.limit(0), sf0001).count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    held = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert held <= {r.doc_id for r in documents.select("doc_id").collect()} and len(held) > 50
    over = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 4096")
    assert over.count() == 0
