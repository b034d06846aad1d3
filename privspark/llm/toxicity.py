"""Toxicity: a convolutional text classifier trained on labelled documents, then run over the corpus.

The model sees words only. One task fits it on a sample of labelled documents, drawn by hash and
bounded in rows and in words; the driver sees the fitted model alone, about 8 MB. Every whole text is
scored on the executors. Part of the sample is held back from fitting and calibrates the scores and
one threshold per language.

Nulls and repeats: a missing or empty text has no words and gets the score of that. Unlabelled
rows and labels without a document are not learned from; several labels of one document count as
toxic if one of them says so. Without labelled documents all scores are 0.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from privspark.llm.tables import read_corpus_table, staged
from privspark.llm.text_cnn import TextCnn, word_ids
from privspark.session import ship_package


def fitted(words: list[np.ndarray], toxic: np.ndarray, langs: list[str | None]) -> TextCnn:
    """A classifier fitted on four rows in five and calibrated on the fifth."""
    held = np.arange(len(words)) % 5 == 4
    model = TextCnn()
    model.fit([w for w, h in zip(words, held) if not h], toxic[~held])
    if held.any():
        model.calibrate([w for w, h in zip(words, held) if h], toxic[held], [g for g, h in zip(langs, held) if h])
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 24_000, max_words: int = 16_000_000) -> TextCnn | None:
    """Fit and calibrate a classifier on labelled documents.

    ``docs`` has doc_id, text and lang, ``labels`` has doc_id and toxic. At most ``max_rows``
    documents with ``max_words`` words in all are learned from. A document that alone holds over a
    hundredth of these words is not.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array([word_ids(t.as_py()) for t in texts], pa.list_(pa.int32()))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, toxic, langs = [], [], []
        for batch in batches:
            words += [x.values.to_numpy() for x in batch["ids"]]
            toxic += batch["toxic"].to_pylist()
            langs += batch["lang"].to_pylist()
        if words:
            model = fitted(words, np.array(toxic, np.float32), langs)
            yield pa.record_batch([pa.array([pickle.dumps(model)])], ["model"])

    drawn = F.xxhash64("doc_id")
    sample = (
        labels.filter("toxic in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(drawn, "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", "text", "lang").join(F.broadcast(sample), "doc_id")
    coded = staged(texts.select("doc_id", "lang", "toxic", ids("text").alias("ids")), "toxicity")
    sizes = coded.groupBy("doc_id").agg(F.sum(F.size("ids")).alias("words")).filter(F.col("words") <= max_words // 100)
    upto = F.sum("words").over(W.orderBy(drawn, "doc_id"))
    chosen = sizes.withColumn("upto", upto).filter(F.col("upto") <= max_words).select("doc_id")
    ordered = coded.join(F.broadcast(chosen), "doc_id").coalesce(1).sortWithinPartitions("doc_id", F.xxhash64("ids"))
    model = ordered.mapInArrow(fit, "model binary").first()
    return None if model is None else pickle.loads(model["model"])


def toxicity_score(model: TextCnn | None, text: Column) -> Column:
    """The probability that ``text`` is toxic."""
    if model is None:
        return F.lit(0.0)
    scorer = []

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if not scorer:
            scorer.append(model.scorer())
        return pa.array(scorer[0]([word_ids(t.as_py()) for t in texts]) if len(texts) else [], pa.float64())

    return score(text)


def without_toxic(docs: DataFrame, model: TextCnn | None) -> DataFrame:
    """``docs`` without the rows whose score reaches the threshold of their language."""
    if model is None:
        return docs
    ship_package(docs.sparkSession)
    limits = {k: v for k, v in model.thresholds.items() if k is not None}
    limit = F.lit(model.thresholds.get(None, 0.5))
    for lang, value in limits.items():
        limit = F.when(docs["lang"] == lang, F.lit(value)).otherwise(limit)
    return docs.filter(toxicity_score(model, docs["text"]) < limit)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model that never saw the labels of a held-out quarter of them."""
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    model = train_toxicity(docs, read_corpus_table(spark, root, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, docs["text"]).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
