"""From raw documents to packed training sequences, one stage at a time.

Each stage takes (spark, docs, root) and returns a DataFrame; ``run`` writes it as Parquet to the
shared work folder and reads it back as the next stage's input, so a stage never repeats the work
of those before it. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privspark.llm.line_dedup import deduplicated_lines
from privspark.llm.mixing import mixed_documents
from privspark.llm.packing import pack_documents, packing_report
from privspark.llm.simhash import simhash_groups
from privspark.llm.tables import read_corpus_table, staged
from privspark.llm.toxicity import train_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier does not reject; missing and empty texts are judged like others."""
    return without_toxic(docs, train_toxicity(docs, read_corpus_table(spark, root, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that many of them share; ``n_chars`` follows the new text.

    Missing texts stay missing, and rows without a doc_id keep all their lines.
    """
    others = [docs[c] for c in docs.columns if c not in ("doc_id", "text")]
    kept = deduplicated_lines(docs.select("doc_id", "text", F.struct(F.lit(0).alias("-"), *others).alias("others")))
    text = F.when(F.col("text").isNotNull(), F.col("_kept.text"))
    new = {"doc_id": F.col("doc_id"), "text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return kept.select(*[new.get(c, F.col("others")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Rows that share a doc_id are one document. Rows without a doc_id stay.
    """
    groups = simhash_groups(docs)
    others = groups.groupBy("doc_id").agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"))
    return docs.join(others.filter(~F.col("first")).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The corpus mixed to its source weights; documents taken twice are two rows.

    Documents without a source are a source of their own.
    """
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents in training sequences; a missing text counts as empty."""
    return packing_report(pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``."""
    docs = read_corpus_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
