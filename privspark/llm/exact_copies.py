"""Exact duplicates: documents whose texts are the same but for the amount of white space.

Texts are grouped by a 128-bit hash together with their bytes. The hash decides where a text is
counted, the bytes decide what is equal, so texts whose hashes collide stay apart. Copies are merged
before they are moved: a group of any size costs one text per partition. Rows then look up their
group by digests alone, and groups that hold a large share of all rows are looked up without moving
their rows.

Nulls and repeats: a missing text counts as empty. Rows that repeat a doc_id and its text are the
same document and share its decision. Rows without a doc_id only stay if no copy has one. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from privspark.llm.group_join import join_groups
from privspark.llm.tables import read_corpus_table, staged


def one_space(text: Column) -> Column:
    """``text`` with every run of white space replaced by one space; empty if missing."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def hash128(text: Column) -> Column:
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def exact_groups(docs: DataFrame, content_hash: Callable[[Column], Column] = hash128) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    ``keep_id`` is the smallest doc_id among equal texts.
    """
    texts = docs.select("doc_id", one_space(docs["text"]).alias("text")).withColumn("hash", content_hash(F.col("text")))
    digest = F.sha2("text", 256).alias("text_sha256")
    rows = staged(texts.select("doc_id", "hash", digest), "exact-copies")
    equal = texts.groupBy("hash", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = staged(equal.select("hash", digest, "keep_id", "group_size"), "exact-copies")
    return join_groups(rows, groups, ["hash", "text_sha256"], "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat the text of another one, and which of each group stays."""
    return exact_groups(read_corpus_table(spark, root, "documents"))
