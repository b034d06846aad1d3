"""Reversible line de-duplication: sharded cuckoo filters over exact reference counts.

A line's key is the line without outer white space, its ASCII letters in lower case. The index
knows how many documents hold each key. Its two tables are

* ``references``: one row per key (a 128-bit digest) with the exact number of documents;
* ``filters``: one cuckoo filter per shard of keys, a few bytes per key.

A feed of new documents asks the filters first. A key that the filter does not know is new and is
appended; only possible hits are looked up in the exact table. Removing documents subtracts their
counts and takes keys that nobody holds any more out of the filters, so a removal restores the
state before the insertion.

Lines whose keys enough documents hold stay only in the document with the largest doc_id.

Nulls and repeats: a missing or empty text is one empty line. Rows sharing a doc_id count as one
document. Rows without a doc_id are not counted and keep all their lines. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privspark.llm.cuckoo import CuckooFilter
from privspark.llm.group_join import join_groups
from privspark.llm.tables import read_corpus_table, staged
from privspark.session import ship_package

KEYS_PER_SHARD = 500_000


def line_digest(line: bytes, min_chars: int) -> bytes | None:
    """The digest of a line's key, or None if the key has fewer than ``min_chars`` characters."""
    key = line.strip().lower()
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def document_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """(doc_id, key): the distinct line keys of each document."""
    ship_package(docs.sparkSession)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = {line_digest(line, min_chars) for line in (text.as_py() or "").encode().split(b"\n")}
                own.discard(None)
                found += own
                ids += [doc_id] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "key"])

    rows = docs.select(F.col("doc_id").cast("long"), "text").filter(F.col("doc_id").isNotNull())
    return rows.mapInArrow(keys, "doc_id long, key binary").distinct()


def _words(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def _build(digests: np.ndarray) -> CuckooFilter:
    size = len(digests)
    while not (built := CuckooFilter.sized_for(size)).insert(digests):
        size *= 2
    return built


@dataclass
class LineIndex:
    """Reference counts of line keys, with a cuckoo filter for each of ``shards`` shards."""

    references: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, expected_keys: int) -> LineIndex:
        ship_package(spark)
        return cls(
            spark.createDataFrame([], "shard int, key binary, refs long"),
            spark.createDataFrame([], "shard int, slots binary"),
            -(-max(expected_keys, 1) // KEYS_PER_SHARD),
        )

    def _counted(self, lines: DataFrame) -> DataFrame:
        shard = F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int")
        return lines.groupBy("key").agg(F.count("*").alias("refs")).select(shard.alias("shard"), "key", "refs")

    def _screened(self, counted: DataFrame) -> DataFrame:
        """Adds whether the filters may know a key."""

        def ask(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            known = np.zeros(len(keys), bool)
            if len(filters) and len(keys):
                known = CuckooFilter.from_bytes(filters["slots"].iloc[0]).contains(_words(keys["key"]))
            return keys.assign(known=known)

        groups = counted.groupBy("shard").cogroup(self.filters.groupBy("shard"))
        return groups.applyInPandas(ask, "shard int, key binary, refs long, known boolean")

    def insert(self, lines: DataFrame) -> LineIndex:
        """The index with the documents of ``lines`` (doc_id, key) added."""
        asked = staged(self._screened(self._counted(lines)), "line-index")
        old = self.references.withColumnRenamed("refs", "old")
        looked_up = asked.filter("known").join(old.drop("shard"), "key", "left")
        hits = looked_up.filter("old is not null").select("key", F.col("refs").alias("more"))
        fresh = asked.filter("not known").select("shard", "key", "refs").unionByName(
            looked_up.filter("old is null").select("shard", "key", "refs")
        )
        grown = self.references.join(hits, "key", "left").select(
            "shard", "key", (F.col("refs") + F.coalesce("more", F.lit(0))).alias("refs")
        )
        references = staged(grown.unionByName(fresh), "line-index")
        return LineIndex(references, self._refiltered(references, fresh, removed=False), self.shards)

    def remove(self, lines: DataFrame) -> LineIndex:
        """The index without the documents of ``lines``, which must have been inserted before."""
        less = self._counted(lines).select("key", F.col("refs").alias("less"))
        left = staged(
            self.references.join(less, "key", "left").select(
                "shard", "key", (F.col("refs") - F.coalesce("less", F.lit(0))).alias("refs")
            ),
            "line-index",
        )
        references, gone = left.filter("refs > 0"), left.filter("refs <= 0")
        return LineIndex(references, self._refiltered(references, gone, removed=True), self.shards)

    def _refiltered(self, references: DataFrame, changed: DataFrame, removed: bool) -> DataFrame:
        """Filters after the keys of ``changed`` came or went; one that is full is built anew."""

        def update(shard: tuple, keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            digests = _words(keys["key"])
            changed = keys["changed"].to_numpy(bool)
            if removed:
                built = CuckooFilter.from_bytes(filters["slots"].iloc[0])
                built.delete(digests[changed])
            elif len(filters) and CuckooFilter.from_bytes(filters["slots"].iloc[0]).capacity >= len(keys):
                built = CuckooFilter.from_bytes(filters["slots"].iloc[0])
                built = built if built.insert(digests[changed]) else _build(digests)
            else:
                built = _build(digests)
            return pd.DataFrame({"shard": [int(shard[0])], "slots": [built.to_bytes()]})

        marks = changed.select("key", F.lit(True).alias("changed"))
        keys = references.join(marks, "key", "left").select("shard", "key", F.coalesce("changed", F.lit(False)).alias("changed"))
        if removed:
            keys = keys.unionByName(changed.select("shard", "key", F.lit(True).alias("changed")))
        return keys.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInPandas(update, "shard int, slots binary")


def dropped_lines(lines: DataFrame, index: LineIndex, min_docs: int = 3) -> DataFrame:
    """(doc_id, _lost_keys): the keys of the lines that each document loses."""
    repeated = index.references.filter(F.col("refs") >= min_docs).select("key", "refs")
    keepers = staged(lines.groupBy("key").agg(F.max("doc_id").alias("keeper")).join(repeated, "key"), "line-keepers")
    losing = join_groups(lines, keepers, ["key"], "refs").filter("doc_id < keeper")
    return losing.groupBy("doc_id").agg(F.collect_list("key").alias("_lost_keys"))


def deduplicated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, feeds: int = 2) -> DataFrame:
    """``docs`` with a struct column ``_kept``: (n_lines, n_dropped, text) of each row.

    The documents enter the index in ``feeds`` parts, as they would arrive over time.
    """
    lines = staged(document_lines(docs, min_chars), "document-lines")
    index = LineIndex.empty(docs.sparkSession, lines.count())
    for feed in range(feeds):
        index = index.insert(lines.filter(F.pmod(F.xxhash64("doc_id"), F.lit(feeds)) == feed))
    drops = dropped_lines(lines, index, min_docs).withColumnRenamed("doc_id", "_doc_id")

    @F.arrow_udf("n_lines long, n_dropped long, text string")
    def keep(texts: pa.Array, drops: pa.Array) -> pa.Array:
        n_lines, n_dropped, kept = [], [], []
        for text, drop in zip(texts, drops):
            all_lines = (text.as_py() or "").encode().split(b"\n")
            gone = set(drop.as_py() or ())
            left = [x for x in all_lines if line_digest(x, min_chars) not in gone] if gone else all_lines
            n_lines.append(len(all_lines))
            n_dropped.append(len(all_lines) - len(left))
            kept.append(b"\n".join(left).decode())
        return pa.StructArray.from_arrays(
            [pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64()), pa.array(kept, pa.string())],
            ["n_lines", "n_dropped", "text"],
        )

    joined = docs.join(drops, docs["doc_id"] == drops["_doc_id"], "left")
    return joined.withColumn("_kept", keep(docs["text"], drops["_lost_keys"])).drop("_doc_id", "_lost_keys")


def line_deduplication(spark: SparkSession, root: str) -> DataFrame:
    """Line counts of every document and the digest of the text that remains."""
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text")
    return deduplicated_lines(docs).select(
        "doc_id", "_kept.n_lines", "_kept.n_dropped", F.sha2("_kept.text", 256).alias("kept_sha256")
    )
