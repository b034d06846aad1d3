"""Importance resampling: draw the documents whose words look most like a target collection.

Texts become runs of one to three words, hashed into buckets. A bucket's gain is the logarithm of
how much more frequent it is in the target than in the corpus; a document's weight is the sum of its
gains. Adding Gumbel noise to the weights and taking the highest scores draws without replacement in
proportion to importance (Xie et al., 2023).

Words and their runs are handled as whole Arrow columns: a text column is lower-cased, split and
flattened, words become dictionary indices, and indices shifted against each other give the runs.
Each distinct run is hashed once, from the checksums of its parts. Long texts are worked through in
blocks of words that overlap by a run.

Nulls and repeats: a missing text has no words and the weight 0. Rows that repeat a doc_id get the
same noise and may both be drawn. An empty target makes frequent words cost and rare ones gain; an
empty corpus gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from privspark.llm.tables import read_corpus_table, staged
from privspark.session import ship_package

BUCKETS = 10_000
RUN = 3
#: What separates words, once A-Z are lower-cased.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Bytes of text split at a time (or one longer text), and words joined to runs at a time.
TEXT_BLOCK, WORD_BLOCK = 4 << 20, 400_000


def _shifts() -> np.ndarray:
    """For each k, what 2^k zero bytes do to each byte of a CRC-32 checksum they follow."""
    byte = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        byte = np.where(byte & 1, (byte >> 1) ^ np.uint32(0xEDB88320), byte >> 1)
    tables = [np.stack([byte, *(np.arange(256, dtype=np.uint32) << np.uint32(8 * j) for j in range(3))])]
    while len(tables) < 31:
        tables.append(_shifted(tables[-1], tables[-1]))
    return np.stack(tables)


def _shifted(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


SHIFTS = _shifts()


def joined_crc(head: np.ndarray, tail: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRC-32 of byte strings joined pairwise, from their checksums and the sizes of the second ones."""
    out = head.copy()
    for k in range(int(size.max(initial=0)).bit_length()):
        far = (size >> k & 1).astype(bool)
        out[far] = _shifted(SHIFTS[k], out[far])
    return out ^ tail


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in one array, and the index of the text that holds each."""
    parts = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN)
    words, owner = pc.list_flatten(parts), pc.list_parent_indices(parts)
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), owner.filter(filled).to_numpy()


def run_checksums(words: pa.Array, owner: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text, CRC-32) of every run of up to ``RUN`` words within a text, in blocks."""
    for first in range(0, len(words), WORD_BLOCK):
        coded = words[first : first + WORD_BLOCK + RUN - 1].dictionary_encode()
        texts, own = owner[first : first + len(coded)], min(WORD_BLOCK, len(words) - first)
        spelled = coded.dictionary.cast(pa.binary()).to_pylist()
        ids = coded.indices.to_numpy().astype(np.int64)
        crc = np.fromiter(map(zlib.crc32, spelled), np.uint32, len(spelled))
        after = np.fromiter((zlib.crc32(b" " + w) for w in spelled), np.uint32, len(spelled))
        size = np.fromiter(map(len, spelled), np.int64, len(spelled)) + 1
        yield texts[:own], crc[ids[:own]]
        runs, run_crc = ids, crc
        for more in range(1, RUN):
            starts = np.flatnonzero(texts[: len(ids) - more] == texts[more:])
            pairs = pa.array(runs[starts] * len(spelled) + ids[starts + more]).dictionary_encode()
            head, tail = np.divmod(pairs.dictionary.to_numpy(), len(spelled))
            run_crc = joined_crc(run_crc[head], after[tail], size[tail])
            runs = np.zeros(len(ids), np.int64)
            runs[starts] = pairs.indices.to_numpy()
            starts = starts[starts < own]
            yield texts[starts], run_crc[runs[starts]]


def text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` cut between texts into slices of about ``TEXT_BLOCK`` bytes."""
    upto = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        done = upto[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(upto, done + TEXT_BLOCK, "right")))
        yield texts[first:last]
        first = last


def bucket_counts(texts: DataFrame) -> DataFrame:
    """(bucket, found): how many features of the column ``text`` fall into each bucket."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_blocks(batch.column(0)):
                for _, crc in run_checksums(*split_words(part)):
                    found += np.bincount(crc % BUCKETS, minlength=BUCKETS)
        held = np.flatnonzero(found)
        yield pa.record_batch([pa.array(held), pa.array(found[held])], ["bucket", "found"])

    parts = texts.select("text").mapInArrow(count, "bucket long, found long")
    return parts.groupBy("bucket").agg(F.sum("found").alias("found"))


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """The gain of each bucket in thousandths: an array of ``BUCKETS`` whole numbers."""
    sides = bucket_counts(docs).select("bucket", F.col("found").alias("s"), F.lit(0).alias("t")).unionByName(
        bucket_counts(target).select("bucket", F.lit(0).alias("s"), F.col("found").alias("t"))
    )
    every = docs.sparkSession.range(BUCKETS).select(F.col("id").alias("bucket"), F.lit(0).alias("s"), F.lit(0).alias("t"))
    counts = sides.unionByName(every).groupBy("bucket").agg(*[F.sum(c).cast("double").alias(c) for c in "st"])
    total = {c: F.sum(c).over(W.partitionBy()) + BUCKETS for c in "st"}
    ratio = (F.col("t") + 1) * total["s"] / ((F.col("s") + 1) * total["t"])
    gains = counts.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain")).toArrow().sort_by("bucket")
    return gains["gain"].to_numpy()


def text_weights(text: Column, gains: np.ndarray) -> Column:
    """struct<words, weight>: the number of words and the sum of gains of a text."""

    @F.arrow_udf("struct<words:long,weight:long>")
    def weigh(texts: pa.Array) -> pa.Array:
        words, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in text_blocks(texts):
            found, owner = split_words(part)
            words.append(np.bincount(owner, minlength=len(part)))
            total = np.zeros(len(part), np.int64)
            for texts_of, crc in run_checksums(found, owner):
                total += np.bincount(texts_of, gains[crc % BUCKETS], len(part)).astype(np.int64)
            weights.append(total)
        return pa.StructArray.from_arrays([np.concatenate(words), np.concatenate(weights)], ["words", "weight"])

    return weigh(text)


def gumbel(seed: int, doc_id: Column) -> Column:
    """Gumbel noise in thousandths, the same for a document in every run."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(float(1 << 32)))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn and ranked
    by score; the others have no rank. Ranks come from sorting by range and adding up how many
    documents the ranges before hold, so no task sees the whole order.
    """
    gains = bucket_gains(docs, target)
    words = F.col("w.words")
    scored = docs.select("doc_id", text_weights(docs["text"], gains).alias("w")).select(
        "doc_id",
        sum(F.greatest(words - n, F.lit(0)) for n in range(RUN)).alias("n_features"),
        F.col("w.weight").alias("weight"),
        (F.col("w.weight") + gumbel(seed, F.col("doc_id"))).alias("score"),
        (words >= min_words).alias("fit"),
    )
    order = [F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id")]
    scored = staged(scored, "resampling")
    ordered = staged(
        scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()),
        "resampling",
    )
    part = F.shiftright("place", 33)
    parts = ordered.groupBy(part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("n"), F.count_if("fit").alias("fits"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select(
        "part",
        (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"),
        F.floor(F.sum("fits").over(W.partitionBy()) * percent / 100).alias("drawn"),
    )
    rank = F.col("place") + F.col("shift")
    return ordered.join(F.broadcast(parts), part == F.col("part")).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("fit") & (rank <= F.col("drawn")), rank).alias("rank")
    )


def importance_sample(spark: SparkSession, root: str) -> DataFrame:
    """Draw the twentieth of all documents that is most like the benchmark texts."""
    return resample(read_corpus_table(spark, root, "documents"), read_corpus_table(spark, root, "benchmark"))
