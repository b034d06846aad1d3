"""Removal of repeated passages: every byte covered by a long string that also begins elsewhere.

All windows of ``length`` bytes are judged, across all documents. Each window has an anchor, the
smallest hash among its 32-byte strings; equal windows have equal anchors, so a match can only be
between text under the same anchor. Neighbouring windows mostly share theirs, which leaves one
segment for about eighty bytes. Segments whose anchor occurs once are done: nothing in them repeats.

Equal segments are counted, not gathered, so thousands of copies of a document are one row each
time. Only segments that share an anchor and yet differ, the edges of repeated passages, need
sorting: they are dealt by anchor into shards of a few megabytes, and each shard's suffixes are
sorted by induction (see ``induced_sort``). Neighbours in that order that agree on ``length`` bytes
are matches. An anchor with more text than a shard, such as a line that a large part of all
documents quote, is dealt further: each of its windows goes where its digest says, and those that
meet an equal one are matches.

Nulls and repeats: a missing text counts as empty. Repeated rows are documents of their own and so
repeat each other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from privspark.llm.induced_sort import repeated_starts
from privspark.llm.tables import read_corpus_table, staged
from privspark.session import ship_package

ANCHOR = 32
#: Bytes hashed at a time; texts are cut into pieces that overlap by a window.
PIECE = 1 << 20
#: Bytes sorted at a time, to which one anchor may add as many. Sorting takes about 90 times that in memory.
SHARD = 1 << 21

with np.errstate(over="ignore"):
    BASE = 0x9E3779B97F4A7C15
    POWERS = np.cumprod(np.r_[np.uint64(1), np.full(PIECE + ANCHOR, np.uint64(BASE))], dtype=np.uint64)
    INVERSE = np.cumprod(np.r_[np.uint64(1), np.full(PIECE + ANCHOR, np.uint64(pow(BASE, -1, 1 << 64)))], dtype=np.uint64)


def _least(values: np.ndarray, width: int, n: int) -> np.ndarray:
    """The minimum of each of ``n`` windows of ``width`` values."""
    padded = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def window_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of the window at every position of up to ``PIECE`` bytes, and its first and last place."""
    with np.errstate(over="ignore"):
        sums = np.r_[np.uint64(0), np.cumsum((data + np.uint64(1)) * POWERS[: len(data)], dtype=np.uint64)]
        hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * INVERSE[: len(data) - ANCHOR + 1]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
    low = np.uint64(PIECE - 1)
    place, high = np.arange(len(hashes), dtype=np.uint64), hashes & ~low
    width, n = length - ANCHOR + 1, len(data) - length + 1
    first = _least(high | place, width, n) & low
    last = low - (_least(high | (low - place), width, n) & low)
    return high[first], first, last


def segments(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For texts of up to ``PIECE`` bytes in all: text number, start, size, anchor, digest of each segment,
    and whether its anchor occurs once (1) or more often (2) in it."""
    data = b"".join(texts)
    if len(data) < length:
        return
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    anchors, first_place, last_place = window_anchors(np.frombuffer(data, np.uint8), length)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(anchors)]
    inside = np.arange(len(anchors)) + length <= ends[owner]
    new = np.r_[True, (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])]
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(anchors)] - 1
    first, last = first[inside[first]], last[inside[first]]
    stop = last + length
    times = 1 + (first_place[first] != last_place[last])
    digests = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), stop.tolist())], np.uint64)
    yield owner[first], first - (ends - sizes)[owner[first]], stop - first, anchors[first].view(np.int64), digests.view(np.int64), times


def text_segments(docs: DataFrame, length: int) -> DataFrame:
    """(text_key, start, size, anchor, digest, times) of the segments of each text in ``docs`` (text_key, text)."""
    names = ["text_key", "start", "size", "anchor", "digest", "times"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, total = [], 0
            texts = zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()))
            pieces = (
                (key, at, whole[at : at + PIECE])
                for key, text in texts
                for whole in [text.as_py()]
                for at in range(0, max(len(whole) - length + 1, 0), PIECE - length + 1)
            )
            for key, at, piece in pieces:
                if total + len(piece) > PIECE:
                    yield from emit(held)
                    held, total = [], 0
                held.append((key, at, piece))
                total += len(piece)
            yield from emit(held)

    def emit(held: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
        for owner, start, size, anchor, digest, times in segments([p for _, _, p in held], length):
            keys = np.array([k for k, _, _ in held], np.int64)[owner]
            starts = np.array([at for _, at, _ in held], np.int64)[owner] + start
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (keys, starts, size, anchor, digest, times)], names)

    return docs.mapInArrow(cut, "text_key long, start long, size long, anchor long, digest long, times long")


def sorting_shards(batches: Iterator[pa.RecordBatch], shard: int) -> Iterator[tuple[list, list, list]]:
    """Anchors, digests and pieces in the order of their anchors, ``shard`` bytes at a time but no anchor apart."""
    held, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= shard and row[0] != held[-1][0]:
                yield tuple(map(list, zip(*held)))
                held, size = [], 0
            held.append(row)
            size += len(row[2])
    if held:
        yield tuple(map(list, zip(*held)))


def _sorted_matches(segments: DataFrame, length: int, shard: int) -> DataFrame:
    """(anchor, digest, from, to): stretches of windows in ``segments`` that begin elsewhere, too."""
    names = ["anchor", "digest", "from", "to"]

    def sort_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, digests, pieces in sorting_shards(batches, shard):
            ends = np.cumsum([len(p) for p in pieces])
            found = repeated_starts(np.frombuffer(b"".join(pieces), np.uint8), ends, length)
            owner = np.searchsorted(ends, found, "right")
            first = np.r_[True, (np.diff(found) > 1) | (np.diff(owner) > 0)][: len(found)]
            a, b = found[first], found[np.r_[first[1:], True][: len(found)]]
            own = owner[first]
            begin = np.r_[0, ends[:-1]][own]
            columns = [np.array(anchors)[own], np.array(digests)[own], a - begin, b - begin + length]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return segments.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "digest", "piece").mapInArrow(
        sort_shards, "anchor long, digest long, from long, to long"
    )


def _counted_matches(segments: DataFrame, length: int) -> DataFrame:
    """The same as ``_sorted_matches`` for anchors of any size, by the digest of every window."""
    places = F.explode(F.sequence(F.lit(0), F.length("piece") - length)).alias("at")
    window = F.xxhash64(F.substring("piece", F.col("at") + 1, F.lit(length))).alias("window")
    windows = segments.select("anchor", "digest", "piece", places).select("anchor", "digest", "at", window)
    repeated = windows.groupBy("anchor", "window").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    matched = staged(windows.join(repeated, ["anchor", "window"]).select("anchor", "digest", "at"), "repeats")
    before = F.row_number().over(W.partitionBy("anchor", "digest").orderBy("at"))
    stretches = matched.withColumn("stretch", F.col("at") - before).groupBy("anchor", "digest", "stretch")
    return stretches.agg(
        F.min("at").cast("long").alias("from"), (F.max("at") + length).cast("long").alias("to")
    ).drop("stretch")


def repeated_ranges(docs: DataFrame, length: int = 200, shard: int = SHARD) -> DataFrame:
    """(text_key, ranges): the byte ranges of each text that repeated strings cover, unmerged."""
    ship_package(docs.sparkSession)
    every = staged(text_segments(docs, length), "repeats")
    shared = every.groupBy("anchor").agg(F.sum("times").alias("n")).filter("n > 1").select("anchor")
    hits = staged(every.join(shared, "anchor"), "repeats")
    place = F.min(F.struct("text_key", "start", "size")).alias("place")
    distinct = staged(hits.groupBy("anchor", "digest").agg(F.count("*").alias("n"), place), "repeats")
    crowded = (F.sum("place.size") > shard).alias("crowded")
    mixed = distinct.groupBy("anchor").agg(F.min("n").alias("fewest"), crowded).filter("fewest = 1")
    edges = distinct.join(mixed.select("anchor", "crowded"), "anchor").select("anchor", "crowded", "digest", "place.*")
    piece = F.substring(F.col("text").cast("binary"), F.col("start").cast("int") + 1, F.col("size").cast("int")).alias("piece")
    by_text = edges.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "crowded", "digest", "start", "size")).alias("edges"))
    one_text = docs.join(by_text, "text_key").select("text", F.explode("edges").alias("e")).select("e.*", "text")
    pieces = staged(one_text.select("anchor", "crowded", "digest", piece), "repeats")
    by_order = _sorted_matches(pieces.filter("not crowded"), length, shard)
    by_digest = _counted_matches(pieces.filter("crowded"), length)
    matched = staged(by_order.unionByName(by_digest).distinct(), "repeats")
    whole = distinct.filter("n > 1").select("anchor", "digest", F.lit(0).cast("long").alias("from"), F.col("place.size").alias("to"))
    alone = distinct.filter("n = 1").select("anchor", "digest")
    ranges = whole.unionByName(matched.join(alone, ["anchor", "digest"], "left_semi"))
    return (
        hits.join(ranges, ["anchor", "digest"])
        .groupBy("text_key")
        .agg(F.collect_set(F.struct((F.col("start") + F.col("from")).alias("from"), (F.col("start") + F.col("to")).alias("to"))).alias("ranges"))
    )


def without_repeats(docs: DataFrame, length: int = 200, shard: int = SHARD) -> DataFrame:
    """``docs`` with a struct column ``_kept``: (n_bytes, n_removed, n_spans, bytes) of each row."""
    text = F.coalesce(docs["text"], F.lit(""))
    keyed = docs.withColumn("_text_key", F.xxhash64(docs["doc_id"], text))
    ranges = repeated_ranges(keyed.select(F.col("_text_key").alias("text_key"), text.alias("text")), length, shard)

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, bytes binary")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.cast(pa.binary()), ranges):
            data, kept, spans, at = text.as_py(), [], 0, 0
            for r in sorted(found.as_py() or (), key=lambda r: r["from"]):
                if r["from"] > at or not spans:
                    kept.append(data[at : r["from"]])
                    spans += 1
                at = max(at, r["to"])
            kept.append(data[at:])
            left = b"".join(kept)
            rows.append({"n_bytes": len(data), "n_removed": len(data) - len(left), "n_spans": spans, "bytes": left})
        kinds = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("bytes", pa.binary())]
        return pa.array(rows, pa.struct(kinds))

    joined = keyed.join(ranges, keyed["_text_key"] == ranges["text_key"], "left")
    return joined.withColumn("_kept", cut(text, ranges["ranges"])).drop("_text_key", "text_key", "ranges")


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats, and the digest of what is left."""
    docs = read_corpus_table(spark, root, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", "_kept.n_bytes", "_kept.n_removed", "_kept.n_spans", F.sha2("_kept.bytes", 256).alias("kept_sha256")
    )
