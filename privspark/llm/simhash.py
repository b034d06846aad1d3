"""SimHash fingerprints and their groups within a Hamming radius, by covering hashing.

A fingerprint has a bit set where more than half of the hashes of the document's word shingles
have it set. Fingerprints that differ in at most ``radius`` bits are linked; linked documents form
a group.

Candidates come from a covering family of bit masks (Pagh, 2016): every bit position gets a random
vector of ``radius + 1`` bits, and each non-zero vector v gives the mask of the positions whose
vector has an odd inner product with v. Any ``radius`` positions miss a common v, so two
fingerprints within the radius agree on all bits of at least one mask: no link is lost.

Equal fingerprints are merged before the search, and a bucket returns a spanning forest of its
links instead of all pairs. Buckets with more than ``bucket_limit`` different fingerprints are not
compared in one place: each member is sent to every value within half the radius of it, and two
members meet at such a value exactly if they are within the radius.

Nulls and repeats: missing text counts as empty, and texts without words have fingerprint zero.
Rows that repeat a doc_id are one more copy. Rows without a doc_id get a group but never name it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privspark.llm.components import connected_components
from privspark.llm.tables import read_corpus_table, staged
from privspark.session import ship_package

BITS = 64
#: Shingles hashed at a time, which bounds memory for very long texts.
BLOCK = 200_000


def simhash(text: str | None, words: int = 4) -> int:
    """The fingerprint of one text as an unsigned 64-bit number."""
    norm = b" ".join((text or "").encode().lower().split())
    if not norm:
        return 0
    gaps = np.flatnonzero(np.frombuffer(norm, np.uint8) == 32)
    n = max(1, len(gaps) + 2 - words)
    starts = np.r_[0, gaps + 1][:n].tolist()
    ends = np.r_[gaps, len(norm)][-n:].tolist()
    ones = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, BLOCK):
        spans = zip(starts[i : i + BLOCK], ends[i : i + BLOCK])
        hashes = np.array([digest(norm[a:b], 42) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """(doc_id, fingerprint): the 64 bits as a signed long."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([simhash(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", fingerprint(docs["text"]).alias("fingerprint"))


def covering_masks(radius: int, seed: int = 1) -> np.ndarray:
    """2^(radius+1) - 1 masks; any two 64-bit values within ``radius`` bits agree under one."""
    vectors = np.random.default_rng(seed).integers(0, 1 << (radius + 1), BITS).astype(np.uint64)
    odd = [np.bitwise_count(vectors & np.uint64(v)) & 1 for v in range(1, 1 << (radius + 1))]
    return np.array([sum(1 << i for i in range(BITS) if o[i]) for o in odd], np.uint64)


def spanning_links(values: np.ndarray, radius: int) -> np.ndarray:
    """Links (rows of two values) that connect what pairs within ``radius`` connect, without cycles."""
    links, frontier, left = [np.zeros((0, 2), np.uint64)], [], values
    while len(left):
        if not frontier:
            frontier, left = [left[0]], left[1:]
        x = frontier.pop()
        near = np.bitwise_count(left ^ x) <= radius
        links.append(np.stack([np.full(near.sum(), x), left[near]], axis=1))
        frontier += list(left[near])
        left = left[~near]
    return np.concatenate(links)


def fingerprint_links(distinct: DataFrame, radius: int = 4, bucket_limit: int = 4096) -> DataFrame:
    """(a, b): links between the values of ``distinct`` (fingerprint) that connect all near ones."""
    ship_package(distinct.sparkSession)

    @F.arrow_udf("array<struct<a:long,b:long>>")
    def linked(groups: pa.Array) -> pa.Array:
        found = [spanning_links(np.array(g.as_py(), np.int64).view(np.uint64), radius).view(np.int64) for g in groups]
        ends = np.concatenate(found)
        pairs = pa.StructArray.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found)]), pa.int32()), pairs)

    def links(groups: DataFrame) -> DataFrame:
        return groups.select(F.explode(linked("together")).alias("l")).select("l.*")

    masks = F.array(*map(F.lit, covering_masks(radius).view(np.int64).tolist()))
    shared = F.transform(masks, lambda m: F.struct(m.alias("mask"), m.bitwiseAND(F.col("fingerprint")).alias("shared")))
    rows = distinct.select("fingerprint", F.explode(shared).alias("t")).select("fingerprint", "t.*")
    sizes = rows.groupBy("mask", "shared").agg(F.count("*").alias("members")).filter("members > 1")
    members = staged(rows.join(staged(sizes, "simhash"), ["mask", "shared"]), "simhash")
    together = F.collect_list("fingerprint").alias("together")
    near = links(members.filter(F.col("members") <= bucket_limit).groupBy("mask", "shared").agg(together))

    half = (radius + 1) // 2
    flips = [sum(1 << i for i in bits) for n in range(half + 1) for bits in combinations(range(BITS), n)]
    around = F.transform(
        F.array(*map(F.lit, np.array(flips, np.uint64).view(np.int64).tolist())),
        lambda flip: flip.bitwiseXOR(F.col("fingerprint")),
    )
    crowded = members.filter(F.col("members") > bucket_limit).select("fingerprint").distinct()
    meeting = crowded.select("fingerprint", F.explode(around).alias("at")).groupBy("at").agg(together)
    return near.unionByName(links(meeting.filter(F.size("together") > 1)))


def simhash_groups(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): each document's group, named by its smallest doc_id."""
    prints = staged(fingerprints(docs, words), "simhash")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    named = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(groups, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint and group of every document, fingerprints in hexadecimal."""
    groups = simhash_groups(read_corpus_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
