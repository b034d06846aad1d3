"""Feature preparation: contiguous shards and the student/evaluation split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Key ranges counted to find shard boundaries.
RANGES = 4096


def shard_boundaries(df: DataFrame, order_col: str, size: int) -> list[int]:
    """The keys at positions size, 2*size, ... of ``df`` ordered by its unique integer ``order_col``.

    Rows are counted per range of keys. Running counts show which ranges hold a boundary, and only
    the keys of those are ordered.
    """
    keys = df.select(F.col(order_col).alias("key"))
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    ranged = keys.withColumn("range", F.floor((F.col("key") - low) / ((high - low) // RANGES + 1)))
    counts = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.orderBy("range"))
    holding = counts.withColumn("before", upto - F.col("n")).where(
        F.floor((F.col("before") + F.col("n") - 1) / size) > F.floor((F.col("before") - 1) / size)
    )
    position = F.col("before") + F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    found = ranged.join(F.broadcast(holding), "range").select("key", position.alias("position"))
    return sorted(r["key"] for r in found.where((F.col("position") % size == 0) & (F.col("position") > 0)).collect())


def contiguous_shards(df: DataFrame, order_col: str, shards: int) -> DataFrame:
    """Cut rows ordered by the unique integer ``order_col`` into contiguous shards of floor(N/shards) rows.

    The remainder is dropped; with fewer rows than shards all shards are empty. Rows find their
    shard by comparing keys with the boundaries, so they are neither sorted nor moved. Inserting
    one row shifts every later shard; use ``hash_shards`` when shards must stay stable.
    """
    size = df.count() // shards
    if size == 0:
        return df.where(F.lit(False)).withColumn("shard", F.lit(0))
    bounds = F.array(*[F.lit(b).cast("long") for b in shard_boundaries(df, order_col, size)]).cast("array<bigint>")
    shard = F.size(F.filter(bounds, lambda b: b <= F.col(order_col))).cast("int")
    return df.withColumn("shard", shard).where(F.col("shard") < shards)


def hash_shards(df: DataFrame, key: str, shards: int, seed: str) -> DataFrame:
    """Stable disjoint shards by a keyed hash of the row key."""
    return df.withColumn("shard", F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(shards)).cast("int"))
