"""Approximate nearest neighbours by inner product, with hash-prefix forests.

A tree is the sorted array of the vectors' hash strings: 32 signs of random projections. A query
descends to its longest common prefix in every tree and then ascends in all trees at the same
time, one bit after the other, collecting the vectors below, until a share ``breadth`` of the vectors are
candidates. Candidates are ranked by their exact inner product.

Vectors lie in blocks of ``block_rows`` by hash, and every block has a forest of its own. The
stated queries visit all blocks and the best of all blocks remain, so no vector is left out and
memory is bounded by a block. Vectors get one more component that makes all norms equal, so that
the angle orders them as the inner product does.

Vectors that are null, all zero, or have null or non-finite components take no part, nor do rows
without a vec_id or of another than the most frequent dimension. Rows that repeat a vec_id are one
vector. Without vectors or queries the result is empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from privspark.llm.tables import read_corpus_table, staged
from privspark.session import ship_package

BITS = 32
#: Candidates per query and block at least; in small blocks a share of the vectors is too few.
FEWEST = 1000
RESULT = "query_id long, vec_id long, score double"


class PrefixForest:
    """Sorted hash strings of one block of vectors, in ``trees`` trees."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 5):
        norms = (vectors**2).sum(axis=1)
        extra = np.sqrt(np.maximum(norms.max() - norms, 0))
        rng = np.random.default_rng(seed)
        self.planes = rng.normal(size=(trees, vectors.shape[1] + 1, BITS))
        hashed = [self._codes(np.column_stack([vectors, extra]), p) for p in self.planes]
        self.order = [np.argsort(h, kind="stable") for h in hashed]
        self.sorted = [h[o] for h, o in zip(hashed, self.order)]
        self.size = len(vectors)

    @staticmethod
    def _codes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return ((vectors @ planes > 0) << np.arange(BITS - 1, -1, -1, dtype=np.int64)).sum(axis=1)

    def candidates(self, queries: np.ndarray, enough: int):
        """For each query, the positions of at least ``enough`` vectors (or all there are)."""
        padded = np.column_stack([queries, np.zeros(len(queries))])
        codes = [self._codes(padded, p) for p in self.planes]
        low = np.empty((BITS + 1, len(codes), len(queries)), np.int64)
        high = np.empty_like(low)
        for below in range(BITS + 1):
            rest = (1 << below) - 1
            for t, (code, tree) in enumerate(zip(codes, self.sorted)):
                low[below, t] = np.searchsorted(tree, code & ~rest, "left")
                high[below, t] = np.searchsorted(tree, code | rest, "right")
        reached = (high - low).sum(axis=1)
        for q in range(len(queries)):
            seen = np.zeros(self.size, bool)
            for below in range(int(np.argmax(reached[:, q] >= min(enough, self.size))), BITS + 1):
                for order, a, b in zip(self.order, low[below, :, q], high[below, :, q]):
                    seen[order[a:b]] = True
                if np.count_nonzero(seen) >= min(enough, self.size):
                    break
            yield np.flatnonzero(seen)


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(table), -1).astype(np.float64)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that take part, one row for each vec_id."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
        F.col("vec_id").isNotNull() & F.exists("embedding", lambda x: x != 0) & ~F.exists("embedding", bad)
    )
    one = staged(rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "neighbours")
    size = one.select(F.mode(F.size("embedding"))).first()[0]
    return one.filter(F.size("embedding") == F.lit(size))


def nearest_neighbours(
    vectors: DataFrame, every: int = 20, k: int = 20, trees: int = 32, breadth: float = 0.65, block_rows: int = 8192
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each vec_id divisible by ``every``, its ``k`` nearest."""
    ship_package(vectors.sparkSession)
    data = usable_vectors(vectors)
    queries = data.filter(F.col("vec_id") % every == 0)
    blocks, query_blocks = (-(-max(df.count(), 1) // block_rows) for df in (data, queries))

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        """Rows in ``n`` blocks of their own, each copied for the ``m`` blocks of the other side."""
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own)
        return df.select("vec_id", "embedding", block, F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(asked) and len(block):
            ids, matrix, wanted = block["vec_id"].to_numpy(), _matrix(block), _matrix(asked)
            by_id = np.argsort(ids)
            ids, matrix = ids[by_id], matrix[by_id]
            forest = PrefixForest(matrix, trees)
            near = forest.candidates(wanted, max(int(np.ceil(breadth * len(ids))), FEWEST))
            for query_id, query, rows in zip(asked["vec_id"].to_numpy(), wanted, near):
                rows = rows[ids[rows] != query_id]
                scores = np.einsum("ij,j->i", matrix[rows], query)
                best = np.argsort(-scores, kind="stable")[:k]
                found.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
        columns = [np.concatenate(c) for c in zip(*found)] or [[], [], []]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    keys = ["block", "query_block"]
    asked = dealt(queries, "query_block", query_blocks, "block", blocks).select(*keys, "vec_id", "embedding")
    held = dealt(data, "block", blocks, "query_block", query_blocks).select(*keys, "vec_id", "embedding")
    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, RESULT)
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest_neighbours(read_corpus_table(spark, root, "embeddings"))
