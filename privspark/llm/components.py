"""Connected components of a large graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privspark.llm.tables import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: two long columns); equal roots are connected.

    Each turn merges every node into the neighbour, itself included, that comes first in an order
    drawn anew by hashing, and keeps the edges between the merged nodes (Boegeholz, Brand and
    Todor, 2019). A constant share of the nodes vanishes per turn whatever the shape of the graph,
    so long chains and hubs with very many neighbours are no special cases.
    """
    both = edges.filter("a <> b").select("a", "b").unionByName(edges.filter("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = staged(both.distinct(), "components")
    roots = None
    turn = 0
    while not left.isEmpty():
        turn += 1
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("h"), F.col(c).alias("node"))
        first = staged(
            left.groupBy("a").agg(F.least(F.min(rank("b")), F.min(rank("a"))).alias("m")).select("a", F.col("m.node").alias("to")),
            "components",
        )
        merged = (
            left.join(first, "a")
            .select(F.col("to").alias("x"), F.col("b").alias("a"))
            .join(first, "a")
            .select(F.col("x").alias("a"), F.col("to").alias("b"))
        )
        left = staged(merged.filter("a <> b").distinct(), "components")
        if roots is None:
            roots = first.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            step = first.withColumnRenamed("a", "root")
            roots = staged(
                roots.join(step, "root", "left").select("node", F.coalesce("to", "root").alias("root")), "components"
            )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0) if roots is None else roots
