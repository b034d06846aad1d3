"""Renyi orders and the conversion from a Renyi-DP curve to (epsilon, delta).

The standard grid has 226 orders: 2 to 20 by 0.5, 20 to 40 by 0.2, 40 to 75 by 0.5, then 20
log-spaced values from 75 to 200. Tables carry an ``order_idx`` into it; joins use that index,
never the floating-point order.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def standard_orders() -> list[float]:
    grid = np.concatenate(
        (
            np.arange(2, 20, 0.5),
            np.arange(20, 40, 0.2),
            np.arange(40, 75, 0.5),
            np.logspace(np.log10(75), np.log10(200), 20),
        )
    )
    return [float(a) for a in grid]


def integer_orders(lo: int = 2, hi: int = 511) -> list[float]:
    """Integer orders lo..hi, as used for the sampled Gaussian mechanism."""
    return [float(a) for a in range(lo, hi + 1)]


def orders_frame(spark: SparkSession, orders: list[float] | None = None) -> DataFrame:
    """A small (order_idx, rdp_order) table; its size is the length of the grid."""
    grid = standard_orders() if orders is None else orders
    schema = T.StructType([T.StructField("order_idx", T.IntegerType(), False), T.StructField("rdp_order", T.DoubleType(), False)])
    return spark.createDataFrame([(i, a) for i, a in enumerate(grid)], schema)


def epsilon_at_order(total_rdp: Column, order: Column, delta: float) -> Column:
    """epsilon = RDP + ln(1/delta)/(order - 1); an infinite cost stays infinite."""
    return total_rdp + F.lit(math.log(1.0 / delta)) / (order - F.lit(1.0))


def best_epsilon(df: DataFrame, group_cols: list[str], delta: float, rdp_col: str = "rdp") -> DataFrame:
    """Per group, the least epsilon over orders and the order that gives it.

    ``df`` holds one row per group and order with columns order_idx, rdp_order and ``rdp_col``
    (the composed cost). Ties go to the lowest order_idx. When every order is infinite,
    epsilon is +Infinity and the order is NULL.
    """
    eps = epsilon_at_order(F.col(rdp_col), F.col("rdp_order"), delta)
    best = F.min(F.struct(eps.alias("eps"), F.col("order_idx").alias("idx"), F.col("rdp_order").alias("order")))
    out = df.groupBy(*group_cols).agg(best.alias("b"))
    finite = F.col("b.eps") < F.lit(float("inf"))
    return out.select(
        *group_cols,
        F.col("b.eps").alias("epsilon"),
        F.when(finite, F.col("b.order")).alias("best_order"),
    )


def best_epsilon_py(orders: list[float], rdp: list[float], delta: float) -> tuple[float, float | None]:
    """Driver-side version for a single small curve (used by calibration searches and tests)."""
    best = (math.inf, None)
    for a, r in zip(orders, rdp):
        e = r + math.log(1.0 / delta) / (a - 1.0)
        if e < best[0]:
            best = (e, a)
    return best
