"""Renyi-DP accounting of noisy-max aggregation over vote histograms (Papernot et al. 2017, 2018).

The data-dependent bounds depend on a query only through its sorted histogram, so jobs group
queries by (ensemble, sorted votes) with a multiplicity before expanding by orders or noise
levels; a million queries with a hundred distinct histograms cost a hundred evaluations.
Costs are built-in column expressions in log space; only the GNMax error bound (nine normal
tails per histogram) runs as a vectorized pandas UDF over Arrow batches.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privspark.functions.normal import log_erfc_np, log_normal_sf
from privspark.functions.orders import standard_orders
from privspark.session import ship_package

LN2 = math.log(2.0)


def _lse_array(terms: Column) -> Column:
    """log(sum(exp(terms))) of a non-empty array, stable."""
    m = F.array_max(terms)
    shifted = F.zip_with(terms, F.array_repeat(m, F.size(terms)), lambda t, mm: F.exp(t - mm))
    s = F.aggregate(shifted, F.lit(0.0), lambda acc, t: acc + t)
    return F.when(m == float("-inf"), F.lit(float("-inf"))).otherwise(m + F.log(s))


def _lse2(a: Column, b: Column) -> Column:
    m = F.greatest(a, b)
    return F.when(m == float("-inf"), m).otherwise(m + F.log(F.exp(a - m) + F.exp(b - m)))


def _others(votes: Column) -> Column:
    """The counts of every class but one holder of the top count (the lowest index)."""
    win = F.array_position(votes, F.array_max(votes)) - 1
    pairs = F.zip_with(votes, F.array_repeat(win, F.size(votes)), lambda n, w: F.struct(n.alias("n"), w.alias("w")))
    kept = F.filter(pairs, lambda p, j: j != p["w"])
    return F.transform(kept, lambda p: p["n"])


def _lse_columns(terms: list[Column]) -> Column:
    """log(sum(exp(t))) over a fixed list of columns, stable."""
    m = F.greatest(*terms) if len(terms) > 1 else terms[0]
    total = terms[0] - m
    s = F.exp(total)
    for t in terms[1:]:
        s = s + F.exp(t - m)
    return F.when(m == float("-inf"), F.lit(float("-inf"))).otherwise(m + F.log(s))


def gnmax_logq_batch(votes: np.ndarray, sigma: np.ndarray, classes: int = 10) -> np.ndarray:
    """ln of the GNMax error bound for a batch of histograms (rows of ``votes``)."""
    v = -np.sort(-votes, axis=1)
    gaps = (v[:, :1] - v[:, 1:classes]).astype(np.float64) / (2.0 * sigma[:, None])
    terms = log_erfc_np(gaps.ravel()).reshape(gaps.shape) - LN2
    m = terms.max(axis=1)
    lse = m + np.log(np.exp(terms - m[:, None]).sum(axis=1))
    return np.minimum(lse, math.log(1.0 - 1.0 / classes))


def _gnmax_logq_kernel(votes: pd.Series, sigma: pd.Series) -> pd.Series:
    mat = np.stack(votes.to_numpy()).astype(np.float64)
    return pd.Series(gnmax_logq_batch(mat, sigma.to_numpy(dtype=np.float64)))


_UDFS: dict[str, object] = {}


def _gnmax_logq_udf():
    if "gnmax_logq" not in _UDFS:
        _UDFS["gnmax_logq"] = F.pandas_udf(_gnmax_logq_kernel, "double")
    return _UDFS["gnmax_logq"]


def with_gnmax_logq(df: DataFrame, votes: Column, sigma: Column | float, out: str, classes: int = 10) -> DataFrame:
    """Add ``out`` = ln of the bound on Pr[GNMax answer != plurality winner].

    ln(sum_j 0.5*erfc((n* - n_j) / (2 sigma))) over the classes other than one holder of the
    top count n*, capped at ln(1 - 1/m). The nine normal tails per row are a fixed numeric
    kernel, evaluated over whole Arrow batches with NumPy (a vectorized pandas UDF): as one
    generated-code expression they are too large for the JVM to compile efficiently.
    """
    if classes != 10:
        raise ValueError("vote histograms have 10 classes")
    s = sigma if isinstance(sigma, Column) else F.lit(float(sigma))
    ship_package(df.sparkSession)
    return df.withColumn(out, _gnmax_logq_udf()(votes, s.cast("double")))


def gnmax_rdp(logq: Column, sigma: Column | float, order: Column) -> Column:
    """Data-dependent Renyi cost at ``order`` of a Gaussian noisy max with this logq.

    Falls back to the data-independent cost order/sigma^2 whenever the conditions of the
    data-dependent bound do not hold; never exceeds it. ``logq`` should be a column reference:
    it appears many times in the formula (use ``with_gnmax_rdp`` to stage it).
    """
    s = sigma if isinstance(sigma, Column) else F.lit(float(sigma))
    a = order
    ind = a / (s * s)
    mu2 = s * F.sqrt(-logq)
    mu1 = mu2 + F.lit(1.0)
    e1 = mu1 / (s * s)
    e2 = mu2 / (s * s)
    log1mq = F.log1p(-F.exp(logq))
    cond = (
        (mu1 > a)
        & (mu2 > 1.0)
        & (-logq > e2)
        & (logq <= (mu2 - 1.0) * e2 - mu2 * (F.log1p(F.lit(1.0) / (mu1 - 1.0)) + F.log1p(F.lit(1.0) / (mu2 - 1.0))))
    )
    x = (logq + e2) * (F.lit(1.0) - F.lit(1.0) / mu2)
    big_a = (a - 1.0) * (log1mq - F.log(-F.expm1(x)))
    big_b = (a - 1.0) * (e1 - logq / (mu1 - 1.0))
    dep = _lse2(log1mq + big_a, logq + big_b) / (a - 1.0)
    cost = F.when(cond & dep.isNotNull(), F.least(ind, dep)).otherwise(ind)
    return F.when(logq == float("-inf"), F.lit(0.0)).otherwise(cost)


def with_gnmax_rdp(df: DataFrame, logq: Column, sigma: Column | float, order: str, out: str) -> DataFrame:
    """Add the GNMax cost as column ``out``, computing ``logq`` once into its own column first."""
    tmp = f"_{out}_logq"
    staged = df.withColumn(tmp, logq)
    return staged.withColumn(out, gnmax_rdp(F.col(tmp), sigma, F.col(order))).drop(tmp)


def threshold_logq(top: Column, threshold: Column, sigma_t: float) -> tuple[Column, Column]:
    """(ln Pr[top + N(sigma_t) > threshold], ln min(p, 1 - p)), both in log space."""
    z = (threshold - F.bround(top.cast("double"), 0)) / F.lit(float(sigma_t))
    logp = log_normal_sf(z)
    log1mp = log_normal_sf(-z)
    return logp, F.least(logp, log1mp)


def bround_half_even(c: Column) -> Column:
    return F.bround(c.cast("double"), 0)


def lnmax_logq(votes: Column, lam: float, classes: int = 10) -> Column:
    """ln of the bound on Pr[LNMax answer != plurality winner] for Laplace scale ``lam``."""
    ordered = F.sort_array(votes, asc=False)
    top = ordered[0].cast("double")
    terms = []
    for j in range(1, classes):
        g = (top - ordered[j].cast("double")) / F.lit(lam)
        terms.append(F.log(F.lit(2.0) + g) - F.lit(math.log(4.0)) - g)
    return F.least(_lse_columns(terms), F.lit(math.log(1.0 - 1.0 / classes)))


def pure_eps_rdp(logq: Column, pure_eps: float, order: Column) -> Column:
    """Renyi cost of a pure-epsilon mechanism at ``order``: the least of three bounds."""
    e = F.lit(float(pure_eps))
    a = order
    q = F.exp(logq)
    log1mq = F.log1p(-q)
    inner = log1mq + (a - 1.0) * (log1mq - F.log1p(-q * F.exp(e)))
    t = _lse2(inner, logq + e * (a - 1.0))
    t = F.when(q <= F.lit(1.0 / (math.exp(pure_eps) + 1.0)), t).otherwise(F.lit(float("inf")))
    return F.least(e * e * a / 2.0, t / (a - 1.0), e)


def with_orders(df: DataFrame, orders: list[float] | None = None) -> DataFrame:
    """Expand each row by the orders (226 standard ones by default), adding order_idx and rdp_order."""
    grid = standard_orders() if orders is None else orders
    entries = F.array(*[F.struct(F.lit(i).alias("order_idx"), F.lit(float(a)).alias("rdp_order")) for i, a in enumerate(grid)])
    return df.select("*", F.inline(entries))


def distinct_histograms(hist: DataFrame, keys: list[str]) -> DataFrame:
    """Sorted histograms with their multiplicity: accounting needs nothing else."""
    return hist.groupBy(*keys, F.sort_array("votes", asc=False).alias("votes")).agg(F.count(F.lit(1)).alias("mult"))
