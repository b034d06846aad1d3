"""Central differential privacy: noisy counts, means and cumulative distributions.

Exact statistics are computed with ordinary partially-aggregated Spark aggregations; noise is a
keyed column (see ``privspark.functions.noise``) added to the small released table. Released
keys always come from a public domain supplied by the caller, never from the data, so the
shape of the output reveals nothing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from privspark.functions import noise


def check_epsilon(epsilon: float) -> None:
    if not (epsilon > 0 and math.isfinite(epsilon)):
        raise ValueError("epsilon must be a positive finite number")


def laplace_scale(sensitivity: float, epsilon: float) -> float:
    check_epsilon(epsilon)
    if sensitivity < 0:
        raise ValueError("sensitivity must be non-negative")
    return sensitivity / epsilon


def gaussian_sd(sensitivity: float, epsilon: float, delta: float) -> float:
    """Classical Gaussian calibration, proven only for epsilon <= 1 (use the RDP release above it)."""
    check_epsilon(epsilon)
    if epsilon > 1:
        raise ValueError("the classical Gaussian mechanism needs epsilon <= 1; use the Renyi release")
    if not 0 < delta < 1:
        raise ValueError("delta must be in (0, 1)")
    return math.sqrt(2.0 * sensitivity * math.log(1.25 / delta)) / epsilon


def rdp_gaussian_sd(l2_sensitivity: float, alpha: float, epsilon_bar: float) -> float:
    """Noise for (alpha, epsilon_bar)-Renyi DP: sigma^2 = sensitivity^2 * alpha / (2 epsilon_bar)."""
    if alpha <= 1 or epsilon_bar <= 0:
        raise ValueError("need alpha > 1 and epsilon_bar > 0")
    return math.sqrt(l2_sensitivity**2 * alpha / (2.0 * epsilon_bar))


def rdp_to_dp(alpha: float, epsilon_bar: float, delta: float) -> float:
    """(alpha, epsilon_bar)-RDP implies (epsilon_bar + ln(1/delta)/(alpha-1), delta)-DP."""
    return epsilon_bar + math.log(1.0 / delta) / (alpha - 1.0)


def public_domain(spark: SparkSession, columns: Sequence[str], values: Sequence[Sequence[int]]) -> DataFrame:
    """The product of per-column public value lists (the released cells), as a small table."""
    import itertools

    rows = list(itertools.product(*values))
    schema = ", ".join(f"{c} int" for c in columns)
    return spark.createDataFrame(rows, schema)


def laplace_counts(
    df: DataFrame, domain: DataFrame, keys: Sequence[str], epsilon: float, seed: str, sensitivity: float = 1.0, tag: str = "count"
) -> DataFrame:
    """Noisy row count for every cell of the public domain, empty cells included.

    The data is aggregated first (one partial aggregation, at most one row per cell per
    partition), then joined to the domain, whose size the caller fixes.
    """
    scale = laplace_scale(sensitivity, epsilon)
    exact = df.join(F.broadcast(domain), list(keys), "left_semi").groupBy(*keys).agg(F.count(F.lit(1)).alias("exact"))
    cells = domain.join(exact, list(keys), "left")
    n = F.coalesce(F.col("exact"), F.lit(0)).cast("double")
    return cells.select(
        *keys,
        (n + noise.laplace(seed, tag, scale, *keys)).alias("noisy_count"),
        F.lit(float(scale)).alias("noise_scale"),
    )


def cumulative_counts(df: DataFrame, value: Column, buckets: int) -> DataFrame:
    """For i in 0..buckets-1, the rows whose non-NULL value is strictly below i.

    A histogram of min(floor(v) + 1, ...) over non-NULL values (at most ``buckets`` rows, since
    larger values never count) is joined to the bucket range and summed by a running window.
    The window runs over ``buckets`` rows only, never over the raw data.
    """
    spark = df.sparkSession
    v = value
    slot = F.greatest(F.floor(v).cast("long") + F.lit(1), F.lit(0))
    hist = (
        df.where(v.isNotNull())
        .select(slot.alias("slot"))
        .where(F.col("slot") <= buckets - 1)
        .groupBy("slot")
        .agg(F.count(F.lit(1)).alias("h"))
    )
    grid = spark.range(0, buckets).select(F.col("id").cast("int").alias("bucket"))
    joined = grid.join(F.broadcast(hist), grid.bucket == hist.slot, "left")
    w = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select("bucket", F.sum(F.coalesce(F.col("h"), F.lit(0))).over(w).cast("long").alias("n"))


def release_error(exact: DataFrame, noisy: DataFrame, key: str, exact_col: str, noisy_cols: Sequence[str]) -> DataFrame:
    """Total and mean absolute error of each noisy column against the exact values."""
    j = exact.join(noisy, key)
    aggs = []
    for c in noisy_cols:
        aggs += [F.sum(F.abs(F.col(c) - F.col(exact_col))).alias(f"{c}__total"), F.avg(F.abs(F.col(c) - F.col(exact_col))).alias(f"{c}__mean")]
    wide = j.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("release"), F.col(f"{c}__total").alias("total_abs_error"), F.col(f"{c}__mean").alias("mean_abs_error"))
        for c in noisy_cols
    ]
    return wide.select(F.inline(F.array(*rows)))


def threshold_and_mean(
    df: DataFrame, value: Column, caps: Sequence[float], clip_hi: float, epsilon_each: float, seed: str
) -> DataFrame:
    """Noisy counts above each cap (sensitivity 1) and a noisy clipped mean, in one aggregation.

    The mean is the clipped sum over n plus Laplace noise of scale clip_hi / (epsilon * n);
    with no rows it is 0 and carries no noise.
    """
    check_epsilon(epsilon_each)
    v = value
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.least(F.greatest(v, F.lit(0.0)), F.lit(float(clip_hi)))).alias("clipped_sum")]
    for cap in caps:
        aggs.append(F.count_if(v > F.lit(float(cap))).alias(f"above_{int(cap)}"))
    stats = df.where(v.isNotNull()).agg(*aggs)
    count_scale = 1.0 / epsilon_each
    entries = [
        F.struct(
            F.lit(f"count_above_{int(cap)}").alias("release"),
            (F.col(f"above_{int(cap)}").cast("double") + noise.laplace(seed, f"above_{int(cap)}", count_scale)).alias("value"),
            F.lit(float(epsilon_each)).alias("epsilon"),
            F.lit(float(count_scale)).alias("noise_scale"),
        )
        for cap in caps
    ]
    n = F.col("n").cast("double")
    mean_scale = F.when(n > 0, F.lit(float(clip_hi)) / (F.lit(float(epsilon_each)) * n)).otherwise(F.lit(0.0))
    mean = F.when(n > 0, F.col("clipped_sum") / n + noise.laplace(seed, "mean", mean_scale)).otherwise(F.lit(0.0))
    entries.append(
        F.struct(F.lit("mean_wage").alias("release"), mean.alias("value"), F.lit(float(epsilon_each)).alias("epsilon"), mean_scale.alias("noise_scale"))
    )
    return stats.select(F.inline(F.array(*entries)))


def dp_mean(
    df: DataFrame, value: Column, lo: float, hi: float, epsilon: float, seed: str, method: str = "sum_count"
) -> DataFrame:
    """Differentially private mean of ``value`` clipped to [lo, hi]; NULL values are left out.

    ``sum_count`` (default) splits epsilon between a noisy clipped sum (sensitivity
    max(|lo|, |hi|)) and a noisy count (sensitivity 1) and divides them. ``mean`` adds Laplace
    noise of scale (hi - lo) / (epsilon * n) to the clipped mean; it reveals n exactly, so use
    it only where the row count is public. An empty input gives 0.
    """
    check_epsilon(epsilon)
    if hi < lo:
        raise ValueError("need lo <= hi")
    clipped = F.least(F.greatest(value.cast("double"), F.lit(float(lo))), F.lit(float(hi)))
    stats = df.where(value.isNotNull()).agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum(clipped).alias("s"))
    n, s = F.col("n"), F.coalesce(F.col("s"), F.lit(0.0))
    if method == "sum_count":
        half = epsilon / 2.0
        noisy_s = s + noise.laplace(seed, "mean_sum", max(abs(lo), abs(hi)) / half)
        noisy_n = n + noise.laplace(seed, "mean_count", 1.0 / half)
        mean = F.when(noisy_n > 1.0, F.least(F.greatest(noisy_s / noisy_n, F.lit(float(lo))), F.lit(float(hi)))).otherwise(F.lit(0.0))
    elif method == "mean":
        scale = F.lit(float(hi - lo)) / (F.lit(float(epsilon)) * n)
        mean = F.when(n > 0, s / n + noise.laplace(seed, "mean", scale)).otherwise(F.lit(0.0))
    else:
        raise ValueError("method must be 'sum_count' or 'mean'")
    return stats.select(mean.alias("mean"), F.lit(float(epsilon)).alias("epsilon"))
