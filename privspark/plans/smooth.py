"""Smooth-sensitivity jobs: local sensitivities, smooth sensitivity, epsilon including the cost
of publishing it, and calibration of the vote noise to a target epsilon.
"""

from __future__ import annotations

import math
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privspark.functions.orders import standard_orders
from privspark.operators import accounting, smooth
from privspark.plans import ensemble

SIGMA = ensemble.GNMAX_SIGMA
DELTA = 1e-5
TARGETS = (1.0, 4.0, 8.0)
#: Noise levels per ensemble and target whose epsilon is worked out exactly in one job.
EXACT_AT_ONCE = 4


def _shapes(spark: SparkSession, root: str, hist: DataFrame | None = None) -> DataFrame:
    preds = ensemble.predictions(spark, root)
    h = hist if hist is not None else ensemble.histograms(preds)
    sizes = ensemble.ensemble_sizes(preds).select("ensemble_id", F.col("nb_teachers").alias("teachers"))
    return accounting.distinct_histograms(h, ["ensemble_id"]).join(sizes, "ensemble_id")


def gnmax_local_sensitivity(spark: SparkSession, root: str, sigma: float = SIGMA) -> DataFrame:
    """Per ensemble, order and distance d, the local sensitivity of the summed GNMax cost."""
    ls = smooth.gnmax_local_sensitivity(_shapes(spark, root), sigma)
    return ls.select("ensemble_id", "order_idx", "rdp_order", "distance", "ls")


def threshold_local_sensitivity(spark: SparkSession, root: str, sigma_t: float = ensemble.THRESHOLD_SIGMA) -> DataFrame:
    """Per ensemble, order and distance, the local sensitivity of the summed threshold-check cost.

    c(v) is the per-query cost at top count v in 0..T; s(v) its largest step to a neighbour;
    a query with top count n* has LS(d) = max(s(n*+d), s(n*-d)) for d < max(n*, T-n*), else 0.
    The c(v) table has T+1 rows per ensemble and order; lag/lead run within that.
    """
    preds = ensemble.predictions(spark, root)
    sizes = ensemble.ensemble_sizes(preds).withColumn("tau", F.lit(ensemble.THRESHOLD_FRACTION) * F.col("nb_teachers"))
    hist = ensemble.histograms(preds)
    tops = hist.groupBy("ensemble_id", F.array_max("votes").cast("long").alias("top")).agg(F.count(F.lit(1)).alias("mult"))
    sig = sigma_t * math.sqrt(2.0)
    values = sizes.select("ensemble_id", "tau", "nb_teachers", F.explode(F.sequence(F.lit(0).cast("long"), F.col("nb_teachers"))).alias("v"))
    _, logq = accounting.threshold_logq(F.col("v"), F.col("tau"), sigma_t)
    costs = accounting.with_gnmax_rdp(accounting.with_orders(values.withColumn("logq", logq)), F.col("logq"), sig, "rdp_order", "c")
    from pyspark.sql import Window

    w = Window.partitionBy("ensemble_id", "order_idx").orderBy("v")
    steps = costs.withColumn("s", F.greatest(F.abs(F.col("c") - F.lag("c").over(w)), F.abs(F.lead("c").over(w) - F.col("c"))))
    steps = steps.select("ensemble_id", "order_idx", "rdp_order", "v", F.coalesce("s", F.lit(0.0)).alias("s"))
    per_top = tops.join(sizes.select("ensemble_id", "nb_teachers"), "ensemble_id")
    dists = per_top.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("nb_teachers") - 1)).alias("distance"))
    dists = accounting.with_orders(dists).withColumn("vu", F.col("top") + F.col("distance")).withColumn("vd", F.col("top") - F.col("distance"))
    up = steps.select("ensemble_id", "order_idx", F.col("v").alias("vu"), F.col("s").alias("su"))
    down = steps.select("ensemble_id", "order_idx", F.col("v").alias("vd"), F.col("s").alias("sd"))
    j = dists.join(up, ["ensemble_id", "order_idx", "vu"], "left").join(down, ["ensemble_id", "order_idx", "vd"], "left")
    within = F.col("distance") < F.greatest(F.col("top"), F.col("nb_teachers") - F.col("top"))
    ls = F.when(within, F.coalesce(F.greatest("su", "sd"), F.lit(0.0))).otherwise(F.lit(0.0))
    out = j.groupBy("ensemble_id", "order_idx", "distance").agg(F.max("rdp_order").alias("rdp_order"), F.sum(ls * F.col("mult")).alias("ls"))
    return out.select("ensemble_id", F.col("order_idx").cast("int"), "rdp_order", F.col("distance").cast("int"), "ls")


def smooth_sensitivity(spark: SparkSession, root: str, sigma: float = SIGMA) -> DataFrame:
    """Per ensemble and order: beta = 0.49/order and max_d exp(-beta d) * LS(d)."""
    found = smooth.smooth_sensitivity(smooth.gnmax_local_sensitivity(_shapes(spark, root), sigma))
    return found.select("ensemble_id", "order_idx", "rdp_order", "beta", "smooth_sensitivity")


def epsilon_with_release_cost(spark: SparkSession, root: str, sigma: float = SIGMA) -> DataFrame:
    """GNMax epsilon of each ensemble including the cost of publishing its data-dependent value."""
    shapes = _shapes(spark, root)
    levels = shapes.select("ensemble_id").distinct().withColumn("sigma", F.lit(float(sigma)))
    return smooth.release_epsilons(shapes, levels, DELTA)


def data_independent_epsilon(queries: int, sigma: float, delta: float = DELTA) -> float:
    orders = np.array(standard_orders())
    return float(np.min(queries * orders / sigma**2 + math.log(1 / delta) / (orders - 1)))


def data_independent_sigma(queries: int, target: float, delta: float = DELTA) -> float:
    """Smallest sigma (to 0.01) whose data-independent epsilon is at most ``target``."""
    lo, hi = 1, 100
    while data_independent_epsilon(queries, hi / 100, delta) > target:
        hi *= 2
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if data_independent_epsilon(queries, mid / 100, delta) <= target:
            hi = mid
        else:
            lo = mid
    return hi / 100


def calibrate_sigma_of(
    spark: SparkSession, root: str, hist: DataFrame, targets=TARGETS, low: float = 5.0, high: float = math.inf, probes: int = 12
) -> DataFrame:
    """Per ensemble and target: the smallest noise level in [low, high] (to 0.01) that meets the target.

    The release cost is included. It can fall and rise again with the noise, so a first pass
    looks at the levels of the noise sweep for every ensemble. Each further pass looks at ``probes``
    levels between the bounds of each ensemble and target and narrows the bounds, so
    the number of passes depends on the resolution only. The upper bound always meets its target: first by the data-independent cost,
    which needs no release. All targets use all levels seen, so a larger target never gets a larger
    sigma. A target that even ``high`` misses has no sigma.

    Most levels clearly miss or meet their targets, so each is worked out only as far as the targets
    need. A job does the next step of every ensemble, wherever its search is.
    """
    shapes = _shapes(spark, root, hist).persist()
    queries = {r["ensemble_id"]: r["n"] for r in shapes.groupBy("ensemble_id").agg(F.sum("mult").alias("n")).collect()}
    seen: dict[int, dict[int, smooth.Level]] = {e: {} for e in queries}
    first, last = round(100 * low), 100 * high
    for (e, n), target in product(queries.items(), targets):
        enough = max(round(100 * data_independent_sigma(n, target)), first)
        if enough <= last:
            seen[e][enough] = smooth.Level(data_independent_epsilon(n, enough / 100))

    def bounds(e: int, target: float) -> tuple[int, int]:
        """Levels below and at the smallest one known to meet the target."""
        meets = min((s for s, level in seen[e].items() if level.high <= target), default=last + 1)
        return max((s for s in seen[e] if s < meets), default=first - 1), meets

    def between(e: int, target: float) -> set[int]:
        below, meets = bounds(e, target)
        steps = np.linspace(below, meets, probes + 2)[1:-1].round().astype(int).tolist()
        return {s for s in steps if below < s < meets}

    def undecided(e: int) -> set[int]:
        """Levels that may meet a target though no smaller one is known to: all for a rough look, or the smallest few."""
        out = set()
        for target in targets:
            meets = bounds(e, target)[1]
            unsure = sorted(s for s, level in seen[e].items() if s < meets and level.low <= target)
            out |= {s for s in unsure if seen[e][s].step()[0] != 1} or set(unsure[:EXACT_AT_ONCE])
        return out

    def next_levels(e: int) -> set[int]:
        if found := undecided(e):
            return found
        if found := set().union(*(between(e, t) for t in targets)):
            seen[e] |= {s: smooth.Level() for s in found}
            return found
        chosen = {bounds(e, t)[1] for t in targets} & set(seen[e])
        return {s for s in chosen if seen[e][s].low < seen[e][s].high}

    swept = [round(100 * s) for s in ensemble.sigma_grid()]
    for e in queries:
        seen[e] |= {s: smooth.Level() for s in swept if first <= s < bounds(e, min(targets))[1]}
    while steps := {(e, s): seen[e][s].step() for e in queries for s in sorted(next_levels(e))}:
        rows = [(e, s / 100, *step) for (e, s), step in steps.items()]
        levels = spark.createDataFrame(rows, "ensemble_id long, sigma double, every int, first int, last int")
        for r in smooth.release_bounds(shapes, levels, DELTA).collect():
            key = r["ensemble_id"], round(100 * r["sigma"])
            seen[key[0]][key[1]].learn(*steps[key], r["first"], np.array(r["curve"]), r["independent"])
    shapes.unpersist()
    out = []
    for e, target in product(sorted(queries), sorted(targets)):
        sigma = bounds(e, target)[1]
        level = seen[e].get(sigma)
        method = level and ("data_dependent" if level.high < level.independent else "data_independent")
        out.append((e, float(target), level and sigma / 100, level and level.high, method))
    return spark.createDataFrame(out, "ensemble_id long, target_eps double, sigma double, achieved_eps double, method string")


def calibrate_sigma(spark: SparkSession, root: str) -> DataFrame:
    """Noise level per ensemble for target epsilon 1, 4 and 8, release cost included."""
    hist = ensemble.histograms(ensemble.predictions(spark, root))
    return calibrate_sigma_of(spark, root, hist)
