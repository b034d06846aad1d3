"""Differentially private releases over the monthly labour survey.

Hours are stored in tenths and wages in cents. Every noisy job takes a ``seed``; leaving it out
draws a fresh secret seed, which is what a real release must do.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from privspark.functions import noise
from privspark.operators import dp, local_dp
from privspark.session import fresh_output_dir
from privspark.sources.tables import read_table

HOURS_BUCKETS = 990
COARSE_BUCKETS = 99
WAGE_CAPS = (50, 100, 200, 250)
WAGE_CLIP = 230.0
# Public province codes and survey months of the released province-by-month table.
PROVINCES = (10, 11, 12, 13, 24, 35, 46, 47, 48, 59)
MONTHS = tuple(range(1, 13))
OCCUPATION_SLOTS = 44
QUARTILES = (0.25, 0.5, 0.75)


def survey(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "labour_survey")


def wage_private_mean(spark: SparkSession, root: str, epsilon: float = 20.0, seed: str | None = None) -> DataFrame:
    """Four noisy counts of hourly wages above caps and a noisy clipped mean, epsilon split in five."""
    dp.check_epsilon(epsilon)
    seed = seed or noise.fresh_seed()
    wage = F.col("hrlyearn") / F.lit(100.0)
    df = survey(spark, root).select("hrlyearn")
    return dp.threshold_and_mean(df, wage, WAGE_CAPS, WAGE_CLIP, epsilon / (len(WAGE_CAPS) + 1), seed)


def hours_cumulative(spark: SparkSession, root: str) -> DataFrame:
    """Exact 990-bucket cumulative count of hours (in tenths): bucket i counts values < i."""
    return dp.cumulative_counts(survey(spark, root).select("atothrs"), F.col("atothrs"), HOURS_BUCKETS)


def hours_cdf_releases(
    spark: SparkSession, root: str, epsilon: float = 1.0, seed: str | None = None, report_dir: str | None = None
) -> DataFrame:
    """The cumulative hours count released with Laplace and with Gaussian noise.

    Sensitivity is the bucket count (one person moves every bucket by at most one). The
    Gaussian release uses delta = 0.9/N^2 for N survey rows. Each release's total absolute
    error against the exact counts is written as a JSON report next to the release.
    """
    seed = seed or noise.fresh_seed()
    n_rows = survey(spark, root).count()
    delta = 0.9 / max(n_rows, 1) ** 2
    lap_scale = dp.laplace_scale(HOURS_BUCKETS, epsilon)
    sd = dp.gaussian_sd(HOURS_BUCKETS, epsilon, delta)
    exact = hours_cumulative(spark, root).persist()
    release = exact.select(
        F.col("bucket").cast("int"),
        (F.col("n") + noise.laplace(seed, "lap", lap_scale, "bucket")).alias("laplace_count"),
        (F.col("n") + noise.gaussian(seed, "gauss", sd, "bucket")).alias("gaussian_count"),
    )
    errors = dp.release_error(exact, release, "bucket", "n", ["laplace_count", "gaussian_count"])
    path = report_dir or fresh_output_dir(spark, "hours_cdf_releases")
    release.write.mode("errorifexists").parquet(f"{path}/release")
    report = {
        r["release"]: {"total_abs_error": r["total_abs_error"], "mean_abs_error": r["mean_abs_error"]} for r in errors.collect()
    }
    report.update({"epsilon": epsilon, "delta": delta, "laplace_scale": lap_scale, "gaussian_sd": sd})
    spark.createDataFrame([(json.dumps(report),)], "value string").write.mode("errorifexists").text(f"{path}/error_report")
    exact.unpersist()
    return spark.read.parquet(f"{path}/release")


def hours_rdp_release(
    spark: SparkSession, root: str, alpha: float = 5.0, epsilon_bar: float = 0.001, delta: float = 1e-5, seed: str | None = None
) -> DataFrame:
    """The cumulative hours count under (alpha, epsilon_bar)-Renyi DP, with its (epsilon, delta).

    The L2 sensitivity of the 990 counts is sqrt(990).
    """
    seed = seed or noise.fresh_seed()
    sd = dp.rdp_gaussian_sd(math.sqrt(HOURS_BUCKETS), alpha, epsilon_bar)
    eps = dp.rdp_to_dp(alpha, epsilon_bar, delta)
    return hours_cumulative(spark, root).select(
        F.col("bucket").cast("int"),
        (F.col("n") + noise.gaussian(seed, "rdp", sd, "bucket")).alias("noisy_count"),
        F.lit(sd).alias("noise_sd"),
        F.lit(eps).alias("epsilon"),
        F.lit(delta).alias("delta"),
    )


def hours_release_error(
    spark: SparkSession, root: str, epsilon: float = 1.0, alpha: float = 5.0, epsilon_bar: float = 0.001, seed: str | None = None
) -> DataFrame:
    """Total and mean absolute error of the Laplace, Gaussian and Renyi-DP releases of the hours count.

    Only for choosing a mechanism: errors against the exact counts are not private themselves.
    """
    seed = seed or noise.fresh_seed()
    n_rows = survey(spark, root).count()
    scale = dp.laplace_scale(HOURS_BUCKETS, epsilon)
    sd = dp.gaussian_sd(HOURS_BUCKETS, epsilon, 0.9 / max(n_rows, 1) ** 2)
    rdp_sd = dp.rdp_gaussian_sd(math.sqrt(HOURS_BUCKETS), alpha, epsilon_bar)
    errors = {
        "laplace": noise.laplace(seed, "lap", scale, "bucket"),
        "gaussian": noise.gaussian(seed, "gauss", sd, "bucket"),
        "rdp_gaussian": noise.gaussian(seed, "rdp", rdp_sd, "bucket"),
    }
    exact = hours_cumulative(spark, root).select("bucket", F.col("n").alias("exact"))
    noisy = exact.select("bucket", *[(F.col("exact") + e).alias(name) for name, e in errors.items()])
    return dp.release_error(exact, noisy, "bucket", "exact", list(errors)).select(
        "release", F.col("total_abs_error").alias("total_error"), F.col("mean_abs_error").alias("mean_error")
    )


def coarse_cumulative_counts(spark: SparkSession, root: str) -> DataFrame:
    """Exact 99-bucket cumulative count of whole hours: bucket i counts floor(tenths/10) < i."""
    hours = F.floor(F.col("atothrs") / F.lit(10))
    out = dp.cumulative_counts(survey(spark, root).select("atothrs"), hours, COARSE_BUCKETS)
    return out.select(F.col("bucket").cast("int"), "n")


COARSE_CUMULATIVE_COUNTS_SQL = """
WITH h AS (SELECT floor(atothrs / 10) AS h FROM labour_survey WHERE atothrs IS NOT NULL)
SELECT b::INT AS bucket, (SELECT count(*) FROM h WHERE h.h < b)::BIGINT AS n FROM range(0, 99) t(b)
"""


def dp_group_counts(spark: SparkSession, root: str, epsilon: float = 1.0, seed: str | None = None) -> DataFrame:
    """Laplace-noised respondent counts for every public (province, month) cell."""
    seed = seed or noise.fresh_seed()
    domain = dp.public_domain(spark, ["prov", "survmnth"], [PROVINCES, MONTHS])
    df = survey(spark, root).select("prov", "survmnth")
    return dp.laplace_counts(df, domain, ["prov", "survmnth"], epsilon, seed)


def occupation_ldp_survey(spark: SparkSession, root: str, alpha: float = 0.05, seed: str | None = None) -> DataFrame:
    """Simulate unary randomized response of every respondent's occupation and decode it.

    Each row is a respondent; exact copies are numbered so every copy draws its own bits
    (rows are first grouped by record and value, which partially aggregates, then expanded).
    Each bit flips when a keyed uniform falls below alpha; nine uniforms come from one SHA-512
    digest. Bits, sums and exact counts all come out of one wide aggregation.
    """
    seed = seed or noise.fresh_seed()
    value = F.coalesce(F.col("noc_43"), F.lit(0))
    copies = survey(spark, root).groupBy("rec_num", value.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    resp = copies.select("rec_num", "v", F.explode(F.sequence(F.lit(1), F.col("c").cast("int"))).alias("copy"))
    # one digest per nine slots, projected once per respondent before the aggregation
    per = noise.UNIFORMS_PER_BLOCK
    blocks = [f"h{b}" for b in range((OCCUPATION_SLOTS + per - 1) // per)]
    resp = resp.select("v", *[noise.hash_block(seed, f"ldp{b}", "rec_num", "copy").alias(h) for b, h in enumerate(blocks)])

    def bit(s: int):
        u = noise.uniform_from_block(F.col(blocks[s // per]), s % per)
        return ((F.col("v") == s) != (u < F.lit(float(alpha)))).cast("int")

    aggs = [F.count(F.lit(1)).alias("n")]
    for s in range(OCCUPATION_SLOTS):
        aggs += [F.sum(bit(s)).alias(f"b{s}"), F.count_if(F.col("v") == s).alias(f"e{s}")]
    wide = resp.agg(*aggs)
    slots = F.array(
        *[F.struct(F.lit(s).alias("slot"), F.col(f"e{s}").cast("long").alias("exact"), F.col(f"b{s}").alias("bits")) for s in range(OCCUPATION_SLOTS)]
    )
    out = wide.select("n", F.inline(slots))
    est = local_dp.unbiased_estimate(F.coalesce(F.col("bits"), F.lit(0)).cast("double"), F.col("n").cast("double"), F.lit(float(alpha)))
    return out.select(F.col("slot").cast("int"), "exact", est.alias("estimate")).withColumn(
        "error", F.col("estimate") - F.col("exact")
    )


def hours_private_quartiles(spark: SparkSession, root: str, epsilon: float = 1.0, seed: str | None = None) -> DataFrame:
    """Quartiles of weekly hours worked (in tenths), epsilon-DP together.

    Each quartile takes a third of epsilon and is drawn by the exponential mechanism: a value's
    score is the number of rows by which it misses the quartile, which one row changes by at most
    max(q, 1 - q). The draw adds Gumbel noise to the scores of all 991 values and takes the best.
    Sorting the three draws costs no privacy.
    """
    dp.check_epsilon(epsilon)
    seed = seed or noise.fresh_seed()
    hours = F.greatest(F.least("atothrs", F.lit(HOURS_BUCKETS)), F.lit(0)).cast("long").alias("v")
    counts = survey(spark, root).where(F.col("atothrs").isNotNull()).groupBy(hours).agg(F.count(F.lit(1)).alias("n"))
    domain = spark.range(HOURS_BUCKETS + 1).withColumnRenamed("id", "v")
    # windows over the fixed domain of 991 values
    upto = F.sum("n").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = domain.join(counts, "v", "left").fillna(0, ["n"]).select("v", "n", upto.alias("upto"), F.sum("n").over(Window.partitionBy()).alias("total"))

    quartile = F.explode(F.array(*[F.lit(q) for q in QUARTILES])).alias("q")
    scored = ranked.select("*", quartile).withColumn("rank", F.col("q") * F.col("total"))
    missed = F.greatest(F.col("upto") - F.col("n") - F.col("rank"), F.col("rank") - F.col("upto"), F.lit(0.0))
    gumbel = -F.log(-F.log(noise.uniform(seed, "quartile", "q", "v")))
    sensitivity = F.greatest("q", 1.0 - F.col("q"))
    score = gumbel - missed * F.lit(epsilon / len(QUARTILES)) / (2.0 * sensitivity)
    drawn = scored.groupBy("q").agg(F.max_by("v", score).alias("v")).agg(F.sort_array(F.collect_list("v")).alias("values"))
    rows = F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in QUARTILES]).alias("quartile"), F.col("values").alias("atothrs")))
    return drawn.select(rows).select("quartile", F.col("atothrs").cast("int").alias("atothrs"), F.lit(float(epsilon)).alias("epsilon"))
