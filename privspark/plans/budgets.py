"""What a privacy budget buys: how many queries an ensemble can answer, and what caution saves."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from privspark.functions import noise
from privspark.functions.orders import best_epsilon, epsilon_at_order, standard_orders
from privspark.operators import accounting
from privspark.plans import ensemble
from privspark.session import fresh_output_dir

TARGETS = (1.0, 4.0, 8.0)
#: Ranges of query ids per ensemble whose costs are summed before single queries are looked at.
RANGES = 1024


def confident_gnmax_epsilon(
    spark: SparkSession,
    root: str,
    sigma: float = ensemble.GNMAX_SIGMA,
    sigma_t: float = ensemble.THRESHOLD_SIGMA,
    seed: str | None = None,
) -> DataFrame:
    """Epsilon of answering only queries whose noisy top count passes 0.6 of the teachers.

    The check is charged for every query, the noisy maximum for answered ones. Costs depend on a
    query only through its sorted histogram, so queries are counted per histogram first.
    """
    seed = seed or noise.fresh_seed()
    preds = ensemble.predictions(spark, root)
    tau = F.lit(ensemble.THRESHOLD_FRACTION) * F.col("nb_teachers")
    hist = ensemble.histograms(preds).join(ensemble.ensemble_sizes(preds), "ensemble_id")
    passes = F.array_max("votes") + noise.gaussian(seed, "threshold", sigma_t, "ensemble_id", "query_id") > tau
    shapes = hist.groupBy("ensemble_id", "nb_teachers", F.sort_array("votes", asc=False).alias("votes")).agg(
        F.count(F.lit(1)).alias("asked"), F.count_if(passes).alias("answered")
    )
    _, check = accounting.threshold_logq(F.col("votes")[0].cast("long"), tau, sigma_t)
    shapes = accounting.with_gnmax_logq(shapes.withColumn("check", check), F.col("votes"), sigma, "logq")
    costs = accounting.with_orders(shapes.select("ensemble_id", "asked", "answered", "check", "logq"))
    costs = accounting.with_gnmax_rdp(costs, F.col("check"), sigma_t * math.sqrt(2.0), "rdp_order", "check_cost")
    costs = accounting.with_gnmax_rdp(costs, F.col("logq"), sigma, "rdp_order", "answer_cost")
    curve = costs.groupBy("ensemble_id", "order_idx").agg(
        F.max("rdp_order").alias("rdp_order"),
        F.sum(F.col("check_cost") * F.col("asked") + F.col("answer_cost") * F.col("answered")).alias("rdp"),
        F.sum("asked").alias("queries"),
        F.sum("answered").alias("answered"),
    )
    counts = curve.where(F.col("order_idx") == 0).select("ensemble_id", "queries", "answered")
    best = best_epsilon(curve, ["ensemble_id"], ensemble.DELTA)
    return counts.join(best, "ensemble_id").select("ensemble_id", "queries", "answered", "epsilon", F.col("best_order").alias("optimal_order"))


def running_epsilon(costs: DataFrame, keys: list[str], step: str, delta: float) -> DataFrame:
    """Epsilon after each ``step``: per order the costs so far (and ``before``), at the best order."""
    window = Window.partitionBy(*keys, "order_idx").orderBy(step).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spent = F.sum("cost").over(window) + F.col("before")
    spent = costs.select(*keys, step, "order_idx", "rdp_order", spent.alias("spent"))
    return spent.groupBy(*keys, step).agg(F.min(epsilon_at_order(F.col("spent"), F.col("rdp_order"), delta)).alias("epsilon"))


def student_query_budget(
    spark: SparkSession, root: str, targets: tuple[float, ...] = TARGETS, sigma: float = ensemble.GNMAX_SIGMA, delta: float = ensemble.DELTA
) -> DataFrame:
    """How many queries, in ascending order of id, each ensemble can answer within each target epsilon.

    Epsilon grows with every answer. Costs are first summed per range of query ids; only the range
    in which a target is passed is then followed query by query.
    """
    keys = ["ensemble_id", "range"]
    hist = accounting.with_gnmax_logq(ensemble.histograms(ensemble.predictions(spark, root)), F.col("votes"), sigma, "logq")
    path = f"{fresh_output_dir(spark, 'student_query_budget')}/queries"
    hist.select("ensemble_id", "query_id", "logq").write.parquet(path)
    queries = spark.read.schema("ensemble_id long, query_id long, logq double").parquet(path)
    ends = queries.groupBy("ensemble_id").agg(
        F.min("query_id").alias("low"), F.max("query_id").alias("high"), F.count(F.lit(1)).alias("queries")
    )
    width = F.floor((F.col("high") - F.col("low")) / RANGES) + 1
    queries = queries.join(ends, "ensemble_id").withColumn("range", F.floor((F.col("query_id") - F.col("low")) / width))
    queries = queries.select(*keys, "query_id", "logq")

    def costed(rows: DataFrame) -> DataFrame:
        return accounting.with_gnmax_rdp(accounting.with_orders(rows), F.col("logq"), sigma, "rdp_order", "cost")

    alike = queries.groupBy(*keys, "logq").agg(F.count(F.lit(1)).alias("n"))
    sums = costed(alike).groupBy(*keys, "order_idx").agg(F.max("rdp_order").alias("rdp_order"), F.sum(F.col("cost") * F.col("n")).alias("cost"))
    earlier = Window.partitionBy("ensemble_id", "order_idx").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("cost").over(earlier), F.lit(0.0)))
    sizes = queries.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max("query_id").alias("query_id"))
    so_far = F.sum("n").over(Window.partitionBy("ensemble_id").orderBy("range"))
    after = running_epsilon(sums.withColumn("before", F.lit(0.0)), ["ensemble_id"], "range", delta)
    after = after.join(sizes.withColumn("answered", so_far), keys)

    wanted = F.explode(F.array(*[F.lit(float(t)) for t in targets])).alias("target_epsilon")
    passed = after.select("*", wanted).where(F.col("epsilon") > F.col("target_epsilon"))
    passed = passed.groupBy("ensemble_id", "target_epsilon").agg(F.min("range").alias("range")).select(*keys).distinct()
    single = costed(queries.join(passed, keys)).join(sums.select(*keys, "order_idx", "before"), [*keys, "order_idx"])
    place = F.row_number().over(Window.partitionBy(*keys).orderBy("query_id"))
    single = running_epsilon(single, keys, "query_id", delta).withColumn("place", place)
    full = after.select(*keys, (F.col("answered") - F.col("n")).alias("answered_before"))
    single = single.join(full, keys).withColumn("answered", F.col("answered_before") + F.col("place"))

    columns = ["ensemble_id", "answered", "query_id", "epsilon"]
    reached = after.select(*columns).unionByName(single.select(*columns)).select("*", wanted).where(F.col("epsilon") <= F.col("target_epsilon"))
    last = reached.groupBy("ensemble_id", "target_epsilon").agg(F.max(F.struct("answered", "query_id", "epsilon")).alias("last"))
    unasked = math.log(1.0 / delta) / (max(standard_orders()) - 1.0)
    return ends.select("ensemble_id", "queries", wanted).join(last, ["ensemble_id", "target_epsilon"], "left").select(
        "ensemble_id",
        "target_epsilon",
        "queries",
        F.coalesce("last.answered", F.lit(0)).cast("long").alias("answered"),
        F.col("last.query_id").alias("last_query_id"),
        F.coalesce("last.epsilon", F.lit(unasked)).alias("epsilon"),
    )
