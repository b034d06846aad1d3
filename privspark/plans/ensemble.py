"""Teacher-ensemble jobs: votes, labels, teacher scores and the privacy cost of answering.

Every job starts from the ensemble's predictions (one row per ensemble, teacher and query).
Vote histograms are one partially aggregated group-by on (ensemble, query); a query holds at
most one vote per teacher, so no group is larger than the ensemble.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from privspark.functions import noise
from privspark.functions.orders import best_epsilon, standard_orders
from privspark.operators import accounting, smooth, voting
from privspark.session import fresh_output_dir
from privspark.sources.tables import read_table

GNMAX_SIGMA = 40.0
THRESHOLD_SIGMA = 100.0
THRESHOLD_FRACTION = 0.6
LNMAX_SCALE = 20.0
DELTA = 1e-5
STUDENT_QUERIES = 1000


def predictions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "teacher_predictions")


def histograms(preds: DataFrame) -> DataFrame:
    """(ensemble_id, query_id, votes, voters) for every query with at least one prediction row.

    Labels, not probabilities, are hash-partitioned once by (ensemble, query); de-duplicating by (ensemble,
    teacher, query) and counting votes per query both reuse that partitioning, so the whole
    histogram costs one scan and one shuffle. A query has at most one row per teacher, so no
    partition key is hot. A teacher with NULL probabilities casts no vote, but its query still
    appears (with zero votes if no teacher voted).
    """
    label = F.when(F.col("probs").isNotNull(), voting.argmax(F.col("probs"))).alias("label")
    preds = preds.select("ensemble_id", "teacher_id", "query_id", label).repartition("ensemble_id", "query_id")
    labels = preds.dropDuplicates(["ensemble_id", "teacher_id", "query_id"])
    counts = [F.count_if(F.col("label") == j).cast("int") for j in range(voting.CLASSES)]
    return labels.groupBy("ensemble_id", "query_id").agg(F.array(*counts).alias("votes"), F.count("label").cast("long").alias("voters"))


def ensemble_sizes(preds: DataFrame) -> DataFrame:
    """Distinct teachers and the dataset of each ensemble."""
    return preds.groupBy("ensemble_id").agg(
        F.count_distinct("teacher_id").cast("long").alias("nb_teachers"), F.max("dataset").alias("dataset")
    )


def vote_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per ensemble and query, the votes for each of the 10 classes, zeros included."""
    return histograms(predictions(spark, root))


VOTE_HISTOGRAM_SQL = """
WITH p AS (SELECT DISTINCT ON (ensemble_id, teacher_id, query_id) * FROM teacher_predictions WHERE probs IS NOT NULL),
l AS (SELECT ensemble_id, query_id, (list_position(probs, list_max(probs)) - 1)::INT AS label FROM p),
q AS (SELECT DISTINCT ensemble_id, query_id FROM teacher_predictions),
c AS (SELECT q.ensemble_id, q.query_id, j, count(l.label) FILTER (WHERE l.label = j) AS n, count(l.label) AS voters
      FROM q CROSS JOIN range(10) t(j) LEFT JOIN l USING (ensemble_id, query_id) GROUP BY ALL)
SELECT ensemble_id, query_id, list(n::INT ORDER BY j) AS votes, max(voters)::BIGINT AS voters FROM c GROUP BY ALL
"""


def argmax_label(spark: SparkSession, root: str) -> DataFrame:
    """Each teacher's predicted class for each query."""
    return voting.teacher_labels(predictions(spark, root))


ARGMAX_LABEL_SQL = """
SELECT DISTINCT ensemble_id, teacher_id, query_id, (list_position(probs, list_max(probs)) - 1)::INT AS label
FROM teacher_predictions WHERE probs IS NOT NULL
"""


def plurality_label(spark: SparkSession, root: str) -> DataFrame:
    """Most-voted class per query without noise, its count and its lead over the runner-up."""
    hist = histograms(predictions(spark, root))
    label, top, gap = voting.plurality(F.col("votes"))
    return hist.select("ensemble_id", "query_id", label.alias("label"), top.alias("top_votes"), gap.alias("gap"))


PLURALITY_LABEL_SQL = (
    "WITH h AS ("
    + VOTE_HISTOGRAM_SQL
    + """)
SELECT ensemble_id, query_id, (list_position(votes, list_max(votes)) - 1)::INT AS label, list_max(votes)::BIGINT AS top_votes,
       (list_sort(votes, 'DESC')[1] - list_sort(votes, 'DESC')[2])::BIGINT AS gap
FROM h
"""
)


def noisy_max_label(spark: SparkSession, root: str, sigma: float = GNMAX_SIGMA, seed: str | None = None) -> DataFrame:
    """GNMax label per query: Gaussian noise on every class count, then the largest."""
    seed = seed or noise.fresh_seed()
    hist = histograms(predictions(spark, root))
    return hist.select(
        "ensemble_id",
        "query_id",
        voting.noisy_max(F.col("votes"), sigma, seed, "ensemble_id", "query_id").alias("label"),
        voting.argmax(F.col("votes")).alias("clean_label"),
    )


def true_labels(spark: SparkSession, root: str) -> DataFrame:
    ex = read_table(spark, root, "examples").select("example_id", "label").where(F.col("label").isNotNull())
    return ex.dropDuplicates(["example_id"])


def teacher_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Test accuracy of each teacher against the true labels of the query images."""
    labels = voting.teacher_labels(predictions(spark, root))
    truth = true_labels(spark, root).select(F.col("example_id").alias("query_id"), F.col("label").alias("truth"))
    scored = labels.join(truth, "query_id")
    out = scored.groupBy("ensemble_id", "teacher_id").agg(
        F.count(F.lit(1)).cast("long").alias("scored"), F.count_if(F.col("label") == F.col("truth")).cast("long").alias("correct")
    )
    all_teachers = labels.select("ensemble_id", "teacher_id").distinct()
    j = all_teachers.join(out, ["ensemble_id", "teacher_id"], "left")
    scored_n = F.coalesce("scored", F.lit(0)).cast("long")
    return j.select(
        "ensemble_id",
        "teacher_id",
        scored_n.alias("scored"),
        F.coalesce("correct", F.lit(0)).cast("long").alias("correct"),
        F.when(scored_n > 0, F.col("correct") / scored_n).alias("accuracy"),
    )


TEACHER_ACCURACY_SQL = """
WITH p AS (SELECT DISTINCT ensemble_id, teacher_id, query_id, (list_position(probs, list_max(probs)) - 1)::INT AS label
           FROM teacher_predictions WHERE probs IS NOT NULL),
e AS (SELECT DISTINCT ON (example_id) example_id, label FROM examples WHERE label IS NOT NULL),
t AS (SELECT DISTINCT ensemble_id, teacher_id FROM p),
s AS (SELECT p.ensemble_id, p.teacher_id, count(*) AS scored, count(*) FILTER (WHERE p.label = e.label) AS correct
      FROM p JOIN e ON p.query_id = e.example_id GROUP BY ALL)
SELECT t.ensemble_id, t.teacher_id, coalesce(s.scored, 0)::BIGINT AS scored, coalesce(s.correct, 0)::BIGINT AS correct,
       CASE WHEN coalesce(s.scored, 0) > 0 THEN s.correct / s.scored END AS accuracy
FROM t LEFT JOIN s USING (ensemble_id, teacher_id)
"""


def gnmax_logq(spark: SparkSession, root: str, sigma: float = GNMAX_SIGMA) -> DataFrame:
    """Per query, the log bound on the probability that Gaussian noise changes the winner."""
    hist = histograms(predictions(spark, root))
    return accounting.with_gnmax_logq(hist, F.col("votes"), sigma, "logq").select("ensemble_id", "query_id", "logq")


def gnmax_rdp(spark: SparkSession, root: str, sigma: float = GNMAX_SIGMA) -> DataFrame:
    """Per query and order, the data-dependent GNMax Renyi cost.

    The cost is evaluated once per distinct sorted histogram and order, then joined back to
    the queries holding that histogram.
    """
    hist = histograms(predictions(spark, root)).withColumn("sorted", F.sort_array("votes", asc=False))
    shapes = accounting.with_gnmax_logq(hist.select("ensemble_id", "sorted").distinct(), F.col("sorted"), sigma, "logq")
    costs = accounting.with_gnmax_rdp(accounting.with_orders(shapes), F.col("logq"), sigma, "rdp_order", "cost")
    out = hist.select("ensemble_id", "query_id", "sorted").join(costs, ["ensemble_id", "sorted"])
    return out.select("ensemble_id", "query_id", F.col("order_idx").cast("int"), "rdp_order", "cost")


def gnmax_curve(hist: DataFrame, sigma_col, keys: list[str]) -> DataFrame:
    """Summed data-dependent and data-independent cost per key and order."""
    shapes = accounting.distinct_histograms(hist, keys)
    shapes = accounting.with_gnmax_logq(shapes, F.col("votes"), sigma_col, "logq").select(*keys, "mult", "logq")
    expanded = accounting.with_gnmax_rdp(accounting.with_orders(shapes), F.col("logq"), sigma_col, "rdp_order", "cost")
    ind = F.col("rdp_order") / (sigma_col * sigma_col) if not isinstance(sigma_col, float) else F.col("rdp_order") / (sigma_col**2)
    return expanded.groupBy(*keys, "order_idx").agg(
        F.max("rdp_order").alias("rdp_order"),
        F.sum(F.col("cost") * F.col("mult")).alias("rdp"),
        F.sum(ind * F.col("mult")).alias("rdp_ind"),
        F.sum("mult").alias("queries"),
    )


def gnmax_epsilon_of(hist: DataFrame, sigma: float = GNMAX_SIGMA, delta: float = DELTA) -> DataFrame:
    curve = gnmax_curve(hist, sigma, ["ensemble_id"])
    dep = best_epsilon(curve, ["ensemble_id"], delta, "rdp")
    ind = best_epsilon(curve, ["ensemble_id"], delta, "rdp_ind").select("ensemble_id", F.col("epsilon").alias("data_independent_epsilon"))
    queries = hist.groupBy("ensemble_id").agg(F.count(F.lit(1)).cast("long").alias("queries"))
    return queries.join(dep, "ensemble_id").join(ind, "ensemble_id").select(
        "ensemble_id", "queries", "epsilon", F.col("best_order").alias("optimal_order"), "data_independent_epsilon"
    )


def gnmax_epsilon(spark: SparkSession, root: str, sigma: float = GNMAX_SIGMA) -> DataFrame:
    """Total GNMax privacy cost of answering all of each ensemble's queries, as epsilon at delta 1e-5."""
    return gnmax_epsilon_of(histograms(predictions(spark, root)), sigma)


def threshold_answer_rate(spark: SparkSession, root: str, sigma_t: float = THRESHOLD_SIGMA) -> DataFrame:
    """Per query, ln Pr[top votes + N(0, sigma_t^2) > 0.6 T]."""
    preds = predictions(spark, root)
    hist = histograms(preds).join(ensemble_sizes(preds), "ensemble_id")
    top = F.array_max("votes").cast("long")
    tau = F.lit(THRESHOLD_FRACTION) * F.col("nb_teachers")
    logpr, _ = accounting.threshold_logq(top, tau, sigma_t)
    return hist.select("ensemble_id", "query_id", top.alias("top_votes"), logpr.alias("logpr"))


def threshold_rdp(spark: SparkSession, root: str, sigma_t: float = THRESHOLD_SIGMA) -> DataFrame:
    """Renyi cost per order of the noisy threshold check, summed over each ensemble's queries.

    The cost depends on a query only through its top count, so queries are first counted per
    (ensemble, top count). The data-independence flag evaluates the cost at top counts 0 and T.
    """
    preds = predictions(spark, root)
    sizes = ensemble_sizes(preds).withColumn("tau", F.lit(THRESHOLD_FRACTION) * F.col("nb_teachers"))
    hist = histograms(preds)
    tops = hist.groupBy("ensemble_id", F.array_max("votes").cast("long").alias("top")).agg(F.count(F.lit(1)).alias("mult"))
    tops = tops.join(sizes, "ensemble_id")
    sig = sigma_t * math.sqrt(2.0)
    _, logq = accounting.threshold_logq(F.col("top"), F.col("tau"), sigma_t)
    expanded = accounting.with_orders(tops.withColumn("logq", logq))
    costed = accounting.with_gnmax_rdp(expanded, F.col("logq"), sig, "rdp_order", "cost")
    summed = costed.groupBy("ensemble_id", "order_idx").agg(F.max("rdp_order").alias("rdp_order"), F.sum(F.col("cost") * F.col("mult")).alias("cost"))
    ind = F.col("rdp_order") / F.lit(2.0 * sigma_t**2)
    _, lq0 = accounting.threshold_logq(F.lit(0), F.col("tau"), sigma_t)
    _, lqt = accounting.threshold_logq(F.col("nb_teachers"), F.col("tau"), sigma_t)
    ends = accounting.with_orders(sizes.withColumn("lq0", lq0).withColumn("lqt", lqt))
    ends = accounting.with_gnmax_rdp(ends, F.col("lq0"), sig, "rdp_order", "c0")
    ends = accounting.with_gnmax_rdp(ends, F.col("lqt"), sig, "rdp_order", "ct")

    def near(c):
        return F.abs(F.col(c) - ind) <= F.lit(1e-5) * F.abs(ind)

    flags = ends.select("ensemble_id", "order_idx", (near("c0") & near("ct")).alias("data_independent"))
    return summed.join(flags, ["ensemble_id", "order_idx"]).select(
        "ensemble_id", F.col("order_idx").cast("int"), "rdp_order", "cost", "data_independent"
    )


def lnmax_logq(spark: SparkSession, root: str, lam: float = LNMAX_SCALE) -> DataFrame:
    """Per query, the log bound on the probability that Laplace noise changes the winner."""
    hist = histograms(predictions(spark, root))
    return hist.select("ensemble_id", "query_id", accounting.lnmax_logq(F.col("votes"), lam).alias("logq"))


LNMAX_LOGQ_SQL = (
    "WITH h AS ("
    + VOTE_HISTOGRAM_SQL
    + """),
o AS (SELECT ensemble_id, query_id, list_max(votes) AS top,
             list_filter(votes, lambda n, j: j <> list_position(votes, list_max(votes))) AS rest FROM h)
SELECT ensemble_id, query_id,
       least(ln(list_sum(list_transform(rest, lambda n: exp(ln(2 + (top - n) / 20.0) - ln(4) - (top - n) / 20.0)))), ln(0.9)) AS logq
FROM o
"""
)


def lnmax_rdp(spark: SparkSession, root: str, lam: float = LNMAX_SCALE) -> DataFrame:
    """Renyi cost per order of Laplace noisy max, summed over each ensemble's queries."""
    hist = histograms(predictions(spark, root))
    shapes = accounting.distinct_histograms(hist, ["ensemble_id"])
    expanded = accounting.with_orders(shapes.select("ensemble_id", "mult", accounting.lnmax_logq(F.col("votes"), lam).alias("logq")))
    cost = accounting.pure_eps_rdp(F.col("logq"), 2.0 / lam, F.col("rdp_order"))
    out = expanded.groupBy("ensemble_id", "order_idx").agg(F.max("rdp_order").alias("rdp_order"), F.sum(cost * F.col("mult")).alias("cost"))
    return out.select("ensemble_id", F.col("order_idx").cast("int"), "rdp_order", "cost")


def lnmax_epsilon(spark: SparkSession, root: str, lam: float = LNMAX_SCALE, delta: float = DELTA) -> DataFrame:
    """Epsilon at delta 1e-5 of answering all of each ensemble's queries by Laplace noisy max.

    Composes the per-order costs of ``lnmax_rdp`` and converts at the best order.
    """
    curve = lnmax_rdp(spark, root, lam).withColumnRenamed("cost", "rdp")
    eps = best_epsilon(curve, ["ensemble_id"], delta)
    queries = histograms(predictions(spark, root)).groupBy("ensemble_id").agg(F.count(F.lit(1)).cast("long").alias("queries"))
    return queries.join(eps, "ensemble_id").select("ensemble_id", "queries", "epsilon", F.col("best_order").alias("optimal_order"))


def sigma_grid() -> list[float]:
    """82 noise levels: 5..29 by 1, 30..78 by 2, 80..155 by 5, 160..310 by 10."""
    return [float(s) for s in [*range(5, 30), *range(30, 80, 2), *range(80, 160, 5), *range(160, 311, 10)]]


def sigma_sweep_of(hist: DataFrame, sigmas: list[float], delta: float = DELTA) -> DataFrame:
    """GNMax epsilon of each ensemble at each noise level, over distinct sorted histograms.

    Histograms are costed as matrices, all orders at once, and each task sums over its own, so no row
    per histogram, level and order is ever made.
    """
    shapes = accounting.distinct_histograms(hist, ["ensemble_id"]).withColumn("teachers", F.lit(0).cast("long"))
    levels = hist.select("ensemble_id").distinct().select("ensemble_id", F.explode(F.array(*map(F.lit, map(float, sigmas)))).alias("sigma"))
    sums = smooth.vote_sums(shapes, levels.withColumn("every", F.lit(0))).select("ensemble_id", "sigma", F.posexplode("cost").alias("order_idx", "rdp"))
    curve = sums.withColumn("rdp_order", F.array(*map(F.lit, standard_orders()))[F.col("order_idx")])
    eps = best_epsilon(curve, ["ensemble_id", "sigma"], delta)
    finite = F.col("epsilon") < float("inf")
    return eps.where(finite & ~F.isnan("epsilon")).select("ensemble_id", "sigma", "epsilon", F.col("best_order").alias("optimal_order"))


def sigma_sweep(spark: SparkSession, root: str) -> DataFrame:
    """GNMax epsilon of each ensemble's votes at each of 82 noise levels from 5 to 310."""
    return sigma_sweep_of(histograms(predictions(spark, root)), sigma_grid())


def student_split(hist: DataFrame, limit: int = STUDENT_QUERIES) -> DataFrame:
    """Flag each ensemble's first q = min(limit, half its queries) by query_id as student queries.

    The rank filter uses a literal bound, so Spark keeps only the first ``limit`` rows of each
    ensemble within every partition before the shuffle (a window group limit).
    """
    counts = hist.groupBy("ensemble_id").agg(F.count(F.lit(1)).alias("nq"))
    w = Window.partitionBy("ensemble_id").orderBy("query_id")
    firsts = hist.select("ensemble_id", "query_id", F.row_number().over(w).alias("rn")).where(F.col("rn") <= limit)
    firsts = firsts.join(counts, "ensemble_id").where(F.col("rn") <= F.least(F.lit(limit), F.floor(F.col("nq") / 2)))
    return hist.join(firsts.select("ensemble_id", "query_id", F.lit(True).alias("student")), ["ensemble_id", "query_id"], "left").withColumn(
        "student", F.coalesce("student", F.lit(False))
    )


def student_label_preparation(
    spark: SparkSession, root: str, sigma: float = GNMAX_SIGMA, seed: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Votes, clean labels and GNMax labels of the student queries, saved per dataset, teachers and sigma.

    The evaluation query ids (the rest) are saved beside them.
    """
    seed = seed or noise.fresh_seed()
    preds = predictions(spark, root)
    sizes = ensemble_sizes(preds)
    split = student_split(histograms(preds)).join(sizes, "ensemble_id")
    labeled = split.where("student").select(
        "ensemble_id",
        "query_id",
        "dataset",
        "votes",
        voting.argmax(F.col("votes")).alias("clean_label"),
        voting.noisy_max(F.col("votes"), sigma, seed, "ensemble_id", "query_id").alias("noisy_label"),
        F.lit(float(sigma)).alias("sigma"),
        F.col("nb_teachers").alias("teachers"),
    )
    path = out_dir or fresh_output_dir(spark, "student_labels")
    labeled.write.mode("errorifexists").partitionBy("dataset", "teachers", "sigma").parquet(f"{path}/labels")
    split.where(~F.col("student")).select("ensemble_id", "query_id", "dataset").write.mode("errorifexists").parquet(f"{path}/evaluation")
    saved = spark.read.parquet(f"{path}/labels")
    return saved.select(
        "ensemble_id", "query_id", "dataset", "votes", "clean_label", "noisy_label", F.col("sigma").cast("double").alias("sigma")
    )
