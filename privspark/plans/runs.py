"""Analysis of training-run logs: summaries, learning curves, interpolation and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privspark.operators import interpolate
from privspark.plans import examples as examples_plan
from privspark.sources.tables import read_table

EPSILON_QUERIES = [0.5 * i for i in range(1, 21)]
TEACHER_AXIS = [50.0, 100.0, 200.0, 300.0]
EPOCH_AXIS = [10.0, 50.0, 100.0]
TEACHER_QUERIES = [75.0, 150.0, 250.0]
EPOCH_QUERIES = [25.0, 75.0]
CURVE_SAMPLES = 31


def runs(spark: SparkSession, root: str) -> DataFrame:
    """One row per run_id (reruns of a configuration keep their own run_id)."""
    return read_table(spark, root, "run_log").dropDuplicates(["run_id"])


def run_log_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per method and dataset: run counts and the distinct grid values covered."""
    df = runs(spark, root)
    ok = F.col("status") == "OK"
    return df.groupBy("method", "dataset").agg(
        F.count(F.lit(1)).cast("long").alias("runs"),
        F.count_if(ok).cast("long").alias("ok_runs"),
        F.count_if(F.col("status") == "FAIL").cast("long").alias("failed_runs"),
        F.array_sort(F.collect_set("epochs")).alias("epochs"),
        F.array_sort(F.collect_set("epsilon_target")).alias("targets"),
        F.array_sort(F.collect_set("nb_teachers")).alias("teachers"),
        F.max(F.when(ok, F.col("final_accuracy"))).alias("best_final_accuracy"),
    )


RUN_LOG_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (run_id) * FROM run_log)
SELECT method, dataset, count(*)::BIGINT AS runs, count(*) FILTER (WHERE status = 'OK')::BIGINT AS ok_runs,
       count(*) FILTER (WHERE status = 'FAIL')::BIGINT AS failed_runs,
       list_sort(list_distinct(list(epochs))) AS epochs,
       coalesce(list_sort(list_distinct(list(epsilon_target) FILTER (WHERE epsilon_target IS NOT NULL))), []) AS targets,
       coalesce(list_sort(list_distinct(list(nb_teachers) FILTER (WHERE nb_teachers IS NOT NULL))), []) AS teachers,
       max(final_accuracy) FILTER (WHERE status = 'OK') AS best_final_accuracy
FROM r GROUP BY method, dataset
"""


def latest_per_epoch(metrics: DataFrame) -> DataFrame:
    """The latest logged row of each (run, epoch): restarts re-log epochs later."""
    latest = F.max_by(F.struct("accuracy", "epsilon", "loss"), "logged_at")
    return metrics.groupBy("run_id", "epoch").agg(latest.alias("m")).select("run_id", "epoch", "m.*")


def learning_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per run: final and best accuracy, the epoch of the best, and the final epsilon and loss."""
    per_epoch = latest_per_epoch(read_table(spark, root, "epoch_metrics"))
    final = F.max_by(F.struct("accuracy", "epsilon", "loss"), "epoch")
    best = F.min(F.struct((-F.col("accuracy")).alias("neg"), F.col("epoch").alias("epoch")))
    out = per_epoch.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("long").alias("epochs_logged"),
        F.max("epoch").alias("final_epoch"),
        final.alias("f"),
        F.max("accuracy").alias("best_accuracy"),
        best.alias("b"),
    )
    return out.select(
        "run_id",
        "epochs_logged",
        "final_epoch",
        F.col("f.accuracy").alias("final_accuracy"),
        F.col("f.epsilon").alias("final_epsilon"),
        "best_accuracy",
        F.col("b.epoch").alias("best_epoch"),
        F.col("f.loss").alias("final_loss"),
    )


LEARNING_CURVE_SQL = """
WITH e AS (SELECT run_id, epoch, arg_max(struct_pack(accuracy := accuracy, epsilon := epsilon, loss := loss), logged_at) AS m
           FROM epoch_metrics GROUP BY run_id, epoch),
f AS (SELECT run_id, epoch, m.accuracy AS accuracy, m.epsilon AS epsilon, m.loss AS loss FROM e)
SELECT run_id, count(*)::BIGINT AS epochs_logged, max(epoch) AS final_epoch,
       arg_max(accuracy, epoch) AS final_accuracy, arg_max(epsilon, epoch) AS final_epsilon,
       max(accuracy) AS best_accuracy, min(epoch) FILTER (WHERE accuracy = (SELECT max(accuracy) FROM f f2 WHERE f2.run_id = f.run_id)) AS best_epoch,
       arg_max(loss, epoch) AS final_loss
FROM f GROUP BY run_id
"""


def measured_points(df: DataFrame, series: list[str], x: str) -> DataFrame:
    """Mean final accuracy of OK runs per series and x (repeated run_ids already removed)."""
    ok = df.where((F.col("status") == "OK") & F.col(x).isNotNull() & F.col("final_accuracy").isNotNull())
    return ok.groupBy(*series, x).agg(F.avg("final_accuracy").alias("value"))


def interpolate_runs(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of private runs at epsilon 0.5..10 by smoothstep interpolation within each series."""
    df = runs(spark, root).where(F.col("method").isin("dpsgd", "pate"))
    series = ["method", "dataset", "epochs", "nb_teachers"]
    pts = measured_points(df, series, "epsilon_target")
    return interpolate.interpolate_1d(pts, series, "epsilon_target", "value", EPSILON_QUERIES, "epsilon").select(
        *series, "epsilon", "accuracy", "clamped"
    )


def pate_grid(df: DataFrame) -> DataFrame:
    ok = df.where((F.col("method") == "pate") & (F.col("status") == "OK") & F.col("final_accuracy").isNotNull())
    return ok.groupBy("dataset", "epsilon_target", "nb_teachers", "epochs").agg(F.avg("final_accuracy").alias("value"))


def interpolate_runs_2d(spark: SparkSession, root: str) -> DataFrame:
    """Ensemble accuracy at teacher counts 75/150/250 and epochs 25/75, along teachers then epochs."""
    grid = pate_grid(runs(spark, root))
    qs = [(t, e) for t in TEACHER_QUERIES for e in EPOCH_QUERIES]
    out = interpolate.interpolate_2d(grid, ["dataset", "epsilon_target"], "nb_teachers", "epochs", "value", TEACHER_AXIS, EPOCH_AXIS, qs)
    return out.select(
        "dataset", "epsilon_target", F.col("qt").cast("int").alias("teachers"), F.col("qe").cast("int").alias("epochs"), "accuracy"
    )


def compare_methods(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, epochs and target: DP-SGD vs ensemble accuracy, the SGD ceiling and a weak-ensemble flag."""
    df = runs(spark, root).where((F.col("status") == "OK") & F.col("final_accuracy").isNotNull())
    keys = ["dataset", "epochs", "epsilon_target"]
    dpsgd = df.where(F.col("method") == "dpsgd").groupBy(*keys).agg(F.avg("final_accuracy").alias("dpsgd_accuracy"))
    pate = df.where((F.col("method") == "pate") & (F.col("nb_teachers") == 100)).groupBy(*keys).agg(F.avg("final_accuracy").alias("pate_accuracy"))
    sgd = df.where(F.col("method") == "sgd").groupBy("dataset", "epochs").agg(F.avg("final_accuracy").alias("sgd_ceiling"))
    both = dpsgd.join(pate, keys, "full_outer").where(F.col("epsilon_target").isNotNull())
    train = examples_plan.valid_examples(spark, root, F.col("split") == "train")
    sizes = train.groupBy("dataset").agg(F.floor(F.count(F.lit(1)) / 100).cast("long").alias("examples_per_teacher"))
    out = both.join(sgd, ["dataset", "epochs"], "left").join(sizes, "dataset", "left")
    return out.select(
        "dataset",
        "epochs",
        "epsilon_target",
        "dpsgd_accuracy",
        "pate_accuracy",
        "sgd_ceiling",
        (F.lit(100.0) * (F.col("dpsgd_accuracy") - F.col("pate_accuracy"))).alias("gap_points"),
        (F.col("pate_accuracy") <= 0.20).alias("pate_weak"),
        F.coalesce("examples_per_teacher", F.lit(0)).cast("long").alias("examples_per_teacher"),
    )


COMPARE_METHODS_SQL = """
WITH r AS (SELECT * FROM (SELECT DISTINCT ON (run_id) * FROM run_log) WHERE status = 'OK' AND final_accuracy IS NOT NULL),
d AS (SELECT dataset, epochs, epsilon_target, avg(final_accuracy) AS a FROM r WHERE method = 'dpsgd' GROUP BY ALL),
p AS (SELECT dataset, epochs, epsilon_target, avg(final_accuracy) AS a FROM r WHERE method = 'pate' AND nb_teachers = 100 GROUP BY ALL),
s AS (SELECT dataset, epochs, avg(final_accuracy) AS a FROM r WHERE method = 'sgd' GROUP BY ALL),
x AS (SELECT DISTINCT ON (example_id) * FROM examples),
e AS (SELECT dataset, floor(count(*) / 100)::BIGINT AS ept FROM x
      WHERE split = 'train' AND pixels IS NOT NULL AND len(pixels) = channels * height * width
        AND list_bool_and(list_transform(pixels, lambda v: v BETWEEN 0 AND 255)) AND (label IS NULL OR label BETWEEN 0 AND 9)
      GROUP BY dataset),
b AS (SELECT * FROM d FULL JOIN p USING (dataset, epochs, epsilon_target))
SELECT b.dataset, b.epochs, b.epsilon_target, b.a AS dpsgd_accuracy, b.a_1 AS pate_accuracy, s.a AS sgd_ceiling,
       100.0 * (b.a - b.a_1) AS gap_points, b.a_1 <= 0.20 AS pate_weak, coalesce(e.ept, 0)::BIGINT AS examples_per_teacher
FROM b LEFT JOIN s USING (dataset, epochs) LEFT JOIN e USING (dataset)
WHERE b.epsilon_target IS NOT NULL
"""


def _samples(lo: float, hi: float) -> list[float]:
    return [lo + (hi - lo) * i / (CURVE_SAMPLES - 1) for i in range(CURVE_SAMPLES)]


def tradeoff_curves(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard series of accuracy against epsilon, teacher count and epochs, 31 samples each."""
    df = runs(spark, root)
    datasets = df.select("dataset").distinct()
    parts = []

    def one_d(points: DataFrame, xs: list[float], method: str, axis: str) -> DataFrame:
        got = interpolate.interpolate_1d(points, ["dataset"], "x", "value", xs, "x").select("dataset", "x", "accuracy")
        grid = datasets.select("dataset", F.explode(F.array(*[F.lit(x) for x in xs])).alias("x"))
        return grid.join(got, ["dataset", "x"], "left").select(
            "dataset", F.lit(method).alias("method"), F.lit(axis).alias("axis"), "x", "accuracy"
        )

    ok = df.where((F.col("status") == "OK") & F.col("final_accuracy").isNotNull())
    eps_x = _samples(1.0, 8.0)
    dpsgd_eps = ok.where((F.col("method") == "dpsgd") & (F.col("epochs") == 50) & F.col("epsilon_target").isNotNull())
    parts.append(one_d(dpsgd_eps.groupBy("dataset", F.col("epsilon_target").alias("x")).agg(F.avg("final_accuracy").alias("value")), eps_x, "dpsgd", "epsilon"))
    pate_eps = ok.where(
        (F.col("method") == "pate") & (F.col("epochs") == 50) & (F.col("nb_teachers") == 100) & F.col("epsilon_target").isNotNull()
    )
    parts.append(one_d(pate_eps.groupBy("dataset", F.col("epsilon_target").alias("x")).agg(F.avg("final_accuracy").alias("value")), eps_x, "pate", "epsilon"))
    epochs_x = _samples(10.0, 100.0)
    dpsgd_ep = ok.where((F.col("method") == "dpsgd") & (F.col("epsilon_target") == 4.0))
    parts.append(one_d(dpsgd_ep.groupBy("dataset", F.col("epochs").cast("double").alias("x")).agg(F.avg("final_accuracy").alias("value")), epochs_x, "dpsgd", "epochs"))
    grid = pate_grid(df).where(F.col("epsilon_target") == 4.0)
    teachers_x = _samples(50.0, 300.0)

    def two_d(queries: list[tuple[float, float]], axis: str, pick) -> DataFrame:
        got = interpolate.interpolate_2d(grid, ["dataset"], "nb_teachers", "epochs", "value", TEACHER_AXIS, EPOCH_AXIS, queries)
        got = got.select("dataset", pick.alias("x"), "accuracy")
        xs = [q[0] if axis == "teachers" else q[1] for q in queries]
        frame = datasets.select("dataset", F.explode(F.array(*[F.lit(x) for x in xs])).alias("x"))
        return frame.join(got, ["dataset", "x"], "left").select(
            "dataset", F.lit("pate").alias("method"), F.lit(axis).alias("axis"), "x", "accuracy"
        )

    parts.append(two_d([(t, 50.0) for t in teachers_x], "teachers", F.col("qt")))
    parts.append(two_d([(100.0, e) for e in epochs_x], "epochs", F.col("qe")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dataset", "method", "axis", F.col("x").cast("double"), "accuracy")
