"""Which teacher ensemble gives the best student for its privacy budget? Ensembles over datasets, teacher
counts and training epochs, their vote noise calibrated to several budgets, and the students compared."""

from __future__ import annotations

import json
import secrets
from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from privspark.functions import noise
from privspark.operators import features, voting
from privspark.operators import training as learning
from privspark.operators.shard_training import CLASSES, fit_shards
from privspark.plans import examples as ex
from privspark.plans.smooth import data_independent_epsilon
from privspark.plans.training import by_parts, public_constants
from privspark.session import fresh_output_dir, ship_package
from privspark.sources.tables import read_table

TEACHERS = (50, 100, 200)
EPOCHS = (50, 100, 150)
TARGETS = (1.0, 4.0, 8.0)
#: Public images that the teachers of a dataset label for its students.
QUERIES = 1000
STUDENT_EPOCHS = 30
#: How far below its target an epsilon may lie.
SLACK = 0.1

MODELS = "dataset string, nb_teachers int, teacher int, epochs int, weights array<float>"


def stored_models(spark: SparkSession, store: str) -> DataFrame:
    """The teachers in ``store``, none if it does not exist yet."""
    try:
        return spark.read.schema(MODELS).parquet(store).dropDuplicates(["dataset", "nb_teachers", "teacher", "epochs"])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], MODELS)


def train_missing_teachers(train: DataFrame, datasets: list[str], teachers: tuple, epochs: tuple, store: str, seed: int) -> None:
    """Train the teachers of ``datasets`` that ``store`` lacks, one per contiguous shard, and add them to it."""
    spark = train.sparkSession
    parts = [
        features.contiguous_shards(train.where(F.col("dataset") == d), "example_id", t).withColumn("nb_teachers", F.lit(t))
        for d, t in product(datasets, teachers)
    ]
    held = stored_models(spark, store).where(F.col("epochs").isin(*epochs)).groupBy("dataset", "nb_teachers", F.col("teacher").alias("shard"))
    held = held.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == len(set(epochs))).drop("n")
    rows = reduce(DataFrame.unionByName, parts).join(held, ["dataset", "nb_teachers", "shard"], "left_anti")
    rows = rows.withColumn("shard", F.to_json(F.struct("dataset", "nb_teachers", F.col("shard").alias("teacher"))))
    if not rows.isEmpty():
        fitted = fit_shards(rows, epochs, fresh_output_dir(spark, "teacher_states"), seed)
        named = fitted.select(F.from_json("shard", "dataset string, nb_teachers int, teacher int").alias("s"), "epochs", "weights")
        named.select("s.*", "epochs", "weights").write.mode("append").parquet(store)


def vote(models: DataFrame, queries: DataFrame) -> DataFrame:
    """(dataset, nb_teachers, epochs, query_id, votes): how each ensemble votes on its dataset's images.

    ``queries`` (dataset, query_id, features) holds ``QUERIES`` images per dataset at most and travels to
    the models, which stay where they are stored.
    """
    ship_package(models.sparkSession)
    images: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for dataset, rows in queries.toPandas().groupby("dataset"):
        images[dataset] = rows["query_id"].to_numpy(), np.stack(rows["features"].to_numpy())

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, dataset in enumerate(batch["dataset"].to_pylist()):
                if dataset in images:
                    ids, x = images[dataset]
                    labels = learning.predict(x, batch["weights"][i].values.to_numpy(), CLASSES)
                    own = [pa.repeat(batch[c][i], len(ids)) for c in ("dataset", "nb_teachers", "epochs")]
                    yield pa.record_batch([*own, pa.array(ids), pa.array(labels.astype(np.int32))], names)

    names = ["dataset", "nb_teachers", "epochs", "query_id", "label"]
    labels = models.mapInArrow(label, "dataset string, nb_teachers int, epochs int, query_id long, label int")
    return voting.vote_histogram(labels, names[:4])


def noise_levels(queries: int, target: float) -> list[tuple[float, float]]:
    """(sigma, epsilon) of every noise level tried to spend ``target`` on ``queries`` answers, the chosen one last.

    This is the cost that holds whatever the votes are, so stating it gives nothing away and costs nothing
    itself. It falls evenly with the noise; halving the range ends at the smallest level that is
    within ``SLACK`` below the target and known to a thousandth.
    """
    tried = [(1.0, data_independent_epsilon(queries, 1.0))]
    while tried[-1][1] > target:
        tried.append((2 * tried[-1][0], data_independent_epsilon(queries, 2 * tried[-1][0])))
    low, best = tried[-1][0] / 2 if len(tried) > 1 else 0.0, tried[-1]
    while best[1] < target - SLACK or best[0] - low > best[0] / 1000:
        tried.append(((low + best[0]) / 2, data_independent_epsilon(queries, (low + best[0]) / 2)))
        low, best = (low, tried[-1]) if tried[-1][1] <= target else (tried[-1][0], best)
    return [*(level for level in tried if level != best), best]


def student_accuracies(votes: DataFrame, images: DataFrame, test: DataFrame, levels: list[tuple], seed: int) -> dict[tuple, float]:
    """Test accuracy by (ensemble_id, sigma) of students that learn the noisy labels of their ensemble."""
    spark = votes.sparkSession
    names = {str(i): (e, sigma, dataset) for i, (e, sigma, dataset) in enumerate(levels)}
    wanted = spark.createDataFrame([(i, e, s) for i, (e, s, _) in names.items()], "shard string, ensemble_id long, sigma double")
    key = secrets.token_hex(16)
    noisy = F.transform("votes", lambda n, j: n + noise.gaussian(key, "grid", F.col("sigma"), "ensemble_id", "query_id", "sigma", j))
    labels = votes.join(F.broadcast(wanted), "ensemble_id").select("shard", "dataset", "query_id", voting.argmax(noisy).alias("label"))
    rows = labels.join(images, ["dataset", "query_id"]).withColumnRenamed("query_id", "example_id")
    fitted = fit_shards(rows, (STUDENT_EPOCHS,), fresh_output_dir(spark, "student_states"), seed).collect()
    models = [
        learning.Model(int(r["shard"]), names[r["shard"]][2], len(r["weights"]) // CLASSES - 1, weights=np.array(r["weights"])) for r in fitted
    ]
    scores = learning.evaluate(test, models, "dataset")
    return {names[str(i)][:2]: right / n for i, (n, right) in scores.items() if n}


def ensemble_training_grid(
    spark: SparkSession, root: str, teachers: tuple = TEACHERS, epochs: tuple = EPOCHS, targets: tuple = TARGETS,
    out_dir: str | None = None, seed: int | None = None,
) -> DataFrame:
    """One row per dataset, teacher count, training epochs and target epsilon: noise level and student accuracy.

    Normalization constants come from public images. Below ``out_dir``, ``teachers`` keeps one model per
    teacher, so a rerun trains missing ones only; ``epsilons`` holds the epsilon of every noise level that
    was tried, one JSON file per ensemble; each result adds a line to ``summary_tsv``. Results that
    share an ensemble and a noise level share a student. A combination without rows, without queries or
    with an error gets the status FAIL, and the others go on.
    """
    seed = secrets.randbits(62) if seed is None else seed
    path = out_dir or fresh_output_dir(spark, "ensemble_training_grid")
    constants = public_constants(spark, root).persist()
    labeled = ex.normalize(ex.scaled(ex.valid_examples(spark, root, F.col("label").isNotNull())), constants, how="left")
    train = labeled.where(F.col("split") == "train").persist()
    datasets = sorted(r["dataset"] for r in read_table(spark, root, "examples").select("dataset").distinct().collect())
    rows_of = {r["dataset"]: r["count"] for r in train.groupBy("dataset").count().collect()}

    def learn(some: list[str]) -> dict:
        train_missing_teachers(train, some, teachers, epochs, f"{path}/teachers", seed)
        return {}

    by_parts(learn, datasets)
    public = ex.valid_examples(spark, root, table="public_images", key="image_id").withColumn("split", F.lit("public"))
    place = F.row_number().over(Window.partitionBy("dataset").orderBy("image_id"))
    asked = public.withColumn("place", place).where(F.col("place") <= QUERIES).withColumnRenamed("image_id", "example_id")
    images = ex.normalize(ex.scaled(asked), constants).select("dataset", F.col("example_id").alias("query_id"), "features").persist()
    queries = {r["dataset"]: r["count"] for r in images.groupBy("dataset").count().collect()}

    ensembles = list(product(datasets, teachers, epochs))
    ids = spark.createDataFrame([(i, *e) for i, e in enumerate(ensembles)], "ensemble_id long, dataset string, nb_teachers int, epochs int")
    models = stored_models(spark, f"{path}/teachers")
    votes = vote(models, images).join(F.broadcast(ids), ["dataset", "nb_teachers", "epochs"]).persist()

    tried = {(e, t): noise_levels(queries[d], t) for (e, (d, *_)), t in product(enumerate(ensembles), targets) if d in queries}

    def teach(some: list[int]) -> dict:
        levels = sorted({(e, levels[-1][0], ensembles[e][0]) for (e, _), levels in tried.items() if e in some})
        return student_accuracies(votes, images, labeled.where(F.col("split") == "test"), levels, seed)

    students = by_parts(teach, sorted({e for e, _ in tried}))
    out = []
    for (e, (dataset, t, n_epochs)), target in product(enumerate(ensembles), targets):
        sigma, eps = tried[e, target][-1] if (e, target) in tried else (None, None)
        accuracy = students.get((e, sigma))
        found = (None, None, None, "FAIL") if accuracy is None else (sigma, eps, accuracy, "OK")
        out.append((dataset, t, n_epochs, float(target), rows_of.get(dataset, 0) // t, queries.get(dataset, 0), *found))
    for table in (constants, train, images, votes):
        table.unpersist()
    records = [(*ensembles[e], json.dumps({"target": t, "tried": [{"sigma": s, "epsilon": eps} for s, eps in levels]})) for (e, t), levels in tried.items()]
    epsilons = spark.createDataFrame(records, "dataset string, nb_teachers int, epochs int, value string")
    keys = ["dataset", "nb_teachers", "epochs"]
    epsilons.repartition(*keys).write.mode("append").partitionBy(*keys).text(f"{path}/epsilons")
    lines = [("\t".join("-" if v is None else str(v) for v in row),) for row in out]
    spark.createDataFrame(lines, "value string").coalesce(1).write.mode("append").text(f"{path}/summary_tsv")
    schema = (
        "dataset string, nb_teachers int, teacher_epochs int, target_eps double, shard_rows long, queries long, "
        "sigma double, achieved_eps double, accuracy double, status string"
    )
    return spark.createDataFrame(out, schema)
