"""Private knowledge transfer: teachers trained on private shards answer a student's queries.

The student sees public (test) images and noisy labels only. Inputs are scaled by fixed
constants, so no statistic of the private images reaches a teacher of another shard or the student.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privspark.functions import noise
from privspark.operators import features, networks, voting
from privspark.plans import ensemble
from privspark.plans import examples as ex
from privspark.session import fresh_output_dir, ship_package
from privspark.sources.tables import read_table

TEACHERS = 100
SIGMA = 31.0


def train_missing_teachers(spark: SparkSession, shards: DataFrame, store: str) -> DataFrame:
    """All teachers' models of ``store``, after training those that it lacks."""
    reader = spark.read.schema(networks.MODEL_COLUMNS)
    try:
        done = reader.parquet(store).select("dataset", "member").distinct()
        # at most one short row per dataset and teacher
        shards = shards.join(F.broadcast(done), ["dataset", "member"], "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    networks.train_networks(shards).write.mode("append").parquet(store)
    return reader.parquet(store)


def teacher_votes(models: DataFrame, queries: dict[str, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(dataset, query_id, label) of every teacher for every query of its dataset.

    ``queries`` holds ids and features, at most ``ensemble.STUDENT_QUERIES`` rows per dataset.
    """

    def vote(frames):
        for frame in frames:
            for dataset, weights in zip(frame["dataset"], frame["weights"]):
                if dataset in queries:
                    ids, x = queries[dataset]
                    yield pd.DataFrame({"dataset": dataset, "query_id": ids, "label": networks.classify(x, weights)})

    ship_package(models.sparkSession)
    return models.mapInPandas(vote, "dataset string, query_id long, label int")


def count_correct(rows: DataFrame, students: dict[str, np.ndarray]) -> dict[str, tuple[int, int]]:
    """Per dataset: labeled rows and how many of them its student classifies correctly."""

    def score(frames):
        for frame in frames:
            for dataset, part in frame.groupby("dataset"):
                if dataset in students:
                    right = networks.classify(np.stack(part["features"].to_numpy()), students[dataset]) == part["label"].to_numpy()
                    yield pd.DataFrame({"dataset": [dataset], "n": [len(part)], "correct": [int(right.sum())]})

    labeled = rows.where(F.col("label").isNotNull()).select("dataset", "features", "label")
    sums = labeled.mapInPandas(score, "dataset string, n long, correct long").groupBy("dataset").agg(F.sum("n"), F.sum("correct"))
    return {r[0]: (r[1], r[2]) for r in sums.collect()}


def private_knowledge_transfer(
    spark: SparkSession, root: str, teachers: int = TEACHERS, sigma: float = SIGMA, out_dir: str | None = None, seed: str | None = None
) -> DataFrame:
    """Per image dataset, how well a student learns from noisy votes, and the epsilon it costs.

    Training images are cut into contiguous shards, one per teacher. The first test images are the
    student's queries, the others evaluate it. Teacher models, votes with noisy labels, students
    and a JSON metrics record per dataset are written to ``out_dir``; a rerun with the same folder
    trains only missing teachers. Each run adds its own folder of votes, students and metrics.
    """
    seed = seed or noise.fresh_seed()
    path = out_dir or fresh_output_dir(spark, "private_knowledge_transfer")
    run = fresh_output_dir(spark, "private_knowledge_transfer_run") if out_dir is None else f"{out_dir}/runs/{noise.fresh_seed()[:12]}"
    datasets = sorted(r[0] for r in read_table(spark, root, "examples").select("dataset").distinct().collect())
    train = ex.scaled(ex.valid_examples(spark, root, (F.col("split") == "train") & F.col("label").isNotNull()))
    test = ex.scaled(ex.valid_examples(spark, root, F.col("split") == "test"))

    shard_rows = {r[0]: r[1] // teachers for r in train.groupBy("dataset").count().collect()}
    shards = None
    for dataset in datasets:
        part = features.contiguous_shards(train.where(F.col("dataset") == dataset), "example_id", teachers)
        shards = part if shards is None else shards.unionByName(part)
    if shards is None:
        return spark.createDataFrame([], RESULT)
    models = train_missing_teachers(spark, shards.withColumnRenamed("shard", "member"), f"{path}/teachers")

    split = ensemble.student_split(test.select(F.col("dataset").alias("ensemble_id"), F.col("example_id").alias("query_id")))
    split = split.select(F.col("ensemble_id").alias("dataset"), F.col("query_id").alias("example_id"), "student")
    test = test.join(split, ["dataset", "example_id"])
    asked = test.where("student").select("dataset", "example_id", "features", "label").toPandas()
    queries = {d: (p["example_id"].to_numpy(), np.stack(p["features"].to_numpy())) for d, p in asked.groupby("dataset")}

    counts = [F.count_if(F.col("vote") == j).cast("int") for j in range(voting.CLASSES)]
    votes = teacher_votes(models, queries).withColumnRenamed("label", "vote")
    public = test.where("student").select("dataset", F.col("example_id").alias("query_id"))
    hist = public.join(votes, ["dataset", "query_id"], "left").groupBy("dataset", "query_id").agg(F.array(*counts).alias("votes"))
    hist = hist.withColumn("noisy_label", voting.noisy_max(F.col("votes"), sigma, seed, "dataset", "query_id").cast("int"))
    hist.write.parquet(f"{run}/votes")
    hist = spark.read.schema(hist.schema).parquet(f"{run}/votes")

    answered = test.where("student").join(hist.withColumnRenamed("query_id", "example_id"), ["dataset", "example_id"])
    lessons = answered.select("dataset", F.lit(0).alias("member"), "example_id", "features", F.col("noisy_label").alias("label"))
    networks.train_networks(lessons).write.parquet(f"{run}/students")
    students = {r["dataset"]: np.array(r["weights"], dtype=np.float32) for r in spark.read.schema(networks.MODEL_COLUMNS).parquet(f"{run}/students").collect()}

    known = answered.where(F.col("label").isNotNull()).groupBy("dataset")
    label_accuracy = {r[0]: r[1] for r in known.agg(F.avg((F.col("label") == F.col("noisy_label")).cast("double"))).collect()}
    scored = count_correct(test.where(~F.col("student")), students)
    costs = {r["ensemble_id"]: r for r in ensemble.gnmax_epsilon_of(hist.withColumnRenamed("dataset", "ensemble_id"), sigma).collect()}

    rows = []
    for dataset in datasets:
        cost, (n, correct) = costs.get(dataset), scored.get(dataset, (0, 0))
        rows.append(
            (
                dataset,
                shard_rows.get(dataset, 0),
                cost["queries"] if cost else 0,
                label_accuracy.get(dataset),
                correct / n if n else None,
                cost["epsilon"] if cost else None,
                cost["data_independent_epsilon"] if cost else None,
            )
        )
    result = spark.createDataFrame(rows, RESULT)
    records = [(r[0], json.dumps(dict(zip(result.columns, r)) | {"teachers": teachers, "sigma": sigma, "delta": ensemble.DELTA})) for r in rows]
    metrics = spark.createDataFrame(records, "name string, value string").repartition("name")
    metrics.write.partitionBy("name").text(f"{run}/metrics")
    return result


RESULT = (
    "dataset string, shard_rows long, queries long, label_accuracy double, student_accuracy double, "
    "epsilon double, data_independent_epsilon double"
)
