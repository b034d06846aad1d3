"""Training jobs: clipped logistic gradients, noisy gradient descent, DP-SGD, teacher ensembles,
students labeled by noisy votes, and the SGD / DP-SGD experiment grid.
"""

from __future__ import annotations

import json
import logging
import math
import secrets
import time
from collections.abc import Callable
from dataclasses import replace
from functools import reduce
from itertools import product, zip_longest
from operator import or_

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privspark.functions import noise
from privspark.operators import features, training
from privspark.plans import ensemble
from privspark.plans import examples as ex
from privspark.session import fresh_output_dir

GLYPHS = "glyphs"
CLIP = 1.0
DELTA = 1e-5
DPSGD_ORDERS = np.arange(2, 512, dtype=float)


def _seed() -> int:
    return secrets.randbits(63)


def glyph_rows(spark: SparkSession, root: str, split: str = "train") -> DataFrame:
    """Valid, distinct, labeled glyph examples of one split with features = pixels / 255."""
    df = ex.valid_examples(spark, root, (F.col("dataset") == GLYPHS) & (F.col("split") == split) & F.col("label").isNotNull())
    return ex.scaled(df)


def logistic_gradient(spark: SparkSession, root: str, weights: list[float] | None = None, clip: float = CLIP) -> DataFrame:
    """Sum of per-example clipped logistic-loss gradients over glyph training images (label 1 vs rest)."""
    rows = glyph_rows(spark, root).select("features", F.when(F.col("label") == 1, 1).otherwise(-1).alias("y"))
    w = weights if weights is not None else [0.0] * 256
    return training.sum_positions(training.clipped_logistic_gradients(rows, w, clip))


LOGISTIC_GRADIENT_SQL = """
WITH r AS (SELECT DISTINCT ON (example_id) * FROM examples),
v AS (SELECT example_id, CASE WHEN label = 1 THEN 1.0 ELSE -1.0 END AS y, list_transform(pixels, lambda p: (p / 255.0)::FLOAT) AS x
      FROM r WHERE dataset = 'glyphs' AND split = 'train' AND label IS NOT NULL AND pixels IS NOT NULL
        AND len(pixels) = channels * height * width AND list_bool_and(list_transform(pixels, lambda p: p BETWEEN 0 AND 255))
        AND label BETWEEN 0 AND 9),
g AS (SELECT example_id, list_transform(x, lambda e: -y * e / 2.0) AS g FROM v),
s AS (SELECT example_id, g, sqrt(list_sum(list_transform(g, lambda e: e * e))) AS norm FROM g),
c AS (SELECT example_id, CASE WHEN norm > 1.0 THEN list_transform(g, lambda e: e / norm) ELSE g END AS g FROM s)
SELECT (i - 1)::INT AS pos, sum(g[i]) AS grad, count(*)::BIGINT AS n FROM c, range(1, 257) t(i) GROUP BY i
"""


def train_rdp_gd(
    spark: SparkSession,
    root: str,
    steps: int = 20,
    alpha: float = 10.0,
    epsilon_bar: float = 1.0,
    clip: float = CLIP,
    lr: float = 0.1,
    seed: int | None = None,
) -> DataFrame:
    """Full-batch noisy gradient descent for logistic regression under an even Renyi-DP split.

    Each step is one distributed sum of clipped gradients; Gaussian noise of sd
    C*sqrt(alpha*T/(2*epsilon_bar)) per coordinate makes every step (alpha, epsilon_bar/T)-RDP.
    """
    rng = np.random.default_rng(_seed() if seed is None else seed)
    rows = glyph_rows(spark, root).select("features", F.when(F.col("label") == 1, 1).otherwise(-1).alias("y")).persist()
    sigma = clip * math.sqrt(alpha * steps / (2.0 * epsilon_bar))
    dim = 256
    w = np.zeros(dim)
    out = []

    def pass_over(weights: np.ndarray) -> tuple[np.ndarray, float, int]:
        # one job: clipped gradient sums at positions 0..dim-1, summed loss at position dim
        sums = training.sum_positions(training.clipped_logistic_gradients(rows, list(weights), clip, with_loss=True)).collect()
        vec = np.zeros(dim + 1)
        n = 0
        for r in sums:
            vec[r["pos"]] = r["grad"]
            n = max(n, r["n"])
        return vec[:dim], vec[dim], n

    g, _, n = pass_over(w)
    for step in range(1, steps + 1):
        noisy = (g + rng.normal(0.0, sigma, dim)) / max(n, 1)
        w = w - lr * noisy
        g, loss_sum, n = pass_over(w)
        out.append((step, float(sigma), float(step * epsilon_bar / steps), float(loss_sum / max(n, 1))))
    rows.unpersist()
    schema = "step int, noise_sd double, rdp_spent double, loss double"
    return spark.createDataFrame(out, schema)


def private_models(
    train: DataFrame, test: DataFrame, target: float, epochs: int, batch: int, lr: float, seed: int
) -> list[tuple[training.Model, float, float | None]]:
    """One DP-SGD model per ``group`` of ``train``, each with the epsilon spent and its test accuracy.

    Poisson sampling at rate q = min(1, batch/N), per-example clipping to 1.0, Gaussian noise z*C per
    coordinate, division by the expected batch; z is the smallest multiplier (to 0.01) whose
    sampled-Gaussian RDP over ceil(epochs/q) steps gives epsilon <= target.
    """
    sizes = train.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.first(F.size("features")).alias("dim")).collect()
    models, spent = [], {}
    for i, r in enumerate(sorted(sizes, key=lambda r: r["group"])):
        q = min(1.0, batch / r["n"])
        steps = math.ceil(epochs / q)
        z = training.calibrate_noise(q, steps, target, DELTA, DPSGD_ORDERS)
        spent[i] = training.dpsgd_epsilon(q, z, steps, DELTA, DPSGD_ORDERS)[0]
        models.append(
            training.Model(i, r["group"], r["dim"], lr=lr, sample_rate=q, epoch=math.ceil(1 / q), clip=CLIP, noise_multiplier=z,
                           expected_batch=q * r["n"], steps=steps)
        )
    training.train(train, models, "group", seed)
    scores = training.evaluate(test, models, "group") if models else {}
    accuracy = {i: correct / scored for i, (scored, correct) in scores.items() if scored}
    return [(m, spent[m.model_id], accuracy.get(m.model_id)) for m in models]


def dpsgd_training(
    spark: SparkSession,
    root: str,
    target: float = 4.0,
    epochs: int = 5,
    batch: int = 256,
    lr: float = 0.1,
    seed: int | None = None,
) -> DataFrame:
    """Train a glyph classifier with DP-SGD to a target epsilon at delta 1e-5.

    Pixels are centred by fixed constants, so no statistic of the private images escapes the accounting.
    """
    rows = {split: centred(glyph_rows(spark, root, split)).withColumn("group", F.lit(GLYPHS)) for split in ("train", "test")}
    train = rows["train"].persist()
    found = private_models(train, rows["test"], target, epochs, batch, lr, _seed() if seed is None else seed)
    train.unpersist()
    out = [(float(target), m.noise_multiplier, m.steps, eps, accuracy) for m, eps, accuracy in found]
    return spark.createDataFrame(out, "epsilon_target double, noise_multiplier double, steps long, epsilon_spent double, test_accuracy double")


def public_constants(spark: SparkSession, root: str) -> DataFrame:
    """(dataset, channel, pixels, mean, std) of all valid public images."""
    return ex.channel_stats_of(ex.valid_examples(spark, root, table="public_images", key="image_id"))


def dpsgd_public_normalization(
    spark: SparkSession, root: str, target: float = 4.0, epochs: int = 5, batch: int = 256, lr: float = 0.1,
    out_dir: str | None = None, seed: int | None = None,
) -> DataFrame:
    """A DP-SGD model per image dataset, its pixels normalized with constants of public images.

    Private images touch nothing but the noisy gradient sums, so epsilon covers all their use.
    Constants and models are stored as tables for reuse. A dataset without public images is only
    scaled to [0, 1].
    """
    path = out_dir or fresh_output_dir(spark, "dpsgd_public_normalization")
    public_constants(spark, root).write.mode("errorifexists").parquet(f"{path}/constants")
    constants = spark.read.parquet(f"{path}/constants")
    labeled = ex.scaled(ex.valid_examples(spark, root, F.col("label").isNotNull()))
    rows = ex.normalize(labeled, constants, how="left").withColumn("group", F.col("dataset"))
    train = rows.where(F.col("split") == "train").persist()
    found = private_models(train, rows.where(F.col("split") == "test"), target, epochs, batch, lr, _seed() if seed is None else seed)
    train.unpersist()
    schema = "dataset string, epsilon_target double, noise_multiplier double, steps long, epsilon_spent double, test_accuracy double, weights array<double>"
    models = [(m.group, float(target), m.noise_multiplier, m.steps, eps, accuracy, m.weights.tolist()) for m, eps, accuracy in found]
    spark.createDataFrame(models, schema).write.mode("errorifexists").parquet(f"{path}/models")
    known = constants.groupBy("dataset").agg(F.array_sort(F.collect_list(F.struct("channel", "mean", "std"))).alias("c"))
    return spark.read.parquet(f"{path}/models").join(known, "dataset", "left").select(
        "dataset", F.col("c.mean").alias("mean"), F.col("c.std").alias("std"), *[c.split()[0] for c in schema.split(", ")[1:-1]]
    )


def normalized(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """Normalize scaled examples with the training split's per-channel constants."""
    train = ex.valid_examples(spark, root, F.col("split") == "train")
    return ex.normalize(df, ex.channel_stats_of(train))


def centred(df: DataFrame) -> DataFrame:
    """Scaled pixels moved from [0, 1] to [-2, 2] by fixed constants."""
    return df.withColumn("features", F.transform("features", lambda v: ((v - 0.5) * 4).cast("float")))


MODEL_SCHEMA = T.StructType(
    [
        T.StructField("teacher_id", T.IntegerType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("shard_rows", T.LongType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
    ]
)


def stored_teachers(
    spark: SparkSession, shards: DataFrame, store: str, seed: int, steps: int = 60, epochs: int = 2, batch: int = 64, lr: float = 0.1
) -> list:
    """The teachers of all ``shards`` (dataset, teacher, example_id, features, label), as rows of the store.

    Models are stored one row per teacher, and only teachers without a stored model are trained, side
    by side. They learn in mini-batches for ``epochs`` passes over their shard, or ``steps`` steps if
    that is more.
    """
    shards = shards.withColumn("group", F.concat_ws("/", "dataset", "teacher")).persist()
    sizes = shards.groupBy("dataset", "teacher", "group").agg(F.count(F.lit(1)).alias("n"), F.first(F.size("features")).alias("dim"))
    wanted = {r["group"]: r for r in sizes.collect()}

    def held() -> dict:
        try:
            rows = spark.read.schema(MODEL_SCHEMA).parquet(store).dropDuplicates(["dataset", "teacher_id"]).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = []
        return {f"{r['dataset']}/{r['teacher_id']}": r for r in rows}

    missing = sorted(set(wanted) - set(held()))
    plans = {g: training.schedule(wanted[g]["n"], batch) for g in missing}
    models = [
        training.Model(i, g, wanted[g]["dim"], lr=lr, steps=max(steps, epochs * plans[g]["epoch"]), **plans[g]) for i, g in enumerate(missing)
    ]
    if models:
        training.train(shards, models, "group", seed)
        new = [(wanted[m.group]["teacher"], wanted[m.group]["dataset"], wanted[m.group]["n"], m.weights.tolist()) for m in models]
        spark.createDataFrame(new, MODEL_SCHEMA).write.mode("append").parquet(store)
    shards.unpersist()
    return list(held().values())


def teacher_ensemble_training(
    spark: SparkSession,
    root: str,
    teachers: int = 50,
    dataset: str = GLYPHS,
    model_dir: str | None = None,
    seed: int | None = None,
    sharding: str = "contiguous",
    **learning,
) -> DataFrame:
    """Train one non-private teacher per contiguous shard and score each on the test split.

    ``sharding="hash"`` assigns rows by a keyed hash of example_id instead, so inserting a row
    does not move every later row to another teacher (all rows are kept). A rerun with the same
    ``model_dir`` trains only the teachers without a stored model; ``learning`` is passed on to
    ``stored_teachers``.
    """
    seed = _seed() if seed is None else seed
    base = ex.valid_examples(spark, root, (F.col("dataset") == dataset) & F.col("label").isNotNull())
    scaled = normalized(spark, root, ex.scaled(base))
    train = scaled.where(F.col("split") == "train")
    if sharding == "hash":
        sharded = features.hash_shards(train, "example_id", teachers, str(seed))
    elif sharding == "contiguous":
        sharded = features.contiguous_shards(train, "example_id", teachers)
    else:
        raise ValueError("sharding must be 'contiguous' or 'hash'")
    store = model_dir or fresh_output_dir(spark, "teachers")
    found = {r["teacher_id"]: r for r in stored_teachers(spark, sharded.withColumnRenamed("shard", "teacher"), store, seed, **learning) if r["dataset"] == dataset}
    test = scaled.where(F.col("split") == "test")
    models = [training.Model(t, dataset, len(r["weights"]) // 10 - 1, weights=np.array(r["weights"])) for t, r in found.items()]
    scores = {t: correct / n for t, (n, correct) in (training.evaluate(test, models, "dataset") if models else {}).items() if n}
    out = [(t, found[t]["shard_rows"] if t in found else 0, scores.get(t)) for t in sorted({*range(teachers), *found})]
    return spark.createDataFrame(out, "teacher_id int, shard_rows long, test_accuracy double")


def ensemble_public_predictions(
    spark: SparkSession, root: str, teachers: int = 100, model_dir: str | None = None, seed: int | None = None, **learning
) -> DataFrame:
    """Class probabilities that every teacher of every dataset gives to the dataset's public images.

    Normalization constants come from public images, so a teacher depends on its own shard alone.
    Models are stored, and only missing ones are trained; the predictions are written as a table.
    """
    constants = public_constants(spark, root).persist()
    train = ex.valid_examples(spark, root, (F.col("split") == "train") & F.col("label").isNotNull())
    train = ex.normalize(ex.scaled(train), constants, how="left").persist()
    datasets = [r["dataset"] for r in train.select("dataset").distinct().collect()]
    shards = [features.contiguous_shards(train.where(F.col("dataset") == d), "example_id", teachers) for d in sorted(datasets)]
    store = model_dir or fresh_output_dir(spark, "public_teachers")
    found = []
    if shards:
        found = stored_teachers(spark, reduce(DataFrame.unionByName, shards).withColumnRenamed("shard", "teacher"), store, _seed() if seed is None else seed, **learning)
    models = [training.Model(i, r["dataset"], len(r["weights"]) // 10 - 1, weights=np.array(r["weights"])) for i, r in enumerate(found)]
    names = spark.createDataFrame([(i, r["dataset"], r["teacher_id"]) for i, r in enumerate(found)], "model_id long, dataset string, teacher_id int")
    public = ex.valid_examples(spark, root, table="public_images", key="image_id").withColumn("split", F.lit("public"))
    images = ex.normalize(ex.scaled(public.withColumnRenamed("image_id", "example_id")), constants)
    probs = training.predict_proba(images, models, "dataset").join(F.broadcast(names), "model_id")
    path = fresh_output_dir(spark, "public_predictions")
    probs.select("dataset", "teacher_id", F.col("example_id").alias("image_id"), F.col("probs").cast("array<float>").alias("probs")).write.mode("append").parquet(path)
    train.unpersist()
    constants.unpersist()
    return spark.read.schema("dataset string, teacher_id int, image_id long, probs array<float>").parquet(path)


def train_students(
    spark: SparkSession, root: str, sigmas: dict[int, list[float]], steps: int = 60, lr: float = 0.1, seed: int | None = None, noise_seed: str | None = None
):
    """Train one student per (ensemble, sigma) on noisy GNMax labels of its student queries.

    All students train together: each query row is expanded once per configuration of its
    ensemble (a small broadcast table of (ensemble, sigma) pairs), labeled with that sigma's
    noisy arg-max, and an epoch is one job for all students.
    Returns per (ensemble, sigma): (label accuracy, student accuracy, model).
    """
    from privspark.operators import voting

    seed = _seed() if seed is None else seed
    noise_seed = noise_seed or secrets.token_hex(16)
    configs = [(i, e, float(s)) for i, (e, s) in enumerate((e, s) for e, ss in sorted(sigmas.items()) for s in sorted(set(ss)))]
    if not configs:
        return {}
    conf = spark.createDataFrame(configs, "student long, ensemble_id long, sigma double")
    preds = ensemble.predictions(spark, root)
    split = ensemble.student_split(ensemble.histograms(preds)).withColumnRenamed("student", "is_student")
    split = split.join(F.broadcast(conf), "ensemble_id")
    noisy = F.transform(
        "votes", lambda n, j: n.cast("double") + noise.gaussian(noise_seed, "student", F.col("sigma"), "ensemble_id", "query_id", "sigma", j)
    )
    labeled = split.select("ensemble_id", "query_id", "is_student", "student", "sigma", voting.argmax(noisy).alias("noisy_label"))
    # only images that teachers voted on are scaled and normalized
    queried = ex.valid_examples(spark, root).join(preds.select(F.col("query_id").alias("example_id")).distinct(), "example_id", "left_semi")
    images = normalized(spark, root, ex.scaled(queried)).select(F.col("example_id").alias("query_id"), "features", F.col("label").alias("truth"))
    data = labeled.join(images, "query_id").persist()
    students = data.where("is_student")
    label_acc = {
        r["student"]: (r["ok"] / r["n"]) if r["n"] else None
        for r in students.where(F.col("truth").isNotNull()).groupBy("student").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("noisy_label") == F.col("truth")).alias("ok")
        ).collect()
    }
    sizes = students.groupBy("student").agg(F.count(F.lit(1)).alias("n"), F.first(F.size("features")).alias("dim"))
    plans = {r["student"]: (r["dim"], training.schedule(r["n"], 128)) for r in sizes.collect()}
    models = [training.Model(i, i, plans[i][0], lr=lr, steps=max(steps, 2 * plans[i][1]["epoch"]), **plans[i][1]) for i, _, _ in configs if i in plans]
    if models:
        rows = students.select(F.col("query_id").alias("example_id"), F.col("student").alias("group"), "features", F.col("noisy_label").alias("label"))
        training.train(rows, models, "group", seed)
        evals = data.where(~F.col("is_student") & F.col("truth").isNotNull()).select(
            F.col("query_id").alias("example_id"), F.col("student").alias("group"), "features", F.col("truth").alias("label")
        )
        scores = training.evaluate(evals, models, "group")
    else:
        scores = {}
    data.unpersist()
    by_id = {m.model_id: m for m in models}
    out = {}
    for i, e, sgm in configs:
        scored, correct = scores.get(i, (0, 0))
        out[(e, sgm)] = (label_acc.get(i), (correct / scored) if scored else None, by_id.get(i))
    return out


def pate_student(
    spark: SparkSession, root: str, sigma: float = ensemble.GNMAX_SIGMA, out_dir: str | None = None, seed: int | None = None
) -> DataFrame:
    """Label student queries by GNMax votes, train a student, report accuracies and epsilon.

    Epsilon is the GNMax cost of the student queries only. A JSON metrics record per ensemble
    and the student weights are written to ``out_dir``.
    """
    preds = ensemble.predictions(spark, root)
    split = ensemble.student_split(ensemble.histograms(preds))
    student_hist = split.where("student").select("ensemble_id", "query_id", "votes")
    eps = ensemble.gnmax_epsilon_of(student_hist, sigma).collect()
    sizes = {r["ensemble_id"]: r["nb_teachers"] for r in ensemble.ensemble_sizes(preds).collect()}
    results = train_students(spark, root, {r["ensemble_id"]: [sigma] for r in eps}, seed=seed)
    path = out_dir or fresh_output_dir(spark, "pate_student")
    rows, models, records = [], [], []
    for r in eps:
        label_acc, student_acc, model = results.get((r["ensemble_id"], sigma), (None, None, None))
        row = (r["ensemble_id"], sizes.get(r["ensemble_id"]), float(sigma), r["queries"], label_acc, student_acc, r["epsilon"], r["optimal_order"])
        rows.append(row)
        records.append(
            json.dumps(
                {
                    "ensemble_id": r["ensemble_id"],
                    "nb_teachers": sizes.get(r["ensemble_id"]),
                    "noise_scale": sigma,
                    "delta": DELTA,
                    "epsilon": r["epsilon"],
                    "optimal_order": r["optimal_order"],
                    "student_queries": r["queries"],
                    "label_accuracy": label_acc,
                    "student_accuracy": student_acc,
                }
            )
        )
        if isinstance(model, training.Model):
            models.append((r["ensemble_id"], float(sigma), [float(v) for v in model.weights]))
    spark.createDataFrame([(s,) for s in records], "value string").write.mode("errorifexists").text(f"{path}/metrics")
    spark.createDataFrame(models, "ensemble_id long, sigma double, weights array<double>").write.mode("errorifexists").parquet(f"{path}/students")
    schema = (
        "ensemble_id long, nb_teachers long, sigma double, queries long, label_accuracy double, "
        "student_accuracy double, epsilon double, optimal_order double"
    )
    return spark.createDataFrame(rows, schema)


GRID_DATASETS = ("glyphs", "storefront", "objects")
GRID_EPOCHS = (2, 5)
GRID_TARGETS = (None, 1.0, 4.0, 8.0)


def _fmt(v) -> str:
    return "-" if v is None else str(v)


def sgd_dpsgd_grid(
    spark: SparkSession, root: str, out_dir: str | None = None, batch: int = 64, lr: float = 0.01, seed: int | None = None
) -> DataFrame:
    """Train SGD and DP-SGD models over datasets x epochs x target epsilon.

    All runs of a dataset share their batches, and an epoch of all runs is one job. Per epoch the job
    logs loss, test accuracy and epsilon; per run it appends a tab-separated summary row ('-' for
    missing values) and writes a JSON metrics file. A dataset without rows, a run that fails to
    calibrate and a dataset whose training fails become FAIL rows; the others go on.
    """
    seed = _seed() if seed is None else seed
    started = time.time()
    labeled = ex.valid_examples(spark, root, F.col("label").isNotNull() & F.col("dataset").isin(*GRID_DATASETS))
    data = centred(ex.scaled(labeled)).withColumn("group", F.col("dataset"))
    train = data.where(F.col("split") == "train").persist()
    sizes = {r["group"]: r for r in train.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.first(F.size("features")).alias("dim")).collect()}
    runs = [
        {"run_id": i, "dataset": d, "private": t is not None, "epochs": e, "epsilon_target": t}
        for i, (d, e, t) in enumerate(product(GRID_DATASETS, GRID_EPOCHS, GRID_TARGETS), 1)
    ]
    models = []
    for run in runs:
        if run["dataset"] not in sizes:
            continue
        n = sizes[run["dataset"]]["n"]
        q = min(batch / n, 1.0)
        per_epoch = math.ceil(1 / q)
        m = training.Model(run["run_id"], run["dataset"], sizes[run["dataset"]]["dim"], lr=lr, sample_rate=q, epoch=per_epoch, steps=run["epochs"] * per_epoch)
        if run["private"]:
            try:
                m.noise_multiplier = training.calibrate_noise(q, m.steps, run["epsilon_target"], DELTA, DPSGD_ORDERS)
            except ValueError:
                continue
            m.clip, m.expected_batch = CLIP, q * n
        models.append(m)
    history = _trained_or_left_out(train, models, seed)
    train.unpersist()
    # every epoch's state of every run is scored in one pass over the test images
    states = [(epoch, m, loss / n if n else None) for epoch, ended in enumerate(history, 1) for m, loss, n in ended]
    test = data.where(F.col("split") == "test")
    scores = training.evaluate(test, [replace(m, model_id=i) for i, (_, m, _) in enumerate(states)], "group") if states else {}
    epochs_of: dict[int, list[tuple]] = {}
    for i, (epoch, m, loss) in enumerate(states):
        scored, correct = scores.get(i, (0, 0))
        eps = training.dpsgd_epsilon(m.sample_rate, m.noise_multiplier, epoch * m.epoch, DELTA, DPSGD_ORDERS)[0] if m.clip else None
        epochs_of.setdefault(m.model_id, []).append((m.model_id, epoch, loss, correct / scored if scored else None, eps))
    rows, summary, records = [], [], []
    for run in runs:
        logged = epochs_of.get(run["run_id"], [])
        eps, final = (logged[-1][4], logged[-1][3]) if logged else (None, None)
        best = max((r[3] for r in logged if r[3] is not None), default=None)
        status = "OK" if logged else "FAIL"
        rows.append((run["dataset"], run["private"], run["epochs"], run["epsilon_target"], eps, final, best, status))
        summary.append("\t".join(_fmt(v) for v in (run["dataset"], run["epochs"], run["epsilon_target"], eps, final, best, round(time.time() - started, 2), status)))
        records.append((run["run_id"], json.dumps(run | {"epsilon_achieved": eps, "final_accuracy": final, "best_accuracy": best, "status": status})))
    path = out_dir or fresh_output_dir(spark, "sgd_dpsgd_grid")
    # one JSON metrics file per run, written by a single job
    metrics = spark.createDataFrame(records, "run long, value string").repartition("run")
    metrics.write.mode("append").partitionBy("run").text(f"{path}/metrics")
    every = [r for logged in epochs_of.values() for r in logged]
    spark.createDataFrame(every, "run_id long, epoch int, loss double, accuracy double, epsilon double").write.mode("append").parquet(f"{path}/epochs")
    spark.createDataFrame([(s,) for s in summary], "value string").coalesce(1).write.mode("append").text(f"{path}/summary_tsv")
    schema = (
        "dataset string, private boolean, epochs int, epsilon_target double, epsilon_achieved double, "
        "final_accuracy double, best_accuracy double, status string"
    )
    return spark.createDataFrame(rows, schema)


def _trained_or_left_out(train: DataFrame, models: list[training.Model], seed: int) -> list[list[tuple[training.Model, float, int]]]:
    """The history of all models; if a job fails, datasets are trained one by one and failing ones left out."""
    fresh = [replace(m) for m in models]
    try:
        return training.train(train, models, "group", seed)
    except Exception:
        groups = sorted({m.group for m in fresh})
        logging.getLogger(__name__).exception("Training failed for %s", ", ".join(groups))
    if len(groups) < 2:
        return []
    parts = [_trained_or_left_out(train, [m for m in fresh if m.group == g], seed) for g in groups]
    return [sum(ended, []) for ended in zip_longest(*parts, fillvalue=[])]


def by_parts(run: Callable[[list], dict], parts: list) -> dict:
    """``run(parts)``; if that fails, what it gives for each part alone, without those that fail again."""
    try:
        return run(parts)
    except Exception:
        logging.getLogger(__name__).exception("Failed for %s", parts)
    return {} if len(parts) < 2 else reduce(or_, (by_parts(run, [p]) for p in parts))


def pate_sigma_sweep(spark: SparkSession, root: str, targets=(1.0, 4.0, 8.0), out_dir: str | None = None, seed: int | None = None) -> DataFrame:
    """Calibrate the vote noise for every ensemble and target, then train one student per sigma.

    Stored teacher predictions are reused as they are. Noise levels lie within [5, 310].
    Configurations sharing a sigma share one student. Each configuration appends a tab-separated summary row and each student
    writes a JSON metrics record; a configuration that fails becomes a FAIL row.
    """
    from privspark.plans import smooth as smooth_plan

    preds = ensemble.predictions(spark, root)
    split = ensemble.student_split(ensemble.histograms(preds))
    student_hist = split.where("student").select("ensemble_id", "query_id", "votes").persist()
    sizes = {r["ensemble_id"]: r["nb_teachers"] for r in ensemble.ensemble_sizes(preds).collect()}
    levels = dict.fromkeys(product(sorted(sizes), sorted(targets)), (None, None))

    def calibrate(ensembles: list[int]) -> dict:
        found = smooth_plan.calibrate_sigma_of(spark, root, student_hist.where(F.col("ensemble_id").isin(ensembles)), targets, high=310.0)
        return {(r["ensemble_id"], r["target_eps"]): (r["sigma"], r["achieved_eps"]) for r in found.collect()}

    def learn(ensembles: list[int]) -> dict:
        sigmas = {e: [s for (of, _), (s, _) in levels.items() if of == e and s is not None] for e in ensembles}
        return train_students(spark, root, sigmas, seed=seed)

    levels |= by_parts(calibrate, sorted(sizes))
    students = by_parts(learn, sorted(sizes))
    path = out_dir or fresh_output_dir(spark, "pate_sigma_sweep")
    rows, tsv, records = [], [], {}
    for (ens, target), (sigma, achieved) in levels.items():
        label_acc, student_acc, _ = students.get((ens, sigma), (None, None, None))
        status = "OK" if student_acc is not None and achieved is not None else "FAIL"
        acc, eps = (student_acc, achieved) if status == "OK" else (None, None)
        rows.append((ens, float(target), sizes[ens], sigma, eps, acc, status))
        tsv.append("\t".join(_fmt(v) for v in (ens, sizes[ens], target, sigma, eps, acc, status)))
        record = records.setdefault((ens, sigma), {"ensemble_id": ens, "nb_teachers": sizes[ens], "targets": [], "noise_scale": sigma,
                                                   "epsilon": eps, "label_accuracy": label_acc, "student_accuracy": acc, "delta": DELTA})
        record["targets"].append(target)
    student_hist.unpersist()
    spark.createDataFrame([(s,) for s in tsv], "value string").coalesce(1).write.mode("append").text(f"{path}/summary_tsv")
    spark.createDataFrame([(json.dumps(s),) for s in records.values()], "value string").write.mode("append").text(f"{path}/metrics")
    schema = "ensemble_id long, target_eps double, nb_teachers long, sigma double, achieved_eps double, student_accuracy double, status string"
    return spark.createDataFrame(rows, schema)
