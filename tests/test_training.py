"""Training, accounting of DP-SGD, sharding and smooth-sensitivity jobs: laws and independent checks."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from privspark.operators import features, training
from privspark.plans import smooth, training as jobs
from tests.frames import assert_same, sql_frame


def test_logistic_gradient_matches_sql(spark, sf001):
    assert_same(jobs.logistic_gradient(spark, sf001), sql_frame(sf001, jobs.LOGISTIC_GRADIENT_SQL))


def test_logistic_gradient_norm_law(spark, sf001):
    rows = jobs.logistic_gradient(spark, sf001).collect()
    n = rows[0]["n"]
    assert math.sqrt(sum(r["grad"] ** 2 for r in rows)) <= n * 1.0 + 1e-9


def test_sampled_gaussian_accountant():
    orders = np.arange(2, 512, dtype=float)
    # q = 1 is the plain Gaussian mechanism: a / (2 z^2) per step
    assert training.sampled_gaussian_rdp(1.0, 2.0, np.array([2.0, 10.0])) == pytest.approx([0.25, 1.25])
    # a small sampling rate costs much less than the full Gaussian
    assert training.sampled_gaussian_rdp(0.01, 1.0, np.array([8.0]))[0] < 8 / 2 / 100
    z = training.calibrate_noise(0.1, 100, 4.0, 1e-5, orders)
    assert training.dpsgd_epsilon(0.1, z, 100, 1e-5, orders)[0] <= 4.0
    assert training.dpsgd_epsilon(0.1, z - 0.01, 100, 1e-5, orders)[0] > 4.0


def test_clipping_bounds_each_example():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(50, 8))
    y = rng.integers(0, 3, 50)
    w = rng.normal(size=3 * 9)
    for i in range(50):
        g, _, _ = training.batch_gradient(x[i : i + 1], y[i : i + 1], w, 3, clip=1.0)
        assert np.linalg.norm(g) <= 1.0 + 1e-9


def test_keyed_sampling_is_deterministic():
    ids = np.arange(1000)
    a = training.keyed_uniform(7, 1, 3, ids)
    assert np.array_equal(a, training.keyed_uniform(7, 1, 3, ids))
    assert 0.45 < a.mean() < 0.55
    assert not np.array_equal(a, training.keyed_uniform(7, 1, 4, ids))


def test_participations_follow_the_sampling_rate(spark):
    """One epoch reads about N rows, every step about rate * N of them, whatever the other steps drew."""
    n, rate = 20_000, 0.02
    steps = round(1 / rate)
    data = spark.range(n).select(F.col("id").alias("example_id"), F.lit("g").alias("g"), F.array(F.lit(1.0)).alias("features"), F.lit(1).alias("label"))
    model = training.Model(0, "g", 1, sample_rate=rate, epoch=steps, steps=steps)
    drawn = training.participations(data.repartition(3), [model], "g", 5, 0)
    per_step = {r["step"]: r["count"] for r in drawn.groupBy("step").count().collect()}
    assert sorted(per_step) == list(range(steps))
    assert abs(sum(per_step.values()) - n) < 5 * math.sqrt(n)
    assert all(abs(c - rate * n) < 5 * math.sqrt(rate * n) for c in per_step.values())
    ids, rows = np.arange(200_000), []
    for at, step in training.drawn_steps(ids, 0.5, 2, 9, 0):
        rows += list(zip(at.tolist(), step.tolist()))
    assert len(set(rows)) == len(rows)
    both = len(rows) - len({r for r, _ in rows})
    assert abs(both / len(ids) - 0.25) < 0.01


def test_full_rate_joins_every_step():
    rows = [(r, s) for at, step in training.drawn_steps(np.arange(3), 1.0, 4, 1, 0) for r, s in zip(at.tolist(), step.tolist())]
    assert sorted(rows) == [(r, s) for r in range(3) for s in range(4)]


@pytest.mark.parametrize("replica_rows", [10_000, 500])
def test_training_matches_plain_steps(spark, replica_rows):
    """Epochs of a job equal steps taken one by one; several replicas learn the same."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 4))
    y = (x[:, 0] > 0).astype(int)
    data = spark.createDataFrame([(i, "g", v.tolist(), int(t)) for i, (v, t) in enumerate(zip(x, y))], "example_id long, g string, features array<double>, label int")
    plan = training.schedule(1500, 50, replica_rows)
    model = training.Model(0, "g", 4, classes=2, lr=0.1, steps=3 * plan["epoch"], **plan)
    history = training.train(data.repartition(4), [model], "g", 3)
    assert len(history) == 3 and plan["replicas"] == math.ceil(1500 / replica_rows)
    assert (training.predict(x, model.weights, 2) == y).mean() > 0.95
    if plan["replicas"] == 1:
        w, v = np.zeros(10), np.zeros(10)
        for epoch in range(3):
            drawn = [(s, r) for rows, at in training.drawn_steps(np.arange(1500), plan["sample_rate"], plan["epoch"], 3, epoch) for r, s in zip(rows, at)]
            for step in range(plan["epoch"]):
                own = [r for s, r in drawn if s == step]
                g, _, n = training.batch_gradient(x[own], y[own], w, 2, None)
                v = 0.9 * v + g / max(n, 1)
                w = w - 0.1 * v
        assert model.weights == pytest.approx(w, abs=1e-9)


def test_private_steps_without_rows_add_noise():
    model = training.Model(0, "g", 2, clip=1.0, noise_multiplier=1.0, expected_batch=1.0, steps=5, epoch=5)
    (after, _, n), = training.run_epoch([model], iter(()), 4, 0)
    assert n == 0 and after.weights.any() and not model.weights.any()


def test_contiguous_shards(spark):
    df = spark.range(0, 103).select(F.col("id").alias("k")).repartition(7)
    out = features.contiguous_shards(df, "k", 10).collect()
    assert len(out) == 100
    assert all(r["shard"] == r["k"] // 10 for r in out)


def test_dpsgd_training_within_budget(spark, sf01):
    r = jobs.dpsgd_training(spark, sf01, seed=3).first()
    assert 3.9 < r["epsilon_spent"] <= 4.0
    assert r["test_accuracy"] > 0.5


def test_public_constants_alone_normalize_private_images(spark, sf01, odd):
    rows = jobs.dpsgd_public_normalization(spark, sf01, seed=3).collect()
    assert len(rows) == 3
    public = spark.read.parquet(f"{sf01}/public_images.parquet").dropDuplicates(["image_id"]).collect()
    for r in rows:
        own = [p for p in public if p.dataset == r.dataset and p.pixels and len(p.pixels) == p.channels * p.height * p.width]
        pixels = np.array([p.pixels for p in own]).reshape(len(own), own[0].channels, -1) / 255
        assert r["mean"] == pytest.approx(pixels.mean(axis=(0, 2))) and r["std"] == pytest.approx(pixels.std(axis=(0, 2)))
        assert r.epsilon_spent <= 4.0 and r.test_accuracy > 0.5
    assert jobs.dpsgd_public_normalization(spark, odd, seed=3).count() >= 1


def test_teachers_classify_public_images(spark, sf01, tmp_path):
    store = str(tmp_path / "models")
    got = jobs.ensemble_public_predictions(spark, sf01, teachers=20, model_dir=store, seed=1).toPandas()
    images = spark.read.parquet(f"{sf01}/public_images.parquet").dropDuplicates(["image_id"]).toPandas()
    valid = images[[len(p) == c * h * w for p, c, h, w in zip(images.pixels, images.channels, images.height, images.width)]]
    assert len(got) == 20 * len(valid) == len(got.drop_duplicates(["teacher_id", "image_id"]))
    probs = np.stack(got.probs.to_numpy())
    assert probs.shape[1] == 10 and probs.min() >= 0 and np.allclose(probs.sum(axis=1), 1, atol=1e-5)
    labels = got.merge(valid[["image_id", "label"]], on="image_id").dropna()
    assert (np.stack(labels.probs.to_numpy()).argmax(axis=1) == labels.label).mean() > 0.5
    again = jobs.ensemble_public_predictions(spark, sf01, teachers=20, model_dir=store, seed=2).toPandas()
    key = ["teacher_id", "image_id"]
    assert (np.stack(again.sort_values(key).probs) == np.stack(got.sort_values(key).probs)).all()


def test_teachers_reach_their_floor(spark, sf01):
    rows = jobs.teacher_ensemble_training(spark, sf01, teachers=5, seed=1).collect()
    assert min(r.shard_rows for r in rows) >= 200 and np.mean([r.test_accuracy for r in rows]) >= 0.6


def test_train_rdp_gd_budget(spark, sf001):
    rows = jobs.train_rdp_gd(spark, sf001, steps=4, seed=1).collect()
    assert [r["step"] for r in rows] == [1, 2, 3, 4]
    assert rows[-1]["rdp_spent"] == pytest.approx(1.0)
    assert rows[0]["noise_sd"] == pytest.approx(math.sqrt(10 * 4 / 2))


def test_teachers_resume_from_store(spark, sf001, tmp_path):
    store = str(tmp_path / "models")
    first = jobs.teacher_ensemble_training(spark, sf001, teachers=5, steps=5, model_dir=store, seed=1)
    a = {r["teacher_id"]: r for r in first.collect()}
    assert sorted(a) == list(range(5))
    second = {r["teacher_id"]: r for r in jobs.teacher_ensemble_training(spark, sf001, teachers=5, steps=5, model_dir=store, seed=2).collect()}
    assert a == second
    assert spark.read.parquet(store).count() == 5


def test_grid_laws(spark, sf01):
    rows = jobs.sgd_dpsgd_grid(spark, sf01, seed=5).collect()
    assert len(rows) == 24 and all(r["status"] == "OK" for r in rows)
    for r in rows:
        assert r["best_accuracy"] >= r["final_accuracy"]
        if r["private"]:
            assert r["epsilon_achieved"] <= r["epsilon_target"]
        elif r["dataset"] == "glyphs":
            assert r["final_accuracy"] >= 0.6


def test_grid_goes_on_when_a_dataset_fails(spark, sf0001, monkeypatch):
    train = training.train

    def failing(data, models, group_col, seed):
        if any(m.group == "objects" for m in models):
            raise RuntimeError("made up for the test")
        return train(data, models, group_col, seed)

    monkeypatch.setattr(training, "train", failing)
    rows = jobs.sgd_dpsgd_grid(spark, sf0001, seed=5).collect()
    assert {(r["dataset"], r["status"]) for r in rows} == {("glyphs", "OK"), ("storefront", "OK"), ("objects", "FAIL")}


def test_smooth_sensitivity_and_calibration(spark, sf001):
    ss = smooth.smooth_sensitivity(spark, sf001).collect()
    assert all(r["smooth_sensitivity"] >= 0 for r in ss)
    eps = smooth.epsilon_with_release_cost(spark, sf001).first()
    assert eps["data_dependent_epsilon"] <= eps["epsilon"] + 1e-12
    assert eps["epsilon"] <= eps["data_independent_epsilon"] + 1e-12
    cal = sorted(smooth.calibrate_sigma(spark, sf001).collect(), key=lambda r: r["target_eps"])
    assert all(r["achieved_eps"] <= r["target_eps"] + 1e-9 for r in cal)
    assert [r["sigma"] for r in cal] == sorted((r["sigma"] for r in cal), reverse=True)


def test_data_independent_sigma_golden():
    # published data-independent sigmas for 1,000 queries at epsilon 1, 4 and 8
    assert smooth.data_independent_sigma(1000, 1.0) == pytest.approx(219.17, abs=0.02)
    assert smooth.data_independent_sigma(1000, 4.0) == pytest.approx(58.0, abs=0.02)
    assert smooth.data_independent_sigma(1000, 8.0) == pytest.approx(30.91, abs=0.02)


def test_hash_shards_keep_every_row(spark):
    df = spark.range(0, 103).select(F.col("id").alias("k"))
    out = features.hash_shards(df, "k", 10, "s").collect()
    assert len(out) == 103
    assert all(0 <= r["shard"] < 10 for r in out)
    again = {r["k"]: r["shard"] for r in features.hash_shards(df.repartition(5), "k", 10, "s").collect()}
    assert all(again[r["k"]] == r["shard"] for r in out)
