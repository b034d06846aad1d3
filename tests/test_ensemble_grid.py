"""Training per shard and the grid of teacher ensembles."""

from __future__ import annotations

from tempfile import TemporaryFile

import numpy as np
import pytest
from pyspark.sql import functions as F

from privspark.operators import shard_training
from privspark.operators.training import batch_gradient
from privspark.plans import ensemble_grid as grid
from privspark.plans.smooth import data_independent_epsilon


def points(spark, n=40):
    """Two shards of points whose class is the sign of their first feature."""
    x = (F.col("id") % 7 - 3).cast("float")
    return spark.range(n).select(
        F.concat(F.lit("s"), F.col("id") % 2).alias("shard"), F.col("id").alias("example_id"),
        F.array(x, F.lit(1.0).cast("float")).alias("features"), (x > 0).cast("int").alias("label"),
    )


def weights(df):
    return {(r["shard"], r["epochs"]): np.array(r["weights"]) for r in df.collect()}


def test_shards_learn_as_plain_gradient_descent_does(spark, tmp_path):
    rows = points(spark)
    found = weights(shard_training.fit_shards(rows, (2, 5), str(tmp_path / "one"), seed=1))
    assert set(found) == {("s0", 2), ("s0", 5), ("s1", 2), ("s1", 5)}
    for shard in ("s0", "s1"):
        own = rows.where(F.col("shard") == shard).toPandas()
        x, y = np.stack(own["features"]).astype(float), own["label"].to_numpy()
        w, v = np.zeros(30), np.zeros(30)
        for epoch in range(1, 6):
            gradient, _, n = batch_gradient(x, y, w, 10, None)
            v = 0.9 * v + gradient / n
            w = w - 0.1 * v
            if epoch in (2, 5):
                assert found[shard, epoch] == pytest.approx(w, abs=1e-5)


def test_weights_travel_between_jobs(spark, tmp_path, monkeypatch):
    whole = weights(shard_training.fit_shards(points(spark), (2, 5), str(tmp_path / "one"), seed=1, batch=8))
    monkeypatch.setattr(shard_training, "JOB_ROWS", 80)
    parts = weights(shard_training.fit_shards(points(spark), (2, 5), str(tmp_path / "many"), seed=1, batch=8))
    assert set(whole) == set(parts)
    for key, w in whole.items():
        assert parts[key] == pytest.approx(w, abs=1e-4)


def test_epochs_reread_a_shard_instead_of_repeating_its_rows(monkeypatch):
    """A shard of several blocks: each epoch sees every row once, in another order."""
    monkeypatch.setattr(shard_training, "BLOCK", 4 * 3 * 8 * 2)
    rows = np.arange(150, dtype=np.float32).reshape(50, 3)
    with TemporaryFile() as file:
        file.write(rows.tobytes())
        seen = [np.concatenate([*shard_training.mini_batches(file, 3, 8, np.random.default_rng(epoch))]) for epoch in (1, 2)]
    assert all((epoch[np.argsort(epoch[:, 0])] == rows).all() for epoch in seen)
    assert (seen[0] != seen[1]).any()


def test_disk_use_does_not_follow_epochs(spark, tmp_path):
    """The rows that reach the tasks of a job are those given, however many epochs it runs."""
    taken = []
    dealt = type(points(spark)).mapInArrow
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(points(spark)), "mapInArrow", lambda self, *a, **b: taken.append(self.count()) or dealt(self, *a, **b))
        assert shard_training.fit_shards(points(spark), (50,), str(tmp_path / "one"), seed=1).count() == 2
    assert taken == [40]


@pytest.mark.parametrize("queries,target", [(1, 8.0), (49, 1.0), (1000, 4.0), (3, 50.0)])
def test_noise_level_spends_its_target(queries, target):
    levels = grid.noise_levels(queries, target)
    sigma, eps = levels[-1]
    assert target - grid.SLACK <= eps <= target
    assert eps == data_independent_epsilon(queries, sigma)
    assert data_independent_epsilon(queries, sigma * 0.99) > target


def test_grid_keeps_its_teachers_and_reports_empty_shards(spark, sf001, tmp_path, monkeypatch):
    folder = str(tmp_path)
    run = lambda: grid.ensemble_training_grid(spark, sf001, (5, 500), (30,), (1.0, 8.0), out_dir=folder, seed=3).collect()
    first = {(r["dataset"], r["nb_teachers"], r["target_eps"]): r for r in run()}
    assert len(first) == 3 * 2 * 2
    for (_, teachers, target), r in first.items():
        if teachers == 500:
            assert (r["shard_rows"], r["status"], r["sigma"], r["accuracy"]) == (0, "FAIL", None, None)
        else:
            assert r["status"] == "OK" and target - 0.1 <= r["achieved_eps"] <= target
    kept = grid.stored_models(spark, f"{folder}/teachers")
    assert kept.count() == 3 * 5

    trained = []
    fit = grid.fit_shards
    monkeypatch.setattr(grid, "fit_shards", lambda rows, epochs, folder, seed: trained.append(folder) or fit(rows, epochs, folder, seed))
    again = run()
    assert {r["status"] for r in again if r["nb_teachers"] == 5} == {"OK"}
    assert not [f for f in trained if "teacher_states" in f]
    assert spark.read.schema(grid.MODELS).parquet(f"{folder}/teachers").count() == 3 * 5
    assert spark.read.text(f"{folder}/summary_tsv").count() == 2 * len(first)
