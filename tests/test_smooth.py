"""Smooth sensitivity and its release cost against plain-Python walks, and students trained on noisy votes."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from privspark.operators import smooth as smooth_operators
from privspark.plans import ensemble, smooth
from privspark.plans import training as jobs
from tests import pate_formulas as ref

ORDERS = ref.orders()
SIGMA, CLASSES = 40.0, 10
CHECKED = (0, 30, 60, 110, 190, 225)


@lru_cache(maxsize=None)
def erfc_inverse(y):
    low, high = -6.0, 26.0
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if math.erfc(middle) > y else (low, middle)
    return low


def neighbours(logq):
    """ln of the smallest and largest q after one vote changes."""
    at, half = erfc_inverse(2 * math.exp(logq) / (CLASSES - 1)), (CLASSES - 1) / 2
    return math.log(half * math.erfc(1 / SIGMA + at)), min(math.log(half * math.erfc(-1 / SIGMA + at)), 0.0)


def step(logq, order):
    low, high = neighbours(logq)
    cost = ref.gnmax_rdp(logq, SIGMA, order)
    return max(ref.gnmax_rdp(high, SIGMA, order) - cost, cost - ref.gnmax_rdp(low, SIGMA, order))


@lru_cache(maxsize=None)
def plateau(order):
    """(ln q1, ln q0): between them the votes decide whether the data-dependent cost is used at all."""
    cheaper = lambda logq: ref.gnmax_rdp(logq, SIGMA, order) < order / SIGMA**2 * (1 - 1e-12)
    high = min(-((1 + 1 / SIGMA) ** 2), -(((order - 0.99) / SIGMA) ** 2), -1 / SIGMA**2)
    if not cheaper(high):
        low = high - 1
        while not cheaper(low):
            low = 2 * low - 1
        for _ in range(80):
            middle = (low + high) / 2
            low, high = (middle, high) if cheaper(middle) else (low, middle)
        high = low
    return neighbours(high)[0], high


def walk(votes, teachers, order):
    """Local sensitivity of one query's cost at distances 0 to ``teachers`` - 1."""
    q1, q0 = plateau(order)
    out, v = [step(q1, order)] * teachers, sorted(votes, reverse=True)
    closer = ref.gnmax_logq(v, SIGMA) > q0
    for distance in range(teachers):
        logq = ref.gnmax_logq(v, SIGMA)
        if not (logq > q0 if closer else logq < q1):
            break
        out[distance] = step(logq, order)
        if closer and not v[1]:
            break
        v[0], v[1] = (v[0] + 1, v[1] - 1) if closer else (v[0] - 1, v[1] + 1)
        v.sort(reverse=True)
    return out


@pytest.fixture(scope="module")
def votes(spark, sf001):
    """Per ensemble: its number of teachers and the vote counts of its queries."""
    preds = ensemble.predictions(spark, sf001)
    found = defaultdict(list)
    for r in ensemble.histograms(preds).collect():
        found[r["ensemble_id"]].append(list(r["votes"]))
    return {r["ensemble_id"]: (r["nb_teachers"], found[r["ensemble_id"]]) for r in ensemble.ensemble_sizes(preds).collect()}


def test_gnmax_sensitivity_and_release_cost(spark, sf001, votes):
    got = {(r["ensemble_id"], r["order_idx"], r["distance"]): r["ls"] for r in smooth.gnmax_local_sensitivity(spark, sf001).collect()}
    smoothed = {(r["ensemble_id"], r["order_idx"]): r["smooth_sensitivity"] for r in smooth.smooth_sensitivity(spark, sf001).collect()}
    totals = {r["ensemble_id"]: r for r in smooth.epsilon_with_release_cost(spark, sf001).collect()}
    assert len(got) == len(ORDERS) * sum(t for t, _ in votes.values()) and set(totals) == set(votes)
    for e, (teachers, queries) in votes.items():
        for i in CHECKED:
            want = [sum(d) for d in zip(*(walk(v, teachers, ORDERS[i]) for v in queries))]
            assert [got[e, i, d] for d in range(teachers)] == pytest.approx(want, rel=1e-5, abs=1e-9)
            assert smoothed[e, i] == pytest.approx(max(math.exp(-0.49 / ORDERS[i] * d) * x for d, x in enumerate(want)), rel=1e-5, abs=1e-9)
        curve = []
        for i, a in enumerate(ORDERS):
            cost, ind, b = sum(ref.gnmax_rdp(ref.gnmax_logq(v, SIGMA), SIGMA, a) for v in queries), len(queries) * a / SIGMA**2, 0.49 / a
            unanimous = ref.gnmax_rdp(ref.gnmax_logq([teachers] + [0] * 9, SIGMA), SIGMA, a)
            if abs(unanimous - a / SIGMA**2) <= 1e-8 + 1e-5 * a / SIGMA**2:
                cost = ind
            elif smoothed[e, i] > 0:
                s = (a * math.exp(2 * b) / smoothed[e, i]) ** (1 / 3)
                cost += a * math.exp(2 * b) / s**2 + (b * a - 0.5 * math.log(1 - 2 * a * b)) / (a - 1)
            curve.append(min(cost, ind))
        assert totals[e]["epsilon"] == pytest.approx(ref.best_eps(curve)[0], rel=1e-6)


def test_walks_of_very_clear_votes():
    """Unanimous votes are clear for some orders and weak for others, so both walks are needed."""
    got = smooth_operators.local_sensitivities(np.array([[100] + [0] * 9]), np.array([2.0]), 100, SIGMA)
    for i in CHECKED:
        assert got[:, i] == pytest.approx([2 * x for x in walk([100] + [0] * 9, 100, ORDERS[i])], rel=1e-5, abs=1e-9)


def test_walks_for_some_distances_and_orders():
    votes, times = np.array([[60, 20, 9, 5, 2, 2, 1, 1, 0, 0], [97, 3] + [0] * 8, [30, 30, 30, 10] + [0] * 6]), np.array([2.0, 5.0, 1.0])
    for sigma in (5.0, 12.0, SIGMA):
        every = smooth_operators.local_sensitivities(votes, times, 100, sigma)
        some = smooth_operators.local_sensitivities(votes, times, 100, sigma, 7, slice(20, 90))
        assert some == pytest.approx(every[::7, 20:90], rel=1e-12, abs=1e-15)


def test_threshold_sensitivity(spark, sf001, votes):
    got = {(r["ensemble_id"], r["order_idx"], r["distance"]): r["ls"] for r in smooth.threshold_local_sensitivity(spark, sf001).collect()}
    for e, (teachers, queries) in votes.items():
        for i in CHECKED:
            z = [(0.6 * teachers - v) / 100 for v in range(teachers + 1)]
            cost = [ref.gnmax_rdp(min(ref.log_sf(x), ref.log_sf(-x)), 100 * math.sqrt(2), ORDERS[i]) for x in z]
            near = [max(abs(cost[v] - cost[u]) for u in (v - 1, v + 1) if 0 <= u <= teachers) for v in range(teachers + 1)]
            for d in range(teachers):
                tops = [max(v) for v in queries]
                want = sum(max([near[u] for u in (n + d, n - d) if 0 <= u <= teachers], default=0) for n in tops if d < max(n, teachers - n))
                assert got[e, i, d] == pytest.approx(want, rel=1e-6, abs=1e-12)


def test_students_learn_from_noisy_votes(spark, sf001, tmp_path, votes):
    got = jobs.pate_student(spark, sf001, sigma=5.0, out_dir=str(tmp_path), seed=1).collect()
    records = [json.loads(r[0]) for r in spark.read.text(f"{tmp_path}/metrics").collect()]
    assert {r["ensemble_id"] for r in got} == {r["ensemble_id"] for r in records} == set(votes)
    for r in got:
        assert r["nb_teachers"] == votes[r["ensemble_id"]][0] and 0 < r["queries"] <= len(votes[r["ensemble_id"]][1])
        assert r["epsilon"] <= smooth.data_independent_epsilon(r["queries"], 5.0) + 1e-9
        assert 0 <= r["label_accuracy"] <= 1


def test_students_prepare_only_images_that_teachers_voted_on(spark, sf0001, monkeypatch):
    scaled, given = jobs.ex.scaled, []
    monkeypatch.setattr(jobs.ex, "scaled", lambda images: given.append(images) or scaled(images))
    jobs.pate_student(spark, sf0001, sigma=5.0, seed=1)
    queried = {r["query_id"] for r in ensemble.predictions(spark, sf0001).select("query_id").distinct().collect()}
    assert given and {r["example_id"] for images in given for r in images.select("example_id").collect()} <= queried


def test_students_beat_their_labels(spark, sf01):
    for r in jobs.pate_student(spark, sf01, sigma=20.0, seed=1).collect():
        assert r["label_accuracy"] > 0.5 and r["student_accuracy"] > 0.5


def test_noise_levels_are_the_smallest_that_meet_their_target(spark, sf001):
    hist = ensemble.histograms(ensemble.predictions(spark, sf001))
    shapes = smooth._shapes(spark, sf001, hist)
    for r in smooth.calibrate_sigma_of(spark, sf001, hist, targets=(0.5, 2.0), low=1.0, high=1000.0).collect():
        levels = spark.createDataFrame([(r["ensemble_id"], r["sigma"]), (r["ensemble_id"], r["sigma"] - 0.01)], "ensemble_id long, sigma double")
        below, at = (e["epsilon"] for e in smooth_operators.release_epsilons(shapes, levels, 1e-5).orderBy("sigma").collect())
        assert at == pytest.approx(r["achieved_eps"]) and r["target_eps"] - 0.1 < at <= r["target_eps"] < below
    low = smooth.calibrate_sigma_of(spark, sf001, hist, targets=(0.2, 1e6), high=50.0).collect()
    assert {(r["target_eps"], r["sigma"]) for r in low} == {(0.2, None), (1e6, 5.0)}


def test_few_noise_levels_need_all_sensitivities(spark, sf001, monkeypatch):
    """Levels that clearly miss or meet a target are not worked out to the end."""
    hist, sums, whole = ensemble.histograms(ensemble.predictions(spark, sf001)), smooth_operators.vote_sums, []

    def counted(shapes, levels, *options):
        whole.append((levels.where("every = 1") if "every" in levels.columns else levels).count())
        return sums(shapes, levels, *options)

    monkeypatch.setattr(smooth_operators, "vote_sums", counted)
    found = smooth.calibrate_sigma_of(spark, sf001, hist, targets=(0.5, 2.0), low=1.0, high=1000.0).collect()
    assert len(found) == 2 and sum(whole) < 20


def test_sigma_sweep_keeps_targets_and_one_record_per_student(spark, sf001, tmp_path, votes):
    got = jobs.pate_sigma_sweep(spark, sf001, targets=(1.0, 8.0), out_dir=str(tmp_path), seed=1).orderBy("ensemble_id", "target_eps").collect()
    assert [(r["ensemble_id"], r["target_eps"]) for r in got] == [(e, t) for e in sorted(votes) for t in (1.0, 8.0)]
    assert all(r["achieved_eps"] <= r["target_eps"] for r in got if r["status"] == "OK")
    assert all(5 <= b["sigma"] <= a["sigma"] <= 310 for a, b in zip(got[::2], got[1::2]))
    records = spark.read.json(f"{tmp_path}/metrics").select("ensemble_id", "noise_scale", F.explode("targets"))
    assert sorted(map(tuple, records.collect())) == sorted((r["ensemble_id"], r["sigma"], r["target_eps"]) for r in got)
    students = {(r["ensemble_id"], r["sigma"]) for r in got}
    assert spark.read.text(f"{tmp_path}/metrics").count() == len(students)


def test_sigma_sweep_survives_a_failing_ensemble(spark, sf0001, tmp_path, monkeypatch):
    """Two copies of the ensembles; calibration fails for one of them."""
    table = spark.read.parquet(f"{sf0001}/teacher_predictions.parquet")
    both = table.unionByName(table.withColumn("ensemble_id", F.col("ensemble_id") + 1))
    both.write.parquet(f"{tmp_path}/teacher_predictions.parquet")
    spark.read.parquet(f"{sf0001}/examples.parquet").write.parquet(f"{tmp_path}/examples.parquet")
    calibrate, bad = smooth.calibrate_sigma_of, both.agg(F.max("ensemble_id")).first()[0]

    def failing(spark, root, hist, targets, **bounds):
        if hist.where(F.col("ensemble_id") == bad).count():
            raise ValueError("made up for the test")
        return calibrate(spark, root, hist, targets, **bounds)

    monkeypatch.setattr(smooth, "calibrate_sigma_of", failing)
    got = jobs.pate_sigma_sweep(spark, str(tmp_path), targets=(8.0,), seed=1).collect()
    assert {(r["ensemble_id"] == bad, r["status"]) for r in got} == {(True, "FAIL"), (False, "OK")}
