"""Voting and privacy accounting over teacher predictions, against SQL and plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from privspark.plans import ensemble
from tests import pate_formulas as ref
from tests.frames import assert_same, sql_frame

SQL_CASES = [
    (ensemble.vote_histogram, ensemble.VOTE_HISTOGRAM_SQL),
    (ensemble.argmax_label, ensemble.ARGMAX_LABEL_SQL),
    (ensemble.plurality_label, ensemble.PLURALITY_LABEL_SQL),
    (ensemble.teacher_accuracy, ensemble.TEACHER_ACCURACY_SQL),
    (ensemble.lnmax_logq, ensemble.LNMAX_LOGQ_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), sql_frame(root, sql))


def hist_of(root):
    return {(e, q): list(v) for e, q, v, _ in sql_frame(root, ensemble.VOTE_HISTOGRAM_SQL).data}


def test_gnmax_logq_and_epsilon(spark, sf001):
    hist = hist_of(sf001)
    got = {(r[0], r[1]): r[2] for r in ensemble.gnmax_logq(spark, sf001).collect()}
    for k, v in hist.items():
        assert got[k] == pytest.approx(ref.gnmax_logq(v, 40.0), rel=1e-9, abs=1e-12)
    eps = {r["ensemble_id"]: r for r in ensemble.gnmax_epsilon(spark, sf001).collect()}
    by_e = defaultdict(list)
    for (e, _), v in hist.items():
        by_e[e].append(v)
    for e, hs in by_e.items():
        curve = [sum(ref.gnmax_rdp(ref.gnmax_logq(v, 40.0), 40.0, a) for v in hs) for a in ref.orders()]
        want, order = ref.best_eps(curve)
        ind, _ = ref.best_eps([len(hs) * a / 1600 for a in ref.orders()])
        assert eps[e]["queries"] == len(hs)
        assert eps[e]["epsilon"] == pytest.approx(want, rel=1e-9)
        assert eps[e]["optimal_order"] == pytest.approx(order)
        assert eps[e]["data_independent_epsilon"] == pytest.approx(ind, rel=1e-12)
        assert eps[e]["epsilon"] <= eps[e]["data_independent_epsilon"] + 1e-12


def test_gnmax_golden_values(spark):
    from privspark.plans.ensemble import gnmax_epsilon_of

    for teachers, sigma, want, order in [(100, 200.0, 1.0979871712602955, 22.4), (100, 57.0, 4.073329990545205, 7.0), (10, 6.7, 56.06627810475641, 2.0)]:
        rows = [(1, q, [teachers] + [0] * 9) for q in range(1000)]
        hist = spark.createDataFrame(rows, "ensemble_id long, query_id long, votes array<int>")
        r = gnmax_epsilon_of(hist, sigma).first()
        assert r["data_independent_epsilon"] == pytest.approx(want, rel=1e-12)
        assert r["epsilon"] <= r["data_independent_epsilon"] + 1e-12
    rows = [(1, q, [100] + [0] * 9) for q in range(1000)]
    r = gnmax_epsilon_of(spark.createDataFrame(rows, "ensemble_id long, query_id long, votes array<int>"), 6.7).first()
    assert r["epsilon"] == pytest.approx(0.551252, abs=1e-6)
    assert r["optimal_order"] == pytest.approx(22.4)


def test_gnmax_rdp_per_query(spark, sf001):
    hist = hist_of(sf001)
    rows = ensemble.gnmax_rdp(spark, sf001).collect()
    assert len(rows) == 226 * len(hist)
    orders = ref.orders()
    for r in rows[:: 37]:
        v = hist[(r["ensemble_id"], r["query_id"])]
        want = ref.gnmax_rdp(ref.gnmax_logq(v, 40.0), 40.0, orders[r["order_idx"]])
        assert r["cost"] == pytest.approx(want, rel=1e-9, abs=1e-15)
        assert 0 <= r["cost"] <= r["rdp_order"] / 1600 + 1e-15


def test_threshold_jobs(spark, sf001):
    hist = hist_of(sf001)
    teachers = dict(sql_frame(sf001, "SELECT ensemble_id, count(DISTINCT teacher_id) FROM teacher_predictions GROUP BY 1").data)
    rate = {(r[0], r[1]): r for r in ensemble.threshold_answer_rate(spark, sf001).collect()}
    for k, v in hist.items():
        t = teachers[k[0]]
        assert rate[k]["top_votes"] == max(v)
        assert rate[k]["logpr"] == pytest.approx(ref.log_sf((0.6 * t - max(v)) / 100), rel=1e-9)
    rdp = ensemble.threshold_rdp(spark, sf001).collect()
    orders = ref.orders()
    sig = 100 * math.sqrt(2)
    for r in rdp[::13]:
        t = teachers[r["ensemble_id"]]
        a = orders[r["order_idx"]]
        total = 0.0
        for (e, _), v in hist.items():
            if e != r["ensemble_id"]:
                continue
            z = (0.6 * t - max(v)) / 100
            lq = min(ref.log_sf(z), ref.log_sf(-z))
            total += ref.gnmax_rdp(lq, sig, a)
        assert r["cost"] == pytest.approx(total, rel=1e-9)
        n = sum(1 for (e, _) in hist if e == r["ensemble_id"])
        assert r["cost"] <= n * a / (2 * 100**2) + 1e-12


def test_lnmax_rdp(spark, sf001):
    hist = hist_of(sf001)
    out = ensemble.lnmax_rdp(spark, sf001).collect()
    orders = ref.orders()
    for r in out[::11]:
        a = orders[r["order_idx"]]
        want = sum(ref.pure_eps_rdp(ref.lnmax_logq(v, 20.0), 0.1, a) for (e, _), v in hist.items() if e == r["ensemble_id"])
        assert r["cost"] == pytest.approx(want, rel=1e-9)


def test_sigma_sweep(spark, sf001):
    out = ensemble.sigma_sweep(spark, sf001).collect()
    assert len(ensemble.sigma_grid()) == 82
    hist = hist_of(sf001)
    hs = list(hist.values())
    for r in out[::9]:
        s = r["sigma"]
        curve = [sum(ref.gnmax_rdp(ref.gnmax_logq(v, s), s, a) for v in hs) for a in ref.orders()]
        want, order = ref.best_eps(curve)
        assert r["epsilon"] == pytest.approx(want, rel=1e-9)
        ind, _ = ref.best_eps([len(hs) * a / s**2 for a in ref.orders()])
        assert r["epsilon"] <= ind + 1e-12


def test_noisy_max_label(spark, sf001):
    out = ensemble.noisy_max_label(spark, sf001, sigma=0.0, seed="z").collect()
    assert all(r["label"] == r["clean_label"] for r in out)
    hist = hist_of(sf001)
    noisy = ensemble.noisy_max_label(spark, sf001, seed="n").collect()
    wide = [r for r in noisy if (lambda v: sorted(v)[-1] - sorted(v)[-2])(hist[(r[0], r[1])]) > 6 * 40 * math.sqrt(2)]
    if wide:
        assert sum(r["label"] == r["clean_label"] for r in wide) >= 0.999 * len(wide)


def test_student_label_preparation(spark, sf001):
    out = ensemble.student_label_preparation(spark, sf001, seed="p").collect()
    qs = sorted(q for _, q in hist_of(sf001))
    q = min(1000, len(qs) // 2)
    assert sorted(r["query_id"] for r in out) == qs[:q]
    assert all(r["sigma"] == 40.0 for r in out)


def test_lnmax_epsilon(spark, sf001):
    hist = hist_of(sf001)
    got = {r["ensemble_id"]: r for r in ensemble.lnmax_epsilon(spark, sf001).collect()}
    by_e = defaultdict(list)
    for (e, _), v in hist.items():
        by_e[e].append(v)
    for e, hs in by_e.items():
        curve = [sum(ref.pure_eps_rdp(ref.lnmax_logq(v, 20.0), 0.1, a) for v in hs) for a in ref.orders()]
        want, order = ref.best_eps(curve)
        assert got[e]["queries"] == len(hs)
        assert got[e]["epsilon"] == pytest.approx(want, rel=1e-9)
        assert got[e]["optimal_order"] == pytest.approx(order)


def test_sigma_sweep_makes_no_row_per_histogram_level_and_order(spark, sf001, capsys):
    found = ensemble.sigma_sweep(spark, sf001)
    found.explain()
    plan = capsys.readouterr().out
    assert "MapInPandas" in plan and "ArrowEvalPython" not in plan
