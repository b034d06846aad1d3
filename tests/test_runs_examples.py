"""Run-log analysis and example ingest, against SQL and plain-Python interpolation."""

from __future__ import annotations

from collections import defaultdict

import pytest

from privspark.plans import examples, runs
from tests.frames import assert_same, sql_frame


@pytest.mark.parametrize(
    "job,sql",
    [
        (runs.run_log_summary, runs.RUN_LOG_SUMMARY_SQL),
        (runs.learning_curve, runs.LEARNING_CURVE_SQL),
        (examples.examples_ingest, examples.EXAMPLES_INGEST_SQL),
        (examples.channel_stats, examples.CHANNEL_STATS_SQL),
        (runs.compare_methods, runs.COMPARE_METHODS_SQL),
    ],
    ids=["run_log_summary", "learning_curve", "examples_ingest", "channel_stats", "compare_methods"],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), sql_frame(root, sql))


def smooth(a, b, f):
    return a + (b - a) * f * f * (3 - 2 * f)


def interp(points, q):
    xs = sorted(points)
    if q < xs[0]:
        return points[xs[0]], True
    if q > xs[-1]:
        return points[xs[-1]], True
    if len(xs) == 1:
        return points[xs[0]], False
    for lo, hi in zip(xs, xs[1:]):
        if lo <= q < hi or (hi == xs[-1] and q == hi):
            return smooth(points[lo], points[hi], (q - lo) / (hi - lo)), False
    raise AssertionError


def run_points(root, where):
    rows = sql_frame(root, f"""
        SELECT method, dataset, epochs, nb_teachers, epsilon_target, avg(final_accuracy)
        FROM (SELECT DISTINCT ON (run_id) * FROM run_log)
        WHERE status = 'OK' AND final_accuracy IS NOT NULL AND {where} GROUP BY ALL""").data
    series = defaultdict(dict)
    for m, d, e, t, x, v in rows:
        series[(m, d, e, t)][x] = v
    return series


def test_interpolate_runs(spark, sf001):
    series = run_points(sf001, "method IN ('dpsgd', 'pate') AND epsilon_target IS NOT NULL")
    got = {(r[0], r[1], r[2], r[3], r[4]): (r[5], r[6]) for r in runs.interpolate_runs(spark, sf001).collect()}
    assert len(got) == 20 * len(series)
    for s, pts in series.items():
        for i in range(1, 21):
            q = 0.5 * i
            want, clamped = interp(pts, q)
            acc, c = got[(*s, q)]
            assert acc == pytest.approx(want, rel=1e-12)
            assert c == clamped


def test_interpolate_runs_2d(spark, sf001):
    rows = sql_frame(sf001, """
        SELECT dataset, epsilon_target, nb_teachers, epochs, avg(final_accuracy)
        FROM (SELECT DISTINCT ON (run_id) * FROM run_log)
        WHERE method = 'pate' AND status = 'OK' AND final_accuracy IS NOT NULL GROUP BY ALL""").data
    grid = defaultdict(dict)
    for d, e, t, ep, v in rows:
        grid[(d, e)][(t, ep)] = v
    got = {(r[0], r[1], r[2], r[3]): r[4] for r in runs.interpolate_runs_2d(spark, sf001).collect()}
    brackets = {75: (50, 100), 150: (100, 200), 250: (200, 300), 25: (10, 50), 75.0: (50, 100)}
    for (d, e), cells in grid.items():
        for t in (75, 150, 250):
            for ep in (25, 75):
                t0, t1 = {75: (50, 100), 150: (100, 200), 250: (200, 300)}[t]
                e0, e1 = {25: (10, 50), 75: (50, 100)}[ep]
                corners = [cells.get((a, b)) for a in (t0, t1) for b in (e0, e1)]
                if any(c is None for c in corners):
                    assert got[(d, e, t, ep)] is None
                    continue
                ft, fe = (t - t0) / (t1 - t0), (ep - e0) / (e1 - e0)
                a0 = smooth(cells[(t0, e0)], cells[(t1, e0)], ft)
                a1 = smooth(cells[(t0, e1)], cells[(t1, e1)], ft)
                assert got[(d, e, t, ep)] == pytest.approx(smooth(a0, a1, fe), rel=1e-12)
    assert brackets


def test_tradeoff_and_compare(spark, sf001):
    curves = runs.tradeoff_curves(spark, sf001).collect()
    counts = defaultdict(int)
    for r in curves:
        counts[(r["dataset"], r["method"], r["axis"])] += 1
    assert set(counts.values()) == {31}
    assert {(m, a) for _, m, a in counts} == {("dpsgd", "epsilon"), ("pate", "epsilon"), ("pate", "teachers"), ("dpsgd", "epochs"), ("pate", "epochs")}
    series = run_points(sf001, "method = 'dpsgd' AND epochs = 50 AND epsilon_target IS NOT NULL")
    for r in curves:
        if r["method"] == "dpsgd" and r["axis"] == "epsilon":
            pts = series.get(("dpsgd", r["dataset"], 50, None))
            if pts:
                assert r["accuracy"] == pytest.approx(interp(pts, r["x"])[0], rel=1e-12)
    cmp = runs.compare_methods(spark, sf001).collect()
    for r in cmp:
        assert r["dpsgd_accuracy"] is not None or r["pate_accuracy"] is not None
        if r["dpsgd_accuracy"] is not None and r["pate_accuracy"] is not None:
            assert r["gap_points"] == pytest.approx(100 * (r["dpsgd_accuracy"] - r["pate_accuracy"]))
