"""Noisy releases over the labour survey: exact parts against SQL, noise within its stated bounds."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from privspark.operators import dp
from privspark.plans import survey
from tests.frames import assert_same, sql_frame


def test_coarse_cumulative_counts(spark, sf001):
    assert_same(survey.coarse_cumulative_counts(spark, sf001), sql_frame(sf001, survey.COARSE_CUMULATIVE_COUNTS_SQL))


def exact_hours(root):
    return {r[0]: r[1] for r in sql_frame(root, """
        SELECT b, (SELECT count(*) FROM labour_survey WHERE atothrs IS NOT NULL AND atothrs < b)
        FROM range(0, 990) t(b)""").data}


def test_hours_cdf_releases_within_bounds(spark, sf001):
    out = {r["bucket"]: r for r in survey.hours_cdf_releases(spark, sf001, seed="t1").collect()}
    exact = exact_hours(sf001)
    n = sql_frame(sf001, "SELECT count(*) FROM labour_survey").data[0][0]
    sd = math.sqrt(2 * 990 * math.log(1.25 / (0.9 / n**2)))
    assert sorted(out) == list(range(990))
    lap = [abs(out[b]["laplace_count"] - exact[b]) for b in range(990)]
    gau = [abs(out[b]["gaussian_count"] - exact[b]) for b in range(990)]
    assert max(lap) <= 990 * math.log(1e6)
    assert max(gau) <= 5.5 * sd
    assert abs(sum(lap) / 990 - 990) <= 0.15 * 990
    assert abs(sum(gau) / 990 - 0.798 * sd) <= 0.15 * 0.798 * sd


def test_same_seed_same_release(spark, sf001):
    a = survey.hours_rdp_release(spark, sf001, seed="s").orderBy("bucket").collect()
    b = survey.hours_rdp_release(spark, sf001, seed="s").orderBy("bucket").collect()
    assert a == b
    assert a[0]["epsilon"] == pytest.approx(2.879231366242557, abs=1e-12)
    assert a[0]["noise_sd"] == pytest.approx(1573.2, abs=0.05)


def test_wage_private_mean(spark, sf001):
    out = {r["release"]: r for r in survey.wage_private_mean(spark, sf001, seed="w").collect()}
    exact = sql_frame(sf001, """
        SELECT count(*) FILTER (WHERE w > 50), count(*) FILTER (WHERE w > 100), count(*) FILTER (WHERE w > 200),
               count(*) FILTER (WHERE w > 250), avg(least(greatest(w, 0), 230)), count(*)
        FROM (SELECT hrlyearn / 100.0 AS w FROM labour_survey WHERE hrlyearn IS NOT NULL)""").data[0]
    names = ["count_above_50", "count_above_100", "count_above_200", "count_above_250", "mean_wage"]
    for name, ex in zip(names, exact[:5]):
        r = out[name]
        assert r["epsilon"] == 4.0
        assert abs(r["value"] - float(ex)) <= r["noise_scale"] * math.log(1e6)
    assert out["mean_wage"]["noise_scale"] == pytest.approx(230 / (4 * exact[5]))
    with pytest.raises(ValueError):
        survey.wage_private_mean(spark, sf001, epsilon=0)


def test_dp_group_counts_covers_domain(spark, sf001):
    out = survey.dp_group_counts(spark, sf001, seed="g").collect()
    assert len(out) == 120
    exact = {(p, m): n for p, m, n in sql_frame(sf001, "SELECT prov, survmnth, count(*) FROM labour_survey GROUP BY ALL").data}
    errs = [abs(r["noisy_count"] - exact.get((r["prov"], r["survmnth"]), 0)) for r in out]
    assert max(errs) <= math.log(1e6)
    assert 0.6 <= sum(errs) / 120 <= 1.4


def test_occupation_ldp_survey(spark, sf001):
    out = survey.occupation_ldp_survey(spark, sf001, seed="o").collect()
    assert [r["slot"] for r in sorted(out, key=lambda r: r["slot"])] == list(range(44))
    n = sql_frame(sf001, "SELECT count(*) FROM labour_survey").data[0][0]
    exact = dict(sql_frame(sf001, "SELECT coalesce(noc_43, 0), count(*) FROM labour_survey GROUP BY 1").data)
    bound = 6 * math.sqrt(n * 0.05 * 0.95) / 0.9
    for r in out:
        assert r["exact"] == exact.get(r["slot"], 0)
        assert abs(r["error"]) <= bound
    zero = survey.occupation_ldp_survey(spark, sf001, alpha=0.0, seed="o").collect()
    assert all(abs(r["error"]) < 1e-9 for r in zero)


def test_laplace_variance(spark):
    df = spark.range(20000).select(dp_noise := F.lit(0))
    from privspark.functions import noise

    vals = spark.range(20000).select(noise.laplace("v", "t", 2.0, "id").alias("x")).agg(F.avg("x"), F.var_pop("x")).first()
    assert abs(vals[0]) < 0.1
    assert vals[1] == pytest.approx(8.0, rel=0.08)
    g = spark.range(20000).select(noise.gaussian("v", "t", 3.0, "id").alias("x")).agg(F.avg("x"), F.var_pop("x")).first()
    assert g[1] == pytest.approx(9.0, rel=0.08)


def test_gaussian_rejects_large_epsilon():
    with pytest.raises(ValueError):
        dp.gaussian_sd(990, 2.0, 1e-5)


@pytest.mark.parametrize("method", ["sum_count", "mean"])
def test_dp_mean_large_epsilon(spark, method):
    rows = [(float(v),) for v in [10, 20, 30, 40, 50, 500]] + [(None,)]
    df = spark.createDataFrame(rows, "v double")
    out = dp.dp_mean(df, F.col("v"), 0.0, 100.0, 1e6, "m", method).first()
    assert out["mean"] == pytest.approx((10 + 20 + 30 + 40 + 50 + 100) / 6, abs=1e-2)
    empty = dp.dp_mean(df.where("false"), F.col("v"), 0.0, 100.0, 1.0, "m", "mean").first()
    assert empty["mean"] == 0.0
    with pytest.raises(ValueError):
        dp.dp_mean(df, F.col("v"), 0.0, 100.0, 0.0, "m", method)
