"""Column functions: normal tails, generalization, field arithmetic and keyed noise."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from privspark.functions import field, generalize, noise, normal
from privspark.operators import anonymity


def test_log_erfc_matches_math(spark):
    xs = [i / 10 for i in range(-60, 300, 7)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = {r["x"]: r["v"] for r in df.select("x", normal.log_erfc(F.col("x")).alias("v")).collect()}
    for x in xs:
        e = math.erfc(x)
        if e > 1e-300:
            assert got[x] == pytest.approx(math.log(e), rel=1e-13, abs=1e-13)
    far = spark.range(1).select(normal.log_erfc(F.lit(40.0)).alias("v")).first()["v"]
    assert far == pytest.approx(normal.log_erfc_py(40.0), rel=1e-14)
    assert far < -1600


def test_generalize_numeric_cases(spark):
    df = spark.createDataFrame([(47401,), (-994,), (None,)], "v long")
    rows = df.select(*[generalize.generalize_numeric("v", n).alias(f"n{n}") for n in (0, 2, 4, 10, 19)]).collect()
    assert tuple(rows[0]) == (47401, 47400, 40000, 0, 0)
    assert tuple(rows[1]) == (-994, -900, 0, 0, 0)
    assert tuple(rows[2]) == (None, None, None, None, None)


def test_k_anonymity_fixtures(spark):
    schema = "e string, m string"
    two_one = spark.createDataFrame([("A", "M"), ("A", "M"), ("B", "NM")], schema)
    assert anonymity.is_k_anonymous(two_one, ["e", "m"], 1).first()[0] is True
    assert anonymity.is_k_anonymous(two_one, ["e", "m"], 2).first()[0] is False
    empty = spark.createDataFrame([], schema)
    assert anonymity.is_k_anonymous(empty, ["e", "m"], 1).first()[0] is True
    # one class of two rows at k = 3: one class, but two rows to suppress
    cost = anonymity.suppression_cost(spark.createDataFrame([(1, "M", 30), (1, "M", 30)], "z long, s string, a long"), ["z", "s", "a"], 3).first()
    assert (cost["small_classes"], cost["rows_to_suppress"]) == (1, 2)


def test_l_diversity_fixtures(spark):
    rows = [("A", v) for v in ("HD", "VI", "C", "C")] + [("B", v) for v in ("C", "HD", "VI", "VI")] + [("C", v) for v in ("HD", "VI", "C", "C")]
    df = spark.createDataFrame(rows, "q string, s string")
    r = anonymity.l_diversity(df, ["q"], "s", 2.0).first()
    assert r["prob_l"] == pytest.approx(2.0)
    assert r["entropy_l"] == pytest.approx(2.828427, abs=1e-6)
    assert r["prob_diverse"] is True
    assert anonymity.l_diversity(df, ["q"], "s", 2.1).first()["prob_diverse"] is False
    assert anonymity.l_diversity(df, ["q"], "s", 2.8).first()["entropy_diverse"] is True
    assert anonymity.l_diversity(df, ["q"], "s", 3.0).first()["entropy_diverse"] is False
    with pytest.raises(ValueError):
        anonymity.l_diversity(df, ["q"], "s", 0)


def test_field_inverse(spark):
    for p in (8191, 2147483647, 2**61 - 1):
        v = spark.range(1).select(field.invmod(F.lit(12345).cast("long"), p).alias("i")).first()["i"]
        assert v * 12345 % p == 1


def test_keyed_noise_is_repeatable(spark):
    df = spark.range(1000)
    a = df.select(noise.uniform("s", "t", "id").alias("u")).collect()
    b = df.repartition(7).orderBy("id").select(noise.uniform("s", "t", "id").alias("u")).collect()
    assert sorted(r["u"] for r in a) == sorted(r["u"] for r in b)
    assert all(0 < r["u"] < 1 for r in a)
    blk = df.select(noise.hash_block("s", "b", "id").alias("h")).select(*[noise.uniform_from_block(F.col("h"), i).alias(f"u{i}") for i in range(9)])
    means = blk.agg(*[F.avg(f"u{i}") for i in range(9)]).first()
    assert all(0.45 < m < 0.55 for m in means)
