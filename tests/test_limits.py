"""Cases at the edges of sizes and parameters, where shortcuts would change the answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from privspark.operators import features
from privspark.plans import census, examples, smooth, survey


def unanimous(spark, queries: int, teachers: int):
    votes = F.array(F.lit(teachers), *[F.lit(0)] * 9)
    ids = spark.range(queries).select(F.lit(1).cast("long").alias("ensemble_id"), F.col("id").alias("query_id"))
    return ids.select("*", votes.alias("votes"), F.lit(teachers).cast("long").alias("voters"))


def predictions(spark, folder, teachers: int) -> str:
    probs = F.array(F.lit(1.0), *[F.lit(0.0)] * 9).cast("array<float>")
    rows = spark.range(teachers).select(
        F.lit(1).cast("long").alias("ensemble_id"), F.col("id").cast("int").alias("teacher_id"), F.lit(0).cast("long").alias("query_id"),
        F.lit("glyphs").alias("dataset"), probs.alias("probs"),
    )
    rows.write.parquet(f"{folder}/teacher_predictions.parquet")
    return str(folder)


def test_calibration_finds_small_and_large_sigmas(spark, tmp_path):
    root = predictions(spark, tmp_path, 100)
    easy = smooth.calibrate_sigma_of(spark, root, unanimous(spark, 1000, 100), (4.0,)).first()
    assert easy["sigma"] <= 16 and easy["achieved_eps"] <= 4
    hard = smooth.calibrate_sigma_of(spark, root, unanimous(spark, 5000, 100), (1.0,)).first()
    assert hard["achieved_eps"] <= 1


def test_shards_are_contiguous_with_wide_rows(spark):
    rows = spark.range(400_003).select((F.col("id") * 7 + F.col("id") % 3).alias("k"), F.repeat(F.lit("x"), 60).alias("payload"))
    got = features.contiguous_shards(rows, "k", 50).groupBy("shard").agg(F.count("*").alias("n"), F.min("k").alias("a"), F.max("k").alias("b"))
    got = got.orderBy("shard").collect()
    assert [(r["shard"], r["n"]) for r in got] == [(t, 8000) for t in range(50)]
    assert all(x["b"] < y["a"] for x, y in zip(got, got[1:]))
    assert features.contiguous_shards(rows.limit(3), "k", 50).count() == 0


def test_named_column_is_masked(spark, odd):
    released = census.generalized_release(census.census(spark, odd), masked="education")
    assert [r[0] for r in released.select("education").distinct().collect()] == ["*"]
    with pytest.raises(ValueError):
        census.generalized_release(census.census(spark, odd), masked="name")


def test_constant_channel_becomes_zero(spark):
    images = spark.createDataFrame([(1, "d", [0.5, 0.5, 0.0, 1.0])], "example_id long, dataset string, features array<float>")
    stats = spark.createDataFrame([("d", 0, 0.5, 0.0), ("d", 1, 0.5, 0.5)], "dataset string, channel int, mean double, std double")
    assert examples.normalize(images, stats).first()["features"] == [0.0, 0.0, -1.0, 1.0]


def test_release_errors_order_the_mechanisms(spark, sf001):
    errors = {r["release"]: r for r in survey.hours_release_error(spark, sf001, seed="t").collect()}
    assert abs(errors["laplace"]["mean_error"] / 990 - 1) < 0.2 and abs(errors["rdp_gaussian"]["mean_error"] / (0.798 * 1573.2) - 1) < 0.2
    assert min(errors, key=lambda k: errors[k]["mean_error"]) == "gaussian"
