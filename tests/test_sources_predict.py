"""Delimited-text sources and sinks, and model probabilities."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privspark.operators import training
from privspark.sources import text

SCHEMA = T.StructType([T.StructField("zip", T.LongType()), T.StructField("sex", T.StringType()), T.StructField("age", T.LongType())])


def test_csv_blank_is_null(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text("zip,sex,age\n47401,Male,30\n,Female,\n47402,,41\n")
    rows = sorted(text.read_csv_table(spark, str(path), SCHEMA).collect(), key=lambda r: (r["zip"] is None, r["zip"] or 0))
    assert [tuple(r) for r in rows] == [(47401, "Male", 30), (47402, None, 41), (None, "Female", None)]


def test_tsv_log_round_trip(spark, tmp_path):
    schema = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("epochs", T.IntegerType()), T.StructField("acc", T.DoubleType())])
    df = spark.createDataFrame([("glyphs", 5, 0.9), ("objects", 2, None)], schema)
    text.append_tsv_log(df, str(tmp_path / "summary"))
    raw = "".join(p.read_text() for p in (tmp_path / "summary").glob("*.csv"))
    assert "\t-" in raw
    back = text.read_tsv_logs(spark, str(tmp_path / "summary"), schema)
    assert sorted((r["dataset"], r["epochs"], r["acc"]) for r in back.collect()) == [("glyphs", 5, 0.9), ("objects", 2, None)]
    both = text.union_run_logs([back, spark.createDataFrame([("x", 1.0)], "dataset string, epsilon double")])
    assert set(both.columns) >= {"dataset", "epochs", "acc", "epsilon", "log_file"}


def test_predict_proba(spark):
    rng = np.random.default_rng(1)
    feats = rng.normal(size=(20, 4))
    df = spark.createDataFrame([(i, "g", [float(v) for v in feats[i]], 0) for i in range(20)], "example_id long, group string, features array<double>, label int")
    m = training.Model(3, "g", 4, classes=3, weights=rng.normal(size=3 * 5))
    out = training.predict_proba(df, [m], "group").collect()
    assert len(out) == 20
    for r in out:
        assert sum(r["probs"]) == pytest.approx(1.0)
        assert int(np.argmax(r["probs"])) == int(training.predict(feats[r["example_id"]][None, :], m.weights, 3)[0])
