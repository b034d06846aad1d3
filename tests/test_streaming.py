"""Streaming jobs: equal to a batch statement of the same result, and safe to restart."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from privspark.streaming import ldp_daily


def test_restart_does_not_double_count(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-restart-")
    src = f"{work}/src"
    os.makedirs(f"{src}/ldp_reports.parquet")
    # first run sees one file; the restart sees it plus a second copy of the same reports
    shutil.copy(f"{sf0001}/ldp_reports.parquet", f"{src}/ldp_reports.parquet/part-0.parquet")
    first = ldp_daily.ldp_daily_stream(spark, src, folder=f"{work}/state").collect()
    shutil.copy(f"{sf0001}/ldp_reports.parquet", f"{src}/ldp_reports.parquet/part-1.parquet")
    second = ldp_daily.ldp_daily_stream(spark, src, folder=f"{work}/state").collect()
    def key(r):
        return (r["campaign"], r["day"], r["slot"])

    assert sorted(first, key=key) == sorted(second, key=key)


def charges(spark, rows):
    """Invented ledger rows: (charge_id, run_id, order_idx, rdp, minute)."""
    df = spark.createDataFrame(rows, "charge_id long, run_id long, order_idx int, rdp double, minute int")
    at = F.timestamp_seconds(F.col("minute") * 60).alias("charged_at")
    return df.select("charge_id", "run_id", F.lit(0).cast("long").alias("release_id"), F.lit("gnmax_votes").alias("mechanism"), "order_idx",
                     F.lit(2.0).alias("rdp_order"), "rdp", at)
