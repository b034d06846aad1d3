"""Decode randomized-response reports as they arrive, into daily counts per campaign."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privspark.operators import local_dp
from privspark.plans.ldp import WIDTH
from privspark.sources.tables import stream_table
from privspark.streaming.runner import run_to_table


def daily_sums(reports: DataFrame) -> DataFrame:
    """Valid, de-duplicated reports summed per campaign and UTC day of receipt.

    De-duplication by report_id keeps every seen id in the state store (no watermark: a
    resubmission may arrive at any time and must still count once); the aggregation keeps one
    row of 44 running sums per campaign and day, so a late report lands in its own day.
    """
    valid = reports.where(local_dp.valid_report(F.col("bits"), WIDTH)).dropDuplicates(["report_id"])
    # Counted from the epoch, so that the session's time zone does not move reports to another day.
    days = F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int")
    day = F.date_add(F.lit("1970-01-01").cast("date"), days).alias("day")
    aggs = [F.count(F.lit(1)).alias("reports"), F.max("alpha").alias("alpha")]
    aggs += [F.sum(F.col("bits")[s].cast("long")).alias(f"s{s}") for s in range(WIDTH)]
    return valid.groupBy("campaign", day).agg(*aggs)


def ldp_daily_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily unbiased occupation counts per campaign from the streamed reports."""
    stream = stream_table(spark, root, "ldp_reports")
    path = run_to_table(spark, daily_sums(stream), "ldp_daily_stream", folder)
    wide = spark.read.parquet(path)
    slots = F.array(*[F.struct(F.lit(s).alias("slot"), F.col(f"s{s}").alias("bit_sum")) for s in range(WIDTH)])
    long = wide.select("campaign", "day", "reports", "alpha", F.inline(slots))
    est = local_dp.unbiased_estimate(F.col("bit_sum").cast("double"), F.col("reports").cast("double"), F.col("alpha"))
    return long.select("campaign", "day", F.col("slot").cast("int"), F.col("reports").cast("long"), F.col("bit_sum").cast("long"), est.alias("estimate"))


LDP_DAILY_STREAM_SQL = """
WITH v AS (SELECT DISTINCT ON (report_id) * FROM ldp_reports
           WHERE bits IS NOT NULL AND len(bits) = 44 AND list_bool_and(list_transform(bits, lambda b: b IN (0, 1)))),
d AS (SELECT campaign, CAST(received_at AS DATE) AS day, count(*) AS n, max(alpha) AS alpha FROM v GROUP BY ALL),
b AS (SELECT campaign, CAST(received_at AS DATE) AS day, slot, sum(bits[slot + 1]) AS bit_sum FROM v, range(0, 44) t(slot) GROUP BY ALL)
SELECT b.campaign, b.day, b.slot::INT AS slot, d.n::BIGINT AS reports, b.bit_sum::BIGINT AS bit_sum,
       (b.bit_sum - d.n * d.alpha) / (1 - 2 * d.alpha) AS estimate
FROM b JOIN d USING (campaign, day)
"""
