"""Collection-side decoding of randomized-response occupation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privspark.operators import local_dp
from privspark.session import fresh_output_dir
from privspark.sources.tables import read_table

WIDTH = 44


def decode_reports(reports: DataFrame, group_cols: list[str]) -> DataFrame:
    """Unbiased slot counts per group from valid, de-duplicated reports.

    ``reports`` holds valid reports with columns ``alpha`` and ``bits``; the groups must have
    one alpha each (a campaign's flip probability).
    """

    def bit(s: int):
        return F.col("bits")[s].cast("long")

    aggs_alpha = reports.groupBy(*group_cols).agg(F.max("alpha").alias("alpha"))
    sums = local_dp.slot_sums(reports, group_cols, bit, WIDTH)
    out = sums.join(aggs_alpha, group_cols)
    est = local_dp.unbiased_estimate(F.col("bit_sum").cast("double"), F.col("reports").cast("double"), F.col("alpha"))
    return out.select(*group_cols, F.col("slot").cast("int"), F.col("reports").cast("long"), "bit_sum", est.alias("estimate"))


def split_reports(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct reports split into valid ones and quarantined ones with a reason."""
    distinct = raw.dropDuplicates(["report_id"])
    ok = local_dp.valid_report(F.col("bits"), WIDTH)
    valid = distinct.where(ok)
    bad = distinct.where(~ok).withColumn("reason", local_dp.invalid_reason(F.col("bits"), WIDTH))
    return valid, bad


def ldp_report_decode(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate reports, quarantine malformed ones, and write unbiased counts per campaign and slot."""
    raw = read_table(spark, root, "ldp_reports")
    valid, bad = split_reports(raw)
    path = out_dir or fresh_output_dir(spark, "ldp_report_decode")
    bad.write.mode("errorifexists").parquet(f"{path}/quarantine")
    decoded = decode_reports(valid.select("campaign", "alpha", "bits"), ["campaign"])
    decoded.write.mode("errorifexists").parquet(f"{path}/decoded")
    return spark.read.parquet(f"{path}/decoded")


LDP_REPORT_DECODE_SQL = """
WITH r AS (SELECT DISTINCT ON (report_id) * FROM ldp_reports),
v AS (SELECT * FROM r WHERE bits IS NOT NULL AND len(bits) = 44 AND list_bool_and(list_transform(bits, lambda b: b IN (0, 1)))),
s AS (SELECT campaign, max(alpha) AS alpha, count(*) AS n FROM v GROUP BY campaign),
b AS (SELECT campaign, slot, sum(bits[slot + 1]) AS bit_sum FROM v, range(0, 44) t(slot) GROUP BY campaign, slot)
SELECT b.campaign, b.slot::INT AS slot, s.n::BIGINT AS reports, b.bit_sum::BIGINT AS bit_sum,
       (b.bit_sum - s.n * s.alpha) / (1 - 2 * s.alpha) AS estimate
FROM b JOIN s USING (campaign)
"""


def respondent_privacy_loss(spark: SparkSession, root: str) -> DataFrame:
    """Privacy each respondent gave up by answering repeatedly, over all campaigns.

    Two one-hot answers differ in two bits, so a report with flip probability alpha costs
    2*|ln((1 - alpha)/alpha)|: nothing at 0.5, everything at 0 or 1. Malformed reports count, since
    they were sent; copies of a report do not.
    """
    alpha = F.col("alpha")
    certain = (alpha <= 0) | (alpha >= 1)
    cost = F.when(certain, float("inf")).otherwise(2.0 * F.abs(F.log(1.0 - alpha) - F.log(alpha)))
    sent = read_table(spark, root, "ldp_reports").select("report_id", "respondent_id", "alpha").dropDuplicates(["report_id"])
    return sent.groupBy("respondent_id").agg(F.count(F.lit(1)).alias("reports"), F.sum(cost).alias("epsilon"))


RESPONDENT_PRIVACY_LOSS_SQL = """
SELECT respondent_id, count(*) AS reports,
       sum(CASE WHEN alpha > 0 AND alpha < 1 THEN 2 * abs(ln((1 - alpha) / alpha)) ELSE 'Infinity'::DOUBLE END) AS epsilon
FROM (SELECT DISTINCT ON (report_id) * FROM ldp_reports) GROUP BY respondent_id
"""
