"""Jobs over secret-shared columns: sharing, reconstruction and arithmetic on shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privspark.functions import noise
from privspark.operators import sharing
from privspark.sources.tables import read_table

HOURS_PRIME = 8191
HOURS_PARTIES = (1, 2, 3, 4)


def shares_of(spark: SparkSession, root: str, share_set: str | None = None) -> DataFrame:
    df = read_table(spark, root, "secret_shares")
    if share_set is not None:
        df = df.where(F.col("share_set") == share_set)
    return sharing.distinct_shares(df)


def share_column(spark: SparkSession, root: str, seed: str | None = None) -> DataFrame:
    """Share each census person's weekly hours among four parties, degree 1, modulo 8191."""
    seed = seed or noise.fresh_seed()
    people = read_table(spark, root, "census_people").select("person_id", "hours_per_week")
    people = people.where(F.col("hours_per_week").isNotNull()).dropDuplicates(["person_id"])
    out = sharing.share_column(people, "person_id", "hours_per_week", HOURS_PRIME, 1, HOURS_PARTIES, seed, "hours_week")
    return out.select("key", "x", "y")


def reconstruct_column(spark: SparkSession, root: str) -> DataFrame:
    """Each secret from its surviving shares, or 'too_few_shares'."""
    return sharing.reconstruct(shares_of(spark, root), ["share_set", "key"])


def shared_hours_sum(spark: SparkSession, root: str) -> DataFrame:
    """Add the weekly-hours and overtime share sets share by share and reconstruct each total."""
    hours = shares_of(spark, root, "hours_week")
    overtime = shares_of(spark, root, "overtime_week")
    summed = sharing.add_shares(hours, overtime)
    out = sharing.reconstruct(summed, ["key"])
    return out.where(F.col("status") == "ok").select("key", F.col("shares").alias("parties"), F.col("secret").alias("total"))


def add_share_constant(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Add a public constant to every weekly-hours share."""
    return sharing.add_constant(shares_of(spark, root, "hours_week"), k).select("key", "x", "y")


def scale_shares(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Multiply every wage share by a public constant."""
    return sharing.scale(shares_of(spark, root, "wage_cents"), k).select("key", "x", "y")


def multiply_shares(spark: SparkSession, root: str, seed: str | None = None) -> DataFrame:
    """BGW product of weekly hours and overtime per key, reconstructed from the output shares."""
    seed = seed or noise.fresh_seed()
    hours = shares_of(spark, root, "hours_week")
    overtime = shares_of(spark, root, "overtime_week")
    parties = hours.agg(F.count_distinct("x").alias("n"), F.coalesce(F.max("degree"), F.lit(1)).alias("t")).first()
    degree = parties["t"]
    if parties["n"] is not None and parties["n"] > 0 and 2 * degree + 1 > parties["n"]:
        raise ValueError("BGW multiplication needs at least 2t + 1 parties")
    product = sharing.multiply(hours, overtime, degree, seed)
    taking_part = (
        hours.select("key", "x").join(overtime.select("key", "x"), ["key", "x"]).groupBy("key").agg(F.count(F.lit(1)).alias("parties"))
    )
    out = sharing.reconstruct(product, ["key"])
    return out.join(taking_part, "key").select("key", F.col("parties").cast("long"), F.col("secret").alias("product"))


def secret_shared_total(spark: SparkSession, root: str) -> DataFrame:
    """Per share set, the total over complete keys, summed by each party and reconstructed once."""
    shares = shares_of(spark, root)
    parties = shares.groupBy("share_set").agg(F.count_distinct("x").alias("parties"))
    return sharing.party_totals(shares, parties)
