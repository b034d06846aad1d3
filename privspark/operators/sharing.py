"""Shamir secret sharing over whole columns.

A secret s is the constant term of a random polynomial f of degree t over the field of a prime
p; party x holds f(x). Any t+1 shares determine s by Lagrange interpolation at 0, fewer reveal
nothing. Linear operations (adding shared columns, adding or multiplying by public constants)
work share by share; multiplying two shared columns needs one BGW round of re-sharing.

Shares live in a long table (share_set, key, x, y, prime, degree). Per key, the shares number
at most the parties, so grouping by key never gathers more than a protocol-sized list. Real
secrecy comes from storing each party's partition (``x``) with a different owner; one cluster
holding every share has none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privspark.functions import field, noise

SHARE_COLS = ["share_set", "key", "x", "y", "prime", "degree"]


def distinct_shares(shares: DataFrame) -> DataFrame:
    """One row per (share_set, key, x): repeated rows of a share are copies."""
    return shares.dropDuplicates(["share_set", "key", "x"])


def share_column(
    df: DataFrame, key: str, value: str, prime: int, degree: int, points: Sequence[int], seed: str, share_set: str = "shared"
) -> DataFrame:
    """Split each key's secret into shares at ``points`` with a fresh random degree-t polynomial.

    Coefficients 1..t are drawn uniformly from the whole field by a keyed hash of
    (seed, key, power), so a retried task re-draws the same polynomial.
    """
    if len(set(points)) != len(points) or any(x % prime == 0 for x in points):
        raise ValueError("party points must be distinct and non-zero modulo the prime")
    if degree < 0 or degree + 1 > len(points):
        raise ValueError("need 0 <= degree < number of parties")
    secret = F.pmod(F.col(value).cast("long"), F.lit(prime).cast("long"))
    coeffs = F.array(secret, *[noise.uniform_int(seed, f"coef{k}", prime, key) for k in range(1, degree + 1)])
    src = df.select(F.col(key).alias("key"), coeffs.alias("coeffs"))
    xs = F.explode(F.array(*[F.lit(int(x)).cast("long") for x in points])).alias("x")
    out = src.select("key", "coeffs", xs)
    return out.select(
        F.lit(share_set).alias("share_set"),
        "key",
        "x",
        field.poly_eval(F.col("coeffs"), F.col("x"), prime).alias("y"),
        F.lit(int(prime)).cast("long").alias("prime"),
        F.lit(int(degree)).alias("degree"),
    )


def collect_points(shares: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group, the sorted (x, y) points plus prime and degree (bounded by the parties)."""
    return shares.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct(F.col("x").alias("x"), F.col("y").alias("y")))).alias("pts"),
        F.max("prime").alias("prime"),
        F.max("degree").alias("degree"),
    )


def with_weights(rows: DataFrame) -> DataFrame:
    """Adds ``weights``, the Lagrange weights at 0 of the party points ``xs`` modulo ``prime``.

    They depend on the set of parties only, and there are few of these: modular inverses are worked out
    once per set, and rows look theirs up.
    """
    weight = lambda x: field.lagrange_weight(x, F.col("xs"), F.col("prime"))
    sets = rows.where(F.size("xs") > 0).select("prime", "xs").distinct()
    return rows.join(sets.withColumn("weights", F.transform("xs", weight)), ["prime", "xs"], "left")


def reconstruct(shares: DataFrame, group_cols: Sequence[str] = ("share_set", "key")) -> DataFrame:
    """Secret per group from its first degree+1 shares by x; too few shares give NULL.

    ``shares`` must hold one row per (group, x). With consistent shares any degree+1 of them
    give the same value.
    """
    need = F.col("degree") + 1
    enough = F.size("pts") >= need
    used = F.when(enough, F.slice("pts", F.lit(1), need)).otherwise(F.slice("pts", 1, 0))
    pts = with_weights(collect_points(shares, list(group_cols)).withColumn("used", used).withColumn("xs", F.col("used.x")))
    parts = F.zip_with(F.zip_with("used", "weights", lambda u, w: F.struct(u["y"].alias("y"), w.alias("w"))), F.array_repeat("prime", F.size("used")),
                       lambda u, p: field.mulmod(u["y"], u["w"], p).cast("decimal(38,0)"))
    total = F.aggregate(parts, F.lit(0).cast("decimal(38,0)"), lambda a, v: (a + v).cast("decimal(38,0)"))
    secret = F.pmod(total, F.col("prime").cast("decimal(38,0)")).cast("long")
    return pts.select(
        *group_cols,
        F.size("pts").cast("long").alias("shares"),
        F.when(enough, secret).alias("secret"),
        F.when(enough, F.lit("ok")).otherwise(F.lit("too_few_shares")).alias("status"),
    )


def add_shares(a: DataFrame, b: DataFrame, strict: bool = False) -> DataFrame:
    """Share-by-share sum of two shared columns on the same parties and prime.

    ``strict`` raises when a party holds a share in only one column; otherwise such shares
    are dropped (the sum then exists only at parties holding both).
    """
    left = a.select("key", "x", F.col("y").alias("y1"), "prime", "degree")
    right = b.select("key", "x", F.col("y").alias("y2"), F.col("prime").alias("p2"), F.col("degree").alias("d2"))
    if strict:
        j = left.join(right, ["key", "x"], "full_outer")
        unmatched = F.col("y1").isNull() | F.col("y2").isNull()
        y = F.when(unmatched, F.raise_error(F.lit("shares are not at the same parties"))).otherwise(
            field.addmod(F.col("y1"), F.col("y2"), F.col("prime"))
        )
    else:
        j = left.join(right, ["key", "x"], "inner")
        y = field.addmod(F.col("y1"), F.col("y2"), F.col("prime"))
    same_field = F.when(F.col("prime") != F.col("p2"), F.raise_error(F.lit("shares use different primes"))).otherwise(y)
    return j.select("key", "x", same_field.alias("y"), "prime", F.greatest("degree", "d2").alias("degree"))


def add_constant(shares: DataFrame, k: int) -> DataFrame:
    """Add a public constant to every share: the secret grows by k modulo p."""
    p = F.col("prime")
    return shares.withColumn("y", field.addmod(F.col("y"), F.pmod(F.lit(int(k)).cast("long"), p), p))


def scale(shares: DataFrame, k: int) -> DataFrame:
    """Multiply every share by a public constant (reduced modulo p first, so negative k works)."""
    p = F.col("prime")
    return shares.withColumn("y", field.mulmod(F.pmod(F.col("y"), p), F.pmod(F.lit(int(k)).cast("long"), p), p))


def multiply(a: DataFrame, b: DataFrame, degree: int, seed: str) -> DataFrame:
    """BGW multiplication of two shared columns; returns the output shares (key, x, y, prime, degree).

    Each party multiplies its two shares (a point of a degree-2t polynomial), re-shares that
    product with a fresh degree-t polynomial to every participating party, and each party
    recombines what it receives with the Lagrange weights of the senders. Only keys where at
    least 2t+1 parties hold both inputs take part. Every sender sends one message to every
    participant, so a key costs parties^2 rows: the protocol's own message count.
    """
    left = a.select("key", "x", F.col("y").alias("ya"), "prime")
    right = b.select("key", "x", F.col("y").alias("yb"))
    h = left.join(right, ["key", "x"]).withColumn("h", field.mulmod(F.col("ya"), F.col("yb"), F.col("prime")))
    parties = h.groupBy("key").agg(F.sort_array(F.collect_list("x")).alias("xs"))
    senders = with_weights(h.join(parties, "key").where(F.size("xs") >= 2 * degree + 1))
    p = F.col("prime")
    coeffs = F.array(F.col("h"), *[noise.uniform_int(seed, f"bgw{k}", p, "key", "x") for k in range(1, degree + 1)])
    senders = senders.select(
        "key",
        "xs",
        "prime",
        F.element_at("weights", F.array_position("xs", F.col("x")).cast("int")).alias("lam"),
        coeffs.alias("coeffs"),
    )
    messages = senders.select("key", "prime", "lam", "coeffs", F.explode("xs").alias("to"))
    weighted = messages.select(
        "key",
        F.col("to").alias("x"),
        "prime",
        field.mulmod(F.col("lam"), field.poly_eval(F.col("coeffs"), F.col("to"), p), p).alias("part"),
    )
    out = weighted.groupBy("key", "x").agg(
        F.pmod(F.sum(F.col("part").cast("decimal(38,0)")), F.max("prime").cast("decimal(38,0)")).cast("long").alias("y"),
        F.max("prime").alias("prime"),
    )
    return out.withColumn("degree", F.lit(int(degree)))


def party_totals(shares: DataFrame, parties_per_set: DataFrame) -> DataFrame:
    """Each party's sum of shares over the keys complete in its set, then reconstructed once.

    A key is complete when it has a share at every party of its set. Parties sum locally (a
    partially aggregated group by (set, x)); only one total per party is interpolated. A set without
    a complete key has 0 keys and a total of 0.
    """
    per_key = shares.groupBy("share_set", "key").agg(F.count(F.lit(1)).alias("held"))
    complete = per_key.join(F.broadcast(parties_per_set), "share_set").where(F.col("held") == F.col("parties"))
    kept = shares.join(complete.select("share_set", "key"), ["share_set", "key"], "left_semi")
    sums = kept.groupBy("share_set", "x").agg(
        F.pmod(F.sum(F.col("y").cast("decimal(38,0)")), F.max("prime").cast("decimal(38,0)")).cast("long").alias("y"),
        F.max("prime").alias("prime"),
        F.max("degree").alias("degree"),
    )
    totals = reconstruct(sums.withColumn("key", F.lit(0).cast("long")), ["share_set"])
    keys = complete.groupBy("share_set").agg(F.count(F.lit(1)).alias("keys"))
    out = parties_per_set.join(keys, "share_set", "left").join(totals, "share_set", "left")
    return out.select("share_set", F.coalesce("keys", F.lit(0)).cast("long").alias("keys"), F.coalesce("secret", F.lit(0)).cast("long").alias("total"))
