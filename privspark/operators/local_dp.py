"""Local differential privacy by unary encoding (randomized response on each bit).

A respondent with value v in 0..d-1 reports d bits: bit v set, the others clear, and every bit
flipped independently with probability alpha. The collector's unbiased estimate for slot s is
(sum of bit s - n*alpha) / (1 - 2*alpha). Decoding is one wide aggregation (one sum per slot)
over the reports, so no per-bit rows are ever materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privspark.functions import noise


def unary_bit(value: Column, slot: int, alpha: float, seed: str, *keys: Column | str) -> Column:
    """One reported bit: (value == slot) flipped when a keyed uniform falls below alpha."""
    truth = F.coalesce(value, F.lit(0)) == F.lit(slot)
    flip = noise.uniform(seed, f"bit{slot}", *keys) < F.lit(float(alpha))
    return (truth != flip).cast("tinyint")


def unary_encode(value: Column, width: int, alpha: float, seed: str, *keys: Column | str) -> Column:
    """The full report as array<tinyint>; a NULL value reports slot 0."""
    if not 0 <= alpha <= 1:
        raise ValueError("alpha must be in [0, 1]")
    return F.array(*[unary_bit(value, s, alpha, seed, *keys) for s in range(width)])


def valid_report(bits: Column, width: int) -> Column:
    """Non-NULL, exactly ``width`` entries, each 0 or 1."""
    ok_values = F.forall(bits, lambda b: b.isin(0, 1))
    return bits.isNotNull() & (F.size(bits) == width) & F.coalesce(ok_values, F.lit(False))


def invalid_reason(bits: Column, width: int) -> Column:
    return (
        F.when(bits.isNull(), F.lit("null_bits"))
        .when(F.size(bits) != width, F.lit("wrong_length"))
        .when(~F.coalesce(F.forall(bits, lambda b: b.isin(0, 1)), F.lit(False)), F.lit("bad_value"))
    )


def slot_sums(df: DataFrame, group_cols: Sequence[str], bit_of_slot, width: int) -> DataFrame:
    """Per group: n reports and the sum of each slot's bit, unpivoted to one row per slot."""
    aggs = [F.count(F.lit(1)).alias("reports")] + [F.sum(bit_of_slot(s)).alias(f"s{s}") for s in range(width)]
    wide = df.groupBy(*group_cols).agg(*aggs)
    slots = F.array(*[F.struct(F.lit(s).alias("slot"), F.col(f"s{s}").cast("long").alias("bit_sum")) for s in range(width)])
    return wide.select(*group_cols, "reports", F.inline(slots))


def unbiased_estimate(bit_sum: Column, n: Column, alpha: Column) -> Column:
    """(bit_sum - n*alpha) / (1 - 2*alpha); alpha = 0.5 carries no information and is rejected."""
    return F.when(alpha == 0.5, F.raise_error(F.lit("alpha = 0.5 cannot be decoded"))).otherwise(
        (bit_sum - n * alpha) / (F.lit(1.0) - F.lit(2.0) * alpha)
    )
