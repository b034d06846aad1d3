"""Teacher-ensemble voting: argmax labels, vote histograms and noisy arg-max.

A vote histogram is an array of per-class counts with zeros kept: an unvoted class must still
be able to win under noise, and leaving it out would change the answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privspark.functions import noise

CLASSES = 10


def argmax(values: Column) -> Column:
    """0-based index of the largest entry, the lowest index on ties."""
    return (F.array_position(values, F.array_max(values)) - F.lit(1)).cast("int")


def teacher_labels(preds: DataFrame) -> DataFrame:
    """Each teacher's predicted class for each query."""
    labels = preds.where(F.col("probs").isNotNull()).select(
        "ensemble_id", "teacher_id", "query_id", argmax(F.col("probs")).alias("label")
    )
    return labels.dropDuplicates(["ensemble_id", "teacher_id", "query_id"])


def vote_histogram(labels: DataFrame, keys: list[str], classes: int = CLASSES) -> DataFrame:
    """Per key, the count of each class among the labels (one partially aggregated pass)."""
    counts = [F.count_if(F.col("label") == j).cast("int") for j in range(classes)]
    return labels.groupBy(*keys).agg(F.array(*counts).alias("votes"), F.count(F.lit(1)).cast("long").alias("voters"))


def plurality(votes: Column) -> tuple[Column, Column, Column]:
    """(label, top count, gap to the runner-up); a tie has gap 0 and goes to the lowest class."""
    ordered = F.sort_array(votes, asc=False)
    top = ordered[0].cast("long")
    gap = (ordered[0] - ordered[1]).cast("long")
    return argmax(votes), top, gap


def noisy_votes(votes: Column, sigma: float, seed: str, *keys: Column | str) -> Column:
    """Each class count plus independent N(0, sigma^2), keyed by the query keys and class."""
    return F.transform(
        votes, lambda n, j: n.cast("double") + (noise.gaussian(seed, "gnmax", sigma, *keys, j) if sigma > 0 else F.lit(0.0))
    )


def noisy_max(votes: Column, sigma: float, seed: str, *keys: Column | str) -> Column:
    """GNMax label: the arg-max of the noisy counts."""
    return argmax(noisy_votes(votes, sigma, seed, *keys))
