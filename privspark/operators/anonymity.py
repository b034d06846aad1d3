"""k-anonymity and l-diversity audits as grouped aggregations.

Every audit groups by the quasi-identifiers (QIs) once; Spark aggregates partially on each
partition before the shuffle, so a hot class (one zip code holding a tenth of the rows) costs
one partial row per partition, not a skewed task. The second level (over classes) is another
partially aggregated step over a table no larger than the number of classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from privspark.functions.generalize import generalize_numeric


def drop_identifiers(df: DataFrame, identifiers: Iterable[str]) -> DataFrame:
    """Remove direct identifiers."""
    return df.drop(*identifiers)


def ordered_head(df: DataFrame, key: str, n: int, columns: Sequence[str]) -> DataFrame:
    """The first ``n`` rows by ``key`` (a top-n, planned as TakeOrderedAndProject)."""
    return df.orderBy(F.col(key).asc()).limit(n).select(*columns)


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def class_sizes(df: DataFrame, qis: Sequence[str], dropna: bool = True) -> DataFrame:
    """Size ``n`` of every QI class. With ``dropna`` rows with a NULL QI are left out."""
    src = df.where(~_any_null(qis)) if dropna else df
    return src.groupBy(*qis).agg(F.count(F.lit(1)).alias("n"))


def equivalence_classes(df: DataFrame, qis: Sequence[str], dropna: bool = True) -> DataFrame:
    """Class sizes, largest first, then by the QIs."""
    return class_sizes(df, qis, dropna).orderBy(F.col("n").desc(), *[F.col(q).asc() for q in qis])


def class_summary(df: DataFrame, qis: Sequence[str]) -> DataFrame:
    """One row: classes, smallest_class, rows_used and rows_ignored (rows with a NULL QI).

    Grouping keeps NULL keys, so used and ignored rows come from the same single shuffle.
    """
    null_key = _any_null(qis)
    groups = df.groupBy(*qis).agg(F.count(F.lit(1)).alias("n"))
    null_group = _any_null(qis)
    return groups.agg(
        F.count_if(~null_group).alias("classes"),
        F.min(F.when(~null_group, F.col("n"))).alias("smallest_class"),
        F.coalesce(F.sum(F.when(~null_group, F.col("n"))), F.lit(0)).cast("long").alias("rows_used"),
        F.coalesce(F.sum(F.when(null_key, F.col("n"))), F.lit(0)).cast("long").alias("rows_ignored"),
    )


def is_k_anonymous(df: DataFrame, qis: Sequence[str], k: int) -> DataFrame:
    """One row: whether the smallest class has at least k rows (true for an empty table)."""
    s = class_summary(df, qis)
    return s.select(F.coalesce(F.col("smallest_class") >= k, F.lit(True)).alias("k_anonymous"))


def k_profile(df: DataFrame, qis: Sequence[str], ks: Sequence[int]) -> DataFrame:
    """k-anonymity verdict for each k, from one class summary."""
    s = class_summary(df, qis)
    k = F.explode(F.array(*[F.lit(int(v)) for v in ks])).alias("k")
    out = s.select(k, "smallest_class", "classes", "rows_used", "rows_ignored")
    return out.select(
        F.col("k").cast("int").alias("k"),
        F.coalesce(F.col("smallest_class") >= F.col("k"), F.lit(True)).alias("k_anonymous"),
        F.col("smallest_class").cast("long").alias("smallest_class"),
        F.col("classes").cast("long").alias("classes"),
        "rows_used",
        "rows_ignored",
    )


def suppression_cost(df: DataFrame, qis: Sequence[str], k: int) -> DataFrame:
    """Classes smaller than k and the rows they hold (both, since either may be meant)."""
    sizes = class_sizes(df, qis)
    small = F.col("n") < k
    return sizes.agg(
        F.lit(int(k)).alias("k"),
        F.count_if(small).cast("long").alias("small_classes"),
        F.coalesce(F.sum(F.when(small, F.col("n"))), F.lit(0)).cast("long").alias("rows_to_suppress"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
    )


def generalization_grid(
    df: DataFrame,
    qis: Sequence[str],
    level_col: str,
    levels: Sequence[int],
    fixed_levels: Mapping[str, int],
    ks: Sequence[int],
) -> DataFrame:
    """Suppression cost for every k and every generalization level of one QI.

    Aggregates once at the finest level, then expands the (much smaller) class table by level
    and re-aggregates, instead of re-reading the data per grid point.
    """
    fine = class_sizes(df, qis)
    for c, n in fixed_levels.items():
        fine = fine.withColumn(c, generalize_numeric(c, n))
    lv = F.explode(F.array(*[F.lit(int(v)) for v in levels])).alias("level")
    expanded = fine.select(lv, *qis, "n").withColumn(level_col, generalize_numeric(level_col, F.col("level")))
    classes = expanded.groupBy("level", *qis).agg(F.sum("n").alias("n"))
    kk = F.explode(F.array(*[F.lit(int(v)) for v in ks])).alias("k")
    per_k = classes.select("level", "n", kk)
    small = F.col("n") < F.col("k")
    return per_k.groupBy("k", "level").agg(
        F.count(F.lit(1)).alias("classes"),
        F.count_if(small).alias("small_classes"),
        F.coalesce(F.sum(F.when(small, F.col("n"))), F.lit(0)).cast("long").alias("rows_to_suppress"),
        F.sum("n").cast("long").alias("total_rows"),
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows equal to an earlier row in every column (NULL equals NULL)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))


def sensitive_distribution(df: DataFrame, qis: Sequence[str], sensitive: str) -> DataFrame:
    """Count and in-class share of each sensitive value; rows with a NULL QI or value are left out."""
    src = df.where(~_any_null(list(qis) + [sensitive]))
    counts = src.groupBy(*qis, sensitive).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*qis)
    return (
        counts.withColumn("class_size", F.sum("n").over(w))
        .withColumn("share", F.col("n") / F.col("class_size"))
        .withColumn("distinct_values", F.count(F.lit(1)).over(w))
    )


def class_diversity(df: DataFrame, qis: Sequence[str], sensitive: str) -> DataFrame:
    """Per class: size, largest share and Shannon entropy (bits) of the sensitive value."""
    src = df.where(~_any_null(list(qis) + [sensitive]))
    counts = src.groupBy(*qis, sensitive).agg(F.count(F.lit(1)).alias("n"))
    per_class = counts.groupBy(*qis).agg(
        F.sum("n").alias("size"),
        F.max("n").alias("top"),
        # H = log2(N) - sum(n log2 n) / N, summed in one pass over the class's values.
        F.sum(F.col("n") * F.log2(F.col("n"))).alias("nlogn"),
    )
    return per_class.withColumn(
        "entropy", F.log2(F.col("size")) - F.col("nlogn") / F.col("size")
    ).withColumn("max_share", F.col("top") / F.col("size"))


def l_diversity(df: DataFrame, qis: Sequence[str], sensitive: str, l: float = 2.0, tolerance: float = 1e-12) -> DataFrame:
    """One row: largest probabilistic and entropy l, and verdicts for the given ``l``.

    ``l`` must be positive. Probabilistic: every class has max share <= 1/l. Entropy: every
    class has entropy >= log2(l).
    """
    if l <= 0:
        raise ValueError("l must be positive")
    import math

    per_class = class_diversity(df, qis, sensitive)
    return per_class.agg(
        F.count(F.lit(1)).alias("classes"),
        (F.lit(1.0) / F.max("max_share")).alias("prob_l"),
        F.pow(F.lit(2.0), F.min("entropy")).alias("entropy_l"),
        F.coalesce(F.bool_and(F.col("top") * F.lit(float(l)) <= F.col("size")), F.lit(True)).alias("prob_diverse"),
        F.coalesce(F.bool_and(F.col("entropy") >= F.lit(math.log2(l) - tolerance)), F.lit(True)).alias("entropy_diverse"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("rows_used"),
    )


def qi_subset_diversity(
    df: DataFrame, qi_sets: Mapping[str, Sequence[str]], sensitive: str, l: float = 2.0, tolerance: float = 1e-12
) -> DataFrame:
    """l-diversity for several QI subsets in one scan.

    Each row is expanded once per subset (the same Expand a GROUPING SETS query would do),
    keeping only subsets where its QIs and sensitive value are non-NULL; then one aggregation
    per (subset, class, value) and one per (subset, class).
    """
    import math

    all_cols = sorted({c for cols in qi_sets.values() for c in cols})
    entries = []
    for name, cols in qi_sets.items():
        ok = ~_any_null(list(cols) + [sensitive])
        key = F.struct(*[(F.col(c) if c in cols else F.lit(None).cast(df.schema[c].dataType)).alias(c) for c in all_cols])
        entries.append(F.when(ok, F.struct(F.lit(name).alias("qi_set"), key.alias("key"))))
    expanded = df.select(F.explode(F.array(*entries)).alias("e"), F.col(sensitive).alias("s")).where(F.col("e").isNotNull())
    counts = expanded.groupBy(F.col("e.qi_set").alias("qi_set"), F.col("e.key").alias("key"), "s").agg(F.count(F.lit(1)).alias("n"))
    per_class = counts.groupBy("qi_set", "key").agg(
        F.sum("n").alias("size"), F.max("n").alias("top"), F.sum(F.col("n") * F.log2(F.col("n"))).alias("nlogn")
    )
    per_class = per_class.withColumn("entropy", F.log2("size") - F.col("nlogn") / F.col("size"))
    per_set = per_class.groupBy("qi_set").agg(
        F.count(F.lit(1)).alias("classes"),
        (F.lit(1.0) / F.max(F.col("top") / F.col("size"))).alias("prob_l"),
        F.pow(F.lit(2.0), F.min("entropy")).alias("entropy_l"),
        F.bool_and(F.col("top") * F.lit(float(l)) <= F.col("size")).alias("prob_diverse"),
        F.bool_and(F.col("entropy") >= F.lit(math.log2(l) - tolerance)).alias("entropy_diverse"),
    )
    names = df.sparkSession.createDataFrame([(n,) for n in qi_sets], "qi_set string")
    return F.broadcast(names).join(per_set, "qi_set", "left").select(
        "qi_set",
        F.coalesce("classes", F.lit(0)).cast("long").alias("classes"),
        "prob_l",
        "entropy_l",
        F.coalesce("prob_diverse", F.lit(True)).alias("prob_diverse"),
        F.coalesce("entropy_diverse", F.lit(True)).alias("entropy_diverse"),
    )
