"""Re-identification audits: profiles, lookups, linkage and differencing attacks.

These show why de-identification alone fails: small groups expose values, exact aggregates with
and without one person reveal that person, and quasi-identifiers link a public roll back to
"anonymous" records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privspark.functions.generalize import generalize_numeric

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def table_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non-NULL count, distinct non-NULL count, min and max as text, numeric mean.

    One aggregation computes every column's statistics; the result is unpivoted to one row per
    column. Numeric minima and maxima are compared as numbers and only then written as text.
    """
    aggs = []
    for c in columns:
        numeric = isinstance(df.schema[c].dataType, _NUMERIC)
        aggs += [
            F.count(c).alias(f"{c}__nn"),
            F.count_distinct(c).alias(f"{c}__nd"),
            F.min(c).cast("string").alias(f"{c}__min"),
            F.max(c).cast("string").alias(f"{c}__max"),
            (F.avg(c) if numeric else F.lit(None).cast("double")).alias(f"{c}__mean"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__nn").cast("long").alias("non_null"),
            F.col(f"{c}__nd").cast("long").alias("distinct_values"),
            F.col(f"{c}__min").alias("min_value"),
            F.col(f"{c}__max").alias("max_value"),
            F.col(f"{c}__mean").cast("double").alias("mean"),
        )
        for c in columns
    ]
    return wide.select(F.inline(F.array(*rows)))


def normalized_name(c: Column) -> Column:
    """Name for matching: outer spaces trimmed, inner runs of spaces collapsed, lower case."""
    return F.lower(F.regexp_replace(F.trim(c), " +", " "))


def lookup_record(df: DataFrame, name: str | None, dob: str | None, name_col: str = "full_name", dob_col: str = "dob") -> DataFrame:
    """Every row of one person, matched on normalized name and exact birth date."""
    if name is None or dob is None:
        return df.where(F.lit(False))
    match = (normalized_name(F.col(name_col)) == normalized_name(F.lit(name))) & (F.col(dob_col) == F.lit(dob))
    return df.where(match)


def linkage_classes(census: DataFrame, link_cols: Sequence[str], record_id: str) -> DataFrame:
    """Per combination of linking values: distinct records and, for a unique one, its id."""
    known = census
    for c in link_cols:
        known = known.where(F.col(c).isNotNull())
    return known.groupBy(*link_cols).agg(
        F.count_distinct(record_id).alias("candidates"),
        F.min(record_id).alias("only_id"),
    )


def linkage_audit(voters: DataFrame, census: DataFrame, link_cols: Sequence[str], voter_id: str, record_id: str) -> DataFrame:
    """Match each voter to census records on the linking columns.

    The census side is first reduced to one row per linking combination, so the join is a
    one-to-one lookup and a popular combination never multiplies voter rows.
    """
    classes = linkage_classes(census, link_cols, record_id)
    v = voters.select(voter_id, *link_cols).dropDuplicates([voter_id])
    joined = v.join(classes, list(link_cols), "left")
    cand = F.coalesce(F.col("candidates"), F.lit(0)).cast("long")
    return joined.select(
        F.col(voter_id),
        cand.alias("candidates"),
        (cand == 1).alias("reidentified"),
        F.when(cand == 1, F.col("only_id")).cast("long").alias(record_id),
    )


def linkage_risk(
    voters: DataFrame, census: DataFrame, zip_col: str, other_cols: Sequence[str], levels: Sequence[int], voter_id: str, record_id: str
) -> DataFrame:
    """Voters, matched voters and uniquely matched voters for each zip generalization level."""
    lv = F.explode(F.array(*[F.lit(int(n)) for n in levels])).alias("n_zip")
    keys = ["n_zip", "gzip", *other_cols]
    c = census.select(lv, zip_col, *other_cols, record_id).withColumn("gzip", generalize_numeric(zip_col, F.col("n_zip")))
    classes = c.where(F.col("gzip").isNotNull()).groupBy(*keys).agg(F.count_distinct(record_id).alias("candidates"))
    v = voters.select(voter_id, zip_col, *other_cols).dropDuplicates([voter_id])
    for col in [zip_col, *other_cols]:
        v = v.where(F.col(col).isNotNull())
    v = v.select(lv, voter_id, zip_col, *other_cols).withColumn("gzip", generalize_numeric(zip_col, F.col("n_zip")))
    matched = v.join(classes, keys, "left")
    cand = F.coalesce(F.col("candidates"), F.lit(0))
    per_level = matched.groupBy("n_zip").agg(
        F.count(F.lit(1)).alias("voters"),
        F.count_if(cand >= 1).alias("matched"),
        F.count_if(cand == 1).alias("unique_matches"),
    )
    spark = voters.sparkSession
    grid = spark.createDataFrame([(int(n),) for n in levels], "n_zip int")
    out = F.broadcast(grid).join(per_level, "n_zip", "left")
    voters_n = F.coalesce(F.col("voters"), F.lit(0)).cast("long")
    return out.select(
        F.col("n_zip").cast("int"),
        voters_n.alias("voters"),
        F.coalesce(F.col("matched"), F.lit(0)).cast("long").alias("matched"),
        F.coalesce(F.col("unique_matches"), F.lit(0)).cast("long").alias("unique_matches"),
        F.when(voters_n > 0, F.coalesce(F.col("unique_matches"), F.lit(0)) / voters_n).alias("unique_rate"),
    )


def group_count(df: DataFrame, cols: Sequence[Column]) -> DataFrame:
    """Row counts by the given columns; NULL is a group value of its own."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).cast("long").alias("n"))


def group_mean(df: DataFrame, cols: Sequence[Column], value: str) -> DataFrame:
    """Mean of ``value`` by group, flagging groups whose mean is one person's value."""
    out = df.groupBy(*cols).agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count(value).cast("long").alias(f"n_{value}"),
        F.avg(value).alias(f"mean_{value}"),
    )
    return out.withColumn("exposes_value", F.col(f"n_{value}") == 1)


def differencing_audit(df: DataFrame, id_col: str, value: str, target_id, predicate: Column) -> DataFrame:
    """Recover one person's value from exact aggregates with and without them.

    Three attacks: difference of sums; difference of n*mean; and a difference of sums under a
    predicate that names no one (plus one exclusion). All three run in one aggregation.
    """
    rows = df.where(F.col(value).isNotNull())
    other = F.col(id_col) != F.lit(target_id)
    # sums of doubles would lose one person among many billions
    v = F.col(value).cast("decimal(28,6)")
    agg = rows.agg(
        F.sum(v).alias("s_all"),
        F.sum(F.when(other, v)).alias("s_other"),
        F.count(F.lit(1)).alias("n_all"),
        F.avg(F.col(value).cast("double")).alias("m_all"),
        F.avg(F.when(other, F.col(value).cast("double"))).alias("m_other"),
        F.sum(F.when(predicate, v)).alias("p_all"),
        F.sum(F.when(predicate & other, v)).alias("p_other"),
    )
    z = F.lit(0).cast("decimal(38,6)")
    attacks = F.array(
        F.struct(F.lit("sum_difference").alias("attack"), (F.col("s_all") - F.coalesce("s_other", z)).cast("double").alias("recovered")),
        F.struct(
            F.lit("mean_difference").alias("attack"),
            (F.col("n_all") * F.col("m_all") - (F.col("n_all") - 1) * F.coalesce("m_other", F.lit(0.0))).alias("recovered"),
        ),
        F.struct(F.lit("predicate_difference").alias("attack"), (F.col("p_all") - F.coalesce("p_other", z)).cast("double").alias("recovered")),
    )
    return agg.select(F.inline(attacks)).select("attack", F.col("recovered").alias(f"recovered_{value}"))
