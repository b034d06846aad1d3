"""Mixing sources to target weights.

Every source gets a target number of words from its weight. A target of 1.4 times the source
means one complete epoch, then a fractional one: documents get exponential keys divided by their
quality weight (Efraimidis-Spirakis sampling), are ordered by key within their source, and are
taken until the running sum of words reaches what is left of the target.

The order within a source is never sorted as a whole. Keys fall into 4096 slices of equal expected
size; slice sums show in which slice the running sum reaches the target, and only that slice is
sorted. What remains is one row per source (complete epochs and the last key taken), so documents
are decided where they lie, however large a source is.

Nulls: a missing text has 0 words; documents without a source form a source of their own, last in
order. Rows that repeat a doc_id and size share a key and so a decision. An empty table gives an
empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from privspark.llm.tables import WORD, read_corpus_table, staged

SLICES = 4096


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def quality_weight(text: Column, size: Column) -> Column:
    """1 for documents whose words have 2 to 12 characters on average, spaces included, else 0.5.

    Runs of symbols, tables of digits and text without spaces fall outside.
    """
    mean = F.length(text) / F.greatest(size, F.lit(1))
    return F.when(mean.between(2, 12), 1.0).otherwise(0.5)


def _keyed(docs: DataFrame, seed: int) -> DataFrame:
    """Adds size, source key and sampling key to (doc_id, source, text, ...) in struct columns."""
    size = word_count(F.col("text"))
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("_size")), 11) + 0.5) / float(1 << 53)
    return (
        docs.withColumn("_size", size)
        .withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")))
        .withColumn("_key", -F.log(unit) / quality_weight(F.col("text"), F.col("_size")))
        .withColumn("_slice", F.least(F.floor((1 - F.exp(-F.col("_key"))) * SLICES), F.lit(SLICES - 1)).cast("int"))
    )


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Word targets for ``sources`` (_source, source_size), one row per source.

    Weights repeat over the sources in code-point order, null last. A target stops at
    ``max_epochs`` times its source; the excess goes to the others by weight. Sources fill up in
    the order of size by weight, so running sums over that order tell which of them are full.
    """
    order = W.orderBy(F.col("_source") == "", "_source")
    ranked = sources.withColumn("_rank", F.row_number().over(order) - 1)
    pattern = F.array(*[F.lit(float(w)) for w in weights])
    every = W.partitionBy()
    before = W.orderBy(F.col("_full") / F.col("_weight"), "_source").rowsBetween(W.unboundedPreceding, -1)
    filled = (
        ranked.withColumn("_weight", F.element_at(pattern, (F.col("_rank") % len(weights) + 1).cast("int")))
        .withColumn("_full", max_epochs * F.col("source_size"))
        .withColumn("_total", share * F.sum("source_size").over(every))
        .withColumn("_left", F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
        .withColumn("_used", F.coalesce(F.sum("_full").over(before), F.lit(0.0)))
        .withColumn("_stops", F.col("_full") / F.col("_weight") * F.col("_left") + F.col("_used") <= F.col("_total"))
    )
    open_weight = F.sum(F.when(~F.col("_stops"), F.col("_weight"))).over(every)
    rest = F.col("_total") - F.coalesce(F.sum(F.when(F.col("_stops"), F.col("_full"))).over(every), F.lit(0.0))
    target = F.when(F.col("_stops"), F.col("_full")).otherwise(
        F.least(F.col("_full"), F.col("_weight") * rest / open_weight)
    )
    return filled.select("_source", "source_size", target.alias("target"))


def mixing_plan(
    keyed: DataFrame, weights: Sequence[float], share: float, max_epochs: float
) -> DataFrame:
    """One row per source: its target, complete epochs, and the last slice and key taken."""
    slices = staged(
        keyed.groupBy("_source", "_slice").agg(F.sum("_size").alias("_words")), "mixing-slices"
    )
    sources = slices.groupBy("_source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sources, weights, share, max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = staged(
        targets.withColumn("_epochs", epochs.cast("long")).withColumn(
            "_rest", F.col("target") - F.col("_epochs") * F.col("source_size")
        ),
        "mixing-targets",
    )
    running = W.partitionBy("_source").orderBy("_slice")
    reached = (
        slices.withColumn("_upto", F.sum("_words").over(running))
        .join(targets.filter("_rest > 0").select("_source", "_rest"), "_source")
        .filter(F.col("_upto") > F.col("_rest"))
        .groupBy("_source")
        .agg(F.min(F.struct("_slice", (F.col("_upto") - F.col("_words")).alias("_below"), "_rest")).alias("_m"))
        .select("_source", "_m.*")
    )
    inside = W.partitionBy("_source").orderBy("_key", "doc_id").rowsBetween(W.unboundedPreceding, -1)
    last = (
        keyed.select("_source", "_slice", "_key", "_size", "doc_id")
        .join(reached, ["_source", "_slice"])
        .withColumn("_sum", F.col("_below") + F.coalesce(F.sum("_size").over(inside), F.lit(0)))
        .filter(F.col("_sum") + F.col("_size") / 2 <= F.col("_rest"))
        .groupBy("_source")
        .agg(F.max("_key").alias("_last_key"))
    )
    return staged(
        targets.join(reached.select("_source", F.col("_slice").alias("_last_slice")), "_source", "left")
        .join(last, "_source", "left")
        .select("_source", "source_size", "target", "_epochs", "_last_slice", "_last_key"),
        "mixing-plan",
    )


def _copies() -> Column:
    sampled = (F.col("_slice") < F.col("_last_slice")) | (
        (F.col("_slice") == F.col("_last_slice")) & (F.col("_key") <= F.col("_last_key"))
    )
    return F.col("_epochs") + F.coalesce(sampled, F.lit(False)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document: (doc_id, source, size, source_size, target, copies)."""
    keyed = staged(
        _keyed(docs.select("doc_id", "source", "text"), seed).drop("text"),
        "mixing-keys",
    )
    plan = mixing_plan(keyed, weights, share, max_epochs)
    return keyed.join(plan, "_source").select(
        "doc_id", "source", F.col("_size").alias("size"), "source_size", "target", _copies().alias("copies")
    )


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """The mixed corpus itself: the rows of ``docs``, each as often as the mix takes it."""
    rows = docs.select("doc_id", "source", "text", F.struct(*[docs[c] for c in docs.columns]).alias("_row"))
    slim = staged(_keyed(docs.select("doc_id", "source", "text"), seed).drop("text"), "mixing-keys")
    plan = mixing_plan(slim, weights, share, max_epochs)
    return (
        _keyed(rows, seed)
        .join(plan, "_source")
        .select("_row", F.explode(F.array_repeat(F.lit(0), _copies().cast("int"))).alias("_copy"))
        .select("_row.*")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents at 150% of their words, with the words taken from each."""
    mix = mix_sources(read_corpus_table(spark, root, "documents"))
    return mix.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
