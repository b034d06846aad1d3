"""Labeled-image ingest: validation, quarantine, scaling and normalization constants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from privspark.session import fresh_output_dir
from privspark.sources.tables import read_table


def _expected_len() -> Column:
    return F.col("channels") * F.col("height") * F.col("width")


def validity(df: DataFrame) -> tuple[Column, Column]:
    """(is_valid, reason) of a raw example row."""
    px = F.col("pixels")
    right_len = F.size(px) == _expected_len()
    in_range = F.coalesce(F.forall(px, lambda p: (p >= 0) & (p <= 255)), F.lit(False))
    label_ok = F.col("label").isNull() | F.col("label").between(0, 9)
    ok = px.isNotNull() & right_len & in_range & label_ok
    reason = (
        F.when(px.isNull(), F.lit("missing_pixels"))
        .when(~right_len, F.lit("wrong_pixel_count"))
        .when(~in_range, F.lit("pixel_out_of_range"))
        .when(~label_ok, F.lit("label_out_of_range"))
    )
    return F.coalesce(ok, F.lit(False)), reason


def valid_examples(
    spark: SparkSession, root: str, wanted: Column | None = None, table: str = "examples", key: str = "example_id"
) -> DataFrame:
    """Valid raw images of ``table``, one row per ``key``; ``wanted`` picks rows at the scan.

    Repeated rows are copies, so filtering before the de-duplication keeps the result and lets
    the filters reach Parquet and the shuffle carry wanted rows only.
    """
    raw = read_table(spark, root, table)
    raw = raw if wanted is None else raw.where(wanted)
    ok, _ = validity(raw)
    return raw.where(ok).dropDuplicates([key])


def scaled(df: DataFrame) -> DataFrame:
    """Pixels divided by 255 as floats, channel-major order kept."""
    return df.select(
        "example_id", "dataset", "split", "label", F.transform("pixels", lambda p: (p / F.lit(255.0)).cast("float")).alias("features")
    )


def examples_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw images, quarantine bad rows with a reason, and write clean scaled examples."""
    raw = read_table(spark, root, "examples").dropDuplicates(["example_id"])
    ok, reason = validity(raw)
    path = out_dir or fresh_output_dir(spark, "examples_ingest")
    raw.where(~ok).withColumn("reason", reason).write.mode("errorifexists").parquet(f"{path}/quarantine")
    scaled(raw.where(ok)).write.mode("errorifexists").partitionBy("dataset", "split").parquet(f"{path}/clean")
    back = spark.read.parquet(f"{path}/clean")
    return back.select("example_id", "dataset", "split", "label", "features")


EXAMPLES_INGEST_SQL = """
WITH r AS (SELECT DISTINCT ON (example_id) * FROM examples)
SELECT example_id, dataset, split, label, list_transform(pixels, lambda p: (p / 255.0)::FLOAT) AS features
FROM r
WHERE pixels IS NOT NULL AND len(pixels) = channels * height * width
  AND list_bool_and(list_transform(pixels, lambda p: p BETWEEN 0 AND 255))
  AND (label IS NULL OR label BETWEEN 0 AND 9)
"""


def channel_sums(df: DataFrame) -> DataFrame:
    """Per example and channel: pixel count, sum and sum of squares of value/255.

    Each example contributes one row per channel (not one per pixel), so the shuffle carries
    a handful of partial sums per partition.
    """
    hw = F.col("height") * F.col("width")

    def per_channel(c: Column) -> Column:
        vals = F.transform(F.slice("pixels", c * hw + 1, hw), lambda p: p / F.lit(255.0))
        return F.struct(
            c.alias("channel"),
            F.size(vals).cast("long").alias("n"),
            F.aggregate(vals, F.lit(0.0), lambda a, v: a + v).alias("s"),
            F.aggregate(vals, F.lit(0.0), lambda a, v: a + v * v).alias("ss"),
        )

    chans = F.transform(F.sequence(F.lit(0), F.col("channels") - 1), per_channel)
    return df.select("dataset", F.inline(chans))


def channel_stats_of(train: DataFrame) -> DataFrame:
    sums = channel_sums(train).groupBy("dataset", "channel").agg(F.sum("n").alias("pixels"), F.sum("s").alias("s"), F.sum("ss").alias("ss"))
    mean = F.col("s") / F.col("pixels")
    var = F.greatest(F.col("ss") / F.col("pixels") - mean * mean, F.lit(0.0))
    return sums.select("dataset", F.col("channel").cast("int"), F.col("pixels").cast("long"), mean.alias("mean"), F.sqrt(var).alias("std"))


def channel_stats(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per dataset and channel, mean and population std of training pixels scaled to [0, 1].

    The constants are written as a table so both splits are normalized with the same values.
    """
    train = valid_examples(spark, root, F.col("split") == "train")
    stats = channel_stats_of(train)
    path = out_dir or fresh_output_dir(spark, "channel_stats")
    stats.write.mode("errorifexists").parquet(f"{path}/stats")
    return spark.read.parquet(f"{path}/stats")


CHANNEL_STATS_SQL = """
WITH r AS (SELECT DISTINCT ON (example_id) * FROM examples),
v AS (SELECT * FROM r WHERE split = 'train' AND pixels IS NOT NULL AND len(pixels) = channels * height * width
        AND list_bool_and(list_transform(pixels, lambda p: p BETWEEN 0 AND 255)) AND (label IS NULL OR label BETWEEN 0 AND 9)),
p AS (SELECT dataset, ((i - 1) // (height * width))::INT AS channel, pixels[i] / 255.0 AS v
      FROM v, range(1, 433) t(i) WHERE i <= len(pixels))
SELECT dataset, channel, count(*)::BIGINT AS pixels, avg(v) AS mean, stddev_pop(v) AS std FROM p GROUP BY dataset, channel
"""


def normalize(df: DataFrame, stats: DataFrame, how: str = "inner") -> DataFrame:
    """(x - mean) / std per channel, with the constants of the example's dataset.

    A channel that is constant where the constants come from is only centred. With ``how="left"``
    images of a dataset without constants stay as they are.

    The constants table has one row per dataset and channel, so it is broadcast; each
    example's features are normalized with an indexed transform.
    """
    consts = stats.groupBy("dataset").agg(
        F.array_sort(F.collect_list(F.struct("channel", "mean", "std"))).alias("c")
    )
    j = df.join(F.broadcast(consts), "dataset", how)
    hw = F.size("features") / F.size("c")

    def centred(v: Column, i: Column) -> Column:
        const = F.col("c")[F.floor(i / hw).cast("int")]
        return ((v - const["mean"]) / F.when(const["std"] > 0, const["std"]).otherwise(1.0)).cast("float")

    feats = F.when(F.col("c").isNull(), F.col("features")).otherwise(F.transform("features", centred))
    return j.withColumn("features", feats).drop("c")
