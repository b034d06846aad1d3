"""Follow per-epoch training metrics as a stream, keeping each run's latest logged state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from privspark.sources.tables import stream_table
from privspark.streaming.runner import run_to_table

COLUMNS = ["run_id", "epoch", "accuracy", "epsilon", "loss", "logged_at"]


def latest_state(metrics: DataFrame) -> DataFrame:
    """Per run, the row with the latest logged_at, the largest epoch among equal times.

    A streaming aggregation: the state holds one candidate row per run, so late or reordered
    arrivals only replace it when they are newer.
    """
    row = F.struct("epoch", "accuracy", "epsilon", "loss", "logged_at")
    order = F.struct("logged_at", "epoch")
    return metrics.groupBy("run_id").agg(F.max_by(row, order).alias("s")).select("run_id", "s.*")


def latest_epoch_stream(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Latest logged state of every run, from epoch metrics read as a stream."""
    stream = stream_table(spark, root, "epoch_metrics")
    path = run_to_table(spark, latest_state(stream), "latest_epoch_stream", folder)
    return spark.read.parquet(path).select(*COLUMNS)


LATEST_EPOCH_STREAM_SQL = """
SELECT run_id, s.epoch AS epoch, s.accuracy AS accuracy, s.epsilon AS epsilon, s.loss AS loss, s.logged_at AS logged_at
FROM (SELECT run_id, arg_max(struct_pack(epoch := epoch, accuracy := accuracy, epsilon := epsilon, loss := loss, logged_at := logged_at),
                             struct_pack(t := logged_at, e := epoch)) AS s
      FROM epoch_metrics GROUP BY run_id)
"""
