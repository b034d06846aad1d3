"""Loading text exports into typed tables: census microdata and the logs of training runs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from privspark.sources import text
from privspark.sources.tables import CENSUS_PEOPLE, RUN_LOG

RUN_COLUMNS = (
    "run_id", "method", "dataset", "epochs", "nb_teachers", "epsilon_target", "epsilon_achieved", "final_accuracy",
    "wall_time_s", "status", "log_file",
)
SGD_LAYOUT = ("run_id", "dataset", "epochs", "final_accuracy", "wall_time_s", "status", "log_file")
DPSGD_LAYOUT = ("run_id", "dataset", "epochs", "epsilon_target", "epsilon_achieved", "final_accuracy", "wall_time_s", "status", "log_file")
#: Columns of the tab-separated summaries, by training method.
SUMMARY_LAYOUTS = {"sgd": SGD_LAYOUT, "dpsgd": DPSGD_LAYOUT}


def layout_schema(columns: tuple[str, ...]) -> T.StructType:
    return T.StructType([RUN_LOG[c] for c in columns])


def census_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Census microdata from CSV text with a header: typed columns, empty fields as NULL."""
    return text.read_csv_table(spark, path, CENSUS_PEOPLE)


def run_logs_from_text(spark: SparkSession, summaries: dict[str, str], metrics: str) -> DataFrame:
    """One typed table of training runs from tab-separated summaries and JSON metrics records.

    ``summaries`` maps a method to the path of its summaries, in which '-' is a missing value.
    ``metrics`` is the path of JSON records, one per line. Columns a layout lacks are NULL.
    """
    tables = [
        text.read_csv_table(spark, path, layout_schema(SUMMARY_LAYOUTS[method]), sep="\t", missing="-").withColumn("method", F.lit(method))
        for method, path in summaries.items()
    ]
    tables.append(spark.read.schema(layout_schema(RUN_COLUMNS)).option("mode", "FAILFAST").json(metrics))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables).select(*RUN_COLUMNS)
