"""Declared schemas of the privacy-analytics tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps types stable across files and
lets Parquet prune columns and push filters straight to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CENSUS_PEOPLE = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("ssn", T.StringType()),
        T.StructField("dob", T.StringType()),
        T.StructField("zip", T.LongType()),
        T.StructField("age", T.LongType()),
        T.StructField("sex", T.StringType()),
        T.StructField("education", T.StringType()),
        T.StructField("education_num", T.IntegerType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("hours_per_week", T.IntegerType()),
        T.StructField("income_class", T.StringType()),
    ]
)

VOTER_ROLL = T.StructType(
    [
        T.StructField("voter_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("dob", T.StringType()),
        T.StructField("zip", T.LongType()),
        T.StructField("sex", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

LABOUR_SURVEY = T.StructType(
    [
        T.StructField("rec_num", T.LongType()),
        T.StructField("survyear", T.IntegerType()),
        T.StructField("survmnth", T.IntegerType()),
        T.StructField("prov", T.IntegerType()),
        T.StructField("cma", T.IntegerType()),
        T.StructField("age_12", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("marstat", T.IntegerType()),
        T.StructField("educ", T.IntegerType()),
        T.StructField("naics_21", T.IntegerType()),
        T.StructField("noc_43", T.IntegerType()),
        T.StructField("atothrs", T.IntegerType()),
        T.StructField("hrlyearn", T.IntegerType()),
        T.StructField("finalwt", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LDP_REPORTS = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("respondent_id", T.LongType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("bits", T.ArrayType(T.ByteType())),
        T.StructField("received_at", T.TimestampType()),
    ]
)

EXAMPLES = T.StructType(
    [
        T.StructField("example_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("pixels", T.ArrayType(T.ShortType())),
        T.StructField("label", T.IntegerType()),
    ]
)

PUBLIC_IMAGES = T.StructType([T.StructField("image_id", T.LongType()), *(f for f in EXAMPLES if f.name not in ("example_id", "split", "source_id"))])

TEACHER_PREDICTIONS = T.StructType(
    [
        T.StructField("ensemble_id", T.LongType()),
        T.StructField("teacher_id", T.IntegerType()),
        T.StructField("query_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("probs", T.ArrayType(T.FloatType())),
    ]
)

SECRET_SHARES = T.StructType(
    [
        T.StructField("share_set", T.StringType()),
        T.StructField("key", T.LongType()),
        T.StructField("x", T.LongType()),
        T.StructField("y", T.LongType()),
        T.StructField("prime", T.LongType()),
        T.StructField("degree", T.IntegerType()),
    ]
)

RUN_LOG = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("method", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("epochs", T.IntegerType()),
        T.StructField("nb_teachers", T.IntegerType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("lr", T.DoubleType()),
        T.StructField("epsilon_target", T.DoubleType()),
        T.StructField("sigma", T.DoubleType()),
        T.StructField("delta", T.DoubleType()),
        T.StructField("epsilon_achieved", T.DoubleType()),
        T.StructField("final_accuracy", T.DoubleType()),
        T.StructField("best_accuracy", T.DoubleType()),
        T.StructField("student_queries", T.IntegerType()),
        T.StructField("wall_time_s", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("log_file", T.StringType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

RDP_LEDGER = T.StructType(
    [
        T.StructField("charge_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("release_id", T.LongType()),
        T.StructField("mechanism", T.StringType()),
        T.StructField("order_idx", T.IntegerType()),
        T.StructField("rdp_order", T.DoubleType()),
        T.StructField("rdp", T.DoubleType()),
        T.StructField("charged_at", T.TimestampType()),
    ]
)

EPOCH_METRICS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("loss", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("epsilon", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "census_people": CENSUS_PEOPLE,
    "voter_roll": VOTER_ROLL,
    "labour_survey": LABOUR_SURVEY,
    "ldp_reports": LDP_REPORTS,
    "examples": EXAMPLES,
    "public_images": PUBLIC_IMAGES,
    "teacher_predictions": TEACHER_PREDICTIONS,
    "secret_shares": SECRET_SHARES,
    "run_log": RUN_LOG,
    "rdp_ledger": RDP_LEDGER,
    "epoch_metrics": EPOCH_METRICS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` as Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read one table of ``root`` as a file stream with its declared schema.

    A table stored as a folder of Parquet files is streamed as that folder (new files are new
    input). A table stored as one file is streamed from its parent folder, filtered to it.
    """
    import os

    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    local = path.replace("file:", "")
    if os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path) or ".")
    return reader.parquet(path)
