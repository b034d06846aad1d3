"""Delimited-text sources and sinks: microdata CSV in, tab-separated run logs out and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Doubled quotes inside quoted fields, line breaks inside fields, outer spaces kept.
EXACT_TEXT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",", missing: str = "") -> DataFrame:
    """Read delimited text with a header. Fields equal to ``missing`` are NULL, other text is kept as it is.

    Pass ``schema`` in production: inference reads the data twice and can change a column's
    type from one file to the next. With a schema, a value of another type stops the job instead
    of becoming NULL. Fields may hold line breaks, so one task reads a whole file: export large
    tables as many files.
    """
    reader = spark.read.options(**EXACT_TEXT, sep=sep, nullValue=missing)
    reader = reader.schema(schema).option("mode", "FAILFAST") if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def append_tsv_log(df: DataFrame, path: str, missing: str = "-") -> None:
    """Append rows as tab-separated text with a header; missing values are written as ``missing``."""
    df.write.mode("append").option("header", True).option("sep", "\t").option("nullValue", missing).csv(path)


def read_tsv_logs(spark: SparkSession, path: str, schema: T.StructType, missing: str = "-") -> DataFrame:
    """Read tab-separated run logs back, ``missing`` as NULL, with the file each row came from."""
    df = spark.read.option("header", True).option("sep", "\t").option("nullValue", missing).schema(schema).csv(path)
    return df.withColumn("log_file", F.input_file_name())


def read_json_metrics(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON metric records (one object per line or per file) with a declared schema."""
    return spark.read.option("multiLine", False).schema(schema).json(path).withColumn("log_file", F.input_file_name())


def union_run_logs(frames: list[DataFrame]) -> DataFrame:
    """Bring logs of different methods into one result; absent columns are NULL."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
