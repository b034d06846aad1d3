"""Readers of the corpus tables and staged intermediate tables, shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from privspark.session import fresh_output_dir

#: White space as the corpus operators understand it: space, tab, newline, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one corpus table of the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    This cuts the lineage: later stages reread the written files, so losing an executor costs no
    recomputation of the steps before, and a value drawn once stays as drawn.
    """
    spark = df.sparkSession
    path = f"{fresh_output_dir(spark, job)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
