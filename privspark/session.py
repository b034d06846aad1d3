"""Session helpers: a tuned local session for command-line use and the shared work folder.

Library functions never create a session themselves; they take one. Jobs that must cut lineage
or persist intermediate tables use the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect (AQE on, UTC, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("privspark")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.hugeMethodLimit", "8000")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
    )
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. Only a local session without that setting gets a fresh
    private folder; a cluster session without it is a configuration error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        root = spark.sparkContext.getCheckpointDir() or tempfile.mkdtemp(prefix="privspark-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the work root for one run of ``job``."""
    root = work_root(spark)
    path = f"{root}/privspark/{job}/{uuid.uuid4().hex}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per session).

    Jobs that run Python on executors pickle references to this package's functions. The package
    is zipped into a temporary folder of the driver and handed to ``addPyFile``: Spark's own file
    server distributes it, so every executor, including replacements for lost ones, fetches the
    same code wherever ``spark.checkpoint.dir`` lies.
    """
    import privspark

    if spark.conf.get("privspark.shipped", "false") == "true":
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(privspark.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="privspark-code-"), "privspark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set("privspark.shipped", "true")
