"""Training of one linear classifier per shard, with its state kept after chosen numbers of epochs.

Every row is shuffled once, to the task of its shard. The task lays the rows of one shard aside, in memory
up to ``BLOCK`` bytes and in a temporary file beyond, and goes through them once per epoch, in blocks of that
size. So disk use follows the number of rows and not of epochs, memory is bounded for shards of any size,
and a model trained for 150 epochs also gives the models of its 50th and 100th. Very long trainings take a
few jobs; the weights then travel from job to job as the first row of their shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from tempfile import SpooledTemporaryFile
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privspark.operators.training import batch_gradient
from privspark.session import ship_package

#: Rows that one job goes through, each counted once per epoch, unless that takes over ``JOBS`` jobs.
JOB_ROWS = 2_000_000_000
JOBS = 4
#: Bytes of a shard that are in memory at a time.
BLOCK = 32 << 20
CLASSES = 10
STATES = "shard string, epochs int, weights array<float>, velocity array<float>"
KINDS = pa.schema([("shard", pa.string()), ("epochs", pa.int32()), ("weights", pa.list_(pa.float32())), ("velocity", pa.list_(pa.float32()))])


def _stretches(shards: pa.Array) -> Iterator[tuple[str, int, int]]:
    """(shard, first row, row after the last) of the shards in sorted rows."""
    coded = shards.dictionary_encode()
    codes = coded.indices.to_numpy()
    edges = np.r_[0, np.flatnonzero(codes[1:] != codes[:-1]) + 1, len(codes)]
    for first, last in zip(edges[:-1], edges[1:]) if len(codes) else ():
        yield coded.dictionary[int(codes[first])].as_py(), int(first), int(last)


def mini_batches(rows: BinaryIO, width: int, size: int, rng: np.random.Generator) -> Iterator[np.ndarray]:
    """All rows of a file of float32 rows in a random order, ``size`` at a time.

    Blocks come in a random order and so do the rows within a block.
    """
    step = max(BLOCK // (4 * width * size), 1) * size
    for start in rng.permutation(np.arange(0, rows.seek(0, 2) // (4 * width), step)).tolist():
        rows.seek(4 * width * start)
        block = np.frombuffer(rows.read(4 * width * step), np.float32).reshape(-1, width)
        order = rng.permutation(len(block))
        for a in range(0, len(block), size):
            yield block[order[a : a + size]]


def fit_sorted(
    batches: Iterator[pa.RecordBatch], epochs: range, keep: list[int], seed: int, size: int, lr: float, momentum: float
) -> Iterator[pa.RecordBatch]:
    """Train on (shard, features, label, weights, velocity) rows sorted by shard.

    Emits each shard's state after every epoch in ``keep``. A first row with weights resumes a shard.
    """

    def fit() -> Iterator[pa.RecordBatch]:
        w, v = state or (np.zeros(CLASSES * width), np.zeros(CLASSES * width))
        for epoch in epochs:
            rng = np.random.default_rng([abs(seed), zlib.crc32(shard.encode()), epoch])
            for rows in mini_batches(laid_aside, width, size, rng):
                gradient, _, n = batch_gradient(rows[:, :-1].astype(float), rows[:, -1].astype(int), w, CLASSES, None)
                v = momentum * v + gradient / n
                w = w - lr * v
            if epoch in keep:
                yield pa.RecordBatch.from_pylist([{"shard": shard, "epochs": epoch, "weights": w, "velocity": v}], KINDS)

    shard, width, state = None, 0, None
    laid_aside = SpooledTemporaryFile(BLOCK)
    for batch in batches:
        offsets, flat = batch["features"].offsets.to_numpy(), batch["features"].values.to_numpy(zero_copy_only=False)
        labels = batch["label"].to_numpy(zero_copy_only=False)
        for own, a, b in _stretches(batch["shard"]):
            if own != shard:
                if width:
                    yield from fit()
                laid_aside.close()
                shard, width, state, laid_aside = own, 0, None, SpooledTemporaryFile(BLOCK)
            if batch["weights"][a].is_valid:
                state = tuple(np.array(batch[c][a].as_py()) for c in ("weights", "velocity"))
                a += 1
            if a < b:
                x = flat[offsets[a] : offsets[b]].reshape(b - a, -1)
                width = x.shape[1] + 1
                laid_aside.write(np.column_stack([x, labels[a:b]]).astype(np.float32).tobytes())
    if width:
        yield from fit()
    laid_aside.close()


def fit_shards(
    rows: DataFrame, epochs: tuple[int, ...], folder: str, seed: int, batch: int = 64, lr: float = 0.1, momentum: float = 0.9
) -> DataFrame:
    """A softmax classifier per ``shard`` after each number of ``epochs``: the columns of ``STATES``.

    ``rows`` has (shard, example_id, features, label), without missing values. States are written
    below ``folder``, one subfolder for each job, so a lost executor costs one job's task at most.
    """
    spark = rows.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n, last, done, written = rows.count(), max(epochs), 0, []
    none = F.lit(None).cast("array<float>")
    rows = rows.select(
        "shard", F.xxhash64(F.lit(seed), "example_id").alias("place"), F.col("features").cast("array<float>").alias("features"),
        F.col("label").cast("int").alias("label"), none.alias("weights"), none.alias("velocity"),
    )
    while done < last:
        upto = min(last, done + max(-(-last // JOBS), JOB_ROWS // max(n, 1)))
        dealt = rows
        if done:
            before = spark.read.schema(STATES).parquet(written[-1]).where(F.col("epochs") == done)
            before = before.select("shard", F.array().cast("array<float>").alias("features"), F.lit(0).alias("label"), "weights", "velocity")
            dealt = rows.unionByName(before, allowMissingColumns=True)
        dealt = dealt.repartition(parts, "shard").sortWithinPartitions("shard", F.col("place").asc_nulls_first()).drop("place")
        todo, keep = range(done + 1, upto + 1), [*epochs, upto]
        fit = lambda batches, todo=todo, keep=keep: fit_sorted(batches, todo, keep, seed, batch, lr, momentum)
        written.append(f"{folder}/to-{upto}")
        dealt.mapInArrow(fit, STATES).write.parquet(written[-1])
        done = upto
    return spark.read.schema(STATES).parquet(*written).where(F.col("epochs").isin(*epochs))
