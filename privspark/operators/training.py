"""Training of linear classifiers in mini-batches, private or not, many models side by side.

Which rows take part in which step is drawn before training: every row joins every step with the
sampling rate's probability, independently, as DP-SGD accounting assumes. Since the steps of a row
follow each other at geometric distances, this costs one draw per participation. Rows are then dealt
to their models and sorted by step, so one epoch is one Spark job that reads about as many rows as
there are, and a step touches its own rows only. A task holds one mini-batch and the weights; it never
holds a model's data. Draws and noise are keyed by (seed, model, step, row), so a retried task repeats
them exactly, and a lost executor costs one epoch at most.

Steps depend on each other, so the steps of one sequence run in one task. Non-private models are
therefore trained as several replicas on disjoint rows, whose weights are averaged after every epoch;
their number grows with the data. A private model is one sequence, because its accounting is over
steps that sample all rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from privspark.session import ship_package

#: Rows that one replica of a non-private model learns from per epoch.
REPLICA_ROWS = 500_000
JOB_STEPS = 30


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finalizer, vectorized over uint64."""
    with np.errstate(over="ignore"):
        z = x + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def keyed_uniform(seed: int, model: int, step: int, ids: np.ndarray) -> np.ndarray:
    """Deterministic U(0,1) per (seed, model, step, id)."""
    with np.errstate(over="ignore"):
        base = _mix(np.array([seed & 0xFFFFFFFFFFFFFFFF], dtype=np.uint64))
        base = _mix(base ^ np.uint64(model & 0xFFFFFFFFFFFFFFFF))
        base = _mix(base ^ np.uint64(step & 0xFFFFFFFFFFFFFFFF))
        h = _mix(ids.astype(np.uint64) ^ base)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(2**53)


@dataclass
class Model:
    """A softmax-regression model trained on the rows of one group.

    ``epoch`` is the number of steps that run in one job, ``replicas`` the number of copies that
    learn from disjoint rows; ``sample_rate`` is the rate within a copy's rows.
    """

    model_id: int
    group: str
    dim: int
    classes: int = 10
    lr: float = 0.01
    momentum: float = 0.9
    sample_rate: float = 1.0
    clip: float | None = None
    noise_multiplier: float = 0.0
    expected_batch: float | None = None
    steps: int = 1
    epoch: int = 1
    replicas: int = 1
    weights: np.ndarray = field(default=None)
    velocity: np.ndarray = field(default=None)

    def __post_init__(self) -> None:
        size = self.classes * (self.dim + 1)
        if self.weights is None:
            self.weights = np.zeros(size)
        if self.velocity is None:
            self.velocity = np.zeros(size)

    @property
    def rows(self) -> tuple:
        """What decides which rows a model sees at which step; models that share it share batches."""
        return self.group, self.sample_rate, self.epoch, self.replicas


def schedule(rows: int, batch: int, replica_rows: int = REPLICA_ROWS) -> dict:
    """Sampling rate, steps per job and replicas of a non-private model with ``rows`` rows.

    A job runs one epoch, or ``JOB_STEPS`` steps if that is more: a job reads few rows then.
    """
    replicas = max(1, math.ceil(rows / replica_rows))
    rate = min(1.0, batch * replicas / max(rows, 1))
    return {"sample_rate": rate, "epoch": max(JOB_STEPS, math.ceil(1 / rate)), "replicas": replicas}


def _softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _unpack(w: np.ndarray, classes: int, dim: int) -> tuple[np.ndarray, np.ndarray]:
    m = w.reshape(classes, dim + 1)
    return m[:, :dim], m[:, dim]


def batch_gradient(x: np.ndarray, y: np.ndarray, w: np.ndarray, classes: int, clip: float | None) -> tuple[np.ndarray, float, int]:
    """Summed (optionally per-example clipped) cross-entropy gradient, summed loss and count.

    For softmax regression the per-example gradient is (p - y) outer [x, 1], whose norm is
    |p - y| * sqrt(|x|^2 + 1), so clipping needs no per-example gradient matrix.
    """
    dim = x.shape[1]
    wm, b = _unpack(w, classes, dim)
    p = _softmax(x @ wm.T + b)
    onehot = np.zeros_like(p)
    onehot[np.arange(len(y)), y] = 1.0
    loss = float(-np.log(np.clip(p[np.arange(len(y)), y], 1e-300, None)).sum())
    r = p - onehot
    if clip is not None:
        norms = np.linalg.norm(r, axis=1) * np.sqrt((x * x).sum(axis=1) + 1.0)
        r = r * np.minimum(1.0, clip / np.maximum(norms, 1e-300))[:, None]
    g = np.concatenate([r.T @ x, r.sum(axis=0)[:, None]], axis=1)
    return g.ravel(), loss, len(y)


def predict(x: np.ndarray, w: np.ndarray, classes: int) -> np.ndarray:
    wm, b = _unpack(w, classes, x.shape[1])
    return np.argmax(x @ wm.T + b, axis=1)


def _frames(batches, group_col: str):
    for pdf in batches:
        if len(pdf):
            yield pdf


def drawn_steps(ids: np.ndarray, rate: float, steps: int, seed: int, epoch: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions in ``ids``, steps) of all participations in ``steps`` steps, each with probability ``rate``."""
    rows, at = np.arange(len(ids)), np.full(len(ids), -1.0)
    for draw in range(steps):
        if rate < 1.0:
            at = at + np.floor(np.log(keyed_uniform(seed, epoch, draw, ids[rows])) / math.log1p(-rate))
        at = at + 1
        rows, at = rows[at < steps], at[at < steps]
        if not len(rows):
            return
        yield rows, at.astype(np.int32)


def participations(data: DataFrame, models: list[Model], group_col: str, seed: int, epoch: int) -> DataFrame:
    """(cohort, replica, step, features, label): the rows of an epoch, once for each step they join.

    A cohort is a set of models that share group, rate and steps; ``cohort`` is its place in the
    order in which these first appear in ``models``.
    """
    cohorts = list(dict.fromkeys(m.rows for m in models))
    known = pa.array([c[0] for c in cohorts])

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["example_id"].to_numpy()
            groups = batch["group"].cast(known.type)
            for cohort, (group, rate, steps, replicas) in enumerate(cohorts):
                own = np.flatnonzero(pc.equal(groups, group).fill_null(False).to_numpy(zero_copy_only=False))
                for rows, at in drawn_steps(ids[own], rate, steps, seed + cohort, epoch):
                    taken = batch.select(["features", "label"]).take(pa.array(own[rows]))
                    replica = (keyed_uniform(seed, -1, 0, ids[own[rows]]) * replicas).astype(np.int32)
                    columns = [pa.array(np.full(len(rows), cohort, np.int32)), pa.array(replica), pa.array(at), *taken.columns]
                    yield pa.record_batch(columns, ["cohort", "replica", "step", "features", "label"])

    ship_package(data.sparkSession)
    rows = data.select("example_id", F.col(group_col).alias("group"), "features", F.col("label").cast("int").alias("label"))
    kind = rows.schema["features"].dataType.simpleString()
    return rows.mapInArrow(draw, f"cohort int, replica int, step int, features {kind}, label int")


def _step_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], int, np.ndarray, np.ndarray]]:
    """((cohort, replica), step, features, labels) for each stretch of sorted rows that share them."""
    for batch in batches:
        keys = np.stack([batch[c].to_numpy() for c in ("cohort", "replica", "step")], axis=1)
        edges = np.r_[0, np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
        for a, b in zip(edges[:-1], edges[1:]) if len(keys) else ():
            x = batch["features"].slice(a, b - a).flatten().to_numpy(zero_copy_only=False)
            yield (int(keys[a, 0]), int(keys[a, 1])), int(keys[a, 2]), x.reshape(b - a, -1).astype(float), batch["label"].slice(a, b - a).to_numpy()


def _noise(m: Model, seed: int, epoch: int, step: int) -> np.ndarray:
    if m.clip is None:
        return np.zeros(len(m.weights))
    return np.random.default_rng([seed, m.model_id, epoch, step]).normal(0.0, m.noise_multiplier * m.clip, len(m.weights))


def run_epoch(models: list[Model], rows: Iterator[tuple[int, np.ndarray, np.ndarray]], seed: int, epoch: int) -> list[tuple[Model, float, int]]:
    """Train ``models`` on (step, features, labels) in the order of steps: new model, summed loss, rows seen.

    Steps without rows count as well: a private model adds its noise in every step.
    """
    models, losses, seen = [replace(m) for m in models], np.zeros(len(models)), 0
    following = next(rows, None)
    for step in range(max(m.epoch for m in models)):
        sums, n = [np.zeros(len(m.weights)) for m in models], 0
        while following is not None and following[0] == step:
            _, x, y = following
            for i, m in enumerate(models):
                gradient, loss, _ = batch_gradient(x, y, m.weights, m.classes, m.clip)
                sums[i] += gradient
                losses[i] += loss
            n += len(y)
            following = next(rows, None)
        seen += n
        for m, g in zip(models, sums):
            if epoch * m.epoch + step < m.steps:
                mean = (g + _noise(m, seed, epoch, step)) / (m.expected_batch or max(n, 1))
                m.velocity = m.momentum * m.velocity + mean
                m.weights = m.weights - m.lr * m.velocity
    return [(m, float(loss), seen) for m, loss in zip(models, losses)]


def train_epoch(data: DataFrame, models: list[Model], group_col: str, seed: int, epoch: int) -> list[tuple[Model, float, int]]:
    """One job: every model after ``epoch``, replicas averaged, with the loss and rows of its batches."""
    cohorts = [[m for m in models if m.rows == rows] for rows in dict.fromkeys(m.rows for m in models)]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (cohort, _), rows in groupby(_step_rows(batches), lambda r: r[0]):
            for m, loss, n in run_epoch(cohorts[cohort], (r[1:] for r in rows), seed, epoch):
                state = np.concatenate([m.weights, m.velocity])
                yield pa.RecordBatch.from_pylist([{"model_id": m.model_id, "state": state, "loss": loss, "n": n}])

    order = ["cohort", "replica", "step"]
    rows = participations(data, models, group_col, seed, epoch).repartition("cohort", "replica").sortWithinPartitions(*order)
    fitted = rows.mapInArrow(fit, "model_id long, state array<double>, loss double, n long").groupBy("model_id")
    means = fitted.agg(Summarizer.mean(array_to_vector("state")).alias("state"), F.sum("loss").alias("loss"), F.sum("n").alias("n"))
    found = {r["model_id"]: r for r in means.collect()}
    out = []
    for m in models:
        if m.model_id in found:
            weights, velocity = np.split(found[m.model_id]["state"].toArray(), 2)
            out.append((replace(m, weights=weights, velocity=velocity), found[m.model_id]["loss"], found[m.model_id]["n"]))
        else:
            out += run_epoch([m], iter(()), seed, epoch)
    return out


def train(data: DataFrame, models: list[Model], group_col: str, seed: int) -> list[list[tuple[Model, float, int]]]:
    """Train all models for their steps. Updates ``models`` and returns their state after each epoch.

    Every epoch reads ``data`` (example_id, group, features, label) once; persist it.
    """
    history = []
    while active := [m for m in models if len(history) * m.epoch < m.steps]:
        history.append(train_epoch(data, active, group_col, seed, len(history)))
        for m, (trained, _, _) in zip(active, history[-1]):
            m.weights, m.velocity = trained.weights, trained.velocity
    return history


def evaluate(data: DataFrame, models: list[Model], group_col: str) -> dict[int, tuple[int, int]]:
    """Per model: (rows scored, rows predicted right) on the labeled rows of its group."""
    spec = {m.model_id: (m.group, m.weights, m.classes) for m in models}

    def score(batches):
        for pdf in _frames(batches, group_col):
            for group, part in pdf.groupby(group_col):
                x = np.stack(part["features"].to_numpy()).astype(np.float64)
                y = part["label"].to_numpy().astype(np.int64)
                for mid, (g, w, k) in spec.items():
                    if g == group:
                        pred = predict(x, w, k)
                        yield pd.DataFrame({"model_id": [mid], "n": [len(y)], "correct": [int((pred == y).sum())]})

    ship_package(data.sparkSession)
    out = data.mapInPandas(score, "model_id long, n long, correct long").groupBy("model_id").agg(
        F.sum("n").alias("n"), F.sum("correct").alias("correct")
    )
    return {r["model_id"]: (r["n"], r["correct"]) for r in out.collect()}


def predict_proba(data: DataFrame, models: list[Model], group_col: str) -> DataFrame:
    """Class probabilities of every model of a row's group: (model_id, example_id, probs).

    Weights travel with the task (their size is the model's); rows are scored in Arrow batches.
    """
    spec = {m.model_id: (m.group, m.weights, m.classes) for m in models}

    def score(batches):
        for pdf in _frames(batches, group_col):
            for group, part in pdf.groupby(group_col):
                x = np.stack(part["features"].to_numpy()).astype(np.float64)
                for mid, (g, w, k) in spec.items():
                    if g == group:
                        wm, b = _unpack(w, k, x.shape[1])
                        p = _softmax(x @ wm.T + b)
                        yield pd.DataFrame({"model_id": mid, "example_id": part["example_id"].to_numpy(), "probs": list(p)})

    ship_package(data.sparkSession)
    return data.mapInPandas(score, "model_id long, example_id long, probs array<double>")


def logistic_margin(features: Column, weights: list[float]) -> Column:
    w = F.array(*[F.lit(float(v)) for v in weights])
    return F.aggregate(F.zip_with(features, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def per_element(values: Column, scalar: Column, fn) -> Column:
    """Apply fn(element, scalar) to every element, evaluating the per-row scalar once per row.

    A row-level expression used directly inside a lambda is evaluated again for every element;
    passing it as a repeated array keeps it to one evaluation per row.
    """
    return F.zip_with(values, F.array_repeat(scalar, F.size(values)), fn)


def clipped_logistic_gradients(df: DataFrame, weights: list[float], clip: float, with_loss: bool = False) -> DataFrame:
    """Per example: g = -y x / (1 + exp(y w.x)), scaled by min(1, C/|g|); y in {-1, +1}.

    With ``with_loss`` the example's logistic loss log(1 + exp(-y w.x)) is appended as a last
    element, so one summing pass yields both the gradient and the loss.
    """
    y = F.col("y").cast("double")
    margin = logistic_margin(F.col("features"), weights)
    z = -y * margin
    loss = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
    staged = df.select("features", (-y / (F.lit(1.0) + F.exp(y * margin))).alias("coef"), loss.alias("loss"))
    grads = staged.select(per_element(F.col("features"), F.col("coef"), lambda v, c: v * c).alias("g"), "loss")
    norm = F.sqrt(F.aggregate("g", F.lit(0.0), lambda acc, v: acc + v * v))
    scale = F.when(norm > clip, F.lit(float(clip)) / norm).otherwise(F.lit(1.0))
    clipped = per_element(F.col("g"), scale, lambda v, s: v * s)
    if with_loss:
        clipped = F.concat(clipped, F.array(F.col("loss")))
    return grads.select(clipped.alias("g"))


def sum_positions(grads: DataFrame) -> DataFrame:
    """Sum equal-length arrays position by position: (pos, grad, n).

    Whole arrays are added within each partition, so the shuffle carries one array per partition.
    """
    sums = grads.groupBy().agg(Summarizer.sum(array_to_vector("g")).alias("g"), F.count("g").alias("n")).filter("n > 0")
    return sums.select(F.posexplode(vector_to_array("g")).alias("pos", "grad"), "n").select("pos", "grad", "n")


@lru_cache(maxsize=64)
def _binomial_part(q: float, orders: tuple[float, ...]) -> tuple[np.ndarray, np.ndarray]:
    """ln(C(a, k) (1-q)^(a-k) q^k) for every order a (rows) and k = 0..max(a) (columns), with
    -inf beyond k = a, and the k^2 - k factors; independent of the noise multiplier."""
    a = np.array(orders, dtype=np.int64)
    top = int(a.max())
    k = np.arange(top + 1)
    logfact = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, top + 1)))])
    valid = k[None, :] <= a[:, None]
    ak = np.where(valid, a[:, None] - k[None, :], 0)
    logc = logfact[a][:, None] - logfact[k][None, :] - logfact[ak]
    base = logc + ak * math.log1p(-q) + k[None, :] * math.log(q)
    return np.where(valid, base, -np.inf), (k * k - k).astype(np.float64)


def sampled_gaussian_rdp(q: float, z: float, orders: np.ndarray) -> np.ndarray:
    """Per-step Renyi DP of the sampled Gaussian mechanism at integer orders (Mironov et al. 2019).

    ln(sum_k C(a, k) (1-q)^(a-k) q^k exp((k^2 - k) / (2 z^2))) / (a - 1); q = 1 is the plain
    Gaussian mechanism, a / (2 z^2). All orders are evaluated at once as one matrix.
    """
    if z <= 0:
        return np.full(len(orders), math.inf)
    if q >= 1.0:
        return orders / (2 * z * z)
    base, kk = _binomial_part(float(q), tuple(float(a) for a in orders))
    terms = base + kk[None, :] / (2 * z * z)
    m = terms.max(axis=1)
    return (m + np.log(np.exp(terms - m[:, None]).sum(axis=1))) / (orders - 1)


def dpsgd_epsilon(q: float, z: float, steps: int, delta: float, orders: np.ndarray) -> tuple[float, float]:
    """(epsilon, best order) after ``steps`` sampled-Gaussian steps."""
    rdp = steps * sampled_gaussian_rdp(q, z, orders)
    eps = rdp + math.log(1 / delta) / (orders - 1)
    i = int(np.argmin(eps))
    return float(eps[i]), float(orders[i])


def calibrate_noise(q: float, steps: int, target: float, delta: float, orders: np.ndarray, resolution: float = 0.01) -> float:
    """Smallest noise multiplier on a ``resolution`` grid whose epsilon is at most ``target``."""
    def ok(units: int) -> bool:
        return dpsgd_epsilon(q, units * resolution, steps, delta, orders)[0] <= target

    hi = 1
    while not ok(hi):
        hi *= 2
        if hi > 10**7:
            raise ValueError("target epsilon cannot be reached")
    lo = hi // 2
    while hi - lo > 1:
        mid = (lo + hi) // 2
        if ok(mid):
            hi = mid
        else:
            lo = mid
    return round(hi * resolution, 10)
