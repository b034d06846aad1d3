"""Small neural networks with one hidden layer, many trained side by side.

Every network (a teacher, a student) learns the rows of its own member of a group. Rows are
repeated once per epoch, dealt by member and sorted into a random order within each epoch, so a
task streams through a network's training in Arrow batches: it holds one mini-batch and one set
of weights, however many rows a member has. A lost task trains its networks again from the same
rows in the same order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privspark.session import ship_package

HIDDEN = 128
CLASSES = 10
MODEL_COLUMNS = "dataset string, member int, weights array<float>"


class Network:
    """Rectified linear units between inputs in [0, 1] and class scores, trained by Adam."""

    def __init__(self, inputs: int, seed: int = 0, rate: float = 0.003):
        rng = np.random.default_rng(seed)
        self.layers = [
            rng.normal(0.0, np.sqrt(2.0 / inputs), (inputs, HIDDEN)),
            np.zeros(HIDDEN),
            rng.normal(0.0, np.sqrt(1.0 / HIDDEN), (HIDDEN, CLASSES)),
            np.zeros(CLASSES),
        ]
        self.rate, self.steps = rate, 0
        self.mean = [np.zeros_like(w) for w in self.layers]
        self.square = [np.zeros_like(w) for w in self.layers]

    def learn(self, x: np.ndarray, y: np.ndarray) -> None:
        """One step down the mean cross-entropy of a mini-batch."""
        x = centred(x)
        w1, b1, w2, b2 = self.layers
        hidden = np.maximum(x @ w1 + b1, 0.0)
        scores = hidden @ w2 + b2
        error = np.exp(scores - scores.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(y)), y] -= 1.0
        error /= len(y)
        back = (error @ w2.T) * (hidden > 0)
        gradients = [x.T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
        self.steps += 1
        for w, g, m, s in zip(self.layers, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= self.rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(s / (1 - 0.999**self.steps)) + 1e-8)

    def weights(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.layers]).astype(np.float32)


def centred(x: np.ndarray) -> np.ndarray:
    """Inputs in [0, 1] moved to [-1, 1]: fixed constants, so nothing about the data leaks."""
    return 2.0 * x - 1.0


def classify(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The class with the highest score for each row of ``x``."""
    inputs = x.shape[1]
    w1, b1, w2, b2 = np.split(weights, np.cumsum([inputs * HIDDEN, HIDDEN, HIDDEN * CLASSES]))
    hidden = np.maximum(centred(x) @ w1.reshape(inputs, HIDDEN) + b1, 0.0)
    return np.argmax(hidden @ w2.reshape(HIDDEN, CLASSES) + b2, axis=1)


def train_networks(rows: DataFrame, epochs: int = 30, batch: int = 8) -> DataFrame:
    """One network per (dataset, member) from ``rows`` (dataset, member, example_id, features, label)."""
    turns = F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch")
    replayed = rows.select("dataset", "member", "features", "label", "example_id", turns)
    replayed = replayed.withColumn("turn", F.xxhash64("example_id", "epoch")).repartition("dataset", "member")
    ordered = replayed.sortWithinPartitions("dataset", "member", "epoch", "turn", "example_id")

    def fit(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, network = None, None
        x, y = np.empty((0, 0)), np.empty(0, dtype=np.int64)

        def finished() -> pd.DataFrame:
            if len(y):
                network.learn(x, y)
            return pd.DataFrame({"dataset": [current[0]], "member": [current[1]], "weights": [network.weights()]})

        for frame in frames:
            for key, part in frame.groupby(["dataset", "member"], sort=False):
                features, labels = np.stack(part["features"].to_numpy()).astype(np.float64), part["label"].to_numpy().astype(np.int64)
                if key != current:
                    if current is not None:
                        yield finished()
                    current, network = key, Network(features.shape[1], seed=int(key[1]))
                else:
                    features, labels = np.concatenate([x, features]), np.concatenate([y, labels])
                whole = len(labels) // batch * batch
                for start in range(0, whole, batch):
                    network.learn(features[start : start + batch], labels[start : start + batch])
                x, y = features[whole:], labels[whole:]
        if current is not None:
            yield finished()

    ship_package(rows.sparkSession)
    return ordered.select("dataset", "member", "features", "label").mapInPandas(fit, MODEL_COLUMNS)
