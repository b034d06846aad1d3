"""A convolutional text classifier in NumPy: hashed word embeddings, several filter widths, max pooling."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

BUCKETS = 1 << 18
WIDTHS = (1, 2, 3)
#: Words scored at a time. A longer text is scored in pieces that overlap by one window.
BLOCK = 150_000
#: Zero embeddings after each text, so that no window reaches into the next one.
PAD = max(WIDTHS)
OUTER = " \t\n\r\f\v.,;:!?\"'()[]{}<>*%$#&|=+-_/\\"


class WordIds(dict):
    """Words to embedding rows, remembered for up to ``limit`` spellings."""

    limit = 100_000

    def __missing__(self, word: str) -> int:
        if len(self) >= self.limit:
            self.clear()
        self[word] = row = zlib.crc32(word.strip(OUTER).encode()) % BUCKETS
        return row


WORD_IDS = WordIds()


def word_ids(text: str | None) -> np.ndarray:
    words = (text or "").lower().split()
    return np.fromiter(map(WORD_IDS.__getitem__, words), np.int32, len(words))


def _laid_out(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All words in one array, padded after each text, and where each text begins and ends."""
    sizes = np.array([len(t) for t in texts])
    starts = np.r_[0, np.cumsum(sizes + PAD)[:-1]]
    ids = np.full(int((sizes + PAD).sum()) + PAD, BUCKETS, np.int32)
    for s, t in zip(starts, texts):
        ids[s : s + len(t)] = t
    return ids, np.stack([starts, starts + sizes + 1], axis=1)


@dataclass
class TextCnn:
    """Scores are ``sigmoid(scale * (pooled . weights + bias) + shift)``."""

    filters: int = 8
    dim: int = 8
    seed: int = 0
    scale: float = 1.0
    shift: float = 0.0
    thresholds: dict[str | None, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        self.words = np.zeros((BUCKETS + 1, self.dim), np.float32)
        self.words[:-1] = rng.normal(0, 0.1, (BUCKETS, self.dim))
        self.convs = [rng.normal(0, 0.5, (k, self.dim, self.filters)).astype(np.float32) for k in WIDTHS]
        self.offsets = np.zeros(self.filters * len(WIDTHS), np.float32)
        self.weights = rng.normal(0, 0.3, self.filters * len(WIDTHS)).astype(np.float32)
        self.bias = np.float32(0)

    def fit(self, texts: Sequence[np.ndarray], labels: np.ndarray, epochs: int = 8, batch: int = 32, rate: float = 0.05) -> None:
        """Adagrad on the logistic loss; only words that win a pooling get a gradient."""
        rng = np.random.default_rng(self.seed + 1)
        params = [*self.convs, self.offsets, self.weights]
        seen = [np.full_like(p, 1e-3) for p in params]
        seen_words, seen_bias = np.full(len(self.words), 1e-3, np.float32), 1e-3
        prior = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
        self.bias = np.float32(np.log(prior / (1 - prior)))
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for i in range(0, len(order), batch):
                rows = order[i : i + batch]
                ids, spans = _laid_out([texts[r] for r in rows])
                vectors = self.words[ids]
                pooled, winners = [], []
                for conv in self.convs:
                    n = len(ids) - len(conv) + 1
                    out = sum(vectors[j : j + n] @ conv[j] for j in range(len(conv)))
                    at = np.stack([s + out[s:e].argmax(axis=0) for s, e in spans])
                    winners.append(at)
                    pooled.append(np.take_along_axis(out, at, axis=0))
                raw = np.concatenate(pooled, axis=1) + self.offsets
                active = np.maximum(raw, 0)
                error = (1 / (1 + np.exp(-(active @ self.weights + self.bias))) - labels[rows]) / len(rows)
                back = error[:, None] * self.weights * (raw > 0)
                grads, touched, moves = [], [], []
                for k, (conv, at) in enumerate(zip(self.convs, winners)):
                    own = back[:, k * self.filters : (k + 1) * self.filters]
                    windows = at[:, :, None] + np.arange(len(conv))
                    grads.append(np.einsum("bf,bfkd->kdf", own, vectors[windows]))
                    moves.append(np.einsum("bf,kdf->bfkd", own, conv).reshape(-1, self.dim))
                    touched.append(ids[windows].reshape(-1))
                grads += [back.sum(axis=0), error @ active]
                for p, g, s in zip(params, grads, seen):
                    s += g * g
                    p -= rate * g / np.sqrt(s)
                seen_bias += float(error.sum()) ** 2
                self.bias -= np.float32(rate * error.sum() / np.sqrt(seen_bias))
                word, back_to = np.unique(np.concatenate(touched), return_inverse=True)
                move = np.zeros((len(word), self.dim), np.float32)
                np.add.at(move, back_to, np.concatenate(moves))
                seen_words[word] += (move * move).mean(axis=1)
                self.words[word] -= rate * move / np.sqrt(seen_words[word])[:, None]
                self.words[-1] = 0

    def scorer(self):
        """A function from word-id arrays to scores, with the convolutions folded into word tables."""
        tables = np.concatenate([self.words @ tap for conv in self.convs for tap in conv], axis=1)

        def pool(texts: list[np.ndarray]) -> np.ndarray:
            ids, spans = _laid_out(texts)
            taps = tables[ids]
            pooled, first = [], 0
            for k in WIDTHS:
                n = len(ids) - k + 1
                out = taps[:n, first : first + self.filters].copy()
                for j in range(1, k):
                    out += taps[j : j + n, first + j * self.filters : first + (j + 1) * self.filters]
                first += k * self.filters
                pooled.append(np.maximum.reduceat(out, spans.reshape(-1))[::2])
            return np.concatenate(pooled, axis=1)

        def score(texts: Sequence[np.ndarray]) -> np.ndarray:
            pieces = [(i, t[a : a + BLOCK + PAD - 1]) for i, t in enumerate(texts) for a in range(0, max(len(t), 1), BLOCK)]
            best = np.full((len(texts), len(self.offsets)), -np.inf, np.float32)
            held, words = [], 0
            for at, (i, piece) in enumerate(pieces):
                held.append((i, piece))
                words += len(piece)
                if words >= BLOCK or at == len(pieces) - 1:
                    np.maximum.at(best, [i for i, _ in held], pool([p for _, p in held]))
                    held, words = [], 0
            logit = np.maximum(best + self.offsets, 0) @ self.weights + self.bias
            return 1 / (1 + np.exp(-np.clip(self.scale * logit.astype(float) + self.shift, -700, 700)))

        return score

    def calibrate(self, texts: Sequence[np.ndarray], labels: np.ndarray, groups: Sequence[str | None], enough: int = 20) -> None:
        """Fit scale and shift on held-back rows, then the threshold of best F1 for each group.

        Groups with fewer than ``enough`` positive rows share the threshold of all rows (key None).
        """
        self.scale, self.shift = 1.0, 0.0
        logit = (lambda p: np.log(p / (1 - p)))(np.clip(self.scorer()(texts), 1e-9, 1 - 1e-9))
        soft = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((labels == 0).sum() + 2))
        x, beta = np.stack([logit, np.ones_like(logit)], 1), np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
            beta -= np.linalg.solve(hessian, x.T @ (p - soft) + 1e-3 * (beta - [1.0, 0.0]))
        self.scale, self.shift = float(max(beta[0], 1e-3)), float(beta[1])
        scores = self.scorer()(texts)
        groups = np.array([str(g) for g in groups])
        self.thresholds = {None: _best_threshold(scores, labels)}
        for g in np.unique(groups):
            own = groups == g
            if labels[own].sum() >= enough:
                self.thresholds[str(g)] = _best_threshold(scores[own], labels[own])


def _best_threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(labels.sum(), 1))
    last = int(f1.argmax())
    following = scores[order[last + 1]] if last + 1 < len(order) else 0.0
    return float((scores[order[last]] + following) / 2)
