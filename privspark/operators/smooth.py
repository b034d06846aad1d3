"""Smooth sensitivity of the data-dependent GNMax privacy cost (Papernot et al. 2018, sec. 4).

The data-dependent epsilon itself depends on the votes, so publishing it has a cost. Its local
sensitivity at distance d bounds how much the per-query cost can change when d teachers change
their votes; the smooth sensitivity discounts it by exp(-beta d). Per histogram the local
sensitivity comes from a walk over neighbouring histograms: towards the winner while the votes are
too weak for the data-dependent cost, away from it while they are very clear. All histograms of a
batch walk together, one vote per turn, as one matrix, and any number of noise levels is evaluated
in one job. Each task sums over its histograms before the shuffle, which carries one array per
ensemble, noise level and task.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privspark.functions.normal import log_erfc_np
from privspark.functions.orders import standard_orders
from privspark.operators.accounting import gnmax_logq_batch
from privspark.session import ship_package

CLASSES = 10
ORDERS = np.array(standard_orders())
#: Discount per vote of distance times the order; below 0.5, where the release cost is finite.
BETA = 0.49
#: Votes whose steps are worked out at once, for all orders.
BLOCK = 2048
#: Every so many distances give a lower bound of the smooth sensitivity; so many orders are worked out exactly at once.
SPARSE, WINDOW = 8, 8


def cost_terms(logq: np.ndarray, sigma: float) -> np.ndarray:
    """What the cost needs of each ``logq`` whatever the order, one column per value."""
    with np.errstate(all="ignore"):
        mu2 = sigma * np.sqrt(-logq)
        mu1 = mu2 + 1
        e1, e2 = mu1 / sigma**2, mu2 / sigma**2
        holds = (mu2 > 1) & (-logq > e2)
        holds &= logq <= (mu2 - 1) * e2 - mu2 * (np.log1p(1 / (mu1 - 1)) + np.log1p(1 / (mu2 - 1)))
        log1mq = np.log1p(-np.exp(logq))
        a = log1mq - np.log(-np.expm1((logq + e2) * (1 - 1 / mu2)))
        b = e1 - logq / (mu1 - 1)
    return np.stack([np.where(holds, mu1, -np.inf), log1mq, a, logq, b])


def cost_of(terms: np.ndarray, sigma: float, order: np.ndarray) -> np.ndarray:
    """The cost at ``order`` from ``cost_terms``, broadcast."""
    limit, log1mq, a, logq, b = terms
    independent = order / sigma**2
    with np.errstate(all="ignore"):
        dependent = np.logaddexp(log1mq + (order - 1) * a, logq + (order - 1) * b) / (order - 1)
        cost = np.where(limit > order, np.fmin(independent, dependent), independent)
    return np.where(logq == -np.inf, 0.0, cost)


def gnmax_cost(logq: np.ndarray, sigma: float, order: np.ndarray) -> np.ndarray:
    """Data-dependent GNMax cost (see the column version), broadcast over ``logq`` and ``order``."""
    return cost_of(cost_terms(logq, sigma), sigma, order)


def log_erfc_inverse(value: np.ndarray) -> np.ndarray:
    """x >= 0 with ln(erfc(x)) = ``value`` <= 0, by Newton's method on the logarithm."""
    x = np.sqrt(np.maximum(-value, 0.0))
    for _ in range(12):
        at = log_erfc_np(x)
        x = np.maximum(x + (at - value) * math.sqrt(math.pi) / 2 * np.exp(x * x + at), 0.0)
    return x


def neighbour_bounds(logq: np.ndarray, sigma: float) -> tuple[np.ndarray, np.ndarray]:
    """ln of the lower and upper bounds on q after one teacher changes its vote."""
    half = math.log((CLASSES - 1) / 2)
    at = log_erfc_inverse(logq - half)
    return half + log_erfc_np(at + 1 / sigma), np.minimum(half + log_erfc_np(at - 1 / sigma), 0.0)


def cost_step(near: list[np.ndarray], sigma: float, order: np.ndarray) -> np.ndarray:
    """How much the cost can change when one teacher changes its vote: ``near`` has the terms of q and its two bounds."""
    cost, low, high = (cost_of(terms, sigma, order) for terms in near)
    return np.maximum(high - cost, cost - low)


@lru_cache(maxsize=256)
def plateau(sigma: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per order: ln q0, from which on the votes are too weak to lower the cost, ln q1 one vote below, and the step there."""
    independent = ORDERS / sigma**2
    cheaper = lambda logq: gnmax_cost(logq, sigma, ORDERS) < independent * (1 - 1e-12)
    high = np.minimum(np.minimum(-((1 + 1 / sigma) ** 2), -1 / sigma**2), -(((ORDERS - 0.99) / sigma) ** 2))
    low = np.where(cheaper(high), high, high - 1)
    while (more := ~cheaper(low) & (low > -1e6)).any():
        low = np.where(more, 2 * low - 1, low)
    reached, found = cheaper(low), cheaper(high)
    for _ in range(80):
        middle = (low + high) / 2
        below = cheaper(middle)
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    q0 = np.where(reached, np.where(found, np.maximum(low, high), low), -1.0)
    q1 = neighbour_bounds(q0, sigma)[0]
    step = cost_step([cost_terms(q, sigma) for q in (q1, *neighbour_bounds(q1, sigma))], sigma, ORDERS)
    return np.where(reached, q0, -np.inf), np.where(reached, q1, -np.inf), np.where(reached, step, 0.0)


def local_sensitivities(
    votes: np.ndarray, times: np.ndarray, teachers: int, sigma: float, every: int = 1, orders: slice = slice(None)
) -> np.ndarray:
    """Summed local sensitivity at every ``every``-th distance from 0 below ``teachers`` (rows) for ``orders`` (columns).

    ``votes`` holds one histogram per row, ``times`` how many queries have it.
    """
    order, (q0, q1, flat) = ORDERS[orders], (x[orders] for x in plateau(sigma))
    shape = (-(-teachers // every), len(order))
    walking, steps = np.zeros(shape), np.zeros(shape)
    # no vote lowers the cost of an order without a plateau
    clearest, weakest = q0.min(where=q0 > -np.inf, initial=np.inf), q1.max()

    def add(place: np.ndarray, logq: np.ndarray, weight: np.ndarray) -> None:
        """Add the steps of votes that are ``place`` rows down, each for the orders whose plateau it has not reached."""
        active = logq[:, None] > q0 if move > 0 else logq[:, None] < q1
        starts = np.flatnonzero(np.diff(place, prepend=-1))
        walking[place[starts]] += np.add.reduceat(active * weight[:, None], starts)
        low, high = neighbour_bounds(logq, sigma)
        # above q0 the cost is the data-independent one, so only a vote that crosses q0 changes it
        rows, columns = np.nonzero(active & (low[:, None] < q0))
        found = cost_step([cost_terms(q, sigma)[:, rows] for q in (logq, low, high)], sigma, order[columns])
        steps.ravel()[:] += np.bincount(place[rows] * len(order) + columns, found * weight[rows], steps.size)

    # votes too weak for an order's data-dependent cost move to the winner, those clear enough away from it
    for move in (1, -1):
        h, weight, met = -np.sort(-votes.astype(float), axis=1), times, []
        for distance in range(teachers):
            if distance % every == 0:
                # each move makes a vote clearer (or weaker), so one that has reached every plateau stays there
                logq = gnmax_logq_batch(h, np.full(len(h), sigma))
                on = logq > clearest if move > 0 else logq < weakest
                h, weight = h[on], weight[on]
                values, same = np.unique(logq[on], return_inverse=True)
                met.append((np.full(len(values), distance // every), values, np.bincount(same, weight, len(values))))
            on = h[:, 1] > 0 if move > 0 else h[:, 0] - h[:, 1] > 1
            h, weight = h[on], weight[on]
            if not len(h):
                break
            h[:, 0] += move
            h[:, 1] -= move
            h = -np.sort(-h, axis=1)
        place, logq, weight = map(np.concatenate, zip(*met))
        for start in range(0, len(place), BLOCK):
            add(*(x[start : start + BLOCK] for x in (place, logq, weight)))
    return flat * (times.sum() - walking) + steps


def vote_sums(shapes: DataFrame, levels: DataFrame) -> DataFrame:
    """(ensemble_id, sigma, every, first, last, teachers, queries, cost, ls) for every row of ``levels`` (ensemble_id, sigma).

    ``shapes`` holds distinct sorted histograms: ensemble_id, votes, mult, teachers. ``cost`` sums
    the data-dependent cost per order, ``ls`` the local sensitivity per distance and order. Levels may
    restrict ``ls`` to every ``every``-th distance (0: none) and to the orders from ``first`` to before ``last``.
    """
    ship_package(shapes.sparkSession)
    whole = {"every": 1, "first": 0, "last": len(ORDERS)}
    levels = levels.withColumns({name: F.lit(value) for name, value in whole.items() if name not in levels.columns})
    keys = ["ensemble_id", "sigma", *whole, "teachers"]

    def sums(batches):
        for pdf in batches:
            for key, own in pdf.groupby(keys):
                _, sigma, every, first, last, teachers = key
                votes, times = np.stack(own["votes"].to_numpy()), own["mult"].to_numpy().astype(float)
                logq = gnmax_logq_batch(votes, np.full(len(votes), sigma))
                found = [times @ gnmax_cost(logq[:, None], sigma, ORDERS)]
                if every:
                    found.append(local_sensitivities(votes, times, max(int(teachers), 1), sigma, int(every), slice(int(first), int(last))).ravel())
                yield pd.DataFrame([[*key, int(times.sum()), np.concatenate(found)]], columns=[*keys, "queries", "sums"])

    spread = shapes.join(F.broadcast(levels), "ensemble_id").select(*keys, "votes", "mult")
    # few large batches per noise level walk faster than many small ones
    spread = spread.repartition(4 * shapes.sparkSession.sparkContext.defaultParallelism, "ensemble_id", "sigma", F.pmod(F.xxhash64("votes"), F.lit(4)))
    # sorted, a noise level's histograms arrive in one batch or two instead of a few in each
    spread = spread.sortWithinPartitions("ensemble_id", "sigma")
    parts = spread.mapInPandas(
        sums, "ensemble_id long, sigma double, every int, first int, last int, teachers long, queries long, sums array<double>"
    )
    total = parts.groupBy(*keys).agg(F.sum("queries").alias("queries"), vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums"))
    n = len(ORDERS)
    return total.select(*keys, "queries", F.slice("sums", 1, n).alias("cost"), F.slice("sums", n + 1, F.size("sums") - n).alias("ls"))


def gnmax_local_sensitivity(shapes: DataFrame, sigma: float) -> DataFrame:
    """Summed local sensitivity per (ensemble, order, distance).

    Orders where the data-independent cost is always optimal are kept with 0: the cost cannot change.
    """
    levels = shapes.select("ensemble_id").distinct().withColumn("sigma", F.lit(float(sigma)))
    n = len(ORDERS)
    rows = vote_sums(shapes, levels).select("ensemble_id", F.posexplode("ls").alias("place", "ls"))
    order = F.element_at(F.array(*map(F.lit, ORDERS.tolist())), F.col("order_idx") + 1)
    return rows.select("ensemble_id", (F.col("place") % n).alias("order_idx"), F.floor(F.col("place") / n).cast("int").alias("distance"), "ls").select(
        "ensemble_id", "order_idx", order.alias("rdp_order"), "distance", "ls"
    )


def smooth_sensitivity(ls: DataFrame) -> DataFrame:
    """beta and the maximum over distances of exp(-beta d) * LS(d), per ensemble and order."""
    beta = F.lit(BETA) / F.col("rdp_order")
    discounted = F.exp(-beta * F.col("distance")) * F.col("ls")
    return ls.groupBy("ensemble_id", "order_idx").agg(
        F.max("rdp_order").alias("rdp_order"), F.max(beta).alias("beta"), F.max(discounted).alias("smooth_sensitivity")
    )


def release_curves(r, delta: float) -> np.ndarray:
    """Epsilon per order from ``first`` to before ``last`` of a row of ``vote_sums``: with the cost of publishing the
    data-dependent value, without it, and data-independent.

    Orders where even a unanimous vote costs the data-independent amount carry that cost and need no
    release; elsewhere noise in proportion to the smooth sensitivity is paid for. Where ``ls`` leaves out
    distances, the first curve is a lower bound.
    """
    order, cost = ORDERS[r.first : r.last], np.array(r.cost)[r.first : r.last]
    beta = BETA / order
    ls = np.array(r.ls).reshape(-1, len(order))
    smooth = (np.exp(-beta * r.every * np.arange(len(ls))[:, None]) * ls).max(axis=0, initial=0.0)
    independent = order / r.sigma**2
    unanimous = gnmax_logq_batch(np.array([[r.teachers] + [0] * (CLASSES - 1)]), np.array([r.sigma]))
    fixed = np.isclose(gnmax_cost(unanimous, r.sigma, order), independent, rtol=1e-5, atol=1e-8)
    with np.errstate(all="ignore"):
        scale = (order * np.exp(2 * beta) / smooth) ** (1 / 3)
        release = order * np.exp(2 * beta) / scale**2 + (beta * order - 0.5 * np.log1p(-2 * order * beta)) / (order - 1)
    total = np.where(fixed, r.queries * independent, cost + np.where(smooth > 0, release, 0.0))
    return np.stack([np.minimum(total, r.queries * independent), cost, r.queries * independent]) + math.log(1 / delta) / (order - 1)


def release_epsilons(shapes: DataFrame, levels: DataFrame, delta: float) -> DataFrame:
    """(ensemble_id, queries, sigma, epsilon, optimal_order, data_dependent_epsilon, data_independent_epsilon) of every level."""

    def finish(batches):
        for pdf in batches:
            for r in pdf.itertuples():
                curves = release_curves(r, delta)
                found = [r.ensemble_id, r.queries, r.sigma, curves[0].min(), ORDERS[curves[0].argmin()], *curves[1:].min(axis=1)]
                yield pd.DataFrame([found], columns=columns)

    columns = ["ensemble_id", "queries", "sigma", "epsilon", "optimal_order", "data_dependent_epsilon", "data_independent_epsilon"]
    kinds = ["long", "long", *["double"] * 5]
    return vote_sums(shapes, levels).mapInPandas(finish, ", ".join(map(" ".join, zip(columns, kinds))))


def release_bounds(shapes: DataFrame, levels: DataFrame, delta: float) -> DataFrame:
    """(ensemble_id, sigma, every, first, curve, independent): epsilon with its release at the orders that can matter.

    ``independent`` is the data-independent epsilon, the least over all orders. ``curve`` holds the part of the
    level's orders, from number ``first``, that goes below it: lower bounds if the level leaves out distances.
    """

    def finish(batches):
        for pdf in batches:
            for r in pdf.itertuples():
                independent = (r.queries * (ORDERS / r.sigma**2) + math.log(1 / delta) / (ORDERS - 1)).min()
                curve = release_curves(r, delta)[0]
                below = np.flatnonzero(curve < independent)
                start, end = (below[0], below[-1] + 1) if len(below) else (0, 0)
                yield pd.DataFrame([[r.ensemble_id, r.sigma, r.every, r.first + start, curve[start:end], independent]], columns=columns)

    columns = ["ensemble_id", "sigma", "every", "first", "curve", "independent"]
    kinds = ["long", "double", "int", "int", "array<double>", "double"]
    return vote_sums(shapes, levels).mapInPandas(finish, ", ".join(map(" ".join, zip(columns, kinds))))


class Level:
    """What is known of the epsilon of one ensemble at one noise level: it lies from ``low`` to ``high``.

    ``low`` comes from the votes' cost alone first, then from sensitivities at a few distances. These leave
    few orders that can hold the least epsilon, and only they need the sensitivities at all distances.
    """

    def __init__(self, exact: float | None = None):
        self.low, self.high = (0.0, math.inf) if exact is None else (exact, exact)
        self.independent = self.high
        #: Lower bounds of the orders from number ``first`` that are still open.
        self.first, self.bounds, self.every = 0, np.zeros(len(ORDERS)), None

    def step(self) -> tuple[int, int, int]:
        """The distances (every so many, 0: none) and orders (from, to before) to look at next."""
        if self.every is None:
            return 0, 0, len(ORDERS)
        if self.every == 0:
            return SPARSE, self.first, self.first + len(self.bounds)
        start = max(int(self.bounds.argmin()) - WINDOW // 2, 0)
        return 1, self.first + start, self.first + min(start + WINDOW, len(self.bounds))

    def learn(self, every: int, first: int, last: int, found_first: int, curve: np.ndarray, independent: float) -> None:
        """Take in what ``release_bounds`` found for a step."""
        self.independent, self.high = independent, min(self.high, independent)
        if every == 1:
            self.high = min(self.high, float(curve.min(initial=math.inf)))
            self.bounds[first - self.first : last - self.first] = math.inf
        else:
            self.first, self.bounds, self.every = found_first, curve.copy(), every
        open_orders = np.flatnonzero(self.bounds < self.high)
        if len(open_orders):
            self.first, self.bounds = self.first + int(open_orders[0]), self.bounds[open_orders[0] : open_orders[-1] + 1]
        else:
            self.bounds = self.bounds[:0]
        self.low = min(self.high, float(self.bounds.min(initial=math.inf)))
