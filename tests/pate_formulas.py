"""Plain-Python statements of the noisy-max privacy bounds, used as independent checks."""

from __future__ import annotations

import math

import numpy as np


def orders():
    return list(np.concatenate((np.arange(2, 20, 0.5), np.arange(20, 40, 0.2), np.arange(40, 75, 0.5), np.logspace(np.log10(75), np.log10(200), 20))))


def argmax(v):
    return max(range(len(v)), key=lambda j: (v[j], -j))


def gnmax_logq(votes, sigma):
    w = argmax(votes)
    top = votes[w]
    s = sum(0.5 * math.erfc((top - n) / (2 * sigma)) for j, n in enumerate(votes) if j != w)
    return min(math.log(s) if s > 0 else -math.inf, math.log(1 - 1 / len(votes)))


def gnmax_rdp(logq, sigma, a):
    ind = a / sigma**2
    if logq == -math.inf:
        return 0.0
    mu2 = sigma * math.sqrt(-logq)
    mu1 = mu2 + 1
    e1, e2 = mu1 / sigma**2, mu2 / sigma**2
    ok = mu1 > a and mu2 > 1 and -logq > e2
    if ok:
        ok = logq <= (mu2 - 1) * e2 - mu2 * (math.log(1 + 1 / (mu1 - 1)) + math.log(1 + 1 / (mu2 - 1)))
    if not ok:
        return ind
    q = math.exp(logq)
    big_a = (a - 1) * (math.log(1 - q) - math.log(1 - math.exp((logq + e2) * (1 - 1 / mu2))))
    big_b = (a - 1) * (e1 - logq / (mu1 - 1))
    x, y = math.log(1 - q) + big_a, logq + big_b
    m = max(x, y)
    dep = (m + math.log(math.exp(x - m) + math.exp(y - m))) / (a - 1)
    return min(ind, dep)


def best_eps(curve, delta=1e-5):
    best = (math.inf, None)
    for a, r in zip(orders(), curve):
        e = r + math.log(1 / delta) / (a - 1)
        if e < best[0]:
            best = (e, a)
    return best


def lnmax_logq(votes, lam):
    w = argmax(votes)
    top = votes[w]
    s = sum(math.exp(math.log(2 + (top - n) / lam) - math.log(4) - (top - n) / lam) for j, n in enumerate(votes) if j != w)
    return min(math.log(s), math.log(0.9))


def pure_eps_rdp(logq, e, a):
    q = math.exp(logq)
    if q <= 1 / (math.exp(e) + 1):
        x = math.log(1 - q) + (a - 1) * (math.log(1 - q) - math.log(1 - q * math.exp(e)))
        y = logq + e * (a - 1)
        m = max(x, y)
        t = m + math.log(math.exp(x - m) + math.exp(y - m))
    else:
        t = math.inf
    return min(e * e * a / 2, t / (a - 1), e)


def log_sf(z):
    p = 0.5 * math.erfc(z / math.sqrt(2))
    return math.log(p)
