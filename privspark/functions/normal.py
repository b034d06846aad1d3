"""Normal-distribution tails as JVM-side column expressions.

Spark has no ``erfc``. ``log_erfc`` evaluates W. J. Cody's rational Chebyshev approximations
(Math. Comp. 23, 1969) in log space, so the tail never underflows: at 40 standard deviations
the probability is below the smallest double, but its logarithm is still exact to machine
precision. Keeping this a built-in expression avoids a Python round trip per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cody's coefficients for erf on |x| <= 0.46875 (numerator A, denominator B).
_A = [3.16112374387056560e00, 1.13864154151050156e02, 3.77485237685302021e02, 3.20937758913846947e03, 1.85777706184603153e-1]
_B = [2.36012909523441209e01, 2.44024637934444173e02, 1.28261652607737228e03, 2.84423683343917062e03]
# Cody's coefficients for erfc on 0.46875 < x <= 4 (numerator C, denominator D).
_C = [
    5.64188496988670089e-1, 8.88314979438837594e00, 6.61191906371416295e01, 2.98635138197400131e02,
    8.81952221241769090e02, 1.71204761263407058e03, 2.05107837782607147e03, 1.23033935479799725e03,
    2.15311535474403846e-8,
]
_D = [
    1.57449261107098347e01, 1.17693950891312499e02, 5.37181101862009858e02, 1.62138957456669019e03,
    3.29079923573345963e03, 4.36261909014324716e03, 3.43936767414372164e03, 1.23033935480374942e03,
]
# Cody's coefficients for erfc on x > 4 in the variable 1/x^2 (numerator P, denominator Q).
_P = [3.05326634961232344e-1, 3.60344899949804439e-1, 1.25781726111229246e-1, 1.60837851487422766e-2, 6.58749161529837803e-4, 1.63153871373020978e-2]
_Q = [2.56852019228982242e00, 1.87295284992346725e00, 5.27905102951428412e-1, 6.05183413124413191e-2, 2.33520497626869185e-3]
_INV_SQRT_PI = 1.0 / math.sqrt(math.pi)


def _ratio(z: Column, num: list[float], den: list[float], lead_num: float, n: int) -> tuple[Column, Column]:
    top = F.lit(lead_num) * z
    bot = z
    for i in range(n):
        top = (top + F.lit(num[i])) * z
        bot = (bot + F.lit(den[i])) * z
    return top, bot


def _log_erfc_nonneg(y: Column) -> Column:
    z_small = y * y
    top, bot = _ratio(z_small, _A, _B, _A[4], 3)
    small = F.log1p(-(y * (top + F.lit(_A[3])) / (bot + F.lit(_B[3]))))
    top, bot = _ratio(y, _C, _D, _C[8], 7)
    mid = -(y * y) + F.log((top + F.lit(_C[7])) / (bot + F.lit(_D[7])))
    z = F.lit(1.0) / (y * y)
    top, bot = _ratio(z, _P, _Q, _P[5], 4)
    r = z * (top + F.lit(_P[4])) / (bot + F.lit(_Q[4]))
    large = -(y * y) - F.log(y) + F.log(F.lit(_INV_SQRT_PI) - r)
    return F.when(y <= 0.46875, small).when(y <= 4.0, mid).otherwise(large)


def log_erfc_nonneg(x: Column) -> Column:
    """ln(erfc(x)) for finite x >= 0 (half the expression of ``log_erfc``)."""
    return _log_erfc_nonneg(x)


def log_erfc(x: Column) -> Column:
    """ln(erfc(x)) for any finite x; +Infinity gives -Infinity."""
    y = F.abs(x)
    pos = _log_erfc_nonneg(y)
    neg = F.log(F.lit(2.0) - F.exp(pos))
    out = F.when(x >= 0, pos).otherwise(neg)
    return F.when(x == float("inf"), F.lit(float("-inf"))).when(x == float("-inf"), F.lit(math.log(2.0))).otherwise(out)


def log_normal_sf(z: Column) -> Column:
    """ln Pr[N(0,1) > z]."""
    return log_erfc(z / F.lit(math.sqrt(2.0))) - F.lit(math.log(2.0))


def log_erfc_py(x: float) -> float:
    """The same approximation in plain Python, for driver-side scalars and tests."""
    y = abs(x)
    if math.isinf(x):
        return -math.inf if x > 0 else math.log(2.0)
    if y <= 0.46875:
        z = y * y
        top, bot = _A[4] * z, z
        for i in range(3):
            top, bot = (top + _A[i]) * z, (bot + _B[i]) * z
        v = math.log1p(-(y * (top + _A[3]) / (bot + _B[3])))
    elif y <= 4.0:
        top, bot = _C[8] * y, y
        for i in range(7):
            top, bot = (top + _C[i]) * y, (bot + _D[i]) * y
        v = -y * y + math.log((top + _C[7]) / (bot + _D[7]))
    else:
        z = 1.0 / (y * y)
        top, bot = _P[5] * z, z
        for i in range(4):
            top, bot = (top + _P[i]) * z, (bot + _Q[i]) * z
        v = -y * y - math.log(y) + math.log(_INV_SQRT_PI - z * (top + _P[4]) / (bot + _Q[4]))
    return v if x >= 0 else math.log(2.0 - math.exp(v))


def log_erfc_np(x):
    """The same approximation vectorized over a NumPy array of finite values."""
    import numpy as np

    if np.any(np.asarray(x) < 0):
        tail = log_erfc_np(np.abs(x))
        return np.where(np.asarray(x) < 0, np.log(2.0 - np.exp(tail)), tail)
    y = np.abs(np.asarray(x, dtype=np.float64))
    out = np.empty_like(y)
    small = y <= 0.46875
    mid = (y > 0.46875) & (y <= 4.0)
    large = y > 4.0
    if small.any():
        v = y[small]
        z = v * v
        top, bot = _A[4] * z, z.copy()
        for i in range(3):
            top, bot = (top + _A[i]) * z, (bot + _B[i]) * z
        out[small] = np.log1p(-(v * (top + _A[3]) / (bot + _B[3])))
    if mid.any():
        v = y[mid]
        top, bot = _C[8] * v, v.copy()
        for i in range(7):
            top, bot = (top + _C[i]) * v, (bot + _D[i]) * v
        out[mid] = -v * v + np.log((top + _C[7]) / (bot + _D[7]))
    if large.any():
        v = y[large]
        z = 1.0 / (v * v)
        top, bot = _P[5] * z, z.copy()
        for i in range(4):
            top, bot = (top + _P[i]) * z, (bot + _Q[i]) * z
        out[large] = -v * v - np.log(v) + np.log(_INV_SQRT_PI - z * (top + _P[4]) / (bot + _Q[4]))
    return out
