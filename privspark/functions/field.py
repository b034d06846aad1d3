"""Prime-field arithmetic as Spark columns, for Shamir secret sharing.

Values are longs in [0, p). Products of two field elements fit a long while p is below
3,037,000,499 (about 2^31.5); larger primes (up to 2^61) take an exact decimal(38,0) path.
Inverses use Fermat's little theorem (p is prime) with square-and-multiply over the 63 bits
of the exponent, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_SAFE_PRIME = 3_037_000_499


def _c(v: Column | int) -> Column:
    return v if isinstance(v, Column) else F.lit(int(v)).cast("long")


def addmod(a: Column | int, b: Column | int, p: Column | int) -> Column:
    """(a + b) mod p for a, b in any long range that does not overflow their sum."""
    return F.pmod(_c(a) + _c(b), _c(p))


def mulmod(a: Column | int, b: Column | int, p: Column | int) -> Column:
    """(a * b) mod p without overflow, for a, b already reduced into [0, p)."""
    a, b, p = _c(a), _c(b), _c(p)
    small = F.pmod(a * b, p)
    dec = "decimal(38,0)"
    big = F.pmod(a.cast(dec) * b.cast(dec), p.cast(dec)).cast("long")
    return F.when(p <= _LONG_SAFE_PRIME, small).otherwise(big)


def powmod(base: Column | int, exponent: Column | int, p: Column | int) -> Column:
    """base ** exponent mod p for exponent >= 0, by square-and-multiply."""
    b0 = F.pmod(_c(base), _c(p))
    e = _c(exponent)
    p = _c(p)
    init = F.struct(F.lit(1).cast("long").alias("r"), b0.alias("b"), e.alias("e"))

    def step(acc: Column, _: Column) -> Column:
        bit = acc["e"].bitwiseAND(F.lit(1))
        r = F.when(bit == 1, mulmod(acc["r"], acc["b"], p)).otherwise(acc["r"])
        return F.struct(r.alias("r"), mulmod(acc["b"], acc["b"], p).alias("b"), F.shiftright(acc["e"], 1).alias("e"))

    out = F.aggregate(F.sequence(F.lit(0), F.lit(62)), init, step)
    return F.pmod(out["r"], p)


def invmod(a: Column | int, p: Column | int) -> Column:
    """Multiplicative inverse of a non-zero a modulo prime p."""
    return powmod(a, _c(p) - F.lit(2), p)


def lagrange_weight(xi: Column, xs: Column, p: Column | int) -> Column:
    """Weight of the point at ``xi`` when interpolating at 0 through the distinct points ``xs``.

    prod over x_j in xs, x_j != xi, of x_j / (x_j - xi), mod p.
    """
    p = _c(p)

    def fold(acc: Column, xj: Column) -> Column:
        keep = xj != xi
        num = F.when(keep, mulmod(acc["n"], F.pmod(xj, p), p)).otherwise(acc["n"])
        den = F.when(keep, mulmod(acc["d"], F.pmod(xj - xi, p), p)).otherwise(acc["d"])
        return F.struct(num.alias("n"), den.alias("d"))

    one = F.lit(1).cast("long")
    nd = F.aggregate(xs, F.struct(one.alias("n"), one.alias("d")), fold)
    return mulmod(nd["n"], invmod(nd["d"], p), p)


def lagrange_at_zero(points: Column, p: Column | int) -> Column:
    """Interpolate at 0 through ``points``, an array of struct(x, y) with distinct x."""
    p = _c(p)
    xs = F.transform(points, lambda pt: pt["x"])
    terms = F.transform(points, lambda pt: mulmod(F.pmod(pt["y"], p), lagrange_weight(pt["x"], xs, p), p))
    return F.aggregate(terms, F.lit(0).cast("long"), lambda acc, t: addmod(acc, t, p))


def poly_eval(coeffs: Column, x: Column | int, p: Column | int) -> Column:
    """Evaluate sum_k coeffs[k] * x^k mod p by Horner's rule; coeffs[0] is the constant."""
    p = _c(p)
    xv = F.pmod(_c(x), p)
    rev = F.reverse(coeffs)
    return F.aggregate(rev, F.lit(0).cast("long"), lambda acc, c: addmod(mulmod(acc, xv, p), F.pmod(c, p), p))
