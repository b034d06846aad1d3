"""Keyed random noise as plain Spark columns.

``rand(seed)`` depends on how rows are partitioned, so a retried task or a repartitioned input
would draw different noise. Here every draw is a hash of (secret seed, tag, row key): a retried
task or a re-run action redraws exactly the same value, which also means noise cannot be
averaged away by asking again.

A known seed gives no privacy. Fixed seeds are for tests; production releases should call
``fresh_seed()`` once per release. The seed appears in query plans, so the cluster and its logs
must be trusted. Floating-point noise also has known side channels (Mironov 2012).
"""

from __future__ import annotations

import math
import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_NULL_KEY = "\\N"
_TWO_52 = float(2**52)


def fresh_seed() -> str:
    """A new secret seed for one release."""
    return secrets.token_hex(16)


def _key_string(seed: str, tag: str, keys: list[Column | str]) -> Column:
    parts = [F.lit(str(seed)), F.lit(tag)]
    for k in keys:
        c = F.col(k) if isinstance(k, str) else k
        parts.append(F.coalesce(c.cast("string"), F.lit(_NULL_KEY)))
    return F.concat_ws("|", *parts)


def uniform(seed: str, tag: str, *keys: Column | str) -> Column:
    """U(0,1), strictly inside the interval, from 52 bits of md5(seed|tag|keys)."""
    h = F.md5(_key_string(seed, tag, list(keys)))
    bits = F.conv(F.substring(h, 1, 13), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(_TWO_52)


def uniform_int(seed: str, tag: str, modulus: Column | int, *keys: Column | str) -> Column:
    """A uniform integer in [0, modulus) from 60 hash bits (bias below 2^-29 for moduli up to 2^31)."""
    h = F.md5(_key_string(seed, tag, list(keys)))
    bits = F.conv(F.substring(h, 1, 15), 16, 10).cast("long")
    m = modulus if isinstance(modulus, Column) else F.lit(int(modulus))
    return F.pmod(bits, m.cast("long"))


def laplace(seed: str, tag: str, scale: Column | float, *keys: Column | str) -> Column:
    """Laplace(0, scale) noise by inverse transform of a keyed uniform."""
    u = uniform(seed, tag, *keys) - F.lit(0.5)
    b = scale if isinstance(scale, Column) else F.lit(float(scale))
    return -b * F.signum(u) * F.log(F.lit(1.0) - F.lit(2.0) * F.abs(u))


def gaussian(seed: str, tag: str, sd: Column | float, *keys: Column | str) -> Column:
    """Normal(0, sd) noise by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, tag + ".r", *keys)
    u2 = uniform(seed, tag + ".a", *keys)
    s = sd if isinstance(sd, Column) else F.lit(float(sd))
    return s * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


# Uniforms carved out of one SHA-512 digest: nine disjoint 52-bit fields of its 128 hex digits.
UNIFORMS_PER_BLOCK = 9


def hash_block(seed: str, tag: str, *keys: Column | str) -> Column:
    """SHA-512 digest (hex) of (seed, tag, keys): the source of ``UNIFORMS_PER_BLOCK`` uniforms."""
    return F.sha2(_key_string(seed, tag, list(keys)), 512)


def uniform_from_block(block: Column, i: int) -> Column:
    """The i-th U(0,1) of a digest, strictly inside the interval."""
    if not 0 <= i < UNIFORMS_PER_BLOCK:
        raise ValueError("index out of the digest")
    bits = F.conv(F.substring(block, 13 * i + 1, 13), 16, 10).cast("double")
    return (bits + F.lit(0.5)) / F.lit(_TWO_52)
