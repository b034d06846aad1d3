"""Smoothstep interpolation of measured accuracy between experiment grid points.

Between neighbouring measured points a (at lo) and b (at hi), the value at q is
a + (b - a) * f^2 * (3 - 2f) with f = (q - lo) / (hi - lo). Points are aggregated per series
first (one row per distinct x), so each series carries a short sorted array of points and
every query is answered with array functions inside the JVM; no range join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def smoothstep(a: Column, b: Column, f: Column) -> Column:
    return a + (b - a) * f * f * (F.lit(3.0) - F.lit(2.0) * f)


def interpolate_1d(points: DataFrame, series: Sequence[str], x: str, value: str, queries: Sequence[float], out: str = "q") -> DataFrame:
    """Interpolate each series at the query positions.

    ``points`` holds one row per (series, x) with its ``value``. Between measured x values the
    interval lo <= q < hi is used (the last interval is closed); outside the measured range
    the nearest end's value is returned with ``clamped`` true.
    """
    pts = points.groupBy(*series).agg(F.array_sort(F.collect_list(F.struct(F.col(x).cast("double").alias("x"), F.col(value).alias("v")))).alias("pts"))
    qs = F.explode(F.array(*[F.lit(float(q)) for q in queries])).alias(out)
    expanded = pts.select(*series, "pts", qs)
    q = F.col(out)
    n = F.size("pts")
    first = F.col("pts")[0]
    last = F.element_at("pts", -1)
    below = F.size(F.filter("pts", lambda p: p["x"] <= q))
    i = F.greatest(F.least(below - 1, n - 2), F.lit(0))
    lo = F.col("pts")[i]
    hi = F.col("pts")[F.least(i + 1, n - 1)]
    f = F.try_divide(q - lo["x"], hi["x"] - lo["x"])
    inside = smoothstep(lo["v"], hi["v"], f)
    val = (
        F.when(q < first["x"], first["v"])
        .when(q > last["x"], last["v"])
        .when(n == 1, first["v"])
        .otherwise(inside)
    )
    clamped = (q < first["x"]) | (q > last["x"])
    return expanded.select(*series, q, val.alias("accuracy"), clamped.alias("clamped"))


def _bracket(axis: Sequence[float], v: float) -> tuple[float, float]:
    ax = sorted(axis)
    if v in ax:
        return v, v
    lower = [a for a in ax if a < v]
    upper = [a for a in ax if a > v]
    if not lower or not upper:
        raise ValueError(f"{v} lies outside the axis {ax}")
    return lower[-1], upper[0]


def interpolate_2d(
    grid: DataFrame,
    groups: Sequence[str],
    t_col: str,
    e_col: str,
    value: str,
    t_axis: Sequence[float],
    e_axis: Sequence[float],
    queries: Sequence[tuple[float, float]],
) -> DataFrame:
    """Interpolate along t at e0 and e1, then along e; NULL when any corner is missing.

    ``grid`` holds one row per (groups, t, e). Corners come from fixed axes; a query equal to
    an axis value uses that value alone. Each group's grid is a small map from (t, e) to value.
    """
    key = F.struct(F.col(t_col).cast("double").alias("t"), F.col(e_col).cast("double").alias("e"))
    cells = grid.groupBy(*groups).agg(F.map_from_entries(F.collect_list(F.struct(key, F.col(value)))).alias("cells"))

    def at(t: float, e: float) -> Column:
        return F.element_at("cells", F.struct(F.lit(float(t)).alias("t"), F.lit(float(e)).alias("e")))

    rows = []
    for t, e in queries:
        t0, t1 = _bracket(t_axis, t)
        e0, e1 = _bracket(e_axis, e)
        ft = F.lit(0.0 if t1 == t0 else (t - t0) / (t1 - t0))
        fe = F.lit(0.0 if e1 == e0 else (e - e0) / (e1 - e0))
        along_e0 = smoothstep(at(t0, e0), at(t1, e0), ft)
        along_e1 = smoothstep(at(t0, e1), at(t1, e1), ft)
        acc = smoothstep(along_e0, along_e1, fe)
        rows.append(F.struct(F.lit(t).alias("qt"), F.lit(e).alias("qe"), acc.alias("accuracy")))
    return cells.select(*groups, F.inline(F.array(*rows)))
