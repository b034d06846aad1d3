"""Secret-sharing jobs against brute-force interpolation in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from privspark.functions import field
from privspark.operators import sharing
from privspark.plans import shares
from tests.frames import sql_frame


def lagrange0(points, p):
    total = 0
    for i, (xi, yi) in enumerate(points):
        num, den = 1, 1
        for j, (xj, _) in enumerate(points):
            if j != i:
                num = num * xj % p
                den = den * (xj - xi) % p
        total = (total + yi * num * pow(den, -1, p)) % p
    return total


def distinct_shares(root):
    rows = sql_frame(root, "SELECT DISTINCT share_set, key, x, y, prime, degree FROM secret_shares").data
    by = defaultdict(list)
    meta = {}
    for s, k, x, y, p, t in rows:
        by[(s, k)].append((x, y))
        meta[(s, k)] = (p, t)
    return by, meta


def brute_secrets(root):
    by, meta = distinct_shares(root)
    out = {}
    for key, pts in by.items():
        p, t = meta[key]
        pts.sort()
        out[key] = (len(pts), lagrange0(pts[: t + 1], p) if len(pts) >= t + 1 else None)
    return out, meta


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reconstruct_column(spark, request, folder):
    root = request.getfixturevalue(folder)
    want, _ = brute_secrets(root)
    got = {(r["share_set"], r["key"]): r for r in shares.reconstruct_column(spark, root).collect()}
    assert set(got) == set(want)
    for k, (n, secret) in want.items():
        assert got[k]["shares"] == n
        assert got[k]["secret"] == secret
        assert got[k]["status"] == ("ok" if secret is not None else "too_few_shares")


def test_saved_shares_give_twelve(spark):
    pts = [(1557, 5908), (6987, 5243), (6795, 7846), (6474, 3111)]
    df = spark.createDataFrame([(1, x, y, 8191, 1) for x, y in pts], "key long, x long, y long, prime long, degree int")
    assert sharing.reconstruct(df, ["key"]).first()["secret"] == 12


def test_lagrange_weights(spark):
    w = spark.range(1).select(
        field.lagrange_weight(F.lit(1).cast("long"), F.array(F.lit(1), F.lit(2)).cast("array<long>"), 8191).alias("a"),
        field.lagrange_weight(F.lit(2).cast("long"), F.array(F.lit(1), F.lit(2), F.lit(3)).cast("array<long>"), 8191).alias("b"),
    ).first()
    assert (w["a"], w["b"]) == (2, 8188)


def test_constants_wrap(spark):
    df = spark.createDataFrame([(1, 1, 8190, 8191, 0)], "key long, x long, y long, prime long, degree int")
    assert sharing.add_constant(df, 5).first()["y"] == 4
    assert sharing.scale(df, 2).first()["y"] == 8189
    big = spark.createDataFrame([(1, 1, 2147483646, 2147483647, 0)], "key long, x long, y long, prime long, degree int")
    assert sharing.scale(big, -3).first()["y"] == 3
    huge = spark.createDataFrame([(1, 1, 2**61 - 2, 2**61 - 1, 0)], "key long, x long, y long, prime long, degree int")
    assert sharing.scale(huge, 2).first()["y"] == 2**61 - 3


def test_share_column_round_trip(spark, sf001):
    out = shares.share_column(spark, sf001, seed="s").collect()
    hours = dict(sql_frame(sf001, "SELECT DISTINCT person_id, hours_per_week FROM census_people WHERE hours_per_week IS NOT NULL").data)
    by = defaultdict(list)
    for r in out:
        by[r["key"]].append((r["x"], r["y"]))
    assert set(by) == set(hours)
    for k, pts in by.items():
        pts.sort()
        assert [x for x, _ in pts] == [1, 2, 3, 4]
        assert all(0 <= y < 8191 for _, y in pts)
        for a in range(4):
            for b in range(a + 1, 4):
                assert lagrange0([pts[a], pts[b]], 8191) == hours[k] % 8191
        assert lagrange0(pts, 8191) == hours[k] % 8191


def test_share_then_reconstruct_degree_two(spark):
    df = spark.createDataFrame([(7, 42), (8, 100)], "id long, v long")
    sh = sharing.share_column(df, "id", "v", 8191, 2, [1, 2, 3, 4, 5], "seed", "s")
    three = sh.where(F.col("x").isin(2, 4, 5))
    got = {r["key"]: r["secret"] for r in sharing.reconstruct(three, ["share_set", "key"]).collect()}
    assert got == {7: 42, 8: 100}
    two = sh.where(F.col("x").isin(1, 2))
    assert all(r["status"] == "too_few_shares" for r in sharing.reconstruct(two, ["share_set", "key"]).collect())


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sum_scale_add_multiply_total(spark, request, folder):
    root = request.getfixturevalue(folder)
    want, meta = brute_secrets(root)
    by, _ = distinct_shares(root)
    # shared_hours_sum: parties present in both sets only
    got = {r["key"]: r for r in shares.shared_hours_sum(spark, root).collect()}
    expect = {}
    for (s, k), pts in by.items():
        if s != "hours_week" or ("overtime_week", k) not in by:
            continue
        other = dict(by[("overtime_week", k)])
        both = sorted((x, (y + other[x]) % 8191) for x, y in pts if x in other)
        if len(both) >= 2:
            expect[k] = (len(both), lagrange0(both[:2], 8191))
    assert {k: (r["parties"], r["total"]) for k, r in got.items()} == expect
    for k, (n, total) in expect.items():
        h, o = want[("hours_week", k)][1], want[("overtime_week", k)][1]
        if h is not None and o is not None:
            assert total == (h + o) % 8191
    # add_share_constant and scale_shares
    added = defaultdict(list)
    for r in shares.add_share_constant(spark, root).collect():
        added[r["key"]].append((r["x"], r["y"]))
    for k, pts in added.items():
        pts.sort()
        if len(pts) >= 2:
            assert lagrange0(pts[:2], 8191) == (want[("hours_week", k)][1] + 5) % 8191
    p = 2147483647
    scaled = defaultdict(list)
    for r in shares.scale_shares(spark, root).collect():
        scaled[r["key"]].append((r["x"], r["y"]))
    for k, pts in scaled.items():
        pts.sort()
        if len(pts) >= 3:
            assert lagrange0(pts[:3], p) == 3 * want[("wage_cents", k)][1] % p
    # multiply_shares
    prods = {r["key"]: r for r in shares.multiply_shares(spark, root, seed="m").collect()}
    for k, r in prods.items():
        h, o = want[("hours_week", k)][1], want[("overtime_week", k)][1]
        assert r["parties"] >= 3
        assert r["product"] == h * o % 8191
    n_expected = sum(
        1 for (s, k), pts in by.items()
        if s == "hours_week" and ("overtime_week", k) in by
        and len({x for x, _ in pts} & {x for x, _ in by[("overtime_week", k)]}) >= 3
    )
    assert len(prods) == n_expected
    # secret_shared_total
    totals = {r["share_set"]: r for r in shares.secret_shared_total(spark, root).collect()}
    for s in {s for s, _ in by}:
        xs = {x for (s2, _), pts in by.items() if s2 == s for x, _ in pts}
        complete = [k for (s2, k), pts in by.items() if s2 == s and len(pts) == len(xs)]
        p_s = meta[(s, complete[0])][0] if complete else None
        assert totals[s]["keys"] == len(complete)
        if complete:
            assert totals[s]["total"] == sum(want[(s, k)][1] for k in complete) % p_s
