"""What budgets buy, private quartiles, respondents' losses, text imports and knowledge transfer."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from privspark.functions.orders import standard_orders
from privspark.operators import local_dp, networks, sharing
from privspark.plans import budgets, ensemble, imports, ldp, survey, transfer
from privspark.sources.tables import CENSUS_PEOPLE
from privspark.sources.text import EXACT_TEXT
from tests.frames import assert_same, sql_frame

ORDERS = np.array(standard_orders())
RELEASE = math.log(1e5) / (ORDERS - 1)


def query_costs(spark, root, sigma=40.0):
    """Per ensemble, its query ids in order and their costs at every order."""
    found = defaultdict(dict)
    for r in ensemble.gnmax_rdp(spark, root, sigma).collect():
        found[r["ensemble_id"]].setdefault(r["query_id"], np.zeros(len(ORDERS)))[r["order_idx"]] = r["cost"]
    return {e: (sorted(q), np.array([q[i] for i in sorted(q)])) for e, q in found.items()}


def test_student_query_budget(spark, sf001):
    targets = (0.05, 0.3, 1.0, 4.0)
    got = {(r["ensemble_id"], r["target_epsilon"]): r for r in budgets.student_query_budget(spark, sf001, targets).collect()}
    costs = query_costs(spark, sf001)
    assert len(got) == len(costs) * len(targets)
    for e, (ids, per_query) in costs.items():
        eps = (np.cumsum(per_query, axis=0) + RELEASE).min(axis=1)
        for t in targets:
            n = int((eps <= t).sum())
            row = got[(e, t)]
            assert (row["queries"], row["answered"], row["last_query_id"]) == (len(ids), n, ids[n - 1] if n else None)
            assert row["epsilon"] == pytest.approx(eps[n - 1] if n else RELEASE.min())


def test_confident_gnmax_epsilon(spark, sf001):
    got = {r["ensemble_id"]: r for r in budgets.confident_gnmax_epsilon(spark, sf001, seed="c").collect()}
    checks = defaultdict(lambda: np.zeros(len(ORDERS)))
    for r in ensemble.threshold_rdp(spark, sf001).collect():
        checks[r["ensemble_id"]][r["order_idx"]] = r["cost"]
    rates = {(r["ensemble_id"], r["query_id"]): math.exp(r["logpr"]) for r in ensemble.threshold_answer_rate(spark, sf001).collect()}
    for e, (ids, c) in query_costs(spark, sf001).items():
        p = np.array([rates[(e, q)] for q in ids])
        sd = math.sqrt((p * (1 - p)).sum())
        assert got[e]["queries"] == len(ids) and abs(got[e]["answered"] - p.sum()) <= 6 + 6 * sd
        spread = 6 * c.max(axis=0) + 6 * np.sqrt(((p * (1 - p))[:, None] * c**2).sum(axis=0))
        middle = (p[:, None] * c).sum(axis=0)
        low, high = ((np.clip(middle + s * spread, 0, c.sum(axis=0)) + checks[e] + RELEASE).min() for s in (-1, 1))
        assert low - 1e-9 <= got[e]["epsilon"] <= high + 1e-9


@pytest.mark.parametrize("seed", ["a", "b", "c"])
def test_private_quartiles(spark, sf001, seed):
    hours = [r[0] for r in sql_frame(sf001, "SELECT greatest(least(atothrs, 990), 0) FROM labour_survey WHERE atothrs IS NOT NULL").data]
    hours, n = np.array(hours), len(hours)
    got = survey.hours_private_quartiles(spark, sf001, seed=seed).orderBy("quartile").collect()
    assert [r["quartile"] for r in got] == [0.25, 0.5, 0.75] and [r["atothrs"] for r in got] == sorted(r["atothrs"] for r in got)
    for r in got:
        assert (hours < r["atothrs"]).sum() <= r["quartile"] * n + 200 + 0.01 * n
        assert (hours <= r["atothrs"]).sum() >= r["quartile"] * n - 200 - 0.01 * n


def test_respondent_privacy_loss(spark, sf001, odd):
    for root in (sf001, odd):
        assert_same(ldp.respondent_privacy_loss(spark, root), sql_frame(root, ldp.RESPONDENT_PRIVACY_LOSS_SQL))


def test_census_text_comes_back_unchanged(spark, tmp_path):
    # invented people whose names try the CSV format
    names = [' a, "b" ', "back\\slash\\", "two\nlines", "cr\r\nlf", "NA", "null", '"', None, "José", "#x", "\ttab\t", "'", "\\\""]
    people = [(i, n, "001-02-0003", "01/02/1990", None, 30, "Male", " HS-grad", None, n, 40, "<=50K") for i, n in enumerate(names)]
    table = spark.createDataFrame(people, CENSUS_PEOPLE)
    written = {k: v for k, v in EXACT_TEXT.items() if k != "multiLine"}
    table.write.options(**written, nullValue="", emptyValue="").csv(f"{tmp_path}/people")
    assert sorted(map(tuple, imports.census_from_csv(spark, f"{tmp_path}/people").collect())) == people


def test_run_logs_of_three_layouts(spark, tmp_path):
    (tmp_path / "sgd.tsv").write_text("run_id\tdataset\tepochs\tfinal_accuracy\twall_time_s\tstatus\tlog_file\n1\tglyphs\t10\t-\t1.5\tFAIL\ta/b.log\n")
    (tmp_path / "pate.json").write_text('{"run_id": 2, "method": "pate", "nb_teachers": 50, "final_accuracy": 0.125, "epsilon_target": null}\n')
    got = imports.run_logs_from_text(spark, {"sgd": f"{tmp_path}/sgd.tsv"}, f"{tmp_path}/pate.json").orderBy("run_id").collect()
    assert tuple(got[0]) == (1, "sgd", "glyphs", 10, None, None, None, None, 1.5, "FAIL", "a/b.log")
    assert tuple(got[1]) == (2, "pate", None, None, 50, None, None, 0.125, None, None, None)


def test_null_entries_have_a_reason_and_incomplete_sets_a_row(spark):
    report = spark.createDataFrame([([1, None],)], "bits array<tinyint>")
    assert report.select(local_dp.invalid_reason(F.col("bits"), 2)).first()[0] == "bad_value"
    shares = spark.createDataFrame([("s", 1, 1, 5, 7, 1), ("s", 2, 2, 5, 7, 1)], "share_set string, key long, x long, y long, prime long, degree int")
    parties = shares.groupBy("share_set").agg(F.count_distinct("x").alias("parties"))
    assert [tuple(r) for r in sharing.party_totals(shares, parties).collect()] == [("s", 0, 0)]


def test_networks_learn_and_members_stay_apart(spark):
    rng = np.random.default_rng(0)
    x = rng.random((60, 6))
    rows = [("d", m, i, [float(v) for v in x[i]], int(x[i, m] > 0.5)) for m in (0, 1) for i in range(60)]
    table = spark.createDataFrame(rows, "dataset string, member int, example_id long, features array<float>, label int")
    models = {r["member"]: np.array(r["weights"], dtype=np.float32) for r in networks.train_networks(table).collect()}
    for m in (0, 1):
        assert (networks.classify(x, models[m]) == (x[:, m] > 0.5)).mean() > 0.9


def test_knowledge_transfer_trains_only_missing_teachers(spark, sf001, tmp_path):
    first = transfer.private_knowledge_transfer(spark, sf001, teachers=5, sigma=0.5, out_dir=str(tmp_path), seed="k").collect()
    stored = spark.read.parquet(f"{tmp_path}/teachers")
    assert stored.count() == stored.select("dataset", "member").distinct().count() == 5 * len(first)
    assert all(r["label_accuracy"] > 0.5 and r["epsilon"] <= r["data_independent_epsilon"] for r in first)
    again = transfer.private_knowledge_transfer(spark, sf001, teachers=5, sigma=0.5, out_dir=str(tmp_path), seed="k").collect()
    assert again == first and spark.read.parquet(f"{tmp_path}/teachers").count() == 5 * len(first)
