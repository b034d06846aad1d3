"""Learned and approximate operators against held-out accuracy and exhaustive search."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from privspark.llm.neighbours import nearest_neighbours
from privspark.llm.toxicity import toxicity_report, toxicity_score, train_toxicity, without_toxic


def test_classifier_finds_unseen_toxic_documents(spark, no_docs):
    # The "insults" are made-up words.
    rng = random.Random(3)
    rows = []
    for i in range(1200):
        words = ["w%d" % rng.randint(0, 400) for _ in range(rng.randint(5, 80))]
        toxic = i % 4 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["grumfly,", "Snorvak", "blurgh!"])
        rows.append((i, " ".join(words), rng.choice(["en", "de"]), int(toxic)))
    rows += [(5000, None, None, 0), (5001, "", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = train_toxicity(docs, docs.select("doc_id", "toxic").filter("doc_id < 800"))
    scored = docs.filter("doc_id >= 800").select("toxic", toxicity_score(model, docs["text"]).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    right = [(r.score >= 0.3) == bool(r.toxic) for r in scored]
    assert np.mean(right) > 0.95
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns and kept.filter("toxic = 1").count() < 30 and kept.filter("toxic = 0").count() > 870
    assert train_toxicity(docs, docs.select("doc_id", "toxic").limit(0)) is None
    assert without_toxic(no_docs, model).count() == 0


def test_classifier_learns_from_bounded_words(spark):
    """Made-up texts: one document over the bound and those beyond it change nothing."""
    few = [(i, f"fine words number {i} " + "bad" * (i % 2), "en", i % 2) for i in range(200)]
    table = lambda rows: spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    known, more = table(few), table([*few, (900, "fine " * 500, "en", 1)])
    a, b = (train_toxicity(t, t.select("doc_id", "toxic"), max_words=5000) for t in (known, more))
    assert np.array_equal(a.words, b.words) and a.thresholds == b.thresholds
    c = train_toxicity(known, known.select("doc_id", "toxic"), max_words=400)
    assert not np.array_equal(a.words, c.words)


def test_report_never_learns_held_out_labels(spark, sf0001, tmp_path):
    docs, labels = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "labels"))
    held = (F.crc32(F.col("doc_id").cast("string")) % 4 == 2) & F.col("toxic").isNotNull()
    for name, other in (("same", F.col("toxic")), ("turned", F.when(held, 1 - F.col("toxic")).otherwise(F.col("toxic")))):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.withColumn("toxic", other).write.parquet(f"{tmp_path}/{name}/labels.parquet")
    same, turned = (sorted(map(tuple, toxicity_report(spark, f"{tmp_path}/{name}").collect())) for name in ("same", "turned"))
    assert same == turned and len(same) == docs.count()
    assert {r[1] for r in same} == {True, False}


def test_neighbours_match_exhaustive_search(spark):
    rng = np.random.default_rng(1)
    data = [(i, v.tolist(), "x") for i, v in enumerate(rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1)))]
    data[40] = (40, [5 * x for x in data[40][1]], "long")
    data += [(i, data[40][1], "copy") for i in range(4000, 4050)]
    odd = [(20_000, None, ""), (20_020, [0.0] * 16, ""), (20_040, [float("nan")] * 16, ""), (20_060, [None] * 16, ""), (None, [1.0] * 16, ""), data[40]]
    frame = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, score string")
    got = {}
    for r in nearest_neighbours(frame, block_rows=1500).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    ids, matrix = np.array([d[0] for d in data]), np.array([d[1] for d in data])
    assert set(got) == {int(i) for i in ids if i % 20 == 0}
    hits = 0
    for query, found in got.items():
        scores = matrix @ matrix[ids == query][0]
        best = [ids[i] for i in np.lexsort((ids, -scores.round(9))) if ids[i] != query][:20]
        assert sorted(found) == list(range(1, 21))
        hits += len({v for v, _ in found.values()} & set(best))
        assert all(abs(scores[ids == v][0] - s) < 1e-9 for v, s in found.values())
    assert hits / (20 * len(got)) >= 0.9
    assert [v for _, (v, _) in sorted(got[40].items())][:5] == [4000, 4001, 4002, 4003, 4004]
    assert nearest_neighbours(frame.limit(0)).count() == 0
