"""Exact duplicates, importance resampling and dialogue repair against plain-Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from privspark.llm import dialogue, resampling
from privspark.llm.exact_copies import exact_duplicates, exact_groups
from privspark.llm.resampling import importance_sample, joined_crc, resample, run_checksums, split_words


def plain_groups(rows: list[tuple]) -> list[tuple]:
    """(doc_id, keep_id, group_size, kept, text_sha256) of (doc_id, text)."""
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    return [
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    ]


@pytest.mark.parametrize("weak", [False, True])
def test_exact_groups_hold_equal_texts(docs, rows, no_docs, weak):
    """A hash that sends all texts to two values must not change anything: bytes decide."""
    options = {"content_hash": lambda text: F.length(text) % 2} if weak else {}
    got = exact_groups(docs, **options).collect()
    assert sorted(map(tuple, got)) == sorted(plain_groups([r[:2] for r in rows]))
    assert exact_groups(no_docs, **options).count() == 0


def test_documents_without_id_yield_to_named_copies(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a\t b"), (None, "c"), (None, "c")], "doc_id long, text string")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_groups(docs).collect()}
    assert got == {(None, 7, 2, False), (7, 7, 2, True), (None, None, 2, True)}


def test_exact_duplicates_of_the_corpus(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, exact_duplicates(spark, odd).collect())) == sorted(plain_groups(rows))


def plain_features(text: str | None) -> tuple[list[str], list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return words, [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain_resample(docs: list[tuple], target: list[str | None]) -> list[tuple]:
    """(doc_id, n_features, weight, score, rank) of (doc_id, text)."""
    own = [(i, *plain_features(text)) for i, text in docs]
    s = Counter(b for _, _, features in own for b in features)
    t = Counter(b for text in target for b in plain_features(text)[1])
    sums = s.total() + 10000, t.total() + 10000
    gain = [math.floor(1000 * math.log((t[b] + 1) * sums[0] / ((s[b] + 1) * sums[1]))) for b in range(10000)]
    scored = []
    for i, words, features in own:
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in features)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((i, len(features), weight, score, len(words) >= 20))
    fit = sorted((-score, i) for i, _, _, score, fits in scored if fits)
    drawn = {pair: rank for rank, pair in reversed(list(enumerate(fit[: 5 * len(fit) // 100], 1)))}
    return [(i, n, w, score, drawn.get((-score, i)) if fits else None) for i, n, w, score, fits in scored]


def test_resampling_matches_plain_counts(spark, rows, monkeypatch):
    """Small blocks make texts and runs cross their edges."""
    monkeypatch.setattr(resampling, "WORD_BLOCK", 50)
    docs = list({r[0]: r[:2] for r in rows}.values())
    target = [docs[5][1], docs[9][1], None, ""]
    got = resample(
        spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
        spark.createDataFrame([(t,) for t in target], "text string"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(plain_resample(docs, target))


def test_resampling_odd_tables(spark, docs, no_docs, nameless, odd):
    assert resample(no_docs, docs).count() == 0
    assert resample(docs, no_docs).count() == docs.count()
    assert resample(nameless, docs).count() == 2
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{odd}/{name}.parquet").collect()]
    want = plain_resample(read("documents"), [t for _, t in read("benchmark")])
    assert sorted(map(tuple, importance_sample(spark, odd).collect()), key=str) == sorted(want, key=str)


def test_checksums_of_joined_strings():
    rng = random.Random(1)
    parts = [(rng.randbytes(rng.randint(0, 9)), rng.randbytes(rng.choice([0, 1, 7, 300, 70_000]))) for _ in range(50)]
    head, tail = (np.array([zlib.crc32(p[k]) for p in parts], np.uint32) for k in (0, 1))
    got = joined_crc(head, tail, np.array([len(b) for _, b in parts]))
    assert got.tolist() == [zlib.crc32(a + b) for a, b in parts]


def test_runs_of_words_stay_within_texts():
    words, owner = split_words(pa.array(["One two", None, "...", "Three FOUR five-six é"]))
    assert words.to_pylist() == ["one", "two", "three", "four", "five", "six", "é"]
    found = Counter((int(d), int(c)) for texts, crc in run_checksums(words, owner) for d, c in zip(texts, crc))
    runs = ["one", "two", "one two"], ["three", "four", "five", "six", "é", "three four", "four five", "five six", "six é"]
    runs[1].extend(["three four five", "four five six", "five six é"])
    assert found == Counter((d, zlib.crc32(r.encode())) for d, own in zip((0, 3), runs) for r in own)


def plain_repair(turns: list[tuple[str, str]]) -> dict:
    """The cheapest repair of (role, text) in order, found by trying every sequence of edits."""
    seen, faults = set(), []
    for role, text in turns:
        body = text.strip(" \t\n\r\f\v")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    best = None
    for edits in product("DKR", repeat=len(turns)):
        for gaps in product(("", "I", "II"), repeat=len(turns) + 1):
            audit = gaps[0] + "".join(e + g for e, g in zip(edits, gaps[1:]))
            left, out, cost = iter(zip(turns, faults)), [], 0
            for edit in audit:
                (role, text), fault = ("", ""), ""
                if edit != "I":
                    (role, text), fault = next(left)
                cost += {"K": 0, "R": 3, "D": 4, "I": 3}[edit] + 3 * (edit != "D" and fault == "truncated")
                if edit in "KR" and fault in ("blank", "duplicate"):
                    break
                if edit != "D":
                    other = "assistant" if out and out[-1][0][:1] == "u" else "user"
                    out.append((role if edit == "K" else other, text))
            else:
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)) and (best is None or (cost, audit) < best[:2]):
                    best = cost, audit, out
    initials = [r[:1] for r, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return {**{f: faults.count(f) for f in ("blank", "duplicate", "truncated")}, "illegal": illegal, "cost": best[0], "audit": best[1], "out": best[2]}


@pytest.mark.parametrize("block", [2, 1 << 15])
def test_repairs_are_the_cheapest(spark, monkeypatch, block):
    """Made-up turns; small blocks split conversations between cells."""
    monkeypatch.setattr(dialogue, "BLOCK", block)
    rng = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "And", " ", "", None, "Yes.", "So?\n"]
    chats = {c: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 4))] for c in range(60)}
    chats[60] = [("user", "Hi."), ("assistant", "Hi!")]
    rows = [(c, 2 * n if n else None, *t, "x") for c, turns in chats.items() for n, t in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conv string").repartition(4)
    found = dialogue.repair_conversations(turns)
    digests = {r.conv.id: r.repaired_sha256 for r in dialogue.repaired_digests(turns, found).collect()}
    repaired = defaultdict(list)
    for r in sorted(dialogue.repaired_turns(turns, found).collect(), key=lambda r: (r.conv.id, r.turn)):
        repaired[r.conv.id].append((r.role, r.text))
    got = {r.conv.id: r for r in found.collect()}
    assert set(got) == set(chats)
    for c, turns_of in chats.items():
        want = plain_repair([tuple(" " if v is None else v for v in t) for t in turns_of])
        assert repaired[c] == want.pop("out")
        assert {k: got[c][k] for k in want} == want
        numbers = [2 * n for n in range(1, len(turns_of))]
        assert got[c].gaps == (numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0)
        assert digests[c] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired[c]).encode()).hexdigest()


def test_long_and_empty_conversations(spark):
    rows = [(None, n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(5001)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = dialogue.repair_conversations(turns).collect()
    assert [(r.conv.known, r.conv.id, r.gaps, r.illegal, r.cost) for r in got] == [(False, None, 0, 0, 3)]
    assert got[0].audit == "K" * 5001 + "I"
    none = turns.limit(0)
    assert dialogue.repair_conversations(none).count() == 0
