"""Small made-up documents that hold the odd cases every corpus operator must handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _key string, root string"


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """(doc_id, text, lang, source): nulls, empty and long texts, copies, shared lines and repeated rows."""
    rng = random.Random(4)
    shared = "A Line That Many Documents Share, word by word"
    passage = made_up_text(rng, 70)
    out = [(0, None, "en", "a"), (1, "", None, None), (2, " \n\t ", "en", "b"), (3, made_up_text(rng, 30_000), "de", "a")]
    for i in range(4, 60):
        text = made_up_text(rng, rng.randint(5, 200)).replace(" ab", "\nab")
        if i % 5 == 0:
            text += f"\n {shared.upper() if i % 2 else shared}\t\n{made_up_text(rng, 4)}"
        if i % 7 == 0:
            text = f"{made_up_text(rng, 9)} {passage} {text}"
        out.append((i, text, ("en", "de", None)[i % 3], ("a", "a", "b", "c", None)[i % 5]))
    copy = made_up_text(rng, 300)
    out += [(i, copy if i % 2 else copy + " end", "en", "a") for i in range(60, 90)]
    return [*out, out[20], out[20]]


@pytest.fixture(scope="session")
def docs(spark, rows):
    data = [(i, t, lang, s, len(t or ""), "x", "y") for i, t, lang, s in rows]
    return spark.createDataFrame(data, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def nameless(spark):
    """Documents without ids."""
    return spark.createDataFrame([(None, "some words here", None, None, None, None, None)] * 2, SCHEMA)
