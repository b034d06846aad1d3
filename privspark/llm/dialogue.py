"""Repairing the structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Repair is parsing under a grammar that also reads damaged conversations: a turn may
be kept, given another role or deleted, and empty turns may be inserted, each at a cost. Blank and
repeated turns must be deleted; cut-off ones cost extra if they stay.

The grammar is in Chomsky normal form. Its nonterminals name what a span leads from and to, in terms
of the turns expected next, so every rule joins two neighbouring spans at a common state. A cell holds,
for each nonterminal, the cheapest edits of its span, ties going to the ASCII-least string of edit
initials. Insertions are closed over in the cells of single turns. Since any place between two turns
can split a span without loss, spans double in length from level to level instead of growing by one.

Conversations of any length are parsed in blocks: turns are sorted by range, each task parses what it
holds, and only the cells of blocks are joined per conversation. Writing a conversation out reads its
turns as a stream.

Nulls and repeats: a missing role or text counts as one space. Turns are ordered by number, missing
numbers first; turns with the same number by a hash of role and text, which keeps repeated rows
adjacent. Rows without a conv_id form one conversation. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from privspark.llm.group_join import join_groups
from privspark.llm.tables import staged
from privspark.session import ship_package

#: States of a conversation and the state that a turn with a role's initial leads to.
STEPS = {"start": {"s": "opened", "u": "asked"}, "opened": {"u": "asked"}, "asked": {"a": "answered"}, "answered": {"u": "asked"}}
SOUND = ("start", "answered")
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, INSERT, DELETE, CUT_OFF = 0, 3, 3, 4, 3
#: Turns parsed into one cell before blocks are joined.
BLOCK = 1 << 15

#: For each nonterminal (from, to): cost and edit initials.
Cell = dict[tuple[str, str], tuple[int, str]]


def _join(left: Cell, right: Cell) -> Cell:
    """The rules (from, to) -> (from, middle) (middle, to), with the cheapest edits for each."""
    out: Cell = {}
    for (start, middle), (cost, edits) in left.items():
        for (at, end), (more, others) in right.items():
            if at == middle:
                found = (cost + more, edits + others)
                if (start, end) not in out or found < out[start, end]:
                    out[start, end] = found
    return out


def _inserted() -> Cell:
    """Spans without turns: nothing, or inserted turns only."""
    cell: Cell = {(state, state): (0, "") for state in STEPS}
    one = cell | {(a, b): (INSERT, "I") for a, to in STEPS.items() for role, b in to.items() if role in ROLES}
    while (more := _join(cell, one)) != cell:
        cell = more
    return cell


INSERTED = _inserted()


@lru_cache(maxsize=None)
def turn_cell(initial: str, fault: str) -> Cell:
    """The cell of one turn, insertions around it included; ``fault`` is "drop", "cut" or ""."""
    edits: Cell = {(state, state): (DELETE, "D") for state in STEPS}
    extra = CUT_OFF if fault == "cut" else 0
    for state, to in STEPS.items() if fault != "drop" else ():
        for role, end in to.items():
            if role == initial:
                edits[state, end] = (KEEP + extra, "K")
            elif role in ROLES:
                edits[state, end] = min(edits.get((state, end), (REROLE + extra, "R")), (REROLE + extra, "R"))
    return _join(_join(INSERTED, edits), INSERTED)


def join_cells(cells: list[Cell]) -> Cell:
    """One cell for neighbouring spans, joined level by level."""
    while len(cells) > 1:
        cells = [_join(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0] if cells else INSERTED


@lru_cache(maxsize=50_000)
def _short_span(turns: tuple[tuple[str, str], ...]) -> Cell:
    return join_cells([turn_cell(*t) for t in turns])


def span_cell(turns: list[tuple[str, str]]) -> Cell:
    """The cell of a run of turns (initial, fault); stretches of eight are remembered."""
    return join_cells([_short_span(tuple(turns[i : i + 8])) for i in range(0, len(turns), 8)])


def cheapest(cell: Cell) -> tuple[int, str]:
    return min(cell["start", end] for end in SOUND if ("start", end) in cell)


def repaired(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The (role, text) that remain of ``turns`` after the edits named by their initials."""
    state = "start"
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        initial = role[:1] if edit == "K" else next(r for r in STEPS[state] if r in ROLES)
        yield (role if edit == "K" else ROLES[initial]), text
        state = STEPS[state][initial]


def _turns(conversations: DataFrame) -> DataFrame:
    """(conv, at, tie, role, text): turns with their place in the order, nulls replaced."""
    c = conversations
    role, text = (F.coalesce(c[name], F.lit(" ")).alias(name) for name in ("role", "text"))
    return c.select(
        F.struct(c["conv_id"].isNotNull().alias("known"), c["conv_id"].cast("long").alias("id")).alias("conv"),
        F.struct(c["turn"].isNotNull().alias("known"), c["turn"].cast("long").alias("turn")).alias("at"),
        F.struct(F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b")).alias("tie"),
        role,
        text,
    )


def turn_faults(conversations: DataFrame) -> DataFrame:
    """(conv, at, tie, row, initial, fault): each turn's first fault of blank, duplicate and truncated."""
    last = F.substring(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), -1, 1)
    turns = staged(
        _turns(conversations).select(
            "conv", "tie", F.struct("at", "tie", F.monotonically_increasing_id().alias("row")).alias("place"),
            F.substring("role", 1, 1).alias("initial"),
            F.when(last == "", "blank").when(~last.isin(".", "!", "?"), "truncated").otherwise("").alias("fault"),
        ),
        "dialogue",
    )
    firsts = staged(turns.groupBy("conv", "tie").agg(F.min("place").alias("first"), F.count("*").alias("n")), "dialogue")
    again = (F.col("fault") != "blank") & (F.col("place") > F.col("first"))
    return join_groups(turns, firsts, ["conv", "tie"], "n").select(
        "conv", "place", "initial", F.when(again, "duplicate").otherwise(F.col("fault")).alias("fault")
    )


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for a in range(0, len(batch), 1000):
            yield from batch.slice(a, 1000).to_pylist()


def _mapped(rows: DataFrame, each: Callable[[Iterator[dict]], Iterator[dict]], columns: str) -> DataFrame:
    """``each`` over the rows of every partition, in order, as a table with ``columns``."""
    schema = rows.sparkSession.createDataFrame([], columns).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = each(_streamed(batches))
        while held := list(islice(found, 200)):
            yield pa.RecordBatch.from_pylist(held, schema)

    return rows.mapInArrow(run, columns)


CONV = "conv struct<known:boolean,id:long>"
PLACE = "struct<at:struct<known:boolean,turn:long>,tie:struct<a:long,b:long>,row:long>"
FAULTS = ("blank", "duplicate", "truncated")
SUMS = (*FAULTS, "turns", "illegal")
COUNTS = ", ".join(f"{name} long" for name in SUMS)
SPAN = (
    f"{CONV}, {COUNTS}, place {PLACE}, first string, last_at struct<known:boolean,turn:long>, last string, "
    "cell array<struct<start:string,end:string,cost:long,edits:string>>"
)


def _span(turns: list[dict]) -> dict:
    """Neighbouring turns of one conversation as a cell, with what they add to its counts."""
    faults = Counter(t["fault"] for t in turns)
    initials = [t["initial"] for t in turns]
    kinds = {"blank": "drop", "duplicate": "drop", "truncated": "cut", "": ""}
    cell = span_cell([(t["initial"], kinds[t["fault"]]) for t in turns])
    return {
        "conv": turns[0]["conv"],
        **{name: faults[name] for name in FAULTS},
        "turns": len({t["place"]["at"]["turn"] for t in turns} - {None}),
        "illegal": sum(map(_illegal, initials, initials[1:])),
        "place": turns[0]["place"],
        "first": initials[0],
        "last_at": turns[-1]["place"]["at"],
        "last": initials[-1],
        "cell": [{"start": s, "end": e, "cost": c, "edits": x} for (s, e), (c, x) in cell.items()],
    }


def _illegal(left: str, right: str) -> bool:
    return left + right not in ("su", "ua", "au")


def _repair(spans: list[dict]) -> dict:
    """The repair of a conversation from its spans in order."""
    total = {name: sum(s[name] for s in spans) for name in SUMS}
    for left, right in zip(spans, spans[1:]):
        total["illegal"] += _illegal(left["last"], right["first"])
        total["turns"] -= left["last_at"] == right["place"]["at"] and left["last_at"]["known"]
    cells = [{(c["start"], c["end"]): (c["cost"], c["edits"]) for c in s["cell"]} for s in spans]
    cost, audit = cheapest(join_cells(cells))
    return {"conv": spans[0]["conv"], **total, "cost": cost, "audit": audit}


def _conversation(row: dict) -> dict:
    return row["conv"]


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """(conv, gaps, blank, duplicate, truncated, illegal, cost, audit), one row per conversation.

    ``conv`` is struct<known, id> of the conv_id. ``gaps`` counts missing turn numbers, ``illegal``
    neighbouring roles that may not follow each other; ``audit`` holds the initials of the cheapest
    edits in order: Keep, Rerole, Delete, Insert.
    """
    ship_package(conversations.sparkSession)

    def spans(turns: Iterator[dict]) -> Iterator[dict]:
        for _, own in groupby(turns, _conversation):
            while block := list(islice(own, BLOCK)):
                yield _span(block)

    def repairs(found: Iterator[dict]) -> Iterator[dict]:
        for _, own in groupby(found, _conversation):
            yield _repair(list(own))

    faults = turn_faults(conversations)
    parsed = _mapped(faults.repartitionByRange("conv", "place").sortWithinPartitions("conv", "place"), spans, SPAN)
    found = _mapped(
        parsed.repartition("conv").sortWithinPartitions("conv", "place"), repairs, f"{CONV}, {COUNTS}, cost long, audit string"
    )
    numbers = _turns(conversations).groupBy("conv").agg((F.max("at.turn") - F.min("at.turn") + 1).alias("range"))
    return found.join(numbers, "conv").select(
        "conv", (F.coalesce("range", F.lit(0)) - F.col("turns")).alias("gaps"), *FAULTS, "illegal", "cost", "audit"
    )


def _replayed(
    conversations: DataFrame, repairs: DataFrame, write: Callable[[dict, Iterator[tuple[str, str]]], Iterator[dict]], columns: str
) -> DataFrame:
    """What ``write`` makes of the repaired turns of each conversation; its edits come first in the stream."""
    ship_package(conversations.sparkSession)
    rows = _turns(conversations).unionByName(repairs.select("conv", "audit"), allowMissingColumns=True)

    def replay(stream: Iterator[dict]) -> Iterator[dict]:
        for conv, own in groupby(stream, _conversation):
            audit = next(own)["audit"]
            yield from write(conv, repaired(audit, ((t["role"], t["text"]) for t in own)))

    ordered = rows.repartition("conv").sortWithinPartitions("conv", F.isnull("audit"), "at", "tie")
    return _mapped(ordered, replay, columns)


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv, turn, role, text): the sound conversations, turns numbered from 0."""

    def write(conv: dict, turns: Iterator[tuple[str, str]]) -> Iterator[dict]:
        for number, (role, text) in enumerate(turns):
            yield {"conv": conv, "turn": number, "role": role, "text": text}

    return _replayed(conversations, repairs, write, f"{CONV}, turn long, role string, text string")


def repaired_digests(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv, repaired_sha256): a digest of each sound conversation, its ``role:text`` joined by newlines."""

    def write(conv: dict, turns: Iterator[tuple[str, str]]) -> Iterator[dict]:
        digest = hashlib.sha256()
        for number, (role, text) in enumerate(turns):
            digest.update(f"{'\n' if number else ''}{role}:{text}".encode())
        yield {"conv": conv, "repaired_sha256": digest.hexdigest()}

    return _replayed(conversations, repairs, write, f"{CONV}, repaired_sha256 string")
