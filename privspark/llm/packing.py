"""Packing of tokenized documents into training sequences of several context sizes.

Documents are routed to the smallest context (512, 1024, 2048 or 4096 tokens) that holds them;
longer ones first give off whole windows of the largest context. Each tier opens windows with its
own documents. The gap behind a document is filled from the shorter tiers, longest fitting piece
first, and a last piece is cut to close the window exactly. So every sequence has a power of two of
tokens and none needs padding.

Windows of one context are numbered into step groups of equal token counts (eight windows of 4096
tokens, or sixty-four of 512), so steps that take one group each are balanced.

Tokenizing and packing stream through each input partition: nothing is shuffled, memory holds one
buffer of documents, and a lost task repeats the same sequences from the same input split.

Nulls and repeats: a missing text counts as empty and is packed as its end token alone. Repeated
rows are packed once each. An empty table gives no sequences.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from privspark.llm.tables import read_corpus_table
from privspark.session import ship_package

CONTEXTS = (512, 1024, 2048, 4096)
#: Tokens held back for filling gaps before windows are closed.
BUFFER = 1_000_000
#: Step groups take so many windows of the largest context, or as many tokens in smaller ones.
GROUP_WINDOWS = 8

SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, context int, step_group long"
)


class PartTokens(dict):
    """Token ids, as unsigned 32-bit little-endian bytes, of the parts that the tokenizer splits words into.

    ``split`` gives a word's parts, or None where only the tokenizer itself can. Words of Latin
    letters, digits and signs are normalized character by character, with a table made by the
    tokenizer's own normalizer. That spares most of the cost of tokenizing a word. Tokenizers that
    do not split by one pattern and then spell parts in bytes have no such words.
    """

    limit = 200_000
    latin = range(0x21, 0x250)

    def __init__(self, vocabulary: str, tokenizer: Tokenizer):
        super().__init__()
        layout = json.loads(vocabulary)
        steps = (layout["pre_tokenizer"] or {}).get("pretokenizers", [])
        self.known = None
        if [s["type"] for s in steps] != ["Split", "ByteLevel"] or steps[1]["use_regex"] or steps[1]["add_prefix_space"]:
            return
        if not (steps[0]["invert"] and steps[0]["behavior"] == "Removed" and "Regex" in steps[0]["pattern"]):
            return
        self.model = tokenizer.model
        self.parts = regex.compile(steps[0]["pattern"]["Regex"]).findall
        self.known = re.compile("[!-~\u00a1-\u024f]+").fullmatch
        self.special = [t["content"] for t in layout["added_tokens"]]
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.normal = {c: normalize(chr(c)) for c in self.latin}
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelled = {ord(c): spell(c)[0][0] for c in {*"".join(self.normal.values())}}

    def split(self, word: str) -> list[str] | None:
        if self.known is None or not self.known(word) or any(s in word for s in self.special):
            return None
        return self.parts(word.translate(self.normal))

    def __missing__(self, part: str) -> bytes:
        spelled = part if part.isascii() else part.translate(self.spelled)
        ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(spelled)])
        if len(self) < self.limit:
            self[part] = ids
        return ids


class WordTokens(dict):
    """Token ids, as unsigned 32-bit little-endian bytes, of words separated by ASCII white space.

    The tokenizer drops white space and never joins across it, so words can be tokenized one by
    one and remembered; most words of a text have been seen before. When ``limit`` words are held,
    further ones are tokenized each time: the frequent ones came first.
    """

    limit = 400_000

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.parts = PartTokens(vocabulary, self.tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        parts = self.parts.split(text)
        if parts is None:
            ids = b"".join([i.to_bytes(4, "little") for i in self.tokenizer.encode(text, add_special_tokens=False).ids])
        else:
            ids = b"".join(map(self.parts.__getitem__, parts))
        if len(self) < self.limit:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordTokens:
    """The words remembered by this process, which serves many tasks."""
    return WordTokens(vocabulary)


def encode(tokens: WordTokens, text: bytes | None, end: int) -> np.ndarray:
    ids = b"".join(map(tokens.__getitem__, (text or b"").split()))
    return np.frombuffer(ids + end.to_bytes(4, "little"), "<u4")


class Packer:
    """Pieces waiting for a window, and the sequences made from them.

    A piece is (length, number, doc_id, start, ids, doc_tokens); ``waiting`` keeps them by length.
    """

    def __init__(self, first_sequence: int, contexts: tuple[int, ...] = CONTEXTS):
        self.contexts = contexts
        self.waiting: list[tuple] = []
        self.tokens = self.added = 0
        self.next_sequence = first_sequence
        self.first_group = first_sequence
        self.windows = dict.fromkeys(contexts, 0)
        self.groups: dict[tuple[int, int], int] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        largest = self.contexts[-1]
        whole = len(ids) - len(ids) % largest
        for start in range(0, whole, largest):
            self._emit([(largest, 0, doc_id, start, ids[start : start + largest], len(ids))], largest)
        if whole < len(ids):
            self._wait(doc_id, whole, ids[whole:], len(ids))

    def _wait(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        self.added += 1
        insort(self.waiting, (len(ids), self.added, doc_id, start, ids, doc_tokens))
        self.tokens += len(ids)

    def _take(self, at: int) -> tuple:
        piece = self.waiting.pop(at)
        self.tokens -= piece[0]
        return piece

    def close_windows(self, keep: int) -> None:
        """Close windows, longest documents first, while more than ``keep`` tokens wait."""
        while self.tokens > max(keep, 0):
            longest = self.waiting[-1][0]
            context = next(c for c in self.contexts if c >= longest)
            if self.tokens < context:
                context = 1 << (self.tokens.bit_length() - 1)
            window, gap = [], context
            while gap:
                at = bisect_right(self.waiting, gap, key=lambda p: p[0]) - 1
                if at >= 0:
                    window.append(self._take(at))
                    gap -= window[-1][0]
                    continue
                _, _, doc_id, start, ids, doc_tokens = self._take(0)
                window.append((gap, 0, doc_id, start, ids[:gap], doc_tokens))
                self._wait(doc_id, start + gap, ids[gap:], doc_tokens)
                gap = 0
            self._emit(window, context)

    def _emit(self, window: list[tuple], context: int) -> None:
        per_group = GROUP_WINDOWS * self.contexts[-1] // context
        self.windows[context] = number = self.windows.get(context, 0) + 1
        group = self.groups.setdefault((context, (number - 1) // per_group), self.first_group + len(self.groups))
        offset = 0
        for length, _, doc_id, start, ids, doc_tokens in window:
            self.rows.append((doc_id, start, length, ids.tobytes(), doc_tokens, self.next_sequence, offset, context, group))
            offset += length
        self.next_sequence += 1

    def taken_rows(self) -> Iterator[pa.RecordBatch]:
        rows, self.rows = self.rows, []
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        names = [c.split()[0] for c in SCHEMA.split(", ")]
        for i in range(0, len(rows), 2000):
            columns = zip(*rows[i : i + 2000])
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack_documents(docs: DataFrame, tokenizer_file: str, end: int = 2) -> DataFrame:
    """Pieces of documents in their sequences: the columns of ``SCHEMA``.

    ``ids`` holds unsigned 32-bit little-endian token ids; ``end`` closes each document. The driver
    reads the tokenizer's file, executors need no copy of it.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = f.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(vocabulary)
        packer = Packer(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                packer.add(doc_id, encode(tokens, text.as_py(), end))
                if packer.tokens > BUFFER:
                    packer.close_windows(BUFFER // 2)
                    yield from packer.taken_rows()
        packer.close_windows(0)
        yield from packer.taken_rows()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids."""
    docs = read_corpus_table(spark, root, "documents")
    return packing_report(pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def packing_report(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a checksum in place of the token ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "context", "step_group",
    )
