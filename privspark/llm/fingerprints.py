"""Document fingerprints that subtract: invertible Bloom lookup sketches of paragraph digests.

A text is a set of paragraph digests. Paragraphs are lines; long ones are cut where the words
themselves say so, about every 170 characters, so text behind an inserted word is cut as before. A sketch has
three tables of eight cells; every digest is XORed into one cell of each. Subtracting two sketches
(again XOR) cancels what both texts share. A cell left with a single digest shows it, since the
lower part of each digest checks the upper part; taking it out of its other cells uncovers more
(peeling). Recovered digests are the paragraphs that differ, and give the likeness of two texts as
shared over all distinct paragraphs.

A sketch holds about a dozen differences. If peeling gets stuck, both sets are dealt into eight
parts by further digest bits and each part gets a sketch of its own, eight times the cells in all,
until every part is recovered.

Nulls and repeats: a missing text counts as empty (one empty paragraph). The next document is the
one with the next larger doc_id, after the last the first; rows that share a doc_id share it. Rows
without a doc_id have no next document: their last quarter is replaced by nothing. An empty table
gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from privspark.llm.tables import read_corpus_table, staged

TABLES, CELLS = 3, 8
ROUNDS = 6
PART_BITS = 3
CHECK = (1 << 20) - 1
#: Long lines are cut between words of which the first ends and the second begins with certain letters, and
#: behind full stops of scripts without spaces; after 400 characters in any case.
CUT = "[aeo] (?=[bpm])|[аеои] (?=[бпм])|[。！？]"
PARAGRAPH = rf"[^\n]{{1,400}}?(?:{CUT})|[^\n]{{1,400}}"


def digests(text: Column) -> Column:
    """The distinct paragraph digests of a text; 20 lower bits check the 44 above them."""
    blocks = F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0))

    def checked(block: Column) -> Column:
        high = F.shiftrightunsigned(F.xxhash64(block), 20)
        return F.shiftleft(high, 20).bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit(CHECK)))

    return F.array_distinct(F.transform(F.when(F.size(blocks) > 0, blocks).otherwise(F.array(F.lit(""))), checked))


def _put(cells: Column, items: Column) -> Column:
    """XOR every item into its cell of each table."""

    def filled(table: int) -> Column:
        own = lambda x: F.shiftrightunsigned(x, 61 - 3 * table).bitwiseAND(F.lit(CELLS - 1))
        put = lambda i: lambda done, x: F.when(own(x) == i, done.bitwiseXOR(x)).otherwise(done)
        return F.transform(F.slice(cells, table * CELLS + 1, CELLS), lambda value, i: F.aggregate(items, value, put(i)))

    return F.when(F.size(items) > 0, F.concat(*map(filled, range(TABLES)))).otherwise(cells)


def sketch(items: Column) -> Column:
    """The cells of a set of digests."""
    return _put(F.array_repeat(F.lit(0).cast("long"), TABLES * CELLS), items)


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))


def peel(cells: Column) -> Column:
    """The digests recovered from a difference, and the cells that are left: struct<found, cells>."""
    none = F.expr("array()").cast("array<bigint>")
    single = lambda x: (x != 0) & (x.bitwiseAND(F.lit(CHECK)) == F.xxhash64(F.shiftrightunsigned(x, 20)).bitwiseAND(F.lit(CHECK)))

    def uncover(state: Column) -> Column:
        return F.struct(state["found"].alias("found"), state["cells"].alias("cells"), F.array_distinct(F.filter(state["cells"], single)).alias("pure"))

    def take(state: Column, _: Column) -> Column:
        cleared = _put(state["cells"], state["pure"])
        found = F.concat(state["found"], state["pure"])
        more = uncover(F.struct(found.alias("found"), cleared.alias("cells")))
        return F.when(F.size(state["pure"]) > 0, more).otherwise(state)

    start = uncover(F.struct(none.alias("found"), cells.alias("cells")))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, take)


def _recovered(found: Column) -> Column:
    """How many digests were recovered.

    Rarely the XOR of several digests passes for one. It is then taken out and later put back, so
    whatever was found an even number of times does not count.
    """
    once = F.array_distinct(found)
    odd = F.filter(once, lambda x: F.size(F.filter(found, lambda y: y == x)) % 2 == 1)
    return F.when(F.size(once) == F.size(found), F.size(found)).otherwise(F.size(odd))


def differing_paragraphs(pairs: DataFrame) -> DataFrame:
    """(pair, n_different): how many digests are in one of the sets ``a`` and ``b`` only.

    ``pairs`` has a unique key ``pair`` and the two digest arrays.
    """
    solved, level, left = [], 0, pairs.select("pair", "a", "b")
    while level == 0 or not left.isEmpty():
        tried = left.withColumn("peeled", peel(subtract(sketch(F.col("a")), sketch(F.col("b")))))
        done = ~F.exists("peeled.cells", lambda x: x != 0)
        tried = staged(
            tried.select("pair", done.alias("done"), F.when(done, _recovered(F.col("peeled.found"))).alias("n"),
                         F.when(~done, F.col("a")).alias("a"), F.when(~done, F.col("b")).alias("b")),
            "fingerprints",
        )
        solved.append(tried.filter("done").select("pair", "n"))
        level += 1
        # Parts depend on the level through the hash, so a part that is stuck is dealt anew.
        part = lambda x, level=level: F.pmod(F.xxhash64(x, F.lit(level)), F.lit(1 << PART_BITS))
        parts = F.explode(F.sequence(F.lit(0), F.lit((1 << PART_BITS) - 1))).alias("part")
        own = lambda side: F.filter(side, lambda x: part(x) == F.col("part")).alias(side)
        left = tried.filter("not done").select("pair", "a", "b", parts).select("pair", own("a"), own("b")).filter(
            (F.size("a") > 0) | (F.size("b") > 0)
        )
    return reduce(DataFrame.unionByName, solved).groupBy("pair").agg(F.sum("n").alias("n_different"))


def next_documents(ids: DataFrame) -> DataFrame:
    """(doc_id, n_chars, next_id) for (doc_id, n_chars): the next larger doc_id, the first after the last.

    Ids are dealt into ranges and ordered within each; only one row per range is ordered globally.
    """
    ranged = staged(
        ids.filter("doc_id is not null").groupBy("doc_id").agg(F.max("n_chars").alias("n_chars"))
        .repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()),
        "next-documents",
    )
    firsts = ranged.groupBy("range").agg(F.min("doc_id").alias("first"))
    order = W.orderBy("range")
    wrap = F.min("first").over(W.partitionBy())
    firsts = firsts.select("range", F.coalesce(F.lead("first").over(order), wrap).alias("after"))
    following = F.lead("doc_id").over(W.partitionBy("range").orderBy("doc_id"))
    return ranged.withColumn("_next", following).join(firsts, "range").select(
        "doc_id", "n_chars", F.coalesce("_next", "after").alias("next_id")
    )


def fingerprint_text(items: Column) -> Column:
    """A sketch as text: the cells in hexadecimal."""
    return F.array_join(F.transform(sketch(items), lambda x: F.lower(F.hex(x))), ".")


def version_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited version, and how alike they are.

    The edited version has its last quarter replaced by the beginning of the next document. The
    likeness to the edited text and to the next document comes from subtracting the sketches.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = staged(next_documents(texts.select("doc_id", F.length("text").alias("n_chars"))), "next-documents")
    donors = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("to"), F.floor(F.col("n_chars") / 4).cast("int").alias("take"))
    # Both joins need the texts dealt by doc_id; with the same filter they share that exchange.
    known = texts.filter("doc_id is not null")
    heads = known.join(donors, "doc_id").groupBy("to").agg(
        F.min(F.struct(F.substring("text", F.lit(1), F.col("take")).alias("head"), digests(F.col("text")).alias("after"))).alias("next")
    )
    n = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), n - F.floor(n / 4).cast("int")), F.coalesce(F.substring("next.head", F.lit(1), F.floor(n / 4).cast("int")), F.lit("")))
    rows = staged(
        known.join(heads, known["doc_id"] == heads["to"], "left")
        .select("doc_id", "text", "next")
        .unionByName(texts.filter("doc_id is null"), allowMissingColumns=True)
        .select("doc_id", n.cast("long").alias("n_chars"), "text", edited.alias("edited"), "next.after")
        .select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
            digests(F.col("text")).alias("own"), digests(F.col("edited")).alias("changed"),
            F.coalesce("after", F.expr("array()").cast("array<bigint>")).alias("after"),
        ),
        "fingerprints",
    )
    pair = lambda kind, other: rows.select((F.col("row") * 2 + kind).alias("pair"), F.col("own").alias("a"), F.col(other).alias("b"))
    counts = differing_paragraphs(pair(0, "changed").unionByName(pair(1, "after")))
    counts = counts.groupBy(F.floor(F.col("pair") / 2).alias("row")).agg(
        *[F.sum(F.when(F.col("pair") % 2 == kind, F.col("n_different"))).alias(f"d{kind}") for kind in (0, 1)]
    )

    def likeness(other: str, different: str) -> Column:
        both = F.size("own") + F.size(other)
        return (both - F.col(different)) / (both + F.col(different))

    return rows.join(counts, "row").select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint_text(F.col("own")).alias("fingerprint"),
        fingerprint_text(F.col("changed")).alias("edited_fingerprint"),
        likeness("changed", "d0").alias("near_edited"),
        likeness("after", "d1").alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and their edited versions."""
    return version_fingerprints(read_corpus_table(spark, root, "documents"))
