"""License scans: ordered signature rules behind a keyword prefilter.

A rule is a regular expression with a label and a rank. Sentences of license texts and notices rank
before identifiers, and these before names. Only texts that hold one of a few words are searched, only
around these words, and a rule only runs if its own keyword is there.

Detections may overlap. One that lies inside a detection of another label with a better rank, or
with the same rank and more text, is suppressed: "GNU Lesser General Public License" does not also
report the general one.

Nulls and repeats: a missing text counts as empty; every row is judged by itself, repeated ones alike.
An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from privspark.llm.license_signatures import HINTS, signature_rules
from privspark.llm.spans import match_spans
from privspark.llm.tables import read_corpus_table

#: Rules see so many characters before and after a hint.
BEFORE, AFTER = 180, 180
#: What separates words: ASCII characters other than letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
LETTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}


def excerpts(words: Column) -> Column:
    """The surroundings of every hint, where alone a rule can match."""
    around = lambda s: F.substring(words, F.greatest(s["start"] - BEFORE, F.lit(0)) + 1, s["end"] - s["start"] + BEFORE + AFTER)
    hint = "|".join(dict.fromkeys(h.replace("-", " ") for h in HINTS))
    return F.array_join(F.transform(match_spans(words, F.lit(hint)), around), " | ")


def detections(words: Column) -> Column:
    """Detections in a text of lower-case words between single spaces, suppressed ones removed."""
    rules = F.array(*[
        F.struct(*[F.lit(v).alias(n) for v, n in zip(rule, ("rank", "label", "keyword", "pattern", "confidence"))])
        for rule in signature_rules()
    ])
    live = F.filter(rules, lambda r: F.contains(words, r["keyword"]))
    found = F.flatten(F.transform(live, lambda r: F.transform(
        match_spans(words, r["pattern"]),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), r["rank"].alias("rank"),
                           r["label"].alias("label"), r["confidence"].alias("confidence")),
    )))
    size = lambda d: d["end"] - d["start"]
    inside = lambda d, o: (
        (o["label"] != d["label"]) & (o["start"] <= d["start"]) & (d["end"] <= o["end"])
        & ((o["rank"] < d["rank"]) | ((o["rank"] == d["rank"]) & (size(o) > size(d))))
    )
    return F.transform(found, lambda d: F.struct(d["label"].alias("label"), d["confidence"].alias("confidence"),
                                                 F.exists(found, lambda o: inside(d, o)).alias("inside")))


def license_scan(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) per document.

    The base columns tell where the three phrases of ``PHRASES`` stand, counted in words.
    """
    phrase = "|".join(p.replace(" ", f"{GAP}+") for p in PHRASES.values())
    phrase = F.lit(f"(?i)(?<!{LETTER})(?:{phrase})(?!{LETTER})")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    count = lambda text: F.regexp_count(text, F.lit(f"{LETTER}+")).cast("long")
    rows = rows.withColumn("n_words", count(F.col("text"))).withColumn("lower", F.lower("text"))
    rows = rows.withColumn("scanned", reduce(or_, [F.contains("lower", F.lit(h)) for h in HINTS])).drop("lower")
    places = F.when(F.col("scanned"), F.regexp_extract_all("text", phrase, F.lit(0))).otherwise(F.expr("array()"))
    gaps = F.when(F.size("places") > 0, F.split("text", phrase, -1))
    words = F.when(F.col("scanned"), F.concat(F.lit(" "), F.lower(F.regexp_replace("text", f"{GAP}+", " ")), F.lit(" ")))
    first_words = F.create_map(*[F.lit(x) for name, text in PHRASES.items() for x in (text.split()[0], name)])
    label = lambda place: first_words[F.lower(F.regexp_extract(place, f"{LETTER}+", 0))]
    found = (
        rows.withColumn("places", places)
        .withColumn("gaps", gaps)
        .withColumn("base", F.array_sort(F.array_distinct(F.transform("places", label))))
        .withColumn("excerpts", excerpts(words))
        .withColumn("found", F.when(F.col("scanned"), detections(F.col("excerpts"))))
    )
    kept = F.filter("found", lambda d: ~d["inside"])
    labels = F.concat("base", F.coalesce(F.transform(kept, lambda d: d["label"]), F.expr("array()")))
    score = F.coalesce(F.array_max(F.transform(kept, lambda d: d["confidence"])), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        count(F.col("gaps")[0]).alias("first_word"),
        (F.col("n_words") - count(F.element_at("gaps", -1)) - count(F.element_at("places", -1))).alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        F.greatest(score, F.when(F.size("places") > 0, 0.7).otherwise(0.0)).alias("score"),
    )


def license_report(spark: SparkSession, root: str) -> DataFrame:
    """License places, labels and confidence of every document."""
    return license_scan(read_corpus_table(spark, root, "documents"))
