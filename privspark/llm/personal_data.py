"""Personal data and credentials: validated formats plus boosted trees over candidate spans.

E-mail addresses, IP addresses, payment cards and phone numbers are found by format and check
(ranges, Luhn sum, number of digits) and always reported. Credentials have no fixed format. For
them, two generators propose every assigned value (``name = value``) and every long token that
mixes letters and digits; the two may overlap. Candidates that say what they are, by a name like
password, token, secret or key before a value that is no plain word, or as an access key id, are
always reported.
Gradient-boosted trees learn from these and score the others by format (length, digits,
hexadecimal, capitals) and context (assignment, quotes); the threshold is calibrated so that a
stated share of what it selects is right.

Features are a few classes each, so the whole corpus boils down to at most some hundred weighted
feature combinations: all candidates of all documents are learned from, and the selected
combinations fit in an expression. Everything runs as DataFrame expressions and Spark ML.

Nulls and repeats: a missing text counts as empty and has no spans; repeated rows get the same spans.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from privspark.llm.spans import match_spans
from privspark.llm.tables import read_corpus_table, staged

# A match can only begin where a run of its first characters begins, or where the last match
# ended; saying so keeps long runs without a match linear.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PART = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
KINDS = ("email", "ip", "card", "phone")

# Each quantifier is possessive and names have few hyphens, so long runs without a match stay linear.
NAME = r"""(?<![A-Za-z0-9_])[A-Za-z_][A-Za-z0-9_]*+(?:-[A-Za-z0-9_]++){0,4}+["']?+ {0,2}+[=:] {0,2}+"""
SIGNS = "A-Za-z0-9_+/!@#$%^&*~-"
ASSIGNED = rf"""{NAME}(?:"[^"\s]{{8,}}+(?=")|'[^'\s]{{8,}}+(?=')|["']?+(?=[.{SIGNS}]{{8}})[{SIGNS}]++(?:\.[{SIGNS}]++)*+)"""
MIXED = r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+"
#: Names of credentials: whole words, or parts of names like ``api_key2``.
NAMED_BEFORE = r"(?i)(?<![a-z])(?:password|passwd|pwd|passphrase|token|secret|(?:[a-z0-9]+[_-])*key)[a-z]{0,2}[0-9]*[\"']?\s*[=:]?\s*[\"']?$"
#: What a credential holds that a word does not: a digit, a sign inside, or capitals after small letters.
NOT_A_WORD = r"[0-9]|[A-Za-z0-9][!@#$%^&*~+/=_][A-Za-z0-9]|[a-z][A-Z]"
#: Access key ids of a large cloud provider announce themselves.
KEY_ID = "^AKIA[0-9A-Z]{16}$"
ASSIGNED_BEFORE = r"[=:]\s*[\"']?$"
#: Characters looked at before a candidate.
CONTEXT = 24
FEATURES = ("long", "digits", "hexadecimal", "capitals", "assigned", "quoted")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn sum."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def format_spans(text: Column) -> dict[str, Column]:
    """Checked spans of each kind, as ``match_spans`` gives them."""
    digits = lambda s: F.regexp_replace(s["found"], "[^0-9]", "")
    n_digits = lambda s: F.length(digits(s))
    none = F.expr("array()").cast("array<struct<start:int,end:int,found:string>>")
    emails = F.when(F.contains(text, F.lit("@")), match_spans(text, F.lit(EMAIL))).otherwise(none)
    return {
        "email": emails,
        "ip": F.filter(match_spans(text, F.lit(IP)), lambda s: s["found"].rlike(rf"^{PART}(?:\.{PART}){{3}}$")),
        "card": F.filter(
            match_spans(text, F.lit(CARD)),
            lambda s: F.when(n_digits(s).between(16, 19), _luhn(digits(s))).otherwise(False),
        ),
        "phone": F.filter(match_spans(text, F.lit(PHONE)), lambda s: n_digits(s).between(8, 15)),
    }


def _candidates(text: Column) -> Column:
    """Possible credentials: array<struct<start, end, code, named>>; ``code`` numbers the features."""

    def described(span: Column) -> Column:
        value = F.regexp_extract(span["found"], r"""(?:^[A-Za-z0-9_-]+["']? {0,2}[=:] {0,2}["']?)?(.+)$""", 1)
        n = F.length(value)
        start = span["end"] - n
        before = F.substring(text, F.greatest(start - CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT)))
        n_digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
        size = F.when(n < 12, 0).when(n < 16, 1).when(n < 24, 2).when(n < 36, 3).otherwise(4)
        share = F.when(n_digits == 0, 0).when(n_digits * 4 < n, 1).when(n_digits < n, 2).otherwise(3)
        code = size * 4 + share
        for flag in (
            value.rlike("^[0-9a-fA-F]+$"),
            value.rlike("[A-Z]") & value.rlike("[a-z]"),
            before.rlike(ASSIGNED_BEFORE),
            before.rlike("[\"']$"),
        ):
            code = code * 2 + flag.cast("int")
        named = (before.rlike(NAMED_BEFORE) & value.rlike(NOT_A_WORD)) | value.rlike(KEY_ID)
        return F.struct(start.alias("start"), span["end"].alias("end"), code.alias("code"), named.alias("named"))

    return F.concat(*[F.transform(match_spans(text, F.lit(p)), described) for p in (ASSIGNED, MIXED)])


def credential_codes(docs: DataFrame, precision: float = 0.9, trees: int = 10) -> list[int]:
    """The feature combinations that the boosted trees select, calibrated to ``precision``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    seen = docs.select(F.explode(_candidates(text)).alias("c")).groupBy("c.code").agg(
        F.count("*").alias("n"), F.sum(F.col("c.named").cast("int")).alias("named")
    )
    code = F.col("code")
    parts = [F.floor(code / 64), F.floor(code / 16) % 4, *[F.floor(code / d) % 2 for d in (8, 4, 2, 1)]]
    table = seen.select("code", "n", "named", *[p.cast("double").alias(f) for p, f in zip(parts, FEATURES)])
    rows = staged(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table), "credentials")
    labelled = rows.select(
        "features", F.explode(F.expr("array(struct(0D as label, n - named as weight), struct(1D as label, named as weight))")).alias("l")
    ).select("features", "l.label", F.col("l.weight").cast("double").alias("weight")).filter("weight > 0")
    if not (labelled.filter("label = 1").count() and labelled.filter("label = 0").count()):
        return [row["code"] for row in rows.filter("named > 0").select("code").collect()]
    model = GBTClassifier(maxIter=trees, maxDepth=3, weightCol="weight", seed=1).fit(labelled.repartition(1))
    scored = model.transform(rows).select("code", "n", "named", vector_to_array("probability")[1].alias("p"))
    selected, right, chosen = 0, 0, 0
    ranked = scored.orderBy(F.desc("p"), "code").collect()
    for i, row in enumerate(ranked):
        selected, right = selected + row["n"], right + row["named"]
        if right >= precision * selected:
            chosen = i + 1
    return [row["code"] for row in ranked[:chosen] if row["p"] > 0.5]


def personal_spans(docs: DataFrame, precision: float = 0.9) -> DataFrame:
    """(doc_id, base, added): arrays of (kind, start, end), the added ones outside of the others."""
    codes = credential_codes(docs, precision)
    text = F.coalesce(F.col("text"), F.lit(""))
    span = lambda kind: lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    base = F.concat(*[F.transform(spans, span(kind)) for kind, spans in format_spans(text).items()])
    rows = docs.select("doc_id", base.alias("base"), _candidates(text).alias("candidates"))
    selected = lambda s: F.array_contains(F.array(*map(F.lit, codes)), s["code"]) if codes else F.lit(False)
    overlaps = lambda s, b: (b["start"] < s["end"]) & (s["start"] < b["end"])
    chosen = F.filter(
        "candidates",
        lambda s: (s["named"] | selected(s)) & ~F.exists("base", lambda b: overlaps(s, b)),
    )
    return rows.select("doc_id", "base", F.array_sort(F.array_distinct(F.transform(chosen, span("secret")))).alias("added"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_spans(read_corpus_table(spark, root, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(text(F.col("base")), 256).alias("base_sha256"),
        text(F.concat("base", "added")).alias("spans"),
    )
