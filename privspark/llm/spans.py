"""Places of regular expressions in texts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_spans(text: Column, pattern: Column) -> Column:
    """Leftmost non-overlapping matches as array<struct<start, end, found>>, in code points.

    The texts between the matches come from splitting at the same pattern; running sums over both
    give the positions.
    """
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    empty = F.expr("array()").cast("array<struct<start:int,end:int,found:string>>")

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["found"])
        span = F.struct(start.alias("start"), end.alias("end"), x["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    pairs = F.zip_with(gaps, found, lambda g, m: F.struct(g.alias("gap"), m.alias("found")))
    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), place, lambda d: d["spans"])
    return F.when(F.size(found) > 0, placed).otherwise(empty)
