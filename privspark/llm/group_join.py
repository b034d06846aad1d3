"""Joining rows to their groups when one group may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this part of all rows counts as large; there are never more of them than this.
LARGE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], members: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row per value of ``keys``.

    ``members`` is the column of ``groups`` that holds the number of its rows. Fewer than ``LARGE``
    groups can hold over one part in ``LARGE`` of all rows: these are broadcast, so their rows stay
    where they are. All others are joined by key. Keys must not be null. Both sides are read twice
    and should be written tables.
    """
    total = groups.agg(F.coalesce(F.sum(members), F.lit(0))).first()[0]
    large = F.col(members) * LARGE > total
    hot = groups.filter(large)
    near = rows.join(F.broadcast(hot), list(keys))
    rest = rows.join(F.broadcast(hot.select(*keys)), list(keys), "left_anti")
    return near.unionByName(rest.join(groups.filter(~large), list(keys)))
