"""Column expressions that generalize, clean and mask quasi-identifiers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# 10**19 no longer fits a long, so zeroing 19 or more digits leaves nothing.
_MAX_DIGITS = 18


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Trim outer spaces and keep case; NULL stays NULL."""
    return F.trim(col_of(c))


def generalize_numeric(c: Column | str, digits: int | Column) -> Column:
    """Zero the last ``digits`` decimal digits: 47401 at 2 gives 47400.

    Uses the truncating remainder, so negative values move toward zero. Zeroing more digits
    than a long holds gives 0; NULL stays NULL.
    """
    v = col_of(c).cast("long")
    n = digits if isinstance(digits, Column) else F.lit(int(digits))
    factor = F.pow(F.lit(10), F.least(n, F.lit(_MAX_DIGITS))).cast("long")
    out = v - (v % factor)
    return F.when(v.isNull(), F.lit(None).cast("long")).when(n > _MAX_DIGITS, F.lit(0).cast("long")).otherwise(out)


def generalize_threshold(
    label: Column | str, rank: Column | str, cut: int, below: str, at_or_above: str
) -> Column:
    """Relabel by a companion rank column: ``below`` under ``cut``, ``at_or_above`` from it.

    A NULL rank keeps the label unchanged.
    """
    r = col_of(rank)
    return F.when(r < cut, F.lit(below)).when(r >= cut, F.lit(at_or_above)).otherwise(col_of(label))


def generalize_categories(c: Column | str, members: Iterable[str], label: str, other: str) -> Column:
    """Map listed values to ``label`` and every other value, NULL included, to ``other``."""
    v = col_of(c)
    return F.when(v.isin(list(members)), F.lit(label)).otherwise(F.lit(other))


def mask_column(_: Column | str, mask: str = "*") -> Column:
    """Replace every value of a column, NULL included, by ``mask``."""
    return F.lit(mask)


# Marital values that count as "not married" in the two-level marital hierarchy.
NOT_MARRIED = ("Never-married", "Divorced", "Separated")
# Education ranks below this cut are "<HS"; from it on ">=HS".
HS_RANK = 9


def education_group(education: Column | str = "education", rank: Column | str = "education_num") -> Column:
    """Two-level education hierarchy: '<HS' below rank 9, '>=HS' from 9, else the trimmed value."""
    return generalize_threshold(clean_text(education), rank, HS_RANK, "<HS", ">=HS")


def marital_group(marital: Column | str = "marital_status") -> Column:
    """Two-level marital hierarchy: 'Not Married' for the listed values, 'Married' otherwise."""
    return generalize_categories(clean_text(marital), NOT_MARRIED, "Not Married", "Married")
