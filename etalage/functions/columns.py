"""Small column helpers: text cleanup, money, first non-empty value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default report date: midnight UTC on the first day after the data window.
DEFAULT_AS_OF = "2026-01-01 00:00:00"


def as_of_lit(as_of: str | None = None) -> Column:
    return F.to_timestamp(F.lit(as_of or DEFAULT_AS_OF))


def strip_ws(col: Column) -> Column:
    """Trim white space (spaces, tabs, newlines) from both ends."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def norm_name(col: Column) -> Column:
    """Name compared ignoring case and surrounding white space."""
    return F.lower(strip_ws(col))


def non_empty(col: Column) -> Column:
    """The value, or null when it is null or the empty string."""
    return F.when(col != F.lit(""), col)


def first_non_empty(*cols: Column) -> Column:
    return F.coalesce(*[non_empty(c) for c in cols])


def cents(amount: Column) -> Column:
    """Euros as decimal to whole cents, exact."""
    return (amount.cast("decimal(20,2)") * F.lit(100)).cast("bigint")


def money(col: Column, precision: int = 20) -> Column:
    return col.cast(f"decimal({precision},2)")

