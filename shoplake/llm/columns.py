"""Column expressions over text and row keys that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def row_key(*cols: str) -> Column:
    """A 64-bit key of a row's identifying columns; equal rows get equal keys, NULLs included."""
    return F.xxhash64(*[F.col(c) for c in cols])


def broadcast_within(small: DataFrame, max_bytes: int, *wide: str) -> DataFrame:
    """``small`` with a broadcast hint if its rows, measured, take at most ``max_bytes``; else unchanged.

    ``wide`` names text or array-of-text columns; their bytes are summed, and each row counts 64 bytes more.
    """
    text = [F.octet_length(F.array_join(c, " ") if dict(small.dtypes)[c].startswith("array") else F.col(c))
            for c in wide]
    each = sum((F.coalesce(t.cast("long"), F.lit(0)) for t in text), F.lit(64).cast("long"))
    size = small.agg(F.sum(each).alias("n")).first()["n"] or 0
    return F.broadcast(small) if size <= max_bytes else small
