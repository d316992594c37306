"""Incremental extraction and loading: high-water marks, bounded ranges, replay guards and per-key dedup.

Only marks (single scalars) reach the Spark driver; rows never do. Marks are passed back as literals, so the
range filters reach the Parquet or JDBC scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def high_water_mark(df: DataFrame, column: str, default=None):
    """max(column), or ``default`` for an empty table (or one whose column is all NULL)."""
    value = df.agg(F.max(column).alias("m")).collect()[0]["m"]
    return default if value is None else value


def extract_by_key(src: DataFrame, key: str, mark, empty_mark=None) -> DataFrame:
    """Rows with ``key > mark``. With no mark (empty target) take rows above ``empty_mark``, or all rows."""
    if mark is None:
        return src if empty_mark is None else src.where(F.col(key) > F.lit(empty_mark))
    return src.where(F.col(key) > F.lit(mark))


def extract_by_timestamp(src: DataFrame, ts: str, mark, inclusive: bool = False) -> DataFrame:
    """Rows changed after ``mark`` (strictly); every row, NULL times included, when the mark is NULL.

    ``inclusive`` also takes rows stamped in the mark's own second, which a one-second clock can commit after
    the mark was read; a key guard downstream then drops the rows already loaded.
    """
    if mark is None:
        return src
    return src.where(F.col(ts) >= F.lit(mark)) if inclusive else src.where(F.col(ts) > F.lit(mark))


def extract_key_range(src: DataFrame, key: str, mark: int, span: int = 1_000_000) -> DataFrame:
    """One bounded catch-up range: ``mark < key < mark + span`` (both bounds exclusive)."""
    return src.where((F.col(key) > F.lit(mark)) & (F.col(key) < F.lit(mark + span)))


def filter_period(df: DataFrame, ts: str, end, start=None) -> DataFrame:
    """Rows with ``ts`` before ``end`` (exclusive), or, with ``start``, between the two days inclusive.

    Compares typed values, never formatted strings, so day-first formats cannot reorder the period.
    """
    col = F.col(ts)
    if start is None:
        return df.where(col < F.lit(end))
    return df.where(F.to_date(col).between(F.lit(start), F.lit(end)))


def replay_guard(batch: DataFrame, target: DataFrame, key: str, mode: str = "keys") -> DataFrame:
    """Drop rows already loaded.

    ``mode="keys"`` anti-joins on the keys the target holds, so an unseen lower key still loads.
    ``mode="max"`` keeps ``key > max(target key)`` (0 for an empty target), which drops unseen lower keys.
    """
    if mode == "max":
        mark = high_water_mark(target, key, 0)
        return batch.where(F.col(key) > F.lit(mark))
    if mode == "keys":
        return batch.join(target.select(key), key, "left_anti")
    raise ValueError(f"unknown guard mode {mode!r}")


def dedup_earliest(df: DataFrame, key: str, order: str, columns: list[str] | None = None) -> DataFrame:
    """One row per key: the smallest ``order`` (NULL first), ties broken by the other columns ascending.

    Written as a grouped minimum of a struct rather than a window, so copies of one key are combined inside
    each task before the shuffle: a key sent a million times moves as one row per task.
    """
    columns = columns or df.columns
    rest = [c for c in columns if c not in (key, order)]
    best = F.min(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in rest])).alias("_best")
    return (df.groupBy(key).agg(best)
            .select(key, F.col("_best._o").alias(order), *[F.col(f"_best.{c}").alias(c) for c in rest])
            .select(*columns))


def dedup_lookup(df: DataFrame, key: str, label: str) -> DataFrame:
    """One row per code: the smallest label, NULL first."""
    return dedup_earliest(df, key, label, [key, label])
