"""Heavy hitters in one pass with bounded memory, by Spark's built-in frequent-item sketch.

A sketch that tracks ``n`` items over-counts an item by at most 3.5 / n of all rows, so ``ceil(3.5 / eps)`` tracked
items keep every count within ``eps``. Each task fills one sketch. Sketches are merged in two steps, so that no task
receives those of all others.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGE_GROUPS = 256


def heavy_hitters(df: DataFrame, column: str, phi: float, eps: float) -> DataFrame:
    """(column, est_count) for every key with count >= phi * N (none below (phi - eps) * N), where
    count <= est_count <= count + eps * N and N counts the non-NULL keys. ``eps`` is at least 3.5e-6."""
    tracked = math.ceil(3.5 / eps)
    # No more keys than this can reach the smallest count that is let through.
    most = math.ceil(1 / (phi - eps))
    parts = (df.select(column).where(F.col(column).isNotNull())
             .groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("_group"))
             .agg(F.expr(f"approx_top_k_accumulate({column}, {tracked})").alias("_sketch"),
                  F.count(F.lit(1)).alias("_rows")))
    merged = parts.agg(F.expr(f"approx_top_k_combine(_sketch, {tracked})").alias("_sketch"),
                       F.sum("_rows").alias("_rows")).where(F.col("_rows") > 0)
    found = merged.select("_rows", F.expr(f"inline(approx_top_k_estimate(_sketch, {most}))"))
    return (found.where(F.col("count") >= phi * F.col("_rows"))
            .select(F.col("item").alias(column), F.col("count").alias("est_count")))
