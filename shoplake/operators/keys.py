"""Consecutive keys without a single-task window.

A global ``row_number()`` with no partition runs in one task. Instead the rows are range-partitioned on the
ordering (the sampled bounds split even a hot value, because the order ends in a unique column), counted per
range, and numbered within each range from that range's running offset. The ranged rows are checkpointed to
the shared checkpoint folder first, so counting and numbering see the same ranges even if an executor is lost
in between.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.enrich import missing_members
from shoplake.operators.incremental import high_water_mark
from shoplake.session import checkpoint_root


def consecutive_positions(df: DataFrame, order: list[Column], parts: int | None = None,
                          name: str = "_pos") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... N in the given total order (which should end in a unique column)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
              .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range (at most ``parts`` rows), so the running offsets are computed and broadcast cheaply.
    offsets = sizes.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_offset"))
    numbered = ranged.join(F.broadcast(offsets), "_range", "inner").withColumn(
        name, F.col("_offset") + F.row_number().over(Window.partitionBy("_range").orderBy(*order)))
    return numbered.drop("_range", "_offset")


def assign_keys(new: DataFrame, existing: DataFrame, key: str, order: list[Column],
                new_key: str = "new_id") -> DataFrame:
    """``new`` with ``new_key`` = max(existing key) + 1, + 2, ... in ``order`` (from 1 for an empty table)."""
    mark = high_water_mark(existing, key, 0)
    return consecutive_positions(new, order).withColumn(new_key, F.lit(mark) + F.col("_pos")).drop("_pos")


def fact_keys_in_time_order(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """(id, new_id): incoming events numbered after the existing max id by event time (NULL first), then id."""
    mark = high_water_mark(existing, "id", 0)
    fresh = incoming.where(F.col("id") > F.lit(mark))
    order = [F.col("event_time").asc_nulls_first(), F.col("id").asc()]
    return assign_keys(fresh, existing, "id", order).select("id", "new_id")


def backfill_dimension(parent: DataFrame, dim: DataFrame, parent_key: str, dim_key: str,
                       defaults: dict, now: dt.datetime | None = None) -> DataFrame:
    """One new ``dim`` row per parent key that no ``dim`` row references, with consecutive new keys in parent
    key order and ``defaults`` for the other columns. A rerun on the extended ``dim`` returns no rows."""
    now = now or dt.datetime.now().replace(microsecond=0)
    missing = missing_members(parent.select(parent_key), dim, parent_key)
    rows = assign_keys(missing, dim, dim_key, [F.col(parent_key).asc()], new_key=dim_key)
    cols = []
    for field in dim.schema.fields:
        if field.name == dim_key or field.name == parent_key:
            cols.append(F.col(field.name).cast(field.dataType))
        elif field.name == "last_update_date":
            cols.append(F.lit(now).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(defaults.get(field.name)).cast(field.dataType).alias(field.name))
    return rows.select(*cols)
