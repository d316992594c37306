"""Join helpers: broadcast a dimension only after checking its size, else leave the join to the planner.

A fact can be far larger than memory; a dimension usually is not, but product and customer dimensions grow
with the shop. ``sized_broadcast`` estimates a row's width from the schema, turns a byte budget into a row
bound, and runs a bounded count (it stops after ``bound + 1`` rows); it hints a broadcast only when the
dimension is proven to fit. Beyond the bound the join stays a shuffle join, which adaptive execution may
still turn into a broadcast and whose skewed partitions (a hot product holds a tenth of all events) it
splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes a broadcast dimension may take once built on every executor.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Estimated bytes per value; text is counted generously, and each row pays a fixed overhead.
_WIDTH = {T.LongType: 8, T.IntegerType: 4, T.ShortType: 2, T.ByteType: 1, T.BooleanType: 1, T.DoubleType: 8,
          T.FloatType: 4, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8, T.StringType: 48}
_ROW_OVERHEAD = 16


def row_width(schema: T.StructType) -> int:
    """Estimated bytes of one row of ``schema`` in a broadcast hash table."""
    width = _ROW_OVERHEAD
    for field in schema.fields:
        dtype = field.dataType
        if isinstance(dtype, T.DecimalType):
            width += 8 if dtype.precision <= 18 else 16
        else:
            width += _WIDTH.get(type(dtype), 64)
    return width


def broadcast_row_bound(dim: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> int:
    return max(1, max_bytes // row_width(dim.schema))


def sized_broadcast(dim: DataFrame, max_rows: int | None = None, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(dim)`` when it has at most ``max_rows`` rows (by default: as many as fit in ``max_bytes``),
    else ``dim`` unchanged."""
    bound = max_rows if max_rows is not None else broadcast_row_bound(dim, max_bytes)
    if dim.limit(bound + 1).count() <= bound:
        return F.broadcast(dim)
    return dim
