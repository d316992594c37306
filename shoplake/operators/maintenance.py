"""Table maintenance: month partitioning, hash bucketing, clustering, compaction, size reports and purges.

Month-partitioned facts are catalog tables over Parquet folders, partitioned by ``event_month`` ('yyyy-MM'
of ``event_time``; NULL times get their own partition). Readers filtering on ``event_month`` touch only the
matching folders. Compaction and purges never edit files in place: they write new folders and repoint the
affected partitions with ``ALTER TABLE ... PARTITION ... SET LOCATION`` (or drop whole expired partitions),
so a reader sees either the old or the new partition, never half of one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions.periods import midpoint, month_label
from shoplake.operators.keys import consecutive_positions
from shoplake.schemas import PURCHASE

MONTH = "event_month"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def table_extent(df: DataFrame, ts: str = "event_time") -> DataFrame:
    """One row: row_count, first_time, last_time and their midpoint, from a single aggregation."""
    ext = df.agg(F.count(F.lit(1)).alias("row_count"), F.min(ts).alias("first_time"),
                 F.max(ts).alias("last_time"))
    return ext.select("row_count", "first_time", "last_time",
                      midpoint(F.col("first_time"), F.col("last_time")).alias("midpoint"))


def with_event_month(df: DataFrame, ts: str = "event_time") -> DataFrame:
    return df.withColumn(MONTH, month_label(F.col(ts)))


def _month_layout(df: DataFrame, ts: str, parts: int | None) -> DataFrame:
    """Range-partition on (month, time, every other column): tasks get contiguous, balanced time ranges, a
    busy month is split across tasks by the sampled bounds, and each file covers a narrow time range."""
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rest = [c for c in df.columns if c not in (MONTH, ts)]
    order = [F.col(MONTH).asc_nulls_first(), F.col(ts).asc_nulls_first()] + [F.col(c) for c in rest]
    return df.repartitionByRange(parts, *order).sortWithinPartitions(*order)


def write_month_partitioned(df: DataFrame, path: str, ts: str = "event_time", parts: int | None = None,
                            max_records_per_file: int | None = None) -> None:
    """Write ``df`` with an ``event_month`` column as one folder per month."""
    out = _month_layout(with_event_month(df, ts), ts, parts)
    writer = out.write.mode("overwrite").partitionBy(MONTH)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)


def register_month_table(spark: SparkSession, name: str, path: str, schema_ddl: str) -> None:
    """Register a month-partitioned folder as a catalog table and discover its partitions."""
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}, {MONTH} STRING) USING parquet "
              f"PARTITIONED BY ({MONTH}) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def partition_by_month(df: DataFrame, path: str, name: str, ts: str = "event_time",
                       parts: int | None = None) -> DataFrame:
    """Rewrite ``df`` as a month-partitioned table named ``name`` at ``path``; returns the table."""
    spark = df.sparkSession
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    write_month_partitioned(df, path, ts, parts)
    register_month_table(spark, name, path, ddl)
    return spark.table(name)


def month_slice(table: DataFrame, month: str) -> DataFrame:
    """The rows of one month; the filter prunes every other partition folder."""
    return table.where(F.col(MONTH) == F.lit(month)).drop(MONTH)


def partition_report(table: DataFrame) -> DataFrame:
    """(event_month, row_count, file_count, bytes) per partition, from the scan's file metadata."""
    files = (table.select(MONTH, F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.file_size").alias("size"))
             .groupBy(MONTH, "file").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size")))
    return files.groupBy(MONTH).agg(F.sum("rows").cast("long").alias("row_count"),
                                    F.count(F.lit(1)).cast("long").alias("file_count"),
                                    F.sum("size").cast("long").alias("bytes"))


def _spec(month) -> str:
    return f"{MONTH}='{NULL_PARTITION if month is None else month}'"


def _repoint(spark: SparkSession, name: str, month, location: str) -> None:
    spark.sql(f"ALTER TABLE {name} PARTITION ({_spec(month)}) SET LOCATION '{location}'")


def compact_table(spark: SparkSession, name: str, rows_per_file: int, work: str) -> list:
    """Rewrite partitions with too many or too large files into files of at most ``rows_per_file`` rows.

    Rows get consecutive positions in (month, time, rest) order; position / rows_per_file picks the file, so
    a partition ends with ceil(rows / rows_per_file) files. Each rewritten partition is repointed to its new
    folder in one catalog operation. Returns the months rewritten.
    """
    table = spark.table(name)
    files = (table.select(MONTH, F.col("_metadata.file_path").alias("file")).groupBy(MONTH, "file")
             .agg(F.count(F.lit(1)).alias("n")).groupBy(MONTH)
             .agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("rows"), F.max("n").alias("largest")))
    fragmented = files.where((F.col("files") > F.ceil(F.col("rows") / F.lit(rows_per_file)))
                             | (F.col("largest") > rows_per_file))
    months = [r[MONTH] for r in fragmented.select(MONTH).collect()]
    if not months:
        return []
    wanted = F.col(MONTH).isin([m for m in months if m is not None])
    if None in months:
        wanted = wanted | F.col(MONTH).isNull()
    rows = table.where(wanted)
    cols = [c for c in rows.columns if c not in (MONTH, "event_time")]
    order = [F.col(MONTH).asc_nulls_first(), F.col("event_time").asc_nulls_first()] + [F.col(c) for c in cols]
    pos = consecutive_positions(rows, order)
    starts = pos.groupBy(MONTH).agg(F.min("_pos").alias("_start"))
    filed = (pos.join(F.broadcast(starts), pos[MONTH].eqNullSafe(starts[MONTH]), "inner").drop(starts[MONTH])
             .withColumn("_file", F.floor((F.col("_pos") - F.col("_start")) / F.lit(rows_per_file))))
    out = f"{work.rstrip('/')}/compact-{uuid.uuid4().hex[:8]}"
    (filed.repartition(MONTH, "_file").sortWithinPartitions(MONTH, "_file", "_pos")
     .drop("_pos", "_start", "_file").write.partitionBy(MONTH)
     .option("maxRecordsPerFile", str(rows_per_file)).parquet(out))
    for month in months:
        _repoint(spark, name, month, f"{out}/{MONTH}={NULL_PARTITION if month is None else month}")
    spark.sql(f"REFRESH TABLE {name}")
    return months


def purge_before(spark: SparkSession, name: str, cutoff: dt.datetime, work: str, ts: str = "event_time") -> None:
    """Delete rows with ``ts < cutoff``: drop the expired months, rewrite the month holding the cutoff.

    Readers see a month as it was or as it will be, never in between: what remains of the cut month is written to the side
    and the partition pointed there, before the table's own folder is overwritten and the partition pointed back. Expired
    months leave the catalog first and are emptied after. So registering the folder again brings no purged row back. A purge
    that failed can be repeated. NULL-time rows live in their own partition and are kept.
    """
    root = next(r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r["col_name"] == "Location")
    table = spark.table(name)
    cut_month = cutoff.strftime("%Y-%m")
    months = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    if cut_month in months:
        side, own = f"{work.rstrip('/')}/purge-{uuid.uuid4().hex[:8]}/{MONTH}={cut_month}", f"{root}/{MONTH}={cut_month}"
        table.where((F.col(MONTH) == cut_month) & (F.col(ts) >= F.lit(cutoff))).drop(MONTH).write.parquet(side)
        _repoint(spark, name, cut_month, side)
        spark.read.parquet(side).write.mode("overwrite").parquet(own)
        _repoint(spark, name, cut_month, own)
    for month in months:
        if month != NULL_PARTITION and month < cut_month:
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({_spec(month)})")
            table.drop(MONTH).limit(0).write.mode("overwrite").parquet(f"{root}/{MONTH}={month}")
    spark.sql(f"REFRESH TABLE {name}")


def purge_plan(table: DataFrame, max_rows: int, ts: str = "event_time"):
    """(first_time, cutoff) when the table holds more than ``max_rows`` rows, else None."""
    ext = table_extent(table, ts).collect()[0]
    if ext["row_count"] <= max_rows or ext["first_time"] is None:
        return None
    return ext["first_time"], ext["midpoint"]


def purged_revenue(purged: DataFrame, products: DataFrame, event: int = PURCHASE) -> Column:
    """Sum of current prices of the purged purchases that match a product (NULL if none)."""
    return (purged.where(F.col("event_id") == event)
            .join(products.select("product_id", "price"), "product_id", "inner")
            .agg(F.sum("price").cast("decimal(28,2)").alias("proceeds")))


def bucket_by_hash(df: DataFrame, column: str, n: int, name: str, path: str, rows_per_file: int = 5_000_000) -> DataFrame:
    """Store ``df`` in ``n`` hash buckets on ``column`` (all rows of a value, NULL included, in one bucket).

    Each bucket is written by one task, or by several if it holds more than ``rows_per_file`` rows, so there are few files
    and a hot value is no single task's work.
    """
    bucket = F.pmod(F.hash(column), F.lit(n))
    sizes = dict(df.groupBy(bucket.alias("bucket")).count().collect())
    writers = [sizes.get(b, 0) // rows_per_file + 1 for b in range(n)]
    writer = F.pmod(F.xxhash64(*df.columns), F.get(F.array(*[F.lit(w) for w in writers]), bucket))
    (df.repartition(sum(writers), bucket, writer).write.option("maxRecordsPerFile", str(rows_per_file))
     .bucketBy(n, column).sortBy(column).option("path", path).mode("overwrite").saveAsTable(name))
    return df.sparkSession.table(name)


def curve_position(df: DataFrame, columns: list[str], bits: int = 4) -> Column:
    """Position of a row on a Z-shaped curve through the values of text ``columns``.

    Each column is cut into ``2 ** bits`` steps of about equally many rows, by the first bytes of its values. Taking one bit
    of every column's step in turn keeps rows together that are close in any of the columns. NULLs come first.
    """
    def number(column: str) -> Column:
        start = F.rpad(F.substring(F.hex(F.encode(F.col(column), "UTF-8")), 1, 14), 14, "0")
        return F.coalesce(F.conv(start, 16, 10).cast("long"), F.lit(-1).cast("long"))

    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    bounds = df.agg(*[F.percentile_approx(number(c), shares).alias(c) for c in columns]).first()
    position = F.lit(0).cast("long")
    for i, column in enumerate(columns):
        step = sum((number(column) > bound).cast("long") for bound in bounds[column] or [0])
        for bit in range(bits):
            position += F.shiftleft(F.shiftright(step, bit).bitwiseAND(F.lit(1).cast("long")), bit * len(columns) + i)
    return position


def cluster_table(df: DataFrame, columns: list[str], path: str, parts: int | None = None) -> None:
    """Write files that each hold a narrow range of values in every one of ``columns``, sorted on them.

    Files follow a curve through the values, so the min/max statistics let a filter on any single column skip most files.
    Ties are split by the other columns, so a hot combination is spread over files.
    """
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in columns] + [F.col(c) for c in df.columns if c not in columns]
    (df.withColumn("_curve", curve_position(df, columns)).repartitionByRange(parts, "_curve", *order)
     .drop("_curve").sortWithinPartitions(*order).write.mode("overwrite").parquet(path))
