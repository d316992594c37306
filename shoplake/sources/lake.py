"""The file lake: CSV folders with headers, ORC tables, tables kept as one folder per load, and keyed tables.

A ``BatchTable`` stores every load under ``<path>/batch_id=<n>/``. Writing batch ``n`` again replaces only that
folder, so a replayed round lands exactly once, and readers see the union of all folders (plus an optional base
table the loads extend).

A ``KeyedTable`` is an ordinary partitioned folder of files that holds each key once, so any reader can scan it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that keep text exactly: quotes and escapes for commas and quotes, blanks not trimmed.
CSV_WRITE = {"header": "true", "quoteAll": "false", "escape": '"', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
             "encoding": "UTF-8"}
CSV_READ = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
            "encoding": "UTF-8", "mode": "FAILFAST"}


def csv_reader(spark: SparkSession, schema: T.StructType) -> DataFrameReader:
    """A reader of lake files. Text may hold line breaks, so files with text are read whole; others, such as the fact's, are
    split into parts that are read in parallel."""
    text = any(isinstance(f.dataType, T.StringType) for f in schema.fields)
    return spark.read.schema(schema).options(**CSV_READ, multiLine=str(text).lower())


def csv_append(df: DataFrame, path: str) -> None:
    """Append CSV files, each with a header line."""
    df.write.mode("append").options(**CSV_WRITE).csv(path)


def csv_table(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """A comma-delimited folder (and its sub-folders) read with an explicit schema, header lines skipped.

    An empty string reads back as NULL.
    """
    return csv_reader(spark, schema).option("recursiveFileLookup", "true").csv(path)


def orc_ctas(df: DataFrame, name: str, path: str | None = None) -> None:
    """Create a columnar ORC table from a query (replacing one of the same name)."""
    writer = df.write.format("orc").mode("overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def insert_select(df: DataFrame, name: str) -> None:
    """Append a query result to an existing table, matching columns by position."""
    target_columns = df.sparkSession.table(name).columns
    df.toDF(*target_columns).write.insertInto(name)


class BatchTable:
    """A table kept as one folder per batch in Parquet (``fmt="parquet"``) or headered CSV (``"csv"``)."""

    def __init__(self, path: str, schema: T.StructType, fmt: str = "parquet", base: DataFrame | None = None):
        self.path = path.rstrip("/")
        self.schema = schema
        self.fmt = fmt
        self.base = base

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Replace this batch's folder with ``df``."""
        out = df.select(*self.columns)
        target = f"{self.path}/batch_id={batch_id}"
        if self.fmt == "csv":
            out.write.mode("overwrite").options(**CSV_WRITE).csv(target)
        else:
            out.write.mode("overwrite").parquet(target)

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows of one written batch."""
        folder = f"{self.path}/batch_id={batch_id}"
        if self.fmt == "csv":
            return csv_reader(spark, self.schema).csv(folder)
        return spark.read.schema(self.schema).parquet(folder)

    def complete(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether a batch was written to its end, by its commit marker."""
        try:
            spark.read.text(f"{self.path}/batch_id={batch_id}/_SUCCESS")
        except AnalysisException:
            return False
        return True

    def loads(self, spark: SparkSession) -> DataFrame | None:
        """All loaded batches with their ``batch_id``, or None before the first load."""
        schema = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        try:
            if self.fmt == "csv":
                return csv_reader(spark, schema).csv(self.path)
            return spark.read.schema(schema).parquet(self.path)
        except AnalysisException:
            return None

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The base rows plus every loaded batch (only batches below ``before`` when given)."""
        loads = self.loads(spark)
        if loads is not None and before is not None:
            loads = loads.where(F.col("batch_id") < before)
        return extended(spark, self.schema, self.base, loads)


def extended(spark: SparkSession, schema: T.StructType, base: DataFrame | None, loaded: DataFrame | None) -> DataFrame:
    """The rows of ``base`` and ``loaded``, either of which may be missing."""
    names = [f.name for f in schema.fields]
    parts = [part.select(*names) for part in (base, loaded) if part is not None]
    if not parts:
        return spark.createDataFrame([], schema)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


class LatestBatch:
    """The rows of one batch, kept until the next batch's rows replace them."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").partitionBy("batch_id").parquet(self.path)

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """The batch's rows if it was written to its end; an empty batch leaves nothing to read."""
        try:
            spark.read.text(f"{self.path}/_SUCCESS")
            return spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={batch_id}")
        except AnalysisException:
            return None


class KeyedTable:
    """A table that holds each key once, partitioned by ranges of keys, in Parquet or headered CSV files.

    Loads append rows with new keys. A load may also correct rows of earlier loads: the few partitions that hold them are
    then written anew, first to the side and then over the old files, so that a load which fails on the way can be
    repeated. Loading the same rows again changes nothing. Rows of ``base``, a table that the loads extend, never change.

    Keys should come from a sequence, as the shop's do: ``block`` keys share a partition.
    """

    def __init__(self, path: str, schema: T.StructType, key: str, fmt: str = "parquet", base: DataFrame | None = None,
                 block: int = 10_000_000):
        self.path, self.schema, self.key, self.fmt, self.base, self.block = path.rstrip("/"), schema, key, fmt, base, block
        self.columns = [f.name for f in schema.fields]
        self.stored = T.StructType([*schema.fields, T.StructField("key_block", T.LongType())])
        self.rewrites = LatestBatch(f"{self.path}_rewrites", self.stored)

    def _blocked(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns, F.floor(F.col(self.key) / self.block).cast("long").alias("key_block"))

    def _rows(self, spark: SparkSession) -> DataFrame | None:
        try:
            if self.fmt == "csv":
                return csv_reader(spark, self.stored).csv(self.path)
            return spark.read.schema(self.stored).parquet(self.path)
        except AnalysisException:
            return None

    def _save(self, df: DataFrame, mode: str) -> None:
        """Write blocked rows. Each partition's rows are brought together first: tasks that each held rows of every partition
        would leave a small file per task and partition."""
        writer = df.hint("rebalance", "key_block").write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("key_block")
        writer.options(**CSV_WRITE).csv(self.path) if self.fmt == "csv" else writer.parquet(self.path)

    def loaded(self, spark: SparkSession, low=None, high=None) -> DataFrame | None:
        """Loaded rows (with keys from ``low`` to ``high`` when given), or None before the first load."""
        rows = self._rows(spark)
        if rows is not None and low is not None:
            rows = rows.where(F.col("key_block").between(low // self.block, high // self.block) & F.col(self.key).between(low, high))
        return None if rows is None else rows.select(*self.columns)

    def fixed_keys(self, spark: SparkSession, low, high) -> DataFrame | None:
        """Keys from ``low`` to ``high`` whose rows no load may change."""
        return None if self.base is None else self.base.select(self.key).where(F.col(self.key).between(low, high))

    def read(self, spark: SparkSession) -> DataFrame:
        """The base rows plus the loaded ones."""
        return extended(spark, self.schema, self.base, self.loaded(spark))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Add the rows of ``df``, one per key, in place of loaded rows with the same keys."""
        spark, new, stored = df.sparkSession, self._blocked(df), self._rows(df.sparkSession)
        if stored is None:
            self._save(new, "append")
            return
        rewritten = self.rewrites.read(spark, batch_id)
        blocks = [row[0] for row in new.select("key_block").distinct().collect()]
        if rewritten is None:
            near = stored.where(F.col("key_block").isin(blocks))
            rest = [c for c in self.columns if c != self.key]
            changed = (near.select(self.key, F.struct(*rest).alias("_old")).join(new, self.key)
                       .where(~F.col("_old").eqNullSafe(F.struct(*rest))).select("key_block").distinct())
            if stale := [row[0] for row in changed.collect()]:
                inside = F.col("key_block").isin(stale)
                kept = near.where(inside).join(new.select(self.key), self.key, "left_anti").select(*new.columns)
                self.rewrites.write(kept.unionByName(new.where(inside)), batch_id)
                rewritten = self.rewrites.read(spark, batch_id)
        if rewritten is not None:
            self._save(rewritten, "overwrite")
            stored = self._rows(spark)
        present = stored.where(F.col("key_block").isin(blocks)).select(self.key)
        self._save(new.join(present, self.key, "left_anti").select(*new.columns), "append")
