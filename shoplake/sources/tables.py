"""Typed reads of the shop tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """Path of a table for a file stream, be the table one file or a folder of part files.

    Given as a pattern that only the table matches: a stream takes a plain path for a folder.
    """
    return f"{table_path(data_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema (no inference).

    Column pruning and filters reach the Parquet scan, so callers select and filter freely.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


class ShopTables:
    """Lazy accessors for the shop tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
