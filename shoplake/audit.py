"""Append-only audit log of loads: INFO rows with the rows a step moved, ERROR rows when it failed.

Counts come from ``DataFrame.observe`` on the write itself, so counting costs no second pass over the data.
Audit rows are appended in their own small write, so they outlive a failed load. Each append goes to its
own sub-folder, so jobs running concurrently (for example the per-table loads of one replication cycle)
can share a log without sharing a commit directory.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import LOG_TABLE


def log_rows(spark: SparkSession, log_path: str, level: str, program: str, step: str, message: str,
             now: dt.datetime | None = None) -> None:
    """Append one audit row."""
    now = now or dt.datetime.now().replace(microsecond=0)
    row = [(now, level, program, step, message)]
    folder = f"{log_path.rstrip('/')}/{now:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame(row, LOG_TABLE).coalesce(1).write.parquet(folder)


def counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` with a row counter attached; read ``obs.get['rows']`` after the action that writes it."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(LOG_TABLE).option("recursiveFileLookup", "true").parquet(log_path)
