"""Change topics: publish messages and read them back, in batch or as a stream.

Two transports share one row shape, (topic, topic_partition, msg_offset, key, value, sent_at):

* Kafka, through Spark's ``kafka`` source and sink when the connector is on the classpath.
* A *directory topic*: Parquet files appended under ``<root>/<topic>/``, read as a file stream. Each publish
  appends new files, and a streaming reader picks them up in arrival order, ``max_files_per_trigger`` at a
  time. Positions are unique and increase with each publish; unlike Kafka they need not be consecutive.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.incremental import high_water_mark
from shoplake.schemas import TOPIC

TOPIC_COLUMNS = [f.name for f in TOPIC.fields]


def topic_path(root: str, topic: str) -> str:
    return f"{root.rstrip('/')}/{topic}"


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored topic (one table holding several topics, or one directory topic) in batch."""
    return spark.read.schema(TOPIC).parquet(path)


def topic_messages(topic_table: DataFrame, topic: str) -> DataFrame:
    """The messages of one topic; the topic filter reaches the Parquet scan."""
    return topic_table.where(F.col("topic") == topic)


def publish(messages: DataFrame, root: str, topic: str, partitions: int = 1,
            partition_key: str | None = None) -> None:
    """Append (key, value) messages to a directory topic.

    With ``partition_key`` messages spread over ``partitions`` topic partitions by a hash of that column
    (for example the row's primary key); otherwise everything goes to partition 0, as with one constant key.
    """
    path = topic_path(root, topic)
    try:
        base = high_water_mark(read_topic_table(messages.sparkSession, path), "msg_offset", -1) + 1
    except AnalysisException:  # the topic does not exist yet
        base = 0
    part = (F.pmod(F.xxhash64(partition_key), F.lit(partitions)).cast("int") if partition_key
            else F.lit(0).cast("int"))
    out = messages.select(
        F.lit(topic).alias("topic"), part.alias("topic_partition"),
        (F.lit(base) + F.monotonically_increasing_id()).alias("msg_offset"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.localtimestamp().cast("timestamp_ntz").alias("sent_at"))
    out.write.mode("append").parquet(path)


def directory_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                           file_glob: str | None = None) -> DataFrame:
    """Stream a directory topic (or the topic files of a folder matching ``file_glob``); new files become
    new micro-batches."""
    reader = spark.readStream.schema(TOPIC)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_topic_stream(spark: SparkSession, servers: str, topics: list[str], starting_offsets: str = "earliest",
                       max_offsets_per_trigger: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """Stream Kafka topics in the topic row shape. Reads every partition; needs the Kafka connector.

    ``min_partitions`` splits the offset range of a busy topic partition over several tasks, so a topic
    whose messages all share one key (and so one partition) is still read in parallel.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(
        "topic", F.col("partition").alias("topic_partition"), F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").cast("timestamp_ntz").alias("sent_at"))


def kafka_publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Send (key, value) messages to Kafka; send errors fail the job instead of being swallowed."""
    (messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
