"""Streaming sources: the order topic (Kafka) or a folder of captured messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderlake.sources.messages import TOPIC


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored Parquet table ``<data_dir>/<name>.parquet`` (or a folder of such
    files) read as a stream; new files are picked up as they arrive."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A character-class glob matches exactly the table's file or folder.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.[p]arquet")


def stream_folder(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file landing in ``path``, read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_order_topic(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC,
                     starting_offsets: str = "earliest") -> DataFrame:
    """The live order topic from its earliest offset, with no rate limit. Needs
    the Spark Kafka connector on the classpath; its ``value`` column feeds
    :func:`orderlake.sources.messages.parse_order_messages` unchanged."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
            .load())
