"""Landing drops: the raw order-line files as delivered, every field text."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import run_date_from_source_file
from orderlake.schemas import CSV_HEADER_TO_LANDING


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landing lines, one row per delivered line with its file metadata."""
    return read_table(spark, data_dir, "landing_lines")


def with_run_date(landing: DataFrame) -> DataFrame:
    """Adds ``run_date``, the date the drop's file is named after."""
    return landing.withColumn("run_date", run_date_from_source_file(F.col("source_file")))


def drop_for(landing: DataFrame, run_date: dt.date | str | Column) -> DataFrame:
    """The lines of one run date's drop (all files named after that date)."""
    if isinstance(run_date, Column):
        return landing.where(run_date_from_source_file(F.col("source_file")) == run_date)
    day = dt.date.fromisoformat(str(run_date))
    # A suffix test on the file name; unlike the parsed date it reaches the scan.
    return landing.where(F.col("source_file").endswith(f"lines_{day:%Y%m%d}.csv"))


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The CSV files at ``path`` by their first line; one row per file reaches the driver."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), "value",
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place"))
    files: dict[str, list[str]] = {}
    for row in lines.groupBy("file").agg(F.min_by("value", "place").alias("header")).collect():
        files.setdefault(row.header, []).append(row.file)
    return files


def read_landing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Landing CSV files with a header, every field kept as text.

    Fields are bound by the header of their own file, so files with other columns
    (``Channel``) or another order read side by side; a doubled quote escapes a quote
    inside a quoted field. Each row carries the file it came from and the file's
    modification time."""
    parts = []
    for files in _files_by_header(spark, path).values() or [path]:
        raw = (
            spark.read.option("header", "true")
            .option("escape", '"')
            .option("multiLine", "false")
            .option("mode", "PERMISSIVE")
            .option("inferSchema", "false")
            .csv(files)
        )
        columns = [
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("file_modified_at"),
        ]
        for header, name in CSV_HEADER_TO_LANDING.items():
            if header in raw.columns:
                columns.append(F.col(f"`{header}`").alias(name))
            else:
                columns.append(F.lit(None).cast(T.StringType()).alias(name))
        parts.append(raw.select(*columns))
    return reduce(DataFrame.unionByName, parts)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """CSV files with a header, fields bound to ``schema`` by position; a field
    that does not parse as its type, or is missing, reads null instead of
    failing the read."""
    return (spark.read.option("header", "true").option("escape", '"')
            .option("mode", "PERMISSIVE").option("enforceSchema", "true")
            .schema(schema).csv(path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Landing CSV with column types inferred from every value, the way an
    exploratory read of a drop would type it."""
    return (spark.read.option("header", "true").option("escape", '"')
            .option("inferSchema", "true").option("samplingRatio", "1.0").csv(path))
