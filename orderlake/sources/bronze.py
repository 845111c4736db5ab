"""Bronze: an unchanged snapshot of each run date's landing drop, stored
partitioned by ``ingest_date`` so a rerun replaces exactly one partition and a
read of one date prunes every other partition."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PARTITION = "ingest_date"


class MissingDropError(FileNotFoundError):
    """The landing drop of a run date is absent or empty."""


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def replace_partitions(df: DataFrame, path: str, partition: str = PARTITION) -> None:
    """Write ``df`` partitioned by ``partition``, replacing only the partitions it
    holds; the others stay as they were. Output is committed per job, so a lost
    executor's tasks are retried without leaving partial partitions behind.

    The rows are rebalanced on the partition column first: adaptive execution
    then splits a partition value holding a large share of the rows over several
    writers and packs small values together, so files come out evenly sized."""
    (df.hint("rebalance", partition)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition)
     .parquet(path))


def land_bronze(drop: DataFrame, bronze_root: str, run_date: dt.date | str) -> None:
    """Snapshot one run date's drop into bronze, every column unchanged.

    Fails before writing when the drop is absent; a rerun of the date replaces
    its partition and leaves other dates alone."""
    run_date = dt.date.fromisoformat(str(run_date))
    if drop.isEmpty():
        raise MissingDropError(f"no landing drop for run date {run_date}")
    replace_partitions(drop.withColumn(PARTITION, F.lit(run_date)), bronze_root)


def land_bronze_by_date(drops: DataFrame, bronze_root: str, date_col: str = "run_date") -> None:
    """Snapshot many run dates at once: the date column becomes the partition."""
    replace_partitions(drops.withColumnRenamed(date_col, PARTITION), bronze_root)


def read_partition(spark: SparkSession, root: str, value: dt.date, partition: str = PARTITION,
                   schema: StructType | None = None) -> DataFrame:
    """The rows of one partition of a table partitioned by ``partition``.

    The partition folder is read directly, with the table root as base path so
    the partition column stays in the rows: only that folder is listed, however
    many dates the table holds. A partition that does not exist reads no rows; a
    table without any rows can only be read with its ``schema``."""
    reader = spark.read.schema(schema) if schema else spark.read
    try:
        return (reader.option("basePath", root)
                .parquet(f"{root.rstrip('/')}/{partition}={value.isoformat()}"))
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(root).where(F.col(partition) == F.lit(value))


def read_bronze(spark: SparkSession, bronze_root: str, run_date: dt.date | str | None = None,
                schema: StructType | None = None) -> DataFrame:
    """One run date's snapshot (default: the current UTC date); a date without a
    snapshot reads no rows."""
    run_date = utc_today() if run_date is None else dt.date.fromisoformat(str(run_date))
    return read_partition(spark, bronze_root, run_date, schema=schema)
