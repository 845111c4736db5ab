"""Reading corpus tables and storing intermediate results where every executor sees them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import run_folder


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def unused_name(df: DataFrame) -> str:
    """A column name that ``df`` doesn't have, for a helper column beside its own."""
    name, taken = "helper", {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def keep_columns(documents: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``operator`` makes of the rows (doc_id, text), with all columns of ``documents``.

    The other columns travel in one struct, so the operator neither sees nor replaces them, whatever their names."""
    others = [column for column in documents.columns if column not in ("doc_id", "text")]
    packed = [F.struct(*(documents[f"`{column}`"] for column in others)).alias("others")] if others else []
    done = operator(documents.select("doc_id", "text", *packed))
    return done.select(*(F.col("others").getField(column).alias(column) if column in others else column for column in documents.columns))


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def removed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside have their shuffle files removed when they end, not when the driver collects its garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


class Workspace:
    """A fresh folder below the cluster's shared checkpoint folder.

    ``keep`` writes a DataFrame there and reads it back, which cuts its lineage
    in a way that survives the loss of any executor. Nothing needs the shuffles
    behind a stored result, so they don't take up disk any longer."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark, self.root, self.count = spark, run_folder(spark, job), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count}"
        with removed_shuffles(self.spark):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
