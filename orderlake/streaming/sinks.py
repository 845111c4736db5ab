"""Idempotent micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

BATCH = "batch_id"
SLOT = "slot"
LEVEL = "level"
BLOCK = "block"
# So many blocks of one level become one of the next.
MERGED = 16
# Blocks of the last level, of 4,096 batches each, are final: later batches never rewrite them.
LAST_LEVEL = 3


def _live(batches: int) -> Column:
    """Whether a row lies in a block that counts after so many batches: all but those merged into larger ones."""
    live = F.lit(False)
    for level in range(LAST_LEVEL + 1):
        first = MERGED * (batches // MERGED ** (level + 1)) if level < LAST_LEVEL else 0
        live |= (F.col(LEVEL) == level) & F.col(BLOCK).between(first, batches // MERGED ** level - 1)
    return live


def _blocks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    helpers = [StructField(BLOCK, LongType()), StructField(LEVEL, IntegerType()), StructField(SLOT, LongType())]
    return spark.read.schema(StructType([*schema.fields, *helpers])).parquet(f"{path}/rows")


def appending_writer(path: str):
    """A ``foreachBatch`` function that adds each micro-batch to the rows at ``path`` exactly once.

    A batch is a block of its own at first. Every 16th batch is written together with
    the 15 blocks before it as one block of the next level, and so on, so small files
    don't pile up and a row is rewritten three times at most. Blocks take the place of
    older ones that were merged long before, which leaves readers time to finish.
    A batch counts once its number is stored behind its rows; a retried batch writes
    the same block again."""
    count = current_result_writer(f"{path}/count")

    def write(batch: DataFrame, batch_id: int) -> None:
        batches = batch_id + 1
        level = max(n for n in range(LAST_LEVEL + 1) if batches % MERGED ** n == 0)
        rows, block = batch, batches // MERGED ** level - 1
        if level:
            smaller = _blocks(batch.sparkSession, path, batch.schema).where(_live(batch_id) & (F.col(LEVEL) < level))
            rows = smaller.select(*batch.columns).unionByName(batch).hint("rebalance")
        slot = block if level == LAST_LEVEL else block % (2 * MERGED)
        (rows.withColumn(BLOCK, F.lit(block).cast("bigint")).withColumn(LEVEL, F.lit(level)).withColumn(SLOT, F.lit(slot).cast("bigint"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(LEVEL, SLOT)
         .parquet(f"{path}/rows"))
        count(batch.sparkSession.range(1).select(F.lit(batches).cast("bigint").alias("batches")), batch_id)
    return write


def read_appended(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows that :func:`appending_writer` has committed at ``path``.
    ``schema`` is that of the written rows; before any were, there are none."""
    count = read_current_result(spark, f"{path}/count", StructType([StructField("batches", LongType())])).first()
    return _blocks(spark, path, schema).where(_live(count.batches if count else 0)).select(*schema.names)


def current_result_writer(path: str, keys: list[str] | None = None):
    """A ``foreachBatch`` function that keeps only the current result at ``path``.

    Batches write to two slots in turn, so the folder never holds more than the
    current result and the one before, which stays readable while the next is
    written. A retried batch writes its own slot again. Without ``keys`` a batch is
    the whole result; with ``keys`` it replaces the rows of its keys."""
    def write(batch: DataFrame, batch_id: int) -> None:
        result = batch
        if keys and batch_id > 0:
            before = _slots(batch.sparkSession, path, batch.schema).where(F.col(SLOT) == (batch_id - 1) % 2)
            result = before.select(*batch.columns).join(batch.select(*keys), keys, "left_anti").select(*batch.columns).unionByName(batch)
        (result.withColumn(BATCH, F.lit(batch_id).cast("bigint")).withColumn(SLOT, F.lit(batch_id % 2))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(SLOT)
         .parquet(path))
    return write


def _slots(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema.fields, StructField(BATCH, LongType()), StructField(SLOT, IntegerType())])).parquet(path)


def read_current_result(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current result of a stream that keeps it with :func:`current_result_writer`;
    ``schema`` is that of the result."""
    slots = _slots(spark, path, schema)
    newest = slots.agg(F.max(BATCH)).first()[0]
    return slots.where(F.col(BATCH) == F.lit(newest).cast("bigint")).select(*schema.names)
