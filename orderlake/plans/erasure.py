"""Erasing customers from the tables of a lake.

The lake keeps ``silver`` by run date and ``customer_updates`` and ``crm_scores`` by slices of account
numbers. Partitions are replaced in place, so no older file or version is left that still
knows an erased customer. Requests are kept in ``erasure_requests`` and hold for every later load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions import plain_customer_id
from orderlake.operators.conform import conform_transactions
from orderlake.operators.erasure import anonymous_if_requested, rows_of_requested, without_requested
from orderlake.plans.common import RUN_TIME, silver_cte_sql
from orderlake.plans.nightly import stored_silver
from orderlake.plans.refresh import landing_lines
from orderlake.schemas import SILVER_COLUMNS
from orderlake.session import run_folder
from orderlake.sources.bronze import PARTITION, replace_partitions
from orderlake.sources.landing import read_table, with_run_date

REQUESTS = T.StructType([T.StructField("account", T.StringType())])
SLICE = "slice"
SLICES = 64
CUSTOMER_TABLES = ("customer_updates", "crm_scores")


def erasure_requests(spark: SparkSession, lake: str) -> DataFrame:
    """Every account number whose erasure was ever requested, once."""
    path = f"{lake}/erasure_requests"
    spark.createDataFrame([], REQUESTS).write.mode("append").parquet(path)
    return spark.read.schema(REQUESTS).parquet(path).distinct()


def _replace_slices(rows: DataFrame, path: str, slices: list[int]) -> None:
    """Replace whole slices of a customer table. Each also gets a row without a customer, so that one that lost all rows is replaced too."""
    spark = rows.sparkSession
    marks = spark.createDataFrame([(n,) for n in slices], T.StructType([T.StructField(SLICE, T.IntegerType())]))
    replace_partitions(rows.unionByName(marks, allowMissingColumns=True), path, SLICE)


def _slices(spark: SparkSession, lake: str, name: str, schema: T.StructType) -> DataFrame:
    with_slice = T.StructType([*schema.fields, T.StructField(SLICE, T.IntegerType())])
    return spark.read.schema(with_slice).parquet(f"{lake}/{name}").where(F.col("customer_id").isNotNull())


def read_customer_table(spark: SparkSession, lake: str, name: str, schema: T.StructType) -> DataFrame:
    """A customer table of the lake as it is now."""
    return _slices(spark, lake, name, schema).select(*schema.names)


def load_customer_table(spark: SparkSession, rows: DataFrame, lake: str, name: str) -> None:
    """Store the complete rows of a customer table, without those of erased customers."""
    account_slice = F.pmod(F.xxhash64(plain_customer_id(F.col("customer_id"))), F.lit(SLICES)).cast("int")
    kept = without_requested(rows.where(F.col("customer_id").isNotNull()), erasure_requests(spark, lake))
    _replace_slices(kept.withColumn(SLICE, account_slice), f"{lake}/{name}", list(range(SLICES)))


def load_silver(spark: SparkSession, landing: DataFrame, lake: str, ingested_at: dt.datetime = RUN_TIME) -> None:
    """Conform landing lines into silver, replacing their run dates; lines of erased customers come in without a customer."""
    lines = conform_transactions(with_run_date(landing).withColumnRenamed("run_date", PARTITION), F.lit(ingested_at), keep=[PARTITION])
    replace_partitions(anonymous_if_requested(lines, erasure_requests(spark, lake)), f"{lake}/silver")


def erase(spark: SparkSession, requests: DataFrame, lake: str, schemas: dict[str, T.StructType]) -> None:
    """Erase the customers in ``requests`` (``customer_id``, in any spelling) from the lake's tables.

    Their silver lines stay without a customer, so sales don't change; their rows in the customer
    tables (``schemas`` by name) go. Requests are stored first and all of them are applied, so running a broken erasure again
    completes it. Only partitions that still hold a requested customer are
    written: a repeated request, or one for an unknown customer, changes nothing."""
    known = erasure_requests(spark, lake)
    accounts = requests.select(plain_customer_id(F.col("customer_id")).alias("account")).where("account IS NOT NULL").distinct()
    accounts.join(known, "account", "left_anti").write.mode("append").parquet(f"{lake}/erasure_requests")
    known = erasure_requests(spark, lake)

    silver = stored_silver(spark, lake)
    # At most one row per calendar day, and one per slice below; as values they prune the scans.
    dates = [row[PARTITION] for row in rows_of_requested(silver, known).select(PARTITION).distinct().collect()]
    if dates:
        touched = silver.where(F.col(PARTITION).isin(dates) | F.col(PARTITION).isNull())
        replace_partitions(anonymous_if_requested(touched, known), f"{lake}/silver")
    for name, schema in schemas.items():
        rows = _slices(spark, lake, name, schema)
        slices = [row[SLICE] for row in rows_of_requested(rows, known).select(SLICE).distinct().collect()]
        if slices:
            _replace_slices(without_requested(rows.where(F.col(SLICE).isin(slices)), known), f"{lake}/{name}", slices)


def erase_customers(spark: SparkSession, data_dir: str, scored_before: dt.datetime = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc),
                    lake: str | None = None, ingested_at: dt.datetime = RUN_TIME) -> DataFrame:
    """Load the order lines and customer tables into a lake, erase every customer whose CRM score is older than
    ``scored_before``, and return silver as it is then."""
    lake = lake or run_folder(spark, "lake")
    load_silver(spark, landing_lines(spark, data_dir), lake, ingested_at)
    tables = {name: read_table(spark, data_dir, name) for name in CUSTOMER_TABLES}
    for name, rows in tables.items():
        load_customer_table(spark, rows, lake, name)
    lapsed = tables["crm_scores"].where(F.col("scored_at") < F.lit(scored_before))
    erase(spark, lapsed, lake, {name: rows.schema for name, rows in tables.items()})
    return stored_silver(spark, lake).select(*SILVER_COLUMNS)


# DuckDB SQL stating what the job above returns; the tests compare the job with it.
ERASE_CUSTOMERS_SQL = rf"""WITH {silver_cte_sql()},
requests AS (SELECT DISTINCT regexp_replace(customer_id, '\.0$', '') AS account FROM crm_scores WHERE scored_at < TIMESTAMPTZ '2023-07-01 00:00:00+00')
SELECT * REPLACE (CASE WHEN regexp_replace(customer_id, '\.0$', '') NOT IN (SELECT account FROM requests) THEN customer_id END AS customer_id) FROM silver"""
