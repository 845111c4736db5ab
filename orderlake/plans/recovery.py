"""Drops that failed the gate: their good lines go to silver, the others to a quarantine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.conform import conform_transactions
from orderlake.operators.quality import broken_columns
from orderlake.plans.common import RUN_DATE_SQL, RUN_TIME
from orderlake.plans.quality import rules_sql
from orderlake.plans.refresh import gate_new_drops, landing_lines
from orderlake.schemas import LANDING_COLUMNS
from orderlake.session import run_folder
from orderlake.sources.bronze import PARTITION, land_bronze_by_date, replace_partitions
from orderlake.sources.landing import with_run_date


def recover_failed_drops(spark: SparkSession, data_dir: str, ingested_at: dt.datetime = RUN_TIME,
                         lake: str | None = None) -> DataFrame:
    """Save what is good in the drops that the gate held back, and return all their lines with what each one breaks.

    The drops are snapshotted into bronze. From there, lines that break no rule are conformed into
    ``silver`` under their run date, the others are stored unchanged in ``quarantine`` with the headers of the
    columns at fault (``failed_columns``). Both tables take whole run dates, so a rerun adds
    no row, and dates that passed the gate are never written."""
    lake = lake or run_folder(spark, "lake")
    # One row per calendar day at most.
    failing = F.broadcast(gate_new_drops(spark, data_dir, lake).where(~F.col("passed")).select("run_date"))
    drops = with_run_date(landing_lines(spark, data_dir)).join(failing, "run_date", "left_semi")
    land_bronze_by_date(drops, f"{lake}/bronze")
    bronze = spark.read.schema(drops.withColumnRenamed("run_date", PARTITION).schema).parquet(f"{lake}/bronze")
    lines = (bronze.join(failing.withColumnRenamed("run_date", PARTITION), PARTITION, "left_semi")
             .withColumn("failed_columns", broken_columns()))
    good = F.size("failed_columns") == 0
    replace_partitions(lines.where(~good), f"{lake}/quarantine")
    replace_partitions(conform_transactions(lines.where(good), F.lit(ingested_at), keep=[PARTITION]), f"{lake}/silver")
    return lines.select(*LANDING_COLUMNS, F.col(PARTITION).alias("run_date"), "failed_columns")


# DuckDB SQL stating what the job above returns; the tests compare the job with it.
RECOVER_FAILED_DROPS_SQL = rf"""{rules_sql("run_date", f"SELECT *, {RUN_DATE_SQL} AS run_date FROM landing_lines")},
failing AS (SELECT run_date FROM rules GROUP BY run_date HAVING NOT bool_and(success))
SELECT {", ".join(LANDING_COLUMNS)}, run_date, list_filter([
         CASE WHEN invoice IS NULL THEN 'Invoice' END,
         CASE WHEN price IS NOT NULL AND (NOT regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?') OR TRY_CAST(price AS DOUBLE) < 0) THEN 'Price' END,
         CASE WHEN quantity IS NULL OR NOT regexp_full_match(quantity, '[+-]?[0-9]+') OR TRY_CAST(quantity AS BIGINT) IS NULL THEN 'Quantity' END,
         CASE WHEN stock_code IS NULL THEN 'StockCode' END], lambda h: h IS NOT NULL) AS failed_columns
FROM (SELECT *, {RUN_DATE_SQL} AS run_date FROM landing_lines) JOIN failing USING (run_date)"""
