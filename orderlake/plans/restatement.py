"""Stored daily sales that follow late lines.

A lake keeps two tables partitioned by order day: ``day_invoices``, what each drop brought for
every invoice, and ``day_restatements``, the log. The newest log row of a day holds its sales,
so sales and log can't disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.conform import conform_transactions
from orderlake.operators.restatement import invoice_sales, restatements
from orderlake.plans.common import RUN_DATE_SQL, money_sum_sql, silver_cte_sql
from orderlake.plans.refresh import landing_lines, newest_run_date
from orderlake.session import run_folder
from orderlake.sources.bronze import replace_partitions
from orderlake.sources.landing import drop_for, with_run_date
from orderlake.sources.tables import write_version

DAY = "order_date"
LOG = T.StructType([T.StructField("run_date", T.DateType()), T.StructField(DAY, T.DateType()),
                    T.StructField("orders_before", T.LongType()), T.StructField("revenue_before", T.DoubleType()),
                    T.StructField("orders_after", T.LongType()), T.StructField("revenue_after", T.DoubleType())])


def _table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a table that is there already; those without a run date only mark a day as written."""
    return spark.read.schema(schema).parquet(path).where(F.col("run_date").isNotNull()).select(*schema.names)


def apply_drops(spark: SparkSession, silver: DataFrame, lake: str) -> DataFrame:
    """Bring the stored sales up to date with the drops in ``silver`` (which has a ``run_date``), and return the log.

    Only the order days that these drops touch, now or when they were applied before, are read and written, and
    each is derived from all its drops in order of run date. So a drop applied again changes nothing,
    a corrected one replaces what it brought before, and a late one takes its place between the others.
    The log changes last: after a broken run, applying the same drops again completes it. No rows change nothing."""
    folder, invoices_path, log_path = run_folder(spark, "drop_sales"), f"{lake}/day_invoices", f"{lake}/day_restatements"
    sales = invoice_sales(silver)
    fresh = spark.read.schema(sales.schema).parquet(write_version(sales, folder))
    # Creates the tables where they are missing.
    for path, schema in ((invoices_path, sales.schema), (log_path, LOG)):
        replace_partitions(spark.createDataFrame([], schema), path, DAY)
    invoices, log = _table(spark, invoices_path, sales.schema), _table(spark, log_path, LOG)

    drops = F.broadcast(fresh.select("run_date").distinct())
    touched = fresh.select(DAY).unionByName(log.join(drops, "run_date", "left_semi").select(DAY)).distinct()
    # One row per calendar day at most; as values they keep all other days out of the scans.
    days = [row[DAY] for row in touched.collect()]
    if days:
        # A day that loses its last order has to be written too.
        marks = spark.createDataFrame([(day,) for day in days], T.StructType([LOG[DAY]]))
        earlier = invoices.where(F.col(DAY).isin(days)).join(drops, "run_date", "left_anti").select(*sales.columns)
        replace_partitions(earlier.unionByName(fresh).unionByName(marks, allowMissingColumns=True), invoices_path, DAY)
        changed = restatements(_table(spark, invoices_path, sales.schema).where(F.col(DAY).isin(days)))
        replace_partitions(changed.unionByName(marks, allowMissingColumns=True), log_path, DAY)
    return _table(spark, log_path, LOG)


def stored_daily_sales(log: DataFrame) -> DataFrame:
    """Orders and revenue per order day, as the last drop that touched the day left them."""
    last = F.max_by(F.struct(F.col("orders_after").alias("orders"), F.col("revenue_after").alias("revenue")), "run_date")
    return log.groupBy(DAY).agg(last.alias("last")).select(DAY, "last.*")


def restate_daily_sales(spark: SparkSession, data_dir: str, lake: str | None = None) -> DataFrame:
    """Stored daily sales from all drops before the newest, brought up to date with the newest one. Returns the log."""
    lake = lake or run_folder(spark, "lake")
    landing = landing_lines(spark, data_dir)
    newest = newest_run_date(landing)
    apply_drops(spark, conform_transactions(with_run_date(landing).where(F.col("run_date") < F.lit(newest)), keep=["run_date"]), lake)
    return apply_drops(spark, conform_transactions(with_run_date(drop_for(landing, newest)), keep=["run_date"]), lake)


# DuckDB SQL stating what the job above returns; the tests compare the job with it.
RESTATE_DAILY_SALES_SQL = f"""WITH {silver_cte_sql(extra=f"{RUN_DATE_SQL} AS run_date")},
lines AS (SELECT run_date, CAST(invoice_date AT TIME ZONE 'UTC' AS DATE) AS order_date, invoice_id, revenue FROM silver WHERE invoice_date IS NOT NULL),
steps AS (SELECT DISTINCT run_date, order_date FROM lines)
SELECT s.run_date, s.order_date,
       nullif(count(DISTINCT invoice_id) FILTER (l.run_date < s.run_date), 0) AS orders_before,
       {money_sum_sql("CASE WHEN l.run_date < s.run_date THEN revenue END")} AS revenue_before,
       count(DISTINCT invoice_id) AS orders_after, {money_sum_sql("revenue")} AS revenue_after
FROM steps s JOIN lines l ON l.order_date = s.order_date AND l.run_date <= s.run_date
GROUP BY s.run_date, s.order_date"""
