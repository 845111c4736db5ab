"""Gold-layer jobs: order facts, customer and product dimensions, period sales,
customer value, top products, deduplicated silver, masked and merged customer
master data."""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import marts
from orderlake.operators.conform import deduplicate_silver as dedupe
from orderlake.operators.masking import mask_customer_pii as mask
from orderlake.operators.scd2 import dim_customer_scd2 as build_dim_customer
from orderlake.operators.scd2 import apply_change_batch, latest_per_key
from orderlake.plans.common import (
    DIM_CUSTOMER_CTE,
    RUN_TIME,
    SILVER_CTE,
    money_sum_sql,
    silver,
    utc_date_sql,
)
from orderlake.session import run_folder, use_utc
from orderlake.sources.landing import read_table
from orderlake.sources.tables import merge_current, read_stored, write_version

# Changes before this time seed the customer master; later ones are merged into it.
MASTER_SPLIT = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "customer_updates")


def dim_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 country history of every customer."""
    return build_dim_customer(_changes(spark, data_dir))


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact row per invoice linked to the customer version valid at order time."""
    return marts.fact_orders(silver(spark, data_dir), dim_customer_scd2(spark, data_dir))


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products sold with latest description and price, category and sale span."""
    return marts.dim_product(silver(spark, data_dir), read_table(spark, data_dir, "products"))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per day with the day-over-day revenue change."""
    return marts.sales_by_period(silver(spark, data_dir), "day")


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per month with the month-over-month change."""
    return marts.sales_by_period(silver(spark, data_dir), "month")


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime value per identified customer."""
    return marts.customer_value(silver(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The top ``k`` products by revenue."""
    return marts.product_performance(silver(spark, data_dir), k)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each monthly acquisition cohort active in every later month."""
    return marts.cohort_retention(silver(spark, data_dir))


def deduplicate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with exact repeats and re-sent lines removed."""
    return dedupe(silver(spark, data_dir))


def order_totals_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ungrouped silver totals with a sketched distinct invoice count."""
    return marts.order_totals(silver(spark, data_dir), exact=False)


def mask_customer_pii(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """The customer change feed with personal columns masked for analysts.

    Email tokens of different runs agree if the runs share a secret ``key``;
    without one, each run draws its own."""
    return mask(_changes(spark, data_dir), key or secrets.token_hex(32))


def customer_master_merge(spark: SparkSession, data_dir: str, split_at: dt.datetime = MASTER_SPLIT,
                          lake: str | None = None) -> DataFrame:
    """Golden customer records: the lake's table ``customer_master`` starts with
    each customer's last change before ``split_at``; the last change of each
    customer since then is merged into it by customer id. Later runs go on from
    the stored master."""
    # Identical repeated changes need no de-duplication: a copy can never change
    # which row is the last of its customer.
    changes = _changes(spark, data_dir)
    order = ["updated_at", "change_id"]
    first = latest_per_key(changes.where(F.col("updated_at") < F.lit(split_at)), "customer_id", order)
    source = latest_per_key(changes.where(F.col("updated_at") >= F.lit(split_at)), "customer_id", order)
    batch = read_stored(spark, write_version(source, run_folder(spark, "customer_batch")))
    return merge_current(spark, f"{lake or run_folder(spark, 'lake')}/customer_master", batch, ["customer_id"], first)


def dim_customer_scd2_incremental(spark: SparkSession, data_dir: str,
                                  folder: str | None = None) -> DataFrame:
    """Maintain the customer dimension by applying the change feed in monthly
    batches (by UTC month of extraction), oldest first. After every batch the
    dimension is stored as a new version and read back, so each month is a
    short plan over stored tables; the change feed itself is retained, so it
    serves as the history late changes are slotted into. The loop runs over
    calendar months, never over rows."""
    changes = _changes(spark, data_dir)
    folder = folder or run_folder(spark, "dim_customer")
    month = F.date_trunc("month", F.col("extracted_at"))
    months = [r[0] for r in changes.select(month.alias("m")).distinct().orderBy("m").collect()]
    dimension = None
    for i, start in enumerate(months):
        batch = changes.where(month == F.lit(start))
        known = changes.where(month <= F.lit(start))
        dimension = apply_change_batch(dimension, known, batch)
        schema = dimension.schema
        dimension = spark.read.schema(schema).parquet(write_version(dimension, f"{folder}/v{i:04d}"))
    if dimension is None:
        return build_dim_customer(changes)
    return dimension


GOLD_TABLES = ("fact_orders", "dim_customer", "dim_product", "daily_sales", "monthly_sales",
               "customer_value", "product_performance")


def gold_refresh(spark: SparkSession, data_dir: str, ingested_at: dt.datetime = RUN_TIME,
                 folder: str | None = None) -> DataFrame:
    """Nightly rebuild of the gold layer from one stored copy of silver.

    Silver is conformed once and stored, then every mart reads that table. All
    marts of a run are written into one version folder, so readers switch from
    one night's gold layer to the next at once. Returns one row per table with
    its row count and location."""
    use_utc(spark)
    folder = folder or run_folder(spark, "gold")
    silver_path = write_version(silver(spark, data_dir, ingested_at), f"{folder}/silver")
    tx = read_stored(spark, silver_path)
    dim_customer = build_dim_customer(_changes(spark, data_dir))
    dim_path = write_version(dim_customer, f"{folder}/gold/dim_customer")
    catalog = read_table(spark, data_dir, "products")
    marts_by_name = {
        "fact_orders": marts.fact_orders(tx, read_stored(spark, dim_path)),
        "dim_product": marts.dim_product(tx, catalog),
        "daily_sales": marts.sales_by_period(tx, "day"),
        "monthly_sales": marts.sales_by_period(tx, "month"),
        "customer_value": marts.customer_value(tx),
        "product_performance": marts.product_performance(tx),
    }
    for name, frame in marts_by_name.items():
        write_version(frame, f"{folder}/gold/{name}")
    counts = None
    for name in GOLD_TABLES:
        path = f"{folder}/gold/{name}"
        count = read_stored(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "rows", F.lit(path).alias("path"))
        counts = count if counts is None else counts.unionByName(count)
    return counts


# DuckDB SQL stating what each job above returns; the tests compare the jobs with it.

_MONEY = money_sum_sql("revenue")

DIM_CUSTOMER_SCD2_SQL = f"WITH {DIM_CUSTOMER_CTE} SELECT * FROM dim"

FACT_ORDERS_SQL = f"""WITH {SILVER_CTE}, {DIM_CUSTOMER_CTE},
inv AS (
  SELECT invoice_id, min(invoice_date) AS invoice_date, min(customer_id) AS customer_id,
         count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units, {_MONEY} AS revenue,
         starts_with(invoice_id, 'C') AS is_refund
  FROM silver GROUP BY invoice_id
)
SELECT inv.*, d.version AS customer_version, d.country AS customer_country
FROM inv LEFT JOIN dim d
  ON regexp_replace(inv.customer_id, '\\.0$', '') = d.customer_id
 AND d.valid_from <= inv.invoice_date AND (d.valid_to IS NULL OR inv.invoice_date < d.valid_to)"""

DIM_PRODUCT_SQL = f"""WITH {SILVER_CTE},
p AS (
  SELECT product_id,
    first(description ORDER BY invoice_date DESC NULLS LAST, description DESC) FILTER (WHERE description IS NOT NULL) AS description,
    first(price ORDER BY invoice_date DESC NULLS LAST, price DESC) FILTER (WHERE price IS NOT NULL) AS price,
    min(invoice_date) FILTER (WHERE quantity > 0) AS first_sold,
    max(invoice_date) FILTER (WHERE quantity > 0) AS last_sold
  FROM silver WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT p.product_id, p.description, p.price, c.category, p.first_sold, p.last_sold
FROM p LEFT JOIN products c ON c.stock_code = p.product_id"""


def _sales_sql(period: str, previous: str) -> str:
    return f"""WITH {SILVER_CTE},
d AS (
  SELECT {period} AS period, count(DISTINCT invoice_id) AS orders,
         CAST(sum(quantity) AS BIGINT) AS units, {_MONEY} AS revenue
  FROM silver WHERE invoice_date IS NOT NULL GROUP BY 1
)
SELECT d.period, d.orders, d.units, d.revenue, p.revenue AS prev_revenue,
       d.revenue - p.revenue AS revenue_change
FROM d LEFT JOIN d p ON p.period = {previous}"""


DAILY_SALES_SQL = _sales_sql(utc_date_sql("invoice_date"), "CAST(d.period - INTERVAL 1 DAY AS DATE)")
MONTHLY_SALES_SQL = _sales_sql(
    f"CAST(date_trunc('month', {utc_date_sql('invoice_date')}) AS DATE)",
    "CAST(d.period - INTERVAL 1 MONTH AS DATE)")

CUSTOMER_VALUE_SQL = f"""WITH {SILVER_CTE}
SELECT customer_id, {_MONEY} AS revenue, count(DISTINCT invoice_id) AS orders,
       count(DISTINCT invoice_id) FILTER (WHERE starts_with(invoice_id, 'C')) AS refund_orders,
       {_MONEY} / count(DISTINCT invoice_id) AS avg_order_value,
       min(invoice_date) AS first_order, max(invoice_date) AS last_order
FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id"""

PRODUCT_PERFORMANCE_SQL = f"""WITH {SILVER_CTE},
p AS (
  SELECT product_id, {_MONEY} AS revenue, CAST(sum(quantity) AS BIGINT) AS units,
         count(DISTINCT customer_id) AS buyers
  FROM silver WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, revenue, units, buyers
FROM p WHERE revenue IS NOT NULL
QUALIFY rank <= 20"""

DEDUPLICATE_SILVER_SQL = f"WITH {SILVER_CTE} SELECT DISTINCT * FROM silver"

# With the key "made-up key".
MASK_CUSTOMER_PII_SQL = """SELECT change_id, customer_id, CAST(NULL AS VARCHAR) AS full_name,
  CASE WHEN email IS NULL THEN NULL ELSE upper(sha256('made-up key' || lower(trim(email)))) END AS email_token,
  CASE WHEN phone IS NULL THEN NULL
       ELSE repeat('*', greatest(length(phone) - length(tail), 0)) || tail END AS phone_masked,
  country, updated_at, extracted_at
FROM (SELECT *, right(regexp_replace(phone, '[^0-9]', '', 'g'), 3) AS tail FROM customer_updates) u"""

CUSTOMER_MASTER_MERGE_SQL = """SELECT change_id, customer_id, full_name, email, phone, country, updated_at, extracted_at
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, change_id DESC) AS rn
      FROM (SELECT DISTINCT * FROM customer_updates) c) r
WHERE rn = 1"""

DIM_CUSTOMER_SCD2_INCREMENTAL_SQL = DIM_CUSTOMER_SCD2_SQL

COHORT_RETENTION_SQL = f"""WITH {SILVER_CTE},
active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', {utc_date_sql('invoice_date')}) AS DATE) AS active_month
  FROM silver WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
),
cohorts AS (SELECT customer_id, min(active_month) AS cohort_month FROM active GROUP BY customer_id),
counts AS (
  SELECT c.cohort_month,
         CAST((year(a.active_month) - year(c.cohort_month)) * 12 + month(a.active_month) - month(c.cohort_month) AS INTEGER) AS months_since,
         count(*) AS customers
  FROM active a JOIN cohorts c USING (customer_id) GROUP BY 1, 2
)
SELECT c.cohort_month, c.months_since, c.customers, s.customers AS cohort_size, c.customers / s.customers AS retention
FROM counts c JOIN counts s ON s.cohort_month = c.cohort_month AND s.months_since = 0"""
