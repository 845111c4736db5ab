"""Published tables: what dashboards read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.functions import MONEY
from orderlake.plans.common import SILVER_CTE, money_sum_sql, silver
from orderlake.session import run_folder, use_utc
from orderlake.sources.catalog import open_catalog, publish_table, publish_view

# Monthly sales per country. Amounts are summed as decimals, so their order doesn't matter; those too large for that as doubles.
SALES_BY_COUNTRY = rf"""
WITH lines AS (
  SELECT CAST(trunc(to_date(invoice_date), 'month') AS DATE) AS period,
         upper(regexp_replace(country, r'(?U)^\s+|\s+\z', '')) AS country,
         invoice_id, quantity, try_cast(revenue AS {MONEY}) AS exact, revenue
  FROM retail_transactions WHERE invoice_date IS NOT NULL),
totals AS (
  SELECT period, country, count(DISTINCT invoice_id) AS orders, sum(quantity) AS units,
         CAST(sum(exact) AS DOUBLE) AS total, sum(revenue) FILTER (WHERE exact IS NULL) AS too_large
  FROM lines GROUP BY period, country)
SELECT period, country, orders, units, coalesce(total + too_large, total, too_large) AS revenue FROM totals"""


def publish_sales_tables(spark: SparkSession, data_dir: str, catalog: str | None = None) -> DataFrame:
    """Publish silver as the table ``retail_transactions`` and monthly sales per country as the
    view ``sales_by_country`` over it, then read the view by name in a later session.

    Countries are compared without case and outer white space; lines without a country form a row of their own,
    undated lines are left out. A rerun replaces the table's rows."""
    catalog = catalog or run_folder(spark, "catalog")
    publish_table(silver(spark, data_dir), catalog, "retail_transactions")
    publish_view(spark, catalog, "sales_by_country", SALES_BY_COUNTRY)
    later = spark.newSession()
    use_utc(later)
    open_catalog(later, catalog)
    return later.table("sales_by_country")


# DuckDB SQL stating what the view returns; the tests compare the job with it.
SALES_BY_COUNTRY_SQL = f"""WITH {SILVER_CTE}
SELECT CAST(date_trunc('month', invoice_date AT TIME ZONE 'UTC') AS DATE) AS period, upper(trim(country)) AS country,
       count(DISTINCT invoice_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units, {money_sum_sql("revenue")} AS revenue
FROM silver WHERE invoice_date IS NOT NULL GROUP BY ALL"""
