"""Jobs on what is bought together and what comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import baskets as ops
from orderlake.plans.common import SILVER_CTE, silver
from orderlake.session import run_folder
from orderlake.sources.landing import read_table
from orderlake.sources.tables import read_stored, write_version


def bought_together(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every product the ``k`` products most often bought on the same invoice.

    The pair counts are stored once, since products, pairs and the total are all read from them."""
    pairs = ops.item_pairs(silver(spark, data_dir), read_table(spark, data_dir, "products"))
    return ops.companions(read_stored(spark, write_version(pairs, run_folder(spark, "item_pairs"))), k)


def trace_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refunded line with the purchase it most likely undoes, and the days between."""
    return ops.trace_refunds(silver(spark, data_dir))


# DuckDB SQL stating what each job above returns; the tests compare the jobs with it.

BOUGHT_TOGETHER_SQL = f"""WITH {SILVER_CTE},
items AS (SELECT DISTINCT invoice_id, product_id FROM silver WHERE quantity > 0 AND product_id IN (SELECT stock_code FROM products)),
held AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS baskets
          FROM items a JOIN items b ON a.invoice_id = b.invoice_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT p.product_id, CAST(row_number() OVER (PARTITION BY p.product_id ORDER BY baskets DESC, companion_id) AS INTEGER) AS rank,
       companion_id, baskets, baskets / a.n AS confidence,
       (baskets / a.n) / (b.n / (SELECT count(DISTINCT invoice_id) FROM items)) AS lift
FROM pairs p JOIN held a ON a.product_id = p.product_id JOIN held b ON b.product_id = companion_id
QUALIFY rank <= 5"""

TRACE_REFUNDS_SQL = f"""WITH {SILVER_CTE},
bought AS (SELECT customer_id, product_id, invoice_date, max(invoice_id) AS invoice_id FROM silver
           WHERE quantity > 0 AND invoice_date IS NOT NULL GROUP BY ALL)
SELECT r.invoice_id, r.product_id, r.customer_id, r.invoice_date, r.quantity,
       b.invoice_id AS purchase_invoice_id, b.invoice_date AS purchase_date,
       CAST(date_diff('day', CAST(b.invoice_date AT TIME ZONE 'UTC' AS DATE), CAST(r.invoice_date AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS days_to_return
FROM (SELECT * FROM silver WHERE quantity < 0) r
ASOF LEFT JOIN bought b ON r.customer_id = b.customer_id AND r.product_id = b.product_id AND r.invoice_date >= b.invoice_date"""
