"""Churn feature and label jobs over the order history in silver."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import money_sum
from orderlake.operators import churn as ops
from orderlake.operators.conform import identified_transactions as keep_identified
from orderlake.operators.segments import rfm_segments as segment_customers
from orderlake.plans.common import (
    CUTOFF_CTE,
    LABELLED_CTES,
    RFM_SELECT,
    RUN_TIME,
    SILVER_CTE,
    money_sum_sql,
    silver,
)
from orderlake.sources.landing import read_table


def identified_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows with a customer, the input of every churn job."""
    return keep_identified(silver(spark, data_dir))


def churn_cutoff(spark: SparkSession, data_dir: str, holdout_days: int = ops.HOLDOUT_DAYS,
                 horizon_days: int = ops.HORIZON_DAYS) -> DataFrame:
    """Latest identified order time, churn cutoff and label end."""
    return ops.churn_cutoff(silver(spark, data_dir), holdout_days, horizon_days)


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified rows tagged 'feature', 'label' or 'neither'."""
    return ops.temporal_split(silver(spark, data_dir))


def rfm_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer before the cutoff."""
    return ops.rfm_features(silver(spark, data_dir))


def returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with an order line in the 90 days after the cutoff."""
    return ops.returning_customers(silver(spark, data_dir))


def churn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free RFM features with the observed churn label."""
    return ops.churn_labels(silver(spark, data_dir))


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn counts and rate for the observed labels and for the CRM's stored labels."""
    observed = ops.churn_summary(churn_labels(spark, data_dir), "churned", "observed")
    stored = read_table(spark, data_dir, "crm_scores")
    predicted = ops.churn_summary(stored, "churn_label", "predicted")
    return observed.unionByName(predicted)


def rfm_features_as_of(spark: SparkSession, data_dir: str,
                       as_of: dt.datetime = RUN_TIME) -> DataFrame:
    """RFM features at ``as_of`` for fresh scoring of current customers."""
    return ops.rfm_features_as_of(silver(spark, data_dir), F.lit(as_of))


def rfm_segments(spark: SparkSession, data_dir: str, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    """RFM quintile scores and marketing segment of every customer at ``as_of``."""
    return segment_customers(ops.rfm_features_as_of(silver(spark, data_dir), F.lit(as_of)))


def extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM features plus category diversity and return rate per customer.

    The catalog is joined by exact code. It holds one row per product, so the
    optimizer's size check broadcasts it and the skewed product keys of the
    order lines never meet in one shuffle partition. Categories are gathered as
    a set, which is as small as the catalog's list of them; a second distinct
    count would copy every line."""
    tx = silver(spark, data_dir)
    cutoff = ops.cutoff_of(tx)
    catalog = read_table(spark, data_dir, "products").select(
        F.col("stock_code").alias("product_id"), "category")
    history = keep_identified(tx).where(F.col("invoice_date") < cutoff)
    with_category = history.join(catalog, "product_id", "left")
    per_customer = with_category.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_order"),
        F.count_distinct("invoice_id").alias("frequency"),
        money_sum(F.col("revenue")).alias("monetary"),
        F.size(F.collect_set("category")).cast("bigint").alias("categories"),
        F.count_if(F.col("quantity") < 0).alias("returns"),
        F.count("quantity").alias("lines_with_quantity"),
    )
    return per_customer.select(
        "customer_id",
        F.datediff(F.to_date(cutoff), F.to_date("last_order")).alias("recency_days"),
        "frequency",
        "monetary",
        "categories",
        F.try_divide(F.col("returns").cast("double"), F.col("lines_with_quantity")).alias("return_rate"),
    )


def churn_rate_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate for 30, 60 and 90-day label windows after one cutoff."""
    return ops.churn_rate_by_horizon(silver(spark, data_dir))


# DuckDB SQL stating what each job above returns, over the same tables; the tests compare the jobs with it.

IDENTIFIED_TRANSACTIONS_SQL = f"WITH {SILVER_CTE} SELECT * FROM silver WHERE customer_id IS NOT NULL"

CHURN_CUTOFF_SQL = f"WITH {SILVER_CTE}, {CUTOFF_CTE} SELECT max_invoice_date, cutoff, label_end FROM bounds"

TEMPORAL_SPLIT_SQL = f"""WITH {SILVER_CTE}, {CUTOFF_CTE}
SELECT i.*, CASE WHEN i.invoice_date < b.cutoff THEN 'feature'
                 WHEN i.invoice_date > b.cutoff AND i.invoice_date <= b.label_end THEN 'label'
                 ELSE 'neither' END AS "window"
FROM identified i, bounds b"""

RFM_FEATURES_SQL = f"WITH {SILVER_CTE}, {CUTOFF_CTE} {RFM_SELECT}"

RETURNING_CUSTOMERS_SQL = f"""WITH {SILVER_CTE}, {CUTOFF_CTE}
SELECT DISTINCT i.customer_id FROM identified i, bounds b
WHERE i.invoice_date > b.cutoff AND i.invoice_date <= b.label_end"""

CHURN_LABELS_SQL = f"WITH {LABELLED_CTES} SELECT * FROM labels"

CHURN_SUMMARY_SQL = f"""WITH {LABELLED_CTES}
SELECT 'observed' AS label_source, count(*) AS customers,
       count(*) FILTER (WHERE churned = 1) AS churners,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE churned = 1) / count(*) END AS churn_rate
FROM labels
UNION ALL
SELECT 'predicted', count(*), count(*) FILTER (WHERE churn_label = 1),
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE churn_label = 1) / count(*) END
FROM crm_scores WHERE churn_label IS NOT NULL"""

RFM_FEATURES_AS_OF_SQL = f"""WITH {SILVER_CTE}
SELECT customer_id,
       CAST(date_diff('day', CAST(max(invoice_date) AT TIME ZONE 'UTC' AS DATE), DATE '2024-01-01') AS INTEGER) AS recency_days,
       count(DISTINCT invoice_id) AS frequency,
       {money_sum_sql('revenue')} AS monetary
FROM silver
WHERE customer_id IS NOT NULL AND invoice_date < TIMESTAMPTZ '2024-01-01 00:00:00+00'
GROUP BY customer_id"""

EXTENDED_FEATURES_SQL = f"""WITH {SILVER_CTE}, {CUTOFF_CTE}
SELECT i.customer_id,
       CAST(date_diff('day', CAST(max(i.invoice_date) AT TIME ZONE 'UTC' AS DATE), CAST(any_value(b.cutoff) AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS recency_days,
       count(DISTINCT i.invoice_id) AS frequency,
       {money_sum_sql('i.revenue')} AS monetary,
       count(DISTINCT p.category) AS categories,
       CASE WHEN count(i.quantity) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE i.quantity < 0) / count(i.quantity) END AS return_rate
FROM identified i CROSS JOIN bounds b LEFT JOIN products p ON p.stock_code = i.product_id
WHERE i.invoice_date < b.cutoff
GROUP BY i.customer_id"""

CHURN_RATE_BY_HORIZON_SQL = f"""WITH {SILVER_CTE}, {CUTOFF_CTE},
customers AS (
  SELECT i.customer_id,
         min(i.invoice_date) FILTER (WHERE i.invoice_date > b.cutoff) AS first_return
  FROM identified i, bounds b
  GROUP BY i.customer_id
  HAVING count(*) FILTER (WHERE i.invoice_date < b.cutoff) > 0
),
horizons AS (SELECT * FROM (VALUES (30), (60), (90)) h(horizon_days))
SELECT CAST(h.horizon_days AS INTEGER) AS horizon_days, count(c.customer_id) AS customers,
       count(c.customer_id) FILTER (WHERE c.first_return IS NULL
             OR c.first_return > b.cutoff + INTERVAL (h.horizon_days * 24) HOUR) AS churners,
       CASE WHEN count(c.customer_id) = 0 THEN NULL
            ELSE count(c.customer_id) FILTER (WHERE c.first_return IS NULL
             OR c.first_return > b.cutoff + INTERVAL (h.horizon_days * 24) HOUR) / count(c.customer_id) END AS churn_rate
FROM horizons h CROSS JOIN bounds b LEFT JOIN customers c ON TRUE
GROUP BY h.horizon_days"""
