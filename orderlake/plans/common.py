"""Defaults and inputs shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.conform import conform_transactions
from orderlake.session import use_utc
from orderlake.sources.landing import read_landing

# Stamp used for load, score and as-of times when the caller gives none. A fixed
# stamp makes a rerun of a job reproduce its output row for row; it is the first
# nightly run after the order history ends.
RUN_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def silver(spark: SparkSession, data_dir: str, ingested_at=RUN_TIME) -> DataFrame:
    """Silver as conformed from every landing line."""
    use_utc(spark)
    return conform_transactions(read_landing(spark, data_dir), ingested_at)


def silver_cte_sql(source: str = "landing_lines", extra: str = "", name: str = "silver") -> str:
    """The silver table written for DuckDB over ``source``, carrying ``extra``
    source columns after the silver ones; used by the expected-result SQL of the jobs."""
    quantity = "CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END"
    price = r"CASE WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(price AS DOUBLE) END"
    extra = f", {extra}" if extra else ""
    return f"""
{name} AS (
  SELECT
    invoice AS invoice_id,
    stock_code AS product_id,
    description,
    {quantity} AS quantity,
    CASE WHEN regexp_full_match(invoice_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END AS invoice_date,
    {price} AS price,
    customer_id,
    country,
    TIMESTAMPTZ '2024-01-01 00:00:00+00' AS ingested_at,
    ({quantity}) * ({price}) AS revenue{extra}
  FROM {source}
  WHERE invoice IS NOT NULL
)"""


SILVER_CTE = silver_cte_sql()

# DuckDB: the run date a landing file is named after.
RUN_DATE_SQL = r"CAST(strptime(regexp_extract(source_file, 'lines_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE)"

CUTOFF_CTE = r"""
identified AS (SELECT * FROM silver WHERE customer_id IS NOT NULL),
bounds AS (
  SELECT max(invoice_date) AS max_invoice_date,
         max(invoice_date) - INTERVAL (180 * 24) HOUR AS cutoff,
         max(invoice_date) - INTERVAL (180 * 24) HOUR + INTERVAL (90 * 24) HOUR AS label_end
  FROM identified
)"""


def money_sum_sql(expr: str) -> str:
    """DuckDB form of the order-independent money sum."""
    return f"CAST(SUM(TRY_CAST({expr} AS DECIMAL(28,8))) AS DOUBLE)"


# Per-customer RFM over feature rows, and the churn label joined to it.
RFM_SELECT = r"""
SELECT i.customer_id,
       CAST(date_diff('day', CAST(max(i.invoice_date) AT TIME ZONE 'UTC' AS DATE), CAST(any_value(b.cutoff) AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS recency_days,
       count(DISTINCT i.invoice_id) AS frequency,
       CAST(SUM(TRY_CAST(i.revenue AS DECIMAL(28,8))) AS DOUBLE) AS monetary
FROM identified i, bounds b
WHERE i.invoice_date < b.cutoff
GROUP BY i.customer_id"""

LABELS_CTE = f"""
rfm AS ({RFM_SELECT}),
returned AS (SELECT DISTINCT i.customer_id FROM identified i, bounds b
             WHERE i.invoice_date > b.cutoff AND i.invoice_date <= b.label_end),
labels AS (SELECT rfm.*, CASE WHEN returned.customer_id IS NULL THEN 1 ELSE 0 END AS churned
           FROM rfm LEFT JOIN returned ON rfm.customer_id = returned.customer_id)"""

# Silver, cutoff and labelled customers, ready for a final SELECT.
LABELLED_CTES = f"{SILVER_CTE}, {CUTOFF_CTE}, {LABELS_CTE}"

# Order messages decoded the way the stream decodes them: a mistyped field reads
# null, a value that is not a JSON object reads all null.
PARSED_MESSAGES_CTE = r"""
msg AS (
  SELECT *, CASE WHEN coalesce(json_valid(value), false) THEN value END AS checked FROM order_messages
),
doc AS (
  SELECT *, CASE WHEN json_type(checked) = 'OBJECT' THEN checked END AS d FROM msg
),
parsed AS (
  SELECT topic, "partition", "offset", "timestamp", timestampType,
    json_extract_string(d, '$.Invoice') AS Invoice,
    json_extract_string(d, '$.StockCode') AS StockCode,
    json_extract_string(d, '$.Description') AS Description,
    CASE WHEN json_type(d, '$.Quantity') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(d, '$.Quantity') AS INTEGER) END AS Quantity,
    json_extract_string(d, '$.InvoiceDate') AS InvoiceDate,
    CASE WHEN json_type(d, '$.Price') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(d, '$.Price') AS DOUBLE) END AS Price,
    json_extract_string(d, '$."Customer ID"') AS "Customer ID",
    json_extract_string(d, '$.Country') AS Country,
    json_extract_string(d, '$.Channel') AS Channel
  FROM doc
),
messages AS (
  SELECT *,
    CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' END AS invoice_date,
    Quantity * Price AS revenue
  FROM parsed
)"""

# The type-2 customer dimension built from the change feed.
DIM_CUSTOMER_CTE = r"""
changes AS (SELECT DISTINCT * FROM customer_updates WHERE country IS NOT NULL),
seq AS (
  SELECT customer_id, change_id, updated_at, trim(country) AS country, lower(trim(country)) AS norm,
         lag(lower(trim(country))) OVER (PARTITION BY customer_id ORDER BY updated_at, change_id) AS prev
  FROM changes
),
opening AS (SELECT * FROM seq WHERE prev IS NULL OR prev <> norm),
dim AS (
  SELECT customer_id, CAST(row_number() OVER w AS INTEGER) AS version, country,
         updated_at AS valid_from, lead(updated_at) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
  FROM opening
  WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at, change_id)
)"""


def utc_date_sql(expr: str) -> str:
    """DuckDB: the UTC calendar date of a timestamp with time zone."""
    return f"CAST(({expr}) AT TIME ZONE 'UTC' AS DATE)"
