"""Monitoring jobs: live-versus-batch reconciliation, stream lag, landing
freshness, and batch totals over the captured order topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import monitoring
from orderlake.operators.marts import order_totals
from orderlake.plans.common import (
    PARSED_MESSAGES_CTE,
    RUN_TIME,
    SILVER_CTE,
    money_sum_sql,
    silver,
    utc_date_sql,
)
from orderlake.session import run_folder, use_utc
from orderlake.sources.landing import read_landing, read_table, with_run_date
from orderlake.sources.messages import encode_order_messages
from orderlake.sources.messages import parse_order_messages as decode_messages
from orderlake.sources.messages import publish_order_messages as publish

# Live orders are published from this date on; earlier days have no live side.
LIVE_START = dt.date(2023, 3, 1)


def parse_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every captured order message decoded as the live stream decodes it: broker
    metadata, the nine message fields, the parsed order time and revenue."""
    use_utc(spark)
    return decode_messages(read_table(spark, data_dir, "order_messages"))


def order_totals_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live order totals over all captured messages with an exact invoice count."""
    return order_totals(parse_order_messages(spark, data_dir), "Invoice", "Quantity", exact=True)


def reconcile_live_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily live counts and revenue from the topic against batch values from silver."""
    since = F.to_date("invoice_date") >= F.lit(LIVE_START)
    live_lines = parse_order_messages(spark, data_dir).where(
        F.col("Invoice").isNotNull() & F.col("invoice_date").isNotNull() & since)
    batch_lines = silver(spark, data_dir).where(since)
    return monitoring.reconcile(
        monitoring.daily_orders(live_lines, "Invoice", "live"),
        monitoring.daily_orders(batch_lines, "invoice_id", "batch"),
    )


def stream_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per broker day that arrived more than two minutes after the order."""
    return monitoring.stream_lag(parse_order_messages(spark, data_dir))


def freshness_report(spark: SparkSession, data_dir: str, as_of: dt.datetime = RUN_TIME) -> DataFrame:
    """Arrival lag of each run date's landing files against the 6 am next-day target."""
    use_utc(spark)
    arrivals = with_run_date(read_landing(spark, data_dir)).select("run_date", "file_modified_at")
    return monitoring.freshness(arrivals, F.lit(as_of))


def publish_order_messages(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Encode every landing line as a JSON order message, write the messages as a
    folder of text lines (one message per line) and return them as written."""
    use_utc(spark)
    target = target or run_folder(spark, "live_orders")
    publish(encode_order_messages(read_landing(spark, data_dir)), target)
    return spark.read.text(target)


# DuckDB SQL stating what each job above returns; the tests compare the jobs with it.

PARSED_MESSAGES_SQL = f"WITH {PARSED_MESSAGES_CTE} SELECT * FROM messages"

ORDER_TOTALS_EXACT_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT count(DISTINCT Invoice) AS total_orders, {money_sum_sql('revenue')} AS total_revenue,
       CAST(sum(Quantity) AS BIGINT) AS total_items_sold
FROM messages"""

RECONCILE_LIVE_BATCH_SQL = f"""WITH {SILVER_CTE}, {PARSED_MESSAGES_CTE},
live AS (
  SELECT {utc_date_sql('invoice_date')} AS order_date, count(DISTINCT Invoice) AS live_orders,
         {money_sum_sql('revenue')} AS live_revenue
  FROM messages
  WHERE Invoice IS NOT NULL AND invoice_date IS NOT NULL AND {utc_date_sql('invoice_date')} >= DATE '2023-03-01'
  GROUP BY 1
),
batch AS (
  SELECT {utc_date_sql('invoice_date')} AS order_date, count(DISTINCT invoice_id) AS batch_orders,
         {money_sum_sql('revenue')} AS batch_revenue
  FROM silver WHERE {utc_date_sql('invoice_date')} >= DATE '2023-03-01'
  GROUP BY 1
)
SELECT coalesce(l.order_date, b.order_date) AS order_date, l.live_orders, l.live_revenue,
       b.batch_orders, b.batch_revenue,
       CASE WHEN b.order_date IS NOT NULL THEN b.batch_orders ELSE l.live_orders END AS orders,
       CASE WHEN b.order_date IS NOT NULL THEN b.batch_revenue ELSE l.live_revenue END AS revenue,
       CASE WHEN b.order_date IS NULL THEN 'live_only'
            WHEN l.order_date IS NULL THEN 'batch_only'
            WHEN l.live_orders = b.batch_orders
                 AND ((l.live_revenue IS NULL AND b.batch_revenue IS NULL)
                      OR coalesce(abs(l.live_revenue - b.batch_revenue) <= 0.01, false)) THEN 'match'
            ELSE 'mismatch' END AS status
FROM live l FULL OUTER JOIN batch b ON l.order_date = b.order_date"""

STREAM_LAG_REPORT_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT {utc_date_sql('"timestamp"')} AS broker_date, count(*) AS messages, count(invoice_date) AS measured,
       count(*) FILTER (WHERE epoch_us("timestamp") - epoch_us(invoice_date) > 120000000) AS late,
       CAST(floor(max(epoch_us("timestamp") - epoch_us(invoice_date)) / 1000000) AS BIGINT) AS max_lag_seconds,
       count(*) FILTER (WHERE epoch_us("timestamp") - epoch_us(invoice_date) > 120000000) > 0 AS breach
FROM messages GROUP BY 1"""

FRESHNESS_REPORT_SQL = r"""WITH f AS (
  SELECT CAST(strptime(regexp_extract(source_file, 'lines_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE) AS run_date,
         max(file_modified_at) AS arrived_at
  FROM landing_lines GROUP BY 1
),
cal AS (
  SELECT CAST(unnest(generate_series(CAST((SELECT min(run_date) FROM f) AS TIMESTAMP),
                                     TIMESTAMP '2023-12-30 00:00:00', INTERVAL 1 DAY)) AS DATE) AS run_date
),
j AS (
  SELECT cal.run_date, f.arrived_at, CAST(cal.run_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS next_midnight
  FROM cal LEFT JOIN f ON f.run_date = cal.run_date
)
SELECT run_date, arrived_at,
       CAST(floor((epoch_us(arrived_at) - epoch_us(next_midnight)) / 60000000) AS BIGINT) AS lag_minutes,
       arrived_at IS NULL OR arrived_at > next_midnight + INTERVAL 6 HOUR AS breach
FROM j"""

PUBLISH_ORDER_MESSAGES_SQL = r"""SELECT '{' || concat_ws(', ',
  '"Invoice": ' || coalesce(to_json(invoice), 'null'),
  '"StockCode": ' || coalesce(to_json(stock_code), 'null'),
  '"Description": ' || coalesce(to_json(description), 'null'),
  '"Quantity": ' || coalesce(CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') AND TRY_CAST(quantity AS BIGINT) IS NOT NULL
       THEN CAST(CAST(quantity AS BIGINT) AS VARCHAR) WHEN regexp_full_match(quantity, '[+-]?[0-9]+(\.[0-9]+)?')
       THEN CAST(CAST(quantity AS DOUBLE) AS VARCHAR) END, to_json(quantity), 'null'),
  '"InvoiceDate": ' || coalesce(to_json(invoice_date), 'null'),
  '"Price": ' || coalesce(CASE WHEN regexp_full_match(price, '[+-]?[0-9]+') AND TRY_CAST(price AS BIGINT) IS NOT NULL
       THEN CAST(CAST(price AS BIGINT) AS VARCHAR) WHEN regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?')
       THEN CAST(CAST(price AS DOUBLE) AS VARCHAR) END, to_json(price), 'null'),
  '"Customer ID": ' || coalesce(CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+') AND TRY_CAST(customer_id AS BIGINT) IS NOT NULL
       THEN CAST(CAST(customer_id AS BIGINT) AS VARCHAR) WHEN regexp_full_match(customer_id, '[+-]?[0-9]+(\.[0-9]+)?')
       THEN CAST(CAST(customer_id AS DOUBLE) AS VARCHAR) END, to_json(customer_id), 'null'),
  '"Country": ' || coalesce(to_json(country), 'null')) || '}' AS value
FROM landing_lines"""
