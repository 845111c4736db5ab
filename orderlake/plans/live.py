"""Streaming jobs over the captured order topic and the request log.

Each job starts its query with an available-now trigger (process everything
present, then stop), waits for it and returns what the sink committed. In
production the same start functions run with a processing-time trigger against
the live topic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.ml.model import load_model
from orderlake.ml.serving import score_requests
from orderlake.plans.churn_model import train
from orderlake.plans.common import PARSED_MESSAGES_CTE, RUN_TIME
from orderlake.session import run_folder, use_utc
from orderlake.sources.landing import read_table
from orderlake.streaming.live import (
    live_daily_totals,
    live_order_totals,
    live_silver_rows,
    start_live_daily_metrics,
    start_live_order_metrics,
    start_stream_to_silver,
)
from orderlake.streaming.requests import start_request_scoring
from orderlake.streaming.scores import order_lines, read_live_scores, start_live_scores
from orderlake.streaming.sinks import read_appended, read_current_result
from orderlake.streaming.sources import stream_table

# The order topic holds every order from this time on.
LIVE_SINCE = dt.datetime(2023, 3, 1, tzinfo=dt.timezone.utc)


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    schema = read_table(spark, data_dir, "order_messages").schema
    return stream_table(spark, data_dir, "order_messages", schema)


def live_order_metrics(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stream every order message from the start and keep the all-time totals
    of orders, revenue and units in a one-row gold table."""
    folder = folder or run_folder(spark, "live_order_metrics")
    messages = _messages(spark, data_dir)
    query = start_live_order_metrics(messages, f"{folder}/gold",
                                     f"{folder}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_current_result(spark, f"{folder}/gold", live_order_totals(messages).schema)


def live_daily_metrics(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Live order count and revenue per order day, late messages dropped by the
    10-minute watermark once their day is closed."""
    folder = folder or run_folder(spark, "live_daily_metrics")
    messages = _messages(spark, data_dir)
    query = start_live_daily_metrics(messages, f"{folder}/daily",
                                     f"{folder}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_current_result(spark, f"{folder}/daily", live_daily_totals(messages).schema)


def stream_to_silver(spark: SparkSession, data_dir: str, ingested_at: dt.datetime = RUN_TIME,
                     folder: str | None = None) -> DataFrame:
    """Append conformed live order lines to silver, each batch exactly once."""
    folder = folder or run_folder(spark, "live_silver")
    messages = _messages(spark, data_dir)
    query = start_stream_to_silver(messages, f"{folder}/silver",
                                   f"{folder}/checkpoint", ingested_at, available_now=True)
    query.awaitTermination()
    return read_appended(spark, f"{folder}/silver", live_silver_rows(messages).schema)


def score_requests_stream(spark: SparkSession, data_dir: str, model_path: str | None = None,
                          folder: str | None = None) -> DataFrame:
    """Answer the request log as a stream with the saved churn model (trained
    first when no model is given); each request is answered once."""
    use_utc(spark)
    folder = folder or run_folder(spark, "request_answers")
    if model_path is None:
        model_path = train(spark, data_dir, f"{folder}/training").model_path
    model = load_model(spark, model_path)
    schema = read_table(spark, data_dir, "predict_requests").schema
    requests = stream_table(spark, data_dir, "predict_requests", schema)
    query = start_request_scoring(model, requests, f"{folder}/answers", f"{folder}/checkpoint",
                                  available_now=True)
    query.awaitTermination()
    return read_appended(spark, f"{folder}/answers", score_requests(model, requests).schema)


def live_churn_scores(spark: SparkSession, data_dir: str, model_path: str | None = None, folder: str | None = None,
                      live_since: dt.datetime = LIVE_SINCE, as_of: dt.datetime = RUN_TIME, scored_at: dt.datetime = RUN_TIME) -> DataFrame:
    """Update the churn scores of every customer who orders, as the orders stream in, and return the CRM table.

    The landing lines supply the orders from before ``live_since``. The saved churn model is trained first when none is given."""
    use_utc(spark)
    folder = folder or run_folder(spark, "live_churn_scores")
    if model_path is None:
        model_path = train(spark, data_dir, f"{folder}/training").model_path
    model = load_model(spark, model_path)
    landing = stream_table(spark, data_dir, "landing_lines", read_table(spark, data_dir, "landing_lines").schema)
    crm = read_table(spark, data_dir, "crm_scores")
    lines = order_lines(landing, _messages(spark, data_dir), live_since, as_of)
    query = start_live_scores(model, lines, crm, f"{folder}/scores", f"{folder}/checkpoint", as_of, scored_at, available_now=True)
    query.awaitTermination()
    return read_live_scores(crm, f"{folder}/scores")


# DuckDB SQL stating what each job above returns; the tests compare the jobs with it.

STREAM_TO_SILVER_SQL = f"""WITH {PARSED_MESSAGES_CTE}
SELECT Invoice AS invoice_id, StockCode AS product_id, Description AS description, Quantity AS quantity,
       invoice_date, Price AS price, "Customer ID" AS customer_id, Country AS country,
       TIMESTAMPTZ '2024-01-01 00:00:00+00' AS ingested_at, revenue
FROM messages WHERE Invoice IS NOT NULL"""
