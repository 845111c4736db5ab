"""Live order streams: all-time totals, daily metrics and the silver feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions import as_column, money_sum
from orderlake.schemas import SILVER_COLUMNS
from orderlake.sources.messages import parse_order_messages
from orderlake.streaming.sinks import appending_writer, current_result_writer

WATERMARK = "10 minutes"
TRIGGER_SECONDS = 10


def start_writing(frame: DataFrame, mode: str, writer, checkpoint: str, available_now: bool,
                  trigger_seconds: int = TRIGGER_SECONDS) -> StreamingQuery:
    stream = (frame.writeStream.outputMode(mode).foreachBatch(writer)
              .option("checkpointLocation", checkpoint))
    if available_now:
        stream = stream.trigger(availableNow=True)
    else:
        stream = stream.trigger(processingTime=f"{trigger_seconds} seconds")
    return stream.start()


def live_order_totals(messages: DataFrame) -> DataFrame:
    """All-time order totals over a message stream (or table).

    Distinct invoices use HyperLogLog++ at 5% relative error, the only distinct
    count a streaming aggregate can keep in state. The 10-minute watermark is
    declared on the order time, but with no time key in the grouping and
    complete output it drops nothing: late, undated and redelivered messages
    all count, the last ones twice."""
    typed = parse_order_messages(messages).withWatermark("invoice_date", WATERMARK)
    return typed.agg(
        F.approx_count_distinct("Invoice", 0.05).cast("bigint").alias("total_orders"),
        money_sum(F.col("revenue")).alias("total_revenue"),
        F.sum("Quantity").cast("bigint").alias("total_items_sold"),
    )


def write_snapshot_stream(aggregate: DataFrame, target: str, checkpoint: str, available_now: bool = False,
                          trigger_seconds: int = TRIGGER_SECONDS) -> StreamingQuery:
    """Keep the complete result of a streaming aggregate at ``target``: every
    trigger replaces it (read it with
    :func:`orderlake.streaming.sinks.read_current_result`), and the checkpoint
    lets a restart resume without recounting."""
    return start_writing(aggregate, "complete", current_result_writer(target), checkpoint, available_now, trigger_seconds)


def start_live_order_metrics(messages: DataFrame, gold_path: str, checkpoint: str,
                             available_now: bool = False) -> StreamingQuery:
    """Keep the one-row gold table of live totals, replaced every trigger."""
    return write_snapshot_stream(live_order_totals(messages), gold_path, checkpoint, available_now)


def live_daily_totals(messages: DataFrame) -> DataFrame:
    """Per event day: live order count and revenue. Here the 10-minute watermark
    does drop messages whose day has already been closed by later ones."""
    typed = parse_order_messages(messages).withWatermark("invoice_date", WATERMARK)
    per_day = typed.groupBy(F.window("invoice_date", "1 day").alias("day")).agg(
        F.approx_count_distinct("Invoice", 0.05).cast("bigint").alias("live_order_count"),
        money_sum(F.col("revenue")).alias("live_revenue_today"),
    )
    return per_day.select(F.to_date(F.col("day.start")).alias("order_date"), "live_order_count",
                          "live_revenue_today")


def start_live_daily_metrics(messages: DataFrame, path: str, checkpoint: str,
                             available_now: bool = False) -> StreamingQuery:
    """Update-mode daily metrics: a table of one row per order date."""
    return start_writing(live_daily_totals(messages), "update", current_result_writer(path, ["order_date"]), checkpoint, available_now)


def live_silver_rows(messages: DataFrame, ingested_at=None) -> DataFrame:
    """Silver rows from order messages: one per message with an invoice,
    redeliveries included, account number text kept as sent."""
    parsed = parse_order_messages(messages).where(F.col("Invoice").isNotNull())
    stamp = F.current_timestamp() if ingested_at is None else as_column(ingested_at)
    return parsed.select(
        F.col("Invoice").alias("invoice_id"),
        F.col("StockCode").alias("product_id"),
        F.col("Description").alias("description"),
        F.col("Quantity").alias("quantity"),
        "invoice_date",
        F.col("Price").alias("price"),
        F.col("`Customer ID`").alias("customer_id"),
        F.col("Country").alias("country"),
        stamp.cast("timestamp").alias("ingested_at"),
        "revenue",
    ).select(*SILVER_COLUMNS)


def start_stream_to_silver(messages: DataFrame, silver_path: str, checkpoint: str,
                           ingested_at: dt.datetime | None = None,
                           available_now: bool = False) -> StreamingQuery:
    """Append live silver rows, each micro-batch written exactly once."""
    rows = live_silver_rows(messages, ingested_at)
    return start_writing(rows, "append", appending_writer(silver_path), checkpoint, available_now)
