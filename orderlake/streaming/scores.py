"""Churn scores that follow the live order stream."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions import money_parts, money_total
from orderlake.ml.model import score_customers
from orderlake.operators.conform import conform_transactions
from orderlake.schemas import CRM_COLUMNS
from orderlake.sources.tables import upsert
from orderlake.streaming.live import live_silver_rows, start_writing
from orderlake.streaming.sinks import current_result_writer, read_current_result

# A customer's invoices are counted in so many parts, so that a very large account is no single group.
PARTS = 64


def order_lines(landing: DataFrame, messages: DataFrame, live_since: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Identified order lines before ``as_of``: from the landing lines up to ``live_since``, from the live messages after.
    Both may be streams. Every delivery of a message counts."""
    columns = ["customer_id", "invoice_id", "invoice_date", "revenue"]
    history = conform_transactions(landing).where(F.col("invoice_date") < F.lit(live_since)).select(*columns, F.lit(False).alias("live"))
    live = live_silver_rows(messages).where(F.col("invoice_date") >= F.lit(live_since)).select(*columns, F.lit(True).alias("live"))
    return history.unionByName(live).where(F.col("customer_id").isNotNull() & (F.col("invoice_date") < F.lit(as_of)))


def customer_parts(lines: DataFrame) -> DataFrame:
    """What the features of a customer are made of, for each part of the invoices; no order of arrival changes it."""
    exact, large = money_parts(F.col("revenue"))
    part = F.pmod(F.xxhash64("invoice_id"), F.lit(PARTS)).cast("int").alias("part")
    return lines.groupBy("customer_id", part).agg(
        F.max("invoice_date").alias("last_order"), F.size(F.collect_set("invoice_id")).alias("orders"),
        F.sum(exact).alias("exact"), F.sum(large).alias("large"), F.max("live").alias("live"))


def live_features(parts: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recency, frequency and monetary value of every customer with a live order."""
    totals = parts.groupBy("customer_id").agg(
        F.max("last_order").alias("last_order"), F.sum("orders").alias("frequency"),
        money_total(F.sum("exact"), F.sum("large")).alias("monetary"), F.max("live").alias("live"))
    recency = F.datediff(F.to_date(F.lit(as_of)), F.to_date("last_order"))
    return totals.where("live").select("customer_id", recency.alias("recency_days"), "frequency", "monetary")


def start_live_scores(model: PipelineModel, lines: DataFrame, crm: DataFrame, path: str, checkpoint: str,
                      as_of: dt.datetime, scored_at: dt.datetime, available_now: bool = False) -> StreamingQuery:
    """Keep the CRM table at ``path`` up to date with ``lines``, a stream of :func:`order_lines`.

    The table starts as ``crm``. Each trigger rescores the customers whose orders it changed and merges
    them in. Totals live in the stream's state and in a table beside the scores; both
    follow the checkpoint, so a restart counts no order twice."""
    keep_parts = current_result_writer(f"{path}/customer_parts", ["customer_id", "part"])
    keep_scores = current_result_writer(f"{path}/crm_scores", ["customer_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        # Read twice below; without this the state would be updated for each.
        batch.persist()
        try:
            keep_parts(batch, batch_id)
            parts = read_current_result(batch.sparkSession, f"{path}/customer_parts", batch.schema)
            changed = parts.join(batch.select("customer_id").distinct(), "customer_id", "left_semi")
            scores = score_customers(model, live_features(changed, as_of), F.lit(scored_at))
            scores = scores.select(*[F.col(name).cast(crm.schema[name].dataType) for name in CRM_COLUMNS])
            keep_scores(scores if batch_id else upsert(crm.select(*CRM_COLUMNS), scores, ["customer_id"], check=False), batch_id)
        finally:
            batch.unpersist()
    return start_writing(customer_parts(lines), "update", write, checkpoint, available_now)


def read_live_scores(crm: DataFrame, path: str) -> DataFrame:
    """The CRM table as the last complete trigger of :func:`start_live_scores` left it."""
    return read_current_result(crm.sparkSession, f"{path}/crm_scores", crm.select(*CRM_COLUMNS).schema)
