"""Operational reports: batch-versus-live reconciliation, stream lag and landing
freshness."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import MONEY, as_column, money_sum

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def _micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def daily_orders(lines: DataFrame, invoice_col: str, prefix: str) -> DataFrame:
    """Distinct invoices and revenue per UTC order day."""
    return lines.groupBy(F.to_date("invoice_date").alias("order_date")).agg(
        F.count_distinct(invoice_col).alias(f"{prefix}_orders"),
        money_sum(F.col("revenue")).alias(f"{prefix}_revenue"),
    )


def reconcile(live: DataFrame, batch: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Per-day comparison of live and batch order counts and revenue.

    Both inputs carry ``order_date`` plus ``<side>_orders`` and
    ``<side>_revenue``. The batch side is authoritative: ``orders`` and
    ``revenue`` take its values whenever it has the day. Status is 'live_only',
    'batch_only', 'match' (equal orders, revenues both null or within
    ``tolerance``) or 'mismatch'."""
    both = live.withColumn("_live", F.lit(True)).join(
        batch.withColumn("_batch", F.lit(True)), "order_date", "full")
    has_live = F.col("_live").isNotNull()
    has_batch = F.col("_batch").isNotNull()
    revenue_agrees = (
        (F.col("live_revenue").isNull() & F.col("batch_revenue").isNull())
        | (F.abs(F.col("live_revenue").try_cast(MONEY) - F.col("batch_revenue").try_cast(MONEY)) <= F.lit(tolerance).cast(MONEY))
    )
    status = (
        F.when(~has_batch, F.lit("live_only"))
        .when(~has_live, F.lit("batch_only"))
        .when((F.col("live_orders") == F.col("batch_orders")) & F.coalesce(revenue_agrees, F.lit(False)),
              F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select(
        "order_date", "live_orders", "live_revenue", "batch_orders", "batch_revenue",
        F.when(has_batch, F.col("batch_orders")).otherwise(F.col("live_orders")).alias("orders"),
        F.when(has_batch, F.col("batch_revenue")).otherwise(F.col("live_revenue")).alias("revenue"),
        status.alias("status"),
    )


def stream_lag(messages: DataFrame, target_seconds: int = 120) -> DataFrame:
    """Per UTC broker day: messages, those with an order time, those that reached
    the broker more than ``target_seconds`` after the order, the largest lag in
    whole seconds (rounded down) and whether the target was breached."""
    lag = _micros_between(F.col("timestamp"), F.col("invoice_date"))
    per_day = messages.groupBy(F.to_date("timestamp").alias("broker_date")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("invoice_date").alias("measured"),
        F.count_if(lag > F.lit(target_seconds * MICROS_PER_SECOND)).alias("late"),
        F.max(lag).alias("max_lag_micros"),
    )
    return per_day.select(
        "broker_date", "messages", "measured", "late",
        F.floor(F.col("max_lag_micros") / F.lit(MICROS_PER_SECOND)).cast("bigint").alias("max_lag_seconds"),
        (F.col("late") > 0).alias("breach"),
    )


def freshness(arrivals: DataFrame, as_of, deadline_hour: int = 6) -> DataFrame:
    """Arrival lag per run date against a next-day deadline.

    ``arrivals`` has ``run_date`` and ``file_modified_at``. One row per calendar
    date from the earliest run date through the last date whose deadline lies
    before ``as_of``; a date whose files never came reads null and is a breach.
    The calendar is generated from the date range, so it grows with the number of
    days, not with the data."""
    as_of_col = as_column(as_of)
    per_date = arrivals.groupBy("run_date").agg(F.max("file_modified_at").alias("arrived_at"))
    # The last date d whose deadline, d + 1 day + deadline_hour, is before as_of.
    latest_start = as_of_col - F.make_dt_interval(F.lit(1), F.lit(deadline_hour))
    last_date = F.when(F.to_timestamp(F.to_date(latest_start)) < latest_start, F.to_date(latest_start)) \
        .otherwise(F.date_sub(F.to_date(latest_start), 1))
    calendar = per_date.agg(F.min("run_date").alias("first")).select(
        F.explode(F.when(F.col("first") <= last_date, F.sequence(F.col("first"), last_date, F.make_interval(days=F.lit(1))))).alias("run_date"))
    next_midnight = F.to_timestamp(F.date_add("run_date", 1))
    lag = _micros_between(F.col("arrived_at"), next_midnight)
    return calendar.join(per_date, "run_date", "left").select(
        "run_date", "arrived_at",
        F.floor(lag / F.lit(MICROS_PER_MINUTE)).cast("bigint").alias("lag_minutes"),
        (F.col("arrived_at").isNull() | (F.col("arrived_at") > next_midnight + F.make_dt_interval(F.lit(0), F.lit(deadline_hour)))).alias("breach"),
    )


