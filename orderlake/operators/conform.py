"""Landing lines to typed silver transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import (
    as_column,
    decimal_from_text,
    int32_from_text,
    order_time_from_text,
)
from orderlake.schemas import SILVER_COLUMNS, SILVER_SOURCE_KEY


def conform_transactions(landing: DataFrame, ingested_at=None,
                         keep: list[str] | None = None) -> DataFrame:
    """Typed silver rows from raw landing lines.

    Lines without an invoice are dropped. Quantity is read as a 32-bit integer and
    price as a decimal number; text that does not fit gives null instead of failing
    the run. The order time is read with the source layout in UTC; other layouts
    give null. Revenue is quantity times price, unrounded and signed. Refunds, zero
    and negative prices, guest lines, undated lines and repeated lines all stay, so
    silver is a faithful typed copy of what was delivered.

    ``ingested_at`` stamps every row with one load time (default: query start).
    ``keep`` names landing columns to carry along after the silver columns.
    """
    stamp = F.current_timestamp() if ingested_at is None else as_column(ingested_at)
    quantity = int32_from_text(F.col("quantity"))
    price = decimal_from_text(F.col("price"))
    columns: list[Column] = [
        F.col("invoice").alias("invoice_id"),
        F.col("stock_code").alias("product_id"),
        F.col("description"),
        quantity.alias("quantity"),
        order_time_from_text(F.col("invoice_date")).alias("invoice_date"),
        price.alias("price"),
        F.col("customer_id"),
        F.col("country"),
        stamp.cast("timestamp").alias("ingested_at"),
        (quantity * price).alias("revenue"),
    ]
    columns += [F.col(name) for name in keep or []]
    return landing.where(F.col("invoice").isNotNull()).select(*columns)


def identified_transactions(silver: DataFrame) -> DataFrame:
    """Silver rows that carry a customer; ids are opaque text, so blanks count."""
    return silver.where(F.col("customer_id").isNotNull())


def deduplicate_silver(silver: DataFrame) -> DataFrame:
    """One silver row per distinct combination of the eight source fields.

    Null-safe and exact. The load stamp and revenue follow from the key within one
    load, so any copy may be kept. Rows are dealt out by key first: a well compressed
    file holds far more distinct lines than one task should keep in memory."""
    # Price is left out, as grouping treats 0.0 and -0.0 as equal and would deal the rows out again.
    dealt = silver.repartition(*(name for name in SILVER_SOURCE_KEY if name != "price"))
    return dealt.dropDuplicates(SILVER_SOURCE_KEY).select(*SILVER_COLUMNS)
