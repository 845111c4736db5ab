"""Daily sales as each landing drop changes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import money_parts, money_total


def invoice_sales(silver: DataFrame) -> DataFrame:
    """The revenue that each drop (``run_date``) brings for an invoice on an order day, as sums that add up exactly.
    Lines without an order time belong to no day."""
    exact, large = money_parts(F.col("revenue"))
    return (silver.where(F.col("invoice_date").isNotNull())
            .groupBy(F.to_date("invoice_date").alias("order_date"), "run_date", "invoice_id")
            .agg(F.sum(exact).alias("exact"), F.sum(large).alias("large")))


def restatements(sales: DataFrame) -> DataFrame:
    """One row per drop and order day it touches: orders and revenue of the day before and after the drop.

    ``sales`` comes from :func:`invoice_sales`. An invoice counts in the first drop that has it for the day.
    No window holds more rows than there are run dates."""
    of_invoice = Window.partitionBy("order_date", "invoice_id")
    drops = (sales.withColumn("is_new", F.col("run_date") == F.min("run_date").over(of_invoice))
             .groupBy("order_date", "run_date")
             .agg(F.count_if("is_new").alias("new"), F.sum("exact").alias("exact"), F.sum("large").alias("large")))
    by_drop = Window.partitionBy("order_date").orderBy("run_date")
    so_far = by_drop.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = drops.select(
        "run_date", "order_date", F.sum("new").over(so_far).alias("orders_after"),
        money_total(F.sum("exact").over(so_far), F.sum("large").over(so_far)).alias("revenue_after"))
    return after.select(
        "run_date", "order_date",
        F.lag("orders_after").over(by_drop).alias("orders_before"), F.lag("revenue_after").over(by_drop).alias("revenue_before"),
        "orders_after", "revenue_after")
