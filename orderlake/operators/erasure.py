"""Removing requested customers from tables. ``requests`` holds each plain account number once, as ``account``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import plain_customer_id


def _requested() -> Column:
    return plain_customer_id(F.col("customer_id")) == F.col("account")


def rows_of_requested(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """The rows of requested customers, with or without ``.0`` behind their number."""
    return rows.join(requests, _requested(), "left_semi")


def without_requested(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """All other rows, those without a customer included."""
    return rows.join(requests, _requested(), "left_anti")


def anonymous_if_requested(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Every row, without its customer where that one is requested."""
    kept = F.when(F.col("account").isNull(), F.col("customer_id")).alias("customer_id")
    return rows.join(requests, _requested(), "left").select(*[kept if name == "customer_id" else rows[name] for name in rows.columns])
