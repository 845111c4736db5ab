"""One record per customer from sources that write customer numbers differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import money_sum, plain_customer_id


def customer_profile(changes: DataFrame, silver: DataFrame, scores: DataFrame) -> DataFrame:
    """Master data, order value and churn score of every customer that any source knows.

    Customer numbers lose one trailing '.0'. Each source is reduced to one row per
    customer before they meet, so the joins are as large as the customer base and
    need no further shuffle. Master data comes from the last change (by ``updated_at``, then ``change_id``), nulls
    included. If a number has two scores, written with and without '.0', the one scored later counts,
    then the longer number's. A source without the customer leaves its columns null, and
    orders 0. Rows without a customer number are left out."""
    key = plain_customer_id(F.col("customer_id")).alias("customer")
    master = changes.select("*", key).where("customer is not null").groupBy("customer").agg(
        F.max_by(F.struct("full_name", "email", "country"), F.struct("updated_at", "change_id")).alias("master"))
    value = silver.select("*", key).where("customer is not null").groupBy("customer").agg(
        F.count_distinct("invoice_id").alias("orders"), money_sum(F.col("revenue")).alias("revenue"), F.max("invoice_date").alias("last_order"))
    score = scores.select("*", key).where("customer is not null").groupBy("customer").agg(
        F.max_by(F.struct("churn_probability", "scored_at"), F.struct("scored_at", F.length("customer_id"))).alias("score"))
    return master.join(value, "customer", "full").join(score, "customer", "full").select(
        F.col("customer").alias("customer_id"), "master.full_name", "master.email", "master.country",
        F.coalesce("orders", F.lit(0).cast("long")).alias("orders"), "revenue", "last_order", "score.churn_probability", "score.scored_at")
