"""Accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import without_outer_space
from orderlake.operators.components import linked_groups


def merge_duplicate_customers(changes: DataFrame) -> DataFrame:
    """One golden record per person from the change feed of all accounts.

    Accounts are one person when they ever had the same email address, old ones included and
    compared without case and outer white space, or when such links lead from one to the other. Missing and blank
    addresses link nothing. The record is named by the person's smallest account number, lists all
    of them, and copies name, email, phone and country, nulls included, from the newest change of any.
    Each address links its accounts to the smallest one only, so a widely shared address gives no square of pairs."""
    addresses = changes.select("customer_id", F.lower(without_outer_space(F.col("email"))).alias("address")).where("address <> ''").distinct()
    smallest = addresses.groupBy("address").agg(F.min("customer_id").alias("b"))
    groups = linked_groups(addresses.join(smallest, "address").select(F.col("customer_id").alias("a"), "b"))

    newest = F.max(F.struct("updated_at", "change_id", "full_name", "email", "phone", "country")).alias("newest")
    accounts = changes.groupBy("customer_id").agg(newest).join(groups.withColumnRenamed("node", "customer_id"), "customer_id", "left")
    persons = accounts.groupBy(F.coalesce("group", "customer_id").alias("person")).agg(
        F.sort_array(F.collect_list("customer_id")).alias("accounts"), F.max("newest").alias("newest"))
    return persons.select(F.col("person").alias("customer_id"), "accounts", "newest.full_name", "newest.email", "newest.phone", "newest.country")
