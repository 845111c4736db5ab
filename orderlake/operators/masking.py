"""Masking personal columns for analysts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import without_outer_space


def email_token(email: Column, key: str) -> Column:
    """A stable token for an email address: equal for two addresses exactly when
    they match after trimming and lower-casing. A keyed SHA-256 in upper-case hex,
    so it holds no '@' and no part of the address, and nobody without the key can
    find addresses by trying them. An empty key is refused."""
    if not key:
        raise ValueError("email tokens need a secret key")
    normalized = F.lower(without_outer_space(email))
    return F.when(email.isNotNull(), F.upper(F.sha2(F.concat(F.lit(key), normalized), 256)))


def phone_tail(phone: Column, keep: int = 3) -> Column:
    """The phone with every character hidden except its last ``keep`` digits."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    tail = F.substring(digits, -keep, keep)
    tail = F.when(F.length(digits) >= keep, tail).otherwise(digits)
    hidden = F.greatest(F.length(phone) - F.length(tail), F.lit(0))
    return F.when(phone.isNotNull(), F.concat(F.repeat(F.lit("*"), hidden), tail))


def mask_customer_pii(changes: DataFrame, key: str) -> DataFrame:
    """The customer change feed with names removed, emails tokenised and phones
    reduced to their last three digits; other columns unchanged."""
    return changes.select(
        "change_id",
        "customer_id",
        F.lit(None).cast("string").alias("full_name"),
        email_token(F.col("email"), key).alias("email_token"),
        phone_tail(F.col("phone")).alias("phone_masked"),
        "country",
        "updated_at",
        "extracted_at",
    )
