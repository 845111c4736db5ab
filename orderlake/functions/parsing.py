"""Typed readings of landing text, and other small column helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed-point type in which money is summed.
MONEY = "decimal(28,8)"
# An integer written as an optional sign followed by ASCII digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A number in plain decimal notation: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The one order-time layout the source system writes, and its shape.
ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ORDER_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Landing files are named lines_YYYYMMDD.csv after their run date.
RUN_DATE_IN_PATH = r"lines_([0-9]{8})\.csv$"


def as_column(value) -> Column:
    """Pass a Column through; wrap anything else as a literal."""
    return value if isinstance(value, Column) else F.lit(value)


def is_integer_text(text: Column) -> Column:
    return text.rlike(INTEGER_TEXT)


def is_decimal_text(text: Column) -> Column:
    return text.rlike(DECIMAL_TEXT)


def int32_from_text(text: Column) -> Column:
    """The 32-bit integer the text spells, else null ('6.0', 'six', overflow)."""
    return F.when(is_integer_text(text), text.try_cast("int"))


def int64_from_text(text: Column) -> Column:
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def decimal_from_text(text: Column) -> Column:
    """The double a plain decimal number spells, else null."""
    return F.when(is_decimal_text(text), text.try_cast("double"))


def order_time_from_text(text: Column) -> Column:
    """Order time text read in the session clock (UTC); other layouts give null.
    A shape test runs first: it is far cheaper than a failed parse, which
    matters when free text such as a description is tested for being a time."""
    return F.when(text.rlike(ORDER_TIME_SHAPE), F.try_to_timestamp(text, F.lit(ORDER_TIME_FORMAT)))


def run_date_from_source_file(source_file: Column) -> Column:
    """The run date a landing file is named after."""
    digits = F.regexp_extract(source_file, RUN_DATE_IN_PATH, 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def plain_customer_id(customer_id: Column) -> Column:
    """Account number without the one trailing '.0' some sources append."""
    return F.regexp_replace(customer_id, r"\.0\z", "")


def without_outer_space(text: Column) -> Column:
    """The text without white space of any kind at its ends; ``trim`` removes blanks only."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")


def money_parts(amount: Column) -> tuple[Column, Column]:
    """An amount as a fixed-point decimal, and as a double where it is too large for that."""
    exact = amount.try_cast(MONEY)
    return exact, F.when(exact.isNull(), amount.cast("double"))


def money_total(exact: Column, large: Column) -> Column:
    """The total, as a double, of the sums of both parts; null when no amount is non-null."""
    total = exact.cast("double")
    return F.when(total.isNull(), large).when(large.isNull(), total).otherwise(total + large)


def money_sum(amount: Column) -> Column:
    """Order-independent sum of money amounts.

    Doubles added in a different order can differ in the last bit, so a
    re-partitioned or retried job could report another total. Amounts are summed
    as fixed-point decimals, those too large for that as doubles, and the total is
    returned as a double; null when no amount is non-null."""
    exact, large = money_parts(amount)
    return money_total(F.sum(exact), F.sum(large))


def utc_datetime(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value
