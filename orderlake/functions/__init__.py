"""Column expressions shared by the jobs; all are JVM built-ins so they stay inside
whole-stage code generation."""

from orderlake.functions.parsing import (
    DECIMAL_TEXT,
    INTEGER_TEXT,
    MONEY,
    ORDER_TIME_FORMAT,
    as_column,
    decimal_from_text,
    int32_from_text,
    int64_from_text,
    is_decimal_text,
    is_integer_text,
    money_parts,
    money_sum,
    money_total,
    order_time_from_text,
    plain_customer_id,
    run_date_from_source_file,
    without_outer_space,
)

__all__ = [
    "DECIMAL_TEXT", "INTEGER_TEXT", "MONEY", "ORDER_TIME_FORMAT", "as_column", "decimal_from_text",
    "int32_from_text", "int64_from_text", "is_decimal_text", "is_integer_text", "money_parts", "money_sum", "money_total",
    "order_time_from_text", "plain_customer_id", "run_date_from_source_file",
    "without_outer_space",
]
