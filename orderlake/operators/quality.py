"""Column expectations over whole tables, evaluated in one pass.

A rule yields ``element_count`` (rows checked), ``unexpected_count`` (bad values)
and ``success``: the good share reaches ``mostly``. Shares are compared in exact
decimal arithmetic, so 7 good values of 10 meet 0.7. Every rule of a suite is
computed by a single aggregate (grouped by file or date when asked), so
validating a whole lake costs one scan and one small shuffle of partial counts.
Rules never remove or change rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import int64_from_text, is_decimal_text

NOT_NULL = "expect_column_values_to_not_be_null"
OF_TYPE = "expect_column_values_to_be_of_type"
BETWEEN = "expect_column_values_to_be_between"


class QualityGateError(RuntimeError):
    """Raised when a quality gate fails; the run must stop before any write."""


@dataclass(frozen=True)
class Rule:
    rule: str
    column: str          # column of the checked table
    header: str          # name of the column in the landing file header
    mostly: float = 1.0
    min_value: float | None = None

    def unexpected(self) -> Column:
        value = F.col(self.column)
        if self.rule == NOT_NULL:
            return value.isNull()
        if self.rule == OF_TYPE:
            return value.isNull() | int64_from_text(value).isNull()
        if self.rule == BETWEEN:
            number = F.when(is_decimal_text(value), value.try_cast("double"))
            return value.isNotNull() & (number.isNull() | (number < F.lit(self.min_value)))
        raise ValueError(f"unknown rule {self.rule}")

    def checked(self) -> Column:
        """Values that form the denominator of the good share."""
        if self.rule == BETWEEN:
            return F.col(self.column).isNotNull()
        return F.lit(True)


# The landing expectations, in the order they are reported.
LANDING_RULES = (
    Rule(NOT_NULL, "invoice", "Invoice"),
    Rule(NOT_NULL, "stock_code", "StockCode"),
    Rule(OF_TYPE, "quantity", "Quantity"),
    Rule(BETWEEN, "price", "Price", mostly=0.999, min_value=0.0),
    Rule(NOT_NULL, "customer_id", "Customer ID", mostly=0.7),
)


# What a single line can break; a guest checkout without a customer is a good line.
LINE_RULES = tuple(rule for rule in LANDING_RULES if rule.column != "customer_id")


def broken_columns(rules=LINE_RULES) -> Column:
    """The sorted header names of the rules that a line itself breaks; empty for a good line."""
    broken = F.array(*[F.when(rule.unexpected(), F.lit(rule.header)) for rule in rules])
    return F.sort_array(F.filter(broken, lambda header: header.isNotNull()))


def meets_share(good: Column, total: Column, mostly: float) -> Column:
    """good >= mostly * total, in exact decimal arithmetic."""
    share = F.lit(Decimal(str(mostly)))
    return good.cast("decimal(20,0)") >= total.cast("decimal(20,0)") * share


def _rule_aggregates(rules, prefix: str = "r") -> list[Column]:
    aggregates = [F.count(F.lit(1)).alias("element_count")]
    for i, rule in enumerate(rules):
        aggregates.append(F.count_if(rule.unexpected()).alias(f"{prefix}{i}_bad"))
        aggregates.append(F.count_if(rule.checked()).alias(f"{prefix}{i}_checked"))
    return aggregates


def _success(rule: Rule, i: int, prefix: str) -> Column:
    bad = F.col(f"{prefix}{i}_bad")
    checked = F.col(f"{prefix}{i}_checked")
    return meets_share(checked - bad, checked, rule.mostly)


def _rule_rows(rules, prefix: str = "r") -> Column:
    passed = F.lit(True)
    for i, rule in enumerate(rules):
        passed = passed & _success(rule, i, prefix)
    rows = []
    for i, rule in enumerate(rules):
        checked = F.col(f"{prefix}{i}_checked")
        rows.append(F.struct(
            F.lit(rule.rule).alias("rule"),
            F.lit(rule.column).alias("column"),
            F.lit(rule.header).alias("header"),
            F.lit(rule.mostly).alias("mostly"),
            F.col("element_count").alias("element_count"),
            (F.col("element_count") - checked).alias("null_count"),
            F.col(f"{prefix}{i}_bad").alias("unexpected_count"),
            _success(rule, i, prefix).alias("success"),
            passed.alias("passed"),
        ))
    return F.inline(F.array(*rows))


def validate(df: DataFrame, rules=LANDING_RULES, by: list[str] | None = None) -> DataFrame:
    """One report row per rule (per group of ``by`` when given): rule, column,
    header, mostly, element_count, null_count, unexpected_count, success, and
    passed (every rule of the suite succeeded)."""
    keys = list(by or [])
    grouped = df.groupBy(*keys) if keys else df
    counts = grouped.agg(*_rule_aggregates(rules))
    return counts.select(*keys, _rule_rows(rules))


def gate_report(df: DataFrame, rules=LANDING_RULES) -> DataFrame:
    """The gate's report: one row per rule and whether the whole suite passed."""
    return validate(df, rules).select(
        "rule", "column", "element_count", "unexpected_count", "success", "passed")


def enforce_gate(report: DataFrame) -> DataFrame:
    """Raise :class:`QualityGateError` naming the failing rules, else return the
    report. Only the few report rows reach the driver."""
    failing = [f"{r['rule']}({r['column']})" for r in report.where(~F.col("success")).collect()]
    if failing:
        raise QualityGateError("quality gate failed: " + ", ".join(failing))
    return report


def gate_by(df: DataFrame, by: list[str], rules=LANDING_RULES) -> DataFrame:
    """Per group: row count, whether every rule passes and the sorted header names
    of the failing rules."""
    keys = list(by)
    counts = df.groupBy(*keys).agg(*_rule_aggregates(rules))
    passed = F.lit(True)
    failed = []
    for i, rule in enumerate(rules):
        ok = _success(rule, i, "r")
        passed = passed & ok
        failed.append(F.when(~ok, F.lit(rule.header)))
    return counts.select(
        *keys,
        F.col("element_count").alias("rows"),
        passed.alias("passed"),
        F.sort_array(F.filter(F.array(*failed), lambda h: h.isNotNull())).alias("failed_columns"),
    )


def expect_unique(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Non-null key values that occur in more than one row of their table.

    ``tables`` maps a table name to (DataFrame, key column). Counts are combined
    map-side before the shuffle, so a value repeated in a third of all rows still
    costs one partial count per task."""
    parts = [
        df.where(F.col(column).isNotNull()).select(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("value"),
        )
        for name, (df, column) in tables.items()
    ]
    keyed = parts[0]
    for part in parts[1:]:
        keyed = keyed.unionByName(part)
    return (keyed.groupBy("table_name", "column_name", "value")
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))
