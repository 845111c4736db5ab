"""Type inference and schema drift of landing text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import (
    decimal_from_text,
    int32_from_text,
    int64_from_text,
    order_time_from_text,
)

# Candidate types, narrowest first; a column takes the first that fits every value.
TYPE_ORDER = ("int", "bigint", "double", "timestamp")


def _fits(kind: str, value):
    if kind == "int":
        return int32_from_text(value).isNotNull()
    if kind == "bigint":
        return int64_from_text(value).isNotNull()
    if kind == "double":
        return decimal_from_text(value).isNotNull()
    if kind == "timestamp":
        return order_time_from_text(value).isNotNull()
    raise ValueError(kind)


def infer_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per text column: the narrowest type every non-null value fits, and the null
    count. One aggregate over the whole table, the way a read with type inference
    over all rows would decide."""
    aggregates = []
    for i, name in enumerate(columns):
        value = F.col(name)
        aggregates.append(F.count(value).alias(f"c{i}_values"))
        aggregates.append(F.count_if(value.isNull()).alias(f"c{i}_nulls"))
        for kind in TYPE_ORDER:
            aggregates.append(F.count_if(_fits(kind, value)).alias(f"c{i}_{kind}"))
    counts = df.agg(*aggregates)
    rows = []
    for i, name in enumerate(columns):
        values = F.col(f"c{i}_values")
        inferred = F.lit("string")
        for kind in reversed(TYPE_ORDER):
            inferred = F.when((values > 0) & (F.col(f"c{i}_{kind}") == values), F.lit(kind)).otherwise(inferred)
        rows.append(F.struct(
            F.lit(name).alias("column"),
            inferred.alias("inferred_type"),
            F.col(f"c{i}_nulls").alias("null_count"),
        ))
    return counts.select(F.inline(F.array(*rows)))


def schema_drift(df: DataFrame, by: str, expected: dict[str, str], metadata: list[str]) -> DataFrame:
    """Drift of each group (file) against an expected text schema.

    ``expected`` maps each expected column to 'text', 'int' or 'decimal'. Rows:
    kind 'added' for a column outside the expected set holding any non-null value,
    kind 'uncastable' with the count of non-null values that do not fit a typed
    column. Groups without drift yield no rows."""
    added = [c for c in df.columns if c not in expected and c not in metadata and c != by]
    typed = {c: kind for c, kind in expected.items() if kind != "text"}
    aggregates = [F.count(F.col(c)).alias(f"a_{c}") for c in added]
    for column, kind in typed.items():
        value = F.col(column)
        parsed = int32_from_text(value) if kind == "int" else decimal_from_text(value)
        aggregates.append(F.count_if(value.isNotNull() & parsed.isNull()).alias(f"u_{column}"))
    counts = df.groupBy(by).agg(*aggregates)
    findings = [
        F.struct(F.lit(c).alias("column"), F.lit("added").alias("kind"),
                 F.lit(0).cast("bigint").alias("bad_values"), (F.col(f"a_{c}") > 0).alias("found"))
        for c in added
    ] + [
        F.struct(F.lit(c).alias("column"), F.lit("uncastable").alias("kind"),
                 F.col(f"u_{c}").alias("bad_values"), (F.col(f"u_{c}") > 0).alias("found"))
        for c in typed
    ]
    return (counts.select(by, F.inline(F.array(*findings)))
            .where("found").drop("found"))
