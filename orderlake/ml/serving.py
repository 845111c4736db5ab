"""Validating and scoring prediction requests, in batch or as a stream."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.ml.model import churn_probability

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# A JSON number written as text.
NUMBER_TEXT = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _field_type(doc: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(doc, f"$.{name}", "variant"))


def _is_number_type(kind: Column) -> Column:
    return kind.isin(*INTEGER_TYPES) | kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT")


def _integer_field(doc: Column, name: str) -> tuple[Column, Column]:
    """(value, valid) for a field that must be an integer: a JSON integer, a number
    with zero fraction, or a string of digits with an optional sign."""
    kind = _field_type(doc, name)
    as_double = F.try_variant_get(doc, f"$.{name}", "double")
    as_text = F.try_variant_get(doc, f"$.{name}", "string")
    # A decimal is judged by its digits, since a double would round a small fraction away.
    whole_number = _is_number_type(kind) & F.when(kind.startswith("DECIMAL"), as_text.rlike(r"^-?[0-9]+(\.0*)?\z")).otherwise(as_double == F.rint(as_double))
    digits = (kind == "STRING") & as_text.rlike(r"^[+-]?[0-9]+\z")
    value = (F.when(whole_number, as_double)
             .when(digits, as_text.try_cast("double")))
    return value, F.coalesce(value.isNotNull(), F.lit(False))


def _number_field(doc: Column, name: str) -> tuple[Column, Column]:
    """(value, valid) for a field that must be a number: a JSON number, or a
    string holding one."""
    kind = _field_type(doc, name)
    as_double = F.try_variant_get(doc, f"$.{name}", "double")
    as_text = F.try_variant_get(doc, f"$.{name}", "string")
    value = (F.when(_is_number_type(kind), as_double)
             .when((kind == "STRING") & F.trim(as_text).rlike(NUMBER_TEXT), F.trim(as_text).try_cast("double")))
    return value, F.coalesce(value.isNotNull(), F.lit(False))


def validate_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Adds recency_days, frequency, monetary and ``error``: null for a valid
    request, else the first failing field (recency_days, frequency, monetary), or
    'body' when the body is not a JSON object."""
    # An object that repeats a field is still an object; its last value counts.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.try_parse_json(F.col(body))
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    recency, recency_ok = _integer_field(doc, "recency_days")
    frequency, frequency_ok = _integer_field(doc, "frequency")
    monetary, monetary_ok = _number_field(doc, "monetary")
    error = (F.when(~is_object, F.lit("body"))
             .when(~recency_ok, F.lit("recency_days"))
             .when(~frequency_ok, F.lit("frequency"))
             .when(~monetary_ok, F.lit("monetary")))
    return requests.select(
        "*",
        recency.alias("recency_days"),
        frequency.alias("frequency"),
        monetary.alias("monetary"),
        error.alias("error"),
    )


def score_requests(model: PipelineModel, requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One answer per request: probability and label for a valid request, an
    error for an invalid one. Works on batch and streaming DataFrames alike."""
    checked = validate_requests(requests)
    features = checked.withColumn("_valid", F.col("error").isNull())
    scored = churn_probability(model, features.select(key, "recency_days", "frequency", "monetary", "error", "_valid"))
    return scored.select(
        key,
        F.when(F.col("_valid"), F.col("churn_probability")).alias("churn_probability"),
        F.when(F.col("_valid"), F.col("churn_label")).cast("int").alias("churn_label"),
        "error",
    )
