"""Landing quality checks: single rules, the gate, per-file and per-date reports,
type inference and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import quality as q
from orderlake.operators.drift import infer_types, schema_drift
from orderlake.schemas import LANDING_FIELDS
from orderlake.session import use_utc
from orderlake.sources.landing import drop_for, read_landing, read_table, with_run_date

NOT_NULL_RULES = tuple(r for r in q.LANDING_RULES if r.rule == q.NOT_NULL)
TYPE_RULE = next(r for r in q.LANDING_RULES if r.rule == q.OF_TYPE)
PRICE_RULE = next(r for r in q.LANDING_RULES if r.rule == q.BETWEEN)

# Expected landing schema: text columns, a 32-bit integer and a decimal number.
EXPECTED_LANDING_TYPES = {
    "invoice": "text", "stock_code": "text", "description": "text", "quantity": "int",
    "invoice_date": "text", "price": "decimal", "customer_id": "text", "country": "text",
}
FILE_METADATA = ["source_file", "file_modified_at"]


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_landing(spark, data_dir)


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of invoice, stock_code (all filled) and customer_id (70%)."""
    report = q.validate(_landing(spark, data_dir), NOT_NULL_RULES)
    return report.select("column", "mostly", "element_count", "unexpected_count", "success")


def expect_integer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landing quantity must be a 64-bit integer."""
    report = q.validate(_landing(spark, data_dir), (TYPE_RULE,))
    return report.select("column", "element_count", "unexpected_count", "success")


def expect_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices at least zero for 99.9% of non-null values."""
    report = q.validate(_landing(spark, data_dir), (PRICE_RULE,))
    return report.select("column", "element_count", "null_count", "unexpected_count", "success")


def expect_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the keys declared unique."""
    tables = {
        "crm_scores": (read_table(spark, data_dir, "crm_scores"), "customer_id"),
        "products": (read_table(spark, data_dir, "products"), "stock_code"),
        "predict_requests": (read_table(spark, data_dir, "predict_requests"), "request_id"),
        "customer_updates": (read_table(spark, data_dir, "customer_updates"), "change_id"),
    }
    return q.expect_unique(tables)


def landing_quality_gate(spark: SparkSession, data_dir: str, run_date=None,
                         enforce: bool = False) -> DataFrame:
    """The five landing rules over one run date's drop, or all landing lines.

    Returns the report; with ``enforce`` a failing suite raises
    :class:`~orderlake.operators.quality.QualityGateError` so the run stops."""
    landing = _landing(spark, data_dir)
    if run_date is not None:
        landing = drop_for(landing, run_date)
    report = q.gate_report(landing)
    return q.enforce_gate(report) if enforce else report


def validate_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rule results of every landing file, from one grouped aggregate."""
    report = q.validate(_landing(spark, data_dir), q.LANDING_RULES, by=["source_file"])
    return report.select("source_file", "rule", "column", "element_count", "unexpected_count", "success")


def gate_all_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate decision for every run date and the header names of failing rules."""
    landing = with_run_date(_landing(spark, data_dir))
    return q.gate_by(landing, ["run_date"]).select("run_date", "rows", "passed", "failed_columns")


def infer_landing_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest type fitting every value of each landing field, and its nulls."""
    return infer_types(_landing(spark, data_dir), LANDING_FIELDS)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Added columns and uncastable values of every landing file."""
    landing = _landing(spark, data_dir)
    return schema_drift(landing, "source_file", EXPECTED_LANDING_TYPES, FILE_METADATA)


# DuckDB SQL stating what each job above returns; the tests compare the jobs with it.

_INT_TEXT = "regexp_full_match({c}, '[+-]?[0-9]+')"
_DEC_TEXT = r"regexp_full_match({c}, '[+-]?[0-9]+(\.[0-9]+)?')"


def _rule_counts_sql(group: str | None) -> str:
    keys = f"{group}, " if group else ""
    tail = f" GROUP BY {group}" if group else ""
    return f"""SELECT {keys}count(*) AS n,
    count(*) FILTER (WHERE invoice IS NULL) AS b0,
    count(*) FILTER (WHERE stock_code IS NULL) AS b1,
    count(*) FILTER (WHERE quantity IS NULL OR NOT {_INT_TEXT.format(c='quantity')}
                     OR TRY_CAST(quantity AS BIGINT) IS NULL) AS b2,
    count(price) AS k3,
    count(*) FILTER (WHERE price IS NOT NULL AND (NOT {_DEC_TEXT.format(c='price')}
                     OR TRY_CAST(price AS DOUBLE) < 0)) AS b3,
    count(*) FILTER (WHERE customer_id IS NULL) AS b4
  FROM ({{source}}) src{tail}"""


def rules_sql(group: str | None, source: str = "SELECT * FROM landing_lines") -> str:
    keys = f"{group}, " if group else ""
    parts = []
    rules = [("expect_column_values_to_not_be_null", "invoice", "Invoice", "n", "b0", "1"),
             ("expect_column_values_to_not_be_null", "stock_code", "StockCode", "n", "b1", "1"),
             ("expect_column_values_to_be_of_type", "quantity", "Quantity", "n", "b2", "1"),
             ("expect_column_values_to_be_between", "price", "Price", "k3", "b3", "0.999"),
             ("expect_column_values_to_not_be_null", "customer_id", "Customer ID", "n", "b4", "0.7")]
    for rule, column, header, checked, bad, mostly in rules:
        parts.append(
            f"""SELECT {keys}'{rule}' AS rule, '{column}' AS "column", '{header}' AS header,
       {mostly} AS mostly, n AS element_count, n - {checked} AS null_count, {bad} AS unexpected_count,
       CAST({checked} - {bad} AS DECIMAL(20,0)) >= CAST({checked} AS DECIMAL(20,0)) * {mostly} AS success
FROM counts""")
    counts = _rule_counts_sql(group).replace("{source}", source)
    return f"WITH counts AS ({counts}),\nrules AS (" + "\nUNION ALL\n".join(parts) + ")"


EXPECT_NOT_NULL_SQL = f"""{rules_sql(None)}
SELECT "column", CAST(mostly AS DOUBLE) AS mostly, element_count, unexpected_count, success
FROM rules WHERE rule = 'expect_column_values_to_not_be_null'"""

EXPECT_INTEGER_TYPE_SQL = f"""{rules_sql(None)}
SELECT "column", element_count, unexpected_count, success FROM rules WHERE "column" = 'quantity'"""

EXPECT_PRICE_RANGE_SQL = f"""{rules_sql(None)}
SELECT "column", element_count, null_count, unexpected_count, success FROM rules WHERE "column" = 'price'"""

LANDING_QUALITY_GATE_SQL = f"""{rules_sql(None)}
SELECT rule, "column", element_count, unexpected_count, success, bool_and(success) OVER () AS passed
FROM rules"""

VALIDATE_LANDING_SQL = f"""{rules_sql("source_file")}
SELECT source_file, rule, "column", element_count, unexpected_count, success FROM rules"""

GATE_ALL_DROPS_SQL = f"""{rules_sql("run_date", '''SELECT *, CAST(strptime(regexp_extract(source_file, 'lines_([0-9]{8})\\.csv$', 1), '%Y%m%d') AS DATE) AS run_date FROM landing_lines''')}
SELECT run_date, any_value(element_count) AS rows, bool_and(success) AS passed,
       list_sort(coalesce(list(header) FILTER (WHERE NOT success), [])) AS failed_columns
FROM rules GROUP BY run_date"""

EXPECT_UNIQUE_SQL = """SELECT table_name, column_name, value, count(*) AS occurrences FROM (
  SELECT 'crm_scores' AS table_name, 'customer_id' AS column_name, customer_id AS value FROM crm_scores
  UNION ALL SELECT 'products', 'stock_code', stock_code FROM products
  UNION ALL SELECT 'predict_requests', 'request_id', CAST(request_id AS VARCHAR) FROM predict_requests
  UNION ALL SELECT 'customer_updates', 'change_id', CAST(change_id AS VARCHAR) FROM customer_updates
) k WHERE value IS NOT NULL GROUP BY table_name, column_name, value HAVING count(*) > 1"""


def _infer_sql() -> str:
    parts = []
    for name in LANDING_FIELDS:
        fits_int = f"({_INT_TEXT.format(c=name)} AND TRY_CAST({name} AS INTEGER) IS NOT NULL)"
        fits_big = f"({_INT_TEXT.format(c=name)} AND TRY_CAST({name} AS BIGINT) IS NOT NULL)"
        fits_dbl = f"({_DEC_TEXT.format(c=name)} AND TRY_CAST({name} AS DOUBLE) IS NOT NULL)"
        fits_ts = (f"(regexp_full_match({name}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
                   f" AND try_strptime({name}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")
        parts.append(f"""SELECT '{name}' AS "column",
  CASE WHEN count({name}) = 0 THEN 'string'
       WHEN count(*) FILTER (WHERE {fits_int}) = count({name}) THEN 'int'
       WHEN count(*) FILTER (WHERE {fits_big}) = count({name}) THEN 'bigint'
       WHEN count(*) FILTER (WHERE {fits_dbl}) = count({name}) THEN 'double'
       WHEN count(*) FILTER (WHERE {fits_ts}) = count({name}) THEN 'timestamp'
       ELSE 'string' END AS inferred_type,
  count(*) FILTER (WHERE {name} IS NULL) AS null_count
FROM landing_lines""")
    return "\nUNION ALL\n".join(parts)


INFER_LANDING_TYPES_SQL = _infer_sql()

SCHEMA_DRIFT_REPORT_SQL = f"""WITH c AS (
  SELECT source_file, count(channel) AS added_channel,
    count(*) FILTER (WHERE quantity IS NOT NULL AND NOT coalesce({_INT_TEXT.format(c='quantity')}
                     AND TRY_CAST(quantity AS INTEGER) IS NOT NULL, false)) AS bad_quantity,
    count(*) FILTER (WHERE price IS NOT NULL AND NOT coalesce({_DEC_TEXT.format(c='price')}
                     AND TRY_CAST(price AS DOUBLE) IS NOT NULL, false)) AS bad_price
  FROM landing_lines GROUP BY source_file)
SELECT source_file, 'channel' AS "column", 'added' AS kind, CAST(0 AS BIGINT) AS bad_values FROM c WHERE added_channel > 0
UNION ALL SELECT source_file, 'quantity', 'uncastable', bad_quantity FROM c WHERE bad_quantity > 0
UNION ALL SELECT source_file, 'price', 'uncastable', bad_price FROM c WHERE bad_price > 0"""
