import pytest
from pyspark.sql import functions as F

from orderlake.operators import quality as q
from orderlake.plans import quality
from tests.rows import assert_matches_sql

CASES = [
    (quality.expect_not_null, quality.EXPECT_NOT_NULL_SQL),
    (quality.expect_integer_type, quality.EXPECT_INTEGER_TYPE_SQL),
    (quality.expect_price_range, quality.EXPECT_PRICE_RANGE_SQL),
    (quality.expect_unique, quality.EXPECT_UNIQUE_SQL),
    (quality.landing_quality_gate, quality.LANDING_QUALITY_GATE_SQL),
    (quality.validate_landing, quality.VALIDATE_LANDING_SQL),
    (quality.gate_all_drops, quality.GATE_ALL_DROPS_SQL),
    (quality.infer_landing_types, quality.INFER_LANDING_TYPES_SQL),
    (quality.schema_drift_report, quality.SCHEMA_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def _landing(spark, rows):
    """Landing lines made up for the tests below."""
    cols = "invoice string, stock_code string, quantity string, price string, customer_id string"
    return spark.createDataFrame(rows, cols)


def test_not_null_share_is_exact(spark):
    three_missing = [("1", "A", "1", "1.0", None if i < 3 else "7") for i in range(10)]
    four_missing = [("1", "A", "1", "1.0", None if i < 4 else "7") for i in range(10)]
    rule = (q.Rule(q.NOT_NULL, "customer_id", "Customer ID", mostly=0.7),)
    assert q.validate(_landing(spark, three_missing), rule).first()["success"] is True
    assert q.validate(_landing(spark, four_missing), rule).first()["success"] is False


def test_price_share_counts_only_non_null_values(spark):
    rule = (q.Rule(q.BETWEEN, "price", "Price", mostly=0.999, min_value=0.0),)
    one_bad = [("1", "A", "1", "-1.0" if i == 0 else ("0" if i == 1 else "2.5"), "7") for i in range(1000)]
    two_bad = [("1", "A", "1", "-1.0" if i < 2 else "2.5", "7") for i in range(1000)]
    with_nulls = one_bad + [("1", "A", "1", None, "7")] * 50
    assert q.validate(_landing(spark, one_bad), rule).first()["success"] is True
    assert q.validate(_landing(spark, two_bad), rule).first()["success"] is False
    row = q.validate(_landing(spark, with_nulls), rule).first()
    assert (row["null_count"], row["unexpected_count"], row["success"]) == (50, 1, True)


def test_integer_type_rejects_fractions_and_words(spark):
    # Made-up quantity texts, several deliberately malformed.
    values = ["6", "-3", "+2", "6.0", "12.5", "six", "1O", "12 pcs", None, "99999999999999999999"]
    rows = [("1", "A", v, "1.0", "7") for v in values]
    row = q.validate(_landing(spark, rows), (q.Rule(q.OF_TYPE, "quantity", "Quantity"),)).first()
    assert row["unexpected_count"] == 7 and row["success"] is False


def test_gate_on_empty_input_passes(spark):
    report = q.gate_report(_landing(spark, []).withColumn("stock_code", F.col("stock_code")))
    rows = report.collect()
    assert len(rows) == 5 and all(r["success"] and r["passed"] for r in rows)


def test_enforced_gate_raises_on_failure(spark):
    rows = [(None, "A", "1", "1.0", "7")]
    with pytest.raises(q.QualityGateError):
        q.enforce_gate(q.gate_report(_landing(spark, rows)))
