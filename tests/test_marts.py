import json

import pytest

from orderlake.plans import crm, gold, monitoring
from tests.rows import assert_matches_sql, duckdb_rows

CASES = [
    (gold.dim_customer_scd2, gold.DIM_CUSTOMER_SCD2_SQL),
    (gold.fact_orders, gold.FACT_ORDERS_SQL),
    (gold.dim_product, gold.DIM_PRODUCT_SQL),
    (gold.daily_sales, gold.DAILY_SALES_SQL),
    (gold.monthly_sales, gold.MONTHLY_SALES_SQL),
    (gold.customer_value, gold.CUSTOMER_VALUE_SQL),
    (gold.cohort_retention, gold.COHORT_RETENTION_SQL),
    (gold.product_performance, gold.PRODUCT_PERFORMANCE_SQL),
    (gold.deduplicate_silver, gold.DEDUPLICATE_SILVER_SQL),
    (gold.customer_master_merge, gold.CUSTOMER_MASTER_MERGE_SQL),
    (crm.rank_churn_risk, crm.RANK_CHURN_RISK_SQL),
    (crm.upsert_scores, crm.UPSERT_SCORES_SQL),
    (crm.score_report_vs_outcomes, crm.SCORE_REPORT_VS_OUTCOMES_SQL),
    (monitoring.parse_order_messages, monitoring.PARSED_MESSAGES_SQL),
    (monitoring.order_totals_exact, monitoring.ORDER_TOTALS_EXACT_SQL),
    (monitoring.reconcile_live_batch, monitoring.RECONCILE_LIVE_BATCH_SQL),
    (monitoring.stream_lag_report, monitoring.STREAM_LAG_REPORT_SQL),
    (monitoring.freshness_report, monitoring.FRESHNESS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)


def test_masked_customers_match_sql(spark, sf001):
    assert_matches_sql(gold.mask_customer_pii(spark, sf001, "made-up key"), sf001, gold.MASK_CUSTOMER_PII_SQL)


def test_published_messages_parse_to_the_expected_encoding(spark, sf001, scratch):
    written = monitoring.publish_order_messages(spark, sf001, f"{scratch}/topic")
    got = sorted(json.dumps(json.loads(r["value"]), sort_keys=True) for r in written.collect())
    _, rows = duckdb_rows(sf001, monitoring.PUBLISH_ORDER_MESSAGES_SQL)
    want = sorted(json.dumps(json.loads(r[0]), sort_keys=True) for r in rows)
    assert got == want


def test_sketched_totals_are_close_to_exact(spark, sf001):
    approx = gold.order_totals_approx(spark, sf001).first()
    _, rows = duckdb_rows(sf001, "SELECT count(DISTINCT invoice) FROM landing_lines")
    exact = rows[0][0]
    assert abs(approx["total_orders"] - exact) <= 0.15 * exact
