import pytest

from orderlake.plans import churn, crm, gold, live, monitoring, quality, refresh

TABLES = ["landing_lines", "order_messages", "customer_updates", "products", "crm_scores", "predict_requests"]


@pytest.fixture(scope="module")
def empty_dir(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table in TABLES:
        spark.read.parquet(f"{sf001}/{table}.parquet").limit(0).write.parquet(f"{folder}/{table}.parquet")
    return folder


EMPTY_JOBS = [
    churn.identified_transactions, churn.temporal_split, churn.rfm_features, churn.returning_customers,
    churn.churn_labels, churn.rfm_features_as_of, churn.extended_features,
    quality.expect_unique, quality.validate_landing, quality.gate_all_drops, quality.schema_drift_report,
    gold.dim_customer_scd2, gold.fact_orders, gold.dim_product, gold.daily_sales, gold.monthly_sales,
    gold.customer_value, gold.product_performance, gold.deduplicate_silver, gold.mask_customer_pii,
    gold.cohort_retention, crm.rank_churn_risk, crm.score_report_vs_outcomes,
    monitoring.parse_order_messages, monitoring.reconcile_live_batch, monitoring.stream_lag_report,
    monitoring.freshness_report, live.stream_to_silver, live.live_daily_metrics, refresh.backfill_silver,
    refresh.read_bronze_snapshot, crm.upsert_scores, gold.customer_master_merge,
]


@pytest.mark.parametrize("job", EMPTY_JOBS, ids=[j.__name__ for j in EMPTY_JOBS])
def test_empty_tables_give_no_rows(spark, empty_dir, job):
    rows = job(spark, empty_dir).collect()
    if job is crm.score_report_vs_outcomes:
        assert {r["support"] for r in rows} == {0}
    else:
        assert rows == []


def test_empty_tables_give_defined_totals(spark, empty_dir):
    for job in (monitoring.order_totals_exact, gold.order_totals_approx):
        assert tuple(job(spark, empty_dir).first()) == (0, None, None)
    cutoff = churn.churn_cutoff(spark, empty_dir).first()
    assert tuple(cutoff) == (None, None, None)
    summary = {r["label_source"]: tuple(r)[1:] for r in churn.churn_summary(spark, empty_dir).collect()}
    assert summary == {"observed": (0, 0, None), "predicted": (0, 0, None)}
    horizons = churn.churn_rate_by_horizon(spark, empty_dir).collect()
    assert [(r["horizon_days"], r["customers"], r["churn_rate"]) for r in horizons] == [(30, 0, None), (60, 0, None), (90, 0, None)]
    gate = quality.landing_quality_gate(spark, empty_dir).collect()
    assert len(gate) == 5 and all(r["success"] and r["passed"] for r in gate)
    types = {r["column"]: (r["inferred_type"], r["null_count"]) for r in quality.infer_landing_types(spark, empty_dir).collect()}
    assert set(types.values()) == {("string", 0)}
    with pytest.raises(refresh.MissingDropError):
        refresh.land_bronze(spark, empty_dir)
