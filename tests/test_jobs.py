import math

from orderlake.plans import churn, churn_model, gold, live
from tests.rows import spark_rows


def test_training_report_and_saved_model(spark, sf001, scratch):
    trained = churn_model.train(spark, sf001, scratch)
    report = {r["label"]: r for r in spark.read.parquet(f"{scratch}/report").collect()}
    test_rows = trained.test.count()
    assert set(report) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    assert report["0"]["support"] + report["1"]["support"] == test_rows == report["accuracy"]["support"]
    assert all(0.0 <= r[m] <= 1.0 for r in report.values() for m in ("precision", "recall", "f1"))
    importances = [r["importance"] for r in spark.read.parquet(f"{scratch}/importances").collect()]
    assert math.isclose(sum(importances), 1.0, abs_tol=1e-9)
    first = spark_rows(churn_model.score_customers(spark, sf001, trained.model_path))
    second = spark_rows(churn_model.score_customers(spark, sf001, trained.model_path))
    assert first == second and len(first) == churn.churn_labels(spark, sf001).count()


def test_streamed_answers_equal_batch_answers(spark, sf001, scratch):
    model_path = churn_model.train(spark, sf001, f"{scratch}/model").model_path
    streamed = live.score_requests_stream(spark, sf001, model_path, folder=f"{scratch}/stream")
    batch = churn_model.serve_churn_predictions(spark, sf001, model_path)
    assert spark_rows(streamed) == spark_rows(batch)
    assert streamed.count() == spark.read.parquet(f"{sf001}/predict_requests.parquet").count()


def test_model_comparison(spark, sf001, scratch):
    rows = {r["model"]: r for r in churn_model.compare_churn_models(spark, sf001, scratch).collect()}
    assert set(rows) == {"random_forest", "gradient_boosted_trees"}
    n = churn.churn_labels(spark, sf001).count()
    assert {r["test_rows"] for r in rows.values()} == {math.ceil(n / 5)}
    assert all(0.0 <= r["accuracy"] <= 1.0 and 0.0 <= r["auc"] <= 1.0 for r in rows.values())


def test_gold_refresh_writes_every_mart(spark, sf001, scratch):
    manifest = {r["table"]: r["rows"] for r in gold.gold_refresh(spark, sf001, folder=scratch).collect()}
    assert manifest == {
        "fact_orders": gold.fact_orders(spark, sf001).count(),
        "dim_customer": gold.dim_customer_scd2(spark, sf001).count(),
        "dim_product": gold.dim_product(spark, sf001).count(),
        "daily_sales": gold.daily_sales(spark, sf001).count(),
        "monthly_sales": gold.monthly_sales(spark, sf001).count(),
        "customer_value": gold.customer_value(spark, sf001).count(),
        "product_performance": gold.product_performance(spark, sf001).count(),
    }


def test_scoring_as_of_includes_recent_customers(spark, sf001, scratch):
    import datetime as dt
    model_path = churn_model.train(spark, sf001, scratch).model_path
    as_of = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    fresh = churn_model.score_customers(spark, sf001, model_path, as_of=as_of)
    assert fresh.count() == churn.rfm_features_as_of(spark, sf001, as_of).count()
    assert fresh.count() >= churn.rfm_features(spark, sf001).count()


def test_partition_sizing():
    from orderlake.session import PARTITION_BYTES, shuffle_partitions_for
    assert shuffle_partitions_for(0, 8) == 16
    assert shuffle_partitions_for(100 * 1024 ** 4, 8000) == 100 * 1024 ** 4 // PARTITION_BYTES
