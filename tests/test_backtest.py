import datetime as dt

from pyspark.sql import functions as F

from orderlake.operators import churn as ops
from orderlake.plans import churn_model
from orderlake.plans.common import silver
from tests.rows import spark_rows


def test_labels_at_several_cutoffs_equal_those_of_each(spark, sf001):
    tx = silver(spark, sf001)
    cutoffs = [dt.datetime(2023, m, d, 9, 30, tzinfo=dt.timezone.utc) for m, d in ((1, 5), (4, 5), (7, 4))]
    together = ops.churn_labels_at(tx, [F.lit(c) for c in cutoffs])
    for cutoff in cutoffs:
        alone = spark_rows(ops.churn_labels(tx, F.lit(cutoff)))
        assert alone and spark_rows(together.where(F.col("cutoff") == F.lit(cutoff)).drop("cutoff")) == alone


def test_later_orders_never_change_an_earlier_model(spark, sf001, scratch):
    """Orders after a tested cutoff's label window are replaced by made-up ones."""
    landing = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    cutoffs = [dt.datetime(2022, 12, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=90 * i) for i in range(3)]
    late = F.col("invoice_date") > "2023-06-01"
    other = landing.where(~late | late.isNull()).unionByName(landing.where(late).withColumns({"customer_id": F.lit("1.0"), "price": F.lit("99")}))
    other.write.parquet(f"{scratch}/other/landing_lines.parquet")
    first, second = churn_model.churn_backtest(spark, sf001, cutoffs).orderBy("cutoff").collect()
    changed, later = churn_model.churn_backtest(spark, f"{scratch}/other", cutoffs).orderBy("cutoff").collect()
    assert changed == first and later != second
    assert first.test_customers == second.train_customers > 0 and 0 <= first.accuracy <= 1 and 0 <= first.auc <= 1


def test_default_cutoffs_end_at_the_churn_cutoff(spark, sf001):
    rows = churn_model.churn_backtest(spark, sf001).orderBy("cutoff").collect()
    cutoff = ops.churn_cutoff(silver(spark, sf001)).first().cutoff
    assert [r.cutoff for r in rows] == [cutoff - dt.timedelta(days=90 * i) for i in (2, 1, 0)]
    labels = ops.churn_labels(silver(spark, sf001)).agg(F.count("*"), F.sum("churned")).first()
    assert (rows[-1].test_customers, rows[-1].churners) == tuple(labels)


def test_no_orders_give_no_rows(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/landing_lines.parquet").limit(0).write.parquet(f"{scratch}/landing_lines.parquet")
    assert churn_model.churn_backtest(spark, scratch).count() == 0
