import pytest

from orderlake.plans import gold
from orderlake.plans.crm import merge_scores
from orderlake.sources.tables import read_current, replace_current
from tests.rows import spark_rows


def _scores(spark, sf001, ids):
    """Made-up scores of customers that the CRM doesn't hold yet."""
    crm = spark.read.parquet(f"{sf001}/crm_scores.parquet")
    rows = [(i, 0.5, 1, 10, 2, 9.5) for i in ids]
    made = spark.createDataFrame(rows, "customer_id string, churn_probability double, churn_label int, recency_days int, frequency int, monetary double")
    return made.selectExpr("*", "timestamp '2024-01-01' AS scored_at").select(*crm.columns)


def test_merges_build_on_each_other_and_repeat_without_effect(spark, sf001, scratch):
    before = spark.read.parquet(f"{sf001}/crm_scores.parquet").count()
    merge_scores(spark, sf001, _scores(spark, sf001, ["new-1"]), scratch)
    both = spark_rows(merge_scores(spark, sf001, _scores(spark, sf001, ["new-2"]), scratch))
    assert len(both) == before + 2
    assert spark_rows(merge_scores(spark, sf001, _scores(spark, sf001, ["new-2"]), scratch)) == both


def test_failed_write_leaves_the_table_as_it_was(spark, scratch):
    path = f"{scratch}/table"
    assert read_current(spark, path) is None
    replace_current(spark.range(3).toDF("x"), path)
    with pytest.raises(Exception, match="made up"):
        replace_current(spark.range(9).selectExpr("CASE WHEN id < 8 THEN id ELSE raise_error('made up') END AS x"), path)
    assert read_current(spark, path).count() == 3
    assert replace_current(read_current(spark, path).where("x > 0"), path).count() == read_current(spark, path).count() == 2


def test_customer_master_goes_on_from_the_stored_one(spark, sf001, scratch):
    first = spark_rows(gold.customer_master_merge(spark, sf001, lake=scratch))
    assert spark_rows(gold.customer_master_merge(spark, sf001, lake=scratch)) == first
