from pyspark.sql import functions as F

from orderlake.plans import recovery, refresh
from orderlake.plans.nightly import stored_silver
from orderlake.sources.bronze import PARTITION
from tests.rows import assert_matches_sql, spark_rows


def test_good_lines_reach_silver_and_bad_ones_the_quarantine(spark, sf001, scratch):
    refresh.backfill_silver(spark, sf001, lake=scratch)
    passing = spark_rows(stored_silver(spark, scratch))
    lines = recovery.recover_failed_drops(spark, sf001, lake=scratch)
    assert_matches_sql(lines, sf001, recovery.RECOVER_FAILED_DROPS_SQL)

    # As plain rows, since a rerun replaces the files behind the first result.
    failing = spark.createDataFrame(lines.select(F.col("run_date").alias(PARTITION)).distinct().collect(), f"{PARTITION} date")
    good, bad = lines.where("size(failed_columns) = 0"), lines.where("size(failed_columns) > 0")
    assert good.count() and bad.count()

    def state():
        silver, quarantine = stored_silver(spark, scratch), spark.read.parquet(f"{scratch}/quarantine")
        return (spark_rows(silver.join(failing, PARTITION, "left_anti").select(silver.columns)),
                spark_rows(silver.join(failing, PARTITION).select("invoice_id", "product_id", "customer_id", PARTITION)),
                spark_rows(quarantine.select("invoice", "source_file", "quantity", "failed_columns")))
    before = state()
    assert before == (passing, spark_rows(good.select("invoice", "stock_code", "customer_id", "run_date")),
                      spark_rows(bad.select("invoice", "source_file", "quantity", "failed_columns")))
    recovery.recover_failed_drops(spark, sf001, lake=scratch)
    assert state() == before


def test_no_drops_to_recover(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/landing_lines.parquet").limit(0).write.parquet(f"{scratch}/landing_lines.parquet")
    assert recovery.recover_failed_drops(spark, scratch, lake=f"{scratch}/lake").count() == 0
