from pyspark.sql import functions as F

from orderlake.__main__ import main
from orderlake.plans import refresh
from orderlake.sources.tables import read_current


def _days(spark, data_dir):
    decisions = refresh.gate_by(refresh.with_run_date(refresh.landing_lines(spark, data_dir)), ["run_date"])
    passing = decisions.where("passed").agg(F.max("run_date")).first()[0]
    failing = decisions.where("NOT passed").agg(F.max("run_date")).first()[0]
    return passing, failing


def test_gate_exit_status(spark, sf001):
    passing, failing = _days(spark, sf001)
    assert main(["gate", sf001, "--run-date", passing.isoformat()]) == 0
    assert main(["gate", sf001, "--run-date", failing.isoformat()]) == 1


def test_run_stores_the_result(spark, sf001, scratch):
    passing, _ = _days(spark, sf001)
    assert main(["run", "daily_refresh", sf001, "--run-date", passing.isoformat(), "--output", f"{scratch}/out"]) == 0
    assert main(["run", "upsert_scores", sf001, "--lake", f"{scratch}/lake"]) == 0
    assert read_current(spark, f"{scratch}/lake/crm_scores").count() > 0
    stored = spark.read.parquet(f"{scratch}/out")
    assert stored.count() > 0 and {r[0] for r in stored.select("ingest_date").distinct().collect()} == {passing}
