import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.operators import churn
from orderlake.operators.quality import QualityGateError
from orderlake.plans import nightly, refresh
from orderlake.sources.tables import read_current
from tests.rows import spark_rows


def test_two_nights_on_one_lake(spark, sf001, scratch, monkeypatch):
    """Two runs, one of them again, a failing drop, and a run that breaks before anything is published."""
    scores = nightly.catch_up(spark, sf001, lake=scratch).cache()
    dates = nightly.passing_run_dates(spark, sf001, 2)
    features = churn.rfm_features(nightly.stored_silver(spark, scratch)).select("customer_id", "recency_days", "frequency", "monetary")
    scored = scores.where(F.col("scored_at") == F.lit(dt.datetime.combine(dates[1] + dt.timedelta(days=1), dt.time(6), dt.timezone.utc)))
    assert spark_rows(scored.select(features.columns)) == spark_rows(features)
    assert scored.where("churn_probability BETWEEN 0 AND 1 AND churn_label = int(churn_probability > 0.5)").count() == features.count()
    crm = spark.read.parquet(f"{sf001}/crm_scores.parquet")
    assert spark_rows(scores.join(features, "customer_id", "left_anti").select(crm.columns)) == spark_rows(crm.join(features, "customer_id", "left_anti").select(crm.columns))

    def state():
        return nightly.stored_silver(spark, scratch).drop("ingested_at").count(), spark_rows(read_current(spark, f"{scratch}/crm_scores"))
    complete = refresh.backfill_silver(spark, sf001, lake=f"{scratch}/all")
    assert spark_rows(nightly.stored_silver(spark, scratch).drop("ingested_at")) == spark_rows(complete.drop("ingested_at"))
    before = state()
    assert spark_rows(nightly.nightly_run(spark, sf001, dates[1], scratch).drop("scored_at")) == spark_rows(scores.drop("scored_at"))
    assert state() == before

    failing = refresh.gate_by(refresh.with_run_date(refresh.landing_lines(spark, sf001)), ["run_date"]).where("NOT passed").first().run_date
    with pytest.raises(QualityGateError):
        nightly.nightly_run(spark, sf001, failing, scratch)

    def broken(*args):
        raise RuntimeError("made up")
    monkeypatch.setattr(nightly, "train", broken)
    with pytest.raises(RuntimeError, match="made up"):
        nightly.nightly_run(spark, sf001, dates[0], scratch)
    assert state() == before


def test_no_drops_leave_the_stored_scores(spark, sf001, scratch):
    spark.read.parquet(f"{sf001}/landing_lines.parquet").limit(0).write.parquet(f"{scratch}/landing_lines.parquet")
    spark.read.parquet(f"{sf001}/crm_scores.parquet").write.parquet(f"{scratch}/crm_scores.parquet")
    assert nightly.catch_up(spark, scratch, lake=f"{scratch}/lake").count() == spark.read.parquet(f"{scratch}/crm_scores.parquet").count()
