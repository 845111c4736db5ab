"""Streamed churn scores against features of all orders at once."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.ml.model import ModelMissingError, load_model, score_customers
from orderlake.operators.churn import rfm_features_as_of
from orderlake.plans import live as jobs
from orderlake.plans.churn_model import scores_for_crm, train
from orderlake.plans.common import RUN_TIME, silver
from orderlake.sources.tables import upsert
from orderlake.streaming.live import live_silver_rows
from orderlake.streaming.scores import order_lines, read_live_scores, start_live_scores
from orderlake.streaming.sources import stream_folder
from tests.rows import spark_rows

AS_OF = dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc)


def expected(spark, data_dir, model, as_of):
    """The CRM table from one batch over history and messages."""
    since = F.lit(jobs.LIVE_SINCE)
    live = live_silver_rows(spark.read.parquet(f"{data_dir}/order_messages.parquet")).where(F.col("invoice_date") >= since)
    lines = silver(spark, data_dir).where(F.col("invoice_date") < since).unionByName(live)
    ordered = live.where(F.col("invoice_date") < F.lit(as_of)).select("customer_id").distinct()
    features = rfm_features_as_of(lines, F.lit(as_of)).join(ordered, "customer_id", "left_semi")
    return upsert(spark.read.parquet(f"{data_dir}/crm_scores.parquet"), scores_for_crm(score_customers(model, features, F.lit(RUN_TIME))), ["customer_id"])


def test_triggers_and_restarts_dont_change_the_scores(spark, sf001, scratch):
    model_path = train(spark, sf001, f"{scratch}/training").model_path
    model = load_model(spark, model_path)
    whole = jobs.live_churn_scores(spark, sf001, model_path, f"{scratch}/whole")
    assert spark_rows(whole) == spark_rows(expected(spark, sf001, model, RUN_TIME))

    # The same messages in several files and stops, the newest first, with history arriving among them.
    landing, messages = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("landing_lines", "order_messages"))
    crm = spark.read.parquet(f"{sf001}/crm_scores.parquet")
    for number in range(3):
        messages.where(F.col("offset") % 3 == 2 - number).coalesce(1).write.mode("append").parquet(f"{scratch}/messages")
        landing.where(F.length("invoice") % 3 == number).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        lines = order_lines(stream_folder(spark, f"{scratch}/landing", landing.schema), stream_folder(spark, f"{scratch}/messages", messages.schema, 1), jobs.LIVE_SINCE, AS_OF)
        start_live_scores(model, lines, crm, f"{scratch}/scores", f"{scratch}/checkpoint", AS_OF, RUN_TIME, available_now=True).awaitTermination()
    assert spark_rows(read_live_scores(crm, f"{scratch}/scores")) == spark_rows(expected(spark, sf001, model, AS_OF))


def test_a_missing_model_stops_the_job(spark, sf001, scratch):
    with pytest.raises(ModelMissingError):
        jobs.live_churn_scores(spark, sf001, f"{scratch}/none", f"{scratch}/scores")
