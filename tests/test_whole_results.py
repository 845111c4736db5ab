"""Results written out by hand for input that is easily lost or misread. All rows are made up."""

import datetime as dt
import os

from pyspark.sql import functions as F

from orderlake.functions import int32_from_text, money_sum
from orderlake.ml.model import auc, churn_probability, fit, forest_pipeline
from orderlake.ml.serving import score_requests, validate_requests
from orderlake.operators.monitoring import freshness, reconcile
from orderlake.plans.refresh import backfill_silver, land_bronze
from orderlake.sources.landing import read_landing_csv


def test_money_sums_keep_huge_and_tiny_amounts(spark):
    rows = [("huge", 2.0e14)] + [("tiny", 0.00004)] * 100_000 + [("beyond", 1e25), ("beyond", 1.0), ("none", None)]
    sums = spark.createDataFrame(rows, "kind string, amount double").groupBy("kind").agg(money_sum(F.col("amount")).alias("total"))
    assert {r.kind: r.total for r in sums.collect()} == {"huge": 2.0e14, "tiny": 4.0, "beyond": 1e25, "none": None}


def test_each_csv_file_is_read_by_its_own_header(spark, scratch):
    files = {"a": 'Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n1,S1,"x, ""y""",2,2023-01-01 00:00:00,3.5,7,France\n',
             "b": "StockCode,Invoice,Channel,Quantity,Description,InvoiceDate,Price,Customer ID,Country\nS2,2,web,4,z,2023-01-01 00:00:00,1.5,8,Spain\n"}
    for name, text in files.items():
        os.makedirs(f"{scratch}/{name}")
        with open(f"{scratch}/{name}/lines_20230101.csv", "w") as file:
            file.write(text)
    rows = read_landing_csv(spark, f"{scratch}/*/lines_20230101.csv").orderBy("invoice").collect()
    assert [(r.invoice, r.stock_code, r.description, r.quantity, r.channel) for r in rows] == [("1", "S1", 'x, "y"', "2", None), ("2", "S2", "z", "4", "web")]


def test_area_under_the_curve_is_exact_for_many_scores(spark):
    rows = [(((i * 7919) % 5000) / 5000, int((i * 7919) % 5000 + (i * 104729) % 3000 > 4000)) for i in range(5000)]
    churned = sorted(s for s, y in rows if y)
    ranks = {s: k + 1 for k, s in enumerate(sorted(s for s, _ in rows))}
    n, m = len(churned), len(rows) - len(churned)
    want = (sum(ranks[s] for s in churned) - n * (n + 1) / 2) / (n * m)
    assert abs(auc(spark.createDataFrame(rows, "churn_probability double, churned int")) - want) < 1e-12


def test_odd_requests_are_answered_and_spoil_no_other(spark):
    customers = spark.createDataFrame([(float(i), float(i % 5), 10.0 * i, 0, 1.0) for i in range(40)],
                                      "recency_days double, frequency double, monetary double, churned int, weight double")
    model = fit(forest_pipeline(), customers)
    assert {r.churn_probability for r in churn_probability(model, customers).collect()} == {0.0}
    bodies = ['{"recency_days": 12345678901234567890123, "frequency": 1, "monetary": 1}', '{"recency_days": 10.00000000001, "frequency": 1, "monetary": 1}',
              '{"recency_days": 10.0, "recency_days": 11, "frequency": 1, "monetary": 1}', '{"recency_days": 10.5, "frequency": 1, "monetary": 1}',
              '{"recency_days": "12\\n", "frequency": 1, "monetary": 1}', "[]"]
    requests = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    errors = {r.request_id: r.error for r in score_requests(model, requests).collect()}
    assert errors == {0: None, 1: "recency_days", 2: None, 3: "recency_days", 4: "recency_days", 5: "body"}
    assert validate_requests(requests).count() == len(bodies)


def test_a_line_break_does_not_end_a_number(spark):
    row = spark.createDataFrame([("6\n", "6")], "a string, b string").select(int32_from_text(F.col("a")).alias("a"), int32_from_text(F.col("b")).alias("b")).first()
    assert (row.a, row.b) == (None, 6)


def test_a_cent_apart_still_matches(spark):
    day = dt.date(2023, 1, 1)
    live = spark.createDataFrame([(day, 1, 1.01)], "order_date date, live_orders long, live_revenue double")
    batch = spark.createDataFrame([(day, 1, 1.00)], "order_date date, batch_orders long, batch_revenue double")
    assert reconcile(live, batch).first().status == "match"


def test_freshness_before_the_first_date_has_no_rows(spark):
    arrivals = spark.createDataFrame([(dt.date(2023, 1, 5), dt.datetime(2023, 1, 6, 2))], "run_date date, file_modified_at timestamp")
    assert freshness(arrivals, dt.datetime(2022, 1, 1)).count() == 0


def test_failing_dates_stay_out_of_silver_on_a_lake_that_holds_them(spark, sf001, scratch):
    land_bronze(spark, sf001, lake=scratch)
    used = backfill_silver(spark, sf001, lake=scratch)
    fresh = backfill_silver(spark, sf001)
    failing = spark.read.parquet(f"{scratch}/gate_decisions").where("not passed").select(F.col("run_date").alias("ingest_date"))
    assert used.count() == fresh.count() and used.join(failing, "ingest_date", "left_semi").isEmpty()
