import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from orderlake.operators import churn
from orderlake.operators.conform import conform_transactions, deduplicate_silver
from orderlake.operators.masking import mask_customer_pii
from orderlake.operators.quality import gate_report
from orderlake.schemas import SILVER_SCHEMA
from orderlake.sources.landing import read_landing_csv
from orderlake.sources.messages import encode_order_messages, parse_order_messages
from orderlake.sources.tables import MergeKeyError, upsert

# Ten made-up landing lines: a repeat, a quoted quote and comma, a refund, a
# zero price, a missing invoice, another date layout, a word quantity, an
# adjustment and a missing stock code.
LANDING_CSV = '''Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country
1001,A1,MUG,6,2011-01-10 09:00:00,2.5,101.0,United Kingdom
1001,A1,MUG,6,2011-01-10 09:00:00,2.5,101.0,United Kingdom
1001,B2,"FRAME 7"" OAK, DARK",2,2011-01-10 09:00:00,10.0,101.0,United Kingdom
C1002,A1,MUG,-1,2011-01-11 10:00:00,2.5,101.0,United Kingdom
1003,C3,,4,2011-02-01 12:00:00,0.0,,France
,A1,MUG,1,2011-02-02 12:00:00,2.5,102.0,France
1004,A1,MUG,3,02/03/2011 8:26,2.5,102.0,France
1005,A1,MUG,six,2011-02-04 08:00:00,2.5,103.0,Germany
A1006,B,ADJUSTMENT,1,2011-02-05 08:00:00,-100.0,,United Kingdom
1007,,LAMP,1,2011-02-06 08:00:00,4.0,103.0,Germany
'''


@pytest.fixture()
def landing(spark, scratch):
    path = f"{scratch}/landing/lines_20110210.csv"
    import os
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(LANDING_CSV)
    return read_landing_csv(spark, path)


def test_csv_lines_conform_to_silver(landing):
    silver = conform_transactions(landing, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    rows = silver.collect()
    assert len(rows) == 9
    assert sum(r["invoice_date"] is None for r in rows) == 1
    assert sum(r["revenue"] is None for r in rows) == 1
    assert sum(r["revenue"] for r in rows if r["revenue"] is not None) == pytest.approx(-41.0)
    assert any(r["description"] == 'FRAME 7" OAK, DARK' for r in rows)
    assert deduplicate_silver(silver).count() == 8
    assert landing.first()["source_file"].endswith("lines_20110210.csv")


def test_csv_gate_fails_on_four_columns(landing):
    report = {r["column"]: r for r in gate_report(landing).collect()}
    failing = {c for c, r in report.items() if not r["success"]}
    assert failing == {"invoice", "stock_code", "quantity", "price"}
    assert all(report[c]["unexpected_count"] == 1 for c in failing)
    assert report["customer_id"]["unexpected_count"] == 2 and report["customer_id"]["success"]
    assert not report["invoice"]["passed"]


def _silver(spark, rows):
    data = []
    for customer, invoice, when, revenue in rows:
        t = None if when is None else dt.datetime.fromisoformat(when).replace(tzinfo=dt.timezone.utc)
        data.append((invoice, "P", None, 1, t, float(revenue), customer, "X", None, float(revenue)))
    return spark.createDataFrame(data, SILVER_SCHEMA)


BOUNDARY_ROWS = [
    ("a", "1", "2011-06-11 23:59:00", 10), ("a", "1", "2011-06-11 23:59:00", 5), ("a", "2", "2011-07-01 00:00:00", 7),
    ("b", "3", "2011-06-12 11:59:59", 20), ("b", "4", "2011-06-12 12:00:00", 99),
    ("c", "5", "2010-01-01 00:00:00", 30), ("c", "6", "2011-09-10 12:00:00", 1),
    ("d", "7", "2011-06-01 00:00:00", 40), ("d", "C8", "2011-06-02 00:00:00", -50), ("d", "9", "2011-09-10 12:00:01", 1),
    ("e", "10", "2011-12-09 12:00:00", 1),
    ("f", "11", "2011-05-13 00:00:00", 8), ("f", "C12", "2011-08-01 00:00:00", -8),
    ("g", "13", None, 1),
    (None, "14", "2012-01-01 00:00:00", 1),
]


def test_churn_boundaries(spark):
    silver = _silver(spark, BOUNDARY_ROWS)
    cutoff = churn.churn_cutoff(silver).first()["cutoff"]
    assert cutoff.replace(tzinfo=None) == dt.datetime(2011, 6, 12, 12, 0)
    labels = {r["customer_id"]: (r["recency_days"], r["frequency"], r["monetary"], r["churned"])
              for r in churn.churn_labels(silver).collect()}
    assert labels == {"a": (1, 1, 15.0, 0), "b": (0, 1, 20.0, 1), "c": (527, 1, 30.0, 0),
                      "d": (10, 2, -10.0, 1), "f": (30, 1, 8.0, 0)}
    features = {r["customer_id"]: tuple(r)[1:] for r in churn.rfm_features(silver).collect()}
    assert features == {k: v[:3] for k, v in labels.items()}
    horizons = {r["horizon_days"]: r["churners"] for r in churn.churn_rate_by_horizon(silver).collect()}
    assert horizons[90] == 2 and horizons[30] >= horizons[60] >= horizons[90]


def test_later_rows_change_only_the_label(spark):
    base = _silver(spark, BOUNDARY_ROWS)
    shifted = _silver(spark, [r for r in BOUNDARY_ROWS if r[1] != "6"] + [("c", "6b", "2011-12-01 00:00:00", 999)])
    before = {r["customer_id"]: tuple(r)[1:4] for r in churn.churn_labels(base).collect()}
    after = {r["customer_id"]: tuple(r)[1:4] for r in churn.churn_labels(shifted).collect()}
    assert before == after


def test_upsert_example(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("b", 5), ("c", 3)], "k string, v int")
    merged = upsert(target, source, ["k"])
    assert sorted(map(tuple, merged.collect())) == [("a", 1), ("b", 5), ("c", 3)]
    assert sorted(map(tuple, upsert(merged, source, ["k"]).collect())) == [("a", 1), ("b", 5), ("c", 3)]
    for bad in ([(None, 1)], [("b", 1), ("b", 2)]):
        with pytest.raises(MergeKeyError):
            upsert(target, spark.createDataFrame(bad, "k string, v int"), ["k"])


def test_masking_hides_personal_data(spark):
    # Made-up personal data for the test.
    changes = spark.createDataFrame([
        (1, "7", "Ada Quill", " Ada.Quill@Example.com", "+44 7700 900243", "UK", None, None),
        (2, "7", "Ada Quill", "ada.quill@example.com ", "12", "UK", None, None),
        (3, "8", "Bo Fenn", None, None, "FR", None, None),
    ], "change_id bigint, customer_id string, full_name string, email string, phone string, "
       "country string, updated_at timestamp, extracted_at timestamp")
    rows = mask_customer_pii(changes, "made-up key").orderBy("change_id").collect()
    assert [r["full_name"] for r in rows] == [None, None, None]
    assert rows[0]["email_token"] == rows[1]["email_token"] and rows[2]["email_token"] is None
    assert "@" not in rows[0]["email_token"] and "quill" not in rows[0]["email_token"].lower()
    assert rows[0]["phone_masked"].endswith("243") and len(re.findall(r"[0-9]", rows[0]["phone_masked"])) == 3
    assert rows[1]["phone_masked"] == "12" and rows[2]["phone_masked"] is None
    other = mask_customer_pii(changes, "another").orderBy("change_id").first()
    assert other["email_token"] != rows[0]["email_token"]
    with pytest.raises(ValueError):
        mask_customer_pii(changes, "")


def test_published_messages_parse_back(spark, sf001):
    landing = spark.read.parquet(f"{sf001}/landing_lines.parquet")
    round_trip = parse_order_messages(encode_order_messages(landing))
    silver = conform_transactions(landing)
    got = sorted(map(tuple, round_trip.where(F.col("Invoice").isNotNull()).select(
        "Invoice", "StockCode", "Description", "Quantity", "invoice_date", "Price", "Country").collect()), key=repr)
    want = sorted(map(tuple, silver.select(
        "invoice_id", "product_id", "description", "quantity", "invoice_date", "price", "country").collect()), key=repr)
    assert got == want


def test_money_sum_is_the_same_for_any_partitioning(spark):
    from orderlake.functions import money_sum
    # Made-up line amounts with many decimals and signs, as quantity times price gives.
    rng = __import__("random").Random(11)
    amounts = [(rng.randint(-50, 200) * rng.choice([0.1, 0.07, 2.05, 3.33, 19.99]),) for _ in range(5000)]
    df = spark.createDataFrame(amounts, "revenue double")
    totals = {df.repartition(n).agg(money_sum(F.col("revenue"))).first()[0] for n in (1, 3, 7, 16)}
    assert len(totals) == 1


def test_silver_lines_are_dealt_out_before_they_are_grouped(spark):
    text = "invoice string, stock_code string, description string, quantity string, invoice_date string, price string, customer_id string, country string"
    plan = deduplicate_silver(conform_transactions(spark.createDataFrame([], text)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]
