import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.ml import model as churn_model
from orderlake.ml.serving import validate_requests
from orderlake.ml.split import class_quotas, stratified_split
from orderlake.plans import churn_model as jobs
from tests.rows import assert_matches_sql, spark_rows


def test_split_matches_sql(spark, sf001):
    assert_matches_sql(jobs.stratified_split(spark, sf001), sf001, jobs.STRATIFIED_SPLIT_SQL)


def test_weights_match_sql(spark, sf001):
    assert_matches_sql(jobs.balanced_class_weights(spark, sf001), sf001, jobs.BALANCED_CLASS_WEIGHTS_SQL)


def test_quotas_reproduce_published_test_set():
    assert class_quotas({1: 3404, 0: 1638}, 0.2) == {1: 681, 0: 328}
    assert sum(class_quotas({1: 8, 0: 7}, 0.2).values()) == 3


def test_split_is_independent_of_partitioning(spark):
    rows = [(f"c{i}", i % 3 == 0) for i in range(500)]
    df = spark.createDataFrame(rows, "customer_id string, churned boolean").withColumn("churned", F.col("churned").cast("int"))
    one = spark_rows(stratified_split(df.coalesce(1)))
    many = spark_rows(stratified_split(df.repartition(7)))
    assert one == many
    test = [r for r in one if r[2] == "test"]
    assert len(test) == 100 and sum(r[1] for r in test) == round(100 * 167 / 500)


def _planted(spark, n=600, seed=7):
    """Customers made up for the test: churners have long recency and few orders."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        churned = int(rng.random() < 0.6)
        recency = int(rng.integers(200, 400) if churned else rng.integers(0, 150))
        frequency = int(rng.integers(1, 3) if churned else rng.integers(3, 12))
        monetary = None if i % 50 == 0 else float(rng.normal(100 if churned else 400, 30))
        rows.append((f"c{i:04d}", recency, frequency, monetary, churned))
    return spark.createDataFrame(rows, "customer_id string, recency_days int, frequency bigint, monetary double, churned int")


def test_forest_learns_planted_signal_and_reloads_identically(spark, scratch):
    labelled = stratified_split(_planted(spark))
    train = labelled.where("split = 'train'")
    test = labelled.where("split = 'test'")
    weights = jobs.class_weights(train)
    fitted = churn_model.fit(churn_model.forest_pipeline(), churn_model.with_class_weights(train, weights))
    scored = churn_model.churn_probability(fitted, test)
    accuracy = scored.agg(F.avg((F.col("churn_label") == F.col("churned")).cast("double"))).first()[0]
    majority = max(test.agg(F.avg("churned")).first()[0], 1 - test.agg(F.avg("churned")).first()[0])
    assert accuracy > majority + 0.1
    probs = [r[0] for r in scored.select("churn_probability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    path = churn_model.save_model(fitted, f"{scratch}/model")
    again = churn_model.churn_probability(churn_model.load_model(spark, path), test)
    assert spark_rows(again) == spark_rows(scored)
    importances = [r["importance"] for r in churn_model.importances(fitted, spark).collect()]
    assert all(v >= 0 for v in importances) and math.isclose(sum(importances), 1.0, abs_tol=1e-9)


def test_missing_model_fails(spark, scratch):
    with pytest.raises(churn_model.ModelMissingError):
        churn_model.load_model(spark, f"{scratch}/nothing-here")


def _expected_error(body):
    """Brute-force reading of the request rules with the json module."""
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        return "body"
    if not isinstance(doc, dict):
        return "body"

    def integer_ok(v):
        if isinstance(v, bool) or v is None:
            return False
        if isinstance(v, int):
            return True
        if isinstance(v, float):
            return v.is_integer()
        if isinstance(v, str):
            s = v[1:] if v[:1] in "+-" else v
            return s.isdigit() and s.isascii()
        return False

    def number_ok(v):
        if isinstance(v, bool) or v is None:
            return False
        if isinstance(v, (int, float)):
            return True
        if isinstance(v, str):
            try:
                json.loads(v.strip())
                return isinstance(json.loads(v.strip()), (int, float))
            except ValueError:
                return False
        return False

    for name, ok in (("recency_days", integer_ok), ("frequency", integer_ok), ("monetary", number_ok)):
        if not ok(doc.get(name)):
            return name
    return None


# Made-up request bodies for the test, valid and malformed.
BODIES = [
    '{"recency_days": 10, "frequency": 5, "monetary": 150.0}',
    '{"recency_days": 183.0, "frequency": "12", "monetary": "1.5"}',
    '{"recency_days": 10.5, "frequency": 2, "monetary": 3}',
    '{"recency_days": "ten", "frequency": 2, "monetary": 3}',
    '{"recency_days": 4, "frequency": null, "monetary": 3}',
    '{"recency_days": 4, "frequency": 2}',
    '{"recency_days": 4, "frequency": 2, "monetary": 457, "customer_id": "20155.0"}',
    '{"recency_days": 4, "frequency": "-3", "monetary": "abc"}',
    'recency_days=476&frequency=3',
    '[1, 2]',
    '{"recency_days": 4, "frequency": 2, "monetary": 1',
    None,
]


def test_request_validation_matches_brute_force(spark):
    requests = spark.createDataFrame(list(enumerate(BODIES)), "request_id bigint, body string")
    got = {r["request_id"]: r["error"] for r in validate_requests(requests).collect()}
    assert got == {i: _expected_error(b) for i, b in enumerate(BODIES)}


def test_request_validation_on_the_table(spark, sf001):
    requests = spark.read.parquet(f"{sf001}/predict_requests.parquet")
    got = {r["request_id"]: r["error"] for r in validate_requests(requests).collect()}
    want = {r["request_id"]: _expected_error(r["body"]) for r in requests.collect()}
    assert got == want


def _isotonic_brute_force(pairs):
    """Pool-adjacent-violators over pooled equal scores, then linear interpolation."""
    by_score = {}
    for p, y in pairs:
        total, count = by_score.get(p, (0.0, 0))
        by_score[p] = (total + y, count + 1)
    blocks = []
    for p in sorted(by_score):
        total, count = by_score[p]
        blocks.append([[p], total, count])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][2] > blocks[-1][1] / blocks[-1][2]:
            last = blocks.pop()
            blocks[-1][0] += last[0]
            blocks[-1][1] += last[1]
            blocks[-1][2] += last[2]
    xs, fs = [], []
    for scores, total, count in blocks:
        for p in scores:
            xs.append(p)
            fs.append(total / count)
    return lambda x: float(np.interp(x, xs, fs))


def test_calibration_matches_brute_force(spark, sf01):
    calibrated = jobs.calibrate_scores(spark, sf01)
    labels = {r["customer_id"]: r["churned"] for r in jobs.churn_labels(spark, sf01).collect()}
    crm = [r for r in spark.read.parquet(f"{sf01}/crm_scores.parquet").collect() if r["churn_probability"] is not None]
    pairs = [(r["churn_probability"], labels[r["customer_id"]]) for r in crm if r["customer_id"] in labels]
    f = _isotonic_brute_force(pairs)
    got = {r["customer_id"]: r["calibrated"] for r in calibrated.collect()}
    assert set(got) == {r["customer_id"] for r in crm}
    for r in crm:
        assert math.isclose(got[r["customer_id"]], f(r["churn_probability"]), abs_tol=1e-9)
    fitted_mean = np.mean([got[c] for c in got if c in labels])
    assert math.isclose(fitted_mean, np.mean([y for _, y in pairs]), abs_tol=1e-9)


def test_churn_refresh_merges_every_labelled_customer(spark, sf001, scratch):
    import datetime as dt
    stamp = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    merged = jobs.churn_refresh(spark, sf001, stamp, lake=scratch).collect()
    by_id = {r["customer_id"]: r for r in merged}
    assert len(by_id) == len(merged)
    features = {r["customer_id"]: r for r in jobs.scoring_features(spark, sf001).collect()}
    for cid, f in features.items():
        row = by_id[cid]
        assert row["scored_at"].replace(tzinfo=None) == stamp.replace(tzinfo=None)
        assert (row["recency_days"], row["frequency"], row["monetary"]) == (f["recency_days"], f["frequency"], f["monetary"])
        assert 0.0 <= row["churn_probability"] <= 1.0
        assert row["churn_label"] == int(row["churn_probability"] > 0.5)
    before = {r["customer_id"]: r for r in spark.read.parquet(f"{sf001}/crm_scores.parquet").collect()}
    for cid, row in before.items():
        if cid not in features:
            assert by_id[cid] == row


def test_push_with_missing_model_fails_before_writing(spark, sf001, scratch):
    with pytest.raises(churn_model.ModelMissingError):
        jobs.push_churn_scores(spark, sf001, model_path=f"{scratch}/absent", lake=f"{scratch}/crm")
    import os
    assert not os.path.exists(f"{scratch}/crm")


def test_report_reproduces_published_figures(spark):
    from orderlake.ml.report import classification_report
    pairs = [(0, 0)] * 211 + [(0, 1)] * 117 + [(1, 0)] * 113 + [(1, 1)] * 568
    report = {r["label"]: r for r in classification_report(
        spark.createDataFrame(pairs, "y int, p int"), "y", "p").collect()}
    rounded = {k: (round(r["precision"], 2), round(r["recall"], 2), round(r["f1"], 2), r["support"])
               for k, r in report.items()}
    assert rounded["0"] == (0.65, 0.64, 0.65, 328)
    assert rounded["1"] == (0.83, 0.83, 0.83, 681)
    assert rounded["accuracy"][:3] == (0.77, 0.77, 0.77) and rounded["accuracy"][3] == 1009
    assert rounded["macro avg"][2] == 0.74 and rounded["weighted avg"][2] == 0.77


def test_report_with_an_empty_class_reads_zero(spark):
    from orderlake.ml.report import classification_report
    report = {r["label"]: r for r in classification_report(
        spark.createDataFrame([(1, 1), (1, 1)], "y int, p int"), "y", "p").collect()}
    assert report["0"]["precision"] == 0.0 and report["0"]["f1"] == 0.0 and report["accuracy"]["f1"] == 1.0


def test_class_quotas_properties():
    from fractions import Fraction

    from hypothesis import given
    from hypothesis import strategies as st

    @given(st.integers(0, 10_000), st.integers(0, 10_000), st.sampled_from([0.1, 0.2, 0.25, 0.3]))
    def check(zeros, ones, share):
        counts = {c: k for c, k in ((0, zeros), (1, ones)) if k}
        quotas = class_quotas(counts, share)
        n = zeros + ones
        test_size = math.ceil(Fraction(str(share)) * n)
        assert sum(quotas.values()) == test_size
        for c, k in counts.items():
            proportional = Fraction(test_size * k, n)
            assert 0 <= quotas[c] <= k and abs(quotas[c] - proportional) < 1

    check()
