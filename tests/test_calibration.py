import random

import pytest

from orderlake.ml.calibration import calibrate, isotonic_ranges
from orderlake.plans import churn, churn_model


def fitted(pairs):
    """The best non-decreasing fit, by the largest mean over the scores up to and the smallest over those from each score on."""
    points = sorted({p for p, _ in pairs})
    of = {p: [y for q, y in pairs if q == p] for p in points}

    def mean(i, j):
        values = [y for p in points[i: j + 1] for y in of[p]]
        return sum(values) / len(values)
    return {p: max(min(mean(i, j) for j in range(k, len(points))) for i in range(k + 1)) for k, p in enumerate(points)}


@pytest.mark.parametrize("parts", [1, 3, 40])
def test_fit_equals_a_plain_one(spark, parts):
    pick = random.Random(parts)
    pairs = [(round(pick.random(), 2), int(pick.random() < 0.5)) for _ in range(60)] + [(0.5, 1), (0.5, 0), (0.123456789, 1)]
    want = fitted(pairs)
    ranges = isotonic_ranges(spark.createDataFrame(pairs, "p double, y int"), "p", "y", parts).cache()
    asked = sorted({*want, *(i / 997 for i in range(998)), -3.0, 7.5})
    found = {r.p: r.calibrated for r in calibrate(spark.createDataFrame([(p,) for p in asked], "p double"), ranges, "p").collect()}
    assert sorted(found) == asked
    knots = sorted(want)
    for p in asked:
        low, high = max((k for k in knots if k <= p), default=knots[0]), min((k for k in knots if k >= p), default=knots[-1])
        share = (p - low) / (high - low) if low < high else 0
        assert found[p] == pytest.approx(want[low] + share * (want[high] - want[low]))


def test_one_score_and_none(spark):
    scores = spark.createDataFrame([(0.1,), (0.9,)], "p double")
    one = isotonic_ranges(spark.createDataFrame([(0.4, 1), (0.4, 0)], "p double, y int"), "p", "y")
    assert [r.calibrated for r in calibrate(scores, one, "p").collect()] == [0.5, 0.5]
    assert calibrate(scores, isotonic_ranges(spark.createDataFrame([], "p double, y int"), "p", "y"), "p").count() == 0


def test_calibrated_scores_keep_the_churn_rate(spark, sf001):
    found = churn_model.calibrate_scores(spark, sf001)
    pairs = found.join(churn.churn_labels(spark, sf001), "customer_id").selectExpr("avg(calibrated) a", "avg(churned) b").first()
    assert pairs.a == pytest.approx(pairs.b)
    values = [r.calibrated for r in found.orderBy("churn_probability").collect()]
    assert len(values) == spark.read.parquet(f"{sf001}/crm_scores.parquet").where("churn_probability IS NOT NULL").count()
    assert all(0 <= x <= y + 1e-12 <= 1 + 1e-9 for x, y in zip(values, values[1:]))
