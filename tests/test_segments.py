import numpy as np

from orderlake.operators.segments import quintile_bounds
from orderlake.plans import churn


def _inverted_cdf(values, p):
    ordered = sorted(values)
    return ordered[max(int(np.ceil(p * len(ordered))) - 1, 0)]


def test_segments_against_brute_force(spark, sf01):
    rows = churn.rfm_segments(spark, sf01).collect()
    features = churn.rfm_features_as_of(spark, sf01).collect()
    assert len(rows) == len(features)
    monetary = [r["monetary"] if r["monetary"] is not None else float("-inf") for r in features]
    columns = {"r": [r["recency_days"] for r in features], "f": [r["frequency"] for r in features], "m": monetary}
    bounds = {k: [_inverted_cdf(v, p) for p in (0.2, 0.4, 0.6, 0.8)] for k, v in columns.items()}
    assert quintile_bounds(churn.rfm_features_as_of(spark, sf01)) == bounds
    for row in rows:
        m = row["monetary"] if row["monetary"] is not None else float("-inf")
        assert row["r_score"] == 5 - sum(row["recency_days"] > b for b in bounds["r"])
        assert row["f_score"] == 1 + sum(row["frequency"] > b for b in bounds["f"])
        assert row["m_score"] == 1 + sum(m > b for b in bounds["m"])
        assert row["rfm_code"] == f"{row['r_score']}{row['f_score']}{row['m_score']}"
        assert row["segment"] == _segment(row["r_score"], row["f_score"])


def _segment(r, f):
    if r >= 4 and f >= 4:
        return "champions"
    if r >= 3 and f >= 4:
        return "loyal"
    if r >= 4 and f <= 1:
        return "new"
    if r >= 3 and f >= 2:
        return "potential_loyalist"
    if r == 3 and f <= 1:
        return "about_to_sleep"
    if r <= 2 and f >= 3:
        return "at_risk"
    return "hibernating"


def test_population_stability_against_brute_force(spark):
    import math
    from orderlake.operators.segments import population_stability
    rng = np.random.default_rng(3)
    stored = [float(x) for x in rng.beta(2, 5, 400)] + [None]
    fresh = [float(x) for x in rng.beta(3, 4, 300)]
    expected = spark.createDataFrame([(x,) for x in stored], "p double")
    actual = spark.createDataFrame([(x,) for x in fresh], "p double")
    rows = sorted(population_stability(expected, actual, "p").collect(), key=lambda r: r["bin"])
    values = [x for x in stored if x is not None]
    edges = sorted({_inverted_cdf(values, i / 10) for i in range(1, 10)})
    assert [r["upper"] for r in rows[:-1]] == edges

    def share(sample, low, high):
        inside = [x for x in sample if (low is None or x > low) and (high is None or x <= high)]
        return len(inside) / len(sample)

    total = 0.0
    for r in rows:
        e, a = share(values, r["lower"], r["upper"]), share(fresh, r["lower"], r["upper"])
        assert math.isclose(r["stored_share"], e) and math.isclose(r["fresh_share"], a)
        e, a = max(e, 1e-4), max(a, 1e-4)
        assert math.isclose(r["stability_term"], (a - e) * math.log(a / e), abs_tol=1e-12)
        total += r["stability_term"]
    assert total > 0.0


def test_quantiles_are_exact_on_many_distinct_and_repeated_values(spark):
    from pyspark.sql import functions as F
    from orderlake.operators.segments import quantiles
    rows = spark.range(60_000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") * 7919 % 60_001).alias("x"),
                                      F.lit(None).cast("double").alias("none"))
    values = [7 if i % 3 == 0 else i * 7919 % 60_001 for i in range(60_000)]
    shares = [0.001, 0.2, 0.34, 0.5, 0.999, 1.0]
    assert quantiles(rows, {"x": F.col("x"), "none": F.col("none")}, shares) == {
        "x": [_inverted_cdf(values, p) for p in shares], "none": []}
