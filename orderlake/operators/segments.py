"""RFM scoring and customer segments for marketing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUINTILES = [0.2, 0.4, 0.6, 0.8]
# Ranges that distinct values are dealt into to be counted up in parallel.
SLICES = 200

# Segments on the (recency score, frequency score) grid as inclusive score
# ranges (lowest r, highest r, lowest f, highest f); the first match wins.
SEGMENT_RULES = [
    ("champions", 4, 5, 4, 5),
    ("loyal", 3, 5, 4, 5),
    ("new", 4, 5, 1, 1),
    ("potential_loyalist", 3, 5, 2, 5),
    ("about_to_sleep", 3, 3, 1, 1),
    ("at_risk", 1, 2, 3, 5),
    ("hibernating", 1, 5, 1, 5),
]


def quantiles(df: DataFrame, values: dict[str, Column], shares: list[float]) -> dict[str, list[float]]:
    """For each named value and share, the smallest value that at least this share of the non-null ones don't exceed.

    Exact at any size. Equal values are counted first, so a frequent one is a
    single row. Approximate quantiles only deal the distinct values into ranges;
    each range is counted up on its own, from the number of rows before it. One
    number per value and share reaches the driver, and none for a value without rows."""
    named = F.array(*[F.struct(F.lit(name).alias("name"), value.cast("double").alias("value")) for name, value in values.items()])
    counts = df.select(F.inline(named)).where(F.col("value").isNotNull()).groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    # One row per name, then one per name and range.
    edges = counts.groupBy("name").agg(
        F.percentile_approx("value", [i / SLICES for i in range(1, SLICES)], 10 * SLICES).alias("edges"), F.sum("n").alias("rows"))
    sliced = counts.join(F.broadcast(edges), "name").select(
        "name", "value", "n", "rows", F.size(F.filter("edges", lambda edge: edge < F.col("value"))).alias("slice"))
    before = sliced.groupBy("name", "slice").agg(F.sum("n").alias("inside")).select(
        "name", "slice", (F.sum("inside").over(Window.partitionBy("name").orderBy("slice")) - F.col("inside")).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("name", "slice").orderBy("value"))
    ranked = sliced.join(F.broadcast(before), ["name", "slice"]).select("name", "value", "rows", (F.col("before") + inside).alias("rank"))
    found = ranked.groupBy("name").agg(F.array(*[
        F.min(F.when(F.col("rank") >= F.ceil(F.lit(share) * F.col("rows")), F.col("value"))) for share in shares]).alias("found")).collect()
    return {name: [] for name in values} | {row["name"]: row["found"] for row in found}


def quintile_bounds(features: DataFrame) -> dict[str, list[float]]:
    """Quintile boundaries of recency, frequency and monetary value (a missing
    monetary value counts as the lowest)."""
    return quantiles(features, {"r": F.col("recency_days"), "f": F.col("frequency"), "m": _monetary()}, QUINTILES)


def _monetary() -> Column:
    return F.coalesce(F.col("monetary"), F.lit(float("-inf")))


def _above(value: Column, bounds: list[float]) -> Column:
    """How many boundaries lie strictly below the value (0 to 4)."""
    total = F.lit(0)
    for bound in bounds:
        total = total + F.when(value > F.lit(bound), 1).otherwise(0)
    return total


def rfm_segments(features: DataFrame) -> DataFrame:
    """Quintile scores 1-5 (5 is best: most recent, most frequent, highest
    value), the three-digit RFM code and the segment of every customer. Equal
    values always get equal scores."""
    bounds = quintile_bounds(features)
    r = (5 - _above(F.col("recency_days").cast("double"), bounds["r"])).cast("int")
    f = (1 + _above(F.col("frequency").cast("double"), bounds["f"])).cast("int")
    m = (1 + _above(_monetary(), bounds["m"])).cast("int")
    scored = features.select("customer_id", "recency_days", "frequency", "monetary",
                             r.alias("r_score"), f.alias("f_score"), m.alias("m_score"))
    segment = F.lit(None).cast("string")
    for name, r_low, r_high, f_low, f_high in reversed(SEGMENT_RULES):
        matches = F.col("r_score").between(r_low, r_high) & F.col("f_score").between(f_low, f_high)
        segment = F.when(matches, F.lit(name)).otherwise(segment)
    return scored.select(
        "*",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm_code"),
        segment.alias("segment"),
    )


def population_stability(expected: DataFrame, actual: DataFrame, score: str, bins: int = 10,
                         floor_share: float = 1e-4) -> DataFrame:
    """Population stability of ``actual`` scores against ``expected`` ones.

    Bins are the exact quantiles of the expected scores (``bins - 1`` boundaries
    reach the driver). Per bin: both shares and the stability term
    (a - e) * ln(a / e), shares floored at ``floor_share`` so an empty bin stays
    finite. The sum of the terms is the population stability index."""
    cuts = [i / bins for i in range(1, bins)]
    edges = sorted(set(quantiles(expected, {score: F.col(score)}, cuts)[score]))

    def binned(df: DataFrame, side: str) -> DataFrame:
        position = F.lit(1)
        for edge in edges:
            position = position + F.when(F.col(score) > F.lit(edge), 1).otherwise(0)
        counted = df.where(F.col(score).isNotNull()).groupBy(position.alias("bin")).agg(
            F.count(F.lit(1)).alias(f"{side}_rows"))
        # The total spans the per-bin table, at most ``bins`` rows.
        total = F.sum(f"{side}_rows").over(Window.partitionBy())
        return counted.select("bin", (F.col(f"{side}_rows") / total).alias(f"{side}_share"))

    lowers = [None, *edges]
    uppers = [*edges, None]
    frame = expected.sparkSession.createDataFrame(
        [(i + 1, lowers[i], uppers[i]) for i in range(len(edges) + 1)],
        "bin int, lower double, upper double")
    shares = frame.join(binned(expected, "expected"), "bin", "left").join(binned(actual, "actual"), "bin", "left")
    e = F.greatest(F.coalesce(F.col("expected_share"), F.lit(0.0)), F.lit(floor_share))
    a = F.greatest(F.coalesce(F.col("actual_share"), F.lit(0.0)), F.lit(floor_share))
    return shares.select(
        "bin", "lower", "upper",
        F.coalesce(F.col("expected_share"), F.lit(0.0)).alias("stored_share"),
        F.coalesce(F.col("actual_share"), F.lit(0.0)).alias("fresh_share"),
        ((a - e) * F.log(a / e)).alias("stability_term"),
    )
