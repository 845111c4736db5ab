"""Isotonic regression on counts per score, pooled in a tree of tasks.

The best non-decreasing fit has one value for each of a series of score ranges.
Scores that are pooled within a part of the series stay pooled in the whole, so
parts are pooled side by side and their ranges joined level by level. The shares of
churned customers rise from range to range, and n customers allow only about n**(2/3)
different rising shares, which bounds what the last task holds."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = "low double, high double, total double, n long"
FITTED = "low double, high double, rate double, next_low double, next_rate double"
MERGED = 16  # parts joined at each level
GRID = 1 << 16  # steps between the lowest and highest fitted score, to find a score's range


def _pool(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pools neighbouring ranges of one part, in order of scores, until their means rise."""
    pooled: list[list] = []
    for part in parts:
        for low, high, total, n in part.itertuples(index=False):
            while pooled and pooled[-1][2] * n >= total * pooled[-1][3]:
                before = pooled.pop()
                low, total, n = before[0], before[2] + total, before[3] + n
            pooled.append([low, high, total, n])
    if pooled:
        yield pd.DataFrame(pooled, columns=["low", "high", "total", "n"])


def isotonic_ranges(pairs: DataFrame, score: str, outcome: str, parts: int | None = None) -> DataFrame:
    """(low, high, rate, next_low, next_rate): the ranges of ``score`` over which the best
    non-decreasing fit of ``outcome`` (0 or 1) is constant, each with the start and rate of the one after it."""
    parts = parts or int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = pairs.groupBy(F.col(score).alias("low")).agg(F.sum(F.col(outcome).cast("double")).alias("total"), F.count("*").alias("n"))
    ranges = ranges.select("low", F.col("low").alias("high"), "total", "n")
    while True:
        ranges = ranges.repartitionByRange(parts, "low").sortWithinPartitions("low").mapInPandas(_pool, RANGES)
        if parts == 1:
            rates = ranges.select("low", "high", (F.col("total") / F.col("n")).alias("rate"))
            return rates.mapInPandas(_with_next, FITTED)
        parts = -(-parts // MERGED)


def calibrate(scores: DataFrame, ranges: DataFrame, score: str) -> DataFrame:
    """Adds ``calibrated``: the fitted rate of each score, linear between ranges and constant beyond the first and last.

    ``ranges`` is stored, since it is read several times. A score finds its range by an equality
    join on steps of a fixed grid, so scores and ranges are never all compared. No ranges give no rows."""
    first, last = ranges.agg(F.min("low"), F.max("high")).first()
    if first is None:
        return scores.withColumn("calibrated", F.lit(None).cast("double")).limit(0)

    def step(value):
        return F.floor((value - first) / F.lit((last - first) or 1.0) * GRID).cast("int")
    steps = ranges.select("*", F.explode(F.sequence(step(F.col("low")), step(F.coalesce("next_low", F.lit(last))))).alias("step"))
    inside = F.least(F.greatest(F.col(score), F.lit(first)), F.lit(last))
    placed = scores.withColumns({"inside": inside, "step": step(inside)})
    between = F.col("rate") + (F.col("next_rate") - F.col("rate")) * (F.col("inside") - F.col("high")) / (F.col("next_low") - F.col("high"))
    found = placed.join(steps, "step").where((F.col("low") <= F.col("inside")) & (F.col("next_low").isNull() | (F.col("inside") < F.col("next_low"))))
    return found.select(*scores.columns, F.when(F.col("inside") <= F.col("high"), F.col("rate")).otherwise(between).alias("calibrated"))


def _with_next(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each range with the start and rate of the one after it."""
    ranges = pd.concat([*parts, pd.DataFrame({"low": [], "high": [], "rate": []})])
    yield ranges.assign(next_low=ranges["low"].shift(-1), next_rate=ranges["rate"].shift(-1))
