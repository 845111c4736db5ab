"""Exact, reproducible stratified splits and balanced class weights."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Leading hex digits of the row hash used as ranking buckets; 16**3 buckets per
# class keep every ranking window small however many rows a class has.
BUCKET_DIGITS = 3


def class_quotas(class_counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Test rows per class: floor of the proportional share, remaining seats to the
    largest remainders, a tie to the higher class."""
    n = sum(class_counts.values())
    test_size = math.ceil(Fraction(str(test_share)) * n)
    quotas = {c: (test_size * k) // n for c, k in class_counts.items()} if n else {}
    remainders = {c: (test_size * k) % n for c, k in class_counts.items()} if n else {}
    seats = test_size - sum(quotas.values())
    for c in sorted(remainders, key=lambda c: (-remainders[c], -c))[:seats]:
        quotas[c] += 1
    return quotas


def stratified_split(labelled: DataFrame, label: str = "churned", key: str = "customer_id",
                     test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds ``split`` = 'train' or 'test', keeping class shares exactly.

    Within a class, rows are ranked by ``md5('<seed>:<key>')`` (ties by key), so
    the split depends on the seed and the key alone, never on partitioning or row
    order. The ranking is exact but distributed: rows are counted per (class,
    hash bucket), bucket offsets come from a window over those few counts, and
    each row is ranked only inside its bucket. Only the class counts (one number
    per class) reach the driver."""
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    quotas = class_quotas(counts, test_share)
    hashed = labelled.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))) \
        .withColumn("_bucket", F.substring("_h", 1, BUCKET_DIGITS))
    per_bucket = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_in_bucket"))
    offsets = per_bucket.withColumn(
        "_before",
        F.sum("_in_bucket").over(Window.partitionBy(label).orderBy("_bucket")) - F.col("_in_bucket"),
    ).select(label, "_bucket", "_before")
    in_bucket = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    ranked = hashed.join(F.broadcast(offsets), [label, "_bucket"]).withColumn(
        "_position", F.col("_before") + F.row_number().over(in_bucket))
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    split = F.when(F.col("_position") <= quota, F.lit("test")).otherwise(F.lit("train"))
    return ranked.select(*labelled.columns, split.alias("split"))


def balanced_class_weights(train: DataFrame, label: str = "churned") -> DataFrame:
    """One row per class present in ``train``: its rows and the weight
    n / (classes * rows), so that every class carries the same total weight."""
    per_class = train.groupBy(label).agg(F.count(F.lit(1)).alias("train_rows"))
    # The totals span the per-class table, one row per class.
    classes = Window.partitionBy()
    n = F.sum("train_rows").over(classes)
    k = F.count(F.lit(1)).over(classes)
    return per_class.select(label, "train_rows", (n / (k * F.col("train_rows"))).alias("weight"))
