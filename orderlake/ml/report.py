"""Classification report over a (label, prediction) table, computed in Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, 0 when undefined."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator), F.lit(0.0))


def _f1(precision: Column, recall: Column) -> Column:
    return _ratio(2 * precision * recall, precision + recall)


def classification_report(scored: DataFrame, label_col: str, prediction_col: str) -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg' and 'weighted avg' with precision,
    recall, f1 and support, for binary labels. An undefined ratio is 0.

    The confusion matrix is one aggregate of four counts; the metrics are plain
    column arithmetic on that single row."""
    label = F.col(label_col).cast("int")
    prediction = F.col(prediction_col).cast("int")
    matrix = scored.agg(
        F.count_if((label == 1) & (prediction == 1)).alias("tp"),
        F.count_if((label == 0) & (prediction == 1)).alias("fp"),
        F.count_if((label == 1) & (prediction == 0)).alias("fn"),
        F.count_if((label == 0) & (prediction == 0)).alias("tn"),
    )
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp
    accuracy = _ratio(tp + tn, total)

    def row(label_text, precision, recall, f1, support):
        return F.struct(F.lit(label_text).alias("label"), precision.alias("precision"),
                        recall.alias("recall"), f1.alias("f1"), support.cast("bigint").alias("support"))

    def weighted(a, b):
        return _ratio(a * s0 + b * s1, total)

    rows = [
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", accuracy, accuracy, accuracy, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), total),
    ]
    return matrix.select(F.inline(F.array(*rows)))
