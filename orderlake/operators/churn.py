"""Leak-free churn features and labels.

Timeline, relative to one cutoff: feature rows lie strictly before the cutoff
(no lower limit); label rows lie in ``(cutoff, cutoff + horizon]``; a row exactly
at the cutoff is in neither. The cutoff is the latest identified order time minus
``holdout_days``, keeping the time of day, so the label window is fully observed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import MONEY, as_column, money_sum
from orderlake.operators.conform import identified_transactions

HOLDOUT_DAYS = 180
HORIZON_DAYS = 90


def days(n: int) -> Column:
    """A day-time interval of ``n`` days of 24 hours."""
    return F.make_dt_interval(F.lit(n))


def churn_cutoff(silver: DataFrame, holdout_days: int = HOLDOUT_DAYS,
                 horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """One row: the latest identified order time, the cutoff and the label end.

    Guest lines do not move the cutoff. With no identified dated line all three
    are null."""
    latest = identified_transactions(silver).agg(F.max("invoice_date").alias("max_invoice_date"))
    cutoff = F.col("max_invoice_date") - days(holdout_days)
    return latest.select(
        "max_invoice_date",
        cutoff.alias("cutoff"),
        (cutoff + days(horizon_days)).alias("label_end"),
    )


def cutoff_of(silver: DataFrame, holdout_days: int = HOLDOUT_DAYS) -> Column:
    """The churn cutoff as a literal.

    One small aggregate finds it and a single number (epoch microseconds, so no
    client time zone can shift it) reaches the driver; the feature plans then
    carry a constant instead of re-running the aggregate wherever the cutoff
    appears. Null when there is no identified dated row."""
    micros = churn_cutoff(silver, holdout_days).select(F.unix_micros("cutoff")).first()[0]
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(micros))


def window_of(invoice_date: Column, cutoff: Column, horizon_days: int) -> Column:
    """'feature', 'label' or 'neither' for one order time."""
    label_end = cutoff + days(horizon_days)
    return (
        F.when(invoice_date < cutoff, F.lit("feature"))
        .when((invoice_date > cutoff) & (invoice_date <= label_end), F.lit("label"))
        .otherwise(F.lit("neither"))
    )


def temporal_split(silver: DataFrame, cutoff=None, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Identified rows tagged with the window they fall in."""
    cutoff_col = cutoff_of(silver) if cutoff is None else as_column(cutoff)
    identified = identified_transactions(silver)
    return identified.withColumn("window", window_of(F.col("invoice_date"), cutoff_col, horizon_days))


def _recency(last_seen: Column, as_of: Column) -> Column:
    """Calendar days between the two UTC dates (23:59 to 00:01 is one day)."""
    return F.datediff(F.to_date(as_of), F.to_date(last_seen))


def rfm_features(silver: DataFrame, cutoff=None) -> DataFrame:
    """Recency, frequency and monetary value per customer before ``cutoff``.

    Frequency counts distinct invoices, refunds included; monetary is net revenue
    over every feature row, repeats included, and may be negative or null. Only
    rows before the cutoff are read, so later rows cannot leak into features."""
    cutoff_col = cutoff_of(silver) if cutoff is None else as_column(cutoff)
    history = identified_transactions(silver).where(F.col("invoice_date") < cutoff_col)
    per_customer = history.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_order"),
        F.count_distinct("invoice_id").alias("frequency"),
        money_sum(F.col("revenue")).alias("monetary"),
    )
    return per_customer.select(
        "customer_id",
        _recency(F.col("last_order"), cutoff_col).alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_features_as_of(silver: DataFrame, as_of) -> DataFrame:
    """RFM features for fresh scoring: the same definitions with the cutoff moved
    to ``as_of``, so recent customers are included and recency is current."""
    return rfm_features(silver, as_of)


def returning_customers(silver: DataFrame, cutoff=None, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Customers with any identified line in ``(cutoff, cutoff + horizon]``,
    refunds and lines without revenue included."""
    cutoff_col = cutoff_of(silver) if cutoff is None else as_column(cutoff)
    in_label = (F.col("invoice_date") > cutoff_col) & (
        F.col("invoice_date") <= cutoff_col + days(horizon_days))
    return identified_transactions(silver).where(in_label).select("customer_id").distinct()


def churn_labels(silver: DataFrame, cutoff=None, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """RFM features before the cutoff, with ``churned`` = 1 when the customer made
    no purchase in the following ``horizon_days``.

    Features and label come from one conditional aggregate over one scan instead
    of a feature aggregate, a distinct and a join: one shuffle, and partial
    aggregation keeps a very large account to one row per map task."""
    cutoff_col = cutoff_of(silver) if cutoff is None else as_column(cutoff)
    label_end = cutoff_col + days(horizon_days)
    t = F.col("invoice_date")
    is_feature = t < cutoff_col
    is_label = (t > cutoff_col) & (t <= label_end)
    relevant = identified_transactions(silver).where(t <= label_end)
    per_customer = relevant.groupBy("customer_id").agg(
        F.max(F.when(is_feature, t)).alias("last_order"),
        F.count_distinct(F.when(is_feature, F.col("invoice_id"))).alias("frequency"),
        money_sum(F.when(is_feature, F.col("revenue"))).alias("monetary"),
        F.max(is_label).alias("returned"),
    )
    return per_customer.where(F.col("last_order").isNotNull()).select(
        "customer_id",
        _recency(F.col("last_order"), cutoff_col).alias("recency_days"),
        "frequency",
        "monetary",
        F.when(F.col("returned"), 0).otherwise(1).alias("churned"),
    )


def churn_labels_at(silver: DataFrame, cutoffs: list[Column], horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """``churn_labels`` at each of several cutoffs, named by the column ``cutoff``, from one scan.

    Lines are reduced to one row per customer and invoice that carries its part of
    every cutoff's features, then to one per customer, so the lines are shuffled once however
    many cutoffs there are. Rows after a cutoff's label window never touch its result."""
    t, revenue = F.col("invoice_date"), F.col("revenue")
    exact = revenue.try_cast(MONEY)
    lines = identified_transactions(silver).where(F.array_max(F.array(*[t <= c + days(horizon_days) for c in cutoffs])))
    parts, totals, rows = [F.min("invoice_date").alias("first_line")], [], []
    for i, cutoff in enumerate(cutoffs):
        before = t < cutoff
        parts += [F.max(F.when(before, t)).alias(f"last_{i}"), F.sum(F.when(before, exact)).alias(f"exact_{i}"),
                  F.sum(F.when(before & exact.isNull(), revenue)).alias(f"large_{i}"),
                  F.max((t > cutoff) & (t <= cutoff + days(horizon_days))).alias(f"returned_{i}")]
        total, rest = F.sum(f"exact_{i}").cast("double"), F.sum(f"large_{i}")
        totals += [F.max(f"last_{i}").alias(f"last_{i}"), F.count_if(F.col("first_line") < cutoff).alias(f"frequency_{i}"),
                   F.coalesce(total + rest, total, rest).alias(f"monetary_{i}"), F.max(f"returned_{i}").alias(f"returned_{i}")]
        rows.append(F.struct(cutoff.alias("cutoff"), F.col(f"last_{i}").alias("last_order"), F.col(f"frequency_{i}").alias("frequency"),
                             F.col(f"monetary_{i}").alias("monetary"), F.col(f"returned_{i}").alias("returned")))
    customers = lines.groupBy("customer_id", "invoice_id").agg(*parts).groupBy("customer_id").agg(*totals)
    return customers.select("customer_id", F.inline(F.array(*rows))).where(F.col("last_order").isNotNull()).select(
        "cutoff", "customer_id", _recency(F.col("last_order"), F.col("cutoff")).alias("recency_days"), "frequency", "monetary",
        F.when(F.col("returned"), 0).otherwise(1).alias("churned"))


def churn_summary(labels: DataFrame, label_col: str, label_source: str) -> DataFrame:
    """Customer count, churner count and churn rate over rows with a label."""
    labelled = labels.where(F.col(label_col).isNotNull())
    totals = labelled.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col(label_col) == 1).alias("churners"),
    )
    return totals.select(
        F.lit(label_source).alias("label_source"),
        "customers",
        "churners",
        F.try_divide(F.col("churners").cast("double"), F.col("customers")).alias("churn_rate"),
    )


def churn_rate_by_horizon(silver: DataFrame, horizons=(30, 60, 90), cutoff=None) -> DataFrame:
    """Churn rate of the labelled customers for several label windows after one
    fixed cutoff, from a single aggregate: for each customer the first order
    after the cutoff decides every horizon at once."""
    cutoff_col = cutoff_of(silver) if cutoff is None else as_column(cutoff)
    longest = max(horizons)
    t = F.col("invoice_date")
    relevant = identified_transactions(silver).where(t <= cutoff_col + days(longest))
    per_customer = relevant.groupBy("customer_id").agg(
        F.max(F.when(t < cutoff_col, F.lit(True))).alias("has_history"),
        F.min(F.when(t > cutoff_col, t)).alias("first_return"),
    ).where(F.col("has_history"))
    counts = per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        *[
            F.count_if(
                F.col("first_return").isNull() | (F.col("first_return") > cutoff_col + days(h))
            ).alias(f"churners_{h}")
            for h in horizons
        ],
    )
    rows = F.inline(F.array(*[
        F.struct(F.lit(h).cast("int").alias("horizon_days"), F.col(f"churners_{h}").alias("churners"))
        for h in horizons
    ]))
    return counts.select("customers", rows).select(
        "horizon_days",
        "customers",
        "churners",
        F.try_divide(F.col("churners").cast("double"), F.col("customers")).alias("churn_rate"),
    )
