"""CRM jobs: the priority list, score merges and checks of stored scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.ml.report import classification_report
from orderlake.operators.persons import merge_duplicate_customers as merge_persons
from orderlake.operators.profile import customer_profile as build_profile
from orderlake.plans.churn import churn_labels
from orderlake.plans.common import LABELLED_CTES, RUN_TIME, SILVER_CTE, money_sum_sql, silver
from orderlake.schemas import CRM_COLUMNS
from orderlake.session import run_folder, shared_root, use_utc
from orderlake.sources.landing import read_table
from orderlake.sources.tables import merge_current, read_stored, write_version


def _crm(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "crm_scores")


def rank_churn_risk(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` customers most likely to churn; ties by value, then by id.
    A top-k sort: each task keeps ``k`` rows and only those are merged."""
    scored = _crm(spark, data_dir).where(F.col("churn_probability").isNotNull())
    order = [F.col("churn_probability").desc(), F.col("monetary").desc_nulls_last(),
             F.col("customer_id").asc()]
    top = scored.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id", "churn_probability", "monetary",
    )


def labels_as_scores(labels: DataFrame, scored_at: dt.datetime) -> DataFrame:
    """Observed churn labels in the CRM score layout, probability 0 or 1."""
    return labels.select(
        "customer_id",
        F.col("churned").cast("double").alias("churn_probability"),
        F.col("churned").cast("int").alias("churn_label"),
        F.col("recency_days").cast("int").alias("recency_days"),
        F.col("frequency").cast("int").alias("frequency"),
        F.col("monetary").cast("double").alias("monetary"),
        F.lit(scored_at).alias("scored_at"),
    )


def upsert_scores(spark: SparkSession, data_dir: str, scored_at: dt.datetime = RUN_TIME,
                  lake: str | None = None) -> DataFrame:
    """Merge a batch of scores into the CRM table by exact customer id; the batch
    here is the observed labels."""
    return merge_scores(spark, data_dir, labels_as_scores(churn_labels(spark, data_dir), scored_at), lake)


def merge_scores(spark: SparkSession, data_dir: str, scores: DataFrame, lake: str | None) -> DataFrame:
    """Merge scores into the table ``crm_scores`` of a lake and return it.

    The table starts as a copy of the one in ``data_dir``; every later merge goes
    on from what the last one left. Without a lake, a new one is made."""
    # The scores are stored first: the merge reads them twice (key check, union).
    batch = read_stored(spark, write_version(scores, run_folder(spark, "score_batch")))
    return merge_current(spark, f"{lake or run_folder(spark, 'lake')}/crm_scores", batch, ["customer_id"],
                         first=_crm(spark, data_dir).select(*CRM_COLUMNS))


def score_report_vs_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification report of the CRM's stored labels against observed churn."""
    truth = churn_labels(spark, data_dir).select("customer_id", "churned")
    stored = _crm(spark, data_dir).where(F.col("churn_label").isNotNull()).select("customer_id", "churn_label")
    return classification_report(truth.join(stored, "customer_id"), "churned", "churn_label")


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per customer: master data, order value and stored churn score."""
    return build_profile(read_table(spark, data_dir, "customer_updates"), silver(spark, data_dir), _crm(spark, data_dir))


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One golden record per person, whose accounts are found through shared email addresses."""
    shared_root(spark)
    return merge_persons(read_table(spark, data_dir, "customer_updates"))


# DuckDB SQL stating what each job above returns; the tests compare the jobs with it.

RANK_CHURN_RISK_SQL = """SELECT CAST(row_number() OVER (ORDER BY churn_probability DESC, monetary DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, churn_probability, monetary
FROM crm_scores WHERE churn_probability IS NOT NULL
QUALIFY rank <= 100"""

UPSERT_SCORES_SQL = f"""WITH {LABELLED_CTES},
src AS (
  SELECT customer_id, CAST(churned AS DOUBLE) AS churn_probability, CAST(churned AS INTEGER) AS churn_label,
         CAST(recency_days AS INTEGER) AS recency_days, CAST(frequency AS INTEGER) AS frequency,
         monetary, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS scored_at
  FROM labels
)
SELECT * FROM crm_scores WHERE customer_id NOT IN (SELECT customer_id FROM src)
UNION ALL SELECT * FROM src"""

_PLAIN_ID = r"regexp_replace(customer_id, '\.0$', '')"
CUSTOMER_PROFILE_SQL = f"""WITH {SILVER_CTE},
master AS (SELECT {_PLAIN_ID} AS id, full_name, email, country FROM customer_updates
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, change_id DESC) = 1),
worth AS (SELECT {_PLAIN_ID} AS id, count(DISTINCT invoice_id) AS orders, {money_sum_sql("revenue")} AS revenue, max(invoice_date) AS last_order
          FROM silver WHERE customer_id IS NOT NULL GROUP BY id),
score AS (SELECT {_PLAIN_ID} AS id, churn_probability, scored_at FROM crm_scores
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY scored_at DESC NULLS LAST, length(customer_id) DESC) = 1)
SELECT id AS customer_id, full_name, email, country, coalesce(orders, 0) AS orders, revenue, last_order, churn_probability, scored_at
FROM master FULL JOIN worth USING (id) FULL JOIN score USING (id)"""

MERGE_DUPLICATE_CUSTOMERS_SQL = r"""WITH RECURSIVE
addresses AS (SELECT DISTINCT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS address FROM customer_updates WHERE regexp_matches(email, '\S')),
reached AS (SELECT DISTINCT customer_id, customer_id AS other FROM customer_updates
            UNION SELECT r.customer_id, b.customer_id FROM reached r JOIN addresses a ON a.customer_id = r.other JOIN addresses b USING (address)),
persons AS (SELECT customer_id AS account, min(other) AS person FROM reached GROUP BY ALL)
SELECT person AS customer_id, list_sort(list(DISTINCT account)) AS accounts,
       arg_max_null(full_name, (updated_at, change_id)) AS full_name, arg_max_null(email, (updated_at, change_id)) AS email,
       arg_max_null(phone, (updated_at, change_id)) AS phone, arg_max_null(country, (updated_at, change_id)) AS country
FROM customer_updates c JOIN persons p ON p.account = c.customer_id GROUP BY person"""


def report_sql(pairs: str) -> str:
    """DuckDB classification report over a ``pairs(y, p)`` relation."""
    return f"""{pairs},
m AS (SELECT count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
             count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn FROM pairs),
r AS (SELECT *, coalesce(tp / nullif(tp + fp, 0), 0.0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r1,
             coalesce(tn / nullif(tn + fn, 0), 0.0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0.0) AS r0,
             tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS total FROM m),
f AS (SELECT *, coalesce((2 * p1 * r1) / nullif(p1 + r1, 0), 0.0) AS f1_1,
             coalesce((2 * p0 * r0) / nullif(p0 + r0, 0), 0.0) AS f1_0,
             coalesce((tp + tn) / nullif(total, 0), 0.0) AS acc FROM r)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, total FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(total, 0), 0.0),
       coalesce((r0 * s0 + r1 * s1) / nullif(total, 0), 0.0),
       coalesce((f1_0 * s0 + f1_1 * s1) / nullif(total, 0), 0.0), total FROM f"""


SCORE_REPORT_VS_OUTCOMES_SQL = report_sql(f"""WITH {LABELLED_CTES},
pairs AS (SELECT l.churned AS y, c.churn_label AS p FROM labels l JOIN crm_scores c
          ON c.customer_id = l.customer_id WHERE c.churn_label IS NOT NULL)""")
