import pytest

from orderlake.plans import churn
from tests.rows import assert_matches_sql

CASES = [
    (churn.identified_transactions, churn.IDENTIFIED_TRANSACTIONS_SQL),
    (churn.churn_cutoff, churn.CHURN_CUTOFF_SQL),
    (churn.temporal_split, churn.TEMPORAL_SPLIT_SQL),
    (churn.rfm_features, churn.RFM_FEATURES_SQL),
    (churn.returning_customers, churn.RETURNING_CUSTOMERS_SQL),
    (churn.churn_labels, churn.CHURN_LABELS_SQL),
    (churn.churn_summary, churn.CHURN_SUMMARY_SQL),
    (churn.rfm_features_as_of, churn.RFM_FEATURES_AS_OF_SQL),
    (churn.extended_features, churn.EXTENDED_FEATURES_SQL),
    (churn.churn_rate_by_horizon, churn.CHURN_RATE_BY_HORIZON_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql(spark, sf001, job, sql):
    assert_matches_sql(job(spark, sf001), sf001, sql)
