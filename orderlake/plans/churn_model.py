"""Churn model jobs: split, weights, training and its report, importances,
scoring, model comparison, CRM score pushes, request serving and calibration.

Training writes the labelled split to the run folder first: the forest reads its
input many times, and a stored table cuts the lineage back to the landing scan,
so a lost executor recomputes from that table, not from the raw lines."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.ml import model as churn_model
from orderlake.ml.calibration import calibrate, isotonic_ranges
from orderlake.ml.report import classification_report
from orderlake.ml.serving import score_requests
from orderlake.ml.split import balanced_class_weights as class_weights
from orderlake.ml.split import stratified_split as split_labels
from orderlake.operators import churn as ops
from orderlake.operators.segments import population_stability
from orderlake.plans.churn import churn_labels
from orderlake.plans.common import LABELLED_CTES, RUN_TIME, silver
from orderlake.plans.crm import merge_scores
from orderlake.session import run_folder, shared_root, use_utc
from orderlake.sources.landing import read_table
from orderlake.sources.tables import write_version

log = logging.getLogger(__name__)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = churn_model.SEED, labels: DataFrame | None = None) -> DataFrame:
    """Labelled customers (default: those of the order history in ``data_dir``) split 80/20 with exact class shares.

    The split reads its input three times (class counts, bucket counts,
    ranking), so the labels are checkpointed into the shared folder first and
    the order history is scanned once."""
    shared_root(spark)
    labels = churn_labels(spark, data_dir) if labels is None else labels
    return split_labels(labels.checkpoint(eager=True), seed=seed)


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class weights from the training rows of the split."""
    return class_weights(stratified_split(spark, data_dir).where(F.col("split") == "train"))


@dataclass
class TrainedModel:
    folder: str
    model_path: str
    model: PipelineModel
    labelled: DataFrame

    @property
    def train(self) -> DataFrame:
        return self.labelled.where(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.labelled.where(F.col("split") == "test")


def _stored_split(spark: SparkSession, data_dir: str, folder: str, labels: DataFrame | None = None) -> DataFrame:
    path = f"{folder}/labelled"
    stratified_split(spark, data_dir, labels=labels).write.parquet(path)
    return spark.read.parquet(path)


def train(spark: SparkSession, data_dir: str, folder: str | None = None, labels: DataFrame | None = None) -> TrainedModel:
    """Fit the class-weighted 100-tree forest on the training rows of ``labels``
    (default: the labelled customers of the order history in ``data_dir``) and save it.

    Side outputs stored beside the model: the test report, the feature
    importances and the customer count and churn rate."""
    use_utc(spark)
    folder = folder or run_folder(spark, "churn_model")
    labelled = _stored_split(spark, data_dir, folder, labels)
    training = labelled.where(F.col("split") == "train")
    weights = class_weights(training)
    fitted = churn_model.fit(churn_model.forest_pipeline(), churn_model.with_class_weights(training, weights))
    model_path = churn_model.save_model(fitted, f"{folder}/model")
    trained = TrainedModel(folder, model_path, fitted, labelled)
    test_scores = churn_model.churn_probability(fitted, trained.test)
    classification_report(test_scores, "churned", "churn_label").write.parquet(f"{folder}/report")
    churn_model.importances(fitted, spark).write.parquet(f"{folder}/importances")
    ops.churn_summary(labelled, "churned", "observed").write.parquet(f"{folder}/summary")
    for row in spark.read.parquet(f"{folder}/summary").collect():
        log.info("churn model trained on %s customers, churn rate %s", row["customers"], row["churn_rate"])
    return trained


def train_churn_model(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Train and save the churn model; returns its classification report on the
    held-out test customers."""
    return spark.read.parquet(f"{train(spark, data_dir, folder).folder}/report")


def feature_importances(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Impurity importance of recency, frequency and monetary in the trained forest."""
    return spark.read.parquet(f"{train(spark, data_dir, folder).folder}/importances")


def scoring_features(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """RFM features at the training cutoff (the labelled customers, label
    unused), or at ``as_of`` for fresh scoring that includes recent customers."""
    tx = silver(spark, data_dir)
    return ops.rfm_features(tx) if as_of is None else ops.rfm_features_as_of(tx, F.lit(as_of))


def _model(spark: SparkSession, data_dir: str, model_path: str | None) -> PipelineModel:
    """The saved model at ``model_path``, or a freshly trained and saved one;
    either way the scoring job reloads it from storage."""
    if model_path is None:
        model_path = train(spark, data_dir).model_path
    return churn_model.load_model(spark, model_path)


def score_customers(spark: SparkSession, data_dir: str, model_path: str | None = None,
                    scored_at: dt.datetime = RUN_TIME, as_of: dt.datetime | None = None) -> DataFrame:
    """Churn probability and label for every labelled customer at the cutoff
    (or for every customer with history before ``as_of``)."""
    model = _model(spark, data_dir, model_path)
    return churn_model.score_customers(model, scoring_features(spark, data_dir, as_of), F.lit(scored_at))


def compare_churn_models(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Random forest against gradient-boosted trees on the same split and
    training rows: test rows, accuracy and ROC AUC for each."""
    use_utc(spark)
    folder = folder or run_folder(spark, "model_comparison")
    labelled = _stored_split(spark, data_dir, folder)
    training = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    weighted = churn_model.with_class_weights(training, class_weights(training))
    rows = []
    for name, pipeline in (("random_forest", churn_model.forest_pipeline()),
                           ("gradient_boosted_trees", churn_model.boosted_pipeline())):
        scored = churn_model.churn_probability(churn_model.fit(pipeline, weighted), test)
        quality = scored.agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg((F.col("churn_label") == F.col("churned")).cast("double")).alias("accuracy"),
        ).first()
        rows.append((name, quality["test_rows"], quality["accuracy"], churn_model.auc(scored)))
    return spark.createDataFrame(rows, "model string, test_rows bigint, accuracy double, auc double")


def churn_backtest(spark: SparkSession, data_dir: str, cutoffs: list[dt.datetime] | None = None, folder: str | None = None) -> DataFrame:
    """Test the churn model out of time: at every cutoff but the earliest, a model of
    the customers labelled at the cutoff before predicts those labelled there.

    ``cutoffs`` should lie at least one label window (90 days) apart; by default
    they are the churn cutoff and those 90, 180 and 270 days earlier. A model then learns only from orders up
    to the cutoff that it is tested at. The labels of all cutoffs come from one scan and are stored, customers in a fixed order,
    so the same orders always give the same model. accuracy and auc are null if either side has no
    customers, auc also if the test customers have one class. No cutoff gives no rows."""
    tx = silver(spark, data_dir)
    if cutoffs is None:
        latest = ops.churn_cutoff(tx).select(F.unix_micros("cutoff")).first()[0]
        step = ops.HORIZON_DAYS * 86_400_000_000
        micros = [] if latest is None else [latest - i * step for i in range(3, -1, -1)]
    else:
        micros = sorted(round(c.timestamp() * 1_000_000) for c in cutoffs)
    schema = "cutoff timestamp, train_customers bigint, test_customers bigint, churners bigint, accuracy double, auc double"
    if len(micros) < 2:
        return spark.createDataFrame([], schema)
    path = f"{folder or run_folder(spark, 'churn_backtest')}/labelled"
    at = [F.timestamp_micros(F.lit(m)) for m in micros]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    labels = ops.churn_labels_at(tx, at).withColumn("at", F.unix_micros("cutoff"))
    labels.repartition(parts, "customer_id").sortWithinPartitions("at", "customer_id").write.partitionBy("at").parquet(path)
    labelled = spark.read.schema(labels.schema).parquet(path)
    rows = []
    for before, now in zip(micros, micros[1:]):
        training, test = labelled.where(F.col("at") == before), labelled.where(F.col("at") == now)
        trained_on = training.count()
        tested, churners = test.agg(F.count("*"), F.count_if(F.col("churned") == 1)).first()
        accuracy = area = None
        if trained_on and tested:
            model = churn_model.fit(churn_model.forest_pipeline(), churn_model.with_class_weights(training, class_weights(training)))
            scored = churn_model.churn_probability(model, test)
            accuracy = scored.agg(F.avg((F.col("churn_label") == F.col("churned")).cast("double"))).first()[0]
            area = churn_model.auc(scored) if 0 < churners < tested else None
        rows.append((now, trained_on, tested, churners, accuracy, area))
    found = spark.createDataFrame(rows, schema.replace("cutoff timestamp", "cutoff bigint"))
    return found.withColumn("cutoff", F.timestamp_micros("cutoff"))


def push_churn_scores(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      scored_at: dt.datetime = RUN_TIME, lake: str | None = None,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """Score every labelled customer with the saved model and merge the scores
    into the lake's CRM churn table in one keyed merge; returns the merged table."""
    model = _model(spark, data_dir, model_path)
    scores = churn_model.score_customers(model, scoring_features(spark, data_dir, as_of), F.lit(scored_at))
    return merge_scores(spark, data_dir, scores_for_crm(scores), lake)


def scores_for_crm(scores: DataFrame) -> DataFrame:
    """Fresh scores in the layout of the CRM churn table."""
    return scores.select("customer_id", "churn_probability", "churn_label", F.col("recency_days").cast("int"),
                         F.col("frequency").cast("int"), "monetary", "scored_at")


def churn_refresh(spark: SparkSession, data_dir: str, scored_at: dt.datetime = RUN_TIME,
                  lake: str | None = None) -> DataFrame:
    """Silver to trained model to merged CRM scores in one run."""
    return push_churn_scores(spark, data_dir, train(spark, data_dir).model_path, scored_at, lake)


def serve_churn_predictions(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Validate every prediction request and score the valid ones."""
    model = _model(spark, data_dir, model_path)
    requests = read_table(spark, data_dir, "predict_requests")
    return score_requests(model, requests)


def score_drift(spark: SparkSession, data_dir: str, model_path: str | None = None,
                as_of: dt.datetime = RUN_TIME) -> DataFrame:
    """How far fresh churn scores at ``as_of`` have drifted from the scores stored
    in the CRM: shares per decile of the stored scores and each decile's
    population stability term (their sum is the index; above 0.25 is usually
    read as a shift worth a look before pushing the new scores)."""
    fresh = score_customers(spark, data_dir, model_path, as_of=as_of)
    stored = read_table(spark, data_dir, "crm_scores")
    return population_stability(stored, fresh, "churn_probability")


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isotonic map from stored churn probability to observed churn, applied to
    every CRM score. Fitting pairs are CRM customers that are also labelled."""
    crm = read_table(spark, data_dir, "crm_scores").where(F.col("churn_probability").isNotNull())
    pairs = crm.join(churn_labels(spark, data_dir).select("customer_id", "churned"), "customer_id")
    ranges = isotonic_ranges(pairs, "churn_probability", "churned")
    stored = spark.read.schema(ranges.schema).parquet(write_version(ranges, run_folder(spark, "calibration")))
    return calibrate(crm.select("customer_id", "churn_probability"), stored, "churn_probability")


# DuckDB SQL stating what each job above returns; the tests compare the jobs with it.

STRATIFIED_SPLIT_SQL = f"""WITH {LABELLED_CTES},
counts AS (SELECT churned, count(*) AS n_c FROM labels GROUP BY churned),
total AS (SELECT sum(n_c) AS n, (sum(n_c) + 4) // 5 AS test_size FROM counts),
base AS (SELECT c.churned, (t.test_size * c.n_c) // t.n AS q, (t.test_size * c.n_c) % t.n AS rem, t.test_size
         FROM counts c, total t),
seats AS (SELECT *, row_number() OVER (ORDER BY rem DESC, churned DESC) AS seat,
                 test_size - sum(q) OVER () AS spare FROM base),
quota AS (SELECT churned, q + CASE WHEN seat <= spare THEN 1 ELSE 0 END AS quota FROM seats),
ranked AS (SELECT l.*, row_number() OVER (PARTITION BY l.churned ORDER BY md5('42:' || l.customer_id), l.customer_id) AS pos
           FROM labels l)
SELECT customer_id, recency_days, frequency, monetary, churned,
       CASE WHEN pos <= quota THEN 'test' ELSE 'train' END AS split
FROM ranked JOIN quota USING (churned)"""

BALANCED_CLASS_WEIGHTS_SQL = f"""WITH split AS ({STRATIFIED_SPLIT_SQL}),
train AS (SELECT * FROM split WHERE split = 'train')
SELECT churned, count(*) AS train_rows,
       (SELECT count(*) FROM train) / ((SELECT count(DISTINCT churned) FROM train) * count(*)) AS weight
FROM train GROUP BY churned"""
