"""The churn forest: training, persistence, scoring and evaluation with MLlib.

The model is a Pipeline whose first stage fills a missing monetary value with 0
at the model boundary (features keep their nulls elsewhere), so training and
every later scoring job apply the same preparation."""

from __future__ import annotations


from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import FEATURE_COLUMNS

LABEL = "churned"
WEIGHT = "weight"
SEED = 42
NUM_TREES = 100
# MLlib trees are depth-capped; 10 levels with one random feature per split.
MAX_DEPTH = 10


class ModelMissingError(FileNotFoundError):
    """No saved churn model at the given path."""


def _prepare() -> list:
    fill = SQLTransformer(statement=(
        "SELECT *, CAST(recency_days AS DOUBLE) AS f_recency, CAST(frequency AS DOUBLE) AS f_frequency, "
        "COALESCE(CAST(monetary AS DOUBLE), 0D) AS f_monetary FROM __THIS__"))
    assemble = VectorAssembler(inputCols=["f_recency", "f_frequency", "f_monetary"],
                               outputCol="features", handleInvalid="keep")
    return [fill, assemble]


def forest_pipeline(weighted: bool = True) -> Pipeline:
    forest = RandomForestClassifier(
        labelCol=LABEL, featuresCol="features", numTrees=NUM_TREES, maxDepth=MAX_DEPTH,
        featureSubsetStrategy="sqrt", seed=SEED, weightCol=WEIGHT if weighted else None)
    return Pipeline(stages=[*_prepare(), forest])


def boosted_pipeline(weighted: bool = True) -> Pipeline:
    boosted = GBTClassifier(labelCol=LABEL, featuresCol="features", maxIter=30, maxDepth=5,
                            seed=SEED, weightCol=WEIGHT if weighted else None)
    return Pipeline(stages=[*_prepare(), boosted])


def with_class_weights(train: DataFrame, weights: DataFrame) -> DataFrame:
    """Training rows with their class weight; the weight table has one row per
    class, so it is broadcast."""
    return train.join(F.broadcast(weights.select(LABEL, WEIGHT)), LABEL)


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    return pipeline.fit(train.withColumn(LABEL, F.col(LABEL).cast("double")))


def save_model(model: PipelineModel, path: str) -> str:
    """Save to a new folder; an existing model is never replaced in place."""
    model.write().save(path)
    return path


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Reload a saved churn model; a missing model is an error."""
    try:
        return PipelineModel.load(path)
    except Exception as error:
        raise ModelMissingError(f"no churn model at {path}") from error


def churn_probability(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Adds ``churn_probability`` (class-1 probability) and ``churn_label``
    (1 when the probability is above 0.5; a tie is 0) to every row. A model
    trained on customers of whom none churned gives everyone a probability of 0."""
    scored = model.transform(features)
    probability = F.coalesce(F.get(vector_to_array(F.col("probability")), F.lit(1)), F.lit(0.0))
    keep = [c for c in features.columns]
    return scored.select(
        *keep,
        probability.alias("churn_probability"),
        F.when(probability > 0.5, 1).otherwise(0).alias("churn_label"),
    )


def score_customers(model: PipelineModel, features: DataFrame, scored_at) -> DataFrame:
    """Scores for every customer, stamped with one run time."""
    scored = churn_probability(model, features)
    return scored.select(
        "customer_id", *FEATURE_COLUMNS, "churn_probability", "churn_label",
        F.lit(scored_at).cast("timestamp").alias("scored_at"))


def importances(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """Impurity importance of each feature; the three sum to 1."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    return spark.createDataFrame(
        [(name, float(v)) for name, v in zip(FEATURE_COLUMNS, values)], "feature string, importance double")


def auc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``churn_probability`` against the label, with
    tied scores forming one ROC point (counted half)."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="churn_probability", labelCol=LABEL, metricName="areaUnderROC", numBins=0)
    return evaluator.evaluate(scored.withColumn(LABEL, F.col(LABEL).cast("double")))


