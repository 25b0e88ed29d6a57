"""Predict whether a transfer will fail, using the features available when it starts."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filedrop.jobs.attempts import deduplicate_attempts
from filedrop.scratch import materialize

# All features are categorical, so size can have a nonlinear effect and null or unseen values contribute nothing.
FEATURE_EXPRESSIONS = {
    "endpoint": "string(endpoint_id)",
    "direction": "op",
    "attempt": "string(least(attempt_no, 5))",
    "endpoint_on_retry": "IF(attempt_no > 1, string(endpoint_id), NULL)",
    "size_digits": "string(length(string(size)))",
}

NUM_HASHED_FEATURES = 2**15
REG_PARAM = 0.001
MAX_ITERATIONS = 25


def label_attempts(transfer_log: DataFrame) -> DataFrame:
    """Return the deduplicated endpoint attempts with status done or failed, with a boolean ``failed`` label."""
    completed = transfer_log.where(
        "endpoint_id IS NOT NULL AND status IN ('done', 'failed')"
    )
    return deduplicate_attempts(
        completed,
        "endpoint_id",
        "op",
        "attempt_no",
        "size",
        "started_at",
        "status = 'failed' AS failed",
    )


def _with_features(attempts: DataFrame) -> DataFrame:
    return attempts.withColumns(
        {name: F.expr(expression) for name, expression in FEATURE_EXPRESSIONS.items()}
    )


def train_failure_model(attempts: DataFrame) -> PipelineModel:
    """Fit a logistic regression. Persist it with ``save`` and reload it with ``PipelineModel.load``.

    Attempts with identical features and label are first aggregated into one weighted row, so the
    log is scanned once and the cost of each optimizer iteration is independent of the log size.
    """
    spark = attempts.sparkSession
    samples = (
        _with_features(attempts)
        .groupBy(*FEATURE_EXPRESSIONS, F.col("failed").cast("double").alias("label"))
        .count()
    )
    # Add one sample per class so the fit is defined even when the log is empty or has only one class.
    prior = spark.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1L AS count"
    )
    hasher = FeatureHasher(
        inputCols=list(FEATURE_EXPRESSIONS),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count",
        regParam=REG_PARAM,
        maxIter=MAX_ITERATIONS,
        standardization=False,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(
        materialize(samples.unionByName(prior, allowMissingColumns=True))
    )


def with_failure_risk(attempts: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``p_fail``, the probability that each attempt fails."""
    scored = model.transform(_with_features(attempts))
    return scored.select(
        *attempts.columns, vector_to_array("probability")[1].alias("p_fail")
    )
