"""Predict a job's declared type from its GPU usage.

Utilization thresholds cannot separate types that differ mainly in memory or variability, but a
multinomial logistic regression on per-job statistics can. Its loss is convex and training uses no
randomness, so the same jobs get the same labels regardless of partitioning.
"""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    ln,
    lower,
    stddev_pop,
    struct,
    translate,
    when,
    xxhash64,
)

from gpumeter.config import WorkloadRules
from gpumeter.functions.ids import is_real_job
from gpumeter.functions.numeric import exact_mean
from gpumeter.functions.workload import WORKLOAD_TYPES, workload_type
from gpumeter.operators.dimensions import declared_types
from gpumeter.operators.facts import filter_not_null
from gpumeter.operators.joins import align_join_key_type
from gpumeter.schemas import UTILIZATION
from gpumeter.sources.scratch import materialize

log = logging.getLogger(__name__)

# The workload types as jobs declare them.
LABELS = tuple(name.lower().replace(" ", "_") for name in WORKLOAD_TYPES)

FEATURES = ("load", "load_spread", "memory", "memory_spread", "size")

# Jobs whose id is divisible by this are held out for testing.
TEST_SPLIT_MODULUS = 5


def classify_jobs(
    facts: DataFrame, jobs: DataFrame, rules: WorkloadRules = WorkloadRules()
) -> DataFrame:
    """Train on the labelled jobs outside the test set and predict a type for every job.

    Falls back to the thresholds if there is no training data, or if the model does not outperform
    them on the training set.

    Args:
        facts: The fact table.
        jobs: The job dimension. Declared types not in :data:`LABELS` are treated as missing.
        rules: The thresholds used as the baseline.

    Returns:
        ``job_id``, ``declared_type``, ``is_test``, ``predicted_type``, ``threshold_type``, and the
        ``predictor`` used: ``regression`` or ``thresholds``.
    """
    examples = materialize(
        _build_job_features(facts, jobs, rules), "job-features"
    ).withColumns(
        {
            "features": array_to_vector(array(*FEATURES)),
            "label": array_position(lit(list(LABELS)), col("declared_type")) - 1.0,
            "predicted_type": col("threshold_type"),
            "predictor": lit("thresholds"),
        }
    )
    is_training = isnotnull("declared_type") & ~col("is_test")

    def training_accuracy(df: DataFrame) -> float | None:
        return df.filter(is_training).agg(_accuracy("predicted_type")).first()[0]

    if (baseline_accuracy := training_accuracy(examples)) is not None:
        estimator = LogisticRegression(family="multinomial", regParam=1e-3, tol=1e-4)
        model = estimator.fit(examples.filter(is_training))
        predictions = examples.withColumn("predicted_type", _predict_label(model))
        accuracy = training_accuracy(predictions)
        log.info("training accuracy %.3f, thresholds %.3f", accuracy, baseline_accuracy)
        if accuracy > baseline_accuracy:
            examples = predictions.withColumn("predictor", lit("regression"))
    return examples.select(
        "job_id",
        "declared_type",
        "is_test",
        "predicted_type",
        "threshold_type",
        "predictor",
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the predictor and threshold accuracy on labelled test jobs."""
    return predictions.filter(col("is_test") & isnotnull("declared_type")).agg(
        count("*").alias("test_jobs"),
        _accuracy("predicted_type").alias("model_accuracy"),
        _accuracy("threshold_type").alias("threshold_accuracy"),
        F.max("predictor").alias("predictor"),
    )


def _predict_label(model: LogisticRegressionModel) -> Column:
    """Return the label with the highest linear score.

    ``model.transform`` would send the model to executors with its training summary, which fails to
    serialize for two labels in a session that has observed a write.
    """
    weights = model.coefficientMatrix.toArray().tolist()
    intercepts = model.interceptVector
    label_scores = []
    for label, row, intercept in zip(LABELS, weights, intercepts.toArray().tolist()):
        score = sum(
            (col(name) * weight for name, weight in zip(FEATURES, row)), intercept
        )
        label_scores.append(struct(score.alias("score"), lit(label).alias("label")))
    return array_max(array(*label_scores))["label"]


def _accuracy(prediction_col: str) -> Column:
    return avg((col(prediction_col) == col("declared_type")).cast("int"))


def _build_job_features(
    facts: DataFrame, jobs: DataFrame, rules: WorkloadRules
) -> DataFrame:
    """Return features, declared type and threshold type per real job with load and memory data."""
    job_id = col("job_id")
    load = _clamp_ratio("gpu_efficiency_ratio")
    memory = _clamp_ratio("memory_efficiency")
    features = (
        facts.filter(is_real_job(job_id))
        .groupBy(job_id)
        .agg(
            avg(load).alias("load"),
            stddev_pop(load).alias("load_spread"),
            avg(memory).alias("memory"),
            stddev_pop(memory).alias("memory_spread"),
            ln(count("*")).alias("size"),
            exact_mean(col(UTILIZATION)).alias("utilization"),
        )
    )
    job_labels = declared_types(jobs).filter(col("declared_type").isin(*LABELS))
    numeric_id = coalesce(job_id.try_cast("long"), xxhash64(job_id))
    threshold_type = translate(
        lower(workload_type(col("utilization"), rules)), " ", "_"
    )
    return (
        filter_not_null(features, "load", "memory")
        .join(align_join_key_type(job_labels, features, "job_id"), "job_id", "left")
        .withColumns(
            {
                "is_test": numeric_id % TEST_SPLIT_MODULUS == 0,
                "threshold_type": threshold_type,
            }
        )
    )


def _clamp_ratio(ratio_col: str) -> Column:
    """Clamp a ratio to [0, 1] so that one faulty reading cannot distort a job's features."""
    value = col(ratio_col)
    return when(value < 0, 0.0).when(value > 1, 1.0).otherwise(value)
