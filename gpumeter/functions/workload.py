"""Column expressions for classifying GPU workloads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import greatest, hour, weekday, when

from gpumeter.config import WorkloadRules

# Workload types, from the highest utilization to the lowest.
TRAINING = "Training"
INFERENCE = "Inference"
DATA_PROCESSING = "Data Processing"
IDLE = "Idle"
WORKLOAD_TYPES = (TRAINING, INFERENCE, DATA_PROCESSING, IDLE)

# Workload type for a job or node with no utilization readings.
UNKNOWN_TYPE = "Unknown"

# Minimum utilization percentages for the medium and high usage categories.
MEDIUM_USAGE_THRESHOLD = 20
HIGH_USAGE_THRESHOLD = 80


def usage_category(utilization: Column) -> Column:
    """Bucket utilization into ``low``, ``medium`` or ``high``; return null for null input."""
    return (
        when(utilization >= HIGH_USAGE_THRESHOLD, "high")
        .when(utilization >= MEDIUM_USAGE_THRESHOLD, "medium")
        .when(utilization.isNotNull(), "low")
    )


def workload_type(utilization: Column, rules: WorkloadRules) -> Column:
    """Infer the workload type from utilization; return null for null input."""
    return (
        when(utilization >= rules.training_from, TRAINING)
        .when(utilization >= rules.inference_from, INFERENCE)
        .when(utilization >= rules.processing_from, DATA_PROCESSING)
        .when(utilization.isNotNull(), IDLE)
    )


def dominant_type(counts: Mapping[str, Column]) -> Column:
    """Return the workload type with the highest sample count, breaking ties alphabetically."""
    max_count = greatest(*counts.values())
    type_expr = when(max_count == 0, UNKNOWN_TYPE)
    for label in sorted(counts):
        type_expr = type_expr.when(counts[label] == max_count, label)
    return type_expr


def is_weekday(ts: Column) -> Column:
    """Return whether a timestamp falls on Monday to Friday."""
    return weekday(ts) < 5


def is_work_hours(ts: Column, rules: WorkloadRules) -> Column:
    """Return whether a timestamp is within working hours, Monday to Friday; false for null."""
    in_work_hours = hour(ts).isin(
        *range(rules.first_work_hour, rules.last_work_hour + 1)
    )
    return ts.isNotNull() & in_work_hours & is_weekday(ts)
