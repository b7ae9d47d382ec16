"""Estimate how much memory a workload needs at a given utilization."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, covar_pop, sqrt, try_divide, var_pop, when

from gpumeter.operators.facts import filter_not_null
from gpumeter.schemas import MEMORY, UTILIZATION


def fit_memory_regressions(enriched: DataFrame) -> DataFrame:
    """Fit ``memory = intercept + slope * utilization`` by least squares for each workload type.

    The closed-form solution needs only central moments, so the fit is a single aggregation. The
    coefficients are null if utilization is constant, and ``r_squared`` is null if memory is.
    """
    covariance = covar_pop(UTILIZATION, MEMORY)
    slope = try_divide(covariance, _variance(UTILIZATION))
    explained_variance = slope * covariance
    return (
        filter_not_null(enriched, UTILIZATION, MEMORY)
        .groupBy("job_type")
        .agg(
            count("*").alias("samples"),
            slope.alias("slope"),
            (avg(MEMORY) - slope * avg(UTILIZATION)).alias("intercept"),
            try_divide(explained_variance, _variance(MEMORY)).alias("r_squared"),
            sqrt(F.abs(_variance(MEMORY) - explained_variance)).alias("rmse"),
        )
    )


def _variance(column: str) -> Column:
    """Return the population variance, forced to 0 for a constant column to avoid rounding error."""
    return when(F.min(column) < F.max(column), var_pop(column)).otherwise(0.0)
