"""Forecast a week of hourly GPU demand from its weekly seasonality.

The baseline predicts each hour as the mean of the same hour in earlier weeks. With few weeks that
mean is noisy, so the model shrinks it towards the pooled mean for that hour and day type (weekday
or weekend). The shrinkage is estimated from the data: the more of the variance between such days
is week-to-week noise, the stronger the shrinkage.

Only the first aggregation reads raw samples. All later steps work on one row per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    hour,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_samp,
    weekday,
    when,
    zeroifnull,
)

from gpumeter.functions.ids import is_real_job
from gpumeter.functions.periods import GRAINS, HOUR, WEEK, hour_start, hours
from gpumeter.functions.workload import is_weekday
from gpumeter.operators.facts import filter_not_null
from gpumeter.operators.timeseries import fill_gaps

WEEK_HOURS = WEEK // HOUR

# Cap shrinkage so an hour's own mean keeps at least half the weight, in case of day-of-week effects.
MAX_PULL = 0.5


def hourly_demand(facts: DataFrame) -> DataFrame:
    """Return the GPU hours allocated to real jobs (``demand``) per clock hour (``period``)."""
    allocated_seconds = F.sum(when(is_real_job(col("job_id")), col("duration_seconds")))
    hourly = (
        filter_not_null(facts, "ts")
        .withColumn("period", hour_start(col("ts")))
        .groupBy("period")
        .agg(hours(allocated_seconds).alias("demand"))
    )
    return fill_gaps(hourly, GRAINS["hourly"].step()).fillna(0.0, "demand")


def backtest(demand: DataFrame) -> DataFrame:
    """Return actual, predicted and baseline demand for the latest week, fitted on earlier hours.

    Returns no rows if the series is shorter than two weeks.
    """
    period = col("period")
    baseline = col("baseline")
    pooled = col("pooled")
    global_window = Window.partitionBy()
    hour_of_week_window = Window.partitionBy(weekday(period), hour(period))
    day_type_hour_window = Window.partitionBy(is_weekday(period), hour(period))

    variance, num_weeks = (
        fn("known").over(hour_of_week_window) for fn in (var_samp, count)
    )
    last_week = (
        demand.withColumn("held_out", period > F.max(period).over(global_window) - WEEK)
        .withColumn("known", when(~col("held_out"), col("demand")))
        .withColumns(
            {
                "length": count("*").over(global_window),
                "baseline": avg("known").over(hour_of_week_window),
                "noise": try_divide(variance, num_weeks),
                "pooled": avg("known").over(day_type_hour_window),
            }
        )
        .filter(col("held_out") & (col("length") >= 2 * WEEK_HOURS))
    )
    noise_ratio = try_divide(
        avg("noise").over(global_window),
        avg((baseline - pooled) ** 2).over(global_window),
    )
    shrinkage = least(zeroifnull(noise_ratio), lit(MAX_PULL))
    return last_week.select(
        period.alias("time_period"),
        col("demand").alias("actual_gpu_hours"),
        (baseline + shrinkage * (pooled - baseline)).alias("predicted_gpu_hours"),
        baseline.alias("baseline_gpu_hours"),
    )


def forecast_next_week(demand: DataFrame) -> DataFrame:
    """Forecast demand for the following week. Returns no rows with under a week of history."""
    last_hour = col("last")
    future = demand.agg(F.max("period").alias("last")).select(
        explode(
            sequence(last_hour + HOUR, last_hour + WEEK, GRAINS["hourly"].step())
        ).alias("period")
    )
    extended = demand.unionByName(future, allowMissingColumns=True)
    return backtest(extended).select("time_period", "predicted_gpu_hours")


def backtest_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the root mean squared error of the model and of the baseline."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("actual_gpu_hours")) ** 2))

    return predictions.agg(
        count("*").alias("hours"),
        rmse("predicted_gpu_hours").alias("model_rmse"),
        rmse("baseline_gpu_hours").alias("baseline_rmse"),
    )
