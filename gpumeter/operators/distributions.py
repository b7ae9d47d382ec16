"""The numbers behind histograms, box plots and scatter plots, by workload type.

A plotting library would want every row. These operators return what it would have drawn. What
they broadcast has one row per workload type or population, so five at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    percentile_approx,
    row_number,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from gpumeter.functions.ids import is_real_job
from gpumeter.functions.numeric import div
from gpumeter.functions.periods import HOUR, MICROSECOND, MINUTE, whole_units
from gpumeter.operators.dimensions import deduplicate_jobs
from gpumeter.operators.facts import filter_not_null
from gpumeter.operators.joins import align_join_key_type
from gpumeter.operators.metrics import rollup
from gpumeter.operators.quantiles import exact_quantiles
from gpumeter.runtime import create_dataframe
from gpumeter.schemas import DEVICE_KEY, DOUBLE, MEMORY, TEXT, UTILIZATION, build_schema
from gpumeter.sources.scratch import materialize

QUARTILES = (0.25, 0.5, 0.75)

# Whiskers reach this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5

_QUARTILE_COLUMNS = ("q1", "median_value", "q3")
_MICROS_PER_HOUR = HOUR / MICROSECOND


def box_plot_stats(frame: DataFrame, column: str, unit: float = 1.0) -> DataFrame:
    """Exact count, extremes, quartiles, whiskers and outlier count for each ``job_type``.

    Args:
        frame: The rows, which are read several times.
        column: The column to describe. Nulls are left out.
        unit: What the figures are divided by, after all comparisons have been made.
    """
    values = filter_not_null(frame, column).select(
        "job_type", col(column).cast("double").alias("value")
    )
    quartiles = exact_quantiles(values, "job_type", "value", QUARTILES)
    boxes = create_dataframe(
        frame.sparkSession,
        [(job_type, *found.values) for job_type, found in quartiles.items()],
        build_schema(job_type=TEXT, **dict.fromkeys(_QUARTILE_COLUMNS, DOUBLE)),
    )
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    reach = (q3 - q1) * WHISKER_IQR_MULTIPLIER
    is_inside = value.between(q1 - reach, q3 + reach)
    figures = {
        "min_value": F.min(value),
        **{name: F.min(name) for name in _QUARTILE_COLUMNS},
        "max_value": F.max(value),
        "whisker_low": F.min(when(is_inside, value)),
        "whisker_high": F.max(when(is_inside, value)),
    }
    return (
        values.join(broadcast(boxes), "job_type")
        .groupBy("job_type")
        .agg(
            count("*").alias("n"),
            *((figure / unit).alias(name) for name, figure in figures.items()),
            count_if(~is_inside).alias("outliers"),
        )
    )


def memory_efficiency_box_stats(enriched: DataFrame) -> DataFrame:
    """The :func:`box_plot` of memory per utilization over all samples."""
    return box_plot_stats(enriched, "memory_per_utilization")


def memory_efficiency_quartiles(
    enriched: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Approximate quartiles of memory per utilization, in one pass. The rest is exact.

    Args:
        enriched: Enriched facts.
        rank_error: The fraction of a type's samples by which an estimate may miss its rank.
    """
    value = "memory_per_utilization"
    estimates = percentile_approx(value, QUARTILES, round(1 / rank_error))
    return (
        filter_not_null(enriched, value)
        .groupBy("job_type")
        .agg(
            count("*").alias("n"),
            F.min(value).alias("min_value"),
            *(estimates[at].alias(name) for at, name in enumerate(_QUARTILE_COLUMNS)),
            F.max(value).alias("max_value"),
        )
    )


def job_durations(enriched: DataFrame) -> DataFrame:
    """Each timed job's dominant type and lifespan, stored so that the samples are read once."""
    jobs = rollup(
        filter_not_null(enriched, "job_id"), ["job_id"], ["job_type", "duration_micros"]
    )
    return materialize(filter_not_null(jobs, "duration_micros"), "job-durations")


def job_duration_box(durations: DataFrame) -> DataFrame:
    """The :func:`box_plot` of :func:`job_durations` in hours, compared exactly in microseconds."""
    return box_plot_stats(durations, "duration_micros", _MICROS_PER_HOUR)


def job_duration_histogram(durations: DataFrame, bins: int = 20) -> DataFrame:
    """The :func:`job_durations` by dominant type, in equal bins that all types share.

    Job 0 spans the whole history and squeezes real jobs into the first bin, so there are two
    populations: ``all``, and ``real`` without it. A bin includes its lower edge and the last one
    also its upper. Jobs are binned in integers, so none crosses an edge by rounding.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    is_real = is_real_job(col("job_id"))
    populations = when(is_real, lit(["all", "real"])).otherwise(lit(["all"]))
    jobs = durations.withColumn("population", explode(populations))
    duration = col("duration_micros")
    shortest = col("shortest")
    span = col("span")
    ranges = jobs.groupBy("population").agg(
        F.min(duration).alias("shortest"),
        (F.max(duration) - F.min(duration)).alias("span"),
    )
    bins_below = div(
        (duration - shortest).cast("decimal(20,0)") * bins, greatest(span, lit(1))
    )

    def edge(number: Column) -> Column:
        return (shortest + number * (span / bins)) / _MICROS_PER_HOUR

    return (
        jobs.join(broadcast(ranges), "population")
        .withColumn("bin_no", least(bins_below + 1, lit(bins)).cast("int"))
        .withColumns({"lo": edge(col("bin_no") - 1), "hi": edge(col("bin_no"))})
        .groupBy("population", "job_type", "bin_no", "lo", "hi")
        .agg(count("*").alias("jobs"))
    )


def queue_wait_box(enriched: DataFrame, jobs: DataFrame) -> DataFrame:
    """The :func:`box_plot` of the minutes from a job's submission to its first sample.

    A job that is unlisted, or was registered only after it started as ingest does by default, has
    no known wait and counts only among the ``unknown_waits``.
    """
    real = enriched.filter(is_real_job(col("job_id")))
    started = rollup(real, ["job_id"], ["job_type", "timestamp_min"])
    submitted = align_join_key_type(
        deduplicate_jobs(jobs).select("job_id", "submission_time"), started, "job_id"
    )
    wait = whole_units(col("timestamp_min") - col("submission_time"), MICROSECOND)
    waits = started.join(submitted, "job_id", "left").withColumn(
        "wait", when(wait >= 0, wait)
    )
    waits = materialize(waits.select("job_type", "wait"), "queue-waits")
    unknown = waits.groupBy("job_type").agg(
        count_if(isnull("wait")).alias("unknown_waits")
    )
    boxes = box_plot_stats(waits, "wait", MINUTE / MICROSECOND)
    return boxes.join(unknown, "job_type", "right").fillna(0, ["n", "outliers"])


def memory_utilization_grid(
    enriched: DataFrame, utilization_step: float = 5.0, memory_step_gb: float = 1.0
) -> DataFrame:
    """Samples per cell of a utilization and memory grid, with each type's Pearson correlation.

    The correlation is pooled from the cells' own moments, which saves a second scan. It is null
    where either reading is constant. The windows hold one row per cell.
    """
    x, y = col(UTILIZATION), col(MEMORY)
    cells = (
        filter_not_null(enriched, UTILIZATION, MEMORY)
        .groupBy(
            "job_type",
            floor(x / utilization_step).alias("util_bin"),
            floor(y / memory_step_gb).alias("mem_bin"),
        )
        .agg(
            count("*").alias("samples"),
            _summary_stats(x).alias("x"),
            _summary_stats(y).alias("y"),
            covar_pop(x, y).alias("covariance"),
        )
    )
    return _with_pooled_correlation(cells).select(
        "job_type", "util_bin", "mem_bin", "samples", "correlation"
    )


def _summary_stats(value: Column) -> Column:
    return struct(
        F.min(value).alias("least"),
        F.max(value).alias("most"),
        avg(value).alias("mean"),
        var_pop(value).alias("variance"),
    )


def _with_pooled_correlation(cells: DataFrame) -> DataFrame:
    """A type's covariance is that within its cells plus that between the cells' means."""
    per_type = Window.partitionBy("job_type")
    x, y, dx, dy = map(col, ("x", "y", "dx", "dy"))

    def over_samples(value: Column) -> Column:
        return F.sum(col("samples") * value).over(per_type)

    def offset(moments: Column) -> Column:
        return moments["mean"] - over_samples(moments["mean"]) / over_samples(lit(1))

    def varies(moments: Column) -> Column:
        return F.min(moments["least"]).over(per_type) < F.max(moments["most"]).over(
            per_type
        )

    spread = sqrt(
        over_samples(x["variance"] + dx * dx) * over_samples(y["variance"] + dy * dy)
    )
    correlation = try_divide(over_samples(col("covariance") + dx * dy), spread)
    centred = cells.withColumns({"dx": offset(x), "dy": offset(y)})
    return centred.withColumn("correlation", when(varies(x) & varies(y), correlation))


def sample_per_workload_type(
    enriched: DataFrame, row_id: str, per_type: int = 1000, seed: int = 0
) -> DataFrame:
    """Draw ``per_type`` samples of each workload type with equal chance, the same on every run.

    Every row gets a pseudo-random ticket and the lowest tickets win. A first pass counts the
    types, so that tickets too high to win are discarded at the scan and only about twice the
    wanted rows are ever shuffled and ranked.

    Args:
        enriched: Enriched facts. Those with both readings take part.
        row_id: A column that is stable and differs between rows, even between exact copies,
            which would otherwise win or lose together.
        per_type: The size of each type's sample.
        seed: Chooses among the possible draws.
    """
    ticket = shiftrightunsigned(xxhash64(lit(seed), row_id), 11) / 2.0**53
    eligible = filter_not_null(enriched, UTILIZATION, MEMORY).withColumn(
        "ticket", ticket
    )
    # The chance that fewer than per_type tickets fall below this cut is under 1e-40.
    cuts = eligible.groupBy("job_type").agg(
        ((2 * per_type + 400) / count("*")).alias("cut")
    )
    place = row_number().over(Window.partitionBy("job_type").orderBy("ticket"))
    return (
        eligible.join(broadcast(cuts), "job_type")
        .filter(col("ticket") < col("cut"))
        .withColumn("place", place)
        .filter(col("place") <= per_type)
        .select("job_type", "job_id", *DEVICE_KEY, "ts", UTILIZATION, MEMORY)
    )
