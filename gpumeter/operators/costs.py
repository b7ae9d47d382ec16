"""Cost breakdowns by user, workload type and day, tariff comparison and overbilling detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from gpumeter.config import Tariff
from gpumeter.functions.ids import is_real_job
from gpumeter.functions.numeric import (
    exact_sum,
    mean_of,
    merge_sums,
    round2,
    sum_money,
    exact_sum_to_double,
)
from gpumeter.functions.periods import GRAINS, hours
from gpumeter.functions.pricing import compute_charges
from gpumeter.functions.workload import IDLE
from gpumeter.operators.billing import (
    PRICE_MEASURES,
    Owners,
    compute_basis_charges,
    aggregate_bills,
    with_owner,
    with_price,
    with_price_basis,
)
from gpumeter.operators.facts import filter_not_null
from gpumeter.operators.metrics import get_required_measures, metric_columns
from gpumeter.operators.summaries import summarize
from gpumeter.operators.timeseries import fill_gaps
from gpumeter.runtime import create_dataframe
from gpumeter.schemas import (
    DEVICE_KEY,
    MEMORY,
    TARIFF_SCHEMA,
    TEXT,
    UTILIZATION,
    build_schema,
)


def job_costs(
    facts: DataFrame, tariff: Tariff = Tariff(), extra: Sequence[str] = ()
) -> DataFrame:
    """Return per-job duration, cost and ``extra`` metrics in one fewer shuffle than a full bill."""
    measures = [*PRICE_MEASURES, *get_required_measures(extra)]
    jobs = with_price(
        summarize(filter_not_null(facts, "job_id"), ["job_id"], measures), tariff
    )
    return jobs.select(
        "job_id", "duration_seconds", "gpu_hours", "total_cost", *metric_columns(extra)
    )


def cost_by_user(
    facts: DataFrame, owners: Owners, tariff: Tariff = Tariff()
) -> DataFrame:
    """Aggregate job costs by owner for chargeback."""
    return aggregate_bills(with_owner(job_costs(facts, tariff), owners), ["user_id"])


def idle_time_by_user(
    enriched: DataFrame, owners: Owners, tariff: Tariff = Tariff()
) -> DataFrame:
    """Return each user's allocated but idle GPU hours and the resulting forgone revenue.

    Billing is based on utilization, so an idle GPU is nearly free and is not visible on invoices.
    """
    idle_seconds = F.sum(when(col("job_type") == IDLE, col("duration_seconds")))
    jobs = (
        enriched.filter(is_real_job(col("job_id")))
        .groupBy("job_id")
        .agg(F.sum("duration_seconds").alias("held"), idle_seconds.alias("idle"))
    )
    allocated_hours = hours(F.sum("held"))
    idle_hours = hours(F.sum("idle"))
    return (
        with_owner(jobs, owners)
        .groupBy("user_id")
        .agg(
            count("*").alias("jobs"),
            allocated_hours.alias("gpu_hours"),
            idle_hours.alias("idle_gpu_hours"),
            try_divide(idle_hours, allocated_hours).alias("idle_share"),
            round2(idle_hours * tariff.gpu_hourly_rate).alias("forgone_revenue"),
        )
    )


def cost_by_job_type(enriched: DataFrame, tariff: Tariff = Tariff()) -> DataFrame:
    """Return cost and share per workload type, attributing each job wholly to its dominant type."""
    type_costs = aggregate_bills(
        job_costs(enriched, tariff, ["job_type"]), ["job_type"]
    )
    # The unpartitioned window is safe because there is only one row per workload type.
    grand_total = round2(F.sum("total_cost").over(Window.partitionBy()))
    share = try_divide("total_cost", grand_total).alias("share")
    return type_costs.select("job_type", "jobs", "total_cost", share)


def cost_trend(facts: DataFrame, tariff: Tariff = Tariff()) -> DataFrame:
    """Compute daily and cumulative cost by prorating each job's bill over the days it ran.

    Pricing each day independently would not reconcile with the bills, because memory overage
    depends on a job's overall mean. Instead, GPU cost is prorated by utilization and overage by
    time. The share of samples with a null timestamp is excluded. Each window has one row per day.
    """
    daily = GRAINS["daily"]
    dated_facts = facts.withColumn("period", daily.start(col("ts")))
    job_window = Window.partitionBy("job_id")
    job_days = summarize(dated_facts, ["job_id", "period"], PRICE_MEASURES).select(
        "job_id",
        "period",
        col("seconds").alias("day_seconds"),
        exact_sum_to_double(col("util_sum")).alias("day_util"),
        F.sum("seconds").over(job_window).alias("seconds"),
        merge_sums(col("util_sum"), job_window).alias("util_sum"),
        merge_sums(col("memory_sum"), job_window).alias("memory_sum"),
    )
    charges = compute_basis_charges(tariff)
    util_share = zeroifnull(
        try_divide("day_util", exact_sum_to_double(col("util_sum")))
    )
    time_share = try_divide("day_seconds", "seconds")
    subtotal = charges.gpu_cost * util_share + charges.memory_overage_cost * time_share
    cost = when(isnotnull("job_id"), subtotal * (1 + tariff.cluster_overhead_rate))
    daily_costs = (
        filter_not_null(with_price_basis(job_days), "period")
        .groupBy("period")
        .agg(F.sum(cost).alias("cost"))
    )
    return (
        fill_gaps(daily_costs, daily.step())
        .fillna(0.0, "cost")
        .select(
            to_date("period").alias("usage_date"),
            "cost",
            F.sum("cost").over(Window.orderBy("period")).alias("cumulative_cost"),
        )
    )


def compare_tariffs(facts: DataFrame, tariffs: Mapping[str, Tariff]) -> DataFrame:
    """Compute the total cost of all jobs under each named tariff.

    Samples are summarized once. Each job is then priced under every tariff within its partition,
    so only one partial total per tariff and task is shuffled. Jobs with a null mean utilization or
    memory cannot be priced and are excluded.
    """
    summary = summarize(filter_not_null(facts, "job_id"), ["job_id"], PRICE_MEASURES)
    jobs = filter_not_null(with_price_basis(summary), UTILIZATION, MEMORY)
    charges = compute_basis_charges(col("tariff"))
    job_cost = round2(charges.total_cost)
    totals = (
        jobs.withColumn("tariff", explode(_to_tariff_array(tariffs)))
        .groupBy("tariff.tariff_name")
        .agg(
            count("*").alias("jobs"),
            count_if(charges.memory_overage_gb > 0).alias("jobs_with_overage"),
            sum_money(job_cost).alias("total_cost"),
            F.max(job_cost).alias("max_job_cost"),
        )
    )
    tariff_names = create_dataframe(
        facts.sparkSession, ([name] for name in tariffs), build_schema(tariff_name=TEXT)
    )
    all_totals = tariff_names.join(totals, "tariff_name", "left")
    return all_totals.fillna(0, ["jobs", "jobs_with_overage", "total_cost"])


def _to_tariff_array(tariffs: Mapping[str, Tariff]) -> Column:
    structs = (
        struct(lit(name), *(lit(float(rate)) for rate in asdict(tariff).values()))
        for name, tariff in tariffs.items()
    )
    return array(*structs).cast(f"array<{TARIFF_SCHEMA.simpleString()}>")


def find_overbilled_jobs(facts: DataFrame, tariff: Tariff = Tariff()) -> DataFrame:
    """Return the jobs billed for exact duplicate samples, with the refund due for each."""

    def compute_cost(weight: Column) -> Column:
        gpu_hours = hours(F.sum(col("duration_seconds") * weight))
        means = (
            mean_of(exact_sum(col(column), weight)) for column in (UTILIZATION, MEMORY)
        )
        return round2(compute_charges(gpu_hours, *means, tariff).total_cost)

    return (
        filter_not_null(facts, "job_id")
        .groupBy("job_id", *DEVICE_KEY, "ts", UTILIZATION, MEMORY, "duration_seconds")
        .agg(count("*").alias("copies"))
        .groupBy("job_id")
        .agg(
            F.sum("copies").alias("samples"),
            count("*").alias("distinct_samples"),
            compute_cost(col("copies")).alias("billed_cost"),
            compute_cost(lit(1)).alias("corrected_cost"),
        )
        .filter(col("samples") > col("distinct_samples"))
        .withColumn("refund", round2(col("billed_cost") - col("corrected_cost")))
    )
