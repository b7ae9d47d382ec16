"""Compute per-job charges and attribute them to users."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, raise_error, when

from gpumeter.config import DEFAULT_USER, UNKNOWN, Tariff
from gpumeter.functions.numeric import mean_of, round2, sum_money
from gpumeter.functions.periods import hours, month_start
from gpumeter.functions.pricing import Charges, compute_charges
from gpumeter.operators.facts import filter_not_null
from gpumeter.operators.joins import look_up
from gpumeter.operators.metrics import get_required_measures, metric_columns
from gpumeter.operators.summaries import summarize
from gpumeter.runtime import create_dataframe
from gpumeter.schemas import MEMORY, TEXT, UTILIZATION, build_schema

# Mapping from job to billed user: a ``job_id, user_id`` DataFrame, or a dict.
Owners = DataFrame | Mapping[int | str, str] | None

# The measures required to compute a price, and those required for a full bill.
PRICE_MEASURES = ("seconds", "util_sum", "memory_sum")
BILL_MEASURES = (*PRICE_MEASURES, "slots")

MONEY_COLUMNS = (
    "gpu_cost",
    "memory_overage_cost",
    "subtotal",
    "cluster_overhead",
    "total_cost",
)


def with_price_basis(summary: DataFrame) -> DataFrame:
    """Add the duration and the unrounded mean readings to a summary of :data:`PRICE_MEASURES`."""
    return summary.withColumns(
        {
            "duration_seconds": col("seconds"),
            "gpu_hours": hours(col("seconds")),
            UTILIZATION: mean_of(col("util_sum")),
            MEMORY: mean_of(col("memory_sum")),
        }
    )


def compute_basis_charges(tariff: Tariff | Column) -> Charges:
    """Compute unrounded charges from the columns added by :func:`with_price_basis`."""
    return compute_charges(col("gpu_hours"), col(UTILIZATION), col(MEMORY), tariff)


def with_price(summary: DataFrame, tariff: Tariff) -> DataFrame:
    """Add the price basis and all charge columns to a summary of :data:`PRICE_MEASURES`.

    Each amount is rounded once from unrounded inputs, so the components may sum to a cent off the total.
    """
    charges = {
        name: round2(charge) if name in MONEY_COLUMNS else charge
        for name, charge in compute_basis_charges(tariff)._asdict().items()
    }
    return with_price_basis(summary).withColumns(charges)


def with_owner(bills: DataFrame, owners: Owners) -> DataFrame:
    """Add the billed ``user_id``: ``unknown`` for unmapped jobs, the default if there is no mapping.

    Duplicate owner rows are deduplicated, and a job with conflicting owners fails the query.
    """
    if isinstance(owners, Mapping):
        user_by_job = {str(job): user for job, user in owners.items()}
        owners = create_dataframe(
            bills.sparkSession,
            user_by_job.items(),
            build_schema(job_id=TEXT, user_id=TEXT),
        )
    if owners is None or owners.isEmpty():
        return bills.withColumn("user_id", lit(DEFAULT_USER))
    conflict_error = raise_error(
        format_string("job %s has more than one owner", "job_id")
    )
    owner = when(F.min("user_id") != F.max("user_id"), conflict_error).otherwise(
        F.min("user_id")
    )
    job_owners = (
        filter_not_null(owners, "job_id").groupBy("job_id").agg(owner.alias("user_id"))
    )
    return look_up(bills, job_owners, "job_id", "user_id", UNKNOWN)


def build_bills(
    summary: DataFrame, tariff: Tariff, owners: Owners = None, extra: Sequence[str] = ()
) -> DataFrame:
    """Build bills from a per-job summary of :data:`BILL_MEASURES`."""
    return with_owner(with_price(summary, tariff), owners).select(
        "job_id",
        "duration_seconds",
        UTILIZATION,
        MEMORY,
        col("slots").alias("gpu_id"),
        "gpu_hours",
        *Charges._fields,
        "user_id",
        *metric_columns(extra),
    )


def bill_jobs(
    facts: DataFrame,
    tariff: Tariff = Tariff(),
    owners: Owners = None,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Compute one bill per job over all of its samples.

    Job 0, which represents unallocated GPU time, is also priced to show what that time costs.
    In a bill, ``gpu_id`` is the number of distinct GPU slots that the job used.

    Args:
        facts: The fact table, or a summary of it keyed by at least job and slot.
        tariff: The pricing configuration.
        owners: Mapping from job to billed user.
        extra: Additional metrics to report, such as ``job_type`` for enriched facts.
    """
    measures = [*BILL_MEASURES, *get_required_measures(extra)]
    summary = summarize(filter_not_null(facts, "job_id"), ["job_id"], measures)
    return build_bills(summary, tariff, owners, extra)


def build_invoice_lines(
    facts: DataFrame, tariff: Tariff = Tariff(), owners: Owners = None
) -> DataFrame:
    """Build one invoice line per job and calendar month, priced on that month's samples only."""
    with_month = filter_not_null(facts, "job_id", "ts").withColumn(
        "invoice_month", month_start(col("ts"))
    )
    summary = summarize(with_month, ["job_id", "invoice_month"], PRICE_MEASURES)
    return with_owner(with_price(summary, tariff), owners).select(
        "user_id",
        "invoice_month",
        "job_id",
        "duration_seconds",
        "gpu_hours",
        *MONEY_COLUMNS,
    )


def aggregate_bills(bills: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate bills or invoice lines by ``keys`` into a count, GPU hours and total cost."""
    return bills.groupBy(*keys).agg(
        count("*").alias("jobs"),
        hours(F.sum("duration_seconds")).alias("gpu_hours"),
        sum_money(col("total_cost")).alias("total_cost"),
    )
