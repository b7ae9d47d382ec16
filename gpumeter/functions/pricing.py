"""The job pricing formula shared by all bills, invoices and cost reports."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import when

from gpumeter.config import Tariff


class Charges(NamedTuple):
    """The unrounded line items of a bill."""

    effective_gpu_hours: Column
    gpu_cost: Column
    memory_overage_gb: Column
    memory_overage_cost: Column
    subtotal: Column
    cluster_overhead: Column
    total_cost: Column


def compute_charges(
    gpu_hours: Column, utilization: Column, memory_gb: Column, tariff: Tariff | Column
) -> Charges:
    """Compute a job's charges from its GPU hours, mean utilization and mean memory usage.

    Reordering the floating-point operations can change the total by a cent, so the order is part
    of the tariff. A null mean propagates to the dependent line items instead of pricing them at 0.

    Args:
        gpu_hours: GPU hours allocated to the job.
        utilization: Mean utilization, in percent.
        memory_gb: Mean memory usage, in GB.
        tariff: The rates, or a struct column with the same fields if they vary by row.
    """
    effective_hours = gpu_hours * (utilization / 100)
    gpu_cost = effective_hours * tariff.gpu_hourly_rate
    excess_gb = memory_gb - tariff.memory_allowance_gb
    overage_gb = when(excess_gb < 0, 0.0).otherwise(excess_gb)
    overage_cost = overage_gb * tariff.memory_overage_rate * gpu_hours
    subtotal = gpu_cost + overage_cost
    overhead = subtotal * tariff.cluster_overhead_rate
    return Charges(
        effective_hours,
        gpu_cost,
        overage_gb,
        overage_cost,
        subtotal,
        overhead,
        subtotal + overhead,
    )
