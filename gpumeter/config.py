"""Pricing, hardware and workload classification settings, with their defaults."""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

# Placeholder attributes for new jobs and nodes, used until the actual values are supplied.
DEFAULT_USER = "demo_user"
DEFAULT_JOB_TYPE = "training"
DEFAULT_CLUSTER = "Cluster-1"
NODE_NAME_PREFIX = "Node-"

# Fallback label when the lookup of an owner, cluster or other attribute finds no match.
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Tariff:
    """Billing rates for GPU usage.

    Attributes:
        gpu_hourly_rate: USD per effective GPU-hour, which is an hour at full utilization.
        memory_overage_rate: USD per GB-hour by which a job's mean memory exceeds the allowance.
        memory_allowance_gb: Mean memory usage included in the hourly rate.
        cluster_overhead_rate: Fraction added to the subtotal for shared infrastructure.
    """

    gpu_hourly_rate: float = 2.50
    memory_overage_rate: float = 0.10
    memory_allowance_gb: float = 16.0
    cluster_overhead_rate: float = 0.05

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if not math.isfinite(value):
                raise ValueError(f"{name} must be a finite number, not {value}")


@dataclass(frozen=True)
class Fleet:
    """Hardware and sampling settings that are not included in the telemetry.

    Attributes:
        memory_total_gb: Total memory per GPU.
        sample_seconds: Sampling interval, the duration that each sample represents.
    """

    memory_total_gb: float = 24.0
    sample_seconds: float = 60.0

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if not 0 < value < math.inf:
                raise ValueError(f"{name} must be a positive number, not {value}")


@dataclass(frozen=True)
class WorkloadRules:
    """Thresholds for classifying samples by utilization and timestamp.

    Attributes:
        training_from: Minimum utilization percentage classified as training.
        inference_from: Minimum utilization percentage classified as inference.
        processing_from: Minimum utilization percentage classified as non-idle.
        first_work_hour: First hour of the working day, Monday to Friday.
        last_work_hour: Last hour of the working day, included in full.
    """

    training_from: float = 80.0
    inference_from: float = 20.0
    processing_from: float = 5.0
    first_work_hour: int = 9
    last_work_hour: int = 18

    def __post_init__(self) -> None:
        if not self.processing_from <= self.inference_from <= self.training_from:
            raise ValueError(
                "thresholds must rise from processing over inference to training"
            )
        if not 0 <= self.first_work_hour <= self.last_work_hour <= 23:
            raise ValueError("work hours must be a range within 0 to 23")
