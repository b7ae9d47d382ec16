"""Metering, billing and usage analytics for GPU fleets, on Apache Spark."""

from gpumeter.config import Fleet, Tariff, WorkloadRules

__all__ = ["Fleet", "Tariff", "WorkloadRules"]
