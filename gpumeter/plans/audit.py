"""Data quality checks to run on a warehouse before relying on its billing output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gpumeter.config import Tariff
from gpumeter.operators import quality
from gpumeter.operators.costs import find_overbilled_jobs
from gpumeter.operators.records import summarize_rejections
from gpumeter.sources.warehouse import Warehouse


def build_audit_datasets(
    warehouse: Warehouse, tariff: Tariff = Tariff()
) -> dict[str, DataFrame]:
    """Build the volume, completeness, rejection, refund, ledger and dimension integrity reports."""
    facts = warehouse.facts()
    reconciliation = quality.reconcile_ledger(facts, warehouse.ledger.read())
    node_integrity, job_integrity = (
        quality.check_dimension_integrity(
            facts, table.read(), table.keys[0], table.name
        )
        for table in (warehouse.nodes, warehouse.jobs)
    )
    return {
        "volumes": quality.partition_volumes(facts),
        "completeness": quality.device_completeness(facts),
        "rejections": summarize_rejections(warehouse.quarantined()),
        "refunds": find_overbilled_jobs(facts, tariff),
        "ledger_faults": reconciliation.filter(col("finding") != "ok"),
        "dimensions": node_integrity.unionByName(job_integrity),
    }
