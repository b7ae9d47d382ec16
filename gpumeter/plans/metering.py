"""Hourly metering pipeline: ingest new files, then compute usage aggregates and bills."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession

from gpumeter.config import Fleet, Tariff
from gpumeter.operators.billing import Owners
from gpumeter.plans.aggregation import aggregate
from gpumeter.plans.ingest import LoadResult, ingest
from gpumeter.runtime import utc_now
from gpumeter.sources.exports import CsvExport
from gpumeter.sources.landing import LandingFolder
from gpumeter.sources.warehouse import Warehouse


class MeteringRun(NamedTuple):
    """The loads committed and exports overwritten by a metering run."""

    loads: list[LoadResult]
    exports: dict[str, CsvExport]


def current_run_id() -> int:
    """Return the current UTC hour as ``yyyyMMddHH``, so retries within the hour share a run ID."""
    return int(f"{utc_now():%Y%m%d%H}")


def run_metering(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    export_dir: str,
    run_id: int | None = None,
    tariff: Tariff = Tariff(),
    fleet: Fleet = Fleet(),
    owners: Owners = None,
) -> MeteringRun:
    """Ingest new files and, only if that succeeds, aggregate and bill all stored facts."""
    run_id = current_run_id() if run_id is None else run_id
    warehouse = Warehouse(spark, warehouse_dir)
    loads = ingest(LandingFolder(spark, landing_dir), warehouse, fleet)
    exports = aggregate(
        warehouse.facts(), warehouse, export_dir, run_id, tariff, owners
    )
    return MeteringRun(loads, exports)
