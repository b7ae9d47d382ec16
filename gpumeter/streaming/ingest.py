"""Watch the landing folder, load each file once, and refresh the live tables from those loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gpumeter.config import Fleet
from gpumeter.plans.ingest import MAX_FILES_PER_LOAD, load_new_files
from gpumeter.plans.live import LiveTables
from gpumeter.sources.landing import LandingFolder
from gpumeter.sources.warehouse import Warehouse
from gpumeter.streaming.base import start_foreach_batch


def start_ingest(
    landing: LandingFolder,
    warehouse: Warehouse,
    checkpoint: str,
    trigger_interval: str | None = None,
    fleet: Fleet = Fleet(),
    max_files: int = MAX_FILES_PER_LOAD,
    live: LiveTables | None = None,
) -> StreamingQuery:
    """Load files as they arrive, using the same rules and tables as batch ingestion.

    The checkpoint is only an optimization. The ledger determines whether a file is new, so a
    replayed batch, a lost checkpoint or a switch from batch ingestion never loads a file twice.
    Each live table also tracks the loads it has applied and catches up on missed ones after a restart.

    Args:
        landing: The folder to watch.
        warehouse: The destination for facts, rejected records, dimensions and the ledger.
        checkpoint: The checkpoint location, on shared storage.
        trigger_interval: The processing-time interval. If ``None``, load available files and stop.
        fleet: The sample interval and GPU memory settings.
        max_files: The maximum number of files per load.
        live: The bill, hourly usage and fleet KPI tables to refresh after each micro-batch.
    """

    def load_batch(files: DataFrame, _batch_id: int) -> None:
        load_new_files(files, landing, warehouse, fleet, max_files)
        if live is not None:
            live.refresh(warehouse)

    return start_foreach_batch(
        landing.arrivals(), load_batch, checkpoint, trigger_interval
    )
