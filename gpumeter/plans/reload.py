"""Repair duplicated, partial and unvalidated loads by reprocessing the current landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from gpumeter.config import Fleet
from gpumeter.plans.ingest import StagedLoad, reconcile_files
from gpumeter.schemas import MEMORY
from gpumeter.sources.landing import LandingFolder
from gpumeter.sources.scratch import materialize
from gpumeter.sources.warehouse import RELOAD_PREFIX, Warehouse


def reload_files(
    landing: LandingFolder, warehouse: Warehouse, fleet: Fleet = Fleet()
) -> DataFrame:
    """Replace the facts, rejected records and ledger entries of previously ingested landed files.

    A file counts as ingested if it appears in the facts or the ledger; new files are left to
    regular ingestion. Only the loads that contain a reloaded file are rewritten.

    New rows stay invisible until the old ones are deleted, so readers never see both. Meanwhile,
    zero-record ledger entries keep the files marked as ingested, so an interrupted reload can be
    completed by rerunning it. Reloads are idempotent.

    Returns:
        One row per ingested file: an ``is_reloaded`` flag, fact counts before and after, and the
        post-reload totals of quarantined rows, ledger entries, ingested records and memory.
    """
    counts_before = materialize(reconcile_files(warehouse), "known-files")
    landed_files = materialize(landing.files(), "landed-files")
    files_to_reload = materialize(
        landed_files.join(counts_before, "file_name", "left_semi"), "reloaded-files"
    )
    if not files_to_reload.isEmpty():
        _replace(files_to_reload, landing, warehouse, fleet)

    counts_after = reconcile_files(warehouse, sums=[MEMORY]).withColumnRenamed(
        "fact_rows", "rows_after"
    )
    return (
        counts_before.join(files_to_reload, "file_name", "left")
        .select("file_name", isnotnull("size_bytes"), "fact_rows")
        .toDF("file_name", "is_reloaded", "rows_before")
        .join(counts_after, "file_name")
        .select(
            "file_name",
            "is_reloaded",
            "rows_before",
            "rows_after",
            "quarantined_rows",
            "ledger_entries",
            "records_ingested",
            col(MEMORY).alias(f"{MEMORY}_sum"),
        )
    )


def _replace(
    files: DataFrame, landing: LandingFolder, warehouse: Warehouse, fleet: Fleet
) -> None:
    file_names = files.select("file_name")
    ledger = warehouse.ledger
    load = StagedLoad(files, landing, warehouse, fleet, prefix=RELOAD_PREFIX)
    warehouse.append(ledger, load.entries.withColumn("records_ingested", lit(0)))
    for table in (warehouse.fact_table, warehouse.quarantine_table):
        warehouse.audit(table.remove(file_names, warehouse.finished_writes(table)))
    ledger_writes = ledger.writes()
    load.commit(ledger_writes)
    warehouse.audit(ledger.remove(file_names, ledger_writes))
