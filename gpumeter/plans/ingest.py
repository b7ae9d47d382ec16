"""Ingest new files from the landing folder into the warehouse with exactly-once semantics.

A load writes its facts and rejected records first, then commits by writing its ledger entries.
Readers see only committed loads, so an interrupted load exposes no facts and the next run retries
its files. Its new nodes and jobs may already have been inserted, which is harmless. If two runs
overlap, the slower one detects the concurrent ledger change and fails without committing.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, lit, zeroifnull

from gpumeter.config import Fleet
from gpumeter.functions.periods import utc_literal
from gpumeter.operators.dimensions import (
    build_default_jobs,
    build_default_nodes,
    deduplicate_jobs,
    deduplicate_nodes,
)
from gpumeter.operators.facts import to_facts
from gpumeter.operators.records import select_accepted, check_required_fields, rejected
from gpumeter.runtime import cached, run_concurrently, union_all, utc_now
from gpumeter.sources.landing import LandingFolder
from gpumeter.sources.scratch import materialized
from gpumeter.sources.tables import Writes
from gpumeter.sources.warehouse import LOAD_PREFIX, Warehouse

log = logging.getLogger(__name__)

# Larger backlogs are split into multiple loads, so a failure loses at most one load's work.
MAX_FILES_PER_LOAD = 50_000


class LoadResult(NamedTuple):
    """Counts of the files and rows that a committed load added to the warehouse."""

    files: int
    facts: int
    quarantined: int
    new_nodes: int
    new_jobs: int


def find_unprocessed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files with no ledger entry, matching only on the exact file name."""
    # The ledger covers all history. Semi-joining it first lets Spark scan it without a shuffle.
    processed_files = ledger.select("file_name").join(
        files.select("file_name"), "file_name", "left_semi"
    )
    return files.join(processed_files.distinct(), "file_name", "left_anti")


def ingest(
    landing: LandingFolder,
    warehouse: Warehouse,
    fleet: Fleet = Fleet(),
    max_files: int = MAX_FILES_PER_LOAD,
    as_of: datetime | None = None,
) -> list[LoadResult]:
    """Load every landed file not yet in the ledger. Nothing is written if there are no new files.

    An unreadable ledger fails the run, since treating it as empty would double-bill every file.
    ``as_of`` overrides the current time in ledger entries and new jobs.

    Returns:
        One result per committed load, each covering at most ``max_files`` files.
    """
    return load_new_files(landing.files(), landing, warehouse, fleet, max_files, as_of)


def load_new_files(
    files: DataFrame,
    landing: LandingFolder,
    warehouse: Warehouse,
    fleet: Fleet = Fleet(),
    max_files: int = MAX_FILES_PER_LOAD,
    as_of: datetime | None = None,
) -> list[LoadResult]:
    """Like :func:`ingest`, but limited to ``files``. Reads ``files`` and the ledger once each."""
    if max_files < 1:
        raise ValueError("max_files must be at least 1")
    load_results = []
    ledger_writes = warehouse.ledger.writes()
    spark = warehouse.spark
    ledger = warehouse.ledger.read(ledger_writes)
    with (
        materialized(spark, files, "landed-files") as landed_files,
        materialized(
            spark,
            find_unprocessed_files(landed_files, ledger).hint("rebalance"),
            "new-files",
        ) as new_files,
    ):
        for chunk in _split_into_chunks(new_files, max_files):
            load = StagedLoad(chunk, landing, warehouse, fleet, as_of)
            load_results.append(load.commit(ledger_writes))
            ledger_writes |= {load.name: warehouse.ledger.writes()[load.name]}
    if load_results:
        warehouse.tidy()
    return load_results


def _split_into_chunks(df: DataFrame, max_rows: int) -> Iterator[DataFrame]:
    """Split a file-backed DataFrame into chunks by file name and row index, avoiding a sort."""
    chunk_index = floor(col("_metadata.row_index") / max_rows)
    chunk_key = concat_ws("/", "_metadata.file_name", chunk_index)
    for (chunk_id,) in sorted(df.select(chunk_key).distinct().collect()):
        yield df.filter(chunk_key == chunk_id)


class StagedLoad:
    """A batch of files written as one load, invisible to readers until :meth:`commit`.

    Args:
        files: Landed files to load. Files without records get a ledger entry with 0 rows.
        landing: Source landing folder.
        warehouse: Target warehouse.
        fleet: Sample interval and GPU memory settings.
        as_of: Load timestamp. Defaults to the current time.
        prefix: Load name prefix, which identifies the load type.
    """

    def __init__(
        self,
        files: DataFrame,
        landing: LandingFolder,
        warehouse: Warehouse,
        fleet: Fleet,
        as_of: datetime | None = None,
        prefix: str = LOAD_PREFIX,
    ) -> None:
        self.name = name = f"{prefix}{uuid.uuid4().hex}"
        self._warehouse = warehouse
        ingested_at = as_of or utc_now()
        with cached(check_required_fields(landing.records(files))) as checked_records:
            self._facts = warehouse.fact_table.append(
                to_facts(select_accepted(checked_records), fleet), name
            )
            staged_facts = warehouse.fact_table.read([name])
            rejected_records = rejected(checked_records).hint("rebalance")
            self._quarantined, *self._members = run_concurrently(
                warehouse.spark,
                [
                    lambda: warehouse.quarantine_table.append(rejected_records, name),
                    lambda: warehouse.nodes.insert_unseen(
                        build_default_nodes(staged_facts)
                    ),
                    lambda: warehouse.jobs.insert_unseen(
                        build_default_jobs(staged_facts, ingested_at)
                    ),
                ],
            )
        self.entries = files.join(
            staged_facts.groupBy("file_name").count(), "file_name", "left"
        ).select(
            "file_name",
            utc_literal(ingested_at).alias("ingested_at"),
            zeroifnull("count").alias("records_ingested"),
        )

    def commit(self, expected_writes: Writes) -> LoadResult:
        """Write the ledger entries, failing if the ledger no longer matches ``expected_writes``."""
        ledger_result = self._warehouse.ledger.append(
            self.entries, self.name, expected_writes
        )
        write_results = (ledger_result, self._facts, self._quarantined)
        self._warehouse.audit(*write_results)
        load_result = LoadResult(
            *(result.rows for result in (*write_results, *self._members))
        )
        log.info("finished %s: %s", self.name, load_result)
        return load_result


def import_legacy_tables(
    warehouse: Warehouse,
    ledger: DataFrame | None = None,
    nodes: DataFrame | None = None,
    jobs: DataFrame | None = None,
    facts: DataFrame | None = None,
) -> None:
    """Import tables from a legacy system so that its files are treated as already ingested.

    Dimension rows are deduplicated by key. Rerunning the import overwrites the previously imported
    ledger and facts, and inserts only new nodes and jobs.
    """
    steps = [
        (facts, lambda: warehouse.append(warehouse.fact_table, facts, "adopted")),
        (ledger, lambda: warehouse.append(warehouse.ledger, ledger, "adopted")),
        (nodes, lambda: warehouse.nodes.insert_unseen(deduplicate_nodes(nodes))),
        (jobs, lambda: warehouse.jobs.insert_unseen(deduplicate_jobs(jobs))),
    ]
    run_concurrently(
        warehouse.spark, [step for source_df, step in steps if source_df is not None]
    )


def reconcile_files(warehouse: Warehouse, sums: Sequence[str] = ()) -> DataFrame:
    """Return per-file ledger, fact and quarantine counts, plus totals of fact columns ``sums``."""
    combined = union_all(
        [
            warehouse.ledger.read().withColumn("ledger_entries", lit(1)),
            warehouse.facts().select("file_name", lit(1).alias("fact_rows"), *sums),
            warehouse.quarantined().select(
                "file_name", lit(1).alias("quarantined_rows")
            ),
        ]
    )
    metric_cols = (
        "ledger_entries",
        "records_ingested",
        "fact_rows",
        "quarantined_rows",
        *sums,
    )
    agg_exprs = (zeroifnull(F.sum(name)).alias(name) for name in metric_cols)
    return combined.groupBy("file_name").agg(*agg_exprs)
