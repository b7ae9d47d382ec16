"""Tests for exactly-once batch and streaming ingestion. All file contents are synthetic."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, StreamingQueryException

from gpumeter.plans.ingest import (
    LoadResult,
    reconcile_files,
    import_legacy_tables,
    ingest,
)
from gpumeter.runtime import create_dataframe
from gpumeter.sources.dataset import TABLE_SCHEMAS
from gpumeter.sources.landing import LandingFolder
from gpumeter.sources.tables import ConcurrentWriteError
from gpumeter.sources.warehouse import Warehouse
from gpumeter.streaming.ingest import start_ingest
from tests.builders import MONDAY, write_landing_file, csv_line, collect_sorted


@pytest.fixture
def folder(tmp_path):
    """Create a landing folder: two identical valid rows, one corrupt row, two files with no rows."""
    folder = tmp_path / "landing"
    write_landing_file(
        folder,
        "a.csv",
        csv_line(),
        csv_line(),
        csv_line(job="2", node="2", usage="N/A"),
    )
    write_landing_file(folder, "header.csv")
    (folder / "empty.csv").touch()
    return folder


@pytest.fixture
def landing(spark, folder):
    return LandingFolder(spark, str(folder))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


REORDERED_HEADER = "job_id,timestamp,usage_percent,node_id,gpu_id,memory_mb"
EXPECTED_FILE_COUNTS = [
    ("a.csv", 1, 2, 2, 1),
    ("empty.csv", 1, 0, 0, 0),
    ("header.csv", 1, 0, 0, 0),
]


def crash(*_):
    raise ConnectionError("the application died")


def test_ingest_populates_all_tables_and_is_idempotent(landing, warehouse):
    assert ingest(landing, warehouse) == [LoadResult(3, 2, 1, 1, 1)]
    assert collect_sorted(reconcile_files(warehouse)) == EXPECTED_FILE_COUNTS
    assert collect_sorted(warehouse.nodes.read()) == [("1", "Node-1", "Cluster-1")]
    assert [row[:3] for row in collect_sorted(warehouse.jobs.read())] == [
        ("1", "demo_user", "training")
    ]
    quarantined_rows = collect_sorted(
        warehouse.quarantined(), "usage_percent", "reasons"
    )
    assert quarantined_rows == [("N/A", "usage_percent")]

    paths_before = set(Path(warehouse.root).rglob("*"))
    assert ingest(landing, warehouse) == []
    assert set(Path(warehouse.root).rglob("*")) == paths_before


@pytest.mark.parametrize("streamed", [False, True])
def test_file_names_unsupported_by_spark_are_ingested_once(
    spark, tmp_path, warehouse, streamed
):
    folder = tmp_path / "odd names"
    write_landing_file(folder, "_b.csv", *[csv_line()] * 20)
    write_landing_file(folder, "gpu_09:00.csv", csv_line())
    write_landing_file(folder, ".unfinished.csv", csv_line())
    (folder / "_e.csv").touch()
    landing = LandingFolder(spark, str(folder), piece_bytes=200)
    for _ in range(2):
        if streamed:
            start_ingest(
                landing, warehouse, f"{tmp_path}/checkpoint"
            ).awaitTermination()
        else:
            ingest(landing, warehouse)
    assert collect_sorted(reconcile_files(warehouse)) == [
        ("_b.csv", 1, 20, 20, 0),
        ("_e.csv", 1, 0, 0, 0),
        ("gpu_09:00.csv", 1, 1, 1, 0),
    ]


def test_backlog_loads_in_batches_after_legacy_import(
    spark, folder, landing, warehouse
):
    write_landing_file(
        folder, "b.csv", csv_line(job="01"), csv_line(job="adhoc", node="3")
    )
    write_landing_file(folder, "known.csv", csv_line(job="9"))
    import_legacy_tables(
        warehouse,
        create_dataframe(
            spark, [("known.csv", MONDAY, 0)], TABLE_SCHEMAS["ingestion_log"]
        ),
        create_dataframe(spark, [(1, "alpha", "West")] * 2, TABLE_SCHEMAS["nodes_dim"]),
        create_dataframe(
            spark, [(1, "ada", "idle", MONDAY)], TABLE_SCHEMAS["jobs_dim"]
        ),
    )
    assert [load.files for load in ingest(landing, warehouse, max_files=2)] == [2, 2]
    assert collect_sorted(warehouse.facts(), "job_id") == [
        ("01",),
        ("1",),
        ("1",),
        ("adhoc",),
    ]
    assert collect_sorted(warehouse.nodes.read()) == [
        ("1", "alpha", "West"),
        ("3", "Node-3", "Cluster-1"),
    ]
    assert collect_sorted(warehouse.jobs.read(), "job_id", "user_name") == [
        ("01", "demo_user"),
        ("1", "ada"),
        ("adhoc", "demo_user"),
    ]


@pytest.mark.parametrize("table", ["jobs", "ledger"])
def test_failed_ingest_stays_uncommitted_and_retry_completes_it(
    landing, warehouse, monkeypatch, table
):
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(getattr(warehouse, table), "append", crash)
        ingest(landing, warehouse)
    assert warehouse.fact_table.read().count() == 2
    assert warehouse.facts().isEmpty() and warehouse.quarantined().isEmpty()

    ingest(landing, warehouse)
    assert collect_sorted(reconcile_files(warehouse)) == EXPECTED_FILE_COUNTS
    assert warehouse.nodes.read().count() == warehouse.jobs.read().count() == 1
    superseded_load_tables = [Path(path).parent.name for path in warehouse.superseded()]
    assert superseded_load_tables == ["quarantine", "usage_fact"]
    audit_counts = (
        warehouse.audit_log.read().groupBy("table_name").sum("records_appended")
    )
    table_stats = warehouse.stats().filter("table_name != 'write_audit'")
    assert collect_sorted(audit_counts) == collect_sorted(
        table_stats, "table_name", "record_count"
    )


def test_concurrent_ingest_fails_instead_of_double_billing(
    spark, landing, warehouse, monkeypatch
):
    original_append = warehouse.fact_table.append

    def append_after_concurrent_ingest(*args):
        ingest(landing, Warehouse(spark, warehouse.root))
        return original_append(*args)

    monkeypatch.setattr(warehouse.fact_table, "append", append_after_concurrent_ingest)
    with pytest.raises(ConcurrentWriteError):
        ingest(landing, warehouse)
    assert collect_sorted(reconcile_files(warehouse)) == EXPECTED_FILE_COUNTS


def test_ingest_fails_on_corrupt_ledger(landing, warehouse):
    ingest(landing, warehouse)
    for part_file in Path(warehouse.ledger.path).rglob("*.parquet"):
        part_file.write_bytes(b"deliberately corrupted")
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest(landing, warehouse)
    assert warehouse.fact_table.read().count() == 2


def test_stream_handles_crash_backfill_and_checkpoint_loss(
    tmp_path, folder, landing, warehouse, monkeypatch
):
    def run_stream(checkpoint):
        start_ingest(landing, warehouse, f"{tmp_path}/{checkpoint}").awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse.ledger, "append", crash)
        run_stream("first")
    run_stream("first")
    write_landing_file(folder, "sub/ignored.csv", csv_line())
    os.utime(
        write_landing_file(
            folder, "back fill.csv", "7,0,5,1,0,1", header=REORDERED_HEADER
        ),
        (0, 0),
    )
    run_stream("first")
    (folder / "nothing.csv").touch()
    run_stream("first")
    expected = sorted(
        [
            *EXPECTED_FILE_COUNTS,
            ("back fill.csv", 1, 1, 1, 0),
            ("nothing.csv", 1, 0, 0, 0),
        ]
    )
    assert collect_sorted(reconcile_files(warehouse)) == expected

    run_stream("second")
    assert collect_sorted(reconcile_files(warehouse)) == expected
    assert collect_sorted(warehouse.jobs.read(), "job_id") == [("1",), ("7",)]
