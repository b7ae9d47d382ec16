"""Tests for compaction, reloads, attribute merges, reports and live tables. All data is synthetic."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gpumeter.config import Tariff
from gpumeter.operators.billing import bill_jobs
from gpumeter.operators.filters import UsageFilter
from gpumeter.plans.attributes import merge_attributes
from gpumeter.plans.incremental import FleetKpis, RunningBills
from gpumeter.plans.ingest import import_legacy_tables, ingest
from gpumeter.plans.invoicing import InvoiceCorrections, Invoices
from gpumeter.plans.live import LiveTables
from gpumeter.plans.reload import reload_files
from gpumeter.plans.usage_report import build_usage_report
from gpumeter.runtime import create_dataframe
from gpumeter.sources import tables
from gpumeter.sources.dataset import TABLE_SCHEMAS
from gpumeter.sources.landing import LandingFolder
from gpumeter.sources.warehouse import Warehouse
from gpumeter.streaming.ingest import start_ingest
from tests.builders import (
    MONDAY,
    time_at,
    facts,
    write_landing_file,
    csv_line,
    collect_sorted,
    sample,
)

# One GPU-minute at 50% utilization costs one dollar.
UNIT_COST_TARIFF = Tariff(120, cluster_overhead_rate=0)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, f"{tmp_path}/landing")


def crash(*_):
    raise ConnectionError("the application died")


def append_loads(warehouse, load_ids):
    """Append one load per ID, with one sample on each of two consecutive days."""
    rows = [
        sample(node=load_id, ts=time_at(days=day))
        for load_id in load_ids
        for day in (0, 1)
    ]
    load_names = {load_id: f"hour-{load_id}" for load_id in load_ids}
    warehouse.fact_table.append_each(
        facts(warehouse.spark, rows), "node_id", load_names
    )


def test_compaction_limits_folders_scanned_as_loads_accumulate(warehouse, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_FAN_IN", 4)
    folder_counts = []
    for load_ids in (
        range(64),
        range(64, 67),
        range(67, 72),
        range(72, 73),
        range(73, 80),
    ):
        append_loads(warehouse, load_ids)
        warehouse.tidy()
        folder_counts.append(
            len({Path(file).parents[1] for file in warehouse.facts().inputFiles()})
        )
    assert folder_counts == [1, 4, 2, 3, 2]

    for folder in warehouse.superseded():
        shutil.rmtree(folder)
    assert warehouse.loads() == [f"hour-{load_id}" for load_id in range(80)]
    assert warehouse.facts().count() == 160
    warehouse.fact_table.append(facts(warehouse.spark, [sample(node=-3)]), "hour-3")
    assert warehouse.facts().count() == 159
    selected_loads_df = warehouse.fact_table.read(["hour-3", "hour-70"])
    assert collect_sorted(selected_loads_df, "node_id") == [("-3",), ("70",), ("70",)]


def test_reload_replaces_known_files_idempotently_after_crash(
    spark, tmp_path, landing, warehouse, monkeypatch
):
    legacy_rows = [
        sample(job=7, file=name)
        for name in ["doubled.csv"] * 2 + ["gone.csv", "now.csv"]
    ]
    log_rows = [("doubled.csv", MONDAY, 1)] * 2 + [("lost.csv", MONDAY, 5)]
    import_legacy_tables(
        warehouse,
        create_dataframe(spark, log_rows, TABLE_SCHEMAS["ingestion_log"]),
        facts=facts(spark, legacy_rows),
    )
    fleet = FleetKpis(spark, f"{tmp_path}/fleet", UNIT_COST_TARIFF)
    fleet.refresh(warehouse)
    write_landing_file(
        Path(landing.path), "doubled.csv", csv_line(), csv_line(usage="N/A")
    )
    write_landing_file(Path(landing.path), "lost.csv", csv_line(mb="1024"))
    write_landing_file(Path(landing.path), "now.csv")
    write_landing_file(Path(landing.path), "unknown.csv", csv_line())

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse.quarantine_table, "remove", crash)
        reload_files(landing, warehouse)
    assert collect_sorted(warehouse.facts(), "file_name") == [("gone.csv",)]
    reload_files(landing, warehouse)
    assert collect_sorted(reload_files(landing, warehouse)) == [
        ("doubled.csv", True, 1, 1, 1, 1, 1, 8),
        ("gone.csv", False, 1, 1, 0, 0, 0, 8),
        ("lost.csv", True, 1, 1, 0, 1, 1, 1),
        ("now.csv", True, 0, 0, 0, 1, 0, 0),
    ]
    audit_totals_df = (
        warehouse.audit_log.read().groupBy("table_name").sum("records_appended")
    )
    table_stats_df = warehouse.stats().filter("table_name != 'write_audit'")
    assert collect_sorted(audit_totals_df) == collect_sorted(
        table_stats_df, "table_name", "record_count"
    )
    fleet.refresh(warehouse)
    assert (
        collect_sorted(fleet.read()) == [(3 / 60, 50, 2, 3)]
        and fleet.refresh(warehouse) == []
    )


def test_merged_attributes_replace_placeholders_and_appear_in_report(
    spark, landing, warehouse
):
    write_landing_file(
        Path(landing.path),
        "a.csv",
        csv_line(job="7"),
        csv_line(job="7"),
        csv_line(job="007", node="2"),
    )
    ingest(landing, warehouse)
    nodes_df = create_dataframe(
        spark,
        [(1, "alpha", "West")] * 2 + [(2, None, "East")],
        TABLE_SCHEMAS["nodes_dim"],
    )
    jobs = [(7, "ada", "idle", MONDAY), (8, "bo", "idle", MONDAY)]
    submissions = [(1, 7, "cy", "idle", MONDAY), (2, 7, None, "idle", MONDAY)]
    rows_by_table = {"jobs_dim": jobs, "job_submissions": submissions}
    job_dfs = [
        create_dataframe(spark, rows, TABLE_SCHEMAS[name])
        for name, rows in rows_by_table.items()
    ]
    members_df = merge_attributes(warehouse, nodes_df, *job_dfs)
    assert collect_sorted(
        members_df, "member_id", "cluster_name", "user_name", "outcome", "samples"
    ) == [
        ("007", None, "demo_user", "placeholder", 1),
        ("1", "West", None, "replaced", 2),
        ("2", "Cluster-1", None, "placeholder", 1),
        ("7", None, "cy", "replaced", 2),
        ("8", None, "bo", "inserted", 0),
    ]
    rejected_rows = collect_sorted(
        warehouse.rejected_attributes.read(), "dimension", "reasons"
    )
    assert rejected_rows == [("job", "user_name"), ("node", "node_name")]
    merge_attributes(warehouse, nodes_df, *job_dfs)
    audit_df = warehouse.audit_log.read().filter("table_name LIKE '%dim'")
    assert collect_sorted(audit_df, "table_name", "records_appended") == [
        *[("jobs_dim", 2)] * 2,
        ("nodes_dim", 1),
        ("nodes_dim", 2),
    ]

    write_landing_file(
        Path(landing.path), "b.csv", csv_line(job="8", minute=14 * 24 * 60)
    )
    ingest(landing, warehouse)
    warehouse.fact_table.append(facts(spark, [sample(job=None, node=None, ts=None)]))
    report_df = build_usage_report(warehouse)
    assert collect_sorted(
        report_df, "dimension", "member", "gpu_id", "duration_seconds_sum"
    ) == [
        ("cluster", "Cluster-1", None, 60),
        ("cluster", "West", None, 180),
        ("cluster", "unknown", None, 60),
        ("device", "1", "0", 180),
        ("device", "2", "0", 60),
        ("month", "2026-01-31", None, 240),
        ("user", "bo", None, 60),
        ("user", "cy", None, 120),
        ("user", "demo_user", None, 60),
        ("user", "unknown", None, 60),
        ("week", "2026-01-11", None, 180),
        ("week", "2026-01-18", None, 0),
        ("week", "2026-01-25", None, 60),
    ]


def test_live_tables_stay_in_sync_with_ingestion_after_crash(
    spark, tmp_path, landing, warehouse, monkeypatch
):
    live = LiveTables(spark, f"{tmp_path}/live", UNIT_COST_TARIFF)

    def run_ingest():
        start_ingest(
            landing, warehouse, f"{tmp_path}/checkpoint", live=live
        ).awaitTermination()

    write_landing_file(
        Path(landing.path),
        "a.csv",
        csv_line(job="adhoc"),
        csv_line(job="0", minute=180, usage="0"),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(live.fleet, "merge", crash)
        run_ingest()
    write_landing_file(
        Path(landing.path), "late.csv", csv_line(job="adhoc", minute=1, usage="100")
    )
    run_ingest()
    assert collect_sorted(live.bills.read()) == collect_sorted(
        bill_jobs(warehouse.facts(), UNIT_COST_TARIFF)
    )
    assert collect_sorted(live.overview()) == [
        ("billing", "0", 1 / 60, 0, 1, 0),
        ("billing", "adhoc", 2 / 60, 75, 1, 3),
        ("fleet", "all", 3 / 60, 50, 2, 3),
        ("hourly", "2026-01-05 00:00", 2 / 60, 75, 1, None),
        ("hourly", "2026-01-05 03:00", 1 / 60, 0, 1, None),
    ]


def test_fleet_kpis_reprice_only_jobs_in_new_load(spark, tmp_path, monkeypatch):
    fleet = FleetKpis(spark, str(tmp_path), UNIT_COST_TARIFF)
    fleet.merge(facts(spark, [sample(job=job) for job in range(100)]), "early")
    original_billed = fleet._billed
    repriced_jobs = set()

    def record_repriced_jobs(summaries_df, sign):
        repriced_jobs.update(collect_sorted(summaries_df, "job_id"))
        return original_billed(summaries_df, sign)

    monkeypatch.setattr(fleet, "_billed", record_repriced_jobs)
    fleet.merge(facts(spark, [sample(job=job) for job in (0, 3, 90, 200)]), "late")
    assert repriced_jobs == {(0,), (3,), (90,), (200,)}
    assert collect_sorted(fleet.read()) == [(104 / 60, 50, 101, 104)]


def test_closed_month_corrections_are_idempotent_and_leave_invoices_unchanged(
    spark, tmp_path
):
    february = time_at(days=27)
    january = date(2026, 1, 1)
    rows = [sample(job=1), sample(job=1), sample(job=2), sample(job=3, loaded=february)]
    rows += [sample(job=4, ts=february, loaded=february)] * 2
    facts_df = facts(spark, rows)
    owners = {1: "ada", 2: "ada", 3: "bo", 4: "bo"}
    invoices = Invoices(spark, f"{tmp_path}/invoices")
    assert invoices.close(facts_df, owners, UNIT_COST_TARIFF) == [january]
    assert invoices.close(facts_df, owners, UNIT_COST_TARIFF) == []

    corrections = InvoiceCorrections(invoices, f"{tmp_path}/notes")
    assert [
        corrections.issue(facts_df, owners, UNIT_COST_TARIFF) for _ in range(2)
    ] == [2, 0]
    assert collect_sorted(corrections.totals()) == [
        ("ada", january, "credit", 1, 3, 2, -1),
        ("bo", january, "debit", 1, 0, 1, 1),
    ]
    assert corrections.issue(facts_df, owners | {3: "ada"}, UNIT_COST_TARIFF) == 2
    assert collect_sorted(corrections.totals()) == []
    assert collect_sorted(invoices.totals(), "user_id", "total_cost") == [("ada", 3)]
