"""Tests for aggregation, metering, reporting, dimension maintenance and incremental refreshes."""

from __future__ import annotations

import pytest

from gpumeter.config import Tariff
from gpumeter.operators import rollups
from gpumeter.operators.activity import job_runs
from gpumeter.operators.billing import bill_jobs
from gpumeter.operators.facts import enrich
from gpumeter.operators.filters import UsageFilter
from gpumeter.operators.timeseries import ENRICHED_PERIOD_METRICS, usage_by_period
from gpumeter.plans import aggregation, dimensions, incremental
from gpumeter.plans.audit import build_audit_datasets
from gpumeter.plans.ingest import ingest
from gpumeter.plans.metering import run_metering
from gpumeter.plans.report import build_chart_datasets, build_report_datasets
from gpumeter.queries.catalog import get_reference_sql
from gpumeter.runtime import create_dataframe
from gpumeter.sources.dataset import TABLE_SCHEMAS, Dataset
from gpumeter.sources.landing import LandingFolder
from gpumeter.sources.tables import Table
from gpumeter.sources.warehouse import Warehouse
from tests.builders import (
    MONDAY,
    time_at,
    make_edge_case_samples,
    facts,
    write_landing_file,
    csv_line,
    collect_sorted,
    sample,
    samples,
)
from tests.compare import assert_all_same, run_sql


def test_exports_match_directly_computed_rollups(spark, awkward_data, tmp_path):
    facts_df = Dataset(spark, awkward_data).facts()
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    exports = aggregation.aggregate(
        facts_df, warehouse, f"{tmp_path}/exports", 1, owners={5: "ada"}
    )
    expected = {
        "hourly_usage": usage_by_period(facts_df, "hourly"),
        "daily_usage": usage_by_period(facts_df, "daily"),
        "node_usage": rollups.usage_by_node(facts_df),
        "job_usage": rollups.usage_by_job(facts_df),
        "billing": bill_jobs(facts_df, owners={5: "ada"}),
    }
    assert_all_same({name: export.read() for name, export in exports.items()}, expected)


def test_aggregate_writes_nothing_for_empty_facts(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert (
        aggregation.aggregate(warehouse.facts(), warehouse, f"{tmp_path}/exports", 1)
        == {}
    )
    assert not list(tmp_path.iterdir())


def test_aggregate_propagates_export_failure(spark, tmp_path):
    write_landing_file(tmp_path / "exports" / "billing", "stray.csv")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    with pytest.raises(OSError, match="stray.csv"):
        aggregation.aggregate(
            facts(spark, [sample()]), warehouse, f"{tmp_path}/exports", 1
        )


def test_rerun_overwrites_only_its_own_snapshot(spark, tmp_path):
    history = Table(spark, str(tmp_path))
    for run_id, row_count in [(1, 1), (2, 5), (2, 2), (3, 0)]:
        aggregation.save_snapshot(history, spark.range(row_count), run_id)
    assert collect_sorted(history.read()) == [(1, 0), (2, 0), (2, 1)]


def test_metering_ingests_new_files_and_is_idempotent(spark, tmp_path):
    def run(run_id):
        folders = (f"{tmp_path}/{name}" for name in ("landing", "warehouse", "exports"))
        result = run_metering(
            spark, *folders, run_id, Tariff(120, cluster_overhead_rate=0)
        )
        return collect_sorted(result.exports["billing"].read(), "job_id", "total_cost")

    write_landing_file(tmp_path / "landing", "a.csv", csv_line())
    assert run(1) == [("1", 1.0)]
    write_landing_file(
        tmp_path / "landing",
        "b.csv",
        csv_line(minute=1),
        csv_line(job="adhoc", usage="100"),
    )
    assert run(2) == run(2) == [("1", 2.0), ("adhoc", 2.0)]
    bills = Warehouse(spark, f"{tmp_path}/warehouse").history("billing").read()
    assert collect_sorted(bills, "run_id", "total_cost") == [
        (1, 1.0),
        (2, 2.0),
        (2, 2.0),
    ]


def test_metering_skips_billing_when_ingest_fails(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse.fact_table.append(facts(spark, [sample()]))
    with pytest.raises(FileNotFoundError):
        run_metering(
            spark, f"{tmp_path}/unmounted", warehouse.root, f"{tmp_path}/exports"
        )
    assert not (tmp_path / "exports").exists()


def test_report_datasets_match_filtered_rollups(spark, awkward_data):
    facts_df = Dataset(spark, awkward_data).facts()
    usage_filter = UsageFilter(nodes=range(1, 20))
    filtered_df = usage_filter.apply(enrich(facts_df))
    datasets = build_report_datasets(facts_df, usage_filter)
    expected = {
        "fact": filtered_df.select(datasets["fact"].columns),
        "hourly": usage_by_period(filtered_df, "hourly", ENRICHED_PERIOD_METRICS),
        "daily": usage_by_period(filtered_df, "daily", ENRICHED_PERIOD_METRICS),
        "nodes": rollups.usage_by_node(filtered_df, rollups.NODE_WORKLOAD_METRICS),
        "jobs": rollups.usage_by_job(filtered_df, rollups.JOB_WORKLOAD_METRICS),
        "billing": bill_jobs(filtered_df, extra=["job_type"]),
        "job_persistence": rollups.job_lifespans(filtered_df),
    }
    assert_all_same(datasets, expected)


def test_charts_from_shared_summary_match_reference_sql(spark, awkward_data):
    charts = build_chart_datasets(Dataset(spark, awkward_data).facts())
    assert len(charts) == 14
    assert_all_same(
        charts,
        {name: run_sql(get_reference_sql(name), awkward_data) for name in charts},
    )


def test_audit_detects_gaps_rejections_duplicates_and_unlogged_facts(spark, tmp_path):
    # Synthetic file with one duplicate row, a missing minute and a deliberately corrupted reading.
    write_landing_file(
        tmp_path / "landing",
        "a.csv",
        csv_line(),
        csv_line(),
        csv_line(minute=2),
        csv_line(usage="N/A"),
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    ingest(LandingFolder(spark, f"{tmp_path}/landing"), warehouse)
    warehouse.fact_table.append(facts(spark, [sample(job=8, node=9, file="stray.csv")]))

    audit = build_audit_datasets(warehouse, Tariff(120, cluster_overhead_rate=0))
    assert collect_sorted(audit["volumes"], "samples", "files") == [(4, 2)]
    slots = collect_sorted(
        audit["completeness"], "node_id", "observed_slots", "expected_slots"
    )
    assert slots == [("1", 2, 3), ("9", 1, 1)]
    assert collect_sorted(audit["rejections"]) == [("usage_percent", 1, 1, 1, 0)]
    assert collect_sorted(audit["refunds"], "job_id", "refund") == [("1", 1.0)]
    assert collect_sorted(audit["ledger_faults"], "file_name", "finding") == [
        ("stray.csv", "unlogged")
    ]
    orphans = collect_sorted(audit["dimensions"], "dimension", "orphan_keys")
    assert orphans == [("jobs_dim", 1), ("nodes_dim", 1)]


def test_dimension_jobs_are_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    samples_df = samples(spark, [sample(job=1, node=4), sample(job=None, node=None)])
    # Synthetic submissions: job 2 has an incomplete record, then two with different users.
    submissions = [(1, 2, None), (2, 2, "ada"), (3, 2, "bo"), (4, 1, "cy")]
    records = [(*row, "idle", MONDAY) for row in submissions]
    batch = create_dataframe(spark, records, TABLE_SCHEMAS["job_submissions"])

    def collect_users(dimension):
        return collect_sorted(dimension, "job_id", "user_name", "outcome")

    for outcome, as_of in [("inserted", MONDAY), ("unchanged", time_at(days=1))]:
        nodes = dimensions.refresh_nodes(warehouse.nodes, samples_df)
        jobs = dimensions.refresh_jobs(warehouse.jobs, samples_df, as_of)
        assert collect_sorted(nodes, "node_name", "outcome") == [("Node-4", outcome)]
        assert collect_sorted(jobs, "submission_time", "outcome") == [(MONDAY, outcome)]
    for outcome in ("inserted", "unchanged"):
        registered = dimensions.register_jobs(warehouse.jobs, batch)
        assert collect_users(registered) == [
            ("1", "demo_user", "unchanged"),
            ("2", "ada", outcome),
        ]
    for outcome in ("updated", "unchanged"):
        upserted = dimensions.upsert_jobs(warehouse.jobs, batch)
        assert collect_users(upserted) == [("1", "cy", outcome), ("2", "bo", outcome)]


@pytest.mark.parametrize(
    ("stored", "recompute"),
    [
        (incremental.HourlyUsage, usage_by_period),
        (incremental.RunningBills, bill_jobs),
        (incremental.JobRuns, job_runs),
    ],
)
def test_incremental_merge_matches_full_recompute_after_compaction_and_replay(
    spark, tmp_path, stored, recompute
):
    rows = make_edge_case_samples()
    loads = {"first": rows[:150], "none": [], "second": rows[150:]}
    rollup = stored(spark, str(tmp_path))
    rollup.max_loads = 2
    for load_id in [*loads, "first"]:
        rollup.merge(facts(spark, loads[load_id]), load_id)
    assert collect_sorted(rollup.read()) == collect_sorted(
        recompute(facts(spark, rows))
    )


def test_failed_merge_is_excluded_until_retried(spark, tmp_path, monkeypatch):
    def crash(*_):
        raise ConnectionError("the application died")

    bills = incremental.RunningBills(spark, str(tmp_path))
    bills.max_loads = 1
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(bills.result, "upsert", crash)
        bills.merge(facts(spark, [sample()] * 2), "stopped")
    bills.merge(facts(spark, [sample()]), "other")
    assert collect_sorted(bills.read(), "duration_seconds") == [(60,)]
    bills.merge(facts(spark, [sample()] * 2), "stopped")
    assert collect_sorted(bills.read(), "duration_seconds") == [(180,)]


def test_refresh_processes_each_committed_load_once(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    bills = incremental.RunningBills(spark, f"{tmp_path}/bills")
    warehouse.fact_table.append(facts(spark, [sample(job=9), sample(job=10)]), "first")
    assert bills.refresh(warehouse) == ["first"]
    warehouse.fact_table.append(
        facts(spark, [sample(job=9)]), "load-without-ledger-entry"
    )
    warehouse.fact_table.append(facts(spark, [sample(job=10, usage=90.0)]), "second")
    assert bills.refresh(warehouse) == ["second"]
    assert bills.refresh(warehouse) == []
    assert collect_sorted(bills.read()) == collect_sorted(bill_jobs(warehouse.facts()))


def test_merge_writes_only_affected_hours(spark, tmp_path):
    usage = incremental.HourlyUsage(spark, str(tmp_path))
    usage.merge(
        facts(spark, [sample(ts=time_at(hours=hour)) for hour in range(5)]), "early"
    )
    usage.merge(facts(spark, [sample(job=2), sample(ts=time_at(hours=6))]), "late")
    assert usage.result.read(["late"]).count() == 2
    job_counts = [
        count
        for _, count in collect_sorted(usage.read(), "time_period", "job_id_nunique")
    ]
    assert job_counts == [2, 1, 1, 1, 1, 0, 1]


def test_late_arriving_samples_can_lower_bill(spark, tmp_path):
    bills = incremental.RunningBills(spark, str(tmp_path), Tariff(0, 60, 16, 0))
    bills.merge(
        facts(spark, [sample(job=job, mb=20 * 1024) for job in (1, 2)]), "early"
    )
    before = bills.read()
    bills.merge(
        facts(spark, [sample(job=1, mb=1024), sample(job=3, mb=17 * 1024)]), "late"
    )
    assert collect_sorted(
        incremental.compute_bill_adjustments(before, bills.read())
    ) == [
        (1, 4.0, 0.0, -4.0, "updated"),
        (2, 4.0, 4.0, 0.0, "unchanged"),
        (3, None, 1.0, 1.0, "inserted"),
    ]
