"""End-to-end CLI tests, from file ingestion to invoicing."""

from __future__ import annotations

import pytest

from gpumeter.cli import main
from gpumeter.plans.incremental import RunningBills
from gpumeter.plans.invoicing import Invoices
from gpumeter.queries.catalog import QUERIES
from gpumeter.sources.tables import Table
from gpumeter.sources.warehouse import Warehouse
from gpumeter.streaming.billing import JobBillingStream
from tests.builders import (
    MONDAY,
    time_at,
    write_landing_file,
    csv_line,
    collect_sorted,
    sample,
    samples,
    write_dataset,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the test's temp directory and returns stdout."""

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
        return capsys.readouterr().out

    return run_command


def test_each_stage_runs_as_separate_command(spark, tmp_path, run):
    write_dataset(tmp_path, job_owners=[(1, "ada")])
    pricing_args = (
        "--gpu-hourly-rate 4 --cluster-overhead-rate 0 --owners @job_owners.parquet"
    )
    ingest_args = "--landing @landing --warehouse @warehouse --sample-seconds 3600"
    write_landing_file(tmp_path / "landing", "a.csv", csv_line())
    assert "facts=1" in run(f"ingest {ingest_args}")
    write_landing_file(
        tmp_path / "landing", "b.csv", csv_line(job="2", node="2", usage="100")
    )
    run(f"watch {ingest_args} --checkpoint @checkpoint")
    assert run(f"ingest {ingest_args}") == "no new files\n"

    run(
        f"aggregate --warehouse @warehouse --exports @exports --run-id 7 {pricing_args}"
    )
    bills_df = Warehouse(spark, f"{tmp_path}/warehouse").history("billing").read()
    assert collect_sorted(bills_df, "run_id", "user_id", "total_cost") == [
        (7, "ada", 2),
        (7, "unknown", 4),
    ]

    run(
        f"invoice --warehouse @warehouse --output @invoices --month 2026-01 {pricing_args}"
    )
    invoices_df = Invoices(spark, f"{tmp_path}/invoices").totals()
    assert collect_sorted(invoices_df, "user_id", "total_cost") == [
        ("ada", 2),
        ("unknown", 4),
    ]

    run("report --warehouse @warehouse --output @report --job-types Training")
    assert collect_sorted(
        Table(spark, f"{tmp_path}/report/nodes").read(), "node_id"
    ) == [("2",)]
    assert "billing: merged 2 loads" in run(
        f"refresh --warehouse @warehouse --output @ {pricing_args}"
    )
    running_bills_df = RunningBills(spark, f"{tmp_path}/billing").read()
    assert collect_sorted(running_bills_df, "user_id", "total_cost") == [
        ("ada", 2),
        ("unknown", 4),
    ]
    assert "billing_history" in run("tables --warehouse @warehouse")
    assert run("superseded --warehouse @warehouse") == ""


def test_warehouse_lifecycle_from_history_import_to_usage_report(spark, tmp_path, run):
    history_tables = {
        "gpu_samples": [sample(job=1, file="old.csv")] * 2,
        "nodes_dim": [(1, "n", "West")],
    }
    write_dataset(
        tmp_path, **history_tables, job_submissions=[(1, 1, "ada", "idle", MONDAY)]
    )
    pricing_args = (
        "--warehouse @warehouse --gpu-hourly-rate 120 --cluster-overhead-rate 0"
    )
    run(
        "adopt --warehouse @warehouse --history @gpu_samples.parquet --clusters @nodes_dim.parquet"
    )
    run(f"invoice --output @invoices {pricing_args}")
    write_landing_file(tmp_path / "landing", "old.csv", csv_line())
    write_landing_file(tmp_path / "landing", "new.csv", csv_line(job="adhoc"))
    run("reload --landing @landing --warehouse @warehouse")
    run(
        f"watch --landing @landing --checkpoint @checkpoint --live @live {pricing_args}"
    )
    bills_df = RunningBills(spark, f"{tmp_path}/live/billing").read()
    assert collect_sorted(bills_df, "job_id", "total_cost") == [("1", 1), ("adhoc", 1)]

    run("compact --warehouse @warehouse")
    assert "2 new note lines" in run(
        f"correct --invoices @invoices --output @notes {pricing_args}"
    )
    run("attributes --warehouse @warehouse --submissions @job_submissions.parquet")
    run("usage --warehouse @warehouse --output @report --by user cluster")
    usage_df = Table(spark, f"{tmp_path}/report/usage").read()
    assert collect_sorted(usage_df, "member", "job_id_nunique") == [
        ("West", 2),
        ("ada", 1),
        ("demo_user", 1),
    ]


def test_query_accepts_only_supported_filters(spark, tmp_path, run):
    rows = [sample(ts=time_at(days=day)) for day in (0, 60)]
    write_dataset(tmp_path, gpu_samples=rows, nodes_dim=[(1, "n", "West")])
    filter_args = "--first-date 2026-03-01 --last-date 2026-03-31 --cluster West"
    run(f"query usage_slice --data @ --output @slice {filter_args}")
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/slice"), "usage_date") == [
        (time_at(days=60).date(),)
    ]
    with pytest.raises(SystemExit, match="does not take cluster"):
        run("query top_jobs --data @ --cluster West")


def test_run_prints_export_paths(tmp_path, run):
    write_landing_file(tmp_path / "landing", "a.csv", csv_line())
    output = run("run --landing @landing --warehouse @warehouse --exports @exports")
    assert (
        f"billing: {next((tmp_path / 'exports' / 'billing').glob('write=*'))}" in output
    )


def test_superseded_lists_replaced_writes_of_additional_tables(spark, tmp_path, run):
    report_table = Table(spark, f"{tmp_path}/report")
    report_table.replace(spark.range(1))
    superseded_path = report_table.location()
    report_table.replace(spark.range(2))
    assert (
        run("superseded --warehouse @warehouse --also @report")
        == f"{superseded_path}\n"
    )


@pytest.mark.parametrize(
    ("command", "table"), [("audit", "refunds"), ("charts", "cost_trend")]
)
def test_empty_warehouse_publishes_empty_tables(spark, tmp_path, run, command, table):
    assert table in run(f"{command} --warehouse @warehouse --output @published")
    assert Table(spark, f"{tmp_path}/published/{table}").read().isEmpty()


def test_stream_processes_backlog_with_custom_rates(spark, tmp_path, run):
    samples(spark, [sample()] * 3).write.parquet(f"{tmp_path}/inbox")
    run("stream job-billing --samples @inbox --output @live --gpu-hourly-rate 120")
    assert collect_sorted(
        JobBillingStream(spark, f"{tmp_path}/live").read(), "gpu_cost"
    ) == [(3.0,)]


def test_query_writes_full_result(spark, tmp_path, run, small_data):
    run(f"query top_jobs --data {small_data} --output @top")
    assert spark.read.parquet(f"{tmp_path}/top").count() == 10


def test_query_help_describes_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    help_text = capsys.readouterr().out
    for name, query in QUERIES.items():
        assert query.__doc__ and f"{name}\n    {query.__doc__}" in help_text
