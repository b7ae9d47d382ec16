"""CLI entry point: run ``python -m gpumeter <command>``, or ``__main__.py`` via ``spark-submit``."""

from __future__ import annotations

import inspect
import logging
from argparse import SUPPRESS, ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gpumeter.config import Fleet, Tariff, WorkloadRules
from gpumeter.functions.workload import WORKLOAD_TYPES
from gpumeter.operators.facts import to_facts
from gpumeter.operators.filters import UsageFilter
from gpumeter.plans.aggregation import aggregate, summarize_exports
from gpumeter.plans.attributes import merge_attributes
from gpumeter.plans.audit import build_audit_datasets
from gpumeter.plans.compaction import compact
from gpumeter.plans.ingest import import_legacy_tables, ingest
from gpumeter.plans.invoicing import InvoiceCorrections, Invoices
from gpumeter.plans.live import LiveTables
from gpumeter.plans.metering import current_run_id, run_metering
from gpumeter.plans.reload import reload_files
from gpumeter.plans.report import (
    build_chart_datasets,
    publish_report,
    build_report_datasets,
)
from gpumeter.plans.usage_report import DIMENSIONS, build_usage_report
from gpumeter.queries.catalog import QUERIES
from gpumeter.runtime import create_dataframe
from gpumeter.schemas import NODE_SCHEMA
from gpumeter.session import get_session
from gpumeter.sources.exports import CsvExport
from gpumeter.sources.landing import LandingFolder
from gpumeter.sources.tables import Table
from gpumeter.sources.warehouse import Warehouse, table_stats
from gpumeter.streaming.base import stream_samples
from gpumeter.streaming.billing import FleetKpiStream, JobBillingStream
from gpumeter.streaming.dedup import DedupStream
from gpumeter.streaming.ingest import start_ingest
from gpumeter.streaming.usage import (
    ClusterUtilizationStream,
    DeviceStatusStream,
    HourlyUsageStream,
    JobRunStream,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Read and write errors propagate so a scheduler can detect the failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gpumeter").setLevel(logging.INFO)
    args.action(spark or get_session(), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand stores its handler in ``action``."""
    parser = ArgumentParser("gpumeter", description="Meter and bill a GPU fleet.")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *options: str | type
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            if isinstance(option, str):
                subparser.add_argument(option, **_OPTIONS[option])
            else:
                _add_settings_options(subparser, option)
        return subparser

    billing_opts = ("--owners", Tariff)
    filter_opts = (*_FILTER_OPTIONS, "--nodes")
    add_command(
        "run",
        _run,
        "--landing",
        "--warehouse",
        "--exports",
        "--run-id",
        *billing_opts,
        Fleet,
    )
    add_command("ingest", _ingest, "--landing", "--warehouse", Fleet)
    watch_opts = ("--landing", "--warehouse", "--checkpoint", "--every", "--live")
    add_command("watch", _watch, *watch_opts, *billing_opts, Fleet)
    add_command("reload", _reload, "--landing", "--warehouse", Fleet)
    dimension_opts = ("--clusters", "--job-records")
    add_command(
        "adopt", _adopt, "--warehouse", "--history", "--ledger", *dimension_opts, Fleet
    )
    add_command(
        "attributes", _attributes, "--warehouse", *dimension_opts, "--submissions"
    )
    add_command("compact", _compact, "--warehouse")
    add_command(
        "aggregate", _aggregate, "--warehouse", "--exports", "--run-id", *billing_opts
    )
    add_command("refresh", _refresh, "--warehouse", "--output", *billing_opts)
    add_command(
        "invoice", _invoice, "--warehouse", "--output", "--month", *billing_opts
    )
    add_command(
        "correct", _correct, "--warehouse", "--invoices", "--output", *billing_opts
    )
    add_command("usage", _usage, "--warehouse", "--output", "--by")
    add_command(
        "report",
        _report,
        "--warehouse",
        "--output",
        *filter_opts,
        Tariff,
        WorkloadRules,
    )
    add_command(
        "charts",
        _charts,
        "--warehouse",
        "--output",
        *filter_opts,
        Tariff,
        WorkloadRules,
    )
    add_command("audit", _audit, "--warehouse", "--output", Tariff)
    add_command("tables", _tables, "--warehouse")
    add_command("superseded", _superseded, "--warehouse", "--also")
    stream_parser = add_command(
        "stream",
        _stream,
        "--samples",
        "--output",
        "--every",
        "--clusters",
        *billing_opts,
    )
    stream_parser.add_argument("job", choices=sorted(_STREAMS))
    query_parser = add_command("query", _query)
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {QUERIES[name].__doc__}" for name in sorted(QUERIES)
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="see the list below"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result; default: show some rows"
    )
    param_group = query_parser.add_argument_group(
        "choices", "for the queries that take them"
    )
    for option, option_kwargs in _QUERY_OPTIONS.items():
        param_group.add_argument(option, **option_kwargs, default=SUPPRESS)
    return parser


def _month(value: str) -> date:
    return date.fromisoformat(f"{value}-01")


_OPTIONS = {
    "--landing": {"required": True, "help": "folder where collectors drop CSV files"},
    "--samples": {
        "required": True,
        "help": "folder where Parquet files of samples arrive",
    },
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--exports": {"required": True, "help": "folder for the CSV exports"},
    "--checkpoint": {
        "required": True,
        "help": "shared folder for the stream's progress",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--every": {
        "help": "trigger interval, such as '1 minute'; without it, catch up and stop"
    },
    "--run-id": {
        "type": int,
        "help": "names the run in the history; default: the current hour",
    },
    "--owners": {"help": "Parquet table of job_id and the user_id that pays for it"},
    "--clusters": {"help": "Parquet table of node_id, node_name and cluster_name"},
    "--job-records": {
        "help": "Parquet table of job_id, user_name, job_type and submission_time"
    },
    "--submissions": {
        "help": "Parquet table of corrected job records with their seq_no"
    },
    "--history": {"help": "Parquet table of typed samples"},
    "--ledger": {
        "help": "Parquet table of file_name, ingested_at and records_ingested"
    },
    "--live": {
        "help": "folder of bills, hourly usage and fleet figures to keep current"
    },
    "--invoices": {
        "required": True,
        "help": "folder that the invoice command wrote to",
    },
    "--by": {"nargs": "+", "choices": DIMENSIONS, "default": DIMENSIONS},
    "--also": {
        "nargs": "*",
        "default": [],
        "help": "folders of exports and other tables",
    },
    "--month": {"type": _month, "metavar": "YYYY-MM", "help": "default: every month"},
    "--first-date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "--last-date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "--job-types": {"nargs": "*", "choices": WORKLOAD_TYPES},
    "--nodes": {"nargs": "*", "metavar": "ID"},
    "--jobs": {"nargs": "*", "metavar": "ID"},
}

_FILTER_OPTIONS = ("--first-date", "--last-date", "--job-types", "--jobs")
_QUERY_OPTIONS = {
    **{option: _OPTIONS[option] for option in _FILTER_OPTIONS},
    "--cluster": {"metavar": "NAME"},
    "--as-of": {"type": datetime.fromisoformat, "metavar": "TIME"},
}


def _add_settings_options(parser: ArgumentParser, settings_cls: type) -> None:
    """Add a CLI option for each field of a settings dataclass."""
    group = parser.add_argument_group(
        settings_cls.__name__, settings_cls.__doc__.partition("\n")[0]
    )
    for field in fields(settings_cls):
        group.add_argument(
            f"--{field.name.replace('_', '-')}",
            type=type(field.default),
            default=field.default,
            metavar="N",
            help="default: %(default)s",
        )


def _settings_from_args[T](settings_cls: type[T], args: Namespace) -> T:
    return settings_cls(
        **{field.name: getattr(args, field.name) for field in fields(settings_cls)}
    )


def _read_optional_table(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(path) if path else None


def _read_owners(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return _read_optional_table(spark, args.owners)


def _read_nodes(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        spark.read.parquet(args.clusters)
        if args.clusters
        else create_dataframe(spark, [], NODE_SCHEMA)
    )


def _show_exports(spark: SparkSession, exports: Mapping[str, CsvExport]) -> None:
    summarize_exports(spark, exports).show(truncate=False)
    for name, export in exports.items():
        print(f"{name}: {export.location()}")


def _publish_datasets(
    spark: SparkSession, datasets: Mapping[str, DataFrame], output_dir: str
) -> None:
    tables = publish_report(datasets, output_dir)
    published = {
        name: (table.location(), table.read()) for name, table in tables.items()
    }
    table_stats(spark, published).drop("column_names").show(
        len(published), truncate=False
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Ingest new files, then aggregate and bill all facts."""
    run = run_metering(
        spark,
        args.landing,
        args.warehouse,
        args.exports,
        args.run_id,
        _settings_from_args(Tariff, args),
        _settings_from_args(Fleet, args),
        _read_owners(spark, args),
    )
    _show_exports(spark, run.exports)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest new files from the landing folder."""
    landing = LandingFolder(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    loads = ingest(landing, warehouse, _settings_from_args(Fleet, args))
    print("\n".join(map(str, loads)) or "no new files")


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Continuously ingest new files and refresh the live tables, if configured."""
    landing = LandingFolder(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    fleet = _settings_from_args(Fleet, args)
    tariff = _settings_from_args(Tariff, args)
    live_tables = (
        LiveTables(spark, args.live, tariff, _read_owners(spark, args))
        if args.live
        else None
    )
    query = start_ingest(
        landing, warehouse, args.checkpoint, args.every, fleet, live=live_tables
    )
    query.awaitTermination()


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Reload previously ingested files, replacing their stored rows with the current contents."""
    landing = LandingFolder(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    stats_df = reload_files(landing, warehouse, _settings_from_args(Fleet, args))
    stats_df.groupBy("is_reloaded").sum(
        "rows_before", "rows_after", "quarantined_rows"
    ).show()


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Import samples, the ingestion ledger and dimensions from a legacy system."""
    warehouse = Warehouse(spark, args.warehouse)
    history = _read_optional_table(spark, args.history)
    facts = (
        None if history is None else to_facts(history, _settings_from_args(Fleet, args))
    )
    tables = (
        _read_optional_table(spark, path)
        for path in (args.ledger, args.clusters, args.job_records)
    )
    import_legacy_tables(warehouse, *tables, facts)
    warehouse.stats().show(truncate=False)


def _attributes(spark: SparkSession, args: Namespace) -> None:
    """Merge node names, clusters, users and job types into the warehouse dimensions."""
    updates = (
        _read_optional_table(spark, path)
        for path in (args.clusters, args.job_records, args.submissions)
    )
    outcomes_df = merge_attributes(Warehouse(spark, args.warehouse), *updates)
    outcomes_df.groupBy("dimension", "outcome").count().show()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact all loads to minimize the number of files per day."""
    stats_df = compact(Warehouse(spark, args.warehouse))
    stats_df.groupBy("table_name").sum(
        "row_count", "files_before", "files_after"
    ).show()


_STREAMS = {
    "hourly-usage": lambda spark, args: HourlyUsageStream(spark, args.output),
    "job-runs": lambda spark, args: JobRunStream(spark, args.output),
    "device-status": lambda spark, args: DeviceStatusStream(spark, args.output),
    "dedup": lambda spark, args: DedupStream(spark, args.output),
    "fleet-kpis": lambda spark, args: FleetKpiStream(
        spark, args.output, _settings_from_args(Tariff, args)
    ),
    "job-billing": lambda spark, args: JobBillingStream(
        spark, args.output, _settings_from_args(Tariff, args), _read_owners(spark, args)
    ),
    "cluster-utilization": lambda spark, args: ClusterUtilizationStream(
        spark, args.output, _read_nodes(spark, args)
    ),
}


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Update a live table from a stream of typed samples."""
    job = _STREAMS[args.job](spark, args)
    job.start(stream_samples(spark, args.samples), args.every).awaitTermination()


def _aggregate(spark: SparkSession, args: Namespace) -> None:
    """Recompute, store and export usage and billing aggregates."""
    warehouse = Warehouse(spark, args.warehouse)
    run_id = current_run_id() if args.run_id is None else args.run_id
    tariff = _settings_from_args(Tariff, args)
    owners = _read_owners(spark, args)
    exports = aggregate(
        warehouse.facts(), warehouse, args.exports, run_id, tariff, owners
    )
    _show_exports(spark, exports)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge new loads into the live billing, hourly usage and fleet KPI tables."""
    live_tables = LiveTables(
        spark, args.output, _settings_from_args(Tariff, args), _read_owners(spark, args)
    )
    for folder, loads in live_tables.refresh(Warehouse(spark, args.warehouse)).items():
        print(f"{folder}: merged {len(loads)} loads")


def _invoice(spark: SparkSession, args: Namespace) -> None:
    """Issue invoices for one month or for all months."""
    warehouse = Warehouse(spark, args.warehouse)
    invoices = Invoices(spark, args.output)
    invoices.issue(
        warehouse.facts(),
        _read_owners(spark, args),
        _settings_from_args(Tariff, args),
        args.month,
    )
    invoices.totals().orderBy("total_cost", ascending=False).show(truncate=False)


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Issue credit and debit notes for late-arriving and duplicate samples in invoiced months."""
    corrections = InvoiceCorrections(Invoices(spark, args.invoices), args.output)
    facts = Warehouse(spark, args.warehouse).facts()
    print(
        f"{corrections.issue(facts, _read_owners(spark, args), _settings_from_args(Tariff, args))} new note lines"
    )
    corrections.totals().orderBy("amount").show(truncate=False)


def _usage(spark: SparkSession, args: Namespace) -> None:
    """Publish usage by week, month, device, user and cluster."""
    usage_df = build_usage_report(Warehouse(spark, args.warehouse), args.by)
    _publish_datasets(spark, {"usage": usage_df}, args.output)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Publish the enriched facts and the usage and billing tables for a dashboard."""
    settings = (
        _settings_from_args(cls, args) for cls in (UsageFilter, Tariff, WorkloadRules)
    )
    facts = Warehouse(spark, args.warehouse).facts()
    _publish_datasets(spark, build_report_datasets(facts, *settings), args.output)


def _charts(spark: SparkSession, args: Namespace) -> None:
    """Publish the KPIs and chart datasets for a dashboard."""
    settings = (
        _settings_from_args(cls, args) for cls in (UsageFilter, Tariff, WorkloadRules)
    )
    facts = Warehouse(spark, args.warehouse).facts()
    _publish_datasets(spark, build_chart_datasets(facts, *settings), args.output)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Publish audits of completeness, rejected records, duplicates, the ledger and dimensions."""
    warehouse = Warehouse(spark, args.warehouse)
    _publish_datasets(
        spark,
        build_audit_datasets(warehouse, _settings_from_args(Tariff, args)),
        args.output,
    )


def _tables(spark: SparkSession, args: Namespace) -> None:
    """List the warehouse's tables with row counts, columns and locations."""
    Warehouse(spark, args.warehouse).stats().show(truncate=False)


def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List folders left by superseded or aborted writes, which new readers no longer use."""
    for store in (
        Warehouse(spark, args.warehouse),
        *(Table(spark, path) for path in args.also),
    ):
        for folder in store.superseded():
            print(folder)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    query = QUERIES[args.name]
    param_names = (option[2:].replace("-", "_") for option in _QUERY_OPTIONS)
    params = {name: getattr(args, name) for name in param_names if name in args}
    if unsupported := params.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{args.name} does not take {', '.join(sorted(unsupported))}")
    result = query(spark, args.data, **params)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
