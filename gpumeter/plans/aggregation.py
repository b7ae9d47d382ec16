"""Recompute usage and billing aggregates from all facts, then snapshot and export them."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from gpumeter.config import Tariff
from gpumeter.functions.numeric import sum_money
from gpumeter.functions.periods import hours
from gpumeter.operators.billing import BILL_MEASURES, Owners, bill_jobs
from gpumeter.operators.metrics import get_required_measures
from gpumeter.operators.rollups import (
    JOB_METRICS,
    NODE_METRICS,
    usage_by_job,
    usage_by_node,
)
from gpumeter.operators.summaries import pre_aggregate_hourly
from gpumeter.operators.timeseries import PERIOD_METRICS, usage_by_period
from gpumeter.runtime import create_dataframe, run_concurrently, union_all
from gpumeter.schemas import DOUBLE, LONG, TEXT, build_schema
from gpumeter.sources.exports import CsvExport
from gpumeter.sources.scratch import materialize
from gpumeter.sources.tables import WriteResult, Table
from gpumeter.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_EXPORT_SUMMARY_SCHEMA = build_schema(
    aggregate_name=TEXT, row_count=LONG, gpu_hours=DOUBLE, total_cost=DOUBLE
)


def compute_aggregates(
    facts: DataFrame, tariff: Tariff = Tariff(), owners: Owners = None
) -> dict[str, DataFrame]:
    """Compute the hourly, daily, node, job and billing aggregates, each keyed by its first column.

    The facts are scanned once to materialize a pre-aggregate by hour, job and GPU, from which all
    five are derived.
    """
    measures = [
        *get_required_measures([*PERIOD_METRICS, *NODE_METRICS, *JOB_METRICS]),
        *BILL_MEASURES,
    ]
    summary = materialize(pre_aggregate_hourly(facts, [], measures), "usage-summary")
    return {
        "hourly_usage": usage_by_period(summary, "hourly"),
        "daily_usage": usage_by_period(summary, "daily"),
        "node_usage": usage_by_node(summary),
        "job_usage": usage_by_job(summary),
        "billing": bill_jobs(summary, tariff, owners),
    }


def _snapshot_name(run_id: int) -> str:
    return f"run-{run_id:d}"


def save_snapshot(
    history_table: Table, aggregate_df: DataFrame, run_id: int
) -> WriteResult:
    """Append a snapshot to the history table. Reusing a run ID overwrites only that snapshot."""
    snapshot = aggregate_df.select(lit(run_id).cast("int").alias("run_id"), "*")
    return history_table.append(snapshot, _snapshot_name(run_id))


def aggregate(
    facts: DataFrame,
    warehouse: Warehouse,
    export_dir: str,
    run_id: int,
    tariff: Tariff = Tariff(),
    owners: Owners = None,
) -> dict[str, CsvExport]:
    """Compute the five aggregates, append each to its history table and overwrite its CSV export.

    Args:
        facts: All facts, usually ``warehouse.facts()``. If empty, nothing is written.
        warehouse: Warehouse containing the history tables and the audit log.
        export_dir: Output directory, with one subdirectory per aggregate.
        run_id: Identifies the run in the history tables. Retries should reuse the same ID.
        tariff: Pricing configuration.
        owners: Job-to-owner mapping used for billing.

    Returns:
        The exports overwritten by this run, keyed by name. Empty aggregates are not exported.
    """
    if facts.isEmpty():
        log.warning("no facts to aggregate")
        return {}
    spark = facts.sparkSession
    aggregates = compute_aggregates(facts, tariff, owners)
    exports = {
        name: CsvExport(spark, f"{export_dir.rstrip('/')}/{name}", df.schema)
        for name, df in aggregates.items()
    }

    def publish(name: str) -> WriteResult:
        history_table = warehouse.history(name)
        result = save_snapshot(history_table, aggregates[name], run_id)
        exports[name].export(
            history_table.read([_snapshot_name(run_id)]), aggregates[name].columns[:1]
        )
        log.info("run %s: %s has %s rows", run_id, name, result.rows)
        return result

    write_results = run_concurrently(
        spark, [partial(publish, name) for name in exports]
    )
    warehouse.audit(*write_results)
    return {
        name: exports[name]
        for name, result in zip(exports, write_results)
        if result.rows
    }


def summarize_exports(
    spark: SparkSession, exports: Mapping[str, CsvExport]
) -> DataFrame:
    """Read each export and return its row count, GPU hours and total cost (billing only)."""
    summaries = [create_dataframe(spark, [], _EXPORT_SUMMARY_SCHEMA)]
    for name, export in exports.items():
        is_billing = "total_cost" in export.schema.names
        seconds = F.sum("duration_seconds" if is_billing else "duration_seconds_sum")
        agg_exprs = [count("*").alias("row_count"), hours(seconds).alias("gpu_hours")]
        if is_billing:
            agg_exprs.append(sum_money(col("total_cost")).alias("total_cost"))
        summaries.append(
            export.read().agg(lit(name).alias("aggregate_name"), *agg_exprs)
        )
    return union_all(summaries)
