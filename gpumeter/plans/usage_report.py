"""Aggregate a warehouse's usage by week, month, device, user and cluster into one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date

from gpumeter.functions.periods import GRAINS
from gpumeter.operators.dimensions import with_cluster, with_submitter
from gpumeter.operators.facts import filter_not_null
from gpumeter.operators.metrics import get_required_measures, rollup
from gpumeter.operators.summaries import pre_aggregate
from gpumeter.operators.timeseries import PERIOD_METRICS, usage_by_period
from gpumeter.runtime import union_all
from gpumeter.schemas import DEVICE_KEY
from gpumeter.sources.scratch import materialize
from gpumeter.sources.warehouse import Warehouse

DIMENSIONS = ("week", "month", "device", "user", "cluster")


def build_usage_report(
    warehouse: Warehouse, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Return usage metrics for each ``member`` of the requested :data:`DIMENSIONS`.

    Weeks and months are labelled by their end date, and empty periods between the first and last
    are included. A device is identified by its node and ``gpu_id``. Users and clusters come from
    the dimension tables. Both count every fact once, with unmatched facts under ``unknown``.

    The facts are scanned once and pre-aggregated by day, job and GPU, then rolled up for each
    dimension. The warehouse is not modified.
    """
    if not dimensions or not set(dimensions) <= set(DIMENSIONS):
        raise ValueError(f"dimensions must be some of {', '.join(DIMENSIONS)}")
    facts = warehouse.facts().withColumn("day", GRAINS["daily"].start(col("ts")))
    summary = pre_aggregate(
        facts, ["day"], get_required_measures(PERIOD_METRICS)
    ).withColumnRenamed("day", "ts")
    summary = materialize(summary, "daily-summary")
    return union_all(
        _usage_by_dimension(name, summary, warehouse)
        for name in dict.fromkeys(dimensions)
    )


def _usage_by_dimension(
    dimension: str, summary: DataFrame, warehouse: Warehouse
) -> DataFrame:
    gpu_id = lit(None).cast("string")
    match dimension:
        case "device":
            usage = rollup(
                filter_not_null(summary, *DEVICE_KEY), DEVICE_KEY, PERIOD_METRICS
            )
            member, gpu_id = map(col, DEVICE_KEY)
        case "user":
            with_users = with_submitter(summary, warehouse.jobs.read())
            usage = rollup(with_users, ["user_name"], PERIOD_METRICS)
            member = col("user_name")
        case "cluster":
            with_clusters = with_cluster(summary, warehouse.nodes.read())
            usage = rollup(with_clusters, ["cluster_name"], PERIOD_METRICS)
            member = col("cluster_name")
        case _:
            usage = usage_by_period(summary, f"{dimension}ly")
            member = to_date("time_period").cast("string")
    key_columns = (
        lit(dimension).alias("dimension"),
        member.alias("member"),
        gpu_id.alias("gpu_id"),
    )
    return usage.select(*key_columns, *PERIOD_METRICS)
