"""Billing, hourly usage and fleet KPI tables, updated incrementally from warehouse loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from gpumeter.config import Tariff
from gpumeter.functions.numeric import round2
from gpumeter.operators.billing import Owners
from gpumeter.plans.incremental import FleetKpis, HourlyUsage, RunningBills
from gpumeter.runtime import create_dataframe, run_concurrently, union_all
from gpumeter.schemas import DOUBLE, LONG, TEXT, UTILIZATION, build_schema
from gpumeter.sources.warehouse import Warehouse

OVERVIEW_SCHEMA = build_schema(
    live_table=TEXT,
    row_key=TEXT,
    gpu_hours=DOUBLE,
    gpu_utilization_percent_mean=DOUBLE,
    active_jobs=LONG,
    total_cost=DOUBLE,
)


class LiveTables:
    """The billing, hourly usage and fleet KPI rollups, stored under one folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tariff: Tariff = Tariff(),
        owners: Owners = None,
    ) -> None:
        self.spark = spark
        self.bills = RunningBills(spark, f"{folder}/billing", tariff, owners)
        self.hourly = HourlyUsage(spark, f"{folder}/hourly_usage")
        self.fleet = FleetKpis(spark, f"{folder}/fleet", tariff)
        self._rollups = (self.bills, self.hourly, self.fleet)

    def refresh(self, warehouse: Warehouse) -> dict[str, list[str]]:
        """Merge pending loads into each table and return their names, keyed by table folder."""
        tasks = [partial(rollup.refresh, warehouse) for rollup in self._rollups]
        merged_loads = run_concurrently(self.spark, tasks)
        return {
            rollup.folder: loads for rollup, loads in zip(self._rollups, merged_loads)
        }

    def overview(self) -> DataFrame:
        """Return key metrics for each job, each hour with samples and the fleet in one DataFrame."""
        sections = [create_dataframe(self.spark, [], OVERVIEW_SCHEMA)]

        def add_section(table_name: str, df: DataFrame, *cols: Column | str) -> None:
            sections.append(
                df.select(lit(table_name), *cols).toDF(*OVERVIEW_SCHEMA.names)
            )

        if self.bills.result.writes():
            mean_util = round2(col(UTILIZATION))
            add_section(
                "billing",
                self.bills.read(),
                "job_id",
                "gpu_hours",
                mean_util,
                lit(1),
                "total_cost",
            )
        if self.hourly.result.writes():
            hour = substring_index(col("time_period").cast("string"), ":", 2)
            metric_cols = (
                "gpu_hours",
                "gpu_utilization_percent_mean",
                "job_id_nunique",
                lit(None),
            )
            add_section("hourly", self.hourly.read_active_hours(), hour, *metric_cols)
        if self.fleet.result.writes():
            fleet_kpis = self.fleet.read().filter(col("total_gpu_hours") > 0)
            mean_util = round2(col("avg_utilization"))
            add_section(
                "fleet",
                fleet_kpis,
                lit("all"),
                "total_gpu_hours",
                mean_util,
                "active_jobs",
                "total_cost",
            )
        return union_all(sections)
