"""Streaming jobs for per-job bills and fleet KPIs.

The billing state holds one small row of sums per job. It never expires, since samples have no
end-of-job marker and a job may resume, so use the RocksDB state store on a large fleet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, size

from gpumeter.config import Fleet, Tariff
from gpumeter.operators.billing import PRICE_MEASURES, Owners, build_bills
from gpumeter.operators.facts import filter_not_null, to_facts
from gpumeter.operators.summaries import build_agg_exprs
from gpumeter.plans.incremental import FleetKpis
from gpumeter.schemas import MEMORY, UTILIZATION
from gpumeter.sources.tables import KeyedTable
from gpumeter.streaming.base import SampleStreamJob


class JobBillingStream(SampleStreamJob):
    """Maintains a running bill per job. Each micro-batch reprices only jobs with new samples."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tariff: Tariff = Tariff(),
        owners: Owners = None,
        fleet: Fleet = Fleet(),
    ) -> None:
        super().__init__(spark, folder, fleet)
        self.tariff, self.owners = tariff, owners
        self.table = KeyedTable(spark, f"{self.folder}/bills", ["job_id"])

    def read(self) -> DataFrame:
        return self.table.read()

    def _transform(self, samples: DataFrame) -> DataFrame:
        # Streaming does not support countDistinct. A gpu_id is a slot within a node, so this set
        # is bounded by one node's GPU count, however many nodes and samples the job has.
        slot_count = size(collect_set("gpu_id")).cast("long").alias("slots")
        facts = filter_not_null(to_facts(samples, self.fleet), "job_id")
        return facts.groupBy("job_id").agg(
            *build_agg_exprs(facts, PRICE_MEASURES), slot_count
        )

    def _store(self, batch_df: DataFrame, batch_name: str) -> None:
        self.table.upsert(build_bills(batch_df, self.tariff, self.owners), batch_name)


class FleetKpiStream(SampleStreamJob):
    """Publishes fleet GPU hours, mean utilization, job count and cost after each micro-batch.

    Each micro-batch reprices only its own jobs and applies the delta to the stored totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tariff: Tariff = Tariff(),
        fleet: Fleet = Fleet(),
    ) -> None:
        super().__init__(spark, folder, fleet)
        self._figures = FleetKpis(spark, self.folder, tariff)

    def read(self) -> DataFrame:
        return self._figures.read()

    def _transform(self, samples: DataFrame) -> DataFrame:
        facts = to_facts(samples, self.fleet)
        return facts.select("job_id", UTILIZATION, MEMORY, "duration_seconds")

    def _store(self, batch_df: DataFrame, batch_name: str) -> None:
        self._figures.merge(batch_df, batch_name)
