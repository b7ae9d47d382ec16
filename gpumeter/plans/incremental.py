"""Incremental rollups that merge new and late-arriving facts without rescanning old ones.

Each load is pre-aggregated into a mergeable summary and stored under the load's name. The affected
keys are then recomputed from their summaries across all loads, and only those keys are upserted.
The result matches a full recompute, including distinct counts, however late a sample arrives.

A load is committed once its result is written, so a partially failed merge does not affect later
merges, and repeating a merge is a no-op.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, when, zeroifnull

from gpumeter.config import Tariff
from gpumeter.functions.ids import NO_JOB_ID
from gpumeter.functions.numeric import mean_of, merge_sums, round2
from gpumeter.functions.periods import GRAINS, hour_start, hours
from gpumeter.operators.activity import RUN_GAP, merge_runs, report_runs, summarize_runs
from gpumeter.operators.billing import (
    BILL_MEASURES,
    PRICE_MEASURES,
    Owners,
    bill_jobs,
    with_price,
)
from gpumeter.operators.facts import filter_not_null
from gpumeter.operators.keyed import label_changes
from gpumeter.operators.metrics import get_required_measures
from gpumeter.operators.summaries import pre_aggregate, summarize
from gpumeter.operators.timeseries import PERIOD_METRICS, fill_gaps, report_periods
from gpumeter.runtime import union_all
from gpumeter.sources.tables import WHOLE_TABLE, KeyedTable, Table
from gpumeter.sources.warehouse import RELOAD_PREFIX, Warehouse


class IncrementalRollup(ABC):
    """Base class for rollups by ``key``, stored in ``folder`` and built from per-load summaries."""

    key: str

    # Compact the summaries after this many loads to bound the number that a merge has to read.
    max_loads = 96

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.result = KeyedTable(spark, f"{self.folder}/result", [self.key])

    def refresh(self, warehouse: Warehouse) -> list[str]:
        """Merge any committed warehouse loads not yet in the rollup and return their names.

        A reload deletes rows from earlier loads, so it triggers a full rebuild.
        """
        merged_loads = self.result.names_ever_written()
        loads = warehouse.loads()
        pending_loads = [load for load in loads if load not in merged_loads]
        if any(load.startswith(RELOAD_PREFIX) for load in pending_loads):
            self._rebuild(warehouse.fact_table.read(loads), pending_loads)
        else:
            for load in pending_loads:
                self.merge(warehouse.fact_table.read([load]), load)
        return pending_loads

    def merge(self, facts: DataFrame, load: str) -> None:
        """Merge the facts of one load, skipping it if a load with that name was already merged."""
        merged_loads = self.result.names_ever_written()
        if load in merged_loads:
            return
        summary = self._summarize(facts)
        summary_table = self._summaries(summary)
        committed_writes = {WHOLE_TABLE, *merged_loads}
        if len(summary_table.writes()) >= self.max_loads:
            summary_table.replace(
                self._fold(summary_table.read(committed_writes)).sortWithinPartitions(
                    self.key
                )
            )

        range_filter = self._store_summary(summary_table, summary, load)
        new_summary = summary_table.read([load])
        affected_keys = new_summary.select(self.key).distinct()
        prior_summaries = (
            summary_table.read(committed_writes)
            .filter(range_filter)
            .join(affected_keys, self.key, "left_semi")
        )
        self.result.upsert(self._update(prior_summaries, new_summary), load)

    def _rebuild(self, facts: DataFrame, pending_loads: Sequence[str]) -> None:
        """Rebuild the summaries and result from ``facts``, then mark pending loads as merged."""
        summary = self._summarize(facts)
        summary_table = self._summaries(summary)
        summary_table.replace(summary.sortWithinPartitions(self.key))
        self.result.replace(self._finish(summary_table.read()))
        # Mark reloads last so that an interrupted rebuild is retried.
        for load in sorted(
            pending_loads, key=lambda name: name.startswith(RELOAD_PREFIX)
        ):
            self.result.upsert(self.result.read().limit(0), load)

    def _summaries(self, summary: DataFrame) -> Table:
        return Table(
            self.spark, f"{self.folder}/summaries", summary.schema.toNullable()
        )

    def _update(self, prior_summaries: DataFrame, new_summary: DataFrame) -> DataFrame:
        """Compute the rows to upsert from a load's summary and the prior summaries of its keys."""
        return self._finish(prior_summaries.unionByName(new_summary))

    def _store_summary(
        self, summary_table: Table, summary: DataFrame, load: str
    ) -> Column:
        """Write a summary and return a predicate on its key range for row group pruning."""
        key, observation = col(self.key), Observation()
        range_key = when(~self._is_in_every_load(key), key)
        # Cast to string because Spark would interpret a Python datetime in the local time zone.
        min_key, max_key = (
            agg_func(range_key).cast("string") for agg_func in (F.min, F.max)
        )
        summary_table.append(
            summary.observe(observation, min_key.alias("low"), max_key.alias("high")),
            load,
        )
        key_type = summary.schema[self.key].dataType
        bounds = (lit(observation.get[name]).cast(key_type) for name in ("low", "high"))
        return key.between(*bounds) | self._is_in_every_load(key)

    def _is_in_every_load(self, key: Column) -> Column:
        """Return a predicate for keys that recur in every load and would defeat range pruning."""
        return lit(False)

    @abstractmethod
    def _summarize(self, facts: DataFrame) -> DataFrame:
        """Pre-aggregate the facts of one load into a summary that includes the ``key`` column."""

    @abstractmethod
    def _fold(self, summaries: DataFrame) -> DataFrame:
        """Merge per-load summaries into one, equivalent to summarizing all their facts at once."""

    @abstractmethod
    def _finish(self, summaries: DataFrame) -> DataFrame:
        """Compute the final result rows for a set of keys from all of their summaries."""


class HourlyUsage(IncrementalRollup):
    """Incremental hourly usage rollup. ``metrics`` must not change for an existing folder."""

    key = "period"

    def __init__(
        self, spark: SparkSession, folder: str, metrics: Sequence[str] = PERIOD_METRICS
    ) -> None:
        super().__init__(spark, folder)
        self.metrics = metrics
        self._measures = get_required_measures(metrics)

    def read(self) -> DataFrame:
        """Return hourly usage, filling gaps between the first and last hour."""
        gap_filled = fill_gaps(self.result.read(), GRAINS["hourly"].step())
        return report_periods(gap_filled, "hourly", self.metrics)

    def read_active_hours(self) -> DataFrame:
        """Return usage only for hours that have samples."""
        return report_periods(self.result.read(), "hourly", self.metrics)

    def _summarize(self, facts: DataFrame) -> DataFrame:
        return self._fold(
            filter_not_null(facts, "ts").withColumn(self.key, hour_start(col("ts")))
        )

    def _fold(self, summaries: DataFrame) -> DataFrame:
        return pre_aggregate(summaries, [self.key], self._measures)

    def _finish(self, summaries: DataFrame) -> DataFrame:
        return summarize(summaries, [self.key], self._measures)


class RunningBills(IncrementalRollup):
    """Cumulative bill per job. Merges usage sums rather than costs because overage is nonlinear.

    Each bill reflects the tariff and owner as of the last merge that affected its job.
    """

    key = "job_id"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tariff: Tariff = Tariff(),
        owners: Owners = None,
    ) -> None:
        super().__init__(spark, folder)
        self.tariff = tariff
        self.owners = owners

    def read(self) -> DataFrame:
        """Return the current bills."""
        return self.result.read()

    def _is_in_every_load(self, key: Column) -> Column:
        return key == NO_JOB_ID

    def _summarize(self, facts: DataFrame) -> DataFrame:
        return self._fold(filter_not_null(facts, self.key))

    def _fold(self, summaries: DataFrame) -> DataFrame:
        return pre_aggregate(summaries, [self.key], BILL_MEASURES)

    def _finish(self, summaries: DataFrame) -> DataFrame:
        return bill_jobs(summaries, self.tariff, self.owners)


class FleetKpis(IncrementalRollup):
    """Single-row rollup of fleet-wide GPU hours, mean utilization, job count and cost.

    The cost is the sum of rounded per-job bills, so each load reprices the affected jobs and
    applies the delta in cents to the stored totals.
    """

    key = "job_id"

    def __init__(
        self, spark: SparkSession, folder: str, tariff: Tariff = Tariff()
    ) -> None:
        super().__init__(spark, folder)
        self.tariff = tariff
        self.result = KeyedTable(spark, self.result.path, ["scope"])

    def read(self) -> DataFrame:
        """Return the current KPIs."""
        return self.result.read().select(
            hours(col("seconds")).alias("total_gpu_hours"),
            mean_of(col("util_sum")).alias("avg_utilization"),
            col("jobs").alias("active_jobs"),
            (col("cents") / 100).alias("total_cost"),
        )

    def _is_in_every_load(self, key: Column) -> Column:
        return key == NO_JOB_ID

    def _summarize(self, facts: DataFrame) -> DataFrame:
        return self._fold(facts)

    def _fold(self, summaries: DataFrame) -> DataFrame:
        return pre_aggregate(summaries, [self.key], PRICE_MEASURES)

    def _finish(self, summaries: DataFrame) -> DataFrame:
        return self._total(summaries, self._billed(summaries, 1))

    def _update(self, prior_summaries: DataFrame, new_summary: DataFrame) -> DataFrame:
        stored_totals = [self.result.read()] if self.result.writes() else []
        bill_deltas = self._billed(
            prior_summaries.unionByName(new_summary), 1
        ), self._billed(prior_summaries, -1)
        return self._total(*stored_totals, new_summary, *bill_deltas)

    def _billed(self, summaries: DataFrame, sign: int) -> DataFrame:
        bills = with_price(
            self._fold(filter_not_null(summaries, self.key)), self.tariff
        )
        cents = rint(col("total_cost") * 100)
        return bills.select(lit(sign).alias("jobs"), (cents * sign).alias("cents"))

    def _total(self, *dfs: DataFrame) -> DataFrame:
        return union_all(dfs).agg(
            lit("fleet").alias("scope"),
            merge_sums(col("util_sum")).alias("util_sum"),
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("seconds", "jobs", "cents")
            ),
        )


class JobRuns(IncrementalRollup):
    """Sessionized job runs. A late sample can bridge two runs, so all its job's runs are replaced."""

    key = "job_id"

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: timedelta = RUN_GAP
    ) -> None:
        super().__init__(spark, folder)
        self.max_gap = max_gap

    def read(self) -> DataFrame:
        """Return all runs, including those that may still be in progress."""
        return self.result.read()

    def _summarize(self, facts: DataFrame) -> DataFrame:
        return summarize_runs(facts, self.max_gap)

    def _fold(self, summaries: DataFrame) -> DataFrame:
        return merge_runs(summaries, self.max_gap)

    def _finish(self, summaries: DataFrame) -> DataFrame:
        return report_runs(self._fold(summaries))


def label_hourly_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the post-merge hourly usage, with each hour's change type in ``outcome``."""
    return label_changes(before, after, ["time_period"]).drop("previous")


def compute_bill_adjustments(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute each job's charge or credit from its bills before and after a merge."""
    previous_cost = col("previous.total_cost")
    return label_changes(before, after, ["job_id"]).select(
        "job_id",
        previous_cost.alias("previous_cost"),
        "total_cost",
        round2(zeroifnull("total_cost") - zeroifnull(previous_cost)).alias(
            "adjustment"
        ),
        "outcome",
    )
