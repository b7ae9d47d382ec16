"""Streaming usage aggregations by hour, job run, cluster and device."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros, unix_micros, window

from gpumeter.config import Fleet
from gpumeter.functions.periods import from_micros, to_micros
from gpumeter.operators.activity import RUN_GAP
from gpumeter.operators.dimensions import with_cluster
from gpumeter.operators.facts import filter_not_null, to_facts, nullify_non_finite_usage
from gpumeter.operators.keyed import last_per_key
from gpumeter.operators.metrics import rollup
from gpumeter.plans.incremental import HourlyUsage, JobRuns
from gpumeter.schemas import DEVICE_KEY, MEMORY, UTILIZATION
from gpumeter.sources.tables import KeyedTable
from gpumeter.streaming.base import SampleStreamJob

# Spark cannot prune columns across foreachBatch, so select the required columns explicitly.
_USAGE_COLUMNS = ("job_id", *DEVICE_KEY, "ts", UTILIZATION, MEMORY, "duration_seconds")


class HourlyUsageStream(SampleStreamJob):
    """Maintain an hourly usage rollup that matches the batch result for any micro-batch split.

    Exact distinct counts would require Spark's state store to retain every ID indefinitely, with
    each hour's IDs in a single row. Micro-batches are merged into persisted summaries instead.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fleet: Fleet = Fleet()
    ) -> None:
        super().__init__(spark, folder, fleet)
        self._rollup = HourlyUsage(spark, self.folder)

    def read(self) -> DataFrame:
        return self._rollup.read()

    def _transform(self, samples: DataFrame) -> DataFrame:
        return to_facts(samples, self.fleet).select(*_USAGE_COLUMNS)

    def _store(self, batch_df: DataFrame, batch_id: str) -> None:
        self._rollup.merge(batch_df, batch_id)


class JobRunStream(SampleStreamJob):
    """Sessionize each job's samples into runs.

    When a late sample merges two runs, Spark's session windows cannot retract them without
    rewriting all runs in every micro-batch. Batches are merged into persisted summaries instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta = RUN_GAP,
        fleet: Fleet = Fleet(),
    ) -> None:
        super().__init__(spark, folder, fleet)
        self._runs = JobRuns(spark, self.folder, max_gap)

    def read(self) -> DataFrame:
        return self._runs.read()

    def _transform(self, samples: DataFrame) -> DataFrame:
        return to_facts(samples, self.fleet).select(*_USAGE_COLUMNS)

    def _store(self, batch_df: DataFrame, batch_id: str) -> None:
        self._runs.merge(batch_df, batch_id)


class ClusterUtilizationStream(SampleStreamJob):
    """Aggregate utilization per cluster over sliding windows.

    Args:
        spark: The Spark session.
        folder: Directory for the job's output table and checkpoint.
        nodes: The node dimension. Samples with no matching node are grouped under ``unknown``.
        length: Window duration.
        slide: Interval between window starts.
        max_lateness: Optional watermark delay used to drop late samples and evict window state.
            If unset, all samples are included and the state retains one small row per window.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        nodes: DataFrame,
        length: str = "15 minutes",
        slide: str = "5 minutes",
        max_lateness: str | None = None,
    ) -> None:
        super().__init__(spark, folder)
        self.nodes = nodes
        self.length = length
        self.slide = slide
        self.max_lateness = max_lateness
        self.table = KeyedTable(
            spark, f"{self.folder}/windows", ["cluster_name", "window_start"]
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _transform(self, samples: DataFrame) -> DataFrame:
        facts = filter_not_null(to_facts(samples, self.fleet), "ts")
        # Watermarks require TimestampType. Convert via epoch micros to bypass the session time zone.
        events = facts.withColumn("instant", timestamp_micros(to_micros(col("ts"))))
        if self.max_lateness:
            events = events.withWatermark("instant", self.max_lateness)
        windowed = with_cluster(events, self.nodes).withColumn(
            "window", window("instant", self.length, self.slide)
        )
        metrics = ["samples", "avg_utilization", "max_utilization", "high_samples"]
        window_start = from_micros(unix_micros("window.start")).alias("window_start")
        aggregated = rollup(windowed, ["cluster_name", "window"], metrics)
        return aggregated.select("cluster_name", window_start, *metrics)

    def _store(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.upsert(batch_df, batch_id)


class DeviceStatusStream(SampleStreamJob):
    """Track each GPU's latest reading and flag devices that have stopped reporting.

    An out-of-order sample never overwrites a newer one. Staleness is measured against the fleet's
    latest event time rather than wall-clock time, so a stalled feed does not flag every device.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        silent_after: timedelta = timedelta(minutes=10),
    ) -> None:
        super().__init__(spark, folder)
        self.silent_after = silent_after
        self.table = KeyedTable(spark, f"{self.folder}/status", DEVICE_KEY)

    def read(self) -> DataFrame:
        status = self.table.read()
        max_ts = status.agg(F.max("last_ts")).scalar()
        return status.withColumn(
            "is_silent", col("last_ts") + self.silent_after < max_ts
        )

    def _transform(self, samples: DataFrame) -> DataFrame:
        value_cols = ["job_id", "usage_percent", "memory_mb"]
        order_cols = ["ts", "loaded_at", *value_cols]
        valid_df = nullify_non_finite_usage(
            filter_not_null(samples, *DEVICE_KEY, "ts")
        ).select(*DEVICE_KEY, *order_cols)
        latest_df = last_per_key(valid_df, DEVICE_KEY, order_cols)
        return latest_df.select(*DEVICE_KEY, col("ts").alias("last_ts"), *value_cols)

    def _store(self, batch_df: DataFrame, batch_id: str) -> None:
        self.table.upsert(batch_df, batch_id)
