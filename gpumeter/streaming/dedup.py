"""Deduplicate samples that collectors send more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, to_date, xxhash64

from gpumeter.functions.periods import hour_start
from gpumeter.operators.facts import filter_not_null, nullify_non_finite_usage
from gpumeter.operators.joins import prefilter_by_keys
from gpumeter.runtime import cached
from gpumeter.schemas import SAMPLE_SCHEMA, build_schema
from gpumeter.sources.tables import Table
from gpumeter.streaming.base import SampleStreamJob

# The columns that identify a duplicate. Load metadata (source and load time) is excluded.
_DEDUP_KEY = ("job_id", "node_id", "gpu_id", "ts", "usage_percent", "memory_mb")


class DedupStream(SampleStreamJob):
    """Maintains a table of distinct samples by appending only the new ones in each micro-batch.

    Duplicates must be detected however late they arrive, and ``dropDuplicates`` without a watermark
    would keep the full history in state. Instead, each micro-batch is deduplicated against the
    table, reading only the matching date partitions and comparing only the same nodes and hours.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = build_schema(
            **{name: SAMPLE_SCHEMA[name].dataType for name in _DEDUP_KEY}
        )
        self.table = Table(spark, f"{self.folder}/samples", schema, by_date=True)

    def read(self) -> DataFrame:
        return self.table.read().select(*_DEDUP_KEY)

    def _transform(self, samples: DataFrame) -> DataFrame:
        return nullify_non_finite_usage(filter_not_null(samples, "ts")).select(
            *_DEDUP_KEY
        )

    def _store(self, batch_df: DataFrame, batch_name: str) -> None:
        previous_writes = set(self.table.writes()) - {batch_name}
        if not previous_writes:
            self.table.append(batch_df.distinct(), batch_name)
            return
        batch_keys = _with_node_hour_key(batch_df).select(
            "node_hour", to_date("ts").alias("event_date")
        )
        with cached(batch_keys.distinct()) as node_hours:
            counts_by_date = dict(node_hours.groupBy("event_date").count().collect())
            existing_df = self.table.read(previous_writes).filter(
                col("event_date").isin(*counts_by_date)
            )
            candidates_df = prefilter_by_keys(
                _with_node_hour_key(existing_df),
                node_hours,
                ["node_hour"],
                sum(counts_by_date.values()),
            )
            self.table.append(_distinct_new_rows(batch_df, candidates_df), batch_name)
        self.table.tidy()


def _with_node_hour_key(samples: DataFrame) -> DataFrame:
    """Add a hash key of node and hour. Collisions only add candidate rows to compare."""
    return samples.withColumn("node_hour", xxhash64("node_id", hour_start(col("ts"))))


def _distinct_new_rows(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``batch_df`` that are not in ``existing_df``.

    One aggregation handles both deduplication and the anti-join, and merges duplicates map-side.
    """
    return (
        batch_df.withColumn("is_stored", lit(False))
        .unionByName(existing_df.select(*_DEDUP_KEY, lit(True).alias("is_stored")))
        .groupBy(*_DEDUP_KEY)
        .agg(bool_or("is_stored").alias("is_stored"))
        .filter(~col("is_stored"))
    )
