"""Shared components for streaming jobs: the sample source, triggers and checkpoints."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gpumeter.config import Fleet
from gpumeter.schemas import SAMPLE_SCHEMA
from gpumeter.sources.files import escape_glob

# By default a file stream ignores files a week older than the newest, which would skip backfills.
UNLIMITED_FILE_AGE = "36500d"


def stream_samples(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream typed samples from the Parquet files in a folder, regardless of file age."""
    reader = spark.readStream.schema(SAMPLE_SCHEMA).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(escape_glob(folder))


def start_foreach_batch(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``write_batch``.

    Args:
        stream: The streaming DataFrame.
        write_batch: Called with the rows and the batch ID. A batch may be replayed after a failure.
        checkpoint: The checkpoint location, on shared storage.
        trigger_interval: The processing-time interval, such as ``"1 minute"``. If ``None``, the
            query processes all available data and stops, which suits scheduled runs.
    """
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.foreachBatch(write_batch).trigger(**trigger).start()


class SampleStreamJob(ABC):
    """Base class for jobs that update a table from a stream of samples.

    The tables and checkpoint are stored together under ``folder``, because writes are named by
    batch ID and are only valid with the checkpoint that assigned those IDs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, fleet: Fleet = Fleet()
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fleet = fleet

    def start(
        self, samples: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the job. See :func:`start_foreach_batch` for ``trigger_interval``."""
        return start_foreach_batch(
            self._transform(samples),
            lambda batch_df, batch_id: self._store(batch_df, f"batch-{batch_id}"),
            f"{self.folder}/checkpoint",
            trigger_interval,
        )

    def catch_up(self, samples: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(samples).awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    @abstractmethod
    def _transform(self, samples: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one micro-batch's output. Must be idempotent for a given ``batch_name``."""
