"""Batch and streaming source for the landing folder, where collectors write CSV files.

Sample files are the top-level files ending in ``.csv``. Names that start with a dot are ignored, so
a collector can write to a hidden file and rename it when it is complete.

Spark's file sources would leave usage unbilled here: they ignore names starting with an underscore,
cannot open local paths with a colon, and skip empty files. They also list subfolders recursively
and hold all names in one process. Instead, tasks list and read the folder through PyArrow file
systems (local, HDFS, S3, GCS and Azure), the listing stays in a DataFrame, and Spark parses the text.
"""

from __future__ import annotations

import io
import math
import os
import re
import sys
import time
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, least, lit, sequence
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gpumeter.schemas import LONG, TEXT, build_schema
from gpumeter.sources.csv_records import parse_csv_files
from gpumeter.sources.files import Folder

FILE_LISTING_SCHEMA = build_schema(file_name=TEXT, size_bytes=LONG)

# Files are read in splits of this size, so a large file is spread across tasks.
SPLIT_BYTES = 4 << 20

# Target input size per task, and the estimated cost of opening a file, in bytes.
_TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 256 << 10

_NAMES_PER_PAGE = 10_000

# Spark runs a Python streaming source in a process with no access to submitted files. Pickle this
# module by value so that it also works where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LandingFolder:
    """Reads the sample files in a folder, as a batch or as a stream."""

    def __init__(
        self, spark: SparkSession, path: str, piece_bytes: int = SPLIT_BYTES
    ) -> None:
        self.spark = spark
        self.path = path
        self.piece_bytes = piece_bytes
        self.uri = Folder(spark, path).uri()

    def files(self) -> DataFrame:
        """List the sample files as :data:`FILE_LISTING_SCHEMA` rows, without opening them.

        The listing is lazy and runs again each time the DataFrame is evaluated.

        Raises:
            FileNotFoundError: If the folder does not exist. An empty folder is not an error.
        """
        self._require_folder()
        uri = self.uri
        return self.spark.range(1, numPartitions=1).mapInArrow(
            lambda _: _list_file_batches(uri), FILE_LISTING_SCHEMA
        )

    def arrivals(self) -> DataFrame:
        """Stream one :data:`FILE_LISTING_SCHEMA` row per new file, regardless of the file's age.

        Each micro-batch lists the folder once and deduplicates file names using Spark's state store.
        """
        self._require_folder()
        # Use a unique name: streams started concurrently from one source would race on its options.
        source_cls = type(f"listings_{uuid.uuid4().hex}", (_ListingDataSource,), {})
        self.spark.dataSource.register(source_cls)
        listings = (
            self.spark.readStream.format(source_cls.name())
            .option("folder", self.uri)
            .load()
        )
        return listings.dropDuplicates(["file_name"])

    def records(self, files: DataFrame) -> DataFrame:
        """Parse the files in a :meth:`files` listing into records of raw text fields.

        Headers and empty lines are skipped. An unreadable file fails the job, because it would
        otherwise be logged as loaded with no rows.
        """
        self._require_folder()
        size = col("size_bytes")
        start_offsets = explode(sequence(lit(0), size - 1, lit(self.piece_bytes)))
        splits = (
            files.where(size > 0)
            .withColumn("start", start_offsets)
            .select("file_name", "start", least(size, col("start") + self.piece_bytes))
            .toDF("file_name", "start", "end")
        )
        num_splits, total_bytes = splits.agg(
            count("*"), F.sum(col("end") - col("start"))
        ).first()
        min_tasks = math.ceil(
            ((total_bytes or 0) + num_splits * _OPEN_COST_BYTES) / _TASK_BYTES
        )
        num_tasks = max(
            1, min_tasks, min(num_splits, self.spark.sparkContext.defaultParallelism)
        )
        text_df = splits.repartition(num_tasks, "file_name", "start").mapInArrow(
            partial(_read_file_batches, self.uri), "file_name string, text binary"
        )
        return parse_csv_files(text_df.withColumn("text", col("text").cast("string")))

    def _require_folder(self) -> None:
        if not Folder(self.spark, self.path).exists():
            raise FileNotFoundError(f"there is no landing folder at {self.path}")


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _is_sample_file(name: str) -> bool:
    return name.endswith(".csv") and not name.startswith(".")


def _iter_sample_files(uri: str) -> Iterator[tuple[str, int]]:
    """Yield the name and size of each sample file.

    Local folders are scanned lazily. Other file systems return the full top-level listing at once.
    """
    filesystem, folder = resolve_filesystem(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        for entry in os.scandir(folder):
            if _is_sample_file(entry.name) and entry.is_file():
                yield entry.name, entry.stat().st_size
    else:
        for info in filesystem.get_file_info(fs.FileSelector(folder)):
            if _is_sample_file(info.base_name) and info.is_file:
                yield info.base_name, info.size


def _list_file_batches(uri: str) -> Iterator[pa.RecordBatch]:
    for page in batched(_iter_sample_files(uri), _NAMES_PER_PAGE):
        yield pa.record_batch(
            list(map(list, zip(*page))), schema=to_arrow_schema(FILE_LISTING_SCHEMA)
        )


def _read_file_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_filesystem(uri)
    names, texts, buffered_bytes = [], [], 0
    for batch in batches:
        for name, start, end in zip(*(column.to_pylist() for column in batch.columns)):
            with io.BufferedReader(
                filesystem.open_input_file(f"{folder.rstrip('/')}/{name}")
            ) as file:
                texts.append(_read_split(file, start, end))
            names.append(name)
            buffered_bytes += len(texts[-1])
            if buffered_bytes >= SPLIT_BYTES:
                yield pa.record_batch({"file_name": names, "text": texts})
                names, texts, buffered_bytes = [], [], 0
    if names:
        yield pa.record_batch({"file_name": names, "text": texts})


def _read_split(file: io.BufferedReader, start: int, end: int) -> bytes:
    """Return the header and the data lines that begin in the byte range ``[start, end)``.

    The result is empty if no data line begins in that range.
    """
    header = file.readline()
    if start > len(header):
        file.seek(start - 1)
        file.readline()
    if file.tell() >= end:
        return b""
    return header + file.read(end - 1 - file.tell()) + file.readline()


class _ListingDataSource(DataSource):
    """A streaming source that emits a full listing of ``folder`` in every micro-batch."""

    def schema(self) -> StructType:
        return FILE_LISTING_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _ListingReader(self.options["folder"])


class _ListingReader(DataSourceStreamReader):
    """Lists the folder on every read, so a replayed batch may have more files than the original."""

    def __init__(self, uri: str) -> None:
        self._uri = uri

    def initialOffset(self) -> dict:
        return {"asked_at": 0}

    def latestOffset(self) -> dict:
        return {"asked_at": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self._uri)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _list_file_batches(partition.value)
