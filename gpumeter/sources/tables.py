"""Atomic, idempotent writes to plain Parquet folders.

Spark's save modes are not safe for billing data: a retried append duplicates its rows, and a failed
overwrite has already deleted the old ones. Instead, each batch is written to a new partition
folder, ``write=<number>-<name>``, and committed by creating a marker file next to it:

* uncommitted writes are never read;
* reusing a name replaces the earlier write with that name, which makes retries idempotent;
* files are immutable, so a DataFrame keeps returning the snapshot it was read from;
* a single listing of the table's folder determines which writes to read, however many there are.

To limit the number of folders that a read opens, writes can be compacted (:meth:`Table.fold`):
copied into one folder, with each row tagged with its write number. This does not change results.

Writes are never deleted here; :meth:`Table.superseded` lists what a retention job may remove. A
table supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import datetime
from itertools import takewhile
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    rank,
    substring_index,
    to_date,
)
from pyspark.sql.types import DateType, StructField, StructType

from gpumeter.runtime import create_dataframe, utc_now
from gpumeter.schemas import LONG, TEXT, build_schema
from gpumeter.sources.files import Folder, escape_glob

# The reserved name of a full overwrite, which supersedes all earlier writes.
WHOLE_TABLE = "whole"

# A table snapshot: maps each write's name to its folder.
Writes = dict[str, str]

# The number of folders in one size tier that compaction merges into a folder of the next tier.
FOLD_FAN_IN = 16

_DATA = "write="
_MARKER = "_committed-"
_FOLD_MARKER = "_folded-"
_ENTRY = re.compile(rf"({_DATA}|{_MARKER}|{_FOLD_MARKER})(\d+)-(.+)")


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the table after the snapshot that a write was based on."""


class WriteResult(NamedTuple):
    """Metadata about a committed write."""

    table_name: str
    rows: int
    written_at: datetime


class _Write(NamedTuple):
    number: int
    name: str

    def entry(self, prefix: str) -> str:
        return f"{prefix}{self.number:010d}-{quote(self.name, safe='')}"

    def covered(self) -> range:
        """Return the write numbers covered by a compaction named ``fold-<first>-<last>``."""
        _, first, last = self.name.split("-")
        return range(int(first), int(last) + 1)


class Table:
    """A table stored as a folder of Parquet writes. The first write creates the folder.

    Args:
        spark: The session used for reads.
        path: The table's folder.
        schema: The declared schema. Columns are matched by name, and columns missing from a
            write read as null, so adding columns needs no rewrite. If omitted, the schemas of
            all writes are merged.
        by_date: Also partition by ``event_date``, the date of ``ts``.
        on_append: Called with the result of each :meth:`append` as soon as it commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        by_date: bool = False,
        on_append: Callable[[WriteResult], None] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self.schema = schema
        self.by_date = by_date
        self.on_append = on_append
        self._folder = Folder(spark, self.path)

    def append(
        self,
        df: DataFrame,
        name: str | None = None,
        expected_writes: Writes | None = None,
    ) -> WriteResult:
        """Append rows, replacing any earlier append with the same ``name``.

        Raises:
            ConcurrentWriteError: If ``expected_writes`` is given and no longer matches the table's
                :meth:`writes` at commit time. The write is then left uncommitted.
        """
        if name in ("", WHOLE_TABLE):
            raise ValueError(f"{name!r} cannot name an append")
        result = self._write(df, name, expected_writes)
        if self.on_append:
            self.on_append(result)
        return result

    def append_each(
        self, df: DataFrame, column: str, names: Mapping[object, str]
    ) -> None:
        """Write one append for each value of ``column`` in ``names``, in a single Spark job.

        Names may contain only letters, digits and ``-_.~``. A value with no rows gets an empty append.
        """
        for name in names.values():
            if name in ("", WHOLE_TABLE) or name != quote(name, safe=""):
                raise ValueError(f"{name!r} cannot name one of several appends")
        writes = [
            _Write(*numbered)
            for numbered in enumerate(names.values(), self._next_number())
        ]
        routes = zip(names, (write.entry("") for write in writes))
        routing_schema = build_schema(
            **{column: df.schema[column].dataType}, write=TEXT
        )
        rows = df.join(
            broadcast(create_dataframe(self.spark, routes, routing_schema)), column
        )
        rows, partition_cols = self._laid_out(self._conform(rows, "write"), "write")
        path = f"{self.path}/.staging-{uuid.uuid4().hex}"
        staging = Folder(self.spark, f"{path}/rows")
        remove_staging = Folder(self.spark, path).create_temporary()
        rows.write.parquet(f"{path}/rows", partitionBy=partition_cols)
        staged_entries = set(staging.entries())
        for write in writes:
            if write.entry(_DATA) in staged_entries:
                staging.move(write.entry(_DATA), self._folder)
            else:
                Folder(self.spark, self._folder_of(write)).create()
            self._folder.create_marker(write.entry(_MARKER))
        remove_staging()

    def remove(self, keys: DataFrame, names: Collection[str]) -> WriteResult:
        """Delete the rows matching ``keys`` from the named appends.

        Only appends with matching rows are rewritten. Deletions are reported as a negative row count.
        """
        matched_df = self.placed(names).join(keys, keys.columns, "left_semi")
        match_counts = dict(matched_df.groupBy("load_no").count().collect())
        if affected := dict(
            write for write in sorted(self._holders()) if write.number in match_counts
        ):
            remaining_df = self.placed(affected.values()).join(
                keys, keys.columns, "left_anti"
            )
            self.append_each(remaining_df, "load_no", affected)
        return WriteResult(self.name, -sum(match_counts.values()), utc_now())

    def fold(self, names: Collection[str] | None = None, since: int = 1) -> None:
        """Compact the writes numbered ``since`` or higher into one folder, if they span several.

        If ``names`` is given, the rows of other writes in the compacted range are dropped.
        """
        selected = {
            write: location
            for write, location in self._holders(names).items()
            if write.number >= since
        }
        if len(set(selected.values())) < 2:
            return
        compaction = _Write(self._next_number(), f"fold-{since}-{max(selected).number}")
        rows = self._current(selected)
        rows, partition_cols = self._laid_out(
            rows.withColumnRenamed("load_no", "folded_from")
        )
        self._save(
            rows.sortWithinPartitions(*partition_cols, "folded_from"),
            self._folder_of(compaction),
        )
        self._folder.create_marker(compaction.entry(_FOLD_MARKER))

    def tidy(self, names: Collection[str] | None = None) -> None:
        """Compact the newest folders with :meth:`fold` once a size tier is full.

        Tiers are powers of :data:`FOLD_FAN_IN` writes, so both the folder count and the write
        amplification grow logarithmically with the number of writes.
        """
        locations = self._holders(names)
        write_counts, since, tier_size = Counter(locations.values()), None, FOLD_FAN_IN
        while tier_size <= len(locations):
            candidates = list(
                takewhile(
                    lambda write: write_counts[locations[write]] < tier_size, locations
                )
            )
            since = candidates[-1].number if len(candidates) >= tier_size else since
            tier_size *= FOLD_FAN_IN
        if since is not None:
            self.fold(names, since)

    def replace(self, df: DataFrame) -> WriteResult:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        return self._write(df, WHOLE_TABLE)

    def read(self, names: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, optionally limited to the writes in ``names``.

        Raises:
            FileNotFoundError: If there are no writes to read and no declared schema.
        """
        return self._current(self._holders(names)).drop("load_no")

    def placed(self, names: Collection[str] | None = None) -> DataFrame:
        """Like :meth:`read`, but add each row's write number (``load_no``) and ``data_file``."""
        locations = self._holders(names)
        file_path = col("_metadata.file_path") if locations else lit(None).cast(TEXT)
        return self._numbered(locations).withColumn("data_file", file_path)

    def writes(self) -> Writes:
        """Return the name and folder of each current write, newest first."""
        return {
            write.name: self._folder_of(location)
            for write, location in self._holders().items()
        }

    def location(self) -> str | None:
        """Return the folder of the latest :meth:`replace`, for readers outside Spark."""
        return self.writes().get(WHOLE_TABLE)

    def names_ever_written(self) -> set[str]:
        """Return the names of all committed writes, including superseded ones."""
        return {write.name for write in self._entries()[_MARKER]}

    def superseded(self) -> list[str]:
        """Return the folders of superseded and failed writes, which no new reader will open."""
        current_folders = set(self.writes().values())
        latest_folder = max(current_folders, default="")
        folders = map(self._folder_of, self._entries()[_DATA])
        return [
            folder
            for folder in folders
            if folder < latest_folder and folder not in current_folders
        ]

    def _entries(self) -> dict[str, list[_Write]]:
        """List data folders, commit markers and compaction markers by prefix, oldest first."""
        by_prefix: dict[str, list[_Write]] = {_DATA: [], _MARKER: [], _FOLD_MARKER: []}
        for entry in self._folder.entries():
            if match := _ENTRY.fullmatch(entry):
                by_prefix[match[1]].append(_Write(int(match[2]), unquote(match[3])))
            elif not entry.startswith(("_", ".")):
                raise OSError(f"{self.path} is not a table: it holds {entry!r}")
        return by_prefix

    def _holders(self, names: Collection[str] | None = None) -> dict[_Write, _Write]:
        """Map each current write to the location of its rows: the write itself or a compaction.

        The result is ordered newest first and limited to ``names`` if given.
        """
        entries, current = self._entries(), {}
        for write in reversed(entries[_MARKER]):
            current.setdefault(write.name, write)
            if write.name == WHOLE_TABLE:
                break
        compactions = {
            number: marker
            for marker in entries[_FOLD_MARKER]
            for number in marker.covered()
        }
        selected = current.keys() if names is None else set(names)
        return {
            commit: compactions.get(commit.number, commit)
            for name, commit in current.items()
            if name in selected
        }

    def _folder_of(self, write: _Write) -> str:
        return f"{self.path}/{write.entry(_DATA)}"

    def _next_number(self) -> int:
        return (
            max(
                (writes[-1].number for writes in self._entries().values() if writes),
                default=0,
            )
            + 1
        )

    def _numbered(self, locations: Mapping[_Write, _Write]) -> DataFrame:
        """Read the writes in a :meth:`_holders` mapping, adding the write number as ``load_no``."""
        compactions = {
            location for write, location in locations.items() if location != write
        }
        rows = self._scan(
            sorted(map(self._folder_of, set(locations.values()))), bool(compactions)
        )
        # The partition column is missing when the folders contain no files.
        write_number = (
            substring_index("write", "-", 1) if "write" in rows.columns else lit(None)
        )
        if not compactions:
            return rows.withColumn("load_no", write_number.cast(LONG)).drop("write")
        source_write = col("folded_from")
        included = {
            write.number for write, location in locations.items() if location != write
        }
        if (
            excluded := {
                number for compaction in compactions for number in compaction.covered()
            }
            - included
        ):
            is_included = (
                source_write.isin(included)
                if len(included) < len(excluded)
                else ~source_write.isin(excluded)
            )
            rows = rows.filter(source_write.isNull() | is_included)
        numbered_df = rows.withColumn(
            "load_no", coalesce(source_write, write_number.cast(LONG))
        )
        return numbered_df.drop("write", "folded_from")

    def _current(self, locations: Mapping[_Write, _Write]) -> DataFrame:
        """Return the :meth:`_numbered` rows that are not superseded within the given writes."""
        return self._numbered(locations)

    def _write(
        self, df: DataFrame, name: str | None, expected_writes: Writes | None = None
    ) -> WriteResult:
        number = self._next_number()
        write = _Write(number, name or f"append{number}")
        rows = self._conform(df)
        if self.by_date:
            rows, _ = self._laid_out(rows)
        observation = Observation()
        self._save(
            rows.observe(observation, count("*").alias("rows")), self._folder_of(write)
        )
        if expected_writes is not None and self.writes() != expected_writes:
            raise ConcurrentWriteError(
                f"another job has written to {self.path} in the meantime"
            )
        self._folder.create_marker(write.entry(_MARKER))
        return WriteResult(self.name, observation.get["rows"], utc_now())

    def _laid_out(
        self, rows: DataFrame, *partition_cols: str
    ) -> tuple[DataFrame, list[str]]:
        """Rebalance the rows to avoid small files, and return them with the partition columns."""
        if self.by_date:
            rows = rows.withColumn("event_date", to_date("ts"))
            partition_cols = (*partition_cols, "event_date")
        return rows.hint("rebalance", *partition_cols), list(partition_cols)

    def _conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        if self.schema is None:
            return df
        input_types = {field.name: field.dataType for field in df.schema}
        casts = {}
        for field in self.schema:
            if input_types.get(field.name) != field.dataType:
                value = col(field.name) if field.name in input_types else lit(None)
                casts[field.name] = value.cast(field.dataType)
        return df.withColumns(casts).select(*self.schema.names, *extra_cols)

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder, partitionBy="event_date" if self.by_date else None)

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format("parquet").option(
            "mergeSchema", self.schema is None
        )

    def _scan(self, folders: Sequence[str], has_compactions: bool = False) -> DataFrame:
        schema = self.schema
        if schema is not None and has_compactions:
            schema = StructType([*schema, StructField("folded_from", LONG)])
        if schema is not None and self.by_date:
            schema = StructType([*schema, StructField("event_date", DateType())])
        if not folders:
            if schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return create_dataframe(self.spark, [], schema)
        # Corrupt or missing files must fail the read even if the session is set to ignore them.
        reader = self._reader().options(
            basePath=self.path, ignoreCorruptFiles=False, ignoreMissingFiles=False
        )
        return reader.load([escape_glob(folder) for folder in folders], schema=schema)


class KeyedTable(Table):
    """A merge-on-read table in which the latest write of a key replaces all its earlier rows.

    An upsert writes only the changed keys, so its cost scales with the change, not the table.
    Readers select the latest version. Upserts are compacted as they accumulate (:meth:`tidy`),
    which drops older versions and only rarely rewrites the bulk of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        on_append: Callable[[WriteResult], None] | None = None,
    ) -> None:
        super().__init__(spark, path, schema, on_append=on_append)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, name: str | None = None) -> WriteResult:
        """Insert the rows of ``df``, replacing existing rows with the same key."""
        # Skip compaction on a retry: a write about to be replaced must not evict older versions.
        if name not in self.writes():
            self.tidy()
        return self.append(df, name)

    def insert_unseen(self, df: DataFrame) -> WriteResult:
        """Insert only the rows with new keys. Existing rows are never updated."""
        rows = self._conform(df)
        if locations := self._holders():
            rows = rows.join(
                self._numbered(locations).select(self.keys), self.keys, "left_anti"
            )
        return self.upsert(rows)

    def _current(self, locations: Mapping[_Write, _Write]) -> DataFrame:
        versions = self._numbered(locations)
        if len(set(locations.values())) < 2:
            return versions
        version_rank = rank().over(
            Window.partitionBy(self.keys).orderBy(desc("load_no"))
        )
        return (
            versions.withColumn("age", version_rank).filter(col("age") == 1).drop("age")
        )
