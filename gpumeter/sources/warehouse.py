"""The warehouse: a fact table, two dimensions, and the tables that track and audit their loads."""

from __future__ import annotations

import threading
from collections.abc import Container, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from gpumeter import schemas
from gpumeter.runtime import create_dataframe, union_all
from gpumeter.sources.files import Folder
from gpumeter.sources.tables import KeyedTable, WriteResult, Table

# Writes with this prefix belong to a file load and are committed once the ledger records them.
LOAD_PREFIX = "load-"

# Loads with this prefix are reloads, which replace the rows previously loaded from the same files.
RELOAD_PREFIX = f"{LOAD_PREFIX}again-"

_TABLE_STATS_SCHEMA = schemas.build_schema(
    table_name=schemas.TEXT,
    record_count=schemas.LONG,
    column_names=schemas.TEXT,
    table_location=schemas.TEXT,
)


class Warehouse:
    """The tables under one root folder. Only one job may write to them at a time."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root = root.rstrip("/")
        self.fact_table = Table(
            spark, f"{root}/usage_fact", schemas.FACT_SCHEMA, by_date=True
        )
        self.quarantine_table = Table(
            spark, f"{root}/quarantine", schemas.QUARANTINE_SCHEMA
        )
        make_dimension = partial(KeyedTable, spark, on_append=self.audit)
        self.nodes = make_dimension(
            f"{root}/nodes_dim", ["node_id"], schemas.NODE_SCHEMA
        )
        self.jobs = make_dimension(f"{root}/jobs_dim", ["job_id"], schemas.JOB_SCHEMA)
        self.rejected_attributes = Table(
            spark, f"{root}/rejected_attributes", schemas.REJECTED_ATTRIBUTES_SCHEMA
        )
        self.ledger = Table(spark, f"{root}/ingestion_log", schemas.LEDGER_SCHEMA)
        self.audit_log = Table(spark, f"{root}/write_audit", schemas.AUDIT_SCHEMA)
        self._last_write_no = 0
        self._auditing = threading.Lock()

    def facts(self) -> DataFrame:
        """Return the facts of all committed loads, with ``event_date``; empty if there are none."""
        return self._finished(self.fact_table)

    def loads(self) -> list[str]:
        """Return the write names of the committed loads in the fact table, oldest first."""
        return self.finished_writes(self.fact_table)[::-1]

    def quarantined(self) -> DataFrame:
        """Return the rejected records of all committed loads."""
        return self._finished(self.quarantine_table)

    def history(self, aggregate: str) -> Table:
        """Return an aggregate's history table, which stores one snapshot per run."""
        return Table(self.spark, f"{self.root}/{aggregate}_history")

    def append(
        self, table: Table, df: DataFrame, name: str | None = None
    ) -> WriteResult:
        """Append to a table and record the completed write in the audit log."""
        result = table.append(df, name)
        if table.on_append is None:
            self.audit(result)
        return result

    def audit(self, *results: WriteResult) -> None:
        """Assign sequence numbers to writes in completion order, and log the non-empty ones."""
        with self._auditing:
            # Each audit log write is named after its last sequence number, which avoids a scan here.
            first_no = (
                max([self._last_write_no, *map(int, self.audit_log.writes())]) + 1
            )
            ordered = sorted(results, key=lambda result: result.written_at)
            self._last_write_no = first_no + len(ordered) - 1
            if rows := [
                (write_no, *result)
                for write_no, result in enumerate(ordered, first_no)
                if result.rows
            ]:
                audit_df = create_dataframe(
                    self.spark, rows, schemas.AUDIT_SCHEMA
                ).coalesce(1)
                self.audit_log.append(audit_df, str(self._last_write_no))

    def appended_tables(self) -> tuple[Table, ...]:
        """Return the tables that every load appends to."""
        return self.fact_table, self.quarantine_table, self.ledger, self.audit_log

    def tidy(self) -> None:
        """Compact accumulated loads (:meth:`Table.tidy`) to keep reads fast."""
        for table in self.appended_tables():
            table.tidy(self.finished_writes(table))

    def tables(self) -> dict[str, Table]:
        """Return the tables that have at least one write, keyed by name."""
        other_tables = (self.nodes, self.jobs, self.rejected_attributes)
        declared = {
            table.name: table for table in (*self.appended_tables(), *other_tables)
        }
        discovered = (
            declared.get(name) or Table(self.spark, f"{self.root}/{name}")
            for name in Folder(self.spark, self.root).entries()
            if name in declared or name.endswith("_history")
        )
        return {table.name: table for table in discovered if table.writes()}

    def stats(self) -> DataFrame:
        """Return :func:`table_stats` for the committed data in each table."""
        contents = {
            name: (table.path, self._finished(table))
            for name, table in self.tables().items()
        }
        return table_stats(self.spark, contents)

    def superseded(self) -> list[str]:
        """List the folders of superseded writes and abandoned loads, for a retention job to remove.

        A load missing from the ledger is considered abandoned only once a later write exists,
        since the latest load may still be in progress.
        """
        committed_loads = self.ledger.writes()
        folders = []
        for table in self.tables().values():
            writes = list(table.writes().items())
            committed_paths = {
                path for name, path in writes if _is_committed(name, committed_loads)
            }
            folders += [
                *table.superseded(),
                *{path for _, path in writes[1:]} - committed_paths,
            ]
        return sorted(folders)

    def finished_writes(self, table: Table) -> list[str]:
        """Return a table's write names, newest first, excluding uncommitted loads."""
        committed_loads = self.ledger.writes()
        return [name for name in table.writes() if _is_committed(name, committed_loads)]

    def _finished(self, table: Table) -> DataFrame:
        return table.read(set(self.finished_writes(table)))


def _is_committed(write_name: str, committed_loads: Container[str]) -> bool:
    return write_name in committed_loads or not write_name.startswith(LOAD_PREFIX)


def table_stats(
    spark: SparkSession, tables: Mapping[str, tuple[str, DataFrame]]
) -> DataFrame:
    """Return the row count, columns and location of tables given as ``name: (location, df)``."""
    stats = (
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("record_count"),
            lit(",".join(df.columns)).alias("column_names"),
            lit(location).alias("table_location"),
        )
        for name, (location, df) in tables.items()
    )
    return union_all([create_dataframe(spark, [], _TABLE_STATS_SCHEMA), *stats])
