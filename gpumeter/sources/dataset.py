"""Reader for dataset folders, which store each metering table as ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, substring_index, when

from gpumeter.config import Tariff
from gpumeter.operators.facts import enrich, to_facts
from gpumeter.schemas import (
    LEDGER_SCHEMA,
    LONG,
    RECORD_FIELDS,
    SAMPLE_SCHEMA,
    TARIFF_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from gpumeter.sources.files import Folder, escape_glob

TABLE_SCHEMAS = {
    "gpu_samples": SAMPLE_SCHEMA,
    "monitored_samples": SAMPLE_SCHEMA,
    "raw_samples": build_schema(
        file_name=TEXT, line_no=LONG, **dict.fromkeys(RECORD_FIELDS, TEXT)
    ),
    "ingestion_log": LEDGER_SCHEMA,
    "nodes_dim": build_schema(node_id=LONG, node_name=TEXT, cluster_name=TEXT),
    "jobs_dim": build_schema(
        job_id=LONG, user_name=TEXT, job_type=TEXT, submission_time=TIME
    ),
    "job_submissions": build_schema(
        seq_no=LONG, job_id=LONG, user_name=TEXT, job_type=TEXT, submission_time=TIME
    ),
    "job_owners": build_schema(job_id=LONG, user_id=TEXT),
    "tariffs": TARIFF_SCHEMA,
}


class Dataset:
    """Reads the tables in a folder using the schemas in :data:`TABLE_SCHEMAS`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def location(self, table: str) -> str:
        """Return the path of a table's file or folder."""
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether the table exists in the dataset."""
        return Folder(self.spark, self.location(table)).exists()

    def read(self, table: str) -> DataFrame:
        """Read a table using its schema from :data:`TABLE_SCHEMAS`."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            escape_glob(self.location(table))
        )

    def read_with_row_ids(self, table: str) -> DataFrame:
        """Read a table and add a unique ``row_id`` that is stable if the dataset is moved."""
        suffix = substring_index("_metadata.file_path", f"/{table}.parquet/", -1)
        relative_path = when(suffix != col("_metadata.file_path"), suffix).otherwise("")
        return self.read(table).withColumn(
            "row_id", struct(relative_path, "_metadata.row_index")
        )

    def read_as_stored(self, table: str) -> DataFrame:
        """Read any table in the dataset, inferring the schema from its Parquet files."""
        return self.spark.read.parquet(escape_glob(self.location(table)))

    def samples(self) -> DataFrame:
        """Return the loaded samples, typed but not validated."""
        return self.read("gpu_samples")

    def facts(self) -> DataFrame:
        """Return the samples as facts in reporting units."""
        return to_facts(self.samples())

    def enriched(self) -> DataFrame:
        """Return the facts enriched with workload type and calendar columns."""
        return enrich(self.facts())

    def tariffs(self) -> dict[str, Tariff]:
        """Return tariffs by name. Safe to collect: this config does not grow with the fleet."""
        return {name: Tariff(*rates) for name, *rates in self.read("tariffs").collect()}
