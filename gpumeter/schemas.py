"""Schema definitions, from raw records to warehouse tables.

Telemetry passes through three stages during ingestion:

* a *record* is one CSV line split into string fields;
* a *sample* is a typed record, still in the collector's units;
* a *fact* is a sample in reporting units, with its duration and derived ratios.

All timestamps are ``timestamp_ntz`` values in UTC, so no result depends on the session time zone.
"""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from gpumeter.config import Tariff

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()

# The two measurement columns of the fact table.
UTILIZATION = "gpu_utilization_percent"
MEMORY = "memory_used_gb"

# Composite key of a physical GPU: ``gpu_id`` identifies a slot within a node.
DEVICE_KEY = ("node_id", "gpu_id")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Maps each record field to its CSV header name.
RECORD_HEADERS = {
    "ts_text": "timestamp",
    "node_id": "node_id",
    "gpu_id": "gpu_id",
    "usage_percent": "usage_percent",
    "memory_mb": "memory_mb",
    "job_id": "job_id",
}
RECORD_FIELDS = tuple(RECORD_HEADERS)

QUARANTINE_SCHEMA = build_schema(
    file_name=TEXT, **dict.fromkeys(RECORD_FIELDS, TEXT), reasons=TEXT
)

SAMPLE_SCHEMA = build_schema(
    job_id=LONG,
    node_id=LONG,
    gpu_id=LONG,
    ts=TIME,
    usage_percent=DOUBLE,
    memory_mb=LONG,
    file_name=TEXT,
    loaded_at=TIME,
)

FACT_SCHEMA = build_schema(
    file_name=TEXT,
    job_id=TEXT,
    node_id=TEXT,
    gpu_id=TEXT,
    ts=TIME,
    gpu_utilization_percent=DOUBLE,
    memory_used_gb=DOUBLE,
    memory_total_gb=DOUBLE,
    duration_seconds=DOUBLE,
    usage_category=TEXT,
    memory_efficiency=DOUBLE,
    gpu_efficiency_ratio=DOUBLE,
)

NODE_SCHEMA = build_schema(node_id=TEXT, node_name=TEXT, cluster_name=TEXT)

JOB_SCHEMA = build_schema(
    job_id=TEXT, user_name=TEXT, job_type=TEXT, submission_time=TIME
)

# A job record with a sequence number giving its arrival order within the batch.
SUBMISSION_SCHEMA = StructType([StructField("seq_no", LONG), *JOB_SCHEMA])

REJECTED_ATTRIBUTES_SCHEMA = build_schema(dimension=TEXT, record=TEXT, reasons=TEXT)

LEDGER_SCHEMA = build_schema(file_name=TEXT, ingested_at=TIME, records_ingested=LONG)

AUDIT_SCHEMA = build_schema(
    write_no=IntegerType(), table_name=TEXT, records_appended=LONG, written_at=TIME
)

TARIFF_SCHEMA = build_schema(
    tariff_name=TEXT, **{rate.name: DOUBLE for rate in fields(Tariff)}
)
