"""Parsing, validation and profiling of raw text records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    nullif,
    split,
    struct,
    trim,
    when,
)

from gpumeter.functions.ids import is_real_job
from gpumeter.functions.numeric import exact_mean, parse_number
from gpumeter.functions.timestamps import parse_time, detect_time_format
from gpumeter.schemas import RECORD_FIELDS


def _provenance_columns(records: DataFrame) -> list[str]:
    """Return the source metadata columns, such as the file name and line number."""
    return [name for name in records.columns if name not in RECORD_FIELDS]


def _trim_fields(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {name: nullif(trim(name), lit("")) for name in RECORD_FIELDS}
    )


def to_samples(records: DataFrame) -> DataFrame:
    """Parse raw records into typed samples. Fields that fail to parse become null.

    IDs remain strings because schedulers also assign non-numeric IDs. No rows are dropped,
    and columns other than the six record fields are passed through.
    """
    return _trim_fields(records).select(
        *_provenance_columns(records),
        "job_id",
        "node_id",
        "gpu_id",
        parse_time(col("ts_text")).alias("ts"),
        parse_number(col("usage_percent")).alias("usage_percent"),
        parse_number(col("memory_mb")).alias("memory_mb"),
    )


def parse_times(records: DataFrame) -> DataFrame:
    """Parse each record's timestamp to UTC (``ts``) and detect its source format (``time_form``)."""
    ts_text = col("ts_text")
    parsed = _trim_fields(records).withColumn("ts", parse_time(ts_text))
    return parsed.select(
        *_provenance_columns(records),
        "ts",
        detect_time_format(ts_text, col("ts")).alias("time_form"),
    )


def check_required_fields(records: DataFrame) -> DataFrame:
    """Parse the records and list any missing or malformed required fields in ``reasons``.

    Split the result with :func:`select_accepted` and :func:`rejected`, persisting it first if both
    are needed. Only invalid records retain their raw text, which keeps the result small.
    """
    samples = to_samples(records.withColumn("original", struct(*RECORD_FIELDS)))
    failures = [
        when(isnull("ts" if field == "ts_text" else field), field)
        for field in RECORD_FIELDS
    ]
    validated = samples.withColumn("reasons", concat_ws(",", *failures))
    return validated.withColumn("original", when(col("reasons") != "", col("original")))


def select_accepted(validated: DataFrame) -> DataFrame:
    """Return the records that passed :func:`check_required_fields`, as samples without nulls."""
    return validated.filter(col("reasons") == "").drop("reasons", "original")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the raw text and ``reasons`` of the records that failed :func:`check_required_fields`."""
    metadata_cols = [
        name
        for name in _provenance_columns(validated)
        if name not in ("ts", "reasons", "original")
    ]
    return validated.filter(col("reasons") != "").select(
        *metadata_cols, "original.*", "reasons"
    )


def summarize_rejections(quarantine: DataFrame) -> DataFrame:
    """Count :func:`rejected` records, affected files, and missing and malformed values per field.

    A field that is mostly ``missing`` suggests a collector with a different header, and one that
    is mostly ``malformed`` suggests a different format.
    """
    raw_values = create_map(
        *(part for name in RECORD_FIELDS for part in (lit(name), name))
    )
    is_malformed = trim(raw_values[col("field")]) != ""
    return (
        quarantine.withColumn("field", explode(split("reasons", ",")))
        .groupBy("field")
        .agg(
            count("*").alias("records"),
            count_distinct("file_name").alias("files"),
            count_if(is_malformed).alias("malformed"),
        )
        .withColumn("missing", col("records") - col("malformed"))
    )


def profile_files(records: DataFrame) -> DataFrame:
    """Compute record count, mean utilization, distinct real jobs and time range per file.

    A record with an invalid field still contributes its other fields to the statistics.
    """
    job_id = col("job_id")
    return (
        to_samples(records)
        .groupBy("file_name")
        .agg(
            count("*").alias("records"),
            exact_mean(col("usage_percent")).alias("avg_utilization"),
            count_distinct(when(is_real_job(job_id), job_id)).alias("active_jobs"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
