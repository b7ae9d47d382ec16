"""Tests for parsing and validating raw records."""

from __future__ import annotations

from datetime import datetime

from gpumeter.config import Fleet
from gpumeter.operators.facts import to_facts
from gpumeter.operators.records import to_samples
from gpumeter.plans.validation import validate_records
from gpumeter.runtime import create_dataframe
from gpumeter.sources.dataset import TABLE_SCHEMAS
from gpumeter.sources.tables import Table
from tests.builders import collect_sorted

# Synthetic records; the last two are deliberately invalid.
VALID_ROW = ("a.csv", 1, " 1/5/2026 9:05 ", " 7", "0", "1.2e2", "6144.0", "adhoc-1 ")
INVALID_READINGS_ROW = ("a.csv", 2, "0", "7", "0", " 87% ", "512 MiB", "1")
BLANK_ROW = ("a.csv", 3, None, "", " ", None, "", " ")


def test_converts_record_to_fact_without_clamping(spark):
    records = create_dataframe(spark, [VALID_ROW], TABLE_SCHEMAS["raw_samples"])
    fact = to_facts(
        to_samples(records), Fleet(memory_total_gb=48, sample_seconds=30)
    ).first()
    assert fact.asDict() == {
        "file_name": "a.csv",
        "line_no": 1,
        "job_id": "adhoc-1",
        "node_id": "7",
        "gpu_id": "0",
        "ts": datetime(2026, 1, 5, 9, 5),
        "gpu_utilization_percent": 120.0,
        "memory_used_gb": 6.0,
        "memory_total_gb": 48.0,
        "duration_seconds": 30.0,
        "usage_category": "high",
        "memory_efficiency": 0.125,
        "gpu_efficiency_ratio": 1.2,
    }


def test_stores_valid_and_quarantines_invalid_records_exactly_once(spark, tmp_path):
    records = create_dataframe(
        spark,
        [VALID_ROW, INVALID_READINGS_ROW, BLANK_ROW],
        TABLE_SCHEMAS["raw_samples"],
    )
    valid = Table(spark, f"{tmp_path}/valid")
    quarantine = Table(spark, f"{tmp_path}/quarantine")
    for _ in range(2):
        write_results = validate_records(records, valid, quarantine, "batch")
    assert [result.rows for result in write_results] == [1, 2]
    assert collect_sorted(valid.read(), "line_no", "usage_percent", "memory_mb") == [
        (1, 120.0, 6144.0)
    ]
    assert collect_sorted(quarantine.read()) == [
        (*INVALID_READINGS_ROW, "usage_percent,memory_mb"),
        (*BLANK_ROW, "ts_text,node_id,gpu_id,usage_percent,memory_mb,job_id"),
    ]
