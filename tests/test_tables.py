"""Tests for table storage, CSV exports, the audit log and scratch space."""

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from gpumeter.operators.filters import UsageFilter
from gpumeter.runtime import create_dataframe, utc_now
from gpumeter.schemas import DOUBLE, FACT_SCHEMA, LONG, TEXT, build_schema
from gpumeter.sources import tables
from gpumeter.sources.exports import CsvExport
from gpumeter.sources.scratch import materialize, create_scratch_folder
from gpumeter.sources.tables import KeyedTable, Table
from gpumeter.sources.warehouse import Warehouse
from tests.builders import time_at, facts, collect_sorted, sample

ID_LABEL_SCHEMA = build_schema(id=LONG, label=TEXT)


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_dataframe(spark, rows, ID_LABEL_SCHEMA)


@pytest.fixture
def failing(spark):
    """DataFrame that fails in one task, possibly after other tasks have written their files."""
    return spark.range(100).selectExpr(
        "id", "if(id = 99, raise_error('lost'), 'x') AS label"
    )


def test_append_keeps_duplicates_and_overwrites_write_with_same_name(
    spark, tmp_path, pairs
):
    table = Table(spark, f"{tmp_path}/odd [name]/pairs", ID_LABEL_SCHEMA)
    assert table.read().dtypes == pairs().dtypes and table.read().isEmpty()
    table.append(pairs((1, "a")))
    table.append(pairs((1, "a")))
    table.append(pairs((2, "old")), "load: 1/2")
    snapshot_df = table.read()
    table.append(pairs((2, "new")), "load: 1/2")
    assert collect_sorted(table.read()) == [(1, "a"), (1, "a"), (2, "new")]
    assert collect_sorted(snapshot_df) == [(1, "a"), (1, "a"), (2, "old")]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs, failing):
    table = Table(spark, str(tmp_path), ID_LABEL_SCHEMA)
    table.replace(pairs((1, "a")))
    with pytest.raises(PySparkException):
        table.replace(failing)
    assert collect_sorted(table.read()) == [(1, "a")]
    assert table.superseded() == []

    table.replace(table.read().union(pairs((2, "b"))))
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b")]
    assert table.superseded() == sorted(map(str, tmp_path.glob("write=*")))[:2]


def test_read_raises_on_folder_with_non_table_content(spark, tmp_path, pairs):
    pairs((1, "a")).write.parquet(f"{tmp_path}/plain")
    with pytest.raises(OSError, match="is not a table"):
        Table(spark, f"{tmp_path}/plain", ID_LABEL_SCHEMA).read()


def test_schema_evolution_matches_by_name_and_reads_missing_columns_as_null(
    spark, tmp_path, pairs
):
    evolved_schema = build_schema(ratio=DOUBLE, label=TEXT, id=LONG)
    inferred_table = Table(spark, str(tmp_path))
    inferred_table.append(pairs((1, "a")))
    inferred_table.append(create_dataframe(spark, [(0.5, "b", 2)], evolved_schema))
    for table in (inferred_table, Table(spark, str(tmp_path), evolved_schema)):
        assert collect_sorted(table.read(), "id", "label", "ratio") == [
            (1, "a", None),
            (2, "b", 0.5),
        ]


def test_keyed_table_keeps_latest_rows_across_compactions(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_FAN_IN", 3)
    table = KeyedTable(spark, str(tmp_path), ["id"], ID_LABEL_SCHEMA)
    table.upsert(
        pairs((1, "first"), (2, "one of two"), (2, "two of two"), (None, "first"))
    )
    for version in range(4):
        table.upsert(pairs((2, f"v{version}"), (None, f"v{version}")))
        assert len(set(table.writes().values())) <= 3
    assert table.insert_unseen(pairs((1, "ignored"), (3, "new"))).rows == 1
    assert collect_sorted(table.read()) == [
        (None, "v3"),
        (1, "first"),
        (2, "v3"),
        (3, "new"),
    ]
    assert collect_sorted(table.placed().filter("id = 2"), "label") == [
        ("v1",),
        ("v2",),
        ("v3",),
    ]


def test_date_filters_prune_fact_partitions(spark, tmp_path, capsys):
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.facts().columns == [*FACT_SCHEMA.names, "event_date"]
    warehouse.fact_table.append(
        facts(spark, [sample(), sample(ts=time_at(days=1)), sample(ts=None)])
    )
    filtered_df = UsageFilter(first_date=date(2026, 1, 6)).apply(warehouse.facts())
    assert collect_sorted(filtered_df, "job_id", "event_date") == [
        ("1", date(2026, 1, 6))
    ]
    filtered_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(event_date" in capsys.readouterr().out


def test_audit_logs_only_completed_non_empty_writes(spark, tmp_path, failing):
    warehouse = Warehouse(spark, str(tmp_path))
    started_at = utc_now()
    warehouse.append(warehouse.fact_table, facts(spark, [sample()] * 3))
    warehouse.append(warehouse.fact_table, facts(spark, []))
    with pytest.raises(PySparkException):
        warehouse.append(warehouse.nodes, failing.toDF("node_id", "node_name"))
    warehouse.append(warehouse.fact_table, facts(spark, [sample()]))
    reopened_warehouse = Warehouse(spark, str(tmp_path))
    reopened_warehouse.append(
        reopened_warehouse.fact_table, facts(spark, [sample()] * 2)
    )

    log = collect_sorted(warehouse.audit_log.read())
    assert [entry[:3] for entry in log] == [
        (1, "usage_fact", 3),
        (3, "usage_fact", 1),
        (4, "usage_fact", 2),
    ]
    assert started_at <= log[0][3] <= log[1][3] <= log[2][3] <= utc_now()
    assert collect_sorted(warehouse.stats(), "table_name", "record_count") == [
        ("usage_fact", 6),
        ("write_audit", 3),
    ]


def test_export_round_trips_special_characters_and_nulls(spark, tmp_path, pairs):
    labels = [
        " lead",
        "trail ",
        'a "b", c',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "#hash",
    ]
    labels += ["研究", "é", "null", '"', "", None]
    rows = list(enumerate(labels))
    export = CsvExport(spark, str(tmp_path), ID_LABEL_SCHEMA)
    export.export(pairs(*rows), ["id"])
    assert collect_sorted(export.read()) == rows


def test_export_is_sorted_across_files_and_replaces_previous_export(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    report_df = session.range(200).selectExpr("string(199 - id) AS job_id")
    export = CsvExport(session, str(tmp_path), report_df.schema)
    export.export(report_df.limit(3), ["job_id"])
    export.export(report_df, ["job_id"])
    assert export.export(report_df.limit(0), ["job_id"]) is None

    part_files = sorted(Path(export.location()).glob("*.csv"))
    ids = [
        row["job_id"]
        for part in part_files
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert len(part_files) > 1 and ids == [str(job) for job in range(200)]
    assert collect_sorted(export.read_numbered(), "record_no", "job_id") == list(
        enumerate(ids, 1)
    )


def test_scratch_space_uses_shared_checkpoint_dir(spark, pairs):
    materialized_df = materialize(pairs((1, "a")), "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in materialized_df.inputFiles()[0]
    assert collect_sorted(materialized_df) == [(1, "a")]


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")
