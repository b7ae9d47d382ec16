"""Replace the placeholder node and job attributes created during ingestion with actual values."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gpumeter.operators.dimensions import (
    latest_submissions,
    deduplicate_jobs,
    deduplicate_nodes,
)
from gpumeter.operators.facts import all_not_null, filter_not_null
from gpumeter.operators.keyed import label_changes
from gpumeter.runtime import create_dataframe, run_concurrently, union_all
from gpumeter.schemas import JOB_SCHEMA, NODE_SCHEMA, SUBMISSION_SCHEMA
from gpumeter.sources.scratch import materialize
from gpumeter.sources.tables import KeyedTable
from gpumeter.sources.warehouse import Warehouse


def merge_attributes(
    warehouse: Warehouse,
    nodes: DataFrame | None = None,
    jobs: DataFrame | None = None,
    submissions: DataFrame | None = None,
) -> DataFrame:
    """Upsert source records into the node and job dimensions, replacing matched rows in full.

    IDs are compared as strings. Only new or changed rows are written, so the merge is idempotent.
    Ingestion is insert-only and therefore never restores a placeholder. Records with a missing
    field are rejected; ``warehouse.rejected_attributes`` holds those from the latest merge. Facts
    are not modified.

    Args:
        warehouse: Warehouse containing the dimension tables.
        nodes: Node records, which may contain duplicates.
        jobs: Job records. The earliest record per job is used.
        submissions: Corrections to job records. The latest per job by ``seq_no`` is used.

    Returns:
        Every member of both dimensions with its attributes, its ``samples`` count, and its
        ``outcome``: ``replaced``, ``inserted``, or ``placeholder`` if it had no source record.
    """
    nodes, jobs, submissions = (
        _cast_to_schema(warehouse, records, schema)
        for records, schema in (
            (nodes, NODE_SCHEMA),
            (jobs, JOB_SCHEMA),
            (submissions, SUBMISSION_SCHEMA),
        )
    )
    corrected_jobs = latest_submissions(submissions)
    uncorrected_jobs = deduplicate_jobs(filter_not_null(jobs, *JOB_SCHEMA.names)).join(
        corrected_jobs, "job_id", "left_anti"
    )
    rejected_records = union_all(
        [
            _find_incomplete_records("node", nodes),
            _find_incomplete_records("job", jobs),
            _find_incomplete_records("job", submissions),
        ]
    )
    *dimension_dfs, _ = run_concurrently(
        warehouse.spark,
        [
            partial(
                _upsert_dimension,
                "node",
                warehouse.nodes,
                deduplicate_nodes(filter_not_null(nodes, *NODE_SCHEMA.names)),
            ),
            partial(
                _upsert_dimension,
                "job",
                warehouse.jobs,
                uncorrected_jobs.unionByName(corrected_jobs),
            ),
            partial(warehouse.rejected_attributes.replace, rejected_records),
        ],
    )
    sample_counts = (
        warehouse.facts()
        .select(col("node_id").alias("node"), col("job_id").alias("job"))
        .unpivot([], None, "dimension", "member_id")
        .groupBy("dimension", "member_id")
        .count()
    )
    return (
        union_all(dimension_dfs)
        .join(sample_counts, ["dimension", "member_id"], "left")
        .select(
            "dimension",
            "member_id",
            *NODE_SCHEMA.names[1:],
            *JOB_SCHEMA.names[1:],
            "outcome",
            zeroifnull("count").alias("samples"),
        )
    )


def _cast_to_schema(
    warehouse: Warehouse, records: DataFrame | None, schema: StructType
) -> DataFrame:
    if records is None:
        return create_dataframe(warehouse.spark, [], schema)
    return records.select(*(col(field.name).cast(field.dataType) for field in schema))


def _find_incomplete_records(dimension: str, records: DataFrame) -> DataFrame:
    required_cols = [name for name in records.columns if name != "seq_no"]
    return records.filter(~all_not_null(*required_cols)).select(
        lit(dimension).alias("dimension"),
        to_json(struct("*")).alias("record"),
        concat_ws(",", *(when(isnull(name), name) for name in required_cols)).alias(
            "reasons"
        ),
    )


def _upsert_dimension(
    dimension: str, table: KeyedTable, records: DataFrame
) -> DataFrame:
    (key,) = table.keys
    labeled_rows = materialize(
        label_changes(table.read(), records, [key]), "attribute-changes"
    )
    changed_rows = labeled_rows.filter(col("outcome") != "unchanged")
    if not changed_rows.isEmpty():
        table.upsert(changed_rows)
    outcome = when(col("outcome") == "inserted", "inserted").otherwise("replaced")
    return (
        table.read()
        .join(labeled_rows.select(key, outcome.alias("outcome")), key, "left")
        .fillna("placeholder", "outcome")
        .withColumn("dimension", lit(dimension))
        .withColumnRenamed(key, "member_id")
    )
