"""Maintain the node and job dimension tables.

Each function returns the full updated dimension with an ``outcome`` per row: ``inserted``,
``updated`` or ``unchanged``. All are idempotent: a rerun leaves every row ``unchanged``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from gpumeter.operators import dimensions
from gpumeter.operators.keyed import label_changes
from gpumeter.sources.tables import KeyedTable


def _insert_new_keys(table: KeyedTable, df: DataFrame) -> DataFrame:
    before = table.read()
    table.insert_unseen(df)
    return label_changes(before, table.read(), table.keys)


def refresh_nodes(nodes: KeyedTable, samples: DataFrame) -> DataFrame:
    """Insert new nodes found in ``samples``, with default attributes."""
    return _insert_new_keys(nodes, dimensions.build_default_nodes(samples))


def refresh_jobs(jobs: KeyedTable, samples: DataFrame, as_of: datetime) -> DataFrame:
    """Insert new jobs found in ``samples``, using ``as_of`` as the submission time."""
    return _insert_new_keys(jobs, dimensions.build_default_jobs(samples, as_of))


def register_jobs(jobs: KeyedTable, submissions: DataFrame) -> DataFrame:
    """Insert the first complete submission of each new job. Existing rows are never updated."""
    return _insert_new_keys(jobs, dimensions.first_submissions(submissions))


def upsert_jobs(jobs: KeyedTable, submissions: DataFrame) -> DataFrame:
    """Upsert the latest complete submission of each job."""
    before = jobs.read()
    jobs.upsert(dimensions.latest_submissions(submissions))
    return label_changes(before, jobs.read(), jobs.keys)
