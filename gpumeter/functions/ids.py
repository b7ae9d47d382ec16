"""Helpers for job, node and GPU ids, which may be stored as numbers or strings."""

from __future__ import annotations

from pyspark.sql import Column

# Sentinel job id that collectors write for a GPU with no assigned job.
NO_JOB_ID = "0"


def is_real_job(job_id: Column) -> Column:
    """Return whether the job id is neither null nor :data:`NO_JOB_ID`."""
    return job_id.isNotNull() & (job_id != NO_JOB_ID)


def id_sort_keys(id_column: Column) -> list[Column]:
    """Return sort keys that order ids numerically, even as strings, with non-numeric ids last."""
    return [id_column.try_cast("long").asc_nulls_last(), id_column]
