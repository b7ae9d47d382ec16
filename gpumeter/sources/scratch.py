"""Scratch space on shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gpumeter.sources.files import Folder, escape_glob


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gpumeter-"))
    return sc.getCheckpointDir()


def _new_path(spark: SparkSession, purpose: str) -> str:
    return f"{_get_scratch_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def _write_and_read_back(
    folder: str, frame: DataFrame, spark: SparkSession
) -> DataFrame:
    frame.write.parquet(f"{folder}/rows")
    return spark.read.schema(frame.schema).parquet(escape_glob(f"{folder}/rows"))


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts as long as the application.

    Only a local session may leave that setting unset, and then gets a temporary folder.
    """
    path = _new_path(spark, purpose)
    Folder(spark, path).create_temporary()
    return path


def materialize(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    Like a checkpoint, this truncates the lineage. The Parquet copy also provides size statistics
    for join planning and allows column pruning downstream.
    """
    return _write_and_read_back(
        create_scratch_folder(frame.sparkSession, purpose), frame, frame.sparkSession
    )


@contextmanager
def materialized(
    spark: SparkSession, frame: DataFrame, purpose: str
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the copy on exit, as long-running jobs require.

    The copy is read with the given session, so a micro-batch does not inherit its stream's settings.
    """
    path = _new_path(spark, purpose)
    cleanup = Folder(spark, path).create_temporary()
    try:
        yield _write_and_read_back(path, frame, spark)
    finally:
        cleanup()
