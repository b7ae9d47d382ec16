"""Distribute this package to executors for operators that import it in Python workers."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from gpumeter.sources.files import Folder
from gpumeter.sources.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parent.parent

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers, once per application.

    The archive is written to shared scratch storage so that replacement executors can also fetch
    it. This is a no-op if the package was submitted as an archive, as executors already have it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        folder = Folder(spark, create_scratch_folder(spark, "package"))
        sc.addPyFile(folder.create_file(f"{uuid.uuid4().hex}.zip", buffer.getvalue()))
        _shipped_app_ids.add(sc.applicationId)
