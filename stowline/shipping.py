"""Distribute this package to the executors for jobs that use Python workers."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from stowline.sources.scratch import get_application_folder

_ARCHIVE_NAME = "stowline.zip"
_supplied_applications: set[str] = set()
# Jobs run concurrently, and Spark rejects a second file with the same name.
_ship_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable in Python workers without installing it on every node."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        # A package imported from an archive was already distributed by spark-submit's --py-files.
        if context.applicationId in _supplied_applications or not package_dir.is_dir():
            return
        folder = get_application_folder(spark)
        folder.publish(_ARCHIVE_NAME, _zip_package(package_dir))
        context.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")
        _supplied_applications.add(context.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    return buffer.getvalue()
