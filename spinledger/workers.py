"""Distribute this package to the executors' Python workers, so it need not be installed there."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from spinledger.sources import files
from spinledger.sources.scratch import new_scratch_path

_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library source to all current and future executors, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        archive_path = files.qualify_path(
            spark, f"{new_scratch_path(spark, 'source')}.zip"
        )
        files.write_bytes(spark, archive_path, _zip_library_source())
        sc.addPyFile(archive_path)
        _shipped_app_ids.add(sc.applicationId)


def _zip_library_source() -> bytes:
    package_dir = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()
