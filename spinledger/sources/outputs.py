"""Write job results to an output folder."""

import logging
import os
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from spinledger.sources import files
from spinledger.sources.scratch import new_scratch_path
from spinledger.sources.store import FILE_FORMATS, FolderStore, Store

Location = str | os.PathLike | None

_CLAIM_MARKERS_DIR = "_claimed"

_log = logging.getLogger(__name__)


class OutputFolder:
    """A folder of named results. If no location is given, it is deleted when the application exits.

    Each name is claimed with a marker file before its first write, so a job overwrites only its own
    results, never pre-existing data or its source tables.
    """

    def __init__(self, spark: SparkSession, location: Location, store: Store):
        self._spark = spark
        self.location = (
            new_scratch_path(spark, "output")
            if location is None
            else os.fspath(location)
        )
        if isinstance(store, FolderStore) and self._is_at(store.folder):
            raise ValueError(
                f"output and source must be different folders: {self.location}"
            )

    def claim(self, name: str) -> str:
        """Reserve ``name`` for this library's results and return its path."""
        path = files.join_path(self.location, name)
        claim_marker = files.join_path(self.location, f"{_CLAIM_MARKERS_DIR}/{name}")
        if not files.exists(self._spark, claim_marker):
            if files.exists(self._spark, path):
                raise FileExistsError(
                    f"{path} holds data that spinledger did not write"
                )
            files.touch(self._spark, claim_marker)
        return path

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write ``df``, overwriting any previous or partial result, and read it back."""
        path = self.claim(name)
        options = FILE_FORMATS[file_format]
        df.write.options(**options).save(path, file_format, mode="overwrite")
        _log.info("wrote %s", path)
        return self._spark.read.load(path, file_format, df.schema, **options)

    def publish_once(
        self, name: str, build: Callable[[], DataFrame], run_id: str
    ) -> DataFrame:
        """Like ``publish``, but idempotent: reuse a result that ``run_id`` already completed."""
        path = self.claim(name)
        success_marker = files.join_path(path, f"_run-{quote(run_id, safe='')}")
        if files.exists(self._spark, success_marker):
            _log.info("kept %s, which run %s had completed", path, run_id)
            return self._spark.read.parquet(path)
        published_df = self.publish(name, build())
        files.touch(self._spark, success_marker)
        return published_df

    def _is_at(self, folder: str) -> bool:
        return files.qualify_path(self._spark, folder) == files.qualify_path(
            self._spark, self.location
        )
