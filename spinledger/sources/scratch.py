"""Materialise intermediate tables in the shared folder set by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from spinledger.session import default_settings, is_local_master
from spinledger.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Without this, a completed query's shuffle files remain until the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maps each shared folder to the scratch subfolder that this process created in it.
_app_scratch_folders: dict[str, str] = {}
_lock = Lock()
# Paths of the tables materialised so far by the innermost active ``cleans_up`` call.
_working_tables: ContextVar[list[str]] = ContextVar("working_tables")


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it is computed only once.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, a written table has
    size statistics, which Spark uses to choose a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    _working_tables.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def cleans_up(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate ``compute`` to materialise its result and delete its intermediate tables.

    Shuffle files are removed as each of its queries completes. No DataFrame created by ``compute``
    other than its return value may be used after the call.
    """

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        intermediate_paths: list[str] = []
        token = _working_tables.set(intermediate_paths)
        try:
            with default_settings(SparkSession.active(), _SHUFFLE_CLEANUP_CONF):
                result = compute(*args, **kwargs)
        finally:
            _working_tables.reset(token)
        materialised_df = materialise(result)
        for path in intermediate_paths:
            files.delete_owned_folder(materialised_df.sparkSession, path)
        return materialised_df

    return wrapper


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors. It is deleted when the application exits."""
    shared_folder = _get_shared_folder(spark)
    with _lock:
        if shared_folder not in _app_scratch_folders:
            app_folder = files.join_path(
                shared_folder, f"spinledger-{uuid.uuid4().hex}"
            )
            files.create_temp_folder(spark, app_folder)
            _app_scratch_folders[shared_folder] = app_folder
    return files.join_path(
        _app_scratch_folders[shared_folder], f"{prefix}-{uuid.uuid4().hex}"
    )


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local_master(spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")
