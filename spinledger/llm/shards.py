"""Helpers for writing files directly from tasks, in formats for which Spark has no writer.

Each task attempt writes to a unique file name and emits it as a row. Spark commits the rows of one
attempt per task to the folder's manifest, and readers open only the files listed there. Retried
and speculative tasks therefore cause no collisions or duplicates, and no data file is ever renamed.
"""

import re
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from spinledger.llm.workers import prepare_workers
from spinledger.session import shuffle_partitions
from spinledger.sources import files

_MANIFEST_DIR = "manifest"


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Check that ``folder`` is absent or empty and return it as a URI that tasks can write to."""
    if files.list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    prepare_workers(spark)
    return files.qualify_path(spark, folder)


def attempt_file_name(file_index: int, suffix: str) -> str:
    """Return a name for file ``file_index`` of the current task, unique to this attempt."""
    return f"part-{TaskContext.get().partitionId():06d}-{file_index:05d}-{uuid.uuid4().hex}{suffix}"


def create(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def discard(folder: str, name: str) -> None:
    """Delete a temporary file created by the current task."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.delete_file(f"{path}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, memory-mapping it if it is on a local file system."""
    filesystem, path = _resolve_filesystem(uri)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)


def commit_manifest(manifest: DataFrame, folder: str) -> DataFrame:
    """Write the manifest, which marks ``folder`` as complete, and return the committed rows."""
    path = files.join_path(folder, _MANIFEST_DIR)
    manifest.write.parquet(path)
    return manifest.sparkSession.read.schema(manifest.schema).parquet(path)


def has_manifest(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a manifest."""
    return files.exists(spark, files.join_path(folder, _MANIFEST_DIR))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the committed manifest of ``folder``."""
    return spark.read.parquet(files.join_path(folder, _MANIFEST_DIR))


def distribute_files(listing: DataFrame) -> DataFrame:
    """Repartition a file listing so its files are read in parallel, however small the listing."""
    prepare_workers(listing.sparkSession)
    return listing.repartition(shuffle_partitions(listing.sparkSession))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    # Hadoop uses the s3a scheme for S3, whereas pyarrow expects s3.
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))
