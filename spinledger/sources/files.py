"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

from pyspark.sql import SparkSession


def join_path(folder: str, name: str) -> str:
    """Return the path of ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing file."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.exists(path) and filesystem.getFileStatus(path).isFile()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI, so that equivalent paths compare equal."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.makeQualified(path).toString()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly inside ``folder``, or an empty list if it does not exist."""
    filesystem, path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(path)]


def get_total_size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files at or under ``location``."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    filesystem.createNewFile(path)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write ``content`` to a new small file, failing if the file already exists."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    stream = filesystem.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def create_temp_folder(spark: SparkSession, location: str) -> None:
    """Create a new folder that is deleted when the application exits."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    if filesystem.exists(path):
        raise FileExistsError(location)
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)


def delete_owned_folder(spark: SparkSession, location: str) -> None:
    """Recursively delete a folder. Use only on folders that this application created and named."""
    filesystem, path = _get_filesystem_and_path(spark, location)
    filesystem.delete(path, True)


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
