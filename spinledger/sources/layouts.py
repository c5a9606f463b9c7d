"""Detect schema differences between a table's files by reading only their footers or headers."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs, orc, parquet
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

_FILES_PER_TASK = 500
_HEADER_BYTES = 1 << 16


def sample_file_per_schema(
    spark: SparkSession, paths: Sequence[str], file_format: str
) -> list[str]:
    """Return one path per distinct schema among the given Parquet, ORC or CSV files.

    Every file is inspected on the executors. A file that PyArrow cannot open is treated as having
    a unique schema, so it is always returned.
    """

    def read_schema_fingerprint(uri: str) -> str:
        try:
            filesystem, path = fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            if file_format == "csv":
                with filesystem.open_input_stream(path) as stream:
                    return stream.read(_HEADER_BYTES).partition(b"\n")[0].hex()
            with filesystem.open_input_file(path) as file:
                if file_format == "orc":
                    return (
                        orc.ORCFile(file)
                        .schema.remove_metadata()
                        .serialize()
                        .hex()
                        .decode()
                    )
                return (
                    parquet.read_schema(file)
                    .remove_metadata()
                    .serialize()
                    .hex()
                    .decode()
                )
        except (OSError, pa.ArrowException):
            return uri

    def add_fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                read_schema_fingerprint(path) for path in batch["path"].to_pylist()
            ]
            yield batch.append_column("layout", pa.array(fingerprints, pa.string()))

    paths_df = spark.createDataFrame(pa.table({"path": paths}))
    fingerprints_df = paths_df.repartition(
        len(paths) // _FILES_PER_TASK + 1
    ).mapInArrow(add_fingerprints, "path string, layout string")
    # Skip empty CSV files, which have no header and no rows.
    samples_df = (
        fingerprints_df.filter(col("layout") != "").groupBy("layout").agg(F.min("path"))
    )
    return sorted(path for _, path in samples_df.collect())
