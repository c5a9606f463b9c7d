"""Read and write web archives (WARC, ISO 28500).

Each record is a row with ``header`` (the raw named fields, with CRLF line endings) and ``block``
(the content). Files are streamed record by record, so memory use does not depend on file size.
"""

import io
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, get, lit, regexp_extract_all

from spinledger.llm import shards
from spinledger.llm.batches import CHUNK_BYTES
from spinledger.sources import files

RECORD_SCHEMA = "header string, block binary"

Record = tuple[str, bytes]

_VERSION_PATTERN = re.compile(rb"WARC/\d\.\d+\r?\n")
_CONTENT_LENGTH_PATTERN = re.compile(
    r"^content-length:[ \t]*(\d{1,18})[ \t]*\r?\n", re.IGNORECASE | re.MULTILINE
)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_BUFFER_BYTES = 1 << 20


def header_field(header: Column | str, name: str) -> Column:
    """Return the first value of a header field, matched case-insensitively, or null if absent."""
    return get(
        regexp_extract_all(header, lit(rf"(?imd)^\Q{name}\E:[ \t]*([^\r\n]*)")), 0
    )


def write_warc(
    records: DataFrame,
    folder: str,
    file_bytes: int = 1 << 30,
    compression_level: int = 1,
) -> DataFrame:
    """Write ``.warc.gz`` files into a new ``folder``, and return ``file, n_records, n_bytes``.

    Each record is a separate gzip member, as archive indexes require. ``Content-Length`` is set
    from the block. Null headers and blocks are written as empty, duplicate rows are preserved,
    other columns are ignored, and empty input produces no files.
    """
    folder = shards.prepare_output_folder(records.sparkSession, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            zlib.compress(serialise_record(record), compression_level, _GZIP_WBITS)
            for record in batches_to_records(batches)
        )
        for file_index, first_member in zip(count(), members):
            entry = {
                "file": shards.attempt_file_name(file_index, ".warc.gz"),
                "n_records": 0,
                "n_bytes": 0,
            }
            with shards.create(folder, entry["file"]) as sink:
                for member in chain([first_member], members):
                    entry["n_bytes"] += sink.write(member)
                    entry["n_records"] += 1
                    if entry["n_bytes"] >= file_bytes:
                        break
            yield pa.RecordBatch.from_pylist([entry])

    schema = "file string, n_records long, n_bytes long"
    return shards.commit_manifest(
        records.select("header", "block").mapInArrow(write_partition, schema), folder
    )


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read records from a file, glob pattern or folder of plain or gzip-compressed archives.

    In a folder written by ``write_warc``, only committed files are read. Bytes between records are
    skipped, and a truncated block is returned with the bytes available. A corrupt gzip stream
    raises an error that includes the file path.
    """
    if shards.has_manifest(spark, location):
        folder = lit(files.join_path(files.qualify_path(spark, location), ""))
        paths = shards.read_manifest(spark, location).select(
            concat(folder, "file").alias("path")
        )
    else:
        paths = spark.read.format("binaryFile").load(location).select("path")

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_paths = (path for batch in batches for path in batch["path"].to_pylist())
        return records_to_batches(chain.from_iterable(map(_read_file, file_paths)))

    return shards.distribute_files(paths).mapInArrow(read_partition, RECORD_SCHEMA)


def serialise_record(record: Record) -> bytes:
    """Serialise a record to uncompressed WARC bytes."""
    header, block = record
    fields = _CONTENT_LENGTH_PATTERN.sub("", f"{header.strip()}\r\n").lstrip()
    full_header = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([full_header.encode(), block, b"\r\n\r\n"])


def parse(stream: BinaryIO) -> Iterator[Record]:
    """Parse records from an uncompressed WARC stream."""
    while line := stream.readline(_BUFFER_BYTES):
        if not _VERSION_PATTERN.fullmatch(line):
            continue
        lines = []
        while (line := stream.readline()).strip():
            lines.append(line)
        header = b"".join(lines).decode("utf-8", "replace")
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        parts = []
        remaining = int(length_match[1]) if length_match else 0
        while remaining and (part := stream.read(min(remaining, _BUFFER_BYTES))):
            parts.append(part)
            remaining -= len(part)
        yield header, b"".join(parts)


def batches_to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Convert Arrow batches to records, replacing nulls with empty values."""
    for batch in batches:
        for header, block in zip(batch["header"], batch["block"]):
            yield header.as_py() or "", block.as_py() or b""


def records_to_batches(records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches of bounded size."""
    headers, blocks, n_bytes = [], [], 0
    for header, block in records:
        headers.append(header)
        blocks.append(block)
        n_bytes += len(header) + len(block)
        if n_bytes >= CHUNK_BYTES:
            yield pa.record_batch({"header": headers, "block": blocks})
            headers, blocks, n_bytes = [], [], 0
    if headers:
        yield pa.record_batch({"header": headers, "block": blocks})


def _read_file(path: str) -> Iterator[Record]:
    with shards.open_file(path) as file:
        is_compressed = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        file.seek(0)
        stream = pa.CompressedInputStream(file, "gzip") if is_compressed else file
        try:
            yield from parse(io.BufferedReader(stream, _BUFFER_BYTES))
        except OSError as error:
            raise OSError(f"cannot read {path}: {error}") from error
