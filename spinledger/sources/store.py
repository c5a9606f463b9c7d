"""Uniform access to the store's tables, backed by files, catalog tables or DataFrames."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collate, expr
from pyspark.sql.types import StringType, StructType

from spinledger.sources import files
from spinledger.sources.layouts import sample_file_per_schema
from spinledger.sources.schemas import (
    OPTIONAL_COLUMNS,
    SCHEMAS,
    SchemaError,
    find_schema_mismatches,
)

_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

# Read and write options that round-trip nulls, blank strings, line breaks and microseconds.
FILE_FORMATS: dict[str, dict[str, str]] = {
    "parquet": {},
    "orc": {},
    "json": {
        "mode": "FAILFAST",
        "ignoreNullFields": "false",
        "timestampNTZFormat": _TIMESTAMP_FORMAT,
    },
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": _TIMESTAMP_FORMAT,
    },
}


class Store:
    """A collection of lazily loaded tables, accessed by name as in ``store["invoice"]``."""

    def __init__(self, load: Callable[[str], DataFrame]):
        self._load = load
        self._tables: dict[str, DataFrame] = {}

    @staticmethod
    def from_frames(**tables: DataFrame) -> Store:
        """Create a store from DataFrames. Only the tables that a report reads are required."""
        return Store(tables.__getitem__)

    @staticmethod
    def from_catalog(
        spark: SparkSession, namespace: str, **name_overrides: str
    ) -> Store:
        """Create a store from catalog tables. ``store_customer="customer"`` overrides a name."""
        return Store(
            lambda name: spark.table(f"{namespace}.{name_overrides.get(name, name)}")
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._load(name)
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> Store:
        """Return a store with the given tables replaced, e.g. by filtered or cleaned versions."""
        return Store(lambda name: tables[name] if name in tables else self[name])

    def conformed(self) -> Store:
        """Return a store with its tables cast to the declared schemas.

        Use this for a database with different integer or timestamp types. Missing optional
        columns are filled with their defaults.
        """

        def load(name: str) -> DataFrame:
            df = self[name]
            defaults = {
                column: expr(default_expr)
                for column, default_expr in OPTIONAL_COLUMNS.get(name, {}).items()
                if column not in df.columns
            }
            cast_columns = [
                col(field.name).cast(field.dataType) for field in SCHEMAS.get(name, [])
            ]
            return (
                df.withColumns(defaults).select(*cast_columns) if cast_columns else df
            )

        return Store(load)

    def collated(self, collation: str = "UNICODE_CI_AI") -> Store:
        """Return a store with collated string columns, case- and accent-insensitive by default."""

        def load(name: str) -> DataFrame:
            df = self[name]
            string_columns = [
                field.name
                for field in df.schema
                if isinstance(field.dataType, StringType)
            ]
            return df.withColumns(
                {column: collate(column, collation) for column in string_columns}
            )

        return Store(load)

    def check(self, names: Iterable[str]) -> None:
        """Validate the tables, raising a ``SchemaError`` that lists missing or mistyped columns."""
        mismatches = [mismatch for name in names for mismatch in self._problems(name)]
        if mismatches:
            raise SchemaError("; ".join(mismatches))

    def _problems(self, name: str) -> list[str]:
        return find_schema_mismatches(name, self[name].schema)


class FolderStore(Store):
    """A store backed by ``<folder>/<table>.<format>`` paths, each a file or a directory of files.

    Tables are read with their declared schemas, so a column missing from the files reads as null.
    With ``strict``, each table is validated on first use. Validation covers the footer or header
    of every file; JSON has neither, so its columns are validated across the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike,
        file_format: str = "parquet",
        strict: bool = False,
    ):
        if file_format not in FILE_FORMATS:
            raise ValueError(f"file format must be one of {', '.join(FILE_FORMATS)}")
        super().__init__(self._read)
        self.folder = os.fspath(folder)
        self._spark = spark
        self._format = file_format
        self._strict = strict

    def reopened(self) -> FolderStore:
        """Return a new store for the same folder, picking up files added since the first read."""
        return FolderStore(self._spark, self.folder, self._format)

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the table as a file stream with its declared schema."""
        reader = self._spark.readStream.format(self._format).schema(SCHEMAS[name])
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, **FILE_FORMATS[self._format]
        )
        # By default Spark skips files modified over a week before the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        path = self._path(name)
        if files.is_file(self._spark, path):
            # The file stream source accepts a directory or a glob, but not a single file path.
            path = files.join_path(self.folder, f"{{{name}}}.{self._format}")
        return reader.load(path)

    def _path(self, name: str) -> str:
        return files.join_path(self.folder, f"{name}.{self._format}")

    def _read(self, name: str) -> DataFrame:
        """Read a table, inferring the schema if none is declared (e.g. for playlists)."""
        if self._strict and name in SCHEMAS:
            self.check([name])
        return self._load_files(self._path(name), SCHEMAS.get(name))

    def _load_files(
        self, path: str, schema: StructType | None, **options: str
    ) -> DataFrame:
        options |= FILE_FORMATS[self._format]
        return self._spark.read.load(path, self._format, schema, **options)

    def _problems(self, name: str) -> list[str]:
        table_path = self._path(name)
        file_paths = self._load_files(table_path, SCHEMAS[name]).inputFiles()
        if len(file_paths) < 2 or self._format == "json":
            return find_schema_mismatches(name, self._found_schema(name, table_path))
        return [
            f"{mismatch} in {path}"
            for path in sample_file_per_schema(self._spark, file_paths, self._format)
            for mismatch in find_schema_mismatches(
                name, self._found_schema(name, unquote(path), basePath=table_path)
            )
        ]

    def _found_schema(self, name: str, path: str, **options: str) -> StructType:
        try:
            inferred_schema = self._load_files(path, None, **options).schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            # The table's directory has no files yet.
            return SCHEMAS[name]
        if self._format in ("parquet", "orc"):
            return inferred_schema
        # Text formats store only column names; a value of the wrong type fails at read time.
        column_names = inferred_schema.names or SCHEMAS[name].names
        return StructType(
            [field for field in SCHEMAS[name] if field.name in column_names]
        )


Source = str | os.PathLike | Store


def open_store(spark: SparkSession, source: Source) -> Store:
    """Return ``source`` if it is already a store, else open it as a folder of Parquet tables."""
    return source if isinstance(source, Store) else FolderStore(spark, source)
