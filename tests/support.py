"""Helpers for writing test stores to disk and comparing results with their reference SQL."""

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from spinledger.crosscheck import load_check_sql
from spinledger.sources.schemas import SCHEMAS

_PARSERS = {
    "timestamp_ntz": datetime.fromisoformat,
    "date": date.fromisoformat,
    "decimal": Decimal,
}
_SQL_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
_explain_lock = Lock()


def get_sample_tables_path(scale: str) -> str:
    """Return the directory of the sample tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the named table's declared schema.

    Timestamps, dates and decimals may be given as strings. Missing trailing columns are null.
    """
    fields = SCHEMAS[table_name].fields

    def parse_value(field, value):
        parser = _PARSERS.get(field.dataType.typeName())
        return parser(value) if parser and isinstance(value, str) else value

    records = [
        {f.name: parse_value(f, value) for f, value in zip(fields, row)} for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name]))


def write_store(store_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every table of a store as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        append_table_file(store_dir, table_name, tables.get(table_name, []))
    return str(store_dir)


def append_table_file(
    store_dir: Path | str, table_name: str, rows: Iterable[tuple]
) -> None:
    """Append the rows to a table as a new Parquet part file."""
    table_dir = Path(store_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def connect_duckdb(store_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the store's tables registered as views.

    Spilling to disk is disabled, so a query that exceeds the memory limit fails.
    """
    connection = duckdb.connect(config={"temp_directory": "", "memory_limit": "8GB"})
    for table_name in SCHEMAS:
        path = Path(store_dir) / f"{table_name}.parquet"
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).to_view(table_name)
    return connection


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the rows, using Arrow so that no Python workers are needed."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows in a deterministic order."""
    return sort_rows(df.collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, comparing floats last because they may differ slightly."""

    def sort_key(row: tuple):
        exact_key = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring row order and floating-point error."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _values_match(value, wanted) -> bool:
    if isinstance(value, float) and wanted is not None:
        return math.isclose(value, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return value == wanted


def assert_matches_sql(
    result_df: DataFrame, query: Callable, store_dir: Path | str
) -> None:
    """Assert that the result has the same columns, types and rows as the query's reference SQL."""
    connection = connect_duckdb(store_dir)
    expected = connection.sql(load_check_sql(query))
    sql_types = [str(data_type).lower() for data_type in expected.types]
    expected_dtypes = [
        (name, _SQL_TYPES.get(t, t)) for name, t in zip(expected.columns, sql_types)
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_same_rows(result_df.collect(), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's formatted physical plan."""
    with _explain_lock, redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
