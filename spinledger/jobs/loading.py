"""Publish the source tables, either unchanged or with null strings filled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spinledger.jobs.running import run_concurrently, start_job
from spinledger.operators.profiling import summarise_table
from spinledger.operators.stacking import union_by_name
from spinledger.sources.outputs import Location
from spinledger.sources.schemas import DATABASE_TABLES, get_id_column
from spinledger.sources.store import Source

# String columns whose nulls are replaced with a default, by table.
FILLED_COLUMNS = {
    "store_customer": ("company", "city", "state", "country", "fax"),
    "track": ("composer",),
}


def store_tables_load(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    *,
    tables: Sequence[str] = DATABASE_TABLES,
    file_format: str = "parquet",
) -> DataFrame:
    """Validate the store's tables against their schemas and publish an unchanged copy of each.

    ``output`` can then be used as the source for any report. Returns the row, distinct id and null
    counts of each published table.
    """
    store, output_folder = start_job(spark, source, output, tables)

    def publish_table(table: str) -> DataFrame:
        published = output_folder.publish(
            f"{table}.{file_format}", store[table], file_format
        )
        summary = summarise_table(published, get_id_column(table))
        return summary.select(lit(table).alias("table_name"), "*")

    return union_by_name(run_concurrently(spark, publish_table, tables))


def fill_missing_values(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    *,
    default: str = "Unknown",
) -> DataFrame:
    """Write the customer and track tables with null strings replaced by ``default``.

    Blank strings and null ids are left unchanged. Returns the cleaned customer table.
    """
    store, output_folder = start_job(spark, source, output, FILLED_COLUMNS)

    def fill_and_publish(table: str) -> DataFrame:
        filled = store[table].fillna(default, FILLED_COLUMNS[table])
        return output_folder.publish(f"{table}.parquet", filled)

    customers, _ = run_concurrently(spark, fill_and_publish, FILLED_COLUMNS)
    return customers
