"""Album schema evolution: add a release year column and backfill it from record label reports."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, struct, when

from spinledger.functions.text import parse_four_digit_year
from spinledger.jobs.running import start_job
from spinledger.sources import files
from spinledger.sources.outputs import Location
from spinledger.sources.scratch import new_scratch_path
from spinledger.sources.store import Source

RELEASE_YEAR_COLUMN = "ReleaseYear"


def album_release_year(
    spark: SparkSession, source: Source, output: Location = None
) -> DataFrame:
    """Save the albums as a table, add an integer ``ReleaseYear`` and backfill it from the reports.

    Invalid reports are written to ``rejected_release_reports`` with a rejection reason. Returns the
    updated album table.
    """
    store, output_folder = start_job(spark, source, output, ["album", "album_release"])
    output_path = output_folder.claim("album.parquet")
    table = f"album_{uuid.uuid5(uuid.NAMESPACE_URL, output_path).hex}"
    staging_path = new_scratch_path(spark, "album")
    store["album"].write.saveAsTable(
        table, "parquet", mode="overwrite", path=staging_path
    )
    add_column(spark, table, RELEASE_YEAR_COLUMN, "INT")
    output_folder.publish(
        "album.parquet", with_release_years(spark.table(table), store["album_release"])
    )
    _set_table_location(spark, table, output_path)
    output_folder.publish(
        "rejected_release_reports",
        get_rejected_reports(store["album_release"], spark.table(table)),
    )
    return spark.table(table).withColumnRenamed(RELEASE_YEAR_COLUMN, "release_year")


def add_column(spark: SparkSession, table: str, column: str, data_type: str) -> None:
    """Add a column to a catalog table if missing. Metadata-only: existing rows read it as null."""
    if column not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS (`{column}` {data_type})")


def merge_release_years(
    spark: SparkSession, table: str, reports: DataFrame, version: str
) -> None:
    """Merge the reported release years into an unpartitioned Parquet table in the catalog.

    The albums are written to the new directory ``version`` before the table location is updated.
    Existing files are not modified, so a failed write causes no data loss.
    """
    with_release_years(spark.table(table), reports).write.parquet(version)
    _set_table_location(spark, table, version)


def with_release_years(albums: DataFrame, reports: DataFrame) -> DataFrame:
    """Set each album's release year from its latest valid report, breaking ties by highest year.

    Albums without a valid report keep their current value. Reapplying the same reports is a no-op.
    """
    latest_years = (
        reports.withColumn("year", parse_four_digit_year("year_text"))
        .dropna(subset="year")
        .groupBy("album_id")
        .agg(F.max(struct("reported_at", "year"))["year"].alias("reported_year"))
    )
    merged = albums.join(latest_years, "album_id", "left")
    merged = merged.withColumn(
        RELEASE_YEAR_COLUMN, coalesce("reported_year", RELEASE_YEAR_COLUMN)
    )
    return merged.select(*albums.columns)


def get_rejected_reports(reports: DataFrame, albums: DataFrame) -> DataFrame:
    """Return reports with an unknown album or unparseable year, adding a ``reason`` column."""
    album_ids = albums.select("album_id", lit(True).alias("known"))
    reason = when(isnull("known"), "unknown_album").when(
        parse_four_digit_year("year_text").isNull(), "unreadable_year"
    )
    joined = reports.join(album_ids, "album_id", "left")
    return joined.select(*reports.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def _set_table_location(spark: SparkSession, table: str, location: str) -> None:
    escaped_path = (
        files.qualify_path(spark, location).replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{escaped_path}'")
