"""Data marts: wide tables that marketing and analysts query directly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, concat_ws, count, lit, when

from spinledger.functions.bits import collect_bitset, count_bitset_intersection, has_bit
from spinledger.functions.numbers import or_zero, sum_columns
from spinledger.jobs.running import start_job
from spinledger.plans.buyers import buyer_history, favourite_genre, months_before_latest
from spinledger.plans.catalogue import tracks
from spinledger.plans.sales import get_line_load, aggregate_per_invoice, track_sales
from spinledger.settings import INACTIVE_MONTHS
from spinledger.sources.outputs import Location
from spinledger.sources.store import Source, Store


def customer_profile_table(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    *,
    inactive_months: int = INACTIVE_MONTHS,
) -> DataFrame:
    """Write one targeting profile per customer: recency, frequency, spend and genre preference.

    The top genre is the one with the most units purchased, with ties broken by lowest id. Customers
    with no purchases are included and marked inactive.
    """
    input_tables = ["store_customer", "invoice", "invoice_line", "track"]
    store, output_folder = start_job(spark, source, output, input_tables)
    is_active = col("last_purchase") > months_before_latest(store, inactive_months)
    profiles = (
        store["store_customer"]
        .join(buyer_history(store["invoice"]), "customer_id", "left")
        .join(_build_genre_preferences(store), "customer_id", "left")
        .select(
            "customer_id",
            "country",
            or_zero("n_invoices").alias("n_invoices"),
            or_zero("billed").cast("double").alias("billed"),
            "first_purchase",
            "last_purchase",
            or_zero("n_tracks").alias("n_tracks"),
            or_zero("n_genres").alias("n_genres"),
            "top_genre_id",
            when(is_active, False).otherwise(True).alias("inactive"),
        )
    )
    return output_folder.publish("customer_profile", profiles)


def _build_genre_preferences(store: Store) -> DataFrame:
    return (
        track_sales(store, ["customer_id"])
        .groupBy("customer_id", "genre_id")
        .agg(count("*").alias("n_tracks"), *sum_columns("units"))
        .groupBy("customer_id")
        .agg(
            *sum_columns("n_tracks"),
            count("genre_id").alias("n_genres"),
            favourite_genre("units").alias("top_genre_id"),
        )
    )


def basket_matrix(
    spark: SparkSession, source: Source, output: Location = None
) -> DataFrame:
    """Write the binary invoice-by-genre matrix for invoices with more than one genre.

    The table has a 0/1 indicator column ``genre_<id>`` for every genre. The returned DataFrame
    concatenates these columns into a single ``flags`` string, ordered by genre id.
    """
    store, output_folder = start_job(
        spark, source, output, ["invoice_line", "track", "genre"]
    )
    genre_ids = _get_pivot_genre_ids(spark, store)
    genre_cols = [f"genre_{genre_id}" for genre_id in genre_ids]
    genre_index = (
        array_position(lit(genre_ids).cast("array<long>"), col("genre_id")) - 1
    )
    indexed_tracks = tracks(store).withColumn("place", genre_index)
    lines = get_line_load(store).look_up(
        store["invoice_line"], indexed_tracks, "track_id"
    )
    matrix = (
        aggregate_per_invoice(
            lines, store, collect_bitset(col("place"), len(genre_cols)).alias("held")
        )
        .select(
            "invoice_id",
            count_bitset_intersection(["held"], len(genre_cols))
            .cast("long")
            .alias("n_genres"),
            *[
                has_bit("held", index).alias(name)
                for index, name in enumerate(genre_cols)
            ],
        )
        .filter(col("n_genres") > 1)
    )
    flags = concat_ws("", *genre_cols).alias("flags")
    return output_folder.publish("basket_matrix", matrix).select(
        "invoice_id", "n_genres", flags
    )


def _get_pivot_genre_ids(spark: SparkSession, store: Store) -> list[int]:
    """Collect the sorted genre ids to pivot on, enforcing ``spark.sql.pivotMaxValues``."""
    limit = int(spark.conf.get("spark.sql.pivotMaxValues"))
    rows = store["genre"].select("genre_id").orderBy("genre_id").take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"over {limit} genres; raise spark.sql.pivotMaxValues")
    return [row.genre_id for row in rows]
