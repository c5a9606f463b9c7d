"""Detect potential duplicate customer accounts by fuzzy name matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    struct,
    when,
)

from spinledger.functions.numbers import or_zero
from spinledger.operators.edit_distance import (
    edit_distance_join,
    normalise_text_columns,
)
from spinledger.operators.graphs import symmetrise_pairs
from spinledger.operators.ranking import top_per_group
from spinledger.operators.skew import attach
from spinledger.operators.tiles import PAIR_COLUMNS
from spinledger.sources.scratch import cleans_up, materialise
from spinledger.sources.store import Source, open_store

_NAME_COLUMNS = ("first_name", "last_name")
_SPELLING_KEYS = ("country", *_NAME_COLUMNS)
_COUNT_COLUMN_BY_DISTANCE = {1: "n_one_edit", 2: "n_two_edits"}


@cleans_up
def near_duplicate_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Find accounts with a same-country name match within edit distance 2, and the nearest match.

    Comparison ignores case, surrounding whitespace and Unicode form, but is accent-sensitive. The
    distance is the sum of the first-name and last-name distances, and matches are counted per
    distance. Ties for the nearest match are broken by same city, then by lowest id.

    Names are deduplicated before fuzzy matching, so a common name costs no more than a rare one
    and accounts with identical names are never compared pairwise.
    """
    accounts = open_store(spark, source)["store_customer"].select(
        "customer_id", *_SPELLING_KEYS, "city"
    )
    accounts = materialise(normalise_text_columns(accounts, [*_SPELLING_KEYS, "city"]))
    # Each spelling is keyed by its lowest customer id. Its city only matters if it has one account.
    spellings = materialise(
        accounts.groupBy(*_SPELLING_KEYS).agg(
            F.min("customer_id").alias("item"),
            count("*").alias("n"),
            F.min("city").alias("city"),
        )
    )
    members = attach(accounts, spellings.drop("city"), _SPELLING_KEYS).drop(
        *_SPELLING_KEYS
    )
    members = materialise(members)
    ids_by_spelling = _collect_lowest_two_ids(
        members.filter("n > 1"), ["item"], "anywhere"
    )
    ids_by_city = materialise(
        _collect_lowest_two_ids(members, ["item", "city"], "in_city")
    )

    matches = attach(members, _find_near_duplicates(spellings, ids_by_city), ["item"])
    matches = matches.filter((col("n") > 1) | isnotnull("nearest"))
    matches = attach(
        attach(matches, ids_by_spelling, ["item"]), ids_by_city, ["item", "city"]
    )
    exact_match = _match_struct(
        lit(0), _lowest_other_id("in_city"), _lowest_other_id("anywhere")
    )
    nearest = when(col("n") > 1, exact_match).otherwise(col("nearest"))
    return matches.select(
        "customer_id",
        (col("n") - 1).alias("n_same"),
        *[or_zero(name).alias(name) for name in _COUNT_COLUMN_BY_DISTANCE.values()],
        nearest["id"].alias("nearest_id"),
        nearest["distance"].alias("distance"),
        (~nearest["is_elsewhere"]).alias("same_city"),
    )


def _find_near_duplicates(spellings: DataFrame, ids_by_city: DataFrame) -> DataFrame:
    """Return account counts per edit distance and the ``nearest`` match for each matched spelling."""
    pairs = edit_distance_join(
        spellings, _NAME_COLUMNS, max(_COUNT_COLUMN_BY_DISTANCE), keys=["country"]
    )
    pairs = symmetrise_pairs(pairs, *PAIR_COLUMNS)
    pairs = attach(
        pairs, spellings.select(col("item").alias("item_a"), "city"), ["item_a"]
    )
    pairs = attach(
        pairs, spellings.select(col("item").alias("item_b"), "n"), ["item_b"]
    )
    pairs = attach(
        pairs, ids_by_city.withColumnRenamed("item", "item_b"), ["item_b", "city"]
    )
    distance = col("distance")
    return pairs.groupBy(col("item_a").alias("item")).agg(
        *[
            F.sum(when(distance == n, col("n"))).alias(name)
            for n, name in _COUNT_COLUMN_BY_DISTANCE.items()
        ],
        F.min(_match_struct(distance, array_min("in_city"), col("item_b"))).alias(
            "nearest"
        ),
    )


def _collect_lowest_two_ids(
    members: DataFrame, keys: Sequence[str], output_column: str
) -> DataFrame:
    lowest_two = top_per_group(members, keys, ["customer_id"], 2)
    return lowest_two.groupBy(*keys).agg(
        collect_list("customer_id").alias(output_column)
    )


def _lowest_other_id(ids_column: str) -> Column:
    return array_min(array_remove(ids_column, col("customer_id")))


def _match_struct(
    distance: Column, same_city_id: Column, fallback_id: Column
) -> Column:
    """Build a struct that sorts best match first: by distance, then same city, then id."""
    return struct(
        distance.alias("distance"),
        same_city_id.isNull().alias("is_elsewhere"),
        coalesce(same_city_id, fallback_id).alias("id"),
    )
