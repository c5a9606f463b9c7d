"""Artist recommendations based on basket co-occurrence."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, explode, least, lit, sequence

from spinledger.functions.dates import start_of_day
from spinledger.operators.baskets import build_baskets
from spinledger.operators.itemsets import BASKET_WEIGHT_SCALE, strong_cooccurrences
from spinledger.operators.ranking import top_per_group
from spinledger.operators.sequences import look_back_in_slices
from spinledger.operators.stacking import union_by_name
from spinledger.plans.catalogue import album_tracks
from spinledger.session import shuffle_partitions
from spinledger.sources.scratch import cleans_up, materialise
from spinledger.sources.store import Source, open_store

_CUSTOMER_ARTIST_KEYS = ["customer_id", "artist_id"]
# Pseudo-count of baskets with no co-occurrences, which shrinks similarities for rarely bought artists.
_SHRINKAGE_BASKETS = 10
# Similarities are summed as integer millionths, so summation order cannot change a rank.
_SIMILARITY_SCALE = 1_000_000
_POPULARITY_PAGE_SIZE = 1_000


@cleans_up
def artist_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    cutoff: date = date(2020, 7, 1),
    n: int = 5,
    one_in: int = 100,
) -> DataFrame:
    """Recommend the top ``n`` artists for each buyer, based on purchases before ``cutoff``.

    This is an item-to-item nearest-neighbour model. Each purchase of an artist adds to the scores
    of other artists in proportion to their share of its basket co-occurrences, with baskets
    weighted equally regardless of size. All neighbours with a share of at least ``1 / one_in``
    contribute, including ties. Artists the customer already owns are excluded. Short lists are
    padded from the overall popularity ranking with a score of 0, so a list has fewer than ``n``
    entries only if no more artists exist.
    """
    store = open_store(spark, source)
    prior_invoices = store["invoice"].filter(col("invoice_date") < start_of_day(cutoff))
    purchases = materialise(
        store["invoice_line"]
        .join(album_tracks(store), "track_id")
        .select("invoice_id", "artist_id")
        .distinct()
        .join(prior_invoices.select("invoice_id", "customer_id"), "invoice_id")
    )
    owned = materialise(
        purchases.groupBy(*_CUSTOMER_ARTIST_KEYS).agg(count("*").alias("times"))
    )
    recommended = materialise(
        _top_candidates(
            _score_candidates(owned, _similar_artists(purchases, one_in)), n
        )
    )

    filled_customers = recommended.filter(col("rnk") == n)
    underfilled_customers = (
        owned.groupBy("customer_id")
        .count()
        .join(filled_customers, "customer_id", "left_anti")
    )
    if underfilled_customers.isEmpty():
        return recommended
    candidates = union_by_name(
        [
            recommended.drop("rnk"),
            _popularity_fallback(underfilled_customers, owned, recommended, n),
        ]
    )
    return _top_candidates(candidates, n, "position")


def _similar_artists(purchases: DataFrame, one_in: int) -> DataFrame:
    cooccurrences = strong_cooccurrences(
        build_baskets(purchases, "invoice_id", ["artist_id"]), one_in
    )
    share = col("n") / BASKET_WEIGHT_SCALE / (col("n_a") + _SHRINKAGE_BASKETS)
    return cooccurrences.select(
        col("item_a").alias("artist_id"),
        col("item_b").alias("neighbour"),
        ceil(share * _SIMILARITY_SCALE).alias("similarity"),
    )


def _score_candidates(owned: DataFrame, similarities: DataFrame) -> DataFrame:
    """Compute each customer's ``score`` for the artists they do not own yet."""
    # Repartition first because the join fans out its input.
    partitioned = owned.repartition(
        shuffle_partitions(owned.sparkSession), *_CUSTOMER_ARTIST_KEYS
    )
    contributions = partitioned.join(similarities, "artist_id").select(
        "customer_id",
        col("neighbour").alias("artist_id"),
        (col("times") * col("similarity")).alias("vote"),
    )
    return (
        union_by_name([contributions, owned])
        .groupBy(*_CUSTOMER_ARTIST_KEYS)
        .agg(
            (F.sum("vote") / _SIMILARITY_SCALE).alias("score"),
            count("times").alias("is_owned"),
        )
        .filter(col("is_owned") == 0)
    )


def _top_candidates(candidates: DataFrame, n: int, *tie_breakers: str) -> DataFrame:
    order = [desc("score"), *tie_breakers, "artist_id"]
    top_n = top_per_group(candidates, ["customer_id"], order, n)
    return top_n.select("customer_id", "rnk", "artist_id", "score")


def _popularity_fallback(
    customers: DataFrame, owned: DataFrame, recommended: DataFrame, n: int
) -> DataFrame:
    """Return popular artists that are new to each customer, with their popularity ``position``.

    For a customer who owns m artists, the top m + n contain n unowned ones, if that many exist.
    Those positions are generated in pages, which spreads a very large collection over many tasks.
    """
    popularity = owned.groupBy("artist_id").agg((-count("*")).alias("fewer_buyers"))
    ranking = look_back_in_slices(popularity, [], ["fewer_buyers", "artist_id"])
    max_position = col("count") + n
    page = col("page")
    return (
        customers.withColumn(
            "page", explode(sequence(lit(1), max_position, lit(_POPULARITY_PAGE_SIZE)))
        )
        .repartition(shuffle_partitions(customers.sparkSession), "customer_id", "page")
        .withColumn(
            "position",
            explode(
                sequence(page, least(page + _POPULARITY_PAGE_SIZE - 1, max_position))
            ),
        )
        .join(ranking, "position")
        .join(owned, _CUSTOMER_ARTIST_KEYS, "left_anti")
        .join(recommended, _CUSTOMER_ARTIST_KEYS, "left_anti")
        .select(*_CUSTOMER_ARTIST_KEYS, lit(0.0).alias("score"), "position")
    )
