"""Customer segmentation with k-means."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
)

from spinledger.functions.dates import truncate_to_day
from spinledger.functions.numbers import as_double
from spinledger.models.regression import DECIMALS
from spinledger.plans.buyers import buyer_history
from spinledger.sources.scratch import materialise
from spinledger.sources.store import Source, open_store

_POINTS_PER_TASK = 500_000
_MIN_TASKS = 8


def customer_clusters(
    spark: SparkSession, source: Source, *, k: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster buyers into ``k`` segments by tenure, purchase frequency and spend.

    Frequency and spend are log-transformed, and all three features are standardised. Segments are
    numbered from 0 in ascending order of spend.
    """
    buyers = materialise(
        buyer_history(open_store(spark, source)["invoice"]).select(
            "customer_id",
            datediff(
                truncate_to_day("last_purchase"), truncate_to_day("first_purchase")
            ).alias("tenure_days"),
            "n_invoices",
            as_double("billed"),
        )
    )
    features = [
        col("tenure_days"),
        log("n_invoices"),
        log1p(greatest("billed", lit(0.0))),
    ]
    n_buyers, means, stddevs = buyers.agg(
        count("*"), array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    if n_buyers == 0:
        return buyers.withColumn("cluster_id", lit(0))
    scaled_features = [_standardise(*args) for args in zip(features, means, stddevs)]

    # The initial centroids depend on partitioning and row order, so derive both from the data alone.
    n_partitions = max(_MIN_TASKS, math.ceil(n_buyers / _POINTS_PER_TASK))
    partitioned = buyers.repartition(n_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.01)
    model = model.fit(
        partitioned.select(array_to_vector(array(*scaled_features)).alias("features"))
    )
    centroids = [
        centroid.round(DECIMALS).tolist() for centroid in model.clusterCenters()
    ]
    return buyers.withColumn(
        "cluster_id",
        _nearest_centroid(scaled_features, sorted(centroids, key=lambda c: c[::-1])),
    )


def _standardise(feature: Column, mean: float, stddev: float) -> Column:
    mean = round(mean, DECIMALS)
    stddev = round(stddev, DECIMALS)
    return (feature - mean) / stddev if stddev else lit(0.0)


def _nearest_centroid(point: list[Column], centroids: list[list[float]]) -> Column:
    distances = array(
        *[sum((x - c) ** 2 for x, c in zip(point, centroid)) for centroid in centroids]
    )
    return (array_position(distances, array_min(distances)) - 1).cast("int")
