"""Test the physical plan properties that determine whether a query scales to large data."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from spinledger import FolderStore
from spinledger.models.churn import churn_prediction
from spinledger.models.clusters import customer_clusters
from spinledger.operators.sequences import with_running_values
from spinledger.operators.skew import MAX_GROUP_ROWS_KEY, attach
from spinledger.reports import affinity, staff
from tests.support import get_physical_plan, get_sample_tables_path, session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def store(spark):
    return FolderStore(spark, get_sample_tables_path("sf0.001"))


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 90,000 rows, a third of which have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000 + 1)
    return spark.range(0, 90_000, numPartitions=16).select("id", key.alias("key"))


def max_partition_size(df) -> int:
    sizes_df = df.groupBy(spark_partition_id()).agg(count(df.columns[-1]).alias("n"))
    return max(row.n for row in sizes_df.collect())


def test_attach_splits_hot_key_across_partitions(spark, skewed):
    small_partition_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    counts_df = skewed.groupBy("key").count()
    with session_settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        joined_df = skewed.join(counts_df, "key", "left")
        attached_df = attach(skewed, counts_df, ["key"])
        assert max_partition_size(joined_df.selectExpr("id + count AS both")) > 30_000
        assert max_partition_size(attached_df.selectExpr("id + count AS both")) < 5_000


def test_running_values_split_hot_key_across_partitions(spark, skewed):
    settings = {
        MAX_GROUP_ROWS_KEY: 1_000,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        assert max_partition_size(with_running_values(skewed, ["key"], ["id"])) < 7_500


@pytest.mark.parametrize(
    "query",
    [
        affinity.artist_bundles,
        staff.employee_team_sales,
        churn_prediction,
        customer_clusters,
    ],
    ids=lambda query: query.__name__,
)
def test_iterative_results_depend_only_on_shared_storage(spark, store, query):
    """Results must not depend on executor-local data, so they survive the loss of an executor."""
    result = query(spark, store)
    assert not re.search("ExistingRDD|InMemoryRelation", get_physical_plan(result))
    assert result.inputFiles() and spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
