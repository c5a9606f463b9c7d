"""Build a Spark session with the configuration that the jobs are tuned for.

Results do not depend on these settings, so any other session works too. For large datasets, apply
at least the skew join settings.
"""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with a hot key compress well, so skew is a problem well below the default 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Beyond 2000 partitions Spark reports only average block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A report run has more stages than the default 100 cache entries, and many share generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A Python worker holds several copies of each batch, outside the executor's heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# In local mode the tables are small, and Spark's default split sizes would leave cores idle.
LOCAL_SPARK_CONF = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 8),
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.buffer.pageSize": "4m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


def build_session(
    app_name: str = "spinledger",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session; ``settings`` override the default configuration.

    Leave ``master`` unset under ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)
    if master is not None:
        builder = builder.master(master)
        if is_local_master(master):
            builder = builder.config(map=LOCAL_SPARK_CONF)
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local_master(master: str) -> bool:
    """Return whether the master URL selects local mode, where all tasks run in one process."""
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
