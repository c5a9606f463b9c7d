"""Ship this package to the executors' Python workers and limit their memory use."""

import gc
from collections.abc import Callable, Hashable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

from spinledger.llm.batches import CHUNK_BYTES
from spinledger.workers import ship_library

Helper = TypeVar("Helper")

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_worker_cache: dict[Hashable, object] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library source to all current and future executors, once per application.

    Unless the session already sets a limit, this also caps Arrow batches at the chunk size that
    tasks process, because several copies of each batch are held off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, CHUNK_BYTES)
    ship_library(spark)


def get_or_create_cached(key: Hashable, factory: Callable[[], Helper]) -> Helper:
    """Get or create a per-worker helper, so that it and its word cache are reused across tasks.

    A worker runs operators sequentially, so only the most recently requested helper is cached.
    """
    if key not in _worker_cache:
        release_memory()
        _worker_cache[key] = factory()
    return _worker_cache[key]


def release_memory() -> None:
    """Clear the worker cache and release unused memory to the operating system."""
    _worker_cache.clear()
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
