"""Shared job utilities: input validation, output folder setup and concurrent writes."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from spinledger.sources.outputs import Location, OutputFolder
from spinledger.sources.store import Source, Store, open_store

CONCURRENT_WRITES = 6

Result = TypeVar("Result")


def start_job(
    spark: SparkSession, source: Source, output: Location, input_tables: Iterable[str]
) -> tuple[Store, OutputFolder]:
    """Open the store and output folder, validating input schemas before anything is written."""
    store = open_store(spark, source)
    store.check(input_tables)
    return store, OutputFolder(spark, output, store)


def run_concurrently(
    spark: SparkSession, func: Callable[[str], Result], names: Iterable[str]
) -> list[Result]:
    """Call ``func`` for each name in a thread pool, so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        # Wrapping per call gives each thread its own copy of the job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), name) for name in names
        ]
        return [future.result() for future in futures]
