"""A keyed Parquet table with idempotent, crash-safe upserts from numbered batches.

Each batch writes its changed rows to a new, immutable folder, which becomes visible only once it
has a success marker. The folder name records its base batch. When the chain of batches grows too
long, a write compacts the most recent folders of similar size, so the whole table is rewritten
only after a comparable amount of data has changed. Folders outside the active chain are not read
again, and ``superseded_folders`` lists them for use in storage retention policies.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import IntegralType, StructType

from spinledger.operators.lookups import build_range_filter
from spinledger.operators.skew import attach, broadcast_if_small
from spinledger.operators.stacking import union_by_name
from spinledger.sources import files

_BATCH_FOLDER_PATTERN = re.compile(r"batch-(\d+)-(?:whole|after-(\d+))(?:-\w+)?")
_SUCCESS_MARKER = "_SUCCESS"
# Holds an empty file named after each key column, so that the table is self-describing.
_KEYS_DIR = "_keys"

_log = logging.getLogger(__name__)


class _Batch(NamedTuple):
    number: int
    base: int | None
    path: str


def read_incremental(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of the ``UpsertTable`` at ``path``, even during a write."""
    latest_batch = next(_iter_batches_newest_first(spark, path), None)
    if latest_batch is None:
        raise FileNotFoundError(f"{path} holds no complete batch")
    keys = files.list_dir(spark, files.join_path(path, _KEYS_DIR))
    if not keys:
        raise ValueError(
            f"{path} holds pieces that only its job's own reader can put together"
        )
    return UpsertTable(
        spark, path, spark.read.parquet(latest_batch.path).schema, keys
    ).read()


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the committed folders under ``path`` that no new reader or later batch needs."""
    committed = list(_iter_batches_newest_first(spark, path))
    active = _get_active_batches(spark, path)
    return [batch.path for batch in committed if batch not in active]


def _iter_batches_newest_first(
    spark: SparkSession, table_path: str
) -> Iterator[_Batch]:
    for name in sorted(files.list_dir(spark, table_path), reverse=True):
        path = files.join_path(table_path, name)
        if name.startswith("batch-") and files.exists(
            spark, files.join_path(path, _SUCCESS_MARKER)
        ):
            match = _BATCH_FOLDER_PATTERN.fullmatch(name)
            if match is None:
                raise ValueError(
                    f"{path} does not say what it builds on; use a new output"
                )
            yield _Batch(int(match[1]), match[2] and int(match[2]), path)


def _get_active_batches(spark: SparkSession, table_path: str) -> list[_Batch]:
    """Return the batches that make up the current snapshot, oldest first."""
    chain: list[_Batch] = []
    for batch in _iter_batches_newest_first(spark, table_path):
        if not chain or batch.number == chain[0].base:
            chain.insert(0, batch)
            if batch.base is None:
                return chain
    if chain:
        raise FileNotFoundError(
            f"batch {chain[0].base} is gone, but {chain[0].path} builds on it"
        )
    return chain


class UpsertTable:
    """A table with one row per value of ``keys``, whose snapshot spans at most ``max_folders``.

    If the first key is an integer, rows are written in key order, so that filters on that key and
    small merges scan only part of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_folders: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._max_folders = max_folders
        self._is_sorted = bool(keys) and isinstance(
            schema[keys[0]].dataType, IntegralType
        )

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or ``None`` if there is none."""
        return next(
            (
                batch.number
                for batch in _iter_batches_newest_first(self._spark, self._path)
            ),
            None,
        )

    def next_batch(self) -> int:
        """Return the ID to use for the next batch."""
        last_batch_id = self.last_batch()
        return 0 if last_batch_id is None else last_batch_id + 1

    def read(self) -> DataFrame:
        """Read the table as of the latest committed batch."""
        return self._latest(self._layers(_get_active_batches(self._spark, self._path)))

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df``, replacing existing rows with the same key. Replaying a batch is a no-op."""
        if not self._holds(batch_id):
            self._write(df, batch_id)

    def merge(
        self, df: DataFrame, batch_id: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``df``, which must have one row per key, into the table.

        ``merge_fn`` reduces a key's existing and incoming rows to one. Replaying a batch is a no-op.
        """
        if self._holds(batch_id):
            return
        layers = self._layers(_get_active_batches(self._spark, self._path))
        if not layers:
            self._write(df, batch_id)
            return
        df.persist()
        try:
            keys_df = broadcast_if_small(df.select(*self._keys), df.count())
            range_filter = (
                build_range_filter(df, self._keys[0]) if self._is_sorted else lit(True)
            )
            matched_layers = [
                attach(layer.filter(range_filter), keys_df, self._keys, "left_semi")
                for layer in layers
            ]
            self._write(
                merge_fn(self._latest(matched_layers).unionByName(df)), batch_id
            )
        finally:
            df.unpersist()

    def _holds(self, batch_id: int) -> bool:
        last_batch_id = self.last_batch()
        if last_batch_id is None or batch_id > last_batch_id:
            return False
        if any(
            batch.number == batch_id
            for batch in _iter_batches_newest_first(self._spark, self._path)
        ):
            return True
        raise ValueError(
            f"batch {batch_id} comes too late: {self._path} already holds {last_batch_id}"
        )

    def _write(self, df: DataFrame, batch_id: int) -> None:
        chain = _get_active_batches(self._spark, self._path)
        if not chain:
            for key in self._keys:
                files.touch(
                    self._spark, files.join_path(self._path, f"{_KEYS_DIR}/{key}")
                )
        n_retained = self._folders_to_keep(chain)
        df = self._latest([*self._layers(chain[n_retained:]), df])
        base_suffix = (
            f"after-{chain[n_retained - 1].number:010d}" if n_retained else "whole"
        )
        path = files.join_path(
            self._path, f"batch-{batch_id:010d}-{base_suffix}-{uuid.uuid4().hex}"
        )
        # Summing widens decimal precision; cast so that every folder has the same schema.
        cast_columns = [
            col(field.name).cast(field.dataType.simpleString())
            for field in self._schema
        ]
        (df.orderBy(*self._keys) if self._is_sorted else df).select(
            *cast_columns
        ).write.parquet(path)
        files.touch(self._spark, files.join_path(path, _SUCCESS_MARKER))
        _log.info("wrote %s", path)

    def _folders_to_keep(self, chain: list[_Batch]) -> int:
        """Return how many of the oldest folders to exclude from compaction.

        Below ``max_folders``, nothing is compacted. Otherwise, compaction works backwards until it
        reaches a folder more than twice the size of all later folders combined.
        """
        if len(chain) < self._max_folders:
            return len(chain)
        sizes = [files.get_total_size(self._spark, batch.path) for batch in chain]
        n_retained = self._max_folders - 1
        while n_retained and sizes[n_retained - 1] <= 2 * sum(sizes[n_retained:]):
            n_retained -= 1
        return n_retained

    def _layers(self, batches: list[_Batch]) -> list[DataFrame]:
        return [
            self._spark.read.schema(self._schema).parquet(batch.path)
            for batch in batches
        ]

    def _latest(self, layers: list[DataFrame]) -> DataFrame:
        if not layers:
            return self._spark.createDataFrame([], self._schema).limit(0)
        if len(layers) == 1:
            return layers[0]
        value_columns = [name for name in self._schema.names if name not in self._keys]
        return (
            union_by_name(
                layer.withColumn("_layer", lit(index))
                for index, layer in enumerate(layers)
            )
            .groupBy(*self._keys)
            .agg(
                F.max("_layer"),
                *[max_by(name, "_layer").alias(name) for name in value_columns],
            )
            .select(*self._schema.names)
        )


class AppendTable(UpsertTable):
    """A table without keys, to which batches append without looking up existing rows.

    ``merge_fn`` merges the rows of multiple batches on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema, keys=())
        self._condense = merge_fn

    def _latest(self, layers: list[DataFrame]) -> DataFrame:
        return (
            self._condense(union_by_name(layers))
            if len(layers) > 1
            else super()._latest(layers)
        )
