from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spinledger import FolderStore, SchemaError, Store, read_incremental
from spinledger.jobs.loading import store_tables_load
from spinledger.sources.outputs import OutputFolder
from spinledger.sources.scratch import (
    CHECKPOINT_DIR,
    cleans_up,
    materialise,
    new_scratch_path,
)
from spinledger.sources.store import FILE_FORMATS
from spinledger.sources.upserts import UpsertTable
from tests.support import make_df, collect_sorted


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_file_format_round_trip_preserves_values(
    spark, awkward_store, tmp_path, file_format
):
    tables = ["store_customer", "invoice", "album_release"]
    store_tables_load(
        spark, awkward_store, tmp_path, tables=tables, file_format=file_format
    )
    loaded_store = FolderStore(spark, tmp_path, file_format, strict=True)
    for table in tables:
        assert collect_sorted(loaded_store[table]) == collect_sorted(
            FolderStore(spark, awkward_store)[table]
        )


def test_strict_store_reports_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"album_id": ["1"], "title": ["Dawn"]}), tmp_path / "album.parquet"
    )
    with pytest.raises(
        SchemaError, match="album.album_id is string.*album.artist_id is missing"
    ):
        FolderStore(spark, tmp_path, strict=True)["album"]


def test_conformed_store_adds_missing_columns_and_casts_types(spark, corner_shop):
    store = FolderStore(spark, corner_shop)
    raw_store = Store.from_frames(
        invoice=store["invoice"].drop("posted_date"),
        invoice_line=store["invoice_line"].selectExpr(
            "int(invoice_id)", "track_id", "quantity"
        ),
    )
    with pytest.raises(SchemaError):
        raw_store.check(["invoice", "invoice_line"])
    for table in ("invoice", "invoice_line"):
        raw_store.conformed().check([table])
        assert collect_sorted(raw_store.conformed()[table]) == collect_sorted(
            store[table]
        )


def test_output_never_overwrites_source_or_unmanaged_data(spark, corner_shop, tmp_path):
    store = FolderStore(spark, corner_shop)
    with pytest.raises(ValueError, match="different folders"):
        OutputFolder(spark, f"file:{corner_shop}/", store)

    (tmp_path / "notes").write_text("keep me")
    with pytest.raises(FileExistsError):
        OutputFolder(spark, tmp_path, store).publish("notes", store["genre"])
    assert (tmp_path / "notes").read_text() == "keep me"


def test_materialise_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    materialised_df = materialise(spark.range(3))
    assert materialised_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialised_df.inputFiles()
    )


def test_cleanup_deletes_intermediate_tables_but_keeps_input_and_result(spark):
    input_df = materialise(spark.range(3))
    intermediate_files = []

    @cleans_up
    def duplicate_rows(df):
        intermediate_df = materialise(df.union(df))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df

    assert duplicate_rows(input_df).count() == 2 * input_df.count()
    assert intermediate_files and not any(
        Path(urlparse(file).path).exists() for file in intermediate_files
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        new_scratch_path(cluster_session, "table")


class TestUpsertTable:
    BATCHES = [
        [("a", 1), (None, 2)],
        [("a", 10)],
        [("b", 5), (None, 20)],
        [],
        [("a", 100)],
    ]

    @pytest.fixture
    def table(self, spark, tmp_path):
        schema = self.batch(spark, 0).schema
        return UpsertTable(spark, str(tmp_path), schema, ["key"], max_folders=3)

    def batch(self, spark, batch_id):
        return make_df(spark, self.BATCHES[batch_id], "key string, n long")

    @staticmethod
    def add_up(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    def test_upsert_keeps_latest_row_per_key(self, spark, table):
        assert table.last_batch() is None and collect_sorted(table.read()) == []
        for batch_id in range(len(self.BATCHES)):
            table.upsert(self.batch(spark, batch_id), batch_id)
        assert collect_sorted(table.read()) == [(None, 20), ("a", 100), ("b", 5)]
        assert len({Path(file).parent for file in table.read().inputFiles()}) == 2

    def test_read_incremental_requires_only_table_path(self, spark, table, tmp_path):
        with pytest.raises(FileNotFoundError):
            read_incremental(spark, str(tmp_path))
        for batch_id in (0, 1):
            table.upsert(self.batch(spark, batch_id), batch_id)
        assert collect_sorted(read_incremental(spark, str(tmp_path))) == [
            (None, 2),
            ("a", 10),
        ]

    def test_merge_is_idempotent(self, spark, table):
        for batch_id in (0, 0, 1, 2, 2, 3, 3, 4):
            table.merge(self.batch(spark, batch_id), batch_id, self.add_up)
        assert collect_sorted(table.read()) == [(None, 22), ("a", 111), ("b", 5)]

    def test_replaying_older_batch_is_noop(self, spark, table):
        for batch_id in (0, 1, 0):
            table.merge(self.batch(spark, batch_id), batch_id, self.add_up)
        assert collect_sorted(table.read()) == [(None, 2), ("a", 11)]

    def test_rejects_out_of_order_batch(self, spark, table):
        table.upsert(self.batch(spark, 1), 1)
        with pytest.raises(ValueError, match="too late"):
            table.upsert(self.batch(spark, 0), 0)

    def test_uncommitted_batch_is_ignored_until_retried(self, spark, table, tmp_path):
        table.merge(self.batch(spark, 0), 0, self.add_up)
        uncommitted_dir = tmp_path / "batch-0000000001-after-0000000000-torn"
        uncommitted_dir.mkdir()
        pq.write_table(
            pa.table({"key": ["a"], "n": [-1]}), uncommitted_dir / "part-0.parquet"
        )
        assert collect_sorted(table.read()) == [(None, 2), ("a", 1)]
        table.merge(self.batch(spark, 1), 1, self.add_up)
        assert collect_sorted(table.read()) == [(None, 2), ("a", 11)]

    def test_missing_base_snapshot_raises_instead_of_dropping_rows(
        self, spark, table, tmp_path
    ):
        for batch_id in (0, 1):
            table.upsert(self.batch(spark, batch_id), batch_id)
        next(tmp_path.glob("*-whole-*/_SUCCESS")).unlink()
        for operation in (
            table.read,
            lambda: table.merge(self.batch(spark, 2), 2, self.add_up),
        ):
            with pytest.raises(FileNotFoundError, match="batch 0 is gone"):
                operation()

    def test_small_batches_do_not_rewrite_large_table(self, spark, table, tmp_path):
        table.upsert(spark.range(20_000).selectExpr("string(id) AS key", "id AS n"), 0)
        for batch_id in range(1, 6):
            table.upsert(self.batch(spark, batch_id % 3), batch_id)
        assert len(list(tmp_path.glob("*-whole-*"))) == 1
        assert collect_sorted(table.read().filter("key IS NULL OR key > '9999'")) == [
            (None, 20),
            ("a", 10),
            ("b", 5),
        ]
