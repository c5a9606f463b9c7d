"""Test that streaming results do not depend on arrival order, batching, restarts or crashes."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit, make_dt_interval, sequence, to_date

from spinledger import FolderStore, Store
from spinledger.sources import files
from spinledger.sources.outputs import OutputFolder
from spinledger.streaming.engagement import (
    stream_campaign_engagement,
    stream_click_purchases,
)
from spinledger.streaming.sales import stream_billing_by_location, stream_genre_revenue
from spinledger.streaming.spells import read_customer_spells, stream_customer_spells
from tests.stores import event, invoice
from tests.support import (
    append_table_file,
    assert_matches_sql,
    collect_sorted,
    get_sample_tables_path,
    session_settings,
    write_store,
)

STREAMED_TABLES = {
    stream_billing_by_location: ["invoice"],
    stream_genre_revenue: ["invoice_line"],
    stream_customer_spells: ["invoice"],
    stream_campaign_engagement: ["campaign_event"],
    stream_click_purchases: ["campaign_event", "invoice"],
}


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def get_bytes_read(spark) -> int:
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


def split_into_parts(rows, n_parts):
    rows = random.Random(7).sample(rows, len(rows))
    return [rows[start::n_parts] for start in range(n_parts)]


def test_late_invoice_merges_two_spells(spark, tmp_path):
    january = datetime(2020, 1, 1)
    june = datetime(2020, 6, 29)
    source = write_store(
        tmp_path / "in", invoice=[invoice(1, 5, january), invoice(2, 5, june)]
    )
    initial_df = stream_customer_spells(spark, source, tmp_path / "out")
    assert collect_sorted(initial_df) == [
        (5, january, january, 1, 1.0),
        (5, june, june, 1, 1.0),
    ]

    append_table_file(source, "invoice", [invoice(3, 5, "2020-03-31")])
    # Backdate the modification time too, to simulate a file copied from an archive.
    os.utime(Path(source) / "invoice.parquet/part-1.parquet", (10**9, 10**9))
    merged_df = stream_customer_spells(spark, source, tmp_path / "out")
    assert collect_sorted(merged_df) == [(5, january, june, 3, 3.0)]


@pytest.mark.parametrize("job", [stream_campaign_engagement, stream_click_purchases])
def test_very_late_rows_and_duplicates_are_counted_once(spark, tmp_path, job):
    batches = [
        (
            [event(1, 5, "2017-01-20"), event(3, 5, "2020-09-01")],
            [invoice(1, 5, "2017-01-03")],
        ),
        (
            [event(1, 5, "2017-01-20"), event(2, 5, "2017-01-01")],
            [invoice(2, 5, "2017-01-27")],
        ),
    ]
    for events, invoices in batches:
        append_table_file(tmp_path / "in", "campaign_event", events)
        append_table_file(tmp_path / "in", "invoice", invoices)
        result = job(spark, tmp_path / "in", tmp_path / "out")
    assert result.count() >= 2
    assert_matches_sql(result, job, tmp_path / "in")


@pytest.mark.parametrize(
    "job", [stream_genre_revenue, stream_customer_spells, stream_click_purchases]
)
def test_small_batch_avoids_full_history_scan(spark, tmp_path, job):
    source = write_store(
        tmp_path / "in",
        track=[(1, "One", None, 7, "1.00")],
        invoice=[invoice(-1, -1, "2017-01-01")],
    )
    invoice_id = col("invoice_id")
    history_df = (
        FolderStore(spark, source)["invoice"]
        .withColumn("invoice_id", explode(sequence(lit(0).cast("long"), lit(120_000))))
        .withColumn("customer_id", invoice_id)
        .withColumn(
            "invoice_date",
            col("invoice_date") + make_dt_interval(secs=invoice_id * 997),
        )
    )
    history_df.write.option("parquet.page.row.count.limit", 1000).parquet(
        f"{source}/invoice.parquet", mode="append"
    )

    # Small pages simulate a large table's many files. Hadoop's statistics omit vectored reads.
    settings = {
        "parquet.page.row.count.limit": 1000,
        "parquet.hadoop.vectored.io.enabled": "false",
    }
    with session_settings(spark, settings):
        job(spark, source, tmp_path / "out")
        append_table_file(source, "invoice", [invoice(-2, 0, "2017-01-02")])
        append_table_file(source, "invoice_line", [(0, 1, 1), (110_000, 1, 1)])
        append_table_file(source, "campaign_event", [event(1, 0, "2017-01-01")])
        bytes_before = get_bytes_read(spark)
        result = job(spark, source, tmp_path / "out")
    # The IDs alone take up over a quarter of the history, so a full scan of them would fail this.
    assert (
        0
        < get_bytes_read(spark) - bytes_before
        < files.get_total_size(spark, f"{source}/invoice.parquet") / 4
    )
    assert_matches_sql(result, job, source)


def test_daily_invoice_batch_does_not_scan_stored_spells(spark, tmp_path):
    invoices_df = FolderStore(spark, get_sample_tables_path("sf0.1"))[
        "invoice"
    ].coalesce(1)
    is_new = to_date("invoice_date") == "2020-12-15"
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")
    invoices_df.filter(~is_new).write.parquet(f"{source}/invoice.parquet")
    stream_customer_spells(spark, source, output)
    invoices_df.filter(is_new).write.parquet(f"{source}/invoice.parquet", mode="append")
    with session_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        bytes_before = get_bytes_read(spark)
        stream_customer_spells(spark, source, output)
    assert (
        get_bytes_read(spark) - bytes_before < files.get_total_size(spark, output) / 20
    )
    assert_matches_sql(
        read_customer_spells(spark, output), stream_customer_spells, source
    )


def test_compaction_merges_partial_spells(spark, tmp_path):
    for invoice_id in random.Random(8).sample(range(18), 18):
        invoice_date = datetime(2018, 1, 1) + timedelta(days=60 * invoice_id)
        append_table_file(
            tmp_path / "in", "invoice", [invoice(invoice_id, 5, invoice_date)]
        )
    spells_df = stream_customer_spells(
        spark, tmp_path / "in", tmp_path / "out", files_per_batch=1
    )
    assert [row.n_invoices for row in spells_df.collect()] == [18] and len(
        spells_df.inputFiles()
    ) < 5


def test_running_stream_processes_new_files(spark, tmp_path):
    append_table_file(tmp_path, "track", [(1, "One", None, 7, "0.99")])
    for empty_table in ("invoice", "invoice_line"):
        (tmp_path / f"{empty_table}.parquet").mkdir()
    staging_dir = tmp_path / "staging"
    append_table_file(staging_dir, "invoice_line", [(1, 1, 2)])

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_genre_revenue, spark, tmp_path, tmp_path / "out", every="1 second"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                append_table_file(tmp_path, "invoice", [invoice(1, 5, "2020-01-01")])
                lines_file = "invoice_line.parquet/part-0.parquet"
                os.link(staging_dir / lines_file, tmp_path / lines_file)
                # The first call may return on a trigger that began before the file arrived.
                for _ in range(2):
                    query.processAllAvailable()
            finally:
                query.stop()
        assert collect_sorted(future.result()) == [("USA", 7, 1.98, 2)]


def test_resume_fails_when_checkpoint_is_missing(spark, corner_shop, tmp_path):
    stream_dir = OutputFolder(spark, tmp_path, Store.from_frames()).claim(
        "live_genre_revenue"
    )
    Path(stream_dir, "result").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        stream_genre_revenue(spark, corner_shop, tmp_path)
