"""Tests for batch job outputs, including idempotency and recovery from interrupted runs."""

from datetime import date
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error

from spinledger import FolderStore, SchemaError, superseded_folders
from spinledger.jobs import loading, marts, release_years, report_runs
from spinledger.jobs.audiences import AUDIENCES, marketing_audiences
from spinledger.jobs.duplicates import duplicate_cleanup
from spinledger.jobs.item_matrices import album_artist_matrix
from spinledger.jobs.monthly_ledger import monthly_sales_upsert
from spinledger.jobs.sales_facts import sales_fact_table
from spinledger.jobs.segment_history import customer_segment_history
from spinledger.sources.schemas import DATABASE_TABLES
from spinledger.sources.store import FILE_FORMATS
from tests.stores import event, invoice
from tests.support import (
    append_table_file,
    assert_matches_sql,
    connect_duckdb,
    collect_sorted,
    write_store,
)


def read_output(spark, path):
    return spark.read.parquet(str(path))


def test_load_is_idempotent_and_matches_source(spark, awkward_store, tmp_path):
    for _ in range(2):
        loading.store_tables_load(spark, awkward_store, tmp_path)
    source_db = connect_duckdb(awkward_store)
    target_db = connect_duckdb(tmp_path)
    for table in DATABASE_TABLES:
        query = f"SELECT * FROM {table} ORDER BY ALL"
        assert target_db.sql(query).fetchall() == source_db.sql(query).fetchall()


def test_invalid_schema_fails_load_before_writing(spark, tmp_path):
    pq.write_table(pa.table({"genre_id": [1.5]}), tmp_path / "genre.parquet")
    with pytest.raises(
        SchemaError, match="genre.genre_id is double.*genre.name is missing"
    ):
        loading.store_tables_load(spark, tmp_path, tmp_path / "out", tables=["genre"])
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("file_format", "damage", "complaint"),
    [
        ("parquet", lambda df: df.drop("total"), "is missing"),
        ("parquet", lambda df: df.withColumn("total", lit(1.5)), "is double"),
        ("orc", lambda df: df.drop("total"), "is missing"),
        ("csv", lambda df: df.drop("total"), "is missing"),
    ],
)
def test_schema_mismatch_in_one_file_fails_load(
    spark, corner_shop, tmp_path, file_format, damage, complaint
):
    invoices = FolderStore(spark, corner_shop)["invoice"]
    source = tmp_path / "with space"

    def append_and_load(df):
        path = f"{source}/invoice.{file_format}"
        df.write.options(**FILE_FORMATS[file_format]).save(path, file_format, "append")
        store = FolderStore(spark, source, file_format)
        return loading.store_tables_load(
            spark, store, tmp_path / "out", tables=["invoice"]
        )

    assert append_and_load(invoices.repartition(3)).first().n_rows == 9
    with pytest.raises(
        SchemaError, match=f"^invoice.total {complaint}.* in file:[^;]*$"
    ):
        append_and_load(damage(invoices))
    assert read_output(spark, tmp_path / "out/invoice.parquet").count() == 9


def test_fill_missing_values_fills_only_null_strings_and_is_idempotent(
    spark, awkward_store, tmp_path
):
    first_run = loading.fill_missing_values(spark, awkward_store, tmp_path / "once")
    second_run = loading.fill_missing_values(
        spark, tmp_path / "once", tmp_path / "twice"
    )
    assert collect_sorted(first_run) == collect_sorted(second_run)
    tracks = collect_sorted(FolderStore(spark, awkward_store)["track"])
    cleaned = collect_sorted(read_output(spark, tmp_path / "twice/track.parquet"))
    assert cleaned == [(*row[:-1], row[-1] or "Unknown") for row in tracks]


class TestReleaseYears:
    @pytest.fixture
    def source(self, tmp_path):
        return write_store(
            tmp_path / "source",
            album=[(1, "Dawn", 1), (2, "Noon", 1), (3, "Dusk", 1)],
            album_release=[
                (1, "2005", "2020-01-01"),
                (1, " 1994 ", "2020-02-01"),
                (1, "1993", "2020-02-01"),
                (1, "c. 2010", "2020-03-01"),
                (2, None, "2020-01-01"),
                (9, "2001", "2020-01-01"),
            ],
        )

    def test_writes_release_year_and_quarantines_invalid_reports(
        self, spark, source, tmp_path
    ):
        for _ in range(2):
            release_years.album_release_year(spark, source, tmp_path / "out")
        albums = read_output(spark, tmp_path / "out/album.parquet")
        assert albums.dtypes[-1] == ("ReleaseYear", "int")
        assert [row[-1] for row in collect_sorted(albums)] == [1994, None, None]
        rejected = read_output(spark, tmp_path / "out/rejected_release_reports")
        assert collect_sorted(rejected.select("album_id", "reason")) == [
            (1, "unreadable_year"),
            (2, "unreadable_year"),
            (9, "unknown_album"),
        ]

    def test_add_column_and_merge_are_idempotent_on_catalog_table(
        self, spark, source, tmp_path
    ):
        store = FolderStore(spark, source)
        store["album"].write.saveAsTable("albums_to_evolve")
        merge = partial(release_years.merge_release_years, spark, "albums_to_evolve")
        for version, expected_before in enumerate(
            [[None, None, None], [1994, None, None]]
        ):
            release_years.add_column(spark, "albums_to_evolve", "ReleaseYear", "INT")
            assert [
                row[-1] for row in collect_sorted(spark.table("albums_to_evolve"))
            ] == expected_before
            merge(store["album_release"], f"{tmp_path}/v{version}")
        failing_col = raise_error("lost").cast("string")
        with pytest.raises(Exception, match="lost"):
            merge(
                store["album_release"].withColumn("year_text", failing_col),
                f"{tmp_path}/v2",
            )
        assert [row[-1] for row in collect_sorted(spark.table("albums_to_evolve"))] == [
            1994,
            None,
            None,
        ]


def test_rerun_overwrites_customer_profiles(
    spark, awkward_store, corner_shop, tmp_path
):
    marts.customer_profile_table(spark, awkward_store, tmp_path)
    marts.customer_profile_table(spark, corner_shop, tmp_path)
    profiles = read_output(spark, tmp_path / "customer_profile")
    assert_matches_sql(profiles, marts.customer_profile_table, corner_shop)


def test_basket_matrix_supports_more_than_64_genre_columns(spark, tmp_path):
    purchased_genres = [0, 63, 64, 69]
    source = write_store(
        tmp_path / "source",
        genre=[(n, "Pop") for n in range(70)],
        track=[(n, "One", None, n, "1.00") for n in range(71)],
        invoice_line=[(1, n, 1) for n in purchased_genres] + [(2, 5, 1), (2, 70, 1)],
    )
    expected_flags = [int(n in purchased_genres) for n in range(70)]
    result = marts.basket_matrix(spark, source, tmp_path / "out")
    assert collect_sorted(result) == [(1, 4, "".join(map(str, expected_flags)))]
    matrix = read_output(spark, tmp_path / "out/basket_matrix")
    assert matrix.columns[2:] == [f"genre_{n}" for n in range(70)]
    assert collect_sorted(matrix) == [(1, 4, *expected_flags)]


class TestMonthlyUpsert:
    def test_late_arriving_invoices_update_existing_months(self, spark, tmp_path):
        source = write_store(
            tmp_path / "source", invoice=[invoice(1, 1, "2018-12-05", "1.00")]
        )
        december_key = ("USA", date(2018, 12, 1))

        def run_upsert():
            return collect_sorted(monthly_sales_upsert(spark, source, tmp_path / "out"))

        assert run_upsert() == [(*december_key, 1, 1.0, date(2018, 12, 5))]
        append_table_file(
            source,
            "invoice",
            [invoice(2, 1, "2018-12-30", "2.00", posted="2019-01-20")],
        )
        assert (
            run_upsert() == run_upsert() == [(*december_key, 2, 3.0, date(2019, 1, 20))]
        )
        append_table_file(
            source,
            "invoice",
            [invoice(3, 1, "2018-12-31", "4.00", posted="2019-03-01")],
        )
        assert run_upsert() == [(*december_key, 3, 7.0, date(2019, 3, 1))]
        append_table_file(source, "invoice", [invoice(4, 1, "2018-12-31", "8.00")])
        assert run_upsert() == [(*december_key, 4, 15.0, date(2019, 3, 1))]

        truncated_source = write_store(
            tmp_path / "trimmed", invoice=[invoice(1, 1, "2018-12-05")]
        )
        with pytest.raises(ValueError, match="fewer invoices are posted in .2018"):
            monthly_sales_upsert(spark, truncated_source, tmp_path / "out")

    def test_recovers_from_interrupted_write_after_superseded_folders_expire(
        self, spark, awkward_store, tmp_path, monkeypatch
    ):
        original_write = DataFrameWriter.parquet

        def interrupt_fourth_batch(writer, path):
            original_write(writer, path)
            if "batch-0000000003" in path:
                Path(path, "_SUCCESS").unlink()
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(DataFrameWriter, "parquet", interrupt_fourth_batch)
            monthly_sales_upsert(spark, awkward_store, tmp_path)
        expired_folders = superseded_folders(spark, f"{tmp_path}/monthly_sales")
        assert len(expired_folders) == 2
        for folder in expired_folders:
            Path(folder, "_SUCCESS").unlink()

        result = monthly_sales_upsert(spark, awkward_store, tmp_path)
        assert_matches_sql(result, monthly_sales_upsert, awkward_store)
        paths_before_rerun = sorted(tmp_path.rglob("*"))
        monthly_sales_upsert(spark, awkward_store, tmp_path)
        assert sorted(tmp_path.rglob("*")) == paths_before_rerun


def test_allocates_invoice_totals_to_tracks_and_quarantines_unmatched_lines(
    spark, tmp_path
):
    source = write_store(
        tmp_path / "source",
        track=[
            (1, "A", None, None, "1.00"),
            *[(n, "Free", None, None, "0.00") for n in (2, 3)],
        ]
        + [(4, "B", None, None, "2.00")],
        invoice=[
            invoice(1, 5, "2020-01-09", "8.00"),
            invoice(2, 5, "2020-01-09", "3.00"),
        ],
        invoice_line=[
            (1, 1, 1),
            (1, 1, 1),
            (1, 4, 3),
            (1, 9, 1),
            (2, 2, 1),
            (2, 3, 5),
            (7, 1, 1),
        ],
    )
    for _ in range(2):
        sales = sales_fact_table(spark, source, tmp_path / "out")
    assert collect_sorted(
        sales.select("invoice_id", "track_id", "units", "revenue", "billed")
    ) == [
        (1, 1, 2, 2.0, 2.0),
        (1, 4, 3, 6.0, 6.0),
        (2, 2, 1, 0.0, 1.5),
        (2, 3, 5, 0.0, 1.5),
    ]
    unmatched = read_output(spark, tmp_path / "out/unmatched_lines").select(
        "invoice_id", "reason"
    )
    assert collect_sorted(unmatched) == [(1, "unknown_track"), (7, "unknown_invoice")]


def test_deduplicates_customers_and_invoices_idempotently(spark, tmp_path):
    customer_by_invoice = {1: 1, 2: 2, 3: 2, 4: 9, 5: 9}
    source = write_store(
        tmp_path / "source",
        store_customer=[(1, "Ada", "Lee"), (2, "Ada", "Lee"), (3, "ada", "Lee")],
        invoice=[
            invoice(invoice_id, customer_id, "2020-01-01", "2.00")
            for invoice_id, customer_id in customer_by_invoice.items()
        ],
        invoice_line=[(2, 1, 1), (3, 1, 1)],
    )
    assert collect_sorted(duplicate_cleanup(spark, source, tmp_path / "once")) == [
        (1, 2, 2, 4.0, 1, 2.0),
        (3, 1, 0, 0.0, 0, 0.0),
        (9, 0, 1, 2.0, 1, 2.0),
    ]
    assert collect_sorted(read_output(spark, tmp_path / "once/merged_accounts")) == [
        (2, 1)
    ]
    assert [
        row[0]
        for row in collect_sorted(
            read_output(spark, tmp_path / "once/removed_invoices")
        )
    ] == [1, 5]

    deduped_store = FolderStore(spark, tmp_path / "once")
    lines = FolderStore(spark, source)["invoice_line"]
    duplicate_cleanup(
        spark, deduped_store.replace(invoice_line=lines), tmp_path / "twice"
    )
    for table in ("store_customer", "invoice"):
        assert collect_sorted(
            FolderStore(spark, tmp_path / "twice")[table]
        ) == collect_sorted(deduped_store[table])


def test_late_arriving_invoice_restates_segment_history(spark, tmp_path):
    invoices = [invoice(1, 1, "2020-01-10", "5.00"), invoice(2, 2, "2020-02-01")]
    source = write_store(
        tmp_path / "source", invoice=[*invoices, invoice(3, 2, "2020-08-01")]
    )
    april = date(2020, 4, 1)
    october = date(2020, 10, 1)
    assert collect_sorted(
        customer_segment_history(spark, source, tmp_path / "out")
    ) == [
        (1, april, october, "high potential", True),
        (1, october, None, "high potential", False),
        (2, april, october, "low ROI", True),
        (2, october, None, "at-risk", True),
    ]
    append_table_file(
        source, "invoice", [invoice(4, 2, "2020-03-01", "9.00", posted="2020-09-01")]
    )
    for _ in range(2):
        assert collect_sorted(
            customer_segment_history(spark, source, tmp_path / "out")
        ) == [
            (1, april, october, "low ROI", True),
            (1, october, None, "low ROI", False),
            (2, april, None, "loyal high-value", True),
        ]
    assert len(list(tmp_path.glob("out/segment_history/batch-*"))) == 2


def test_matrix_has_column_per_requested_album_and_artist(spark, corner_shop, tmp_path):
    matrix = album_artist_matrix(
        spark, corner_shop, tmp_path, albums=[30, 20], artists=[1]
    )
    assert matrix.columns[5:] == ["album_30", "album_20", "artist_1"]
    assert collect_sorted(matrix) == [
        ("album", 1, 2, 3, "0,1", 0, 1, None),
        ("artist", 1, 2, 3, "0,1", None, None, 1),
    ]
    assert collect_sorted(read_output(spark, tmp_path / "matrix_columns"))[2:4] == [
        ("album", 30, "Dusk", 2),
        ("artist", 1, "Alder", 0),
    ]


def test_rerun_with_same_run_id_skips_completed_reports(spark, corner_shop, tmp_path):
    calls = []

    def steady(spark, store):
        calls.append("steady")
        return store["genre"]

    def flaky(spark, store):
        calls.append("flaky")
        if calls.count("flaky") == 1:
            raise InterruptedError
        return store["employee"]

    def run(run_id):
        return report_runs.run_reports(
            spark, corner_shop, tmp_path, [steady, flaky], [], run_id
        )

    with pytest.raises(InterruptedError):
        run("2021-01-04T06:00")
    for _ in range(2):
        assert collect_sorted(run("2021-01-04T06:00")) == [("flaky", 0), ("steady", 3)]
    assert sorted(calls) == ["flaky", "flaky", "steady"]
    run("2021-01-05T06:00")
    assert calls.count("steady") == 2


def test_audiences_exclude_unsubscribed_customers(spark, tmp_path):
    countries = ["Peru", "Peru", "Chad", "Fiji", None, "Chad"]
    source = write_store(
        tmp_path / "store",
        store_customer=[
            (n, "A", "B", None, None, None, country)
            for n, country in enumerate(countries)
        ],
        invoice=[
            *[invoice(n, n, "2019-12-31", "2.00", "Peru") for n in range(5)],
            invoice(5, 5, "2020-01-01", "10.00", "Peru"),
            invoice(6, 5, "2020-12-01", "10.00", "Chad"),
            invoice(7, 4, "2019-12-30", "50.00", "Laos"),
        ],
        country_indicator=[("Peru", 1, 5.0), ("Chad", 1, 1.0), ("Laos", 1, 9.0)],
        campaign_event=[
            event(1, 1, "2018-01-01", " Unsubscribe"),
            event(2, 0, "2018-01-01"),
        ],
    )
    for _ in range(2):
        result = marketing_audiences(spark, source, tmp_path / "out")
    ids_per_output = [
        sorted(
            row.customer_id
            for row in read_output(spark, tmp_path / "out" / name).collect()
        )
        for name in (*[f"audience_{audience}" for audience in AUDIENCES], "suppressed")
    ]
    assert ids_per_output == [[4], [0, 3], [2], [1]] and result.count() == 5
