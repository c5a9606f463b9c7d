"""Test that task sizes stay bounded as invoice lines grow and that hot keys stay distributed."""

import math
import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, floor, spark_partition_id, when

from spinledger import FolderStore
from spinledger.operators.sizing import TASK_ROWS_KEY, LoadProfile, measure_load
from spinledger.operators.skew import MAX_GROUP_ROWS_KEY
from spinledger.plans.sharing import SharingStore
from spinledger.reports import (
    affinity,
    staff,
)
from spinledger.sources.schemas import DATABASE_TABLES
from spinledger.streaming.sales import stream_genre_revenue
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted,
    get_sample_tables_path,
    session_settings,
    write_store,
)

ROWS_PER_TASK = 400


@pytest.fixture(autouse=True)
def small_tasks(spark):
    settings = {
        TASK_ROWS_KEY: ROWS_PER_TASK,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def store(spark):
    return FolderStore(spark, get_sample_tables_path("sf0.001"))


@pytest.fixture
def lopsided_store(spark, tmp_path):
    """Build a skewed store where ID 0 accounts for a third of each foreign key's values.

    Some foreign keys are null or have no matching row.
    """

    def get_skewed_id(row_index: int, n_ids: int) -> int:
        return 0 if row_index % 3 == 0 else row_index % n_ids

    lines = [
        (get_skewed_id(i, 331), get_skewed_id(i // 2, 953), 1 + i % 2, i % 7 or None)
        for i in range(6000)
    ]
    invoices = [
        (
            i,
            get_skewed_id(i // 2, 41),
            "2020-01-01",
            None,
            None,
            ("USA", "Peru", None, "Mali")[i % 4],
        )
        for i in [*range(325), *range(400, 450)]
    ]
    tracks = [
        (
            i,
            f"track {i % 50}",
            get_skewed_id(i // 2, 307) if i % 40 != 1 else None,
            1,
            "0.99",
        )
        for i in range(940)
    ]
    folder = write_store(
        tmp_path,
        invoice_line=lines,
        invoice=[*invoices, (999, 999, "2020-01-01")],
        track=tracks,
        album=[(i, f"album {i}", get_skewed_id(i // 2, 53)) for i in range(300)],
        artist=[(i, f"artist {i}") for i in range(50)],
        employee=[(i, f"employee {i}") for i in range(6)],
    )
    return FolderStore(spark, folder)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def make_skewed_df(spark, n_rows: int):
    """Return a DataFrame where a third of the rows have key 0 and a few have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") > 20, floor(col("id") / 6))
    return spark.range(0, n_rows, numPartitions=n_rows // 1000).select(
        "id", key.alias("key")
    )


def max_partition_size(df) -> int:
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def assert_partitioned_by_line_count(plans: list[str], store, keys: list[str]) -> None:
    lines_df = store["invoice_line"]
    plan_text = "\n".join(plans)
    for key in keys:
        partition_counts = re.findall(
            rf"hashpartitioning\({key}#\d+L, (\d+)\), REPARTITION_BY_NUM", plan_text
        )
        assert partition_counts and min(map(int, partition_counts)) >= math.ceil(
            lines_df.count() / ROWS_PER_TASK
        )
    if "track_id" in keys:
        assert re.search(r"BroadcastHashJoin\nLeft keys \[1\]: \[track_id#", plan_text)


def assert_repartitioned(plan: str, keys: list[str], n_rows: int) -> None:
    key_pattern = ", ".join(rf"{key}#\d+L" for key in keys)
    partition_counts = re.findall(
        rf"hashpartitioning\({key_pattern}, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert partition_counts and min(map(int, partition_counts)) >= math.ceil(
        n_rows / ROWS_PER_TASK
    )


@pytest.mark.parametrize("n_rows", [4000, 12_000])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_look_up_matches_join_with_bounded_partition_size(spark, n_rows, how):
    df = make_skewed_df(spark, n_rows)
    lookup_df = spark.range(n_rows // 8).selectExpr("id AS key", "-id AS value")
    lookup_df = lookup_df.union(lookup_df.filter("key % 50 = 7"))
    profile = measure_load(df, ["key"])
    result = profile.look_up(df, lookup_df, "key", how)
    assert profile.hot == {"key": [0]}
    assert collect_sorted(result) == collect_sorted(df.join(lookup_df, "key", how))
    assert max_partition_size(result) <= ROWS_PER_TASK


def test_hot_regular_and_null_keys_are_each_aggregated_once(spark):
    def sum_by_key(df):
        return df.groupBy("key").sum("id")

    df = make_skewed_df(spark, 4000)
    result = measure_load(df, ["key"]).aggregate(df, "key", sum_by_key)
    assert collect_sorted(result) == collect_sorted(sum_by_key(df))


def test_input_fitting_one_task_gets_default_load_profile(spark):
    assert measure_load(spark.range(ROWS_PER_TASK), ["id"]) == LoadProfile()


def test_cross_sell_repartitions_to_generate_and_rank_pairs(
    spark, store, written_plans
):
    plans = "\n".join(
        [get_physical_plan(affinity.cross_sell(spark, store)), *written_plans]
    )
    for key_pattern in (r"basket#\d+L", r"item_a#\d+L, item_b#\d+L"):
        assert re.search(
            rf"hashpartitioning\({key_pattern}, \d+\), REPARTITION_BY_NUM", plans
        )


def test_basket_reports_in_one_run_share_a_single_shuffle(spark, awkward_store):
    shared_store = SharingStore(FolderStore(spark, awkward_store), DATABASE_TABLES)
    input_file_sets = set()
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: 10}):
        for report in (
            affinity.basket_genres,
            affinity.basket_albums,
            affinity.basket_artists,
        ):
            result = report(spark, shared_store)
            input_file_sets.add(frozenset(result.inputFiles()))
            assert "Exchange" not in get_physical_plan(result)
            assert_matches_sql(result, report, awkward_store)
    assert len(input_file_sets) == 1


def test_employee_sales_sizes_customer_count_partitions_by_line_count(
    spark, lopsided_store
):
    result = staff.employee_sales(spark, lopsided_store)
    plan = get_physical_plan(result)
    assert_repartitioned(
        plan, ["employee_id", "customer_id"], lopsided_store["invoice_line"].count()
    )
    assert not re.search(r"customer_id#\d+L, \d+\), ENSURE_REQUIREMENTS", plan)
    assert_matches_sql(result, staff.employee_sales, lopsided_store.folder)
