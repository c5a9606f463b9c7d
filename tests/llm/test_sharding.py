"""Test Hilbert curve invariants, shard assignment against a plain sort, and shard round trips."""

import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from spinledger import FolderStore, Store
from spinledger.llm.hilbert import quantise, with_hilbert_index
from spinledger.llm.queries import sharded_documents
from spinledger.llm.sharding import assign_shards, read_shards, write_shards
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.support import (
    make_df,
    sort_rows,
    get_physical_plan,
    collect_sorted,
    get_sample_tables_path,
    session_settings,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
DIMENSIONS = ["source", "lang", "n_chars"]


def make_skewed_documents() -> list[tuple]:
    """Build synthetic rows, half from one source, with nulls, a long text and many duplicates."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 50_000),
        *[random_text(n, rng.randint(1, 300)) for n in range(600)],
    ]
    sources = ["hot"] * 4 + ["a", "b", "", None]
    rows = [
        (
            doc_id,
            text,
            rng.choice(["de", "en", None]),
            rng.choice(sources),
            text and len(text) or None,
        )
        for doc_id, text in enumerate(texts)
    ]
    return rows + [rows[50]] * 300 + [(None,) * 5] * 3


def group_slots_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("n, bits", [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_adjacent_cells_and_fills_subcubes_contiguously(
    spark, n, bits
):
    axes = [f"x{axis}" for axis in range(n)]
    grid_df = make_df(
        spark, product(range(1 << bits), repeat=n), " int, ".join(axes) + " int"
    )
    path = np.array(
        collect_sorted(
            with_hilbert_index(grid_df, axes, bits, "at").select("at", *axes)
        )
    )
    assert path[:, 0].tolist() == list(range(1 << n * bits))
    assert (np.abs(np.diff(path[:, 1:], axis=0)).sum(axis=1) == 1).all()
    for level in range(1, bits):
        subcubes = (path[:, 1:] >> level).reshape(-1, 1 << n * level, n)
        assert (subcubes == subcubes[:, :1]).all()


@pytest.mark.parametrize(
    "values, kind",
    [
        ([None, *range(-50, 50), 2**62, *[7] * 60], "long"),
        ([None, "", *["hot"] * 30, *map(str, range(40)), "é", "\U0001f3b5"], "string"),
        ([-np.inf, 1e-300, 0.1 + 0.2, 0.3, np.inf], "double"),
    ],
)
def test_quantise_buckets_values_by_midrank(spark, values, kind):
    df = make_df(spark, zip(values, values), f"value {kind}, cell {kind}")
    sorted_values = sorted(values, key=lambda value: (value is not None, value))
    midranks = {
        value: sorted_values.index(value) + values.count(value) / 2 for value in values
    }
    expected = {
        value: int(midrank / len(values) * 16) for value, midrank in midranks.items()
    }
    assert dict(quantise(df, ["cell"], 4).collect()) == expected


def test_shards_are_contiguous_hilbert_index_ranges(spark):
    cells = [
        (doc_id, *point) for doc_id, point in enumerate(product(range(16), repeat=2))
    ]
    grid_df = make_df(spark, cells, "doc_id long, x int, y int")
    indexed_df = with_hilbert_index(
        grid_df.selectExpr("doc_id", "x * 16 x", "y * 16 y"), "xy", 8, "at"
    )
    shards = group_slots_by_shard(
        assign_shards(grid_df.repartition(5), ["x", "y"], 7).collect()
    )
    assert [row.doc_id for rows in shards.values() for row in rows] == [
        row.doc_id for row in indexed_df.orderBy("at").collect()
    ]


def test_shard_sizes_are_balanced_despite_skew_duplicates_and_nulls(spark):
    rows = make_skewed_documents()
    docs_df = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "shard", "row", "place", "weight", "key"
    )
    sharded_df = assign_shards(docs_df.repartition(4), DIMENSIONS, 24)
    assert not re.search("Python|Pandas|Arrow|Join", get_physical_plan(sharded_df))
    actual = sharded_df.collect()
    assert sort_rows(row[:-2] for row in actual) == sort_rows(
        (*row, *["clash"] * 4) for row in rows
    )
    sizes = [len(shard_rows) for shard_rows in group_slots_by_shard(actual).values()]
    assert len(sizes) == 24 and max(sizes) - min(sizes) <= 1
    with session_settings(spark, {"spark.sql.shuffle.partitions": 11}):
        assert collect_sorted(assign_shards(docs_df, DIMENSIONS, 24)) == sort_rows(
            actual
        )


def test_shard_weights_deviate_from_mean_by_at_most_max_row_weight(spark):
    docs_df = make_df(spark, make_skewed_documents(), DOCUMENTS_SCHEMA).where(
        "doc_id IS DISTINCT FROM 8"
    )
    shards = group_slots_by_shard(
        assign_shards(docs_df, DIMENSIONS, 10, col("n_chars")).collect()
    )
    weights = np.array(
        [sum(row.n_chars or 1 for row in shard_rows) for shard_rows in shards.values()]
    )
    assert len(shards) == 10 and np.abs(weights - weights.mean()).max() < 3000


def test_range_filter_on_any_dimension_prunes_most_files(spark, tmp_path):
    points_df = spark.range(20_000).selectExpr(
        "id AS doc_id",
        "pmod(hash(id), 1000) AS x",
        "exp(pmod(hash(id, 1), 1000) / 50) AS y",
    )
    output_dir, axes = str(tmp_path), ["x", "y"]
    manifest = write_shards(
        assign_shards(points_df, axes, 64), output_dir, axes
    ).toPandas()
    assert manifest.n_rows.sum() == 20_000
    for column, low, high in [("x", 500, 520), ("y", 30.0, 40.0), ("x", -9, -1)]:
        filtered_df = read_shards(spark, output_dir, {column: (low, high)})
        assert collect_sorted(filtered_df.drop("shard", "slot")) == collect_sorted(
            points_df.where(col(column).between(low, high))
        )
        assert len(filtered_df.inputFiles()) < 0.3 * len(manifest)
    with pytest.raises(FileExistsError):
        write_shards(points_df, output_dir, axes)


def test_written_shards_contain_every_document(spark):
    sample_df = FolderStore(spark, get_sample_tables_path("sf0.01"))["documents"]
    docs_df = sample_df.unionByName(
        make_df(spark, make_skewed_documents()[:9], DOCUMENTS_SCHEMA)
    )
    actual = sharded_documents(spark, Store.from_frames(documents=docs_df)).collect()
    contents = [(row.doc_id, (row.text or "").encode()) for row in docs_df.collect()]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows") for doc_id, text in contents
    ]
    assert sort_rows(row[:4] for row in actual) == sort_rows(expected)
    assert Counter(map(len, group_slots_by_shard(actual).values())) == {42: 23, 43: 1}


@pytest.mark.parametrize("n_rows", [0, 2])
def test_handles_fewer_rows_than_shards(spark, n_rows):
    docs_df = make_df(spark, make_skewed_documents()[:n_rows], DOCUMENTS_SCHEMA)
    docs_df = with_conflicting_columns(docs_df, "file", "lowest", "_metadata")
    sharded_df = sharded_documents(spark, Store.from_frames(documents=docs_df))
    assert (
        collect_sorted(sharded_df.select("shard", "slot")) == [(0, 0), (12, 0)][:n_rows]
    )
