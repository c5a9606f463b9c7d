"""Test the blocked k-nearest-neighbour join against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from spinledger.llm import neighbours
from spinledger.llm.neighbours import nearest_neighbours
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (vectors.astype(float) * vectors[query_id].astype(float)).sum(axis=1)
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -float(neg_score))
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


@pytest.mark.parametrize("block_rows", [37, 8192])
def test_matches_brute_force_across_block_sizes_ties_and_scales(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(neighbours, "_LISTS_PER_MERGE", 6)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 24)) * rng.choice([1e-20, 1, 1, 3], size=(900, 1))
    vectors[::3] = vectors[1]
    vectors[2:300:6] = vectors[1] * (1 + 1e-4 * rng.normal(size=(50, 24)))
    vectors = vectors.astype(np.float32)
    df = with_conflicting_columns(
        make_df(spark, enumerate(vectors.tolist()), SCHEMA), "score", "dimension"
    )
    actual = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), block_rows=block_rows)
    assert_same_rows(actual.collect(), brute_force_knn(vectors, range(0, 900, 20), 20))


def test_quantised_codes_prune_most_candidate_pairs():
    vectors = np.random.default_rng(2).normal(size=(2050, 64)).tolist()
    queries, block = (
        neighbours._quantise(pa.table({"embedding": part}))
        for part in (vectors[:50], vectors[50:])
    )
    rows, _ = neighbours._find_candidate_pairs(
        queries, block, np.zeros((50, 2000), bool), 20
    )
    assert block.codes.dtype == np.int8 and 50 * 20 <= len(rows) < 50 * 60


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [2, 1]),
        (2, [2, 1]),
        (2, [-1, 5]),
        (3, [-1, 0]),
        (4, [1, 1, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("-inf"), 1],
    ]
    df = make_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])], SCHEMA
    )
    assert collect_sorted(nearest_neighbours(df, df)) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, -1.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, -2.0),
        (3, 1, 1, -1.0),
        (3, 2, 2, -2.0),
    ]
    self_match = nearest_neighbours(df, df.filter("vec_id = 3"), k=1, exclude_own=False)
    assert collect_sorted(self_match) == [(3, 1, 3, 1.0)]


def test_returns_no_rows_without_candidates_or_queries(spark):
    single_row_df = make_df(spark, [(1, [1.0])], SCHEMA)
    empty_df = make_df(spark, [], SCHEMA)
    for vectors, queries in (
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ):
        assert nearest_neighbours(vectors, queries).collect() == []
