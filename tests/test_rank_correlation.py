"""Test Kendall's tau against a brute-force pairwise reference implementation."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from spinledger.operators.rank_correlation import kendall_tau, count_weighted_inversions
from spinledger.operators.skew import MAX_GROUP_ROWS_KEY
from tests.support import assert_same_rows, make_df, get_physical_plan, session_settings


def reference_kendall_tau(x: np.ndarray, y: np.ndarray) -> float | None:
    x_signs, y_signs = (np.sign(values[:, None] - values) for values in (x, y))
    denominator = np.sqrt(np.abs(x_signs).sum() * np.abs(y_signs).sum())
    return float((x_signs * y_signs).sum() / denominator) if denominator else None


def test_weighted_inversion_count_matches_reference():
    rng = np.random.default_rng(1)
    for n in range(1, 70):
        values = rng.integers(9, size=n)
        weights = rng.integers(1, 5, size=n)
        inversion_mask = np.triu(values[:, None] > values)
        assert (
            count_weighted_inversions(values, weights)
            == weights @ inversion_mask @ weights
        )
    assert (
        count_weighted_inversions(np.array([1, 0]), np.array([2**40, 2**40])) == 2**80
    )


@pytest.mark.parametrize("strip_points", [1, 10_000], ids=["in a grid", "in one strip"])
def test_kendall_tau_matches_reference(spark, strip_points):
    rng = np.random.default_rng(2)
    x = rng.normal(size=1500)
    samples = {
        "no ties": (x, x + rng.normal(size=1500)),
        "one hot point": (
            np.maximum(x, 0),
            np.maximum(x, 0) * rng.integers(-3, 2, size=1500),
        ),
        None: (rng.integers(4, size=600), rng.integers(90, size=600)),
        "reversed": (x[:200], -x[:200]),
        "constant": (np.ones(50), x[:50]),
        "alone": (x[:1], x[:1]),
    }
    rows = [
        (name, float(a), float(b))
        for name, arrays in samples.items()
        for a, b in zip(*arrays)
    ]
    points_df = make_df(
        spark, [*rows, ("alone", None, 1.0)], "sample string, a double, b double"
    )
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: 300}):
        actual = kendall_tau(points_df, ["sample"], "a", "b", strip_points).collect()
    assert_same_rows(
        actual,
        [
            (name, len(a), reference_kendall_tau(a, b))
            for name, (a, b) in samples.items()
        ],
    )


def test_kendall_tau_avoids_single_partition_and_cross_joins(spark, monkeypatch):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    points_df = spark.range(200_000).selectExpr(
        "0 AS sample", "id AS a", "(id + 50000) % 200000 AS b"
    )
    result = kendall_tau(points_df, ["sample"], "a", "b", strip_points=5_000)
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop",
        "".join([*plans, get_physical_plan(result)]),
    )
    assert result.first().tau == pytest.approx(
        1 - 4 * 50_000 * 150_000 / (200_000 * 199_999)
    )
