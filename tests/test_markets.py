"""Test change point detection against brute-force search, and backtest the sales forecasts."""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, year

from spinledger import FolderStore
from spinledger.models.markets import market_turning_points, sales_forecast
from spinledger.operators.change_points import fit_linear_segments
from spinledger.operators.smoothing import forecast_series, reconcile_forecasts
from tests.stores import invoice
from tests.support import (
    connect_duckdb,
    make_df,
    collect_sorted,
    get_sample_tables_path,
    write_store,
)

SEASONAL_FACTORS = np.array(
    [1.0, 0.8, 0.8, 0.9, 1.0, 0.9, 0.7, 0.8, 1.0, 1.1, 1.2, 1.8]
)


def iter_segmentations(n: int, min_length: int, start: int = 0) -> Iterator[list[int]]:
    yield [start]
    for next_start in range(start + min_length, n - min_length + 1):
        yield from (
            [start, *rest] for rest in iter_segmentations(n, min_length, next_start)
        )


def reference_segment_fit(
    values: np.ndarray, starts: list[int]
) -> tuple[list[float], float]:
    """Return the per-segment slopes and the total penalized cost of a segmentation."""
    cost, slopes = 0.0, []
    for segment in np.split(values, starts[1:]):
        x = np.arange(len(segment)) - (len(segment) - 1) / 2
        y = segment - segment.mean()
        slopes.append(x @ y / (x @ x or 1))
        cost += np.sum((y - slopes[-1] * x) ** 2)
        cost += (
            np.log(len(values)) * np.mean(np.diff(values) ** 2)
            if len(values) > 1
            else 0
        )
    return slopes, cost


def write_monthly_store(folder, **series: np.ndarray) -> str:
    """Write a store with one invoice per country and nonzero month, starting in January 2017."""
    invoice_args = [
        (1, f"{2017 + month // 12}-{month % 12 + 1:02}-15", f"{billed:.2f}", country)
        for country, values in series.items()
        for month, billed in enumerate(values)
        if billed
    ]
    return write_store(
        folder, invoice=[invoice(n, *args) for n, args in enumerate(invoice_args)]
    )


def query_monthly_billing(folder: str) -> dict[tuple, float]:
    rows = connect_duckdb(folder).sql(
        """SELECT billing_country, date_trunc('month', invoice_date)::DATE, sum(total)::DOUBLE
        FROM invoice GROUP BY ALL"""
    )
    return {row[:2]: row[2] for row in rows.fetchall()}


@pytest.mark.parametrize(
    "n, shortest", [(1, 6), (2, 6), (5, 6), (9, 1), (17, 3), (30, 6)]
)
def test_segmentation_has_minimum_cost(n, shortest):
    rng = np.random.default_rng(n)
    for level in (0, 1e9):
        values = level + np.cumsum(np.cumsum(rng.normal(size=n))) + rng.normal(size=n)
        starts, slopes, cost = fit_linear_segments(values, shortest)
        assert starts in list(iter_segmentations(n, shortest))
        assert [*slopes, cost] == pytest.approx(
            np.hstack(reference_segment_fit(values, starts)), abs=1e-6
        )
        assert cost == pytest.approx(
            min(
                reference_segment_fit(values, c)[1]
                for c in iter_segmentations(n, shortest)
            )
        )


def test_detects_synthetic_change_point_and_ignores_seasonality(spark, tmp_path):
    months = np.arange(48)
    seasonal = 300 * np.tile(SEASONAL_FACTORS - 1, 4)
    noise = np.random.default_rng(1).normal(0, 5, 48)
    trend = 1000 + 20 * months - 50 * np.maximum(months - 29.5, 0)
    store = write_monthly_store(
        tmp_path, Peru=trend + seasonal + noise, Chad=900 + seasonal + noise
    )
    result = (
        market_turning_points(spark, store)
        .select("country", "phase_start", "slope")
        .distinct()
    )
    assert collect_sorted(result.where(F.abs("slope") > 1)) == [
        ("Peru", date(2017, 1, 1), pytest.approx(20, abs=1)),
        ("Peru", date(2019, 7, 1), pytest.approx(-30, abs=1)),
    ]


def test_decomposition_matches_reference_for_every_country_and_month(
    spark, awkward_store
):
    billing = query_monthly_billing(awkward_store)
    months = pd.date_range(min(key[1] for key in billing), "2020-12-01", freq="MS")
    result = (
        market_turning_points(spark, awkward_store).orderBy("sale_month").toPandas()
    )
    assert set(result.country) == {key[0] for key in billing}
    for _, group in result.groupby("country", dropna=False):
        billed = pd.Series(
            [billing.get((group.country.iloc[0], m.date()), 0) for m in months]
        )
        trend = billed.rolling(12).mean().rolling(2).mean().shift(-6)
        monthly_means = (billed - trend).groupby(months.month).mean()
        assert np.allclose(group.billed, billed)
        assert np.allclose(
            group.seasonal, monthly_means[months.month] - monthly_means.mean()
        )
        starts = np.flatnonzero(group.sale_month == group.phase_start).tolist()
        slopes, cost = reference_segment_fit(
            (group.billed - group.seasonal).to_numpy(), starts
        )
        assert np.allclose(group.slope.iloc[starts], slopes) and np.allclose(
            group.cost, cost
        )


@pytest.mark.parametrize("n_months", [0, 1, 23])
def test_short_history_has_no_seasonal_component(spark, tmp_path, n_months):
    store = write_monthly_store(tmp_path, Peru=np.arange(n_months) + 7.0)
    result = market_turning_points(spark, store).select("seasonal", "slope", "cost")
    expected_row = (0, n_months > 1, pytest.approx(np.log(max(n_months, 1))))
    assert collect_sorted(result) == [expected_row] * n_months


def test_smoothing_learns_trend_and_seasonality_from_series():
    true_values = (1000 + 30 * np.arange(51)) * np.resize(SEASONAL_FACTORS, 51)
    values = true_values[:48] * np.random.default_rng(2).normal(1, 0.01, 48)
    assert forecast_series(values, SEASONAL_FACTORS[::-1], 3)[0] == pytest.approx(
        true_values[48:], rel=0.05
    )
    assert forecast_series(np.array([18.0]), SEASONAL_FACTORS, 2)[0] == pytest.approx(
        [10, 8]
    )
    assert not forecast_series(np.array([-5.0, *[0] * 30]), SEASONAL_FACTORS, 3)[
        0
    ].any()


def test_reconciliation_matches_weighted_least_squares(spark):
    forecasts = np.array([10.0, 20.0, 5.0, 50.0])
    variances = np.array([1.0, 9.0, 2.0, 3.0])
    rows = [(0, *pair) for pair in zip(forecasts, variances)]
    schema = "month int, forecast double, variance double"
    components = make_df(spark, rows[:3], schema)
    total = make_df(spark, rows[3:], schema)
    result = reconcile_forecasts(components, total, ["month"])
    summing_matrix = np.vstack([np.eye(3), np.ones(3)])
    std_devs = np.sqrt(variances)
    expected = np.linalg.lstsq(
        summing_matrix / std_devs[:, None], forecasts / std_devs
    )[0]
    assert sorted(row.forecast for row in result.collect()) == pytest.approx(
        sorted(expected)
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecasts_beat_seasonal_naive_baseline(spark, scale):
    billing = query_monthly_billing(get_sample_tables_path(scale))
    backtest = sales_forecast(spark, get_sample_tables_path(scale)).where(
        "scope = 'country'"
    )
    backtest = backtest.where(year("origin") == 2020).toPandas()
    keys = zip(backtest.country, backtest.sale_month)
    naive = [
        billing.get((country, month.replace(year=2019)), 0) for country, month in keys
    ]
    actual = backtest.actual_billed
    assert (
        np.abs(actual - backtest.forecast_billed).sum()
        < 0.9 * np.abs(actual - naive).sum()
    )


def test_forecasts_cover_known_countries_and_sum_to_total(
    spark, awkward_store, empty_store
):
    billing = query_monthly_billing(awkward_store)
    result = sales_forecast(spark, awkward_store).toPandas()
    assert (
        np.isfinite(result.forecast_billed).all()
        and (result.forecast_billed >= 0).all()
    )
    assert result.sale_month.nunique() == 15
    for (origin, month), rows in result.groupby(["origin", "sale_month"]):
        total_row = rows[rows.scope == "all"].squeeze()
        country_rows = rows[rows.scope == "country"]
        expected = {
            country: billing.get((country, month), 0)
            for country, m in billing
            if m < origin
        }
        assert dict(
            zip(country_rows.country, country_rows.actual_billed)
        ) == pytest.approx(expected)
        assert total_row.forecast_billed == pytest.approx(
            country_rows.forecast_billed.sum()
        )
    assert sales_forecast(spark, empty_store).collect() == []


def test_future_invoices_do_not_leak_into_forecasts(spark, tmp_path):
    folder = write_monthly_store(
        tmp_path, Peru=100 * np.tile(SEASONAL_FACTORS, 4), Chad=np.arange(48) // 40 * 9
    )
    store = FolderStore(spark, folder)
    origin = date(2020, 4, 1)
    truncated_store = store.replace(
        invoice=store["invoice"].where(col("invoice_date") < origin)
    )
    is_at_origin = col("origin") == origin
    full, truncated = (
        sales_forecast(spark, source).where(is_at_origin)
        for source in (store, truncated_store)
    )
    assert collect_sorted(full.drop("actual_billed")) == collect_sorted(
        truncated.drop("actual_billed")
    )
    may_forecasts = full.where(F.month("sale_month") == 5).drop(
        "origin", "scope", "sale_month"
    )
    assert collect_sorted(may_forecasts) == [
        (None, 109, pytest.approx(100)),
        ("Peru", 100, pytest.approx(100)),
    ]
