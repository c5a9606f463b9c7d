"""Test control matching against brute-force search, and effect estimates on simulated data."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from spinledger import FolderStore
from spinledger.models.campaign_effect import (
    campaign_match_balance,
    campaign_matched_effect,
)
from spinledger.operators.bootstrap import bootstrap_mean_intervals
from spinledger.operators.matching import match_controls, with_propensity
from spinledger.operators.skew import MAX_GROUP_ROWS_KEY
from tests.stores import make_edge_case_tables, event, invoice
from tests.support import (
    connect_duckdb,
    make_df,
    collect_sorted,
    get_sample_tables_path,
    session_settings,
    write_store,
)

CANDIDATES_SQL = """
    SELECT campaign_id, customer_id,
           ln(count(*) FILTER (invoice_date < start_date)) AS frequency,
           start_date - (max(invoice_date) FILTER (invoice_date < start_date))::DATE AS idle_days,
           coalesce(sum(total) FILTER (invoice_date >= start_date AND invoice_date < end_date), 0)
               ::DOUBLE AS spent,
           EXISTS (SELECT 1 FROM campaign_event AS e
                   WHERE e.campaign_id = c.campaign_id AND e.customer_id = s.customer_id
                     AND ts >= start_date AND ts < end_date) AS reached
    FROM campaign AS c JOIN store_customer AS s USING (country) JOIN invoice USING (customer_id)
    GROUP BY campaign_id, customer_id, start_date, end_date
    HAVING min(invoice_date) < start_date
"""


def get_validated_matches(spark, folder: str) -> tuple:
    """Validate matched pairs against the source tables and return treated and control histories."""
    pairs = campaign_matched_effect(spark, folder).toPandas()
    candidates = (
        connect_duckdb(folder)
        .sql(CANDIDATES_SQL)
        .df()
        .set_index(["campaign_id", "customer_id"])
    )
    treated, controls = (
        candidates.loc[list(zip(pairs.campaign_id, pairs[id_col]))]
        for id_col in ("customer_id", "control_id")
    )
    has_control = ~candidates.reached.groupby("campaign_id").transform("all")
    assert sorted(treated.index) == sorted(
        candidates.index[candidates.reached & has_control]
    )
    assert len(pairs) and not controls.reached.any()
    assert np.allclose(
        pairs[["billed", "control_billed"]].T, [treated.spent, controls.spent]
    )

    pair_diffs = (pairs.billed - pairs.control_billed).groupby(pairs.campaign_id)
    margin = 1.95 * pair_diffs.transform("sem").fillna(0)
    assert np.allclose(pairs.effect, pair_diffs.transform("mean"))
    assert (pairs.effect_low <= pairs.effect - margin).all()
    assert (pairs.effect_high >= pairs.effect + margin).all()
    return treated, controls


def test_propensity_score_estimates_log_odds_per_study(spark):
    rng = np.random.default_rng(1)
    rows = [(3, 0, True, 1.0, 2.0)]
    for study, shift in ((1, [1, 0]), (2, [0, -2])):
        for unit, covariates in enumerate(rng.normal(size=(6000, 2))):
            rows.append(
                (
                    study,
                    unit,
                    unit % 3 == 0,
                    *(covariates + np.multiply(shift, unit % 3 == 0)),
                )
            )
    units = make_df(
        spark, rows, "study int, unit int, is_treated boolean, a double, b double"
    )
    result = with_propensity(units, [col("a"), col("b"), lit(5)]).toPandas()
    expected = np.select(
        [result.study == 1, result.study == 2], [result.a, -2 * result.b], 0
    )
    assert np.abs(result.score - expected).mean() < 0.1


@pytest.mark.parametrize(
    "max_group_rows", [10, 10_000], ids=["in slices", "in windows"]
)
def test_matches_control_by_longest_band_prefix_then_nearest_score(
    spark, max_group_rows
):
    rng = np.random.default_rng(2)
    rows = [
        (
            unit % 3,
            unit,
            rng.random() < 0.6,
            rng.integers(40) / 4,
            rng.geometric(0.6, 3).tolist(),
        )
        for unit in range(700)
    ]
    schema = "study int, unit int, is_treated boolean, score double, bands array<int>"
    units = make_df(spark, [*rows, (9, 0, True, 0.0, [1, 1, 1])], schema)
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: max_group_rows}):
        matches = collect_sorted(match_controls(units).select("unit", "control.unit"))

    def distance(a: tuple, b: tuple) -> tuple:
        return sum(a[4][:n] != b[4][:n] for n in (1, 2, 3)), abs(a[3] - b[3])

    assert [unit for unit, _ in matches] == [row[1] for row in rows if row[2]]
    for unit, control in matches:
        candidates = [row for row in rows if row[0] == rows[unit][0] and not row[2]]
        min_distance = min(distance(rows[unit], candidate) for candidate in candidates)
        assert (
            rows[control] in candidates
            and distance(rows[unit], rows[control]) == min_distance
        )


def test_bootstrap_intervals_cover_true_mean_for_clustered_data(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(200, 60, 1)) + rng.normal(size=(200, 60, 5))
    rows = [
        (*index[:2], Decimal(f"{value:.2f}")) for index, value in np.ndenumerate(values)
    ]
    samples = make_df(spark, rows, "sample int, cluster int, value decimal(9, 2)")
    intervals = bootstrap_mean_intervals(
        samples, ["sample"], "value", "cluster"
    ).toPandas()
    assert 0.9 < ((intervals.low < 0) & (intervals.high > 0)).mean() < 0.99
    assert (intervals.high - intervals.low).mean() == pytest.approx(
        2 * 1.96 * (1.2 / 60) ** 0.5, rel=0.05
    )


def test_recovers_true_effect_when_naive_estimate_is_confounded(spark, tmp_path):
    rng = np.random.default_rng(4)
    start = date(2020, 1, 1)
    true_effect = 3
    purchases = []
    events = []
    spend_by_group = {True: [], False: []}
    for customer_id in range(4000):
        is_frequent_buyer = customer_id % 2
        is_treated = bool(rng.random() < (0.1, 0.6)[is_frequent_buyer])
        for days in rng.integers(
            1, 700, 1 + rng.poisson((1, 14)[is_frequent_buyer])
        ).tolist():
            purchases.append((customer_id, str(start - timedelta(days)), "5.00"))
        spend_by_group[is_treated].append(
            5 * rng.poisson((0.3, 4)[is_frequent_buyer]) + true_effect * is_treated
        )
        purchases.append(
            (customer_id, "2020-01-20", str(spend_by_group[is_treated][-1]))
        )
        events += [event(customer_id, customer_id, "2020-01-02")] * is_treated
    store = write_store(
        tmp_path,
        store_customer=[
            (customer_id, "A", "B", None, None, None, "USA")
            for customer_id in range(4000)
        ],
        invoice=[invoice(invoice_id, *row) for invoice_id, row in enumerate(purchases)],
        campaign=[(1, "Winter", "email", "USA", "2020-01-01", "2020-02-01")],
        campaign_event=events,
    )
    result = campaign_matched_effect(spark, store).first()
    assert (
        np.mean(spend_by_group[True]) - np.mean(spend_by_group[False]) > 3 * true_effect
    )
    assert (
        true_effect - 2.5
        < result.effect_low
        < true_effect
        < result.effect_high
        < true_effect + 2.5
    )


def test_treated_and_control_covariates_are_balanced(spark):
    treated, controls = get_validated_matches(spark, get_sample_tables_path("sf0.1"))
    for covariate in ("frequency", "idle_days"):
        assert (
            abs(treated[covariate].mean() - controls[covariate].mean())
            < 0.05 * treated[covariate].std()
        )


def test_balance_report_gives_standardized_mean_differences_of_matched_pairs(spark):
    treated, controls = get_validated_matches(spark, get_sample_tables_path("sf0.01"))
    treated_freq, control_freq = (
        group.frequency.groupby("campaign_id") for group in (treated, controls)
    )
    expected = ((treated_freq.mean() - control_freq.mean()) / treated_freq.std())[
        treated_freq.std() > 1e-9
    ]
    result = campaign_match_balance(spark, get_sample_tables_path("sf0.01")).where(
        "trait = 'log_invoices'"
    )
    result = result.toPandas().set_index("campaign_id").loc[expected.index]
    assert np.allclose(result.gap_after, expected)
    assert result.gap_after.abs().median() < result.gap_before.abs().median() / 3


def test_handles_edge_case_and_empty_stores(spark, tmp_path, empty_store):
    tables = make_edge_case_tables(seed=1)
    for campaign_id, *_, start, end in tables["campaign"]:
        for customer_id in range(-2, 50, 2):
            event_id = 1000 * campaign_id + customer_id
            event_date = start if customer_id % 4 else end
            tables["campaign_event"] += [
                event(event_id, customer_id, str(event_date), "x", campaign_id)
            ] * 2
    get_validated_matches(spark, write_store(tmp_path, **tables))
    for query in (campaign_matched_effect, campaign_match_balance):
        assert query(spark, empty_store).collect() == []


def test_matches_are_unaffected_by_future_invoices_and_partitioning(spark):
    store = FolderStore(spark, get_sample_tables_path("sf0.01"))
    cutoff = date(2019, 6, 1)
    started_campaigns = store["campaign"].where(col("start_date") <= cutoff)
    prior_invoices = store["invoice"].where(col("invoice_date") < cutoff).repartition(5)
    matches = [
        collect_sorted(
            pairs.join(started_campaigns, "campaign_id", "left_semi").select(
                pairs.columns[:3]
            )
        )
        for source in (store, store.replace(invoice=prior_invoices))
        for pairs in [campaign_matched_effect(spark, source)]
    ]
    assert matches[0] and matches[0] == matches[1]
