"""Test the models against holdout periods and simple baselines, and on sparse or empty data."""

from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from spinledger import FolderStore
from spinledger.models.churn import churn_prediction
from spinledger.models.clusters import customer_clusters
from spinledger.models.recommendations import artist_recommendations
from spinledger.models.risk_factors import churn_risk_factors
from spinledger.models.spend import lifetime_value_prediction
from tests.stores import invoice
from tests.support import (
    connect_duckdb,
    collect_sorted,
    get_sample_tables_path,
    session_settings,
    write_store,
)


@pytest.fixture(scope="module")
def sample():
    return get_sample_tables_path("sf0.01")


@pytest.fixture(scope="module")
def run(spark):
    @cache
    def run_model(model, source) -> pd.DataFrame:
        result = model(spark, source)
        return pd.DataFrame(collect_sorted(result), columns=result.columns)

    return run_model


@pytest.fixture(params=["sample", "awkward_store", "corner_shop", "empty_store"])
def any_store(request):
    return request.getfixturevalue(request.param)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def query_buyers_before_cutoff(store: str, cutoff: str) -> pd.DataFrame:
    query = """
        SELECT customer_id, max(invoice_date) FILTER (invoice_date < $cutoff) AS last_purchase,
               NOT bool_or(invoice_date >= $cutoff AND year(invoice_date) = 2020) AS churned,
               coalesce(sum(total) FILTER (year(invoice_date) = 2019), 0)::DOUBLE AS prior_billed,
               coalesce(sum(total) FILTER (year(invoice_date) = 2020), 0)::DOUBLE AS actual_billed
        FROM invoice GROUP BY ALL HAVING last_purchase IS NOT NULL ORDER BY customer_id
    """
    return connect_duckdb(store).execute(query, {"cutoff": pd.Timestamp(cutoff)}).df()


@pytest.mark.parametrize(
    ("model", "cutoff", "forecast"),
    [
        (churn_prediction, "2020-07-01", ["churn_probability"]),
        (lifetime_value_prediction, "2020-01-01", ["predicted_billed"]),
        (artist_recommendations, "2020-07-01", ["artist_id", "score"]),
        (customer_clusters, "2100-01-01", ["cluster_id"]),
    ],
    ids=["churn", "spend", "recommendations", "clusters"],
)
def test_predictions_are_unaffected_by_future_rows_duplicates_and_partitioning(
    spark, run, sample, model, cutoff, forecast
):
    store = FolderStore(spark, sample)
    events = store["campaign_event"].where(col("ts") < cutoff)
    modified_store = store.replace(
        invoice=store["invoice"].where(col("invoice_date") < cutoff).repartition(5),
        campaign_event=events.union(events),
    )
    expected = run(model, sample)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert run(model, modified_store)[forecast].equals(expected[forecast])


class TestChurnPrediction:
    def test_scores_every_buyer_before_cutoff(self, run, any_store):
        result = run(churn_prediction, any_store)
        expected = query_buyers_before_cutoff(any_store, "2020-07-01")
        assert result.customer_id.tolist() == expected.customer_id.tolist()
        assert result.churned.tolist() == expected.churned.tolist()
        assert result.churn_probability.between(0, 1).all()

    def test_beats_recency_baseline_and_is_calibrated(self, run, sample):
        result = run(churn_prediction, sample)
        buyers = query_buyers_before_cutoff(sample, "2020-07-01")
        recency_auc = 1 - roc_auc(buyers.last_purchase, buyers.churned)
        assert roc_auc(result.churn_probability, result.churned) > recency_auc
        assert result.churn_probability.mean() == pytest.approx(
            result.churned.mean(), abs=0.05
        )


class TestSpendPrediction:
    def test_predicts_spend_for_every_buyer_before_cutoff(self, run, any_store):
        result = run(lifetime_value_prediction, any_store)
        expected = query_buyers_before_cutoff(any_store, "2020-01-01")
        for col_name in ("customer_id", "prior_billed", "actual_billed"):
            assert result[col_name].tolist() == expected[col_name].tolist()
        assert result.predicted_billed.between(0, 1e9).all()

    @pytest.mark.parametrize("guest_share", [0, 1 / 3])
    def test_beats_prior_year_baseline(self, spark, run, sample, guest_share):
        store = FolderStore(spark, sample)
        is_guest = F.abs(F.hash("invoice_id") / 2**31) < guest_share
        skewed_id = when(is_guest, 1).otherwise(col("customer_id"))
        skewed_store = store.replace(
            invoice=store["invoice"].withColumn("customer_id", skewed_id)
        )
        result = run(lifetime_value_prediction, skewed_store)
        errors = (
            result[["predicted_billed", "prior_billed"]]
            .sub(result.actual_billed, axis=0)
            .abs()
        )
        assert errors.predicted_billed.mean() < 0.95 * errors.prior_billed.mean()
        assert result.predicted_billed.sum() == pytest.approx(
            result.actual_billed.sum(), rel=0.2
        )


class TestClusters:
    def test_assigns_every_buyer_and_identical_features_share_a_cluster(
        self, run, any_store
    ):
        result = run(customer_clusters, any_store)
        expected = connect_duckdb(any_store).execute("""
            SELECT customer_id, max(invoice_date)::DATE - min(invoice_date)::DATE,
                   count(*), sum(total)::DOUBLE
            FROM invoice GROUP BY ALL ORDER BY ALL
        """)
        assert [
            row[:4] for row in result.itertuples(index=False)
        ] == expected.fetchall()
        assert result.cluster_id.between(0, 3).all()
        assert (
            result.groupby(list(result.columns[1:4])).cluster_id.nunique() == 1
        ).all()

    def test_clusters_converge_with_lower_inertia_than_spend_quartiles(
        self, run, sample
    ):
        result = run(customer_clusters, sample)
        points = np.c_[
            result.tenure_days, np.log(result.n_invoices), np.log1p(result.billed)
        ]
        points = (points - points.mean(axis=0)) / points.std(axis=0)

        def squared_distances(labels):
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in range(4)]
            )
            return ((points[:, None] - centroids) ** 2).sum(axis=2)

        def inertia(labels):
            return squared_distances(labels)[np.arange(len(points)), labels].sum()

        quartiles = pd.qcut(result.billed.rank(method="first"), 4, labels=False)
        assert (
            squared_distances(result.cluster_id).argmin(axis=1) == result.cluster_id
        ).mean() > 0.98
        assert inertia(result.cluster_id) < 0.9 * inertia(quartiles)

    def test_identical_buyers_form_one_cluster(self, run, tmp_path):
        store = write_store(
            tmp_path, invoice=[invoice(n, n, "2020-01-01") for n in range(9)]
        )
        assert set(run(customer_clusters, store).cluster_id) == {0}


class TestRecommendations:
    @staticmethod
    def collections(store: str) -> tuple[dict, dict]:
        train = defaultdict(set)
        holdout = defaultdict(set)
        purchases = connect_duckdb(store).execute("""
            SELECT DISTINCT customer_id, artist_id, invoice_date < '2020-07-01'
            FROM invoice JOIN invoice_line USING (invoice_id)
            JOIN track USING (track_id) JOIN album USING (album_id)
        """)
        for customer, artist, is_before_cutoff in purchases.fetchall():
            (train if is_before_cutoff else holdout)[customer].add(artist)
        return train, holdout

    def test_returns_ranked_top_five_excluding_purchased_artists(self, run, any_store):
        train, _ = self.collections(any_store)
        candidate_artists = set().union(*train.values())
        recommendations = defaultdict(list)
        for row in run(artist_recommendations, any_store).itertuples():
            recommendations[row.customer_id].append(row)
        assert set(recommendations) <= set(train)
        for customer, artists in train.items():
            rows, eligible = recommendations[customer], candidate_artists - artists
            assert [row.rnk for row in rows] == list(
                range(1, min(5, len(eligible)) + 1)
            )
            assert len({row.artist_id for row in rows} & eligible) == len(rows)
            assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))

    def test_beats_popularity_baseline(self, run, sample):
        train, holdout = self.collections(sample)
        buyer_counts = Counter(
            artist for artists in train.values() for artist in artists
        )
        popular_artists = sorted(
            buyer_counts, key=lambda artist: (-buyer_counts[artist], artist)
        )
        baseline_hits = sum(
            len(
                holdout[customer].intersection(
                    [a for a in popular_artists if a not in artists][:5]
                )
            )
            for customer, artists in train.items()
        )
        result = run(artist_recommendations, sample).itertuples()
        assert (
            sum(row.artist_id in holdout[row.customer_id] for row in result)
            > 1.2 * baseline_hits
        )


class TestRiskFactors:
    def test_simulated_risk_factor_ranks_first(self, run, tmp_path):
        rng = np.random.default_rng(1)
        countries = rng.choice(
            ["Chad", "Peru", "Fiji"], 900, p=[0.45, 0.3, 0.25]
        ).tolist()
        invoices = [
            invoice(n, n, f"2019-{rng.integers(1, 13):02}-10") for n in range(900)
        ]
        invoices += [
            invoice(1000 + n, n, "2020-12-31")
            for n, country in enumerate(countries)
            if rng.random() < (0.2 if country == "Chad" else 0.8)
        ]
        customers = [
            (n, "A", "B", None, None, None, country)
            for n, country in enumerate(countries)
        ]
        store = write_store(tmp_path, invoice=invoices, store_customer=customers)

        result = run(churn_risk_factors, store).set_index("factor")
        assert set(result.outcome) == {"lapsed"}
        assert set(result.index[result.significant]) == {
            f"lives in {name}" for name in countries
        }
        assert result.index[result.odds_ratio_low > 1].tolist() == ["lives in Chad"]
        chad = result.loc["lives in Chad"]
        assert (
            chad.rnk == 1
            and 2 < chad.odds_ratio_low < chad.odds_ratio < chad.odds_ratio_high
        )
        assert chad.odds_ratio_low < (0.8 / 0.2) / (0.2 / 0.8) < chad.odds_ratio_high
        assert (chad.risk_high_pct, chad.risk_low_pct) == pytest.approx((80, 20), abs=5)

    def test_detects_small_country_and_city_risk_factors(self, run, tmp_path):
        rng = np.random.default_rng(2)
        countries = [
            f"Land {rank}" for rank in range(1, 13) for _ in range(200 - 12 * rank)
        ]
        cities = ["Alba" if n < 50 else None for n in range(len(countries))]
        locations = list(enumerate(zip(cities, countries)))
        invoices = [
            invoice(n, n, f"2019-{rng.integers(1, 13):02}-10") for n, _ in locations
        ]
        invoices += [
            invoice(5000 + n, n, "2020-12-31")
            for n, location in locations
            if rng.random() < (0.15 if {"Alba", "Land 10"} & {*location} else 0.8)
        ]
        customers = [
            (n, "A", "B", None, city, None, country) for n, (city, country) in locations
        ]
        store = write_store(tmp_path, invoice=invoices, store_customer=customers)

        result = run(churn_risk_factors, store)
        assert set(result.factor[result.rnk <= 2]) == {
            "lives in Land 10",
            "lives in the city Alba, Land 1",
        }
        assert (result.trait == "location").sum() == 13

    def test_small_sample_reports_both_outcomes(self, run):
        result = run(churn_risk_factors, get_sample_tables_path("sf0.001"))
        assert set(result.outcome[result.trait == "frequency"]) == {"lapsed", "reduced"}

    def test_evaluates_all_traits_for_both_outcomes(self, run, sample):
        result = run(churn_risk_factors, sample)
        traits = {"location", "tenure", "frequency", "spend", "taste"}
        traits_by_outcome = result.groupby("outcome").trait.agg(set)
        assert dict(traits_by_outcome) == {"lapsed": traits, "reduced": traits}
        recency = result.set_index(["outcome", "factor"]).loc[
            "lapsed", "days since last purchase"
        ]
        assert recency.odds_ratio_low > 1

    def test_odds_ratios_are_finite_on_sparse_data(self, run, any_store):
        result = run(churn_risk_factors, any_store)
        assert np.isfinite(result.odds_ratio.astype(float)).all()
        assert result.columns[0] == "outcome"
