"""Check reports against hand-computed results, mostly on the nine-invoice ``corner_shop`` fixture.

Its customers with purchases, as id (tenure in months, invoice count, spend): 1 (46, 3, 6.00),
2 (0, 1, 2.00), 3 (43, 2, 5.00), 4 (44, 2, 3.00) and 6 (0, 1, 3.00). The first three are in the USA.
"""

import math
from datetime import date, datetime

import pytest

from spinledger.registry import discover_queries
from spinledger.reports import catalogue_lists, invoice_lists, risk
from tests.stores import event, invoice
from tests.support import assert_same_rows, collect_sorted, write_store

LOYAL = "loyal high-value"
AT_RISK = "at-risk"
LOW = "low ROI"
QUERIES = discover_queries()

SMALL_STORE_EXPECTED_ROWS = {
    "value_quadrants": [
        (1, 46, 6.0, LOYAL),
        (2, 0, 2.0, LOW),
        (3, 43, 5.0, LOYAL),
        (4, 44, 3.0, AT_RISK),
        (6, 0, 3.0, LOW),
    ],
    "lifetime_value": [
        (1, LOYAL, 6.0, 6 + 72 / 46, (11 + 72 / 46 + 60 / 43) / 2),
        (2, LOW, 2.0, 26.0, 32.5),
        (3, LOYAL, 5.0, 5 + 60 / 43, (11 + 72 / 46 + 60 / 43) / 2),
        (4, AT_RISK, 3.0, 3 + 36 / 44, 3 + 36 / 44),
        (6, LOW, 3.0, 39.0, 32.5),
    ],
    "tenure_habits": [
        ("Long-term Customer", 3, 7 / 3, 9 / 7, 14.0, 14 / 3),
        ("Short-term Customer", 2, 1.0, 2.0, 5.0, 2.5),
    ],
    "tenure_distribution": [(0, 2, 5.0), (43, 1, 5.0), (44, 1, 3.0), (46, 1, 6.0)],
    "quadrant_lapse_rate": [
        ("high potential", 1, 0, 0.0, 5.0, 0.0),
        (LOW, 2, 1, 50.0, 3.0, 2.0),
        (LOYAL, 1, 1, 100.0, 5.0, 5.0),
    ],
    "cohort_retention": [
        (date(2017, 1, 1), 0, 1, 1, 100.0, 3.0),
        (date(2017, 1, 1), 1, 1, 1, 100.0, 2.0),
        (date(2017, 1, 1), 47, 1, 1, 100.0, 1.0),
        (date(2017, 2, 1), 0, 1, 1, 100.0, 1.0),
        (date(2017, 2, 1), 43, 1, 1, 100.0, 4.0),
        (date(2017, 3, 1), 0, 2, 2, 100.0, 3.0),
        (date(2017, 3, 1), 44, 2, 1, 50.0, 2.0),
        (date(2020, 12, 1), 0, 1, 1, 100.0, 3.0),
    ],
    "repeat_customers": [(2017, 4, 1, 25.0), (2020, 4, 0, 0.0)],
    "basket_albums": [(1, 2, "Dawn"), (1, 2, "Noon")],
    "basket_artists": [(1, 2, "Alder"), (1, 2, "Birch")],
    "basket_sizes": [(1, 6), (2, 1), (3, 1)],
    "weekday_sales": [(2, 2, 6.0), (3, 4, 7.0), (5, 2, 4.0), (7, 1, 2.0)],
    "best_months": [
        (date(2017, 1, 1), 1, 3.0, 2),
        (date(2017, 2, 1), 2, 3.0, 2),
        (date(2017, 3, 1), 2, 3.0, 2),
        (date(2020, 9, 1), 1, 4.0, 1),
        (date(2020, 11, 1), 1, 2.0, 3),
        (date(2020, 12, 1), 2, 4.0, 1),
    ],
    "billing_totals": [(9, 19.0, datetime(2017, 1, 31), datetime(2020, 12, 30))],
    "billing_places": [
        ("France", None, "Paris"),
        ("Peru", None, "Lima"),
        ("USA", "IL", "Chicago"),
        ("USA", "TX", "Austin"),
        ("USA", "TX", "Paris"),
    ],
    "market_lifespans": [
        ("France", datetime(2017, 3, 1), datetime(2020, 11, 15)),
        ("Peru", datetime(2020, 12, 1), datetime(2020, 12, 1)),
        ("USA", datetime(2017, 1, 31), datetime(2020, 12, 30)),
    ],
    "genre_sell_through": [
        (None, None, 1, 1, 100.0),
        (1, "Rock", 3, 2, 200 / 3),
        (2, "Jazz", 1, 1, 100.0),
        (3, "Folk", 1, 1, 100.0),
    ],
    "genre_prices": [(None, 1.0, 1.0), (1, 4 / 3, 1.4), (2, 1.0, 1.0), (3, 1.0, 1.0)],
    "store_size": [(6, 9, 11, 6, 3, 3)],
    "artist_catalogues": [(1, 2, 1, 1), (2, 2, 1, 2), (3, 1, 1, 1)],
}

# Expected ids in the first column of each drill-down report.
SMALL_STORE_EXPECTED_IDS = {
    "invoice_register": range(1, 10),
    "home_invoices": [1, 2, 3, 6, 7, 9],
    "export_invoices": [4, 5, 8],
    "period_invoices": [1, 2, 4, 9],
    "recent_invoices": [5, 6, 8],
    "largest_invoices_per_country": [1, 2, 3, 4, 5, 7, 8],
    "unexplained_charges": [7],
    "unsold_tracks": [104],
    "tracks_without_composer": range(100, 106),
}

GENRE_BASKET_PARAMS = {"levels": ["genre"], "min_baskets": 1}

# Report name -> (report parameters, filter condition on the result, expected rows).
SMALL_STORE_FILTERED_CASES = {
    "copurchase_pairs": (
        GENRE_BASKET_PARAMS,
        "item_b = 2",
        [("genre", 1, 2, 1, 1 / 7, 1 / 5, 1 / 3, 7 / 15)],
    ),
    "copurchase_triples": (GENRE_BASKET_PARAMS, "true", [("genre", 1, 2, 3, 1, 1 / 7)]),
    "cross_sell": (
        {"levels": ["genre"], "n": 1},
        "item_id = 2",
        [("genre", 2, 1, 1, 1 / 3, 1)],
    ),
    "artist_bundles": ({"min_baskets": 1, "one_in": 5}, "true", [(1, 1, 2), (2, 1, 2)]),
    "frequent_genre_sets": (
        {"min_baskets": 1},
        "set_size = 3",
        [("1,2,3", 3, 1, 1 / 7)],
    ),
    "price_list": ({}, "unit_price > 1", [(101, "Two", 2.0)]),
    "track_listing": (
        {},
        "track_id > 103",
        [(104, "Five", "Cedar", "Rock"), (105, "Six", None, None)],
    ),
    "track_units": (
        {},
        "track_id IN (102, 104)",
        [(102, "Three", 5), (104, "Five", 0)],
    ),
    "customer_directory": ({}, "city = 'Oslo'", [("Norway", "Oslo", "Fox", "Di", 5)]),
    "genre_country_trend": (
        {},
        "sale_month = '2017-02-01'",
        [
            ("USA", None, None, date(2017, 2, 1), 1.0),
            ("USA", 1, "Rock", date(2017, 2, 1), 2.0),
        ],
    ),
    "customer_spend_trend": (
        {},
        "customer_id = 3",
        [
            (7, 3, datetime(2020, 9, 30), 4.0, 2, 3.0),
            (9, 3, datetime(2017, 2, 1), 1.0, 1, None),
        ],
    ),
    "about_to_lapse": (
        {"inactive_months": 2},
        "true",
        [(4, datetime(2020, 11, 15), 2, 3.0)],
    ),
    "win_back_list": (
        {"min_invoices": 2},
        "true",
        [(3, "Bo Kim", "USA", datetime(2020, 9, 30), 5.0)],
    ),
    "bulk_orders": (
        {"min_lines": 3},
        "true",
        [(1, 1, datetime(2017, 1, 31), "USA", 3.0, 3, 3)],
    ),
    "largest_invoices": (
        {"n": 2},
        "rnk > 1",
        [(1, 1, datetime(2017, 1, 31), "USA", 3.0, 2)],
    ),
    "outsized_invoices": (
        {"times": 1},
        "customer_id = 3",
        [(7, 3, datetime(2020, 9, 30), "USA", 4.0, 36 / 19)],
    ),
}


@pytest.mark.parametrize("name", SMALL_STORE_EXPECTED_ROWS)
def test_small_store_report_rows(spark, corner_shop, name):
    assert_same_rows(
        QUERIES[name](spark, corner_shop).collect(), SMALL_STORE_EXPECTED_ROWS[name]
    )


@pytest.mark.parametrize("name", SMALL_STORE_EXPECTED_IDS)
def test_small_store_drill_down_ids(spark, corner_shop, name):
    actual_ids = [row[0] for row in collect_sorted(QUERIES[name](spark, corner_shop))]
    assert actual_ids == list(SMALL_STORE_EXPECTED_IDS[name])


@pytest.mark.parametrize("name", SMALL_STORE_FILTERED_CASES)
def test_small_store_filtered_report_rows(spark, corner_shop, name):
    params, condition, expected = SMALL_STORE_FILTERED_CASES[name]
    result_df = QUERIES[name](spark, corner_shop, **params).filter(condition)
    assert_same_rows(result_df.collect(), expected)


@pytest.fixture(scope="module")
def back_office(tmp_path_factory):
    """Chad is billed 2.00, then 8.00 during a campaign; Peru 3.00, then a duplicated 3.00."""
    return write_store(
        tmp_path_factory.mktemp("back_office"),
        employee=[(1, "Eve"), (2, "Idle")],
        track=[(1, "One", None, 7, "2.00")],
        country_indicator=[("Chad", 10, 1.0), ("Peru", 3, 6.0)],
        campaign=[(1, "Sale", "discount", "Chad", "2020-01-02", "2020-01-03")],
        invoice=[
            invoice(1, 1, "2020-01-01", "2.00", "Chad", posted="2020-01-08"),
            invoice(2, 1, "2020-01-02", "8.00", "Chad", posted="2020-01-10"),
            invoice(3, 2, "2020-01-01", "3.00", "Peru"),
            *[
                invoice(invoice_id, 2, "2020-01-02", "3.00", "Peru")
                for invoice_id in (4, 5)
            ],
        ],
        invoice_line=[
            (1, 1, 2, 1, "0.50"),
            (2, 1, 8, None, "0.50"),
            (3, 1, 2, 1, "0.25"),
        ],
    )


# Report name -> (columns to select, expected rows).
BACK_OFFICE_CASES = {
    "employee_sales": (["*"], [(1, "Eve", 8.0, 2, 2, 1), (2, "Idle", 0.0, 0, 0, 2)]),
    "assisted_sales": (["*"], [(0.25, 1, 1, 100.0), (0.5, 2, 1, 50.0)]),
    "discount_cost": (["*"], [(7, 24.0, 11.0)]),
    "campaign_incrementality": (["*"], [(1, "Sale", 8.0, 4.0, 4.0)]),
    "order_value_bands": (["n_invoices", "billed"], [(1, 8.0), (4, 11.0)]),
    "late_bookings": (["invoice_id", "days_late"], [(2, 8)]),
    "double_submits": (["invoice_id", "first_id"], [(5, 4)]),
}


@pytest.mark.parametrize("name", BACK_OFFICE_CASES)
def test_back_office_report_rows(spark, back_office, name):
    columns, expected = BACK_OFFICE_CASES[name]
    assert_same_rows(
        QUERIES[name](spark, back_office).select(*columns).collect(), expected
    )


def test_unexplained_charges_include_invoices_without_known_tracks(spark, tmp_path):
    store_dir = write_store(
        tmp_path,
        track=[(1, "One", None, None, "2.00")],
        invoice=[invoice(n, 1, "2020-01-01", "1.50") for n in (1, 2, 3, 4)],
        invoice_line=[(1, 1, 1, None, "0.25"), (2, 1, 1), (3, 99, 1)],
    )
    result_df = invoice_lists.unexplained_charges(spark, store_dir)
    assert collect_sorted(
        result_df.select("invoice_id", "net_value", "unexplained")
    ) == [
        (2, 2.0, -0.5),
        (3, 0.0, 1.5),
        (4, 0.0, 1.5),
    ]


def test_artist_catalogues_include_all_artists_and_exclude_unknown_ids(spark, tmp_path):
    store_dir = write_store(
        tmp_path,
        artist=[(1, "Alder"), (2, "Birch")],
        album=[(10, "Dawn", 1), (20, "Empty", 1), (30, "Stray", 9)],
        track=[(1, "One", 10, 5, "1.00"), (2, "Two", 30, 5, "1.00")],
    )
    assert collect_sorted(catalogue_lists.artist_catalogues(spark, store_dir)) == [
        (1, 1, 2, 1),
        (2, 0, 0, 0),
    ]


@pytest.fixture(scope="module")
def promotions(tmp_path_factory):
    return write_store(
        tmp_path_factory.mktemp("promotions"),
        store_customer=[(1, "Ada", "Lee"), (2, "Bo", "Kim")],
        campaign=[
            (1, "Mail", "email", "USA", "2020-06-11", "2020-06-21"),
            (2, "Gig", "event", "Peru", "2020-06-11", "2020-06-21"),
        ],
        campaign_event=[
            *[
                event(n, customer_id, "2020-06-11", "view")
                for n, customer_id in enumerate([1, 2, 9, None])
            ],
            *[event(4, 1, "2020-06-11", " Click")] * 2,
            event(5, 9, "2020-06-13", "view"),
            event(6, 9, "2020-06-13"),
            event(7, 2, "2020-06-13", "attend", campaign_id=2),
        ],
        invoice=[
            invoice(1, 1, "2020-05-31 23:59", "64.00"),
            invoice(2, 1, "2020-06-01", "2.00"),
            invoice(3, 2, "2020-06-11", "1.00"),
            invoice(4, 1, "2020-06-20 23:59", "4.00"),
            invoice(5, 3, "2020-06-21", "32.00"),
        ],
        invoice_line=[
            (3, 1, 1, None, "0.10"),
            (4, 1, 1, None, "0.10"),
            (5, 1, 1, None, "0.00"),
        ],
    )


PROMOTIONS_EXPECTED_ROWS = {
    "campaign_funnel": [(1, 2, 1, 0, 0), (2, 1, 0, 1, 0)],
    "campaign_lift": [
        (1, "Mail", "email", 5.0, 2.0, 3.0, 150.0, 1),
        (2, "Gig", "event", 0.0, 0.0, 0.0, None, 2),
    ],
    "discount_reach": [(2020, 3, 2, 3, 1)],
    "click_through_rate": [
        (date(2020, 6, 11), 4, 1, 0.25, None),
        (date(2020, 6, 13), 1, 1, 1.0, 0.75),
    ],
    "event_participation": [(None, 1, 1)],
}


@pytest.mark.parametrize("name", PROMOTIONS_EXPECTED_ROWS)
def test_campaign_report_rows(spark, promotions, name):
    assert_same_rows(
        QUERIES[name](spark, promotions).collect(), PROMOTIONS_EXPECTED_ROWS[name]
    )


@pytest.fixture(scope="module")
def two_years(tmp_path_factory):
    """Customer 1 churns, 2 spends less, 3 and unknown id 9 are stable, and 4 is excluded as new."""
    prior_year_totals = {1: "1.00", 2: "9.00", 3: "1.00", 9: "1.00"}
    return write_store(
        tmp_path_factory.mktemp("two_years"),
        store_customer=[
            (1, "A", "B", "", "Alba", None, "Chad"),
            (2, "A", "B", None, "Brig", None, "Chad"),
            (3, "A", "B", None, "Alba", None, "Peru"),
        ],
        invoice=[
            invoice(customer_id, customer_id, "2019-12-31", total)
            for customer_id, total in prior_year_totals.items()
        ]
        + [
            invoice(10 + customer_id, customer_id, "2020-12-31")
            for customer_id in (2, 3, 4, 9)
        ],
    )


def test_churn_risk_segments_group_by_multiple_columns(spark, two_years):
    assert collect_sorted(
        risk.churn_risk_segments(spark, two_years, by=["country", "city"])
    ) == [
        (None, None, 1, 0, 0, 1, 0.0),
        ("Chad", "Alba", 1, 1, 0, 0, 100.0),
        ("Chad", "Brig", 1, 0, 1, 0, 100.0),
        ("Peru", "Alba", 1, 0, 0, 1, 0.0),
    ]


def test_churn_segment_cube_includes_all_grouping_sets(spark, two_years):
    cube_rows = collect_sorted(risk.churn_segment_cube(spark, two_years))
    assert len({row[0] for row in cube_rows}) == 16
    assert [
        row[1:] for row in cube_rows if row[0] in ("business,high_spend", "none")
    ] == [
        (None, False, None, False, 2, 0, 0, 0.0),
        (None, False, None, True, 1, 0, 1, 100.0),
        (None, True, None, False, 1, 1, 0, 100.0),
        (None, None, None, None, 4, 1, 1, 50.0),
    ]


def test_churn_odds_ratio_compares_location_with_all_others(spark, two_years):
    result_df = risk.location_churn_odds(spark, two_years)
    chad_row = result_df.filter(
        "outcome = 'lapsed' AND scope = 'country' AND country = 'Chad'"
    ).first()
    ci_factor = math.exp(1.96 * math.sqrt(1 / 1.5 + 1 / 1.5 + 1 / 0.5 + 1 / 2.5))
    assert chad_row[5:] == pytest.approx((2, 1, 5.0, 5 / ci_factor, 5 * ci_factor))
    assert result_df.count() == 2 * (3 + 3 + 4)
