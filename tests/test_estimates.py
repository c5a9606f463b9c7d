"""Check sketch estimates against exact results, on tables large enough to force approximation."""

import random
from bisect import bisect_left, bisect_right

import pytest

from spinledger.reports import estimates
from tests.stores import invoice
from tests.support import append_table_file, connect_duckdb, write_store


@pytest.fixture(scope="module")
def long_tail_store(tmp_path_factory):
    """Track cardinality far exceeds sketch capacity, and counts span the heavy-hitter threshold."""
    rng = random.Random(11)
    invoices = [
        invoice(n, n // 2, f"2020-0{n % 2 + 1}-01", f"{rng.expovariate(0.1):.2f}")
        for n in range(60_000)
    ]
    track_ids = list(range(1000, 181_000)) + [
        n for n in range(20, 320, 3) for _ in range(n)
    ]
    rng.shuffle(track_ids)
    store_dir = write_store(tmp_path_factory.mktemp("long_tail"), invoice=invoices)
    for part in range(4):
        append_table_file(
            store_dir,
            "invoice_line",
            [(rng.randrange(60_000), t, 1) for t in track_ids[part::4]],
        )
    return store_dir


@pytest.fixture(params=["long_tail_store", "awkward_store", "empty_store"])
def store(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_within_tolerance(spark, store):
    exact = connect_duckdb(store).execute("""
        SELECT billing_country, date_trunc('month', invoice_date)::DATE AS sale_month,
               count(DISTINCT invoice_id), count(DISTINCT customer_id), count(DISTINCT track_id)
        FROM invoice LEFT JOIN invoice_line USING (invoice_id)
        GROUP BY GROUPING SETS ((billing_country, sale_month), (billing_country))
    """)
    exact = {row[:2]: row[2:] for row in exact.fetchall()}
    actual = estimates.approx_active_buyers(spark, store).collect()
    assert len(actual) == len(exact)
    for row in actual:
        n_invoices, n_buyers, n_tracks = exact[row.country, row.sale_month]
        assert row.n_invoices == n_invoices
        assert row.est_buyers == pytest.approx(n_buyers, rel=0.03)
        assert row.est_tracks == pytest.approx(n_tracks, rel=0.03)


def test_approx_order_value_quantiles_within_rank_error(spark, store):
    exact = connect_duckdb(store).execute("""
        SELECT billing_country, year(invoice_date), list(total::DOUBLE ORDER BY total)
        FROM invoice GROUP BY ALL
    """)
    exact = {row[:2]: row[2] for row in exact.fetchall()}
    actual = estimates.approx_order_value_quantiles(spark, store).collect()
    assert len(actual) == len(exact)
    for row in actual:
        totals = exact[row.country, row.sale_year]
        assert row.n_invoices == len(totals)
        for quantile, value in zip((0.25, 0.5, 0.9, 0.99), row[3:]):
            assert value in totals
            assert bisect_left(totals, value) <= (quantile + 0.001) * len(totals)
            assert bisect_right(totals, value) >= (quantile - 0.001) * len(totals)


def test_approx_best_sellers_within_error_bounds(spark, store):
    exact = connect_duckdb(store).execute("""
        SELECT billing_country, track_id, count(*),
               sum(count(*)) OVER (PARTITION BY billing_country)
        FROM invoice JOIN invoice_line USING (invoice_id)
        GROUP BY billing_country, track_id
    """)
    actual = {
        row[:2]: row for row in estimates.approx_best_sellers(spark, store).collect()
    }
    for country, track_id, track_lines, country_lines in exact.fetchall():
        row = actual.pop((country, track_id), None)
        if row is None:
            assert track_lines < country_lines / 1000
        else:
            assert row.country_lines == country_lines
            assert track_lines >= country_lines / 2000
            assert abs(row.est_lines - track_lines) <= country_lines / 4000
    assert not actual
