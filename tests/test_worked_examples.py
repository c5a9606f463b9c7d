"""Test each report against hand-computed results, independently of its reference SQL."""

from datetime import date

import pytest
from spinledger.reports import (
    campaigns,
    trends,
)
from tests.stores import event, invoice
from tests.support import collect_sorted, write_store


def column(df, name):
    return [row[name] for row in df.collect()]


def test_months_without_sales_are_zero_filled(spark, tmp_path):
    invoices = [
        invoice(1, 1, "2019-11-30", "2.50"),
        invoice(2, 1, "2020-02-01", "0.10"),
    ]
    folder = write_store(tmp_path, invoice=invoices)
    assert collect_sorted(trends.monthly_sales(spark, folder)) == [
        (date(2019, 11, 1), 1, 2.5, None, 2.5),
        (date(2019, 12, 1), 0, 0.0, -2.5, 2.5),
        (date(2020, 1, 1), 0, 0.0, 0.0, 2.5),
        (date(2020, 2, 1), 1, 0.1, 0.1, 2.6),
    ]
    assert column(trends.customer_acquisition(spark, folder), "n_new") == [1, 0, 0, 0]


def test_attribution_uses_last_touch_within_inclusive_seven_day_window(spark, tmp_path):
    folder = write_store(
        tmp_path,
        campaign_event=[
            event(1, 1, "2020-01-01 12:00", campaign_id=7),
            event(2, 1, "2020-01-01 12:00", " ATTEND", campaign_id=8),
            event(3, 1, "2020-01-02", "view", campaign_id=9),
            event(4, 1, "2020-01-03", campaign_id=None),
        ],
        invoice=[
            invoice(1, 1, "2020-01-01 12:00", "1.00"),
            invoice(2, 1, "2020-01-08 12:00", "2.00"),
            invoice(3, 1, "2020-01-08 12:00:00.000001", "4.00"),
        ],
    )
    attribution_df = campaigns.campaign_attribution(spark, folder)
    assert collect_sorted(attribution_df) == [(None, 1, 4.0, 1, 0), (8, 2, 3.0, 1, 1)]


def test_reactivation_requires_gap_longer_than_inactivity_threshold(spark, tmp_path):
    folder = write_store(
        tmp_path,
        campaign=[(1, "Summer", "event", "USA", "2020-06-01", "2020-07-01")],
        campaign_event=[event(1, 2, "2020-06-10", "attend")],
        invoice=[
            *[
                invoice(customer_id, customer_id, "2020-01-01")
                for customer_id in (1, 2, 3)
            ],
            invoice(4, 1, "2020-06-29"),
            invoice(5, 2, "2020-06-29 00:00:01"),
            invoice(6, 3, "2020-06-30", country="Peru"),
            invoice(7, 3, "2020-06-30"),
        ],
    )
    assert collect_sorted(campaigns.campaign_reactivation(spark, folder)) == [
        (1, 3, 1, 1)
    ]
