"""Test survival curves against hand-computed values and the log-rank test against its formula."""

import random
from fractions import Fraction

import pytest

from spinledger.operators.survival import count_exits, log_rank
from tests.stores import invoice
from tests.support import assert_same_rows, make_df, write_store


def reference_log_rank(subjects: list[tuple], group) -> float | None:
    excess_events = variance = Fraction(0)
    for time in {duration for _, duration, _ in subjects}:
        at_risk = [
            label == group for label, duration, _ in subjects if duration >= time
        ]
        events = [
            label == group
            for label, duration, has_ended in subjects
            if has_ended and duration == time
        ]
        n = len(at_risk)
        d = len(events)
        group_share = Fraction(sum(at_risk), len(at_risk))
        excess_events += sum(events) - d * group_share
        variance += d * group_share * (1 - group_share) * (n - d) / max(n - 1, 1)
    return float(excess_events**2 / variance) if variance else None


@pytest.fixture
def store(tmp_path) -> str:
    # The latest purchase puts the cutoff at noon on 29 February.
    purchases = {
        1: ["2020-01-01 23:00", "2020-01-11 01:00"],
        2: ["2020-02-19", "2020-02-29 12:00"],
        3: ["2020-02-19", "2020-02-29 12:00:01"],
        4: ["2020-01-30", "2020-05-31 12:00"],
        5: ["2020-01-05"],
        6: ["2020-02-29 12:01"],
    }
    purchase_rows = [
        (customer_id, time)
        for customer_id, times in purchases.items()
        for time in times
    ]
    countries = {1: "Peru", 2: "Peru", 3: "Chad", 4: "Chad", 6: "Fiji"}
    return write_store(
        tmp_path,
        invoice=[
            invoice(invoice_id, *row) for invoice_id, row in enumerate(purchase_rows)
        ],
        store_customer=[
            (n, "A", "B", None, None, None, country) for n, country in countries.items()
        ],
    )


def make_random_subjects() -> list[tuple]:
    rng = random.Random(1)
    groups = rng.choices([0, 0, 0, 1, 2, 3, 4, 5, None], k=900)
    return [
        (g, int(rng.expovariate(1 / (5 + (g or 0)))), rng.random() < 0.7)
        for g in groups
    ]


@pytest.mark.parametrize(
    "subjects",
    [
        make_random_subjects(),
        [(1, 3, False), (2, 5, False)],
        [(1, 4, True), (2, 4, True), (2, 1, False)],
        [(1, 1, False), *[(2, duration, True) for duration in range(2, 50)]],
    ],
    ids=[
        "random",
        "nobody ends",
        "all end at once",
        "one group is gone before the first end",
    ],
)
def test_log_rank_matches_reference(spark, subjects):
    df = make_df(spark, subjects, "group int, duration int, has_ended boolean")
    expected = [
        (group, reference_log_rank(subjects, group))
        for group in {row[0] for row in subjects}
    ]
    assert_same_rows(
        log_rank(count_exits(df, ["group"]), ["group"]).collect(), expected
    )
