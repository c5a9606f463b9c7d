"""Test sequential pattern mining against a brute-force search over each owner's item permutations."""

import random
from collections import Counter, defaultdict
from itertools import permutations, product

import pytest

from spinledger.operators.sequential_patterns import frequent_sequences
from spinledger.operators.skew import MAX_GROUP_ROWS_KEY
from spinledger.reports.affinity import next_purchase_patterns
from tests.stores import invoice
from tests.support import make_df, collect_sorted, session_settings, write_store


def make_event_histories() -> set[tuple]:
    """Generate skewed events with many tied timestamps.

    Owner 0 has a third of the events, and its rarest items come last.
    """
    rng = random.Random(1)
    events = {(0, time, rng.randrange(2)) for time in range(150)} | {
        (0, 150, 4),
        (0, 151, 3),
    }
    for owner in range(1, 60):
        events |= {
            (owner, rng.randrange(8), rng.randrange(5))
            for _ in range(rng.randint(1, 14))
        }
    return events | {(1, 3, 99)}


def reference_sequential_patterns(events: set[tuple], min_support: int) -> list[tuple]:
    times_by_owner = defaultdict(lambda: defaultdict(list))
    counts = Counter()
    for owner, time, item in events:
        times_by_owner[owner][item].append(time)
    for times_by_item, length in product(times_by_owner.values(), range(1, 7)):
        for pattern in permutations(times_by_item, length):
            candidate_times = product(*(times_by_item[item] for item in pattern))
            counts[pattern] += any(
                list(times) == sorted(set(times)) for times in candidate_times
            )
    return sorted(
        (list(s), n, counts.get(s[:-1])) for s, n in counts.items() if n >= min_support
    )


@pytest.mark.parametrize(
    "max_group_rows, max_cells",
    [(1000, 10**6), (20, 10**6), (1000, 99)],
    ids=["in place", "heavy owner split", "too many patterns to share"],
)
def test_frequent_sequences_match_reference_for_every_strategy(
    spark, max_group_rows, max_cells
):
    events_df = make_df(
        spark, make_event_histories(), "owner long, time long, item long"
    )
    with session_settings(spark, {MAX_GROUP_ROWS_KEY: max_group_rows}):
        actual = collect_sorted(frequent_sequences(events_df, 3, max_cells))
    assert (
        actual == reference_sequential_patterns(make_event_histories(), 3)
        and max(len(row[0]) for row in actual) >= 4
    )


def test_genres_on_same_invoice_do_not_form_a_sequence(spark, tmp_path):
    orders = [
        (1, "2020-01-01", [1, 2]),
        (1, "2020-01-01 00:00:00.000001", [3]),
        (2, "2020-02-01", [1, 2]),
        (2, "2020-03-01", [2, 3, 3]),
        (3, "2020-04-01", [1]),
        (3, "2020-04-01", [3]),
        (4, "2020-04-01", [4]),
    ]
    store = write_store(
        tmp_path,
        invoice=[
            invoice(invoice_id, *order[:2]) for invoice_id, order in enumerate(orders)
        ],
        invoice_line=[
            (n, track, 1) for n, order in enumerate(orders) for track in order[2]
        ],
        track=[
            (n, "Tune", None, genre, "1.00")
            for n, genre in enumerate([10, 20, 30, None], 1)
        ],
    )
    assert collect_sorted(next_purchase_patterns(spark, store, min_buyers=2)) == [
        ("10,30", 2, 2, 2 / 3, 2 / 3),
        ("20,30", 2, 2, 2 / 3, 1.0),
    ]
