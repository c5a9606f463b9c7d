"""Test data builders for small stores. All people, places and sales are fictional."""

import random
from datetime import datetime, timedelta


def invoice(
    invoice_id, customer_id, timestamp, total="1.00", country="USA", posted=None
) -> tuple:
    """Build an invoice row with null city and state. ``posted`` defaults to the invoice date."""
    return (
        invoice_id,
        customer_id,
        timestamp,
        None,
        None,
        country,
        total,
        posted or str(timestamp)[:10],
    )


def event(event_id, customer_id, timestamp, event_type="click", campaign_id=1) -> tuple:
    """Build a campaign event row whose received date is the event date."""
    return (
        event_id,
        timestamp,
        customer_id,
        campaign_id,
        event_type,
        str(timestamp)[:10],
    )


def make_small_store_tables() -> dict[str, list[tuple]]:
    """Build a nine-invoice store, small enough to compute every report by hand."""
    customers = [
        (1, "Ada", "Lee", None, "Chicago", "IL", "USA"),
        (2, "Ada", "Lee", None, "Austin", "TX", "USA"),
        (3, "Bo", "Kim", None, "Paris", "TX", "USA"),
        (4, "Cy", "Roy", None, "Paris", None, "France"),
        (5, "Di", "Fox", None, "Oslo", None, "Norway"),
        (6, "Ed", "Poe", None, "Lima", None, "Peru"),
    ]
    orders = [
        (1, "2017-01-31", "3.00", {100: 1, 102: 1, 103: 1}),
        (1, "2017-02-10", "2.00", {101: 1}),
        (2, "2017-03-31 10:00", "2.00", {101: 1}),
        (4, "2017-03-01", "1.00", {102: 1}),
        (4, "2020-11-15", "2.00", {100: 1, 105: 1}),
        (1, "2020-12-30", "1.00", {100: 1}),
        (3, "2020-09-30", "4.00", {}),
        (6, "2020-12-01", "3.00", {102: 3}),
        (3, "2017-02-01", "1.00", {105: 1}),
    ]
    return {
        "genre": [(1, "Rock"), (2, "Jazz"), (3, "Folk")],
        "artist": [(1, "Alder"), (2, "Birch"), (3, "Cedar")],
        "album": [(10, "Dawn", 1), (20, "Noon", 2), (30, "Dusk", 3)],
        "track": [
            (100, "One", 10, 1, "1.00"),
            (101, "Two", 10, 1, "2.00"),
            (102, "Three", 20, 2, "1.00"),
            (103, "Four", 20, 3, "1.00"),
            (104, "Five", 30, 1, "1.00"),
            (105, "Six", None, None, "1.00"),
        ],
        "store_customer": customers,
        "invoice": [
            (
                invoice_id,
                customer_id,
                timestamp,
                *customers[customer_id - 1][4:7],
                total,
                timestamp[:10],
            )
            for invoice_id, (customer_id, timestamp, total, _) in enumerate(
                orders, start=1
            )
        ],
        "invoice_line": [
            (invoice_id, track_id, quantity)
            for invoice_id, order in enumerate(orders, start=1)
            for track_id, quantity in order[3].items()
        ],
    }


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate a store with ties, nulls, refunds, orphan keys, dirty strings and boundary times.

    Keys are skewed: one customer, one track and one invoice each account for about a third of
    the rows that reference them.
    """
    rng = random.Random(seed)
    choice = rng.choice
    names = [
        "Ann",
        "ann",
        "Ann ",
        "Zoë",
        "Zoe\u0308",
        "\U0001f3b5",
        "\uff5e",
        "",
        'a "b",\\\nc',
    ]
    countries = ["USA", "USA", "USA", "usa", "USA ", "Peru", "Chad", "Fiji", None]
    cities = ["Alba", "alba", "Brig", None]
    states = ["N", "S", None]
    boundaries = [
        datetime.fromisoformat(day)
        for day in (
            "2017-01-01 2017-01-31 2017-03-31 2017-04-01 2018-03-11T02:30 2018-12-31 2019-02-28 "
            "2019-12-31 2020-02-29 2020-09-30 2020-11-01 2020-12-31"
        ).split()
    ]

    def random_timestamp() -> datetime:
        offset = timedelta(
            days=choice([0, 0, 0, 7, 90, 180]), microseconds=choice([0, 0, 0, -1, 1])
        )
        return min(choice(boundaries) - offset, boundaries[-1])

    def random_skewed_key(low: int, high: int) -> int:
        return 1 if rng.random() < 1 / 3 else rng.randint(low, high)

    def maybe_null(value):
        return None if rng.random() < 0.15 else value

    def random_location() -> tuple:
        return choice(cities), choice(states), choice(countries)

    def make_invoice_row(invoice_id: int) -> tuple:
        timestamp = random_timestamp()
        total = choice(["0.00", "0.99", "0.99", "1.98", "7.25", "-0.99", "31.07"])
        return (
            invoice_id,
            random_skewed_key(-2, 50),
            timestamp,
            *random_location(),
            total,
            timestamp.date() + timedelta(choice([0, 80])),
        )

    def make_campaign_row(campaign_id: int) -> tuple:
        start = random_timestamp().date()
        end = start + timedelta(days=choice([-3, 0, 1, 7, 90, 400]))
        channel = choice(["email", "Email", "event"])
        return campaign_id, choice(names), channel, choice(countries[:-1]), start, end

    event_types = [
        "view",
        " VIEW",
        "click",
        "Click ",
        "attend",
        " ATTEND",
        "unsubscribe",
        "click\t",
    ]
    events = [
        (
            n,
            random_timestamp(),
            maybe_null(random_skewed_key(-2, 50)),
            maybe_null(rng.randint(0, 13)),
            choice(event_types),
            "2021-01-01",
        )
        for n in range(300)
    ]
    lines = [
        (
            random_skewed_key(-3, 160),
            random_skewed_key(-1, 62),
            choice([1, 1, 1, 2, 0, -1]),
            maybe_null(rng.randint(0, 13)),
            maybe_null(choice(["0.00", "0.00", "0.25", "-0.10"])),
        )
        for _ in range(900)
    ]
    invoices = [
        make_invoice_row(invoice_id) for invoice_id in range(-1, 200) if invoice_id % 17
    ]
    years = ["1994", " 2001 ", "0000", "94", "c. 1994", "1999\n", "١٩٩٤", "", None]
    return {
        "store_customer": [
            (
                n,
                choice(names[:3]),
                choice(names),
                maybe_null(""),
                *random_location(),
                maybe_null("0"),
            )
            for n in range(-1, 60)
            if n % 9
        ],
        "invoice": invoices
        + [(1000 + n, *row[1:]) for n, row in enumerate(invoices[:8])],
        "invoice_line": lines + lines[:40],
        "track": [
            (
                n,
                choice(names),
                maybe_null(rng.randint(-1, 21)),
                maybe_null(rng.randint(-1, 7)),
                choice(["0.99", "0.99", "1.98", "0.00", "-0.99"]),
                maybe_null("n/a"),
            )
            for n in range(60)
        ],
        "album": [(n, choice(names), rng.randint(-1, 13)) for n in range(-1, 20)],
        "artist": [(n, maybe_null(choice(names))) for n in range(-1, 12)],
        "genre": [
            (-1, "Pop"),
            *enumerate(["Pop", "pop", None, "Ska", "Dub"], 1),
            (10, "Oi"),
        ],
        "employee": [
            (n, choice(names), maybe_null(rng.randint(0, 13))) for n in range(1, 13)
        ],
        "album_release": [
            (rng.randint(-1, 22), choice(years), choice(boundaries[:2]))
            for _ in range(60)
        ],
        "campaign": [make_campaign_row(campaign_id) for campaign_id in range(1, 13)],
        "campaign_event": events + events[:30] + events[:1] * 100,
        "country_indicator": [
            ("USA", 300, 50.0),
            ("usa", 7, 11.0),
            ("USA ", 0, -4.0),
            ("Peru", None, 9.5),
            ("Chad", 20, float("nan")),
            ("Fiji", 1, float("-inf")),
            ("Laos", 5, 2.0),
        ],
    }
