from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from spinledger import Period
from spinledger.functions.dates import month_interval, full_months_between
from spinledger.functions.numbers import correlation, rounded_percent
from spinledger.functions.text import parse_four_digit_year
from tests.support import make_df, session_settings


def evaluate(spark, expression, schema, rows):
    return [row[0] for row in make_df(spark, rows, schema).select(expression).collect()]


def test_full_months_between_ignores_month_ends_and_dst(spark):
    cases = {
        ("2020-01-31", "2020-02-29"): 0,
        ("2020-01-31", "2020-03-31"): 2,
        ("2019-12-15 10:00", "2020-01-15 09:59:59.999999"): 0,
        ("2019-12-15 10:00", "2020-01-15 10:00"): 1,
        ("2020-02-08 03:00", "2020-03-08 02:30"): 0,
    }
    rows = [tuple(map(datetime.fromisoformat, case)) for case in cases]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        actual = evaluate(
            spark,
            full_months_between("a", "b"),
            "a timestamp_ntz, b timestamp_ntz",
            rows,
        )
    assert actual == list(cases.values())


def test_subtracting_months_preserves_time_and_clamps_day(spark):
    rows = [(datetime(2020, 5, 31, 7, 30),)]
    actual = evaluate(spark, col("a") - month_interval(3), "a timestamp_ntz", rows)
    assert actual == [datetime(2020, 2, 29, 7, 30)]


def test_rounded_percent_rounds_half_away_from_zero_without_double_rounding(spark):
    cases = {
        ("2.01", "200"): 1.01,
        ("-2.01", "200"): -1.01,
        ("2.01", "-200"): -1.01,
        ("2009999999.99", "200000000000"): 1.0,
        ("1", "0"): None,
    }
    rows = [tuple(map(Decimal, case)) for case in cases]
    actual = evaluate(
        spark, rounded_percent("a", "b"), "a decimal(38,2), b decimal(28,2)", rows
    )
    assert actual == list(cases.values())


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(1.0, 6.0), (2.0, 4.0), (3.0, 2.0), (9.0, None)], pytest.approx(-1.0)),
        ([(1.0, 0.1), (3.0, 0.3 / 3)], None),
        ([(1.0, 2.0)], None),
    ],
    ids=["incomplete rows", "constant but for float noise", "single row"],
)
def test_correlation(spark, rows, expected):
    assert evaluate(spark, correlation("x", "y"), "x double, y double", rows) == [
        expected
    ]


def test_parse_year_accepts_only_four_ascii_digits(spark):
    # The malformed years are synthetic test data.
    invalid_years = ["94", "19944", "+994", "1994\n", "\t1994", "١٩٩٤", "", None]
    rows = [(text,) for text in [" 1994 ", "0007", *invalid_years]]
    assert (
        evaluate(spark, parse_four_digit_year("a"), "a string", rows)
        == [1994, 7] + [None] * 8
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="ends before"):
        Period.parse("2020-02-01..2020-01-31")
