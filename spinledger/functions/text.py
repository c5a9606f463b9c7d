"""Formatting, normalisation and parsing of user-entered names, labels and years."""

from pyspark.sql import Column
from pyspark.sql.functions import collate, concat, lit, lower, trim, when


def full_name() -> Column:
    """Concatenate ``first_name`` and ``last_name`` with a space, without normalising either."""
    return concat("first_name", lit(" "), "last_name")


def normalize_label(col_name: str) -> Column:
    """Trim and lowercase the column."""
    return lower(trim(col_name))


def collate_insensitive(col_name: str) -> Column:
    """Trim the column and apply a collation that ignores case, accents and Unicode normal form."""
    return collate(trim(col_name), "UNICODE_CI_AI")


def parse_four_digit_year(col_name: str) -> Column:
    """Parse the column as a year, returning null unless it is exactly four digits once trimmed."""
    trimmed = trim(collate(col_name, "UTF8_BINARY"))
    return when(trimmed.rlike(r"\A[0-9]{4}\z"), trimmed.try_cast("int"))
