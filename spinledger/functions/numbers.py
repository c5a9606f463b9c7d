"""Ratios and statistics.

Monetary values are summed, compared and ranked as exact decimals, and cast to double only on output.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    covar_pop,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

# Differences within this relative tolerance are treated as floating-point error.
_RELATIVE_TOLERANCE = 1e-14


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def as_double(col_name: str) -> Column:
    """Cast the column to double, keeping its name."""
    return col(col_name).cast("double").alias(col_name)


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original name."""
    return [F.sum(name).alias(name) for name in col_names]


def or_zero(value: Column | str) -> Column:
    """Replace null with 0, preserving the data type."""
    return coalesce(_to_column(value), lit(0))


def is_finite(value: Column | str) -> Column:
    """Check for a finite value. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < float("inf")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null on division by zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return safe_divide(_to_column(part) * 100, total)


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimal places, or null if ``total`` is 0.

    Takes decimal inputs and rounds half away from zero. Integer division resolves ties exactly,
    whereas decimal division would lose precision before rounding.
    """
    part, total = _to_column(part), _to_column(total)
    basis_points = call_function(
        "div", F.abs(part) * 20_000 + F.abs(total), F.abs(total) * 2
    )
    signed_basis_points = when((part < 0) == (total < 0), basis_points).otherwise(
        -basis_points
    )
    return when(total != 0, signed_basis_points / 100)


def is_above_mean(value: Column | str, total: Column, count: Column) -> Column:
    """Return whether ``value`` is strictly above ``total / count``, without using division."""
    return _to_column(value) * count > total


def correlation(x: Column | str, y: Column | str) -> Column:
    """Aggregate the Pearson correlation over non-null pairs; null if either column is constant."""
    x = _to_column(x).cast("double")
    y = _to_column(y).cast("double")
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(
        _has_variance(x) & _has_variance(y), greatest(lit(-1.0), least(lit(1.0), corr))
    )


def _has_variance(value: Column) -> Column:
    return F.max(value) - F.min(value) > _RELATIVE_TOLERANCE * F.max(F.abs(value))
