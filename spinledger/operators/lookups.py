"""Range filters for looking up a few rows in a large table without a full scan."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, call_function, col, lit

MAX_RANGES = 32


def build_range_filter(df: DataFrame, column: str, margin: int = 0) -> Column:
    """Build a predicate matching every integer ``column`` value within ``margin`` of one in ``df``.

    Unlike a join, its few ranges are pushed down to the scan, which skips the files, row groups and
    pages outside them. It may also match other values, and how much data is skipped depends on how
    well the table is sorted.
    """
    value = col(column)
    min_value, max_value, has_null = df.agg(
        F.min(value), F.max(value), bool_or(value.isNull())
    ).first()
    predicates = [value.isNull() if has_null else lit(False)]
    if min_value is not None:
        bucket = call_function(
            "div", value, lit((max_value - min_value) // MAX_RANGES + 1)
        )
        bounds = (
            df.dropna(subset=column).groupBy(bucket).agg(F.min(value), F.max(value))
        )
        predicates += [
            value.between(lower - margin, upper + margin)
            for _, lower, upper in bounds.collect()
        ]
    return reduce(or_, predicates)
