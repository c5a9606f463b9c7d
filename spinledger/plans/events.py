"""Campaign response events. The feed may redeliver an event, always as an exact duplicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from spinledger.functions.text import normalize_label


def select_events(feed_df: DataFrame, *event_types: str) -> DataFrame:
    """Normalize ``event_type`` and filter to ``event_types``, if given. Duplicates are kept."""
    normalized_type = normalize_label("event_type").alias("event_type")
    events_df = feed_df.select(
        "event_id", "ts", "customer_id", "campaign_id", normalized_type
    )
    return (
        events_df.filter(col("event_type").isin(*event_types))
        if event_types
        else events_df
    )


def events(feed_df: DataFrame, *event_types: str) -> DataFrame:
    """Return the deduplicated result of ``select_events``."""
    return select_events(feed_df, *event_types).distinct()


def is_campaign_active(day: Column) -> Column:
    """Return whether ``day`` is between ``start_date`` (inclusive) and ``end_date`` (exclusive)."""
    return (day >= col("start_date")) & (day < col("end_date"))


def count_events(event_type: str) -> Column:
    """Return an aggregate that counts the events of the given type."""
    return count_if(col("event_type") == event_type)
