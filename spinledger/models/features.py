"""Point-in-time features and outcome labels for each buyer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    when,
)

from spinledger.functions.dates import truncate_to_day
from spinledger.functions.numbers import or_zero
from spinledger.plans.buyers import with_account
from spinledger.plans.events import count_events, events
from spinledger.sources.store import Store

SNAPSHOT_KEYS = ["months_back", "customer_id"]


def build_buyer_snapshots(
    store: Store, cutoff: date, horizon_months: int, months_back: Sequence[int] = (0,)
) -> DataFrame:
    """Build one row per existing buyer for each snapshot date, ``months_back`` before the cutoff.

    Features as of that date are ``country``, ``idle_days`` and ``age_days`` (days since the last and
    first purchase), ``n_invoices`` and ``billed`` (lifetime), and ``prior_invoices`` and
    ``prior_billed`` (the preceding horizon). The labels ``next_invoices`` and ``next_billed`` cover
    the horizon starting on that date.
    """
    day = truncate_to_day("invoice_date")
    as_of = col("as_of")
    is_past = day < as_of
    in_prior_horizon = is_past & (day >= add_months(as_of, -horizon_months))
    in_next_horizon = ~is_past & (
        day < add_months(lit(cutoff), horizon_months - col("months_back"))
    )
    days_ago = when(is_past, datediff(as_of, day))

    def conditional_totals(
        condition: Column, count_alias: str, amount_alias: str
    ) -> list[Column]:
        billed = or_zero(F.sum(when(condition, col("total"))))
        return [
            count_if(condition).alias(count_alias),
            billed.cast("double").alias(amount_alias),
        ]

    snapshots = (
        _with_snapshot_date(store["invoice"], cutoff, months_back)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.min(days_ago).alias("idle_days"),
            F.max(days_ago).alias("age_days"),
            *conditional_totals(is_past, "n_invoices", "billed"),
            *conditional_totals(in_prior_horizon, "prior_invoices", "prior_billed"),
            *conditional_totals(in_next_horizon, "next_invoices", "next_billed"),
        )
        .filter(col("n_invoices") > 0)
    )
    return with_account(snapshots, store, "country")


def with_engagement(
    snapshots: DataFrame,
    store: Store,
    cutoff: date,
    recent_months: int,
    months_back: Sequence[int],
) -> DataFrame:
    """Add recent ``views`` and ``responses`` and lifetime ``unsubscribes`` as of each snapshot."""
    day, as_of = truncate_to_day("ts"), col("as_of")
    is_recent = day >= add_months(as_of, -recent_months)
    engagement = (
        _with_snapshot_date(events(store["campaign_event"]), cutoff, months_back)
        .filter((day < as_of) & (is_recent | (col("event_type") == "unsubscribe")))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            count_events("view").alias("views"),
            (count_events("click") + count_events("attend")).alias("responses"),
            count_events("unsubscribe").alias("unsubscribes"),
        )
    )
    return snapshots.join(engagement, SNAPSHOT_KEYS, "left").fillna(
        0, engagement.columns[2:]
    )


def missed_purchases() -> Column:
    """Return the number of purchases expected since the buyer's last one, at their historical rate."""
    daily_rate = least(col("n_invoices") / (col("age_days") + 30), lit(1))
    return (col("idle_days") - 1) * daily_rate


def avg_order_value() -> Column:
    """Return the buyer's average invoice total, or 0 if refunds exceed purchases."""
    return greatest("billed", lit(0.0)) / col("n_invoices")


def _with_snapshot_date(
    df: DataFrame, cutoff: date, months_back: Sequence[int]
) -> DataFrame:
    df = df.withColumn("months_back", explode(lit(sorted(set(months_back)))))
    return df.withColumn("as_of", add_months(lit(cutoff), -col("months_back")))
