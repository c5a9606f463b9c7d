"""Streaming campaign engagement metrics from a feed with duplicate and late-arriving events.

To stay exact however late data arrives, these jobs must retain every row. They keep that history
in a time-sorted table rather than in the state store, so each micro-batch scans only the days it
affects and runs as a regular batch query with adaptive query execution (AQE).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, greatest, isnotnull, lit

from spinledger.functions.dates import truncate_to_day, days, time_bucket
from spinledger.functions.numbers import as_double, safe_divide, sum_columns
from spinledger.operators.lookups import build_range_filter
from spinledger.operators.stacking import union_by_name
from spinledger.plans.events import count_events, select_events
from spinledger.settings import ATTRIBUTION_DAYS
from spinledger.sources.outputs import Location
from spinledger.sources.store import Source
from spinledger.streaming.runner import FILES_PER_BATCH, StreamJob

_EVENT_TYPE_BY_COUNT_COLUMN = {
    "n_views": "view",
    "n_clicks": "click",
    "n_attends": "attend",
}
_DAILY_KEYS = ("campaign_id", "event_day")
_ATTRIBUTION_KEYS = ("event_id", "invoice_id")


def stream_campaign_engagement(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update daily views, clicks, attendances and click-through rate per campaign.

    Each event is counted exactly once, even if it is duplicated or arrives late.
    """
    job_name = "live_campaign_engagement"
    job = StreamJob(
        spark, source, output, job_name, ["campaign_event"], files_per_batch, every
    )
    events = select_events(job.stream("campaign_event")).withColumn(
        "day", time_bucket("ts", 1)
    )
    dedup_keys = ["day", "event_id"]
    seen_table = job.table("seen", events.select(*dedup_keys), dedup_keys)
    result_table = job.table("result", _aggregate_daily_counts(events), _DAILY_KEYS)

    def count_new_events(batch_df: DataFrame, batch_id: int) -> None:
        seen_events = seen_table.read().filter(build_range_filter(batch_df, "day"))
        new_events = batch_df.distinct().join(seen_events, dedup_keys, "left_anti")
        # Commit counts first: after a failure between the writes, the events must still be unseen.
        result_table.merge(
            _aggregate_daily_counts(new_events), batch_id, _merge_daily_counts
        )
        seen_table.upsert(batch_df.select(*dedup_keys).distinct(), batch_id)

    job.for_each_batch(events, count_new_events)
    return result_table.read()


def stream_click_purchases(
    spark: SparkSession,
    source: Source,
    output: Location = None,
    *,
    window_days: int = ATTRIBUTION_DAYS,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Join each campaign click to the customer's purchases in the following ``window_days``.

    Either side may arrive first. The join key includes a time bucket as well as the customer, so a
    click is compared only with nearby invoices, and Spark can split a skewed customer by bucket.
    """
    job_name = f"live_click_purchases_{window_days}d"
    input_tables = ["campaign_event", "invoice"]
    job = StreamJob(
        spark, source, output, job_name, input_tables, files_per_batch, every
    )
    clicks = select_events(job.stream("campaign_event"), "click").filter(
        isnotnull("customer_id")
    )
    invoices = job.stream("invoice").select(
        "invoice_id", "customer_id", col("invoice_date").alias("ts"), as_double("total")
    )
    combined_df = union_by_name([clicks.drop("event_type"), invoices])
    combined_df = combined_df.withColumns(
        {"slot": time_bucket("ts", window_days), "batch": lit(0).cast("long")}
    )
    history_table = job.table("history", combined_df, ["slot", *_ATTRIBUTION_KEYS])
    result_table = job.table(
        "result",
        _join_clicks_to_invoices(history_table.read(), window_days, 0),
        _ATTRIBUTION_KEYS,
    )

    def join_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        history_table.upsert(
            batch_df.withColumn("batch", lit(batch_id)).distinct(), batch_id
        )
        candidates = history_table.read().filter(
            build_range_filter(batch_df, "slot", margin=1)
        )
        result_table.upsert(
            _join_clicks_to_invoices(candidates, window_days, batch_id), batch_id
        )

    job.for_each_batch(combined_df, join_new_rows)
    return result_table.read()


def _aggregate_daily_counts(events: DataFrame) -> DataFrame:
    counts = [
        count_events(event_type).alias(name)
        for name, event_type in _EVENT_TYPE_BY_COUNT_COLUMN.items()
    ]
    by_day = events.withColumn("event_day", truncate_to_day("ts")).groupBy(*_DAILY_KEYS)
    return _with_ctr(by_day.agg(count("*").alias("n_events"), *counts))


def _merge_daily_counts(counts: DataFrame) -> DataFrame:
    return _with_ctr(
        counts.groupBy(*_DAILY_KEYS).agg(
            *sum_columns("n_events", *_EVENT_TYPE_BY_COUNT_COLUMN)
        )
    )


def _with_ctr(counts: DataFrame) -> DataFrame:
    return counts.withColumn("ctr", safe_divide("n_clicks", "n_views"))


def _join_clicks_to_invoices(
    history: DataFrame, window_days: int, batch_id: int
) -> DataFrame:
    """Return click-invoice pairs within the window where either side arrived in ``batch_id``."""
    clicks = history.filter(isnotnull("event_id")).select(
        "event_id",
        "customer_id",
        "campaign_id",
        col("ts").alias("click_ts"),
        col("batch").alias("click_batch"),
        explode(array("slot", col("slot") + 1)).alias("slot"),
    )
    invoices = history.filter(isnotnull("invoice_id")).drop("event_id", "campaign_id")
    in_window = col("ts").between(col("click_ts"), col("click_ts") + days(window_days))
    return (
        clicks.join(invoices, ["customer_id", "slot"])
        .filter(in_window & (greatest("batch", "click_batch") == batch_id))
        .select(
            "event_id",
            "invoice_id",
            "customer_id",
            "campaign_id",
            "click_ts",
            col("ts").alias("invoice_date"),
            "total",
        )
    )
