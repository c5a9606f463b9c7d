"""Reports on the effect of campaigns on acquisition, retention and sales.

A campaign covers the invoices billed in its country from its start date (inclusive) to its end
date (exclusive). Campaigns may overlap, in which case an invoice counts towards each of them.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    min_by,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from spinledger.functions.dates import (
    truncate_to_day,
    days,
    truncate_to_month,
    time_bucket,
)
from spinledger.functions.numbers import (
    as_double,
    or_zero,
    percent,
    safe_divide,
    sum_columns,
)
from spinledger.operators.ranking import dense_rank_small
from spinledger.operators.sequences import with_running_values
from spinledger.operators.stacking import union_by_name
from spinledger.plans.buyers import invoice_totals, purchase_order, with_account
from spinledger.plans.events import (
    count_events,
    select_events,
    events,
    is_campaign_active,
)
from spinledger.plans.sales import billing_location, invoice_contents
from spinledger.settings import ATTRIBUTION_DAYS
from spinledger.sources.store import Source, Store, open_store


def event_participation(spark: SparkSession, source: Source) -> DataFrame:
    """Count live event participants and attendances per country of residence."""
    store = open_store(spark, source)
    attendances = events(store["campaign_event"], "attend").filter(
        isnotnull("customer_id")
    )
    return (
        with_account(attendances.groupBy("customer_id").count(), store, "country")
        .groupBy("country")
        .agg(count("*").alias("n_participants"), F.sum("count").alias("n_attendances"))
    )


def click_through_rate(
    spark: SparkSession, source: Source, *, channel: str = "email"
) -> DataFrame:
    """Compute a channel's daily click-through rate and its change from the previous day with data."""
    store = open_store(spark, source)
    campaigns = store["campaign"].filter(col("channel") == channel)
    return (
        events(
            store["campaign_event"].join(campaigns, "campaign_id", "left_semi"),
            "view",
            "click",
        )
        .groupBy(truncate_to_day("ts").alias("event_day"))
        .agg(
            count_events("view").alias("n_views"),
            count_events("click").alias("n_clicks"),
        )
        .withColumn("ctr", safe_divide("n_clicks", "n_views"))
        .withColumn(
            "ctr_change", col("ctr") - lag("ctr").over(Window.orderBy("event_day"))
        )
    )


def campaign_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count the account holders per campaign who were reached, clicked, attended or unsubscribed."""
    store = open_store(spark, source)
    campaign_events = select_events(store["campaign_event"])
    steps = {
        "n_clicked": "click",
        "n_attended": "attend",
        "n_unsubscribed": "unsubscribe",
    }
    return (
        campaign_events.dropna(subset=["campaign_id", "customer_id"])
        .groupBy("campaign_id", "customer_id")
        .agg(
            *[
                (count_events(event_type) > 0).alias(step)
                for step, event_type in steps.items()
            ]
        )
        .join(store["store_customer"], "customer_id", "left_semi")
        .groupBy("campaign_id")
        .agg(
            count("*").alias("n_reached"),
            *[count_if(step).alias(step) for step in steps],
        )
    )


def discount_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per year, buyers who got a discount and new buyers whose first purchase had one."""
    buyer_years = (
        invoice_contents(open_store(spark, source), "left")
        .groupBy("customer_id", year("invoice_date").alias("sale_year"))
        .agg(
            bool_or("discounted").alias("any_discounted"),
            min_by("discounted", purchase_order()).alias("first_discounted"),
        )
    )
    first_year = F.min("sale_year").over(Window.partitionBy("customer_id"))
    return (
        buyer_years.withColumn("is_new", col("sale_year") == first_year)
        .groupBy("sale_year")
        .agg(
            count("*").alias("n_buyers"),
            count_if("any_discounted").alias("n_discounted"),
            count_if("is_new").alias("n_new"),
            count_if(col("is_new") & col("first_discounted")).alias("n_new_discounted"),
        )
    )


def campaign_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Rank campaigns by the lift in billed amount over the preceding period of equal length.

    This is a descriptive comparison. ``campaign_incrementality`` also adjusts for seasonality.
    """
    store = open_store(spark, source)
    return (
        _with_campaign_billing(store["campaign"], _daily_billing(store), ["country"])
        .withColumn("lift", col("billed_during") - col("billed_before"))
        .withColumn("lift_pct", percent("lift", "billed_before"))
        .withColumn("rnk", dense_rank_small("lift"))
        .withColumns(
            {
                name: as_double(name)
                for name in ("billed_during", "billed_before", "lift")
            }
        )
    )


def campaign_incrementality(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each campaign's incremental billing, with the rest of the world as the control.

    ``expected_billed`` is the country's pre-campaign billing, scaled by the control's growth over
    the same periods to adjust for seasonality. It is null if the control has no pre-campaign
    billing. Concurrent campaigns in other countries are not excluded from the control.
    """
    store = open_store(spark, source)
    campaigns = store["campaign"]
    daily_totals = _daily_billing(store)
    global_totals = _with_campaign_billing(
        campaigns, daily_totals.groupBy("day").agg(*sum_columns("total")), []
    )
    global_totals = global_totals.drop("name", "channel").toDF(
        "campaign_id", "all_during", "all_before"
    )
    control_totals = [
        col(f"all_{period}") - col(f"billed_{period}")
        for period in ("during", "before")
    ]
    expected = col("billed_before") * safe_divide(*control_totals)
    return (
        _with_campaign_billing(campaigns, daily_totals, ["country"])
        .join(global_totals, "campaign_id")
        .select(
            "campaign_id",
            "name",
            as_double("billed_during"),
            expected.alias("expected_billed"),
            (col("billed_during") - expected).alias("incremental_billed"),
        )
    )


def _daily_billing(store: Store) -> DataFrame:
    group_keys = [
        *billing_location("country"),
        truncate_to_day("invoice_date").alias("day"),
    ]
    return store["invoice"].groupBy(*group_keys).agg(*sum_columns("total"))


def _with_campaign_billing(
    campaigns: DataFrame, daily_totals: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Return every campaign with ``billed_during`` and ``billed_before``, summed from daily totals."""
    day = col("day")
    baseline_start = date_sub("start_date", datediff("end_date", "start_date"))
    periods = {
        "billed_during": is_campaign_active(day),
        "billed_before": (day >= baseline_start) & (day < col("start_date")),
    }
    totals = (
        daily_totals.withColumn("month", truncate_to_month("day"))
        .join(_explode_months(campaigns, since=baseline_start), [*join_keys, "month"])
        .groupBy("campaign_id")
        .agg(
            *[
                F.sum(when(in_period, col("total"))).alias(name)
                for name, in_period in periods.items()
            ]
        )
    )
    billed_columns = [or_zero(name).alias(name) for name in periods]
    all_campaigns = campaigns.join(totals, "campaign_id", "left")
    return all_campaigns.select("campaign_id", "name", "channel", *billed_columns)


def _explode_months(campaigns: DataFrame, since: Column) -> DataFrame:
    """Explode campaigns by ``month`` from ``since`` to their end, so range joins get an equi-join key."""
    months = sequence(trunc(since, "month"), "end_date", expr("INTERVAL 1 MONTH"))
    valid_campaigns = campaigns.filter(col("end_date") > col("start_date"))
    return valid_campaigns.withColumn("month", explode(months))


def campaign_reactivation(
    spark: SparkSession, source: Source, *, gap_days: int = 180
) -> DataFrame:
    """Count each campaign's buyers, reactivated buyers, and those reactivated after attending its event.

    A purchase is a reactivation if the buyer's previous one, in any country, is over ``gap_days`` older.
    """
    store = open_store(spark, source)
    purchases = store["invoice"].select(
        "customer_id", "invoice_date", *billing_location("country")
    )
    reactivations = _find_reactivations(store["invoice"], gap_days).withColumn(
        "comeback", col("invoice_date")
    )
    buyers = (
        union_by_name([purchases, reactivations])
        .withColumn("month", truncate_to_month("invoice_date"))
        .join(
            _explode_months(store["campaign"], since=col("start_date")),
            ["country", "month"],
        )
        .filter(is_campaign_active(truncate_to_day("invoice_date")))
        .groupBy("campaign_id", "customer_id")
        .agg(F.max("comeback").alias("last_comeback"))
    )
    attendees = select_events(store["campaign_event"], "attend").groupBy(
        "campaign_id", "customer_id"
    )
    attendees = attendees.agg(F.min("ts").alias("first_attended"))
    counts = (
        buyers.join(attendees, ["campaign_id", "customer_id"], "left")
        .groupBy("campaign_id")
        .agg(
            count("*").alias("n_buyers"),
            count("last_comeback").alias("n_reactivated"),
            count_if(col("first_attended") <= col("last_comeback")).alias("n_attended"),
        )
    )
    return (
        store["campaign"]
        .select("campaign_id")
        .join(counts, "campaign_id", "left")
        .fillna(0)
    )


def _find_reactivations(invoices: DataFrame, gap_days: int) -> DataFrame:
    """Return ``customer_id, invoice_date, country`` for each purchase that ends an inactivity gap.

    A gap of over ``gap_days`` cannot fit inside a time bucket of that length, so only a bucket's
    first invoice can end one. Window partitions therefore stay small, even for high-volume accounts.
    """
    buckets = invoices.groupBy(
        "customer_id", time_bucket("invoice_date", gap_days).alias("slot")
    ).agg(
        F.min("invoice_date").alias("invoice_date"),
        min_by("billing_country", purchase_order()).alias("country"),
        F.max("invoice_date").alias("last_purchase"),
    )
    previous_purchase = lag("last_purchase").over(
        Window.partitionBy("customer_id").orderBy("slot")
    )
    return (
        buckets.withColumn(
            "after_pause", col("invoice_date") > previous_purchase + days(gap_days)
        )
        .filter("after_pause")
        .select("customer_id", "invoice_date", "country")
    )


def campaign_attribution(
    spark: SparkSession, source: Source, *, window_days: int = ATTRIBUTION_DAYS
) -> DataFrame:
    """Compute sales and new buyers per campaign using last-touch attribution.

    Each invoice is attributed once: to the campaign that its buyer last clicked or attended in the
    preceding ``window_days``, or else to a null campaign. Touches and invoices are unioned into one
    timeline per customer, so no invoice is ever matched to more than one touch.
    """
    store = open_store(spark, source)
    touches = (
        events(store["campaign_event"], "click", "attend")
        .filter(isnotnull("customer_id") & isnotnull("campaign_id"))
        .select(
            "customer_id", "ts", "event_id", struct("ts", "campaign_id").alias("touch")
        )
    )
    invoices = store["invoice"].select(
        "customer_id", col("invoice_date").alias("ts"), "invoice_id", "total"
    )
    # On equal timestamps a touch sorts first, because its invoice id is null.
    order_by = ["ts", "invoice_id", "event_id"]
    timeline = with_running_values(
        union_by_name([touches, invoices]),
        ["customer_id"],
        order_by,
        ["touch", "total"],
    )
    last_touch = col("previous_touch")
    attributed_campaign = when(
        col("ts") <= last_touch["ts"] + days(window_days), last_touch["campaign_id"]
    )
    return (
        timeline.filter(isnotnull("invoice_id"))
        .groupBy(attributed_campaign.alias("campaign_id"))
        .agg(
            *invoice_totals(),
            count_distinct("customer_id").alias("n_buyers"),
            count_if(isnull("previous_total")).alias("n_new_buyers"),
        )
        .withColumn("billed", as_double("billed"))
    )
