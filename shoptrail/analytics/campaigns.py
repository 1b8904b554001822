"""Campaign and ad performance metrics.

Functions that take `visits` accept either the stored visit table or the output of `visits.campaign_visits`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_diff,
    date_sub,
    dense_rank,
    desc,
    explode,
    lower,
    sequence,
    to_date,
    try_divide,
    when,
)

from shoptrail.analytics.facts import (
    join_users_by_cookie,
    named_events,
    not_null,
    product_pages,
)
from shoptrail.functions.events import count_events_by_name, has_event_name, sum_columns
from shoptrail.functions.ratios import percent, truncated_ratio
from shoptrail.functions.times import DAY, MINUTE, seconds_interval, time_bucket
from shoptrail.model import (
    AD_CLICK,
    AD_IMPRESSION,
    ADD_TO_CART,
    EVENT_COLUMNS,
    PAGE_VIEW,
    PURCHASE,
    Clickstream,
)
from shoptrail.operators.intervals import join_periods, label_with_period
from shoptrail.operators.temporal import SLOT_COLUMN, as_of_join
from shoptrail.sources.folders import materialize

CLICK_WINDOW_SECONDS = 5 * MINUTE
# Equi-join key: in `distinct_ad_events`, an impression shares these values with every click that can match it.
AD_JOIN_KEY = ("visit_id", "page_id", SLOT_COLUMN)


def _count_visits_with(count_col: str) -> Column:
    return count_if(col(count_col) > 0)


def campaign_user_exposure(visits: DataFrame) -> DataFrame:
    """Count visits with and without an ad impression per user and campaign, including non-campaign visits."""
    return visits.groupBy("campaign", "user_id").agg(
        _count_visits_with("impressions").alias("impressions_count"),
        count_if(col("impressions") == 0).alias("no_impressions_count"),
    )


def purchase_ad_mix(visits: DataFrame) -> DataFrame:
    """Break down single-purchase visits by ad impression and click, as one row of integer percentages.

    The conditions match exact counts, so a visit with two impressions falls into none of the segments.
    """

    def count_segment(impressions: int, clicks: int) -> Column:
        return count_if((col("impressions") == impressions) & (col("click") == clicks))

    total_count = count("*")
    exposed_count = count_if(col("impressions") == 1)
    return visits.filter(col("purchase") == 1).agg(
        truncated_ratio(count_segment(1, 1), total_count, 100).alias(
            "rate_of_impressions_and_click"
        ),
        truncated_ratio(count_segment(1, 0), total_count, 100).alias(
            "rate_of_impressions_but_notclick"
        ),
        truncated_ratio(count_segment(0, 1), total_count, 100).alias(
            "rate_of_notimpressions_but_click"
        ),
        truncated_ratio(count_segment(1, 1), exposed_count, 100).alias(
            "purchase_percentage_on_clicking_impressions"
        ),
    )


def campaign_visit_share(visits: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute each campaign's integer percentage of visits that started during any campaign. Names are lowercased."""
    visit_counts = (
        visits.filter(not_null("campaign"))
        .groupBy("campaign")
        .agg(count("*").alias("visits"))
    )
    campaign_names = campaigns.filter(not_null("campaign_name")).select(
        col("campaign_name").alias("campaign")
    )
    all_campaigns = visit_counts.unionByName(campaign_names, allowMissingColumns=True)
    shares = all_campaigns.groupBy(lower("campaign").alias("campaign")).agg(
        *sum_columns("visits")
    )
    shares = shares.withColumn("total", F.sum("visits").over(Window.partitionBy()))
    return shares.select(
        "campaign",
        "visits",
        truncated_ratio("visits", "total", 100).alias("percentage"),
    )


def campaign_performance(visits: DataFrame) -> DataFrame:
    """Compute visit-level impression, click and purchase percentages per campaign, ranked by purchase rate."""
    visit_count = count("*")
    rates = (
        visits.filter(not_null("campaign"))
        .groupBy("campaign")
        .agg(
            visit_count.alias("visits"),
            percent(_count_visits_with("impressions"), visit_count).alias(
                "impression_pct"
            ),
            percent(_count_visits_with("click"), visit_count).alias("click_pct"),
            percent(_count_visits_with("purchase"), visit_count).alias("purchase_pct"),
        )
    )
    return rates.withColumn(
        "place", dense_rank().over(Window.orderBy(desc("purchase_pct")))
    )


def ad_exposure_uplift(visits: DataFrame) -> DataFrame:
    """Compute per-campaign purchase rate uplift of visits with an ad click or impression over unexposed visits."""
    exposure = (
        when(col("click") > 0, "clicked")
        .when(col("impressions") > 0, "seen")
        .otherwise("none")
    )
    exposure_counts = visits.groupBy("campaign", exposure.alias("exposure")).agg(
        count("*").alias("visits"),
        _count_visits_with("purchase").alias("purchasing_visits"),
    )
    rates = exposure_counts.withColumn(
        "purchase_rate", col("purchasing_visits") / col("visits")
    )
    unexposed_rate = F.max(when(col("exposure") == "none", col("purchase_rate")))
    uplift = try_divide(
        "purchase_rate", unexposed_rate.over(Window.partitionBy("campaign"))
    )
    return rates.withColumn("uplift", uplift)


def campaign_product_lift(shop: Clickstream) -> DataFrame:
    """Compare each promoted product's views and cart adds during its campaign with the prior period of equal length."""
    promotions = shop.campaigns.select(
        "campaign_id",
        col("products").alias("promoted"),
        col("start_date").alias("launch"),
        "end_date",
    )
    promoted_pages = product_pages(shop).join(
        promotions, col("product_id") == col("promoted"), "left_semi"
    )
    events = (
        named_events(shop, PAGE_VIEW, ADD_TO_CART)
        .filter(not_null("event_time"))
        .join(promoted_pages, "page_id")
    )
    daily_counts = (
        events.select(*EVENT_COLUMNS, "event_name", "product_id")
        .distinct()
        .groupBy("product_id", to_date("event_time").alias("day"))
        .agg(*count_events_by_name(views=PAGE_VIEW, adds=ADD_TO_CART))
    )

    baseline_start = date_sub("launch", date_diff("end_date", "launch") + 1)
    periods = promotions.filter(col("launch") <= col("end_date")).withColumn(
        "start_date", baseline_start
    )
    matched_df = join_periods(daily_counts, "day", periods).filter(
        col("product_id") == col("promoted")
    )
    in_campaign = col("day") >= col("launch")
    count_exprs = {
        f"{measure}_{phase}": when(in_phase, col(measure))
        for measure in ("views", "adds")
        for phase, in_phase in (("before", ~in_campaign), ("during", in_campaign))
    }
    phase_counts = matched_df.withColumns(count_exprs).unionByName(
        promotions, allowMissingColumns=True
    )
    totals = phase_counts.groupBy(
        "campaign_id", col("promoted").alias("product_id")
    ).agg(*sum_columns(*count_exprs))
    return totals.withColumn("add_lift", try_divide("adds_during", "adds_before"))


def last_click_attribution(
    shop: Clickstream, within_seconds: int = 7 * DAY
) -> DataFrame:
    """Attribute each purchase to the user's last ad click on any cookie, and the campaign active at click time.

    Only clicks in the `within_seconds` lookback window are considered.
    """
    events = named_events(shop, PURCHASE, AD_CLICK).filter(
        not_null("cookie_id", "event_time")
    )
    distinct_events = events.select(
        "cookie_id", "event_time", has_event_name(AD_CLICK).alias("is_click")
    ).distinct()
    user_events = materialize(
        join_users_by_cookie(distinct_events, shop).select(
            "user_id", "event_time", "is_click"
        )
    )
    matched_df = as_of_join(
        user_events,
        ["user_id"],
        "event_time",
        "is_click",
        direction="backward",
        within_seconds=within_seconds,
        allow_equal=True,
    )
    purchases = matched_df.withColumnsRenamed(
        {"event_time": "purchase_time", "mark_time": "click_time"}
    )
    return label_with_period(
        purchases, "click_time", shop.campaigns, ["campaign_id"], whole_days=False
    )


def bucket_ad_events(
    shop: Clickstream, window_seconds: int = CLICK_WINDOW_SECONDS
) -> DataFrame:
    """Assign impressions and clicks to `window_seconds` time buckets. Clicks also appear in the previous bucket."""
    events = named_events(shop, AD_IMPRESSION, AD_CLICK).filter(
        not_null("visit_id", "page_id", "event_time")
    )
    bucket = time_bucket("event_time", window_seconds)
    is_click = has_event_name(AD_CLICK)
    buckets = explode(sequence(bucket - is_click.cast("int"), bucket))
    return events.select("*", is_click.alias("is_click"), buckets.alias(SLOT_COLUMN))


def distinct_ad_events(
    shop: Clickstream, window_seconds: int = CLICK_WINDOW_SECONDS
) -> DataFrame:
    """Select the `bucket_ad_events` columns needed for click matching and deduplicate the rows."""
    return (
        bucket_ad_events(shop, window_seconds)
        .select(*AD_JOIN_KEY, "event_time", "is_click")
        .distinct()
    )


def match_impressions_to_clicks(
    ad_events: DataFrame, window_seconds: int = CLICK_WINDOW_SECONDS
) -> DataFrame:
    """Left join `distinct_ad_events` impressions to clicks on the same visit and page in the next `window_seconds`."""

    def select_events(is_click: bool, time_col: str) -> DataFrame:
        events = ad_events.filter(col("is_click") == is_click)
        return events.select(*AD_JOIN_KEY, col("event_time").alias(time_col)).distinct()

    impressions = select_events(False, "impression_time").alias("shown")
    clicks = select_events(True, "click_time").alias("clicked")
    impression_time = col("impression_time")
    in_window = col("click_time").between(
        impression_time, impression_time + seconds_interval(window_seconds)
    )
    key_conditions = [
        col(f"shown.{column}") == col(f"clicked.{column}") for column in AD_JOIN_KEY
    ]
    return impressions.join(clicks, [*key_conditions, in_window], "left").select(
        "shown.*", "click_time"
    )
