"""Data quality checks for the source tables, and reconciliation with the derived tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    sort_array,
    to_date,
    when,
)

from shoptrail.analytics.facts import not_null, with_event_name
from shoptrail.functions.events import sum_if, sum_columns
from shoptrail.functions.times import DAY, HOUR, MINUTE, seconds_interval
from shoptrail.model import CORE_TABLES, EVENT_COLUMNS, Clickstream, stored_name
from shoptrail.operators.intervals import join_periods
from shoptrail.operators.relational import union_with_label, union_all


def table_row_counts(shop: Clickstream) -> DataFrame:
    """Count the rows in each of the five input tables."""
    counts = {
        stored_name(name): shop.table(name).agg(count("*").alias("row_count"))
        for name in CORE_TABLES
    }
    return union_with_label("table_name", counts)


def _count_row_violations(shop: Clickstream) -> DataFrame:
    """Count nulls, unknown pages, unknown event types and duplicates in a single scan of the event log."""
    events = with_event_name(
        shop.events.groupBy(*EVENT_COLUMNS).agg(count("*").alias("copies")), shop
    )
    events = events.join(
        shop.pages.select("page_id", lit(True).alias("known_page")), "page_id", "left"
    )
    return events.agg(
        *(
            sum_if(col(column).isNull(), "copies").alias(f"null_{column}")
            for column in EVENT_COLUMNS
        ),
        sum_if(not_null("page_id") & col("known_page").isNull(), "copies").alias(
            "unknown_page"
        ),
        sum_if(not_null("event_type") & col("event_name").isNull(), "copies").alias(
            "unknown_type"
        ),
        coalesce(F.sum(col("copies") - 1), lit(0)).alias("repeated_event"),
    )


def _count_unknown_cookie_events(shop: Clickstream) -> DataFrame:
    cookie_counts = (
        shop.events.filter(not_null("cookie_id"))
        .groupBy("cookie_id")
        .agg(count("*").alias("unknown_cookie"))
    )
    known_cookies = shop.users.select("cookie_id").distinct()
    return cookie_counts.join(known_cookies, "cookie_id", "left_anti").agg(
        *sum_columns("unknown_cookie")
    )


def _count_conflicting_keys(
    df: DataFrame, key_col: str, value_col: str, check_name: str
) -> DataFrame:
    distinct_counts = (
        df.filter(not_null(key_col, value_col))
        .groupBy(key_col)
        .agg(count_distinct(value_col).alias("values"))
    )
    return distinct_counts.agg(count_if(col("values") > 1).alias(check_name))


def _overlapping_campaigns(campaigns: DataFrame) -> DataFrame:
    """Return the distinct pairs of overlapping campaigns, where one starts within the other's date range."""
    periods = campaigns.select("campaign_id", "start_date", "end_date").distinct()
    start_dates = periods.filter(col("start_date") <= col("end_date")).select(
        col("campaign_id").alias("opener"), col("start_date").alias("opening")
    )
    overlaps = join_periods(start_dates, "opening", periods).filter(
        col("opener") != col("campaign_id")
    )
    return overlaps.select(sort_array(array("opener", "campaign_id"))).distinct()


def source_quality_audit(shop: Clickstream) -> DataFrame:
    """Return the violation count for each null, referential integrity, duplicate and consistency check."""
    unmatched_campaigns = shop.campaigns.join(
        shop.pages, col("products") == col("product_id"), "left_anti"
    )
    check_results = [
        _count_row_violations(shop),
        _count_unknown_cookie_events(shop),
        _count_conflicting_keys(
            shop.events, "visit_id", "cookie_id", "visit_many_cookies"
        ),
        _count_conflicting_keys(
            shop.users, "cookie_id", "user_id", "cookie_many_users"
        ),
        unmatched_campaigns.agg(count("*").alias("campaign_unknown_product")),
        _overlapping_campaigns(shop.campaigns).agg(
            count("*").alias("campaign_overlap")
        ),
    ]
    return union_all(
        result.unpivot([], result.columns, "check_name", "violations")
        for result in check_results
    )


def summary_reconciliation(shop: Clickstream) -> DataFrame:
    """Count the logged events that each derived table's joins retain, drop or duplicate, by event name."""
    promotion_counts = shop.campaigns.groupBy(col("products").alias("product_id")).agg(
        count("*").alias("promotions")
    )
    user_row_counts = shop.users.groupBy("cookie_id").agg(count("*").alias("user_rows"))
    events = (
        with_event_name(shop.events, shop)
        .join(shop.pages.withColumn("known_page", lit(True)), "page_id", "left")
        .join(promotion_counts, "product_id", "left")
    )
    event_counts = events.groupBy(
        "cookie_id",
        "event_name",
        "promotions",
        not_null("event_name", "known_page").alias("known"),
        not_null("event_name", "product_id").alias("on_product"),
    ).agg(count("*").alias("events"))

    def count_rows(rows_per_event: Column) -> Column:
        return F.sum(col("events") * rows_per_event.cast("long"))

    one = lit(1)
    visit_fanout = when(
        col("known") & not_null("user_rows"), col("user_rows")
    ).otherwise(0)
    return (
        event_counts.join(user_row_counts, "cookie_id", "left")
        .groupBy("event_name")
        .agg(
            count_rows(one).alias("logged"),
            count_rows(coalesce("user_rows", one) * coalesce("promotions", one)).alias(
                "in_final_raw_data"
            ),
            count_rows(col("on_product")).alias("in_funnel"),
            count_rows(visit_fanout).alias("in_visit_summary"),
            count_rows(visit_fanout == 0).alias("dropped"),
            count_rows(greatest(visit_fanout, one) - 1).alias("multiplied"),
        )
    )


def late_arrival_profile(shop: Clickstream) -> DataFrame:
    """Count the events that arrived early or more than a minute, an hour or a day late, by event date."""
    delay = col("delay")
    thresholds = {"over_minute": MINUTE, "over_hour": HOUR, "over_day": DAY}
    return (
        shop.events.filter(not_null("event_time"))
        .withColumn("delay", col("received_at") - col("event_time"))
        .groupBy(to_date("event_time").alias("event_date"))
        .agg(
            count("*").alias("event_count"),
            count_if(delay < seconds_interval(0)).alias("early"),
            *(
                count_if(delay > seconds_interval(seconds)).alias(name)
                for name, seconds in thresholds.items()
            ),
            F.max(delay)
            .cast("decimal(18,6)")
            .cast("double")
            .alias("max_delay_seconds"),
        )
    )
