"""Shared joins and definitions used by the analytics modules.

None of these joins uses a broadcast hint. Spark broadcasts a lookup table when its files are smaller than
`spark.sql.autoBroadcastJoinThreshold` and otherwise uses a shuffle join, where AQE splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    to_date,
    when,
)

from shoptrail.functions.events import has_event_name
from shoptrail.model import ADD_TO_CART, PAGE_VIEW, PURCHASE, Clickstream
from shoptrail.operators.ordering import with_lag_lead
from shoptrail.operators.spreading import repartition_by_keys

# Sort order of page views within a visit.
VIEW_ORDER = ("event_time", "page_id")


def not_null(*columns: str) -> Column:
    """Build a predicate that all columns are non-null. Unlike `dropna`, it is pushed down to the Parquet scan."""
    condition = col(columns[0]).isNotNull()
    for column in columns[1:]:
        condition &= col(column).isNotNull()
    return condition


def named_events(shop: Clickstream, *names: str) -> DataFrame:
    """Return events of a known type with their `event_name`, optionally filtered to `names`."""
    lookup_df = shop.event_types.select("event_type", "event_name")
    return shop.events.join(
        lookup_df.filter(col("event_name").isin(*names)) if names else lookup_df,
        "event_type",
    )


def with_event_name(df: DataFrame, shop: Clickstream) -> DataFrame:
    """Add `event_name`, which is null for a missing or unknown event type."""
    return df.join(
        shop.event_types.select("event_type", "event_name"), "event_type", "left"
    )


def aggregate_event_counts(shop: Clickstream) -> Clickstream:
    """Return the clickstream with events aggregated by page and event type, for queries that need no visit detail.

    The `events` column counts all rows, and `events_with_visit` counts those with a non-null `visit_id`.
    """
    counts = shop.events.groupBy("page_id", "event_type").agg(
        count("*").alias("events"), count("visit_id").alias("events_with_visit")
    )
    return shop.replace(events=counts)


def product_pages(shop: Clickstream) -> DataFrame:
    """Return pages that have a `product_id`."""
    return shop.pages.filter(not_null("product_id"))


def user_cookie_pairs(shop: Clickstream) -> DataFrame:
    """Return the distinct (`user_id`, `cookie_id`) pairs where both values are non-null."""
    return (
        shop.users.filter(not_null("user_id", "cookie_id"))
        .select("user_id", "cookie_id")
        .distinct()
    )


def cookie_owners(shop: Clickstream) -> DataFrame:
    """Map each known `cookie_id` to its lowest `user_id`."""
    pairs = shop.users.filter(not_null("user_id", "cookie_id"))
    return pairs.groupBy("cookie_id").agg(F.min("user_id").alias("user_id"))


def join_users_by_cookie(df: DataFrame, shop: Clickstream) -> DataFrame:
    """Inner join to users on `cookie_id`, producing one row per matching user and dropping unknown cookies.

    The users table grows with traffic, so aggregate by cookie before joining.
    """
    return df.join(user_cookie_pairs(shop), "cookie_id")


def purchasing_visits(
    shop: Clickstream, num_partitions: int | None = None
) -> DataFrame:
    """Return the distinct `visit_id`s with a purchase on any page, including purchases with a null timestamp."""
    purchases = (
        named_events(shop, PURCHASE).filter(not_null("visit_id")).select("visit_id")
    )
    return (
        repartition_by_keys(purchases, num_partitions, "visit_id")
        if num_partitions
        else purchases
    ).distinct()


def with_purchased(
    df: DataFrame, shop: Clickstream, num_partitions: int | None = None
) -> DataFrame:
    """Add a `purchased` flag for whether the row's visit has a purchase. It is false when `visit_id` is null.

    Reduce `df` to a bounded number of rows per visit first, since one task processes all of a visit's rows.
    If `df` is already partitioned by visit, pass its `num_partitions` so the join preserves that partitioning.
    """
    converted_visits = purchasing_visits(shop, num_partitions).withColumn(
        "purchased", lit(True)
    )
    return df.join(converted_visits, "visit_id", "left").fillna({"purchased": False})


def cart_adds(shop: Clickstream) -> DataFrame:
    """Return add-to-cart events that have a `visit_id` and occur on a product page, with that page's columns."""
    return (
        named_events(shop, ADD_TO_CART)
        .filter(not_null("visit_id"))
        .join(product_pages(shop), "page_id")
    )


def get_page_views(shop: Clickstream, *, known_pages_only: bool) -> DataFrame:
    """Return page views as (`visit_id`, `page_id`, `event_time`) rows with no nulls. Duplicates are not removed."""
    columns = ("visit_id", "page_id", "event_time")
    views = named_events(shop, PAGE_VIEW).filter(not_null(*columns))
    if known_pages_only:
        views = views.join(shop.pages, "page_id", "left_semi")
    return views.select(*columns)


def get_page_transitions(shop: Clickstream, *, known_pages_only: bool) -> DataFrame:
    """Return distinct page views with the visit's `next_page` and `next_time`; both are null for its last view."""
    lead_specs = {"next_page": ("page_id", 1), "next_time": ("event_time", 1)}
    return with_lag_lead(
        get_page_views(shop, known_pages_only=known_pages_only),
        "visit_id",
        VIEW_ORDER,
        lead_specs,
    )


def views_and_purchases(shop: Clickstream, *, known_pages_only: bool) -> DataFrame:
    """Return `get_page_views` rows plus a row with null page and time per purchase in a visit, in a single scan."""
    events = named_events(shop, PAGE_VIEW, PURCHASE).filter(not_null("visit_id"))
    is_view = has_event_name(PAGE_VIEW) & not_null(*VIEW_ORDER)
    if known_pages_only:
        events = events.join(
            shop.pages.select("page_id", lit(True).alias("known")), "page_id", "left"
        )
        is_view &= not_null("known")
    filtered_df = events.filter(is_view | has_event_name(PURCHASE))
    return filtered_df.select(
        "visit_id", *(when(is_view, col(column)).alias(column) for column in VIEW_ORDER)
    )


def first_and_last_views(shop: Clickstream, *, known_pages_only: bool) -> DataFrame:
    """Return `first_view` and `last_view` (time and page) and `purchased` for each visit that has a page view."""
    view = when(not_null("page_id"), struct(*VIEW_ORDER))
    by_visit = views_and_purchases(shop, known_pages_only=known_pages_only).groupBy(
        "visit_id"
    )
    visit_summaries = by_visit.agg(
        F.min(view).alias("first_view"),
        F.max(view).alias("last_view"),
        bool_or(view.isNull()).alias("purchased"),
    )
    return visit_summaries.filter(not_null("first_view"))


def page_sections(shop: Clickstream) -> DataFrame:
    """Map each page to a `section`: its product category, falling back to the page name."""
    return shop.pages.select(
        "page_id", coalesce("product_category", "page_name").alias("section")
    )


def daily_visits(events: DataFrame) -> DataFrame:
    """Count distinct `visits` for each `activity_date` that has an event."""
    timestamped_events = events.filter(not_null("event_time"))
    return timestamped_events.groupBy(to_date("event_time").alias("activity_date")).agg(
        count_distinct("visit_id").alias("visits")
    )
