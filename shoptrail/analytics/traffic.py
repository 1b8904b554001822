"""Traffic volume, seasonality and conversion metrics.

Functions that take `counted` expect the output of `facts.aggregate_event_counts`, so they can share one event log scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_format,
    desc,
    hour,
    lit,
    make_date,
    month,
    row_number,
    size,
    sort_array,
    weekday,
    when,
    year,
)

from shoptrail.analytics.facts import (
    daily_visits,
    named_events,
    not_null,
    with_event_name,
)
from shoptrail.functions.events import has_event_name, sum_if
from shoptrail.functions.ratios import percent, percent_missing
from shoptrail.model import ADD_TO_CART, CHECKOUT_PAGE, PAGE_VIEW, PURCHASE, Clickstream
from shoptrail.operators.intervals import build_date_spine
from shoptrail.sources.folders import materialize


def monthly_visits(shop: Clickstream, *, by_year: bool = False) -> DataFrame:
    """Count distinct visits by month of the year, or by year and month if `by_year` is set.

    A visit that spans two months counts in both. Events with a null timestamp are grouped in a separate row.
    """
    period_cols = {"month_number": month("event_time")}
    if by_year:
        period_cols = {"year": year("event_time"), **period_cols}
    visits = (
        shop.events.withColumns(period_cols)
        .groupBy(*period_cols)
        .agg(count_distinct("visit_id").alias("visits"))
    )
    month_name = date_format(make_date(lit(2000), "month_number", lit(15)), "MMMM")
    return visits.select(*period_cols, month_name.alias("months"), "visits").orderBy(
        *period_cols
    )


def event_type_counts(counted: Clickstream) -> DataFrame:
    """Count the events of each known type, ordered by event type."""
    events_by_type = named_events(counted).groupBy("event_type", "event_name")
    return events_by_type.agg(F.sum("events").alias("counts")).orderBy("event_type")


def purchase_visit_pct(shop: Clickstream) -> DataFrame:
    """Return one row with total visits, purchasing visits and the purchase percentage."""
    events = with_event_name(shop.events.filter(not_null("visit_id")), shop)
    visits = events.groupBy("visit_id").agg(
        bool_or(has_event_name(PURCHASE)).alias("purchased")
    )
    totals = visits.agg(
        count("*").alias("visits"), count_if("purchased").alias("purchasing_visits")
    )
    return totals.withColumn("purchase_prcnt", percent("purchasing_visits", "visits"))


def checkout_no_purchase(
    counted: Clickstream, checkout_page: int = CHECKOUT_PAGE
) -> DataFrame:
    """Return one row with the checkout event count, purchase count and percentage drop-off between them.

    The drop-off compares events rather than visits and can be negative. See `checkout_abandonment` for the visit-level rate.
    """
    is_checkout_event = (col("page_id") == checkout_page) & (
        col("event_name") != PURCHASE
    )
    totals = named_events(counted).agg(
        sum_if(is_checkout_event, "events").alias("total_checkout"),
        sum_if(has_event_name(PURCHASE), "events").alias("total_purchases"),
    )
    return totals.withColumn(
        "prcnt", percent_missing("total_purchases", "total_checkout")
    )


def checkout_abandonment(
    shop: Clickstream, checkout_page: int = CHECKOUT_PAGE
) -> DataFrame:
    """Return one row with the number of checkout visits, and the number and percentage of them without a purchase."""
    is_checkout_view = has_event_name(PAGE_VIEW) & col("page_id").eqNullSafe(
        checkout_page
    )
    events = named_events(shop, PAGE_VIEW, PURCHASE).filter(
        not_null("visit_id") & (is_checkout_view | has_event_name(PURCHASE))
    )
    visits = events.groupBy("visit_id").agg(
        bool_or(is_checkout_view).alias("checked_out"),
        bool_or(has_event_name(PURCHASE)).alias("purchased"),
    )
    totals = visits.filter("checked_out").agg(
        count("*").alias("checkout_visits"),
        count_if(~col("purchased")).alias("abandoned_visits"),
    )
    return totals.withColumn("prcnt", percent("abandoned_visits", "checkout_visits"))


def top_pages(counted: Clickstream, k: int = 3) -> DataFrame:
    """Return the top `k` page names in two rankings: by events with a visit ID and by page views."""
    # An event type listed twice as a page view in the lookup table counts as two views but only one event.
    lookup_counts = (
        counted.event_types.filter(has_event_name(PAGE_VIEW))
        .groupBy("event_type")
        .agg(count("*").alias("listings"))
    )
    counts = counted.events.join(counted.pages, "page_id").join(
        lookup_counts, "event_type", "left"
    )
    page_totals = counts.groupBy("page_name").agg(
        F.sum("events_with_visit").alias("events"),
        F.sum(col("events") * col("listings")).alias("views"),
    )
    page_hits = page_totals.unpivot(
        "page_name", ["events", "views"], "ranking", "hits"
    ).filter(not_null("hits"))
    rank = row_number().over(
        Window.partitionBy("ranking").orderBy(desc("hits"), asc_nulls_last("page_name"))
    )
    return page_hits.select("ranking", rank.alias("place"), "page_name", "hits").filter(
        col("place") <= k
    )


def category_activity(counted: Clickstream) -> DataFrame:
    """Count views and cart adds per category, including both product and category pages."""
    events = named_events(counted).join(
        counted.pages.filter(not_null("product_category")), "page_id"
    )
    return events.groupBy("product_category").agg(
        sum_if(has_event_name(PAGE_VIEW), "events").alias("views"),
        sum_if(has_event_name(ADD_TO_CART), "events").alias("cart_adds"),
    )


def peak_activity(shop: Clickstream) -> DataFrame:
    """Count events and distinct visits by weekday (0 is Monday) and hour."""
    return (
        shop.events.filter(not_null("event_time"))
        .groupBy(
            weekday("event_time").alias("weekday_number"),
            hour("event_time").alias("hour_of_day"),
        )
        .agg(
            count("*").alias("event_count"), count_distinct("visit_id").alias("visits")
        )
    )


def traffic_anomalies(
    shop: Clickstream, *, weeks: int = 4, spike: float = 1.5, dip: float = 0.5
) -> DataFrame:
    """Compare each date's visit count with the median for the same weekday over the preceding `weeks`.

    Dates without events count as 0 visits. The initial weeks only provide the baseline and are not returned.
    """
    daily_counts = materialize(daily_visits(shop.events))
    days = (
        build_date_spine(daily_counts, "activity_date")
        .join(daily_counts, "activity_date", "left")
        .fillna({"visits": 0})
    )
    weekday_window = (
        Window.partitionBy(weekday("activity_date"))
        .orderBy("activity_date")
        .rowsBetween(-weeks, -1)
    )
    days = days.withColumn(
        "history", sort_array(collect_list("visits").over(weekday_window))
    )
    history = col("history")
    visits = col("visits")
    baseline = (history[(weeks - 1) // 2] + history[weeks // 2]) / 2
    label = (
        when(visits > spike * baseline, "spike")
        .when(visits < dip * baseline, "dip")
        .otherwise("normal")
    )
    return days.filter(size(history) == weeks).select(
        "activity_date",
        "visits",
        baseline.alias("expected_visits"),
        label.alias("verdict"),
    )
