"""User segmentation, engagement, retention and identity resolution.

An event is attributed to every user mapped to its cookie in the users table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_diff,
    explode,
    inline,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    to_date,
    when,
    xxhash64,
)

from shoptrail.analytics.facts import (
    cookie_owners,
    join_users_by_cookie,
    named_events,
    not_null,
    with_event_name,
)
from shoptrail.functions.events import count_events_by_name, has_event_name, sum_columns
from shoptrail.functions.ratios import percent, rounded_ratio, truncated_ratio
from shoptrail.functions.text import normalize_segment_label
from shoptrail.functions.times import MINUTE, month_index, month_start
from shoptrail.model import ADD_TO_CART, EVENT_COLUMNS, PAGE_VIEW, PURCHASE, Clickstream
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.intervals import build_date_spine
from shoptrail.operators.skew import deduplicate_with_key_partitioning
from shoptrail.operators.spreading import repartition_by_keys, estimate_partitions
from shoptrail.operators.temporal import with_trailing_count
from shoptrail.sources.folders import materialize

PROFILE_ATTRIBUTES = ("age_band", "gender", "home_region", "signup_channel")


def users_and_cookies(shop: Clickstream) -> DataFrame:
    """Return one row with the user count and mean cookies per user, both truncated and rounded to two decimals.

    Cookies with a null user ID count toward the cookie total but not the user total.
    """
    cookie_counts = shop.users.groupBy("user_id").agg(
        count_distinct("cookie_id").alias("cookies")
    )
    return cookie_counts.agg(
        count("user_id").alias("total_users"), *sum_columns("cookies")
    ).select(
        "total_users",
        truncated_ratio("cookies", "total_users").cast("double").alias("avg_cookies"),
        (rounded_ratio("cookies", "total_users", 100) / 100).alias("avg_cookies_exact"),
    )


def segment_engagement(
    visits: DataFrame,
    profiles: DataFrame,
    attributes: Sequence[str] = PROFILE_ATTRIBUTES,
) -> DataFrame:
    """Aggregate the visit table into user count, visit count and purchase rate per demographic attribute and value."""
    user_totals = visits.groupBy("user_id").agg(
        count("*").alias("visits"),
        count_if(col("purchase") > 0).alias("purchasing_visits"),
    )
    attribute_values = user_totals.join(profiles, "user_id").unpivot(
        ["visits", "purchasing_visits"], list(attributes), "attribute", "value"
    )
    segments = attribute_values.groupBy(
        "attribute", normalize_segment_label("value").alias("segment")
    ).agg(count("*").alias("user_count"), *sum_columns("visits", "purchasing_visits"))
    return segments.withColumn("purchase_pct", percent("purchasing_visits", "visits"))


def user_engagement_profile(shop: Clickstream) -> DataFrame:
    """Return first and last event times, activity counts and favourite category per user, including inactive users."""
    first_last_seen = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    dimensions = ("day", "visit_id", "category")

    def aggregate_by_cookie(events: DataFrame) -> DataFrame:
        events = with_event_name(events, shop).join(shop.pages, "page_id", "left")
        events = events.withColumns(
            {
                "day": to_date("event_time"),
                "category": when(has_event_name(PAGE_VIEW), col("product_category")),
            }
        )
        # Aggregate by cookie and one dimension (day, visit or viewed category), leaving the other two null.
        # Unlike grouping sets, exploding preserves the partitioning by cookie, which the users join also reuses.
        grouping_structs = [
            struct(
                *(
                    when(lit(dim == active_dim), col(dim)).alias(dim)
                    for dim in dimensions
                )
            )
            for active_dim in dimensions
        ]
        events = events.select(
            "cookie_id", "event_time", "event_name", inline(array(*grouping_structs))
        )
        cookie_stats = events.groupBy("cookie_id", *dimensions).agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count("*").alias("events"),
            *count_events_by_name(adds=ADD_TO_CART, purchases=PURCHASE),
        )
        return join_users_by_cookie(cookie_stats, shop).drop("cookie_id")

    valid_events = shop.events.filter(not_null("cookie_id", "event_time")).select(
        *EVENT_COLUMNS
    )
    stats = deduplicate_with_key_partitioning(
        valid_events, "cookie_id", "event_time", per_key=aggregate_by_cookie
    )
    num_partitions = estimate_partitions(shop.events)

    # Salt the user key with a hash of the dimensions, so a user with many visits does not overload one task.
    stats = stats.withColumn(
        "share", pmod(xxhash64(*dimensions), lit(num_partitions or 1))
    )
    stats = repartition_by_keys(stats, num_partitions, "user_id", "share").groupBy(
        "user_id", "share", *dimensions
    )
    category_sort_key = when(
        not_null("category"), struct((-col("events")).alias("rank"), "category")
    )
    partial_aggregates = (
        stats.agg(*first_last_seen, *sum_columns("events", "adds", "purchases"))
        .withColumn("cart_adds", when(not_null("day"), col("adds")))
        .groupBy("user_id", "share")
        .agg(
            *first_last_seen,
            count("day").alias("active_days"),
            count("visit_id").alias("visits"),
            count_if(not_null("visit_id") & (col("purchases") > 0)).alias(
                "purchasing_visits"
            ),
            *sum_columns("cart_adds"),
            F.min(category_sort_key).alias("preference"),
        )
    )
    all_users = shop.users.filter(not_null("user_id")).select("user_id").distinct()
    return (
        repartition_by_keys(
            partial_aggregates.unionByName(all_users, allowMissingColumns=True),
            num_partitions,
            "user_id",
        )
        .groupBy("user_id")
        .agg(
            *first_last_seen,
            *sum_columns("active_days", "visits", "purchasing_visits", "cart_adds"),
            F.min("preference")["category"].alias("favourite_category"),
        )
    )


def cohort_retention(shop: Clickstream) -> DataFrame:
    """Count each monthly cohort's active and purchasing users in the signup month and each later month."""
    user_cohorts = shop.users.filter(not_null("user_id", "start_date")).groupBy(
        "user_id"
    )
    user_cohorts = user_cohorts.agg(
        month_start(F.min("start_date")).alias("cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_users")
    )

    events = with_event_name(shop.events.filter(not_null("event_time")), shop)
    monthly_activity = events.groupBy(
        "cookie_id", month_index("event_time").alias("month")
    )
    monthly_activity = join_users_by_cookie(
        monthly_activity.agg(*count_events_by_name(purchases=PURCHASE)), shop
    )
    monthly_activity = monthly_activity.groupBy("user_id", "month").agg(
        *sum_columns("purchases")
    )
    cohort_activity = (
        monthly_activity.join(user_cohorts, "user_id")
        .withColumn("months_since", col("month") - month_index("cohort_month"))
        .filter(col("months_since") >= 0)
        .groupBy("cohort_month", "months_since")
        .agg(
            count("*").alias("active_users"),
            count_if(col("purchases") > 0).alias("buying_users"),
        )
    )
    return cohort_activity.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_users",
        "active_users",
        "buying_users",
        (col("active_users") / col("cohort_users")).alias("retention"),
    )


def rolling_active_users(
    shop: Clickstream, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact distinct active user counts per date for each trailing window in `window_days`.

    Each active day is forward-filled until the user's next one, so a user counts once per date. Rows
    with the same day and gap are aggregated before being exploded into the dates they cover.
    """
    active_days = shop.events.filter(not_null("event_time")).select(
        "cookie_id", to_date("event_time").alias("day")
    )
    active_days = (
        join_users_by_cookie(active_days.distinct(), shop)
        .select("user_id", "day")
        .distinct()
    )
    gap_days = date_diff(
        lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    gaps = active_days.withColumn("wait", least(gap_days, lit(max(window_days))))
    gaps = materialize(gaps.groupBy("day", "wait").agg(count("*").alias("users")))

    exploded = gaps.withColumn("age", explode(sequence(lit(0), col("wait") - 1)))
    count_cols = {
        f"users_{days}d": when(col("age") < days, col("users")) for days in window_days
    }
    exploded = exploded.withColumns({**count_cols, "day": date_add("day", "age")})
    daily_activity = build_date_spine(gaps, "day").join(exploded, "day", "left")
    return daily_activity.groupBy(col("day").alias("activity_date")).agg(
        *sum_columns(*count_cols)
    )


def robot_cookies(
    shop: Clickstream, min_peak: int = 30, window_seconds: int = MINUTE
) -> DataFrame:
    """Return cookies with at least `min_peak` page views in a sliding window, and their share of all page views."""

    def aggregate_peak_views(windowed_views: DataFrame) -> DataFrame:
        peak = F.min(struct((-col("pace")).alias("rank"), "event_time"))
        return windowed_views.groupBy("cookie_id").agg(
            F.max("pace").alias("peak_views"),
            peak["event_time"].alias("peak_time"),
            count("*").alias("views"),
        )

    columns = ("cookie_id", "page_id", "event_time")
    views = named_events(shop, PAGE_VIEW).filter(not_null(*columns)).select(*columns)
    cookie_stats = materialize(
        with_trailing_count(
            views,
            "cookie_id",
            "event_time",
            window_seconds,
            "pace",
            per_key=aggregate_peak_views,
        )
    )
    total_views = cookie_stats.agg(F.sum("views")).scalar()
    return cookie_stats.filter(col("peak_views") >= min_peak).withColumn(
        "view_share", col("views") / total_views
    )


def identity_clusters(shop: Clickstream) -> DataFrame:
    """Assign each user to a connected component of the shared-cookie graph, identified by its lowest user ID.

    Users of a cookie are linked to its owner (the lowest user ID) rather than pairwise, so a cookie
    shared by n users produces O(n) edges instead of O(n^2).
    """
    owners = materialize(cookie_owners(shop).withColumnRenamed("user_id", "owner"))
    edges = shop.users.join(owners, "cookie_id").filter(col("user_id") != col("owner"))
    components = connected_components(
        edges.select(col("owner").alias("a"), col("user_id").alias("b"))
    )

    # Attribute each cookie only to its owner to avoid double counting in the cluster totals.
    owned_cookies = owners.select(
        col("owner").alias("user_id"), lit(1).alias("cookies")
    )
    all_users = shop.users.filter(not_null("user_id")).select("user_id")
    users = (
        all_users.unionByName(owned_cookies, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*sum_columns("cookies"))
    )
    users = users.join(
        components.withColumnRenamed("node", "user_id"), "user_id", "left"
    )
    users = users.withColumn("root", coalesce("root", "user_id"))
    clusters = users.groupBy("root").agg(
        F.min("user_id").alias("cluster_id"),
        count("*").alias("cluster_users"),
        F.sum("cookies").alias("cluster_cookies"),
    )
    return (
        users.select("user_id", "root").join(materialize(clusters), "root").drop("root")
    )
