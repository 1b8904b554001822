"""Segment users by their browsing, purchase and ad response behaviour."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    expm1,
    lit,
    log1p,
    stddev_pop,
)

from shoptrail.analytics.facts import join_users_by_cookie, with_event_name
from shoptrail.functions.events import count_events_by_name, sum_columns
from shoptrail.model import AD_CLICK, ADD_TO_CART, PAGE_VIEW, PURCHASE, Clickstream
from shoptrail.sources.folders import materialize
from shoptrail.sources.tables import Store

_ACTIONS = {
    "page_views": PAGE_VIEW,
    "cart_adds": ADD_TO_CART,
    "purchases": PURCHASE,
    "ad_clicks": AD_CLICK,
}
_COUNTS = ("visits", *_ACTIONS)


def _user_counts(shop: Clickstream) -> DataFrame:
    visits = (
        with_event_name(shop.events, shop)
        .groupBy("cookie_id", "visit_id")
        .agg(*count_events_by_name(**_ACTIONS))
    )
    by_user = join_users_by_cookie(visits, shop).groupBy("user_id")
    return by_user.agg(
        count_distinct("visit_id").alias("visits"), *sum_columns(*_ACTIONS)
    )


def user_behaviour_segments(
    shop: Clickstream, store: Store, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each active user's activity counts and k-means `segment`, and store segment sizes and centroids.

    Counts are log-transformed and standardised so that bot traffic doesn't dominate the differences
    between real users. Users with identical counts are aggregated into one weighted point.
    """
    users = materialize(_user_counts(shop))
    log_counts = [log1p(name) for name in _COUNTS]
    user_count, *stats = users.agg(
        count("*"), *(array(avg(c), stddev_pop(c)) for c in log_counts)
    ).first()
    scaled = [
        (c - mean) / stddev if stddev else lit(0.0)
        for c, (mean, stddev) in zip(log_counts, stats)
    ]
    features = array_to_vector(array(*scaled)).alias("features")

    if user_count:
        points = materialize(
            users.groupBy(*_COUNTS).agg(count("*").alias("users"))
        ).select(features, "users")
        kmeans = KMeans(
            k=segments,
            seed=seed,
            maxIter=100,
            tol=1e-3,
            weightCol="users",
            predictionCol="segment",
        )
        users = (
            kmeans.fit(points).transform(users.select("*", features)).drop("features")
        )
    else:
        users = users.withColumn("segment", lit(0))

    users = store.table("user_behaviour_segments").replace(users)
    centroids = users.groupBy("segment").agg(
        count("*").alias("users"),
        array(*map(avg, scaled)).alias("centre"),
        *(
            expm1(avg(c)).alias(f"typical_{name}")
            for name, c in zip(_COUNTS, log_counts)
        ),
    )
    store.table("user_segment_centres").replace(centroids)
    return users
