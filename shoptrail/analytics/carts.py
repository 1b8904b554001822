"""Cart analytics: purchases, market basket analysis, abandonment and recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    rank,
    when,
)

from shoptrail.analytics.facts import (
    cart_adds,
    join_users_by_cookie,
    not_null,
    product_pages,
    purchasing_visits,
    with_event_name,
    with_purchased,
)
from shoptrail.functions.events import has_event_name
from shoptrail.functions.times import DAY, MINUTE
from shoptrail.model import (
    ADD_TO_CART,
    INTEGER,
    PURCHASE,
    PURCHASE_TYPE,
    TEXT,
    TIME,
    Clickstream,
    build_schema,
)
from shoptrail.operators.mining import count_cooccurrences
from shoptrail.operators.temporal import (
    build_activity_spans,
    as_of_join,
    with_session_start,
)
from shoptrail.sources.folders import materialize

CART_INACTIVITY_SECONDS = 30 * MINUTE
ABANDONED_CART_SCHEMA = build_schema(
    visit_id=TEXT,
    burst_start=TIME,
    burst_end=TIME,
    last_add_time=TIME,
    product_count=INTEGER,
)


def _purchased_products(shop: Clickstream) -> DataFrame:
    cart_items = cart_adds(shop).select("visit_id", "product_id").distinct()
    return cart_items.join(purchasing_visits(shop), "visit_id")


def purchase_events_by_product(
    shop_counts: Clickstream, k: int = 3, purchase_type: int = PURCHASE_TYPE
) -> DataFrame:
    """Return the top `k` products by purchase events on their own pages, given `facts.aggregate_event_counts`.

    Non-product pages form one null group, which usually dominates because purchase events carry no product.
    """
    purchases = shop_counts.events.filter(col("event_type") == purchase_type).join(
        shop_counts.pages, "page_id"
    )
    counts = purchases.groupBy("product_id").agg(
        F.sum("events_with_visit").alias("purchase_count")
    )
    return counts.orderBy(desc("purchase_count"), asc_nulls_last("product_id")).limit(k)


def top_products_by_purchases(shop: Clickstream, k: int = 3) -> DataFrame:
    """Return the top `k` products by the number of purchasing visits that added them to the cart."""
    counts = (
        _purchased_products(shop)
        .groupBy("product_id")
        .agg(count("*").alias("purchase_count"))
    )
    return counts.orderBy(desc("purchase_count"), "product_id").limit(k)


def product_abandonment_rate(shop: Clickstream) -> DataFrame:
    """Compute each product's cart abandonment rate and its rank within the category."""
    cart_items = (
        cart_adds(shop).select("visit_id", "product_category", "page_name").distinct()
    )
    by_product = with_purchased(cart_items, shop).groupBy(
        "product_category", "page_name"
    )
    rates = by_product.agg(
        count("*").alias("carts"), count_if(~col("purchased")).alias("abandoned")
    )
    rates = rates.withColumn("abandonment_rate", col("abandoned") / col("carts"))
    rank_window = Window.partitionBy("product_category").orderBy(
        desc("abandonment_rate")
    )
    return rates.withColumn("place", rank().over(rank_window))


def products_bought_together(shop: Clickstream, min_baskets: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` purchased baskets, with their lift.

    A basket holds distinct products, so its size is bounded by the product catalog.
    """
    visit_baskets = (
        _purchased_products(shop)
        .groupBy("visit_id")
        .agg(collect_list("product_id").alias("products"))
    )
    baskets = materialize(visit_baskets.select("products"))
    product_counts = (
        baskets.select(explode("products").alias("product")).groupBy("product").count()
    )
    pairs = count_cooccurrences(baskets, "products").toDF(
        "product_a", "product_b", "baskets_both"
    )
    pairs = pairs.filter(col("baskets_both") >= min_baskets)
    for suffix in "ab":
        pairs = pairs.join(
            product_counts.toDF(f"product_{suffix}", f"baskets_{suffix}"),
            f"product_{suffix}",
        )
    total_baskets = baskets.agg(count("*")).scalar()
    lift = col("baskets_both") / col("baskets_a") * total_baskets / col("baskets_b")
    return pairs.select(
        "product_a",
        "product_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def abandoned_cart_recovery(
    shop: Clickstream, within_seconds: int = 14 * DAY
) -> DataFrame:
    """Return each user's abandoned cart items with their recovery time, if any.

    An item is recovered when the user next adds it in a purchasing visit within `within_seconds`.
    """
    adds = cart_adds(shop).filter(not_null("cookie_id", "event_time"))
    adds = adds.select("visit_id", "cookie_id", "product_id", "event_time")
    # Cart adds per visit are unbounded here. Joining to a materialized table lets AQE split skewed visits.
    converted_visits = materialize(purchasing_visits(shop)).withColumn(
        "purchased", lit(True)
    )
    adds = adds.join(converted_visits, "visit_id", "left").fillna({"purchased": False})

    # Keep only the last add per product for abandoned visits, and only the timestamps for purchasing visits.
    purchased = col("purchased")
    adds = adds.withColumns(
        {
            "visit_id": when(~purchased, col("visit_id")),
            "bought_at": when(purchased, col("event_time")),
        }
    )
    item_keys = ["product_id", "purchased", "visit_id", "bought_at"]
    last_add_time = F.max("event_time").alias("event_time")
    cart_items = join_users_by_cookie(
        adds.groupBy("cookie_id", *item_keys).agg(last_add_time), shop
    )
    user_events = materialize(
        cart_items.groupBy("user_id", *item_keys).agg(last_add_time).drop("bought_at")
    )
    matched_df = as_of_join(
        user_events,
        ["user_id", "product_id"],
        "event_time",
        "purchased",
        direction="forward",
        within_seconds=within_seconds,
        allow_equal=False,
    )
    return matched_df.select(
        "user_id",
        "visit_id",
        "product_id",
        col("event_time").alias("abandoned_at"),
        col("mark_time").alias("recovered_at"),
    )


def cart_activity(
    shop: Clickstream, inactivity_seconds: int = CART_INACTIVITY_SECONDS
) -> DataFrame:
    """Summarize each visit's activity, cart adds and purchases as spans that can be merged across batches."""
    events = with_event_name(
        shop.events.filter(not_null("visit_id", "event_time")), shop
    )
    events = events.join(product_pages(shop), "page_id", "left")
    events = events.withColumn(
        "added_product", when(has_event_name(ADD_TO_CART), col("product_id"))
    )
    last_purchase = F.max(when(has_event_name(PURCHASE), col("event_time"))).alias(
        "last_purchase"
    )
    return build_activity_spans(
        events,
        "visit_id",
        "event_time",
        inactivity_seconds,
        by=["added_product"],
        measures=[last_purchase],
    )


def abandoned_carts(
    activity: DataFrame, inactivity_seconds: int = CART_INACTIVITY_SECONDS
) -> DataFrame:
    """Sessionize `cart_activity` and return sessions with a cart add but no purchase at or after the last add."""
    spans = with_session_start(activity, "visit_id", inactivity_seconds)
    sessions = spans.groupBy("visit_id", col("session_start").alias("burst_start")).agg(
        F.max("last_time").alias("burst_end"),
        F.max(when(not_null("added_product"), col("last_time"))).alias("last_add_time"),
        count_distinct("added_product").alias("product_count"),
        F.max("last_purchase").alias("last_purchase"),
    )
    not_purchased = col("last_purchase").isNull() | (
        col("last_purchase") < col("last_add_time")
    )
    return sessions.filter(not_null("last_add_time") & not_purchased).select(
        *ABANDONED_CART_SCHEMA.names
    )
