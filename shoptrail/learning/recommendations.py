"""Product recommendations based on each shopper's category affinity and product popularity within each category."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
)

from shoptrail.analytics.facts import (
    join_users_by_cookie,
    named_events,
    not_null,
    product_pages,
)
from shoptrail.functions.events import has_event_name, sum_columns
from shoptrail.functions.times import day_start
from shoptrail.model import ADD_TO_CART, PAGE_VIEW, Clickstream
from shoptrail.sources.folders import materialize
from shoptrail.sources.tables import Store

# Each viewer's contribution to a product's popularity. A user who added it to a cart contributes 1 more.
_VIEW_WEIGHT = 0.25
# Smoothing strength: the global popularity prior counts as this many products viewed by the user.
_PRIOR_PRODUCTS = 20
# Products are ranked by popularity within each `shelf`: one per category, plus this one for all products.
_GLOBAL_CATEGORY = "shop"


def _interactions(shop: Clickstream, cutoff: date) -> DataFrame:
    """Return flags per user and product: `looked` and `added` before `cutoff`, and `added_later` on or after it."""
    events = named_events(shop, PAGE_VIEW, ADD_TO_CART).filter(not_null("event_time"))
    before_cutoff = col("event_time") < day_start(cutoff)
    is_cart_add = has_event_name(ADD_TO_CART)
    flags = {
        "looked": before_cutoff,
        "added": before_cutoff & is_cart_add,
        "added_later": ~before_cutoff & is_cart_add,
    }
    events = (
        events.filter(before_cutoff | is_cart_add)
        .join(product_pages(shop), "page_id")
        .withColumns(flags)
    )
    flag_aggs = [bool_or(flag).alias(flag) for flag in flags]
    cookie_interactions = events.groupBy("cookie_id", "product_id").agg(*flag_aggs)
    return (
        join_users_by_cookie(cookie_interactions, shop)
        .groupBy("user_id", "product_id")
        .agg(*flag_aggs)
    )


def _product_popularity(shop: Clickstream, interactions: DataFrame) -> DataFrame:
    """Return each product's category key (`shelf`), distinct user counts and smoothed `popularity`, which is never 0."""
    category_key = concat_ws(" ", lit("category"), F.min("product_category")).alias(
        "shelf"
    )
    counts = interactions.groupBy("product_id").agg(
        count_if("added").alias("adders"), count_if("looked").alias("lookers")
    )
    products = (
        product_pages(shop)
        .groupBy("product_id")
        .agg(category_key)
        .join(counts, "product_id", "left")
        .fillna(0)
    )
    return products.withColumn(
        "popularity", col("adders") + _VIEW_WEIGHT * (col("lookers") + 1)
    )


def _top_k_new_products(
    affinities: DataFrame, category_products: DataFrame, cart_adds: DataFrame, k: int
) -> DataFrame:
    """Return each user's top `k` products by affinity (`taste`) times `popularity`, excluding those already added.

    The ranking within a category is the same for all users, so only its top `k + owns` products can qualify,
    where `owns` counts those the user already added. This avoids a cross join with the full catalogue.
    """
    popularity_rank = row_number().over(
        Window.partitionBy("shelf").orderBy(desc("popularity"), "product_id")
    )
    candidate_ranks = affinities.withColumn(
        "position", explode(sequence(lit(1), col("owns") + k))
    )
    candidates = candidate_ranks.join(
        category_products.withColumn("position", popularity_rank), ["shelf", "position"]
    )
    scored = candidates.select(
        "user_id", "product_id", (col("taste") * col("popularity")).alias("score")
    )
    products = (
        scored.unionByName(
            cart_adds.select("user_id", "product_id", "added"), allowMissingColumns=True
        )
        .repartition("user_id")
        .groupBy("user_id", "product_id")
        .agg(F.max("score").alias("score"), count("added").alias("adds"))
    )
    score_rank = row_number().over(
        Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    )
    ranked = products.filter(col("adds") == 0).select(
        "user_id", score_rank.alias("place"), "product_id"
    )
    return ranked.filter(col("place") <= k)


def _count_hits(
    interactions: DataFrame,
    shoppers: DataFrame,
    recommendations_by_metric: dict[str, DataFrame],
) -> DataFrame:
    """Return one row counting shoppers who added a new product in the holdout, and those with a hit per recommender."""
    holdout_adds = interactions.filter(col("added_later") & ~col("added")).join(
        shoppers, "user_id", "left_semi"
    )
    for name, recommendations in recommendations_by_metric.items():
        holdout_adds = holdout_adds.join(
            recommendations.withColumnRenamed("place", name),
            ["user_id", "product_id"],
            "left",
        )
    best_ranks = holdout_adds.groupBy("user_id").agg(
        *(F.min(name).alias(name) for name in recommendations_by_metric)
    )
    return best_ranks.agg(
        count("*").alias("test_users"),
        *(count(name).alias(name) for name in recommendations_by_metric),
    )


def product_recommendations(
    shop: Clickstream, store: Store, cutoff: date, k: int = 10
) -> DataFrame:
    """For each user with a cart add before `cutoff`, recommend the top `k` products they hadn't added by then.

    A product's score is the user's smoothed affinity for its category times its share of that category's
    popularity. Stores the recommendations, and holdout hit counts for the model and a bestseller baseline.
    """
    interactions = materialize(_interactions(shop, cutoff))
    catalogue = materialize(_product_popularity(shop, interactions))
    cart_adds = interactions.filter("added")
    shoppers = cart_adds.groupBy("user_id").agg(
        lit(_GLOBAL_CATEGORY).alias("shelf"), count("*").alias("owns")
    )
    global_catalogue = catalogue.withColumn("shelf", lit(_GLOBAL_CATEGORY))

    prior = _PRIOR_PRODUCTS / catalogue.agg(F.sum("popularity")).scalar()
    browsed = (
        interactions.filter("looked")
        .join(shoppers, "user_id", "left_semi")
        .join(catalogue, "product_id")
    )
    browsed = browsed.groupBy("user_id", "shelf").agg(
        count_if("added").alias("owns"), count("*").alias("looks")
    )
    browsed = browsed.join(
        catalogue.groupBy("shelf").agg(*sum_columns("popularity")), "shelf"
    )
    affinities = browsed.select(
        "user_id",
        "shelf",
        "owns",
        (col("looks") / col("popularity") + prior).alias("taste"),
    )
    affinities = affinities.unionByName(shoppers.withColumn("taste", prior))
    recommendations = _top_k_new_products(
        affinities, catalogue.unionByName(global_catalogue), cart_adds, k
    )
    recommendations = store.table("product_recommendations").replace(recommendations)

    bestsellers = global_catalogue.withColumn("popularity", col("adders"))
    baseline = _top_k_new_products(
        shoppers.withColumn("taste", lit(1)), bestsellers, cart_adds, k
    )
    metrics = _count_hits(
        interactions,
        shoppers,
        {"model_hits": recommendations, "baseline_hits": baseline},
    )
    store.table("product_recommendations_quality").replace(metrics)
    # Materialize a copy so that the result can still be compared after a later run overwrites the table.
    return materialize(recommendations)
