"""Approximate metrics from sketches: fixed-size, mergeable summaries that count IDs without shuffling them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    concat_ws,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    split,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    to_date,
    when,
    xxhash64,
)

from shoptrail.analytics.facts import (
    VIEW_ORDER,
    named_events,
    not_null,
    get_page_views,
    with_event_name,
)
from shoptrail.functions.events import has_event_name, sum_columns
from shoptrail.functions.times import month_start, seconds_between
from shoptrail.model import AD_IMPRESSION, PURCHASE, Clickstream
from shoptrail.operators.intervals import join_periods
from shoptrail.operators.mining import frequent_items, with_shard
from shoptrail.operators.ordering import with_lag_lead
from shoptrail.sources.folders import materialize

# 2 ** 14 registers or entries per sketch give a standard error of about 0.8 percent.
_SKETCH_BITS = 14
_DURATION_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def _hash_id(column: str) -> Column:
    """Hash an ID column, preserving nulls. Sketches would otherwise ignore empty strings."""
    return when(not_null(column), xxhash64(column))


def daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Build one bounded-size row per date with its event count and HyperLogLog sketches of visits and cookies."""
    sharded_events = with_shard(events.filter(not_null("event_time")))
    shard_sketches = sharded_events.groupBy(
        to_date("event_time").alias("event_date"), "shard"
    ).agg(
        count("*").alias("event_count"),
        hll_sketch_agg(_hash_id("visit_id"), _SKETCH_BITS).alias("visits"),
        hll_sketch_agg(_hash_id("cookie_id"), _SKETCH_BITS).alias("cookies"),
    )
    union_aggs = [hll_union_agg(name).alias(name) for name in ("visits", "cookies")]
    return shard_sketches.groupBy("event_date").agg(
        *sum_columns("event_count"), *union_aggs
    )


def monthly_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct visits and cookies per month and overall ('all'), using only `daily_reach_sketches`."""
    periods = array(date_format("event_date", "yyyy-MM"), lit("all"))
    return (
        daily_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            *sum_columns("event_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
                for name in ("visits", "cookies")
            ),
        )
    )


def campaign_overlap(shop: Clickstream) -> DataFrame:
    """For each campaign pair, estimate the distinct cookies with an ad impression during either and during both.

    Events are aggregated to one theta sketch per day, then per campaign, so only sketches are joined pairwise.
    """
    impressions = with_shard(
        named_events(shop, AD_IMPRESSION).filter(not_null("cookie_id", "event_time"))
    )
    shard_sketches = impressions.groupBy(
        to_date("event_time").alias("day"), "shard"
    ).agg(theta_sketch_agg(_hash_id("cookie_id"), _SKETCH_BITS).alias("cookies"))
    union_agg = theta_union_agg("cookies", _SKETCH_BITS).alias("cookies")
    periods = shop.campaigns.select("campaign_id", "start_date", "end_date").distinct()
    daily_sketches = join_periods(
        shard_sketches.groupBy("day").agg(union_agg), "day", periods
    )
    audiences = materialize(daily_sketches.groupBy("campaign_id").agg(union_agg))

    preceding_window = Window.orderBy("campaign_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_ids = audiences.withColumn(
        "partners", collect_list("campaign_id").over(preceding_window)
    )
    pairs = preceding_ids.select(
        explode("partners").alias("campaign_a"), col("campaign_id").alias("campaign_b")
    )
    for suffix in "ab":
        pairs = pairs.join(
            audiences.toDF(f"campaign_{suffix}", f"cookies_{suffix}"),
            f"campaign_{suffix}",
        )
    union_size = theta_sketch_estimate(
        theta_union("cookies_a", "cookies_b", _SKETCH_BITS)
    )
    overlap = theta_sketch_estimate(theta_intersection("cookies_a", "cookies_b"))
    return pairs.select(
        "campaign_a",
        "campaign_b",
        union_size.alias("approx_either"),
        least(overlap, union_size).alias("approx_both"),
    )


def visit_duration(shop: Clickstream) -> DataFrame:
    """Estimate p50, p90 and p99 visit duration per month, for purchasing and non-purchasing visits."""
    events = with_event_name(
        shop.events.filter(not_null("visit_id", "event_time")), shop
    )
    visits = events.groupBy("visit_id").agg(
        month_start(F.min("event_time")).alias("month_start"),
        bool_or(has_event_name(PURCHASE)).alias("purchased"),
        seconds_between(F.min("event_time"), F.max("event_time")).alias("seconds"),
    )
    quantiles = percentile_approx(
        "seconds", list(_DURATION_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return visits.groupBy("month_start", "purchased").agg(
        count("*").alias("visits"),
        *(quantiles[i].alias(name) for i, name in enumerate(_DURATION_QUANTILES)),
    )


def heavy_cookies(shop: Clickstream, min_share: float = 0.002) -> DataFrame:
    """Find heavy-hitter cookies: all with at least `min_share` of events, and none below half that threshold."""
    return frequent_items(shop.events, "cookie_id", min_share).toDF(
        "cookie_id", "approx_events", "total_events"
    )


def frequent_paths(shop: Clickstream, min_share: float = 0.001) -> DataFrame:
    """Find frequent three-view paths: all with at least `min_share` of occurrences, and none below half that."""
    path_cols = ("first_page", "second_page", "third_page")
    lead_specs = {"second_page": ("page_id", 1), "third_page": ("page_id", 2)}
    sequences = with_lag_lead(
        get_page_views(shop, known_pages_only=False), "visit_id", VIEW_ORDER, lead_specs
    )
    paths = sequences.filter(not_null("third_page")).select(
        concat_ws(" ", "page_id", *lead_specs).alias("route")
    )
    page_ids = split("item", " ").cast("array<bigint>")
    return frequent_items(paths, "route", min_share).select(
        *(page_ids[i].alias(name) for i, name in enumerate(path_cols)),
        col("estimate").alias("approx_runs"),
        col("total").alias("total_runs"),
    )
