"""Entry points that run each analysis from a SparkSession and a data directory. Exact queries have SQL versions in `sql/`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import (
    campaigns,
    carts,
    cleaning,
    estimates,
    facts,
    journeys,
    quality,
    site_graph,
    traffic,
    users,
    visits,
)
from shoptrail.sources.inputs import open_clickstream

# Traffic


def monthly_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visits by month of the year."""
    return traffic.monthly_visits(open_clickstream(spark, data_dir))


def calendar_month_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct visits by year and month."""
    return traffic.monthly_visits(open_clickstream(spark, data_dir), by_year=True)


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events of each known type."""
    return traffic.event_type_counts(
        facts.aggregate_event_counts(open_clickstream(spark, data_dir))
    )


def purchase_visit_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of visits with a purchase."""
    return traffic.purchase_visit_pct(open_clickstream(spark, data_dir))


def checkout_no_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage drop-off from checkout events to purchase events."""
    return traffic.checkout_no_purchase(
        facts.aggregate_event_counts(open_clickstream(spark, data_dir))
    )


def checkout_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of checkout visits without a purchase."""
    return traffic.checkout_abandonment(open_clickstream(spark, data_dir))


def top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pages by event count and by page views."""
    return traffic.top_pages(
        facts.aggregate_event_counts(open_clickstream(spark, data_dir))
    )


def category_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views and cart adds per product category."""
    return traffic.category_activity(
        facts.aggregate_event_counts(open_clickstream(spark, data_dir))
    )


def peak_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and visits by weekday and hour."""
    return traffic.peak_activity(open_clickstream(spark, data_dir))


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each date's visit count as spike, dip or normal for its weekday."""
    return traffic.traffic_anomalies(open_clickstream(spark, data_dir))


# Funnel and carts


def purchase_events_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three products by purchase events on their pages, treating non-product pages as one group."""
    return carts.purchase_events_by_product(
        facts.aggregate_event_counts(open_clickstream(spark, data_dir))
    )


def top_products_by_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three products added to the cart in the most purchasing visits."""
    return carts.top_products_by_purchases(open_clickstream(spark, data_dir))


def product_abandonment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by cart abandonment rate within each category."""
    return carts.product_abandonment_rate(open_clickstream(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products bought in the same visit, with their lift."""
    return carts.products_bought_together(open_clickstream(spark, data_dir))


def abandoned_cart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abandoned cart items and whether the user bought them within two weeks."""
    return carts.abandoned_cart_recovery(open_clickstream(spark, data_dir))


# Campaigns


def campaign_user_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's visits with and without an ad impression, per campaign."""
    return campaigns.campaign_user_exposure(
        visits.campaign_visits(open_clickstream(spark, data_dir))
    )


def purchase_ad_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down purchasing visits by ad impression and click."""
    return campaigns.purchase_ad_mix(
        visits.visit_counts(open_clickstream(spark, data_dir))
    )


def campaign_visit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's share of the visits that started during any campaign."""
    shop = open_clickstream(spark, data_dir)
    return campaigns.campaign_visit_share(visits.campaign_visits(shop), shop.campaigns)


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank campaigns by conversion rate and report their impression and click rates."""
    return campaigns.campaign_performance(
        visits.campaign_visits(open_clickstream(spark, data_dir))
    )


def ad_exposure_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare purchase rates of visits with an ad click, an impression or no exposure, per campaign."""
    return campaigns.ad_exposure_uplift(
        visits.campaign_visits(open_clickstream(spark, data_dir))
    )


def campaign_product_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare views and cart adds of promoted products before and during their campaign."""
    return campaigns.campaign_product_lift(open_clickstream(spark, data_dir))


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last ad click within a one-week lookback window."""
    return campaigns.last_click_attribution(open_clickstream(spark, data_dir))


# Journeys


def event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most common sequences of three consecutive event types."""
    return journeys.event_sequences(open_clickstream(spark, data_dir))


def navigation_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most common entry paths and their purchase rates."""
    return journeys.navigation_paths(open_clickstream(spark, data_dir))


def drop_off_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exit pages of visits without a purchase."""
    return journeys.drop_off_points(open_clickstream(spark, data_dir))


def landing_page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounce and purchase rates per landing page."""
    return journeys.landing_page_conversion(open_clickstream(spark, data_dir))


def section_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visitor transitions between site sections."""
    return journeys.section_flow(open_clickstream(spark, data_dir))


def page_dwell_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell time per page, measured until the next page view."""
    return journeys.page_dwell_time(open_clickstream(spark, data_dir))


def frequent_journey_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent sequences of site sections across visits."""
    return journeys.frequent_journey_patterns(open_clickstream(spark, data_dir))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank over the page transition graph."""
    return site_graph.page_importance(open_clickstream(spark, data_dir))


def purchase_chance_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's purchase probability and expected remaining views."""
    return site_graph.purchase_probability_by_page(open_clickstream(spark, data_dir))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's minimum click depth from the top landing page, using frequently followed links."""
    return site_graph.page_click_depth(open_clickstream(spark, data_dir))


# Users and visits


def users_and_cookies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and the mean number of cookies per user."""
    return users.users_and_cookies(open_clickstream(spark, data_dir))


def segment_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user count, visit count and purchase rate per demographic segment."""
    shop = open_clickstream(spark, data_dir)
    return users.segment_engagement(visits.visit_counts(shop), shop.profiles)


def user_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's recency, frequency, purchases and favourite category."""
    return users.user_engagement_profile(open_clickstream(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and purchasing users by monthly signup cohort and months since signup."""
    return users.cohort_retention(open_clickstream(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling 1-day, 7-day and 28-day active users for each date."""
    return users.rolling_active_users(open_clickstream(spark, data_dir))


def robot_cookies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely bot cookies by page view rate and report their share of page views."""
    return users.robot_cookies(open_clickstream(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users who are linked through shared cookies."""
    return users.identity_clusters(open_clickstream(spark, data_dir))


def sessionize_cookies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each cookie's events to validate the visit IDs assigned by the site."""
    return visits.sessionize_cookies(open_clickstream(spark, data_dir))


def visit_summary_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each visit using deduplicated events, actual page views and full campaign days."""
    return visits.visit_summary_corrected(open_clickstream(spark, data_dir))


# Data quality


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five input tables."""
    return quality.table_row_counts(open_clickstream(spark, data_dir))


def summary_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that the derived tables' joins drop or duplicate."""
    return quality.summary_reconciliation(open_clickstream(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion delay by event date."""
    return quality.late_arrival_profile(open_clickstream(spark, data_dir))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events, returning each with its earliest arrival time and occurrence count."""
    return cleaning.dedupe_events(open_clickstream(spark, data_dir).events)


def standardize_event_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw event name to its canonical name in the lookup table."""
    shop = open_clickstream(spark, data_dir)
    return cleaning.standardize_event_names(
        shop.table("staged_events"), shop.event_types
    )


# Estimates


def approx_campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each pair of campaigns, how many cookies saw ads during both."""
    return estimates.campaign_overlap(open_clickstream(spark, data_dir))


def approx_visit_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate visit duration percentiles per month."""
    return estimates.visit_duration(open_clickstream(spark, data_dir))


def approx_heavy_cookies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter cookies that account for a large share of events."""
    return estimates.heavy_cookies(open_clickstream(spark, data_dir))


def approx_frequent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent three-page paths at any position in a visit."""
    return estimates.frequent_paths(open_clickstream(spark, data_dir))
