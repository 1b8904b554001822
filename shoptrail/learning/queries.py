"""Model entry points that take a SparkSession and a data directory, using the end of the event log as a holdout.

Models, results and evaluation metrics are written to `output_dir`, or to a new directory under
`spark.checkpoint.dir` if none is given. Call the underlying model functions to use other dates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.learning import (
    forecast,
    next_page,
    propensity,
    recommendations,
    retention,
    segments,
    uplift,
)
from shoptrail.sources.inputs import open_clickstream
from shoptrail.sources.tables import Store

# Start dates of the holdout periods, for an event log that runs through January 2025.
LEARNING_CUTOFF = date(2024, 11, 1)
RETURN_CUTOFF = date(2024, 12, 1)
FORECAST_START = date(2025, 1, 1)


def purchase_propensity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each visit's purchase probability as of its first cart add."""
    return propensity.purchase_propensity(
        open_clickstream(spark, data_dir), Store(spark, output_dir), LEARNING_CUTOFF
    )


def user_return_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each known user's probability of returning within 60 days."""
    return retention.user_return_prediction(
        open_clickstream(spark, data_dir), Store(spark, output_dir), RETURN_CUTOFF
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten products per shopper that they haven't previously added to a cart."""
    shop = open_clickstream(spark, data_dir)
    return recommendations.product_recommendations(
        shop, Store(spark, output_dir), LEARNING_CUTOFF
    )


def user_behaviour_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster users into five segments by browsing, purchasing and ad response."""
    return segments.user_behaviour_segments(
        open_clickstream(spark, data_dir), Store(spark, output_dir)
    )


def next_page_prediction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the page that a visitor is most likely to view next."""
    return next_page.next_page_prediction(
        open_clickstream(spark, data_dir), Store(spark, output_dir), LEARNING_CUTOFF
    )


def daily_visits_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a month of daily visits from historical traffic and the campaign calendar."""
    return forecast.daily_visits_forecast(
        open_clickstream(spark, data_dir), FORECAST_START, days=31
    )


def ad_uplift_targeting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each user's uplift in purchase probability from an ad, and select targets for the next campaign."""
    return uplift.ad_uplift_targeting(
        open_clickstream(spark, data_dir), Store(spark, output_dir), LEARNING_CUTOFF
    )
