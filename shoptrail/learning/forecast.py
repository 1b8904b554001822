"""Daily visit forecasting from trend, weekday and campaign features."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_diff,
    explode,
    greatest,
    lit,
    median,
    sequence,
    sqrt,
)

from shoptrail.analytics.facts import daily_visits, not_null
from shoptrail.model import Clickstream
from shoptrail.operators.intervals import label_with_period
from shoptrail.sources.folders import materialize

# The age at which a date's weight decays to a quarter of yesterday's and the trend feature reaches half its limit.
_HISTORY_DECAY_DAYS = 730
# Regularization strength: shrinks trend, weekday and campaign coefficients like this many days with no effect.
_PRIOR_DAYS = 2
# Dates whose initial residual exceeds this multiple of the median error are outliers (outages or one-off spikes).
_OUTLIER_ERROR_FACTOR = 5
# The median absolute error expected from Poisson noise alone on the square root of a count.
_MIN_MEDIAN_ERROR = 0.34


def _predict(history: DataFrame, future: DataFrame) -> DataFrame:
    """Add `prediction` to `future`, on the scale of `label`, using weighted ridge regression refit without outliers."""
    # A zero-visit placeholder row with negligible weight keeps the fit defined when the history is empty.
    placeholder = (
        future.orderBy("activity_date")
        .limit(1)
        .withColumns({"label": lit(0.0), "weight": lit(1e-12)})
    )
    history = materialize(history.unionByName(placeholder))
    penalty = _PRIOR_DAYS / history.agg(F.sum("weight")).first()[0]
    regression = GeneralizedLinearRegression(
        family="gaussian", weightCol="weight", regParam=penalty
    )
    fitted = (
        regression.fit(history)
        .transform(history)
        .withColumn("error", F.abs(col("label") - col("prediction")))
    )
    median_error = max(fitted.agg(median("error")).first()[0], _MIN_MEDIAN_ERROR)
    inliers = fitted.filter(col("error") <= _OUTLIER_ERROR_FACTOR * median_error).drop(
        "prediction"
    )
    return regression.fit(inliers).transform(future)


def daily_visits_forecast(shop: Clickstream, start: date, days: int) -> DataFrame:
    """Return forecast and actual visits for `days` dates from `start`, training only on earlier events.

    Counts are square-root transformed to stabilize their variance. All earlier dates are used, with
    weights that decay with age. The trend feature saturates with age, so a very old outlier timestamp
    can't distort it. Earlier dates without events are treated as missing data.
    """
    forecast_dates = explode(sequence(lit(start), lit(start + timedelta(days - 1))))
    forecast_dates = shop.events.sparkSession.range(1).select(
        forecast_dates.alias("activity_date"), lit(True).alias("ahead")
    )
    calendar = (
        daily_visits(shop.events)
        .join(forecast_dates, "activity_date", "full")
        .fillna({"visits": 0})
    )
    calendar = label_with_period(
        calendar, "activity_date", shop.campaigns, ["campaign_id"], whole_days=True
    )

    age_days = date_diff(lit(start), "activity_date")
    trend = age_days / (F.abs(age_days) + _HISTORY_DECAY_DAYS)
    weekday_flags = [F.weekday("activity_date") == weekday for weekday in range(7)]
    features = array(
        *(
            term.cast("double")
            for term in (trend, not_null("campaign_id"), *weekday_flags)
        )
    )
    calendar = materialize(calendar).withColumns(
        {
            "features": array_to_vector(features),
            "label": sqrt("visits"),
            "weight": (1 - trend) ** 2,
        }
    )
    predictions = _predict(calendar.filter(age_days > 0), calendar.filter("ahead"))
    return predictions.select(
        col("activity_date").alias("forecast_date"),
        col("visits").alias("actual_visits"),
        (greatest("prediction", lit(0.0)) ** 2).alias("forecast_visits"),
    )
