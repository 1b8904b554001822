"""User retention prediction, for targeting win-back campaigns at users who are likely to churn."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    date_diff,
    lit,
    log1p,
    to_date,
    when,
)

from shoptrail.analytics.facts import join_users_by_cookie, not_null, with_event_name
from shoptrail.functions.events import count_events_by_name, sum_columns
from shoptrail.learning.scoring import ProbabilityModel, store_scores
from shoptrail.model import PURCHASE, Clickstream
from shoptrail.sources.folders import materialize
from shoptrail.sources.tables import Store

_FEATURES = (
    "absence",
    "log_absence",
    "log_tenure",
    "log_days",
    "log_recent_days",
    "log_season_days",
    "log_order_days",
)


def _daily_user_activity(shop: Clickstream) -> DataFrame:
    events = with_event_name(shop.events.filter(not_null("event_time")), shop)
    cookie_days = events.groupBy("cookie_id", to_date("event_time").alias("day"))
    cookie_days = join_users_by_cookie(
        cookie_days.agg(
            F.max("event_time").alias("last_seen"),
            *count_events_by_name(purchases=PURCHASE),
        ),
        shop,
    )
    return cookie_days.groupBy("user_id", "day").agg(
        F.max("last_seen").alias("last_seen"), *sum_columns("purchases")
    )


def _build_feature_snapshot(
    user_days: DataFrame, as_of_date: date, horizon_days: int
) -> DataFrame:
    """Return point-in-time features for users seen before `as_of_date`, and whether they `returned` within the horizon."""
    age_days = date_diff(lit(as_of_date), "day")
    recency_days = F.min(when(age_days > 0, age_days))
    users = user_days.groupBy("user_id").agg(
        F.max(when(age_days > 0, col("last_seen"))).alias("last_seen"),
        bool_or(age_days.between(1 - horizon_days, 0)).alias("returned"),
        (recency_days / horizon_days).alias("absence"),
        log1p(recency_days).alias("log_absence"),
        log1p(F.max(age_days)).alias("log_tenure"),
        log1p(count_if(age_days > 0)).alias("log_days"),
        log1p(count_if(age_days.between(1, horizon_days))).alias("log_recent_days"),
        log1p(count_if(age_days.between(1, 3 * horizon_days))).alias("log_season_days"),
        log1p(count_if((age_days > 0) & (col("purchases") > 0))).alias(
            "log_order_days"
        ),
    )
    return users.filter(not_null("last_seen"))


def user_return_prediction(
    shop: Clickstream, store: Store, cutoff: date, horizon_days: int = 60
) -> DataFrame:
    """Score each user seen before `cutoff` with their probability of returning within the next `horizon_days`.

    The model is trained on a snapshot from one horizon earlier, the latest date whose labels are fully
    observed by the cutoff. Stores the model, the scores and the evaluation metrics.
    """
    user_days = materialize(_daily_user_activity(shop))
    history = user_days.filter(col("day") < cutoff)
    training_data = materialize(
        _build_feature_snapshot(history, cutoff - timedelta(horizon_days), horizon_days)
    )
    model = ProbabilityModel.fit(
        training_data,
        _FEATURES,
        col("returned"),
        lit(1.0),
        store.path("user_return_models"),
    )
    scored = model.score(
        _build_feature_snapshot(user_days, cutoff, horizon_days)
    ).select("user_id", "last_seen", "returned", "score")
    return store_scores(scored, "returned", model, store, "user_return_prediction")
