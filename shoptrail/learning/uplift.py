"""Uplift modelling: find the users whose purchase probability increases most with ad exposure.

The data is observational: ad exposure was not randomised. The estimates adjust for profile,
history and the campaign calendar, and should be confirmed with a holdout group.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    sqrt,
    to_date,
    when,
)

from shoptrail.analytics.facts import join_users_by_cookie, not_null, with_event_name
from shoptrail.analytics.users import PROFILE_ATTRIBUTES
from shoptrail.functions.events import has_event_name, sum_columns
from shoptrail.functions.times import day_start
from shoptrail.learning.scoring import (
    ProbabilityModel,
    cumulative_prior_totals,
    log_odds,
    with_profile,
)
from shoptrail.model import AD_CLICK, AD_IMPRESSION, PURCHASE, Clickstream
from shoptrail.operators.intervals import label_with_period
from shoptrail.session import run_concurrently
from shoptrail.sources.folders import materialize
from shoptrail.sources.tables import Store

_HISTORY = ("visits", "orders", "exposures", "clicks")
_FEATURES = (
    "log_visits",
    "order_odds",
    "click_odds",
    "in_campaign",
    *PROFILE_ATTRIBUTES,
)


def _user_visits(shop: Clickstream) -> DataFrame:
    """Return each user's visits with their day and 0/1 flags for purchase, pre-purchase ad exposure and ad click."""
    events = with_event_name(
        shop.events.filter(not_null("visit_id", "event_time")), shop
    )
    event_cols = {
        "first_purchase": PURCHASE,
        "first_ad": AD_IMPRESSION,
        "first_click": AD_CLICK,
    }
    events = events.withColumns(
        {
            c: when(has_event_name(name), col("event_time"))
            for c, name in event_cols.items()
        }
    )
    min_times = [F.min(column).alias(column) for column in ("event_time", *event_cols)]
    visits = join_users_by_cookie(
        events.groupBy("cookie_id", "visit_id").agg(*min_times), shop
    )
    visits = visits.groupBy("user_id", "visit_id").agg(*min_times)
    is_exposed = not_null("first_ad") & (
        col("first_ad") == least("first_ad", "first_purchase")
    )
    return label_with_period(
        visits, "event_time", shop.campaigns, ["campaign_id"], whole_days=True
    ).select(
        "user_id",
        "first_purchase",
        to_date("event_time").alias("day"),
        not_null("campaign_id").alias("in_campaign"),
        lit(1).alias("visits"),
        not_null("first_purchase").cast("int").alias("orders"),
        is_exposed.cast("int").alias("exposures"),
        not_null("first_click").cast("int").alias("clicks"),
    )


def _with_features(df: DataFrame, profiles: DataFrame) -> DataFrame:
    return with_profile(df, profiles).withColumns(
        {
            "log_visits": log1p("earlier_visits"),
            "order_odds": log_odds("earlier_orders", "earlier_visits", 1, 4),
            "click_odds": log_odds("earlier_clicks", "earlier_exposures", 1, 2),
        }
    )


def _observed_uplift() -> list[Column]:
    treatment_rate, control_rate = (
        avg(when(col("exposures") == arm, col("orders"))) for arm in (1, 0)
    )
    return [
        count("*").alias("visits"),
        avg("uplift").alias("predicted_uplift"),
        (treatment_rate - control_rate).alias("observed_uplift"),
    ]


def ad_uplift_targeting(
    shop: Clickstream, store: Store, cutoff: date, reach: float = 0.2
) -> DataFrame:
    """Predict each user's purchase probability with and without an ad, for a next visit during a campaign.

    Trains a T-learner on visits before `cutoff`: one model on exposed visits and one on the rest.
    `target` flags approximately the top `reach` fraction of users by uplift, where it is positive.
    Stores both models, the result, and the predicted and observed uplift of the held-out later visits.
    """
    visits = materialize(_user_visits(shop))
    examples = visits.join(
        cumulative_prior_totals(visits, "user_id", _HISTORY), ["user_id", "day"]
    )
    examples = materialize(_with_features(examples, shop.profiles))

    def fit_arm(arm: int) -> ProbabilityModel:
        train_df = examples.filter((col("day") < cutoff) & (col("exposures") == arm))
        label = not_null("first_purchase") & (col("first_purchase") < day_start(cutoff))
        weight = 1 / sqrt(1 + col("earlier_visits"))
        return ProbabilityModel.fit(
            train_df,
            _FEATURES,
            label,
            weight,
            store.path(f"ad_uplift_models/exposed={arm}"),
        )

    control_model, treatment_model = run_concurrently(
        store.spark, (partial(fit_arm, arm) for arm in (0, 1))
    )

    def with_uplift(df: DataFrame) -> DataFrame:
        scored = control_model.score(
            treatment_model.score(df, "chance_with_ad"), "chance_without_ad"
        )
        return scored.withColumn(
            "uplift", col("chance_with_ad") - col("chance_without_ad")
        )

    all_users = shop.users.filter(not_null("user_id")).select("user_id")
    users = (
        visits.unionByName(all_users, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(*sum_columns(*_HISTORY))
    )
    users = users.withColumns(
        {f"earlier_{name}": col(name) for name in _HISTORY} | {"in_campaign": lit(True)}
    )
    users = with_uplift(_with_features(users, shop.profiles))
    users = materialize(
        users.select(
            "user_id", "visits", "chance_without_ad", "chance_with_ad", "uplift"
        )
    )

    threshold = users.agg(
        greatest(percentile_approx("uplift", 1 - reach), lit(0.0))
    ).first()[0]
    is_target = (col("uplift") > threshold).alias("target")
    holdout_df = with_uplift(examples.filter(col("day") >= cutoff))
    store.table("ad_uplift_targeting_quality").replace(
        holdout_df.groupBy(is_target).agg(*_observed_uplift())
    )
    return store.table("ad_uplift_targeting").replace(users.select("*", is_target))
