"""Next-page prediction with a second-order Markov model, for navigation hints and preloading."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, min_by, struct

from shoptrail.analytics.facts import VIEW_ORDER, not_null, get_page_views
from shoptrail.functions.events import sum_columns
from shoptrail.functions.times import day_start
from shoptrail.model import Clickstream
from shoptrail.operators.ordering import with_lag_lead
from shoptrail.sources.folders import materialize
from shoptrail.sources.tables import Store

# Smoothing strength: the first-order prior counts as this many observed second-order transitions.
_PRIOR_TRANSITIONS = 30


def _build_transitions(views: DataFrame) -> DataFrame:
    offsets = {"previous_page": ("page_id", -1), "next_page_id": ("page_id", 1)}
    return with_lag_lead(views, "visit_id", VIEW_ORDER, offsets).filter(
        not_null("next_page_id")
    )


def fit_next_page(views: DataFrame) -> DataFrame:
    """Fit the model as a lookup table with one prediction (`guess`) per `previous_page` and `page_id`.

    Rows with a null `previous_page` hold the first-order fallback: the most frequent page after `page_id`.
    Second-order rows exist only where the previous page changes the prediction.
    """
    counts = (
        _build_transitions(views)
        .groupBy("previous_page", "page_id", "next_page_id")
        .agg(count("*").alias("moves"))
    )
    counts = materialize(counts)

    def select_top_page(score_column: str) -> Column:
        return min_by("next_page_id", struct(-col(score_column), "next_page_id")).alias(
            "guess"
        )

    page_window = Window.partitionBy("page_id")
    page_counts = counts.groupBy("page_id", "next_page_id").agg(*sum_columns("moves"))
    page_counts = page_counts.withColumn(
        "prior", _PRIOR_TRANSITIONS * col("moves") / F.sum("moves").over(page_window)
    )
    first_order = page_counts.groupBy("page_id").agg(select_top_page("moves"))

    priors = page_counts.withColumn(
        "usual_prior", F.max("prior").over(page_window)
    ).drop("moves")
    candidates = counts.filter(not_null("previous_page")).join(
        priors, ["page_id", "next_page_id"]
    )
    candidates = candidates.withColumn("belief", col("moves") + col("prior")).filter(
        col("belief") > col("usual_prior")
    )
    second_order = candidates.groupBy("previous_page", "page_id").agg(
        select_top_page("belief")
    )
    return second_order.join(
        first_order, ["page_id", "guess"], "left_anti"
    ).unionByName(first_order, allowMissingColumns=True)


def predict_next_page(transitions: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_page_id` and the first-order `baseline_page_id`. For unseen pages, predict a reload."""
    baseline = model.filter(col("previous_page").isNull()).select(
        "page_id", col("guess").alias("baseline_page_id")
    )
    predictions = transitions.join(model, ["previous_page", "page_id"], "left").join(
        baseline, "page_id", "left"
    )
    return predictions.withColumn(
        "predicted_page_id", coalesce("guess", "baseline_page_id", "page_id")
    ).drop("guess")


def next_page_prediction(shop: Clickstream, store: Store, cutoff: date) -> DataFrame:
    """Predict the next page for views on or after `cutoff`, using a model trained only on earlier data.

    Stores the model, the predictions, and the accuracy of both the model and the first-order baseline.
    """
    views = get_page_views(shop, known_pages_only=False)
    before_cutoff = col("event_time") < day_start(cutoff)
    model = store.table("next_page_model").replace(
        fit_next_page(views.filter(before_cutoff))
    )
    predictions = store.table("next_page_prediction").replace(
        predict_next_page(_build_transitions(views.filter(~before_cutoff)), model)
    )

    def compute_accuracy(prediction_column: str) -> Column:
        return avg(
            col(prediction_column).eqNullSafe(col("next_page_id")).cast("double")
        )

    metrics = predictions.agg(
        count("*").alias("views"),
        compute_accuracy("predicted_page_id").alias("model_accuracy"),
        compute_accuracy("baseline_page_id").alias("baseline_accuracy"),
    )
    store.table("next_page_prediction_quality").replace(metrics)
    return predictions.select(
        "visit_id", "page_id", "event_time", "next_page_id", "predicted_page_id"
    )
