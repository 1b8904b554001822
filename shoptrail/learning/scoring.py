"""Shared utilities for the probability models: features, training, persistence and evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, log

from shoptrail.analytics.users import PROFILE_ATTRIBUTES
from shoptrail.functions.events import sum_columns
from shoptrail.functions.text import normalize_segment_label
from shoptrail.sources.tables import Store

_HASHED_FEATURES = 4_096
# L2 regularisation strength as an equivalent number of examples, so its effect shrinks as the data grows.
_PRIOR_EXAMPLES = 30


def with_profile(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the user's normalised demographic attributes, or 'unknown' if the user or profile is missing."""
    joined = df.join(profiles.select("user_id", *PROFILE_ATTRIBUTES), "user_id", "left")
    return joined.withColumns(
        {
            attribute: normalize_segment_label(attribute)
            for attribute in PROFILE_ATTRIBUTES
        }
    )


def cumulative_prior_totals(
    df: DataFrame, key: str, count_cols: Sequence[str]
) -> DataFrame:
    """Return each count's running total over previous days as `earlier_<count>`, per key and `day`.

    The current day is excluded to prevent target leakage. Rows are aggregated by day before the window is applied.
    """
    daily = df.groupBy(key, "day").agg(*sum_columns(*count_cols))
    window = Window.partitionBy(key).orderBy("day")
    return daily.select(
        key,
        "day",
        *((F.sum(c).over(window) - col(c)).alias(f"earlier_{c}") for c in count_cols),
    )


def log_odds(
    successes: str, trials: str, prior_successes: float, prior_failures: float
) -> Column:
    """Return the log odds of a success rate, smoothed towards a prior when there are few trials."""
    failures = greatest(col(trials) - col(successes), lit(0))
    return log((col(successes) + prior_successes) / (failures + prior_failures))


class ProbabilityModel(NamedTuple):
    """A logistic regression pipeline loaded from `path`."""

    pipeline: PipelineModel
    path: str

    @classmethod
    def load(cls, path: str) -> ProbabilityModel:
        """Load a model saved by `fit`."""
        return cls(PipelineModel.load(path), path)

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        label: Column,
        weight: Column,
        model_dir: str,
    ) -> ProbabilityModel:
        """Train a binary classifier on numeric and string features, save it under `model_dir`, and reload it."""
        examples = examples.select(
            *features, label.cast("double").alias("label"), weight.alias("weight")
        )
        # Add one example with null features per class, so the fit is defined for single-class or empty data.
        placeholders = examples.sparkSession.sql("VALUES (0D, 1D), (1D, 1D)").toDF(
            "label", "weight"
        )
        examples = examples.unionByName(placeholders, allowMissingColumns=True)
        reg_param = _PRIOR_EXAMPLES / examples.agg(F.sum("weight")).first()[0]
        stages = [
            FeatureHasher(
                inputCols=list(features),
                outputCol="features",
                numFeatures=_HASHED_FEATURES,
            ),
            LogisticRegression(weightCol="weight", regParam=reg_param, tol=1e-4),
        ]
        path = f"{model_dir}/{uuid4().hex}"
        Pipeline(stages=stages).fit(examples).save(path)
        return cls.load(path)

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the predicted probability of the positive class as `output_col`."""
        return self.pipeline.transform(df).select(
            *df.columns, vector_to_array("probability")[1].alias(output_col)
        )


def store_scores(
    scored: DataFrame, label_col: str, model: ProbabilityModel, store: Store, name: str
) -> DataFrame:
    """Write the scores to table `name` and their evaluation metrics to `<name>_quality`; return the scores."""
    scores = store.table(name).replace(scored)
    labelled = scores.select("score", col(label_col).cast("double").alias("label"))
    auc = None
    if labelled.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="score", numBins=0
        ).evaluate(labelled)
    metrics = labelled.agg(
        count("*").alias("scored"),
        avg("label").alias("outcome_share"),
        avg("score").alias("mean_score"),
        avg((col("score") - col("label")) ** 2).alias("brier_score"),
        lit(auc).cast("double").alias("area_under_roc"),
        lit(model.path).alias("model_path"),
    )
    store.table(f"{name}_quality").replace(metrics)
    return scores
