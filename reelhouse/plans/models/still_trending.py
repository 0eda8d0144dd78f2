"""Predict whether a listed movie will also appear in the next snapshot."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.plans.history.listings import (
    LISTING_KEY,
    SnapshotCalendar,
    history_window,
)
from reelhouse.plans.history.timelines import spell
from reelhouse.scratch import materialize_with_metrics
from reelhouse.sources.lake import Lake

log = logging.getLogger(__name__)

MODEL_PATH = "models/still_trending"
HELD_OUT_SNAPSHOTS = 5


def forecast(
    listings: DataFrame, calendar: SnapshotCalendar, lake: Lake
) -> tuple[DataFrame, dict]:
    """Train with the latest snapshots held out, save the model, and reload it to score them.

    Also returns the holdout mean squared `error` and the `baseline_error` of always predicting the
    training positive rate. If the training data lacks a class, no model is saved and every movie
    gets the Laplace-smoothed positive rate, which is 0.5 when there is no training data.
    """
    is_holdout = calendar.number() > len(calendar.dates) - HELD_OUT_SNAPSHOTS
    label = F.col("stayed").cast("double")
    featurized = _add_label_and_history_features(listings, calendar).withColumn(
        "signals", F.array(*_feature_columns())
    )
    examples, training_stats = materialize_with_metrics(
        featurized.select(*LISTING_KEY, "stayed", "signals"),
        "examples",
        share=F.avg(F.when(~is_holdout, label)),
        n=F.count(F.when(~is_holdout, label)),
    )
    holdout_examples = examples.filter(is_holdout)
    if training_stats["share"] in (None, 0, 1):
        smoothed_rate = ((training_stats["share"] or 0) * training_stats["n"] + 1) / (
            training_stats["n"] + 2
        )
        scored = holdout_examples.withColumn("probability", F.lit(smoothed_rate))
    else:
        training_examples = examples.filter(~is_holdout).select(
            label.alias("label"), "signals"
        )
        classifier = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
        classifier.fit(_add_feature_vector(training_examples)).write().overwrite().save(
            lake.path(MODEL_PATH)
        )
        scored = LogisticRegressionModel.load(lake.path(MODEL_PATH)).transform(
            _add_feature_vector(holdout_examples)
        )
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    predictions, metrics = materialize_with_metrics(
        scored.select(*LISTING_KEY, "stayed", "probability"),
        "forecast",
        error=F.avg((F.col("probability") - label) ** 2),
        baseline_error=F.avg((F.lit(training_stats["share"]) - label) ** 2),
    )
    log.info("held-out squared error %(error)s, baseline %(baseline_error)s", metrics)
    return predictions, metrics


def _add_label_and_history_features(
    listings: DataFrame, calendar: SnapshotCalendar
) -> DataFrame:
    """Add the `stayed` label, and features derived only from the current and earlier listings."""
    snapshot_no = calendar.number()
    log_popularity = _log_scale("popularity")
    in_next_snapshot = (
        F.lead(snapshot_no).over(history_window()).eqNullSafe(snapshot_no + 1)
    )
    with_history = listings.withColumns(
        {
            "stayed": F.when(snapshot_no < len(calendar.dates), in_next_snapshot),
            "level": F.last(log_popularity, ignorenulls=True).over(history_window()),
            "usual_level": F.avg(log_popularity).over(history_window()),
            "n_listings": F.row_number().over(history_window()),
            "spell": spell(calendar),
        }
    )
    streak_window = Window.partitionBy("id", "spell").orderBy("extract_date")
    return with_history.withColumn("streak", F.row_number().over(streak_window))


def _feature_columns() -> list[Column]:
    features = [
        F.col("level"),
        F.isnull("level").cast("double"),
        F.col("level") - F.col("usual_level"),
        F.log("streak"),
        F.log("n_listings"),
        _log_scale("vote_count"),
    ]
    return [F.coalesce(feature, F.lit(0.0)) for feature in features]


def _log_scale(col_name: str) -> Column:
    return F.when(
        F.col(col_name) < float("inf"), F.log1p(F.greatest(col_name, F.lit(0)))
    )


def _add_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("signals"))
