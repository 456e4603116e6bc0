"""Regression model that imputes missing composite index values from subtest scores."""

import logging
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.functions.logic import is_true, sum_of
from cohortmill.functions.numbers import finite
from cohortmill.functions.times import timestamp_ntz_literal
from cohortmill.models.store import load_fields
from cohortmill.operators.scaling import Scale, fit_scales
from cohortmill.scores.catalogue import Catalogue, sitting_scores
from cohortmill.sources.workspace import materialize

log = logging.getLogger(__name__)

RIDGE = 0.01


@dataclass(frozen=True)
class IndexModel:
    """A linear model on standardised subtest scores, each signed so that higher is better.

    Missing subtest scores are imputed with the mean of the sitting's other z-scores, shrunk
    toward zero by adding one pseudo-observation at the average.
    """

    scales: list[Scale]
    directions: list[int]
    weights: list[float]
    intercept: float

    def predict(self, sittings: DataFrame) -> DataFrame:
        """Add ``predicted_index`` to a DataFrame of sitting scores."""
        features = F.col("features")
        prediction = self.intercept + sum_of(
            w * features[i] for i, w in enumerate(self.weights)
        )
        features_df = _with_features(sittings, self.scales, self.directions)
        return features_df.withColumn("predicted_index", prediction).drop("features")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the most recently saved model from ``model_dir``."""
        fields = load_fields(spark, model_dir)
        return cls(
            **{**fields, "scales": [Scale(**scale) for scale in fields["scales"]]}
        )


@dataclass(frozen=True)
class IndexImputation:
    """Predictions for held-out sittings, and the RMSE on those with an observed index.

    ``baseline_rmse`` is the RMSE of always predicting the mean index of the training set.
    """

    sittings: DataFrame
    model: IndexModel | None = None
    rmse: float | None = None
    baseline_rmse: float | None = None


def impute_index(
    results: DataFrame, catalogue: Catalogue, train_before: date
) -> IndexImputation:
    """Train on labelled sittings that began before ``train_before`` and predict all others."""
    observed_index = F.avg(finite(F.col("grand_index")))
    is_training = (
        is_true(F.min("taken_at") < timestamp_ntz_literal(train_before))
        & observed_index.isNotNull()
    )
    sittings = materialize(
        sitting_scores(
            results,
            catalogue.subtests,
            observed_index.alias("observed_index"),
            is_training.alias("is_training"),
        )
    )
    train_df = sittings.where("is_training")
    holdout_df = sittings.where(~F.col("is_training"))
    output_columns = ["sitting_id", "observed_index", "predicted_index"]
    training_mean = train_df.agg(F.avg("observed_index")).first()[0]
    if training_mean is None:
        log.warning("No sitting before %s has an index to learn from", train_before)
        unscored_df = holdout_df.withColumn(
            "predicted_index", F.lit(None).cast("double")
        )
        return IndexImputation(unscored_df.select(*output_columns))

    model = _fit(train_df, catalogue, training_mean)
    predictions = model.predict(holdout_df).select(*output_columns)
    metrics = predictions.agg(
        _rmse(F.col("predicted_index")), _rmse(F.lit(training_mean))
    ).first()
    log.info(
        "Index model: held-out error %s, against %s for the training mean", *metrics
    )
    return IndexImputation(predictions, model, *metrics)


def _fit(train_df: DataFrame, catalogue: Catalogue, mean_index: float) -> IndexModel:
    scale_by_column = fit_scales(
        train_df, [subtest.column for subtest in catalogue.subtests]
    )
    if not scale_by_column:
        return IndexModel([], [], [], mean_index)
    subtests = [
        subtest for subtest in catalogue.subtests if subtest.column in scale_by_column
    ]
    scales = [scale_by_column[s.column] for s in subtests]
    directions = [s.direction for s in subtests]
    labelled_df = _with_features(train_df, scales, directions).select(
        array_to_vector("features").alias("features"),
        F.col("observed_index").alias("label"),
    )
    regression = LinearRegression(regParam=RIDGE).fit(labelled_df)
    weights = regression.coefficients.toArray().tolist()
    return IndexModel(scales, directions, weights, regression.intercept)


def _with_features(
    sittings: DataFrame, scales: list[Scale], directions: list[int]
) -> DataFrame:
    z_scores = [direction * scale.z() for scale, direction in zip(scales, directions)]
    score_sum = sum_of(F.coalesce(score, F.lit(0.0)) for score in z_scores)
    score_count = sum_of(score.isNotNull().cast("int") for score in z_scores)
    features = F.array(*(F.coalesce(score, "general_level") for score in z_scores))
    with_fill_value = sittings.withColumn(
        "general_level", score_sum / (score_count + 1)
    )
    return with_fill_value.withColumn("features", features).drop("general_level")


def _rmse(prediction: Column) -> Column:
    return F.sqrt(F.avg(F.pow(F.col("observed_index") - prediction, 2)))
