"""Predict dropout from the first result of each sitting.

Only finished sittings get a composite index. The better the first result predicts completion, the
more that index is affected by self-selection bias.
"""

import logging
from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortmill.cohorts.definition import education_code
from cohortmill.functions.constants import constant_array
from cohortmill.functions.logic import any_of, is_true, sum_of
from cohortmill.functions.numbers import is_plausible_age
from cohortmill.functions.times import timestamp_ntz_literal
from cohortmill.models.store import load_fields
from cohortmill.operators import distribution
from cohortmill.operators.bounded import collect_bounded
from cohortmill.scores.catalogue import Catalogue, sitting_scores
from cohortmill.sources.workspace import materialize

log = logging.getLogger(__name__)

# L2 penalty, as the precision of a normal prior on each weight. Rare categories shrink the most.
RIDGE = 2.0
# The model is held in memory, so exceeding this number of categories raises an error.
MAX_CATEGORIES = 100_000

_FIRST_RESULT_COLUMNS = (
    "subtest_id",
    "raw_score",
    "age",
    "gender",
    "education_level",
    "country",
)
_NUMERIC_FEATURES = ("is_invalid", "score", "score_squared", "decades_past_fifty")
_CATEGORICAL_FEATURES = ("country", "education_level", "gender", "subtest_id")


@dataclass(frozen=True)
class DropoutModel:
    """A logistic regression on numeric and one-hot encoded categorical features."""

    categories: list[tuple[str, str]]
    weights: list[float]
    intercept: float

    def predict(self, features: DataFrame) -> DataFrame:
        """Predict ``dropout_probability`` for each row from :func:`build_sitting_features`."""
        terms = [
            weight * F.col(name)
            for weight, name in zip(self.weights, _NUMERIC_FEATURES)
        ]
        category_weights = list(
            zip(self.categories, self.weights[len(_NUMERIC_FEATURES) :])
        )
        for name in _CATEGORICAL_FEATURES:
            weights = constant_array(
                (w for (column, _), w in category_weights if column == name), "double"
            )
            terms.append(
                F.coalesce(
                    F.get(weights, _category_index(self.categories, name)), F.lit(0.0)
                )
            )
        probability = 1 / (1 + F.exp(-(self.intercept + sum_of(terms))))
        return features.select(
            "sitting_id", "unfinished", probability.alias("dropout_probability")
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load the most recently saved model from a directory."""
        fields = load_fields(spark, model_dir)
        return cls(
            list(map(tuple, fields["categories"])),
            fields["weights"],
            fields["intercept"],
        )


@dataclass(frozen=True)
class HoldoutMetrics:
    """Ranking and calibration metrics. ROC AUC is None unless both classes are present."""

    area_under_roc: float | None
    mean_probability: float
    unfinished_share: float


@dataclass(frozen=True)
class DropoutForecast:
    """Predictions for the holdout sittings, with the fitted model and its evaluation metrics."""

    sittings: DataFrame
    model: DropoutModel | None = None
    quality: HoldoutMetrics | None = None


def build_sitting_features(results: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return one row per sitting with ``started_at``, the ``unfinished`` label and the features.

    Features come only from the sitting's earliest result, to prevent leakage from later results.
    """
    nulls_last = F.col("taken_at").isNull().alias("is_undated")
    first_result = F.min(
        F.struct(nulls_last, "taken_at", *_FIRST_RESULT_COLUMNS)
    ).alias("opening")
    is_unfinished = any_of(F.col(subtest.column).isNull() for subtest in catalogue.core)
    is_valid = is_true(catalogue.is_valid())
    score = F.coalesce(F.when(is_valid, catalogue.share_of_range() - 0.5), F.lit(0.0))
    scaled_age = F.when(
        is_plausible_age(F.col("age")), (F.col("age") - 50) / 10
    ).otherwise(0.0)
    return (
        sitting_scores(results, catalogue.core, first_result)
        .select("sitting_id", is_unfinished.alias("unfinished"), "opening.*")
        .select(
            "sitting_id",
            "unfinished",
            F.col("taken_at").alias("started_at"),
            (~is_valid).cast("double").alias("is_invalid"),
            score.alias("score"),
            F.pow(score, 2).alias("score_squared"),
            scaled_age.alias("decades_past_fifty"),
            "subtest_id",
            "gender",
            education_code(),
            "country",
        )
    )


def forecast_dropout(
    results: DataFrame, catalogue: Catalogue, train_before: date
) -> DropoutForecast:
    """Train on sittings that started before ``train_before`` and score the rest."""
    features = materialize(build_sitting_features(results, catalogue))
    is_training = is_true(F.col("started_at") < timestamp_ntz_literal(train_before))
    training = features.where(is_training)
    holdout = features.where(~is_training)
    if training.isEmpty():
        log.warning(
            "No sitting began before %s, so there is nothing to learn from",
            train_before,
        )
        null_probability = F.lit(None).cast("double").alias("dropout_probability")
        return DropoutForecast(
            holdout.select("sitting_id", "unfinished", null_probability)
        )

    model = _fit(training)
    predictions = model.predict(holdout)
    metrics = evaluate_holdout(predictions)
    log.info("Dropout model on held-out sittings: %s", metrics)
    return DropoutForecast(predictions, model, metrics)


def evaluate_holdout(predictions: DataFrame) -> HoldoutMetrics | None:
    """Compute exact rank-based ROC AUC and calibration metrics. Return None for empty input."""
    dropout_count = F.count_if("unfinished").alias("left")
    histogram = distribution.build_histogram(
        predictions.withColumn("model", F.lit(0)),
        ["model"],
        F.col("dropout_probability"),
        dropout_count,
    )
    mid_rank = F.col("below") + (F.col("n") + 1) / 2
    n_total, mean_probability, n_unfinished, rank_sum = (
        distribution.add_cumulative_counts(histogram, ["model"])
        .agg(
            F.sum("n"),
            distribution.group_mean(),
            F.sum("left"),
            F.sum(F.col("left") * mid_rank),
        )
        .first()
    )
    if not n_total:
        return None
    n_pairs = n_unfinished * (n_total - n_unfinished)
    auc = (
        (rank_sum - n_unfinished * (n_unfinished + 1) / 2) / n_pairs
        if n_pairs
        else None
    )
    return HoldoutMetrics(auc, mean_probability, n_unfinished / n_total)


def _fit(training: DataFrame) -> DropoutModel:
    distinct_values = (
        training.select(*map(_category, _CATEGORICAL_FEATURES))
        .unpivot([], list(_CATEGORICAL_FEATURES), "column", "value")
        .distinct()
    )
    categories = sorted(
        map(tuple, collect_bounded(distinct_values, MAX_CATEGORIES, "categories"))
    )
    indexed = training.withColumns(
        {name: _category_index(categories, name) for name in _CATEGORICAL_FEATURES}
    )
    one_hot_cols = [f"{name}_indicators" for name in _CATEGORICAL_FEATURES]
    encoder = OneHotEncoder(
        inputCols=_CATEGORICAL_FEATURES, outputCols=one_hot_cols, handleInvalid="keep"
    )
    encoder = encoder.fit(indexed)
    assembled = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, *one_hot_cols], outputCol="features"
    ).transform(
        encoder.transform(indexed).withColumn(
            "label", F.col("unfinished").cast("double")
        )
    )
    reg_param = RIDGE / training.count()
    estimator = LogisticRegression(
        family="binomial", regParam=reg_param, standardization=False, tol=1e-5
    )
    model = estimator.fit(assembled.select("features", "label"))
    return DropoutModel(
        categories, model.coefficients.toArray().tolist(), model.intercept
    )


def _category(name: str) -> Column:
    """Cast a column to string, mapping null to an empty string so it counts as a category."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def _category_index(categories: list[tuple[str, str]], name: str) -> Column:
    """Return the index of a row's value among its column's categories, or -1 if unseen."""
    values = constant_array(
        (value for column, value in categories if column == name), "string"
    )
    return F.array_position(values, _category(name)).cast("int") - 1
