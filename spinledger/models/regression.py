"""Generalised linear models, fitted with Spark ML and applied as plain column expressions."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    stddev_pop,
)

from spinledger.operators.skew import attach

# Distributed floating-point sums vary in their last bits. Rounding the fitted parameters keeps
# predictions reproducible.
DECIMALS = 6
# The variance of spend scales as its mean to this power, which models many zeros and a long tail.
TWEEDIE_VARIANCE_POWER = 1.25

_L2_PENALTY = 1e-3
# Additional shrinkage of the weights towards 0, which decays with the number of training examples.
_PRIOR_PRECISION = 2.0


@dataclass(frozen=True)
class Term:
    """A feature with its coefficient and standard error, plus its mean and standard deviation."""

    name: str
    value: Column
    weight: float
    error: float | None
    mean: float
    spread: float


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one term for each feature that is not constant in the training data."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def score(self) -> Column:
        """Return the linear predictor: the log-odds, or the log of the baseline multiplier."""
        return sum(
            (term.value * term.weight for term in self.terms), lit(self.intercept)
        )


def fit_logistic(
    train_df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    with_errors: bool = False,
) -> LinearModel:
    """Fit a logistic regression for a boolean ``label``."""
    df = _training_rows(train_df, features, label, exposure=lit(1.0))
    stats = _compute_feature_stats(df, features)
    fallback_intercept = math.log((stats.label + 1) / (stats.n - stats.label + 1))
    estimator = GeneralizedLinearRegression(family="binomial")
    return _fit(estimator, df, features, stats, fallback_intercept, with_errors)


def fit_tweedie(
    train_df: DataFrame,
    features: Mapping[str, Column],
    amount: Column,
    baseline: Column,
) -> LinearModel:
    """Fit a Tweedie regression of a non-negative ``amount`` as a multiple of a positive ``baseline``."""
    df = _training_rows(train_df, features, amount, exposure=baseline)
    stats = _compute_feature_stats(df, features)
    fallback_intercept = math.log((stats.label + 1) / (stats.exposure + 1))
    estimator = GeneralizedLinearRegression(
        family="tweedie",
        variancePower=TWEEDIE_VARIANCE_POWER,
        linkPower=0.0,
        offsetCol="offset",
    )
    return _fit(
        estimator,
        df.withColumn("offset", log("exposure")),
        features,
        stats,
        fallback_intercept,
    )


def with_group_effect(
    df: DataFrame,
    train_df: DataFrame,
    group_col: str,
    surprise: Column,
    evidence: Column,
    doubt: float,
) -> DataFrame:
    """Add ``group_effect``, a correction to the model score for each group, such as a country.

    The effect is ``sum(surprise) / (sum(evidence) + doubt)``, where ``surprise`` is the residual,
    ``evidence`` the Fisher information and ``doubt`` the prior precision. Small groups are shrunk
    towards 0, and any number of groups is supported.
    """
    effect = F.round(F.sum(surprise) / (F.sum(evidence) + doubt), DECIMALS)
    effects = train_df.groupBy(group_col).agg(effect.alias("group_effect"))
    return attach(df, effects, [group_col]).fillna(0.0, "group_effect")


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def _training_rows(
    train_df: DataFrame, features: Mapping[str, Column], label: Column, exposure: Column
) -> DataFrame:
    return train_df.select(
        array(*[value.cast("double") for value in features.values()]).alias("values"),
        label.cast("double").alias("label"),
        exposure.alias("exposure"),
    )


def _compute_feature_stats(df: DataFrame, features: Mapping[str, Column]) -> Row:
    feature_cols = [col("values")[index] for index in range(len(features))]
    stats = df.agg(
        count("*").alias("n"),
        coalesce(F.sum("label"), lit(0.0)).alias("label"),
        coalesce(F.sum("exposure"), lit(0.0)).alias("exposure"),
        (F.min("label") < F.max("label")).alias("label_varies"),
        array(*map(avg, feature_cols)).alias("means"),
        array(*map(stddev_pop, feature_cols)).alias("spreads"),
    )
    return stats.first()


def _fit(
    estimator: GeneralizedLinearRegression,
    df: DataFrame,
    features: Mapping[str, Column],
    stats: Row,
    fallback_intercept: float,
    with_errors: bool = False,
) -> LinearModel:
    varying_indices = [
        index for index, stddev in enumerate(stats.spreads) if (stddev or 0) > 1e-9
    ]
    if not stats.label_varies or not varying_indices:
        return LinearModel(round(fallback_intercept, DECIMALS))

    vector = array_to_vector(
        array(*[col("values")[index] for index in varying_indices])
    )
    train_df = df.withColumn("features", vector).drop("values").persist()
    try:
        model = estimator.setRegParam(_L2_PENALTY + _PRIOR_PRECISION / stats.n).fit(
            train_df
        )
        std_errors = (
            model.summary.coefficientStandardErrors
            if with_errors
            else [None] * len(varying_indices)
        )
    finally:
        train_df.unpersist()

    named_features = list(features.items())
    weights = model.coefficients.toArray().round(DECIMALS).tolist()
    terms = [
        Term(
            *named_features[index],
            weight,
            std_error,
            stats.means[index],
            stats.spreads[index]
        )
        for index, weight, std_error in zip(varying_indices, weights, std_errors)
    ]
    return LinearModel(round(model.intercept, DECIMALS), tuple(terms))
