"""Linear and logistic regression models, trained with MLlib and scored as column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit

from studymart.functions.numeric import total


@dataclass(frozen=True)
class LinearModel:
    """Fitted intercept and feature weights. The intercept may be None without training data."""

    n_train: int
    mean_label: float | None
    intercept: float | None
    weights: dict[str, float] = field(default_factory=dict)

    def apply(self) -> Column:
        """Return the linear predictor over the feature columns (log odds for a logistic model)."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return total([lit(self.intercept).cast("double"), *terms])


def _assemble_training_data(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    vector = array_to_vector(array(*features))
    return df.select(vector.alias("features"), col(label).cast("double").alias("label"))


def _summarise_labels(training_data: DataFrame) -> tuple[int, float | None, bool]:
    """Return the row count, the mean label and whether the labels have nonzero variance."""
    return training_data.agg(
        count("*"), avg("label"), F.min("label") < F.max("label")
    ).first()


def fit_ridge(
    df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> LinearModel:
    """Fit ridge regression on standardised features, with ``penalty`` in pseudo-observations."""
    training_data = _assemble_training_data(df, features, label)
    n_train, mean_label, has_variance = _summarise_labels(training_data)
    if not has_variance:
        return LinearModel(n_train, mean_label, mean_label)
    model = LinearRegression(solver="normal", regParam=penalty / n_train).fit(
        training_data
    )
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    return LinearModel(n_train, mean_label, model.intercept, weights)


def fit_logistic(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit logistic regression with a small L2 penalty to keep weights finite on separable data."""
    training_data = _assemble_training_data(df, features, label)
    n_train, mean_label, has_variance = _summarise_labels(training_data)
    if not has_variance:
        n_pos = (mean_label or 0) * n_train
        return LinearModel(
            n_train, mean_label, math.log((n_pos + 1) / (n_train - n_pos + 1))
        )
    model = LogisticRegression(regParam=1 / n_train, tol=1e-5).fit(training_data)
    weights = dict(zip(features, model.coefficients.toArray().tolist()))
    return LinearModel(n_train, mean_label, model.intercept, weights)
