"""Cross-learner analyses of whether answer-time variation and shakyo drills predict retention."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    log1p,
    stddev_pop,
    try_divide,
    when,
)

from studymart import rules
from studymart.functions.dates import to_utc, timestamp_literal
from studymart.functions.distributions import t_two_sided
from studymart.functions.numeric import FLOAT_EPSILON, snap_to_zero
from studymart.operators.facts import filter_clean_answers, since
from studymart.operators.scores import (
    is_unstable,
    meets_target,
    summarise_attempts,
    with_topics,
)
from studymart.schemas import ANSWERS, DRILLS, USER_TOPIC


def build_retention_pairs(
    facts: DataFrame,
    dim_topic: DataFrame,
    cutoff: datetime,
    days: int = rules.RECENT_DAYS,
    min_n: int = rules.MIN_ATTEMPTS,
) -> DataFrame:
    """Compute baseline ``accuracy`` and ``cv_time``, and ``later_accuracy``, per learner and topic.

    Each pair needs at least ``min_n`` clean answers in the ``days`` before ``cutoff`` (the
    baseline), and at least one at or after ``cutoff``.
    """
    is_later = col("later")
    answers = filter_clean_answers(facts, cutoff, days).withColumn(
        "later", col(ANSWERS.time) >= timestamp_literal(cutoff)
    )
    is_valid_baseline = ~is_later & (col("n_attempt") >= min_n)
    pairs = (
        summarise_attempts(answers, [*USER_TOPIC, "later"])
        .groupBy(*USER_TOPIC)
        .agg(
            F.max(when(is_valid_baseline, col("accuracy"))).alias("accuracy"),
            F.max(when(is_valid_baseline, col("cv_time"))).alias("cv_time"),
            F.max(when(is_later, col("accuracy"))).alias("later_accuracy"),
        )
    )
    return with_topics(pairs.dropna(), dim_topic)


def _has_variation(col_name: str) -> Column:
    return F.max(col_name) - F.min(col_name) > FLOAT_EPSILON


def compare_retention_by_cv(
    pairs: DataFrame, cv_limit: float = rules.CV_LIMIT
) -> DataFrame:
    """Compare later accuracy per category for stable and unstable pairs that met the target."""
    unstable = is_unstable(cv_limit)
    later_accuracy = col("later_accuracy")
    pearson = try_divide(
        covar_pop("cv_time", later_accuracy),
        stddev_pop("cv_time") * stddev_pop(later_accuracy),
    )
    return (
        pairs.where(meets_target())
        .groupBy("major_category")
        .agg(
            count_if(~unstable).alias("n_stable"),
            count_if(unstable).alias("n_unstable"),
            avg(when(~unstable, later_accuracy)).alias("stable_accuracy"),
            avg(when(unstable, later_accuracy)).alias("unstable_accuracy"),
            when(
                _has_variation("cv_time") & _has_variation("later_accuracy"), pearson
            ).alias("correlation"),
        )
    )


def fit_shakyo_cv_interaction(
    pairs: DataFrame, drills: DataFrame, cutoff: datetime, days: int = rules.RECENT_DAYS
) -> DataFrame:
    """Regress later accuracy on earlier practice, answer-time CV and their interaction.

    Practice is ln(1 + the topic's total drill repetitions in the ``days`` before ``cutoff``).
    """
    repetitions = (
        since(drills, DRILLS.time, to_utc(cutoff) - timedelta(days))
        .where(col(DRILLS.time) < timestamp_literal(cutoff))
        .groupBy(*USER_TOPIC)
        .agg(log1p(F.sum(col("repetition_count").cast("double"))).alias("practice"))
    )
    features = (
        pairs.join(repetitions, [*USER_TOPIC], "left")
        .fillna(0.0, ["practice"])
        .withColumns(
            {"cv": col("cv_time"), "interaction": col("practice") * col("cv_time")}
        )
    )
    fit = fit_least_squares(
        features, ["practice", "cv", "interaction"], "later_accuracy"
    )
    return fit.withColumnRenamed("n", "n_pairs")


def fit_least_squares(df: DataFrame, terms: Sequence[str], outcome: str) -> DataFrame:
    """Fit an OLS regression and return one row for the intercept and for each term.

    Coefficients are derived from means and covariances computed in a single aggregation.
    ``estimate``, ``std_error`` and ``p_value`` are null if there are too few rows or the design
    matrix is rank-deficient.
    """
    columns = [*terms, outcome]
    column_pairs = combinations_with_replacement(columns, 2)
    n, means, upper_triangle = df.agg(
        count("*"),
        array(*map(avg, columns)),
        array(*(covar_pop(x, y) for x, y in column_pairs)),
    ).first()

    estimates = std_errors = np.full(len(columns), np.nan)
    if n > len(columns):
        covariance = np.zeros((len(columns), len(columns)))
        covariance[np.triu_indices(len(columns))] = upper_triangle
        covariance += np.triu(covariance, 1).T
        if _is_full_rank(covariance[:-1, :-1]):
            estimates, std_errors = _estimate_coefficients(
                n, np.array(means), covariance * n
            )

    results = {
        "term": ["intercept", *terms],
        "n": [n] * len(columns),
        "estimate": pa.array(estimates, from_pandas=True),
        "std_error": pa.array(std_errors, from_pandas=True),
    }
    p_value = t_two_sided(try_divide("estimate", "std_error"), col("n") - len(columns))
    return (
        df.sparkSession.createDataFrame(pa.table(results))
        .withColumns(snap_to_zero("estimate", "std_error"))
        .withColumn("p_value", p_value)
        .withColumns(snap_to_zero("p_value"))
    )


def _is_full_rank(covariance: np.ndarray) -> bool:
    """Return whether all terms have non-zero variance and are linearly independent."""
    sd = np.sqrt(np.maximum(np.diag(covariance), 0))
    return (
        sd.min() > FLOAT_EPSILON
        and np.linalg.eigvalsh(covariance / np.outer(sd, sd))[0] > FLOAT_EPSILON
    )


def _estimate_coefficients(
    n: int, means: np.ndarray, scatter: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return OLS estimates and classical standard errors. The outcome is last in both inputs."""
    inverse = np.linalg.inv(scatter[:-1, :-1])
    slopes = inverse @ scatter[:-1, -1]
    residual_ss = scatter[-1, -1] - slopes @ scatter[:-1, -1]
    variance = (
        residual_ss / (n - len(means))
        if residual_ss > scatter[-1, -1] * FLOAT_EPSILON
        else 0.0
    )
    term_means = means[:-1]
    factors = np.array([1 / n + term_means @ inverse @ term_means, *np.diag(inverse)])
    return np.array([means[-1] - slopes @ term_means, *slopes]), np.sqrt(
        variance * factors
    )
