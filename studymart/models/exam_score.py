"""Exam score prediction from each learner's activity before the exam date."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    lit,
    log1p,
    sqrt,
    unix_date,
    when,
)

from studymart import rules
from studymart.functions.numeric import clamp
from studymart.models.linear import LinearModel, fit_ridge
from studymart.operators.scores import with_topics
from studymart.operators.skew import as_of_join, lookup_join
from studymart.schemas import USER

# The prior accuracy for a learner with no history, and its strength in units of topic weight.
_PRIOR_ACCURACY = rules.PASS_MARK / 100
_PRIOR_WEIGHT = 3

# Feature names and their default values for a learner with no events.
FEATURES = {
    "accuracy": _PRIOR_ACCURACY,
    "recent_accuracy": _PRIOR_ACCURACY,
    "log_answers": 0.0,
    "log_drills": 0.0,
}


@dataclass(frozen=True)
class ExamScoreReport:
    """RMSE in points on held-out results; the baseline is the mean training score."""

    n_held_out: int
    rmse: float | None
    baseline_rmse: float | None
    goal_rmse: float
    meets_goal: bool


def build_exam_features(
    exam_results: DataFrame, answers: DataFrame, drills: DataFrame, dim_topic: DataFrame
) -> DataFrame:
    """Add point-in-time ``FEATURES`` to each result, from the learner's events before the exam date.

    Accuracies are topic-weighted; ``recent_accuracy`` covers the 30 days up to the last active day.
    Outlier flags are not used, since they depend on later answers and would leak future data.
    """
    weight = col("weight")
    weighted = with_topics(answers, dim_topic).select(
        USER, "date_id", weight, when(col("is_correct"), weight).alias("earned")
    )
    daily = (
        weighted.unionByName(drills.select(USER, "date_id"), allowMissingColumns=True)
        .groupBy(USER, "date_id")
        .agg(
            count(weight).alias("answers"),
            count_if(weight.isNull()).alias("drills"),
            F.sum(weight).alias("weight"),
            F.sum("earned").alias("earned"),
        )
        .fillna(0.0, ["weight", "earned"])
    )

    running_window = Window.partitionBy(USER).orderBy(unix_date("date_id"))

    def smoothed_accuracy(window: WindowSpec) -> Column:
        correct_weight = F.sum("earned").over(window)
        total_weight = F.sum("weight").over(window)
        return (correct_weight + _PRIOR_ACCURACY * _PRIOR_WEIGHT) / (
            total_weight + _PRIOR_WEIGHT
        )

    history = daily.select(
        USER,
        date_add("date_id", 1).alias("known_from"),
        smoothed_accuracy(running_window).alias("accuracy"),
        smoothed_accuracy(running_window.rangeBetween(1 - rules.RECENT_DAYS, 0)).alias(
            "recent_accuracy"
        ),
        log1p(F.sum("answers").over(running_window)).alias("log_answers"),
        log1p(F.sum("drills").over(running_window)).alias("log_drills"),
    )
    join_keys = [USER, "exam_date"]
    learner_exams = exam_results.select(*join_keys).distinct()
    features = as_of_join(learner_exams, history, [USER], "exam_date", "known_from")
    return lookup_join(exam_results, features, join_keys).fillna(FEATURES)


def fit_exam_score_model(examples: DataFrame, penalty: float = 30) -> LinearModel:
    """Fit a ridge regression on the rows from ``build_exam_features`` that have a score."""
    return fit_ridge(examples.dropna(subset="score"), [*FEATURES], "score", penalty)


def predict_exam_scores(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return each result with its ``predicted_score`` in 0..100, null if the model is untrained."""
    predicted = clamp(model.apply(), 0, 100).alias("predicted_score")
    return examples.select("result_id", USER, "exam_date", "score", predicted)


def evaluate_exam_scores(
    predictions: DataFrame,
    model: LinearModel,
    goal_rmse: float = rules.PROJECTION_ERROR_GOAL,
) -> ExamScoreReport:
    """Evaluate the output of ``predict_exam_scores`` against the actual scores."""

    def rmse(predicted: Column) -> Column:
        return sqrt(avg((predicted - col("score")) ** 2))

    baseline = lit(model.mean_label).cast("double")
    n, error, baseline_error = predictions.agg(
        count("score"), rmse(col("predicted_score")), rmse(baseline)
    ).first()
    return ExamScoreReport(
        n, error, baseline_error, goal_rmse, error is not None and error <= goal_rmse
    )
