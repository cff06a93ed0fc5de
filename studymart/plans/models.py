"""Model training and prediction."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from studymart.jobs import train
from studymart.models import confidence, curves, exam_score, forgetting
from studymart.operators.facts import filter_clean_answers
from studymart.operators.repetition import repeats
from studymart.plans.snapshot import EXAM_DATE, HELD_OUT_FROM, open_snapshot
from studymart.schemas import EXAM_RESULTS


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-learner and overall accuracy at each self-reported confidence level."""
    answers = filter_clean_answers(
        open_snapshot(spark, data_dir).flagged_answers(through="confidence")
    )
    return confidence.compute_confidence_calibration(
        confidence.count_by_confidence(answers)
    )


def fit_confidence_correction(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Fit each learner's probability of a correct answer per self-reported confidence level."""
    snapshot = open_snapshot(spark, data_dir)
    answers = snapshot.answers(through="confidence")
    return train.train_confidence_correction(
        answers, held_out_from, snapshot.new_warehouse()
    )


def bayesian_learning_curves(
    spark: SparkSession, data_dir: str, exam_date: date = EXAM_DATE
) -> DataFrame:
    """Fit a learning curve per learner, using partial pooling to stabilise short histories."""
    snapshot = open_snapshot(spark, data_dir)
    return train.train_learning_curves(
        snapshot.series(), exam_date, snapshot.new_warehouse()
    )


def spline_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit splines to long score histories to capture plateaus and dips that a linear fit misses."""
    return curves.fit_spline_learning_curves(open_snapshot(spark, data_dir).series())


def gaussian_process_projection(
    spark: SparkSession, data_dir: str, exam_date: date = EXAM_DATE
) -> DataFrame:
    """Predict each learner's exam-day score and its uncertainty with a Gaussian process."""
    return curves.project_with_gaussian_process(
        open_snapshot(spark, data_dir).series(), exam_date
    )


def forgetting_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each learner's recall probability after a day, a week and a month."""
    answers = open_snapshot(spark, data_dir).answers(through="is_correct")
    return forgetting.fit_forgetting_curves(repeats(answers))


def recall_model(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train on earlier repeat attempts and predict the recall probability of held-out ones."""
    snapshot = open_snapshot(spark, data_dir)
    answers = snapshot.answers(through="confidence")
    return train.train_recall_model(answers, held_out_from, snapshot.new_warehouse())


def exam_score_model(
    spark: SparkSession, data_dir: str, held_out_from: datetime = HELD_OUT_FROM
) -> DataFrame:
    """Train on earlier exam sittings and predict the score of each held-out sitting."""
    snapshot = open_snapshot(spark, data_dir)
    features = exam_score.build_exam_features(
        snapshot.read(EXAM_RESULTS),
        snapshot.answers(through="is_correct"),
        snapshot.drills(),
        snapshot.topics(),
    )
    return train.train_exam_score_model(
        features, held_out_from.date(), snapshot.new_warehouse()
    )
