"""Nonparametric curves fitted to ``build_weekly_series`` output, bounded at one row per learner-week."""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    col,
    collect_list,
    expr,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
)

from studymart import rules
from studymart.functions.numeric import clamp
from studymart.models import kernels
from studymart.operators.projection import weeks_until
from studymart.schemas import USER


def fit_spline_learning_curves(
    series: DataFrame, penalty: float = 10, min_weeks: int = 8
) -> DataFrame:
    """Smooth histories of at least ``min_weeks`` with a cubic spline, to show plateaus and dips.

    The curve minimises the squared residuals plus ``penalty`` times its integrated squared curvature.
    """
    if min_weeks < 3:
        raise ValueError("a spline needs at least three weeks")
    week = struct("x", "weekly_expected_score", "week_start")
    learners = (
        series.filter(col("n_weeks") >= min_weeks)
        .groupBy(USER)
        .agg(sort_array(collect_list(week)).alias("weeks"))
        .select(USER, "weeks.x", "weeks.weekly_expected_score", "weeks.week_start")
    )
    points = arrays_zip("x", "weekly_expected_score")
    return learners.withColumn(
        "smoothed_score", kernels.smoothing_spline(points, lit(float(penalty)))
    ).select(
        USER,
        inline(arrays_zip("week_start", "weekly_expected_score", "smoothed_score")),
    )


def project_with_gaussian_process(
    series: DataFrame,
    exam_date: date,
    pass_mark: float = rules.PASS_MARK,
    n_questions: int = 35,
) -> DataFrame:
    """Forecast each learner's expected score on exam day, with uncertainty, using a Gaussian process.

    The process is a logarithmic learning curve plus mean-reverting deviations. Each week is weighted
    by its answer count through the binomial sampling variance. Unlike a linear fit, the forecast
    is stable with only three weeks of data, and its uncertainty grows with the forecast horizon.

    ``prediction_sd`` is the posterior standard deviation of the expected score. The 95% prediction
    interval also includes the sampling noise of an exam of ``n_questions``. The score and interval
    are clamped to 0..100; ``at_risk`` means the lower bound is below the pass mark.
    """
    score = col("weekly_expected_score")
    n = col("n_attempt")
    accuracy = (F.sum(score / 100 * n) + 1) / (F.sum(n) + 2)
    learners = series.groupBy(USER, "n_weeks", "first_week").agg(
        collect_list(struct("x", score.alias("y"), n)).alias("weeks"),
        (100**2 * accuracy * (1 - accuracy)).alias("answer_variance"),
    )
    observed = expr(
        "transform(weeks, w -> struct(w.x AS x, w.y AS y, answer_variance / w.n_attempt AS noise))"
    )
    exam_point = struct(
        weeks_until(lit(exam_date)).alias("x"),
        lit(float("nan")).alias("y"),
        lit(0.0).alias("noise"),
    )
    forecast = kernels.process_forecast(sort_array(array_append(observed, exam_point)))

    mean = col("forecast")[0]
    sd = col("forecast")[1]
    exam_variance = clamp(mean, 0, 100) * (100 - clamp(mean, 0, 100)) / n_questions
    margin = NormalDist().inv_cdf(0.975) * sqrt(sd * sd + exam_variance)
    return learners.withColumn("forecast", forecast).select(
        USER,
        "n_weeks",
        clamp(mean, 0, 100).alias("predicted_score"),
        sd.alias("prediction_sd"),
        clamp(mean - margin, 0, 100).alias("lower_95"),
        clamp(mean + margin, 0, 100).alias("upper_95"),
        (mean - margin < pass_mark).alias("at_risk"),
    )
