"""Per-learner accuracy, answer-time stability and exam scores computed from answer facts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number, try_divide, when

from studymart import rules
from studymart.functions.dates import week_start
from studymart.functions.numeric import exceeds, round_half_away, sample_sd
from studymart.operators.facts import filter_clean_answers
from studymart.schemas import TOPIC, TOPIC_ATTRIBUTES, USER, USER_TOPIC

ATTEMPT_METRICS = (
    "n_attempt",
    "n_correct",
    "accuracy",
    "mean_time_sec",
    "sd_time_sec",
    "cv_time",
)


def summarise_attempts(answers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the unrounded ``ATTEMPT_METRICS`` for each group.

    The standard deviation is null for a single attempt, and the coefficient of variation (CV) is
    null when the mean time is 0.
    """
    seconds = col("time_sec").cast("double")
    n = count("*")
    return (
        answers.groupBy(*keys)
        .agg(
            n.alias("n_attempt"),
            count_if("is_correct").alias("n_correct"),
            (count_if("is_correct") / n).alias("accuracy"),
            (F.sum(seconds) / n).alias("mean_time_sec"),
            sample_sd(n, F.sum(seconds), F.sum(seconds * seconds)).alias("sd_time_sec"),
        )
        .withColumn("cv_time", try_divide("sd_time_sec", "mean_time_sec"))
    )


def weighted_percent(ratio: Column, weight_col: str = "weight") -> Column:
    """Aggregate a ratio or boolean into a weighted percentage, rounded to 1 decimal place.

    The result is null when the weights sum to 0.
    """
    mean = try_divide(F.sum(ratio.cast("double") * col(weight_col)), F.sum(weight_col))
    return round_half_away(mean * 100, 1)


def meets_target() -> Column:
    """Return whether a topic's accuracy meets its target pass rate."""
    return col("accuracy") >= col("target_pass_rate")


def is_unstable(cv_limit: float = rules.CV_LIMIT) -> Column:
    """Return whether the answer-time CV exceeds ``cv_limit``, or false if the CV is null."""
    return exceeds(col("cv_time"), cv_limit)


def summary_score_aggregates() -> list[Column]:
    """Return aggregates over topic rows for the expected score and weighted pass coverage."""
    return [
        weighted_percent(col("accuracy")).alias("expected_score"),
        weighted_percent(meets_target()).alias("topic_pass_coverage_pct"),
    ]


def rank_topics(df: DataFrame, metric: Column, k: int | None = None) -> DataFrame:
    """Rank each learner's topics by ``metric`` descending, optionally keeping the top ``k``.

    Nulls sort last and ties are broken by topic ID.
    """
    rank = row_number().over(
        Window.partitionBy(USER).orderBy(metric.desc_nulls_last(), TOPIC)
    )
    ranked = df.withColumn("rank", rank)
    if k is not None:
        ranked = ranked.filter(col("rank") <= k)
    return ranked.withColumn("rank", col("rank").cast("long"))


def with_topics(df: DataFrame, dim_topic: DataFrame) -> DataFrame:
    """Inner join to the topic dimension, dropping rows with an unknown topic."""
    return df.join(dim_topic, TOPIC)


def compute_topic_performance(
    facts: DataFrame,
    dim_topic: DataFrame,
    as_of: datetime,
    days: int | None = rules.RECENT_DAYS,
) -> DataFrame:
    """Compute accuracy and time variation per learner and known topic from recent clean answers."""
    metrics = summarise_attempts(filter_clean_answers(facts, as_of, days), USER_TOPIC)
    return with_topics(metrics, dim_topic).select(
        *USER_TOPIC, *TOPIC_ATTRIBUTES, *ATTEMPT_METRICS
    )


def expected_score(performance: DataFrame) -> DataFrame:
    """Estimate each learner's current exam score from the topics they attempted."""
    return performance.groupBy(USER).agg(
        *summary_score_aggregates(), F.sum("n_attempt").alias("total_attempts_30d")
    )


def flag_weak_topics(
    performance: DataFrame,
    min_n: int = rules.MIN_ATTEMPTS,
    cv_limit: float = rules.CV_LIMIT,
) -> DataFrame:
    """Flag topics that meet the accuracy target but have unstable answer times.

    Only topics with at least ``min_n`` attempts are returned. The flag is computed before the
    metrics are rounded for display.
    """
    decimals = {"accuracy": 3, "mean_time_sec": 1, "sd_time_sec": 1, "cv_time": 3}
    return performance.filter(col("n_attempt") >= min_n).select(
        *USER_TOPIC,
        "major_category",
        "minor_category",
        "n_attempt",
        *(
            round_half_away(col(name), scale).alias(name)
            for name, scale in decimals.items()
        ),
        (meets_target() & is_unstable(cv_limit)).alias("unstable_flag"),
    )


def _aggregate_weekly_scores(weighted_answers: DataFrame) -> DataFrame:
    return weighted_answers.groupBy(
        USER, week_start("date_id").alias("week_start")
    ).agg(
        weighted_percent(col("is_correct")).alias("weekly_expected_score"),
        count("*").alias("n_attempt"),
    )


def compute_weekly_score(facts: DataFrame, dim_topic: DataFrame) -> DataFrame:
    """Compute each learner's weekly score, weighting every answer by its topic's weight."""
    return _aggregate_weekly_scores(with_topics(filter_clean_answers(facts), dim_topic))


def compute_weekly_score_by_syllabus(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Compute weekly scores with the ``build_topic_history`` weights effective on each date."""
    day = col("date_id")
    end_date = col("effective_to")
    is_effective = (day >= col("effective_from")) & (
        end_date.isNull() | (day < end_date)
    )
    return _aggregate_weekly_scores(
        with_topics(filter_clean_answers(facts), history).filter(is_effective)
    )


def compute_multi_exam_scores(
    facts: DataFrame,
    exam_topics: DataFrame,
    as_of: datetime,
    days: int | None = rules.RECENT_DAYS,
) -> DataFrame:
    """Compute each learner's expected score for every exam covering a recently attempted topic."""
    return (
        summarise_attempts(filter_clean_answers(facts, as_of, days), USER_TOPIC)
        .join(exam_topics, TOPIC)
        .groupBy(USER, "exam_name")
        .agg(
            count("*").alias("n_topics"),
            F.sum("n_attempt").alias("n_attempt"),
            weighted_percent(col("accuracy")).alias("expected_score"),
        )
    )


def compute_reweighting_impact(
    performance: DataFrame, weights: DataFrame, pass_mark: float = rules.PASS_MARK
) -> DataFrame:
    """Compare each learner's score under the current weights and under ``new_weight``.

    ``movement`` is ``up`` or ``down`` if the score crosses the pass mark, otherwise ``same``.
    """
    old_pass = col("old_score") >= pass_mark
    new_pass = col("new_score") >= pass_mark
    movement = (
        when(old_pass == new_pass, "same")
        .when(new_pass & ~old_pass, "up")
        .when(old_pass & ~new_pass, "down")
    )
    return (
        performance.join(weights.select(TOPIC, "new_weight"), TOPIC)
        .groupBy(USER)
        .agg(
            weighted_percent(col("accuracy")).alias("old_score"),
            weighted_percent(col("accuracy"), "new_weight").alias("new_score"),
        )
        .withColumn("movement", movement)
    )


def estimate_exam_pace(
    performance: DataFrame, n_questions: int = 35, minutes: float = 90
) -> DataFrame:
    """Estimate each learner's exam duration from their recent topic-weighted mean answer time."""
    pace = try_divide(F.sum(col("mean_time_sec") * col("weight")), F.sum("weight"))
    return (
        performance.groupBy(USER)
        .agg(count("*").alias("n_topics"), pace.alias("sec_per_question"))
        .withColumn("projected_minutes", col("sec_per_question") * n_questions / 60)
        .withColumn("finishes_in_time", F.round("projected_minutes", 6) <= minutes)
    )


def compute_question_stability(
    facts: DataFrame, min_n: int = rules.MIN_ATTEMPTS, cv_limit: float = rules.CV_LIMIT
) -> DataFrame:
    """Summarise questions a learner answered at least ``min_n`` times and flag unstable timing."""
    return (
        summarise_attempts(filter_clean_answers(facts), [USER, "question_id"])
        .filter(col("n_attempt") >= min_n)
        .withColumn("unsteady", is_unstable(cv_limit))
        .drop("n_correct", "sd_time_sec")
    )
