"""Study planning: topic priorities, syllabus coverage and the progress required before the exam."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    datediff,
    get,
    lit,
    size,
    sort_array,
    struct,
    try_divide,
)

from studymart import rules
from studymart.functions.numeric import round_half_away, snap_to_zero
from studymart.operators.projection import weeks_until, with_exam_dates
from studymart.operators.scores import meets_target, rank_topics
from studymart.schemas import TOPIC, USER, USER_TOPIC


def rank_study_priorities(performance: DataFrame) -> DataFrame:
    """Rank each learner's below-target topics by the expected score gain from reaching target."""
    normalized_weight = try_divide(
        "weight", F.sum("weight").over(Window.partitionBy(USER))
    )
    gain = 100 * normalized_weight * (col("target_pass_rate") - col("accuracy"))
    below_target = (
        performance.withColumn("points_to_gain", round_half_away(gain, 2))
        .filter(~meets_target())
        .select(
            *USER_TOPIC, "n_attempt", "accuracy", "target_pass_rate", "points_to_gain"
        )
    )
    return rank_topics(below_target, col("points_to_gain"))


def compute_syllabus_coverage(
    performance: DataFrame, dim_topic: DataFrame
) -> DataFrame:
    """Compute the percentage of exam weight covered by each learner's attempted topics.

    The expected score excludes unattempted topics. ``lowest_score`` and ``highest_score`` bound
    the full-syllabus score by assuming 0% and 100% accuracy on them. ``next_topic_id`` is the
    unattempted topic with the highest weight.
    """
    topics_by_weight = sort_array(collect_list(struct(-col("weight"), TOPIC)))[TOPIC]
    learners = (
        performance.groupBy(USER)
        .agg(
            collect_list(TOPIC).alias("tried"),
            F.sum("weight").alias("covered"),
            F.sum(col("weight") * col("accuracy")).alias("earned"),
        )
        .withColumn("whole", dim_topic.agg(F.sum("weight")).scalar())
        .withColumn(
            "untried", array_except(dim_topic.agg(topics_by_weight).scalar(), "tried")
        )
    )
    metrics = {
        "covered_pct": col("covered"),
        "lowest_score": col("earned"),
        "highest_score": col("earned") + col("whole") - col("covered"),
    }
    return learners.select(
        USER,
        size("untried").cast("long").alias("n_untried"),
        get("untried", 0).alias("next_topic_id"),
        *(
            round_half_away(100 * try_divide(v, "whole"), 1).alias(k)
            for k, v in metrics.items()
        ),
    )


def compute_required_progress(
    fits: DataFrame,
    dim_user: DataFrame,
    today: date,
    exam_date: date,
    goal: float = rules.GOAL_MARK,
) -> DataFrame:
    """Compare actual weekly gain with that needed for ``goal``, for learners with upcoming exams.

    ``fits`` is the output of ``fit_lines`` on the linear curve. The current score is the fitted
    value at ``today``.
    """
    current_score = col("intercept") + col("slope") * weeks_until(lit(today))
    weeks_left = datediff("exam_date", lit(today)) / 7
    required_gain = try_divide(goal - current_score, weeks_left)
    return (
        with_exam_dates(fits, dim_user, exam_date)
        .filter(col("exam_date") > today)
        .select(
            USER,
            "exam_date",
            weeks_left.alias("weeks_left"),
            current_score.alias("current_score"),
            col("slope").alias("weekly_gain"),
            required_gain.alias("needed_weekly_gain"),
            (F.round(col("slope") - required_gain, 6) >= 0).alias("on_track"),
        )
        .withColumns(snap_to_zero("current_score", "weekly_gain", "needed_weekly_gain"))
    )
