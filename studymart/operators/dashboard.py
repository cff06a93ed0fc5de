"""Build the datasets for the dashboard charts.

All window functions run on rows pre-aggregated by topic or day, so window partitions stay small
even for a learner with billions of answers.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    nvl2,
    struct,
    trunc,
    try_divide,
)

from studymart import rules
from studymart.functions.dates import to_utc, timestamp_literal, utc_date, week_start
from studymart.functions.numeric import null_to_false
from studymart.operators.facts import filter_clean_answers, since
from studymart.operators.scores import (
    summary_score_aggregates,
    is_unstable,
    meets_target,
    rank_topics,
    with_topics,
)
from studymart.schemas import DRILLS, TOPIC, USER, USER_TOPIC

# Options for the dashboard's period filter, in days; None means all time.
PERIODS = {"7d": 7, "30d": 30, "all": None}


def topics_by_cv(performance: DataFrame, k: int | None = None) -> DataFrame:
    """Rank ``compute_topic_performance`` rows by answer time variability, highest first."""
    return rank_topics(performance, F.round("cv_time", 9), k)


def top_weak_topics(weak_topics: DataFrame, k: int = 10) -> DataFrame:
    """Return each learner's top ``k`` rows of ``flag_weak_topics`` by answer time variability."""
    return rank_topics(weak_topics, col("cv_time"), k)


def unstable_topics(weak_topics: DataFrame) -> DataFrame:
    """Rank the unstable rows of ``flag_weak_topics`` by answer time variability, highest first."""
    flagged = weak_topics.filter("unstable_flag").select(
        *USER_TOPIC, "major_category", "minor_category", "accuracy", "cv_time"
    )
    return rank_topics(flagged, col("cv_time"))


def scorecard(
    scores: DataFrame,
    dim_date: DataFrame,
    as_of: datetime,
    pass_mark: float = rules.PASS_MARK,
) -> DataFrame:
    """Add a pass flag and ``days_until_exam``, which is null if ``as_of`` is outside ``dim_date``."""
    today = dim_date.filter(col("date_id") == utc_date(timestamp_literal(as_of)))
    return scores.withColumns(
        {
            "reaches_pass": col("expected_score") >= pass_mark,
            "days_until_exam": today.select("days_until_exam").scalar(),
        }
    )


def accuracy_vs_target(performance: DataFrame) -> DataFrame:
    """Compare each topic's recent accuracy with its target pass rate."""
    return performance.select(
        *USER_TOPIC,
        "minor_category",
        "n_attempt",
        "accuracy",
        "target_pass_rate",
        meets_target().alias("meets_target"),
    )


def stability_map(
    performance: DataFrame,
    accuracy_threshold: float = 0.7,
    cv_threshold: float = rules.CV_LIMIT,
) -> DataFrame:
    """Return the points of the accuracy vs. time variability chart, with threshold flags."""
    return performance.select(
        *USER_TOPIC,
        "n_attempt",
        "accuracy",
        "cv_time",
        (col("accuracy") >= accuracy_threshold).alias("high_accuracy"),
        is_unstable(cv_threshold).alias("high_cv"),
        (meets_target() & is_unstable(cv_threshold)).alias("unstable_flag"),
    )


def weekly_trend(
    weekly: DataFrame, pass_mark: float = rules.PASS_MARK, goal: float = rules.GOAL_MARK
) -> DataFrame:
    """Flag the rows of ``compute_weekly_score`` that reach the pass and goal marks."""
    score = col("weekly_expected_score")
    return weekly.withColumns(
        {"reaches_pass": score >= pass_mark, "reaches_goal": score >= goal}
    )


def study_volume(facts: DataFrame) -> DataFrame:
    """Count answers per learner and day, with a running total. Outliers are included."""
    cumulative_window = Window.partitionBy(USER).orderBy("date_id")
    return (
        facts.groupBy(USER, "date_id")
        .agg(count("*").alias("n_attempt"))
        .withColumn("cumulative_attempts", F.sum("n_attempt").over(cumulative_window))
    )


def _safe_sum(col_name: str) -> Column:
    """Sum an unbounded column exactly, returning null for any group that overflows a bigint."""
    return F.sum(col(col_name).cast("decimal(38, 0)")).try_cast("bigint")


def _drill_aggregates() -> list[Column]:
    return [
        count("*").alias("n_drills"),
        _safe_sum("repetition_count").alias("total_repetitions"),
    ]


def shakyo_volume(drills: DataFrame) -> DataFrame:
    """Aggregate drill counts, repetitions and reported duration per learner and day."""
    return drills.groupBy(USER, "date_id").agg(
        *_drill_aggregates(), _safe_sum("duration_sec").alias("total_duration_sec")
    )


def shakyo_vs_cv(
    drills: DataFrame,
    performance: DataFrame,
    as_of: datetime,
    days: int = rules.RECENT_DAYS,
) -> DataFrame:
    """Join each recently answered topic's time variability to its drill totals for the period."""
    recent_drills = since(drills, DRILLS.time, to_utc(as_of) - timedelta(days))
    drill_totals = recent_drills.groupBy(*USER_TOPIC).agg(*_drill_aggregates())
    return (
        performance.select(*USER_TOPIC, "n_attempt", "cv_time")
        .join(drill_totals, [*USER_TOPIC], "left")
        .withColumn("total_repetitions", nvl2("n_drills", "total_repetitions", lit(0)))
        .fillna(0, ["n_drills"])
    )


def apply_dashboard_filters(
    facts: DataFrame,
    dim_topic: DataFrame,
    as_of: datetime,
    days: int | None = rules.RECENT_DAYS,
    categories: Collection[str] | None = None,
) -> DataFrame:
    """Return the non-outlier answers that match the period and category filters."""
    if categories is not None:
        dim_topic = dim_topic.filter(col("major_category").isin(list(categories)))
    filtered = filter_clean_answers(facts, as_of, days).join(
        dim_topic, TOPIC, "left_semi"
    )
    return filtered.select(*facts.columns)


def compute_filtered_scores(
    facts: DataFrame,
    dim_topic: DataFrame,
    as_of: datetime,
    periods: Mapping[str, int | None] = PERIODS,
) -> DataFrame:
    """Compute summary scores for every filter combination; a null category means all categories.

    Answers are scanned once. Only the per-topic aggregates are exploded by period and category.
    """

    def aggregate_period(name: str, days: int | None) -> Column:
        in_period = lit(True)
        if days is not None:
            in_period = col("answered_at") >= timestamp_literal(
                to_utc(as_of) - timedelta(days)
            )
        n = count_if(in_period)
        n_correct = count_if(in_period & col("is_correct"))
        accuracy = try_divide(n_correct, n)
        return struct(
            lit(name).alias("period"), n.alias("n"), accuracy.alias("accuracy")
        )

    period_stats = array(
        *(aggregate_period(name, days) for name, days in periods.items())
    )
    per_topic = (
        filter_clean_answers(facts)
        .groupBy(*USER_TOPIC)
        .agg(period_stats.alias("tallies"))
    )
    return (
        with_topics(per_topic, dim_topic)
        .select(USER, "major_category", "weight", "target_pass_rate", inline("tallies"))
        .filter(col("n") > 0)
        .withColumn("major_category", explode(array("major_category", lit(None))))
        .groupBy(USER, "period", "major_category")
        .agg(*summary_score_aggregates(), F.sum("n").alias("n_attempt"))
    )


def build_category_week_rollup(
    facts: DataFrame, drills: DataFrame, dim_topic: DataFrame
) -> DataFrame:
    """Roll up weekly activity across learners by topic, by category (null topic) and overall."""
    answers = filter_clean_answers(facts).select(
        *USER_TOPIC, "date_id", "is_correct", "time_sec"
    )
    events = answers.unionByName(
        drills.select(*USER_TOPIC, "date_id"), allowMissingColumns=True
    )
    per_learner = events.groupBy(
        *USER_TOPIC, week_start("date_id").alias("week_start")
    ).agg(
        count("time_sec").alias("answers"),
        count_if(col("time_sec").isNull()).alias("drills"),
        count_if("is_correct").alias("correct"),
        F.sum("time_sec").alias("seconds"),
    )
    group_cols = ["week_start", "major_category", TOPIC]
    return (
        with_topics(per_learner, dim_topic)
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            count_distinct(USER).alias("n_learners"),
            F.sum("answers").alias("n_attempt"),
            F.sum("drills").alias("n_drills"),
            try_divide(F.sum("correct"), F.sum("answers")).alias("accuracy"),
            try_divide(F.sum("seconds"), F.sum("answers")).alias("mean_time_sec"),
        )
    )


def evaluate_monthly_goals(
    facts: DataFrame,
    drills: DataFrame,
    weekly: DataFrame,
    volume_goal: int = 1000,
    score_goal: float = rules.GOAL_MARK,
) -> DataFrame:
    """Check each learner's active months against the event count and minimum weekly score goals."""

    def to_month(date_col: str) -> Column:
        return trunc(date_col, "month").alias("month_start")

    answer_events = facts.select(
        USER, to_month("date_id"), lit(True).alias("is_answer")
    )
    drill_events = drills.select(
        USER, to_month("date_id"), lit(False).alias("is_answer")
    )
    scores = weekly.select(
        USER, to_month("week_start"), col("weekly_expected_score").alias("score")
    )
    return (
        answer_events.unionByName(drill_events)
        .unionByName(scores, allowMissingColumns=True)
        .groupBy(USER, "month_start")
        .agg(
            count_if("is_answer").alias("n_answers"),
            count_if(~col("is_answer")).alias("n_drills"),
            (count("is_answer") >= volume_goal).alias("volume_goal_met"),
            count("score").alias("n_weeks"),
            F.min("score").alias("min_weekly_score"),
            null_to_false(F.min("score") >= score_goal).alias("score_goal_met"),
        )
        .filter(col("n_answers") + col("n_drills") > 0)
    )
