"""Entry points for building individual dashboard charts or publishing them all together."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from studymart.jobs import publish
from studymart.operators import dashboard, histograms
from studymart.operators.facts import filter_clean_answers
from studymart.plans.scores import (
    expected_score,
    topic_performance,
    weak_topics,
    weekly_score,
)
from studymart.plans.snapshot import AS_OF, open_snapshot


def scorecard(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return each learner's summary metrics: score, coverage, attempts and days until the exam."""
    calendar = open_snapshot(spark, data_dir).calendar()
    return dashboard.scorecard(expected_score(spark, data_dir, as_of), calendar, as_of)


def accuracy_vs_target(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each learner's recent accuracy per topic with the target pass rate."""
    return dashboard.accuracy_vs_target(topic_performance(spark, data_dir, as_of))


def stability_map(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return scatter plot data for accuracy against answer-time variation."""
    return dashboard.stability_map(topic_performance(spark, data_dir, as_of))


def topics_by_cv(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each learner's topic summary, ranked by descending answer-time CV."""
    return dashboard.topics_by_cv(topic_performance(spark, data_dir, as_of))


def unstable_topics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return topics that meet the target but have unstable times, ranked by descending CV."""
    return dashboard.unstable_topics(weak_topics(spark, data_dir, as_of))


def top_weak_topics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each learner's ten topics with the highest answer-time CV."""
    return dashboard.top_weak_topics(weak_topics(spark, data_dir, as_of))


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekly scores with the pass and goal thresholds."""
    return dashboard.weekly_trend(weekly_score(spark, data_dir))


def study_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's daily answer count and running total."""
    return dashboard.study_volume(
        open_snapshot(spark, data_dir).answers(through="answered_at")
    )


def shakyo_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's daily drill count, total repetitions and total duration."""
    return dashboard.shakyo_volume(open_snapshot(spark, data_dir).drills())


def shakyo_vs_cv(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return drill volume and answer-time CV per learner and topic."""
    snapshot = open_snapshot(spark, data_dir)
    return dashboard.shakyo_vs_cv(snapshot.drills(), snapshot.performance(as_of), as_of)


def filtered_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute summary scores for every combination of the period and category filters."""
    snapshot = open_snapshot(spark, data_dir)
    return dashboard.compute_filtered_scores(
        snapshot.flagged_answers(), snapshot.topics(), as_of
    )


def category_week_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly activity and accuracy across learners by topic, by category and overall."""
    snapshot = open_snapshot(spark, data_dir)
    return dashboard.build_category_week_rollup(
        snapshot.flagged_answers(), snapshot.drills(), snapshot.topics()
    )


def monthly_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each learner's monthly goals of 1,000 events and a minimum weekly score of 70."""
    snapshot = open_snapshot(spark, data_dir)
    return dashboard.evaluate_monthly_goals(
        snapshot.answers(), snapshot.drills(), snapshot.weekly()
    )


def time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each learner's clean answer times in 30 equal-width bins."""
    facts = open_snapshot(spark, data_dir).flagged_answers()
    return histograms.time_histogram(filter_clean_answers(facts))


def log_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each learner's log answer times in 30 equal-width bins to check for log-normality."""
    facts = open_snapshot(spark, data_dir).flagged_answers()
    return histograms.log_time_histogram(filter_clean_answers(facts))


def publish_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write all ten chart tables and return a per-learner summary of their contents."""
    snapshot = open_snapshot(spark, data_dir)
    output_path = snapshot.new_warehouse().location
    charts = publish.publish_dashboard(
        snapshot.flagged_answers(),
        snapshot.drills(),
        snapshot.topics(),
        snapshot.calendar(),
        as_of,
        output_path,
    )
    return publish.summarise_dashboard(charts)
