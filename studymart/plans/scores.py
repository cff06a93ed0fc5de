"""Current scores and performance metrics per learner."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from studymart.operators import cohorts, dimensions, planning, scores
from studymart.plans.snapshot import AS_OF, open_snapshot
from studymart.schemas import DIM_USER, EXAM_TOPICS, PAST_PAPER_ITEMS, SYLLABUS_ENTRIES


def topic_performance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute accuracy and answer-time variability per learner and topic over the last 30 days."""
    return open_snapshot(spark, data_dir).performance(as_of)


def expected_score(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each learner's expected score for an exam taken at ``as_of``."""
    return scores.expected_score(topic_performance(spark, data_dir, as_of))


def weak_topics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return topics with enough attempts, flagging on-target accuracy with unstable timing."""
    return scores.flag_weak_topics(topic_performance(spark, data_dir, as_of))


def weekly_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each learner's topic-weighted score for every week with answers."""
    return open_snapshot(spark, data_dir).weekly()


def weekly_score_by_syllabus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly scores with point-in-time syllabus weights, unaffected by later revisions."""
    snapshot = open_snapshot(spark, data_dir)
    topic_history = dimensions.build_topic_history(snapshot.read(SYLLABUS_ENTRIES))
    return scores.compute_weekly_score_by_syllabus(
        snapshot.flagged_answers(), topic_history
    )


def multi_exam_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each learner's expected score in other exams, using each exam's topic weights."""
    snapshot = open_snapshot(spark, data_dir)
    return scores.compute_multi_exam_scores(
        snapshot.flagged_answers(), snapshot.read(EXAM_TOPICS), as_of
    )


def reweighting_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each learner's score under current topic weights and past-paper weights."""
    snapshot = open_snapshot(spark, data_dir)
    weights = dimensions.compute_past_paper_weights(
        snapshot.read(PAST_PAPER_ITEMS), snapshot.topics()
    )
    return scores.compute_reweighting_impact(snapshot.performance(as_of), weights)


def study_priorities(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank each learner's below-target topics by the points gained from reaching the target."""
    return planning.rank_study_priorities(topic_performance(spark, data_dir, as_of))


def syllabus_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each learner's coverage and score bounds given topics with no recent attempts."""
    snapshot = open_snapshot(spark, data_dir)
    return planning.compute_syllabus_coverage(
        snapshot.performance(as_of), snapshot.topics()
    )


def exam_pace(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Estimate from recent pace whether each learner would finish 35 questions in 90 minutes."""
    return scores.estimate_exam_pace(topic_performance(spark, data_dir, as_of))


def question_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's frequently attempted questions, flagging unstable answer times."""
    return scores.compute_question_stability(
        open_snapshot(spark, data_dir).flagged_answers()
    )


def cohort_standing(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank learners by expected score within cohorts that share a target exam date."""
    dim_user = open_snapshot(spark, data_dir).read(DIM_USER)
    members = cohorts.get_cohort_members(
        expected_score(spark, data_dir, as_of), dim_user
    )
    return cohorts.cohort_standing(members)


def private_cohort_progress(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build per-cohort score histograms with privacy noise so they can be shared with members."""
    dim_user = open_snapshot(spark, data_dir).read(DIM_USER)
    members = cohorts.get_cohort_members(
        expected_score(spark, data_dir, as_of), dim_user
    )
    return cohorts.build_private_cohort_histograms(members, dim_user)
