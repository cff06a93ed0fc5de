"""Validation, profiling and monitoring of ingest requests and raw logs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studymart.jobs.deploy import get_calendar_range
from studymart.jobs.ingest import dry_run_validation
from studymart.jobs.quality import QUALITY_REPORT, check_quality
from studymart.operators import facts, intake, monitoring, quantiles
from studymart.operators.merge import union_all
from studymart.operators.skew import ensure_min_parallelism
from studymart.plans.snapshot import AUDIENCE, EXAM_DATE, Snapshot, open_snapshot
from studymart.schemas import (
    ANSWER_LOG,
    ANSWERS,
    DIM_USER,
    DRILLS,
    EVENT_KINDS,
    FACT_ANSWER,
    FACT_SHAKYO,
    SHAKYO_LOG,
    EventKind,
)


def _get_validation_results(
    snapshot: Snapshot, kind: EventKind, inbox: str | None, audience: str
) -> DataFrame:
    return dry_run_validation(
        snapshot.requests(inbox), snapshot.new_warehouse(), audience, only=kind
    )


def validate_answer_requests(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None = None,
    audience: str = AUDIENCE,
) -> DataFrame:
    """Validate each non-drill request, reporting acceptance or the first failed check."""
    return _get_validation_results(
        open_snapshot(spark, data_dir), ANSWERS, inbox, audience
    )


def validate_shakyo_requests(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None = None,
    audience: str = AUDIENCE,
) -> DataFrame:
    """Validate each drill request, reporting acceptance or the first failed check."""
    return _get_validation_results(
        open_snapshot(spark, data_dir), DRILLS, inbox, audience
    )


def ingest_success_rate(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None = None,
    audience: str = AUDIENCE,
) -> DataFrame:
    """Compute daily and monthly ingest success rates with the most common rejection reason."""
    requests = ensure_min_parallelism(open_snapshot(spark, data_dir).requests(inbox))
    return monitoring.ingest_success_rate(intake.validate_requests(requests, audience))


def preview_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recently ingested answer log rows as an ingestion smoke test."""
    return facts.preview_log(open_snapshot(spark, data_dir).read(ANSWER_LOG))


def scan_user_answers(
    spark: SparkSession, data_dir: str, user: str | None = None
) -> DataFrame:
    """Return all clean answers for one learner, defaulting to the most active learner."""
    snapshot = open_snapshot(spark, data_dir)
    user = user or facts.find_most_active_learner(snapshot.read(ANSWER_LOG))
    return facts.scan_user_answers(snapshot.learner_answers(user))


def time_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact answer-time quartiles and outlier fences per learner and topic."""
    answer_log = open_snapshot(spark, data_dir).read(ANSWER_LOG)
    return quantiles.with_fences(quantiles.time_quartiles(answer_log))


def approx_time_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate answer-time quartiles per learner and topic."""
    return quantiles.time_quartiles(
        open_snapshot(spark, data_dir).read(ANSWER_LOG), exact=False
    )


def approx_topic_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate weekly and all-time learner counts and time quantiles per topic."""
    return quantiles.compute_topic_baselines(
        open_snapshot(spark, data_dir).read(ANSWER_LOG)
    )


def guarded_outlier_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers, falling back to topic-level fences when a learner has too few answers."""
    answer_log = open_snapshot(spark, data_dir).read(ANSWER_LOG.through("time_sec"))
    return facts.flag_outliers_with_fallback(answer_log)


def quality_checks(
    spark: SparkSession, data_dir: str, exam_date: date = EXAM_DATE
) -> DataFrame:
    """Run key, null, value and dimension checks on logs and facts; return the stored report."""
    snapshot = open_snapshot(spark, data_dir)
    tables = {
        ANSWER_LOG: snapshot.read(ANSWER_LOG),
        SHAKYO_LOG: snapshot.read(SHAKYO_LOG),
        FACT_ANSWER: snapshot.flagged_answers(through="session_id"),
        FACT_SHAKYO: snapshot.drills(),
    }
    warehouse = snapshot.new_warehouse()
    check_quality(
        tables,
        snapshot.topics(),
        snapshot.read(DIM_USER),
        get_calendar_range(exam_date),
        warehouse,
    )
    return warehouse.read(QUALITY_REPORT)


def null_rate_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily null rates for optional columns and flag deviations from the prior week."""
    snapshot = open_snapshot(spark, data_dir)
    return union_all(
        monitoring.monitor_null_rates(snapshot.read(kind.log), kind)
        for kind in EVENT_KINDS
    )


def time_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect week-over-week shifts in each topic's answer-time distribution."""
    return monitoring.detect_time_distribution_shift(
        open_snapshot(spark, data_dir).answers()
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, conflicting, late-arriving and future-dated deliveries per log and day."""
    snapshot = open_snapshot(spark, data_dir)
    return union_all(
        monitoring.audit_deliveries(snapshot.read(kind.log), kind)
        for kind in EVENT_KINDS
    )


def session_timer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise study sessions, counting answers whose reported time exceeds the elapsed time."""
    answers = open_snapshot(spark, data_dir).answers(through="session_id")
    return monitoring.audit_session_timers(answers)
