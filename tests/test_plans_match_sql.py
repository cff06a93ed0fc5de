"""Check that each snapshot query matches its reference SQL over the same tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from studymart.plans import (
    dashboard,
    dashboard_sql,
    dimensions,
    dimensions_sql,
    logs,
    logs_sql,
    mart,
    mart_sql,
    models,
    models_sql,
    scores,
    scores_sql,
    snapshot_sql,
    statistics,
    statistics_sql,
)
from studymart.session import storage_defaults
from tests.support import assert_same_table, run_duckdb_query, get_physical_plan

# Matches Cartesian and nested loop joins, Python operators, and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = (
    r"Cartesian|NestedLoop|Python|Sort .*\n(?:.*Stage.*\n)?.*Exchange SinglePartition"
)

SQL_BY_QUERY = {
    dimensions.deploy_warehouse: dimensions_sql.DEPLOYED_OBJECTS_SQL,
    dimensions.seed_topics: dimensions_sql.SEEDED_TOPICS_SQL,
    dimensions.seed_calendar: dimensions_sql.SEEDED_CALENDAR_SQL,
    logs.validate_answer_requests: logs_sql.ANSWER_VALIDATION_SQL,
    logs.validate_shakyo_requests: logs_sql.DRILL_VALIDATION_SQL,
    mart.backfill_fact_answer: snapshot_sql.ANSWER_FACTS_SQL,
    mart.backfill_fact_shakyo: snapshot_sql.DRILL_FACTS_SQL,
    mart.refresh_mart: mart_sql.REFRESHED_ANSWERS_SQL,
    mart.refresh_fact_shakyo: mart_sql.REFRESHED_DRILLS_SQL,
    mart.restore_hourly_mart: mart_sql.HOURLY_MART_SQL,
    mart.store_raw_logs: mart_sql.LOG_DATES_SQL,
    mart.query_views: mart_sql.VIEW_SUMMARY_SQL,
    dashboard.publish_dashboard: dashboard_sql.DASHBOARD_SUMMARY_SQL,
    scores.topic_performance: scores_sql.TOPIC_PERFORMANCE_SQL,
    scores.expected_score: scores_sql.EXPECTED_SCORE_SQL,
    scores.weak_topics: scores_sql.WEAK_TOPICS_SQL,
    scores.weekly_score: scores_sql.WEEKLY_SCORE_SQL,
    statistics.anova_report: statistics_sql.ANOVA_SQL,
    statistics.anova_correct_only: statistics_sql.ANOVA_CORRECT_ONLY_SQL,
    statistics.cv_ranking: statistics_sql.CV_RANKING_SQL,
    statistics.score_projection: statistics_sql.SCORE_PROJECTION_SQL,
    dashboard.time_histogram: dashboard_sql.TIME_HISTOGRAM_SQL,
    dashboard.log_time_histogram: dashboard_sql.LOG_TIME_HISTOGRAM_SQL,
    dashboard.scorecard: dashboard_sql.SCORECARD_SQL,
    dashboard.accuracy_vs_target: dashboard_sql.ACCURACY_VS_TARGET_SQL,
    dashboard.stability_map: dashboard_sql.STABILITY_MAP_SQL,
    dashboard.topics_by_cv: dashboard_sql.TOPICS_BY_CV_SQL,
    dashboard.unstable_topics: dashboard_sql.UNSTABLE_TOPICS_SQL,
    dashboard.top_weak_topics: dashboard_sql.TOP_WEAK_TOPICS_SQL,
    dashboard.weekly_trend: dashboard_sql.WEEKLY_TREND_SQL,
    dashboard.study_volume: dashboard_sql.STUDY_VOLUME_SQL,
    dashboard.shakyo_volume: dashboard_sql.SHAKYO_VOLUME_SQL,
    dashboard.shakyo_vs_cv: dashboard_sql.SHAKYO_VS_CV_SQL,
    dashboard.filtered_scores: dashboard_sql.FILTERED_SCORES_SQL,
    logs.scan_user_answers: logs_sql.MOST_ACTIVE_LEARNER_ANSWERS_SQL,
    logs.preview_log: logs_sql.LATEST_DELIVERIES_SQL,
    logs.time_quartiles: logs_sql.TIME_QUARTILES_SQL,
    logs.ingest_success_rate: logs_sql.INGEST_SUCCESS_RATE_SQL,
    dimensions.register_users: dimensions_sql.REGISTERED_USERS_SQL,
    mart.rotate_salt: mart_sql.ROTATED_PSEUDONYMS_SQL,
    mart.backup_and_restore: mart_sql.RESTORED_ANSWERS_SQL,
    logs.quality_checks: logs_sql.QUALITY_CHECKS_SQL,
    logs.null_rate_monitor: logs_sql.NULL_RATES_SQL,
    logs.time_distribution_shift: logs_sql.TIME_DISTRIBUTION_SHIFT_SQL,
    logs.delivery_audit: logs_sql.DELIVERY_AUDIT_SQL,
    mart.reconcile_mart: mart_sql.MART_DIFFERENCES_SQL,
    logs.guarded_outlier_flags: logs_sql.OUTLIER_FLAGS_WITH_FALLBACK_SQL,
    dimensions.weights_from_past_papers: dimensions_sql.PAST_PAPER_WEIGHTS_SQL,
    scores.reweighting_impact: scores_sql.REWEIGHTING_IMPACT_SQL,
    dimensions.topic_history: dimensions_sql.TOPIC_HISTORY_SQL,
    scores.weekly_score_by_syllabus: scores_sql.WEEKLY_SCORE_BY_SYLLABUS_SQL,
    scores.multi_exam_scores: scores_sql.MULTI_EXAM_SCORES_SQL,
    dashboard.category_week_rollup: dashboard_sql.CATEGORY_WEEK_ROLLUP_SQL,
    scores.question_stability: scores_sql.QUESTION_STABILITY_SQL,
    logs.session_timer_audit: logs_sql.SESSION_TIMER_AUDIT_SQL,
    scores.exam_pace: scores_sql.EXAM_PACE_SQL,
    dashboard.monthly_goals: dashboard_sql.MONTHLY_GOALS_SQL,
    statistics.kruskal_wallis_test: statistics_sql.KRUSKAL_WALLIS_SQL,
    statistics.log_time_anova: statistics_sql.LOG_TIME_ANOVA_SQL,
    models.confidence_calibration: models_sql.CONFIDENCE_CALIBRATION_SQL,
    statistics.log_curve_projection: statistics_sql.LOG_CURVE_PROJECTION_SQL,
    statistics.pass_probability: statistics_sql.PASS_PROBABILITY_SQL,
    statistics.projection_backtest: statistics_sql.PROJECTION_BACKTEST_SQL,
    statistics.cv_retention_study: statistics_sql.CV_RETENTION_SQL,
    statistics.spacing_effect: statistics_sql.SPACING_EFFECT_SQL,
    scores.cohort_standing: scores_sql.COHORT_STANDING_SQL,
    statistics.review_schedule: statistics_sql.REVIEW_SCHEDULE_SQL,
    scores.study_priorities: scores_sql.STUDY_PRIORITIES_SQL,
    scores.syllabus_coverage: scores_sql.SYLLABUS_COVERAGE_SQL,
    statistics.required_progress: statistics_sql.REQUIRED_PROGRESS_SQL,
    statistics.topic_time_contrasts: statistics_sql.TOPIC_TIME_CONTRASTS_SQL,
    statistics.time_normality: statistics_sql.TIME_NORMALITY_SQL,
    mart.learner_report: mart_sql.LEARNER_SUMMARY_SQL,
    dimensions.load_user_profiles: dimensions_sql.PROFILED_USERS_SQL,
}


@pytest.fixture(scope="module")
def running(request, spark):
    """Run the selected queries concurrently, since each leaves most cores idle on small data."""
    items = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in items]
    selected = [
        (case["plan"], request.getfixturevalue(case["snapshot_dir"])) for case in cases
    ]

    def run_query(query, data_dir):
        df = query(spark, data_dir)
        return df.toArrow(), get_physical_plan(df)

    with storage_defaults(spark), ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("plan", SQL_BY_QUERY, ids=lambda plan: plan.__name__)
def test_query_matches_reference_sql(running, snapshot_dir, plan):
    actual, physical_plan = running[plan, snapshot_dir].result()
    assert_same_table(actual, run_duckdb_query(snapshot_dir, SQL_BY_QUERY[plan]))
    assert not re.findall(UNSCALABLE_PLAN_PATTERN, physical_plan)
