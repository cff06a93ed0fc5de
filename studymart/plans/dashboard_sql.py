"""DuckDB reference queries for ``plans.dashboard``."""

from studymart.plans.scores_sql import (
    EXPECTED_SCORE_SQL,
    SUMMARY_SCORE_AGGREGATES,
    TOPIC_PERFORMANCE_SQL,
    IS_UNSTABLE,
    WEAK_TOPICS_SQL,
    WEEKLY_SCORE_SQL,
)
from studymart.plans.snapshot_sql import (
    ANSWER_FACTS_SQL,
    CLEAN_ANSWERS_SQL,
    DRILL_FACTS_SQL,
    EXAM_DAY,
    NOW,
    RECENT_FROM,
    day,
    week_start_sql,
    topic_rank_sql,
)

SCORECARD_SQL = f"""
SELECT *, expected_score >= 60 AS reaches_pass, {EXAM_DAY} - {day(NOW)} AS days_until_exam
FROM ({EXPECTED_SCORE_SQL})"""

ACCURACY_VS_TARGET_SQL = f"""
SELECT user_id_hash, topic_id, minor_category, n_attempt, accuracy, target_pass_rate,
       accuracy >= target_pass_rate AS meets_target
FROM ({TOPIC_PERFORMANCE_SQL})"""

STABILITY_MAP_SQL = f"""
SELECT user_id_hash, topic_id, n_attempt, accuracy, cv_time, accuracy >= 0.7 AS high_accuracy,
       {IS_UNSTABLE} AS high_cv, high_cv AND accuracy >= target_pass_rate AS unstable_flag
FROM ({TOPIC_PERFORMANCE_SQL})"""

TOPICS_BY_CV_SQL = f"""
SELECT *, {topic_rank_sql("round(cv_time, 9)")} AS rank FROM ({TOPIC_PERFORMANCE_SQL})"""

UNSTABLE_TOPICS_SQL = f"""
SELECT user_id_hash, topic_id, major_category, minor_category, accuracy, cv_time,
       {topic_rank_sql("cv_time")} AS rank
FROM ({WEAK_TOPICS_SQL}) WHERE unstable_flag"""

TOP_WEAK_TOPICS_SQL = f"""
SELECT *, {topic_rank_sql("cv_time")} AS rank FROM ({WEAK_TOPICS_SQL}) QUALIFY rank <= 10"""

WEEKLY_TREND_SQL = f"""
SELECT *, weekly_expected_score >= 60 AS reaches_pass, weekly_expected_score >= 70 AS reaches_goal
FROM ({WEEKLY_SCORE_SQL})"""

STUDY_VOLUME_SQL = f"""
SELECT user_id_hash, date_id, count(*) AS n_attempt,
       (sum(count(*)) OVER (PARTITION BY user_id_hash ORDER BY date_id))::BIGINT
           AS cumulative_attempts
FROM ({ANSWER_FACTS_SQL}) GROUP BY user_id_hash, date_id"""

SHAKYO_VOLUME_SQL = f"""
SELECT user_id_hash, date_id, count(*) AS n_drills,
       sum(repetition_count)::BIGINT AS total_repetitions,
       sum(duration_sec)::BIGINT AS total_duration_sec
FROM ({DRILL_FACTS_SQL}) GROUP BY ALL"""

SHAKYO_VS_CV_SQL = f"""
SELECT user_id_hash, topic_id, n_attempt, cv_time, count(shakyo_id) AS n_drills,
       coalesce(sum(repetition_count), 0)::BIGINT AS total_repetitions
FROM ({TOPIC_PERFORMANCE_SQL})
LEFT JOIN (FROM ({DRILL_FACTS_SQL}) WHERE executed_at >= {RECENT_FROM})
     USING (user_id_hash, topic_id)
GROUP BY ALL"""

FILTERED_SCORES_SQL = f"""
WITH answers AS (SELECT * FROM ({CLEAN_ANSWERS_SQL}) JOIN dim_topic USING (topic_id)),
kept AS (
    SELECT 'all' AS period, * FROM answers
    UNION ALL SELECT '30d', * FROM answers WHERE answered_at >= {RECENT_FROM}
    UNION ALL SELECT '7d', * FROM answers WHERE answered_at >= {NOW} - INTERVAL 168 HOURS)
SELECT user_id_hash, period, major_category, {SUMMARY_SCORE_AGGREGATES}, sum(n)::BIGINT AS n_attempt
FROM (SELECT user_id_hash, period, topic_id, major_category, weight, target_pass_rate,
             count(*) AS n, count(*) FILTER (is_correct) / count(*) AS accuracy
      FROM kept GROUP BY ALL)
GROUP BY user_id_hash, period, ROLLUP (major_category)"""

CATEGORY_WEEK_ROLLUP_SQL = f"""
SELECT {week_start_sql("date_id")} AS week_start, major_category, topic_id,
       count(DISTINCT user_id_hash) AS n_learners, count(answer_id) AS n_attempt,
       count(shakyo_id) AS n_drills, avg(is_correct::INT) AS accuracy,
       avg(time_sec) AS mean_time_sec
FROM (({CLEAN_ANSWERS_SQL}) UNION ALL BY NAME ({DRILL_FACTS_SQL})) JOIN dim_topic USING (topic_id)
GROUP BY week_start, ROLLUP (major_category, topic_id)"""

MONTHLY_GOALS_SQL = f"""
WITH events AS (
    SELECT user_id_hash, date_trunc('month', date_id)::DATE AS month_start,
           count(answer_id) AS n_answers, count(shakyo_id) AS n_drills,
           count(*) >= 1000 AS volume_goal_met
    FROM (({ANSWER_FACTS_SQL}) UNION ALL BY NAME ({DRILL_FACTS_SQL})) GROUP BY ALL),
weeks AS (
    SELECT user_id_hash, date_trunc('month', week_start)::DATE AS month_start,
           count(weekly_expected_score) AS n, min(weekly_expected_score) AS min_weekly_score
    FROM ({WEEKLY_SCORE_SQL}) GROUP BY ALL)
SELECT events.*, coalesce(n, 0) AS n_weeks, min_weekly_score,
       coalesce(min_weekly_score >= 70, false) AS score_goal_met
FROM events LEFT JOIN weeks USING (user_id_hash, month_start)"""


def _histogram_sql(value_expr: str, condition: str) -> str:
    return f"""
    WITH sample AS (
        SELECT user_id_hash, {value_expr} AS v FROM ({CLEAN_ANSWERS_SQL}) WHERE {condition}),
    ranges AS (
        SELECT user_id_hash, if(min(v) = max(v), 0.5, 0) AS pad,
               min(v) - pad AS low, max(v) + pad AS high, unnest(range(1, 31)) AS bin
        FROM sample GROUP BY user_id_hash),
    bins AS (
        SELECT user_id_hash, bin, low + (high - low) * (bin - 1) / 30 AS bin_start,
               low + (high - low) * bin / 30 AS bin_end
        FROM ranges)
    SELECT bins.*,
           count(*) FILTER (v >= bin_start - 1e-9 AND (v < bin_end - 1e-9 OR bin = 30)) AS n
    FROM bins JOIN sample USING (user_id_hash) GROUP BY ALL"""


TIME_HISTOGRAM_SQL = _histogram_sql("time_sec::DOUBLE", "true")
LOG_TIME_HISTOGRAM_SQL = _histogram_sql("ln(time_sec)", "time_sec > 0")

DASHBOARD_SUMMARY_SQL = f"""
WITH performance AS ({TOPIC_PERFORMANCE_SQL}), unstable AS ({UNSTABLE_TOPICS_SQL}),
weeks AS ({WEEKLY_SCORE_SQL}),
learners AS (
    SELECT user_id_hash, count(answer_id) AS n_answers, count(shakyo_id) AS n_drills
    FROM (({ANSWER_FACTS_SQL}) UNION ALL BY NAME ({DRILL_FACTS_SQL})) GROUP BY ALL)
SELECT l.user_id_hash, expected_score,
       (SELECT count(*) FROM performance t WHERE t.user_id_hash = l.user_id_hash) AS n_topics,
       (SELECT count(*) FROM unstable t WHERE t.user_id_hash = l.user_id_hash) AS n_unstable,
       (SELECT count(*) FROM weeks t WHERE t.user_id_hash = l.user_id_hash) AS n_weeks,
       topic_id AS weakest_topic_id, n_answers, n_drills
FROM learners l
LEFT JOIN ({EXPECTED_SCORE_SQL}) USING (user_id_hash)
LEFT JOIN (FROM ({TOP_WEAK_TOPICS_SQL}) WHERE rank = 1) USING (user_id_hash)"""
