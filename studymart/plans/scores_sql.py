"""DuckDB SQL equivalents of the queries in ``plans.scores``."""

from studymart.plans.dimensions_sql import PAST_PAPER_WEIGHTS_SQL, TOPIC_HISTORY_SQL
from studymart.plans.snapshot_sql import (
    CLEAN_ANSWERS_SQL,
    RECENT_FROM,
    week_start_sql,
    percent,
    topic_rank_sql,
    round_half_up_sql,
)

IS_UNSTABLE = "coalesce(round(cv_time, 12) > 0.5, false)"
SUMMARY_SCORE_AGGREGATES = f"""{percent("accuracy")} AS expected_score,
    {percent("accuracy >= target_pass_rate")} AS topic_pass_coverage_pct"""


def topic_performance_sql(clean_answers_sql: str) -> str:
    """Build a query that aggregates recent clean answers into metrics per learner and topic."""
    return f"""
    SELECT user_id_hash, topic_id, major_category, minor_category, weight, target_pass_rate,
           count(*) AS n_attempt, count(*) FILTER (is_correct) AS n_correct,
           count(*) FILTER (is_correct) / count(*) AS accuracy,
           avg(time_sec) AS mean_time_sec, stddev_samp(time_sec) AS sd_time_sec,
           stddev_samp(time_sec) / nullif(avg(time_sec), 0) AS cv_time
    FROM ({clean_answers_sql}) JOIN dim_topic USING (topic_id)
    WHERE answered_at >= {RECENT_FROM}
    GROUP BY ALL"""


def expected_score(performance_sql: str) -> str:
    """Build a query that aggregates per-topic metrics into summary scores per learner."""
    return f"""
    SELECT user_id_hash, {SUMMARY_SCORE_AGGREGATES}, sum(n_attempt)::BIGINT AS total_attempts_30d
    FROM ({performance_sql}) GROUP BY ALL"""


TOPIC_PERFORMANCE_SQL = topic_performance_sql(CLEAN_ANSWERS_SQL)
EXPECTED_SCORE_SQL = expected_score(TOPIC_PERFORMANCE_SQL)

WEAK_TOPICS_SQL = f"""
SELECT user_id_hash, topic_id, major_category, minor_category, n_attempt,
       {round_half_up_sql("accuracy", 3)} AS accuracy, {round_half_up_sql("mean_time_sec", 1)} AS mean_time_sec,
       {round_half_up_sql("sd_time_sec", 1)} AS sd_time_sec, {round_half_up_sql("cv_time", 3)} AS cv_time,
       unstable_flag
FROM (SELECT *, accuracy >= target_pass_rate AND {IS_UNSTABLE} AS unstable_flag
      FROM ({TOPIC_PERFORMANCE_SQL}))
WHERE n_attempt >= 5"""

_WEEKLY_COLUMNS = f"""user_id_hash, {week_start_sql("date_id")} AS week_start,
    {percent("is_correct")} AS weekly_expected_score, count(*) AS n_attempt"""

WEEKLY_SCORE_SQL = f"""
SELECT {_WEEKLY_COLUMNS} FROM ({CLEAN_ANSWERS_SQL}) JOIN dim_topic USING (topic_id) GROUP BY ALL"""

WEEKLY_SCORE_BY_SYLLABUS_SQL = f"""
SELECT {_WEEKLY_COLUMNS}
FROM ({CLEAN_ANSWERS_SQL}) JOIN ({TOPIC_HISTORY_SQL}) USING (topic_id)
WHERE date_id >= effective_from AND coalesce(date_id < effective_to, true)
GROUP BY ALL"""

MULTI_EXAM_SCORES_SQL = f"""
SELECT user_id_hash, exam_name, count(*) AS n_topics, sum(n)::BIGINT AS n_attempt,
       {percent("accuracy")} AS expected_score
FROM (SELECT user_id_hash, topic_id, count(*) AS n, avg(is_correct::INT) AS accuracy
      FROM ({CLEAN_ANSWERS_SQL}) WHERE answered_at >= {RECENT_FROM} GROUP BY ALL)
JOIN exam_topics USING (topic_id)
GROUP BY ALL"""

REWEIGHTING_IMPACT_SQL = f"""
SELECT *, ['down', 'same', 'up'][2 + (new_score >= 60)::INT - (old_score >= 60)::INT] AS movement
FROM (SELECT user_id_hash, {percent("accuracy")} AS old_score,
             {percent("accuracy", "new_weight")} AS new_score
      FROM ({TOPIC_PERFORMANCE_SQL}) JOIN ({PAST_PAPER_WEIGHTS_SQL}) USING (topic_id)
      GROUP BY ALL)"""

STUDY_PRIORITIES_SQL = f"""
SELECT user_id_hash, topic_id, n_attempt, accuracy, target_pass_rate,
       {round_half_up_sql("100 * (target_pass_rate - accuracy) * weight / tried", 2)} AS points_to_gain,
       {topic_rank_sql("points_to_gain")} AS rank
FROM (SELECT *, nullif(sum(weight) OVER (PARTITION BY user_id_hash), 0) AS tried
      FROM ({TOPIC_PERFORMANCE_SQL}))
WHERE accuracy < target_pass_rate"""

SYLLABUS_COVERAGE_SQL = f"""
WITH tried AS (SELECT user_id_hash, topic_id, accuracy FROM ({TOPIC_PERFORMANCE_SQL}))
SELECT user_id_hash, count(*) FILTER (accuracy IS NULL) AS n_untried,
       first(topic_id ORDER BY weight DESC, topic_id) FILTER (accuracy IS NULL) AS next_topic_id,
       {percent("accuracy IS NOT NULL")} AS covered_pct,
       {percent("coalesce(accuracy, 0)")} AS lowest_score,
       {percent("coalesce(accuracy, 1)")} AS highest_score
FROM (SELECT user_id_hash, unnest((SELECT list(topic_id) FROM dim_topic)) AS topic_id
      FROM (SELECT DISTINCT user_id_hash FROM tried))
JOIN dim_topic USING (topic_id) LEFT JOIN tried USING (user_id_hash, topic_id)
GROUP BY user_id_hash"""

EXAM_PACE_SQL = f"""
SELECT user_id_hash, count(*) AS n_topics,
       sum(mean_time_sec * weight) / nullif(sum(weight), 0) AS sec_per_question,
       35 * sec_per_question / 60 AS projected_minutes,
       round(projected_minutes, 6) <= 90 AS finishes_in_time
FROM ({TOPIC_PERFORMANCE_SQL}) GROUP BY user_id_hash"""

QUESTION_STABILITY_SQL = f"""
SELECT user_id_hash, question_id, count(*) AS n_attempt, avg(is_correct::INT) AS accuracy,
       avg(time_sec) AS mean_time_sec,
       stddev_samp(time_sec) / nullif(avg(time_sec), 0) AS cv_time, {IS_UNSTABLE} AS unsteady
FROM ({CLEAN_ANSWERS_SQL})
GROUP BY user_id_hash, question_id HAVING count(*) >= 5"""

COHORT_STANDING_SQL = f"""
SELECT user_id_hash, target_exam_date, expected_score, count(*) OVER cohort AS cohort_size,
       rank() OVER (cohort ORDER BY expected_score DESC) AS rank,
       (rank() OVER (cohort ORDER BY expected_score) - 1) / count(*) OVER cohort AS share_below,
       median(expected_score) OVER cohort AS cohort_median
FROM ({EXPECTED_SCORE_SQL}) JOIN dim_user USING (user_id_hash)
WHERE target_exam_date IS NOT NULL AND expected_score IS NOT NULL
WINDOW cohort AS (PARTITION BY target_exam_date)"""
