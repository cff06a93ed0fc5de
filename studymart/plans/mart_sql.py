"""DuckDB SQL equivalents of the queries in ``plans.mart``."""

from studymart.plans.dashboard_sql import (
    SCORECARD_SQL,
    STABILITY_MAP_SQL,
    TOPICS_BY_CV_SQL,
)
from studymart.plans.scores_sql import (
    EXPECTED_SCORE_SQL,
    TOPIC_PERFORMANCE_SQL,
    WEAK_TOPICS_SQL,
    WEEKLY_SCORE_SQL,
)
from studymart.plans.snapshot_sql import (
    ANSWER_FACTS_SQL,
    ANSWER_DEDUP_ORDER,
    NOW,
    QUARTILES,
    answer_facts_sql,
    day,
    drill_facts_sql,
    is_outlier_sql,
)
from studymart.plans.statistics_sql import (
    ANOVA_SQL,
    CV_RANKING_SQL,
    SCORE_PROJECTION_SQL,
)
from studymart.schemas import FACT_ANSWER

# The three refresh runs as (run date, earliest event date in the lookback window).
_REFRESH_RUNS = (
    ("2026-06-20", "-infinity"),
    ("2026-06-27", "2026-06-20"),
    ("2026-07-01", "2026-06-24"),
)


def _ingested_as_of_sql(log_table: str, run_date: str) -> str:
    return f"(FROM {log_table} WHERE coalesce(ingested_at <= TIMESTAMPTZ '{run_date} 12:00:00+00', true))"


def _lookback_window_sql(
    log_table: str, time_col: str, run_date: str, start_date: str
) -> str:
    return f"(FROM {_ingested_as_of_sql(log_table, run_date)} WHERE {day(time_col)} >= DATE '{start_date}')"


_ANSWER_LOADS_SQL = " UNION ALL ".join(
    f"""SELECT '{run_date}' AS run, * FROM (
    {answer_facts_sql(_lookback_window_sql("answer_log", "answered_at", run_date, start_date), _ingested_as_of_sql("answer_log", run_date))})"""
    for run_date, start_date in _REFRESH_RUNS
)
_DRILL_LOADS_SQL = " UNION ALL ".join(
    f"""SELECT '{run_date}' AS run, * FROM (
    {drill_facts_sql(_lookback_window_sql("shakyo_log", "executed_at", run_date, start_date))})"""
    for run_date, start_date in _REFRESH_RUNS
)

REFRESHED_ANSWERS_SQL = f"""
SELECT * EXCLUDE (run) REPLACE (
    first(is_correct) OVER last_run AS is_correct, first(time_sec) OVER last_run AS time_sec,
    first(time_outlier_flag) OVER last_run AS time_outlier_flag,
    first(confidence) OVER last_run AS confidence)
FROM ({_ANSWER_LOADS_SQL})
WINDOW last_run AS (PARTITION BY answer_id ORDER BY run DESC)
QUALIFY run = min(run) OVER (PARTITION BY answer_id)"""

REFRESHED_DRILLS_SQL = f"""
SELECT * EXCLUDE (run) FROM ({_DRILL_LOADS_SQL}) QUALIFY run = min(run) OVER (PARTITION BY shakyo_id)"""

_DIFFERENCES = ", ".join(
    f"if(m.{column} IS DISTINCT FROM b.{column}, '{column}', NULL)"
    for column in FACT_ANSWER.names
)

MART_DIFFERENCES_SQL = f"""
SELECT * FROM (
    SELECT b.answer_id, if(m.answer_id IS NULL, 'missing', 'different') AS status,
           b.user_id_hash, b.date_id,
           if(status = 'missing', [], list_sort(list_distinct([{_DIFFERENCES}]))) AS changed_columns
    FROM ({ANSWER_FACTS_SQL}) b LEFT JOIN ({REFRESHED_ANSWERS_SQL}) m ON m.answer_id = b.answer_id)
WHERE status = 'missing' OR len(changed_columns) > 0"""

HOURLY_MART_SQL = f"""
WITH spans AS (
    SELECT *, greatest(ceil(epoch_us(ingested_at) / 3600e6)::BIGINT,
                       (DATE '2026-01-01' - DATE '1970-01-01') * 24) AS first_hour,
           least(({day("answered_at")} + 8 - DATE '1970-01-01') * 24 - 1,
                 epoch_us({NOW}) // 3600000000) AS last_hour
    FROM answer_log),
taken AS (FROM spans WHERE first_hour <= last_hour),
inserted AS (
    FROM taken QUALIFY row_number() OVER (
        PARTITION BY answer_id ORDER BY first_hour, {ANSWER_DEDUP_ORDER}) = 1),
updated AS (
    FROM taken QUALIFY row_number() OVER (
        PARTITION BY answer_id ORDER BY last_hour DESC, {ANSWER_DEDUP_ORDER}) = 1),
q AS (
    SELECT user_id_hash, topic_id, u.last_hour, {QUARTILES}
    FROM (SELECT DISTINCT user_id_hash, topic_id, last_hour FROM updated) u
    JOIN spans USING (user_id_hash, topic_id)
    WHERE first_hour <= u.last_hour GROUP BY ALL)
SELECT answer_id, i.user_id_hash, i.question_id, i.topic_id, i.answered_at,
       {day("i.answered_at")} AS date_id, u.is_correct, u.time_sec, u.time_outlier_flag,
       u.confidence, i.device, i.session_id
FROM inserted i
JOIN (SELECT *, {is_outlier_sql("q")} AS time_outlier_flag
      FROM updated JOIN q USING (user_id_hash, topic_id, last_hour)) u USING (answer_id)"""

LOG_DATES_SQL = f"""
SELECT log_name, date_id, count(*) AS n_rows, count(DISTINCT id) AS n_ids,
       count(DISTINCT user_id_hash) AS n_users
FROM (SELECT 'answer_log' AS log_name, {day("answered_at")} AS date_id, answer_id AS id,
             user_id_hash
      FROM answer_log
      UNION ALL SELECT 'shakyo_log', {day("executed_at")}, shakyo_id, user_id_hash FROM shakyo_log)
GROUP BY ALL"""

VIEW_SUMMARY_SQL = f"""
SELECT view_name, user_id_hash, count(*) AS n_rows, sum(n_attempt)::BIGINT AS n_attempt
FROM (SELECT 'v_topic_perf_30d' AS view_name, user_id_hash, n_attempt FROM ({TOPIC_PERFORMANCE_SQL})
      UNION ALL
      SELECT 'v_expected_score', user_id_hash, total_attempts_30d FROM ({EXPECTED_SCORE_SQL})
      UNION ALL SELECT 'v_weak_topics', user_id_hash, n_attempt FROM ({WEAK_TOPICS_SQL})
      UNION ALL SELECT 'v_weekly_score', user_id_hash, n_attempt FROM ({WEEKLY_SCORE_SQL}))
GROUP BY ALL"""

RESTORED_ANSWERS_SQL = f"""
SELECT * FROM ({ANSWER_FACTS_SQL})
JOIN (SELECT answer_id, count(*) AS n_copies, {day("max(ingested_at)")} AS backup_date
      FROM answer_log GROUP BY ALL) USING (answer_id)"""

ROTATED_PSEUDONYMS_SQL = """
SELECT table_name, coalesce(sha256('rotated-salt' || sub), old_hash) AS user_id_hash,
       if(sub IS NULL, 1, 2)::BIGINT AS salt_version, count(*) AS n_rows
FROM (SELECT 'answer_log' AS table_name, user_id_hash AS old_hash FROM answer_log
      UNION ALL SELECT 'shakyo_log', user_id_hash FROM shakyo_log
      UNION ALL SELECT 'dim_user', user_id_hash FROM dim_user
      UNION ALL SELECT 'exam_results', user_id_hash FROM exam_results)
LEFT JOIN (SELECT DISTINCT sub FROM ingest_requests WHERE aud = 'study-app' AND sub <> '')
       ON old_hash = sha256('fixture-salt' || sub)
GROUP BY ALL"""

LEARNER_SUMMARY_SQL = f"""
SELECT user_id_hash, topic_id, r.n_attempt, r.accuracy, r.cv_time, r.rank AS recent_rank,
       m.unstable_flag, e.cv AS all_time_cv, e.rank AS all_time_rank, s.expected_score, a.f_stat,
       p.predicted_score, p.at_risk
FROM ({TOPICS_BY_CV_SQL}) r
JOIN ({STABILITY_MAP_SQL}) m USING (user_id_hash, topic_id)
FULL JOIN ({CV_RANKING_SQL}) e USING (user_id_hash, topic_id)
LEFT JOIN ({SCORECARD_SQL}) s USING (user_id_hash)
LEFT JOIN ({ANOVA_SQL}) a USING (user_id_hash)
LEFT JOIN ({SCORE_PROJECTION_SQL}) p USING (user_id_hash)
WHERE user_id_hash = (
    SELECT user_id_hash FROM answer_log GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1)"""
