"""DuckDB SQL equivalents of the queries in ``plans.dimensions``."""

from studymart.plans.snapshot_sql import EXAM_DAY

_EDITIONS_SQL = """
SELECT id AS topic_id, effective_from, major AS major_category, minor AS minor_category,
       weight, target_pass_rate
FROM syllabus_entries
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY id, effective_from)"""

_LATEST_EDITION_SQL = f"""
SELECT * EXCLUDE (effective_from) FROM ({_EDITIONS_SQL})
WHERE effective_from = (SELECT max(effective_from) FROM syllabus_entries)"""

DEPLOYED_OBJECTS_SQL = f"""
SELECT layer, unnest(names) AS object_name, object_kind, row_count::BIGINT AS row_count
FROM (VALUES
    ('raw', ['answer_log', 'shakyo_log'], 'table', 0),
    ('mart', ['dim_user', 'fact_answer', 'fact_shakyo'], 'table', 0),
    ('mart', ['dim_date'], 'table', 730),
    ('mart', ['dim_topic'], 'table', (SELECT count(*) FROM ({_LATEST_EDITION_SQL}))),
    ('mart', ['v_topic_perf_30d', 'v_expected_score', 'v_weak_topics', 'v_weekly_score'], 'view', 0)
) objects(layer, names, object_kind, row_count)"""

SEEDED_TOPICS_SQL = f"""
WITH newest AS ({_LATEST_EDITION_SQL})
SELECT * FROM newest UNION ALL BY NAME SELECT * FROM dim_topic ANTI JOIN newest USING (topic_id)"""

SEEDED_CALENDAR_SQL = f"""
WITH latest AS (SELECT max(target_exam_date) AS exam FROM dim_user),
days AS (
    SELECT exam, unnest(generate_series(
        DATE '2025-01-01', greatest(DATE '2026-12-31', exam), INTERVAL 1 DAY))::DATE AS date_id
    FROM latest)
SELECT date_id, weekofyear(date_id) AS iso_week, dayofweek(date_id) + 1 AS day_of_week,
       isodow(date_id) > 5 AS is_weekend,
       if(date_id <= DATE '2026-12-31', {EXAM_DAY}, exam) - date_id AS days_until_exam
FROM days"""

REGISTERED_USERS_SQL = """
SELECT * FROM dim_user
UNION ALL BY NAME
SELECT user_id_hash, min(arrived) AS created_at
FROM (SELECT user_id_hash, coalesce(ingested_at, answered_at) AS arrived FROM answer_log
      UNION ALL SELECT user_id_hash, coalesce(ingested_at, executed_at) FROM shakyo_log)
ANTI JOIN dim_user USING (user_id_hash)
GROUP BY ALL"""

PROFILED_USERS_SQL = """
SELECT user_id_hash, display_name, target_exam_date, coalesce(arrived, created_at) AS created_at
FROM (SELECT user_id_hash, min(arrived) AS arrived
      FROM (SELECT user_id_hash, coalesce(ingested_at, answered_at) AS arrived FROM answer_log
            UNION ALL SELECT user_id_hash, coalesce(ingested_at, executed_at) FROM shakyo_log)
      GROUP BY ALL)
FULL JOIN dim_user USING (user_id_hash)"""

PAST_PAPER_WEIGHTS_SQL = """
SELECT topic_id, count(marks) AS n_items, coalesce(sum(marks), 0)::BIGINT AS total_marks,
       weight AS old_weight,
       coalesce(total_marks / sum(sum(marks)) OVER (), weight) AS new_weight
FROM dim_topic LEFT JOIN (FROM past_paper_items WHERE marks > 0) USING (topic_id)
GROUP BY topic_id, weight"""

TOPIC_HISTORY_SQL = f"""
WITH editions AS (
    SELECT effective_from, row_number() OVER in_order AS number,
           lead(effective_from) OVER in_order AS next_from
    FROM (SELECT DISTINCT effective_from FROM syllabus_entries)
    WINDOW in_order AS (ORDER BY effective_from)),
runs AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY topic_id, major_category, minor_category, weight, target_pass_rate
        ORDER BY number) AS run
    FROM ({_EDITIONS_SQL}) JOIN editions USING (effective_from))
SELECT topic_id, min(effective_from) AS effective_from,
       last(next_from ORDER BY number) AS effective_to,
       major_category, minor_category, weight, target_pass_rate
FROM runs
GROUP BY topic_id, run, major_category, minor_category, weight, target_pass_rate"""
