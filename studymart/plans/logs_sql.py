"""DuckDB SQL equivalents of the queries in ``plans.logs``."""

from studymart.plans.snapshot_sql import (
    ANSWER_FACTS_SQL,
    CLEAN_ANSWERS_SQL,
    DRILL_FACTS_SQL,
    QUARTILES,
    day,
    week_start_sql,
    is_outlier_sql,
)


def _missing_keys_sql(*keys: str) -> str:
    return " ".join(
        f"WHEN json_type(doc, '$.{key}') IS NULL THEN 'missing:{key}'" for key in keys
    )


def _invalid_value_sql(
    key: str, expected_type: str, constraint: str = "true", optional: bool = False
) -> str:
    """Build a CASE branch rejecting a value with the wrong JSON type or failing ``constraint``."""
    actual_type = (
        f"replace(coalesce(json_type(doc, '$.{key}'), 'NULL'), 'UBIGINT', 'BIGINT')"
    )
    is_valid = f"{actual_type} = '{expected_type}' AND " + constraint.replace(
        "$value", f"(doc ->> '$.{key}')"
    )
    is_allowed_null = f"{actual_type} = 'NULL'" if optional else "false"
    return f"WHEN NOT coalesce({is_allowed_null} OR {is_valid}, false) THEN 'invalid:{key}'"


_INTEGER_VALUE = "TRY_CAST($value AS BIGINT)"
_IS_EMPTY_OR_TIMESTAMP = r"""($value = '' OR TRY_CAST($value AS TIMESTAMPTZ) IS NOT NULL
    AND regexp_full_match(
        $value, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'))"""

# All requests with their parsed body (``doc``) and rejection ``reason`` (NULL if accepted).
VALIDATED_REQUESTS_SQL = f"""
SELECT *, CASE
    WHEN aud IS DISTINCT FROM 'study-app' THEN 'aud_mismatch'
    WHEN coalesce(sub, '') = '' THEN 'no_sub'
    WHEN kind = 'answer' THEN CASE
        {_missing_keys_sql("question_id", "topic_id", "is_correct", "time_sec")}
        {_invalid_value_sql("time_sec", "BIGINT", f"{_INTEGER_VALUE} BETWEEN 0 AND 7200")}
        {_invalid_value_sql("is_correct", "BOOLEAN")}
        {_invalid_value_sql("confidence", "BIGINT", f"{_INTEGER_VALUE} BETWEEN 1 AND 5", optional=True)}
        {_invalid_value_sql("topic_id", "VARCHAR", "regexp_full_match($value, 'T[0-9][0-9]')")}
        {_invalid_value_sql("question_id", "VARCHAR")}
        {_invalid_value_sql("answer_id", "VARCHAR", optional=True)}
        {_invalid_value_sql("device", "VARCHAR", optional=True)}
        {_invalid_value_sql("session_id", "VARCHAR", optional=True)}
        {_invalid_value_sql("answered_at", "VARCHAR", _IS_EMPTY_OR_TIMESTAMP, optional=True)} END
    WHEN kind = 'shakyo' THEN CASE
        {_missing_keys_sql("topic_id", "target_type", "target_ref", "repetition_count")}
        {_invalid_value_sql("target_type", "VARCHAR", "$value IN ('formula', 'code', 'proof')")}
        {_invalid_value_sql("repetition_count", "BIGINT", f"{_INTEGER_VALUE} > 0")}
        {_invalid_value_sql("topic_id", "VARCHAR")}
        {_invalid_value_sql("target_ref", "VARCHAR")}
        {_invalid_value_sql("shakyo_id", "VARCHAR", optional=True)}
        {_invalid_value_sql("duration_sec", "BIGINT", f"{_INTEGER_VALUE} IS NOT NULL", optional=True)}
        {_invalid_value_sql("executed_at", "VARCHAR", _IS_EMPTY_OR_TIMESTAMP, optional=True)} END
    ELSE 'unknown_kind' END AS reason
FROM (SELECT *, CASE WHEN json_valid(body) THEN body ELSE '{{}}' END AS doc FROM ingest_requests)"""

_VALIDATION_RESULTS_SQL = f"SELECT request_id, reason IS NULL AS accepted, reason FROM ({VALIDATED_REQUESTS_SQL})"
ANSWER_VALIDATION_SQL = f"{_VALIDATION_RESULTS_SQL} WHERE kind <> 'shakyo'"
DRILL_VALIDATION_SQL = f"{_VALIDATION_RESULTS_SQL} WHERE kind = 'shakyo'"

INGEST_SUCCESS_RATE_SQL = f"""
WITH reasons AS (
    SELECT grain, date_trunc(grain, {day("received_at")})::DATE AS period_start, reason,
           count(*) AS n
    FROM (SELECT *, unnest(['day', 'month']) AS grain FROM ({VALIDATED_REQUESTS_SQL}))
    GROUP BY ALL)
SELECT grain, period_start, sum(n)::BIGINT AS n_requests,
       sum(if(reason IS NULL, n, 0))::BIGINT AS n_accepted,
       n_accepted / n_requests AS success_rate,
       1000 * n_accepted >= if(grain = 'day', 990, 995) * n_requests AS meets_target,
       first(reason ORDER BY n DESC, reason) FILTER (reason IS NOT NULL) AS top_reason
FROM reasons GROUP BY grain, period_start"""

LATEST_DELIVERIES_SQL = """
SELECT row_number() OVER (
    ORDER BY ingested_at DESC NULLS LAST, answer_id, user_id_hash, question_id, topic_id,
             answered_at, is_correct, time_sec, confidence NULLS FIRST, device NULLS FIRST,
             session_id NULLS FIRST) AS rank, *
FROM answer_log QUALIFY rank <= 5"""

MOST_ACTIVE_LEARNER_ANSWERS_SQL = f"""
SELECT answer_id, user_id_hash, topic_id, time_sec, is_correct FROM ({CLEAN_ANSWERS_SQL})
WHERE user_id_hash = (
    SELECT user_id_hash FROM answer_log GROUP BY ALL ORDER BY count(*) DESC, 1 LIMIT 1)"""

TIME_QUARTILES_SQL = f"""
SELECT *, q1 - 1.5e0 * (q3 - q1) AS lower_fence, q3 + 1.5e0 * (q3 - q1) AS upper_fence
FROM (SELECT user_id_hash, topic_id, {QUARTILES} FROM answer_log GROUP BY ALL)"""

OUTLIER_FLAGS_WITH_FALLBACK_SQL = f"""
SELECT answer_id, user_id_hash, topic_id, time_sec, time_outlier_flag,
       CASE WHEN own.n >= 10 THEN 'learner' WHEN shared.n >= 10 THEN 'topic' ELSE 'none' END
           AS basis,
       if(basis = 'learner', {is_outlier_sql("own")}, basis = 'topic' AND {is_outlier_sql("shared")})
           AS guarded_flag
FROM ({ANSWER_FACTS_SQL})
JOIN ({TIME_QUARTILES_SQL}) own USING (user_id_hash, topic_id)
JOIN (SELECT topic_id, {QUARTILES} FROM answer_log GROUP BY ALL) shared USING (topic_id)"""

_ANSWER_CHECKS = {
    "key": "answer_id",
    "time": "answered_at",
    "own": "question_id IS NULL OR is_correct IS NULL OR time_sec IS NULL",
    "good": """time_sec BETWEEN 0 AND 7200 AND confidence BETWEEN 1 AND 5
               AND device IN ('in_app', 'external_browser')""",
}
_DRILL_CHECKS = {
    "key": "shakyo_id",
    "time": "executed_at",
    "own": "target_type IS NULL OR target_ref IS NULL OR repetition_count IS NULL",
    "good": """target_type IN ('formula', 'code', 'proof') AND repetition_count > 0
               AND duration_sec >= 0""",
}


def _quality_checks_sql(
    name: str, relation: str, key: str, time: str, own: str, good: str
) -> str:
    return f"""
    SELECT '{name}' AS table_name, count(*) AS n_rows,
           count(*) - count(DISTINCT {key}) AS unique_id,
           count(*) FILTER ({key} IS NULL OR user_id_hash IS NULL OR topic_id IS NULL
                            OR {time} IS NULL OR {own}) AS not_null,
           count(*) - count(weight) AS known_topic, count(*) - count(created_at) AS known_user,
           count(*) FILTER (year({day(time)}) NOT IN (2025, 2026)) AS known_date,
           count(*) FILTER (NOT ({good})) AS accepted_values
    FROM {relation} LEFT JOIN dim_topic USING (topic_id) LEFT JOIN dim_user USING (user_id_hash)"""


QUALITY_CHECKS_SQL = f"""
SELECT table_name, check_name, n_rows, n_failed, n_failed = 0 AS passed
FROM ({_quality_checks_sql("answer_log", "answer_log", **_ANSWER_CHECKS)}
      UNION ALL {_quality_checks_sql("fact_answer", f"({ANSWER_FACTS_SQL})", **_ANSWER_CHECKS)}
      UNION ALL {_quality_checks_sql("shakyo_log", "shakyo_log", **_DRILL_CHECKS)}
      UNION ALL {_quality_checks_sql("fact_shakyo", f"({DRILL_FACTS_SQL})", **_DRILL_CHECKS)})
UNPIVOT (n_failed FOR check_name IN (
    unique_id, not_null, known_topic, known_user, known_date, accepted_values))"""

NULL_RATES_SQL = f"""
WITH daily AS (
    SELECT column_name, date_id, count(*) AS n_rows, count(*) FILTER (missing) AS n_null
    FROM (SELECT {day("answered_at")} AS date_id,
                 unnest(['confidence', 'device', 'session_id']) AS column_name,
                 unnest([confidence IS NULL, device IS NULL, session_id IS NULL]) AS missing
          FROM answer_log
          UNION ALL
          SELECT {day("executed_at")}, 'duration_sec', duration_sec IS NULL FROM shakyo_log)
    GROUP BY ALL)
SELECT *, n_rows >= 30 AND baseline_rows >= 30
          AND round(abs(null_rate - baseline_rate), 9) > 0.2 AS alert
FROM (SELECT d.*, d.n_null / d.n_rows AS null_rate,
             coalesce(sum(b.n_rows), 0)::BIGINT AS baseline_rows,
             sum(b.n_null) / sum(b.n_rows) AS baseline_rate
      FROM daily d LEFT JOIN daily b
        ON b.column_name = d.column_name AND d.date_id - b.date_id BETWEEN 1 AND 7
      GROUP BY ALL)"""

TIME_DISTRIBUTION_SHIFT_SQL = f"""
WITH weeks AS (
    SELECT topic_id, {week_start_sql("date_id")} AS week_start, list(time_sec) AS times
    FROM ({ANSWER_FACTS_SQL}) GROUP BY ALL)
SELECT *, distance > 1.63 * sqrt(1 / n + 1 / n_before) AS shifted
FROM (SELECT w.topic_id, w.week_start, len(w.times) AS n, len(b.times) AS n_before,
             list_max([abs(len([t FOR t IN w.times IF t <= v]) / len(w.times)
                           - len([t FOR t IN b.times IF t <= v]) / len(b.times))
                       FOR v IN list_distinct(w.times || b.times)]) AS distance
      FROM weeks w JOIN weeks b ON b.topic_id = w.topic_id AND b.week_start = w.week_start - 7)"""


def _delivery_audit_sql(log_table: str, key: str, time: str) -> str:
    return f"""
    SELECT '{log_table}' AS log_name, {day("ingested_at")} AS ingest_date, count(*) AS n_deliveries,
           count(*) FILTER (is_first) AS n_new_ids, count(*) FILTER (NOT is_first) AS n_resends,
           count(*) FILTER (is_first AND versions > 1) AS n_conflicting_ids,
           count(*) FILTER ({day("ingested_at")} - {day(time)} > 7) AS n_too_late,
           count(*) FILTER ({time} > ingested_at) AS n_ahead,
           list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_sec
    FROM (SELECT *, (epoch_us(ingested_at) - epoch_us({time})) / 1e6 AS delay,
                 row_number() OVER (PARTITION BY {key} ORDER BY ingested_at NULLS FIRST) = 1
                     AS is_first
          FROM {log_table})
    JOIN (SELECT {key}, count(*) AS versions
          FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM {log_table}) GROUP BY ALL) USING ({key})
    GROUP BY ingest_date"""


DELIVERY_AUDIT_SQL = f"""{_delivery_audit_sql("answer_log", "answer_id", "answered_at")}
UNION ALL {_delivery_audit_sql("shakyo_log", "shakyo_id", "executed_at")}"""

SESSION_TIMER_AUDIT_SQL = f"""
SELECT user_id_hash, session_id, count(*) AS n_answers, count(*) FILTER (is_correct) AS n_correct,
       min(answered_at) AS first_at, max(answered_at) AS last_at,
       sum(time_sec)::BIGINT AS total_time_sec,
       count(*) FILTER (time_sec * 1000000 - elapsed > 1000000) AS n_overstated
FROM (SELECT *, epoch_us(answered_at) - epoch_us(lag(answered_at) OVER (
          PARTITION BY user_id_hash, session_id ORDER BY answered_at, answer_id)) AS elapsed
      FROM ({ANSWER_FACTS_SQL}) WHERE session_id IS NOT NULL)
GROUP BY ALL"""
