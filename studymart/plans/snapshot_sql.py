"""DuckDB SQL for a snapshot's facts. Each table must be registered as a view of the same name."""

NOW = "TIMESTAMPTZ '2026-07-01 12:00:00+00'"
RECENT_FROM = "TIMESTAMPTZ '2026-06-01 12:00:00+00'"
EXAM_DAY = "DATE '2026-07-31'"

ANSWER_DEDUP_ORDER = """ingested_at DESC NULLS LAST, user_id_hash DESC, question_id DESC,
    topic_id DESC, answered_at DESC, is_correct DESC, time_sec DESC, confidence DESC NULLS LAST,
    device DESC NULLS LAST, session_id DESC NULLS LAST"""
DRILL_DEDUP_ORDER = """ingested_at DESC NULLS LAST, user_id_hash DESC, topic_id DESC,
    target_type DESC, target_ref DESC, executed_at DESC, repetition_count DESC,
    duration_sec DESC NULLS LAST"""

QUARTILES = """count(*) AS n,
    list(time_sec ORDER BY time_sec)[(count(*) + 3) // 4] AS q1,
    list(time_sec ORDER BY time_sec)[(3 * count(*) + 3) // 4] AS q3"""


def day(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"timezone('UTC', {timestamp})::DATE"


def week_start_sql(date: str) -> str:
    """Return SQL for the Monday on or before a date."""
    return f"date_trunc('week', {date})::DATE"


def round_half_up_sql(value: str, digits: int) -> str:
    """Return SQL that rounds a non-negative value half up to ``digits`` decimal places."""
    return f"floor(({value} + 1e-9) * 1e{digits} + 0.5) / 1e{digits}"


def percent(ratio: str, weight: str = "weight") -> str:
    """Return SQL for the weighted mean of ``ratio`` as a percentage with one decimal place."""
    return round_half_up_sql(
        f"100 * sum(({ratio})::DOUBLE * {weight}) / nullif(sum({weight}), 0)", 1
    )


def topic_rank_sql(value: str) -> str:
    """Return SQL that ranks each learner's topics by ``value`` in descending order."""
    order_by = f"{value} DESC NULLS LAST, topic_id"
    return f"row_number() OVER (PARTITION BY user_id_hash ORDER BY {order_by})"


def is_outlier_sql(quartiles: str) -> str:
    """Return a predicate for ``time_sec`` outside the IQR fences of the ``quartiles`` relation."""
    q1, q3 = f"{quartiles}.q1", f"{quartiles}.q3"
    return f"coalesce(2 * time_sec NOT BETWEEN 5 * {q1} - 3 * {q3} AND 5 * {q3} - 3 * {q1}, false)"


def answer_facts_sql(source: str, baseline: str) -> str:
    """Return SQL that deduplicates ``source`` and flags outliers using ``baseline`` quartiles."""
    return f"""
    SELECT answer_id, user_id_hash, question_id, topic_id, answered_at,
           {day("answered_at")} AS date_id, is_correct, time_sec,
           {is_outlier_sql("q")} AS time_outlier_flag, confidence, device, session_id
    FROM (FROM {source}
          QUALIFY row_number() OVER (PARTITION BY answer_id ORDER BY {ANSWER_DEDUP_ORDER}) = 1)
    JOIN (SELECT user_id_hash, topic_id, {QUARTILES} FROM {baseline} GROUP BY ALL) q
         USING (user_id_hash, topic_id)"""


def drill_facts_sql(source: str) -> str:
    """Return SQL that builds drill facts by deduplicating the events in ``source``."""
    return f"""
    SELECT shakyo_id, user_id_hash, topic_id, target_type, target_ref, executed_at,
           {day("executed_at")} AS date_id, repetition_count, duration_sec
    FROM {source}
    QUALIFY row_number() OVER (PARTITION BY shakyo_id ORDER BY {DRILL_DEDUP_ORDER}) = 1"""


ANSWER_FACTS_SQL = answer_facts_sql("answer_log", "answer_log")
CLEAN_ANSWERS_SQL = f"SELECT * FROM ({ANSWER_FACTS_SQL}) WHERE NOT time_outlier_flag"
DRILL_FACTS_SQL = drill_facts_sql("shakyo_log")
