"""DuckDB SQL equivalents of the queries in ``plans.models`` that need no model fitting."""

from studymart.plans.snapshot_sql import CLEAN_ANSWERS_SQL

CONFIDENCE_CALIBRATION_SQL = f"""
SELECT user_id_hash, confidence, count(*) AS n_attempt, count(*) FILTER (is_correct) AS n_correct,
       avg(is_correct::INT) AS accuracy, overall_accuracy
FROM (SELECT *, avg(is_correct::INT) OVER (PARTITION BY confidence) AS overall_accuracy
      FROM ({CLEAN_ANSWERS_SQL}) WHERE confidence IS NOT NULL)
GROUP BY ALL"""
