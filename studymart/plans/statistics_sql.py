"""DuckDB SQL equivalents of ``plans.statistics``, using individual answers rather than counts."""

from studymart.plans.scores_sql import IS_UNSTABLE, WEEKLY_SCORE_SQL
from studymart.plans.snapshot_sql import (
    ANSWER_FACTS_SQL,
    CLEAN_ANSWERS_SQL,
    DRILL_FACTS_SQL,
    EXAM_DAY,
    NOW,
    RECENT_FROM,
    topic_rank_sql,
)


def _snap_to_zero_sql(*names: str) -> str:
    return ", ".join(f"if(abs({name}) < 1e-9, 0, {name}) AS {name}" for name in names)


def _incomplete_beta_sql(x: str, a: str, b: str) -> str:
    """Return SQL for the regularised incomplete beta function as a power series (``x <= 0.5``)."""
    return f"""list_sum([
        exp(lgamma({a} + {b} + j) - lgamma({b}) - lgamma({a} + 1 + j)
            + ({a} + j) * ln({x} + 1e-300) + {b} * ln(1 - {x} + 1e-300))
        FOR j IN range(200 + (3 * {b})::INT)])"""


def _f_survival_sql(statistic: str, d1: str, d2: str) -> str:
    x = f"(({d2}) / (({d2}) + ({d1}) * {statistic}))"
    complement = f"(({d1}) * {statistic} / (({d2}) + ({d1}) * {statistic}))"
    a, b = f"(({d2}) / 2)", f"(({d1}) / 2)"
    return f"if({x} <= 0.5, {_incomplete_beta_sql(x, a, b)}, 1 - {_incomplete_beta_sql(complement, b, a)})"


def _comparable_groups_sql(sample_sql: str) -> str:
    return f"""
    FROM (FROM ({sample_sql}) QUALIFY count(*) OVER (PARTITION BY user_id_hash, topic_id) >= 5)
    QUALIFY count(DISTINCT topic_id) OVER (PARTITION BY user_id_hash) >= 2"""


def _anova_sample_sql(condition: str) -> str:
    return _comparable_groups_sql(f"""
    SELECT user_id_hash, topic_id, time_sec::DOUBLE AS v
    FROM (SELECT *, quantile_cont(time_sec, 0.25) OVER topic AS q1,
                 quantile_cont(time_sec, 0.75) OVER topic AS q3
          FROM ({CLEAN_ANSWERS_SQL}) WHERE {condition}
          WINDOW topic AS (PARTITION BY user_id_hash, topic_id))
    WHERE time_sec BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)""")


def _oneway_anova_sql(relation: str) -> str:
    return f"""
    SELECT *, if(ssw < 1e-18, NULL, ssb / (n_topics - 1) / (ssw / (n_values - n_topics))) AS f,
           CASE WHEN f IS NOT NULL THEN {_f_survival_sql("f", "n_topics - 1", "n_values - n_topics")}
                WHEN ssb > 1e-18 THEN 0 END AS p
    FROM (SELECT user_id_hash, count(DISTINCT topic_id) AS n_topics, count(*) AS n_values,
                 sum((own - overall) ** 2) AS ssb, sum((v - own) ** 2) AS ssw
          FROM (SELECT *, avg(v) OVER (PARTITION BY user_id_hash, topic_id) AS own,
                       avg(v) OVER (PARTITION BY user_id_hash) AS overall
                FROM {relation})
          GROUP BY ALL)"""


def _variance_tests_sql(sample_sql: str) -> str:
    return f"""
    WITH times AS ({sample_sql}),
    deviations AS (
        SELECT * REPLACE (abs(v - median(v) OVER (PARTITION BY user_id_hash, topic_id)) AS v)
        FROM times)
    SELECT * REPLACE ({_snap_to_zero_sql("levene_w", "levene_p", "f_stat", "p_value")})
    FROM (SELECT user_id_hash, t.n_topics, t.n_values, d.f AS levene_w, d.p AS levene_p,
                 t.f AS f_stat, t.p AS p_value, coalesce(t.p < 0.05, false) AS significant
          FROM ({_oneway_anova_sql("times")}) t JOIN ({_oneway_anova_sql("deviations")}) d USING (user_id_hash))"""


_ANOVA_SAMPLE_SQL = _anova_sample_sql("true")

ANOVA_SQL = _variance_tests_sql(_ANOVA_SAMPLE_SQL)
ANOVA_CORRECT_ONLY_SQL = _variance_tests_sql(_anova_sample_sql("is_correct"))

_POSITIVE_SAMPLE_SQL = _comparable_groups_sql(f"FROM ({_ANOVA_SAMPLE_SQL}) WHERE v > 0")
_LOG_SAMPLE_SQL = f"SELECT * REPLACE (log2(v) AS v) FROM ({_POSITIVE_SAMPLE_SQL})"

LOG_TIME_ANOVA_SQL = _variance_tests_sql(_LOG_SAMPLE_SQL)

TOPIC_TIME_CONTRASTS_SQL = f"""
WITH times AS ({_LOG_SAMPLE_SQL}),
gaps AS (
    SELECT user_id_hash, t.topic_id, count(*) FILTER (o.topic_id = t.topic_id) AS n,
           avg(v) FILTER (o.topic_id = t.topic_id) - avg(v) FILTER (o.topic_id <> t.topic_id) AS gap
    FROM (SELECT DISTINCT user_id_hash, topic_id FROM times) t JOIN times o USING (user_id_hash)
    GROUP BY ALL),
tested AS (
    SELECT *, if(ssw < 1e-18, NULL, ssw) / (n_values - n_topics) AS pooled,
           gap / sqrt(pooled * (1 / n + 1 / (n_values - n))) AS t_stat,
           n_topics * {_f_survival_sql("t_stat * t_stat", "1", "n_values - n_topics")} AS multiplied,
           coalesce(if(multiplied > 1, 1, multiplied), if(abs(gap) > 1e-9, 0, NULL)) AS p_adjusted
    FROM gaps JOIN ({_oneway_anova_sql("times")}) USING (user_id_hash))
SELECT user_id_hash, topic_id, n, 2 ** gap AS time_ratio, {_snap_to_zero_sql("t_stat", "p_adjusted")},
       if(tested.p_adjusted < 0.05, if(gap > 0, 'slower', 'faster'), 'typical') AS verdict
FROM tested"""


def _jarque_bera_sql(value: str) -> str:
    return f"""
    SELECT user_id_hash, count(*) AS n_values, avg(z ** 3) AS skew,
           count(*) * (avg(z ** 3) ** 2 / 6 + (avg(z ** 4) - 3) ** 2 / 24) AS statistic
    FROM (SELECT *, ({value} - avg({value}) OVER topic) / stddev_pop({value}) OVER topic AS z
          FROM times WINDOW topic AS (PARTITION BY user_id_hash, topic_id)
          QUALIFY min(v) OVER topic < max(v) OVER topic)
    GROUP BY ALL"""


_UNTRIMMED_SAMPLE_SQL = (
    f"SELECT *, time_sec::DOUBLE AS v FROM ({ANSWER_FACTS_SQL}) WHERE time_sec > 0"
)

TIME_NORMALITY_SQL = f"""
WITH times AS ({_comparable_groups_sql(_UNTRIMMED_SAMPLE_SQL)})
SELECT * REPLACE ({_snap_to_zero_sql("raw_skewness", "log_skewness")})
FROM (SELECT user_id_hash, r.n_values, r.skew AS raw_skewness, r.statistic AS raw_jarque_bera,
             l.skew AS log_skewness, l.statistic AS log_jarque_bera,
             ['raw', 'log'][1 + (round(r.statistic - l.statistic, 6) > 0)::INT] AS better_scale
      FROM ({_jarque_bera_sql("v")}) r JOIN ({_jarque_bera_sql("ln(v)")}) l USING (user_id_hash))"""

KRUSKAL_WALLIS_SQL = f"""
WITH ranked AS (
    SELECT * REPLACE (rank() OVER (PARTITION BY user_id_hash ORDER BY v)
                      + (count(*) OVER (PARTITION BY user_id_hash, v) - 1) / 2 AS v)
    FROM ({_ANOVA_SAMPLE_SQL})),
tested AS (
    SELECT user_id_hash, n_topics, n_values, (n_values - 1) * ssb / nullif(ssb + ssw, 0) AS h_stat,
           1 - list_sum([
               exp(((n_topics - 1) / 2 + j) * ln(h_stat / 2 + 1e-300) - h_stat / 2
                   - lgamma((n_topics + 1) / 2 + j))
               FOR j IN range(200 + h_stat::INT)]) AS p_value
    FROM ({_oneway_anova_sql("ranked")}))
SELECT * REPLACE ({_snap_to_zero_sql("h_stat", "p_value")}),
       coalesce(p_value < 0.05, false) AS significant
FROM tested"""


def _round_half_even_sql(value: str, digits: int) -> str:
    return f"round_even(round({value} * 1e{digits}, {9 - digits}), 0) / 1e{digits}"


CV_RANKING_SQL = f"""
SELECT *, {topic_rank_sql("cv")} AS rank
FROM (SELECT user_id_hash, topic_id, count(*) AS n, {_round_half_even_sql("avg(v)", 1)} AS mean_sec,
             {_round_half_even_sql("stddev_samp(v)", 1)} AS sd_sec,
             {_round_half_even_sql("stddev_samp(v) / nullif(avg(v), 0)", 3)} AS cv
      FROM ({_ANOVA_SAMPLE_SQL}) GROUP BY ALL)"""

_WEEKLY_SERIES_SQL = f"""
SELECT user_id_hash, week_start, weekly_expected_score AS y,
       (week_start - min(week_start) OVER (PARTITION BY user_id_hash)) / 7 AS x
FROM ({WEEKLY_SCORE_SQL}) WHERE n_attempt >= 5 AND weekly_expected_score IS NOT NULL"""


def _projections_sql(series_sql: str, keys: str, x_transform: str = "{}") -> str:
    """Return SQL for linear regressions on ``series_sql`` (x, y, exam_date), grouped by ``keys``.

    The critical t value is found by bisection.
    """
    x = x_transform.format("x")
    x0 = x_transform.format("(exam_date - first_week) / 7")
    return f"""
    WITH RECURSIVE fitted AS (
        SELECT *, regr_slope(y, {x}) OVER line AS slope,
               regr_intercept(y, {x}) OVER line AS intercept
        FROM ({series_sql}) WINDOW line AS (PARTITION BY {keys}) QUALIFY count(*) OVER line >= 3),
    lines AS (
        SELECT {keys}, exam_date, slope, intercept, count(*) AS n_weeks,
               min(week_start) AS first_week, max(week_start) AS last_week,
               avg({x}) AS mean_x, regr_sxx(y, {x}) AS sxx, nullif(regr_syy(y, {x}), 0) AS syy,
               round(sum((y - intercept - slope * {x}) ** 2), 15) AS sse
        FROM fitted GROUP BY ALL),
    bisected(df, step, t) AS (
        SELECT DISTINCT n_weeks - 2, 1, 8::DOUBLE FROM lines
        UNION ALL
        SELECT df, step + 1, t + 8 / 2 ** step * sign({_f_survival_sql("t * t", "1", "df")} - 0.05)
        FROM bisected WHERE step < 55)
    SELECT lines.*, sqrt(sse / df / sxx) AS slope_se, 1 - sse / syy AS r_squared,
           slope * slope * sxx * df / nullif(sse, 0) AS f,
           CASE WHEN sse > 0 THEN {_f_survival_sql("f", "1", "df")} WHEN syy > 0 THEN 0 END AS p_value,
           intercept + slope * {x0} AS predicted_score,
           sqrt(sse / df * (1 + 1 / n_weeks + ({x0} - mean_x) ** 2 / sxx)) AS prediction_se,
           predicted_score - t * prediction_se AS lower_95,
           predicted_score + t * prediction_se AS upper_95, round(lower_95, 6) < 60 AS at_risk
    FROM lines JOIN bisected ON df = n_weeks - 2 AND step = 55"""


_LOG_SCALE = "ln(1 + if({0} >= 0, {0}, NULL))"
_SERIES_WITH_DEFAULT_EXAM_SQL = (
    f"SELECT *, {EXAM_DAY} AS exam_date FROM ({_WEEKLY_SERIES_SQL})"
)

SCORE_PROJECTION_SQL = f"""
SELECT user_id_hash, n_weeks, first_week, last_week,
       {_snap_to_zero_sql("slope", "intercept", "slope_se", "r_squared", "p_value")},
       {_snap_to_zero_sql("predicted_score", "lower_95", "upper_95")}, at_risk
FROM ({_projections_sql(_SERIES_WITH_DEFAULT_EXAM_SQL, "user_id_hash")})"""

LOG_CURVE_PROJECTION_SQL = f"""
SELECT user_id_hash, n_weeks, {_snap_to_zero_sql("slope", "intercept", "r_squared")},
       {_snap_to_zero_sql("predicted_score", "lower_95", "upper_95")}, at_risk
FROM ({_projections_sql(_SERIES_WITH_DEFAULT_EXAM_SQL, "user_id_hash", _LOG_SCALE)})"""

_SERIES_WITH_LEARNER_EXAM_SQL = f"""
SELECT s.*, coalesce(target_exam_date, {EXAM_DAY}) AS exam_date
FROM ({_WEEKLY_SERIES_SQL}) s LEFT JOIN dim_user USING (user_id_hash)"""

PASS_PROBABILITY_SQL = f"""
SELECT user_id_hash, exam_date,
       {_snap_to_zero_sql("predicted_score", "prediction_se", "pass_probability")}
FROM (SELECT *, (predicted_score - 60) / nullif(prediction_se, 0) AS z,
             {_f_survival_sql("z * z", "1", "n_weeks - 2")} / 2 AS tail,
             CASE WHEN z IS NULL THEN (round(predicted_score, 6) >= 60)::DOUBLE
                  WHEN z > 0 THEN 1 - tail ELSE tail END AS pass_probability
      FROM ({_projections_sql(_SERIES_WITH_LEARNER_EXAM_SQL, "user_id_hash")}))"""

REQUIRED_PROGRESS_SQL = f"""
SELECT * REPLACE ({_snap_to_zero_sql("current_score", "weekly_gain", "needed_weekly_gain")})
FROM (SELECT user_id_hash, exam_date, (exam_date - DATE '2026-07-01') / 7 AS weeks_left,
             predicted_score - slope * weeks_left AS current_score, slope AS weekly_gain,
             (70 - current_score) / weeks_left AS needed_weekly_gain,
             round(predicted_score, 6) >= 70 AS on_track
      FROM ({_projections_sql(_SERIES_WITH_LEARNER_EXAM_SQL, "user_id_hash")}))
WHERE weeks_left > 0"""

_BACKTEST_SERIES_SQL = f"""
SELECT * FROM ({_WEEKLY_SERIES_SQL}) JOIN exam_results USING (user_id_hash)
WHERE score IS NOT NULL AND week_start <= exam_date - 7"""

PROJECTION_BACKTEST_SQL = f"""
SELECT model, exam_date, count(*) AS n_results, avg(predicted_score - score) AS bias,
       sqrt(avg((predicted_score - score) ** 2)) AS rmse,
       count(*) FILTER (score BETWEEN round(lower_95, 6) AND round(upper_95, 6)) AS n_covered,
       round(rmse, 9) <= 5 AS meets_goal
FROM (SELECT 'linear' AS model, * FROM ({_projections_sql(_BACKTEST_SERIES_SQL, "result_id, score")})
      UNION ALL
      SELECT 'log', * FROM ({_projections_sql(_BACKTEST_SERIES_SQL, "result_id, score", _LOG_SCALE)}))
GROUP BY model, exam_date"""

_IN_PREVIOUS_WINDOW = (
    f"{{0}} >= {RECENT_FROM} - INTERVAL 720 HOURS AND {{0}} < {RECENT_FROM}"
)

_RETENTION_PAIRS_SQL = f"""
WITH answers AS ({CLEAN_ANSWERS_SQL})
SELECT *
FROM (SELECT user_id_hash, topic_id, count(*) FILTER (is_correct) / count(*) AS accuracy,
             stddev_samp(time_sec) / avg(time_sec) AS cv_time
      FROM answers WHERE {_IN_PREVIOUS_WINDOW.format("answered_at")}
      GROUP BY ALL HAVING count(*) >= 5 AND avg(time_sec) > 0)
JOIN (SELECT user_id_hash, topic_id, avg(is_correct::INT) AS later
      FROM answers WHERE answered_at >= {RECENT_FROM} GROUP BY ALL) USING (user_id_hash, topic_id)
JOIN dim_topic USING (topic_id)"""

CV_RETENTION_SQL = f"""
SELECT major_category, count(*) FILTER (NOT {IS_UNSTABLE}) AS n_stable,
       count(*) FILTER ({IS_UNSTABLE}) AS n_unstable,
       avg(later) FILTER (NOT {IS_UNSTABLE}) AS stable_accuracy,
       avg(later) FILTER ({IS_UNSTABLE}) AS unstable_accuracy,
       nullif(corr(round(cv_time, 13), later), 'nan') AS correlation
FROM ({_RETENTION_PAIRS_SQL}) WHERE accuracy >= target_pass_rate GROUP BY ALL"""

# Training data for the interaction model.
PRACTICE_AND_RETENTION_SQL = f"""
SELECT user_id_hash, topic_id, ln(1 + coalesce(sum(repetition_count), 0)) AS practice,
       cv_time, later
FROM ({_RETENTION_PAIRS_SQL})
LEFT JOIN (FROM ({DRILL_FACTS_SQL}) WHERE {_IN_PREVIOUS_WINDOW.format("executed_at")})
     USING (user_id_hash, topic_id)
GROUP BY ALL"""

_QUESTION_WINDOW = (
    "PARTITION BY user_id_hash, question_id ORDER BY answered_at, answer_id"
)

REPEATS_SQL = f"""
SELECT *, lag(is_correct) OVER tries AS previous_correct,
       (epoch_us(answered_at) - epoch_us(lag(answered_at) OVER tries)) / 86400e6 AS gap_days
FROM ({ANSWER_FACTS_SQL}) WINDOW tries AS ({_QUESTION_WINDOW}) QUALIFY gap_days IS NOT NULL"""

SPACING_EFFECT_SQL = f"""
SELECT topic_id, previous_correct, gap_from_days, count(*) AS n_repeats,
       count(DISTINCT user_id_hash) AS n_learners, avg(is_correct::INT) AS recall_rate
FROM (SELECT *, list_max([e FOR e IN [0, 1, 2, 4, 8, 16, 32] IF e <= gap_days])::BIGINT
                AS gap_from_days
      FROM ({REPEATS_SQL}))
GROUP BY ALL"""

REVIEW_SCHEDULE_SQL = f"""
WITH RECURSIVE tries AS (
    SELECT user_id_hash, question_id, date_id, is_correct,
           row_number() OVER ({_QUESTION_WINDOW}) AS n_attempt
    FROM ({ANSWER_FACTS_SQL}) WHERE answered_at <= {NOW}),
steps AS (
    SELECT user_id_hash, question_id, n_attempt, 1 AS days, date_id + 1 AS due_date
    FROM tries WHERE n_attempt = 1
    UNION ALL
    SELECT t.user_id_hash, t.question_id, t.n_attempt,
           CASE WHEN NOT is_correct THEN 1 WHEN date_id >= due_date THEN 2 * days ELSE days END,
           CASE WHEN NOT is_correct THEN date_id + 1
                WHEN date_id >= due_date THEN date_id + 2 * days ELSE due_date END
    FROM steps s JOIN tries t
      ON t.user_id_hash = s.user_id_hash AND t.question_id = s.question_id
     AND t.n_attempt = s.n_attempt + 1)
SELECT user_id_hash, question_id, n_attempt, days::BIGINT AS interval_days, due_date,
       due_date <= DATE '2026-07-01' AS is_due
FROM steps QUALIFY n_attempt = max(n_attempt) OVER (PARTITION BY user_id_hash, question_id)"""
