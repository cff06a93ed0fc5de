"""Publish the dashboard tables and per-learner report tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from studymart.functions.dates import to_utc
from studymart.jobs.analyse import analyse_times, project_scores
from studymart.operators import dashboard, histograms, scores
from studymart.operators.dimensions import build_dim_date
from studymart.operators.facts import filter_clean_answers, filter_by_learner
from studymart.operators.merge import union_all
from studymart.schemas import DIM_TOPIC, FACT_ANSWER, USER, USER_TOPIC, Table
from studymart.session import run_concurrently
from studymart.sources.scratch import checkpoint
from studymart.sources.warehouse import Warehouse

_ANSWER_COLUMNS = (
    "answered_at",
    "date_id",
    "is_correct",
    "time_sec",
    "time_outlier_flag",
)


def publish_dashboard(
    facts: DataFrame,
    drills: DataFrame,
    dim_topic: DataFrame,
    dim_date: DataFrame,
    as_of: datetime,
    output_path: str,
) -> dict[str, DataFrame]:
    """Write the ten chart tables under ``output_path/dashboard`` and return the stored tables.

    The answer facts are checkpointed once, so all charts use the same snapshot of the mart.
    Republishing overwrites the tables.
    """
    facts = checkpoint(facts.select(*USER_TOPIC, *_ANSWER_COLUMNS))
    performance = checkpoint(scores.compute_topic_performance(facts, dim_topic, as_of))
    flagged_topics = scores.flag_weak_topics(performance)
    charts = {
        "scorecard": dashboard.scorecard(
            scores.expected_score(performance), dim_date, as_of
        ),
        "accuracy_vs_target": dashboard.accuracy_vs_target(performance),
        "stability_map": dashboard.stability_map(performance),
        "topics_by_cv": dashboard.topics_by_cv(performance),
        "weekly_trend": dashboard.weekly_trend(
            scores.compute_weekly_score(facts, dim_topic)
        ),
        "study_volume": dashboard.study_volume(facts),
        "shakyo_volume": dashboard.shakyo_volume(drills),
        "unstable_topics": dashboard.unstable_topics(flagged_topics),
        "top_weak_topics": dashboard.top_weak_topics(flagged_topics),
        "shakyo_vs_cv": dashboard.shakyo_vs_cv(drills, performance, as_of),
    }
    return _publish_tables(
        charts, Warehouse(facts.sparkSession, output_path), "dashboard"
    )


def _publish_tables(
    results: Mapping[str, DataFrame], target: Warehouse, layer: str
) -> dict[str, DataFrame]:
    def publish_table(name: str) -> DataFrame:
        table = Table(name, results[name].schema, layer=layer, sorted_by=(USER,))
        target.replace(table, results[name])
        return target.read(table)

    return dict(zip(results, run_concurrently(target.spark, publish_table, results)))


def summarise_dashboard(charts: Mapping[str, DataFrame]) -> DataFrame:
    """Return one summary row per learner on the published dashboard.

    The three omitted charts contain only learners who also appear in ``topics_by_cv``.
    """
    chart_metrics = [
        charts["scorecard"].select(USER, "expected_score"),
        charts["topics_by_cv"].selectExpr(USER, "1 AS n_topics"),
        charts["unstable_topics"].selectExpr(USER, "1 AS n_unstable"),
        charts["weekly_trend"].selectExpr(USER, "1 AS n_weeks"),
        charts["top_weak_topics"].filter("rank = 1").select(*USER_TOPIC),
        charts["study_volume"].selectExpr(USER, "n_attempt AS n_answers"),
        charts["shakyo_volume"].select(USER, "n_drills"),
    ]

    def sum_or_zero(*names: str) -> list[Column]:
        return [coalesce(F.sum(name), lit(0)).alias(name) for name in names]

    return (
        union_all(chart_metrics)
        .groupBy(USER)
        .agg(
            F.max("expected_score").alias("expected_score"),
            *sum_or_zero("n_topics", "n_unstable", "n_weeks"),
            F.max("topic_id").alias("weakest_topic_id"),
            *sum_or_zero("n_answers", "n_drills"),
        )
    )


def publish_learner_report(
    mart: Warehouse, user: str, as_of: datetime, exam_date: date, output_path: str
) -> dict[str, DataFrame]:
    """Write one learner's nine tables under ``output_path/report`` and return the stored tables.

    The learner's facts are read once, with predicate pushdown, and all tables are built from that
    snapshot. A table for which the learner has too little data is left empty.
    """
    learner_facts = filter_by_learner(mart.read(FACT_ANSWER), user)
    facts = checkpoint(learner_facts.select("answer_id", *USER_TOPIC, *_ANSWER_COLUMNS))
    topics = mart.read(DIM_TOPIC)
    as_of_date = to_utc(as_of).date()
    performance = scores.compute_topic_performance(facts, topics, as_of)
    dim_date = build_dim_date(mart.spark, as_of_date, as_of_date, exam_date)
    time_analysis = analyse_times(facts)
    tables = {
        "scorecard": dashboard.scorecard(
            scores.expected_score(performance), dim_date, as_of
        ),
        "topics_by_cv": dashboard.topics_by_cv(performance),
        "stability_map": dashboard.stability_map(performance),
        "unstable_topics": dashboard.unstable_topics(
            scores.flag_weak_topics(performance)
        ),
        "time_histogram": histograms.time_histogram(filter_clean_answers(facts)),
        "log_time_histogram": histograms.log_time_histogram(
            filter_clean_answers(facts)
        ),
        "anova_report": time_analysis.anova(),
        "cv_ranking": time_analysis.cv_ranking(),
        "score_projection": project_scores(facts, topics, exam_date),
    }
    return _publish_tables(tables, Warehouse(mart.spark, output_path), "report")


def summarise_learner_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarise a published report as one row per topic, with the learner's overall metrics."""
    recent = tables["topics_by_cv"].selectExpr(
        *USER_TOPIC, "n_attempt", "accuracy", "cv_time", "rank AS recent_rank"
    )
    all_time = tables["cv_ranking"].selectExpr(
        *USER_TOPIC, "cv AS all_time_cv", "rank AS all_time_rank"
    )
    return (
        recent.join(
            tables["stability_map"].select(*USER_TOPIC, "unstable_flag"), [*USER_TOPIC]
        )
        .join(all_time, [*USER_TOPIC], "full")
        .join(tables["scorecard"].select(USER, "expected_score"), USER, "left")
        .join(tables["anova_report"].select(USER, "f_stat"), USER, "left")
        .join(
            tables["score_projection"].select(USER, "predicted_score", "at_risk"),
            USER,
            "left",
        )
    )
