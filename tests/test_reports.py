from datetime import date

import numpy as np
import pytest

from studymart.jobs.analyse import analyse_times, project_scores
from studymart.jobs.publish import summarise_dashboard, publish_dashboard
from studymart.operators import cohorts, dashboard, projection, scores
from studymart.operators.dimensions import build_dim_date
from studymart.operators.facts import (
    build_answer_facts,
    scan_user_answers,
    build_shakyo_facts,
)
from studymart.operators.studies import fit_least_squares
from studymart.plans import logs, statistics
from studymart.plans.statistics_sql import PRACTICE_AND_RETENTION_SQL
from studymart.schemas import ANSWER_LOG, DIM_TOPIC, SHAKYO_LOG
from tests.support import (
    answer,
    at,
    drill,
    run_duckdb_query,
    make_df,
    collect_by_key,
    collect_records,
    topic,
)

NOW = at("07-01 12:00")


def facts_of(spark, rows):
    return build_answer_facts(make_df(spark, ANSWER_LOG, rows))


@pytest.fixture
def two_topics(spark):
    """Return facts and topics: 4/5 correct on a high-weight topic, 5/10 on a low-weight one."""
    rows = [answer(topic_id="T01", is_correct=i < 4) for i in range(5)]
    rows += [answer(topic_id="T02", is_correct=i < 5) for i in range(10)]
    topics = [topic("T01", 1.0, 0.7), topic("T02", 0.2, 0.6, major="Extras")]
    return facts_of(spark, rows), make_df(spark, DIM_TOPIC, topics)


def test_expected_score_is_weighted_per_topic_and_weekly_score_per_answer(two_topics):
    score_df = scores.expected_score(scores.compute_topic_performance(*two_topics, NOW))
    assert score_df.first()[1:] == (75.0, 83.3, 15)
    assert scores.compute_weekly_score(*two_topics).first()[1:] == (
        date(2026, 6, 22),
        71.4,
        15,
    )


def test_dashboard_filters_by_period_and_category(two_topics):
    assert (
        dashboard.apply_dashboard_filters(
            *two_topics, NOW, categories=["Extras"]
        ).count()
        == 10
    )
    assert (
        dashboard.apply_dashboard_filters(
            *two_topics, at("07-09 00:00"), days=7
        ).count()
        == 0
    )
    assert (
        dashboard.apply_dashboard_filters(
            *two_topics, at("12-01 00:00"), days=None
        ).count()
        == 15
    )


def test_scorecard_keeps_users_when_date_is_missing_from_dim_date(spark, two_topics):
    score_df = scores.expected_score(scores.compute_topic_performance(*two_topics, NOW))
    dim_date_df = build_dim_date(
        spark, date(2025, 1, 1), date(2025, 1, 2), date(2025, 1, 2)
    )
    assert dashboard.scorecard(score_df, dim_date_df, NOW).first()[-2:] == (True, None)


def test_user_filter_prevents_sql_injection(two_topics):
    assert scan_user_answers(two_topics[0], "ann").count() == 15
    assert scan_user_answers(two_topics[0], "x' OR '1' = '1").count() == 0


def test_republishing_overwrites_dashboard_tables(spark, two_topics, tmp_path):
    facts_df, topics_df = two_topics
    drills_df = build_shakyo_facts(
        make_df(spark, SHAKYO_LOG, [drill(user_id_hash="bo")])
    )
    dim_date_df = build_dim_date(
        spark, date(2026, 7, 1), date(2026, 7, 1), date(2026, 7, 31)
    )
    for as_of, n_topics in ((NOW, 2), (at("12-01 00:00"), 0)):
        charts = publish_dashboard(
            facts_df, drills_df, topics_df, dim_date_df, as_of, str(tmp_path)
        )
        summary = collect_by_key(summarise_dashboard(charts), "user_id_hash")
        assert (summary["ann"]["n_topics"], summary["ann"]["n_answers"]) == (
            n_topics,
            15,
        )
        assert (summary["bo"]["expected_score"], summary["bo"]["n_drills"]) == (None, 1)
    assert len(list((tmp_path / "dashboard").iterdir())) == 10


def test_anova_and_cv_ranking_match_reference_values(spark):
    times_by_topic = {
        "A": [10, 12, 14, 16, 18],
        "B": [20, 24, 28, 32, 36],
        "C": [14, 15, 16, 17, 18],
    }
    rows = [
        answer(user_id_hash=user, topic_id=topic_id, time_sec=seconds)
        for user in ("ann", "bo")
        for topic_id, times in times_by_topic.items()
        for seconds in times
    ]
    analysis = analyse_times(facts_of(spark, rows), user="ann")
    (actual,) = analysis.anova().collect()
    assert actual[1:7] == pytest.approx(
        (3, 15, 3.428571, 0.06640979, 16.380952, 0.000371224)
    )
    assert sorted(row[1:] for row in analysis.cv_ranking().collect()) == [
        ("A", 5, 14.0, 3.2, 0.226, 1),
        ("B", 5, 28.0, 6.3, 0.226, 2),
        ("C", 5, 16.0, 1.6, 0.099, 3),
    ]


def test_score_projection_matches_reference_values(spark):
    score_by_day = {1: 50.0, 8: 55.0, 15: 57.0, 29: 66.0}
    rows = [
        ("ann", date(2024, 1, day), score, 5) for day, score in score_by_day.items()
    ]
    weekly_df = spark.createDataFrame(
        rows, ["user_id_hash", "week_start", "weekly_expected_score", "n_attempt"]
    )
    trend_df = projection.fit_score_trend(projection.build_weekly_series(weekly_df))
    actual = projection.project_score(trend_df, date(2024, 3, 1)).first()
    expected = (
        3.885714,
        50.2,
        0.328261,
        0.985928,
        0.007061177,
        83.506122,
        72.798982,
        94.213263,
    )
    assert actual[4:12] == pytest.approx(expected, abs=1e-6)
    assert not actual.at_risk


def test_score_projection_filters_by_user(spark):
    rows = [
        answer(user_id_hash=user, answered_at=f"06-{day} 10:00")
        for user in ("ann", "bo")
        for day in (10, 17, 24) * 5
    ]
    topics_df = make_df(spark, DIM_TOPIC, [topic("T01")])
    (actual,) = project_scores(
        facts_of(spark, rows), topics_df, date(2026, 7, 31), "bo"
    ).collect()
    assert (actual.user_id_hash, actual.predicted_score, actual.r_squared) == (
        "bo",
        100.0,
        None,
    )


def test_interaction_model_matches_numpy_least_squares(spark, snapshot_dir):
    pairs = run_duckdb_query(snapshot_dir, PRACTICE_AND_RETENTION_SQL).to_pandas()
    design = np.c_[
        np.ones(len(pairs)),
        pairs.practice,
        pairs.cv_time,
        pairs.practice * pairs.cv_time,
    ]
    estimates, (sse,), *_ = np.linalg.lstsq(design, pairs.later)
    std_errors = np.sqrt(
        sse / (len(pairs) - 4) * np.diag(np.linalg.inv(design.T @ design))
    )

    actual = collect_records(statistics.shakyo_cv_interaction(spark, snapshot_dir))
    assert [row["term"] for row in actual] == [
        "intercept",
        "practice",
        "cv",
        "interaction",
    ]
    assert {row["n_pairs"] for row in actual} == {len(pairs)}
    assert [row["estimate"] for row in actual] == pytest.approx(estimates)
    assert [row["std_error"] for row in actual] == pytest.approx(std_errors)
    assert all(0 <= row["p_value"] <= 1 for row in actual)


@pytest.mark.parametrize(
    ("n", "second", "wanted"),
    [
        (9, "id * id", [(0.3, 0.0, None), (0.7, 0.0, None), (0.0, 0.0, None)]),
        (9, "id / 3 + 1", [(None, None, None)] * 3),
        (9, "0.1D", [(None, None, None)] * 3),
        (3, "id * id", [(None, None, None)] * 3),
        (0, "id * id", [(None, None, None)] * 3),
    ],
)
def test_least_squares_on_exact_and_degenerate_designs(spark, n, second, wanted):
    df = spark.range(n).selectExpr("id AS a", f"{second} AS b", "0.3D + 0.7D * id AS y")
    actual = fit_least_squares(df, ["a", "b"], "y").collect()
    assert [row[2:] for row in actual] == [pytest.approx(row) for row in wanted]


def test_private_histograms_cover_all_bins_with_noise_fixed_per_release(spark):
    dim_user_df = spark.range(4000).selectExpr(
        "string(id) AS user_id_hash",
        "date_add(DATE '2026-07-01', int(id % 40)) AS target_exam_date",
    )
    members_df = dim_user_df.selectExpr("*", "100D AS expected_score")
    histogram_df = cohorts.build_private_cohort_histograms(members_df, dim_user_df)
    assert histogram_df.columns == ["target_exam_date", "band_from", "noisy_count"]
    bins = collect_by_key(histogram_df, "target_exam_date", "band_from")
    noise = np.array(
        [row["noisy_count"] - 100 * (band == 90) for (_, band), row in bins.items()]
    )
    assert len(noise) == 400
    assert abs(noise.mean()) < 0.5 and 0.7 < np.abs(noise).mean() < 1.3
    assert collect_by_key(histogram_df, "target_exam_date", "band_from") == bins
    assert collect_records(
        cohorts.build_private_cohort_histograms(members_df, dim_user_df)
    ) != collect_records(histogram_df)


def assert_near_rank(times, value, quantile, tolerance):
    expected_rank = np.ceil(quantile * len(times))
    min_rank = np.sum(np.less(times, value)) + 1
    max_rank = np.sum(np.less_equal(times, value))
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= expected_rank <= max_rank + tolerance
    )


def test_approx_quartiles_are_within_rank_error(spark, snapshot_dir):
    actual = collect_by_key(
        logs.approx_time_quartiles(spark, snapshot_dir), "user_id_hash", "topic_id"
    )
    groups = run_duckdb_query(
        snapshot_dir,
        "SELECT user_id_hash, topic_id, list(time_sec) FROM answer_log GROUP BY ALL",
    )
    assert len(actual) == len(groups)
    for user, topic_id, times in (row.values() for row in groups.to_pylist()):
        row = actual[user, topic_id]
        assert row["n"] == len(times)
        assert_near_rank(times, row["q1"], 0.25, len(times) / 100)
        assert_near_rank(times, row["q3"], 0.75, len(times) / 100)


def test_approx_baselines_are_within_error_bounds(spark, snapshot_dir):
    actual = collect_by_key(
        logs.approx_topic_baselines(spark, snapshot_dir), "topic_id", "week_start"
    )
    groups = run_duckdb_query(
        snapshot_dir,
        """SELECT topic_id, date_trunc('week', answered_at)::DATE AS week, list(time_sec),
                  count(DISTINCT user_id_hash)
           FROM answer_log GROUP BY topic_id, ROLLUP (week)""",
    )
    assert len(actual) == len(groups)
    for topic_id, week, times, n_learners in (
        row.values() for row in groups.to_pylist()
    ):
        row = actual[topic_id, week]
        assert row["n"] == len(times)
        assert row["n_learners"] == pytest.approx(n_learners, rel=0.05, abs=2)
        for column, quantile in {"q1": 0.25, "median_sec": 0.5, "q3": 0.75}.items():
            assert_near_rank(times, row[column], quantile, 1 + len(times) / 100)
