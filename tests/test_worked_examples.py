"""Verify report outputs against hand-calculated expected values."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from studymart.jobs.analyse import analyse_times
from studymart.jobs.dimensions import load_user_profiles
from studymart.jobs.publish import publish_dashboard, publish_learner_report
from studymart.operators import dashboard, facts, histograms, planning, scores
from studymart.schemas import (
    ANSWER_LOG,
    ANSWERS,
    DIM_DATE,
    DIM_TOPIC,
    DIM_USER,
    FACT_ANSWER,
    SHAKYO_LOG,
    TOPIC,
    USER,
)
from tests.support import answer, at, drill, make_df, collect_by_key, topic

NOW = at("07-01 12:00")
MAX_LONG = 2**63 - 1


def column(df, name, *keys):
    return {
        key: row[name] for key, row in collect_by_key(df, *(keys or [TOPIC])).items()
    }


def performance(spark, topics):
    """Build one learner's topic metrics from (accuracy, CV) pairs, with weight 1 and target 0.6."""
    rows = [(name, *metrics) for name, metrics in topics.items()]
    defaults = topic("") | {
        USER: "ann",
        "n_attempt": 5,
        "mean_time_sec": 1.0,
        "sd_time_sec": 1.0,
    }
    df = spark.createDataFrame(rows, "topic_id string, accuracy double, cv_time double")
    return df.withColumns(
        {name: lit(value) for name, value in defaults.items() if name != TOPIC}
    )


def make_unflagged_answers(spark, answers):
    events_df = facts.get_latest_events(make_df(spark, ANSWER_LOG, answers), ANSWERS)
    return events_df.withColumn("time_outlier_flag", lit(False))


EDGE_CASES = {
    "cv at the limit": (0.9, 0.5),
    "cv just over": (0.7, 0.5004),
    "on target": (0.6, 0.8),
    "below target": (0.5999, 0.9),
    "no cv": (1.0, None),
}


def get_flagged_names(df, flag_col):
    return {
        name for name, is_set in column(df, flag_col).items() if is_set is not False
    }


def test_unstable_flag_requires_target_met_and_cv_strictly_above_threshold(spark):
    topics_df = performance(spark, EDGE_CASES)
    weak_df = scores.flag_weak_topics(topics_df)
    stability_df = dashboard.stability_map(topics_df)
    assert get_flagged_names(weak_df, "unstable_flag") == get_flagged_names(
        stability_df, "unstable_flag"
    )
    assert column(dashboard.unstable_topics(weak_df), "rank") == {
        "on target": 1,
        "cv just over": 2,
    }
    assert column(weak_df, "cv_time")["cv just over"] == 0.5
    assert get_flagged_names(stability_df, "high_accuracy") == {
        "cv at the limit",
        "cv just over",
        "no cv",
    }
    assert get_flagged_names(stability_df, "high_cv") == {
        "cv just over",
        "on target",
        "below target",
    }
    on_target = get_flagged_names(
        dashboard.accuracy_vs_target(topics_df), "meets_target"
    )
    assert on_target == EDGE_CASES.keys() - {"below target"}
    assert scores.flag_weak_topics(topics_df.withColumn("n_attempt", lit(4))).isEmpty()


def test_ranking_sorts_null_cv_last_and_breaks_top_ten_tie_by_topic_id(spark):
    high_cv_topics = {f"T{n:02}": (1.0, 2 - n / 10) for n in range(1, 10)}
    bottom_topics = {"T00": (1.0, None), "T11": (1.0, 0.3004), "T10": (1.0, 0.3)}
    topics_df = performance(spark, high_cv_topics | bottom_topics)
    top_ranks = column(
        dashboard.top_weak_topics(scores.flag_weak_topics(topics_df)), "rank"
    )
    assert top_ranks == {f"T{n:02}": n for n in range(1, 11)}
    unrounded_ranks = column(dashboard.topics_by_cv(topics_df), "rank")
    assert [unrounded_ranks[name] for name in ("T01", "T11", "T10", "T00")] == [
        1,
        10,
        11,
        12,
    ]


def test_histogram_bins_include_lower_edge_and_last_bin_includes_upper_edge(spark):
    def collect_bins(histogram_fn, times):
        bins_df = histogram_fn(
            make_unflagged_answers(spark, [answer(time_sec=time) for time in times]),
            bins=3,
        )
        return [tuple(row)[2:] for row in bins_df.orderBy("bin").collect()]

    time_bins = collect_bins(histograms.time_histogram, [0, 9, 20, 30])
    assert time_bins == [(0, 10, 2), (10, 20, 0), (20, 30, 2)]
    assert [n for *_, n in collect_bins(histograms.time_histogram, [7, 7])] == [0, 2, 0]
    log_bins = collect_bins(histograms.log_time_histogram, [0, 1, 9, 10, 100, 1000])
    assert [n for *_, n in log_bins] == [2, 1, 2]
    assert log_bins[1][:2] == pytest.approx((math.log(10), math.log(100)))


def test_weekly_trend_thresholds_are_inclusive(spark):
    weeks_df = spark.createDataFrame([59.9, 60.0, 69.9, 70.0], "double").toDF(
        "weekly_expected_score"
    )
    flags = [row[1:] for row in sorted(dashboard.weekly_trend(weeks_df).collect())]
    assert flags == [(False, False), (True, False), (True, False), (True, True)]


def test_study_volume_accumulates_by_utc_date(spark):
    times = ["06-27 23:59:59", "06-28 00:00", "06-28 23:00", "06-30 01:00"]
    volume_df = dashboard.study_volume(
        make_unflagged_answers(spark, [answer(answered_at=time) for time in times])
    )
    daily_counts = [(row.date_id.day, *row[2:]) for row in sorted(volume_df.collect())]
    assert daily_counts == [(27, 1, 1), (28, 2, 3), (30, 1, 4)]


def test_log_preview_ranks_latest_ingested_records_first(spark):
    ingestion_times = {
        "undated": None,
        "old": "06-01 00:00",
        "tie b": NOW,
        "tie a": NOW,
    }
    log_df = make_df(
        spark,
        ANSWER_LOG,
        [answer(key, ingested_at=ingestion_times[key]) for key in ingestion_times],
    )
    ranks = column(facts.preview_log(log_df, 3), "rank", "answer_id")
    assert ranks == {"tie a": 1, "tie b": 2, "old": 3}


def test_sums_drills_and_nulls_only_overflowing_totals(spark, tmp_path):
    window_start = NOW - timedelta(30)
    drills = [
        *(
            drill(user_id_hash="bo", repetition_count=MAX_LONG, duration_sec=MAX_LONG)
            for _ in "ab"
        ),
        drill(repetition_count=2, duration_sec=-5),
        drill(repetition_count=3),
        drill(repetition_count=10, executed_at=window_start),
        drill(repetition_count=100, executed_at=window_start - timedelta(seconds=1)),
    ]
    charts = publish_dashboard(
        make_unflagged_answers(
            spark, [answer(user_id_hash=name) for name in ("ann", "bo", "cy")]
        ),
        facts.build_shakyo_facts(make_df(spark, SHAKYO_LOG, drills)),
        make_df(spark, DIM_TOPIC, [topic("T01")]),
        make_df(spark, DIM_DATE, []),
        NOW,
        str(tmp_path),
    )
    assert sorted(charts["shakyo_volume"].collect()) == [
        ("ann", date(2026, 6, 1), 2, 110, None),
        ("ann", date(2026, 6, 28), 2, 5, -5),
        ("bo", date(2026, 6, 28), 2, None, None),
    ]
    drill_totals = {row[0]: row[-2:] for row in charts["shakyo_vs_cv"].collect()}
    assert drill_totals == {"ann": (3, 15), "bo": (2, None), "cy": (0, 0)}


def test_priorities_and_coverage_use_topic_weights(spark):
    attempted_df = performance(
        spark, {"T01": (0.6, 0.1), "T02": (0.3, 0.1), "T03": (0.0, 0.1)}
    )
    priorities_df = planning.rank_study_priorities(attempted_df)
    assert column(priorities_df, "points_to_gain") == {"T03": 20.0, "T02": 10.0}
    assert column(priorities_df, "rank") == {"T03": 1, "T02": 2}
    syllabus = [
        *map(topic, ["T01", "T02", "T03"]),
        topic("T04", 0.5),
        topic("T05", 1.5),
    ]
    coverage_df = planning.compute_syllabus_coverage(
        attempted_df, make_df(spark, DIM_TOPIC, syllabus)
    )
    assert coverage_df.collect() == [("ann", 2, "T05", 60.0, 18.0, 58.0)]


def test_learner_is_on_track_when_slope_equals_required_gain(spark):
    trends_df = spark.createDataFrame(
        [("ann", date(2026, 6, 1), 40.0, 3.0), ("bo", date(2026, 6, 1), 40.0, 1.5)],
        [USER, "first_week", "intercept", "slope"],
    )
    today = date(2026, 6, 29)
    exam_date = date(2026, 8, 10)
    progress_df = planning.compute_required_progress(
        trends_df, make_df(spark, DIM_USER, []), today, exam_date
    )
    assert [row[2:] for row in sorted(progress_df.collect())] == [
        (6, 52, 3, 3, True),
        (6, 46, 1.5, 4, False),
    ]


def test_contrasts_detect_differences_with_zero_within_topic_variance(spark):
    times = {
        ("ann", "T01"): 10,
        ("ann", "T02"): 600,
        ("bo", "T01"): 30,
        ("bo", "T02"): 30,
    }
    answers = [
        answer(user_id_hash=user, topic_id=name, time_sec=time)
        for (user, name), time in times.items()
        for _ in range(20)
    ]
    contrasts = collect_by_key(
        analyse_times(make_unflagged_answers(spark, answers)).contrasts(), USER, TOPIC
    )
    verdicts = [contrasts[key]["verdict"] for key in times]
    assert verdicts == ["faster", "slower", "typical", "typical"]
    assert contrasts["ann", "T02"]["time_ratio"] == pytest.approx(60)


def test_normality_selects_raw_scale_for_normal_and_log_for_lognormal_times(spark):
    rng = np.random.default_rng(0)
    transforms = {
        "log": lambda z: np.exp(0.3 * z),
        "raw": lambda z: np.maximum(1 + 0.25 * z, 0),
    }
    answers = [
        answer(
            user_id_hash=f"{scale} {n}",
            topic_id=str(median_sec),
            time_sec=round(median_sec * factor),
        )
        for scale, transform in transforms.items()
        for n in range(60)
        for median_sec in (40, 90, 200)
        for factor in transform(rng.normal(size=80))
    ]
    normality_df = analyse_times(
        facts.build_answer_facts(make_df(spark, ANSWER_LOG, answers))
    ).normality()
    correct_by_scale = normality_df.filter(
        col(USER).startswith(col("better_scale"))
    ).groupBy("better_scale")
    counts = dict(correct_by_scale.count().collect())
    assert min(counts["log"], counts["raw"]) >= 57


def test_sparse_data_yields_empty_report_tables_and_profiles_are_upserted(
    spark, warehouse
):
    warehouse.append(DIM_TOPIC, make_df(spark, DIM_TOPIC, [topic("T01")]))
    warehouse.append(
        FACT_ANSWER,
        make_unflagged_answers(spark, [answer(), answer(user_id_hash="bo")]),
    )
    tables = publish_learner_report(
        warehouse, "ann", NOW, date(2026, 7, 31), warehouse.location
    )
    assert tables["scorecard"].collect() == [("ann", 100.0, 100.0, 1, True, 30)]
    assert tables["anova_report"].isEmpty() and tables["score_projection"].isEmpty()

    profile = {USER: "ann", "display_name": "Ann", "created_at": NOW}
    load_user_profiles(warehouse, make_df(spark, DIM_USER, [profile]))
    updated_profile = profile | {"display_name": None, "created_at": at("01-01 00:00")}
    load_user_profiles(warehouse, make_df(spark, DIM_USER, [updated_profile]))
    stored_profile = collect_by_key(warehouse.read(DIM_USER), USER)["ann"]
    assert (stored_profile["display_name"], stored_profile["created_at"]) == (None, NOW)
    with pytest.raises(ValueError, match="more than one profile"):
        load_user_profiles(
            warehouse, make_df(spark, DIM_USER, [profile, updated_profile])
        )
