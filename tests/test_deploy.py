from datetime import UTC, date, datetime, timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr

from studymart.jobs.deploy import deploy
from studymart.jobs.dimensions import extend_dim_date, register_users, seed_topics
from studymart.jobs.refresh import backfill, refresh_mart
from studymart.plans import scores
from studymart.plans.snapshot import AS_OF, EXAM_DATE, Snapshot
from studymart.schemas import ANSWER_LOG, DIM_DATE, DIM_TOPIC, DIM_USER
from studymart.sources import catalog
from studymart.sources.topic_list import read_topic_list
from studymart.sources.warehouse import Warehouse
from tests.support import (
    answer,
    assert_same_table,
    make_df,
    collect_by_key,
    collect_records,
    topic,
)


def test_views_match_operator_results(spark, warehouse, snapshot_dir):
    snapshot = Snapshot(spark, snapshot_dir)
    prefix = deploy(warehouse, snapshot.topics(), EXAM_DATE, as_of=AS_OF)
    backfill(snapshot, warehouse)
    for view, plan in {
        "v_topic_perf_30d": scores.topic_performance,
        "v_expected_score": scores.expected_score,
        "v_weak_topics": scores.weak_topics,
        "v_weekly_score": scores.weekly_score,
    }.items():
        assert_same_table(
            spark.table(f"{prefix}_mart.{view}"), plan(spark, snapshot_dir)
        )


def test_views_reflect_current_time_and_mart_and_survive_redeploy(spark, warehouse):
    topics_df = make_df(spark, DIM_TOPIC, [topic("T01")])
    now = datetime.now(UTC)
    prefix = deploy(warehouse, topics_df, EXAM_DATE)
    external_writer = Warehouse(spark, warehouse.location)

    def load_and_count_attempts(*ages_in_days):
        rows = [answer(answered_at=now - timedelta(days)) for days in ages_in_days]
        external_writer.append(ANSWER_LOG, make_df(spark, ANSWER_LOG, rows))
        refresh_mart(external_writer, external_writer, now, days=None)
        return spark.table(f"{prefix}_mart.v_expected_score").first().total_attempts_30d

    assert load_and_count_attempts(1, 31) == 1
    assert load_and_count_attempts(1, 2) == 3
    deploy(warehouse, topics_df, EXAM_DATE)
    counts = dict(
        catalog.list_catalog_objects(warehouse, prefix)
        .select("object_name", "row_count")
        .collect()
    )
    assert (counts["answer_log"], counts["fact_answer"], counts["dim_date"]) == (
        4,
        4,
        730,
    )


def test_new_date_partitions_are_registered_without_repair_table(
    spark, warehouse, monkeypatch
):
    catalog.create_layers(warehouse, "dated")
    monkeypatch.setattr(spark, "sql", Mock(wraps=spark.sql))

    def triggers_repair(write_fn, df):
        spark.sql.reset_mock()
        write_fn(ANSWER_LOG, df)
        catalog_df = spark.table("dated_raw.answer_log").select("answer_id")
        assert_same_table(catalog_df, warehouse.read(ANSWER_LOG).select("answer_id"))
        return any(
            call.args[0].startswith("REPAIR") for call in spark.sql.call_args_list
        )

    for timestamp in ("06-28 10:00", "06-28 11:00", "06-29 10:00", "1970-01-01 00:00"):
        answers_df = make_df(spark, ANSWER_LOG, [answer(answered_at=timestamp)])
        assert not triggers_repair(warehouse.append, answers_df)
    far_future_df = answers_df.withColumn(
        "answered_at", expr("timestamp'+10000-06-01'")
    )
    assert triggers_repair(warehouse.append, far_future_df)
    assert not triggers_repair(warehouse.append, answers_df)
    assert triggers_repair(warehouse.replace, answers_df)


def test_create_layers_rejects_conflicting_or_invalid_prefix(
    spark, warehouse, tmp_path
):
    catalog.create_layers(warehouse, "taken")
    with pytest.raises(ValueError, match="another location"):
        catalog.create_layers(
            Warehouse(spark, str(tmp_path / "it's elsewhere")), "taken"
        )
    with pytest.raises(ValueError, match="database name"):
        catalog.create_layers(warehouse, "two words")


def test_seed_topics_rejects_empty_input(spark, warehouse):
    seed_topics(warehouse, make_df(spark, DIM_TOPIC, [topic("T01")]))
    with pytest.raises(ValueError, match="empty"):
        seed_topics(warehouse, make_df(spark, DIM_TOPIC, []))
    assert collect_records(warehouse.read(DIM_TOPIC)) == [topic("T01")]


def test_topics_load_from_yaml(spark, tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "list.yaml"
    template = "  - {{id: T01, major: Basics, minor: About T01, weight: {}, target_pass_rate: 0.6}}\n"
    path.write_text("topics:\n" + template.format(0.2) + template.format(1))
    assert collect_records(read_topic_list(spark, str(path))) == [topic("T01")]
    path.write_text("topics:\n  - {id: T01}\n")
    with pytest.raises(ValueError, match="major"):
        read_topic_list(spark, str(path))


def test_extend_dim_date_preserves_exam_countdown_of_existing_rows(warehouse):
    start = date(2025, 12, 28)
    extend_dim_date(warehouse, start, date(2025, 12, 29), date(2025, 12, 28))
    for end in (date(2025, 12, 30), date(2025, 12, 30), date(2020, 1, 1)):
        extend_dim_date(warehouse, start, end, date(2026, 1, 9))
    assert sorted(map(tuple, warehouse.read(DIM_DATE).collect())) == [
        (date(2025, 12, 28), 52, 1, True, 0),
        (date(2025, 12, 29), 1, 2, False, -1),
        (date(2025, 12, 30), 1, 3, False, 10),
    ]


def test_register_users_skips_existing_users(spark, warehouse):
    for timestamp in ("06-28 10:00", "05-01 10:00"):
        warehouse.append(
            ANSWER_LOG, make_df(spark, ANSWER_LOG, [answer(answered_at=timestamp)])
        )
        register_users(warehouse, warehouse)
    assert (
        collect_by_key(warehouse.read(DIM_USER), "user_id_hash")["ann"][
            "created_at"
        ].month
        == 6
    )
