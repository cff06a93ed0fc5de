"""Check that skew-handling operators return exact results and spread hot keys across tasks."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lit, spark_partition_id, struct

from studymart.operators import facts, quantiles, scores
from studymart.operators.skew import as_of_join, with_previous
from studymart.plans import scores as score_plans
from studymart.schemas import ANSWER_LOG, DIM_TOPIC, FACT_ANSWER
from tests.support import (
    answer,
    assert_same_table,
    at,
    list_parquet_files,
    get_executed_plan,
    make_df,
    settings,
    topic,
)

NOW = at("07-01 12:00")

# Lower the size thresholds so a few megabytes behave like a table too large for a single task.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture
def lopsided_log(spark):
    """Build a skewed log for one topic and date, with 90% of answers from a single user."""
    literals = {
        name: lit(value) for name, value in answer(confidence=3).items() if value
    }
    return (
        spark.range(0, 100_000, numPartitions=8)
        .withColumns(literals | dict.fromkeys(["device", "session_id"], lit("")))
        .withColumns(
            {
                "answer_id": expr("md5(string(id))"),
                "user_id_hash": expr("if(id % 10 = 0, string(id % 997), 'shared')"),
                "time_sec": expr("pmod(xxhash64(id), 7201)"),
            }
        )
        .select(*ANSWER_LOG.names)
    )


def test_quartile_join_splits_skewed_user_partition(spark, lopsided_log):
    topics_df = make_df(spark, DIM_TOPIC, [topic("T01")])
    with settings(spark, LARGE_DATA_SETTINGS):
        plan = get_executed_plan(
            scores.compute_topic_performance(
                facts.build_answer_facts(lopsided_log), topics_df, NOW
            )
        )
    assert "Join(skew=true) [_digest" in plan


def test_hot_date_partition_is_written_by_multiple_tasks(
    spark, warehouse, lopsided_log
):
    with settings(spark, LARGE_DATA_SETTINGS):
        warehouse.append(ANSWER_LOG, lopsided_log)
    assert len(list_parquet_files(warehouse.location)) >= 8


def test_topic_performance_prunes_partitions_and_columns(spark, warehouse):
    rows = [answer(answered_at=NOW - timedelta(days)) for days in (0, 30, 31, 90)]
    warehouse.append(
        FACT_ANSWER, facts.build_answer_facts(make_df(spark, ANSWER_LOG, rows))
    )
    topics_df = make_df(spark, DIM_TOPIC, [topic("T01")])
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            scores.compute_topic_performance(
                warehouse.read(FACT_ANSWER), topics_df, NOW
            )
        )
    assert ">= 2026-06-01)" in plan.partition("PartitionFilters")[2]
    assert "GreaterThanOrEqual(answered_at" in plan
    assert "answer_id" not in plan and "question_id" not in plan


def test_expected_score_runs_in_jvm_and_prunes_unused_columns(spark, sample_dir):
    plan = get_executed_plan(score_plans.expected_score(spark, sample_dir))
    for forbidden in (
        "Python",
        "session_id",
        "SinglePartition",
        "Cartesian",
        "NestedLoop",
    ):
        assert forbidden not in plan


def test_quartiles_share_one_percentile_aggregation(lopsided_log):
    plan = get_executed_plan(quantiles.time_quartiles(lopsided_log))
    assert plan.count("partial_percentile_disc") == 1


def test_with_previous_matches_window_lag(spark):
    rng = random.Random(1)
    offsets = [0, 0, 1e-6, 5, 599]
    rows = [
        answer(
            f"{rng.choice(['', '0', 'a', 'é', '😀'])}{number or ''}",
            user_id_hash=rng.choice(["hot", "hot", str(rng.randrange(300))]),
            answered_at=at("1970-01-01 00:00")
            + timedelta(minutes=10 * rng.randrange(-9, 9), seconds=rng.choice(offsets)),
        )
        for number in range(3000)
    ]
    log_df = make_df(spark, ANSWER_LOG, rows)
    lag_columns = ["answer_id", "confidence"]
    window = Window.partitionBy("user_id_hash").orderBy("answered_at", "answer_id")
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_same_table(
            with_previous(
                log_df, ["user_id_hash"], "answered_at", "answer_id", lag_columns
            ),
            log_df.withColumn("previous", lag(struct(*lag_columns)).over(window)),
        )


def test_with_previous_spreads_hot_key_with_identical_timestamps_across_tasks(
    spark, lopsided_log
):
    lagged_df = with_previous(
        lopsided_log, ["user_id_hash"], "answered_at", "answer_id", ["time_sec"]
    )
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "32"}):
        partition_counts = (
            lagged_df.groupBy(spark_partition_id()).agg(F.count("previous")).collect()
        )
    sizes = [count for _, count in partition_counts]
    assert sum(sizes) == 100_000 - 998
    assert max(sizes) < 20_000


def test_as_of_join_matches_latest_valid_row(spark):
    events_df = spark.createDataFrame(
        [("ann", date(2026, 1, day)) for day in (1, 2, 4, 5, 5)]
        + [("bo", date(2026, 1, 9))],
        ["user", "day"],
    )
    history_df = spark.createDataFrame(
        [("ann", date(2026, 1, 2), 10), ("ann", date(2026, 1, 5), None)],
        ["user", "since", "value"],
    )
    joined_df = as_of_join(events_df, history_df, ["user"], "day", "since").orderBy(
        "user", "day"
    )
    assert [row.value for row in joined_df.collect()] == [
        None,
        10,
        10,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("percent", [1, 50, 95, 100])
def test_exact_percentile_matches_nearest_rank_of_sorted_values(spark, percent):
    rng = random.Random(percent)
    groups = {
        f"{size}-{bits}": [rng.randrange(-(2**bits), 2**bits) for _ in range(size)]
        for size in (1, 20, 101, 1000)
        for bits in (1, 21, 41, 63)
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "name string, value bigint")
    assert dict(
        quantiles.exact_percentile(df, ["name"], "value", percent).collect()
    ) == {
        name: sorted(values)[-(-len(values) * percent // 100) - 1]
        for name, values in groups.items()
    }
