"""Check that jobs processing a full log do not shuffle every answer repeatedly."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, spark_partition_id, when

from studymart.functions.dates import utc_date
from studymart.jobs import backup, refresh
from studymart.operators import facts, repetition, salts, scores, skew
from studymart.operators.skew import BloomFilter, split_by_filters
from studymart.plans import mart
from studymart.schemas import ANSWER_LOG, DIM_TOPIC, FACT_ANSWER, SHAKYO_LOG
from studymart.sources.dataset import Dataset
from studymart.sources.warehouse import Warehouse
from studymart.streaming.refresh import stream_refresh
from studymart.streaming.runner import read_log_stream
from studymart.streaming.scores import read_live_scores, stream_expected_score
from tests import awkward
from tests.support import (
    assert_same_table,
    at,
    drill,
    make_df,
    row_counts,
    settings,
    topic,
    write_parquet,
)

NOW = at("07-01 12:00")


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    """Generate synthetic answers for June with a few duplicates, outliers and late arrivals."""
    raw_dir = tmp_path_factory.mktemp("raw")
    spark.range(0, 20_000, numPartitions=2).selectExpr(
        "md5(string(if(id % 41 = 1, id - 1, id))) AS answer_id",
        "sha2(string(id % 23), 256) AS user_id_hash",
        "string(id % 101) AS question_id",
        "'T01' AS topic_id",
        f"timestamp_seconds({at('06-01 00:00').timestamp():.0f} + id * 120) AS answered_at",
        "id % 3 = 0 AS is_correct",
        "if(id % 53 = 0, 900, 30 + id % 7) AS time_sec",
        "1 + id % 5 AS confidence",
        "'in_app' AS device",
        "sha2(string(id), 256) AS session_id",
        "answered_at + if(id % 97 = 0, INTERVAL 48 HOURS, INTERVAL 0 HOURS) AS ingested_at",
    ).write.parquet(str(raw_dir / "answer_log.parquet"))
    write_parquet(raw_dir / "shakyo_log.parquet" / "0.parquet", SHAKYO_LOG, [drill()])
    return Dataset(spark, str(raw_dir))


def count_full_log_shuffles(metrics, log_df):
    """Return the shuffle bytes in ``metrics`` as a multiple of one full shuffle of ``log_df``."""
    with row_counts(log_df.sparkSession) as baseline:
        log_df.repartition("answer_id").write.format("noop").mode("append").save()
    return metrics["shuffled_bytes"] / baseline["shuffled_bytes"]


def test_split_by_filters_preserves_rows_and_matches_all_duplicate_keys(spark):
    rows = [("a", 1), ("a", 2), (None, 3), (None, 4), ("b", 5), ("c", None), ("d", 7)]
    df = spark.createDataFrame(rows, "key string, value bigint")
    matched_df, unmatched_df = split_by_filters(
        df, BloomFilter.of_frequent(df, ["key"]), col("value") == 7
    )
    assert sorted(row.value for row in matched_df.collect()) == [1, 2, 3, 4, 7]
    assert sorted(row.key for row in unmatched_df.collect()) == ["b", "c"]


def test_stream_refresh_shuffles_answers_only_on_write(spark, raw, warehouse):
    streams = [
        read_log_stream(spark, log, f"{raw.folder}/{log.name}.parquet")
        for log in (ANSWER_LOG, SHAKYO_LOG)
    ]
    with row_counts(spark) as metrics:
        query = stream_refresh(*streams, warehouse, clock=lambda: NOW)
        query.awaitTermination()
    assert_same_table(
        warehouse.read(FACT_ANSWER), facts.build_answer_facts(raw.read(ANSWER_LOG))
    )
    assert count_full_log_shuffles(metrics, raw.read(ANSWER_LOG)) < 2


def test_stream_refresh_writes_hot_date_partition_without_shuffle(
    spark, raw, warehouse, tmp_path
):
    skewed_timestamp = when(col("question_id") != "7", lit(at("06-30 10:00")))
    log_df = raw.read(ANSWER_LOG).withColumn(
        "answered_at", coalesce(skewed_timestamp, "answered_at")
    )
    log_df.coalesce(1).write.parquet(str(tmp_path / "answers"))
    answer_stream = read_log_stream(spark, ANSWER_LOG, str(tmp_path / "answers"))
    drill_stream = read_log_stream(
        spark, SHAKYO_LOG, f"{raw.folder}/shakyo_log.parquet"
    )
    with row_counts(spark) as metrics:
        stream_refresh(
            answer_stream, drill_stream, warehouse, clock=lambda: NOW
        ).awaitTermination()
    assert_same_table(warehouse.read(FACT_ANSWER), facts.build_answer_facts(log_df))
    assert count_full_log_shuffles(metrics, log_df) < 0.7


def test_upsert_updates_and_inserts_settled_answers_without_full_shuffle(
    spark, raw, warehouse
):
    answers_df = facts.build_answer_facts(raw.read(ANSWER_LOG)).localCheckpoint()
    stale_df = answers_df.where(col("answer_id").startswith("00")).withColumn(
        "time_sec", lit(1)
    )
    warehouse.append(FACT_ANSWER, stale_df)
    needs_shuffle = col("question_id") == "7"
    with row_counts(spark) as metrics:
        refresh.upsert_answers(
            warehouse,
            answers_df.where(needs_shuffle),
            settled=answers_df.where(~needs_shuffle),
        )
    assert_same_table(warehouse.read(FACT_ANSWER), answers_df)
    assert count_full_log_shuffles(metrics, raw.read(ANSWER_LOG)) < 0.5


def test_upsert_into_old_partitions_does_not_shuffle_unchanged_rows(
    spark, raw, warehouse
):
    answers_df = facts.build_answer_facts(raw.read(ANSWER_LOG)).localCheckpoint()
    warehouse.append(FACT_ANSWER, answers_df)
    is_corrected = col("answer_id").startswith("00")
    corrected_df = answers_df.withColumn(
        "confidence", when(~is_corrected, col("confidence"))
    )
    with row_counts(spark) as metrics:
        refresh.upsert_answers(warehouse, corrected_df.where(is_corrected))
    assert_same_table(warehouse.read(FACT_ANSWER), corrected_df)
    assert count_full_log_shuffles(metrics, raw.read(ANSWER_LOG)) < 0.2


def test_initial_load_shuffles_most_answers_only_on_write(spark, raw, warehouse):
    with row_counts(spark) as metrics:
        refresh.refresh_mart(raw, warehouse, NOW, days=None)
    assert_same_table(
        warehouse.read(FACT_ANSWER), facts.build_answer_facts(raw.read(ANSWER_LOG))
    )
    assert count_full_log_shuffles(metrics, raw.read(ANSWER_LOG)) < 2


@pytest.mark.parametrize("word_bits", [1, 3, 21])
def test_split_facts_are_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, word_bits
):
    monkeypatch.setattr(skew, "_FILTER_WORD_BITS", word_bits)
    log_df = make_df(spark, ANSWER_LOG, awkward.answer_log(random.Random(3), 600))
    shuffled_df, passthrough_df = facts.build_split_answer_facts(log_df)
    assert_same_table(
        shuffled_df.unionByName(passthrough_df), facts.build_answer_facts(log_df)
    )


def test_restore_shuffles_only_duplicates_outliers_and_late_arrivals(
    spark, raw, warehouse, tmp_path
):
    backups = Warehouse(spark, str(tmp_path / "backups"))
    log_df = raw.read(ANSWER_LOG)
    backup.export_logs(raw, backups)
    with row_counts(spark) as metrics:
        backup.restore(backups, warehouse, source=raw)
        lineage = backup.trace_backup_lineage(warehouse).toArrow()
    copies_df = log_df.groupBy("answer_id").agg(
        count("*").alias("n_copies"),
        utc_date(F.max("ingested_at")).alias("backup_date"),
    )
    assert_same_table(
        lineage, facts.build_answer_facts(log_df).join(copies_df, "answer_id")
    )
    assert count_full_log_shuffles(metrics, log_df) < 1


def test_live_scores_shuffle_counts_rather_than_answers(spark, raw, warehouse):
    topics_df = make_df(spark, DIM_TOPIC, [topic("T01")])
    log_df = raw.read(ANSWER_LOG.through("time_sec"))
    stream = read_log_stream(spark, ANSWER_LOG, f"{raw.folder}/answer_log.parquet")
    with row_counts(spark) as metrics:
        stream_expected_score(
            stream, topics_df, warehouse, clock=lambda: NOW
        ).awaitTermination()
    expected_df = scores.expected_score(
        scores.compute_topic_performance(
            facts.build_answer_facts(log_df), topics_df, NOW
        )
    )
    assert_same_table(read_live_scores(warehouse), expected_df)
    assert count_full_log_shuffles(metrics, log_df) < 1


def test_hourly_replay_shuffles_most_answers_only_on_write(spark, raw, warehouse):
    with row_counts(spark) as metrics:
        backup.restore_hourly_mart(raw, warehouse, at("06-01 00:00"), NOW)
    assert (
        warehouse.read(FACT_ANSWER).count()
        == facts.build_answer_facts(raw.read(ANSWER_LOG)).count()
    )
    assert count_full_log_shuffles(metrics, raw.read(ANSWER_LOG)) < 2


def test_repeat_attempts_in_small_groups_are_linked_in_one_shuffle(spark, raw):
    answers_df = facts.build_answer_facts(raw.read(ANSWER_LOG)).localCheckpoint()
    with row_counts(spark) as metrics:
        actual = repetition.repeats(answers_df).toArrow()
    n_groups = answers_df.select(*repetition.USER_QUESTION).distinct().count()
    assert actual.num_rows == answers_df.count() - n_groups
    assert count_full_log_shuffles(metrics, answers_df) < 1.5


def test_rehash_keeps_hot_user_rows_spread_across_partitions(spark):
    user_expr = "if(id % 10 > 0, 'busy', string(id % 100)) AS user_id_hash"
    df = spark.range(0, 100_000, numPartitions=8).selectExpr("id", user_expr)
    hash_pairs = [("busy", "new-busy"), ("10", "new-10")]
    mapping_df = spark.createDataFrame(
        hash_pairs, "user_id_hash string, new_hash string"
    )
    actual = (
        salts.rehash(df, mapping_df, 2)
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert sorted(actual["id"]) == list(range(100_000))
    rehashed_ids = actual[actual["salt_version"] == 2]["user_id_hash"]
    assert rehashed_ids.value_counts().to_dict() == {"new-busy": 90_000, "new-10": 1000}
    assert actual["task"].value_counts().max() < 20_000


def test_reconciliation_shuffles_only_potential_mismatches(spark, raw):
    with row_counts(spark) as metrics:
        mart.reconcile_mart(spark, raw.folder).collect()
    assert count_full_log_shuffles(metrics, raw.read(ANSWER_LOG)) < 1
