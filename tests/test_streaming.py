"""Test streaming jobs under restarts, replays, compaction and out-of-order file arrival."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest

from studymart.jobs.ingest import ingest as ingest_files
from studymart.operators import facts as batch_facts
from studymart.operators.quantiles import time_quartiles, with_fences
from studymart.operators.scores import expected_score, compute_topic_performance
from studymart.schemas import (
    ANSWER_LOG,
    ANSWERS,
    DIM_TOPIC,
    FACT_ANSWER,
    FACT_SHAKYO,
    QUARANTINE,
    SHAKYO_LOG,
)
from studymart.sources.requests import stream_payloads
from studymart.streaming import (
    daily_count,
    ingest,
    quartiles,
    rate_limit,
    refresh,
    runner,
    scores,
)
from studymart.streaming.batch_table import BatchTable
from tests import awkward
from tests.support import (
    ANSWER_BODY,
    AUDIENCE,
    DRILL_BODY,
    SALT,
    answer,
    assert_same_table,
    at,
    list_parquet_files,
    get_executed_plan,
    make_df,
    collect_by_key,
    collect_records,
    request,
    row_counts,
    topic,
    write_requests,
    write_parquet,
)

NOW = at("07-01 12:00")


@pytest.fixture(autouse=True)
def rough_conditions(monkeypatch):
    """Fail batches 1 and 2 once between write and commit, and compact tables before batch 2."""
    exempt_batch_ids = {0}

    def start_with_failures(stream, name, warehouse, write, every):
        def write_then_fail(batch_df, batch_id):
            write(batch_df, batch_id)
            if batch_id not in exempt_batch_ids:
                exempt_batch_ids.add(batch_id)
                raise ConnectionError("lost before the commit")

        return runner.start(stream, name, warehouse, write_then_fail, every)

    for module in (daily_count, ingest, quartiles, rate_limit, refresh, scores):
        monkeypatch.setattr(module, "start", start_with_failures)
        for name, value in vars(module).items():
            if isinstance(value, BatchTable):
                monkeypatch.setattr(module, name, replace(value, check_every=2))


def run_batch_with_replay(start_query, batch_id):
    """Process the pending micro-batch, expecting one failure and a replay except for batch 0."""
    if batch_id:
        with pytest.raises(Exception, match="lost before the commit"):
            start_query().awaitTermination()
    start_query().awaitTermination()


def split_into_three_batches(rows):
    shuffled = random.Random(3).sample(rows, len(rows))
    return [shuffled[i::3] for i in range(3)]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def answers(spark, inbox):
    return runner.read_log_stream(spark, ANSWER_LOG, str(inbox))


def feed_batches(start_query, inbox, batches):
    """Write and process each batch of answers, yielding all rows delivered so far."""
    delivered_rows = []
    for batch_id, rows in enumerate(batches):
        write_parquet(inbox / f"{batch_id}.parquet", ANSWER_LOG, rows)
        run_batch_with_replay(start_query, batch_id)
        delivered_rows += rows
        yield delivered_rows


def is_timely(row, time="answered_at"):
    return (
        not row["ingested_at"]
        or (row["ingested_at"].date() - row[time].date()).days <= 7
    )


LOG = awkward.answer_log(random.Random(2), 400)


def test_outlier_fences_update_after_each_batch(spark, warehouse, inbox, answers):
    start_query = partial(quartiles.stream_time_quartiles, answers, warehouse)
    for delivered_rows in feed_batches(
        start_query, inbox, split_into_three_batches(LOG)
    ):
        expected_df = with_fences(
            time_quartiles(make_df(spark, ANSWER_LOG, delivered_rows))
        )
        assert_same_table(quartiles.TIME_FENCES.current(warehouse), expected_df)
    partition_dirs = Path(warehouse.path(quartiles.TIME_FENCES.table)).glob(
        "batch_id=*"
    )
    assert sorted(path.name for path in partition_dirs) == ["batch_id=1", "batch_id=2"]


def test_daily_counts_update_after_each_batch(warehouse, inbox, answers):
    start_query = partial(daily_count.stream_daily_count, answers, warehouse)
    for delivered_rows in feed_batches(
        start_query, inbox, split_into_three_batches(LOG)
    ):
        distinct_keys = {
            (row["user_id_hash"], row["answered_at"].date(), row["answer_id"])
            for row in filter(is_timely, delivered_rows)
        }
        actual = daily_count.DAILY_COUNTS.current(warehouse).collect()
        assert {row[:2]: row[2] for row in actual} == Counter(
            key[:2] for key in distinct_keys
        )


def test_live_scores_update_after_each_batch_as_of_current_time(
    spark, warehouse, inbox, answers
):
    topics_df = make_df(
        spark, DIM_TOPIC, [topic("T01", 0.7), topic("T02", 0.2), topic("T04", 0.0)]
    )
    batches = split_into_three_batches(LOG)
    batches[0].append(answer("moves", user_id_hash="leaves"))
    batches[1].append(answer("moves", user_id_hash="joins", ingested_at="06-29 00:00"))
    clock_times = [NOW, at("07-09 00:00"), at("06-30 00:00")]
    start_query = partial(
        scores.stream_expected_score,
        answers,
        topics_df,
        warehouse,
        clock=lambda: clock_times[0],
    )
    for delivered_rows in feed_batches(start_query, inbox, batches):
        facts_df = batch_facts.build_answer_facts(
            make_df(spark, ANSWER_LOG, delivered_rows)
        )
        expected_df = expected_score(
            compute_topic_performance(facts_df, topics_df, clock_times.pop(0))
        )
        assert_same_table(scores.read_live_scores(warehouse), expected_df)
    assert "leaves" not in collect_by_key(
        scores.read_live_scores(warehouse), "user_id_hash"
    )


def test_stream_refresh_keeps_latest_records_within_lookback(
    spark, warehouse, inbox, answers, tmp_path
):
    drill_log = awkward.shakyo_log(random.Random(2), 60)
    write_parquet(tmp_path / "drills" / "0.parquet", SHAKYO_LOG, drill_log[::2])
    drill_stream = runner.read_log_stream(spark, SHAKYO_LOG, str(tmp_path / "drills"))
    start_query = partial(
        refresh.stream_refresh, answers, drill_stream, warehouse, clock=lambda: NOW
    )
    for batch_id, _ in enumerate(
        feed_batches(start_query, inbox, split_into_three_batches(LOG))
    ):
        write_parquet(
            tmp_path / "drills" / f"{batch_id + 1}.parquet", SHAKYO_LOG, drill_log
        )

    stored_df = warehouse.read(FACT_ANSWER)
    within_lookback_df = make_df(spark, ANSWER_LOG, list(filter(is_timely, LOG)))
    upsert_columns = ["answer_id", "is_correct", "time_sec", "confidence"]
    latest_df = batch_facts.dedup_latest(within_lookback_df, ANSWERS)
    assert_same_table(
        stored_df.select(upsert_columns), latest_df.select(upsert_columns)
    )

    id_counts = Counter(row["answer_id"] for row in LOG)
    expected_by_id = collect_by_key(
        batch_facts.build_answer_facts(make_df(spark, ANSWER_LOG, LOG)), "answer_id"
    )
    recent_rows = [
        row for row in collect_records(stored_df) if row["date_id"] >= date(2026, 6, 24)
    ]
    unique_rows = [row for row in recent_rows if id_counts[row["answer_id"]] == 1]
    assert unique_rows and all(
        row == expected_by_id[row["answer_id"]] for row in unique_rows
    )

    expected_drill_ids = {
        row["shakyo_id"] for row in drill_log if is_timely(row, "executed_at")
    }
    assert (
        set(collect_by_key(warehouse.read(FACT_SHAKYO), "shakyo_id"))
        == expected_drill_ids
    )


def test_stream_ingest_stores_each_request_exactly_once(spark, warehouse, inbox):
    start_query = partial(
        ingest.stream_ingest,
        stream_payloads(spark, str(inbox)),
        warehouse,
        AUDIENCE,
        SALT,
    )
    for batch_id, received_at in enumerate(
        ["06-28 10:00", "01-01 00:00", "06-28 10:00"]
    ):
        request_args = [(ANSWER_BODY, "answer"), (DRILL_BODY, "shakyo"), ("", "ping")]
        write_requests(
            inbox / f"{batch_id}.jsonl",
            [request(*args, received_at=received_at) for args in request_args],
        )
        run_batch_with_replay(start_query, batch_id)
    for table in (ANSWER_LOG, SHAKYO_LOG, QUARANTINE):
        assert len(collect_by_key(warehouse.read(table), "request_id")) == 3


def test_each_minute_over_rate_limit_alerts_once(spark, warehouse, inbox):
    request_stream = stream_payloads(spark, str(inbox))
    start_query = partial(
        rate_limit.stream_rate_limit, request_stream, warehouse, AUDIENCE, SALT
    )
    batches = [
        {"10:00:59": 100, "10:01:00": 60},
        {"10:01:30": 41},
        {"10:01:59": 4, "10:02:00": 105},
    ]
    for batch_id, batch in enumerate(batches):
        requests = [
            request("", received_at=f"06-28 {time}")
            for time, n in batch.items()
            for _ in range(n)
        ]
        write_requests(
            inbox / f"{batch_id}.jsonl",
            [*requests, request("", aud="other"), request("", sub="")],
        )
        run_batch_with_replay(start_query, batch_id)
        assert warehouse.read(rate_limit.RATE_ALERTS).count() == batch_id
    (rates,) = collect_records(rate_limit.get_request_rates(warehouse))
    assert [*rates.values()][1:] == [310, 105, at("06-28 10:01"), 2, 10]


def test_late_arriving_burst_is_counted_and_alerts_once(spark, warehouse, inbox):
    request_stream = stream_payloads(spark, str(inbox))
    start_query = partial(
        rate_limit.stream_rate_limit, request_stream, warehouse, AUDIENCE, SALT
    )
    for batch_id, (day, n) in enumerate([("06-28", 1), ("06-28", 1), ("06-20", 150)]):
        requests = [request("", received_at=f"{day} 10:00") for _ in range(n)]
        write_requests(inbox / f"{batch_id}.jsonl", requests)
        run_batch_with_replay(start_query, batch_id)
    (rates,) = collect_records(rate_limit.get_request_rates(warehouse))
    assert [*rates.values()][1:] == [152, 150, at("06-20 10:00"), 1, 50]
    assert warehouse.read(rate_limit.RATE_ALERTS).count() == 1


def test_stream_ingest_skips_requests_loaded_by_batch_ingest(
    spark, warehouse, inbox, monkeypatch
):
    monkeypatch.setattr(ingest, "start", runner.start)
    for i in range(3):
        write_requests(inbox / f"{i}.jsonl", [request(ANSWER_BODY), request("broken")])
    ingest_files(str(inbox), warehouse, AUDIENCE, SALT)
    request_stream = stream_payloads(spark, str(inbox), max_files=1)
    ingest.stream_ingest(request_stream, warehouse, AUDIENCE, SALT).awaitTermination()
    for table in (ANSWER_LOG, QUARANTINE):
        assert len(collect_by_key(warehouse.read(table), "request_id")) == 3


def test_small_batch_avoids_full_state_scan(
    spark, warehouse, inbox, answers, monkeypatch
):
    monkeypatch.setattr(scores, "start", runner.start)
    topics_df = make_df(spark, DIM_TOPIC, [topic("T01")])
    history = [
        answer(user_id_hash=f"user-{i // 2}", time_sec=i % 2) for i in range(60_000)
    ]
    start_query = partial(
        scores.stream_expected_score, answers, topics_df, warehouse, clock=lambda: NOW
    )
    correction = history[777] | {"is_correct": False, "ingested_at": NOW}
    for batch_id, rows in enumerate([history, [correction]]):
        write_parquet(inbox / f"{batch_id}.parquet", ANSWER_LOG, rows)
        with row_counts(spark) as metrics:
            start_query().awaitTermination()
    one_page_per_file_limit = 500 * len(
        list_parquet_files(f"{warehouse.location}/state")
    )
    assert metrics["read"] < min(one_page_per_file_limit, len(history))
    assert scores.read_live_scores(warehouse).filter("expected_score = 50").count() == 1


def test_small_batch_does_not_trigger_compaction_of_large_table(spark, warehouse):
    counts_table = replace(daily_count.DAILY_COUNTS, check_every=1)
    partition_counts = []
    for batch_id, n_learners in enumerate([20_000, 1, 20_000, 1]):
        batch_df = spark.range(n_learners, numPartitions=1).selectExpr(
            "md5(string(id)) AS user_id_hash",
            "DATE '2026-07-01' AS date_id",
            "1 AS n_answers",
        )
        counts_table.tidy(warehouse, batch_id)
        counts_table.record(warehouse, batch_id, batch_df)
        partition_counts.append(
            len(list(Path(warehouse.path(counts_table.table)).glob("batch_id=*")))
        )
    assert partition_counts == [1, 2, 3, 2]
    histogram_df = counts_table.current(warehouse).groupBy("n_answers").count()
    assert dict(histogram_df.collect()) == {4: 1, 2: 19_999}


def test_max_files_splits_backlog_into_micro_batches(spark, warehouse, inbox):
    batch_sizes = []
    for i in range(3):
        write_parquet(inbox / f"{i}.parquet", ANSWER_LOG, [answer()])
    stream = runner.read_log_stream(spark, ANSWER_LOG, str(inbox), max_files=2)
    query = runner.start(
        stream, "probe", warehouse, lambda df, _: batch_sizes.append(df.count()), None
    )
    query.awaitTermination()
    assert batch_sizes == [2, 1]


def test_micro_batches_keep_adaptive_execution_for_skew_handling(
    warehouse, inbox, answers
):
    plans = []
    write_parquet(inbox / "0.parquet", ANSWER_LOG, [answer()])

    def capture_plan(batch_df, batch_id):
        plans.append(get_executed_plan(batch_df.groupBy("topic_id").count()))

    runner.start(answers, "probe", warehouse, capture_plan, None).awaitTermination()
    assert "AdaptiveSparkPlan" in plans[0]
