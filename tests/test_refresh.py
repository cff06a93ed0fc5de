import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from studymart.jobs.refresh import backfill, refresh_mart
from studymart.operators.facts import build_answer_facts
from studymart.operators.merge import UPDATABLE_COLUMNS
from studymart.operators.quantiles import time_quartiles
from studymart.operators.replay import replay_hourly_refreshes
from studymart.schemas import ANSWER_LOG, FACT_ANSWER, FACT_SHAKYO, SHAKYO_LOG
from studymart.sources.warehouse import Warehouse
from tests import awkward
from tests.support import (
    answer,
    assert_same_rows,
    at,
    list_parquet_files,
    drill,
    make_df,
    collect_by_key,
    collect_records,
)

NOW = at("07-01 12:00")


def append_to_log(warehouse, *rows):
    table = ANSWER_LOG if "answer_id" in rows[0] else SHAKYO_LOG
    warehouse.append(table, make_df(warehouse.spark, table, list(rows)))


def read_stored_answers(warehouse):
    return collect_by_key(warehouse.read(FACT_ANSWER), "answer_id")


@pytest.mark.parametrize(
    ("times", "flagged"),
    [
        ([10, 20, 30, 40, 50, 96], [96]),
        ([10, 20, 30, 40, 50, 95], []),
        ([10, 11, 12, 100], [100]),
        ([10, 11, 12, 100, 100], []),
        ([29, 30, 30, 30, 30, 30, 31], [29, 31]),
        ([7200], []),
    ],
)
def test_outlier_flags_use_discrete_quartiles_of_all_deliveries(spark, times, flagged):
    log_df = make_df(
        spark,
        ANSWER_LOG,
        [answer(f"id-{seconds}", time_sec=seconds) for seconds in times],
    )
    facts = collect_records(build_answer_facts(log_df))
    assert (
        sorted(row["time_sec"] for row in facts if row["time_outlier_flag"]) == flagged
    )


def test_lookback_uses_calendar_days_and_quartiles_include_older_rows(warehouse):
    older_rows = [answer(answered_at="06-23 23:59:59", time_sec=10) for _ in range(4)]
    append_to_log(
        warehouse,
        *older_rows,
        answer("edge", answered_at="06-24 00:00", time_sec=99),
        answer("future", answered_at="2027-01-01 00:00", ingested_at=None, time_sec=10),
        answer("unseen", ingested_at="07-01 12:00:01"),
    )
    refresh_mart(warehouse, warehouse, NOW)
    flags = {
        key: row["time_outlier_flag"]
        for key, row in read_stored_answers(warehouse).items()
    }
    assert flags == {"edge": True, "future": False}


def test_upsert_changes_only_updatable_columns_and_affected_partition(warehouse):
    original = answer("a", answered_at="05-05 10:00", confidence=4, device="in_app")
    append_to_log(
        warehouse, original, answer("b", answered_at="05-06 10:00", topic_id="T02")
    )
    refresh_mart(warehouse, warehouse, at("05-07 00:00"))
    files_before = list_parquet_files(warehouse.path(FACT_ANSWER))

    append_to_log(
        warehouse,
        answer("a", user_id_hash="bo", is_correct=False, time_sec=31, device="other"),
    )
    refresh_mart(warehouse, warehouse, NOW)
    row = read_stored_answers(warehouse)["a"]
    assert (row["is_correct"], row["time_sec"], row["confidence"]) == (False, 31, None)
    assert (row["user_id_hash"], row["device"]) == ("ann", "in_app")
    assert row["date_id"] == date(2026, 5, 5)
    files_after = list_parquet_files(warehouse.path(FACT_ANSWER))
    assert {file.parent.name for file in files_before ^ files_after} == {
        "date_id=2026-05-05"
    }

    refresh_mart(warehouse, warehouse, NOW)
    assert list_parquet_files(warehouse.path(FACT_ANSWER)) == files_after


def test_drill_facts_are_insert_only(warehouse):
    append_to_log(
        warehouse, drill("d"), drill("d", repetition_count=2, ingested_at="06-28 11:00")
    )
    refresh_mart(warehouse, warehouse, at("06-29 00:00"))
    append_to_log(warehouse, drill("d", repetition_count=3, executed_at="06-30 10:00"))
    refresh_mart(warehouse, warehouse, NOW)
    assert [
        row["repetition_count"] for row in collect_records(warehouse.read(FACT_SHAKYO))
    ] == [2]


def test_refresh_retry_recovers_from_partial_write(warehouse, monkeypatch):
    append_to_log(warehouse, *(answer(key, answered_at="05-05 10:00") for key in "abc"))
    refresh_mart(warehouse, warehouse, at("05-06 00:00"))
    append_to_log(warehouse, answer("a", is_correct=False), answer("new"))
    original_write = Warehouse._write

    def fail_after_partial_write(self, table, df, *args, **kwargs):
        if table is FACT_ANSWER:
            original_write(self, table, df.filter("answer_id = 'a'"), *args, **kwargs)
        raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Warehouse, "_write", fail_after_partial_write)
        refresh_mart(warehouse, warehouse, NOW)
    assert [*read_stored_answers(warehouse)] == ["a"]

    refresh_mart(warehouse, warehouse, NOW)
    outcomes = {
        key: row["is_correct"] for key, row in read_stored_answers(warehouse).items()
    }
    assert outcomes == {"a": False, "b": True, "c": True, "new": True}


def test_refresh_accepts_precomputed_quartiles(spark, warehouse):
    append_to_log(warehouse, answer("a"), answer("no-quartiles", topic_id="T02"))
    quartiles_df = time_quartiles(make_df(spark, ANSWER_LOG, [answer(time_sec=5)]))
    refresh_mart(warehouse, warehouse, NOW, quartiles=quartiles_df)
    flags = {
        key: row["time_outlier_flag"]
        for key, row in read_stored_answers(warehouse).items()
    }
    assert flags == {"a": True, "no-quartiles": False}


def test_backfill_is_idempotent_and_does_not_modify_logs(warehouse):
    append_to_log(
        warehouse,
        answer("a"),
        answer("a", time_sec=9, ingested_at="06-29 00:00"),
        answer("b"),
    )
    append_to_log(warehouse, drill("d"), drill("d"))
    log_files = list_parquet_files(f"{warehouse.location}/raw")
    for _ in range(2):
        backfill(warehouse, warehouse)
        times = {
            key: row["time_sec"] for key, row in read_stored_answers(warehouse).items()
        }
        assert times == {"a": 9, "b": 30}
        assert warehouse.read(FACT_SHAKYO).count() == 1
    assert list_parquet_files(f"{warehouse.location}/raw") == log_files


def apply_reference_refresh(mart, log, now):
    def dedup_sort_key(row):
        return [
            (row[n] is not None, row[n]) for n in ["ingested_at", *ANSWER_LOG.names]
        ]

    ingested_rows = [
        row for row in log if row["ingested_at"] is None or row["ingested_at"] <= now
    ]
    times = defaultdict(list)
    for row in ingested_rows:
        times[row["user_id_hash"], row["topic_id"]].append(row["time_sec"])
    lookback_rows = [
        row
        for row in ingested_rows
        if (now.date() - row["answered_at"].date()).days <= 7
    ]
    for key, row in {
        row["answer_id"]: row for row in sorted(lookback_rows, key=dedup_sort_key)
    }.items():
        group = sorted(times[row["user_id_hash"], row["topic_id"]])
        q1 = group[-(-len(group) // 4) - 1]
        q3 = group[-(-3 * len(group) // 4) - 1]
        is_inlier = q1 - 1.5 * (q3 - q1) <= row["time_sec"] <= q3 + 1.5 * (q3 - q1)
        fact = row | {
            "date_id": row["answered_at"].date(),
            "time_outlier_flag": not is_inlier,
        }
        mart.setdefault(key, {name: fact[name] for name in FACT_ANSWER.names})
        mart[key].update({name: fact[name] for name in UPDATABLE_COLUMNS})


def test_replay_matches_sequential_hourly_refreshes(spark):
    log = awkward.answer_log(random.Random(5), 600)
    mart, now = {}, at("05-01 07:00")
    while now <= NOW:
        apply_reference_refresh(mart, log, now)
        now += timedelta(hours=1)
    replayed_df = replay_hourly_refreshes(
        make_df(spark, ANSWER_LOG, log), at("05-01 06:10"), NOW
    )
    assert_same_rows(collect_records(replayed_df), list(mart.values()))
