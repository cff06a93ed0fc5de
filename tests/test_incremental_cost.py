"""Test that the cost of recurring jobs scales with the incremental load, not the full history."""

import re

import pytest
from pyspark.sql.functions import col, expr

from studymart.jobs.refresh import backfill, refresh_mart
from studymart.plans import logs, mart
from studymart.plans.snapshot import Snapshot
from studymart.schemas import (
    ANSWER_LOG,
    DIM_TOPIC,
    FACT_ANSWER,
    FACT_SHAKYO,
    SHAKYO_LOG,
    USER,
)
from studymart.sources.warehouse import Warehouse
from tests.support import (
    answer,
    at,
    drill,
    get_executed_plan,
    make_df,
    collect_by_key,
    row_counts,
    settings,
    topic,
)

NOW = at("07-01 12:00")
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def measure_refresh_shuffle(spark, warehouse, n_historical):
    """Return the number of rows shuffled when merging a fixed batch into the mart.

    The mart is first seeded with ``n_historical`` events per log from other learners.
    """
    seed_rows = {
        ANSWER_LOG: answer(answered_at="03-01 10:00"),
        SHAKYO_LOG: drill(executed_at="03-01 10:00"),
    }
    for log, row in seed_rows.items():
        history_df = make_df(spark, log, [row]).selectExpr(
            "*", f"explode(sequence(1, {n_historical})) AS n"
        )
        key_exprs = dict.fromkeys([log.names[0], USER], expr("md5(string(n))"))
        warehouse.append(log, history_df.withColumns(key_exprs))
    warehouse.append(
        ANSWER_LOG, make_df(spark, ANSWER_LOG, [answer("a", answered_at="04-01 10:00")])
    )
    backfill(warehouse, warehouse)

    warehouse.append(
        ANSWER_LOG, make_df(spark, ANSWER_LOG, [answer("a", time_sec=31), answer("b")])
    )
    warehouse.append(SHAKYO_LOG, make_df(spark, SHAKYO_LOG, [drill("c")]))
    with settings(spark, NO_BROADCAST_SETTINGS), row_counts(spark) as metrics:
        refresh_mart(warehouse, warehouse, NOW)

    upserted_row = collect_by_key(
        warehouse.read(FACT_ANSWER).filter(col(USER) == "ann"), "answer_id"
    )["a"]
    assert (upserted_row["answered_at"], upserted_row["time_sec"]) == (
        at("04-01 10:00"),
        31,
    )
    assert warehouse.read(FACT_SHAKYO).count() == n_historical + 1
    return metrics["shuffled"]


def test_refresh_shuffle_does_not_grow_with_history(spark, tmp_path):
    small_history_shuffle, large_history_shuffle = (
        measure_refresh_shuffle(spark, Warehouse(spark, str(tmp_path / str(n))), n)
        for n in (2_000, 20_000)
    )
    assert 0 < small_history_shuffle == large_history_shuffle < 100


@pytest.mark.parametrize(
    ("report", "tables"),
    [
        (mart.reconcile_mart, [ANSWER_LOG]),
        (logs.delivery_audit, [ANSWER_LOG, SHAKYO_LOG]),
    ],
)
def test_audit_scans_each_log_at_most_three_times(spark, sample_dir, report, tables):
    n_rows = sum(Snapshot(spark, sample_dir).read(table).count() for table in tables)
    with row_counts(spark) as metrics:
        report(spark, sample_dir).collect()
    assert n_rows <= metrics["read"] < 3.1 * n_rows


def test_scan_user_answers_reads_fact_table_with_predicate_pushdown(spark, warehouse):
    warehouse.append(DIM_TOPIC, make_df(spark, DIM_TOPIC, [topic("T01")]))
    rows = [
        answer("timely"),
        answer("late", answered_at="01-05 10:00"),
        answer(user_id_hash="bo"),
    ]
    warehouse.append(ANSWER_LOG, make_df(spark, ANSWER_LOG, rows))
    refresh_mart(warehouse, warehouse, NOW)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        answers_df = logs.scan_user_answers(spark, warehouse.location, "ann")
        plan = get_executed_plan(answers_df)
    assert [*collect_by_key(answers_df, "answer_id")] == ["timely"]
    assert "EqualTo(user_id_hash,ann)" in plan and not re.search(
        "answer_log|Exchange", plan
    )
