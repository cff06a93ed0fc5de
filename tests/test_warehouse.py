from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error

from studymart.schemas import ANSWER_LOG, DIM_TOPIC
from studymart.session import run_concurrently, unless_configured
from studymart.sources.generations import read_with_schema_evolution
from studymart.sources.scratch import checkpoint, new_scratch_path
from studymart.sources.warehouse import Warehouse
from tests.support import (
    answer,
    list_parquet_files,
    make_df,
    collect_by_key,
    collect_records,
    settings,
    topic,
    write_parquet,
)


def test_unwritten_table_reads_as_empty_with_schema(warehouse):
    df = warehouse.read(ANSWER_LOG)
    assert df.count() == 0
    assert df.schema.simpleString() == ANSWER_LOG.stored_schema.simpleString()


def test_log_is_partitioned_by_utc_date_and_sorted_within_files(spark, warehouse):
    initial_rows = [
        answer(user_id_hash=user, topic_id=topic_id, answered_at="06-01 23:59")
        for topic_id in ("T09", "T01")
        for user in "cab"
    ]
    warehouse.append(ANSWER_LOG, make_df(spark, ANSWER_LOG, initial_rows))
    (file,) = list_parquet_files(warehouse.location)
    assert file.parent.name == "date_id=2026-06-01"
    sort_keys = [
        (row["user_id_hash"], row["topic_id"])
        for row in pq.read_table(file).to_pylist()
    ]
    assert sort_keys == sorted(sort_keys)

    timestamps = ["06-01 00:00", "0001-01-01 00:00", "9999-12-31 23:59"]
    warehouse.append(
        ANSWER_LOG,
        make_df(spark, ANSWER_LOG, [answer(answered_at=ts) for ts in timestamps]),
    )
    assert file in list_parquet_files(warehouse.location)
    counts = dict(warehouse.read(ANSWER_LOG).groupBy("date_id").count().collect())
    assert counts == {date(2026, 6, 1): 7, date.min: 1, date.max: 1}


def test_null_in_required_column_fails_entire_write(spark, warehouse):
    with pytest.raises(Exception, match="answer_log.question_id must not be null"):
        warehouse.append(
            ANSWER_LOG, make_df(spark, ANSWER_LOG, [answer(), answer(question_id=None)])
        )
    assert warehouse.is_empty(ANSWER_LOG)


def test_orphaned_files_from_killed_job_are_not_committed(spark, warehouse):
    orphaned_file = (
        "_temporary/0/task_20260701_0001_m_000000/date_id=2026-06-28/part-0.parquet"
    )
    write_parquet(
        Path(warehouse.path(ANSWER_LOG), orphaned_file), ANSWER_LOG, [answer("a")]
    )
    warehouse.append(ANSWER_LOG, make_df(spark, ANSWER_LOG, [answer("a")]))
    assert warehouse.read(ANSWER_LOG).count() == 1


def test_externally_written_files_are_never_overwritten(spark, warehouse):
    external_file = Path(warehouse.path(DIM_TOPIC), "theirs.parquet")
    write_parquet(external_file, DIM_TOPIC, [topic("T01")])
    topics_df = make_df(spark, DIM_TOPIC, [topic("T02")])
    warehouse.append(DIM_TOPIC, topics_df)
    for overwrite in (warehouse.replace, warehouse.rewrite):
        with pytest.raises(ValueError, match="didn't write"):
            overwrite(DIM_TOPIC, topics_df)
    assert external_file.exists()


def test_recover_completes_rewrite_that_failed_during_overwrite(
    spark, warehouse, monkeypatch
):
    warehouse.append(DIM_TOPIC, make_df(spark, DIM_TOPIC, [topic("T01"), topic("T02")]))
    original_write = Warehouse._write

    def fail_after_partial_write(self, table, rows, *args, **kwargs):
        original_write(self, table, rows.limit(1), *args, **kwargs)
        raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Warehouse, "_write", fail_after_partial_write)
        warehouse.rewrite(
            DIM_TOPIC, warehouse.read(DIM_TOPIC).withColumn("weight", lit(2))
        )
    assert warehouse.read(DIM_TOPIC).count() == 1

    warehouse.append(DIM_TOPIC, make_df(spark, DIM_TOPIC, [topic("T03")]))
    warehouse.recover(DIM_TOPIC)
    weights = dict(warehouse.read(DIM_TOPIC).select("topic_id", "weight").collect())
    assert weights == {"T01": 2, "T02": 2, "T03": 1}


def test_rewrite_failure_during_staging_leaves_table_unchanged(spark, warehouse):
    warehouse.append(DIM_TOPIC, make_df(spark, DIM_TOPIC, [topic("T01")]))
    failing_df = warehouse.read(DIM_TOPIC).withColumn(
        "weight", raise_error(col("topic_id"))
    )
    with pytest.raises(Exception, match="T01"):
        warehouse.rewrite(DIM_TOPIC, failing_df)
    warehouse.recover(DIM_TOPIC)
    assert collect_records(warehouse.read(DIM_TOPIC)) == [topic("T01")]


def test_schema_evolution_reads_old_and_new_files_as_one_table(spark, tmp_path):
    log_dir = tmp_path / "log"
    write_parquet(
        log_dir / "z-old" / "a.parquet",
        ANSWER_LOG.through("confidence"),
        [answer("old")],
    )
    write_parquet(
        log_dir / "new" / "a.parquet", ANSWER_LOG, [answer("new", device="in_app")]
    )
    assert collect_by_key(
        read_with_schema_evolution(spark, ANSWER_LOG, str(log_dir)), "answer_id"
    ) == {
        "old": answer("old"),
        "new": answer("new", device="in_app"),
    }

    write_parquet(log_dir / "cut.parquet", ANSWER_LOG.through("is_correct"), [answer()])
    with pytest.raises(
        ValueError, match="cut.parquet lacks required columns: time_sec"
    ):
        read_with_schema_evolution(spark, ANSWER_LOG, str(log_dir))


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    assert checkpoint(spark.range(3)).count() == 3
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir)
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


@pytest.mark.parametrize("master", ["yarn", "k8s://host", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_config_defaults_preserve_session_values_and_are_unset_on_exit(spark):
    with settings(spark, {"example.chosen": "mine"}):
        with unless_configured(
            spark, {"example.chosen": "default", "example.open": "default"}
        ):
            assert spark.conf.get("example.chosen") == "mine"
            assert spark.conf.get("example.open") == "default"
        assert spark.conf.get("example.chosen") == "mine"
        assert spark.conf.get("example.open", None) is None


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [1, 2]) == [1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
