from datetime import date

import pytest

from studymart.jobs import backup
from studymart.jobs.backup import export_logs, restore
from studymart.jobs.rotate import rotate_salt
from studymart.operators.salts import build_hash_mapping
from studymart.plans.snapshot import AUDIENCE, DEMO_SALT, NEXT_DEMO_SALT
from studymart.schemas import (
    ANSWER_LOG,
    FACT_SHAKYO,
    REQUESTS,
    SHAKYO_LOG,
    USER,
    with_salt_version,
)
from studymart.sources.dataset import Dataset
from studymart.sources.warehouse import Warehouse
from tests.support import (
    answer,
    assert_same_table,
    list_parquet_files,
    make_df,
    collect_records,
)


@pytest.fixture
def backups(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "backups"))


@pytest.fixture
def target(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "target"))


def test_restored_logs_match_source(spark, awkward_dir, backups, target):
    source = Dataset(spark, awkward_dir)
    export_logs(source, backups)
    restore(backups, target)
    for log in (ANSWER_LOG, SHAKYO_LOG):
        assert_same_table(target.read(log).select(*log.names), source.read(log))
    assert target.read(FACT_SHAKYO).count() == 200
    with pytest.raises(ValueError, match="empty location"):
        restore(backups, target)


def test_reexport_overwrites_only_requested_partitions(
    spark, warehouse, backups, target
):
    ingest_times = ["06-28 23:59", "06-29 00:00", None]
    warehouse.append(
        ANSWER_LOG,
        make_df(spark, ANSWER_LOG, [answer(ingested_at=ts) for ts in ingest_times]),
    )
    export_logs(warehouse, backups)
    original_files = list_parquet_files(backups.location)
    export_logs(warehouse, backups, [date(2026, 6, 29), None])
    unchanged_files = original_files & list_parquet_files(backups.location)
    assert [file.parent.name for file in unchanged_files] == ["backup_date=2026-06-28"]
    restore(backups, target, source=warehouse)


def test_restore_validation_detects_missing_partition(
    spark, warehouse, backups, target
):
    rows = [answer(ingested_at="06-28 10:00"), answer(ingested_at="06-29 10:00")]
    warehouse.append(ANSWER_LOG, make_df(spark, ANSWER_LOG, rows))
    export_logs(warehouse, backups, [date(2026, 6, 28)])
    with pytest.raises(RuntimeError, match="restored 1 rows, expected 2"):
        restore(backups, target, source=warehouse)


def test_interrupted_restore_can_be_retried(
    spark, warehouse, backups, target, monkeypatch
):
    def raise_connection_error(*_, **__):
        raise ConnectionError

    warehouse.append(ANSWER_LOG, make_df(spark, ANSWER_LOG, [answer(), answer()]))
    export_logs(warehouse, backups)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(backup, "backfill", raise_connection_error)
        restore(backups, target)
    restore(backups, target, source=warehouse)
    assert target.read(ANSWER_LOG).count() == 2


def test_rotation_changes_only_user_hashes_and_is_idempotent(
    spark, awkward_dir, warehouse, target
):
    source = Dataset(spark, awkward_dir)
    mapping_df = build_hash_mapping(
        source.read(REQUESTS), AUDIENCE, DEMO_SALT, NEXT_DEMO_SALT
    )
    rotate_salt({ANSWER_LOG: source.read(ANSWER_LOG)}, mapping_df, warehouse)
    rotated_df = warehouse.read(with_salt_version(ANSWER_LOG))
    assert_same_table(
        rotated_df.select(*ANSWER_LOG.names).drop(USER),
        source.read(ANSWER_LOG).drop(USER),
    )
    assert {row["salt_version"] for row in collect_records(rotated_df)} == {1, 2}
    assert "account-" not in str(collect_records(rotated_df))

    rotate_salt({ANSWER_LOG: rotated_df}, mapping_df, target)
    assert_same_table(target.read(with_salt_version(ANSWER_LOG)), rotated_df)
    with pytest.raises(ValueError, match="new, empty location"):
        rotate_salt({ANSWER_LOG: rotated_df}, mapping_df, warehouse)
