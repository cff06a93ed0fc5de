"""Loading, incremental refresh, restore and salt rotation for the log and fact tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from studymart import rules
from studymart.functions.dates import timestamp_literal
from studymart.functions.numeric import null_to_false
from studymart.jobs import backup, publish, refresh, rotate
from studymart.operators import facts, merge
from studymart.operators.replay import reconcile_refreshes
from studymart.operators.salts import build_hash_mapping
from studymart.plans.snapshot import (
    AS_OF,
    AUDIENCE,
    DEMO_SALT,
    EXAM_DATE,
    NEXT_DEMO_SALT,
    Snapshot,
)
from studymart.schemas import (
    ANSWER_LOG,
    ANSWERS,
    DIM_TOPIC,
    DIM_USER,
    DRILLS,
    EVENT_KINDS,
    EXAM_RESULTS,
    FACT_ANSWER,
    FACT_SHAKYO,
    REQUESTS,
    SHAKYO_LOG,
    USER,
    EventKind,
    with_salt_version,
)
from studymart.session import run_concurrently
from studymart.sources import catalog
from studymart.sources.warehouse import Warehouse

# Refresh history as (run time, lookback days): an initial full load, then two incremental runs.
REFRESH_RUNS = (
    (datetime(2026, 6, 20, 12, tzinfo=UTC), None),
    (datetime(2026, 6, 27, 12, tzinfo=UTC), rules.LOOKBACK_DAYS),
    (AS_OF, rules.LOOKBACK_DAYS),
)
HOURLY_REFRESH_START = datetime(2026, 1, 1, tzinfo=UTC)
SECOND_LOAD_FROM = datetime(2026, 6, 1, tzinfo=UTC)


def _build_backfilled_facts(snapshot: Snapshot, kind: EventKind) -> DataFrame:
    mart = snapshot.new_warehouse()
    refresh.backfill(snapshot, mart, only=kind)
    return mart.read(kind.fact)


def backfill_fact_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill answer facts from the full log, deduplicating rows and flagging outliers."""
    return _build_backfilled_facts(Snapshot(spark, data_dir), ANSWERS)


def backfill_fact_shakyo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill drill facts from the full log, deduplicating rows."""
    return _build_backfilled_facts(Snapshot(spark, data_dir), DRILLS)


def _build_refreshed_mart(
    snapshot: Snapshot, only: EventKind | None = None
) -> Warehouse:
    mart = snapshot.new_warehouse()
    for as_of, lookback_days in REFRESH_RUNS:
        refresh.refresh_mart(snapshot, mart, as_of, lookback_days, only)
    return mart


def refresh_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``REFRESH_RUNS`` to both fact tables and return the stored answer facts."""
    return _build_refreshed_mart(Snapshot(spark, data_dir)).read(FACT_ANSWER)


def refresh_fact_shakyo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``REFRESH_RUNS`` to the insert-only drill fact table and return its rows."""
    return _build_refreshed_mart(Snapshot(spark, data_dir), only=DRILLS).read(
        FACT_SHAKYO
    )


def reconcile_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answers that differ between the mart after ``REFRESH_RUNS`` and a full rebuild."""
    return reconcile_refreshes(Snapshot(spark, data_dir).read(ANSWER_LOG), REFRESH_RUNS)


def restore_hourly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore answer facts to exactly match hourly refreshes since ``HOURLY_REFRESH_START``."""
    snapshot = Snapshot(spark, data_dir)
    mart = snapshot.new_warehouse()
    backup.restore_hourly_mart(snapshot, mart, HOURLY_REFRESH_START, AS_OF)
    return mart.read(FACT_ANSWER)


def store_raw_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each log in two batches split by ingestion time and return counts per event date."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    is_second_batch = null_to_false(
        col("ingested_at") >= timestamp_literal(SECOND_LOAD_FROM)
    )

    def append_and_count(kind: EventKind) -> DataFrame:
        for batch_filter in (~is_second_batch, is_second_batch):
            warehouse.append(kind.log, snapshot.read(kind.log).filter(batch_filter))
        grouped_by_date = warehouse.read(kind.log).groupBy(
            lit(kind.log.name).alias("log_name"), "date_id"
        )
        return grouped_by_date.agg(
            count("*").alias("n_rows"),
            count_distinct(kind.key).alias("n_ids"),
            count_distinct(USER).alias("n_users"),
        )

    return merge.union_all(run_concurrently(spark, append_and_count, EVENT_KINDS))


def query_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register views on an empty mart, backfill it and query each view for per-learner counts."""
    snapshot = Snapshot(spark, data_dir)
    mart = snapshot.new_warehouse()
    prefix = catalog.default_prefix(mart)
    mart.append(DIM_TOPIC, snapshot.topics())
    catalog.create_layers(mart, prefix)
    views = catalog.register_views(mart, prefix, AS_OF)
    refresh.backfill(snapshot, mart, only=ANSWERS)

    def summarise_view(view: str) -> DataFrame:
        view_name = view.rpartition(".")[2]
        attempts_col = (
            "total_attempts_30d" if view_name == "v_expected_score" else "n_attempt"
        )
        return spark.sql(f"""SELECT '{view_name}' AS view_name, user_id_hash,
                       count(*) AS n_rows, sum({attempts_col}) AS n_attempt
                FROM {view} GROUP BY user_id_hash""")

    return merge.union_all(map(summarise_view, views))


def learner_report(
    spark: SparkSession, data_dir: str, user: str | None = None
) -> DataFrame:
    """Build the mart, then publish and summarise a learner's report (default: the most active)."""
    snapshot = Snapshot(spark, data_dir)
    mart = snapshot.new_warehouse()
    mart.append(DIM_TOPIC, snapshot.topics())
    refresh.backfill(snapshot, mart, only=ANSWERS)
    user = user or facts.find_most_active_learner(snapshot.read(ANSWER_LOG)) or ""
    report_tables = publish.publish_learner_report(
        mart, user, AS_OF, EXAM_DATE, mart.location
    )
    return publish.summarise_learner_report(report_tables)


def backup_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test disaster recovery by rebuilding the answer facts from daily log backups only."""
    snapshot = Snapshot(spark, data_dir)
    backup_warehouse = snapshot.new_warehouse()
    restored_warehouse = snapshot.new_warehouse()
    backup.export_logs(snapshot, backup_warehouse)
    backup.restore(backup_warehouse, restored_warehouse, source=snapshot)
    return backup.trace_backup_lineage(restored_warehouse)


def rotate_salt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the four pseudonymised tables, rehashing with a new salt; count rows per user hash."""
    snapshot = Snapshot(spark, data_dir)
    target = snapshot.new_warehouse()
    tables = {
        table: snapshot.read(table)
        for table in (ANSWER_LOG, SHAKYO_LOG, DIM_USER, EXAM_RESULTS)
    }
    hash_mapping = build_hash_mapping(
        snapshot.read(REQUESTS), AUDIENCE, DEMO_SALT, NEXT_DEMO_SALT
    )
    rotate.rotate_salt(tables, hash_mapping, target)
    return merge.union_all(
        target.read(with_salt_version(table))
        .groupBy(lit(table.name).alias("table_name"), USER, "salt_version")
        .agg(count("*").alias("n_rows"))
        for table in tables
    )
