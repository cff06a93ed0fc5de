"""Back up the raw logs by day, and restore the logs and the mart from those backups."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from studymart import rules
from studymart.functions.dates import is_in_dates, utc_date
from studymart.jobs.refresh import backfill
from studymart.operators.replay import replay_hourly_refreshes
from studymart.operators.skew import BloomFilter, split_by_filters
from studymart.schemas import (
    ANSWER_LOG,
    EVENT_KINDS,
    FACT_ANSWER,
    EventKind,
    Table,
    with_salt_version,
)
from studymart.session import run_concurrently
from studymart.sources.dataset import TableReader
from studymart.sources.warehouse import Warehouse


def backup_table(log: Table) -> Table:
    """Define a log's backup, partitioned by ingestion date so late events never alter past days."""
    overrides = {
        "layer": "backup",
        "dated_by": "ingested_at",
        "date_column": "backup_date",
    }
    return replace(with_salt_version(log), **overrides)


def export_logs(
    raw: TableReader, backups: Warehouse, days: Collection[date | None] | None = None
) -> None:
    """Back up the records ingested on ``days`` (default: all), leaving other partitions unchanged.

    Records with a null ``ingested_at`` have their own partition, selected by a ``None`` entry.
    """

    def export_log(kind: EventKind) -> None:
        log_df = raw.read(with_salt_version(kind.log))
        if days is not None:
            log_df = log_df.filter(is_in_dates(utc_date("ingested_at"), days))
        backups.replace_dates(backup_table(kind.log), log_df)

    run_concurrently(backups.spark, export_log, EVENT_KINDS)
    backups.note_salt_version(raw.salt_version())


def restore(
    backups: Warehouse, target: Warehouse, source: TableReader | None = None
) -> None:
    """Restore both logs into an empty ``target`` using only the backups, and rebuild the facts.

    Row counts are validated against ``source`` if it is provided (e.g. in a recovery test), and
    against the backups otherwise. Safe to rerun after a partial failure.
    """
    if not backups.exists():
        raise ValueError(f"there are no backups at {backups.location}")

    def restore_log_and_facts(kind: EventKind) -> None:
        backup_df = backups.read(backup_table(kind.log))
        is_same_day = col("backup_date").eqNullSafe(utc_date(kind.time))
        target.replace(
            with_salt_version(kind.log),
            backup_df.filter(~is_same_day),
            settled=backup_df.filter(is_same_day),
        )
        expected_count = (source.read(kind.log) if source else backup_df).count()
        restored_count = target.read(kind.log).count()
        if restored_count != expected_count:
            raise RuntimeError(
                f"{kind.log.name}: restored {restored_count} rows, expected {expected_count}"
            )
        backfill(target, target, only=kind, compact_log=True)

    with target.filling("restore", [kind.log for kind in EVENT_KINDS]):
        run_concurrently(target.spark, restore_log_and_facts, EVENT_KINDS)
        target.note_salt_version(backups.salt_version())


def trace_backup_lineage(restored: Warehouse) -> DataFrame:
    """Return the answer facts with ``n_copies`` in the log and the retained copy's ``backup_date``.

    ``restore`` built the facts from this log, so an ID that occurs once and was ingested on its
    event date must be in that day's backup. Only the remaining IDs need a join.
    """
    log_df = restored.read(ANSWER_LOG)
    join_keys = ["answer_id"]
    is_date_mismatch = ~utc_date("ingested_at").eqNullSafe(col("date_id"))
    candidate_log_df, _ = split_by_filters(
        log_df, BloomFilter.of_frequent(log_df, join_keys), is_date_mismatch
    )
    candidate_facts_df, other_facts_df = split_by_filters(
        restored.read(FACT_ANSWER), BloomFilter.of(candidate_log_df, join_keys)
    )

    def build_lineage(n_copies: Column, backup_date: Column) -> Column:
        return struct(
            n_copies.cast("long").alias("n_copies"), backup_date.alias("backup_date")
        )

    lineage_agg = build_lineage(count("*"), utc_date(F.max("ingested_at")))
    joined_df = candidate_facts_df.join(
        candidate_log_df.groupBy(*join_keys).agg(lineage_agg.alias("trace")),
        join_keys,
        "left",
    )
    return (
        joined_df.unionByName(other_facts_df, allowMissingColumns=True)
        .withColumn("trace", coalesce("trace", build_lineage(lit(1), col("date_id"))))
        .select(*other_facts_df.columns, "trace.*")
    )


def restore_hourly_mart(
    raw: TableReader,
    mart: Warehouse,
    start: datetime,
    end: datetime,
    days: int = rules.LOOKBACK_DAYS,
) -> None:
    """Rebuild ``fact_answer`` by replaying the hourly refreshes from ``start`` to ``end``.

    Unlike a backfill, this preserves the flags they set and excludes the late events they missed.
    """
    mart.replace(
        FACT_ANSWER, replay_hourly_refreshes(raw.read(ANSWER_LOG), start, end, days)
    )
