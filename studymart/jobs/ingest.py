"""Ingest requests into the raw logs and the quarantine table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from studymart.functions.dates import utc_date
from studymart.operators import intake
from studymart.operators.merge import union_all, unseen
from studymart.operators.skew import prefilter_by_keys, ensure_min_parallelism
from studymart.schemas import (
    EVENT_KINDS,
    QUARANTINE,
    SALT_VERSION,
    USER_TOPIC,
    EventKind,
    Table,
    with_salt_version,
)
from studymart.session import run_concurrently
from studymart.sources.requests import read_payloads
from studymart.sources.scratch import cached, checkpoint
from studymart.sources.warehouse import Warehouse, build_date_filter


def ingest(
    inbox: str,
    warehouse: Warehouse,
    audience: str,
    salt: str,
    only: EventKind | None = None,
) -> None:
    """Ingest the request files under ``inbox``; ``only`` restricts the load to one endpoint.

    Requests that are already stored are skipped, so ingestion is idempotent.
    """
    requests = ensure_min_parallelism(read_payloads(warehouse.spark, inbox))
    validated = intake.pseudonymise_users(
        intake.validate_requests(requests, audience, only), salt
    )
    write_validated_requests(validated, warehouse, [only] if only else EVENT_KINDS)


def write_validated_requests(
    validated: DataFrame, warehouse: Warehouse, kinds: Sequence[EventKind] = EVENT_KINDS
) -> None:
    """Append validated, pseudonymised requests to their log or the quarantine table.

    Requests that are already stored are skipped, but a resent body counts as a new request and is
    logged again. Log rows are tagged with the warehouse's salt version.
    """

    def append_new_requests(load: tuple[Table, DataFrame]) -> None:
        table, df = load
        warehouse.append(table, _filter_new_requests(warehouse, table, df))

    version_column = {SALT_VERSION: lit(warehouse.salt_version())}
    with cached(validated):
        accepted, rejected = intake.split_rejects(validated)
        loads = [
            (
                with_salt_version(kind.log),
                intake.build_log_rows(accepted, kind).withColumns(version_column),
            )
            for kind in kinds
        ]
        run_concurrently(
            validated.sparkSession,
            append_new_requests,
            [*loads, (QUARANTINE, rejected)],
        )


def _filter_new_requests(
    warehouse: Warehouse, table: Table, incoming: DataFrame
) -> DataFrame:
    if warehouse.is_empty(table):
        return incoming
    # A request always maps to the same date partition, so scan only this load's partitions.
    date_filter = build_date_filter(
        incoming.select(utc_date(table.dated_by).alias("date_id"))
    )
    existing = prefilter_by_keys(
        warehouse.read(table).filter(date_filter), incoming, ["request_id"]
    )
    return unseen(existing, incoming, "request_id")


def dry_run_validation(
    requests: DataFrame,
    warehouse: Warehouse,
    audience: str,
    only: EventKind | None = None,
) -> DataFrame:
    """Quarantine rejected requests and return all validation results, without writing the logs."""
    validated = intake.validate_requests(
        ensure_min_parallelism(requests), audience, only
    )
    results = checkpoint(validated.select(*QUARANTINE.names))
    _, rejected = intake.split_rejects(results)
    warehouse.append(QUARANTINE, _filter_new_requests(warehouse, QUARANTINE, rejected))
    return results.select("request_id", isnull("reason").alias("accepted"), "reason")


def get_request_destinations(warehouse: Warehouse) -> DataFrame:
    """Return each stored request's destination table, with its rejection reason or logged event."""
    rejected = warehouse.read(QUARANTINE).select(
        "request_id", lit(QUARANTINE.name).alias("destination"), "reason"
    )
    logged = (
        warehouse.read(kind.log).select(
            "request_id",
            lit(kind.log.name).alias("destination"),
            *USER_TOPIC,
            col(kind.time).alias("event_at"),
            col(kind.key).alias("event_id"),
        )
        for kind in EVENT_KINDS
    )
    return union_all([rejected, *logged])
