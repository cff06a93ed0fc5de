"""Streaming ingestion of request files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from studymart.jobs.ingest import write_validated_requests
from studymart.operators.intake import pseudonymise_users, validate_requests
from studymart.sources.warehouse import Warehouse
from studymart.streaming.runner import start


def stream_ingest(
    requests: DataFrame,
    warehouse: Warehouse,
    audience: str,
    salt: str,
    every: str | None = None,
) -> StreamingQuery:
    """Route streaming requests to the two raw logs or the quarantine table, exactly once.

    There is no watermark, so late requests are never dropped. Each micro-batch is deduplicated
    against the stored requests for its dates, so replays and files already loaded by ``ingest``
    add no rows.
    """
    validated = pseudonymise_users(validate_requests(requests, audience), salt)
    return start(
        validated,
        "ingest",
        warehouse,
        lambda df, _: write_validated_requests(df, warehouse),
        every,
    )
