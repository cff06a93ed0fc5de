"""Streaming detection of accounts that exceed the per-minute rate limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    min_by,
    struct,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from studymart.operators.intake import check_claims, pseudonymise_users
from studymart.operators.skew import prefilter_by_keys
from studymart.schemas import LONG, STRING, TIMESTAMP, USER, Table, columns
from studymart.sources.scratch import cached
from studymart.sources.warehouse import Warehouse
from studymart.streaming.batch_table import BatchTable, sum_by_key
from studymart.streaming.runner import start

REQUESTS_PER_MINUTE = 100

_KEYS = [USER, "minute"]

MINUTE_COUNTS = BatchTable(
    Table(
        "minute_counts",
        columns(user_id_hash=STRING, minute=TIMESTAMP, n=LONG),
        layer="live",
        sorted_by=("minute",),
    ),
    sum_by_key(_KEYS),
)
RATE_ALERTS = Table(
    "rate_alerts", columns(user_id_hash=STRING, minute=TIMESTAMP), layer="live"
)


def stream_rate_limit(
    requests: DataFrame,
    warehouse: Warehouse,
    audience: str,
    salt: str,
    every: str | None = None,
    limit: int = REQUESTS_PER_MINUTE,
) -> StreamingQuery:
    """Count requests per account in one-minute tumbling windows and alert on those over ``limit``.

    Each alert is written once, as soon as the limit is exceeded rather than at the end of the
    window. Windows use server timestamps and accept late data indefinitely.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        MINUTE_COUNTS.tidy(warehouse, batch_id)
        counts = batch_df.groupBy(_KEYS).agg(count("*").alias("n"))
        increments = MINUTE_COUNTS.record(warehouse, batch_id, counts)
        bounds = increments.agg(
            unix_micros(F.min("minute")), unix_micros(F.max("minute"))
        ).first()
        in_range = col("minute").between(
            *(timestamp_micros(lit(bound)) for bound in bounds)
        )
        partial_counts = prefilter_by_keys(
            MINUTE_COUNTS.parts(warehouse).filter(in_range), increments, _KEYS
        )
        violations = MINUTE_COUNTS.combine(partial_counts).filter(col("n") > limit)
        existing_alerts = warehouse.read(RATE_ALERTS).filter(in_range)
        with cached(violations.join(existing_alerts, _KEYS, "left_anti")) as new_alerts:
            if not new_alerts.isEmpty():
                warehouse.append(RATE_ALERTS, new_alerts)

    valid_requests = check_claims(requests, audience).filter(col("reason").isNull())
    minute = window("received_at", "1 minute")["start"].alias("minute")
    request_minutes = pseudonymise_users(valid_requests, salt).select(USER, minute)
    return start(request_minutes, "rate_limit", warehouse, write_batch, every)


def get_request_rates(
    warehouse: Warehouse, limit: int = REQUESTS_PER_MINUTE
) -> DataFrame:
    """Return each account's request total, peak rate and rate limit violation counts.

    Ties for the peak minute resolve to the earliest one.
    """
    n = col("n")
    return (
        MINUTE_COUNTS.current(warehouse)
        .groupBy(USER)
        .agg(
            F.sum(n).alias("n_requests"),
            F.max(n).alias("peak_per_minute"),
            min_by("minute", struct(-n, "minute")).alias("peak_minute"),
            count_if(n > limit).alias("n_minutes_over"),
            F.sum(greatest(n - limit, lit(0))).alias("n_excess"),
        )
    )
