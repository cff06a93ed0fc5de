"""Incremental updates of the outlier fences, so that a refresh avoids a full log scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from studymart.operators.quantiles import time_quartiles, with_fences
from studymart.schemas import DOUBLE, LONG, STRING, USER_TOPIC, Table, columns
from studymart.sources.warehouse import Warehouse
from studymart.streaming.batch_table import BatchTable, newest
from studymart.streaming.runner import start

TIME_FENCES = BatchTable(
    Table(
        "time_fences",
        columns(
            user_id_hash=STRING,
            topic_id=STRING,
            n=LONG,
            q1=LONG,
            q3=LONG,
            lower_fence=DOUBLE,
            upper_fence=DOUBLE,
        ),
        layer="live",
        sorted_by=USER_TOPIC,
    ),
    newest(USER_TOPIC),
)


def stream_time_quartiles(
    answer_log: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain ``TIME_FENCES`` with the exact quartiles of all log records processed so far.

    Quartiles cover the full history, so state never expires. It holds a histogram of response
    times per learner and topic, with at most 7,201 distinct values. Each micro-batch reads and
    writes only the affected groups.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        TIME_FENCES.tidy(warehouse, batch_id)
        TIME_FENCES.record(warehouse, batch_id, batch_df)

    return start(
        with_fences(time_quartiles(answer_log)),
        "time_quartiles",
        warehouse,
        write_batch,
        every,
    )
