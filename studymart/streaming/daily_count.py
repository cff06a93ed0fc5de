"""Streaming answer counts per learner and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from studymart import rules
from studymart.functions.dates import utc_date
from studymart.operators.facts import is_within_lookback
from studymart.schemas import ANSWERS, DATE, LONG, STRING, USER, Table, columns
from studymart.sources.warehouse import Warehouse, build_date_filter
from studymart.streaming.batch_table import BatchTable, sum_by_key
from studymart.streaming.runner import start

_DAILY_KEYS = ("date_id", USER)

DAILY_COUNTS = BatchTable(
    Table(
        "daily_counts",
        columns(user_id_hash=STRING, date_id=DATE, n_answers=LONG),
        layer="live",
        sorted_by=_DAILY_KEYS,
    ),
    sum_by_key(_DAILY_KEYS),
)

_COUNTED_ANSWERS = BatchTable(
    Table(
        "counted_answers",
        columns(date_id=DATE, user_id_hash=STRING, answer_id=STRING),
        layer="state",
        sorted_by=("date_id",),
    ),
    lambda df: df.hint("rebalance", "date_id"),
)


def stream_daily_count(
    answer_log: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    days: int = rules.LOOKBACK_DAYS,
) -> StreamingQuery:
    """Maintain ``DAILY_COUNTS``: distinct answers per learner and day, up to ``days`` days late.

    Event times come from client devices, so with a watermark, one clock set far ahead would make
    all other answers late. Answers are instead deduplicated against a state table sorted by date,
    from which each micro-batch reads only the dates it contains.
    """
    on_time_answers = answer_log.filter(is_within_lookback(ANSWERS, days)).select(
        utc_date(ANSWERS.time).alias("date_id"), USER, ANSWERS.key
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table in (_COUNTED_ANSWERS, DAILY_COUNTS):
            table.tidy(warehouse, batch_id)
        counted = _COUNTED_ANSWERS.parts(warehouse, before=batch_id).filter(
            build_date_filter(batch_df)
        )
        new_answers = batch_df.distinct().subtract(counted.select(*batch_df.columns))
        inserted = _COUNTED_ANSWERS.record(warehouse, batch_id, new_answers)
        increments = inserted.groupBy(*_DAILY_KEYS).agg(count("*").alias("n_answers"))
        DAILY_COUNTS.record(warehouse, batch_id, increments)

    return start(on_time_answers, "daily_count", warehouse, write_batch, every)
