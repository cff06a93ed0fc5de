"""Incrementally update each learner's expected score, handling corrections and late events."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from studymart import rules
from studymart.functions.dates import DAY_MICROS, epoch_micros, now
from studymart.operators.facts import (
    dedup_order_columns,
    dedup_latest,
    dedup_latest_selective,
    is_outlier,
)
from studymart.operators.quantiles import (
    percent_rank_position,
    value_at_rank,
    with_rank_ranges,
)
from studymart.operators.scores import expected_score, with_topics
from studymart.operators.skew import BloomFilter, split_by_filters
from studymart.schemas import (
    ANSWER_LOG,
    ANSWERS,
    BATCH,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    USER,
    USER_TOPIC,
    Table,
    columns,
)
from studymart.sources import files
from studymart.sources.scratch import checkpoint
from studymart.sources.warehouse import Warehouse
from studymart.streaming.batch_table import BatchTable, newest, sum_by_key
from studymart.streaming.runner import start

_HISTOGRAM_KEYS = (*USER_TOPIC, "time_sec")

# The latest version of each answer, with columns up to the last one needed for scoring.
_ANSWER_VERSIONS = BatchTable(
    Table(
        "score_copies",
        ANSWER_LOG.through("time_sec").schema,
        layer="state",
        sorted_by=(ANSWERS.key,),
        looked_up=True,
    ),
    lambda df: dedup_latest(df, ANSWERS),
)

# Answer IDs indexed by each version's event time, to find those expiring from the lookback window.
_IDS_BY_TIME = BatchTable(
    Table(
        "score_times",
        columns(answered_at=TIMESTAMP, answer_id=STRING),
        layer="state",
        sorted_by=(ANSWERS.time,),
        looked_up=True,
    ),
    lambda df: df.drop(BATCH).distinct(),
)

# Counts per learner, topic and response time: all raw events, and deduplicated recent answers.
_TIME_HISTOGRAM = BatchTable(
    Table(
        "score_cells",
        columns(
            user_id_hash=STRING,
            topic_id=STRING,
            time_sec=LONG,
            n=LONG,
            recent=LONG,
            correct=LONG,
        ),
        layer="state",
        sorted_by=USER_TOPIC,
        looked_up=True,
    ),
    sum_by_key(_HISTOGRAM_KEYS),
)

# A row with a null attempt count is a tombstone: the learner no longer has a score.
_SCORES = BatchTable(
    Table(
        "expected_scores",
        columns(
            user_id_hash=STRING,
            expected_score=DOUBLE,
            topic_pass_coverage_pct=DOUBLE,
            total_attempts_30d=LONG,
            optional=(
                "expected_score",
                "topic_pass_coverage_pct",
                "total_attempts_30d",
            ),
        ),
        layer="live",
        sorted_by=(USER,),
    ),
    lambda df: newest([USER])(df).dropna(subset="total_attempts_30d"),
)


def read_live_scores(warehouse: Warehouse) -> DataFrame:
    """Read the stored scores, which match ``expected_score`` over all events processed so far."""
    return _SCORES.current(warehouse)


def stream_expected_score(
    answer_log: DataFrame,
    dim_topic: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    clock: Callable[[], datetime] = now,
    days: int = rules.RECENT_DAYS,
) -> StreamingQuery:
    """Maintain the live scores over a lookback of ``days``, measured from ``clock`` at each batch.

    Answers are stored as a histogram of response times. Each micro-batch adds its latest answer
    versions and retracts superseded or expired ones. Only the affected learners are then rescored,
    using their current quartiles. The result is independent of arrival order.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table in (_ANSWER_VERSIONS, _IDS_BY_TIME, _TIME_HISTOGRAM, _SCORES):
            table.tidy(warehouse, batch_id)
        window_starts = _advance_window(
            warehouse, batch_id, epoch_micros(clock()) - days * DAY_MICROS
        )
        arrived = _ANSWER_VERSIONS.record(
            warehouse, batch_id, dedup_latest_selective(batch_df, ANSWERS)
        )
        _IDS_BY_TIME.record(warehouse, batch_id, arrived)
        bounds = (timestamp_micros(lit(micros)) for micros in sorted(window_starts))
        boundary_ids = _IDS_BY_TIME.parts(warehouse).filter(
            col(ANSWERS.time).between(*bounds)
        )
        affected_ids = arrived.select(ANSWERS.key).union(
            boundary_ids.select(ANSWERS.key)
        )
        previous = checkpoint(
            _ANSWER_VERSIONS.matching(warehouse, affected_ids, before=batch_id)
        )
        deltas = _compute_histogram_deltas(batch_df, arrived, previous, *window_starts)
        affected_users = (
            _TIME_HISTOGRAM.record(warehouse, batch_id, deltas).select(USER).distinct()
        )
        # The sums and quartiles share one shuffle. Each group has a row per response time and batch.
        partial_counts = _TIME_HISTOGRAM.matching(
            warehouse, affected_users, exact=False
        ).repartition(*USER_TOPIC)
        histogram = _TIME_HISTOGRAM.combine(partial_counts)
        scores = expected_score(
            with_topics(_compute_inlier_accuracy(histogram), dim_topic)
        )
        _SCORES.record(warehouse, batch_id, affected_users.join(scores, USER, "left"))

    return start(
        answer_log.select(*_ANSWER_VERSIONS.table.names),
        "expected_score",
        warehouse,
        process_batch,
        every,
    )


def _advance_window(
    warehouse: Warehouse, batch_id: int, new_start: int
) -> tuple[int, int]:
    """Persist this batch's window start and return the old and new starts in epoch microseconds."""
    spark = warehouse.spark
    state_dir = f"{warehouse.location}/state/score_window"
    files.write_text(spark, f"{state_dir}/{batch_id}", str(new_start))
    old_start = (
        int(files.read_text(spark, f"{state_dir}/{batch_id - 1}"))
        if batch_id
        else new_start
    )
    return old_start, new_start


def _compute_histogram_deltas(
    batch_df: DataFrame,
    arrived: DataFrame,
    previous: DataFrame,
    old_start: int,
    new_start: int,
) -> DataFrame:
    """Compute a batch's ``_TIME_HISTOGRAM`` deltas from the new and previous answer versions."""
    version = struct(*dedup_order_columns(batch_df, ANSWERS))
    possible_updates, inserts = split_by_filters(
        arrived, BloomFilter.of(previous, [ANSWERS.key])
    )
    version_deltas = (
        previous.unionByName(possible_updates, allowMissingColumns=True)
        .groupBy(ANSWERS.key)
        .agg(
            F.max(version).alias("new"),
            F.max(when(isnotnull(BATCH), version)).alias("old"),
        )
        .unionByName(
            inserts.select(ANSWERS.key, version.alias("new")), allowMissingColumns=True
        )
        .selectExpr(
            f"stack(2, 1, new, {new_start}L, -1, old, {old_start}L) AS (sign, copy, start)"
        )
        .select("sign", "start", "copy.*")
        .filter(unix_micros(ANSWERS.time) >= col("start"))
        .selectExpr(
            *_HISTOGRAM_KEYS,
            "0 AS n",
            "sign AS recent",
            "sign * int(is_correct) AS correct",
        )
    )
    event_deltas = batch_df.selectExpr(
        *_HISTOGRAM_KEYS, "1 AS n", "0 AS recent", "0 AS correct"
    )
    return _TIME_HISTOGRAM.combine(version_deltas.unionByName(event_deltas))


def _compute_inlier_accuracy(histogram: DataFrame) -> DataFrame:
    """Compute recent attempt count and accuracy per learner and topic, excluding IQR outliers."""
    window = Window.partitionBy(*USER_TOPIC)
    q1, q3 = (
        value_at_rank("time_sec", percent_rank_position(p)).over(window)
        for p in (25, 75)
    )
    return (
        with_rank_ranges(histogram, USER_TOPIC, "time_sec")
        .withColumns({"q1": q1, "q3": q3})
        .filter((col("recent") > 0) & ~is_outlier(col("q1"), col("q3")))
        .groupBy(*USER_TOPIC)
        .agg(
            F.sum("recent").alias("n_attempt"),
            (F.sum("correct") / F.sum("recent")).alias("accuracy"),
        )
    )
