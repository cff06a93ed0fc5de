"""Streaming refresh of the fact tables from the raw logs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from studymart import rules
from studymart.functions.dates import now
from studymart.functions.numeric import any_of
from studymart.jobs.refresh import merge_fact_shakyo, upsert_answers
from studymart.operators import facts
from studymart.operators.merge import union_all, unseen
from studymart.operators.quantiles import time_quartiles
from studymart.operators.skew import (
    BloomFilter,
    lookup_join,
    prefilter_by_keys,
    split_by_filters,
)
from studymart.schemas import (
    ANSWER_LOG,
    ANSWERS,
    DRILLS,
    EVENT_KINDS,
    FACT_ANSWER,
    USER_TOPIC,
    EventKind,
    Table,
)
from studymart.session import run_concurrently, storage_defaults
from studymart.sources.files import staging_folder
from studymart.sources.scratch import checkpoint
from studymart.sources.warehouse import Warehouse, build_dense_date_filter
from studymart.streaming.batch_table import BatchTable
from studymart.streaming.runner import start

# On-time answer versions seen so far, with columns up to the last one a redelivery can update.
_ANSWER_VERSIONS = BatchTable(
    Table(
        "refresh_copies",
        ANSWER_LOG.through("confidence").schema.toNullable(),
        layer="state",
        sorted_by=(ANSWERS.key,),
        looked_up=True,
    ),
    lambda df: facts.dedup_latest(df, ANSWERS),
)


def stream_refresh(
    answer_log: DataFrame,
    shakyo_log: DataFrame,
    mart: Warehouse,
    every: str | None = None,
    clock: Callable[[], datetime] = now,
    days: int = rules.LOOKBACK_DAYS,
) -> StreamingQuery:
    """Merge each micro-batch of both logs into the mart.

    Records more than ``days`` days late count towards the quartiles but are not written to the
    mart. When a batch may have changed the quartiles for a learner and topic, outlier flags are
    recomputed for that group's stored answers within ``days`` days of ``clock()``. Older flags
    are left unchanged, as in the scheduled refresh.

    Per-group response time histograms live in Spark's state store. Prior versions are stored in
    files sorted by ID, so only redelivered or outlier answers are shuffled before the write.
    """
    on_time_answers = answer_log.filter(facts.is_within_lookback(ANSWERS, days))
    streams = {
        "arrived": on_time_answers.select(ANSWER_LOG.names),
        "quartiles": time_quartiles(answer_log),
        "drills": shakyo_log.filter(facts.is_within_lookback(DRILLS, days)),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch and read it back: a stateful batch must be evaluated exactly once, and
        # only the mart's own session splits skewed keys.
        with staging_folder(
            mart.spark, f"{mart.location}/staging/refresh"
        ) as staging_dir:
            with storage_defaults(batch_df.sparkSession):
                batch_df.write.parquet(f"{staging_dir}/rows")
            changes = mart.spark.read.schema(batch_df.schema).parquet(
                f"{staging_dir}/rows"
            )
            arrived, quartiles, drills = (
                changes.filter(col("part") == name).select(df.columns)
                for name, df in streams.items()
            )

            def merge_events(kind: EventKind) -> None:
                if kind is ANSWERS:
                    prior_versions = _record_and_get_prior_versions(
                        arrived, mart, batch_id
                    )
                    _merge_answers(
                        arrived, prior_versions, quartiles, mart, clock(), days
                    )
                else:
                    merge_fact_shakyo(mart, facts.build_shakyo_facts(drills))

            run_concurrently(mart.spark, merge_events, EVENT_KINDS)

    change_stream = union_all(
        df.withColumn("part", lit(name)) for name, df in streams.items()
    )
    return start(change_stream, "refresh", mart, write_batch, every)


def _record_and_get_prior_versions(
    arrived: DataFrame, mart: Warehouse, batch_id: int
) -> DataFrame:
    """Store a batch's answer versions and return each ID's latest version from earlier batches."""
    _ANSWER_VERSIONS.tidy(mart, batch_id)
    _ANSWER_VERSIONS.record(mart, batch_id, arrived)
    return checkpoint(
        _ANSWER_VERSIONS.combine(
            _ANSWER_VERSIONS.matching(mart, arrived, before=batch_id)
        )
    )


def _merge_answers(
    arrived: DataFrame,
    prior_versions: DataFrame,
    quartiles: DataFrame,
    mart: Warehouse,
    as_of: datetime,
    days: int,
) -> None:
    """Upsert the latest version of each answer in a batch, flagging outliers using ``quartiles``.

    ``quartiles`` covers only this batch's groups. A latest version outside those groups came from
    an earlier batch and is already stored.
    """
    mart.recover(FACT_ANSWER)
    key_cols = [ANSWERS.key]
    duplicate_filter = BloomFilter.of_frequent(
        union_all([arrived, prior_versions]), key_cols
    )
    has_null_group_key = any_of([isnull(name) for name in USER_TOPIC])
    candidates, passthrough = split_by_filters(
        arrived,
        duplicate_filter,
        has_null_group_key,
        facts.build_outlier_filter(arrived, quartiles),
    )
    latest_versions = facts.get_latest_events(
        union_all([candidates, prior_versions]), ANSWERS
    )

    recent_facts = facts.filter_lookback_window(
        mart.read(FACT_ANSWER), ANSWERS.time, as_of, days
    )
    recent_facts = prefilter_by_keys(recent_facts, quartiles, USER_TOPIC)
    facts_to_reflag = checkpoint(
        unseen(
            prefilter_by_keys(arrived, recent_facts, key_cols),
            recent_facts,
            ANSWERS.key,
        )
    )
    answers = latest_versions.unionByName(
        facts_to_reflag.select(latest_versions.columns)
    )
    with_quartiles = lookup_join(answers, quartiles, USER_TOPIC, "inner")
    is_outlier = facts.is_outlier(col("q1"), col("q3"))
    flagged = with_quartiles.withColumn("time_outlier_flag", is_outlier).select(
        FACT_ANSWER.names
    )
    unflagged = facts.build_unflagged_facts(passthrough)
    is_dense_date = build_dense_date_filter(arrived, FACT_ANSWER)
    upsert_answers(
        mart,
        flagged.unionByName(unflagged.filter(~is_dense_date)),
        unflagged.filter(is_dense_date),
    )
