"""Build and refresh the fact tables from the raw logs. The logs are never modified."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from studymart import rules
from studymart.operators import facts
from studymart.operators.merge import (
    UPDATABLE_COLUMNS,
    find_changed_answers,
    merge_fact_answer,
    union_all,
    unseen,
)
from studymart.operators.skew import BloomFilter, prefilter_by_keys, split_by_filters
from studymart.schemas import (
    ANSWER_LOG,
    ANSWERS,
    DRILLS,
    EVENT_KINDS,
    FACT_ANSWER,
    FACT_SHAKYO,
    SHAKYO_LOG,
    EventKind,
)
from studymart.session import run_concurrently
from studymart.sources.dataset import TableReader
from studymart.sources.scratch import cached, checkpoint
from studymart.sources.warehouse import Warehouse, build_date_filter


def backfill(
    raw: TableReader,
    mart: Warehouse,
    only: EventKind | None = None,
    compact_log: bool = False,
) -> None:
    """Rebuild both fact tables from the full logs; ``only`` restricts the rebuild to one.

    Set ``compact_log`` if the log has few files per event date, so its answers need no
    repartitioning before the write.
    """

    def rebuild_fact_table(kind: EventKind) -> None:
        if kind is not ANSWERS:
            mart.replace(kind.fact, facts.build_shakyo_facts(raw.read(kind.log)))
            return
        processed, passthrough = facts.build_split_answer_facts(raw.read(kind.log))
        if compact_log:
            mart.replace(kind.fact, processed, settled=passthrough)
        else:
            mart.replace(kind.fact, processed.unionByName(passthrough))

    run_concurrently(mart.spark, rebuild_fact_table, [only] if only else EVENT_KINDS)


def refresh_mart(
    raw: TableReader,
    mart: Warehouse,
    as_of: datetime,
    days: int | None = rules.LOOKBACK_DAYS,
    only: EventKind | None = None,
    quartiles: DataFrame | None = None,
) -> None:
    """Merge the events of the last ``days`` days (all if None) that were ingested by ``as_of``.

    Answers outside the lookback window keep their flags, so the result can differ from a backfill.
    Flags are computed from the full answer log, unless the ``quartiles`` maintained by
    ``stream_time_quartiles`` are given; then only the log partitions in the window are read.
    """

    def refresh_fact_table(kind: EventKind) -> None:
        if kind is ANSWERS:
            log = raw.read(ANSWER_LOG)
            upsert_answers(
                mart, facts.build_incremental_answer_facts(log, as_of, days, quartiles)
            )
        else:
            ingested = facts.filter_ingested_as_of(raw.read(SHAKYO_LOG), as_of)
            recent = facts.filter_lookback_window(ingested, DRILLS.time, as_of, days)
            merge_fact_shakyo(mart, facts.build_shakyo_facts(recent))

    run_concurrently(mart.spark, refresh_fact_table, [only] if only else EVENT_KINDS)


def upsert_answers(
    mart: Warehouse, answers: DataFrame, settled: DataFrame | None = None
) -> None:
    """Upsert answers with ``merge_fact_answer``, rewriting only the date partitions that change.

    Only ids that may already exist go through the merge; the rest are appended. Unchanged rows in
    a rewritten partition are shuffled only if it also receives new rows, to compact its files.
    ``answers`` is read again after the rewrite, so it must not be derived from the target table.
    ``settled`` answers are also merged, and the new ones among them are appended without a shuffle.
    """
    mart.recover(FACT_ANSWER)
    if mart.is_empty(FACT_ANSWER):
        mart.append(FACT_ANSWER, answers, settled)
        return
    existing = mart.read(FACT_ANSWER)
    keys = [ANSWERS.key]
    if settled is not None:
        answers = union_all([answers, settled.withColumn("_settled", lit(True))])
    with cached(answers):
        candidates = checkpoint(
            prefilter_by_keys(
                existing.select(*keys, "date_id", *UPDATABLE_COLUMNS), answers, keys
            )
        )
        bloom_filter = BloomFilter.of(candidates, keys)
        possible_updates, inserts = split_by_filters(answers, bloom_filter)
        changes = checkpoint(find_changed_answers(candidates, possible_updates))
        has_inserts = build_date_filter(inserts)
        if not changes.isEmpty():
            matched, unmatched = split_by_filters(
                existing.filter(build_date_filter(changes)), bloom_filter
            )
            to_shuffle = merge_fact_answer(matched, changes).unionByName(
                unmatched.filter(has_inserts)
            )
            mart.rewrite(
                FACT_ANSWER, to_shuffle, settled=unmatched.filter(~has_inserts)
            )
        skip_shuffle = lit(False) if settled is None else isnotnull("_settled")
        mart.append(
            FACT_ANSWER,
            inserts.filter(~skip_shuffle),
            settled=inserts.filter(skip_shuffle),
        )


def merge_fact_shakyo(mart: Warehouse, drills: DataFrame) -> None:
    """Append drills whose id is not in any date partition; existing drills are never updated."""
    if not mart.is_empty(FACT_SHAKYO):
        existing = prefilter_by_keys(mart.read(FACT_SHAKYO), drills, [DRILLS.key])
        drills = unseen(existing, drills, DRILLS.key)
    mart.append(FACT_SHAKYO, drills)
