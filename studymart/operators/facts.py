"""Build fact tables from raw logs by deduplicating events and flagging answer time outliers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from studymart import rules
from studymart.functions.dates import to_utc, timestamp_literal, start_of_day, utc_date
from studymart.functions.numeric import null_to_false
from studymart.operators.merge import union_all
from studymart.operators.quantiles import time_quartiles, tukey_fences
from studymart.operators.skew import (
    BloomFilter,
    lookup_join,
    prefilter_by_keys,
    split_by_filters,
)
from studymart.schemas import (
    ANSWERS,
    DRILLS,
    FACT_ANSWER,
    TOPIC,
    USER,
    USER_TOPIC,
    EventKind,
)


def dedup_order_columns(log: DataFrame, kind: EventKind) -> list[str]:
    """Return the deduplication sort columns: ``ingested_at``, then tie-breakers in schema order."""
    columns = [name for name in kind.log.names if name in log.columns]
    return [
        "ingested_at",
        *(name for name in columns if name not in (kind.key, "ingested_at")),
    ]


def dedup_latest(log: DataFrame, kind: EventKind) -> DataFrame:
    """Deduplicate events by id, keeping the most recently ingested record.

    A null ``ingested_at`` sorts earliest, and ties go to the greatest remaining column values.
    Partial aggregation keeps one row per id per task, however many duplicates there are. Callers
    may drop unneeded trailing schema columns beforehand, since those only break ties between
    otherwise identical records.
    """
    latest_record = F.max(struct(*dedup_order_columns(log, kind)))
    deduped = (
        log.groupBy(kind.key)
        .agg(latest_record.alias("copy"))
        .select(kind.key, "copy.*")
    )
    return deduped.select(*(name for name in kind.log.names if name in log.columns))


def dedup_latest_selective(log: DataFrame, kind: EventKind) -> DataFrame:
    """Deduplicate like ``dedup_latest``, using three scans but shuffling only duplicated ids."""
    duplicates, unique = split_by_filters(log, BloomFilter.of_frequent(log, [kind.key]))
    deduped = dedup_latest(duplicates, kind)
    return deduped.unionByName(unique.select(deduped.columns))


def to_events(records: DataFrame, kind: EventKind) -> DataFrame:
    """Add the event's UTC date as ``date_id`` and drop ``ingested_at``."""
    return records.withColumn("date_id", utc_date(kind.time)).drop("ingested_at")


def get_latest_events(log: DataFrame, kind: EventKind) -> DataFrame:
    """Apply ``dedup_latest``, then replace ``ingested_at`` with the UTC event date ``date_id``."""
    return to_events(dedup_latest(log, kind), kind)


def filter_ingested_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Keep records ingested at or before ``as_of``, and those with a null ingestion time."""
    ingested_at = col("ingested_at")
    return log.filter(ingested_at.isNull() | (ingested_at <= timestamp_literal(as_of)))


def since(df: DataFrame, time_col: str, start: datetime) -> DataFrame:
    """Keep rows at or after ``start``, pruning ``date_id`` partitions when that column exists."""
    recent = df.filter(col(time_col) >= timestamp_literal(start))
    if "date_id" in df.columns:
        return recent.filter(col("date_id") >= utc_date(timestamp_literal(start)))
    return recent


def filter_lookback_window(
    log: DataFrame,
    time_col: str,
    as_of: datetime,
    days: int | None = rules.LOOKBACK_DAYS,
) -> DataFrame:
    """Keep rows dated at most ``days`` calendar days before ``as_of``; None disables the filter."""
    if days is None:
        return log
    return since(log, time_col, start_of_day(to_utc(as_of).date() - timedelta(days)))


def is_within_lookback(kind: EventKind, days: int = rules.LOOKBACK_DAYS) -> Column:
    """Check whether a record was ingested while its event date was still in the lookback window."""
    return ~null_to_false(datediff(utc_date("ingested_at"), utc_date(kind.time)) > days)


def is_outlier(q1: Column, q3: Column, k: float = rules.IQR_MULTIPLIER) -> Column:
    """Check whether ``time_sec`` is strictly outside the Tukey fences; false for null quartiles."""
    fences = tukey_fences(q1, q3, k)
    return null_to_false(
        ~col("time_sec").between(fences["lower_fence"], fences["upper_fence"])
    )


def build_outlier_filter(
    answers: DataFrame, quartiles: DataFrame, keys: Sequence[str] = USER_TOPIC
) -> BloomFilter:
    """Build a Bloom filter that matches outlier ``answers``, using each group's distinct times.

    Groups are shuffled and joined by key hash. On a hash collision, the times of both groups are
    checked against both sets of fences.
    """
    group_hash = xxhash64(*keys)
    times = answers.groupBy(group_hash.alias("group")).agg(
        collect_set("time_sec").alias("times")
    )
    # A join on the keys implies this filter. Adding it here lets both plans reuse the quartiles.
    non_null_quartiles = quartiles.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    outliers = (
        times.join(
            non_null_quartiles.select(group_hash.alias("group"), "q1", "q3"), "group"
        )
        .select("group", "q1", "q3", explode("times").alias("time_sec"))
        .filter(is_outlier(col("q1"), col("q3")))
    )
    outlier_hashes = outliers.select(xxhash64("group", "time_sec"))
    return BloomFilter.of_digests(outlier_hashes, xxhash64(group_hash, "time_sec"))


def flag_outliers(
    answers: DataFrame, quartiles: DataFrame, k: float = rules.IQR_MULTIPLIER
) -> DataFrame:
    """Set ``time_outlier_flag`` using the quartiles for each answer's learner and topic."""
    joined = lookup_join(answers, quartiles.select(*USER_TOPIC, "q1", "q3"), USER_TOPIC)
    flag = is_outlier(col("q1"), col("q3"), k)
    return joined.withColumn("time_outlier_flag", flag).drop("q1", "q3")


def build_answer_facts(
    answer_log: DataFrame, quartiles: DataFrame | None = None
) -> DataFrame:
    """Build one fact per answer id with an outlier flag; ``quartiles`` default to the log's own."""
    if quartiles is None:
        quartiles = time_quartiles(answer_log)
    flagged = flag_outliers(get_latest_events(answer_log, ANSWERS), quartiles)
    available_cols = flagged.columns
    return flagged.select(
        *(name for name in FACT_ANSWER.names if name in available_cols)
    )


def build_unflagged_facts(records: DataFrame) -> DataFrame:
    """Build answer facts from ``records`` already known to have unique ids and no outliers."""
    answers = to_events(records, ANSWERS).withColumn("time_outlier_flag", lit(False))
    available_cols = answers.columns
    return answers.select(
        *(name for name in FACT_ANSWER.names if name in available_cols)
    )


def build_split_answer_facts(
    answer_log: DataFrame, quartiles: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the result of ``build_answer_facts`` in two parts, for jobs that write every column.

    The first holds potential duplicates and outliers, which take two shuffles to resolve. The
    second holds the remaining rows, which are not shuffled.
    """
    if quartiles is None:
        quartiles = time_quartiles(answer_log)
    duplicate_filter = BloomFilter.of_frequent(answer_log, [ANSWERS.key])
    candidates, clean = split_by_filters(
        answer_log, duplicate_filter, build_outlier_filter(answer_log, quartiles)
    )
    return build_answer_facts(candidates, quartiles), build_unflagged_facts(clean)


def build_shakyo_facts(shakyo_log: DataFrame) -> DataFrame:
    """Build one fact per drill id."""
    return get_latest_events(shakyo_log, DRILLS).select(*DRILLS.fact.names)


def build_incremental_answer_facts(
    answer_log: DataFrame,
    as_of: datetime,
    days: int | None = rules.LOOKBACK_DAYS,
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Build the lookback window's answer facts for an incremental refresh at ``as_of`` to merge.

    Deduplication ignores records dated before the window. Outlier quartiles use all records
    ingested by ``as_of``, but are computed only for the learners and topics in the window.
    """
    ingested = filter_ingested_as_of(answer_log, as_of)
    recent = filter_lookback_window(ingested, ANSWERS.time, as_of, days)
    if quartiles is None:
        quartiles = time_quartiles(
            ingested
            if days is None
            else prefilter_by_keys(ingested, recent, USER_TOPIC)
        )
    return union_all(build_split_answer_facts(recent, quartiles))


def build_learner_answer_facts(answer_log: DataFrame, user: str | None) -> DataFrame:
    """Build one learner's answer facts. Other learners' records only affect deduplication."""
    learner_log = filter_by_learner(answer_log, user)
    candidates = prefilter_by_keys(answer_log, learner_log, [ANSWERS.key])
    return filter_by_learner(
        build_answer_facts(candidates, time_quartiles(learner_log)), user
    )


def filter_clean_answers(
    facts: DataFrame,
    as_of: datetime | None = None,
    days: int | None = rules.RECENT_DAYS,
) -> DataFrame:
    """Keep non-outlier answers, optionally only from ``days`` * 24 hours before ``as_of`` onwards."""
    clean = facts.filter(~col("time_outlier_flag"))
    if as_of is None or days is None:
        return clean
    return since(clean, ANSWERS.time, to_utc(as_of) - timedelta(days))


def filter_by_learner(df: DataFrame, user: str | None) -> DataFrame:
    """Keep one learner's rows, or all rows if ``user`` is None."""
    return df if user is None else df.filter(col(USER) == lit(user))


def scan_user_answers(facts: DataFrame, user: str | None = None) -> DataFrame:
    """Select the columns for answer time analysis from the full history of non-outlier answers."""
    return filter_by_learner(filter_clean_answers(facts), user).select(
        "answer_id", USER, TOPIC, "time_sec", "is_correct"
    )


def find_most_active_learner(log: DataFrame) -> str | None:
    """Return the learner with the most records (lowest id on a tie), or None for an empty log."""
    top_row = log.groupBy(USER).count().orderBy(desc("count"), USER).first()
    return top_row[USER] if top_row else None


def preview_log(log: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most recently ingested records with their ``rank``, including duplicates."""
    sort_cols = [
        desc_nulls_last("ingested_at"),
        *(c for c in log.columns if c != "ingested_at"),
    ]
    sort_key = coalesce(-unix_micros("ingested_at"), lit(2**63 - 1))
    sorted_records = sort_array(
        collect_list(struct(sort_key.alias("_age"), *log.columns))
    )
    return (
        log.orderBy(*sort_cols)
        .limit(n)
        .agg(sorted_records.alias("newest"))
        .select(posexplode("newest"))
        .select((col("pos") + 1).cast("long").alias("rank"), "col.*")
        .drop("_age")
    )


def flag_outliers_with_fallback(answer_log: DataFrame, min_rows: int = 10) -> DataFrame:
    """Return each answer's standard outlier flag and a flag with a fallback for small samples.

    ``basis`` records which quartiles determine ``guarded_flag``: ``learner`` if the learner has at
    least ``min_rows`` records for the topic, otherwise ``topic`` if the topic has that many across
    all learners, otherwise ``none``.
    """
    learner_quartiles = time_quartiles(answer_log)
    topic_quartiles = time_quartiles(answer_log, [TOPIC]).filter(col("n") >= min_rows)
    answers = lookup_join(
        get_latest_events(answer_log, ANSWERS), learner_quartiles, USER_TOPIC
    )
    answers = lookup_join(
        answers,
        topic_quartiles.selectExpr(TOPIC, "q1 AS topic_q1", "q3 AS topic_q3"),
        [TOPIC],
    )

    has_min_rows = col("n") >= min_rows
    learner_flag = is_outlier(col("q1"), col("q3"))
    topic_flag = is_outlier(col("topic_q1"), col("topic_q3"))
    basis = (
        when(has_min_rows, "learner")
        .when(col("topic_q1").isNull(), "none")
        .otherwise("topic")
    )
    return answers.select(
        "answer_id",
        *USER_TOPIC,
        "time_sec",
        learner_flag.alias("time_outlier_flag"),
        basis.alias("basis"),
        when(has_min_rows, learner_flag).otherwise(topic_flag).alias("guarded_flag"),
    )
