"""Reconstruct the result of a series of incremental refreshes without running them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    size,
    struct,
    transform,
    unix_date,
    unix_micros,
    when,
)

from studymart import rules
from studymart.functions.dates import (
    HOUR_MICROS,
    epoch_micros,
    timestamp_literal,
    utc_date,
    floor_div_micros,
)
from studymart.operators.facts import (
    dedup_order_columns,
    is_outlier,
    build_outlier_filter,
    build_unflagged_facts,
)
from studymart.operators.merge import UPDATABLE_COLUMNS, reconcile
from studymart.operators.quantiles import (
    compute_subset_quartiles,
    compute_running_quartiles,
)
from studymart.operators.skew import BloomFilter, lookup_join, split_by_filters
from studymart.schemas import ANSWERS, FACT_ANSWER, USER_TOPIC


def replay_hourly_refreshes(
    answer_log: DataFrame,
    start: datetime,
    end: datetime,
    days: int = rules.LOOKBACK_DAYS,
) -> DataFrame:
    """Return the answer facts produced by refreshing on the hour from ``start`` to ``end``.

    Each delivery is processed by a contiguous range of refreshes, from the first after its arrival
    to the last whose lookback window includes its date. The first refresh to process an id inserts
    it, and the last sets its updatable columns, using that hour's quartiles for the outlier flag.
    This takes one aggregation per id and one running quartile per learner and topic, regardless of
    the number of hours. Ids with a single delivery within the Tukey fences need no shuffle or join.
    """
    first_hour = -(-epoch_micros(start) // HOUR_MICROS)
    last_hour = epoch_micros(end) // HOUR_MICROS

    arrival_hour = -floor_div_micros(-unix_micros("ingested_at"), HOUR_MICROS)
    expiry_hour = (unix_date(utc_date(ANSWERS.time)).cast("long") + days) * 24 + 23
    ingested = answer_log.withColumns(
        {
            "taken_from": greatest(arrival_hour, lit(first_hour)),
            "taken_until": least(expiry_hour, lit(last_hour)),
        }
    ).filter(col("taken_from") <= last_hour)
    is_processed = col("taken_from") <= col("taken_until")

    # Refresh ranges end only at 23:00 or the last refresh, so arrivals can be rounded up to those.
    day_end = col("taken_from") - pmod("taken_from", lit(24)) + 23
    quartiles = compute_running_quartiles(
        ingested,
        arrives=least(day_end, lit(last_hour)),
        asks_at=when(is_processed, col("taken_until")),
    )

    deliveries = ingested.filter(is_processed).withColumnRenamed("taken_until", "step")
    join_keys = [*USER_TOPIC, "step"]
    duplicate_ids = BloomFilter.of_frequent(deliveries, [ANSWERS.key])
    candidates, passthrough = split_by_filters(
        deliveries,
        duplicate_ids,
        build_outlier_filter(deliveries, quartiles, join_keys),
    )

    order_cols = dedup_order_columns(answer_log, ANSWERS)
    update_order_cols = order_cols[: order_cols.index("confidence") + 1]
    answers = (
        candidates.groupBy("answer_id")
        .agg(
            F.max(struct(-col("taken_from"), *order_cols)).alias("inserted"),
            F.max(struct("step", *update_order_cols)).alias("updated"),
        )
        .select("answer_id", "inserted", "updated.*")
    )

    immutable_cols = {
        name: col(f"inserted.{name}")
        for name in order_cols
        if name not in UPDATABLE_COLUMNS
    }
    return (
        lookup_join(answers, quartiles, join_keys)
        .withColumns(
            {**immutable_cols, "time_outlier_flag": is_outlier(col("q1"), col("q3"))}
        )
        .withColumn("date_id", utc_date(ANSWERS.time))
        .select(*FACT_ANSWER.names)
        .unionByName(build_unflagged_facts(passthrough))
    )


def reconcile_refreshes(
    answer_log: DataFrame, runs: Sequence[tuple[datetime, int | None]]
) -> DataFrame:
    """Reconcile the result of ``runs``, given as (time, lookback days), against a full rebuild.

    The log is scanned three times regardless of the number of runs: for duplicate ids, for each
    run's quartiles, and for the inserted, last updated and rebuilt version of each answer.
    Only deliveries that could cause a mismatch are shuffled: duplicates, those no run processed,
    and those whose outlier flag differs between some run's quartiles and the final quartiles.
    """
    ingested_at = col("ingested_at")
    event_date = utc_date(ANSWERS.time)
    is_ingested = [
        ingested_at.isNull() | (ingested_at <= timestamp_literal(time))
        for time, _ in runs
    ]
    in_lookback = [
        days is None or event_date >= utc_date(timestamp_literal(time)) - days
        for time, days in runs
    ]
    matching_runs = array(
        *(when(is_ingested[run] & in_lookback[run], run) for run in range(len(runs)))
    )
    order_cols = dedup_order_columns(answer_log, ANSWERS)

    def select_version(run: Column) -> Column:
        return F.max(when(run.isNotNull(), struct(run.alias("run"), *order_cols)))

    valid_log = answer_log.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in USER_TOPIC)
    )
    quartiles = compute_subset_quartiles(valid_log, [*is_ingested, lit(True)])
    flags = transform("quartiles", lambda q: is_outlier(q["q1"], q["q3"]))
    times = quartiles.select(
        *USER_TOPIC, "quartiles", explode("times").alias("time_sec")
    )
    candidates, _ = split_by_filters(
        answer_log,
        BloomFilter.of_frequent(answer_log, [ANSWERS.key]),
        BloomFilter.of(
            times.filter(size(array_distinct(flags)) > 1), [*USER_TOPIC, "time_sec"]
        ),
        isnull(array_max(matching_runs)),
    )

    versions = candidates.groupBy("answer_id").agg(
        select_version(-array_min(matching_runs)).alias("inserted"),
        select_version(array_max(matching_runs)).alias("updated"),
        select_version(lit(len(runs))).alias("rebuilt"),
    )
    for name in ("updated", "rebuilt"):
        version = col(name)
        run_quartiles = col("quartiles")[version["run"]]
        flagged = version.withField(
            "time_outlier_flag", is_outlier(run_quartiles["q1"], run_quartiles["q3"])
        )
        keyed = versions.withColumns(
            {key: version[key] for key in (*USER_TOPIC, "time_sec")}
        )
        joined = lookup_join(keyed, quartiles, USER_TOPIC)
        versions = joined.withColumn(name, flagged).select(versions.columns)

    mart_row = col("inserted").withField(
        "date_id", utc_date(f"inserted.{ANSWERS.time}")
    )
    for name in UPDATABLE_COLUMNS:
        mart_row = mart_row.withField(name, col("updated")[name])
    rebuilt = versions.select("answer_id", mart_row.alias("held"), "rebuilt.*")
    return reconcile(rebuilt.withColumn("date_id", event_date))
