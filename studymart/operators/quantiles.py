"""Quantiles of answer times and other integer columns, for groups of any size.

Answer times have only 7,201 possible values, so a group's value counts are a compact, mergeable
and exact summary of its distribution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnull,
    lit,
    percentile,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from studymart import rules
from studymart.functions.dates import utc_date, week_start
from studymart.operators.skew import prefilter_by_keys
from studymart.schemas import TOPIC, USER, USER_TOPIC
from studymart.sources.scratch import checkpoint


def tukey_fences(
    q1: Column, q3: Column, k: float = rules.IQR_MULTIPLIER
) -> dict[str, Column]:
    """Return the fences ``k`` interquartile ranges outside the quartiles, for ``withColumns``."""
    margin = (q3 - q1) * float(k)
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def time_quartiles(
    answer_log: DataFrame, keys: Sequence[str] = USER_TOPIC, exact: bool = True
) -> DataFrame:
    """Compute the delivery count ``n`` and answer time quartiles ``q1`` and ``q3`` per group.

    The quartiles are the values at ranks ceil(n/4) and ceil(3n/4), including duplicate deliveries.
    Values are counted map-side, so only the counts are shuffled. With ``exact=False``, a smaller
    sketch is used, with a rank error of at most n/500. Also supports streaming DataFrames.
    """
    if exact:
        quartiles = expr(
            "percentile_disc(array(0.25D, 0.75D)) WITHIN GROUP (ORDER BY time_sec)"
        )
    else:
        quartiles = percentile_approx("time_sec", [0.25, 0.75], 500)
    q1 = quartiles[0].cast("long")
    q3 = quartiles[1].cast("long")
    return answer_log.groupBy(*keys).agg(
        count("*").alias("n"), q1.alias("q1"), q3.alias("q3")
    )


def with_fences(quartiles: DataFrame, k: float = rules.IQR_MULTIPLIER) -> DataFrame:
    """Add ``lower_fence`` and ``upper_fence`` to the output of ``time_quartiles``."""
    return quartiles.withColumns(tukey_fences(col("q1"), col("q3"), k))


def with_rank_ranges(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add each value's ascending rank range within its group, given its count ``n``.

    A row covers ranks ``n_before + 1`` through ``n_before + n``, out of ``n_total``.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "n_before": F.sum("n").over(running_window) - col("n"),
            "n_total": F.sum("n").over(full_window),
        }
    )


def covers_rank(rank: Column) -> Column:
    """Check whether a row from ``with_rank_ranges`` covers the 1-based ``rank``."""
    return (col("n_before") < rank) & (rank <= col("n_before") + col("n"))


def value_at_rank(value_col: str, rank: Column) -> Column:
    """Aggregate the output of ``with_rank_ranges`` to the group's value at ``rank``."""
    return F.max(when(covers_rank(rank), col(value_col)))


def percent_rank_position(percent: int) -> Column:
    """Compute the rank ceil(n_total * percent / 100) using integer arithmetic."""
    return expr(f"(n_total * {percent:d} + 99) div 100")


def compute_subset_quartiles(
    deliveries: DataFrame, subsets: Sequence[Column]
) -> DataFrame:
    """Compute each subset's quartiles per learner and topic from a single count aggregation.

    ``quartiles`` holds ``q1`` and ``q3`` per subset, and ``times`` lists the group's distinct times.
    """
    counts = deliveries.groupBy(*USER_TOPIC, "time_sec").agg(
        array(*map(count_if, subsets)).alias("n")
    )
    full_window = Window.partitionBy(*USER_TOPIC)
    subset_indices = range(len(subsets))
    for name, window in {
        "so_far": full_window.orderBy("time_sec"),
        "total": full_window,
    }.items():
        sums = (F.sum(col("n")[i]).over(window) for i in subset_indices)
        counts = counts.withColumn(name, array(*sums))
    quartiles = (
        expr(
            f"""struct(min(time_sec) FILTER (WHERE 4 * so_far[{i}] >= total[{i}]) AS q1,
                       min(time_sec) FILTER (WHERE 4 * so_far[{i}] >= 3 * total[{i}]) AS q3)"""
        )
        for i in subset_indices
    )
    return counts.groupBy(*USER_TOPIC).agg(
        array(*quartiles).alias("quartiles"), collect_list("time_sec").alias("times")
    )


def compute_running_quartiles(
    deliveries: DataFrame, arrives: Column, asks_at: Column
) -> DataFrame:
    """Compute quartiles per learner, topic and ``step`` over the deliveries received by that step.

    ``arrives`` is a delivery's arrival step. ``asks_at`` is a step at which to report its group's
    quartiles, or null. All steps in a group share one running value count, over at most one row
    per step and answer time.

    Spark's running percentile interpolates at position p(N - 1). Weighting each delivery by four
    and adding one sentinel below all values makes that position n or 3n, which gives exactly the
    value at rank ceil(n/4) or ceil(3n/4).
    """

    def make_entry(step: Column, time_sec: Column, weight: int) -> Column:
        return struct(
            step.alias("step"), time_sec.alias("time_sec"), lit(weight).alias("n")
        )

    sentinel_time = lit(-1)
    sentinel_step = lit(None)
    entries = array(
        make_entry(arrives, col("time_sec"), 4),
        make_entry(asks_at, sentinel_time, 0),
        make_entry(sentinel_step, sentinel_time, 0),
    )
    counts = (
        deliveries.select(*USER_TOPIC, inline(entries))
        .groupBy(*USER_TOPIC, "step", "time_sec")
        .agg(when(isnull("step"), 1).otherwise(F.sum("n")).alias("n"))
    )
    running_window = Window.partitionBy(*USER_TOPIC).orderBy(asc_nulls_first("step"))
    quartiles = percentile("time_sec", [0.25, 0.75], col("n")).over(running_window)
    return (
        counts.withColumn("quartiles", quartiles.cast("array<bigint>"))
        .filter(col("n") == 0)
        .selectExpr(*USER_TOPIC, "step", "quartiles[0] AS q1", "quartiles[1] AS q3")
    )


def _bucket_floor(value_col: str) -> Column:
    """Round an integer column down to its 17 most significant bits."""
    shift = (
        f"greatest(length(bin(if({value_col} < 0, ~{value_col}, {value_col}))) - 17, 0)"
    )
    return expr(f"shiftleft(shiftright({value_col}, {shift}), {shift})").alias("band")


def exact_percentile(
    df: DataFrame, keys: Sequence[str], value_col: str, percent: int, **totals: Column
) -> DataFrame:
    """Return each group's integer ``value_col`` at rank ceil(n * percent / 100), ignoring nulls.

    Intended for high-cardinality columns. The first pass counts values in narrow buckets, and the
    second counts the values in the bucket containing the target rank, so only counts are sorted,
    never a group's raw rows. ``totals`` are additive aggregates computed during the first pass.
    """
    rank = percent_rank_position(percent)
    n = count(value_col).alias("n")
    counts = df.groupBy(*keys, _bucket_floor(value_col)).agg(
        n, *(c.alias(k) for k, c in totals.items())
    )
    buckets = checkpoint(
        with_rank_ranges(counts, keys, "band")
        .withColumn("rank", rank - col("n_before"))
        .groupBy(*keys)
        .agg(
            *(value_at_rank(name, rank).alias(name) for name in ("band", "rank")),
            *(F.sum(name).alias(name) for name in totals),
        )
    )
    join_keys = [*keys, "band"]
    candidates = prefilter_by_keys(
        df.select(*keys, value_col, _bucket_floor(value_col)), buckets, join_keys
    )
    value_counts = (
        candidates.groupBy(*join_keys, value_col)
        .agg(n)
        .join(buckets.select(*join_keys, "rank"), join_keys)
    )
    result = (
        with_rank_ranges(value_counts, keys, value_col)
        .filter(covers_rank(col("rank")))
        .select(*keys, value_col)
    )
    return buckets.join(result, [*keys], "left").select(*keys, value_col, *totals)


def compute_topic_baselines(answer_log: DataFrame) -> DataFrame:
    """Compute approximate learner counts and answer time quantiles per topic and week.

    Rows with a null week hold the all-time values. Learner counts have a standard error below 1%,
    and quantiles have a rank error of at most n/1000.
    """
    weeks = explode(array(week_start(utc_date("answered_at")), lit(None)))
    quantiles = percentile_approx("time_sec", [0.25, 0.5, 0.75], 1000)
    return (
        answer_log.select(
            TOPIC, "time_sec", "answered_at", xxhash64(USER).alias("learner")
        )
        .withColumn("week_start", weeks)
        .groupBy(TOPIC, "week_start")
        .agg(
            count("*").alias("n"),
            hll_sketch_estimate(hll_sketch_agg("learner", 14)).alias("n_learners"),
            quantiles[0].alias("q1"),
            quantiles[1].alias("median_sec"),
            quantiles[2].alias("q3"),
        )
    )
