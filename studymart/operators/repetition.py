"""Repeat-attempt analysis and spaced repetition scheduling."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from studymart.functions.dates import (
    DAY_MICROS,
    timestamp_literal,
    micros_between,
    utc_date,
)
from studymart.operators.skew import with_previous
from studymart.schemas import TOPIC, USER

USER_QUESTION = (USER, "question_id")

# Lower bin edges for the gap between attempts, in days.
GAP_BIN_EDGES = (0, 1, 2, 4, 8, 16, 32)


def repeats(facts: DataFrame, carry: Sequence[str] = ("is_correct",)) -> DataFrame:
    """Return answers that follow an earlier answer by the same learner to the same question.

    Adds ``gap_days`` since the previous answer and a ``previous`` struct of its ``carry`` columns.
    """
    lag_cols = ["answered_at", *carry]
    lagged = with_previous(facts, USER_QUESTION, "answered_at", "answer_id", lag_cols)
    gap_days = micros_between("previous.answered_at", "answered_at") / DAY_MICROS
    return lagged.filter(col("previous").isNotNull()).withColumn("gap_days", gap_days)


def compute_spacing_effect(
    facts: DataFrame, bin_edges: Sequence[int] = GAP_BIN_EDGES
) -> DataFrame:
    """Compute the recall rate of repeat attempts by topic, previous outcome and gap bin."""
    gap_bin = array_max(
        array(*(when(col("gap_days") >= edge, edge) for edge in bin_edges))
    )
    return (
        repeats(facts)
        .groupBy(
            TOPIC,
            col("previous.is_correct").alias("previous_correct"),
            gap_bin.cast("long").alias("gap_from_days"),
        )
        .agg(
            count("*").alias("n_repeats"),
            count_distinct(USER).alias("n_learners"),
            (count_if("is_correct") / count("*")).alias("recall_rate"),
        )
    )


def review_schedule(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the next spaced repetition review date for each learner and question.

    The first answer and every incorrect one reset the interval to one day; a correct answer on or
    after the due date doubles it. Only the last reset and the answer dates affect the result, so
    each question's history is reduced to a set of dates before the shuffle.
    """
    epoch_day = unix_date("date_id").cast("long")
    last_reset = coalesce(F.max(when(~col("is_correct"), epoch_day)), F.min(epoch_day))
    histories = (
        facts.filter(col("answered_at") <= timestamp_literal(as_of))
        .groupBy(*USER_QUESTION)
        .agg(
            count("*").alias("n_attempt"),
            last_reset.alias("last_reset"),
            sort_array(collect_set(epoch_day)).alias("days"),
        )
    )

    def make_state(day: Column, interval: Column) -> Column:
        return struct(interval.alias("interval"), (day + interval).alias("due"))

    def apply_review(state: Column, day: Column) -> Column:
        return when(
            day >= state["due"], make_state(day, state["interval"] * 2)
        ).otherwise(state)

    final_state = aggregate(
        "days", make_state(col("last_reset"), lit(1).cast("long")), apply_review
    )
    due_date = date_from_unix_date(col("state.due").cast("int"))
    return histories.withColumn("state", final_state).select(
        *USER_QUESTION,
        "n_attempt",
        col("state.interval").alias("interval_days"),
        due_date.alias("due_date"),
        (due_date <= utc_date(timestamp_literal(as_of))).alias("is_due"),
    )
