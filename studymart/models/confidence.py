"""Calibration of learners' self-reported confidence against their observed accuracy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    map_from_entries,
    struct,
)

from studymart import rules
from studymart.functions.numeric import logistic, logit, total
from studymart.schemas import USER
from studymart.sources.scratch import checkpoint

CONFIDENCE_LEVELS = range(rules.CONFIDENCE_RANGE[0], rules.CONFIDENCE_RANGE[1] + 1)


@dataclass(frozen=True)
class CorrectionReport:
    """Mean squared errors on held-out answers; the baseline is the overall training accuracy."""

    n_held_out: int
    squared_error: float | None
    baseline_squared_error: float | None


def count_by_confidence(answers: DataFrame, *group_cols: Column) -> DataFrame:
    """Return checkpointed attempt and correct counts by learner, confidence and ``group_cols``."""
    rated_answers = answers.filter(col("confidence").isNotNull())
    return checkpoint(
        rated_answers.groupBy(USER, "confidence", *group_cols).agg(
            count("*").alias("n_attempt"), count_if("is_correct").alias("n_correct")
        )
    )


def compute_confidence_calibration(counts: DataFrame) -> DataFrame:
    """Add each learner's accuracy and the overall accuracy at each confidence level."""
    overall = counts.groupBy("confidence").agg(
        (F.sum("n_correct") / F.sum("n_attempt")).alias("overall_accuracy")
    )
    accuracy_by_level = overall.agg(
        map_from_entries(collect_list(struct(*overall.columns)))
    ).scalar()
    return counts.withColumns(
        {
            "accuracy": col("n_correct") / col("n_attempt"),
            "overall_accuracy": accuracy_by_level[col("confidence")],
        }
    )


def fit_confidence_correction(
    counts: DataFrame, offset_sd: float = 0.7, prior_answers: float = 40
) -> DataFrame:
    """Estimate ``p_correct`` for each learner and level, non-decreasing in confidence.

    The prior estimate is the overall accuracy at that level, shifted on the log-odds scale by a
    per-learner offset (which has a normal prior with ``offset_sd``). It is combined with the
    learner's own answers at that level as ``prior_answers`` pseudo-observations. Isotonic
    regression then pools the levels that violate monotonicity.
    """
    smoothed = (F.sum("n_correct") + 1) / (F.sum("n_attempt") + 2)
    observed = dict(counts.groupBy("confidence").agg(smoothed).collect())
    overall = {level: observed.get(level, 0.5) for level in CONFIDENCE_LEVELS}

    def level_sum_sql(name: str, level: int) -> str:
        return f"sum(if(confidence = {level}, {name}, 0))"

    learners = counts.groupBy(USER).agg(
        *(
            expr(f"{level_sum_sql('n_attempt', level)} AS n{level}")
            for level in CONFIDENCE_LEVELS
        ),
        *(
            expr(f"{level_sum_sql('n_correct', level)} AS k{level}")
            for level in CONFIDENCE_LEVELS
        ),
    )
    residual = total(
        col(f"k{level}") - col(f"n{level}") * p for level, p in overall.items()
    )
    information = total(
        col(f"n{level}") * (p * (1 - p)) for level, p in overall.items()
    )
    learners = learners.withColumn("offset", residual / (information + offset_sd**-2))

    # A pseudocount of 0.5 per outcome keeps every probability strictly between 0 and 1.
    smoothed_counts = {}
    for level, p in overall.items():
        expected = logistic(logit(lit(p)) + col("offset"))
        smoothed_counts[f"hits{level}"] = (
            col(f"k{level}") + expected * prior_answers + 0.5
        )
        smoothed_counts[f"tries{level}"] = col(f"n{level}") + (prior_answers + 1)
    stack_args = ", ".join(
        f"{level}L, n{level}, {_isotonic_fit_sql(level)}" for level in CONFIDENCE_LEVELS
    )
    return learners.withColumns(smoothed_counts).selectExpr(
        USER,
        f"stack({len(CONFIDENCE_LEVELS)}, {stack_args}) AS (confidence, n_train, p_correct)",
    )


def _isotonic_fit_sql(level: int) -> str:
    """Build SQL for the isotonic fit at ``level``: the max-min mean over the ranges containing it."""

    def mean_sql(first: int, last: int) -> str:
        levels = range(first, last + 1)
        successes, attempts = (
            " + ".join(f"{name}{i}" for i in levels) for name in ("hits", "tries")
        )
        return f"({successes}) / ({attempts})"

    def min_mean_sql(first: int) -> str:
        return f"least(1, {', '.join(mean_sql(first, last) for last in CONFIDENCE_LEVELS if last >= level)})"

    return f"greatest(0, {', '.join(min_mean_sql(first) for first in CONFIDENCE_LEVELS if first <= level)})"


def evaluate_correction(
    correction: DataFrame, training: DataFrame, held_out: DataFrame
) -> CorrectionReport:
    """Evaluate ``correction`` on the ``held_out`` counts of the learners that it covers."""
    baseline = training.agg(F.sum("n_correct") / F.sum("n_attempt")).scalar()

    def mean_squared_error(probability_col: str) -> Column:
        p = col(probability_col)
        n = col("n_attempt")
        k = col("n_correct")
        return F.sum(k * (1 - p) ** 2 + (n - k) * p**2) / F.sum(n)

    n, error, baseline_error = (
        held_out.join(correction, [USER, "confidence"])
        .withColumn("baseline", baseline)
        .agg(
            F.sum("n_attempt"),
            mean_squared_error("p_correct"),
            mean_squared_error("baseline"),
        )
        .first()
    )
    return CorrectionReport(n or 0, error, baseline_error)
