"""Grade multiple-choice answers against the question bank instead of relying on self-grading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from studymart.functions.numeric import null_to_false
from studymart.operators.skew import lookup_join
from studymart.schemas import CHOICE_COLUMNS, USER


def grade_latest_picks(picks: DataFrame, questions: DataFrame) -> DataFrame:
    """Grade each answer's latest pick, setting ``graded_correct``, or ``reason`` if ungradable."""
    last_pick = F.max(struct("ingested_at", "pick_id", "bank_id", "choice")).alias(
        "last"
    )
    latest = (
        picks.groupBy("answer_id")
        .agg(last_pick)
        .select("answer_id", "last.bank_id", "last.choice")
    )
    answer_keys = questions.select(
        col("id").alias("bank_id"), col("answer").alias("key")
    )
    answer_key = col("key")
    choice = col("choice")
    choice_range = (1, len(CHOICE_COLUMNS))
    reason = (
        when(answer_key.isNull(), "unknown_question")
        .when(~answer_key.between(*choice_range), "bad_key")
        .when(~null_to_false(choice.between(*choice_range)), "no_choice")
    )
    grade_cols = {
        "reason": reason,
        "graded_correct": when(reason.isNull(), choice == answer_key),
    }
    return lookup_join(latest, answer_keys, ["bank_id"]).withColumns(grade_cols)


def build_graded_answers(
    picks: DataFrame, questions: DataFrame, facts: DataFrame
) -> DataFrame:
    """Left join ``grade_latest_picks`` to each fact's learner and self-grade; flag mismatches."""
    self_grades = facts.select(
        "answer_id", USER, col("is_correct").alias("self_correct")
    )
    joined = grade_latest_picks(picks, questions).join(self_grades, "answer_id", "left")
    return joined.withColumn("disagrees", col("graded_correct") != col("self_correct"))


def compute_disagreement_rates(graded: DataFrame) -> DataFrame:
    """Compute how often grades and self-grades differ, per learner and overall (null learner)."""
    comparable = graded.filter(col("disagrees").isNotNull())
    return comparable.rollup(USER).agg(
        count("*").alias("n_compared"),
        count_if("disagrees").alias("n_disagreeing"),
        (count_if("disagrees") / count("*")).alias("disagreement_rate"),
    )


def with_disagreement_rates(graded: DataFrame, rates: DataFrame) -> DataFrame:
    """Join each learner's rate from ``compute_disagreement_rates`` onto their answers."""
    learner_rates = rates.select(
        USER, col("disagreement_rate").alias("learner_disagreement_rate")
    )
    return lookup_join(graded, learner_rates, [USER]).select(
        *graded.columns, "learner_disagreement_rate"
    )
