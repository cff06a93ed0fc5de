"""Load the question bank into the mart and grade learners' choices against it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from studymart.operators import grading
from studymart.schemas import (
    BOOLEAN,
    DIM_QUESTION,
    DOUBLE,
    LONG,
    STRING,
    USER,
    Table,
    columns,
)
from studymart.sources.question_bank import read_question_bank
from studymart.sources.warehouse import Warehouse

_MARK_COLUMNS = {
    USER: STRING,
    "bank_id": LONG,
    "choice": LONG,
    "reason": STRING,
    "graded_correct": BOOLEAN,
    "self_correct": BOOLEAN,
    "disagrees": BOOLEAN,
}
FACT_CHOICE = Table(
    "fact_choice",
    columns(answer_id=STRING, **_MARK_COLUMNS, optional=_MARK_COLUMNS),
    sorted_by=(USER,),
)

MARK_DISAGREEMENT = Table(
    "mark_disagreement",
    columns(
        user_id_hash=STRING,
        n_compared=LONG,
        n_disagreeing=LONG,
        disagreement_rate=DOUBLE,
        optional=(USER,),
    ),
    sorted_by=(USER,),
)


def load_question_bank(mart: Warehouse, bank_path: str) -> None:
    """Overwrite ``dim_question`` with the CSV files at ``bank_path``; raise on duplicate ids."""
    questions, _ = read_question_bank(mart.spark, bank_path)
    if duplicate := questions.groupBy("id").count().filter(col("count") > 1).first():
        raise ValueError(f"{bank_path} has more than one question {duplicate.id}")
    mart.recover(DIM_QUESTION)
    mart.rewrite(DIM_QUESTION, questions)


def grade_choices(
    bank_path: str, choices: DataFrame, facts: DataFrame, mart: Warehouse
) -> DataFrame:
    """Load the question bank, write the graded choices, and return self-grading disagreement rates.

    All choices are regraded, because a correction to the answer key also affects earlier grades.
    """
    load_question_bank(mart, bank_path)
    mart.replace(
        FACT_CHOICE,
        grading.build_graded_answers(choices, mart.read(DIM_QUESTION), facts),
    )
    mart.replace(
        MARK_DISAGREEMENT, grading.compute_disagreement_rates(mart.read(FACT_CHOICE))
    )
    return mart.read(MARK_DISAGREEMENT)


def read_marks(mart: Warehouse) -> DataFrame:
    """Return all graded choices, each with its learner's disagreement rate."""
    return grading.with_disagreement_rates(
        mart.read(FACT_CHOICE), mart.read(MARK_DISAGREEMENT)
    )
