"""Practice question sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studymart.operators.questions import sample_question_per_learner
from studymart.plans.snapshot import open_snapshot
from studymart.schemas import DIM_USER


def sample_questions(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Sample one random question per registered learner, deterministically for a given seed."""
    snapshot = open_snapshot(spark, data_dir)
    return sample_question_per_learner(
        snapshot.questions(), snapshot.read(DIM_USER), seed
    )
