"""Snapshot defaults and the input DataFrames shared by most plans."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from studymart.jobs.deploy import get_calendar_range
from studymart.operators import facts, projection, scores
from studymart.operators.dimensions import build_dim_date
from studymart.operators.questions import parse_questions
from studymart.schemas import (
    ANSWER_LOG,
    ANSWERS,
    DIM_DATE,
    DIM_QUESTION,
    DIM_TOPIC,
    FACT_ANSWER,
    FACT_SHAKYO,
    QUESTION_BANK,
    REQUESTS,
    SHAKYO_LOG,
    WAREHOUSE_TABLES,
    Table,
)
from studymart.sources.dataset import Dataset
from studymart.sources.requests import read_payloads
from studymart.sources.scratch import new_scratch_path
from studymart.sources.warehouse import Warehouse

# Plan defaults: the snapshot timestamp, the learners' target exam date, and the start of the
# holdout period excluded from model training.
AS_OF = datetime(2026, 7, 1, 12, tzinfo=UTC)
EXAM_DATE = date(2026, 7, 31)
HELD_OUT_FROM = datetime(2026, 6, 1, tzinfo=UTC)

# The snapshot's token audience and demo pseudonymisation salts. These salts are not secure:
# a deployment passes its own secret salt to the jobs.
AUDIENCE = "study-app"
DEMO_SALT = "fixture-salt"
NEXT_DEMO_SALT = "rotated-salt"


class Snapshot(Dataset):
    """A dataset that derives facts and scores directly from a snapshot's raw logs."""

    def answers(self, through: str = "time_sec") -> DataFrame:
        """Return deduplicated answers without outlier flags, using columns up to ``through``."""
        return facts.get_latest_events(self.read(ANSWER_LOG.through(through)), ANSWERS)

    def flagged_answers(self, through: str = "time_sec") -> DataFrame:
        """Return answer facts with outlier flags, using log columns up to ``through``."""
        return facts.build_answer_facts(self.read(ANSWER_LOG.through(through)))

    def learner_answers(self, user: str | None) -> DataFrame:
        """Return ``flagged_answers`` for one learner without computing them for all learners."""
        return facts.build_learner_answer_facts(
            self.read(ANSWER_LOG.through("time_sec")), user
        )

    def requests(self, inbox: str | None = None) -> DataFrame:
        """Read requests from the files in ``inbox`` if given, otherwise from the exported table."""
        return read_payloads(self.spark, inbox) if inbox else self.read(REQUESTS)

    def questions(self) -> DataFrame:
        return parse_questions(self.read(QUESTION_BANK))[0]

    def drills(self) -> DataFrame:
        return facts.build_shakyo_facts(self.read(SHAKYO_LOG))

    def topics(self) -> DataFrame:
        return self.read(DIM_TOPIC)

    def calendar(self) -> DataFrame:
        return build_dim_date(self.spark, *get_calendar_range(EXAM_DATE), EXAM_DATE)

    def performance(self, as_of: datetime) -> DataFrame:
        return scores.compute_topic_performance(
            self.flagged_answers(), self.topics(), as_of
        )

    def weekly(self) -> DataFrame:
        return scores.compute_weekly_score(self.flagged_answers(), self.topics())

    def series(self) -> DataFrame:
        return projection.build_weekly_series(self.weekly())

    def new_warehouse(self) -> Warehouse:
        """Return an empty warehouse in the session's shared scratch directory."""
        return Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))


class MartSnapshot(Snapshot):
    """A snapshot that reads a warehouse's current fact tables instead of deriving them."""

    def read(self, table: Table) -> DataFrame:
        warehouse = Warehouse(self.spark, self.folder)
        is_core_table = table.name in (
            core_table.name for core_table in WAREHOUSE_TABLES
        )
        if not is_core_table and warehouse.is_empty(table):
            raise ValueError(f"{table.name} hasn't been loaded into {self.folder}")
        return warehouse.read(table)

    def answers(self, through: str = "time_sec") -> DataFrame:
        return self.read(FACT_ANSWER)

    def flagged_answers(self, through: str = "time_sec") -> DataFrame:
        return self.read(FACT_ANSWER)

    def learner_answers(self, user: str | None) -> DataFrame:
        return facts.filter_by_learner(self.read(FACT_ANSWER), user)

    def requests(self, inbox: str | None = None) -> DataFrame:
        if not inbox:
            raise ValueError("a warehouse keeps no raw requests; name their inbox")
        return super().requests(inbox)

    def questions(self) -> DataFrame:
        is_loaded = not Warehouse(self.spark, self.folder).is_empty(DIM_QUESTION)
        return self.read(DIM_QUESTION) if is_loaded else super().questions()

    def drills(self) -> DataFrame:
        return self.read(FACT_SHAKYO)

    def calendar(self) -> DataFrame:
        return self.read(DIM_DATE)


def open_snapshot(spark: SparkSession, data_dir: str) -> Snapshot:
    """Open ``data_dir``, detecting whether it holds a warehouse or exported tables."""
    is_warehouse = not Warehouse(spark, data_dir).is_empty(DIM_TOPIC)
    return MartSnapshot(spark, data_dir) if is_warehouse else Snapshot(spark, data_dir)
