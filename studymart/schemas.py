"""Table schemas and storage layouts."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

BATCH = "batch_id"
SALT_VERSION = "salt_version"
FIRST_SALT_VERSION = 1
USER = "user_id_hash"
TOPIC = "topic_id"
USER_TOPIC = (USER, TOPIC)
TOPIC_ATTRIBUTES = ("major_category", "minor_category", "weight", "target_pass_rate")


def columns(*, optional: Collection[str] = (), **types: DataType) -> StructType:
    """Build a schema in which only the ``optional`` columns are nullable."""
    return StructType(
        [
            StructField(name, data_type, name in optional)
            for name, data_type in types.items()
        ]
    )


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout.

    If ``dated_by`` is set, the table is partitioned by the UTC date of that timestamp, exposed as
    ``date_column``. A ``batched`` table is partitioned by streaming micro-batch. ``provenance``
    lists nullable string columns that exist only in the stored schema. ``looked_up`` tables are
    written in small pages so Parquet's page index can serve point lookups on the first sort column.
    """

    name: str
    schema: StructType
    layer: str = "mart"
    dated_by: str | None = None
    date_column: str = "date_id"
    batched: bool = False
    sorted_by: tuple[str, ...] = ()
    provenance: tuple[str, ...] = ()
    looked_up: bool = False

    @property
    def names(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.schema if not field.nullable]

    @property
    def stored_schema(self) -> StructType:
        extra_fields = [StructField(name, STRING) for name in self.provenance]
        if self.dated_by and self.date_column not in self.names:
            extra_fields.append(StructField(self.date_column, DATE))
        if self.batched:
            extra_fields.append(StructField(BATCH, LONG))
        return StructType([*self.schema, *extra_fields])

    def through(self, last_column: str) -> Table:
        """Return a copy pruned to the columns through ``last_column``, keeping ``ingested_at``."""
        selected = {*self.names[: self.names.index(last_column) + 1], "ingested_at"}
        return replace(
            self, schema=StructType([f for f in self.schema if f.name in selected])
        )


def with_salt_version(table: Table) -> Table:
    """Return ``table`` with a column for each pseudonym's salt version (null if not recorded)."""
    return replace(
        table, schema=StructType([*table.schema, StructField(SALT_VERSION, LONG)])
    )


REQUESTS = Table(
    "ingest_requests",
    columns(
        request_id=STRING,
        kind=STRING,
        aud=STRING,
        sub=STRING,
        received_at=TIMESTAMP,
        body=STRING,
        optional=("aud", "sub", "body"),
    ),
    layer="raw",
)

QUARANTINE = Table(
    "quarantine",
    columns(
        request_id=STRING,
        kind=STRING,
        aud=STRING,
        received_at=TIMESTAMP,
        reason=STRING,
        optional=("kind", "aud", "received_at"),
    ),
    layer="raw",
    dated_by="received_at",
    sorted_by=("received_at",),
)

ANSWER_LOG = Table(
    "answer_log",
    columns(
        answer_id=STRING,
        user_id_hash=STRING,
        question_id=STRING,
        topic_id=STRING,
        answered_at=TIMESTAMP,
        is_correct=BOOLEAN,
        time_sec=LONG,
        confidence=LONG,
        device=STRING,
        session_id=STRING,
        ingested_at=TIMESTAMP,
        optional=("confidence", "device", "session_id", "ingested_at"),
    ),
    layer="raw",
    dated_by="answered_at",
    sorted_by=USER_TOPIC,
    provenance=("request_id", "sent_id"),
)

SHAKYO_LOG = Table(
    "shakyo_log",
    columns(
        shakyo_id=STRING,
        user_id_hash=STRING,
        topic_id=STRING,
        target_type=STRING,
        target_ref=STRING,
        executed_at=TIMESTAMP,
        repetition_count=LONG,
        duration_sec=LONG,
        ingested_at=TIMESTAMP,
        optional=("duration_sec", "ingested_at"),
    ),
    layer="raw",
    dated_by="executed_at",
    sorted_by=USER_TOPIC,
    provenance=("request_id", "sent_id"),
)

FACT_ANSWER = Table(
    "fact_answer",
    columns(
        answer_id=STRING,
        user_id_hash=STRING,
        question_id=STRING,
        topic_id=STRING,
        answered_at=TIMESTAMP,
        date_id=DATE,
        is_correct=BOOLEAN,
        time_sec=LONG,
        time_outlier_flag=BOOLEAN,
        confidence=LONG,
        device=STRING,
        session_id=STRING,
        optional=("confidence", "device", "session_id"),
    ),
    dated_by="answered_at",
    sorted_by=USER_TOPIC,
)

FACT_SHAKYO = Table(
    "fact_shakyo",
    columns(
        shakyo_id=STRING,
        user_id_hash=STRING,
        topic_id=STRING,
        target_type=STRING,
        target_ref=STRING,
        executed_at=TIMESTAMP,
        date_id=DATE,
        repetition_count=LONG,
        duration_sec=LONG,
        optional=("duration_sec",),
    ),
    dated_by="executed_at",
    sorted_by=USER_TOPIC,
)

DIM_TOPIC = Table(
    "dim_topic",
    columns(
        topic_id=STRING,
        major_category=STRING,
        minor_category=STRING,
        weight=DOUBLE,
        target_pass_rate=DOUBLE,
    ),
    sorted_by=(TOPIC,),
)

DIM_USER = Table(
    "dim_user",
    columns(
        user_id_hash=STRING,
        display_name=STRING,
        target_exam_date=DATE,
        created_at=TIMESTAMP,
        optional=("display_name", "target_exam_date"),
    ),
    sorted_by=(USER,),
)

DIM_DATE = Table(
    "dim_date",
    columns(
        date_id=DATE,
        iso_week=LONG,
        day_of_week=LONG,
        is_weekend=BOOLEAN,
        days_until_exam=LONG,
    ),
    sorted_by=("date_id",),
)

EXAM_RESULTS = Table(
    "exam_results",
    columns(
        result_id=LONG,
        user_id_hash=STRING,
        exam_date=DATE,
        score=LONG,
        optional=("score",),
    ),
)

EXAM_TOPICS = Table(
    "exam_topics", columns(exam_name=STRING, topic_id=STRING, weight=DOUBLE)
)

SYLLABUS_ENTRIES = Table(
    "syllabus_entries",
    columns(
        entry_no=LONG,
        edition=STRING,
        effective_from=DATE,
        id=STRING,
        major=STRING,
        minor=STRING,
        weight=DOUBLE,
        target_pass_rate=DOUBLE,
    ),
)

PAST_PAPER_ITEMS = Table(
    "past_paper_items",
    columns(
        item_id=LONG,
        question_id=STRING,
        paper_year=LONG,
        topic_id=STRING,
        marks=LONG,
        optional=("topic_id", "marks"),
    ),
)

CHOICE_COLUMNS = ("choice_1", "choice_2", "choice_3", "choice_4", "choice_5")
_TEXT_COLUMNS = ("context", "question", *CHOICE_COLUMNS, "answer", "explanation")
QUESTION_BANK = Table(
    "question_bank",
    columns(id=LONG, **dict.fromkeys(_TEXT_COLUMNS, STRING), optional=_TEXT_COLUMNS),
)

DIM_QUESTION = Table(
    "dim_question",
    columns(
        id=LONG,
        context=STRING,
        question=STRING,
        choices=ArrayType(STRING),
        answer=LONG,
        explanation=STRING,
    ),
    sorted_by=("id",),
)

ANSWER_CHOICES = Table(
    "answer_choices",
    columns(
        pick_id=LONG,
        answer_id=STRING,
        bank_id=LONG,
        choice=LONG,
        ingested_at=TIMESTAMP,
        optional=("bank_id", "choice", "ingested_at"),
    ),
    layer="raw",
)


@dataclass(frozen=True)
class EventKind:
    """An event type (answer or drill): its ingestion endpoint, key, time column and tables."""

    endpoint: str
    key: str
    time: str
    log: Table
    fact: Table


ANSWERS = EventKind("answer", "answer_id", "answered_at", ANSWER_LOG, FACT_ANSWER)
DRILLS = EventKind("shakyo", "shakyo_id", "executed_at", SHAKYO_LOG, FACT_SHAKYO)
EVENT_KINDS = (ANSWERS, DRILLS)

WAREHOUSE_TABLES = (
    ANSWER_LOG,
    SHAKYO_LOG,
    DIM_TOPIC,
    DIM_USER,
    DIM_DATE,
    FACT_ANSWER,
    FACT_SHAKYO,
)

# Tables needed only by some reports, populated by full loads.
AUXILIARY_TABLES = (
    ANSWER_CHOICES,
    DIM_QUESTION,
    EXAM_RESULTS,
    EXAM_TOPICS,
    PAST_PAPER_ITEMS,
    QUESTION_BANK,
    SYLLABUS_ENTRIES,
)
