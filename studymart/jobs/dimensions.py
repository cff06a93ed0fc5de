"""Jobs that maintain the dimension tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from studymart.operators import dimensions
from studymart.operators.merge import unseen, upsert, upsert_dim_topic
from studymart.schemas import (
    DATE,
    DIM_DATE,
    DIM_TOPIC,
    DIM_USER,
    DOUBLE,
    EVENT_KINDS,
    SALT_VERSION,
    STRING,
    TOPIC,
    USER,
    Table,
    columns,
    with_salt_version,
)
from studymart.sources.dataset import TableReader
from studymart.sources.scratch import checkpoint
from studymart.sources.warehouse import Warehouse

DIM_TOPIC_HISTORY = Table(
    "dim_topic_history",
    columns(
        topic_id=STRING,
        effective_from=DATE,
        effective_to=DATE,
        major_category=STRING,
        minor_category=STRING,
        weight=DOUBLE,
        target_pass_rate=DOUBLE,
        optional=("effective_to",),
    ),
    sorted_by=(TOPIC, "effective_from"),
)


def seed_topics(warehouse: Warehouse, topics: DataFrame) -> None:
    """Upsert ``topics`` into ``dim_topic``. Empty input is rejected without changing the table."""
    warehouse.recover(DIM_TOPIC)
    warehouse.rewrite(DIM_TOPIC, upsert_dim_topic(warehouse.read(DIM_TOPIC), topics))


def extend_dim_date(
    warehouse: Warehouse, start: date, end: date, exam_date: date
) -> None:
    """Append missing dates from ``start`` through ``end``. Existing rows keep their countdown."""
    calendar = dimensions.build_dim_date(warehouse.spark, start, end, exam_date)
    warehouse.append(DIM_DATE, unseen(warehouse.read(DIM_DATE), calendar, "date_id"))


def register_users(raw: TableReader, warehouse: Warehouse) -> None:
    """Add the learners who appear in a log but not yet in ``dim_user``."""
    learners = dimensions.build_users_from_logs(
        {kind: raw.read(kind.log) for kind in EVENT_KINDS}
    )
    warehouse.append(DIM_USER, unseen(warehouse.read(DIM_USER), learners, USER))


def load_user_profiles(warehouse: Warehouse, profiles: DataFrame) -> None:
    """Upsert ``profiles`` into ``dim_user``, overwriting names and exam dates even with nulls.

    Existing learners keep their registration time. Raises ``ValueError`` on duplicate learners.
    """
    if duplicate := profiles.groupBy(USER).count().filter(col("count") > 1).first():
        raise ValueError(f"{duplicate[USER]} has more than one profile")
    table = with_salt_version(DIM_USER)
    warehouse.recover(table)
    updates_df = profiles.withColumn(SALT_VERSION, lit(warehouse.salt_version()))
    update_columns = ["display_name", "target_exam_date"]
    warehouse.rewrite(
        table, upsert(warehouse.read(table), updates_df, USER, update_columns)
    )


def reweight_topics(warehouse: Warehouse, past_paper_items: DataFrame) -> DataFrame:
    """Set each topic's weight to its share of past exam marks, and return old and new weights."""
    warehouse.recover(DIM_TOPIC)
    weights_df = checkpoint(
        dimensions.compute_past_paper_weights(
            past_paper_items, warehouse.read(DIM_TOPIC)
        )
    )
    warehouse.rewrite(DIM_TOPIC, dimensions.apply_new_weights(weights_df))
    old_weights_df = weights_df.selectExpr(
        TOPIC, "n_items", "total_marks", "weight AS old_weight"
    )
    return old_weights_df.join(
        warehouse.read(DIM_TOPIC).selectExpr(TOPIC, "weight AS new_weight"), TOPIC
    )


def store_topic_history(warehouse: Warehouse, syllabus_entries: DataFrame) -> None:
    """Rebuild ``dim_topic_history`` from all syllabus versions."""
    warehouse.replace(
        DIM_TOPIC_HISTORY, dimensions.build_topic_history(syllabus_entries)
    )
