"""Build the date, topic and user dimensions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    dayofweek,
    lag,
    lit,
    max_by,
    struct,
    try_divide,
    weekofyear,
    when,
)

from studymart.operators.merge import union_all
from studymart.schemas import DIM_TOPIC, TOPIC, TOPIC_ATTRIBUTES, USER, EventKind

_SUNDAY, _SATURDAY = 1, 7


def build_dim_date(
    spark: SparkSession, start: date, end: date, exam_date: date
) -> DataFrame:
    """Build one row per day from ``start`` to ``end`` inclusive; empty if ``end`` is earlier."""
    day = date_add(lit(start), col("id").cast("int"))
    return spark.range(0, max((end - start).days + 1, 0), numPartitions=1).select(
        day.alias("date_id"),
        weekofyear(day).cast("long").alias("iso_week"),
        dayofweek(day).cast("long").alias("day_of_week"),
        dayofweek(day).isin(_SATURDAY, _SUNDAY).alias("is_weekend"),
        datediff(lit(exam_date), day).cast("long").alias("days_until_exam"),
    )


def _deduplicate_edition_topics(entries: DataFrame) -> DataFrame:
    """Deduplicate topics within each syllabus edition, keeping the last entry."""
    attributes = struct(
        col("major").alias("major_category"),
        col("minor").alias("minor_category"),
        "weight",
        "target_pass_rate",
    )
    return entries.groupBy(col("id").alias(TOPIC), "effective_from").agg(
        max_by(attributes, "entry_no").alias("attributes")
    )


def get_latest_syllabus(entries: DataFrame) -> DataFrame:
    """Return the latest edition's topics as topic dimension rows."""
    latest_start = entries.agg(F.max("effective_from")).scalar()
    topics = _deduplicate_edition_topics(
        entries.filter(col("effective_from") == latest_start)
    )
    return topics.select(TOPIC, "attributes.*")


def build_topic_history(entries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 topic history, merging consecutive editions with unchanged attributes.

    ``effective_to`` is exclusive: the start of the edition that changes or drops the topic, or
    null for the current version.
    """
    edition_starts = entries.agg(collect_set("effective_from")).scalar()
    later_starts = F.filter("starts", lambda start: start > col("effective_from"))
    topic_window = Window.partitionBy(TOPIC).orderBy("effective_from")
    is_unchanged = (lag("edition_end").over(topic_window) == col("effective_from")) & (
        lag("attributes").over(topic_window) == col("attributes")
    )
    return (
        _deduplicate_edition_topics(entries)
        .withColumn("starts", edition_starts)
        .withColumn("edition_end", array_min(later_starts))
        .withColumn("opens", when(is_unchanged, None).otherwise(col("effective_from")))
        .withColumn("run_start", F.max("opens").over(topic_window))
        .groupBy(TOPIC, "run_start", "attributes")
        .agg(max_by("edition_end", "effective_from").alias("effective_to"))
        .select(
            TOPIC,
            col("run_start").alias("effective_from"),
            "effective_to",
            "attributes.*",
        )
        .select(TOPIC, "effective_from", "effective_to", *TOPIC_ATTRIBUTES)
    )


def compute_past_paper_weights(items: DataFrame, dim_topic: DataFrame) -> DataFrame:
    """Add ``n_items``, ``total_marks`` and ``new_weight`` (share of all marks) to each topic.

    Only items with positive marks and a known topic are counted. If there are none, ``new_weight``
    falls back to the existing weight.
    """
    topic_marks = (
        items.filter(col("marks") > 0)
        .groupBy(TOPIC)
        .agg(count("*").alias("n_items"), F.sum("marks").alias("total_marks"))
    )
    topics = dim_topic.join(topic_marks, TOPIC, "left").fillna(
        0, ["n_items", "total_marks"]
    )
    marks_share = try_divide("total_marks", topics.agg(F.sum("total_marks")).scalar())
    return topics.withColumn("new_weight", coalesce(marks_share, "weight"))


def apply_new_weights(weights: DataFrame) -> DataFrame:
    """Return the topic dimension with the new weights from ``compute_past_paper_weights``."""
    return weights.withColumn("weight", col("new_weight")).select(*DIM_TOPIC.names)


def build_users_from_logs(logs: Mapping[EventKind, DataFrame]) -> DataFrame:
    """Build a user dimension row per learner, with their first ingestion time as ``created_at``."""
    ingestion_times = (
        log.select(USER, coalesce("ingested_at", kind.time).alias("arrived_at"))
        for kind, log in logs.items()
    )
    return (
        union_all(ingestion_times)
        .groupBy(USER)
        .agg(
            lit(None).cast("string").alias("display_name"),
            lit(None).cast("date").alias("target_exam_date"),
            F.min("arrived_at").alias("created_at"),
        )
    )
