"""Entry points for deploying a warehouse and maintaining its dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studymart.jobs import dimensions
from studymart.jobs.deploy import get_calendar_range, deploy
from studymart.operators.dimensions import get_latest_syllabus
from studymart.plans.snapshot import AS_OF, EXAM_DATE, Snapshot
from studymart.schemas import (
    DIM_DATE,
    DIM_TOPIC,
    DIM_USER,
    PAST_PAPER_ITEMS,
    SYLLABUS_ENTRIES,
)
from studymart.sources import catalog


def deploy_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the warehouse twice to demonstrate idempotency, then list its tables and views."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    topics = get_latest_syllabus(snapshot.read(SYLLABUS_ENTRIES))
    prefix = deploy(warehouse, topics, EXAM_DATE, as_of=AS_OF)
    deploy(warehouse, topics, EXAM_DATE, as_of=AS_OF)
    return catalog.list_catalog_objects(warehouse, prefix)


def seed_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest syllabus into the topic dimension and return the updated table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    warehouse.append(DIM_TOPIC, snapshot.topics())
    dimensions.seed_topics(
        warehouse, get_latest_syllabus(snapshot.read(SYLLABUS_ENTRIES))
    )
    return warehouse.read(DIM_TOPIC)


def seed_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed and return the date dimension, extended to the latest target exam date of any user."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    start, end = get_calendar_range(EXAM_DATE)
    dimensions.extend_dim_date(warehouse, start, end, EXAM_DATE)
    latest_exam_date = snapshot.read(DIM_USER).agg(F.max("target_exam_date")).first()[0]
    if latest_exam_date:
        dimensions.extend_dim_date(warehouse, start, latest_exam_date, latest_exam_date)
    return warehouse.read(DIM_DATE)


def register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert learners found only in the logs into the user dimension and return the table."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    warehouse.append(DIM_USER, snapshot.read(DIM_USER))
    dimensions.register_users(snapshot, warehouse)
    return warehouse.read(DIM_USER)


def load_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register learners from the logs, merge in the profiles and return the user dimension."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    dimensions.register_users(snapshot, warehouse)
    dimensions.load_user_profiles(warehouse, snapshot.read(DIM_USER))
    return warehouse.read(DIM_USER)


def weights_from_past_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each topic's manual weight with its share of past paper marks and return both."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    warehouse.append(DIM_TOPIC, snapshot.topics())
    return dimensions.reweight_topics(warehouse, snapshot.read(PAST_PAPER_ITEMS))


def topic_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 topic dimension, with effective dates for each version."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = snapshot.new_warehouse()
    dimensions.store_topic_history(warehouse, snapshot.read(SYLLABUS_ENTRIES))
    return warehouse.read(dimensions.DIM_TOPIC_HISTORY)
