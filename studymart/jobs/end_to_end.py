"""End-to-end pipeline, from request ingestion to expected scores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from studymart.jobs.dimensions import seed_topics
from studymart.jobs.ingest import ingest
from studymart.jobs.refresh import backfill
from studymart.operators.scores import expected_score, compute_topic_performance
from studymart.schemas import DIM_TOPIC, FACT_ANSWER
from studymart.sources import catalog
from studymart.sources.warehouse import Warehouse


def run_scoring_pipeline(
    inbox: str,
    warehouse: Warehouse,
    topics: DataFrame,
    audience: str,
    salt: str,
    as_of: datetime,
) -> DataFrame:
    """Ingest ``inbox``, rebuild the facts, and return each learner's score from the stored mart."""
    catalog.create_layers(warehouse, catalog.default_prefix(warehouse))
    seed_topics(warehouse, topics)
    ingest(inbox, warehouse, audience, salt)
    backfill(warehouse, warehouse)
    facts = warehouse.read(FACT_ANSWER)
    dim_topic = warehouse.read(DIM_TOPIC)
    return expected_score(compute_topic_performance(facts, dim_topic, as_of))
