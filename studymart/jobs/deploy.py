"""Warehouse deployment."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from studymart.jobs.dimensions import extend_dim_date, seed_topics
from studymart.sources import catalog
from studymart.sources.warehouse import Warehouse


def get_calendar_range(exam_date: date) -> tuple[date, date]:
    """Return the inclusive date range covering the exam year and the previous year."""
    return date(exam_date.year - 1, 1, 1), date(exam_date.year, 12, 31)


def deploy(
    warehouse: Warehouse,
    topics: DataFrame,
    exam_date: date,
    prefix: str | None = None,
    as_of: datetime | None = None,
) -> str:
    """Create the layers, topic and date dimensions, and views, without deleting existing rows.

    Returns the prefix of the two databases, which is derived from the location by default.
    """
    prefix = prefix or catalog.default_prefix(warehouse)
    catalog.create_layers(warehouse, prefix)
    seed_topics(warehouse, topics)
    extend_dim_date(warehouse, *get_calendar_range(exam_date), exam_date)
    catalog.register_views(warehouse, prefix, as_of)
    return prefix
