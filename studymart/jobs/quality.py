"""Run data quality checks on the logs and fact tables after a load."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from studymart.operators.merge import union_all
from studymart.operators.monitoring import run_quality_checks
from studymart.schemas import BOOLEAN, EVENT_KINDS, LONG, STRING, Table, columns
from studymart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

QUALITY_REPORT = Table(
    "quality_report",
    columns(
        table_name=STRING, check_name=STRING, n_rows=LONG, n_failed=LONG, passed=BOOLEAN
    ),
    layer="reports",
)


def check_quality(
    tables: Mapping[Table, DataFrame],
    dim_topic: DataFrame,
    dim_user: DataFrame,
    date_range: tuple[date, date],
    warehouse: Warehouse,
) -> bool:
    """Check the logs and fact tables, write ``QUALITY_REPORT``, and return whether all passed."""
    report = union_all(
        run_quality_checks(tables[table], table, kind, dim_topic, dim_user, date_range)
        for kind in EVENT_KINDS
        for table in (kind.log, kind.fact)
    )
    warehouse.replace(QUALITY_REPORT, report)
    n_failed_checks = warehouse.read(QUALITY_REPORT).filter("NOT passed").count()
    if n_failed_checks:
        logger.warning(
            "%d checks failed; see %s", n_failed_checks, warehouse.path(QUALITY_REPORT)
        )
    return not n_failed_checks
