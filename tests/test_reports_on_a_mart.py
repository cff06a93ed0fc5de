"""Check that reports built from stored fact tables match those built from the raw logs."""

import pytest

from studymart.jobs.deploy import deploy
from studymart.jobs.refresh import backfill
from studymart.plans import dashboard, logs, models, scores, statistics
from studymart.plans.snapshot import EXAM_DATE, Snapshot
from studymart.schemas import ANSWER_LOG, DIM_USER, SHAKYO_LOG
from tests.support import assert_same_table


@pytest.fixture(scope="module")
def mart(spark, awkward_dir):
    snapshot = Snapshot(spark, awkward_dir)
    warehouse = snapshot.new_warehouse()
    for table in (ANSWER_LOG, SHAKYO_LOG, DIM_USER):
        warehouse.append(table, snapshot.read(table))
    backfill(warehouse, warehouse)
    deploy(warehouse, snapshot.topics(), EXAM_DATE)
    return warehouse.location


@pytest.mark.parametrize(
    "report",
    [
        scores.cohort_standing,
        dashboard.scorecard,
        dashboard.monthly_goals,
        statistics.shakyo_cv_interaction,
        models.recall_model,
        logs.delivery_audit,
        logs.guarded_outlier_flags,
        logs.quality_checks,
    ],
    ids=lambda report: report.__name__,
)
def test_report_from_mart_matches_report_from_raw_logs(
    spark, awkward_dir, mart, report
):
    assert_same_table(report(spark, mart), report(spark, awkward_dir))
