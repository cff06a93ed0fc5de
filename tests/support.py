"""Helpers for building test data and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from studymart.schemas import Table

# Dummy values for testing only.
AUDIENCE = "test-app"
SALT = "test-salt"

ANSWER_BODY = {
    "question_id": "Q7",
    "topic_id": "T01",
    "is_correct": True,
    "time_sec": 41,
}
DRILL_BODY = {
    "topic_id": "T01",
    "target_type": "proof",
    "target_ref": "p1",
    "repetition_count": 2,
}

_id_counter = count()


def at(text: str) -> datetime:
    """Parse a UTC timestamp; the year defaults to 2026 for ``MM-DD ...`` input."""
    return datetime.fromisoformat(text if text[4] == "-" else f"2026-{text}").replace(
        tzinfo=UTC
    )


def _parse_timestamps(row: dict) -> dict:
    return {
        k: at(v) if k.endswith("_at") and isinstance(v, str) else v
        for k, v in row.items()
    }


def answer(answer_id: str | None = None, **changes) -> dict:
    """Build an answer log row; ``ingested_at`` defaults to ``answered_at``."""
    row = {
        "answer_id": (
            f"auto-{next(_id_counter):06d}" if answer_id is None else answer_id
        ),
        "user_id_hash": "ann",
        "question_id": "Q1",
        "topic_id": "T01",
        "answered_at": "06-28 10:00",
        "is_correct": True,
        "time_sec": 30,
        "confidence": None,
        "device": None,
        "session_id": None,
    } | changes
    return _parse_timestamps(
        row | {"ingested_at": row.get("ingested_at", row["answered_at"])}
    )


def drill(shakyo_id: str | None = None, **changes) -> dict:
    """Build a drill log row; ``ingested_at`` defaults to ``executed_at``."""
    row = {
        "shakyo_id": shakyo_id or f"auto-{next(_id_counter):06d}",
        "user_id_hash": "ann",
        "topic_id": "T01",
        "target_type": "code",
        "target_ref": "sorting",
        "executed_at": "06-28 10:00",
        "repetition_count": 1,
        "duration_sec": None,
    } | changes
    return _parse_timestamps(
        row | {"ingested_at": row.get("ingested_at", row["executed_at"])}
    )


def request(body: dict | str | None, kind: str = "answer", **changes) -> dict:
    """Build a request with valid claims and a dummy account ID."""
    return _parse_timestamps(
        {
            "request_id": f"request-{next(_id_counter):06d}",
            "kind": kind,
            "aud": AUDIENCE,
            "sub": "account-ann",
            "received_at": "06-28 10:00:00.123456",
            "body": json.dumps(body) if isinstance(body, dict) else body,
        }
        | changes
    )


def write_requests(path: Path, requests: list[dict]) -> None:
    """Write ``requests`` to a single JSON Lines file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(f"{json.dumps(r, default=datetime.isoformat)}\n" for r in requests)
    )


def topic(
    topic_id: str, weight: float = 1.0, target: float = 0.6, major: str = "Basics"
) -> dict:
    """Build a topic dimension row."""
    return {
        "topic_id": topic_id,
        "major_category": major,
        "minor_category": f"About {topic_id}",
        "weight": weight,
        "target_pass_rate": target,
    }


def _to_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    fields = [field.with_nullable(True) for field in to_arrow_schema(table.schema)]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the table's schema, with all columns nullable."""
    return spark.createDataFrame(_to_arrow_table(table, rows))


def write_parquet(path: Path, table: Table, rows: list[dict]) -> None:
    """Write ``rows`` to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict indexed by ``keys``, asserting that the key is unique."""
    records = collect_records(df)
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in records
    }
    assert len(by_key) == len(records), f"{keys} is not unique"
    return by_key


def run_duckdb_query(snapshot_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against a snapshot's tables and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(snapshot_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    normalized = [
        value.timestamp() if isinstance(value, datetime) else value for value in row
    ]
    return (
        [
            repr(v)
            for v, original in zip(normalized, row)
            if not isinstance(original, float)
        ],
        [round(value, 6) for value in row if isinstance(value, float)],
    )


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, comparing floats to about eight significant digits."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = sorted(expected[0]) if expected else []
    assert not actual or sorted(actual[0]) == columns
    sorted_rows = (
        sorted(
            (tuple(row[column] for column in columns) for row in rows), key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left, right in zip(*sorted_rows):
        differences = {
            c: (a, b) for c, a, b in zip(columns, left, right) if not _is_close(a, b)
        }
        assert not differences, f"{differences} in {dict(zip(columns, right))}"


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, order and types match, and that rows match in any order."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    left, right = (
        [(field.name, field.type.id) for field in table.schema] for table in tables
    )
    assert left == right, f"{tables[0].schema}\ninstead of\n{tables[1].schema}"
    assert_same_rows(*(table.to_pylist() for table in tables))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final AQE plan once ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .rsplit("== Initial Plan ==", 1)[0]
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return get_physical_plan(df)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def row_counts(spark: SparkSession) -> Iterator[Counter]:
    """Collect input and shuffle metrics for the jobs run inside the block.

    On exit, the yielded counter holds ``read`` and ``shuffled`` row counts and ``shuffled_bytes``.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    tracker = spark.sparkContext.statusTracker()

    def run_marker_job() -> int:
        spark.range(0, 1, numPartitions=1).collect()
        jvm_context.listenerBus().waitUntilEmpty()
        return max(tracker.getJobIdsForGroup())

    start_job_id = run_marker_job()
    yield metrics
    jobs = filter(
        None, map(tracker.getJobInfo, range(start_job_id + 1, run_marker_job()))
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    for stage in map(
        jvm_context.statusStore().lastStageAttempt,
        filter(tracker.getStageInfo, stage_ids),
    ):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())
        metrics.update(shuffled_bytes=stage.shuffleWriteBytes())


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate the loss of every executor by unregistering all shuffle output once per job.

    Yields the IDs of the affected jobs.
    """
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    affected_job_ids = set()
    stop_event = Event()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.005):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
            future.result()


def list_parquet_files(directory: str) -> set[Path]:
    """Recursively list the Parquet files under ``directory``."""
    return set(Path(directory).rglob("*.parquet"))
