"""Batch and streaming readers for incoming JSON Lines files, with one request per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    inline_outer,
    sha2,
    trim,
    when,
)

from studymart.functions.numeric import any_of
from studymart.schemas import REQUESTS


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read all requests under ``path``, setting a rejection ``reason`` on malformed records."""
    return _parse_lines(spark.read.text(path, recursiveFileLookup=True))


def stream_payloads(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream requests as in ``read_payloads``, with at most ``max_files`` files per micro-batch."""
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _parse_lines(reader.text(path, recursiveFileLookup=True))


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into requests, flagging malformed records for quarantine.

    A missing ``request_id`` falls back to the hash of the raw line.
    """
    envelope = from_json("value", REQUESTS.schema, {"timeZone": "UTC"})
    requests = lines.filter(trim("value") != "").select(
        "value", inline_outer(array(envelope))
    )
    is_malformed = any_of(col(name).isNull() for name in REQUESTS.required)
    return requests.withColumns(
        {
            "reason": when(is_malformed, "malformed_request"),
            "request_id": coalesce("request_id", sha2("value", 256)),
        }
    ).drop("value")
