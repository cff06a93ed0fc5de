"""Helpers for streaming log files and starting queries that write to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from studymart.schemas import Table
from studymart.session import unless_configured
from studymart.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, int], None]

_STREAM_DEFAULTS = {
    # State grows with the number of learners, so use RocksDB to keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Update mode emits results as they change, so no-data micro-batches have nothing to emit.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def read_log_stream(
    spark: SparkSession, log_table: Table, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path``, with at most ``max_files`` files per micro-batch."""
    reader = spark.readStream.schema(log_table.schema).option(
        "recursiveFileLookup", True
    )
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def start(
    stream: DataFrame,
    name: str,
    warehouse: Warehouse,
    write: BatchWriter,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new or updated rows to ``write``.

    ``every`` is the trigger interval, such as "1 hour". If it is None, the query processes all
    available data and stops. The checkpoint is stored inside the warehouse because the two must
    stay consistent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with unless_configured(stream.sparkSession, _STREAM_DEFAULTS):
        return (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{warehouse.location}/progress/{name}")
            .foreachBatch(write)
            .trigger(**trigger)
            .start()
        )
