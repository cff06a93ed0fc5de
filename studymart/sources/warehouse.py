"""Parquet table storage under a single root, with a directory per layer and table.

Assumes one writer per table at a time. An interrupted write can always be retried.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnull, lit, spark_partition_id, unix_date
from pyspark.sql.types import StructField

from studymart.functions.dates import utc_date
from studymart.functions.numeric import null_to_false
from studymart.schemas import BATCH, FIRST_SALT_VERSION, Table
from studymart.session import storage_defaults
from studymart.sources import files

_STAGED = "_STAGED"
_APPLIED = "_APPLIED"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}
_MIN_ROWS_PER_FILE = 10_000
_ISO_DATE_PATTERN = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


@dataclass(frozen=True)
class Warehouse:
    """Read and write access to the tables stored under ``location``."""

    spark: SparkSession
    location: str

    def path(self, table: Table) -> str:
        return f"{self.location}/{table.layer}/{table.name}"

    def exists(self) -> bool:
        """Return whether the warehouse location exists and is non-empty."""
        return bool(files.list_folder(self.spark, self.location))

    def is_empty(self, table: Table) -> bool:
        """Return whether the table has no data files."""
        return not files.has_data_files(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written."""
        if self.is_empty(table):
            null_cols = [
                lit(None).cast(f.dataType).alias(f.name) for f in table.stored_schema
            ]
            return self.spark.range(0).select(*null_cols).limit(0)
        with storage_defaults(self.spark):
            df = self.spark.read.schema(table.stored_schema).parquet(self.path(table))
        return df.select(*table.stored_schema.names)

    def append(
        self, table: Table, df: DataFrame, settled: DataFrame | None = None
    ) -> None:
        """Append ``df`` to the table without modifying existing files.

        Pre-partitioned rows in ``settled`` are also appended, without a shuffle.
        """
        self.recover(table)
        self._write(table, df, "append", settled=settled)

    def replace(
        self, table: Table, df: DataFrame, settled: DataFrame | None = None
    ) -> None:
        """Overwrite the whole table with ``df``, which must not be derived from that table.

        Pre-partitioned rows in ``settled`` are also written, without a shuffle.
        """
        self.recover(table)
        self._write(table, df, "overwrite", settled=settled)

    def replace_dates(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the date partitions present in ``df`` (dynamic partition overwrite)."""
        self.recover(table)
        self._write(table, df, "overwrite", only_their_dates=True)

    def replace_batch(self, table: Table, batch_id: int, df: DataFrame) -> DataFrame:
        """Overwrite one batch partition with ``df`` and return the rows read back from storage."""
        batch_dir = f"{self.path(table)}/{BATCH}={batch_id:d}"
        self._claim(table, "overwrite")
        with storage_defaults(df.sparkSession):
            write_partitioned(df, replace(table, batched=False)).mode(
                "overwrite"
            ).parquet(batch_dir)
        return self.spark.read.schema(table.schema).parquet(batch_dir)

    def rewrite(
        self, table: Table, df: DataFrame, settled: DataFrame | None = None
    ) -> None:
        """Overwrite a table with data derived from it. Call ``recover`` before building ``df``.

        Replaces the date partitions present in the data, or the whole table if it is not
        partitioned by date. An interrupted overwrite would lose the only copy of some rows, so
        the output is staged first and kept until the overwrite completes. Pre-partitioned rows in
        ``settled`` are also written, without a shuffle.
        """
        self._claim(table, "overwrite")
        with files.staging_folder(self.spark, self._staging(table)) as staging_dir:
            with storage_defaults(df.sparkSession):
                write_partitioned(df, table, settled).parquet(f"{staging_dir}/rows")
            files.touch(self.spark, f"{staging_dir}/{_STAGED}")
            self._apply(table, staging_dir)

    def recover(self, table: Table) -> None:
        """Finish a ``rewrite`` that an earlier run staged but did not complete."""
        for name in files.list_folder(self.spark, self._staging(table)):
            staging_dir = f"{self._staging(table)}/{name}"
            markers = files.list_folder(self.spark, staging_dir)
            if _STAGED in markers and _APPLIED not in markers:
                self._apply(table, staging_dir)

    @contextmanager
    def filling(self, job: str, tables: Iterable[Table]) -> Iterator[None]:
        """Guard an initial load: ``tables`` must be empty unless resuming an unfinished ``job``."""
        start_marker, end_marker = (
            f"{self.location}/_jobs/{job}.{state}" for state in ("begun", "ended")
        )
        is_resumed = files.exists(self.spark, start_marker) and not files.exists(
            self.spark, end_marker
        )
        if not is_resumed and not all(map(self.is_empty, tables)):
            raise ValueError(
                f"{self.location} holds data; {job} needs a new, empty location"
            )
        files.touch(self.spark, start_marker)
        yield
        files.touch(self.spark, end_marker)

    def salt_version(self) -> int:
        """Return the salt version used to pseudonymise new events."""
        versions = files.list_folder(self.spark, f"{self.location}/_salt")
        return max(map(int, versions), default=FIRST_SALT_VERSION)

    def note_salt_version(self, version: int) -> None:
        files.touch(self.spark, f"{self.location}/_salt/{version:d}")

    def link_catalog(self, prefix: str) -> None:
        """Enable catalog sync to the ``PREFIX_LAYER`` databases for subsequent writes."""
        files.touch(self.spark, f"{self.location}/_catalog/{prefix}")

    def sync_catalog(self, table: Table) -> None:
        """Refresh linked catalog tables so SQL queries see the current partitions and files."""
        for prefix in files.list_folder(self.spark, f"{self.location}/_catalog"):
            qualified_name = f"{prefix}_{table.layer}.{table.name}"
            if self.spark.catalog.tableExists(qualified_name):
                if table.dated_by:
                    self._sync_dates(table, qualified_name)
                self.spark.catalog.refreshTable(qualified_name)

    def _sync_dates(self, table: Table, qualified_name: str) -> None:
        """Register new date partitions in the catalog.

        ``REPAIR TABLE`` scans every partition, so it runs only if a partition was removed or a
        new partition value is not an ISO date.
        """

        def run_sql(statement: str) -> DataFrame:
            return self.spark.sql(statement, {"name": qualified_name})

        entries = files.list_folder(self.spark, self.path(table))
        stored = {
            entry for entry in entries if entry.startswith(f"{table.date_column}=")
        }
        registered = {
            spec for (spec,) in run_sql("SHOW PARTITIONS IDENTIFIER(:name)").collect()
        }
        new_dates = [spec.partition("=")[2] for spec in sorted(stored - registered)]
        if registered - stored or not all(map(_ISO_DATE_PATTERN.fullmatch, new_dates)):
            run_sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS")
        elif new_dates:
            clauses = " ".join(
                f"PARTITION ({table.date_column} = '{date}')" for date in new_dates
            )
            run_sql(f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {clauses}")

    def _claim(self, table: Table, mode: str) -> None:
        """Mark a new table as owned by this warehouse, and refuse to overwrite external data."""
        marker = f"{self.location}/_tables/{table.layer}.{table.name}"
        if files.exists(self.spark, marker):
            return
        if self.is_empty(table):
            files.touch(self.spark, marker)
        elif mode == "overwrite":
            raise ValueError(
                f"{self.path(table)} holds files that this warehouse didn't write"
            )

    def _staging(self, table: Table) -> str:
        return f"{self.location}/staging/{table.layer}/{table.name}"

    def _apply(self, table: Table, staging_dir: str) -> None:
        with storage_defaults(self.spark):
            staged = self.spark.read.schema(table.stored_schema).parquet(
                f"{staging_dir}/rows"
            )
        self._write(
            table,
            staged,
            "overwrite",
            only_their_dates=bool(table.dated_by),
            gather=False,
        )
        files.touch(self.spark, f"{staging_dir}/{_APPLIED}")

    def _write(
        self,
        table: Table,
        df: DataFrame,
        mode: str,
        only_their_dates: bool = False,
        settled: DataFrame | None = None,
        gather: bool = True,
    ) -> None:
        self._claim(table, mode)
        with storage_defaults(df.sparkSession):
            writer = write_partitioned(df, table, settled, gather).mode(mode)
            writer.option(
                "partitionOverwriteMode", "dynamic" if only_their_dates else "static"
            )
            # Randomise the attempt ID so the commit doesn't publish a killed job's leftover files.
            writer.option(
                "mapreduce.job.application.attempt.id", 1 + secrets.randbelow(2**30)
            )
            writer.parquet(self.path(table))
        self.sync_catalog(table)


def write_partitioned(
    df: DataFrame, table: Table, settled: DataFrame | None = None, gather: bool = True
) -> DataFrameWriter:
    """Return a writer for ``df`` with the table's partitioning and sort order.

    Rebalancing coalesces a small date partition into one file and splits a large one across tasks.
    ``settled`` holds additional rows read from files already partitioned by date, which are
    written without a shuffle. With ``gather=False``, ``df`` is not rebalanced either.
    """
    df = _enforce_schema(table, df)
    if table.dated_by and gather:
        df = df.hint("rebalance", table.date_column)
    if settled is not None:
        df = df.unionByName(_enforce_schema(table, settled))
    if not table.dated_by:
        partition_cols = [BATCH] if table.batched else []
        if table.sorted_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sorted_by)
        writer = (
            df.write.options(**_SMALL_PAGE_OPTIONS) if table.looked_up else df.write
        )
        return writer.partitionBy(*partition_cols) if partition_cols else writer
    sorted_df = df.sortWithinPartitions(table.date_column, *table.sorted_by)
    return sorted_df.write.partitionBy(table.date_column)


def build_date_filter(df: DataFrame, date_col: str = "date_id") -> Column:
    """Build a literal predicate on the dates in ``df``, so that scans can prune other dates.

    Only distinct epoch days are collected to the driver, so the date range bounds the result size.
    """
    epoch_days = [day for (day,) in df.select(unix_date(date_col)).distinct().collect()]
    dates_sql = ", ".join(
        f"date_from_unix_date({day})" for day in epoch_days if day is not None
    )
    predicate = F.expr(f"{date_col} IN ({dates_sql})") if dates_sql else lit(False)
    return predicate | isnull(date_col) if None in epoch_days else predicate


def build_dense_date_filter(df: DataFrame, table: Table) -> Column:
    """Build a non-null literal predicate for dates that can be written without rebalancing.

    A date qualifies if the tasks reading it average at least ``_MIN_ROWS_PER_FILE`` of its rows.
    """
    date_col = table.date_column
    task_dates = df.select(
        utc_date(table.dated_by).alias(date_col), spark_partition_id().alias("task")
    )
    avg_counts = (
        task_dates.groupBy(date_col, "task")
        .count()
        .groupBy(date_col)
        .agg(avg("count").alias("n_rows"))
    )
    return null_to_false(
        build_date_filter(
            avg_counts.filter(col("n_rows") >= _MIN_ROWS_PER_FILE), date_col
        )
    )


def _enforce_schema(table: Table, df: DataFrame) -> DataFrame:
    """Select and cast the columns of ``df`` to match the table's stored schema.

    Parquet tables don't enforce NOT NULL, so an explicit check fails the write if a required
    column is null.
    """
    extra_cols = {
        name: lit(None) for name in table.provenance if name not in df.columns
    }
    if table.dated_by:
        extra_cols[table.date_column] = utc_date(table.dated_by)

    def build_cast_expr(field: StructField) -> str:
        expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
        if not field.nullable:
            expr = f"coalesce({expr}, raise_error('{table.name}.{field.name} must not be null'))"
        return f"{expr} AS {field.name}"

    return df.withColumns(extra_cols).selectExpr(
        *map(build_cast_expr, table.stored_schema)
    )
