"""Register the warehouse tables and four analysis views in the Spark catalog for SQL access."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from studymart import rules
from studymart.functions.dates import DAY_MICROS, epoch_micros
from studymart.functions.numeric import FLOAT_EPSILON, TOLERANCE
from studymart.operators.merge import union_all
from studymart.schemas import WAREHOUSE_TABLES, Table
from studymart.sources import files
from studymart.sources.warehouse import Warehouse

LAYERS = ("raw", "mart")


def default_prefix(warehouse: Warehouse) -> str:
    """A database prefix that no warehouse at another location has."""
    location = files.qualify_path(warehouse.spark, warehouse.location)
    return f"study_{hashlib.sha256(location.encode()).hexdigest()[:10]}"


def _database_name(prefix: str, layer: str) -> str:
    if not re.fullmatch(r"[a-z][a-z0-9_]*", prefix):
        raise ValueError(f"{prefix!r} can't be part of a database name")
    return f"{prefix}_{layer}"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_layers(warehouse: Warehouse, prefix: str) -> None:
    """Create the ``PREFIX_raw`` and ``PREFIX_mart`` databases and their tables if they don't exist.

    The tables are external and expose the existing warehouse data, so a session without a
    persistent metastore can call this again to re-register them.
    """
    for layer in LAYERS:
        location = files.qualify_path(warehouse.spark, f"{warehouse.location}/{layer}")
        warehouse.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_database_name(prefix, layer)} LOCATION {_quote_literal(location)}"
        )
    for table in WAREHOUSE_TABLES:
        _create_table(
            warehouse, table, f"{_database_name(prefix, table.layer)}.{table.name}"
        )
    warehouse.link_catalog(prefix)
    for table in WAREHOUSE_TABLES:
        if not warehouse.is_empty(table):
            warehouse.sync_catalog(table)


def _create_table(warehouse: Warehouse, table: Table, name: str) -> None:
    spark = warehouse.spark
    location = files.qualify_path(spark, warehouse.path(table))
    comment = f"Stored at {location}"
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).description != comment:
            raise ValueError(f"{name} exists already and belongs to another location")
        return
    files.make_folder(spark, location)
    partition_clause = f"PARTITIONED BY ({table.date_column})" if table.dated_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.stored_schema.toDDL()}) USING parquet {partition_clause} "
        f"COMMENT {_quote_literal(comment)} LOCATION {_quote_literal(location)}"
    )


def _round_sql(value: str, digits: int) -> str:
    return f"round(({value}) + sign({value}) * {TOLERANCE}, {digits})"


def _weighted_percent_sql(ratio: str) -> str:
    return _round_sql(
        f"100 * try_divide(sum(double({ratio}) * weight), sum(weight))", 1
    )


def _build_view_queries(mart_db: str, as_of: datetime | None) -> dict[str, str]:
    """Return view definitions as SQL, which a metastore can persist and each read re-resolves."""
    now_micros = (
        "unix_micros(current_timestamp())" if as_of is None else epoch_micros(as_of)
    )
    start_micros = f"({now_micros} - {rules.RECENT_DAYS * DAY_MICROS})"
    return {
        "v_topic_perf_30d": f"""
            SELECT user_id_hash, topic_id, major_category, minor_category, weight, target_pass_rate,
                   n_attempt, n_correct, n_correct / n_attempt AS accuracy,
                   mean_time_sec, sd_time_sec, try_divide(sd_time_sec, mean_time_sec) AS cv_time
            FROM (
                SELECT user_id_hash, topic_id,
                       count(*) AS n_attempt, count_if(is_correct) AS n_correct,
                       avg(time_sec) AS mean_time_sec, stddev(time_sec) AS sd_time_sec
                FROM {mart_db}.fact_answer
                WHERE date_id >= date_from_unix_date(int({start_micros} div {DAY_MICROS}))
                  AND answered_at >= timestamp_micros({start_micros})
                  AND NOT time_outlier_flag
                GROUP BY ALL
            ) JOIN {mart_db}.dim_topic USING (topic_id)""",
        "v_expected_score": f"""
            SELECT user_id_hash,
                   {_weighted_percent_sql("accuracy")} AS expected_score,
                   {_weighted_percent_sql("accuracy >= target_pass_rate")} AS topic_pass_coverage_pct,
                   sum(n_attempt) AS total_attempts_30d
            FROM {mart_db}.v_topic_perf_30d
            GROUP BY ALL""",
        "v_weak_topics": f"""
            SELECT user_id_hash, topic_id, major_category, minor_category, n_attempt,
                   {_round_sql("p.accuracy", 3)} AS accuracy,
                   {_round_sql("p.mean_time_sec", 1)} AS mean_time_sec,
                   {_round_sql("p.sd_time_sec", 1)} AS sd_time_sec,
                   {_round_sql("p.cv_time", 3)} AS cv_time,
                   (p.accuracy >= target_pass_rate AND p.cv_time > {rules.CV_LIMIT} + {FLOAT_EPSILON})
                       IS TRUE AS unstable_flag
            FROM {mart_db}.v_topic_perf_30d p
            WHERE n_attempt >= {rules.MIN_ATTEMPTS}""",
        "v_weekly_score": f"""
            SELECT user_id_hash, trunc(date_id, 'week') AS week_start,
                   {_weighted_percent_sql("is_correct")} AS weekly_expected_score,
                   count(*) AS n_attempt
            FROM {mart_db}.fact_answer JOIN {mart_db}.dim_topic USING (topic_id)
            WHERE NOT time_outlier_flag
            GROUP BY ALL""",
    }


def register_views(
    warehouse: Warehouse, prefix: str, as_of: datetime | None = None
) -> list[str]:
    """Create or replace the analysis views over the tables registered by ``create_layers``.

    The views always read the mart's current facts. The 30-day lookback is relative to ``as_of``,
    or to query time if it is omitted. Returns the qualified view names.
    """
    mart_db = _database_name(prefix, "mart")
    views = {
        f"{mart_db}.{name}": query
        for name, query in _build_view_queries(mart_db, as_of).items()
    }
    for name, query in views.items():
        warehouse.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return list(views)


@contextmanager
def inside_mart(spark: SparkSession, prefix: str) -> Iterator[None]:
    """Temporarily set the mart as the current database so SQL can use unqualified names."""
    previous_db = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(_database_name(prefix, "mart"))
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_db)


def list_catalog_objects(warehouse: Warehouse, prefix: str) -> DataFrame:
    """List the catalog's tables and views in the raw and mart layers, with their row counts."""
    spark = warehouse.spark
    return union_all(
        spark.table(f"{_database_name(prefix, layer)}.{table.name}").agg(
            lit(layer).alias("layer"),
            lit(table.name).alias("object_name"),
            lit("view" if table.tableType == "VIEW" else "table").alias("object_kind"),
            count("*").alias("row_count"),
        )
        for layer in LAYERS
        for table in spark.catalog.listTables(_database_name(prefix, layer))
        if not table.isTemporary
    )
