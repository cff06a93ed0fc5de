"""Merge operations for tables. Keys must be unique on both sides, and rows are never deleted."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    size,
    struct,
    when,
)

from studymart.schemas import FACT_ANSWER, TOPIC, TOPIC_ATTRIBUTES, USER

# Columns of a stored answer that a redelivery may update.
UPDATABLE_COLUMNS = ("is_correct", "time_sec", "time_outlier_flag", "confidence")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _pack_into_struct(
    df: DataFrame, key: str, value_cols: Sequence[str], alias: str
) -> DataFrame:
    """Pack ``value_cols`` into a struct, which is null after an outer join only if unmatched."""
    return df.select(key, struct(*value_cols).alias(alias))


def upsert(
    target: DataFrame, source: DataFrame, key: str, update_cols: Sequence[str]
) -> DataFrame:
    """Insert new keys and overwrite ``update_cols`` for existing keys, even with nulls."""
    value_cols = [name for name in target.columns if name != key]
    old = _pack_into_struct(target, key, value_cols, "old")
    new = _pack_into_struct(source, key, value_cols, "new")

    def build_merge_expr(name: str) -> str:
        preferred, fallback = ("new", "old") if name in update_cols else ("old", "new")
        return f"if({preferred} IS NOT NULL, {preferred}.{name}, {fallback}.{name}) AS {name}"

    return old.join(new, key, "full").selectExpr(
        key, *map(build_merge_expr, value_cols)
    )


def unseen(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return source rows whose key is not in the target, for an insert-only merge."""
    return source.join(target.select(key), key, "left_anti")


def merge_fact_answer(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert answers, preserving the learner, topic and date of existing rows."""
    return upsert(target, source, "answer_id", UPDATABLE_COLUMNS)


def upsert_dim_topic(target: DataFrame, topics: DataFrame) -> DataFrame:
    """Upsert topics, overwriting all attributes. Raise ``ValueError`` if ``topics`` is empty."""
    if topics.isEmpty():
        raise ValueError("the topic list is empty")
    return upsert(target, topics, TOPIC, TOPIC_ATTRIBUTES)


def find_changed_answers(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return new or changed source rows, with the ``date_id`` they will have after the merge.

    A redelivery's date may differ from the stored answer's, so ids are matched across all dates.
    """
    stored = target.select(
        "answer_id",
        col("date_id").alias("stored_date"),
        struct(*UPDATABLE_COLUMNS).alias("stored"),
    )
    return (
        source.join(stored, "answer_id", "left")
        .filter(~col("stored").eqNullSafe(struct(*UPDATABLE_COLUMNS)))
        .withColumn("date_id", coalesce("stored_date", "date_id"))
        .select(*source.columns)
    )


def reconcile(rebuilt: DataFrame) -> DataFrame:
    """Return rebuilt answers that are ``missing`` from the mart or ``different`` in it.

    The input's ``held`` struct contains the mart row with the same id, or null if there is none.
    """
    compare_cols = sorted(name for name in FACT_ANSWER.names if name != "answer_id")
    changed_cols = array_compact(
        array(*(when(~col(c).eqNullSafe(col(f"held.{c}")), c) for c in compare_cols))
    )
    is_missing = col("held").isNull()
    return rebuilt.filter(is_missing | (size(changed_cols) > 0)).select(
        "answer_id",
        when(is_missing, "missing").otherwise("different").alias("status"),
        USER,
        "date_id",
        when(is_missing, array()).otherwise(changed_cols).alias("changed_columns"),
    )
