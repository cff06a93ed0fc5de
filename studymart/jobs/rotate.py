"""Rotate the salt used to pseudonymise user ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from studymart.operators.salts import rehash
from studymart.schemas import (
    FIRST_SALT_VERSION,
    QUARANTINE,
    SALT_VERSION,
    AUXILIARY_TABLES,
    USER,
    WAREHOUSE_TABLES,
    Table,
    with_salt_version,
)
from studymart.session import run_concurrently
from studymart.sources.scratch import cached
from studymart.sources.warehouse import Warehouse


def rotate_salt(
    tables: Mapping[Table, DataFrame],
    mapping: DataFrame,
    target: Warehouse,
    new_version: int = FIRST_SALT_VERSION + 1,
) -> None:
    """Copy ``tables`` to a new warehouse, rehashed with a mapping from ``build_hash_mapping``.

    Tables without pseudonyms are copied unchanged. The mapping links old pseudonyms to new ones,
    so it is only cached and never written out. An interrupted run can safely be retried.
    """

    def copy_table(table: Table) -> None:
        if USER in table.names:
            target.replace(
                with_salt_version(table), rehash(tables[table], mapping, new_version)
            )
        else:
            target.replace(table, tables[table])

    with target.filling("rotation", tables), cached(mapping):
        run_concurrently(target.spark, copy_table, tables)
        target.note_salt_version(new_version)


def rotate_warehouse_salt(
    source: Warehouse, mapping: DataFrame, target: Warehouse, new_version: int
) -> None:
    """Copy and rehash the logs, facts, dimensions and auxiliary tables for cutover to ``target``."""
    if new_version <= source.salt_version():
        raise ValueError(f"the new salt's version must exceed {source.salt_version()}")

    def read_table(table: Table) -> DataFrame:
        return source.read(with_salt_version(table)).fillna(
            {SALT_VERSION: source.salt_version()}
        )

    non_empty_tables = [
        t
        for t in (*WAREHOUSE_TABLES, *AUXILIARY_TABLES, QUARANTINE)
        if not source.is_empty(t)
    ]
    rotate_salt(
        {table: read_table(table) for table in non_empty_tables},
        mapping,
        target,
        new_version,
    )
