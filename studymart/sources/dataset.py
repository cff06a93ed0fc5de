"""Reader for a directory of exported tables, each stored as ``NAME.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from studymart.schemas import FIRST_SALT_VERSION, Table


class TableReader(Protocol):
    """Interface for reading a job's input tables, implemented by ``Dataset`` and ``Warehouse``."""

    def read(self, table: Table) -> DataFrame: ...

    def salt_version(self) -> int: ...


@dataclass(frozen=True)
class Dataset:
    """Read-only access to exported tables using their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            f"{self.folder}/{table.name}.parquet"
        )

    def salt_version(self) -> int:
        return FIRST_SALT_VERSION
