"""Schema evolution for tables whose older files predate some of their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, isnull, struct, when

from studymart.functions.numeric import any_of
from studymart.schemas import Table


def read_with_schema_evolution(
    spark: SparkSession, table: Table, *paths: str
) -> DataFrame:
    """Read all Parquet files under ``paths`` using the table's current schema.

    Missing optional columns are read as null; no file is rewritten. A missing or null required
    column raises ``ValueError``. The check is a pushed-down null filter, so it only needs the
    Parquet footer statistics of valid files.
    """
    df = spark.read.schema(table.schema).parquet(*paths, recursiveFileLookup=True)
    missing_cols = [when(isnull(name), name) for name in table.required]
    invalid_file = (
        df.filter(any_of(map(isnull, table.required)))
        .select("_metadata.file_path", concat_ws(", ", *missing_cols).alias("lacking"))
        .agg(F.min(struct("file_path", "lacking")))
        .first()[0]
    )
    if invalid_file:
        raise ValueError(
            f"{invalid_file.file_path} lacks required columns: {invalid_file.lacking}"
        )
    return df
