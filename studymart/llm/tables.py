"""Intermediate tables in shared storage, cumulative row positions and lookups by text digest."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager, ExitStack
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    sha2,
    spark_partition_id,
    struct,
    substring,
    unhex,
)

from studymart.llm.workers import unique_column_name, to_utf8_bytes
from studymart.operators.skew import lookup_join, prefilter_by_keys
from studymart.session import unless_configured
from studymart.sources.files import staging_folder
from studymart.sources.scratch import new_scratch_path, get_checkpoint_dir

# Values rarely repeat, so dictionary encoding is off. A row may hold megabytes, so page sizes are
# checked from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each query's shuffle files are deleted when it finishes."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return unless_configured(spark, {config_key: "true"})


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with shuffle_cleanup(spark):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in shared storage, keeping the files so lazy results can read them."""
    return _write(df, new_scratch_path(df.sparkSession, "corpus"))


class Workspace(ExitStack):
    """Manages staging tables that survive executor loss and are deleted on a successful exit."""

    def __init__(self) -> None:
        super().__init__()
        self._folders: dict[DataFrame, ExitStack] = {}

    def store(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialise ``df`` as a table, then delete ``replacing`` if this workspace owns it."""
        spark = df.sparkSession
        cleanup_stack = self.enter_context(ExitStack())
        staging_dir = cleanup_stack.enter_context(
            staging_folder(spark, get_checkpoint_dir(spark).rstrip("/"))
        )
        table = _write(df, f"{staging_dir}/rows")
        self._folders[table] = cleanup_stack
        if replacing in self._folders:
            self._folders.pop(replacing).close()
        return table


def with_positions(
    workspace: Workspace, df: DataFrame, order_by: Sequence[Column | str], size: Column
) -> DataFrame:
    """Add ``position``, the total ``size`` of all preceding rows. ``order_by`` must have no ties.

    Range partitions are summed independently; the driver collects only one total per partition.
    """
    partitioned = workspace.store(
        df.repartitionByRange(*order_by).withColumn("part", spark_partition_id())
    )
    totals = dict(partitioned.groupBy("part").agg(F.sum(size)).collect())
    prefix_sums = accumulate(
        (totals.get(part, 0) for part in range(max(totals, default=0))), initial=0
    )
    offsets = from_json(lit(str(list(prefix_sums))), "array<long>")
    running_window = (
        Window.partitionBy("part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = offsets[col("part")] + F.sum(size).over(running_window) - size
    return partitioned.withColumn("position", position).drop("part")


def digest(text: Column | str = "text") -> Column:
    """Return a 128-bit content hash of ``text`` (truncated SHA-256)."""
    return substring(unhex(sha2(to_utf8_bytes(text), 256)), 1, 16)


def with_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Add the ``lookup`` row whose ``digest`` equals ``key`` as struct ``output_col``, or null."""
    join_key = unique_column_name(df, f"{output_col}_key")
    lookup_structs = lookup.select(
        col("digest").alias(join_key), struct(*lookup.columns).alias(output_col)
    )
    return lookup_join(df.withColumn(join_key, key), lookup_structs, [join_key]).drop(
        join_key
    )


def with_texts(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each row's document ``bytes`` by joining to ``docs`` on ``doc_id`` and ``digest``.

    Prefiltering avoids shuffling unreferenced documents, and including the id in the join key
    prevents duplicate texts from skewing one task.
    """
    referenced_docs = prefilter_by_keys(docs.select("doc_id", "text"), df, ["doc_id"])
    texts = referenced_docs.select(
        struct("doc_id", digest().alias("digest")).alias("key"), to_utf8_bytes("text")
    )
    keyed = df.withColumn("key", struct("doc_id", "digest"))
    return lookup_join(texts.toDF("key", "bytes"), keyed, ["key"], "inner").drop("key")
