"""A merge-on-read table whose streaming write cost is proportional to the batch size.

A batch's keys are spread across the whole table, so in-place updates would rewrite every Parquet
file each time. Instead, each batch is written to its own partition, which a replay overwrites, and
readers merge the partitions. Older partitions are compacted periodically.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from studymart.functions.numeric import any_of
from studymart.operators.skew import lookup_join, prefilter_by_keys
from studymart.schemas import BATCH, Table
from studymart.sources import files
from studymart.sources.warehouse import Warehouse

CombineFn = Callable[[DataFrame], DataFrame]

_SMALL_KEY_COUNT = 100
_SMALL_ROW_COUNT = 1000


def sum_by_key(keys: Sequence[str]) -> CombineFn:
    """Return a combine function that sums each key's increments across batches."""

    def combine(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*keys, BATCH)]
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_cols))

    return combine


def newest(keys: Sequence[str]) -> CombineFn:
    """Return a combine function that keeps each key's full row from its latest batch."""

    def combine(df: DataFrame) -> DataFrame:
        values = struct(*(name for name in df.columns if name not in (*keys, BATCH)))
        return (
            df.groupBy(*keys)
            .agg(max_by(values, BATCH).alias("row"))
            .select(*keys, "row.*")
        )

    return combine


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by batch ID, which ``combine`` merges into one row per key."""

    table: Table
    combine: CombineFn
    check_every: int = 24

    def current(self, warehouse: Warehouse) -> DataFrame:
        """Return the current snapshot by merging all batches."""
        return self.combine(self.parts(warehouse)).select(*self.table.names)

    def parts(self, warehouse: Warehouse, before: int | None = None) -> DataFrame:
        """Return the unmerged rows, optionally limited to batch IDs less than ``before``."""
        df = warehouse.read(self._stored)
        return df if before is None else df.filter(col(BATCH) < before)

    def matching(
        self,
        warehouse: Warehouse,
        lookup_df: DataFrame,
        before: int | None = None,
        exact: bool = True,
    ) -> DataFrame:
        """Return the unmerged rows that match ``lookup_df`` on the table's first sort column.

        Small key sets use the Parquet page index. Large ones would hit most pages anyway, so the
        table is scanned and only the matching rows are shuffled. ``exact=False`` avoids the
        shuffle, but may return a few false-positive keys, each with all of its rows.
        """
        key = self.table.sorted_by[0]
        unmerged = self.parts(warehouse, before)
        keys = lookup_df.select(key)
        sample = [row[key] for row in keys.take(_SMALL_ROW_COUNT + 1)]
        distinct_keys = dict.fromkeys(sample)
        if len(sample) <= _SMALL_ROW_COUNT and len(distinct_keys) <= _SMALL_KEY_COUNT:
            return unmerged.filter(
                any_of([lit(False), *(col(key) == value for value in distinct_keys)])
            )
        candidates = prefilter_by_keys(unmerged, keys, [key])
        if not exact:
            return candidates
        return lookup_join(
            candidates,
            prefilter_by_keys(keys, candidates, [key]).distinct(),
            [key],
            "left_semi",
        )

    def record(self, warehouse: Warehouse, batch_id: int, df: DataFrame) -> DataFrame:
        """Write ``df`` to the batch's partition and return the rows read back from storage."""
        return warehouse.replace_batch(self._stored, batch_id, df)

    def tidy(self, warehouse: Warehouse, batch_id: int) -> None:
        """Recover any interrupted compaction, then compact if due. Call first in every batch.

        Only earlier batches are compacted, since they can no longer be replayed. Compaction is due
        once the table has grown by 50% since the last one, which bounds write amplification to a
        constant factor.
        """
        warehouse.recover(self._stored)
        if batch_id and batch_id % self.check_every == 0 and self._has_grown(warehouse):
            compacted = self.combine(self.parts(warehouse, before=batch_id))
            warehouse.rewrite(
                self._stored, compacted.withColumn(BATCH, lit(batch_id - 1))
            )

    def _has_grown(self, warehouse: Warehouse) -> bool:
        spark = warehouse.spark
        path = warehouse.path(self._stored)
        partitions = (
            name for name in files.list_folder(spark, path) if name.startswith(BATCH)
        )
        oldest_partition = min(partitions, key=lambda name: int(name.partition("=")[2]))
        return files.size(spark, path) >= 1.5 * files.size(
            spark, f"{path}/{oldest_partition}"
        )

    @property
    def _stored(self) -> Table:
        return replace(self.table, batched=True)
