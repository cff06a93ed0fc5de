"""Joins and window operations that preserve parallelism on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from studymart.functions.numeric import null_to_false

_FILTER_WORD_BITS = 21
_SMALL_GROUP_THRESHOLD = 1000


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work, but only if ``df`` has very few partitions."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` table that grows with the data.

    Spark broadcasts the lookup if it is small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions across tasks, but only if both sides are shuffled specifically for
    this join and no downstream step relies on its partitioning. A lookup just aggregated on
    ``keys`` would violate the first condition, and a downstream aggregation the second. Adding a
    hash of the keys as an extra join key satisfies both.
    """
    hash_col, existing_cols = "_digest", {
        name.lower() for name in (*df.columns, *lookup.columns)
    }
    while hash_col in existing_cols:
        hash_col += "_"
    left, right = (side.withColumn(hash_col, xxhash64(*keys)) for side in (df, lookup))
    return left.join(right, [hash_col, *keys], how).drop(hash_col)


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as at most two million 64-bit ``words``. Only these are broadcast.

    It has no false negatives, and a false positive rate of about 1% at 20 million keys.
    """

    words: DataFrame
    may_match: Column

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> BloomFilter:
        """Build a filter from the keys in ``df``."""
        digest = xxhash64(*keys)
        return cls.of_digests(df.select(digest), digest)

    @classmethod
    def of_frequent(
        cls, df: DataFrame, keys: Sequence[str], threshold: int = 1
    ) -> BloomFilter:
        """Build a filter from keys with more than ``threshold`` rows, shuffling only key hashes."""
        digest = xxhash64(*keys)
        counts = df.groupBy(digest.alias("_key")).count()
        return cls.of_digests(
            counts.filter(col("count") > threshold).select("_key"), digest
        )

    @classmethod
    def of_digests(cls, digests: DataFrame, digest: Column) -> BloomFilter:
        """Build a filter that tests the 64-bit ``digest`` against the single-column ``digests``."""

        def word_index(key: Column) -> Column:
            return shiftrightunsigned(key, 64 - _FILTER_WORD_BITS)

        def bit_mask(key: Column) -> Column:
            one = lit(1).cast("long")
            positions = (
                shiftright(key, 6 * i).bitwiseAND(63).cast("int") for i in range(4)
            )
            bits = (call_function("shiftleft", one, position) for position in positions)
            return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)

        build_key = col("_key")
        by_word = digests.toDF("_key").groupBy(word_index(build_key).alias("_word"))
        words = by_word.agg(bit_or(bit_mask(build_key)).alias("_bits"))
        all_bits_set = col("_bits").bitwiseAND(bit_mask(digest)) == bit_mask(digest)
        return cls(
            broadcast(words), (word_index(digest) == col("_word")) & all_bits_set
        )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` with a Bloom filter, without shuffling ``df``.

    The result may include false positives. Use this before a join so that its shuffle scales with
    ``keys_df`` rather than ``df``.
    """
    bloom_filter = BloomFilter.of(keys_df, keys)
    return df.join(bloom_filter.words, bloom_filter.may_match, "left_semi")


def split_by_filters(
    df: DataFrame, *predicates: BloomFilter | Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows matching any predicate and the remaining rows, without a shuffle.

    Bloom filters allow false positives, so the matched rows still need an exact check. The
    unmatched rows can safely skip it.
    """
    flagged = df.withColumn("_caught", lit(False))
    is_match = col("_caught")
    for predicate in predicates:
        if isinstance(predicate, BloomFilter):
            flagged = flagged.join(predicate.words, predicate.may_match, "left")
            predicate = isnotnull("_word")
        flagged = flagged.withColumn(
            "_caught", is_match | null_to_false(predicate)
        ).drop("_word", "_bits")
    return flagged.filter(is_match).drop("_caught"), flagged.filter(~is_match).drop(
        "_caught"
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], time: str, tiebreak: str, carry: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct of the lagged ``carry`` columns, null for each group's first row.

    Rows are ordered by ``time``, then by the unique ``tiebreak``. Small groups need one shuffle.
    Large groups use three to avoid sorting an entire group in a single task.
    """
    if not keys:
        return _with_previous_bucketed(df, keys, time, tiebreak, carry)
    large_groups, small_groups = split_by_filters(
        df, BloomFilter.of_frequent(df, keys, _SMALL_GROUP_THRESHOLD)
    )
    window = Window.partitionBy(*keys).orderBy(time, tiebreak)
    lagged = small_groups.withColumn("previous", lag(struct(*carry)).over(window))
    return lagged.unionByName(
        _with_previous_bucketed(large_groups, keys, time, tiebreak, carry)
    )


def _with_previous_bucketed(
    df: DataFrame, keys: Sequence[str], time: str, tiebreak: str, carry: Sequence[str]
) -> DataFrame:
    """Compute ``with_previous`` for groups of any size.

    Rows are range-partitioned into roughly equal buckets, even when many share a timestamp, and
    the lag is computed within each bucket. A second window brings together only each group's first
    and last rows per bucket to fill in the lag across boundaries. The result does not depend on
    where the boundaries fall.
    """
    bucketed = df.repartitionByRange(time, tiebreak).withColumn(
        "_piece", spark_partition_id()
    )
    payload = struct(*carry)

    bucket_window = Window.partitionBy(*keys, "_piece").orderBy(time, tiebreak)
    lagged = bucketed.withColumns(
        {
            "previous": lag(payload).over(bucket_window),
            "_next": lead(time).over(bucket_window),
        }
    )

    is_interior = col("previous").isNotNull() & col("_next").isNotNull()
    boundary_window = Window.partitionBy(
        *keys, when(is_interior, col("_piece"))
    ).orderBy(time, tiebreak)
    previous = coalesce("previous", lag(payload).over(boundary_window))
    return lagged.withColumn("previous", previous).drop("_piece", "_next")


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    valid_from: str,
) -> DataFrame:
    """Join each row to the latest ``history`` row valid on its date, with nulls if none exists.

    A union and a date-ordered window avoid the row explosion of a range join. Both sides must
    already be aggregated to a calendar grain, which bounds the rows per key regardless of event
    volume.
    """
    value_cols = [name for name in history.columns if name not in (*keys, valid_from)]
    changes = history.select(
        *keys, col(valid_from).alias(date_col), struct(*value_cols).alias("_state")
    )
    window = Window.partitionBy(*keys).orderBy(date_col)
    return (
        df.unionByName(changes, allowMissingColumns=True)
        .withColumn("_found", last("_state", ignorenulls=True).over(window))
        .filter(col("_state").isNull())
        .select(*df.columns, "_found.*")
    )
