"""Count the words and n-grams of a corpus into hash arrays, without pruning.

Only the highest order is counted from the texts. Each distinct n-gram then increments the count of
its suffix, giving the Kneser-Ney continuation counts, and updates the context statistics of its
prefix. Each order therefore needs one shuffle and no join. Tasks pre-aggregate before the shuffle,
and n-grams are partitioned by their full hash, so no word or context causes a hot shard.

Count matrices have one column per n-gram: its word ids, followed by its counters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from studymart.llm.hash_arrays import ShardedCounterTable, ModelFolder
from studymart.llm.packets import byte_width
from studymart.llm.texts import GOLDEN_RATIO, TextBatch, mix64, is_run_start
from studymart.llm.workers import iter_text_slices

UNKNOWN, START, END, _FIRST_WORD = 0, 1, 2, 3

# Below the highest order, an n-gram's count is followed by its context statistics: the total count
# of its extensions, and the number of extensions with a count of one, two, and more than two.
_CONTEXT_COUNTERS = 5
_PACKET_SCHEMA = "bucket long, size long, width long, packet binary"
_COUNT_BUFFER_BYTES = 6 << 20


def extend_ngram_keys(prefix_keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Compute n-gram keys from their prefix keys (0 for an empty prefix) and last word ids."""
    return mix64(prefix_keys + (ids + 1).view(np.uint64) * GOLDEN_RATIO)


def _aggregate_counts(
    count_matrix: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counters by n-gram and return the distinct keys and the aggregated matrix."""
    keys = np.zeros(count_matrix.shape[1], np.uint64)
    for ids in count_matrix[:order]:
        keys = extend_ngram_keys(keys, ids)
    keys, inverse = np.unique(keys, return_inverse=True)
    aggregated = np.zeros((len(count_matrix), len(keys)), np.int64)
    for row in range(order):
        aggregated[row, inverse] = count_matrix[row]
    for row in range(order, len(count_matrix)):
        np.add.at(aggregated[row], inverse, count_matrix[row])
    return keys, aggregated


def _pack_counts(count_matrix: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Serialise a count matrix into one compressed packet per bucket.

    The first field is sorted and delta-encoded. Bytes are grouped into planes by significance,
    which compresses well because most high-order bytes are 0.
    """
    sort_order = np.argsort(buckets << 32 | count_matrix[0] & 0xFFFFFFFF)
    count_matrix, buckets = count_matrix.take(sort_order, axis=1), buckets[sort_order]
    count_matrix[0] -= np.roll(count_matrix[0], 1) * ~is_run_start(buckets)
    width = byte_width(int(count_matrix.view(np.uint64).max(initial=0)))
    planes = np.vstack(
        [row.view(np.uint8).reshape(-1, 8).T[:width].copy() for row in count_matrix]
    )
    bounds = np.append(np.flatnonzero(is_run_start(buckets)), len(buckets))
    packets = [
        pa.compress(planes[:, start:end].tobytes(), "zstd", True)
        for start, end in pairwise(bounds)
    ]
    return pa.table(
        {
            "bucket": buckets[bounds[:-1]],
            "size": np.diff(bounds),
            "width": np.full(len(packets), width),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def _unpack_counts(rows: pa.Table, n_fields: int) -> np.ndarray:
    rows = [row for row in rows.to_pylist() if row["size"]]
    count_matrix = np.zeros((n_fields, sum(row["size"] for row in rows)), np.int64)
    start = 0
    for row in rows:
        size, width = row["size"], row["width"]
        payload = pa.decompress(row["packet"], n_fields * width * size, "zstd")
        planes = np.frombuffer(payload, np.uint8).reshape(n_fields, width, size)
        chunk = count_matrix[:, start : start + size]
        start = start + size
        for byte in range(width):
            chunk.view(np.uint8)[:, byte::8] = planes[:, byte]
        np.cumsum(chunk[0], out=chunk[0])
    return count_matrix


def _count_into_packets(
    texts: DataFrame, count_fn: Callable[[TextBatch], pa.Table]
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text_batch in iter_text_slices(batch["bytes"], _COUNT_BUFFER_BYTES):
                yield from count_fn(text_batch).to_batches()

    return texts.mapInArrow(count_partition, _PACKET_SCHEMA)


def _map_shards(
    packets: DataFrame,
    table: ShardedCounterTable,
    reduce_fn: Callable[[int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``reduce_fn`` to the packets of each shard, including empty shards."""
    all_shards = packets.sparkSession.range(table.n_shards, numPartitions=1).toDF(
        "bucket"
    )
    grouped = packets.unionByName(all_shards, allowMissingColumns=True).groupBy(
        "bucket"
    )
    return grouped.applyInArrow(
        lambda key, rows: reduce_fn(key[0].as_py(), rows), schema
    )


@dataclass(frozen=True)
class Vocabulary:
    """Maps each word to its count and id. Frequent words get small ids to keep packets small."""

    table: ShardedCounterTable
    n_words: int
    n_distinct: int

    @classmethod
    def count(cls, texts: DataFrame, n_shards: int) -> Vocabulary:
        folder = ModelFolder.create(texts.sparkSession, "vocabulary")
        table = ShardedCounterTable(folder, "words", n_shards, 2, np.uint64)

        def count_words(batch: TextBatch) -> pa.Table:
            keys, counts = np.unique(batch.words().hashes, return_counts=True)
            return _pack_counts(
                np.array([keys.view(np.int64), counts]), table.shard_of(keys)
            )

        def assign_word_ids(shard: int, rows: pa.Table) -> pa.Table:
            _, (keys, counts) = _aggregate_counts(_unpack_counts(rows, 2), 1)
            ranks = np.argsort(np.argsort(-counts, kind="stable"))
            ids = _FIRST_WORD + ranks * n_shards + shard
            table.write_shard(shard, keys.view(np.uint64), np.array([counts, ids]))
            return pa.table({"n_words": [counts.sum()], "n_distinct": [len(keys)]})

        packets = _count_into_packets(texts, count_words)
        shard_sizes = _map_shards(
            packets, table, assign_word_ids, "n_words long, n_distinct long"
        )
        totals = shard_sizes.groupBy().sum().first()
        folder.publish(texts.sparkSession)
        return cls(table, *totals)

    def encode(self, texts: TextBatch, n_starts: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated word ids of all texts and each word's corpus count.

        Each text is preceded by ``n_starts`` ``START`` markers and followed by one ``END`` marker.
        Markers have a count of 0.
        """
        words = texts.words()
        marker_offsets = np.arange(len(texts)) * (n_starts + 1) + n_starts
        (word_counts, word_ids), inverse = self.table.look_up(words.hashes)
        ids = np.full(len(inverse) + len(texts) * (n_starts + 1), START)
        counts = np.zeros_like(ids)
        positions = np.arange(len(inverse)) + np.repeat(marker_offsets, words.sizes)
        ids[positions], counts[positions] = word_ids[inverse], word_counts[inverse]
        ids[words.bounds[1:] + marker_offsets] = END
        return ids, counts


def _write_order_table(
    packets: DataFrame, tables: list[ShardedCounterTable]
) -> DataFrame:
    """Write the last of ``tables`` and return the packets for the next lower order."""
    order, table = len(tables), tables[-1]

    def pack_lower_order(ids: np.ndarray, counters: dict[int, np.ndarray]) -> pa.Table:
        keys, aggregated = _aggregate_counts(
            np.vstack([ids, *counters.values()]), order - 1
        )
        count_matrix = np.zeros((order - 1 + _CONTEXT_COUNTERS, len(keys)), np.int64)
        count_matrix[
            [*range(order - 1), *(order - 1 + index for index in counters)]
        ] = aggregated
        return _pack_counts(count_matrix, tables[-2].shard_of(keys))

    def reduce_shard(shard: int, rows: pa.Table) -> pa.Table:
        keys, count_matrix = _aggregate_counts(
            _unpack_counts(rows, order + table.n_counters), order
        )
        outputs = [rows.slice(0, 0)]
        counts = count_matrix[order]
        if order > 1:
            # A second START marks a padded shorter n-gram, so the suffix inherits the raw count.
            is_padded = count_matrix[1] == START
            outputs.append(
                pack_lower_order(
                    count_matrix[1:order], {0: np.where(is_padded, counts, 1)}
                )
            )
            counts[is_padded] = 0
            context_stats = {1: counts, 2: counts == 1, 3: counts == 2, 4: counts > 2}
            outputs.append(pack_lower_order(count_matrix[: order - 1], context_stats))
        table.write_shard(shard, keys, count_matrix[order:])
        return pa.concat_tables(outputs, promote_options="default")

    return _map_shards(packets, table, reduce_shard, _PACKET_SCHEMA)


def count_ngrams(
    texts: DataFrame, vocabulary: Vocabulary, order: int, n_shards: int
) -> list[ShardedCounterTable]:
    """Count n-grams and return one table for each order from 1 to ``order``."""
    folder = ModelFolder.create(texts.sparkSession, "ngrams")
    tables = [
        ShardedCounterTable(
            folder,
            f"order{n}",
            n_shards if n > 1 else vocabulary.table.n_shards,
            _CONTEXT_COUNTERS if n < order else 1,
        )
        for n in range(1, order + 1)
    ]

    def count_highest_order(batch: TextBatch) -> pa.Table:
        ids, _ = vocabulary.encode(batch, order - 1)
        ends = np.flatnonzero(ids != START)
        columns = [ids[ends - offset] for offset in reversed(range(order))]
        keys, count_matrix = _aggregate_counts(
            np.array([*columns, np.ones_like(ends)]), order
        )
        return _pack_counts(count_matrix, tables[-1].shard_of(keys))

    packets = _count_into_packets(texts, count_highest_order)
    for n in range(order, 0, -1):
        packets = _write_order_table(packets, tables[:n])
    packets.write.format("noop").mode("overwrite").save()
    folder.publish(texts.sparkSession)
    return tables
