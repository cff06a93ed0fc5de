"""Distributed sample sort of records derived from data blocks.

Each block deduplicates its records and range-partitions them into buckets using sampled splitters.
A bucket sorts its records and replies in arrival order, so records need no source position; the
block instead sends itself a compressed index that maps positions to replies. A block sends each
record once regardless of its frequency, and a task holds one block or one bucket.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from studymart.llm.packets import (
    as_keys,
    argsort_buckets,
    byte_width,
    compress_array,
    decompress_array,
    deduplicate_records,
    decode_field,
    packed,
    encode_field,
    unpack_packets,
)
from studymart.llm.texts import binary_array, sizes_to_bounds, is_run_start

# One row of a blocks table: a unique ``block`` id plus binary columns.
Block = dict[str, Any]

_SAMPLES_PER_BUCKET, _MAX_BUCKETS = 32, 1 << 18


def count_smaller(
    keys: np.ndarray, in_runs: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the argsort of ``keys`` and, in sorted order, the count of strictly smaller keys.

    Set ``in_runs`` if the keys already form sorted runs. Otherwise they are presorted by their
    first eight bytes, which is much faster than sorting them directly.
    """
    if in_runs:
        order = np.argsort(keys, kind="stable")
    else:
        prefix_order = np.argsort(keys.astype("S8").view(">u8").astype(np.uint64))
        order = prefix_order.take(np.argsort(keys.take(prefix_order), kind="stable"))
    return order, np.maximum.accumulate(
        np.arange(len(keys)) * is_run_start(keys.take(order))
    )


class RecordFormat(ABC):
    """Defines how records are extracted from a block and ordered (as byte strings by default)."""

    width: int

    @abstractmethod
    def places(self, block: Block) -> np.ndarray:
        """Return the offsets in ``block`` that have a record. There must be at least one."""

    @abstractmethod
    def at(self, block: Block, offsets: np.ndarray) -> np.ndarray:
        """Return the records at ``offsets``, a subset of ``places(block)``."""

    def ranks(self, records: np.ndarray) -> np.ndarray:
        """Return each record's rank: the number of strictly smaller records."""
        order, n_smaller = count_smaller(as_keys(records))
        ranks = np.empty_like(order)
        ranks[order] = n_smaller
        return ranks

    def buckets(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return each record's bucket: the number of sorted ``splitters`` smaller than it."""
        return np.searchsorted(as_keys(splitters), as_keys(records))


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (block for batch in batches for block in batch.to_pylist())


def _min_per_record(record_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum of ``values`` for each distinct record, grouping by ``record_ids``."""
    min_values = np.full(record_ids.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, record_ids, values)
    return min_values


@dataclass(frozen=True)
class SampleSort:
    """Sorts up to ``n_records`` records of format ``kind`` across all ``blocks``."""

    blocks: DataFrame
    kind: RecordFormat
    n_records: int
    bucket_records: int

    @property
    def _n_buckets(self) -> int:
        return min(self.n_records // self.bucket_records + 1, _MAX_BUCKETS)

    @property
    def rank_width(self) -> int:
        """Rank width in bytes, with headroom for a bucket eight times its expected size."""
        return byte_width(8 * self.n_records)

    def ranked(
        self, output_col: str, without: tuple[str | None, ...] = ()
    ) -> DataFrame:
        """Return the blocks with per-offset ranks in ``output_col``, dropping columns ``without``.

        Ranks preserve the record order across all blocks but are not consecutive.
        """
        record_format, width = self.kind, self.rank_width
        bucket_capacity = min(256**width, 2**63) // self._n_buckets
        passthrough_fields = [
            field
            for field in self.blocks.schema
            if field.name not in (output_col, *without)
        ]

        def rank_bucket(bucket: int, records: np.ndarray) -> np.ndarray:
            if len(records) > bucket_capacity:
                raise OverflowError(
                    "the sampled splitters left a bucket without enough ranks"
                )
            return encode_field(
                bucket * bucket_capacity + record_format.ranks(records), width
            )

        def attach_ranks(
            block: Block, record_ids: np.ndarray, ranks: np.ndarray
        ) -> pa.Table:
            row = {field.name: block[field.name] for field in passthrough_fields}
            return pa.Table.from_pylist(
                [row | {output_col: ranks.take(record_ids, axis=0).tobytes()}]
            )

        schema = StructType(
            [*passthrough_fields, StructField(output_col, BinaryType())]
        )
        return self._exchange(rank_bucket, attach_ranks, schema)

    def repeats(
        self,
        get_positions: Callable[[Block, np.ndarray], np.ndarray],
        n_positions: int,
        build_output: Callable[[Block, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``build_output`` on each block's offsets whose record has an earlier position."""
        record_format = self.kind
        width = byte_width(n_positions)

        def encode_min_positions(
            block: Block, offsets: np.ndarray, record_ids: np.ndarray
        ) -> np.ndarray:
            return encode_field(
                _min_per_record(record_ids, get_positions(block, offsets)), width
            )

        def flag_repeats(_: int, tagged_records: np.ndarray) -> np.ndarray:
            ranks = record_format.ranks(tagged_records[:, :-width])
            positions = decode_field(tagged_records[:, -width:])
            order = np.argsort(ranks)
            is_group_start = is_run_start(ranks[order])
            min_positions = np.minimum.reduceat(
                positions[order], np.flatnonzero(is_group_start)
            )
            is_repeat = np.empty((len(tagged_records), 1), np.uint8)
            is_repeat[order, 0] = (
                positions[order] > min_positions[np.cumsum(is_group_start) - 1]
            )
            return is_repeat

        def emit_repeats(
            block: Block, record_ids: np.ndarray, is_cross_block_repeat: np.ndarray
        ) -> pa.Table:
            positions = get_positions(block, offsets := record_format.places(block))
            min_positions = np.where(
                is_cross_block_repeat[:, 0], -1, _min_per_record(record_ids, positions)
            )
            return build_output(block, offsets[positions > min_positions[record_ids]])

        return self._exchange(
            flag_repeats, emit_repeats, schema, encode_min_positions, width
        )

    def _splitters(self) -> np.ndarray:
        """Pick evenly spaced splitters from a sample. ``_MAX_BUCKETS`` bounds the size of both."""
        record_format = self.kind
        n_buckets = self._n_buckets
        if n_buckets == 1:
            return np.empty((0, record_format.width), np.uint8)
        sample_rate = min(1.0, _SAMPLES_PER_BUCKET * n_buckets / self.n_records)

        def sample_records(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                rng = np.random.default_rng(block["block"])
                offsets = record_format.places(block)
                sampled_offsets = rng.choice(
                    offsets, rng.binomial(len(offsets), sample_rate)
                )
                yield pa.record_batch(
                    {"packet": [record_format.at(block, sampled_offsets).tobytes()]}
                )

        sample = unpack_packets(
            self.blocks.mapInArrow(sample_records, "packet binary").toArrow()
        )
        sample = sample.reshape(-1, record_format.width)
        step = max(_SAMPLES_PER_BUCKET, len(sample) // n_buckets + 1)
        return sample[np.argsort(record_format.ranks(sample))[step::step]]

    def _exchange(
        self,
        process_bucket: Callable[[int, np.ndarray], np.ndarray],
        merge_replies: Callable[[Block, np.ndarray, np.ndarray], pa.Table],
        schema: StructType | str,
        build_tags: Callable[[Block, np.ndarray, np.ndarray], np.ndarray] | None = None,
        tag_width: int = 0,
    ) -> DataFrame:
        """Shuffle distinct, optionally tagged records to buckets and merge replies per block."""
        record_format = self.kind
        tagged_width = self.kind.width + tag_width
        splitters = self.blocks.sparkSession.sparkContext.broadcast(self._splitters())

        def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                records, inverse = deduplicate_records(
                    record_format.at(block, offsets := record_format.places(block))
                )
                order = argsort_buckets(
                    buckets := record_format.buckets(records, splitters.value)
                )
                record_ids = np.empty(len(order), np.int32)
                record_ids[order] = np.arange(len(order))
                record_ids = record_ids.take(inverse)
                records = records.take(order, axis=0)
                if build_tags:
                    records = np.hstack(
                        [records, build_tags(block, offsets, record_ids)]
                    )
                index_packet = {
                    "bucket": [-1 - block["block"]],
                    "packet": [compress_array(record_ids)],
                }
                for rows in (index_packet, packed(records, buckets[order])):
                    senders = [block["block"]] * len(rows["bucket"])
                    yield pa.record_batch({"sender": senders, **rows})

        def sort_bucket(rows: pa.Table) -> pa.Table:
            if (bucket := rows["bucket"][0].as_py()) < 0:
                return rows
            results = process_bucket(
                bucket, unpack_packets(rows).reshape(-1, tagged_width)
            )
            sizes = (
                pc.binary_length(rows["packet"]).to_numpy()
                // tagged_width
                * results.shape[1]
            )
            return rows.set_column(
                2, "packet", binary_array(results.tobytes(), sizes_to_bounds(sizes))
            )

        def gather(block_row: pa.Table, replies: pa.Table) -> pa.Table:
            [block], replies = block_row.to_pylist(), replies.sort_by("bucket")
            record_ids = decompress_array(replies["packet"][0].as_py(), np.int32)
            return merge_replies(
                block,
                record_ids,
                unpack_packets(replies[1:]).reshape(record_ids.max() + 1, -1),
            )

        packet_schema = "sender long, bucket long, packet binary"
        requests = self.blocks.mapInArrow(scatter, packet_schema)
        replies = requests.groupBy("bucket").applyInArrow(sort_bucket, packet_schema)
        return (
            self.blocks.groupBy("block")
            .cogroup(replies.groupBy("sender"))
            .applyInArrow(gather, schema)
        )
