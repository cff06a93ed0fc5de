"""Distributed suffix sorting with the DC3 difference-cover algorithm (Karkkainen and Sanders).

1. Sort the triples at positions 1 and 2 modulo 3 (the sample) and name each by its rank.
2. Recursively rank the suffixes of the reduced string of names, which is two thirds as long.
3. Merge the remaining suffixes with the sampled ones. Any two positions both reach the sample
   within two steps, so two symbols and a sample rank are enough to compare their suffixes.

Every sort runs across the cluster (``sample_sort``), while the strings stay in their blocks.
Suffixes are ordered by their first ``depth`` symbols only, so adjacent suffixes tie exactly when
they share a prefix of that length. The depth shrinks to a third at each level, which ends the
recursion after a few levels regardless of how long the repeats are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from studymart.llm.packets import as_keys
from studymart.llm.sample_sort import Block, RecordFormat, SampleSort, count_smaller
from studymart.llm.tables import Workspace
from studymart.llm.texts import sizes_to_bounds, ragged_indexes, is_run_start
from studymart.llm.workers import prepare_workers, iter_text_slices

# Segment metadata: ``at`` is the segment's offset in its block, ``offset`` is its offset in the
# source text, and ``origin`` is the corpus position of that text's first byte.
_SEGMENT_DTYPE = np.dtype(
    [(name, np.int64) for name in ("at", "size", "origin", "offset")]
)

# The two steps that reach the sample from each residue modulo 3, and a common step for each pair.
_STEPS = ((1, 2), (0, 1), (0, 2))
_COMMON_STEP = ((1, 1, 2), (1, 0, 0), (2, 0, 0))

# Copies aligned modulo this value are sampled identically for three levels, so they deduplicate.
_ALIGNMENT = 27
# Maximum bytes for a triple to serve as its own name, and for a prefix to be sorted directly.
_NAME_BYTES, _PREFIX_BYTES = 4, 40


@dataclass(frozen=True)
class _LevelString:
    """The string at one recursion level: ``width``-byte symbols, compared to ``depth`` symbols.

    Symbols are read from each block's ``column``, or are the triples of ``parent`` if it is None.
    """

    length: int
    width: int
    depth: int
    column: str | None
    parent: _LevelString | None = None

    def of_names(self, width: int, column: str | None) -> _LevelString:
        """Return the next level, whose ranks stay within ``depth`` even from two steps ahead."""
        return _LevelString(
            self.length * 2 // 3, width, (self.depth - 2) // 3, column, self
        )

    def symbols(self, block: Block) -> np.ndarray:
        if self.column is None:
            return self.parent.triples(block)
        return np.frombuffer(block[self.column], np.uint8).reshape(-1, self.width)

    def size(self, block: Block) -> int:
        return self.parent.size(block) // 3 * 2 if self.parent else len(block["text"])

    def triples(self, block: Block) -> np.ndarray:
        """Return the triples at positions 1 modulo 3, followed by those at 2 modulo 3."""
        symbols = self.symbols(block)
        shifted = [
            np.roll(symbols, -step, axis=0)[: len(symbols) // 3 * 3] for step in (1, 2)
        ]
        return np.concatenate(shifted).reshape(-1, 3 * self.width)

    def is_needed(self, block: Block) -> np.ndarray:
        """Return a mask of the suffixes to rank. Each has ``depth`` symbols within its segment."""
        if self.parent:
            parent_mask = self.parent.is_needed(block)
            is_reachable = (
                parent_mask | np.roll(parent_mask, 1) | np.roll(parent_mask, 2)
            )[: len(parent_mask) // 3 * 3]
            return np.concatenate([is_reachable[1::3], is_reachable[2::3]])
        segments = np.frombuffer(block["pieces"], _SEGMENT_DTYPE)
        toggles = np.zeros(self.size(block), bool)
        toggles[segments["at"]] = toggles[
            segments["at"] + segments["size"] - self.depth + 1
        ] = True
        return np.logical_xor.accumulate(toggles)


def _extract_symbol_windows(
    symbols: np.ndarray, starts: np.ndarray, count: int
) -> np.ndarray:
    """Return ``count`` consecutive symbols from each of ``starts``, as one opaque value each."""
    size, width = symbols.shape
    return np.ndarray(size - count + 1, f"V{count * width}", symbols, strides=(width,))[
        starts
    ]


def _as_records(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, values.itemsize)


def _concat_fields(fields: list[np.ndarray]) -> np.ndarray:
    return _as_records(np.asarray(np.rec.fromarrays(fields)))


class _Triples(RecordFormat):
    """Record format for the sampled triples of a string."""

    def __init__(self, string: _LevelString) -> None:
        self._string = string
        self.width = 3 * string.width

    def places(self, block: Block) -> np.ndarray:
        return np.arange(self._string.size(block) // 3 * 2)

    def at(self, block: Block, offsets: np.ndarray) -> np.ndarray:
        return self._string.triples(block).take(offsets, axis=0)


class _Prefixes(RecordFormat):
    """Encodes a suffix as its first ``depth`` symbols."""

    def __init__(self, string: _LevelString) -> None:
        self._string = string
        self.width = string.depth * string.width

    def places(self, block: Block) -> np.ndarray:
        return np.flatnonzero(self._string.is_needed(block))

    def at(self, block: Block, offsets: np.ndarray) -> np.ndarray:
        return _as_records(
            _extract_symbol_windows(
                self._string.symbols(block), offsets, self._string.depth
            )
        )


class _CoverTuples(_Prefixes):
    """Encodes a suffix as residue, two symbols, two sample ranks and the tail they may miss."""

    def __init__(
        self, string: _LevelString, reduced_string: _LevelString, rank_width: int
    ) -> None:
        super().__init__(string)
        self._names = reduced_string
        self._rank_width = rank_width
        self._ranked = 3 * reduced_string.depth
        self.width = (
            1 + (2 + string.depth - self._ranked) * string.width + 2 * rank_width
        )

    def at(self, block: Block, offsets: np.ndarray) -> np.ndarray:
        symbols = self._string.symbols(block)
        residues = (offsets % 3).astype(np.uint8)
        is_ranked = self._names.is_needed(block).reshape(2, -1)
        ranks = np.zeros((is_ranked.shape[1], 3), f"V{self._rank_width}")
        ranks.T[1:][is_ranked] = np.frombuffer(block["ranks"], ranks.dtype)
        fields = [
            residues,
            _extract_symbol_windows(symbols, offsets, 2),
            *(
                ranks.take(offsets + steps.take(residues))
                for steps in np.transpose(_STEPS)
            ),
            _extract_symbol_windows(
                symbols, offsets + self._ranked, self._string.depth - self._ranked
            ),
        ]
        return _concat_fields(fields)

    def _keys(self, records: np.ndarray, residue: int, step: int) -> np.ndarray:
        """Build sort keys for one ``residue``: ``step`` symbols, the next rank, and the tail."""
        width = self._string.width
        rank_start = 1 + 2 * width + _STEPS[residue].index(step) * self._rank_width
        tail_start = 1 + 2 * width + 2 * self._rank_width
        spans = (
            (1, 1 + step * width),
            (rank_start, rank_start + self._rank_width),
            (tail_start, self.width),
        )
        fields = [
            records[:, start:end].view(f"V{end - start}")[:, 0]
            for start, end in spans
            if start < end
        ]
        return as_keys(_concat_fields(fields))

    def _by_residue(
        self, records: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        for residue in range(3):
            indexes = np.flatnonzero(records[:, 0] == residue)
            yield residue, indexes, records.take(indexes, axis=0)

    def ranks(self, records: np.ndarray) -> np.ndarray:
        """Sort each residue class and merge pairwise, subtracting the double-counted class rank."""
        ranks = np.empty(len(records), np.int64)
        sorted_groups = {}
        for residue, indexes, group in self._by_residue(np.ascontiguousarray(records)):
            order, n_smaller = count_smaller(
                self._keys(group, residue, _STEPS[residue][0])
            )
            ranks[indexes[order]] = -n_smaller
            sorted_groups[residue] = indexes[order], group.take(order, axis=0)
        for left, right in ((1, 2), (0, 1), (0, 2)):
            (indexes, group), (right_indexes, right_group) = (
                sorted_groups[left],
                sorted_groups[right],
            )
            step = _COMMON_STEP[left][right]
            keys = np.concatenate(
                [self._keys(group, left, step), self._keys(right_group, right, step)]
            )
            order, n_smaller = count_smaller(keys, in_runs=True)
            ranks[np.concatenate([indexes, right_indexes])[order]] += n_smaller
        return ranks

    def buckets(self, records: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        buckets = np.empty(len(records), np.int64)
        for residue, indexes, group in self._by_residue(records):
            n_smaller = np.zeros(len(indexes), np.int64)
            for step in _STEPS[residue]:
                splitter_keys = [
                    self._keys(splitter_group, splitter_residue, step)
                    for splitter_residue, _, splitter_group in self._by_residue(
                        splitters
                    )
                    if _COMMON_STEP[residue][splitter_residue] == step
                ]
                sorted_keys = np.sort(np.concatenate(splitter_keys))
                n_smaller += np.searchsorted(
                    sorted_keys, self._keys(group, residue, step)
                )
            buckets[indexes] = n_smaller
        return buckets


def _pack_into_blocks(pieces: DataFrame, block_bytes: int) -> DataFrame:
    """Pack segments into blocks, keeping those that share an anchor adjacent and aligned on it."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["bytes"], block_bytes):
                padding = -batch["anchor_at"][rows].to_numpy() % _ALIGNMENT
                bounds = sizes_to_bounds(
                    -(-(padding + texts.sizes) // _ALIGNMENT) * _ALIGNMENT
                )
                source_fields = (
                    batch[name][rows].to_numpy() for name in ("origin", "offset")
                )
                segments = np.rec.fromarrays(
                    [bounds[:-1] + padding, texts.sizes, *source_fields], _SEGMENT_DTYPE
                )
                # Trailing padding covers what the recursion levels lose by rounding lengths down.
                text = np.zeros(
                    bounds[-1] + np.diff(bounds).min() + _ALIGNMENT, np.uint8
                )
                segment_ids, offsets = ragged_indexes(texts.sizes)
                text[segments["at"][segment_ids] + offsets] = np.frombuffer(
                    texts.data, np.uint8
                )
                yield pa.record_batch(
                    {"text": [text.tobytes()], "pieces": [segments.tobytes()]}
                )

    sort_cols = ("anchor", "origin", "offset")
    sorted_segments = pieces.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    blocks = sorted_segments.mapInArrow(pack_partition, "text binary, pieces binary")
    return blocks.withColumn("block", monotonically_increasing_id())


def _locate(block: Block, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map ascending block ``offsets`` to their source text's origin and the offset in that text."""
    segments = np.frombuffer(block["pieces"], _SEGMENT_DTYPE)
    counts = np.diff(np.searchsorted(offsets, segments["at"]), append=len(offsets))
    shift = np.repeat(segments["offset"] - segments["at"], counts)
    return np.repeat(segments["origin"], counts), offsets + shift


class SuffixArray:
    """Suffix array over all suffixes that have at least ``depth`` bytes within a text segment.

    Each segment in ``pieces`` has ``bytes`` (at least ``depth`` long), the ``origin`` of its source
    text and its ``offset`` in that text. ``anchor`` and ``anchor_at`` identify and locate content
    that its duplicates would share; they affect only performance. A block holds about
    ``block_bytes`` bytes, and a bucket about as many suffixes.
    """

    def __init__(
        self, workspace: Workspace, pieces: DataFrame, depth: int, block_bytes: int
    ) -> None:
        prepare_workers(pieces.sparkSession)
        self._work = workspace
        self._depth = depth
        self._bucket_records = block_bytes
        self._blocks = workspace.store(
            _pack_into_blocks(pieces, block_bytes), replacing=pieces
        )
        length = self._blocks.agg(F.sum(F.length("text"))).first()[0] or 0
        self._suffixes = self._sort_suffixes(_LevelString(length, 1, depth, "text"))

    def _sort_suffixes(self, string: _LevelString) -> SampleSort:
        if string.depth * string.width <= _PREFIX_BYTES:
            return self._sort(_Prefixes(string), string.length)
        reduced_string = self._name_triples(string)
        sample_suffixes = self._sort_suffixes(reduced_string)
        self._advance(sample_suffixes.ranked("ranks", without=(reduced_string.column,)))
        return self._sort(
            _CoverTuples(string, reduced_string, sample_suffixes.rank_width),
            string.length,
        )

    def _name_triples(self, string: _LevelString) -> _LevelString:
        if 3 * string.width <= _NAME_BYTES:
            return string.of_names(3 * string.width, None)
        triples = self._sort(_Triples(string), string.length * 2 // 3)
        column = f"n{string.depth}"
        self._advance(triples.ranked(column))
        return string.of_names(triples.rank_width, column)

    def _sort(self, record_format: RecordFormat, n_records: int) -> SampleSort:
        return SampleSort(self._blocks, record_format, n_records, self._bucket_records)

    def _advance(self, blocks: DataFrame) -> None:
        self._blocks = self._work.store(blocks, replacing=self._blocks)

    def repeated_spans(self, corpus_bytes: int) -> DataFrame:
        """Return spans (``origin``, ``start``, ``end``) covering prefixes that occur earlier."""
        depth = self._depth

        def get_corpus_positions(block: Block, offsets: np.ndarray) -> np.ndarray:
            return np.add(*_locate(block, offsets))

        def build_spans(block: Block, offsets: np.ndarray) -> pa.Table:
            run_starts = np.flatnonzero(is_run_start(offsets - np.arange(len(offsets))))
            origin, start = _locate(block, offsets[run_starts])
            end = start + np.diff(run_starts, append=len(offsets)) + depth - 1
            return pa.table(
                {"origin": origin, "start": np.int32(start), "end": np.int32(end)}
            )

        schema = "origin long, start int, end int"
        return self._suffixes.repeats(
            get_corpus_positions, corpus_bytes, build_spans, schema
        )
