"""Filter out provably unique text before building the suffix array.

An anchor is an n-gram of about half a window whose smallest four-byte hash lies at one of its ends
(a closed syncmer; Edgar, 2021). This depends only on the n-gram, and every window contains an
anchor, so a window with an anchor that occurs only once is unique. All other windows are candidates
for the suffix array: this step confirms no duplicates, and hash collisions only add candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from studymart.llm.packets import pack_by_bucket, rebatch_arrays, unpack_packets
from studymart.llm.texts import (
    TextBatch,
    read_sliding_ints,
    mix64,
    ragged_indexes,
    is_run_start,
)
from studymart.llm.workers import prepare_workers, iter_text_slices

MIN_WINDOW = 5

_SEED_BYTES = 4
_OCCURRENCE_DTYPE = np.dtype(
    [("anchor", np.uint64), ("text_key", np.uint64), ("repeats", bool)]
)
_MAX_BUFFERED_OCCURRENCES = 1 << 19
# Content-defined chunking: split long segments at about one in _CUT_EVERY anchors, so duplicates
# split at the same points, and cap each segment at _MAX_WINDOWS windows.
_CUT_EVERY, _MAX_WINDOWS = 32, 1 << 15


def _gram_bytes(window: int) -> int:
    return (window + _SEED_BYTES + 1) // 2


def find_anchors(
    texts: TextBatch, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's start offset in ``texts.data``, its hash and the index of its text."""
    gram_size = _gram_bytes(window)
    n_seeds = gram_size - _SEED_BYTES + 1
    padded = texts.data + bytes(gram_size)
    seeds = np.ndarray(
        len(padded) - _SEED_BYTES + 1, "<u4", padded, strides=(1,)
    ).copy()
    seeds *= np.uint32(0x9E3779B1)
    rolling_min, width = seeds, 1
    while width < n_seeds:
        step = min(width, n_seeds - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step

    starts = np.flatnonzero(
        (rolling_min == seeds[: len(rolling_min)])
        | (rolling_min == seeds[n_seeds - 1 :])
    )
    text_indexes = np.searchsorted(texts.bounds[:-1], starts, side="right") - 1
    in_bounds = starts + gram_size <= texts.bounds[text_indexes + 1]
    starts = starts[in_bounds]
    text_indexes = text_indexes[in_bounds]
    chunks = read_sliding_ints(texts.data, 8)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, gram_size, 8):
        hashes = mix64(
            hashes + (chunks[starts + offset] << 8 * max(offset + 8 - gram_size, 0))
        )
    return starts, hashes, text_indexes


def _deduplicate_occurrences(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct occurrences with repeats flagged, and a mask of each anchor's first row."""
    occurrences = occurrences.take(
        np.argsort(occurrences["anchor"] + occurrences["text_key"])
    )
    occurrences = occurrences.compress(is_run_start(occurrences))
    occurrences = occurrences.take(np.argsort(occurrences["anchor"]))
    is_first = is_run_start(occurrences["anchor"])
    occurrences["repeats"] |= ~(is_first & np.append(is_first[1:], True))
    return occurrences, is_first


def find_repeated_anchors(texts: DataFrame, window: int, n_bytes: int) -> DataFrame:
    """Return the ``anchors`` repeated within or across texts, for each ``text_key`` that has any.

    ``texts`` has ``bytes`` and their hash ``text_key``, so identical texts count once.
    """
    prepare_workers(texts.sparkSession)
    n_buckets = np.uint64(4 * n_bytes // window // _MAX_BUFFERED_OCCURRENCES + 1)

    def extract_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for rows, text_slice in iter_text_slices(batch["bytes"]):
                _, anchors, text_indexes = find_anchors(text_slice, window)
                pair_ids = pc.dictionary_encode(
                    anchors + text_indexes.view(np.uint64)
                ).indices.to_numpy()
                text_keys = (
                    batch["text_key"][rows].to_numpy().view(np.uint64)[text_indexes]
                )
                is_repeated = np.bincount(pair_ids)[pair_ids] > 1
                yield np.asarray(
                    np.rec.fromarrays(
                        [anchors, text_keys, is_repeated], _OCCURRENCE_DTYPE
                    )
                )

    def bucket_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buffered in rebatch_arrays(
            extract_occurrences(batches), _MAX_BUFFERED_OCCURRENCES
        ):
            occurrences, is_first = _deduplicate_occurrences(buffered)
            # Only one occurrence must reach its anchor's bucket; salt the rest to avoid skew.
            salt = np.where(is_first, 0, mix64(occurrences["text_key"]))
            yield pack_by_bucket(
                occurrences, (occurrences["anchor"] + salt) % n_buckets
            )

    def filter_repeated(packets: pa.Table) -> pa.Table:
        occurrences, _ = _deduplicate_occurrences(
            unpack_packets(packets, _OCCURRENCE_DTYPE)
        )
        repeated = occurrences[occurrences["repeats"]]
        return pa.table(
            {name: repeated[name].astype(np.int64) for name in ("text_key", "anchor")}
        )

    # Bucket assignment depends on neighbouring rows, so sort to keep task retries deterministic.
    return (
        texts.sortWithinPartitions("text_key")
        .mapInArrow(bucket_occurrences, "bucket long, packet binary")
        .groupBy("bucket")
        .applyInArrow(filter_repeated, "text_key long, anchor long")
        .repartition("text_key")
        .groupBy("text_key")
        .agg(collect_list("anchor").alias("anchors"))
    )


def _split_ranges(
    starts: np.ndarray, stops: np.ndarray, splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split disjoint ranges at the ``splits`` inside them, then into chunks of bounded length."""
    splits = splits[
        np.searchsorted(starts, splits) > np.searchsorted(stops, splits, side="right")
    ]
    starts, stops = (
        np.sort(np.concatenate([bounds, splits])) for bounds in (starts, stops)
    )
    range_indexes, chunk_indexes = ragged_indexes(-(-(stops - starts) // _MAX_WINDOWS))
    starts = starts[range_indexes] + chunk_indexes * _MAX_WINDOWS
    return starts, np.minimum(starts + _MAX_WINDOWS, stops[range_indexes])


def _pieces(
    texts: TextBatch, origins: np.ndarray, repeated_anchors: pa.Array, window: int
) -> pa.RecordBatch:
    anchor_starts, anchors, _ = find_anchors(texts, window)
    anchors, max_offset = anchors.view(np.int64), window - _gram_bytes(window)
    unique_starts = anchor_starts[
        ~pc.is_in(anchors, repeated_anchors).to_numpy(zero_copy_only=False)
    ]

    # Windows that start in the half-open ranges [starts, stops) contain no unique anchor.
    starts = np.sort(np.concatenate([unique_starts + 1, texts.bounds[:-1]]))
    stops = np.sort(
        np.concatenate([unique_starts - max_offset, texts.bounds[1:] - window + 1])
    )
    splits = anchor_starts[anchors % _CUT_EVERY == 0]
    splits = splits[np.diff(splits, prepend=-window) >= window]
    starts, stops = _split_ranges(starts[starts < stops], stops[starts < stops], splits)

    text_indexes = np.searchsorted(texts.bounds, starts, side="right") - 1
    anchor_ranges = zip(
        np.searchsorted(anchor_starts, starts),
        np.searchsorted(anchor_starts, stops + max_offset),
    )
    min_indexes = np.array(
        [low + anchors[low:high].argmin() for low, high in anchor_ranges], np.int64
    )
    segments = [
        texts.data[start : stop + window - 1] for start, stop in zip(starts, stops)
    ]
    return pa.record_batch(
        {
            "origin": origins[text_indexes],
            "offset": starts - texts.bounds[text_indexes],
            "anchor": anchors[min_indexes],
            "anchor_at": anchor_starts[min_indexes] - starts,
            "bytes": pa.array(segments, pa.binary()),
        }
    )


def find_candidate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return ``SuffixArray`` segments that cover each window with no unique anchor exactly once.

    ``texts`` has ``bytes``, their ``origin`` in the corpus and their repeated ``anchors``.
    """

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, text_slice in iter_text_slices(batch["bytes"]):
                origins = batch["origin"][rows]
                repeated_anchors = batch["anchors"][rows].flatten()
                yield _pieces(text_slice, origins.to_numpy(), repeated_anchors, window)

    schema = "origin long, offset long, anchor long, anchor_at long, bytes binary"
    return texts.select("origin", "anchors", "bytes").mapInArrow(
        extract_segments, schema
    )
