"""Pack fixed-width records for a shuffle, with one row per destination bucket.

A Spark row per suffix or n-gram would be several times the size of the record itself. Records are
the rows of a byte matrix, with integers stored big-endian so that they compare like byte strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from studymart.llm.texts import binary_array, is_run_start


def byte_width(max_value: int) -> int:
    """Return the number of bytes needed to store ``max_value``."""
    return max(1, -(-max_value.bit_length() // 8))


def encode_field(values: np.ndarray, width: int) -> np.ndarray:
    """Encode non-negative integers as big-endian rows of ``width`` bytes."""
    return values.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :]


def decode_field(field: np.ndarray) -> np.ndarray:
    """Decode integers encoded by ``encode_field``."""
    return (
        np.pad(field, ((0, 0), (8 - field.shape[1], 0)))
        .view(">i8")
        .ravel()
        .astype(np.int64)
    )


def as_keys(records: np.ndarray) -> np.ndarray:
    """View each record as a single byte string that NumPy can sort and search."""
    return np.ascontiguousarray(records).view(f"S{records.shape[1]}").ravel()


def deduplicate_records(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct records in first-seen order, and each record's index among them."""
    size, width = records.shape
    buffers = [None, pa.py_buffer(np.ascontiguousarray(records).ravel())]
    encoded = pa.Array.from_buffers(pa.binary(width), size, buffers).dictionary_encode()
    distinct = np.ndarray(
        (len(encoded.dictionary), width), np.uint8, encoded.dictionary.buffers()[1]
    )
    return distinct, encoded.indices.to_numpy()


def argsort_buckets(buckets: np.ndarray) -> np.ndarray:
    """Return the indexes that stably sort an array of small non-negative integers."""
    return np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )


def packed(records: np.ndarray, buckets: np.ndarray) -> dict[str, pa.Array]:
    """Build the ``bucket`` and ``packet`` columns from records already sorted by bucket."""
    bucket_starts = np.flatnonzero(is_run_start(buckets))
    data = np.ascontiguousarray(records).ravel().view(np.uint8)
    bounds = np.append(bucket_starts, len(buckets)) * (
        len(data) // max(len(buckets), 1)
    )
    return {
        "bucket": pa.array(buckets[bucket_starts], pa.int64()),
        "packet": binary_array(data, bounds),
    }


def pack_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row of ``bucket`` and ``packet`` per non-empty bucket."""
    sort_order = argsort_buckets(buckets)
    return pa.record_batch(
        packed(records.take(sort_order, axis=0), buckets[sort_order])
    )


def unpack_packets(rows: pa.Table, dtype: np.dtype | type = np.uint8) -> np.ndarray:
    """Concatenate all packet payloads into one array, in row order."""
    return np.frombuffer(b"".join(rows["packet"].to_pylist()), dtype)


def compress_array(values: np.ndarray) -> bytes:
    """Compress an array with Zstandard, prefixed by its uncompressed size in bytes."""
    return values.nbytes.to_bytes(8) + pa.compress(
        values.tobytes(), "zstd", asbytes=True
    )


def decompress_array(packet: bytes, dtype: type = np.uint8) -> np.ndarray:
    """Decompress the output of ``compress_array`` into a flat array."""
    return np.frombuffer(
        pa.decompress(packet[8:], int.from_bytes(packet[:8]), "zstd"), dtype
    )


def rebatch_arrays(arrays: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate ``arrays`` into batches of at least ``size`` rows; the last may be smaller."""
    buffered, n_buffered = [], 0
    for array in arrays:
        buffered.append(array)
        n_buffered += len(array)
        if n_buffered >= size:
            batch = np.concatenate(buffered)
            buffered = []
            n_buffered = 0
            yield batch
    if n_buffered:
        yield np.concatenate(buffered)
