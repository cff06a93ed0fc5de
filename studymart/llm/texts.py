"""Vectorised tokenisation and hashing of texts stored in one contiguous buffer."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_letters, digits, whitespace

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# Tokenisation lookup tables: whether each byte value is part of a word.
NOT_SPACE = bytes(chr(byte) not in whitespace for byte in range(256))
LETTER_OR_DIGIT = bytes(
    byte > 127 or chr(byte) in ascii_letters + digits for byte in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indexes(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and offset in that segment, given segment ``sizes``."""
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - sizes_to_bounds(sizes)[segment_ids],
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def read_sliding_ints(data: bytes, width: int) -> np.ndarray:
    """Read a ``width``-byte integer at every offset of ``data``, zero-padding past the end."""
    return np.ndarray(len(data), f"<u{width}", data + bytes(width), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``. Spans must be non-empty."""
    lengths = ends - starts
    n_chunks = (lengths + 7) >> 3
    span_ids, chunk_indexes = ragged_indexes(n_chunks)
    n_remaining = lengths[span_ids] - 8 * chunk_indexes
    values = (
        read_sliding_ints(data, 8)[ends[span_ids] - n_remaining]
        & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
    )
    hashes = mix64(values + n_remaining.view(np.uint64) * GOLDEN_RATIO)
    return np.add.reduceat(hashes, sizes_to_bounds(n_chunks)[:-1])


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def binary_array(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array by splitting ``data`` at ``bounds``."""
    offsets = pa.array(bounds, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class TokenBatch:
    """Token hashes for a batch of texts; text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def shingles(self, width: int) -> TokenBatch:
        """Hash each shingle of ``width`` tokens. A shorter non-empty text yields one shingle."""
        sizes = self.sizes
        n_shingles = np.maximum(sizes - width + 1, sizes > 0)
        text_ids, offsets = ragged_indexes(n_shingles)
        starts = self.bounds[text_ids] + offsets
        n_tokens = sizes[text_ids]
        hashes = self.hashes[starts]
        for step in range(1, width):
            next_hashes = self.hashes.take(starts + step, mode="clip")
            hashes = hashes * GOLDEN_RATIO + next_hashes * (step < n_tokens)
        return TokenBatch(mix64(hashes), sizes_to_bounds(n_shingles))

    def counted(self) -> tuple[TokenBatch, np.ndarray]:
        """Return each text's distinct tokens in ascending order, along with their counts."""
        sorted_hashes = self.hashes.copy()
        for start, end in pairwise(self.bounds.tolist()):
            sorted_hashes[start:end].sort()
        is_new = np.append(is_run_start(sorted_hashes), True)
        is_new[self.bounds] = True
        run_starts = np.flatnonzero(is_new)
        return TokenBatch(
            sorted_hashes[run_starts[:-1]], np.searchsorted(run_starts, self.bounds)
        ), np.diff(run_starts)


@dataclass(frozen=True)
class TextBatch:
    """Concatenated UTF-8 texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Iterable[bytes]) -> TextBatch:
        texts = list(texts)
        return cls(b"".join(texts), sizes_to_bounds([len(text) for text in texts]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def word_spans(self, word_byte_table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the maximal runs of word bytes within each text."""
        is_word_byte = np.frombuffer(
            b"\0" + self.data.translate(word_byte_table) + b"\0", bool
        )
        prev_in_word = is_word_byte[:-1]
        next_in_word = is_word_byte[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[self.bounds] = True
        return np.flatnonzero(is_boundary & next_in_word), np.flatnonzero(
            is_boundary & prev_in_word
        )

    def words(self, word_byte_table: bytes = NOT_SPACE) -> TokenBatch:
        """Tokenise each text into hashed words, lowercasing ASCII letters only."""
        starts, ends = self.word_spans(word_byte_table)
        hashes = hash_spans(self.data.lower(), starts, ends)
        return TokenBatch(hashes, np.searchsorted(starts, self.bounds))
