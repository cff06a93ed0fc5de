"""MinHash sketches of word shingles, using one-permutation hashing with optimal densification."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, least

from studymart.llm.texts import (
    GOLDEN_RATIO,
    TextBatch,
    TokenBatch,
    list_array,
    mix64,
    struct_array,
)
from studymart.llm.workers import iter_slices

SKETCH_SCHEMA = "n_shingles long, bands array<long>, bits array<long>"

_EMPTY_BIN = np.iinfo(np.uint64).max
_MIN_BINS, _PROBES_HELD = 512, 1 << 17


def compute_signatures(sets: TokenBatch, n_bins: int) -> np.ndarray:
    """Return each set's MinHash signature: the minimum hash in each of ``n_bins`` hash ranges.

    An empty bin copies the first non-empty bin in its random probe sequence. The sequence is the
    same for all sets, so the probability that two sets collide in any bin equals their Jaccard
    similarity, with the lowest variance that densification allows (Shrivastava, 2017).
    """
    signatures = np.full(len(sets.sizes) * n_bins, _EMPTY_BIN, np.uint64)
    bins = ((sets.hashes >> 32) * n_bins >> 32).view(np.int64)
    np.minimum.at(signatures, sets.owners * n_bins + bins, sets.hashes)

    is_filled = signatures != _EMPTY_BIN
    n_attempts = 0
    pending = np.flatnonzero(~is_filled & np.repeat(sets.sizes > 0, n_bins))
    while len(pending):
        n_probes = min(max(_PROBES_HELD // len(pending), 1), 64)
        probe_ids = np.arange(
            n_attempts * n_bins, (n_attempts + n_probes) * n_bins, dtype=np.uint64
        )
        probes = (mix64(probe_ids + GOLDEN_RATIO) >> 32) * n_bins >> 32
        empty_bins = pending % n_bins
        candidates = (
            probes.view(np.int64).reshape(-1, n_bins).T[empty_bins]
            + (pending - empty_bins)[:, None]
        )
        sources = candidates[
            np.arange(len(pending)), is_filled[candidates].argmax(axis=1)
        ]
        is_found = is_filled[sources]
        signatures[pending[is_found]] = signatures[sources[is_found]]
        pending = pending[~is_found]
        n_attempts = n_attempts + n_probes
    return signatures.reshape(-1, n_bins)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. The number of LSH bands, each of
    ``band_rows`` bins, is chosen so that a pair exactly at the threshold shares no band with
    probability at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.miss_rate < 1):
            raise ValueError("threshold must lie in (0, 1] and miss_rate in (0, 1)")
        if min(self.shingle_words, self.band_rows) < 1:
            raise ValueError("shingle_words and band_rows must be at least 1")

    @property
    def n_bands(self) -> int:
        band_miss_prob = max(1 - self.threshold**self.band_rows, self.miss_rate)
        return math.ceil(math.log(self.miss_rate, band_miss_prob))

    @property
    def n_bins(self) -> int:
        return max(_MIN_BINS, math.ceil(self.n_bands * self.band_rows / 64) * 64)

    def shingle_sets(self, texts: TextBatch) -> TokenBatch:
        return texts.words().shingles(self.shingle_words).counted()[0]

    def sketch(self, texts: TextBatch) -> pa.StructArray:
        """Return each text's distinct shingle count, band hashes and 1-bit MinHash signature."""
        sets = self.shingle_sets(texts)
        n_banded_bins = self.n_bands * self.band_rows
        signatures = compute_signatures(sets, self.n_bins)
        row_offsets = np.arange(len(texts) + 1)
        signatures = mix64(signatures + np.arange(self.n_bins, dtype=np.uint64))
        bands = signatures[:, :n_banded_bins].reshape(-1, self.band_rows).sum(axis=1)
        bits = np.packbits((signatures & 1).astype(bool))
        return struct_array(
            n_shingles=sets.sizes,
            bands=list_array(bands.view(np.int64), row_offsets * self.n_bands),
            bits=list_array(bits.view(np.int64), row_offsets * (self.n_bins // 64)),
        )

    def is_plausible(self, left: Column, right: Column) -> Column:
        """Return whether two sets could match, given that each shares at most ``rest`` shingles.

        The Hamming distance between their 1-bit signatures must also be at most six standard
        deviations above the expected distance for a pair exactly at the threshold.
        """
        mismatch_prob = (1 - self.threshold) / 2
        max_distance = self.n_bins * mismatch_prob + 6 * math.sqrt(
            self.n_bins * mismatch_prob * (1 - mismatch_prob)
        )
        xor_words = (
            left["bits"][i].bitwiseXOR(right["bits"][i])
            for i in range(self.n_bins // 64)
        )
        max_overlap = least(left["rest"], right["rest"])
        can_meet_threshold = self.reaches(
            max_overlap, left["n_shingles"] + right["n_shingles"] - max_overlap
        )
        return can_meet_threshold & (sum(map(bit_count, xor_words)) <= max_distance)

    def are_linked(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Verify pairs of texts using the exact Jaccard similarity of their shingle sets."""
        results = []
        for rows in iter_slices(
            pc.add(pc.binary_length(left), pc.binary_length(right)).to_numpy()
        ):
            pairs = zip(left[rows].to_pylist(), right[rows].to_pylist())
            sets = self.shingle_sets(
                TextBatch.of(text for pair in pairs for text in pair)
            )
            pair_shingles = TokenBatch(sets.hashes, sets.bounds[::2])
            union_sizes = pair_shingles.counted()[0].sizes
            results.append(self.reaches(pair_shingles.sizes - union_sizes, union_sizes))
        return pa.array(np.concatenate(results))

    def reaches(
        self, overlap: Column | np.ndarray, total: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Return whether ``overlap / total`` meets the threshold, using integer arithmetic."""
        min_ratio = Fraction(self.threshold).limit_denominator()
        return overlap * min_ratio.denominator >= total * min_ratio.numerator
