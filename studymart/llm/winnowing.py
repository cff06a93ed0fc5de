"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), in pure Spark SQL.

Each n-gram of ``gram`` tokens is hashed, and the minimum of every ``window`` consecutive hashes is
kept with its position. Texts that share ``gram + window - 1`` consecutive tokens therefore share a
fingerprint that locates the match. Matches shorter than ``gram`` are not detected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from studymart.llm.spans import let

# Word-level and character-level token patterns for lower-cased text. Chinese and Japanese are
# always tokenised by character. Whitespace and ASCII punctuation are skipped.
WORD_PATTERN = r"[a-z0-9\x80-\u2E7F\uA000-\x{10FFFF}]+|[\u3040-\u9FFF]"
CHARACTER_PATTERN = r"[a-z0-9\x80-\x{10FFFF}]"


def _zip_with_offset(
    left: Column,
    right: Column,
    offset: int,
    combine: Callable[[Column, Column], Column],
) -> Column:
    """Combine ``left[i]`` with ``right[i + offset]``, or with null past the end of ``right``."""
    return zip_with(left, F.slice(right, offset + 1, size(right)), combine)


def _drop_partial_windows(values: Column, length: int) -> Column:
    """Drop the values of incomplete trailing windows, always keeping the first value."""
    return F.slice(values, 1, greatest(size(values) - length + 1, lit(1)))


def _rolling_hashes(tokens: Column, length: int) -> Column:
    """Return the cyclic polynomial hash (Cohen, 1997) of ``length`` tokens from each position.

    The hash is extended by rotating it and XOR-ing in the next hash. Spark arrays have no scan
    function, so all positions are computed together by doubling, in O(log(length)) passes.
    """

    def extend_hashes(
        hashes: Column, next_hashes: Column, offset: int, shift: int
    ) -> Column:
        def rotate_xor(prefix: Column, suffix: Column) -> Column:
            rotated = shiftleft(prefix, shift).bitwiseOR(
                shiftrightunsigned(prefix, 64 - shift)
            )
            return coalesce(rotated.bitwiseXOR(suffix), prefix)

        return _zip_with_offset(hashes, next_hashes, offset, rotate_xor)

    if length == 1:
        return tokens
    if length % 2:
        return extend_hashes(_rolling_hashes(tokens, length - 1), tokens, length - 1, 1)
    half = length // 2
    return let(
        _rolling_hashes(tokens, half),
        lambda halves: extend_hashes(halves, halves, half, half),
    )


def _rolling_min(hashes: Column, length: int) -> Column:
    """Return the minimum of the ``length`` hashes starting at each position."""
    if length == 1:
        return hashes
    partial_minima = _rolling_min(hashes, length - length // 2)
    return let(
        partial_minima,
        lambda mins: _zip_with_offset(
            mins, mins, length // 2, lambda a, b: least(a, b)
        ),
    )


def winnow(hashes: Column, window: int) -> Column:
    """Return the ``position`` and ``hash`` of each window's rightmost minimum, in position order."""

    def select_fingerprints(hashes: Column) -> Column:
        def find_rightmost_min(min_hash: Column, start: Column) -> Column:
            position = when(lit(False), start)
            for offset in range(window - 1, 0, -1):
                position = position.when(
                    get(hashes, start + offset) == min_hash, start + offset
                )
            return position.otherwise(start)

        minima = let(
            _rolling_min(hashes, window),
            lambda mins: _drop_partial_windows(mins, window),
        )
        return transform(
            array_distinct(transform(minima, find_rightmost_min)),
            lambda pos: struct(pos.alias("position"), get(hashes, pos).alias("hash")),
        )

    return let(hashes, select_fingerprints)


@dataclass(frozen=True)
class WinnowingConfig:
    """Fingerprinting parameters; ``tokens`` is the regular expression that matches a token."""

    gram: int = 3
    window: int = 4
    tokens: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not (1 <= self.gram < 64 and self.window >= 1):
            raise ValueError("gram must lie in 1..63 and window be at least 1")

    def fingerprints(self, text: Column | str) -> Column:
        """Return a text's fingerprints, each a ``hash`` and the ``position`` of its first token."""
        tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit(self.tokens), 0)
        token_hashes = transform(tokens, lambda token: xxhash64(token))
        ngram_hashes = let(
            token_hashes, lambda hashes: _rolling_hashes(hashes, self.gram)
        )
        return winnow(
            let(ngram_hashes, lambda grams: _drop_partial_windows(grams, self.gram)),
            self.window,
        )


def with_fingerprints(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Add a ``fingerprints`` column computed from the full ``text``, without a shuffle.

    Text with no tokens, including null or empty text, has no fingerprints. Text shorter than an
    n-gram or a window has exactly one. Identical texts, as in duplicate rows, get the same ones.
    """
    return docs.withColumn("fingerprints", config.fingerprints("text"))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays of fingerprint hashes, or 1 if both are empty."""
    intersection = array_intersect(left, right)
    union = array_union(left, right)
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def format_fingerprints(fingerprints: Column) -> Column:
    """Format fingerprints as space-separated ``position:hash`` pairs, with hexadecimal hashes."""
    entries = transform(
        fingerprints, lambda f: concat_ws(":", f["position"], F.hex(f["hash"]))
    )
    return array_join(entries, " ")
