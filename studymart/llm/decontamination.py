"""Detect and remove benchmark passages in training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so that
matching ignores punctuation and formatting. Documents are streamed through a suffix automaton
built from the benchmark items and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    col,
    collect_set,
    concat,
    flatten,
    struct,
)

from studymart.llm.spans import SPANS_SCHEMA, merge_spans, total_length, remove_spans
from studymart.llm.suffix_automaton import WindowAutomaton
from studymart.llm.tables import stored
from studymart.llm.texts import LETTER_OR_DIGIT, TextBatch
from studymart.llm.workers import apply_to_texts, unique_column_name, with_fields

_NORMALISATION_TABLE = bytes(
    byte if LETTER_OR_DIGIT[byte] else 32 for byte in range(256)
).lower()
_MATCH_SCHEMA = (
    f"n_words long, words {SPANS_SCHEMA}, bytes {SPANS_SCHEMA}, item_ids array<string>"
)
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_MATCH_ARROW_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "words": _SPANS_ARROW_TYPE,
        "bytes": _SPANS_ARROW_TYPE,
        "item_ids": pa.list_(pa.string()),
    }
)


def _split_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _add_span(spans: list[tuple[int, int]], start: int, end: int) -> None:
    """Merge a span into sorted, disjoint ``spans``. No existing span may end after ``end``."""
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append((start, end))


class _BenchmarkMatcher:
    """A suffix automaton over a batch of benchmark items, with the ids of each item."""

    def __init__(self, items: Sequence[Row], window_size: int) -> None:
        self._automaton = WindowAutomaton(
            [_split_words(bytes(item.text)) for item in items], window_size
        )
        self._ids = [item.ids for item in items]
        self._window = window_size

    def scan(self, text: bytes) -> tuple[int, list, list, list[str]]:
        """Return the word count, matched word spans, full-window byte spans and matched ids."""
        words, word_spans, window_spans, matched_items = (
            _split_words(text),
            [],
            [],
            set(),
        )
        for start, end, item_indices in self._automaton.occurrences(words):
            matched_items |= item_indices
            _add_span(word_spans, start, end)
            if end - start == self._window:
                _add_span(window_spans, start, end)
        if window_spans:
            starts, ends = TextBatch.of([text]).word_spans(LETTER_OR_DIGIT)
            window_spans = [
                (starts[start], ends[end - 1]) for start, end in window_spans
            ]
        return (
            len(words),
            word_spans,
            window_spans,
            [item_id for i in matched_items for item_id in self._ids[i]],
        )


def _build_matchers(
    benchmark: DataFrame, window_size: int, max_bytes: int
) -> Iterator[_BenchmarkMatcher]:
    """Yield a matcher per batch of deduplicated items, flushing at ``max_bytes`` of text."""
    items = (
        benchmark.filter(col("text").isNotNull())
        .groupBy(col("text").cast("binary").alias("text"))
        .agg(collect_set(col("item_id").cast("string")).alias("ids"))
    )
    batch, batch_bytes = [], 0
    for item in items.toLocalIterator():
        if batch_bytes >= max_bytes:
            yield _BenchmarkMatcher(batch, window_size)
            batch, batch_bytes = [], 0
        batch.append(item)
        batch_bytes += len(item.text)
    yield _BenchmarkMatcher(batch, window_size)


def _scan_texts(spark: SparkSession, matcher: _BenchmarkMatcher) -> Column:
    broadcast_matcher = spark.sparkContext.broadcast(matcher)
    return apply_to_texts(
        spark,
        lambda texts: pa.array(
            list(map(broadcast_matcher.value.scan, texts)), _MATCH_ARROW_TYPE
        ),
        _MATCH_SCHEMA,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    max_coverage: float = 0.05,
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Measure each document's overlap with the ``benchmark`` (``item_id``, ``text``).

    A word matches if it is part of ``window_size`` consecutive words of an item, or of a complete
    shorter item. Adds ``n_words``, ``n_hit`` (matched words), the sorted distinct ``item_ids``
    that matched, ``contaminated`` (the matched fraction is non-zero and at least ``max_coverage``)
    and ``clean_text``, which has matches of at least ``window_size`` words removed.

    A null text has no words and stays null. Items without words match nothing. Items without an
    id match but are not listed. Duplicate items count once; duplicate documents are preserved.

    Each broadcast automaton holds ``automaton_bytes`` of items plus at most one more item. A
    larger benchmark takes one pass over the documents per automaton and gives the same result.
    """
    if window_size < 1:
        raise ValueError("window must be at least 1")
    scans_col = unique_column_name(docs, "passes")
    for pass_index, matcher in enumerate(
        _build_matchers(benchmark, window_size, automaton_bytes)
    ):
        scans = array(_scan_texts(docs.sparkSession, matcher))
        if pass_index:
            docs = stored(docs)
            scans = concat(scans_col, scans)
        docs = docs.withColumn(scans_col, scans)

    scans = col(scans_col)
    threshold = Fraction(max_coverage).limit_denominator()
    spans_to_remove = merge_spans(flatten(scans["bytes"]))
    result = struct(
        scans[0]["n_words"].alias("n_words"),
        total_length(merge_spans(flatten(scans["words"]))).alias("n_hit"),
        array_sort(array_distinct(flatten(scans["item_ids"]))).alias("item_ids"),
        remove_spans(col("text").cast("binary"), spans_to_remove)
        .cast("string")
        .alias("clean_text"),
    )
    n_hit, n_words = col("n_hit"), col("n_words")
    is_contaminated = (n_hit > 0) & (
        n_hit * threshold.denominator >= n_words * threshold.numerator
    )
    return (
        with_fields(docs, result)
        .drop(scans_col)
        .withColumn("contaminated", is_contaminated)
    )
