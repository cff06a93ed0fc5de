"""Column expressions for arrays of spans, which are half-open ``[start, end)`` ranges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    get,
    length,
    lit,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

SPANS_SCHEMA = "array<struct<start:int,end:int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), body)[0]


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans`` and return them in sorted order.

    With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """

    def merge_sorted(endpoints: Column) -> Column:
        starts, ends = endpoints[0], endpoints[1]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(merged_starts, merged_ends, _span)

    return let(
        array(sort_array(spans["start"]), sort_array(spans["end"])), merge_sorted
    )


def total_length(spans: Column) -> Column:
    """Return the sum of the lengths of ``spans``."""
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of ``data`` outside ``spans``, which must be sorted and disjoint."""

    def concat_remaining(inputs: Column) -> Column:
        data_bytes = inputs["data"]
        removed_spans = inputs["spans"]
        starts = array_prepend(removed_spans["end"], 0)
        ends = array_append(removed_spans["start"], length(data_bytes))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: substr(data_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return when(data_bytes.isNotNull(), array_join(segments, "").cast("binary"))

    return let(struct(data.alias("data"), spans.alias("spans")), concat_remaining)


def trim_to_char_boundaries(data: Column, spans: Column) -> Column:
    """Shrink ``spans`` to the UTF-8 character boundaries of ``data``, dropping empty spans."""

    def find_boundary(data_bytes: Column, offset: Column, direction: int) -> Column:
        is_continuation = [
            substr(data_bytes, offset + direction * n + 1, lit(1)).between(
                b"\x80", b"\xbf"
            )
            for n in range(3)
        ]
        steps = (
            when(~is_continuation[0], 0)
            .when(~is_continuation[1], 1)
            .when(~is_continuation[2], 2)
            .otherwise(3)
        )
        return offset + direction * steps

    def trim_spans(data_bytes: Column) -> Column:
        return transform(
            spans,
            lambda s: _span(
                find_boundary(data_bytes, s["start"], 1),
                find_boundary(data_bytes, s["end"], -1),
            ),
        )

    return F.filter(let(data, trim_spans), lambda span: span["start"] < span["end"])
