"""Exact substring deduplication: remove every passage that occurs earlier in the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from studymart.llm.anchors import (
    MIN_WINDOW,
    find_candidate_segments,
    find_repeated_anchors,
)
from studymart.llm.spans import (
    SPANS_SCHEMA,
    merge_spans,
    total_length,
    trim_to_char_boundaries,
    remove_spans,
)
from studymart.llm.suffix_array import SuffixArray
from studymart.llm.tables import (
    Workspace,
    digest,
    stored,
    with_lookup,
    with_positions,
    with_texts,
)
from studymart.llm.workers import unique_column_name, to_utf8_bytes


def _find_repeated_spans(docs: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """Return ``digest``, first ``doc_id`` and ``spans`` per distinct text of ``length``+ bytes."""
    docs = docs.select("doc_id", "text").filter(octet_length("text") >= length)
    text_key = xxhash64(to_utf8_bytes("text")).alias("text_key")
    size = col("size")
    distinct_docs = docs.groupBy(
        digest().alias("digest"), text_key, octet_length("text").alias("size")
    ).agg(F.min("doc_id").alias("doc_id"))

    with Workspace() as workspace:
        positioned = with_positions(
            workspace, distinct_docs, [asc_nulls_last("doc_id"), "digest"], size
        )
        first_docs = workspace.store(positioned.withColumnRenamed("position", "origin"))
        n_bytes = first_docs.agg(F.sum(size)).first()[0] or 0

        texts = docs.select(text_key, to_utf8_bytes("text").alias("bytes"))
        candidates = workspace.store(
            first_docs.join(find_repeated_anchors(texts, length, n_bytes), "text_key")
        )
        segments = workspace.store(
            find_candidate_segments(with_texts(candidates, docs), length),
            replacing=candidates,
        )

        raw_spans = SuffixArray(
            workspace, segments, length, block_bytes
        ).repeated_spans(n_bytes)
        spans = raw_spans.groupBy("origin").agg(
            merge_spans(collect_set(struct("start", "end"))).alias("spans")
        )
        return stored(
            first_docs.join(spans, "origin", "left").select("digest", "doc_id", "spans")
        )


def find_repeats(
    docs: DataFrame, length: int = 100, block_bytes: int = 1 << 20
) -> DataFrame:
    """Find the bytes covered by any ``length``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same one.
    Matches may overlap but never cross documents. Adds ``n_bytes``, the merged ``removed_spans``,
    ``n_removed``, the remaining ``kept_bytes``, and ``kept_text``, which also keeps characters
    only partly covered by a span. A task holds about ``block_bytes`` suffixes, or one whole text.

    Null and empty texts are unchanged, and a null text gives a null ``kept_text``. Null ids sort
    last. Rows with the same id and text count as one document and get the same result; different
    texts that share an id are ordered by digest.
    """
    if length < MIN_WINDOW:
        raise ValueError(f"length must be at least {MIN_WINDOW}")
    lookup_col = unique_column_name(docs, "first")
    joined = with_lookup(
        docs, digest(), _find_repeated_spans(docs, length, block_bytes), lookup_col
    )

    first_doc = col(lookup_col)
    text_bytes = to_utf8_bytes("text")
    spans = col("removed_spans")
    is_duplicate = first_doc.isNotNull() & ~first_doc["doc_id"].eqNullSafe(
        col("doc_id")
    )
    full_span = array(struct(lit(0), F.length(text_bytes))).cast(SPANS_SCHEMA)
    removed_spans = coalesce(
        when(is_duplicate, full_span), first_doc["spans"], array().cast(SPANS_SCHEMA)
    )
    kept_text = remove_spans(
        col("text").cast("binary"), trim_to_char_boundaries(text_bytes, spans)
    )
    return (
        joined.withColumn("removed_spans", removed_spans)
        .withColumns(
            {
                "n_bytes": F.length(text_bytes).cast("long"),
                "n_removed": total_length(spans),
                "kept_bytes": remove_spans(text_bytes, spans),
                "kept_text": kept_text.cast("string"),
            }
        )
        .drop(lookup_col)
    )
