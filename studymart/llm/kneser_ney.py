"""Score text with an interpolated modified Kneser-Ney model (Chen and Goodman, 1998).

Text is tokenised on ASCII whitespace, with A-Z lowercased and one end marker appended. Unigrams
are interpolated with a uniform distribution over the vocabulary plus one unknown token.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, length, lit

from studymart.llm.hash_arrays import MAX_SHARDS, ShardedCounterTable
from studymart.llm.ngram_counts import (
    END,
    START,
    Vocabulary,
    count_ngrams,
    extend_ngram_keys,
)
from studymart.llm.tables import shuffle_cleanup
from studymart.llm.texts import TextBatch, struct_array
from studymart.llm.workers import (
    apply_to_texts,
    prepare_workers,
    to_utf8_bytes,
    with_fields,
)

# Discounts for counts 0, 1, 2 and 3+, used when a corpus is too small or atypical to estimate them.
FALLBACK_DISCOUNTS = np.array([0, 0.5, 1, 1.5])

_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)
# Use large slices because each slice reads from every shard.
_SLICE_BYTES = 5 << 19


def estimate_discounts(counts_of_counts: Sequence[int]) -> np.ndarray:
    """Estimate discounts for counts 0, 1, 2 and 3+ from the numbers of n-grams with counts 1-4."""
    n = np.array(counts_of_counts, float)
    counts = np.arange(1, 4)
    if not n.all():
        return FALLBACK_DISCOUNTS
    discounts = counts - (counts + 1) * n[0] / (n[0] + 2 * n[1]) * n[1:] / n[:-1]
    return np.append(0, discounts) if (discounts > 0).all() else FALLBACK_DISCOUNTS


def _compute_counts_of_counts(
    spark: SparkSession, tables: Sequence[ShardedCounterTable]
) -> np.ndarray:
    """Return the number of n-grams and their total count, by order and count (capped at 5)."""

    def read_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for level, table in enumerate(tables):
                if shard < table.n_shards:
                    counts, n = table.histogram(shard)
                    yield pa.record_batch(
                        {"level": np.full(len(n), level), "c": counts, "n": n}
                    )

    histograms = spark.range(tables[-1].n_shards).mapInArrow(
        read_histograms, "level long, c long, n long"
    )
    grouped = histograms.groupBy("level", least("c", lit(5)))
    stats = np.zeros((len(tables), 2, 6), np.int64)
    for level, count, *sums in grouped.agg(
        F.sum("n"), F.sum(col("n") * col("c"))
    ).collect():
        stats[level, :, count] = sums
    return stats


@dataclass(frozen=True)
class KneserNeyModel:
    """Model parameters and references to the n-gram tables in shared storage."""

    vocabulary: Vocabulary
    n_texts: int
    tables: Sequence[ShardedCounterTable]
    discounts: Sequence[np.ndarray]
    empty_context: np.ndarray

    @property
    def n_tokens(self) -> int:
        return self.vocabulary.n_words + self.n_texts

    @property
    def n_types(self) -> int:
        return self.vocabulary.n_distinct + (self.n_texts > 0)

    def probabilities(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each token's probability given its context, interpolating up from unigrams."""
        probs = np.full(len(token_ids), 1 / (self.n_types + 1))
        keys = np.zeros(len(token_ids), np.uint64)
        context_indices = np.zeros(len(token_ids), np.intp)
        context_counts = self.empty_context[:, None]
        for table, discounts in zip(self.tables, self.discounts):
            keys = extend_ngram_keys(keys, token_ids)
            counters, indices = table.look_up(keys)
            discounted = counters[0] - discounts[np.minimum(counters[0], 3)]
            is_seen = context_counts[0] > 0
            totals = np.maximum(context_counts[0], 1)
            backoff = np.where(is_seen, discounts[1:] @ context_counts[1:] / totals, 1)
            probs = (
                discounted[indices] * (is_seen / totals)[context_indices]
                + backoff[context_indices] * probs
            )
            keys = np.roll(keys, 1)
            context_indices = np.roll(indices, 1)
            context_counts = counters[1:]
        return probs

    def score(self, texts: TextBatch) -> pa.StructArray:
        token_ids, counts = self.vocabulary.encode(texts, n_starts=1)
        counts[token_ids == END] = self.n_texts
        is_token = token_ids != START
        starts = np.flatnonzero(token_ids == START)

        def sum_per_text(values: np.ndarray | int) -> np.ndarray:
            return np.add.reduceat(values * is_token, starts)

        n_tokens = sum_per_text(1)
        score = sum_per_text(np.log10(self.probabilities(token_ids)))
        return struct_array(
            n_tokens=n_tokens,
            n_known=sum_per_text(np.sign(counts)),
            base_score=sum_per_text(
                np.log10((counts + 1) / (self.n_tokens + self.n_types + 1))
            ),
            score=score,
            perplexity=10 ** (-score / n_tokens),
        )


def fit_kneser_ney(
    docs: DataFrame, order: int = 3, shard_bytes: int = 6 << 20
) -> KneserNeyModel:
    """Fit a model on all n-grams in ``text``, using one shard per ``shard_bytes`` of text.

    A null or empty text contributes only an end marker, and duplicate rows are all counted. A
    model fitted on no documents assigns probability 1 to the unknown token.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(to_utf8_bytes("text").alias("bytes"))
    prepare_workers(spark)
    n_texts, n_bytes = texts.agg(F.count("*"), F.sum(length("bytes") + 1)).first()
    n_shards = min((n_bytes or 0) // shard_bytes + 1, MAX_SHARDS)
    with shuffle_cleanup(spark):
        vocabulary = Vocabulary.count(texts, n_shards // 4 + 1)
        tables = count_ngrams(texts, vocabulary, order, n_shards)

    stats_by_order = _compute_counts_of_counts(spark, tables)
    n, totals = stats_by_order[0]
    empty_context = np.array([totals.sum(), n[1], n[2], n[3:].sum()])
    discounts = [
        estimate_discounts(counts_of_counts[1:5])
        for counts_of_counts, _ in stats_by_order
    ]
    return KneserNeyModel(vocabulary, n_texts, tables, discounts, empty_context)


def score_documents(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add ``score``, the log10 probability of the whole text, and its ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` and ``base_score``, an add-one smoothed unigram baseline.
    A null or empty text has one token, the end marker. Duplicate rows are preserved.
    """
    scores = apply_to_texts(
        docs.sparkSession, model.score, _SCORES_SCHEMA, slice_bytes=_SLICE_BYTES
    )
    return with_fields(docs, scores)
