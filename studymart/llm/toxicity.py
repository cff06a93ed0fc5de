"""Toxicity severity grading with cumulative-link ordinal regression.

The probability that a text's grade is at most the k-th is ``sigmoid(threshold[k] - weights . terms)``.
Weights are shared across grades and the thresholds are increasing, so evidence for a high grade
also counts for the lower ones, and rare grades need few examples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, explode, lit, sqrt, stddev_pop

from studymart.llm.learning import (
    SPARSE_ROW_SCHEMA,
    Adam,
    SparseRows,
    sample_at_most,
    sample_labelled_documents,
    sigmoid,
)
from studymart.llm.texts import (
    LETTER_OR_DIGIT,
    TextBatch,
    TokenBatch,
    hash_spans,
    list_array,
    struct_array,
)
from studymart.llm.workers import apply_to_texts, with_fields
from studymart.sources.scratch import cached

_TRAINING_STEPS = 400
# Word prefixes are also used as terms, so the model generalises to unseen inflections.
_STEM_BYTES = (4, 6)


def _extract_terms(texts: TextBatch) -> TokenBatch:
    """Return the hash of each word, followed by the hashes of its prefix stems."""
    starts, ends = texts.word_spans(LETTER_OR_DIGIT)
    term_ends = [ends, *(np.minimum(ends, starts + n) for n in _STEM_BYTES)]
    data = texts.data.lower()
    hashes = np.stack(
        [hash_spans(data, starts, end) + n for n, end in enumerate(term_ends)], axis=1
    )
    return TokenBatch(
        hashes.ravel().view(np.int64),
        np.searchsorted(starts, texts.bounds) * len(term_ends),
    )


def _extract_features(vocabulary: np.ndarray, texts: TextBatch) -> SparseRows:
    """Return each ``vocabulary`` term's frequency per thousand terms, damped for very short texts."""
    terms = _extract_terms(texts)
    vocab_index = (
        pc.index_in(terms.hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
    )
    in_vocab = np.flatnonzero(vocab_index >= 0)
    matched, counts = TokenBatch(
        vocab_index[in_vocab], np.searchsorted(in_vocab, terms.bounds)
    ).counted()
    return SparseRows(
        matched.hashes,
        1000 * counts / (terms.sizes + 300)[matched.owners],
        matched.bounds,
    )


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with one weight per vocabulary term and a threshold between adjacent grades."""

    vocabulary: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray

    def predict(self, texts: TextBatch) -> pa.StructArray:
        scores = _extract_features(self.vocabulary, texts).dot(self.weights)
        prob_above = sigmoid(scores[:, None] - self.thresholds)
        median = self.grades[(prob_above >= 0.5).sum(axis=1)]
        expected = self.grades[0] + prob_above @ np.diff(self.grades)
        return struct_array(expected_severity=expected, grade=median, toxic=median > 0)


def _select_informative_terms(examples: DataFrame, limit: int) -> np.ndarray:
    """Return the terms most associated with grades above the lowest, with a z-score over 3."""

    def distinct_terms(texts: TextBatch) -> pa.Array:
        terms, _ = _extract_terms(texts).counted()
        return list_array(terms.hashes, terms.bounds)

    is_above_min = (col("grade") > examples.agg(F.min("grade")).first()[0]).cast("int")
    mean, stddev = examples.agg(avg(is_above_min), stddev_pop(is_above_min)).first()
    terms = apply_to_texts(examples.sparkSession, distinct_terms, "array<long>")
    excess = F.sum(is_above_min - lit(mean)) / sqrt(count("*"))
    ranked = (
        examples.withColumn("terms", terms)
        .select("grade", explode("terms").alias("term"))
        .groupBy("term")
        .agg(count("*").alias("n"), F.round(excess, 9).alias("excess"))
        .filter((col("n") > 1) & (col("excess") > 3 * lit(stddev)))
        .orderBy(desc("excess"), "term")
    )
    return np.array([row.term for row in ranked.take(limit)], np.int64)


def fit_cumulative_link(
    features: SparseRows, levels: np.ndarray, n_columns: int, l1: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an ``l1`` penalty on the weights.

    ``levels`` encodes the grades as consecutive integers from 0. To keep the thresholds ordered,
    they are parameterised as the first threshold and the logs of the increments between them.
    """
    cumulative_probs = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    initial = np.log(cumulative_probs / (1 - cumulative_probs))
    weights = np.zeros(n_columns)
    threshold_params = np.concatenate([initial[:1], np.log(np.diff(initial))])
    weight_optimizer = Adam(weights)
    threshold_optimizer = Adam(threshold_params)

    def compute_thresholds() -> np.ndarray:
        return np.cumsum([threshold_params[0], *np.exp(threshold_params[1:])])

    for learning_rate in np.linspace(0.2, 0.01, _TRAINING_STEPS):
        edges = np.array([-np.inf, *compute_thresholds(), np.inf])
        scores = features.dot(weights)
        lower = sigmoid(edges[levels] - scores)
        upper = sigmoid(edges[levels + 1] - scores)
        likelihood = np.maximum(upper - lower, 1e-12)
        edge_grads = np.bincount(levels, lower * (1 - lower) / likelihood, len(edges))
        edge_grads -= np.bincount(
            levels + 1, upper * (1 - upper) / likelihood, len(edges)
        )
        cumulative_grads = np.cumsum(edge_grads[-2:0:-1])[::-1]
        weight_optimizer.step(
            features.transposed_dot(1 - lower - upper, n_columns), learning_rate, l1
        )
        threshold_optimizer.step(
            cumulative_grads * [1, *np.exp(threshold_params[1:])], learning_rate
        )
    return weights, compute_thresholds()


def fit_severity_model(
    docs: DataFrame,
    grades: DataFrame,
    max_examples: int = 30_000,
    max_terms: int = 2_000,
    l1: float = 0.1,
) -> SeverityModel:
    """Train a severity model on ``grades`` (``doc_id`` and an integer ``grade``; 0 is non-toxic).

    Uses at most ``max_examples`` labelled documents and the ``max_terms`` most informative terms.
    Null grades are ignored, and a document with two grades counts as an example of each.
    If all grades are equal, the model always predicts that grade; if there are none, it predicts 0.
    """
    spark = docs.sparkSession
    labels = grades.select("doc_id", col("grade").cast("int")).dropna()
    with cached(sample_labelled_documents(docs, labels, max_examples)) as examples:
        vocabulary = _select_informative_terms(examples, max_terms)
        features_col = apply_to_texts(
            spark,
            lambda t: _extract_features(vocabulary, t).to_arrow(),
            SPARSE_ROW_SCHEMA,
        )
        features_df = examples.select("doc_id", "grade", features_col.alias("row"))
        table = sample_at_most(features_df, max_examples).toArrow()

    distinct_grades, levels = np.unique(
        table["grade"].to_pylist() or [0], return_inverse=True
    )
    weights = np.zeros(len(vocabulary))
    thresholds = np.zeros(0)
    if len(distinct_grades) > 1:
        features = SparseRows.from_arrow(table["row"])
        weights, thresholds = fit_cumulative_link(features, levels, len(vocabulary), l1)
    is_nonzero = weights != 0
    return SeverityModel(
        vocabulary[is_nonzero],
        weights[is_nonzero],
        distinct_grades.astype(np.int32),
        thresholds,
    )


def grade_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``expected_severity``, the median ``grade``, and a ``toxic`` flag (``grade`` > 0).

    Predictions use only the text, without truncation; duplicate rows are preserved. Null or empty
    text is graded like any text with no vocabulary terms. Ties go to the higher grade.
    """
    return_type = "expected_severity double, grade int, toxic boolean"
    return with_fields(
        docs, apply_to_texts(docs.sparkSession, model.predict, return_type)
    )
