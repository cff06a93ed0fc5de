"""A text quality classifier trained by positive-unlabelled (PU) learning, with no negative labels.

It trains on trusted documents and on the unlabelled corpus, of which an unknown fraction, the class
prior, is also positive. The negative-class loss is estimated as the corpus loss minus the
contribution of its positive fraction, and is constrained to be non-negative (Kiryo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from studymart.llm.learning import (
    Adam,
    sample_at_most,
    sample_labelled_documents,
    sigmoid,
    downsample,
)
from studymart.llm.texts import TextBatch, TokenBatch, list_array
from studymart.llm.workers import apply_to_texts

# Character classes whose frequencies are used as features. Non-ASCII bytes belong to the first
# class, and control characters form an additional class.
_CHAR_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "|/\\<>[]{}",
    "#$%&*+=@^_`~",
)
_BYTE_CLASSES = {
    ord(char): class_id
    for class_id, chars in enumerate(_CHAR_CLASSES)
    for char in chars
}
_BYTE_CLASS_TABLE = bytes(
    _BYTE_CLASSES.get(byte, 0 if byte > 127 else len(_CHAR_CLASSES))
    for byte in range(256)
)
_NOT_NEWLINE = bytes(byte != 10 for byte in range(256))

_HIDDEN_UNITS, _BATCH, _STEPS = 32, 512, 600
# DKW bound: with 95% confidence, an empirical CDF of n samples has error at most this / sqrt(n).
_DKW_FACTOR = 1.36

# Returns the gradients of a risk with respect to the logits of a positive and an unlabelled batch.
RiskGradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _compute_repetition_ratios(tokens: TokenBatch) -> list[np.ndarray]:
    """Return the fractions of tokens that repeat any earlier token and the most frequent token."""
    distinct, counts = tokens.counted()
    max_repeats = np.zeros(len(tokens.sizes), np.int64)
    np.maximum.at(max_repeats, distinct.owners, counts - 1)
    return [
        n / (tokens.sizes + 4) for n in (tokens.sizes - distinct.sizes, max_repeats)
    ]


def compute_text_statistics(texts: TextBatch) -> np.ndarray:
    """Return a row of language-agnostic character, repetition and length features per text."""
    n_classes = len(_CHAR_CLASSES) + 1
    sizes = texts.sizes
    bins = np.repeat(np.arange(len(texts)) * n_classes, sizes)
    bins += np.frombuffer(texts.data.translate(_BYTE_CLASS_TABLE), np.uint8)
    class_counts = np.bincount(bins, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    words = texts.words()
    lines = texts.words(_NOT_NEWLINE)
    ratios = [
        *(class_counts.T / (sizes + 16)),
        *_compute_repetition_ratios(words),
        *_compute_repetition_ratios(words.shingles(3)),
        *_compute_repetition_ratios(lines),
    ]
    lengths = [sizes, sizes / (words.sizes + 1), words.sizes / (lines.sizes + 1)]
    return np.vstack([np.sqrt(ratios), np.log1p(lengths)]).T


class _Network:
    """A neural network with one hidden layer, trained on standardised text statistics."""

    def __init__(
        self,
        positive: np.ndarray,
        unlabelled: np.ndarray,
        risk_gradient: RiskGradientFn,
    ) -> None:
        rng = np.random.default_rng(0)
        n_inputs = unlabelled.shape[1] + 1
        self._centre = unlabelled.mean(axis=0)
        self._scale = unlabelled.std(axis=0) + 0.05
        self._inner = rng.normal(0, n_inputs**-0.5, (n_inputs, _HIDDEN_UNITS))
        self._outer = np.zeros(_HIDDEN_UNITS)
        self._bias = np.zeros(1)
        hidden_opt = Adam(self._inner)
        output_opt = Adam(self._outer)
        bias_opt = Adam(self._bias)

        for learning_rate in np.linspace(0.01, 0.001, _STEPS):
            batch = np.vstack(
                [rng.choice(features, _BATCH) for features in (positive, unlabelled)]
            )
            inputs, hidden, logits = self._forward(batch)
            logit_grads = (
                np.concatenate(risk_gradient(logits[:_BATCH], logits[_BATCH:])) / _BATCH
            )
            hidden_grads = np.outer(logit_grads, self._outer) * (hidden > 0)
            hidden_opt.step(inputs.T @ hidden_grads + 1e-4 * self._inner, learning_rate)
            output_opt.step(hidden.T @ logit_grads + 1e-4 * self._outer, learning_rate)
            bias_opt.step(logit_grads.sum(), learning_rate)

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = np.column_stack(
            [(features - self._centre) / self._scale, np.ones(len(features))]
        )
        hidden = np.maximum(inputs @ self._inner, 0)
        return inputs, hidden, hidden @ self._outer + self._bias

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(features)[2]


def _logistic_risk(
    positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the logistic loss gradients for classifying positive versus unlabelled examples."""
    return -sigmoid(-positive), sigmoid(unlabelled)


def non_negative_risk(
    prior: float, positive: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the unbiased sigmoid risk, with the non-negative correction.

    If the estimated negative-class risk is below zero, the gradients increase that term instead.
    """
    positive_probs = sigmoid(positive)
    unlabelled_probs = sigmoid(unlabelled)
    positive_grad = prior * positive_probs * (1 - positive_probs)
    unlabelled_grad = unlabelled_probs * (1 - unlabelled_probs)
    if unlabelled_probs.mean() < prior * positive_probs.mean():
        return positive_grad, -unlabelled_grad
    return -2 * positive_grad, unlabelled_grad


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the positive fraction of the corpus by best-bin estimation (Garg et al., 2021).

    Above a score that only positives reach, the ratio of the unlabelled to the positive tail
    fraction equals the prior. Each half of the rows is scored by a network trained on the other
    half, and the threshold with the lowest upper confidence bound is chosen.
    """
    networks = [
        _Network(positive[fold::2], unlabelled[fold::2], _logistic_risk)
        for fold in (1, 0)
    ]
    positive_scores, unlabelled_scores = (
        np.sort(
            np.concatenate(
                [net.logits(features[fold::2]) for fold, net in enumerate(networks)]
            )
        )
        for features in (positive, unlabelled)
    )
    positive_tail, unlabelled_tail = (
        1 - np.searchsorted(s, positive_scores) / len(s)
        for s in (positive_scores, unlabelled_scores)
    )
    margin = _DKW_FACTOR * (
        len(positive_scores) ** -0.5 + len(unlabelled_scores) ** -0.5
    )
    best_index = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_index] / positive_tail[best_index], 0.01, 1)
    )


@dataclass(frozen=True)
class QualityModel:
    """The positive class prior of the corpus and the scoring network, if one was trained."""

    prior: float
    network: _Network | None = None

    def scores(self, texts: TextBatch) -> pa.Array:
        if self.network is None:
            return pa.array(np.where(texts.sizes > 0, self.prior, 0.0))
        scores = sigmoid(self.network.logits(compute_text_statistics(texts)))
        return pa.array(np.where(texts.sizes > 0, scores.round(12), 0.0))


def _collect_statistics(sample: DataFrame, limit: int) -> np.ndarray:
    def extract_features(texts: TextBatch) -> pa.Array:
        features = compute_text_statistics(texts)
        return list_array(
            features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
        )

    feature_vector = apply_to_texts(
        sample.sparkSession, extract_features, "array<double>"
    ).alias("row")
    features_df = sample.filter(col("text") != "").select("doc_id", feature_vector)
    return np.array(
        sample_at_most(features_df, limit).toArrow()["row"].to_numpy().tolist()
    )


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    max_examples: int = 20_000,
) -> QualityModel:
    """Train with ``docs`` whose ``doc_id`` is in ``trusted`` as positives and all as unlabelled.

    At most ``max_examples`` from each set are used. ``prior`` is estimated unless given. If either
    set has fewer than two texts, training is skipped and every non-empty text scores the given
    prior, or 0.5 by default.
    """
    positive_docs = sample_labelled_documents(
        docs, trusted.select("doc_id"), max_examples
    )
    positive = _collect_statistics(positive_docs, max_examples)
    unlabelled = _collect_statistics(downsample(docs, max_examples), max_examples)
    if min(len(positive), len(unlabelled)) < 2:
        return QualityModel(0.5 if prior is None else prior)
    if prior is None:
        prior = estimate_prior(positive, unlabelled)
    return QualityModel(
        prior, _Network(positive, unlabelled, partial(non_negative_risk, prior))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 if it is at least ``threshold``, else 0.

    The score depends only on the full text, and duplicate rows are preserved. A null or empty text
    scores 0.
    """
    scored = docs.withColumn(
        "score", apply_to_texts(docs.sparkSession, model.scores, "double")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
