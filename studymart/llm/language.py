"""Two-stage language identification: predict the family, then the language within it.

Both stages use linear SVMs over hashed byte n-grams. One-vs-rest classifiers select the family.
One-vs-one classifiers, each trained on a pair of that family's languages, then vote.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from studymart.llm.learning import (
    SPARSE_ROW_SCHEMA,
    SparseRows,
    sample_at_most,
    sigmoid,
    downsample,
)
from studymart.llm.texts import (
    TextBatch,
    TokenBatch,
    sizes_to_bounds,
    read_sliding_ints,
    struct_array,
)
from studymart.llm.workers import apply_to_texts, with_fields

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other language is a family of its own.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_FEATURE_BITS = 16
_GRAM_MASKS = np.array([0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()
# Gives a confidence of 98% to a text that lies exactly on an SVM's margin.
_CONFIDENCE_SLOPE = 4.0


def _extract_features(texts: TextBatch) -> SparseRows:
    """Return L2-normalised square-root counts of byte 2- to 4-grams; non-letters become spaces."""
    padded = TextBatch.of(
        b" " + text.translate(_NORMALISATION_TABLE) + b"   " for text in texts
    )
    ngrams = np.delete(
        read_sliding_ints(padded.data, 4), (padded.bounds[1:, None] - [1, 2, 3]).ravel()
    )
    hashes = [
        (ngrams & mask) * 0x9E3779B1 >> 32 - _FEATURE_BITS for mask in _GRAM_MASKS
    ]
    bounds = len(hashes) * sizes_to_bounds(texts.sizes + 1)
    features, counts = TokenBatch(np.stack(hashes, axis=1).ravel(), bounds).counted()
    return SparseRows(
        features.hashes.astype(np.intp), np.sqrt(counts), features.bounds
    ).unit_length()


def _fit_svm(features: SparseRows, labels: np.ndarray, cost: float) -> np.ndarray:
    """Fit a hinge-loss linear SVM by dual coordinate descent on the rows labelled +1 or -1."""
    weights = np.zeros(1 << _FEATURE_BITS)
    duals = np.zeros(len(features))
    rng = np.random.default_rng(0)
    for _ in range(8):
        for index in rng.permutation(np.flatnonzero(labels)).tolist():
            columns, values = features.row(index)
            margin_violation = 1 - labels[index] * (weights.take(columns) @ values)
            if delta := min(max(margin_violation, -duals[index]), cost - duals[index]):
                duals[index] += delta
                weights[columns] += delta * labels[index] * values
    return weights.astype(np.float32)


@dataclass(frozen=True)
class FamilyClassifier:
    """A language family's one-vs-rest SVM and a one-vs-one SVM for each pair of its languages."""

    languages: Sequence[str]
    weights: np.ndarray
    duels: Mapping[tuple[int, int], np.ndarray]

    def choose(self, features: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's top-voted language and its minimum margin, which also breaks ties."""
        n_languages = len(self.languages)
        margins = np.full((len(features), n_languages, n_languages), np.inf)
        for (first, second), weights in self.duels.items():
            margins[:, first, second] = features.dot(weights)
            margins[:, second, first] = -margins[:, first, second]
        min_margins = margins.min(axis=2)
        best_index = ((margins > 0).sum(axis=2) + sigmoid(min_margins)).argmax(axis=1)
        return (
            np.array(self.languages, object)[best_index],
            min_margins[np.arange(len(features)), best_index],
        )


@dataclass(frozen=True)
class LanguageModel:
    """Classifiers for all language families. Each SVM takes 256 kB regardless of corpus size."""

    families: Sequence[FamilyClassifier]

    def predict(self, texts: TextBatch) -> pa.StructArray:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _extract_features(texts)
            margins = np.array(
                [features.dot(family.weights) for family in self.families]
            )
            for index, family in enumerate(self.families):
                in_family = margins.argmax(axis=0) == index
                languages[in_family], margin = family.choose(features.select(in_family))
                scores[in_family] = sigmoid(
                    _CONFIDENCE_SLOPE * np.minimum(margin, margins[index, in_family])
                )
        return struct_array(lang_pred=pa.array(languages, pa.string()), score=scores)


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    max_examples: int = 6_000,
    cost: float = 1.0,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_examples`` documents.

    The sample is stratified equally by language. Rows with no id, no language or no letters are
    skipped. If no rows remain, the model predicts ``und`` for every text.
    """
    labelled_docs = docs.select("doc_id", "text", "lang").filter(
        col("lang").isNotNull()
    )
    sample = downsample(labelled_docs, max_examples, "lang").filter(
        col("text").rlike(r"\p{L}")
    )
    features_col = apply_to_texts(
        docs.sparkSession, lambda t: _extract_features(t).to_arrow(), SPARSE_ROW_SCHEMA
    )
    table = sample_at_most(
        sample.select("doc_id", "lang", features_col.alias("row")), max_examples
    ).toArrow()
    features = SparseRows.from_arrow(table["row"])
    labels = np.array(table["lang"].to_pylist(), str)

    family_by_language = {
        code: name for name, codes in families.items() for code in codes
    }
    languages_by_family = defaultdict(list)
    for language in np.unique(labels).tolist():
        languages_by_family[family_by_language.get(language, language)].append(language)

    def fit_family(languages: list[str]) -> FamilyClassifier:
        one_hot = [(labels == language).astype(float) for language in languages]
        pairs = combinations(range(len(languages)), 2)
        pairwise_weights = {
            (a, b): _fit_svm(features, one_hot[a] - one_hot[b], cost) for a, b in pairs
        }
        return FamilyClassifier(
            languages, _fit_svm(features, 2 * sum(one_hot) - 1, cost), pairwise_weights
        )

    return LanguageModel(
        [fit_family(languages) for languages in languages_by_family.values()]
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` in [0, 1] that rises with the minimum margin.

    Predictions use the full text and no other column. Duplicate rows are preserved. A text that is
    null or has no letters gets ``und`` with score 0. Exact ties go to the language that sorts first.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    predicted = apply_to_texts(
        docs.sparkSession,
        lambda t: broadcast_model.value.predict(t),
        "lang_pred string, score double",
    )
    unknown = struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
    return with_fields(
        docs, when(col("text").rlike(r"\p{L}"), predicted).otherwise(unknown)
    )
