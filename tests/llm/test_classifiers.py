"""Test the language, quality and toxicity classifiers on held-out synthetic documents."""

import random

import numpy as np
import pyarrow as pa
import pytest

from studymart.llm import language, quality, toxicity
from studymart.llm.learning import SparseRows, sample_at_most, downsample
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_verify,
    documents,
    generate_text,
    add_colliding_columns,
)

# Two pairs of related languages that differ by one syllable, and one unrelated language.
LANGUAGES = {
    "de": ["sch", "en", "ung", "ge", "ei"],
    "nl": ["sch", "en", "ung", "ge", "ij"],
    "es": ["la", "os", "que", "do", "ñe"],
    "pt": ["la", "os", "que", "do", "ão"],
    "ja": ["の", "に", "は", "を"],
}


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("id AS doc_id", "id % 100 = 0 AS is_rare")
    samples = (downsample(df.repartition(n), 200, "is_rare") for n in (1, 5))
    sample_a, sample_b = (sample_at_most(sample, 200).collect() for sample in samples)
    assert sample_a == sample_b and len(sample_a) <= 200
    assert sum(row.is_rare for row in sample_a) > 70


def test_distinguishes_related_languages(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, 40, LANGUAGES[code]), code)
        for n, code in enumerate([*LANGUAGES] * 60)
    ]
    train_df = documents(
        spark, [*rows[:200], *EDGE_CASE_ROWS, (999, None, "xx")], lang=pa.string()
    )
    model = language.fit_language_model(train_df)
    assert [family.languages for family in model.families] == [
        ["de", "nl"],
        ["es", "pt"],
        ["ja"],
    ]

    test_rows = [*rows[200:], (1000, "12 + 3!"), *EDGE_CASE_ROWS]
    docs = add_colliding_columns(documents(spark, test_rows), "score", "lang")
    actual = collect_and_verify(language.identify_languages(docs, model), test_rows)
    assert [row["lang_pred"] for row in actual[:104]] == [
        *[*LANGUAGES] * 20,
        *["und"] * 4,
    ]
    assert min(row["score"] for row in actual[:100]) > 0.5
    assert all(0 <= row["score"] <= 1 for row in actual)


def test_quality_model_learns_from_positive_and_unlabeled_data(spark):
    rng = random.Random(0)
    corruptions = [
        str.upper,
        lambda t: t.replace(" ", " | "),
        lambda t: f"{t.split()[0]} " * 90,
    ]
    is_good = [n % 4 != 0 for n in range(2_000)]
    texts = [generate_text(rng, rng.randint(30, 120)) for _ in is_good]
    rows = [
        (n, text if is_good[n] else rng.choice(corruptions)(text))
        for n, text in enumerate(texts)
    ]
    positive_df = documents(
        spark, [*(row for row in rows[:800] if is_good[row[0]]), (None, None)]
    )
    model = quality.fit_quality_model(
        documents(spark, [*rows[:1600], *EDGE_CASE_ROWS]), positive_df
    )
    assert model.prior == pytest.approx(0.75, abs=0.05)

    test_rows = [*rows[1600:], *EDGE_CASE_ROWS]
    docs = add_colliding_columns(documents(spark, test_rows), "score")
    actual = collect_and_verify(quality.score_quality(docs, model), test_rows)
    assert (
        np.mean(
            [row["predicted"] == label for row, label in zip(actual, is_good[1600:])]
        )
        > 0.98
    )
    assert [row["score"] for row in actual[400:402]] == [0, 0]
    assert all(0 <= row["score"] <= 1 for row in actual)


def test_non_negative_risk_reverses_gradient_when_negative_class_risk_is_below_zero():
    positive_logits = np.full(4, 3.0)
    unlabeled_logits = np.full(4, -3.0)
    positive_grad, unlabeled_grad = quality.non_negative_risk(
        0.8, positive_logits, unlabeled_logits
    )
    assert (positive_grad > 0).all() and (unlabeled_grad < 0).all()


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(5_000, 2))
    labels = np.searchsorted(
        [-1, 0.5, 2], features @ [1.5, -0.7] + rng.logistic(size=5_000)
    )
    rows = SparseRows(np.tile([0, 1], 5_000), features.ravel(), np.arange(5_001) * 2)
    weights, thresholds = toxicity.fit_cumulative_link(rows, labels, 2, l1=0)
    assert [*weights, *thresholds] == pytest.approx([1.5, -0.7, -1, 0.5, 2], abs=0.12)


def test_toxicity_model_predicts_four_severity_grades(spark):
    # The insults are nonsense words, made up for the test.
    rng = random.Random(0)
    insults = ["", "Grubble", "snarfwit!", "blortface"]
    rows = [
        (
            n,
            f"{generate_text(rng, 20)} {insults[n % 4]} {generate_text(rng, 20)}",
            n % 4,
        )
        for n in range(800)
    ]
    train_df = documents(spark, [*rows[:600], *EDGE_CASE_ROWS], grade=pa.int32())
    model = toxicity.fit_severity_model(train_df, train_df)

    test_rows = [*rows[600:], *EDGE_CASE_ROWS]
    docs = add_colliding_columns(documents(spark, test_rows), "grade")
    actual = collect_and_verify(toxicity.grade_toxicity(docs, model), test_rows)
    assert np.mean([row["grade"] == n % 4 for n, row in enumerate(actual[:200])]) > 0.95
    means = np.reshape(
        [row["expected_severity"] for row in actual[:200]], (-1, 4)
    ).mean(axis=0)
    assert means == pytest.approx([0, 1, 2, 3], abs=0.2)
    assert not any(row["toxic"] for row in actual[200:])


@pytest.mark.parametrize(
    ("rows", "lang", "grade"), [([], "und", 0), ([(1, "Oui", "fr", 2)], "fr", 2)]
)
def test_models_return_defaults_with_zero_or_one_training_example(
    spark, rows, lang, grade
):
    train_df = documents(spark, rows, lang=pa.string(), grade=pa.int32())
    test_df = documents(spark, [(7, "Some text")])
    language_df = language.identify_languages(
        test_df, language.fit_language_model(train_df)
    )
    graded_df = toxicity.grade_toxicity(
        language_df, toxicity.fit_severity_model(train_df, train_df)
    )
    actual = quality.score_quality(
        graded_df, quality.fit_quality_model(train_df, train_df)
    ).first()
    assert (actual.lang_pred, actual.grade, actual.score) == (lang, grade, 0.5)
