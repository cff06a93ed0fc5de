"""Test that operators return the same rows when lost shuffle output has to be recomputed."""

import random

import pytest

from studymart.llm.kneser_ney import fit_kneser_ney, score_documents
from studymart.llm.near_duplicates import find_near_duplicates
from studymart.llm.repeats import find_repeats
from tests.llm.support import documents, generate_text
from tests.support import assert_same_table, losing_shuffles


def repeats(docs):
    return find_repeats(docs, block_bytes=20_000)


def likelihoods(docs):
    return score_documents(docs, fit_kneser_ney(docs, shard_bytes=20_000))


@pytest.mark.parametrize("operator", [repeats, find_near_duplicates, likelihoods])
def test_results_are_unchanged_after_shuffle_loss(spark, operator):
    rng = random.Random(0)
    passages = [generate_text(rng, 60) for _ in range(50)]
    texts = [
        f"{rng.choice(passages)} {generate_text(rng, rng.randrange(15))}"
        for _ in range(200)
    ]
    docs = documents(spark, enumerate(texts))
    with losing_shuffles(spark) as injected_failures:
        actual = operator(docs).toArrow()
    assert injected_failures
    assert_same_table(actual, operator(docs))
