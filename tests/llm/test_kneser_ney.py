import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from studymart.llm.kneser_ney import estimate_discounts, fit_kneser_ney, score_documents
from studymart.llm.ngram_counts import END, START, UNKNOWN
from studymart.llm.texts import TextBatch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_verify,
    documents,
    generate_text,
    add_colliding_columns,
)


def tokens_of(text):
    return ("start", *(text or "").encode().lower().split(), "end")


class ReferenceKneserNey:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order, self.plain = order, Counter()
        for tokens in map(tokens_of, texts):
            for end in range(2, len(tokens) + 1):
                self.plain.update(
                    tokens[start:end] for start in range(max(end - order, 0), end)
                )
        continuation_counts = Counter(ngram[1:] for ngram in self.plain)
        self.after = defaultdict(dict)
        counts_of_counts = defaultdict(Counter)
        for ngram, count in self.plain.items():
            count = (
                count
                if len(ngram) == order or ngram[0] == "start"
                else continuation_counts[ngram]
            )
            self.after[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram) - 1][count] += 1
        self.discounts = {
            n: estimate_discounts([counts[k] for k in (1, 2, 3, 4)])
            for n, counts in counts_of_counts.items()
        }
        self.totals = {
            context: sum(counts.values()) for context, counts in self.after.items()
        }
        self.spared = {
            context: sum(
                self.discounts[len(context)][min(count, 3)] for count in counts.values()
            )
            for context, counts in self.after.items()
        }

    def chance(self, context, token):
        backoff_prob = (
            self.chance(context[1:], token)
            if context
            else 1 / (len(self.after[()]) + 1)
        )
        if context not in self.after:
            return backoff_prob
        count = self.after[context].get(token, 0)
        discounted_count = count - self.discounts[len(context)][min(count, 3)]
        return (discounted_count + self.spared[context] * backoff_prob) / self.totals[
            context
        ]

    def score(self, text):
        tokens = tokens_of(text)
        contexts = (
            tokens[max(i - self.order + 1, 0) : i] for i in range(1, len(tokens))
        )
        return sum(math.log10(self.chance(*pair)) for pair in zip(contexts, tokens[1:]))


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0, 0.5, 1.4, 2])
    assert estimate_discounts([100, 0, 20, 10]).tolist() == [0, 0.5, 1, 1.5]


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference_and_probabilities_sum_to_one(spark, order):
    rng = random.Random(order)
    rows = [
        (n, generate_text(rng, rng.randrange(60), ["a", "B", "cé"])) for n in range(200)
    ]
    train_rows = [*rows[:150], *EDGE_CASE_ROWS[:-1]]
    test_rows = [*rows[100:], *EDGE_CASE_ROWS]
    model = fit_kneser_ney(documents(spark, train_rows), order, shard_bytes=3_000)
    reference = ReferenceKneserNey([text for _, text in train_rows], order)

    n_tokens = sum(len(tokens_of(text)) - 1 for _, text in train_rows)
    docs = add_colliding_columns(documents(spark, test_rows), "score")
    for row in collect_and_verify(score_documents(docs, model), test_rows):
        counts = np.array(
            [reference.plain[token,] for token in tokens_of(row["text"])[1:]]
        )
        base_score = np.log10(
            (counts + 1) / (n_tokens + len(reference.after[()]) + 1)
        ).sum()
        assert (row["n_tokens"], row["n_known"]) == (
            len(counts),
            np.count_nonzero(counts),
        )
        assert (row["score"], row["base_score"]) == pytest.approx(
            (reference.score(row["text"]), base_score)
        )

    ids, _ = model.vocabulary.encode(
        TextBatch.of((t or "").encode() for _, t in train_rows), n_starts=1
    )
    for length in (1, 2, 6):
        sequences = np.array(
            [[*ids[:length], next_id] for next_id in {UNKNOWN, END, *ids} - {START}]
        )
        probabilities = model.probabilities(sequences.ravel()).reshape(sequences.shape)
        assert probabilities[:, -1].sum() == pytest.approx(1)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_kneser_ney(documents(spark, []))
    actual = score_documents(documents(spark, [(1, "some words")]), model).first()
    assert (actual.n_tokens, actual.n_known, actual.score, actual.base_score) == (
        3,
        0,
        0,
        0,
    )
    assert score_documents(documents(spark, []), model).collect() == []
