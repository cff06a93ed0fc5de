import random

import pytest

from studymart.llm.decontamination import find_contamination
from studymart.llm.suffix_automaton import WindowAutomaton
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_verify,
    documents,
    add_colliding_columns,
)

QUESTION = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
)
ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (10, QUESTION),
    (2, "Short one"),
    (None, "nameless"),
]


def benchmark(spark, items):
    return documents(spark, items).toDF("item_id", "text")


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_brute_force_window_search(seed):
    rng, width = random.Random(seed), seed % 5 + 1
    items = [rng.choices("abc", k=rng.randrange(12)) for _ in range(6)]
    words = rng.choices("aaabbccd", k=200)
    expected = {
        (start, start + size, item_id)
        for item_id, item in enumerate(items)
        if (size := min(width, len(item)))
        for offset in range(len(item) - size + 1)
        for start in range(len(words))
        if words[start : start + size] == item[offset : offset + size]
    }
    actual = WindowAutomaton(items, width).occurrences(words)
    assert {
        (start, end, item_id) for start, end, ids in actual for item_id in ids
    } == expected


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 1])
def test_measures_and_removes_contaminated_spans(spark, automaton_bytes):
    ngram_13 = "-".join(QUESTION.upper().split()[:13])
    cases = {
        f"Él {ngram_13}! end": (15, 13, ["10", "9"], True, "Él ! end"),
        f"short {QUESTION}": (15, 15, ["10", "2", "9"], True, "short "),
        ngram_13[4:]: (12, 0, [], False, ngram_13[4:]),
        "short, one" + " x" * 38: (40, 2, ["2"], True, "short, one" + " x" * 38),
        "short, one" + " x" * 39: (41, 2, ["2"], False, "short, one" + " x" * 39),
        "Nameless": (1, 1, [], True, "Nameless"),
    }
    rows = [*enumerate(cases), *EDGE_CASE_ROWS]
    docs = add_colliding_columns(documents(spark, rows), "n_hit", "item_id")
    items = benchmark(spark, [*ITEMS, (3, None), (4, "?!")])
    actual = collect_and_verify(
        find_contamination(docs, items, automaton_bytes=automaton_bytes), rows
    )

    output_cols = ["n_words", "n_hit", "item_ids", "contaminated", "clean_text"]
    results = [tuple(row[name] for name in output_cols) for row in actual]
    assert results[: len(cases)] == [*cases.values()]
    for (_, text), result in zip(EDGE_CASE_ROWS, results[len(cases) :]):
        assert result[1:] == (0, [], False, text)
    assert [results[len(cases)][0], results[-1][0]] == [0, 40_000]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, ITEMS)).collect()
        == []
    )
    actual = find_contamination(
        documents(spark, [(1, QUESTION)]), benchmark(spark, [])
    ).first()
    assert (actual.n_words, actual.n_hit) == (14, 0)
