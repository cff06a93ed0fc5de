import random

import numpy as np
import pytest

from studymart.llm.anchors import find_anchors
from studymart.llm.repeats import find_repeats
from studymart.llm.texts import TextBatch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_verify,
    documents,
    generate_text,
    add_colliding_columns,
)


def remove_repeats_brute_force(rows, length):
    seen, removal_masks = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data = (row[1] or "").encode()
        removal_masks[row] = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            removal_masks[row][start : start + length] |= window in seen
            seen.add(window)
    return [removal_masks[row] for row in rows]


def generate_repetitive_texts(length):
    """Generate texts with many repeats: just under/over ``length``, periodic, nested and spliced."""
    rng = random.Random(length)
    source = generate_text(rng, 400)
    low_entropy = "".join(rng.choices("ab\0", k=3 * length))
    texts = [
        source,
        low_entropy,
        "x" * 40_000,
        "abc" * length,
        "y" * length,
        "y" * length,
        source,
    ]
    texts += [
        f"<{low_entropy[n : n + length + delta]}>"
        for n, delta in enumerate([-1, 0, 1] * 3)
    ]
    texts += ["z" * (length - 1)] * 2 + [
        low_entropy[: length // 2],
        low_entropy[length // 2 : length],
    ]
    texts += ["ä" + "語" * length + "é", "Ĥ" + "語" * length + "è"]
    for _ in range(60):
        starts = rng.choices(range(len(source)), k=3)
        parts = [source[start : start + rng.randrange(2 * length)] for start in starts]
        texts.append(generate_text(rng, rng.randrange(3)).join(parts))
    return texts


@pytest.mark.parametrize("length", [7, 100, 331])
def test_find_repeats_matches_brute_force(spark, length):
    texts = generate_repetitive_texts(length)
    rows = [
        *reversed([*enumerate(texts)]),
        (0, texts[0]),
        (None, texts[1]),
        *EDGE_CASE_ROWS,
    ]
    docs_df = add_colliding_columns(documents(spark, rows), "n_removed")
    actual = collect_and_verify(find_repeats(docs_df, length, block_bytes=8_000), rows)

    for row, is_removed in zip(actual, remove_repeats_brute_force(rows, length)):
        data = np.frombuffer((row["text"] or "").encode(), np.uint8)
        bounds = np.flatnonzero(
            np.diff(is_removed, prepend=False, append=False)
        ).tolist()
        assert [
            bound for span in row["removed_spans"] for bound in span.values()
        ] == bounds
        assert (row["n_bytes"], row["n_removed"]) == (len(data), is_removed.sum())
        assert row["kept_bytes"] == data[~is_removed].tobytes()
        assert row["n_removed"] or row["kept_text"] == row["text"]
    assert next(row["kept_text"] for row in actual if row["doc_id"] == 21) == "Ĥè"


def test_deduplicates_passage_across_texts_with_same_id(spark):
    docs_df = documents(spark, [(1, "a shared passage!"), (1, "(a shared passage)")])
    assert sorted(row.n_removed for row in find_repeats(docs_df, 10).collect()) == [
        0,
        16,
    ]


def test_empty_input_has_no_repeats(spark):
    assert find_repeats(documents(spark, [])).collect() == []


@pytest.mark.parametrize("window", [5, 6, 33, 100])
def test_every_window_contains_an_anchor(window):
    data = random.Random(window).randbytes(50_000)
    starts, _, _ = find_anchors(TextBatch.of([data]), window)
    ngram_size = (window + 5) // 2
    assert (
        np.diff([-1, *starts, len(data) - ngram_size + 1]).max()
        <= window - ngram_size + 1
    )
