import random

import pytest
from pyspark.sql.functions import col, split, transform, xxhash64

from studymart.llm.winnowing import (
    CHARACTER_PATTERN,
    WinnowingConfig,
    jaccard_similarity,
    winnow,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_verify,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import get_physical_plan


@pytest.mark.parametrize("window", [1, 2, 4, 7])
def test_winnow_selects_rightmost_minimum_per_window(spark, window):
    rng = random.Random(window)
    rows = [(rng.choices(range(-2, 3), k=rng.randrange(20)),) for _ in range(200)]
    df = spark.createDataFrame(rows, "hashes array<long>")
    for hashes, actual in df.select("hashes", winnow(col("hashes"), window)).collect():
        starts = range(max(len(hashes) - window + 1, bool(hashes)))
        windows = (range(start, min(start + window, len(hashes))) for start in starts)
        selected = {
            min(reversed(positions), key=hashes.__getitem__) for positions in windows
        }
        assert actual == [(position, hashes[position]) for position in sorted(selected)]


@pytest.mark.parametrize("gram", [1, 3, 6, 13])
def test_ngram_hashes_match_reference_rolling_hash(spark, gram):
    def rotate_left(value, bits):
        return (value << bits | value >> 64 - bits) % 2**64

    docs_df = documents(spark, [(1, "thequickbrownfoxjumpsoverthelazydog")])
    char_hashes = transform(split("text", ""), lambda char: xxhash64(char))
    all_ngrams = WinnowingConfig(gram, 1, CHARACTER_PATTERN).fingerprints("text")
    tokens, actual = docs_df.select(char_hashes, all_ngrams).first()
    tokens, rolling_hash, expected = [token % 2**64 for token in tokens], 0, []
    for position, token in enumerate(tokens):
        outgoing_hash = (
            rotate_left(tokens[position - gram], gram) if position >= gram else 0
        )
        expected.append(
            rolling_hash := rotate_left(rolling_hash, 1) ^ token ^ outgoing_hash
        )
    assert [entry.hash % 2**64 for entry in actual] == expected[gram - 1 :]


def test_shared_passage_at_guarantee_threshold_matches_at_correct_offset(spark):
    rng, rows, offsets = random.Random(0), [], []
    for _ in range(100):
        shared = generate_text(rng, 6)
        prefix_lengths = rng.choices(range(30), k=2)
        for prefix_length, passage in zip(prefix_lengths, [shared, shared.upper()]):
            rows.append(
                (
                    len(rows),
                    f"{generate_text(rng, prefix_length)}, {passage}\n{generate_text(rng, 20)}",
                )
            )
        offsets.append(prefix_lengths[0] - prefix_lengths[1])
    actual = collect_and_verify(
        with_fingerprints(add_colliding_columns(documents(spark, rows))), rows
    )
    for left, right, offset in zip(actual[::2], actual[1::2], offsets):
        shifted = [
            entry | {"position": entry["position"] + offset}
            for entry in right["fingerprints"]
        ]
        assert any(entry in left["fingerprints"] for entry in shifted)


def test_fingerprints_edge_cases_without_python_udf_or_shuffle(spark):
    result_df = with_fingerprints(
        add_colliding_columns(documents(spark, EDGE_CASE_ROWS), "fingerprints")
    )
    sizes = [
        len(row["fingerprints"])
        for row in collect_and_verify(result_df, EDGE_CASE_ROWS)
    ]
    assert sizes[:-1] == [0, 0, 0, 1, 1, 1, 0, 1]
    assert sizes[-1] == pytest.approx(40_000 * 2 / 5, rel=0.02)
    plan = get_physical_plan(
        with_fingerprints(spark.range(9).selectExpr("string(id) AS text"))
    )
    assert "Python" not in plan and "Exchange" not in plan
    assert with_fingerprints(documents(spark, [])).collect() == []


def test_jaccard_similarity_uses_distinct_hashes(spark):
    pairs = [([1, 2, 2, 3], [2, 3, 4]), ([1], []), ([], [])]
    df = spark.createDataFrame(pairs, "one array<long>, other array<long>")
    assert df.select(jaccard_similarity(df.one, df.other)).collect() == [
        (0.5,),
        (0,),
        (1,),
    ]
