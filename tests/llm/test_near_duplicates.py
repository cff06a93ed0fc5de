import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from studymart.llm.components import connected_components
from studymart.llm.minhash import JaccardSimilarity, compute_signatures
from studymart.llm.near_duplicates import find_near_duplicates
from studymart.llm.tables import Workspace
from studymart.llm.texts import TokenBatch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_verify,
    documents,
    generate_text,
    add_colliding_columns,
)


def find_groups_brute_force(rows):
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))}
        )
    groups = [{n} for n in range(len(rows))]
    for (a, shingles_a), (b, shingles_b) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(shingles_a & shingles_b)
        if n_shared and 100 * n_shared >= 85 * (
            len(shingles_a) + len(shingles_b) - n_shared
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    min_ids = [
        min({rows[n][0] for n in group} - {None}, default=None) for group in groups
    ]
    return [
        (len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def test_groups_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(300)]
    passage = generate_text(rng, 80)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 200, 7)]
    shared_prefix_texts = [
        f"{passage} {generate_text(rng, rng.randrange(4, 30))}" for _ in range(80)
    ]
    near_duplicates = [f"{text} more" for text in shared_prefix_texts[:20]]
    # The first pair shares 17 of 20 shingles, exactly at the threshold; the second shares only 16.
    boundary_texts = [
        " ".join(f"{c}{n}" for n in range(size))
        for c, size in zip("aabb", (22, 19, 22, 18))
    ]
    short_texts = ["Two words", "two\t WORDS", "two", "Été", "été"]
    texts = [
        *chain,
        *shared_prefix_texts,
        *near_duplicates,
        *boundary_texts,
        *short_texts,
        *[chain[3]] * 50,
    ]
    rows = [
        *zip(rng.sample(range(10**6), len(texts)), texts),
        (None, chain[0]),
        *EDGE_CASE_ROWS,
    ]

    docs = add_colliding_columns(documents(spark, rows), "kept")
    actual = collect_and_verify(
        find_near_duplicates(docs, JaccardSimilarity(3, 0.85)), rows
    )
    results = [(row["n_shingles"], row["component_id"], row["kept"]) for row in actual]
    assert results == find_groups_brute_force(rows)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("size", [3, 30, 3_000])
def test_minhash_estimates_jaccard_even_when_most_bins_are_densified(size):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(200, size), dtype=np.uint64
    )
    offsets = np.arange(201) * (size * 2 // 3)
    subsets = hashes[:, size // 3 :], hashes[:, : -size // 3]
    signatures_a, signatures_b = (
        compute_signatures(TokenBatch(subset.ravel(), offsets), 128)
        for subset in subsets
    )
    assert np.isin(signatures_a, subsets[0]).all()
    assert (signatures_a == signatures_b).mean() == pytest.approx(1 / 3, abs=0.02)


def test_connected_components_merges_long_paths_across_tasks(spark):
    nodes = random.Random(0).sample(range(10**6), 120)
    paths = nodes[:80], nodes[80:]
    edges = spark.createDataFrame(
        [*pairwise(paths[0]), *pairwise(paths[1])], "a long, b long"
    )
    with Workspace() as workspace:
        actual = dict(connected_components(workspace, edges, task_edges=50).collect())
    assert actual == {
        node: min(path) for path in paths for node in path if node != min(path)
    }
