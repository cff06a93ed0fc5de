import os
import random

import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.support import (
    COLLIDING_COLUMNS,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import collect_by_key

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary"
)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean = {n: generate_text(rng, rng.randint(100, 400)) for n in range(300)}
    low_quality = {
        n: generate_text(rng, 150).upper().replace(" ", "!! ") for n in range(300, 380)
    }
    passage = generate_text(rng, 60)
    question_a = generate_text(rng, 14)
    question_b = generate_text(rng, 14)
    prefix = generate_text(rng, 100)
    long_suffix = generate_text(rng, 380)
    short_suffix = generate_text(rng, 120)
    clean[400] = f"{generate_text(rng, 100)} {passage}"
    dirty = {
        401: clean[0],
        402: f"{clean[1]} mika",
        403: f"{prefix}.{passage}",
        404: f"{question_a} {short_suffix}",
        405: f"{question_b.rstrip('.')} {long_suffix}",
        406: None,
        407: "",
    }
    rows = [
        (n, text, len(text or "")) for n, text in (clean | low_quality | dirty).items()
    ]
    docs = add_colliding_columns(
        documents(spark, [*rows, rows[5]], n_chars=pa.int64()), "score", "kept"
    )
    tables = {
        "documents": docs,
        "labels": spark.range(0, 300).selectExpr("id AS doc_id", "1 AS quality"),
        "benchmark": documents(spark, enumerate([question_a, question_b])).toDF(
            "item_id", "text"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "token_ids", "n_tokens", "round_trip"]
    actual = collect_by_key(result, "doc_id")
    trimmed = {403: f"{prefix}.", 405: f" {long_suffix}"}
    assert {n: row["text"] for n, row in actual.items()} == clean | trimmed
    for row in actual.values():
        assert row["round_trip"] and row["n_chars"] == len(row["text"])
        assert {row[name] for name in [*COLLIDING_COLUMNS, "score", "kept"]} == {
            "the caller's"
        }
