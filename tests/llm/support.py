"""Test helpers for building small DataFrames of synthetic documents."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = ["ka", "lo", "mi", "ne", "ru", "sa", "ti", "vo", "é", "zu"]

# Null, empty, blank, duplicate, non-ASCII and very long texts, plus null and duplicate IDs.
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n"),
    (-4, "Twice the same row."),
    (-4, "Twice the same row."),
    (None, "A row without an id."),
    (None, None),
    (-5, "日本語 😀 \x00 ÄÖ İ"),
    (-6, " ".join(f"word{n}" for n in range(40_000))),
]

# The operators' internal column names, which may collide with a caller's input columns.
COLLIDING_COLUMNS = (
    """_digest bytes digest fields first first_key found found_key group key lines node
    others page passes position rest size spans verdict with.dot""".split()
)


def generate_text(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate sentences of random pseudo-words."""
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["."] + [""] * 9) for word in words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], **extra: pa.DataType
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and ``extra`` columns in up to three partitions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), **extra})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(3)


def add_colliding_columns(docs: DataFrame, *output_cols: str) -> DataFrame:
    """Add sentinel columns that collide with an operator's internal columns and ``output_cols``."""
    return docs.withColumns(
        dict.fromkeys([*COLLIDING_COLUMNS, *output_cols], lit("the caller's"))
    )


def collect_and_verify(
    df: DataFrame, input_rows: list[tuple], text_col: str = "text"
) -> list[dict]:
    """Collect results in input order, asserting that no row was dropped or column overwritten."""
    output_rows = df.toArrow().to_pylist()
    assert len(output_rows) == len(input_rows) and len(set(df.columns)) == len(
        df.columns
    )
    assert all(
        row[name] == "the caller's" for row in output_rows for name in COLLIDING_COLUMNS
    )
    rows_by_key = {(row[df.columns[0]], row[text_col]): row for row in output_rows}
    return [rows_by_key[row[:2]] for row in input_rows]
