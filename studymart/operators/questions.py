"""Parsing and sampling of the multiple-choice question bank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lit,
    pmod,
    rand,
    row_number,
    when,
    xxhash64,
)

from studymart.operators.skew import lookup_join
from studymart.schemas import CHOICE_COLUMNS, USER

# Number of shards used to assign question indices in parallel.
_NUM_SHARDS = 1024


def parse_integer_cell(name: str) -> Column:
    """Parse digits with an optional sign and surrounding spaces as a bigint, or return null."""
    cell = col(name).cast("string")
    return when(cell.rlike(r"\A *[+-]?[0-9]+ *\z"), cell.try_cast("bigint"))


def parse_questions(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the parsed questions and the rows rejected for a non-integer id or answer."""
    is_valid = (
        parse_integer_cell("id").isNotNull() & parse_integer_cell("answer").isNotNull()
    )
    questions = (
        raw_df.filter(is_valid)
        .fillna("")
        .select(
            parse_integer_cell("id").alias("id"),
            "context",
            "question",
            array(*CHOICE_COLUMNS).alias("choices"),
            parse_integer_cell("answer").alias("answer"),
            "explanation",
        )
    )
    return questions, raw_df.filter(~is_valid)


def sample_questions(bank: DataFrame, n: int = 1, seed: int | None = None) -> DataFrame:
    """Sample ``n`` questions uniformly without replacement.

    With a ``seed``, the result is deterministic regardless of row order.
    """
    sort_key = rand() if seed is None else xxhash64(lit(seed), "id")
    return bank.orderBy(sort_key, "id").limit(n)


def sample_question_per_learner(
    bank: DataFrame, learners: DataFrame, seed: int
) -> DataFrame:
    """Sample one question per learner, uniformly and independently, from the whole bank.

    Questions get contiguous indices from their row number within a shard plus the total size of
    the preceding shards. A hash of the seed and learner selects an index.
    """
    sharded = bank.withColumn(
        "shard", pmod(xxhash64("id"), lit(_NUM_SHARDS)).cast("int")
    )
    shard_sizes = dict(sharded.groupBy("shard").count().collect())
    if not shard_sizes:
        raise ValueError("the question bank holds no question to draw")
    offsets, n_questions = [], 0
    for shard in range(_NUM_SHARDS):
        offsets.append(f"{n_questions}L")
        n_questions += shard_sizes.get(shard, 0)

    offset = expr(f"array({', '.join(offsets)})[shard]")
    indexed = sharded.withColumn(
        "number",
        offset + row_number().over(Window.partitionBy("shard").orderBy("id")) - 1,
    )
    index = pmod(xxhash64(lit(seed), USER), lit(n_questions))
    sampled = lookup_join(
        learners.select(USER, index.alias("number")), indexed, ["number"], "inner"
    )
    return sampled.select(USER, "id", "question", "choices", "answer")
