"""Text corpus pipeline: quality filtering, deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns and
updates ``n_chars`` when the text changes. All stages accept empty input.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length

from studymart.llm import bpe, decontamination, near_duplicates, quality, repeats
from studymart.llm.queries import (
    load_multilingual_tokenizer,
    read_table,
    read_trusted_ids,
)
from studymart.llm.tables import Workspace, stored
from studymart.llm.workers import pack_columns, unpack_columns
from studymart.session import build_session


def _unpack_with_new_text(
    packed_df: DataFrame, text: Column, columns: list[str]
) -> DataFrame:
    """Unpack the columns and replace the text, dropping rows whose text became empty."""
    is_emptied = (col("text") != "") & (text == "")
    remaining_df = packed_df.filter(~is_emptied.eqNullSafe(True))
    return unpack_columns(
        remaining_df, columns, text=text, n_chars=length(text).cast("long")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Train a quality classifier from the labels, then drop rejected and empty documents."""
    model = quality.fit_quality_model(docs, read_trusted_ids(spark, folder))
    accepted_df = quality.score_quality(pack_columns(docs), model).filter(
        col("predicted") == 1
    )
    return unpack_columns(accepted_df, docs.columns)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap)."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first occurrence."""
    return _unpack_with_new_text(
        repeats.find_repeats(pack_columns(docs)), col("kept_text"), docs.columns
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents that reach 5% benchmark overlap and remove matching passages from the rest."""
    benchmark = read_table(spark, folder, "benchmark")
    flagged_df = decontamination.find_contamination(pack_columns(docs), benchmark)
    return _unpack_with_new_text(
        flagged_df.filter(~col("contaminated")), col("clean_text"), docs.columns
    )


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the IDs decode to the text)."""
    return bpe.encode_and_verify(docs, load_multilingual_tokenizer(spark))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Workspace() as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), replacing=docs)
        return stored(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = ArgumentParser(description=run.__doc__)
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session("corpus"), args.tables).write.parquet(args.output)
