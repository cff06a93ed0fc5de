"""Predefined queries that run each operator on a folder of corpus tables named ``NAME.parquet``.

Each returns one row of counts and digests per document, which is small enough to store and compare
between runs. Queries that train a model hold out a fixed fraction of the documents for evaluation.
"""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from studymart.llm import (
    bpe,
    decontamination,
    kneser_ney,
    language,
    near_duplicates,
    page_differencing,
    quality,
    repeats,
    toxicity,
)
from studymart.llm.minhash import JaccardSimilarity
from studymart.llm.texts import binary_array, sizes_to_bounds, struct_array
from studymart.llm.workers import with_fields

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ids of the documents labelled as high quality."""
    return (
        read_table(spark, folder, "labels").filter(col("quality") == 1).select("doc_id")
    )


def load_multilingual_tokenizer(
    spark: SparkSession, folder: str | None = None
) -> bpe.Tokenizer:
    """Load the tokenizer from a local ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    path = Path(
        folder or os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS_FILE
    ).resolve()
    return bpe.Tokenizer.read(spark, f"file://{path}")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report what deduplicating 100-byte substrings removes from each document."""
    return repeats.find_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    contamination = decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = page_differencing.extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _in_fold(2, 4))
    model = language.fit_language_model(docs.filter(~col("held_out")))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer = load_multilingual_tokenizer(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    @arrow_udf("packed binary, decoded binary")
    def pack_and_decode(ids: pa.Array) -> pa.Array:
        bounds = 4 * sizes_to_bounds(ids.value_lengths().to_numpy())
        packed = binary_array(ids.flatten().to_numpy().astype("<u4"), bounds)
        return struct_array(
            packed=packed, decoded=broadcast_tokenizer.value.decode(ids)
        )

    docs = read_table(spark, folder, "documents")
    return with_fields(docs, pack_and_decode(bpe.encode_text(spark, tokenizer))).select(
        "doc_id",
        (length("packed") / 4).cast("long").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the corpus."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _in_fold(1, 3))
    trusted = read_trusted_ids(spark, folder).filter(~_in_fold(1, 3))
    model = quality.fit_quality_model(docs.filter(~col("held_out")), trusted)
    return quality.score_quality(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity severity on the scale of the labels' ``toxic`` column."""
    docs = read_table(spark, folder, "documents")
    grades = read_table(spark, folder, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    predictions = toxicity.grade_toxicity(
        docs, toxicity.fit_severity_model(docs, grades)
    )
    return predictions.select("doc_id", "expected_severity", "grade", "toxic")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near duplicates using a Jaccard threshold of 0.85 on three-word shingles."""
    docs = read_table(spark, folder, "documents")
    similarity = JaccardSimilarity(3, 0.85)
    grouped = near_duplicates.find_near_duplicates(docs, similarity)
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score document likelihoods under a trigram model trained on six sevenths of the corpus."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _in_fold(2, 7))
    model = kneser_ney.fit_kneser_ney(docs.filter(~col("held_out")))
    return kneser_ney.score_documents(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )
