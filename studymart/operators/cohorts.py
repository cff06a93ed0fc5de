"""Score rankings and distributions for cohorts of learners who share an exam date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    percentile,
    reflect,
    sequence,
    substring,
)

from studymart.operators.quantiles import with_rank_ranges
from studymart.operators.skew import lookup_join
from studymart.schemas import USER
from studymart.sources.scratch import checkpoint

COHORT_KEY = "target_exam_date"
BIN_WIDTH = 10


def get_cohort_members(scores: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Return the learners who have both an exam date and an expected score."""
    return (
        scores.join(dim_user, USER).select(USER, COHORT_KEY, "expected_score").dropna()
    )


def cohort_standing(members: DataFrame) -> DataFrame:
    """Compute each member's cohort rank, the fraction scoring lower and the cohort median.

    Ties share a rank. Exam dates can be heavily skewed, so ranks are derived from score counts
    instead of sorting members. Scores have one decimal place, which gives at most 1,001 distinct
    values per cohort.
    """
    members = checkpoint(members)
    counts = members.groupBy(COHORT_KEY, "expected_score").agg(count("*").alias("n"))
    median = percentile("expected_score", 0.5, col("n")).over(
        Window.partitionBy(COHORT_KEY)
    )
    score_ranks = with_rank_ranges(counts, [COHORT_KEY], "expected_score").select(
        COHORT_KEY,
        "expected_score",
        col("n_total").alias("cohort_size"),
        expr("n_total - n_before - n + 1").alias("rank"),
        expr("n_before / n_total").alias("share_below"),
        median.alias("cohort_median"),
    )
    ranked_members = lookup_join(members, score_ranks, [COHORT_KEY, "expected_score"])
    return ranked_members.select(USER, *score_ranks.columns)


def _secure_uniform() -> Column:
    """Draw an unseeded uniform sample from (0, 1) using 48 bits of the JVM's cryptographic RNG."""
    random_hex = substring(reflect(lit("java.util.UUID"), lit("randomUUID")), -12, 12)
    return (conv(random_hex, 16, 10).cast("double") + 0.5) / 2.0**48


def build_private_cohort_histograms(
    members: DataFrame, dim_user: DataFrame, epsilon: float = 1.0
) -> DataFrame:
    """Build cohort score histograms with learner-level ``epsilon``-differential privacy.

    Every bin is emitted for every exam date so that missing rows cannot leak information. The
    result is checkpointed so the Laplace noise is sampled only once; if it were resampled on each
    read, it could be averaged out.
    """
    if epsilon <= 0:
        raise ValueError(f"epsilon must be positive, not {epsilon}")
    max_bin_start = lit(100 - BIN_WIDTH).cast("long")
    bin_start = least(
        floor(col("expected_score") / BIN_WIDTH) * BIN_WIDTH, max_bin_start
    )
    counts = members.groupBy(COHORT_KEY, bin_start.alias("band_from")).count()
    cohort_bins = (
        dim_user.select(COHORT_KEY)
        .dropna()
        .distinct()
        .withColumn(
            "band_from", explode(sequence(lit(0), max_bin_start, lit(BIN_WIDTH)))
        )
    )
    noise = log(_secure_uniform() / _secure_uniform()) / epsilon
    noisy_counts = cohort_bins.join(counts, [COHORT_KEY, "band_from"], "left").select(
        COHORT_KEY,
        "band_from",
        (coalesce("count", lit(0)) + noise).alias("noisy_count"),
    )
    return checkpoint(noisy_counts)
