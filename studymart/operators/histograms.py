"""Per-learner histograms of answer times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    log,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from studymart.functions.numeric import TOLERANCE
from studymart.schemas import USER


def time_histogram(answers: DataFrame, bins: int = 30) -> DataFrame:
    """Count ``time_sec`` values in equal-width bins between each learner's minimum and maximum.

    Empty bins are kept, and the last bin includes its upper edge. If a learner has only one
    distinct value, the range extends 0.5 to either side of it.
    """
    return _build_histogram(answers, col("time_sec").cast("double"), bins)


def log_time_histogram(answers: DataFrame, bins: int = 30) -> DataFrame:
    """Build a ``time_histogram`` of the natural log of ``time_sec``, using positive times only."""
    return _build_histogram(answers.filter(col("time_sec") > 0), log("time_sec"), bins)


def _build_histogram(answers: DataFrame, value: Column, bins: int) -> DataFrame:
    # Pre-aggregate so the min/max window sees at most one row per learner and distinct time.
    counts = answers.groupBy(USER, "time_sec").agg(
        count("*").alias("n"), value.alias("value")
    )
    user_window = Window.partitionBy(USER)
    min_value = F.min("value").over(user_window)
    max_value = F.max("value").over(user_window)
    counts_with_range = counts.withColumns(
        {"low": min_value, "span": max_value - min_value}
    )

    is_constant = col("span") == 0
    low, width = col("low"), col("width")
    assigned_bin = least(floor((col("value") - low + TOLERANCE) / width) + 1, lit(bins))
    bin_counts = (
        counts_with_range.withColumns(
            {
                "low": when(is_constant, low - 0.5).otherwise(low),
                "width": when(is_constant, 1.0).otherwise(col("span")) / bins,
            }
        )
        .groupBy(USER, "low", "width", assigned_bin.alias("bin"))
        .agg(F.sum("n").alias("n"))
        .groupBy(USER, "low", "width")
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("counts"))
    )
    all_bins = sequence(lit(1).cast("long"), lit(bins))
    bin_number = col("bin")
    return bin_counts.withColumn("bin", explode(all_bins)).select(
        USER,
        bin_number,
        (low + (bin_number - 1) * width).alias("bin_start"),
        (low + bin_number * width).alias("bin_end"),
        coalesce(try_element_at("counts", bin_number), lit(0)).alias("n"),
    )
