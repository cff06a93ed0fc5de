"""Statistical tests for answer-time differences between topics, run for all learners at once.

In this module, a *sample* is a frequency table with one row per learner, topic and distinct answer
time, and the answer count in ``n``. Exact quartiles, medians and ranks are derived from these
counts, and each learner-topic pair has at most 7,201 rows regardless of answer volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    lit,
    log,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from studymart import rules
from studymart.functions.distributions import (
    chi_squared_upper_tail,
    f_upper_tail,
    t_two_sided,
)
from studymart.functions.numeric import (
    FLOAT_EPSILON,
    clamp,
    null_to_false,
    round_half_even,
    sample_sd,
    snap_to_zero,
)
from studymart.operators.quantiles import tukey_fences, value_at_rank, with_rank_ranges
from studymart.operators.scores import rank_topics
from studymart.schemas import TOPIC, USER, USER_TOPIC


def iqr_trim(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    k: float = rules.IQR_MULTIPLIER,
) -> DataFrame:
    """Filter a frequency table to values within their group's Tukey fences, inclusive.

    Unlike the quartiles used for the outlier flag, these are interpolated at rank 1 + p(n - 1).
    """
    quartiles = percentile(value_col, [0.25, 0.75], col("n")).over(
        Window.partitionBy(*keys)
    )
    fences = tukey_fences(col("quartiles")[0], col("quartiles")[1], k)
    return (
        counts.withColumn("quartiles", quartiles)
        .filter(col(value_col).between(fences["lower_fence"], fences["upper_fence"]))
        .drop("quartiles")
    )


def _filter_comparable_groups(sample: DataFrame, min_n: int) -> DataFrame:
    """Keep topics with at least ``min_n`` values, then learners with at least two such topics."""
    user_window = Window.partitionBy(USER)
    return (
        sample.withColumn(
            "kept", F.sum("n").over(Window.partitionBy(*USER_TOPIC)) >= min_n
        )
        .filter("kept")
        .withColumn(
            "kept", F.min(TOPIC).over(user_window) != F.max(TOPIC).over(user_window)
        )
        .filter("kept")
        .drop("kept")
    )


def _count_answer_times(answers: DataFrame) -> DataFrame:
    """Build a sample of all answer times, partitioned by learner to avoid downstream shuffles."""
    grouped = answers.groupBy(
        *USER_TOPIC, col("time_sec").cast("double").alias("value")
    )
    return grouped.agg(count("*").alias("n")).repartition(USER)


def build_anova_sample(
    answers: DataFrame, correct_only: bool = False, min_n: int = rules.MIN_ATTEMPTS
) -> DataFrame:
    """Build a sample from clean ``answers``, trim outliers again and keep comparable groups."""
    if correct_only:
        answers = answers.filter("is_correct")
    return _filter_comparable_groups(
        iqr_trim(_count_answer_times(answers), USER_TOPIC, "value"), min_n
    )


def log_transform_sample(
    sample: DataFrame, min_n: int = rules.MIN_ATTEMPTS
) -> DataFrame:
    """Log-transform the sample's positive times, keeping only groups that remain comparable."""
    positive_times = _filter_comparable_groups(sample.filter(col("value") > 0), min_n)
    return positive_times.withColumn("value", log("value"))


def _moments(value: Column, centre: Column) -> Column:
    """Aggregate a topic's mean and sum of squares using offsets from a ``centre`` near the mean."""
    n, offset = col("n"), value - centre
    mean_offset = F.sum(n * offset) / F.sum(n)
    sum_squares = greatest(
        F.sum(n * offset * offset) - F.sum(n) * mean_offset * mean_offset, lit(0.0)
    )
    return struct(
        (F.max(centre) + mean_offset).alias("mean"),
        when(F.min(value) == F.max(value), 0.0).otherwise(sum_squares).alias("squares"),
    )


def _sums_of_squares(topic_stats: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute between- and within-topic sums of squares per learner and ``_moments`` column."""
    user_window = Window.partitionBy(USER)
    n = col("n")
    mean_diffs, aggregates = {}, []
    for name in measures:
        mean = col(f"{name}.mean")
        diff = col(f"{name}_gap")
        mean_diffs[f"{name}_gap"] = mean - F.sum(n * mean).over(user_window) / F.sum(
            n
        ).over(user_window)
        ss_between = when(F.max(F.abs(diff)) < FLOAT_EPSILON, 0.0).otherwise(
            F.sum(n * diff * diff)
        )
        ss_within = F.sum(f"{name}.squares")
        aggregates.append(
            struct(ss_between.alias("between"), ss_within.alias("within")).alias(name)
        )
    return (
        topic_stats.withColumns(mean_diffs)
        .groupBy(USER)
        .agg(count("*").alias("n_topics"), F.sum(n).alias("n_values"), *aggregates)
    )


def _f_test(measure: str, statistic_col: str, p_value_col: str) -> list[Column]:
    ss_between = col(f"{measure}.between")
    ss_within = col(f"{measure}.within")
    df_between = col("n_topics") - 1
    df_within = col("n_values") - col("n_topics")
    statistic = try_divide(ss_between * df_within, ss_within * df_between)
    p = when(ss_within > 0, f_upper_tail(statistic, df_between, df_within)).when(
        ss_between > 0, 0.0
    )
    return [statistic.alias(statistic_col), p.alias(p_value_col)]


def run_variance_tests(
    sample: DataFrame, alpha: float = rules.SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run a one-way ANOVA and Levene's test for equal variances across each learner's topics.

    Levene's test applies the same F-test to absolute deviations from each topic's median (Brown
    and Forsythe, 1974). If within-topic variance is zero, the statistic is null, and the p-value
    is 0 when the topics differ and null otherwise.
    """
    topic_window = Window.partitionBy(*USER_TOPIC)
    value = col("value")
    with_medians = with_rank_ranges(sample, USER_TOPIC, "value").withColumns(
        {
            "low": value_at_rank("value", expr("(n_total + 1) div 2")).over(
                topic_window
            ),
            "high": value_at_rank("value", expr("n_total div 2 + 1")).over(
                topic_window
            ),
        }
    )
    low, high = col("low"), col("high")
    # This form gives the two middle values bitwise-identical deviations.
    deviation = F.abs((value - low) + (value - high)) / 2
    topic_stats = with_medians.groupBy(*USER_TOPIC).agg(
        F.sum("n").alias("n"),
        _moments(value, low).alias("time"),
        _moments(deviation, (high - low) / 2).alias("deviation"),
    )
    return (
        _sums_of_squares(topic_stats, ["time", "deviation"])
        .select(
            USER,
            "n_topics",
            "n_values",
            *_f_test("deviation", "levene_w", "levene_p"),
            *_f_test("time", "f_stat", "p_value"),
        )
        .withColumns(snap_to_zero("levene_w", "levene_p", "f_stat", "p_value"))
        .withColumn("significant", null_to_false(col("p_value") < alpha))
    )


def run_kruskal_wallis_test(
    sample: DataFrame, alpha: float = rules.SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run a tie-corrected Kruskal-Wallis test across each learner's topics.

    The statistic and p-value are null when all times are equal.
    """
    rank_window = Window.partitionBy(USER).orderBy("value")
    n = col("n")
    n_cumulative = F.sum(n).over(rank_window)
    n_tied = F.sum(n).over(
        rank_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    n_total = F.sum(n).over(Window.partitionBy(USER))
    # Centred rank: the average rank of tied values minus the overall mean rank.
    ranked = sample.withColumn("rank", n_cumulative - (n_tied + n_total) / 2)

    rank = col("rank")
    topic_stats = ranked.groupBy(*USER_TOPIC).agg(
        F.sum(n).alias("n"),
        (F.pow(F.sum(n * rank), 2) / F.sum(n)).alias("between"),
        F.sum(n * rank * rank).alias("total"),
    )
    h_stat = (F.sum(n) - 1) * try_divide(F.sum("between"), F.sum("total"))
    return (
        topic_stats.groupBy(USER)
        .agg(
            count("*").alias("n_topics"),
            F.sum(n).alias("n_values"),
            h_stat.alias("h_stat"),
        )
        .withColumn(
            "p_value", chi_squared_upper_tail(col("h_stat"), col("n_topics") - 1)
        )
        .withColumns(snap_to_zero("h_stat", "p_value"))
        .withColumn("significant", null_to_false(col("p_value") < alpha))
    )


def compute_topic_time_contrasts(
    sample: DataFrame, alpha: float = rules.SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Compare each topic's log answer times with those of all the learner's other topics.

    ``time_ratio`` is the ratio of the geometric means. The t-test uses the pooled within-topic
    variance, and its p-value is multiplied by the number of topics (Bonferroni correction).
    ``verdict`` is ``slower`` or ``faster`` if the result is significant, otherwise ``typical``.
    If within-topic variance is zero, the statistic is null, and the p-value is 0 when the topic
    differs and null otherwise.
    """
    topic_stats = (
        _with_residuals(log_transform_sample(sample), {"log": col("value")})
        .groupBy(*USER_TOPIC)
        .agg(
            F.sum("n").alias("n"),
            expr("sum(n * value)").alias("total"),
            expr("sum(n * log * log)").alias("squares"),
        )
    )
    user_window = Window.partitionBy(USER)
    n = col("n")
    n_topics = count("*").over(user_window)
    n_values = F.sum(n).over(user_window)
    other_topics_mean = (F.sum("total").over(user_window) - col("total")) / (
        n_values - n
    )
    pooled_var = try_divide(F.sum("squares").over(user_window), n_values - n_topics)
    mean_diff = col("total") / n - other_topics_mean
    contrasts = topic_stats.withColumns(
        {
            "time_ratio": exp(mean_diff),
            "t_stat": try_divide(
                mean_diff, sqrt(pooled_var * (1 / n + 1 / (n_values - n)))
            ),
            "n_topics": n_topics,
            "df": n_values - n_topics,
        }
    )
    p_bonferroni = clamp(t_two_sided(col("t_stat"), col("df")) * col("n_topics"), 0, 1)
    p_adjusted = coalesce(
        p_bonferroni, when(F.abs(log("time_ratio")) > FLOAT_EPSILON, 0.0)
    )
    direction = when(col("time_ratio") > 1, "slower").otherwise("faster")
    return (
        contrasts.select(
            *USER_TOPIC, "n", "time_ratio", "t_stat", p_adjusted.alias("p_adjusted")
        )
        .withColumns(snap_to_zero("t_stat", "p_adjusted"))
        .withColumn(
            "verdict", when(col("p_adjusted") < alpha, direction).otherwise("typical")
        )
    )


def _with_residuals(sample: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Add each measure's residual from its topic mean, exactly 0 for zero-variance topics."""
    topic_window = Window.partitionBy(*USER_TOPIC)
    n = col("n")
    has_variation = count("*").over(topic_window) > 1
    return sample.withColumns(
        {
            name: when(
                has_variation,
                x - F.sum(n * x).over(topic_window) / F.sum(n).over(topic_window),
            ).otherwise(0.0)
            for name, x in measures.items()
        }
    )


def assess_time_normality(
    answers: DataFrame, min_n: int = rules.MIN_ATTEMPTS
) -> DataFrame:
    """Assess the normality of each learner's ``raw`` and ``log`` times to choose an ANOVA scale.

    For each scale, compute the skewness and Jarque-Bera statistic (0 for a normal distribution) of
    the positive times, standardised within each topic and excluding zero-variance topics.
    ``better_scale`` is the scale with the smaller statistic. Outliers are retained because trimming
    on the raw scale would remove the tail that distinguishes the two distributions.
    """
    scales = {"raw": col("value"), "log": log("value")}
    topic_window = Window.partitionBy(*USER_TOPIC)
    positive_times = _filter_comparable_groups(
        _count_answer_times(answers.filter(col("time_sec") > 0)), min_n
    )
    varying_times = positive_times.withColumn(
        "varies", count("*").over(topic_window) > 1
    ).filter("varies")
    group_size = F.sum("n").over(topic_window)
    standardised = {
        name: col(name)
        / sqrt(expr(f"sum(n * {name} * {name})").over(topic_window) / group_size)
        for name in scales
    }
    aggregates = []
    for scale in scales:
        m2, m3, m4 = (
            expr(f"sum(n * pow({scale}, {power})) / sum(n)") for power in (2, 3, 4)
        )
        skewness = try_divide(m3, m2**1.5)
        excess_kurtosis = try_divide(m4, m2**2) - 3
        jarque_bera = F.sum("n") / 6 * (skewness**2 + excess_kurtosis**2 / 4)
        aggregates += [
            skewness.alias(f"{scale}_skewness"),
            jarque_bera.alias(f"{scale}_jarque_bera"),
        ]
    jb_diff = F.round(col("raw_jarque_bera") - col("log_jarque_bera"), 6)
    return (
        _with_residuals(varying_times, scales)
        .withColumns(standardised)
        .groupBy(USER)
        .agg(F.sum("n").alias("n_values"), *aggregates)
        .withColumns(snap_to_zero("raw_skewness", "log_skewness"))
        .withColumn("better_scale", when(jb_diff > 0, "log").when(jb_diff <= 0, "raw"))
    )


def cv_ranking(sample: DataFrame) -> DataFrame:
    """Rank each learner's topics by their rounded coefficient of variation."""
    n, value = col("n"), col("value")
    topic_stats = sample.groupBy(*USER_TOPIC).agg(
        F.sum(n).alias("n"),
        (F.sum(n * value) / F.sum(n)).alias("mean"),
        sample_sd(F.sum(n), F.sum(n * value), F.sum(n * value * value)).alias("sd"),
    )
    rounded_stats = topic_stats.select(
        *USER_TOPIC,
        "n",
        round_half_even(col("mean"), 1).alias("mean_sec"),
        round_half_even(col("sd"), 1).alias("sd_sec"),
        round_half_even(try_divide("sd", "mean"), 3).alias("cv"),
    )
    return rank_topics(rounded_stats, col("cv"))
