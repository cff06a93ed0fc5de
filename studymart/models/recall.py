"""Model the probability that a learner answers a repeated question correctly."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    unix_date,
    when,
)

from studymart.functions.numeric import clamp, logistic, logit
from studymart.models.linear import LinearModel, fit_logistic
from studymart.operators.repetition import repeats
from studymart.operators.skew import lookup_join
from studymart.schemas import USER, USER_TOPIC

FEATURES = (
    "was_correct",
    "log_gap",
    "log_gap_if_correct",
    "last_confidence",
    "learner_form",
    "topic_form",
    "topic_practice",
)

_MIN_PROBABILITY = 1e-6


@dataclass(frozen=True)
class RecallReport:
    """Mean log loss on held-out repeats; the baseline always predicts the mean training label."""

    n_held_out: int
    log_loss: float | None
    baseline_log_loss: float | None


def _compute_prior_performance(facts: DataFrame) -> DataFrame:
    """Compute performance features per learner, topic and active day, using earlier days only."""
    daily_counts = facts.groupBy(*USER_TOPIC, "date_id").agg(
        count("*").alias("n"), count_if("is_correct").alias("k")
    )

    def prior_sum(col_name: str, *keys: str) -> Column:
        date_window = Window.partitionBy(*keys).orderBy(unix_date("date_id"))
        prior_window = date_window.rangeBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(col_name).over(prior_window), lit(0))

    learner_accuracy = (prior_sum("k", USER) + 2) / (prior_sum("n", USER) + 4)
    # Smooth towards the learner's overall accuracy to handle topics with few or no answers.
    topic_accuracy = (prior_sum("k", *USER_TOPIC) + 8 * col("share")) / (
        prior_sum("n", *USER_TOPIC) + 8
    )
    return daily_counts.withColumn("share", learner_accuracy).select(
        *USER_TOPIC,
        "date_id",
        logit(col("share")).alias("learner_form"),
        logit(topic_accuracy).alias("topic_form"),
        log1p(prior_sum("n", *USER_TOPIC)).alias("topic_practice"),
    )


def build_recall_features(facts: DataFrame) -> DataFrame:
    """Build the label and ``FEATURES`` for each repeat attempt. Features use only prior data."""
    attempts = repeats(facts, carry=["is_correct", "confidence"])
    was_correct = col("previous.is_correct").cast("double")
    log_gap = log1p("gap_days")
    return lookup_join(
        attempts, _compute_prior_performance(facts), [*USER_TOPIC, "date_id"]
    ).select(
        "answer_id",
        USER,
        "answered_at",
        "gap_days",
        "is_correct",
        was_correct.alias("was_correct"),
        log_gap.alias("log_gap"),
        (was_correct * log_gap).alias("log_gap_if_correct"),
        coalesce(col("previous.confidence") - 3.0, lit(0.0)).alias("last_confidence"),
        "learner_form",
        "topic_form",
        "topic_practice",
    )


def fit_recall_model(examples: DataFrame) -> LinearModel:
    """Fit a logistic regression on the output of ``build_recall_features``."""
    return fit_logistic(examples, FEATURES, "is_correct")


def _clip_probability(probability: Column) -> Column:
    return clamp(probability, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)


def predict_recall(examples: DataFrame, model: LinearModel) -> DataFrame:
    """Return each repeat attempt's label and predicted ``p_recall``, strictly between 0 and 1."""
    p_recall = _clip_probability(logistic(model.apply()))
    return examples.select(
        "answer_id", USER, "gap_days", "is_correct", p_recall.alias("p_recall")
    )


def evaluate_recall(predictions: DataFrame, model: LinearModel) -> RecallReport:
    """Compute the model and baseline log loss on the output of ``predict_recall``."""

    def log_loss(probability: Column) -> Column:
        return -avg(
            log(when(col("is_correct"), probability).otherwise(1 - probability))
        )

    baseline = _clip_probability(lit(model.mean_label).cast("double"))
    return RecallReport(
        *predictions.agg(
            count("*"), log_loss(col("p_recall")), log_loss(baseline)
        ).first()
    )
