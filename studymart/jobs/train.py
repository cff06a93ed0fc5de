"""Train and save the models, and evaluate them on held-out later data."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from studymart.functions.dates import timestamp_literal, now
from studymart.models import bayesian, confidence, exam_score, recall
from studymart.models.linear import LinearModel
from studymart.schemas import DOUBLE, LONG, STRING, USER, Table, columns
from studymart.sources import files
from studymart.sources.scratch import checkpoint
from studymart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

CONFIDENCE_CORRECTION = Table(
    "confidence_correction",
    columns(user_id_hash=STRING, confidence=LONG, n_train=LONG, p_correct=DOUBLE),
    layer="models",
    sorted_by=(USER, "confidence"),
)


def _runs_folder(warehouse: Warehouse, model_name: str) -> str:
    return f"{warehouse.location}/models/runs/{model_name}"


def _record_run(warehouse: Warehouse, model_name: str, **artifacts: object) -> None:
    """Log a training run and save it as a timestamped JSON file alongside earlier runs."""
    run_json = json.dumps(
        {key: asdict(artifact) for key, artifact in artifacts.items()}
    )
    logger.info("%s: %s", model_name, run_json)
    timestamp = now().strftime("%Y%m%dT%H%M%S.%f")
    files.write_text(
        warehouse.spark,
        f"{_runs_folder(warehouse, model_name)}/{timestamp}.json",
        run_json,
    )


def load_latest_run(warehouse: Warehouse, model_name: str) -> dict:
    """Load the latest training run's artifacts: its ``model``, ``prior`` or ``report``, as saved."""
    folder = _runs_folder(warehouse, model_name)
    runs = files.list_folder(warehouse.spark, folder)
    if not runs:
        raise ValueError(f"{warehouse.location} holds no model named {model_name}")
    return json.loads(files.read_text(warehouse.spark, f"{folder}/{runs[-1]}"))


def load_model(warehouse: Warehouse, model_name: str) -> LinearModel:
    """Load the most recently trained ``recall`` or ``exam_score`` model."""
    return LinearModel(**load_latest_run(warehouse, model_name)["model"])


def train_confidence_correction(
    answers: DataFrame, cutoff: datetime, warehouse: Warehouse
) -> DataFrame:
    """Fit each learner's correction on answers before ``cutoff`` and return the stored table."""
    is_training = (col("answered_at") < timestamp_literal(cutoff)).alias("is_training")
    counts = confidence.count_by_confidence(answers, is_training)
    training = counts.filter("is_training")
    held_out = counts.filter("NOT is_training")
    warehouse.replace(
        CONFIDENCE_CORRECTION, confidence.fit_confidence_correction(training)
    )
    correction = warehouse.read(CONFIDENCE_CORRECTION)
    report = confidence.evaluate_correction(correction, training, held_out)
    _record_run(warehouse, "confidence_correction", report=report)
    return correction


def train_learning_curves(
    series: DataFrame, exam_date: date, warehouse: Warehouse
) -> DataFrame:
    """Fit the Bayesian learning-curve prior and return each learner's posterior curve."""
    learner_fits = bayesian.fit_learner_lines(series)
    prior = bayesian.fit_prior(learner_fits)
    _record_run(warehouse, "learning_curves", prior=prior)
    if not prior.converged:
        logger.warning(
            "the learning-curve prior did not converge in %d passes", prior.n_passes
        )
    return bayesian.compute_posterior_curves(learner_fits, prior, exam_date)


def train_recall_model(
    answers: DataFrame, cutoff: datetime, warehouse: Warehouse
) -> DataFrame:
    """Train on repeat attempts before ``cutoff`` and return predictions for the remaining ones."""
    examples = checkpoint(recall.build_recall_features(answers))
    is_training = col("answered_at") < timestamp_literal(cutoff)
    model = recall.fit_recall_model(examples.filter(is_training))
    predictions = recall.predict_recall(examples.filter(~is_training), model)
    _record_run(
        warehouse,
        "recall",
        model=model,
        report=recall.evaluate_recall(predictions, model),
    )
    return predictions


def train_exam_score_model(
    examples: DataFrame, cutoff: date, warehouse: Warehouse
) -> DataFrame:
    """Train on ``build_exam_features`` rows before ``cutoff`` and predict scores for the rest."""
    examples = checkpoint(examples)
    is_training = col("exam_date") < cutoff
    model = exam_score.fit_exam_score_model(examples.filter(is_training))
    predictions = exam_score.predict_exam_scores(examples.filter(~is_training), model)
    report = exam_score.evaluate_exam_scores(predictions, model)
    _record_run(warehouse, "exam_score", model=model, report=report)
    return predictions
