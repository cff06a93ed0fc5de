"""Test the fitted models against dense reference implementations and on held-out data."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from studymart.functions.dates import timestamp_literal
from studymart.jobs import train
from studymart.models import bayesian, curves, exam_score, kernels, recall
from studymart.models.forgetting import fit_forgetting_curves
from studymart.operators.projection import (
    project_score,
    fit_score_trend,
    build_weekly_series,
)
from studymart.plans import models
from studymart.plans.snapshot import EXAM_DATE, HELD_OUT_FROM, Snapshot
from studymart.plans.snapshot_sql import ANSWER_FACTS_SQL
from studymart.plans.statistics_sql import REPEATS_SQL
from studymart.schemas import EXAM_RESULTS, USER
from tests.support import (
    assert_same_table,
    at,
    run_duckdb_query,
    collect_by_key,
    collect_records,
)


def collect_series_by_learner(series_df):
    """Return each learner's week offset, score and attempt arrays, plus the exam's week offset."""
    return {
        user: (
            weeks.x.to_numpy(),
            weeks.weekly_expected_score.to_numpy(),
            weeks.n_attempt.to_numpy(),
            (EXAM_DATE - weeks.first_week.iloc[0]).days / 7,
        )
        for user, weeks in series_df.toPandas().sort_values("x").groupby(USER)
    }


def simulate_series(spark, score_fn, n_learners=300, seed=0):
    """Simulate 3 to 14 weekly scores per learner using ``score_fn(traits, week_offset, rng)``."""
    rng = np.random.default_rng(seed)
    traits = rng.normal(size=(n_learners, 2))
    start = date(2026, 3, 2)
    rows = [
        (
            str(user),
            start + timedelta(weeks=int(x)),
            float(score_fn(traits[user], x, rng)),
            40,
        )
        for user in range(n_learners)
        for x in [0, *rng.choice(np.arange(1, 18), rng.integers(2, 14), replace=False)]
    ]
    columns = [USER, "week_start", "weekly_expected_score", "n_attempt"]
    return build_weekly_series(spark.createDataFrame(rows, columns)), traits


def test_splines_match_dense_solution(spark, snapshot_dir):
    actual = (
        models.spline_learning_curves(spark, snapshot_dir)
        .toPandas()
        .sort_values("week_start")
    )
    learners = collect_series_by_learner(
        Snapshot(spark, snapshot_dir).series().where("n_weeks >= 8")
    )
    assert set(actual[USER]) == set(learners) != set()
    for user, (x, y, _, _) in learners.items():
        step = np.diff(x)
        second_diff = np.diff(np.diff(np.eye(len(x)), axis=0) / step[:, None], axis=0)
        off_diagonal = np.diag(step[1:-1], 1)
        gram = np.diag(2 * (step[:-1] + step[1:])) + off_diagonal + off_diagonal.T
        roughness = second_diff.T @ np.linalg.solve(gram / 6, second_diff)
        expected = np.linalg.solve(np.eye(len(x)) + 10 * roughness, y)
        assert actual[actual[USER] == user].smoothed_score.to_numpy() == pytest.approx(
            expected, abs=1e-8
        )


def test_spline_preserves_linear_series(spark):
    series_df, _ = simulate_series(spark, lambda traits, x, rng: 50 + traits[0] * x, 30)
    actual = curves.fit_spline_learning_curves(series_df, min_weeks=3).toPandas()
    assert actual.smoothed_score.to_numpy() == pytest.approx(
        actual.weekly_expected_score.to_numpy()
    )


def predict_dense_gaussian_process(x, y, attempts, exam_x):
    accuracy = (y / 100 @ attempts + 1) / (attempts.sum() + 2)
    points = np.r_[x, exam_x]
    log_weeks = np.log1p(np.maximum(points, 0))
    prior_mean = kernels.LEVEL_PRIOR[0] + kernels.GAIN_PRIOR[0] * log_weeks
    trend_cov = kernels.LEVEL_PRIOR[1] ** 2 + kernels.GAIN_PRIOR[1] ** 2 * np.outer(
        log_weeks, log_weeks
    )
    results = []
    for amplitude, length_scale, noise_factor in kernels.GP_HYPERPARAMETER_GRID:
        joint_cov = trend_cov + amplitude**2 * np.exp(
            -np.abs(points[:, None] - points) / length_scale
        )
        train_cov = joint_cov[:-1, :-1] + np.diag(
            noise_factor * 100**2 * accuracy * (1 - accuracy) / attempts
        )
        cross_cov = joint_cov[-1, :-1]
        residuals = y - prior_mean[:-1]
        results.append(
            (
                prior_mean[-1] + cross_cov @ np.linalg.solve(train_cov, residuals),
                joint_cov[-1, -1] - cross_cov @ np.linalg.solve(train_cov, cross_cov),
                -(
                    np.linalg.slogdet(train_cov)[1]
                    + residuals @ np.linalg.solve(train_cov, residuals)
                )
                / 2,
            )
        )
    means, variances, log_evidence = np.array(results).T
    weights = np.exp(log_evidence - log_evidence.max())
    mean = np.average(means, weights=weights)
    variance = np.average(variances + (means - mean) ** 2, weights=weights)
    return np.clip(mean, 0, 100), variance**0.5


def test_gaussian_process_matches_dense_solution(spark, snapshot_dir):
    actual = collect_by_key(
        models.gaussian_process_projection(spark, snapshot_dir), USER
    )
    learners = collect_series_by_learner(Snapshot(spark, snapshot_dir).series())
    assert set(actual) == set(learners)
    for user, row in actual.items():
        expected = predict_dense_gaussian_process(*learners[user])
        assert (row["predicted_score"], row["prediction_sd"]) == pytest.approx(expected)


def test_gaussian_process_interval_covers_true_score(spark):
    def compute_true_score(traits, x):
        return np.clip(50 + 10 * traits[0] + (5 + 3 * traits[1]) * np.log1p(x), 2, 98)

    series_df, traits = simulate_series(
        spark, lambda t, x, rng: rng.binomial(40, compute_true_score(t, x) / 100) / 0.4
    )
    true_scores = compute_true_score(traits.T, (EXAM_DATE - date(2026, 3, 2)).days / 7)
    predictions = curves.project_with_gaussian_process(series_df, EXAM_DATE).toPandas()
    true_scores = true_scores[predictions[USER].astype(int)]
    assert (
        np.mean(
            (predictions.lower_95 <= true_scores)
            & (true_scores <= predictions.upper_95)
        )
        > 0.93
    )
    assert np.sqrt(np.mean((predictions.predicted_score - true_scores) ** 2)) < 5


def test_gaussian_process_beats_linear_trend_on_exam_results(spark, sample_dir):
    snapshot = Snapshot(spark, sample_dir)
    exam_date = date(2026, 6, 26)
    series_df = build_weekly_series(
        snapshot.weekly().where(col("week_start") <= exam_date - timedelta(7))
    )
    results_df = snapshot.read(EXAM_RESULTS).where(col("exam_date") == exam_date)

    def rmse(predictions_df):
        error = least(greatest("predicted_score", lit(0)), lit(100)) - col("score")
        return (
            predictions_df.join(results_df, USER)
            .agg(sqrt(avg(error * error)))
            .first()[0]
        )

    linear_df = project_score(fit_score_trend(series_df), exam_date)
    assert rmse(
        curves.project_with_gaussian_process(series_df, exam_date)
    ) < 0.8 * rmse(linear_df)


def predict_reference_ridge_logistic(gaps, outcomes):
    design = np.c_[np.ones(len(gaps)), np.log1p(gaps)]
    coefs = np.zeros(2)
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + np.eye(2)
        coefs += np.linalg.solve(hessian, design.T @ (outcomes - probs) - coefs) / 2
    return 1 / (1 + np.exp(-coefs[0] - coefs[1] * np.log1p([1, 7, 30])))


def test_forgetting_curves_match_fit_on_unaggregated_repeats(spark, snapshot_dir):
    actual = {
        row[0]: row[1:]
        for row in models.forgetting_curves(spark, snapshot_dir).collect()
    }
    expected = {
        user: (
            len(rows),
            *predict_reference_ridge_logistic(
                rows.gap_days, rows.is_correct.to_numpy()
            ),
        )
        for user, rows in run_duckdb_query(snapshot_dir, REPEATS_SQL)
        .to_pandas()
        .groupby(USER)
        if len(rows) >= 10
    }
    assert actual == {
        user: pytest.approx(row, abs=1e-9) for user, row in expected.items()
    }


@pytest.mark.parametrize("outcome", ["true", "gap_days < 3", "id % 10 > gap_days / 4"])
def test_binning_preserves_fit_for_high_volume_learner(spark, outcome):
    repeats_df = spark.range(200_000).selectExpr(
        "'shared' AS user_id_hash", "id / 5000 AS gap_days", f"{outcome} AS is_correct"
    )
    rows = repeats_df.toPandas()
    expected = predict_reference_ridge_logistic(
        rows.gap_days, rows.is_correct.to_numpy()
    )
    assert fit_forgetting_curves(repeats_df).first()[2:] == pytest.approx(
        expected, abs=1e-9
    )


def fit_mixed_model_em(learners, n_iterations=4000):
    """Return each learner's posterior (intercept, slope) using EM as a slower reference solver."""
    designs = [np.c_[np.ones(len(x)), np.log1p(x)] for x, *_ in learners]
    gram = np.array([z.T @ z for z in designs])
    moment = np.array([z.T @ learner[1] for z, learner in zip(designs, learners)])
    scores = np.concatenate([learner[1] for learner in learners])
    mean = np.array([50.0, 0.0])
    covariance = np.eye(2) * 100
    noise_var = 100.0
    for _ in range(n_iterations):
        gain = covariance @ np.linalg.inv(gram @ covariance + noise_var * np.eye(2))
        coefs = mean + np.einsum("uij,uj->ui", gain, moment - gram @ mean)
        second_moment = noise_var * gain + np.einsum("ui,uj->uij", coefs, coefs)
        noise_var = (
            scores @ scores - 2 * (coefs * moment).sum() + (gram * second_moment).sum()
        ) / len(scores)
        mean = coefs.mean(axis=0)
        covariance = second_moment.mean(axis=0) - np.outer(mean, mean)
    return coefs


def assert_matches_em(series_df, warehouse):
    actual = collect_by_key(
        train.train_learning_curves(series_df, EXAM_DATE, warehouse), USER
    )
    assert train.load_latest_run(warehouse, "learning_curves")["prior"]["converged"]
    learners = collect_series_by_learner(series_df)
    assert set(actual) == set(learners)
    coefs = fit_mixed_model_em([*learners.values()])
    for (user, (x, _, _, exam_x)), (a, b) in zip(learners.items(), coefs):
        expected = [
            a,
            a + b * np.log1p(x[-1]),
            a + b * np.log1p(exam_x) if exam_x >= 0 else None,
        ]
        assert [*actual[user].values()][2:] == pytest.approx(expected, abs=0.1)


def test_bayesian_curves_converge_to_maximum_likelihood(spark, snapshot_dir, warehouse):
    assert_matches_em(Snapshot(spark, snapshot_dir).series(), warehouse)


@pytest.mark.parametrize(
    "spread", [(0, 0, 0), (10, 0, 0), (0, 0, 4), (12, -4, 0), (12, 3, 3), (90, -20, 30)]
)
def test_bayesian_curves_with_singular_and_wide_priors(spark, warehouse, spread):
    def simulate_score(traits, x, rng):
        slope = 5 + spread[1] * traits[0] + spread[2] * traits[1]
        return 50 + spread[0] * traits[0] + slope * np.log1p(x) + rng.normal(0, 8)

    assert_matches_em(simulate_series(spark, simulate_score, 40)[0], warehouse)


@pytest.mark.parametrize("spread", [0, 10])
def test_bayesian_curves_recover_noiseless_series(spark, spread):
    series_df, traits = simulate_series(
        spark, lambda traits, x, rng: 50 + spread * traits[0], 10
    )
    learner_fits = bayesian.fit_learner_lines(series_df)
    actual = bayesian.compute_posterior_curves(
        learner_fits, bayesian.fit_prior(learner_fits), EXAM_DATE
    ).toPandas()
    expected = 50 + spread * traits[actual[USER].astype(int), 0]
    assert actual.exam_score.to_numpy() == pytest.approx(expected, abs=0.01)


def test_confidence_correction_is_monotonic_and_beats_baseline(
    spark, sample_dir, warehouse
):
    answers_df = Snapshot(spark, sample_dir).answers(through="confidence")
    correction_df = train.train_confidence_correction(
        answers_df, HELD_OUT_FROM, warehouse
    )
    fitted = correction_df.toPandas()
    probs = fitted.pivot(
        index=USER, columns="confidence", values="p_correct"
    ).to_numpy()
    assert probs.shape[1] == 5 and ((0 < probs) & (probs < 1)).all()
    assert (np.diff(probs) >= 0).all()

    facts = (
        run_duckdb_query(sample_dir, ANSWER_FACTS_SQL)
        .to_pandas()
        .dropna(subset="confidence")
    )
    training = facts[facts.answered_at < HELD_OUT_FROM]
    held_out = facts[facts.answered_at >= HELD_OUT_FROM].merge(fitted)
    model_brier = np.mean((held_out.p_correct - held_out.is_correct) ** 2)
    baseline_brier = np.mean((training.is_correct.mean() - held_out.is_correct) ** 2)
    assert fitted.n_train.sum() == len(training)
    assert model_brier < 0.9 * baseline_brier
    report = train.load_latest_run(warehouse, "confidence_correction")["report"]
    assert [*report.values()] == pytest.approx(
        [len(held_out), model_brier, baseline_brier]
    )

    training_df = answers_df.where(
        col("answered_at") < timestamp_literal(HELD_OUT_FROM)
    )
    assert_same_table(
        train.train_confidence_correction(training_df, HELD_OUT_FROM, warehouse),
        models.fit_confidence_correction(spark, sample_dir),
    )


def test_recall_model_beats_baseline_on_held_out_repeats(spark, sample_dir):
    predictions = (
        models.recall_model(spark, sample_dir).toPandas().sort_values("answer_id")
    )
    repeats = (
        run_duckdb_query(sample_dir, REPEATS_SQL).to_pandas().sort_values("answer_id")
    )
    held_out = repeats[repeats.answered_at >= HELD_OUT_FROM]
    assert list(predictions.answer_id) == list(held_out.answer_id)
    assert predictions.gap_days.to_numpy() == pytest.approx(
        held_out.gap_days.to_numpy()
    )

    def log_loss(prob):
        return -np.mean(np.log(np.where(held_out.is_correct, prob, 1 - prob)))

    base_rate = repeats[repeats.answered_at < HELD_OUT_FROM].is_correct.mean()
    assert log_loss(predictions.p_recall) < 0.95 * log_loss(base_rate)


def test_recall_features_do_not_leak_current_or_future_answers(spark, awkward_dir):
    answers_df = Snapshot(spark, awkward_dir).answers(through="confidence")
    sort_key = struct("answered_at", "answer_id")
    features_df = recall.build_recall_features(answers_df)
    cutoff = features_df.where(
        col("answered_at") >= timestamp_literal(at("06-10 00:00"))
    )
    cutoff = cutoff.agg(F.min(sort_key)).scalar()
    perturbed_df = answers_df.withColumns(
        {
            "is_correct": col("is_correct") != (sort_key >= cutoff),
            "confidence": when(sort_key < cutoff, col("confidence")),
        }
    )
    feature_sets = (features_df, recall.build_recall_features(perturbed_df))
    assert_same_table(
        *(df.where(sort_key <= cutoff).drop("is_correct") for df in feature_sets)
    )


@pytest.mark.parametrize(
    ("cutoff", "outcome"), [("1960-01-01 00:00", "is_correct"), ("06-01 00:00", "true")]
)
def test_recall_model_handles_empty_or_single_class_training_set(
    spark, awkward_dir, warehouse, cutoff, outcome
):
    answers_df = Snapshot(spark, awkward_dir).answers(through="confidence")
    answers_df = answers_df.withColumn("is_correct", expr(outcome))
    predictions = collect_records(
        train.train_recall_model(answers_df, at(cutoff), warehouse)
    )
    assert predictions and all(0 < row["p_recall"] < 1 for row in predictions)


def exam_examples(snapshot, answers_df=None):
    answers_df = answers_df or snapshot.answers()
    return exam_score.build_exam_features(
        snapshot.read(EXAM_RESULTS), answers_df, snapshot.drills(), snapshot.topics()
    )


def test_exam_score_model_beats_baseline_on_held_out_exams(spark, sample_dir):
    predictions = models.exam_score_model(spark, sample_dir).toPandas()
    results = run_duckdb_query(sample_dir, "FROM exam_results").to_pandas()
    is_held_out = results.exam_date >= HELD_OUT_FROM.date()
    assert sorted(predictions.result_id) == sorted(results[is_held_out].result_id)
    assert predictions.predicted_score.between(0, 100).all()

    def rmse(predicted):
        return ((predicted - predictions.score) ** 2).mean() ** 0.5

    assert rmse(predictions.predicted_score) < 0.85 * rmse(
        results[~is_held_out].score.mean()
    )


def test_exam_features_exclude_answers_on_or_after_exam_date(spark, awkward_dir):
    snapshot = Snapshot(spark, awkward_dir)
    exam_date = date(2026, 5, 25)
    feature_sets = (
        exam_examples(snapshot),
        exam_examples(snapshot, snapshot.answers().where(col("date_id") < exam_date)),
    )
    assert_same_table(*(df.where(col("exam_date") == exam_date) for df in feature_sets))


def test_saved_exam_model_is_independent_of_held_out_scores(
    spark, awkward_dir, warehouse
):
    examples_df = exam_examples(Snapshot(spark, awkward_dir))
    cutoff = HELD_OUT_FROM.date()
    predictions_df = train.train_exam_score_model(examples_df, cutoff, warehouse)
    is_held_out = col("exam_date") >= cutoff
    masked_df = examples_df.withColumn("score", when(~is_held_out, col("score")))
    train.train_exam_score_model(masked_df, cutoff, warehouse)
    model = train.load_model(warehouse, "exam_score")
    assert_same_table(
        exam_score.predict_exam_scores(examples_df.where(is_held_out), model),
        predictions_df,
    )


@pytest.mark.parametrize(
    ("scores", "wanted"), [([], None), ([70], 70.0), ([60, 80], 70.0)]
)
def test_exam_score_model_handles_empty_or_tiny_training_set(
    spark, warehouse, scores, wanted
):
    rows = [(n, "ann", date(2026, 5, 1), score) for n, score in enumerate(scores)]
    results_df = spark.createDataFrame(
        [*rows, (9, "bo", EXAM_DATE, None)], EXAM_RESULTS.schema
    )
    examples_df = results_df.withColumns(
        {name: lit(v) for name, v in exam_score.FEATURES.items()}
    )
    (prediction,) = train.train_exam_score_model(
        examples_df, date(2026, 6, 1), warehouse
    ).collect()
    assert prediction.predicted_score == pytest.approx(wanted)
