"""Empirical Bayes logarithmic learning curves that shrink short histories towards the population.

The model is ``score = a + b * ln(1 + weeks) + noise``, with each learner's (a, b) drawn from a shared
normal prior. A learner's least-squares fit is a sufficient statistic for their weekly scores, so
the marginal log-likelihood is a sum over one row per learner. Each Spark pass computes that sum for
many candidate priors at once, and a few Newton steps find the optimum.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, lit, posexplode

from studymart.operators.projection import fit_lines, logarithmic, weeks_until
from studymart.schemas import USER
from studymart.sources.scratch import checkpoint

# A trial is the symmetric square root (aa, ab, bb) of the prior covariance divided by the noise
# variance. Every such triple gives a valid, possibly singular, covariance.
_INITIAL_TRIALS = np.array(
    [
        (aa, corr * (aa * bb) ** 0.5, bb)
        for aa, bb in product((0.1, 0.4, 1, 3, 30), (0.04, 0.15, 0.4, 1.2, 12))
        for corr in (-0.9, -0.3, 0.3, 0.9)
    ]
)
_STEP_LENGTHS = np.array([2, 1, 0.3, 0.03])
_AXIS_PAIRS = ((0, 1), (0, 2), (1, 2))
_DIRECTIONS = np.array(
    [*np.eye(3), *(np.eye(3)[i] + np.eye(3)[j] for i, j in _AXIS_PAIRS)]
)
_STENCIL = np.array([np.zeros(3), *_DIRECTIONS, *-_DIRECTIONS])
_MIN_NOISE_VARIANCE = 1e-9


@dataclass(frozen=True)
class Prior:
    """The fitted distribution of (a, b) across learners, and the weekly noise variance."""

    mean: tuple[float, float]
    covariance: tuple[float, float, float]
    noise_variance: float
    converged: bool
    n_passes: int


@dataclass(frozen=True)
class _LikelihoodProfile:
    """Each trial's deviance per week, at that trial's optimal prior mean and noise variance."""

    deviance: np.ndarray
    mean: np.ndarray
    noise_variance: np.ndarray


@dataclass(frozen=True)
class _SearchPoint:
    """A trial with its likelihood profile, Newton step and predicted decrease in deviance."""

    root: np.ndarray
    deviance: float
    mean: np.ndarray
    noise_variance: float
    step: np.ndarray
    gain: float


def fit_learner_lines(series: DataFrame) -> DataFrame:
    """Fit each learner's (a, b) and its sampling covariance ``u`` per unit of noise variance."""
    learner_fits = fit_lines(series, logarithmic).selectExpr(
        USER,
        "n_weeks",
        "first_week",
        "last_week",
        "sse",
        "intercept AS a",
        "slope AS b",
        "1 / n_weeks + mean_x * mean_x / sxx AS u_aa",
        "-mean_x / sxx AS u_ab",
        "1 / sxx AS u_bb",
    )
    return checkpoint(learner_fits)


def _with_precision(learner_fits: DataFrame) -> DataFrame:
    """Add the precision ``w = inv(u + spread)``, where ``spread`` is the relative prior covariance."""
    return learner_fits.selectExpr(
        "*",
        "(u_aa + spread[0]) * (u_bb + spread[2]) - (u_ab + spread[1]) * (u_ab + spread[1]) AS det",
    ).selectExpr(
        "*",
        "try_divide(u_bb + spread[2], det) AS w_aa",
        "try_divide(-u_ab - spread[1], det) AS w_ab",
        "try_divide(u_aa + spread[0], det) AS w_bb",
    )


def _roots_to_covariance(roots: np.ndarray) -> np.ndarray:
    aa, ab, bb = roots.T
    return np.array([aa * aa + ab * ab, ab * (aa + bb), ab * ab + bb * bb]).T


def _compute_profile(
    learner_fits: DataFrame, trials: np.ndarray
) -> _LikelihoodProfile | None:
    """Compute the profile likelihood of all trials in one pass; return None if there are no learners."""
    covariances = from_json(
        lit(json.dumps(_roots_to_covariance(trials).tolist())), "array<array<double>>"
    )
    terms = [
        "n_weeks",
        "ln(det)",
        "sse + w_aa * a * a + 2 * w_ab * a * b + w_bb * b * b",
        "w_aa * a + w_ab * b",
        "w_ab * a + w_bb * b",
        "w_aa",
        "w_ab",
        "w_bb",
    ]
    exploded = _with_precision(
        learner_fits.select("*", posexplode(covariances).alias("trial", "spread"))
    )
    rows = (
        exploded.groupBy("trial")
        .agg(*(expr(f"sum({term})") for term in terms))
        .collect()
    )
    if not rows:
        return None
    sums = np.array(sorted(rows), dtype=float)
    n, log_det, sum_squares = sums[:, 1:4].T
    weighted_sum = sums[:, 4:6]
    precision = sums[:, [6, 7, 7, 8]].reshape(-1, 2, 2)
    mean = np.einsum("tij,tj->ti", np.linalg.pinv(precision), weighted_sum)
    noise_variance = (
        np.maximum((sum_squares - (mean * weighted_sum).sum(axis=1)) / n, 0)
        + _MIN_NOISE_VARIANCE
    )
    return _LikelihoodProfile(
        np.log(noise_variance) + log_det / n, mean, noise_variance
    )


def _newton_step(deviance: np.ndarray, spacing: float) -> tuple[np.ndarray, float]:
    """Return a Newton descent step and its predicted decrease, given the deviance on ``_STENCIL``."""
    centre = deviance[0]
    forward = deviance[1:7]
    backward = deviance[7:]
    gradient = (forward - backward)[:3] / (2 * spacing)
    second_derivs = (forward + backward - 2 * centre) / spacing**2
    hessian = np.diag(second_derivs[:3])
    for (i, j), pair_deriv in zip(_AXIS_PAIRS, second_derivs[3:]):
        hessian[i, j] = hessian[j, i] = (
            pair_deriv - second_derivs[i] - second_derivs[j]
        ) / 2
    eigvals, eigvecs = np.linalg.eigh(hessian)
    step = -eigvecs @ (
        eigvecs.T @ gradient / np.maximum(np.abs(eigvals), 1e-13 / spacing**2)
    )
    return step, -gradient @ step / 2


def _project_roots_to_psd(roots: np.ndarray) -> np.ndarray:
    """Return the positive semidefinite roots of the same covariances, to avoid spurious minima."""
    eigvals, eigvecs = np.linalg.eigh(roots[:, [0, 1, 1, 2]].reshape(-1, 2, 2))
    return np.einsum("tik,tk,tjk->tij", eigvecs, np.abs(eigvals), eigvecs).reshape(
        -1, 4
    )[:, [0, 1, 3]]


def _evaluate_candidates(
    learner_fits: DataFrame, candidates: np.ndarray
) -> _SearchPoint:
    """Select the best of ``candidates`` and compute its finite-difference Newton step in one pass."""
    candidates = _project_roots_to_psd(candidates)
    spacings = 3e-4 * np.maximum(np.abs(candidates).max(axis=1), 0.1)
    trials = (candidates[:, None] + spacings[:, None, None] * _STENCIL).reshape(-1, 3)
    profile = _compute_profile(learner_fits, trials)
    stencil_deviance = profile.deviance.reshape(len(candidates), -1)
    best = np.nanargmin(stencil_deviance[:, 0])
    trial_index = best * len(_STENCIL)
    return _SearchPoint(
        candidates[best],
        stencil_deviance[best, 0],
        profile.mean[trial_index],
        float(profile.noise_variance[trial_index]),
        *_newton_step(stencil_deviance[best], spacings[best]),
    )


def fit_prior(
    learner_fits: DataFrame, tolerance: float = 1e-9, max_passes: int = 40
) -> Prior:
    """Fit the prior and noise variance to ``fit_learner_lines`` output by maximum marginal likelihood."""
    grid_profile = _compute_profile(learner_fits, _INITIAL_TRIALS)
    if grid_profile is None:
        return Prior((0.0, 0.0), (0.0, 0.0, 0.0), 1.0, converged=False, n_passes=1)
    point = _evaluate_candidates(
        learner_fits, _INITIAL_TRIALS[[np.nanargmin(grid_profile.deviance)]]
    )

    n_passes, damping = 2, 1.0
    while point.gain >= tolerance and n_passes < max_passes:
        max_scale = (2 * np.linalg.norm(point.root) + 1) / np.linalg.norm(point.step)
        step = point.step * min(1, max_scale) * damping
        proposal = _evaluate_candidates(
            learner_fits, point.root + np.outer(_STEP_LENGTHS, step)
        )
        point, damping = (
            (proposal, 1.0)
            if proposal.deviance < point.deviance
            else (point, damping / 100)
        )
        n_passes += 1

    return Prior(
        tuple(point.mean.tolist()),
        tuple((_roots_to_covariance(point.root) * point.noise_variance).tolist()),
        point.noise_variance,
        converged=bool(point.gain < tolerance),
        n_passes=n_passes,
    )


def compute_posterior_curves(
    learner_fits: DataFrame, prior: Prior, exam_date: date
) -> DataFrame:
    """Return each learner's posterior mean score at their first week, last week and ``exam_date``."""
    aa, ab, bb = (entry / prior.noise_variance for entry in prior.covariance)
    residual_a = col("a") - prior.mean[0]
    residual_b = col("b") - prior.mean[1]
    weighted_a = col("w_aa") * residual_a + col("w_ab") * residual_b
    weighted_b = col("w_ab") * residual_a + col("w_bb") * residual_b
    intercept = prior.mean[0] + aa * weighted_a + ab * weighted_b
    slope = prior.mean[1] + ab * weighted_a + bb * weighted_b
    return _with_precision(learner_fits.withColumn("spread", lit([aa, ab, bb]))).select(
        USER,
        "n_weeks",
        intercept.alias("start_score"),
        (intercept + slope * logarithmic(weeks_until("last_week"))).alias(
            "latest_score"
        ),
        (intercept + slope * logarithmic(weeks_until(lit(exam_date)))).alias(
            "exam_score"
        ),
    )
