"""Arrow UDFs for three numerical solvers that have no Spark built-in.

Spark does the grouping and passes in one short, bounded list per learner. Each solver is vectorised
over a batch of learners and runs in time linear in the list length.
"""

import sys
from collections.abc import Callable, Iterator
from functools import wraps
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gaussian process priors, in score points: (mean, sd) of the initial level and of the gain per
# ln(1 + weeks). Forecasts are averaged over the hyperparameter grid of (deviation sd, length
# scale in weeks, multiplier on the sampling variance of a weekly score).
LEVEL_PRIOR = (55.0, 20.0)
GAIN_PRIOR = (0.0, 6.0)
GP_HYPERPARAMETER_GRID = tuple(product((1.5, 5.0, 12.0), (2.0, 8.0), (0.6, 1.0, 1.6)))


def _solver_udf(solve: Callable[..., pa.Array]) -> Callable[..., Column]:
    """Wrap ``solve`` as a column function. The UDF is created per call, so it never outlives a session."""

    @wraps(solve)
    def wrapper(*cols: Column | str) -> Column:
        return arrow_udf(solve, "array<double>")(*cols)

    return wrapper


def _flatten_struct_fields(lists: pa.Array) -> list[np.ndarray]:
    """Flatten a list-of-structs array into one float array per struct field."""
    return [field.to_numpy().astype(float) for field in lists.flatten().flatten()]


def _group_by_length(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and element indices (one column per row) for each distinct list length."""
    lengths = lists.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, starts[rows] + np.arange(length)[:, None]


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype("int32"), values.ravel()
    )


@_solver_udf
def smoothing_spline(series: pa.Array, penalty: pa.Array) -> pa.Array:
    """Return the cubic smoothing spline at each x, for lists of three or more (x, y) in increasing x.

    Uses Reinsch's method (1967). The second derivatives solve a pentadiagonal system, and the
    residuals are the penalty times their second differences.
    """
    x, y = _flatten_struct_fields(series)
    fitted = np.empty_like(y)
    for rows, indices in _group_by_length(series):
        weight = penalty.to_numpy()[rows]
        dx = np.diff(x[indices], axis=0)
        left, right = 1 / dx[:-1], 1 / dx[1:]
        middle = -left - right
        curvature = _solve_pentadiagonal(
            main=(dx[:-1] + dx[1:]) / 3 + weight * (left**2 + middle**2 + right**2),
            near=dx[1:-1] / 6 + weight * right[:-1] * (middle[:-1] + middle[1:]),
            far=weight * right[:-2] * left[2:],
            target=np.diff(np.diff(y[indices], axis=0) / dx, axis=0),
        )
        third_deriv = np.diff(curvature, axis=0, prepend=0, append=0) / dx
        fitted[indices] = y[indices] - weight * np.diff(
            third_deriv, axis=0, prepend=0, append=0
        )
    return _to_list_array(fitted, series.value_lengths().to_numpy())


def _solve_pentadiagonal(
    main: np.ndarray, near: np.ndarray, far: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system per column, given its main diagonal and two superdiagonals."""
    size = len(main)
    main, near, far, solution = (
        np.pad(band, [(0, 2), (0, 0)]) for band in (main, near, far, target)
    )
    for i in range(size):
        main[i + 1] -= near[i] ** 2 / main[i]
        near[i + 1] -= near[i] * far[i] / main[i]
        main[i + 2] -= far[i] ** 2 / main[i]
        solution[i + 1] -= near[i] * solution[i] / main[i]
        solution[i + 2] -= far[i] * solution[i] / main[i]
    for i in reversed(range(size)):
        solution[i] = (
            solution[i] - near[i] * solution[i + 1] - far[i] * solution[i + 2]
        ) / main[i]
    return solution[:size]


@_solver_udf
def process_forecast(series: pa.Array) -> pa.Array:
    """Return [mean, sd] at the one x whose y is NaN, for lists of (x, y, noise variance) sorted by x.

    The process is level + gain * ln(1 + x) + a deviation with exponential covariance. It is
    Markov, so a Kalman filter gives the exact posterior without the n-by-n covariance matrix
    (Hartikainen and Särkkä, 2010). A fourth state stores the value at the target x. Forecasts
    are averaged over ``GP_HYPERPARAMETER_GRID``, weighted by marginal likelihood.
    """
    x, y, noise = _flatten_struct_fields(series)
    amplitude, length_scale, noise_factor = np.array(GP_HYPERPARAMETER_GRID).T[
        :, :, None
    ]
    forecast = np.empty((len(series), 2))
    for rows, indices in _group_by_length(series):
        # The axes are state (level, gain, deviation, target value), hyperparameter set and learner.
        shape = (len(GP_HYPERPARAMETER_GRID), len(rows))
        mean, cov, log_likelihood = (
            np.zeros((4, *shape)),
            np.zeros((4, 4, *shape)),
            np.zeros(shape),
        )
        mean[0], mean[1] = LEVEL_PRIOR[0], GAIN_PRIOR[0]
        cov[0, 0], cov[1, 1], cov[2, 2] = (
            LEVEL_PRIOR[1] ** 2,
            GAIN_PRIOR[1] ** 2,
            amplitude**2,
        )
        for idx, elapsed in zip(
            indices, np.diff(x[indices], axis=0, prepend=x[indices[:1]])
        ):
            # Predict step: the deviation decays with elapsed time.
            decay = np.exp(-elapsed / length_scale)
            mean[2] *= decay
            cov[2] *= decay
            cov[:, 2] *= decay
            cov[2, 2] += amplitude**2 * (1 - decay**2)

            # Evaluate the process at this x, and store it in the fourth state if this is the target.
            log_x, is_target = np.log1p(np.maximum(x[idx], 0)), np.isnan(y[idx])
            predicted, cross_cov = (
                moment[0] + log_x * moment[1] + moment[2] for moment in (mean, cov)
            )
            variance = cross_cov[0] + log_x * cross_cov[1] + cross_cov[2]
            mean[3] = np.where(is_target, predicted, mean[3])
            cov[3] = cov[:, 3] = np.where(
                is_target, np.array([*cross_cov[:3], variance]), cov[3]
            )

            # Update step: an observed week corrects all four states.
            innovation_var = variance + noise_factor * noise[idx]
            innovation = np.where(is_target, 0, y[idx] - predicted)
            mean += cross_cov * (innovation / innovation_var)
            cov -= cross_cov[:, None] * (cross_cov * (~is_target / innovation_var))
            log_likelihood -= (
                ~is_target
                * (np.log(innovation_var) + innovation**2 / innovation_var)
                / 2
            )
        weights = np.exp(log_likelihood - log_likelihood.max(axis=0))
        mixture_mean = np.average(mean[3], axis=0, weights=weights)
        mixture_var = np.average(
            cov[3, 3] + (mean[3] - mixture_mean) ** 2, axis=0, weights=weights
        )
        forecast[rows] = np.c_[mixture_mean, np.sqrt(mixture_var)]
    return _to_list_array(forecast, np.full(len(series), 2))


@_solver_udf
def ridge_logistic(cells: pa.Array) -> pa.Array:
    """Fit logistic coefficients [a, b] to lists of (x, trials, successes), with penalty (a² + b²) / 2.

    Uses Newton's method with backtracking: each learner's step is halved until it lowers their loss.
    """
    x, trials, successes = _flatten_struct_fields(cells)
    learner_idx = np.repeat(np.arange(len(cells)), cells.value_lengths().to_numpy())

    def sum_by_learner(values: np.ndarray) -> np.ndarray:
        return np.bincount(learner_idx, values, len(cells))

    def loss(coefs: np.ndarray) -> np.ndarray:
        logits = coefs[0][learner_idx] + coefs[1][learner_idx] * x
        return (
            sum_by_learner(trials * np.logaddexp(0, logits) - successes * logits)
            + (coefs**2).sum(0) / 2
        )

    coefs = np.zeros((2, len(cells)))
    for _ in range(100):
        prob = (
            1 + np.tanh((coefs[0][learner_idx] + coefs[1][learner_idx] * x) / 2)
        ) / 2
        residual = successes - trials * prob
        weight = trials * prob * (1 - prob)
        grad_a = sum_by_learner(residual) - coefs[0]
        grad_b = sum_by_learner(residual * x) - coefs[1]
        aa = sum_by_learner(weight) + 1
        bb = sum_by_learner(weight * x**2) + 1
        ab = sum_by_learner(weight * x)
        step = np.array([bb * grad_a - ab * grad_b, aa * grad_b - ab * grad_a]) / (
            aa * bb - ab**2
        )
        max_loss = loss(coefs) * (1 + 1e-10)
        while (loss_increased := loss(coefs + step) > max_loss).any():
            step[:, loss_increased] /= 2
        coefs += step
        if (np.abs(step) < 1e-9).all():
            return _to_list_array(coefs.T, np.full(len(cells), 2))
    raise ArithmeticError("the logistic fit did not converge")
