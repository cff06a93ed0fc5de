"""Exam score projections from least-squares regression on each learner's weekly scores.

There is one row per learner and week, so window sizes are bounded by the number of calendar weeks.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    log1p,
    min_by,
    sqrt,
    try_divide,
    when,
)

from studymart import rules
from studymart.functions.distributions import t_cdf, t_critical, t_two_sided
from studymart.functions.numeric import TOLERANCE, snap_to_zero
from studymart.operators.skew import as_of_join
from studymart.schemas import USER

# A residual sum of squares below this fraction of the total is rounding error in a perfect fit.
_PERFECT_FIT_TOLERANCE = 1e-13

Curve = Callable[[Column], Column]


def linear(weeks: Column) -> Column:
    """Return ``weeks`` unchanged, to model a constant rate of progress."""
    return weeks


def logarithmic(weeks: Column) -> Column:
    """Return ln(1 + weeks), to model diminishing returns. Null for negative ``weeks``."""
    return when(weeks >= 0, log1p(weeks))


CURVES: dict[str, Curve] = {"linear": linear, "log": logarithmic}


def weeks_until(day: Column | str) -> Column:
    """Return the signed, fractional number of weeks from ``first_week`` to ``day``."""
    return datediff(day, "first_week") / 7


def build_weekly_series(
    weekly: DataFrame, min_n: int = rules.MIN_ATTEMPTS, min_weeks: int = rules.MIN_WEEKS
) -> DataFrame:
    """Select scored weeks with at least ``min_n`` attempts as the regression input.

    Learners with fewer than ``min_weeks`` qualifying weeks are dropped. ``x`` is the number of
    calendar weeks since the learner's first qualifying week, so gaps are preserved.
    """
    learner_window = Window.partitionBy(USER)
    return (
        weekly.filter(
            (col("n_attempt") >= min_n) & col("weekly_expected_score").isNotNull()
        )
        .withColumns(
            {
                "n_weeks": count("*").over(learner_window),
                "first_week": F.min("week_start").over(learner_window),
                "first_score": min_by("weekly_expected_score", "week_start").over(
                    learner_window
                ),
            }
        )
        .filter(col("n_weeks") >= min_weeks)
        .withColumn("x", weeks_until("week_start"))
    )


def _regression_sums(x: Column) -> dict[str, Column]:
    """Build the regression aggregates, subtracting the first score so a flat series sums to 0."""
    y = col("weekly_expected_score") - col("first_score")
    terms = {"sum_x": x, "sum_y": y, "sum_xx": x * x, "sum_xy": x * y, "sum_yy": y * y}
    return {
        "n_weeks": count("*"),
        **{name: F.sum(term) for name, term in terms.items()},
    }


def _solve_linear_regressions(sums: DataFrame) -> DataFrame:
    centred = sums.withColumns(
        {
            "mean_x": expr("sum_x / n_weeks"),
            "sxx": expr("sum_xx - sum_x * sum_x / n_weeks"),
            "sxy": expr("sum_xy - sum_x * sum_y / n_weeks"),
            "syy": expr("sum_yy - sum_y * sum_y / n_weeks"),
        }
    ).withColumn("slope", try_divide("sxy", "sxx"))
    sse = expr("syy - slope * sxy")
    return centred.withColumns(
        {
            "intercept": expr("first_score + sum_y / n_weeks - slope * mean_x"),
            "sse": when(sse > col("syy") * _PERFECT_FIT_TOLERANCE, sse).otherwise(0.0),
        }
    ).drop("sum_x", "sum_y", "sum_xx", "sum_xy", "sum_yy", "sxy", "first_score")


def fit_lines(series: DataFrame, curve: Curve = linear) -> DataFrame:
    """Regress each learner's scores on ``curve(x)``, keeping the sums for standard errors."""
    sums = _regression_sums(curve(col("x")))
    return _solve_linear_regressions(
        series.groupBy(USER, "first_week", "first_score").agg(
            F.max("week_start").alias("last_week"),
            *(s.alias(name) for name, s in sums.items()),
        )
    )


def _degrees_of_freedom() -> Column:
    return col("n_weeks") - 2


def fit_score_trend(series: DataFrame, curve: Curve = linear) -> DataFrame:
    """Run ``fit_lines`` and add R squared and the slope's standard error and two-sided p-value.

    R squared and the p-value are null for a flat series. A perfect fit with a nonzero slope has a
    p-value of 0.
    """
    slope_se = sqrt(try_divide("sse", _degrees_of_freedom() * col("sxx")))
    p_value = t_two_sided(try_divide("slope", slope_se), _degrees_of_freedom())
    return fit_lines(series, curve).withColumns(
        {
            "slope_se": slope_se,
            "r_squared": 1 - try_divide("sse", "syy"),
            "p_value": when(col("sse") > 0, p_value).when(col("syy") > 0, 0.0),
        }
    )


def _predict(fits: DataFrame, x: Column) -> DataFrame:
    leverage = 1 / col("n_weeks") + try_divide(F.pow(x - col("mean_x"), 2), "sxx")
    return fits.withColumns(
        {
            "predicted_score": col("intercept") + col("slope") * x,
            "prediction_se": sqrt(
                try_divide("sse", _degrees_of_freedom()) * (1 + leverage)
            ),
        }
    )


def _prediction_interval(level: float) -> tuple[Column, Column]:
    margin = t_critical(level, _degrees_of_freedom()) * col("prediction_se")
    return col("predicted_score") - margin, col("predicted_score") + margin


def project_score(
    trend: DataFrame,
    exam_date: date,
    curve: Curve = linear,
    level: float = 0.95,
    pass_mark: float = rules.PASS_MARK,
) -> DataFrame:
    """Extrapolate the output of ``fit_score_trend`` to the exam date, without clamping.

    ``curve`` must match the one used for fitting. The prediction interval columns are named after
    ``level``, e.g. ``lower_95``. A learner is ``at_risk`` if the lower bound is below the pass mark.
    """
    lower, upper = _prediction_interval(level)
    bounds = {f"lower_{level * 100:.0f}": lower, f"upper_{level * 100:.0f}": upper}
    metrics = [
        "slope",
        "intercept",
        "slope_se",
        "r_squared",
        "p_value",
        "predicted_score",
        *bounds,
    ]
    return (
        _predict(trend, curve(weeks_until(lit(exam_date))))
        .withColumns({**bounds, "at_risk": F.round(lower, 6) < pass_mark})
        .select(USER, "n_weeks", "first_week", "last_week", *metrics, "at_risk")
        .withColumns(snap_to_zero(*metrics))
    )


def with_exam_dates(
    learners: DataFrame, dim_user: DataFrame, default: date
) -> DataFrame:
    """Add each learner's registered ``exam_date``, falling back to ``default``."""
    exam_dates = dim_user.select(USER, col("target_exam_date").alias("exam_date"))
    joined = learners.join(exam_dates, USER, "left")
    return joined.withColumn("exam_date", coalesce("exam_date", lit(default)))


def pass_probability(
    fits: DataFrame,
    dim_user: DataFrame,
    exam_date: date,
    pass_mark: float = rules.PASS_MARK,
) -> DataFrame:
    """Estimate each learner's pass probability on their exam date, defaulting to ``exam_date``."""
    score = col("predicted_score")
    se = col("prediction_se")
    pass_indicator = (F.round(score, 6) >= pass_mark).cast("double")
    p_pass = t_cdf(try_divide(score - pass_mark, se), _degrees_of_freedom())
    metrics = ["predicted_score", "prediction_se", "pass_probability"]
    return (
        _predict(with_exam_dates(fits, dim_user, exam_date), weeks_until("exam_date"))
        .withColumn(
            "pass_probability", when(se < TOLERANCE, pass_indicator).otherwise(p_pass)
        )
        .select(USER, "exam_date", *metrics)
        .withColumns(snap_to_zero(*metrics))
    )


def projection_backtest(
    series: DataFrame,
    exam_results: DataFrame,
    level: float = 0.95,
    max_rmse: float = rules.PROJECTION_ERROR_GOAL,
) -> DataFrame:
    """Backtest projections against actual scores for each curve and exam date.

    Running sums give each learner's fit at the end of every week. An as-of join matches each exam
    result to the latest fit, so only weeks completed by the exam date are used.
    """
    model = explode(array(*map(lit, CURVES)))

    def apply_curve(weeks: Column) -> Column:
        return coalesce(*(when(col("model") == m, c(weeks)) for m, c in CURVES.items()))

    running_window = Window.partitionBy(USER, "model").orderBy("week_start")
    sums = _regression_sums(apply_curve(col("x")))
    fits = _solve_linear_regressions(
        series.withColumn("model", model)
        .withColumns(
            {name: aggregate.over(running_window) for name, aggregate in sums.items()}
        )
        .filter(col("n_weeks") >= rules.MIN_WEEKS)
        .withColumn("week_end", date_add("week_start", 7))
        .select(USER, "model", "week_end", "first_week", "first_score", *sums)
    )
    results = (
        exam_results.filter(col("score").isNotNull())
        .groupBy(USER, "exam_date", "score")
        .agg(count("*").alias("n"))
        .withColumn("model", model)
    )
    matched = as_of_join(results, fits, [USER, "model"], "exam_date", "week_end")
    projected = _predict(
        matched.dropna(subset="slope"), apply_curve(weeks_until("exam_date"))
    )

    n = col("n")
    error = col("predicted_score") - col("score")
    in_interval = col("score").between(
        *(F.round(bound, 6) for bound in _prediction_interval(level))
    )
    return (
        projected.groupBy("model", "exam_date")
        .agg(
            F.sum(n).alias("n_results"),
            (F.sum(n * error) / F.sum(n)).alias("bias"),
            sqrt(F.sum(n * error * error) / F.sum(n)).alias("rmse"),
            F.sum(when(in_interval, n).otherwise(0)).alias("n_covered"),
        )
        .withColumn("meets_goal", col("rmse") <= max_rmse + TOLERANCE)
    )
