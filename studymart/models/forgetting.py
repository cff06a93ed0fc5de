"""Per-learner forgetting curves."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    flatten,
    floor,
    log1p,
    stddev_pop,
)

from studymart.functions.numeric import logistic
from studymart.models import kernels
from studymart.schemas import USER

# Bins per unit of ln(1 + gap). Gaps of up to a year span about 6,000 bins.
_BINS_PER_UNIT = 1024


def fit_forgetting_curves(
    repeats: DataFrame, min_repeats: int = 10, gaps: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate each learner's recall probability after ``gaps`` days, as ``recall_7d`` etc.

    The curve is a logistic regression on ln(1 + gap), with a ridge penalty that keeps the
    coefficients finite even when every repeat was correct.

    Repeats are pre-aggregated into narrow bins, so no task has to collect a learner's raw rows.
    Each bin enters the likelihood as two points that match its count, mean and variance. This is
    exact for bins of one or two repeats and accurate to about 1e-10 otherwise.
    """
    x = log1p("gap_days")
    bins = repeats.groupBy(USER, floor(x * _BINS_PER_UNIT), "is_correct").agg(
        count("*").alias("n"), avg(x).alias("mean"), stddev_pop(x).alias("sd")
    )
    points = expr("""transform(
            if(sd = 0, array(mean), array(mean - sd, mean + sd)),
            x -> struct(x, n / if(sd = 0, 1, 2), n / if(sd = 0, 1, 2) * int(is_correct))
        )""")
    learners = bins.groupBy(USER).agg(
        F.sum("n").alias("n_repeats"), flatten(collect_list(points)).alias("points")
    )
    intercept = col("fit")[0]
    slope = col("fit")[1]
    return (
        learners.filter(col("n_repeats") >= min_repeats)
        .withColumn("fit", kernels.ridge_logistic("points"))
        .select(
            USER,
            "n_repeats",
            *(
                logistic(intercept + slope * math.log1p(gap)).alias(f"recall_{gap}d")
                for gap in gaps
            ),
        )
    )
