"""Ingestion and data quality monitoring."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from studymart import rules
from studymart.functions.dates import (
    SECOND_MICROS,
    micros_between,
    utc_date,
    week_start,
)
from studymart.functions.numeric import any_of, null_to_false
from studymart.operators.facts import is_within_lookback
from studymart.operators.quantiles import exact_percentile
from studymart.operators.skew import lookup_join, with_previous
from studymart.schemas import ANSWERS, TOPIC, USER, USER_TOPIC, EventKind, Table

# Daily and monthly targets for the fraction of requests accepted at ingestion.
SUCCESS_TARGETS = {"day": 0.99, "month": 0.995}

# Critical value coefficient for the two-sample Kolmogorov-Smirnov test at about the 1% level.
KS_FACTOR = 1.63


def ingest_success_rate(
    requests: DataFrame, targets: Mapping[str, float] = SUCCESS_TARGETS
) -> DataFrame:
    """Compute the acceptance rate and top rejection reason of checked requests by day and month."""
    daily_counts = requests.groupBy(
        utc_date("received_at").alias("day"), "reason"
    ).count()
    period_starts = {"day": col("day"), "month": trunc("day", "month")}
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_starts[grain].alias("period_start"),
            lit(target).alias("target"),
        )
        for grain, target in targets.items()
    ]
    n = col("n")
    is_rejected = col("reason").isNotNull()
    n_accepted = F.sum(when(is_rejected, 0).otherwise(n))
    return (
        daily_counts.select(inline(array(*periods)), "reason", "count")
        .groupBy("grain", "period_start", "target", "reason")
        .agg(F.sum("count").alias("n"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum(n).alias("n_requests"),
            n_accepted.alias("n_accepted"),
            (n_accepted / F.sum(n)).alias("success_rate"),
            (n_accepted / F.sum(n) >= F.max("target")).alias("meets_target"),
            min_by("reason", when(is_rejected, struct(-n, "reason"))).alias(
                "top_reason"
            ),
        )
    )


def _has_invalid_value(kind: EventKind) -> Column:
    if kind is ANSWERS:
        constraints = [
            col("time_sec").between(*rules.TIME_SEC_RANGE),
            col("confidence").between(*rules.CONFIDENCE_RANGE),
            col("device").isin(*rules.DEVICES),
        ]
    else:
        constraints = [
            col("target_type").isin(*rules.DRILL_TARGETS),
            col("repetition_count") > 0,
            col("duration_sec") >= 0,
        ]
    return any_of(~constraint for constraint in constraints)


def run_quality_checks(
    df: DataFrame,
    table: Table,
    kind: EventKind,
    dim_topic: DataFrame,
    dim_user: DataFrame,
    date_range: tuple[date, date],
) -> DataFrame:
    """Count the rows of a log or fact table that fail each of six non-blocking quality checks.

    Rows are pre-aggregated by learner and topic before joining to the dimensions.
    """
    row_checks = {
        "not_null": any_of(col(name).isNull() for name in table.required),
        "known_date": ~utc_date(kind.time).between(*date_range),
        "accepted_values": _has_invalid_value(kind),
    }
    counts = df.groupBy(*USER_TOPIC).agg(
        count("*").alias("n_rows"),
        *(count_if(failed).alias(name) for name, failed in row_checks.items()),
    )
    fk_checks = {"known_topic": (dim_topic, TOPIC), "known_user": (dim_user, USER)}
    for name, (dimension, key) in fk_checks.items():
        dim_keys = dimension.select(key, lit(0).alias(name))
        counts = lookup_join(counts, dim_keys, [key]).withColumn(
            name, coalesce(name, "n_rows")
        )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    distinct_ids = df.select(kind.key).distinct().select(lit(1).alias("n_ids"))
    totals = counts.unionByName(distinct_ids, allowMissingColumns=True).agg(
        (sum_or_zero("n_rows") - sum_or_zero("n_ids")).alias("unique_id"),
        *(
            sum_or_zero(name).alias(name)
            for name in ["n_rows", *row_checks, *fk_checks]
        ),
    )
    return totals.unpivot("n_rows", None, "check_name", "n_failed").select(
        lit(table.name).alias("table_name"),
        "check_name",
        "n_rows",
        "n_failed",
        (col("n_failed") == 0).alias("passed"),
    )


def monitor_null_rates(
    log: DataFrame,
    kind: EventKind,
    baseline_days: int = 7,
    min_rows: int = 30,
    max_change: float = 0.2,
) -> DataFrame:
    """Compute each optional column's daily null rate and set ``alert`` on drift from its baseline.

    The baseline is the null rate over the preceding ``baseline_days``. An alert requires at least
    ``min_rows`` rows in both the day and the baseline.
    """
    optional_cols = [name for name in kind.fact.names if name not in kind.fact.required]
    daily_counts = log.groupBy(utc_date(kind.time).alias("date_id")).agg(
        count("*").alias("n_rows"),
        *(count_if(isnull(c)).alias(c) for c in optional_cols),
    )
    column_window = Window.partitionBy("column_name").orderBy(unix_date("date_id"))
    baseline = column_window.rangeBetween(-baseline_days, -1)
    rates = daily_counts.unpivot(
        ["date_id", "n_rows"], None, "column_name", "n_null"
    ).select(
        "column_name",
        "date_id",
        "n_rows",
        "n_null",
        (col("n_null") / col("n_rows")).alias("null_rate"),
        coalesce(F.sum("n_rows").over(baseline), lit(0)).alias("baseline_rows"),
        (F.sum("n_null").over(baseline) / F.sum("n_rows").over(baseline)).alias(
            "baseline_rate"
        ),
    )
    change = F.round(F.abs(col("null_rate") - col("baseline_rate")), 9)
    has_min_rows = least("n_rows", "baseline_rows") >= min_rows
    return rates.withColumn(
        "alert", null_to_false(has_min_rows & (change > max_change))
    )


def detect_time_distribution_shift(
    facts: DataFrame, ks_factor: float = KS_FACTOR
) -> DataFrame:
    """Compute the week-over-week Kolmogorov-Smirnov distance of answer times for each topic.

    Uses counts per distinct time. Each count feeds its own week and the next week's baseline.
    """
    counts = facts.groupBy(
        TOPIC, week_start("date_id").alias("week"), "time_sec"
    ).count()
    samples = counts.selectExpr(
        TOPIC,
        "time_sec",
        "stack(2, week, count, 0L, date_add(week, 7), 0L, count) AS (week_start, now, before)",
    )
    running_window = Window.partitionBy(TOPIC, "week_start").orderBy("time_sec")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def empirical_cdf(count_col: str) -> Column:
        return try_divide(
            F.sum(count_col).over(running_window), F.sum(count_col).over(full_window)
        )

    threshold = ks_factor * sqrt(
        try_divide(lit(1), "n") + try_divide(lit(1), "n_before")
    )
    return (
        samples.withColumn("gap", F.abs(empirical_cdf("now") - empirical_cdf("before")))
        .groupBy(TOPIC, "week_start")
        .agg(
            F.sum("now").alias("n"),
            F.sum("before").alias("n_before"),
            F.max("gap").alias("distance"),
        )
        .filter(col("distance").isNotNull())
        .withColumn("shifted", col("distance") > threshold)
    )


def audit_deliveries(
    log: DataFrame, kind: EventKind, days: int = rules.LOOKBACK_DAYS
) -> DataFrame:
    """Count duplicate, conflicting, late and future-dated deliveries per ingestion date.

    Each id is attributed to the date of its earliest delivery. Deliveries without an ingestion
    timestamp are treated as earliest and grouped under a null date.
    """
    deliveries = log.withColumns(
        {
            "ingest_date": utc_date("ingested_at"),
            "delay": micros_between(kind.time, "ingested_at"),
        }
    )
    payload = struct(*(c for c in kind.log.names if c not in (kind.key, "ingested_at")))
    has_no_null_dates = count("ingest_date") == count("*")
    id_stats = deliveries.groupBy(kind.key).agg(
        when(has_no_null_dates, F.min("ingest_date")).alias("ingest_date"),
        (~F.min(payload).eqNullSafe(F.max(payload))).alias("conflicting"),
    )
    daily_stats = exact_percentile(
        deliveries,
        ["ingest_date"],
        "delay",
        95,
        rows_in=count("*"),
        late=count_if(~is_within_lookback(kind, days)),
        ahead=count_if(col("delay") < 0),
    )
    return (
        daily_stats.unionByName(id_stats.drop(kind.key), allowMissingColumns=True)
        .groupBy(lit(kind.log.name).alias("log_name"), "ingest_date")
        .agg(
            F.sum("rows_in").alias("n_deliveries"),
            count("conflicting").alias("n_new_ids"),
            (F.sum("rows_in") - count("conflicting")).alias("n_resends"),
            count_if("conflicting").alias("n_conflicting_ids"),
            F.sum("late").alias("n_too_late"),
            F.sum("ahead").alias("n_ahead"),
            (F.max("delay") / SECOND_MICROS).alias("p95_delay_sec"),
        )
    )


def audit_session_timers(facts: DataFrame, tolerance_sec: int = 1) -> DataFrame:
    """Compute totals for each study session and count answers with an overstated duration.

    An answer is overstated when its ``time_sec`` exceeds the time since the session's previous
    answer by more than ``tolerance_sec``.
    """
    session_keys = [USER, "session_id"]
    answers = facts.filter(col("session_id").isNotNull())
    lagged = with_previous(
        answers, session_keys, "answered_at", "answer_id", ["answered_at"]
    )
    elapsed = micros_between("previous.answered_at", "answered_at")
    return lagged.groupBy(*session_keys).agg(
        count("*").alias("n_answers"),
        count_if("is_correct").alias("n_correct"),
        F.min("answered_at").alias("first_at"),
        F.max("answered_at").alias("last_at"),
        F.sum("time_sec").alias("total_time_sec"),
        count_if((col("time_sec") - tolerance_sec) * SECOND_MICROS > elapsed).alias(
            "n_overstated"
        ),
    )
