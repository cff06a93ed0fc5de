"""Plans for statistical tests, score projections and retention studies."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from studymart import rules
from studymart.jobs.analyse import analyse_times, project_scores
from studymart.operators import planning, projection, repetition, studies
from studymart.plans.snapshot import AS_OF, EXAM_DATE, open_snapshot
from studymart.schemas import DIM_USER, EXAM_RESULTS


def anova_report(
    spark: SparkSession,
    data_dir: str,
    user: str | None = None,
    correct_only: bool = False,
) -> DataFrame:
    """Test whether answer time means and variances differ by topic, for one or each learner.

    ``cv_ranking`` with the same arguments ranks the topics of the same sample.
    """
    answers_df = open_snapshot(spark, data_dir).flagged_answers()
    return analyse_times(answers_df, user, correct_only).anova()


def anova_correct_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the variance tests on correct answers only, as wrong ones add noise to thinking time."""
    return anova_report(spark, data_dir, correct_only=True)


def log_time_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the variance tests on log-transformed answer times to account for right skew."""
    return analyse_times(open_snapshot(spark, data_dir).flagged_answers()).log_anova()


def kruskal_wallis_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether answer times differ between topics without assuming normality."""
    return analyse_times(
        open_snapshot(spark, data_dir).flagged_answers()
    ).kruskal_wallis()


def topic_time_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether a learner is significantly slower or faster on each topic than on the rest."""
    return analyse_times(open_snapshot(spark, data_dir).flagged_answers()).contrasts()


def time_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess whether each learner's raw or log times better fit ANOVA's normality assumption."""
    return analyse_times(open_snapshot(spark, data_dir).flagged_answers()).normality()


def cv_ranking(
    spark: SparkSession,
    data_dir: str,
    user: str | None = None,
    correct_only: bool = False,
) -> DataFrame:
    """Rank each learner's topics by answer time CV after two passes of outlier removal."""
    answers_df = open_snapshot(spark, data_dir).flagged_answers()
    return analyse_times(answers_df, user, correct_only).cv_ranking()


def score_projection(
    spark: SparkSession,
    data_dir: str,
    exam_date: date = EXAM_DATE,
    user: str | None = None,
) -> DataFrame:
    """Project each learner's exam score by linear regression, with a 95% prediction interval."""
    snapshot = open_snapshot(spark, data_dir)
    return project_scores(
        snapshot.flagged_answers(), snapshot.topics(), exam_date, user
    )


def log_curve_projection(
    spark: SparkSession, data_dir: str, exam_date: date = EXAM_DATE
) -> DataFrame:
    """Project each learner's exam score with a logarithmic curve to model diminishing returns."""
    snapshot = open_snapshot(spark, data_dir)
    projections_df = project_scores(
        snapshot.flagged_answers(),
        snapshot.topics(),
        exam_date,
        curve=projection.logarithmic,
    )
    return projections_df.drop("first_week", "last_week", "slope_se", "p_value")


def pass_probability(
    spark: SparkSession, data_dir: str, exam_date: date = EXAM_DATE
) -> DataFrame:
    """Estimate each learner's probability of passing on their target exam date."""
    snapshot = open_snapshot(spark, data_dir)
    fits_df = projection.fit_lines(snapshot.series())
    return projection.pass_probability(fits_df, snapshot.read(DIM_USER), exam_date)


def required_progress(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    exam_date: date = EXAM_DATE,
) -> DataFrame:
    """Compare each learner's weekly gain with the gain needed to reach the goal by their exam."""
    snapshot = open_snapshot(spark, data_dir)
    fits_df = projection.fit_lines(snapshot.series())
    return planning.compute_required_progress(
        fits_df, snapshot.read(DIM_USER), as_of.date(), exam_date
    )


def projection_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear and logarithmic projections against actual exam results."""
    snapshot = open_snapshot(spark, data_dir)
    return projection.projection_backtest(
        snapshot.series(), snapshot.read(EXAM_RESULTS)
    )


def cv_retention_study(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare next-month accuracy of on-target topics with stable and unstable answer times."""
    snapshot = open_snapshot(spark, data_dir)
    cutoff = as_of - timedelta(rules.RECENT_DAYS)
    pairs_df = studies.build_retention_pairs(
        snapshot.flagged_answers(), snapshot.topics(), cutoff
    )
    return studies.compare_retention_by_cv(pairs_df)


def shakyo_cv_interaction(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Regress next-month accuracy on drill practice, answer time CV and their interaction."""
    snapshot = open_snapshot(spark, data_dir)
    cutoff = as_of - timedelta(rules.RECENT_DAYS)
    pairs_df = studies.build_retention_pairs(
        snapshot.flagged_answers(), snapshot.topics(), cutoff
    )
    return studies.fit_shakyo_cv_interaction(pairs_df, snapshot.drills(), cutoff)


def spacing_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recall rates by time since the learner's previous attempt at the same question."""
    return repetition.compute_spacing_effect(
        open_snapshot(spark, data_dir).answers(through="is_correct")
    )


def review_schedule(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the next review date for each learner and question."""
    answers_df = open_snapshot(spark, data_dir).answers(through="is_correct")
    return repetition.review_schedule(answers_df, as_of)
