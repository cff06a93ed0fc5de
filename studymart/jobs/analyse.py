"""Answer time analysis and score projection on the mart, for one learner or all learners."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from studymart.operators import projection, variance
from studymart.operators.facts import filter_by_learner, scan_user_answers
from studymart.operators.scores import compute_weekly_score


@dataclass(frozen=True)
class TimeAnalysis:
    """Statistical tests of answer times across topics, and a ranking of topics by variation.

    All methods use the same trimmed ``sample``, except ``normality``, which uses ``answers``.
    """

    answers: DataFrame
    sample: DataFrame

    def anova(self) -> DataFrame:
        return variance.run_variance_tests(self.sample)

    def log_anova(self) -> DataFrame:
        return variance.run_variance_tests(variance.log_transform_sample(self.sample))

    def kruskal_wallis(self) -> DataFrame:
        return variance.run_kruskal_wallis_test(self.sample)

    def contrasts(self) -> DataFrame:
        return variance.compute_topic_time_contrasts(self.sample)

    def normality(self) -> DataFrame:
        return variance.assess_time_normality(self.answers)

    def cv_ranking(self) -> DataFrame:
        return variance.cv_ranking(self.sample)


def analyse_times(
    facts: DataFrame, user: str | None = None, correct_only: bool = False
) -> TimeAnalysis:
    """Build a ``TimeAnalysis`` of clean answer times for one learner or all learners."""
    answers = filter_by_learner(
        facts.filter("is_correct") if correct_only else facts, user
    )
    return TimeAnalysis(
        answers, variance.build_anova_sample(scan_user_answers(answers))
    )


def project_scores(
    facts: DataFrame,
    dim_topic: DataFrame,
    exam_date: date,
    user: str | None = None,
    curve: projection.Curve = projection.linear,
) -> DataFrame:
    """Project weekly scores to the exam date for one learner or all learners."""
    series = projection.build_weekly_series(
        compute_weekly_score(filter_by_learner(facts, user), dim_topic)
    )
    return projection.project_score(
        projection.fit_score_trend(series, curve), exam_date, curve
    )
