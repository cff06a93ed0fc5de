"""Thresholds and allowed values shared by ingestion, reports and data quality checks."""

# Exam scores, in points out of 100.
PASS_MARK = 60
GOAL_MARK = 70
PROJECTION_ERROR_GOAL = 5

# Lookback windows for the "recent" reports and the scheduled refresh, in days.
RECENT_DAYS = 30
LOOKBACK_DAYS = 7

# Minimum sample sizes for evaluating a topic, a week or a trend.
MIN_ATTEMPTS = 5
MIN_WEEKS = 3

# Answer times are unstable above this coefficient of variation (CV = stddev / mean), and are
# outliers if they fall more than this many interquartile ranges below Q1 or above Q3.
CV_LIMIT = 0.5
IQR_MULTIPLIER = 1.5

SIGNIFICANCE_LEVEL = 0.05

# Validation rules for event fields; ranges are inclusive.
TIME_SEC_RANGE = (0, 7200)
CONFIDENCE_RANGE = (1, 5)
TOPIC_PATTERN = r"\AT[0-9]{2}\z"
DRILL_TARGETS = ("formula", "code", "proof")
DEVICES = ("in_app", "external_browser")
