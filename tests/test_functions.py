import hashlib
import math
import statistics
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from studymart.functions import dates, distributions, numeric
from studymart.functions.identifiers import hash_account_id
from studymart.functions.json_values import parse_rfc3339
from tests.support import at, collect_records


def evaluate(spark, *expressions):
    df = spark.range(1).select(*(e.alias(f"c{i}") for i, e in enumerate(expressions)))
    return list(collect_records(df)[0].values())


def test_utc_date_ignores_session_timezone(spark):
    timestamps = ["06-30 23:59:59.999999", "07-01 00:00"]
    timestamps += ["1969-12-31 23:59", "9999-12-30 23:59:59.999999"]
    actual = evaluate(
        spark,
        *(dates.utc_date(dates.timestamp_literal(at(text))) for text in timestamps),
    )
    assert actual == [at(text).date() for text in timestamps]


def test_to_utc_converts_aware_datetimes_and_treats_naive_as_utc():
    tokyo_time = datetime(2026, 7, 1, 8, tzinfo=timezone(timedelta(hours=9)))
    assert dates.to_utc(tokyo_time).date() == date(2026, 6, 30)
    assert dates.to_utc(datetime(2026, 6, 30, 23)) == tokyo_time


def test_rounding_ties_tolerates_floating_point_error(spark):
    values = [71.25, 71.25 - 1e-12, 71.35 + 1e-12, 71.35 - 1e-12, 71.2499, -0.25]
    half_away = evaluate(spark, *(numeric.round_half_away(lit(v), 1) for v in values))
    half_even = evaluate(spark, *(numeric.round_half_even(lit(v), 1) for v in values))
    assert half_away == [71.3, 71.3, 71.4, 71.4, 71.2, -0.3]
    assert half_even == [71.2, 71.2, 71.4, 71.4, 71.2, -0.2]


@pytest.mark.parametrize(
    "values", [[7200] * 10**6, [7200] * 10**6 + [7199], [1, 2, 3], [0, 7200]]
)
def test_sample_sd_is_numerically_stable(spark, values):
    sums = (lit(float(sum(value**power for value in values))) for power in (1, 2))
    (actual,) = evaluate(spark, numeric.sample_sd(lit(len(values)), *sums))
    assert actual == pytest.approx(statistics.stdev(values), rel=1e-12, abs=0)


def test_tail_probabilities_match_closed_forms(spark):
    actual = evaluate(
        spark,
        distributions.f_upper_tail(lit(3.0), lit(2), lit(12)),
        distributions.chi_squared_upper_tail(lit(5.0), lit(2)),
        distributions.t_cdf(lit(-2.0), lit(1)),
        distributions.t_cdf(lit(0.0), lit(4)),
        distributions.t_two_sided(lit(1.0), lit(10**9)),
    )
    expected = [
        1.5**-6,
        math.exp(-2.5),
        0.5 - math.atan(2) / math.pi,
        0.5,
        math.erfc(0.5**0.5),
    ]
    assert actual == pytest.approx(expected, rel=1e-6)


def test_tail_probabilities_propagate_nulls(spark):
    null_col = lit(None).cast("double")
    assert evaluate(
        spark,
        distributions.t_cdf(null_col, lit(3)),
        distributions.chi_squared_upper_tail(null_col, lit(3)),
    ) == [None, None]


@pytest.mark.parametrize("level", [0.5, 0.9, 0.95, 0.999])
def test_t_critical_inverts_two_sided_tail_probability(spark, level):
    dof = col("id")
    p_value = distributions.t_two_sided(distributions.t_critical(level, dof), dof)
    actual = [
        row.tail for row in spark.range(1, 400).select(p_value.alias("tail")).collect()
    ]
    assert actual == pytest.approx([1 - level] * 399, rel=1e-8)


def test_hash_account_id_is_sha256_with_salt_prefix(spark):
    # The account ID and both salts are dummy test values.
    actual = evaluate(
        spark,
        hash_account_id(lit("利用者"), "pepper"),
        hash_account_id(lit("利用者"), "other"),
    )
    assert actual[0] == hashlib.sha256("pepper利用者".encode()).hexdigest() != actual[1]
    with pytest.raises(ValueError, match="empty salt"):
        hash_account_id(lit("a"), "")


def test_parse_rfc3339_is_strict(spark):
    cases = {
        "2026-06-28T23:42:05-03:30": at("06-29 03:12:05"),
        "2026-06-28t00:00:00.1234569z": at("06-28 00:00:00.123456"),
        "2026-06-28T00:00:00.5+23:59": at("06-27 00:01:00.5"),
        "2024-02-29T00:00:00-00:00": at("2024-02-29 00:00"),
        "2026-02-29T00:00:00Z": None,
        "2026-06-31T10:15:00Z": None,
        "2026-06-28T24:00:00Z": None,
        "2026-06-28T10:00:00": None,
        "2026-06-28T10:00:00Z\n": None,
        "2026-06-28": None,
        "now": None,
        "": None,
    }
    assert evaluate(spark, *(parse_rfc3339(lit(text)) for text in cases)) == [
        *cases.values()
    ]
