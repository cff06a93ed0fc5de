"""Strict JSON parsing that avoids type coercion and distinguishes missing keys from nulls."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    expr,
    is_variant_null,
    lit,
    overlay,
    pmod,
    regexp_replace,
    schema_of_variant,
    substring,
    timestamp_micros,
    try_parse_json,
    try_subtract,
    try_variant_get,
    unix_micros,
    upper,
    when,
    xxhash64,
)

from studymart.functions.dates import DAY_MICROS, MINUTE_MICROS, SECOND_MICROS, utc_date

# The date-time production of RFC 3339, section 5.6.
_RFC_3339 = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt]([01][0-9]|2[0-3]):[0-5][0-9]:([0-5][0-9]|60)(\.[0-9]+)?"
    r"([Zz]|[+-]([01][0-9]|2[0-3]):[0-5][0-9])\z"
)

# Matches an RFC 8259 string, number or literal, or any other single non-whitespace character.
_JSON_TOKEN = (
    r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[Ee][+-]?[0-9]++)?|true|false|null|[^ \t\r\n]"
)

# Parser state transition for token t. State s holds the bracket stack, the previous token type
# (punctuation, "key", "value", or null after a syntax error), the latest key and retained fields.
_TOKEN_TRANSITION_SQL = """CASE
    WHEN s.last = ':' OR s.inner = '[' AND s.last IN ('[', ',') AND t != ']' THEN named_struct(
        'last', CASE WHEN t IN ('[', '{{') THEN t
                     WHEN octet_length(t) > 1 OR t BETWEEN '0' AND '9' THEN 'value' END,
        'inner', if(t IN ('[', '{{'), t, s.inner),
        'outer', if(t IN ('[', '{{'), binary(s.inner) || s.outer, s.outer),
        'key', s.key,
        'kept', if(length(s.outer) = 0 AND string(try_parse_json(s.key)) IN ({keys}),
            s.kept || ',' || s.key || ':'
                || if(t IN ('[', '{{') OR t < ':' AND t > '#' AND length(t) > 40, '[]', t),
            s.kept))
    WHEN s.inner || t IN ('[]', '{{}}') AND s.last IN ('value', s.inner) THEN named_struct(
        'last', 'value', 'inner', string(substr(s.outer, 1, 1)), 'outer', substr(s.outer, 2),
        'key', s.key, 'kept', s.kept)
    ELSE named_struct(
        'last', CASE WHEN s.last IN ('{{', ',') AND t > '"' AND t < '#' THEN 'key'
                     WHEN s.last || t IN ('key:', 'value,') AND s.inner != '' THEN t END,
        'inner', s.inner, 'outer', s.outer, 'key', if(t = ':', s.key, t), 'kept', s.kept)
END"""


def parse_json_strict(text: Column) -> Column:
    """Parse ``text`` for ``extract_json_fields``, returning null if it is malformed.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own hash as a checksum in the second position. Trailing content
    then either invalidates the array or displaces the checksum.
    """
    checksum = xxhash64(text).cast("string")
    return try_parse_json(concat(lit("["), text, lit(","), checksum, lit("]")))


def _filter_json_keys(column: str, keys: Collection[str]) -> Column:
    """Filter the JSON object in ``column`` to the top-level ``keys``; return null if malformed.

    Spark's parser rejects very long keys or numbers and very deep nesting anywhere in the input.
    This token-based parser has no such limits. Retained containers and oversized numbers are
    replaced with an empty array, which likewise matches no scalar type.
    """
    tokens = f"regexp_extract_all({column}, r'{_JSON_TOKEN}', 0)"
    initial_state = (
        "named_struct('last', ':', 'inner', '', 'outer', X'', 'key', '', 'kept', '')"
    )
    transition = _TOKEN_TRANSITION_SQL.format(
        keys=", ".join(f"'{key}'" for key in keys)
    )
    finish = (
        "if(s.last = 'value' AND s.inner = '', '{' || substr(s.kept, 2) || '}', NULL)"
    )
    return expr(
        f"aggregate({tokens}, {initial_state}, (s, t) -> {transition}, s -> {finish})"
    )


def extract_json_fields(parsed: Column, column: str, keys: Collection[str]) -> Column:
    """Extract top-level ``keys`` as a struct of variants; null unless ``column`` is one JSON object.

    ``parsed`` is the result of ``parse_json_strict`` on that column. Only values it failed to parse
    use the fallback parser. A missing key yields a SQL null, while a JSON null does not.
    """
    schema = f"struct<{', '.join(f'`{key}`: variant' for key in keys)}>"
    checksum_matches = try_variant_get(parsed, "$[1]", "bigint") == xxhash64(column)
    fallback = try_variant_get(
        try_parse_json(_filter_json_keys(column, keys)), "$", schema
    )
    return when(checksum_matches, try_variant_get(parsed, "$[0]", schema)).when(
        parsed.isNull(), fallback
    )


def strict_cast(variant: Column, sql_type: str) -> Column:
    """Cast a variant to ``string``, ``bigint`` or ``boolean``; return null on a type mismatch."""
    return when(
        schema_of_variant(variant) == sql_type.upper(), variant.try_cast(sql_type)
    )


def is_missing_or_null(variant: Column) -> Column:
    """Check whether the field is missing or holds a JSON null."""
    return variant.isNull() | is_variant_null(variant)


def parse_rfc3339(text: Column) -> Column:
    """Parse an RFC 3339 timestamp, returning null for other formats and invalid dates.

    The offset is applied manually because RFC 3339 allows larger offsets than Java does. A leap
    second is only valid at the end of a UTC month and maps to the following second.
    """
    is_leap = substring(text, 18, 2) == "60"
    normalised = when(is_leap, overlay(text, lit("59"), 18)).otherwise(text)
    local_ts = upper(regexp_replace(normalised, r"([Zz]|[+-]..:..)\z", "Z")).try_cast(
        "timestamp"
    )
    hours = substring(text, -5, 2).try_cast("bigint")
    minutes = hours * 60 + substring(text, -2, 2).try_cast("bigint")
    sign = substring(text, -6, 1)
    offset = when(sign == "+", minutes).when(sign == "-", -minutes).otherwise(0)
    shift_micros = offset * MINUTE_MICROS - is_leap.cast("int") * SECOND_MICROS
    utc_ts = timestamp_micros(try_subtract(unix_micros(local_ts), shift_micros))
    is_midnight = pmod(unix_micros(utc_ts), lit(DAY_MICROS)) < SECOND_MICROS
    is_valid = ~is_leap | (is_midnight & (dayofmonth(utc_date(utc_ts)) == 1))
    return when(text.rlike(_RFC_3339) & is_valid, utc_ts)
