"""Validate requests and convert them to log rows. All steps are shuffle-free and support streaming.

The ``reason`` column holds a request's first validation failure, or null if it has none so far.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, nullif, struct, when

from studymart import rules
from studymart.functions import json_values
from studymart.functions.identifiers import derive_event_id, hash_account_id
from studymart.functions.numeric import null_to_false
from studymart.schemas import ANSWERS, DRILLS, EVENT_KINDS, QUARANTINE, USER, EventKind


@dataclass(frozen=True)
class FieldSpec:
    """The name, expected type and validation predicate of a request body field."""

    name: str
    sql_type: str
    accepts: Callable[[Column], Column] = isnotnull


@dataclass(frozen=True)
class BodySchema:
    """The request body schema for one event kind. Both tuples are in validation order."""

    kind: EventKind
    required: tuple[str, ...]
    fields: tuple[FieldSpec, ...]


def _is_empty_or_timestamp(text: Column) -> Column:
    return (text == "") | json_values.parse_rfc3339(text).isNotNull()


ANSWER_BODY_SCHEMA = BodySchema(
    ANSWERS,
    required=("question_id", "topic_id", "is_correct", "time_sec"),
    fields=(
        FieldSpec(
            "time_sec", "bigint", lambda value: value.between(*rules.TIME_SEC_RANGE)
        ),
        FieldSpec("is_correct", "boolean"),
        FieldSpec(
            "confidence", "bigint", lambda value: value.between(*rules.CONFIDENCE_RANGE)
        ),
        FieldSpec("topic_id", "string", lambda value: value.rlike(rules.TOPIC_PATTERN)),
        FieldSpec("question_id", "string"),
        FieldSpec("answer_id", "string"),
        FieldSpec("device", "string"),
        FieldSpec("session_id", "string"),
        FieldSpec("answered_at", "string", _is_empty_or_timestamp),
    ),
)

DRILL_BODY_SCHEMA = BodySchema(
    DRILLS,
    required=("topic_id", "target_type", "target_ref", "repetition_count"),
    fields=(
        FieldSpec(
            "target_type", "string", lambda value: value.isin(*rules.DRILL_TARGETS)
        ),
        FieldSpec("repetition_count", "bigint", lambda value: value > 0),
        FieldSpec("topic_id", "string"),
        FieldSpec("target_ref", "string"),
        FieldSpec("shakyo_id", "string"),
        FieldSpec("duration_sec", "bigint"),
        FieldSpec("executed_at", "string", _is_empty_or_timestamp),
    ),
)


def _with_rejection_reason(requests: DataFrame, *failures: Column) -> DataFrame:
    existing_reason = [col("reason")] if "reason" in requests.columns else []
    return requests.withColumn("reason", coalesce(*existing_reason, *failures))


def check_claims(requests: DataFrame, audience: str) -> DataFrame:
    """Reject tokens with the wrong audience, then tokens without a subject.

    This does not authenticate requests; the claims are assumed to be verified upstream.
    """
    return _with_rejection_reason(
        requests,
        when(~col("aud").eqNullSafe(audience), "aud_mismatch"),
        when(col("sub").isNull() | (col("sub") == ""), "no_sub"),
    )


def pseudonymise_users(requests: DataFrame, salt: str) -> DataFrame:
    """Replace the account id ``sub`` with its salted hash."""
    return requests.withColumn(USER, hash_account_id(col("sub"), salt)).drop("sub")


def validate_answers(requests: DataFrame) -> DataFrame:
    """Validate answer request bodies and add their typed values as the ``answer`` struct."""
    return _validate_body(requests, ANSWER_BODY_SCHEMA)


def validate_shakyo(requests: DataFrame) -> DataFrame:
    """Validate drill request bodies and add their typed values as the ``shakyo`` struct."""
    return _validate_body(requests, DRILL_BODY_SCHEMA)


def _validate_body(requests: DataFrame, schema: BodySchema) -> DataFrame:
    endpoint = schema.kind.endpoint
    text = col("body")
    matches_endpoint = col("kind") == endpoint
    raw_fields = col("_members")
    values = col(endpoint)
    typed_fields = [
        json_values.strict_cast(raw_fields[f.name], f.sql_type).alias(f.name)
        for f in schema.fields
    ]
    extracted = json_values.extract_json_fields(
        col("_sealed"), "body", [f.name for f in schema.fields]
    )
    parsed = (
        requests.withColumn(
            "_sealed", when(matches_endpoint, json_values.parse_json_strict(text))
        )
        .withColumn("_members", when(matches_endpoint, extracted))
        .withColumn(endpoint, when(matches_endpoint, struct(*typed_fields)))
    )

    failures = [
        when(raw_fields[name].isNull(), f"missing:{name}") for name in schema.required
    ]
    for field in schema.fields:
        is_valid = null_to_false(field.accepts(values[field.name]))
        if field.name not in schema.required:
            is_valid = json_values.is_missing_or_null(raw_fields[field.name]) | is_valid
        failures.append(when(~is_valid, f"invalid:{field.name}"))
    return _with_rejection_reason(
        parsed, when(matches_endpoint, coalesce(*failures))
    ).drop("_sealed", "_members")


def validate_requests(
    requests: DataFrame, audience: str, kind_filter: EventKind | None = None
) -> DataFrame:
    """Validate the claims, the endpoint and the body, in that order.

    ``kind_filter`` restricts the output to one endpoint's requests. The answers endpoint also
    receives and rejects requests of an unknown kind.
    """
    is_known = col("kind").isin([kind.endpoint for kind in EVENT_KINDS])
    routed = _with_rejection_reason(
        check_claims(requests, audience), when(~null_to_false(is_known), "unknown_kind")
    )
    is_drill = col("kind").eqNullSafe(DRILLS.endpoint)
    if kind_filter is ANSWERS:
        validated = validate_answers(routed.filter(~is_drill))
    elif kind_filter is DRILLS:
        validated = validate_shakyo(routed.filter(is_drill))
    else:
        validated = validate_shakyo(validate_answers(routed))
    return validated.drop("body")


def split_rejects(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated requests into accepted requests and quarantine rows.

    Quarantine rows omit the subject and the raw body, which could also contain the subject. Use
    ``request_id`` to trace a row back to the original request.
    """
    is_accepted = col("reason").isNull()
    return validated.filter(is_accepted), validated.filter(~is_accepted).select(
        *QUARANTINE.names
    )


def build_log_rows(accepted: DataFrame, kind: EventKind) -> DataFrame:
    """Build log rows from accepted, pseudonymised requests of one kind.

    A missing event id is derived from ``request_id``, and a missing event time defaults to
    ``received_at``.
    """
    values = col(kind.endpoint)
    sent_id = nullif(values[kind.key], lit(""))
    derived_cols = {
        kind.key: coalesce(sent_id, derive_event_id(col("request_id"))),
        USER: col(USER),
        kind.time: coalesce(
            json_values.parse_rfc3339(values[kind.time]), "received_at"
        ),
        "ingested_at": col("received_at"),
    }
    return accepted.filter(col("kind") == kind.endpoint).select(
        "request_id",
        sent_id.alias("sent_id"),
        *(derived_cols.get(name, values[name]).alias(name) for name in kind.log.names),
    )
