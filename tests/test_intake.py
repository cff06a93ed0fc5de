"""All request bodies in this module, including the malformed ones, are synthetic test data."""

import hashlib
import json
import random

import pytest

from studymart.jobs.end_to_end import run_scoring_pipeline
from studymart.jobs.ingest import ingest, dry_run_validation
from studymart.operators.intake import validate_requests
from studymart.schemas import (
    ANSWER_LOG,
    DIM_TOPIC,
    FACT_SHAKYO,
    QUARANTINE,
    REQUESTS,
    SHAKYO_LOG,
)
from tests.support import (
    ANSWER_BODY,
    AUDIENCE,
    DRILL_BODY,
    SALT,
    at,
    make_df,
    collect_by_key,
    collect_records,
    request,
    topic,
    write_requests,
)

VALID_ANSWER_JSON = json.dumps(ANSWER_BODY)

# Maps each field to (valid values, invalid values).
ANSWER_VALUES = {
    "time_sec": ([0, 7200], [-1, 7201, 2**70, 1.5, 30.0, "30", True, None, [3]]),
    "is_correct": ([False], [0, 1, "true", None]),
    "confidence": ([None, 1, 5], [0, 6, -1, 3.5, 3.0, "5", True, ""]),
    "topic_id": (
        ["T99", "T00"],
        ["22", "X22", "", 22, "TT22", "t22", "T22\n", "T２２", "T2", None],
    ),
    "question_id": (["", " x "], [None, 7, ["a"]]),
    "answer_id": (["", None, "any"], [1, {}]),
    "device": (["", None, "toaster"], [False, {"os": "x"}]),
    "session_id": (["", None], [[1]]),
    "answered_at": (
        ["", None, "2026-06-01T09:00:00+09:00"],
        [0, True, " ", "2026-06-31T00:00:00Z"],
    ),
}
DRILL_VALUES = {
    "target_type": (
        ["formula", "code", "proof"],
        ["other", "", "FORMULA", None, ["code"]],
    ),
    "repetition_count": ([1, 2**63 - 1], [0, -1, "3", 1.5, 2.0, True, 2**63, None]),
    "topic_id": (["", "anything"], [None, 14]),
    "target_ref": (["", "two\nlines"], [None, 1]),
    "shakyo_id": (["", None], [[2]]),
    "duration_sec": ([None, -(2**63), 0], [7.5, "long", False, -(2**63) - 1]),
    "executed_at": (["", None], ["31/05/2026 09:00"]),
}


def get_rejection_reasons(spark, requests):
    validated_df = validate_requests(make_df(spark, REQUESTS, requests), AUDIENCE)
    results_by_id = collect_by_key(
        validated_df.select("request_id", "reason"), "request_id"
    )
    return [results_by_id[row["request_id"]]["reason"] for row in requests]


@pytest.mark.parametrize(
    ("kind", "base", "values"),
    [("answer", ANSWER_BODY, ANSWER_VALUES), ("shakyo", DRILL_BODY, DRILL_VALUES)],
)
def test_each_field_accepts_valid_and_rejects_invalid_values(spark, kind, base, values):
    cases = [
        (name, value, reason)
        for name, (valid, invalid) in values.items()
        for group, reason in ((valid, None), (invalid, f"invalid:{name}"))
        for value in group
    ]
    actual = get_rejection_reasons(
        spark, [request(base | {name: value}, kind) for name, value, _ in cases]
    )
    assert [(*case[:2], reason) for case, reason in zip(cases, actual)] == cases


def test_body_is_treated_as_empty_unless_single_json_object(spark):
    trailing = [
        f"{VALID_ANSWER_JSON}{suffix}"
        for suffix in (" x", ",", "}", "]", ",1]", VALID_ANSWER_JSON)
    ]
    wrapped = [
        f"[{VALID_ANSWER_JSON}]",
        json.dumps(VALID_ANSWER_JSON),
        VALID_ANSWER_JSON.replace('"', "'"),
    ]
    bodies = [
        None,
        "",
        "null",
        "7",
        "a=1",
        VALID_ANSWER_JSON[:-1],
        "[" * 5000,
        *trailing,
        *wrapped,
    ]
    assert get_rejection_reasons(spark, [*map(request, bodies)]) == [
        "missing:question_id"
    ] * len(bodies)


def test_accepts_whitespace_escapes_and_unknown_keys(spark):
    bodies = [
        f"\n {json.dumps(ANSWER_BODY, indent=2)}\r\n",
        VALID_ANSWER_JSON.replace("time_sec", "time\\u005fsec").replace(
            "T01", "\\u005401"
        ),
        ANSWER_BODY
        | {"TIME_SEC": -1, "client": {"time_sec": -1}, "memo": "長" * 100_000},
    ]
    assert get_rejection_reasons(spark, [*map(request, bodies)]) == [None] * 3


def add_json_member(member):
    return f"{VALID_ANSWER_JSON[:-1]}, {member}}}"


OVERSIZED_MEMBERS = [
    f'"{"k" * 51_000}": 1',
    f'"n": {"9" * 1_001}',
    f'"n": [0.{"3" * 5_000}e-7]',
    f'"deep": {"[" * 3_000}{"]" * 3_000}',
    '"deep": ' + '{"time_sec": [' * 1_000 + '"]}"' + "]}" * 1_000,
]


def test_accepts_oversized_unknown_members(spark):
    assert get_rejection_reasons(
        spark, [request(add_json_member(m)) for m in OVERSIZED_MEMBERS]
    ) == [None] * len(OVERSIZED_MEMBERS)


def test_validation_rules_apply_to_oversized_bodies(spark):
    cases = {
        add_json_member(f'"confidence": {"1" * 1_001}'): "invalid:confidence",
        add_json_member(f'"device": {"[" * 2_000}{"]" * 2_000}'): "invalid:device",
        add_json_member(f'"d\\u0065vice": 7, {OVERSIZED_MEMBERS[1]}'): "invalid:device",
        add_json_member(
            f'"device": "{"x" * 99}", "confidence": null, {OVERSIZED_MEMBERS[1]}'
        ): None,
        add_json_member(OVERSIZED_MEMBERS[3][:-1]): "missing:question_id",
        add_json_member(OVERSIZED_MEMBERS[1]) + "{}": "missing:question_id",
    }
    assert get_rejection_reasons(spark, [*map(request, cases)]) == [*cases.values()]


def test_fallback_parser_accepts_same_inputs_as_json_loads(spark):
    def is_json(text):
        try:
            return json.loads(text) is not None
        except ValueError:
            return False

    rng = random.Random(5)
    replacements = [*'[]{},:"-', '"k"', '"k":', "1", "01", "1.", "null", ""]
    valid_tokens = '[ { "a" : [ ] , "b" : { } } , -1.5e3 , [ true , "x" ] ]'.split()
    bodies = []
    for _ in range(1500):
        tokens = [*valid_tokens]
        for _ in range(rng.randrange(3)):
            tokens[rng.randrange(len(tokens))] = rng.choice(replacements)
        bodies.append(
            add_json_member(f'{OVERSIZED_MEMBERS[1]}, "x": {" ".join(tokens)}')
        )
    reasons = get_rejection_reasons(spark, [*map(request, bodies)])
    assert [
        body[1080:]
        for body, reason in zip(bodies, reasons)
        if is_json(body) != (reason is None)
    ] == []


def test_leap_second_rolls_over_to_next_second(warehouse, tmp_path):
    times = {
        "2016-12-31T23:59:60Z": at("2017-01-01 00:00"),
        "2015-07-01T08:59:60.5+09:00": at("2015-07-01 00:00:00.5"),
        "2016-12-30T23:59:60Z": None,
        "2016-12-31T23:59:60+01:00": None,
    }
    requests = [
        request(ANSWER_BODY | {"answered_at": time}, request_id=time) for time in times
    ]
    write_requests(tmp_path / "inbox" / "one.jsonl", requests)
    ingest(str(tmp_path / "inbox"), warehouse, AUDIENCE, SALT)
    logged = {
        row["request_id"]: row["answered_at"]
        for row in collect_records(warehouse.read(ANSWER_LOG))
    }
    assert {time: logged.get(time) for time in times} == times


def test_reports_first_failed_check(spark):
    cases = {
        "aud_mismatch": request("", "ping", aud=None, sub=None),
        "no_sub": request("", "ping", sub=""),
        "unknown_kind": request("", "Answer"),
        "missing:is_correct": request({"question_id": None, "topic_id": 1}),
        "missing:topic_id": request({"Topic_Id": "T01", "x": DRILL_BODY}, "shakyo"),
        "invalid:time_sec": request(ANSWER_BODY | {"topic_id": "x", "time_sec": -1}),
    }
    assert get_rejection_reasons(spark, [*cases.values()]) == [*cases]


def test_ingest_fills_defaults_and_does_not_store_raw_subject(warehouse, tmp_path):
    client_fields = {
        "answer_id": "a",
        "answered_at": "2026-06-01T08:00:00+09:00",
        "user_id_hash": "forged",
    }
    requests = [
        request(
            ANSWER_BODY | client_fields | {"device": " padded "}, request_id="full"
        ),
        request(ANSWER_BODY, request_id="bare"),
        request(ANSWER_BODY | {"answer_id": "", "answered_at": ""}, request_id="blank"),
        request(DRILL_BODY, "shakyo", request_id="drill"),
        request({"note": "I am account-ann"}, request_id="bad"),
    ]
    write_requests(tmp_path / "inbox" / "one.jsonl", requests)
    ingest(str(tmp_path / "inbox"), warehouse, AUDIENCE, SALT)

    log = collect_by_key(warehouse.read(ANSWER_LOG), "request_id")
    received_at = requests[0]["received_at"]
    assert {row["user_id_hash"] for row in log.values()} == {
        hashlib.sha256(f"{SALT}account-ann".encode()).hexdigest()
    }
    assert (log["full"]["answer_id"], log["full"]["device"]) == ("a", " padded ")
    assert (log["full"]["answered_at"], log["full"]["ingested_at"]) == (
        at("05-31 23:00"),
        received_at,
    )
    assert log["bare"]["answered_at"] == log["blank"]["answered_at"] == received_at
    assert log["bare"]["sent_id"] is log["blank"]["sent_id"] is None
    assert len({row["answer_id"] for row in log.values()} - {""}) == 3
    assert [*collect_by_key(warehouse.read(SHAKYO_LOG), "request_id")] == ["drill"]
    assert (
        collect_by_key(warehouse.read(QUARANTINE), "request_id")["bad"]["reason"]
        == "missing:question_id"
    )
    for table in (ANSWER_LOG, SHAKYO_LOG, QUARANTINE):
        assert "account-ann" not in str(collect_records(warehouse.read(table)))


def test_reingesting_inbox_appends_only_new_requests(warehouse, tmp_path):
    resent = ANSWER_BODY | {"answer_id": "a"}
    write_requests(
        tmp_path / "inbox" / "one.jsonl", [request(resent), request("broken")]
    )
    ingest(str(tmp_path / "inbox"), warehouse, AUDIENCE, SALT)
    write_requests(tmp_path / "inbox" / "later" / "two.jsonl", [request(resent)])
    ingest(str(tmp_path / "inbox"), warehouse, AUDIENCE, SALT)
    assert [
        row["answer_id"] for row in collect_records(warehouse.read(ANSWER_LOG))
    ] == ["a", "a"]
    assert warehouse.read(QUARANTINE).count() == 1


def test_malformed_lines_are_quarantined_without_failing_ingest(warehouse, tmp_path):
    write_requests(tmp_path / "inbox" / "good.jsonl", [request(ANSWER_BODY)])
    (tmp_path / "inbox" / "cut.jsonl").write_text(
        '{"request_id": "x", "ki\n\n{"request_id": "y"}\n'
    )
    for _ in range(2):
        ingest(str(tmp_path / "inbox"), warehouse, AUDIENCE, SALT)
    assert warehouse.read(ANSWER_LOG).count() == 1
    rejected = collect_by_key(warehouse.read(QUARANTINE), "request_id")
    assert [row["reason"] for row in rejected.values()] == ["malformed_request"] * 2


def test_dry_run_writes_quarantine_but_not_answer_log(spark, warehouse):
    requests_df = make_df(spark, REQUESTS, [request(ANSWER_BODY), request("broken")])
    results = collect_records(dry_run_validation(requests_df, warehouse, AUDIENCE))
    assert sorted(row["accepted"] for row in results) == [False, True]
    assert warehouse.read(QUARANTINE).count() == 1
    assert warehouse.is_empty(ANSWER_LOG)


def test_scoring_pipeline_end_to_end(spark, warehouse, tmp_path):
    resent = ANSWER_BODY | {"answer_id": "a", "is_correct": False}
    bodies = [resent, resent, ANSWER_BODY, ANSWER_BODY, ANSWER_BODY, "broken"]
    write_requests(
        tmp_path / "in" / "a.jsonl",
        [*map(request, bodies), request(DRILL_BODY, "shakyo")],
    )
    topics_df = make_df(spark, DIM_TOPIC, [topic("T01")])
    inbox = str(tmp_path / "in")
    now = at("07-01 12:00")
    (score,) = collect_records(
        run_scoring_pipeline(inbox, warehouse, topics_df, AUDIENCE, SALT, now)
    )
    assert (score["expected_score"], score["total_attempts_30d"]) == (75.0, 4)
    assert warehouse.read(FACT_SHAKYO).count() == 1
