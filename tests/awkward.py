"""Generate a synthetic snapshot with many ties, boundary values and degenerate groups."""

from __future__ import annotations

import hashlib
import json
import random
from datetime import date, timedelta
from pathlib import Path

from studymart import schemas
from studymart.plans.snapshot import AUDIENCE, DEMO_SALT
from tests.support import answer, at, drill, topic, write_parquet

SUBJECTS = [f"account-{i}" for i in range(12)]
USERS = [
    hashlib.sha256(f"{DEMO_SALT}{subject}".encode()).hexdigest() for subject in SUBJECTS
]

ONE_MICROSECOND = timedelta(microseconds=1)
# Timestamps at the start or end of a window, lookback, refresh or calendar range.
BOUNDARY_TIMESTAMPS = [
    *map(
        at, ["05-02 12:00", "06-01 00:00", "06-01 12:00", "06-20 00:00", "06-20 12:00"]
    ),
    *map(
        at, ["06-24 00:00", "06-24 12:00", "06-27 12:00", "07-01 12:00", "03-01 00:00"]
    ),
    *map(
        at,
        [
            "1970-01-01 00:00",
            "2025-01-01 00:00",
            "2025-12-25 00:00",
            "2027-01-01 00:00",
        ],
    ),
]
DELAYS = [
    *(timedelta(seconds=seconds) for seconds in (0, 0, 0.25, 2, 3600, -90)),
    *(timedelta(days=days) for days in (1, 7, 7.5, 8, 20, -30)),
]
# Strings differing only in case, width or padding, plus two whose UTF-16 and code point order differ.
EDGE_CASE_STRINGS = ["Q1", "q1", "Q1 ", "Ｑ1", "", "\uffee", "\U0001f600"]


def _random_timestamp(rng: random.Random):
    if rng.random() < 0.2:
        return (
            rng.choice(BOUNDARY_TIMESTAMPS)
            + rng.choice([-1, 0, 0, 1]) * ONE_MICROSECOND
        )
    base_time = at("04-20 00:00") + timedelta(
        days=rng.randrange(73), hours=rng.choice([0, 12, 23])
    )
    return base_time + timedelta(
        seconds=rng.choice([0, 0, 9, 29, 29.5, 599, 600, 1800])
    )


def _generate_events_with_duplicates(
    rng: random.Random, make_event, key_col: str, time_col: str, n: int
) -> list[dict]:
    """Generate ``n`` events, about a quarter of them with exact, late or modified duplicates."""
    rows = []
    for i in range(n):
        row = make_event(f"{rng.choice('0aZé')}{i}")
        row["ingested_at"] = (
            None if rng.random() < 0.05 else row[time_col] + rng.choice(DELAYS)
        )
        rows.append(row)
        while rng.random() < 0.25:
            changed_col = rng.choice([name for name in row if name != key_col])
            delayed_at = (row["ingested_at"] or row[time_col]) + rng.choice(DELAYS)
            ingested_at = rng.choice([row["ingested_at"], delayed_at, delayed_at, None])
            rows.append(
                row
                | {
                    changed_col: make_event("other")[changed_col],
                    "ingested_at": ingested_at,
                }
            )
    return rows


def answer_log(rng: random.Random, n: int = 1500) -> list[dict]:
    def make_answer(answer_id: str) -> dict:
        return answer(
            answer_id,
            user_id_hash=rng.choice([USERS[0], *USERS[:5]]),
            question_id=rng.choice(EDGE_CASE_STRINGS),
            topic_id=rng.choice(
                ["T01", "T01", "T02", "T02", "T03", "T04", "T99", "t01"]
            ),
            answered_at=_random_timestamp(rng),
            is_correct=rng.random() < 0.7,
            time_sec=rng.choice(
                [0, 1, 10, 10, 20, 30, 30, 31, 60, 7200, rng.randrange(150)]
            ),
            confidence=rng.choice([None, 1, 3, 4, 5]),
            device=rng.choice([None, "in_app", "IN_APP", ""]),
            session_id=rng.choice([None, "", "tab-1", "tab-2"]),
        )

    return _generate_events_with_duplicates(
        rng, make_answer, "answer_id", "answered_at", n
    )


def shakyo_log(rng: random.Random, n: int = 200) -> list[dict]:
    def make_drill(shakyo_id: str) -> dict:
        return drill(
            shakyo_id,
            user_id_hash=rng.choice([*USERS[:3], USERS[11]]),
            topic_id=rng.choice(["T01", "T02", "T05", " T01", ""]),
            target_ref=rng.choice(EDGE_CASE_STRINGS),
            executed_at=_random_timestamp(rng),
            repetition_count=rng.choice([1, 2, 3, 2**32]),
            duration_sec=rng.choice([None, None, -5, 0, 40]),
        )

    return _generate_events_with_duplicates(
        rng, make_drill, "shakyo_id", "executed_at", n
    )


def _generate_low_variance_learners() -> list[dict]:
    """Generate answers for learners with constant or linear scores and low-variance times."""
    profiles = {
        USERS[5]: ("05-04", {0: 6, 1: 6, 2: 6, 5: 6}, {"T01": [20], "T02": [20]}),
        USERS[6]: (
            "05-18",
            {0: 3, 1: 4, 3: 6, 4: 7},
            {"T01": [10, 20], "T02": [20, 40]},
        ),
        USERS[7]: ("06-01", {0: 2, 1: 4, 3: 6}, {"T01": [0], "T02": [7]}),
        USERS[8]: ("06-01", {0: 5, 1: 9, 2: 1}, {"T04": [1, 2, 3]}),
        USERS[9]: ("08-03", {0: 5, 1: 9, 2: 1}, {"T01": [3, 5], "T02": [50, 52]}),
    }
    return [
        answer(
            user_id_hash=user,
            topic_id=topic_id,
            answered_at=at(f"{start} 13:00") + timedelta(weeks=week, minutes=i),
            is_correct=i < n_correct,
            time_sec=times[i % len(times)],
        )
        for user, (start, correct_by_week, times_by_topic) in profiles.items()
        for week, n_correct in correct_by_week.items()
        for topic_id, times in times_by_topic.items()
        for i in range(10)
    ] + [
        answer(user_id_hash=USERS[10], topic_id=topic_id, time_sec=seconds)
        for topic_id, times in {
            "T01": [1, 1, 2, 3, 3],
            "T02": [4],
            "T77": [1, 1, 1, 90],
        }.items()
        for seconds in times
    ]


def _generate_requests(rng: random.Random) -> list[dict]:
    rows = []
    for i in range(300):
        kind = rng.choice(["answer", "answer", "answer", "shakyo", "shakyo", "Answer"])
        event = (drill if kind == "shakyo" else answer)(f"sent-{rng.randrange(150)}")
        body = {k: v.isoformat() if k.endswith("_at") else v for k, v in event.items()}
        for _ in range(rng.choice([0, 0, 1, 2])):
            body[rng.choice(list(body))] = rng.choice(
                [None, "", 4, 4.0, "4", True, [], -1, 2**63]
            )
        if rng.random() < 0.2:
            del body[rng.choice(list(body))]
        payload = json.dumps(body)
        rows.append(
            {
                "request_id": f"request-{i}",
                "kind": kind,
                "aud": rng.choice([None, "other", *[AUDIENCE] * 20]),
                "sub": rng.choice([None, "", " ", *SUBJECTS[1:], *SUBJECTS[1:]]),
                "received_at": at("05-31 23:58")
                + rng.randrange(200) * timedelta(0, 1, 1),
                "body": rng.choice(
                    [None, "[]", payload[:-1], f"{payload} x", *[payload] * 25]
                ),
            }
        )
    return rows


def _build_syllabus_entries() -> list[dict]:
    editions = {
        date(2025, 4, 1): [("T01", 1.0), ("T02", 0.5), ("T03", 0.2), ("T04", 0.0)],
        date(2026, 5, 1): [("T01", 0.3), ("T02", 0.6), ("T04", 0.0), ("T01", 1.0)],
        date(2026, 6, 3): [
            ("T01", 1.0),
            ("T02", 0.5),
            ("T03", 0.2),
            ("t01", 0.1),
            ("t01", 0.9),
        ],
    }
    rows = [(start, *entry) for start, entries in editions.items() for entry in entries]
    return [
        dict(
            zip(
                schemas.SYLLABUS_ENTRIES.names,
                (i, "e", start, topic_id, "A", "a", weight, 0.6),
            )
        )
        for i, (start, topic_id, weight) in enumerate(rows)
    ]


def tables(seed: int = 1) -> dict[schemas.Table, list[dict]]:
    rng = random.Random(seed)
    answers = answer_log(rng) + _generate_low_variance_learners()
    exam_dates = [date(2026, 5, 25), date(2026, 5, 31), date(2026, 6, 26)]
    scores = [None, 0, 60, 60, 71, 100]
    marks = [None, -1, 0, 3]

    def build_table(table: schemas.Table, rows) -> dict:
        return {table: [dict(zip(table.names, row)) for row in rows]}

    return {
        schemas.ANSWER_LOG: answers,
        schemas.SHAKYO_LOG: shakyo_log(rng),
        schemas.REQUESTS: _generate_requests(rng),
        schemas.SYLLABUS_ENTRIES: _build_syllabus_entries(),
        schemas.DIM_TOPIC: [
            topic("T01", 0.7, 0.7),
            topic("T02", 0.1, 0.6),
            topic("T03", 0.3, 0.55, "推定, 検定"),
            topic("T04", 0.0, 0.5, ""),
            topic("T05", 1.0, 0.6, "Drilled only"),
        ],
        **build_table(
            schemas.DIM_USER,
            (
                (
                    user,
                    rng.choice([None, *EDGE_CASE_STRINGS]),
                    rng.choice([None, *exam_dates[1:] * 2]),
                    BOUNDARY_TIMESTAMPS[0],
                )
                for user in [*USERS[1:10], "f" * 64]
            ),
        ),
        **build_table(
            schemas.EXAM_RESULTS,
            (
                (n, rng.choice(USERS), rng.choice(exam_dates), rng.choice(scores))
                for n in range(80)
            ),
        ),
        **build_table(
            schemas.PAST_PAPER_ITEMS,
            (
                (
                    n,
                    "Q",
                    2020,
                    rng.choice([None, "T02", "T04", "T99"]),
                    rng.choice(marks),
                )
                for n in range(60)
            ),
        ),
        **build_table(
            schemas.EXAM_TOPICS,
            [
                ("x", "T01", 0.25),
                ("x", "T99", 0.75),
                ("y", "T01", 0.0),
                ("z", "T50", 1.0),
            ],
        ),
        **build_table(
            schemas.QUESTION_BANK,
            (
                (
                    3 * n,
                    *rng.choices([None, '"', "a,\n\\", *EDGE_CASE_STRINGS], k=7),
                    cell,
                    " why ",
                )
                for n, cell in enumerate(
                    ["1", " +2 ", "-9", "3.0", "３", "", None, "9" * 19, "\t4"]
                )
            ),
        ),
        **build_table(
            schemas.ANSWER_CHOICES,
            (
                (
                    n,
                    rng.choice([*answers[:150], {"answer_id": "never logged"}])[
                        "answer_id"
                    ],
                    rng.choice([None, 0, 0, 3, 3, 6, 9, 1000]),
                    rng.choice([None, 0, 1, 1, 2, 2, 5, 6, 2**40]),
                    rng.choice([None, *BOUNDARY_TIMESTAMPS[:2]]),
                )
                for n in range(250)
            ),
        ),
    }


def write_snapshot(
    output_dir: Path, rows_by_table: dict[schemas.Table, list[dict]]
) -> str:
    for table, rows in rows_by_table.items():
        write_parquet(output_dir / f"{table.name}.parquet", table, rows)
    return str(output_dir)
