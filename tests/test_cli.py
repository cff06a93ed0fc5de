"""End-to-end CLI tests covering the warehouse lifecycle."""

import hashlib
import shlex
from datetime import date

import pytest

from studymart import cli
from studymart.jobs import train
from studymart.schemas import (
    ANSWER_CHOICES,
    ANSWER_LOG,
    DIM_QUESTION,
    DIM_TOPIC,
    DIM_USER,
    EXAM_RESULTS,
    FACT_ANSWER,
    QUESTION_BANK,
    USER,
    with_salt_version,
)
from studymart.sources.warehouse import Warehouse
from studymart.streaming.daily_count import DAILY_COUNTS
from studymart.streaming.rate_limit import get_request_rates
from studymart.streaming.scores import read_live_scores
from tests.support import (
    ANSWER_BODY,
    AUDIENCE,
    DRILL_BODY,
    SALT,
    assert_same_table,
    at,
    request,
    write_requests,
    write_parquet,
)

pytest.importorskip("yaml")

TOPICS = """topics:
  - {id: T01, major: Basics, minor: Means, weight: 1.0, target_pass_rate: 0.6}
  - {id: T02, major: Basics, minor: Spread, weight: 0.5, target_pass_rate: 0.6}
"""
AS_OF = "--as-of 2026-07-01T12:00"
EXAM = "--exam-date 2026-07-31"
ANN_USER_HASH = hashlib.sha256(f"{SALT}account-ann".encode()).hexdigest()


@pytest.fixture
def run(spark, warehouse, tmp_path, monkeypatch):
    """Deploy a warehouse and return a CLI runner that expands ``{tmp}`` to ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    monkeypatch.setenv("STUDYMART_SALT", SALT)
    (tmp_path / "list.yaml").write_text(TOPICS)
    requests = [
        request(
            ANSWER_BODY
            | {"topic_id": f"T0{n % 2 + 1}", "time_sec": 30 + n, "is_correct": n < 8},
            received_at=f"06-{day} 10:0{n}",
        )
        for day in (14, 21, 28)
        for n in range(10)
    ]
    write_requests(
        tmp_path / "inbox" / "a.jsonl", [*requests, request(DRILL_BODY, "shakyo")]
    )

    def run_command(command, location=warehouse.location):
        job, *options = shlex.split(command.format(tmp=tmp_path))
        return cli.main([job, location, *options])

    run_command(f"deploy --topics {{tmp}}/list.yaml {EXAM}")
    return run_command


def test_batch_jobs(spark, warehouse, tmp_path, run, capsys):
    run(f"ingest --inbox {{tmp}}/inbox --audience {AUDIENCE}")
    run(f"refresh {AS_OF}")
    assert warehouse.read(FACT_ANSWER).count() == 10
    run("backfill")
    assert run(f"check {EXAM}") == 1
    run("register-users")
    assert run(f"check {EXAM}") == 0

    run(f"publish {AS_OF}")
    scorecard = spark.read.parquet(f"{warehouse.location}/dashboard/scorecard").first()
    assert (scorecard.expected_score, scorecard.days_until_exam) == (80.0, 30)
    for command, expected_output in {
        f"sql {AS_OF} --query 'SELECT expected_score FROM v_expected_score'": "|80.0 ",
        "times --test cv_ranking --correct-only": "|T02     |12 |",
        f"project {EXAM} --curve log": "|80.0 ",
        f"report --name review_schedule {AS_OF} {EXAM}": "|2026-06-29|true",
        f"report --name scorecard --as-of 2026-07-25 {EXAM}": "|10                |true        |6 ",
    }.items():
        run(command)
        assert expected_output in capsys.readouterr().out
    run("export --output {tmp}/exported")
    assert spark.read.parquet(str(tmp_path / "exported")).count() == 30

    with pytest.raises(ValueError, match="exam_results hasn't been loaded"):
        run(f"report --name projection_backtest {EXAM}")
    exam_result = {
        "result_id": 1,
        "user_id_hash": "bo",
        "exam_date": date(2026, 6, 1),
        "score": 64,
    }
    write_parquet(tmp_path / "results.parquet", EXAM_RESULTS, [exam_result])
    run("load --table exam_results --files {tmp}/results.parquet")
    run(f"train {EXAM} --held-out-from 2026-06-25")
    assert train.load_model(warehouse, "exam_score").intercept == 64
    assert train.load_latest_run(warehouse, "recall")["report"]["n_held_out"] == 10


def test_recovery_and_salt_rotation_jobs(spark, warehouse, tmp_path, run, monkeypatch):
    restored, rotated = (
        Warehouse(spark, str(tmp_path / name)) for name in ("restored", "rotated")
    )
    run(f"ingest --inbox {{tmp}}/inbox --audience {AUDIENCE}")
    run(f"restore-hourly --since 2026-01-01 {AS_OF}")
    run("backup --backups {tmp}/backups")
    run("restore --backups {tmp}/backups", restored.location)
    assert_same_table(restored.read(FACT_ANSWER), warehouse.read(FACT_ANSWER))

    run("register-users")
    exam_result = {
        "result_id": 1,
        USER: ANN_USER_HASH,
        "exam_date": date(2026, 6, 1),
        "score": 64,
    }
    write_parquet(tmp_path / "results.parquet", EXAM_RESULTS, [exam_result])
    run("load --table exam_results --files {tmp}/results.parquet")
    rotate_command = f"rotate-salt --inbox {{tmp}}/inbox --audience {AUDIENCE} --target {rotated.location}"
    with pytest.raises(SystemExit, match="STUDYMART_NEXT_SALT"):
        run(f"{rotate_command} --salt-version 2")
    monkeypatch.setenv("STUDYMART_NEXT_SALT", f"next-{SALT}")
    run(f"{rotate_command} --salt-version 2")
    joined_df = rotated.read(with_salt_version(ANSWER_LOG)).join(
        rotated.read(DIM_USER), "user_id_hash"
    )
    assert joined_df.filter("salt_version = 2").count() == 30
    assert (
        rotated.read(FACT_ANSWER).join(rotated.read(EXAM_RESULTS), USER).count() == 30
    )
    assert_same_table(rotated.read(DIM_TOPIC), warehouse.read(DIM_TOPIC))

    monkeypatch.setenv("STUDYMART_SALT", f"next-{SALT}")
    write_requests(tmp_path / "later" / "a.jsonl", [request(ANSWER_BODY)])
    rotated_copy = Warehouse(spark, str(tmp_path / "again"))
    run(f"ingest --inbox {{tmp}}/later --audience {AUDIENCE}", rotated.location)
    run("backup --backups {tmp}/rotated-backups", rotated.location)
    run("restore --backups {tmp}/rotated-backups", rotated_copy.location)
    versions_df = (
        rotated_copy.read(with_salt_version(ANSWER_LOG))
        .groupBy(USER, "salt_version")
        .count()
        .drop(USER)
    )
    assert (versions_df.collect(), rotated_copy.salt_version()) == ([(2, 31)], 2)


def test_learner_report_profile_and_question_jobs(
    spark, warehouse, tmp_path, run, capsys
):
    def run_and_capture(command):
        run(command)
        return capsys.readouterr().out

    run(f"ingest --inbox {{tmp}}/inbox --audience {AUDIENCE}")
    run("backfill")
    report_command = f"report {AS_OF} {EXAM} --name"
    assert "|80.0 " in run_and_capture(
        f"{report_command} scorecard --user {ANN_USER_HASH}"
    )
    assert "|80.0 " not in run_and_capture(
        f"{report_command} scorecard --user \"x' OR '1' = '1\""
    )
    assert "|80.0 " in run_and_capture(
        f"learner-report --learner {ANN_USER_HASH} {AS_OF} {EXAM} --target {{tmp}}/ann"
    )
    assert len(list((tmp_path / "ann" / "report").iterdir())) == 9

    assert "|31 " in run_and_capture(
        f"{report_command} ingest_success_rate --inbox {{tmp}}/inbox --audience x"
    )
    validate_command = (
        f"{report_command} validate_shakyo_requests --inbox {{tmp}}/inbox"
    )
    assert "|true " in run_and_capture(f"{validate_command} --audience {AUDIENCE}")
    with pytest.raises(SystemExit, match="--audience"):
        run(validate_command)

    profile = {
        USER: ANN_USER_HASH,
        "target_exam_date": date(2026, 9, 6),
        "created_at": at("06-01 00:00"),
    }
    write_parquet(tmp_path / "profiles.parquet", DIM_USER, [profile])
    run("register-users")
    run("load-profiles --files {tmp}/profiles.parquet")
    assert "|2026-09-06" in run_and_capture(f"{report_command} cohort_standing")

    # Two dummy questions. The learner always selects choice 1 and self-reports 80% as correct.
    header = ",".join(QUESTION_BANK.names)
    (tmp_path / "old.csv").write_text(f"{header}\n8,,Why?,a,b,c,d,e,2,\n")
    (tmp_path / "bank.csv").write_text(f"{header}\n7,,Which?,a,b,c,d,e,1,\n")
    answer_ids = [row.answer_id for row in warehouse.read(FACT_ANSWER).collect()]
    choices = [
        dict(pick_id=n, answer_id=key, bank_id=7, choice=1)
        for n, key in enumerate(answer_ids)
    ]
    write_parquet(tmp_path / "picks.parquet", ANSWER_CHOICES, choices)
    run("load-bank --bank {tmp}/old.csv")
    assert "|Why? " in run_and_capture(f"{report_command} sample_questions")
    run("load --table answer_choices --files {tmp}/picks.parquet")
    run("grade --bank {tmp}/bank.csv --output {tmp}/rates")
    rates = spark.read.parquet(str(tmp_path / "rates")).collect()
    assert set(rates) == {(ANN_USER_HASH, 30, 6, 0.2), (None, 30, 6, 0.2)}
    assert [row.id for row in warehouse.read(DIM_QUESTION).collect()] == [7]


def test_streaming_pipeline_end_to_end(warehouse, run, monkeypatch):
    monkeypatch.setattr(cli, "now", lambda: at("07-01 12:00"))
    for job in ("stream-ingest", "stream-rate-limit"):
        run(f"{job} --inbox {{tmp}}/inbox --audience {AUDIENCE}")
    for command in (
        "stream-refresh",
        "stream-fences",
        "stream-counts",
        "stream-scores",
    ):
        run(command)
    run(f"refresh {AS_OF} --live-fences")
    assert warehouse.read(FACT_ANSWER).count() == 30
    assert get_request_rates(warehouse).first().n_requests == 31
    assert [row.n_answers for row in DAILY_COUNTS.current(warehouse).collect()] == [
        10
    ] * 3
    assert read_live_scores(warehouse).first().expected_score == 80.0


def test_nonexistent_location_fails_without_creating_files(run, tmp_path):
    missing_path = tmp_path / "nowhere"
    with pytest.raises(SystemExit, match="no warehouse"):
        run("refresh", str(missing_path))
    with pytest.raises(ValueError, match="no backups"):
        run("restore --backups {tmp}/absent", str(missing_path))
    with pytest.raises(SystemExit, match="no live fences"):
        run("refresh --live-fences")
    assert not missing_path.exists()
