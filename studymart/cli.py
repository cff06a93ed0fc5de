"""Run a job on a warehouse: ``python -m studymart JOB LOCATION [options]``.

Jobs that pseudonymise data read the salt from the STUDYMART_SALT environment variable to keep it
out of process lists and shell history.
"""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from studymart import rules
from studymart.functions.dates import to_utc, start_of_day, now
from studymart.jobs import (
    analyse,
    backup,
    dimensions,
    publish,
    quality,
    refresh,
    rotate,
    train,
)
from studymart.jobs.deploy import get_calendar_range, deploy
from studymart.jobs.grading import grade_choices, load_question_bank
from studymart.jobs.ingest import ingest
from studymart.models.exam_score import build_exam_features
from studymart.operators import projection
from studymart.operators.facts import filter_by_learner, scan_user_answers
from studymart.operators.salts import build_hash_mapping
from studymart.operators.scores import compute_weekly_score
from studymart.plans import dashboard, logs, models, questions, scores, statistics
from studymart.schemas import (
    ANSWER_CHOICES,
    ANSWER_LOG,
    DIM_DATE,
    DIM_TOPIC,
    DIM_USER,
    EVENT_KINDS,
    EXAM_RESULTS,
    FACT_ANSWER,
    FACT_SHAKYO,
    SHAKYO_LOG,
    AUXILIARY_TABLES,
    USER,
)
from studymart.session import build_session
from studymart.sources import catalog
from studymart.sources.generations import read_with_schema_evolution
from studymart.sources.requests import read_payloads, stream_payloads
from studymart.sources.topic_list import read_topic_list
from studymart.sources.warehouse import Warehouse
from studymart.streaming.daily_count import stream_daily_count
from studymart.streaming.ingest import stream_ingest
from studymart.streaming.quartiles import TIME_FENCES, stream_time_quartiles
from studymart.streaming.rate_limit import stream_rate_limit
from studymart.streaming.refresh import stream_refresh
from studymart.streaming.runner import read_log_stream
from studymart.streaming.scores import stream_expected_score

# A job returns a DataFrame to show or write, a streaming query to await, a success flag, or None.
JobResult = DataFrame | StreamingQuery | bool | None
Job = Callable[[Warehouse, Namespace], JobResult]


def _moment(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


_REPORTS = {
    name: report
    for module in (scores, dashboard, statistics, models, logs, questions)
    for name, report in inspect.getmembers(module, inspect.isfunction)
    if report.__module__ == module.__name__ and not name.startswith("_")
}

_SIDE_TABLES = {table.name: table for table in AUXILIARY_TABLES}

_OPTIONS = {
    "--as-of": {
        "type": _moment,
        "help": "the run time, UTC unless it says otherwise; default now",
    },
    "--audience": {"required": True, "help": "the audience that tokens must name"},
    "--backups": {"required": True, "help": "the location of the daily backups"},
    "--bank": {"required": True, "help": "the CSV files of the question bank"},
    "--correct-only": {"action": "store_true", "help": "leave wrong answers out"},
    "--curve": {"choices": projection.CURVES, "default": "linear"},
    "--day": {
        "type": date.fromisoformat,
        "action": "append",
        "help": "a day; default all",
    },
    "--days": {"type": int, "default": rules.LOOKBACK_DAYS, "help": "the lookback"},
    "--every": {
        "help": "the batch interval, such as '1 hour'; by default, catch up and stop"
    },
    "--exam-date": {"type": date.fromisoformat, "required": True},
    "--files": {"required": True, "help": "the Parquet files to load"},
    "--held-out-from": {"type": date.fromisoformat, "required": True},
    "--inbox": {"required": True, "help": "the folder of JSON-lines request files"},
    "--learner": {"required": True, "help": "the learner's pseudonym"},
    "--live-fences": {
        "action": "store_true",
        "help": "flag by the fences of stream-fences",
    },
    "--name": {
        "required": True,
        "choices": _REPORTS,
        "metavar": "NAME",
        "help": "%(choices)s",
    },
    "--output": {
        "help": "a new folder for all rows as Parquet; by default, some are shown"
    },
    "--prefix": {"help": "the start of the two database names"},
    "--query": {"required": True, "help": "SQL over the mart's tables and views"},
    "--salt-version": {
        "type": int,
        "required": True,
        "help": "the number of the new salt",
    },
    "--since": {
        "type": _moment,
        "required": True,
        "help": "when the hourly refreshes began",
    },
    "--table": {"required": True, "choices": _SIDE_TABLES},
    "--target": {"required": True, "help": "the location to write to"},
    "--test": {
        "choices": [
            "anova",
            "log_anova",
            "kruskal_wallis",
            "contrasts",
            "normality",
            "cv_ranking",
        ],
        "default": "anova",
    },
    "--topics": {"required": True, "help": "the YAML topic list"},
    "--user": {"help": "one learner's pseudonym; default all learners"},
}

_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    """Register a job and its CLI options. Options in square brackets are always optional."""

    def register(job: Job) -> Job:
        _JOBS[name] = (job, options)
        return job

    return register


def _get_salt(env_var: str = "STUDYMART_SALT") -> str:
    if not os.environ.get(env_var):
        raise SystemExit(f"set the environment variable {env_var}")
    return os.environ[env_var]


def _read_answer_stream(warehouse: Warehouse) -> DataFrame:
    return read_log_stream(warehouse.spark, ANSWER_LOG, warehouse.path(ANSWER_LOG))


@_register_job("deploy", "--topics", "--exam-date", "--prefix")
def _deploy(warehouse: Warehouse, args: Namespace) -> None:
    """Create the tables and views, and load the topic and date dimensions."""
    deploy(
        warehouse,
        read_topic_list(warehouse.spark, args.topics),
        args.exam_date,
        args.prefix,
    )


@_register_job("ingest", "--inbox", "--audience")
def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest request files into the raw logs and quarantine invalid requests."""
    ingest(args.inbox, warehouse, args.audience, _get_salt())


@_register_job("load", "--table", "--files")
def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite one of the auxiliary tables used by reports."""
    table = _SIDE_TABLES[args.table]
    warehouse.recover(table)
    warehouse.rewrite(
        table, read_with_schema_evolution(warehouse.spark, table, args.files)
    )


@_register_job("load-profiles", "--files")
def _load_profiles(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert learner names and exam dates into the user dimension."""
    profiles = read_with_schema_evolution(warehouse.spark, DIM_USER, args.files)
    dimensions.load_user_profiles(warehouse, profiles)


@_register_job("load-bank", "--bank")
def _load_bank(warehouse: Warehouse, args: Namespace) -> None:
    """Overwrite the stored questions with a CSV question bank."""
    load_question_bank(warehouse, args.bank)


@_register_job("grade", "--bank", "--output")
def _grade(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Grade the loaded choices against the question bank and report self-grading mismatch rates."""
    choices = warehouse.read(ANSWER_CHOICES)
    facts = warehouse.read(FACT_ANSWER)
    return grade_choices(args.bank, choices, facts, warehouse)


@_register_job("refresh", "--as-of", "--days", "--live-fences")
def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Merge log records within the lookback window into the fact tables."""
    if args.live_fences and warehouse.is_empty(TIME_FENCES.table):
        raise SystemExit("there are no live fences; run stream-fences first")
    quartiles = TIME_FENCES.current(warehouse) if args.live_fences else None
    refresh.refresh_mart(
        warehouse, warehouse, args.as_of, args.days, quartiles=quartiles
    )


@_register_job("backfill")
def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the fact tables from the full log history."""
    refresh.backfill(warehouse, warehouse)


@_register_job("register-users")
def _register_users(warehouse: Warehouse, args: Namespace) -> None:
    """Add the learners found in the logs to the user dimension."""
    dimensions.register_users(warehouse, warehouse)


@_register_job("check", "--exam-date")
def _check(warehouse: Warehouse, args: Namespace) -> bool:
    """Write the data quality report and exit with status 1 if any check fails."""
    tables = {
        t: warehouse.read(t) for kind in EVENT_KINDS for t in (kind.log, kind.fact)
    }
    topics = warehouse.read(DIM_TOPIC)
    users = warehouse.read(DIM_USER)
    return quality.check_quality(
        tables, topics, users, get_calendar_range(args.exam_date), warehouse
    )


@_register_job("publish", "--as-of")
def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Write the dashboard tables."""
    tables = map(warehouse.read, (FACT_ANSWER, FACT_SHAKYO, DIM_TOPIC, DIM_DATE))
    publish.publish_dashboard(*tables, args.as_of, warehouse.location)


@_register_job("sql", "--query", "--as-of", "--output")
def _sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Query the mart's tables and views by their unqualified names."""
    prefix = f"{catalog.default_prefix(warehouse)}_adhoc"
    catalog.create_layers(warehouse, prefix)
    catalog.register_views(warehouse, prefix, args.as_of)
    with catalog.inside_mart(warehouse.spark, prefix):
        return warehouse.spark.sql(args.query)


@_register_job(
    "report",
    "--name",
    "--as-of",
    "--exam-date",
    "--user",
    "[--inbox]",
    "[--audience]",
    "--output",
)
def _report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a report on the mart or on request files. Model reports hold out the last 30 days."""
    report = _REPORTS[args.name]
    settings = vars(args) | {"held_out_from": args.as_of - timedelta(rules.RECENT_DAYS)}
    params = settings.keys() & inspect.signature(report).parameters
    if "inbox" in params and not (args.inbox and args.audience):
        raise SystemExit(f"{args.name} needs --inbox and --audience")
    df = report(
        warehouse.spark, warehouse.location, **{key: settings[key] for key in params}
    )
    if args.user and USER not in df.columns:
        raise SystemExit(f"{args.name} has no rows per learner")
    # Spark pushes the predicate down to the scan when other learners can't affect the result.
    return filter_by_learner(df, args.user)


@_register_job(
    "learner-report", "--learner", "--as-of", "--exam-date", "--target", "--output"
)
def _learner_report(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Write the nine report tables for one learner and summarise them by topic."""
    report_dates = args.as_of, args.exam_date
    tables = publish.publish_learner_report(
        warehouse, args.learner, *report_dates, args.target
    )
    return publish.summarise_learner_report(tables)


@_register_job("export", "--user", "--output")
def _export(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Export the full history of clean answers."""
    return scan_user_answers(warehouse.read(FACT_ANSWER), args.user)


@_register_job("times", "--test", "--user", "--correct-only", "--output")
def _times(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Test whether answer times differ between topics, or rank topics by their variation."""
    analysis = analyse.analyse_times(
        warehouse.read(FACT_ANSWER), args.user, args.correct_only
    )
    return getattr(analysis, args.test)()


@_register_job("project", "--exam-date", "--curve", "--user", "--output")
def _project(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Project weekly scores to the exam date."""
    facts = warehouse.read(FACT_ANSWER)
    topics = warehouse.read(DIM_TOPIC)
    curve = projection.CURVES[args.curve]
    return analyse.project_scores(facts, topics, args.exam_date, args.user, curve)


@_register_job("train", "--held-out-from", "--exam-date")
def _train(warehouse: Warehouse, args: Namespace) -> None:
    """Train and save the models, skipping the exam score model if no exam results are loaded."""
    facts = warehouse.read(FACT_ANSWER)
    topics = warehouse.read(DIM_TOPIC)
    train.train_confidence_correction(
        facts, start_of_day(args.held_out_from), warehouse
    )
    train.train_recall_model(facts, start_of_day(args.held_out_from), warehouse)
    series = projection.build_weekly_series(compute_weekly_score(facts, topics))
    train.train_learning_curves(series, args.exam_date, warehouse)
    if not warehouse.is_empty(EXAM_RESULTS):
        results = warehouse.read(EXAM_RESULTS)
        examples = build_exam_features(
            results, facts, warehouse.read(FACT_SHAKYO), topics
        )
        train.train_exam_score_model(examples, args.held_out_from, warehouse)


@_register_job("backup", "--backups", "--day")
def _backup(warehouse: Warehouse, args: Namespace) -> None:
    """Export the raw logs to daily backup partitions."""
    backup.export_logs(warehouse, Warehouse(warehouse.spark, args.backups), args.day)


@_register_job("restore", "--backups")
def _restore(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild logs and facts in an empty location from the backups."""
    backup.restore(Warehouse(warehouse.spark, args.backups), warehouse)


@_register_job("restore-hourly", "--since", "--as-of", "--days")
def _restore_hourly(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the answer fact table by replaying the hourly refreshes."""
    backup.restore_hourly_mart(warehouse, warehouse, args.since, args.as_of, args.days)


@_register_job("rotate-salt", "--inbox", "--audience", "--target", "--salt-version")
def _rotate_salt(warehouse: Warehouse, args: Namespace) -> None:
    """Copy the warehouse to a new location, rehashing account IDs with STUDYMART_NEXT_SALT."""
    requests = read_payloads(warehouse.spark, args.inbox)
    mapping = build_hash_mapping(
        requests, args.audience, _get_salt(), _get_salt("STUDYMART_NEXT_SALT")
    )
    target = Warehouse(warehouse.spark, args.target)
    rotate.rotate_warehouse_salt(warehouse, mapping, target, args.salt_version)


@_register_job("stream-ingest", "--inbox", "--audience", "--every")
def _stream_ingest(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    """Ingest request files as they arrive."""
    requests = stream_payloads(warehouse.spark, args.inbox)
    return stream_ingest(requests, warehouse, args.audience, _get_salt(), args.every)


@_register_job("stream-rate-limit", "--inbox", "--audience", "--every")
def _stream_rate_limit(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    """Log accounts that exceed the per-minute rate limit."""
    requests = stream_payloads(warehouse.spark, args.inbox)
    return stream_rate_limit(
        requests, warehouse, args.audience, _get_salt(), args.every
    )


@_register_job("stream-refresh", "--days", "--every")
def _stream_refresh(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    """Incrementally refresh the fact tables from the log streams."""
    drills = read_log_stream(warehouse.spark, SHAKYO_LOG, warehouse.path(SHAKYO_LOG))
    return stream_refresh(
        _read_answer_stream(warehouse), drills, warehouse, args.every, days=args.days
    )


@_register_job("stream-fences", "--every")
def _stream_fences(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    """Incrementally update the outlier fences from the answer stream."""
    return stream_time_quartiles(_read_answer_stream(warehouse), warehouse, args.every)


@_register_job("stream-counts", "--days", "--every")
def _stream_counts(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    """Incrementally update each learner's daily answer count."""
    return stream_daily_count(
        _read_answer_stream(warehouse), warehouse, args.every, args.days
    )


@_register_job("stream-scores", "--every")
def _stream_scores(warehouse: Warehouse, args: Namespace) -> StreamingQuery:
    """Incrementally update each learner's expected score."""
    answers = _read_answer_stream(warehouse)
    topics = warehouse.read(DIM_TOPIC)
    return stream_expected_score(answers, topics, warehouse, args.every, clock=now)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="studymart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("location", help="the warehouse's folder")
        for option in options:
            flag = option.strip("[]")
            subparser.add_argument(flag, **_OPTIONS[flag]).required &= flag == option
        subparser.set_defaults(job=job, as_of=now())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified in ``argv`` and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("studymart").setLevel(logging.INFO)

    warehouse = Warehouse(build_session(), args.location)
    if args.job not in (_deploy, _restore) and not warehouse.exists():
        raise SystemExit(f"there is no warehouse at {args.location}; deploy one first")
    result = args.job(warehouse, args)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(50, truncate=False)
    return 1 if result is False else 0
