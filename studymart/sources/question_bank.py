"""Reader for the manually maintained question bank (UTF-8 CSV with a header, RFC 4180 quoting)."""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from studymart.operators.merge import union_all
from studymart.operators.questions import parse_questions
from studymart.schemas import QUESTION_BANK
from studymart.session import run_concurrently
from studymart.sources import files

logger = logging.getLogger(__name__)

_HEADER = ",".join(QUESTION_BANK.names)


def read_question_bank(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the CSV files at ``path`` and return the parsed questions and the rejected rows.

    Field values are preserved verbatim. Because fields can span lines, each file is read by a
    single task; split a large bank across several files. Raises an error if there are no files,
    a header is unexpected, or no question is valid.
    """
    raw_dfs = [
        spark.read.csv(
            paths,
            schema=", ".join(f"{name} string" for name in QUESTION_BANK.names),
            header=True,
            multiLine=True,
            lineSep=line_ending,
            escape='"',
            charToEscapeQuoteEscaping='"',
            encoding="UTF-8",
        )
        for line_ending, paths in _group_files_by_line_ending(spark, path).items()
    ]
    if not raw_dfs:
        raise ValueError(f"{path} holds no CSV file")
    questions, rejected = parse_questions(union_all(raw_dfs))
    if questions.isEmpty():
        raise ValueError(f"{path} holds no usable question")
    if n_rejected := rejected.count():
        logger.warning(
            "%s: set aside %d rows whose id or answer is no integer", path, n_rejected
        )
    return questions, rejected


def _group_files_by_line_ending(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Validate each file's header and group the glob-escaped paths by line ending.

    When Spark auto-detects the line ending, it also normalises line breaks inside fields.
    """
    paths_by_ending = defaultdict(list)
    paths = [*map(unquote, spark.read.text(path).inputFiles())]
    heads = run_concurrently(
        spark, partial(files.read_start, spark, size=2 * len(_HEADER)), paths
    )
    for file_path, head in zip(paths, heads):
        header = head.partition(b"\n")[0]
        if (
            header.decode("utf-8-sig", "replace").replace('"', "").rstrip("\r")
            != _HEADER
        ):
            raise ValueError(f"{file_path} doesn't begin with the header {_HEADER}")
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file_path)
        paths_by_ending["\r\n" if header.endswith(b"\r") else "\n"].append(escaped_path)
    return paths_by_ending
