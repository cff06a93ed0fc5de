"""Reader for a manually maintained YAML topic list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studymart.schemas import DIM_TOPIC
from studymart.sources import files


def read_topic_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the file's ``topics`` as rows of the topic dimension.

    Each entry requires ``id``, ``major``, ``minor``, ``weight`` and ``target_pass_rate``. Entries
    are deduplicated by ID, keeping the last occurrence.
    """
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "reading a YAML topic list needs the PyYAML package"
        ) from error

    document = yaml.safe_load(files.read_text(spark, path)) or {}
    try:
        topics = {
            row[0]: row for row in map(_parse_topic_entry, document.get("topics") or [])
        }
    except KeyError as error:
        raise ValueError(f"{path}: a topic lacks the key {error}") from error
    return spark.createDataFrame(list(topics.values()), DIM_TOPIC.schema)


def _parse_topic_entry(entry: dict) -> tuple:
    labels = (str(entry[key]) for key in ("id", "major", "minor"))
    return (*labels, float(entry["weight"]), float(entry["target_pass_rate"]))
