import csv
import itertools
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from studymart.operators.questions import sample_question_per_learner, sample_questions
from studymart.plans import questions
from studymart.schemas import QUESTION_BANK
from studymart.sources.question_bank import read_question_bank
from tests.support import collect_by_key, collect_records


def write_question_bank(path, rows, line_end="\n", encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [QUESTION_BANK.names, *rows]
        )
    return str(path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, line_end):
    special_chars = [
        "",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "問",
        "\ufeff",
    ]
    texts = sorted(
        {"".join(chars) for chars in itertools.product(special_chars, repeat=3)}
    )
    rows = [
        [question_id, *[text] * 7, "1", text] for question_id, text in enumerate(texts)
    ]
    bank_df, _ = read_question_bank(
        spark, write_question_bank(tmp_path / "bank.csv", rows, line_end)
    )
    actual = {
        key: {row["context"], row["question"], *row["choices"], row["explanation"]}
        for key, row in collect_by_key(bank_df, "id").items()
    }
    assert actual == {question_id: {text} for question_id, text in enumerate(texts)}


def test_rejects_rows_without_integer_answer(spark, tmp_path, caplog):
    raw_answers = [
        "3",
        " +4 ",
        "-0",
        "007",
        "",
        "b",
        "2,4",
        "3.0",
        "３",
        "\t1",
        "1\n",
        str(2**63),
    ]
    rows = [
        [question_id, *"cqabcde", value, "why"]
        for question_id, value in enumerate(raw_answers)
    ]
    bank_df, rejected_df = read_question_bank(
        spark, write_question_bank(tmp_path / "bank.csv", rows)
    )
    assert dict(bank_df.select("id", "answer").collect()) == {0: 3, 1: 4, 2: 0, 3: 7}
    assert rejected_df.count() == 8
    assert "set aside 8 rows" in caplog.text


def test_reads_files_with_mixed_line_endings_and_bom(spark, tmp_path):
    write_question_bank(tmp_path / "plain.csv", [[1, *"cqabcde", 1, "why"]])
    write_question_bank(
        tmp_path / "spreadsheet.csv", [[2, *"cqabcde", 1, "why"]], "\r\n", "utf-8-sig"
    )
    bank_df, _ = read_question_bank(spark, str(tmp_path))
    assert dict(bank_df.select("id", "explanation").collect()) == {1: "why", 2: "why"}


def test_missing_or_empty_bank_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_question_bank(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(ValueError, match="no usable question"):
        read_question_bank(spark, write_question_bank(tmp_path / "empty.csv", []))


@pytest.fixture
def bank(spark):
    return spark.range(40).selectExpr(
        "id * id * id AS id", "'q' AS question", "array('a') AS choices", "1L AS answer"
    )


def test_sampling_is_deterministic_and_uniform_over_sparse_ids(spark, bank):
    learners_df = spark.range(20_000).selectExpr("string(id) AS user_id_hash")

    def sample_question_ids(questions_df, seed):
        return dict(
            sample_question_per_learner(questions_df, learners_df, seed)
            .select("user_id_hash", "id")
            .collect()
        )

    baseline = sample_question_ids(bank, 7)
    counts = Counter(baseline.values())
    assert (len(baseline), len(counts)) == (20_000, 40)
    assert all(400 < n < 600 for n in counts.values())
    assert sample_question_ids(bank.repartition(3), 7) == baseline
    assert 400 < len(sample_question_ids(bank, 8).items() & baseline.items()) < 600
    with pytest.raises(ValueError, match="no question"):
        sample_question_ids(bank.limit(0), 7)


def test_every_registered_learner_gets_a_valid_question(spark, awkward_dir):
    sampled = collect_by_key(
        questions.sample_questions(spark, awkward_dir), "user_id_hash"
    )
    assert len(sampled) == 10
    assert {(row["id"], row["answer"]) for row in sampled.values()} <= {
        (0, 1),
        (3, 2),
        (6, -9),
    }


def test_sample_has_no_duplicates(bank):
    assert len(collect_by_key(sample_questions(bank, 10), "id")) == 10
    assert collect_records(sample_questions(bank, 5, 1)) == collect_records(
        sample_questions(bank.repartition(3), 5, 1)
    )
