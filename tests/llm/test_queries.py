"""Tests for the predefined queries on the sample corpus."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from studymart.llm import queries, queries_sql
from tests.support import assert_same_table, run_duckdb_query

SQL_BY_QUERY = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION_SQL,
    queries.near_duplicate_groups: queries_sql.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_same_table(
        query(spark, sample_dir), run_duckdb_query(sample_dir, SQL_BY_QUERY[query])
    )


@pytest.mark.parametrize(
    ("query", "table", "is_right"),
    [
        (queries.document_languages, "documents", "lang_pred = lang"),
        (queries.document_quality, "labels", "predicted = quality"),
    ],
)
def test_classifier_accuracy_on_held_out_documents(
    spark, sample_dir, query, table, is_right
):
    held_out_df = query(spark, sample_dir).filter("held_out")
    labeled_df = held_out_df.join(
        queries.read_table(spark, sample_dir, table), "doc_id"
    )
    assert labeled_df.agg(avg(expr(is_right).cast("int"))).first()[0] > 0.96


def test_trigram_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    held_out_df = queries.document_likelihoods(spark, sample_dir).filter("held_out")
    assert held_out_df.agg(F.sum("score") > F.sum("base_score")).first()[0]
