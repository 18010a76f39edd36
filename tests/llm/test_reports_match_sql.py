"""Tests that reports with an equivalent SQL query return the same rows as that query."""

import pytest

from tests.comparing import assert_matches_sql
from tests.llm.corpora import make_edge_case_documents, read_rows, write_corpus
from wardsight.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.substring_dedup: queries_sql.REPEATED_WINDOWS,
    queries.line_dedup: queries_sql.TEXTS_WITHOUT_TEMPLATES,
    queries.jaccard_join: queries_sql.JACCARD_COMPONENTS,
}


@pytest.mark.parametrize("report", SQL_BY_QUERY, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, medium_tables, tmp_path, report):
    edge_cases = [
        {**row, "doc_id": -i}
        for i, row in enumerate(make_edge_case_documents(), start=1)
    ]
    corpus_dir = write_corpus(tmp_path, read_rows(medium_tables) + edge_cases)
    assert_matches_sql(report(spark, corpus_dir), corpus_dir, SQL_BY_QUERY[report])
