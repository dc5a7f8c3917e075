"""Check the corpus reports against their reference SQL queries."""

import pytest

from clickweir.llm import queries, report_sql
from tests.helpers import assert_rows, records, run_sql

REFERENCE_SQL = {
    queries.benchmark_contamination: report_sql.BENCHMARK_CONTAMINATION_SQL,
    queries.similar_document_groups: report_sql.SIMILAR_DOCUMENT_GROUPS_SQL,
    queries.duplicate_embeddings: report_sql.DUPLICATE_EMBEDDINGS_SQL,
}


@pytest.mark.slow
@pytest.mark.parametrize("report", REFERENCE_SQL)
def test_report_matches_reference_sql(spark, medium_tables, report):
    actual = report(spark, medium_tables)
    expected = run_sql(medium_tables, REFERENCE_SQL[report])

    assert actual.columns == expected.column_names
    assert_rows(actual, records(expected))
