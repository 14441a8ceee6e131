"""Tests that each corpus query with a SQL definition returns the same rows as that definition."""

import duckdb
import pytest

from auditsift.definitions import build_definition_sql
from auditsift.llm.decontamination import document_contamination
from auditsift.llm.inputs import SCHEMAS
from auditsift.llm.near_duplicates import document_duplicates
from auditsift.llm.quality import document_quality
from auditsift.llm.url_filter import page_url_verdicts
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "query",
    [document_quality, document_duplicates, document_contamination, page_url_verdicts],
)
def test_query_matches_sql_definition(spark, tables, query):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS FROM read_parquet('{tables}/sf0.01/{name}.parquet')"
        )
    expected = connection.sql(build_definition_sql(query.__name__))
    result_df = query(spark, f"{tables}/sf0.01")

    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
