"""Test that text queries with a plain SQL equivalent match its result in DuckDB."""

import duckdb
import pytest

from cardflow.llm import queries
from cardflow.plain_sql import list_sql_queries, build_statement
from tests.support import rows


@pytest.mark.parametrize("query", list_sql_queries("cardflow.llm"))
def test_query_matches_sql_on_sample_data(spark, query, sample_dir):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(
            build_statement("cardflow.llm", query)
        ).to_arrow_table()
    result_df = getattr(queries, query)(spark, sample_dir)
    assert result_df.columns == expected.column_names
    assert rows(result_df) == rows(expected) != []
