"""Compare queries that have a SQL equivalent with the results of that SQL in DuckDB."""

import duckdb
import pytest

from citeloom.llm import queries
from tests.support.sessions import assert_same_rows

SQL_BY_QUERY = {
    queries.archived_pages: queries.ARCHIVED_PAGES_SQL,
    queries.repeated_lines: queries.REPEATED_LINES_SQL,
    queries.repeated_passages: queries.REPEATED_PASSAGES_SQL,
    queries.source_divergence: queries.SOURCE_DIVERGENCE_SQL,
    queries.word_variants: queries.WORD_VARIANTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_duckdb_sql(spark, data_root, query):
    data_dir = data_root / "sf0.001"
    result_df = query(spark, str(data_dir))
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(str(data_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(SQL_BY_QUERY[query])
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
