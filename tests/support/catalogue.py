"""Map each library query to the check that validates its result."""

from functools import cache
from pathlib import Path

import duckdb

from citeloom.queries import catalog, citations, corpus, feeds, files, streams
from citeloom.queries.index import QUERIES
from citeloom.sources.tables import SCHEMAS
from tests.support import bounds
from tests.support.by_hand import ReferenceResults
from tests.support.sessions import assert_same_rows

SQL_BY_QUERY = {
    catalog.category_trends: catalog.CATEGORY_TRENDS_SQL,
    catalog.corpus_audit: catalog.CORPUS_AUDIT_SQL,
    catalog.dateless_papers: catalog.DATELESS_PAPERS_SQL,
    catalog.link_by_title: catalog.LINK_BY_TITLE_SQL,
    catalog.link_sources: catalog.LINK_SOURCES_SQL,
    catalog.lookup_papers: catalog.LOOKUP_PAPERS_SQL,
    catalog.paper_authors: catalog.PAPER_AUTHORS_SQL,
    catalog.papers_by_author: catalog.PAPERS_BY_AUTHOR_SQL,
    catalog.search_papers: catalog.BEST_HITS_SQL,
    catalog.unified_catalog: catalog.UNIFIED_CATALOG_SQL,
    citations.citation_counts: citations.CITATION_COUNTS_SQL,
    citations.citation_history: citations.CITATION_HISTORY_SQL,
    citations.citation_neighbors: citations.CITATION_NEIGHBORS_SQL,
    citations.cocited_papers: citations.COCITED_PAPERS_SQL,
    citations.coupled_papers: citations.COUPLED_PAPERS_SQL,
    citations.missing_cited_papers: citations.MISSING_CITED_PAPERS_SQL,
    citations.top_cited_per_year: citations.TOP_CITED_PER_YEAR_SQL,
    corpus.create_corpus: corpus.COLUMN_PROFILE_SQL,
    corpus.delete_papers: corpus.ID_USAGE_AFTER_DELETION_SQL,
    corpus.merge_duplicate_papers: corpus.MERGED_PAPERS_SQL,
    corpus.snapshot_restore: corpus.ALL_ROWS_SQL,
    feeds.fetch_records: feeds.FETCHED_RECORDS_SQL,
    feeds.high_watermark: feeds.START_DAYS_SQL,
    files.bundle_all_months: files.MONTH_OUTCOMES_SQL,
    files.bundle_closed_months: files.CLOSED_BUNDLE_MEMBERS_SQL,
    files.classify_by_stamp: files.STAMPS_SQL,
    files.closed_months: files.CLOSED_MONTHS_SQL,
    files.keep_category_files: files.CLASSIFIED_FILES_SQL,
    files.pdf_catalog: files.PDF_CATALOG_SQL,
    files.pdf_coverage: files.PDF_COVERAGE_SQL,
    files.pending_chunks: files.PENDING_CHUNKS_SQL,
    files.storage_usage: files.STORAGE_USAGE_SQL,
    streams.stream_bundles: streams.CLOSED_BUNDLE_SIZES_SQL,
    streams.stream_citation_counts: streams.NONZERO_CITATION_COUNTS_SQL,
}

get_reference_results = cache(ReferenceResults)


def run_sql(sql: str, folder: Path) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(str(folder / f"{table}.parquet")).create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def check_result(query_name: str, columns: list[str], rows: list, folder: Path) -> None:
    """Validate a query's rows against its reference SQL, falling back to the Python reference, then a bounds check."""
    if sql := SQL_BY_QUERY.get(QUERIES[query_name]):
        expected_columns, expected_rows = run_sql(sql, folder)
        assert columns == expected_columns
        assert_same_rows(rows, expected_rows)
    elif hasattr(ReferenceResults, query_name):
        assert_same_rows(rows, getattr(get_reference_results(folder), query_name)())
    else:
        getattr(bounds, query_name)(rows, get_reference_results(folder))
