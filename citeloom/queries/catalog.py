"""Lookup, record linkage and data quality queries over the arXiv and INSPIRE catalogues."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.feeds import FEEDS
from citeloom.operators import inspire, linking, lookups, quality, trends
from citeloom.plans import reports, search
from citeloom.queries import inputs
from citeloom.queries.inputs import WHITESPACE_SQL
from citeloom.runtime.scratch import new_scratch_folder
from citeloom.sources.tables import CORPUS_COLUMNS, read_table, read_tables

LOOKUP_PAPERS_SQL = """
SELECT r.request_id, r.paper_id AS id, p.id IS NOT NULL AS found, p.* EXCLUDE (id)
FROM paper_requests r LEFT JOIN arxiv_papers p ON p.id = r.paper_id
WHERE r.kind = 'lookup'
"""


def lookup_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored e-print for each `lookup` request, with a `found` flag."""
    requests = inputs.read_requests(spark, data_dir, "lookup").selectExpr(
        "request_id", "paper_id AS id"
    )
    return lookups.lookup_papers(read_table(spark, data_dir, "arxiv_papers"), requests)


DATELESS_PAPERS_SQL = "SELECT id FROM inspire_papers WHERE publication_date IS NULL"


def dateless_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of INSPIRE papers without a publication date, and write them as a list for the refresh job."""
    return reports.write_dateless_list(
        spark,
        inputs.create_seeded_corpus(spark, data_dir).folder,
        new_scratch_folder(spark, "dateless"),
    )


_BOTH_CATALOGUES_SQL = """papers AS (
    SELECT 'arxiv' AS source, id, title FROM arxiv_papers
    UNION ALL SELECT 'inspire', id, title FROM inspire_papers
), author_rows AS (
    SELECT 'arxiv' AS source, paper_id AS id, last_name, first_name FROM arxiv_authors
    UNION ALL SELECT 'inspire', paper_id, last_name, first_name FROM inspire_authors
)"""

PAPER_AUTHORS_SQL = f"""
WITH {_BOTH_CATALOGUES_SQL}, lists AS (
    SELECT source, id, count(*) AS n,
           list(struct_pack(last_name, first_name) ORDER BY last_name NULLS FIRST, first_name NULLS FIRST) AS authors
    FROM author_rows GROUP BY ALL
)
SELECT source, id, title, coalesce(authors, []) AS authors, coalesce(n, 0) AS n_authors
FROM papers LEFT JOIN lists USING (source, id)
"""


def _read_papers_and_authors(
    spark: SparkSession, data_dir: str
) -> dict[str, list[DataFrame]]:
    return {
        feed.name: read_tables(
            spark, data_dir, feed.table("papers"), feed.table("authors")
        )
        for feed in FEEDS
    }


def paper_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every paper in both catalogues with its sorted list of authors."""
    tables = _read_papers_and_authors(spark, data_dir)
    return lookups.union_by_source(
        {source: lookups.paper_authors(*pair) for source, pair in tables.items()}, "*"
    )


PAPERS_BY_AUTHOR_SQL = f"""
WITH {_BOTH_CATALOGUES_SQL}
SELECT DISTINCT r.last_name, r.first_name, source, id, title
FROM paper_requests r
JOIN author_rows a ON a.last_name = r.last_name AND (r.first_name IS NULL OR a.first_name = r.first_name)
JOIN papers USING (source, id)
WHERE r.kind = 'author'
"""


def papers_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the papers in both catalogues for each name in the `author` requests."""
    names = inputs.read_requests(spark, data_dir, "author")
    tables = _read_papers_and_authors(spark, data_dir)
    matches = lookups.union_by_source(
        {
            source: lookups.papers_by_author(*pair, names)
            for source, pair in tables.items()
        },
        "*",
    )
    return matches.select("last_name", "first_name", "source", "id", "title")


LINK_SOURCES_SQL = """
SELECT i.id AS inspire_id, a.id AS arxiv_id,
       CASE WHEN i.id IS NULL THEN 'arxiv_only' WHEN a.id IS NULL THEN 'inspire_only' ELSE 'both' END AS status
FROM inspire_papers i FULL JOIN arxiv_papers a ON a.id = regexp_replace(i.arxiv_id, '^arXiv:', '')
"""


def link_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the catalogues on arXiv id and report whether each paper appears in both or only one."""
    return linking.link_sources(
        *read_tables(spark, data_dir, "inspire_papers", "arxiv_papers")
    )


UNIFIED_CATALOG_SQL = f"""
WITH links AS ({LINK_SOURCES_SQL})
SELECT l.inspire_id, l.arxiv_id,
       coalesce(nullif(a.title, ''), nullif(i.title, '')) AS title,
       coalesce(nullif(a.doi, ''), nullif(i.doi, '')) AS doi,
       coalesce(try_cast(regexp_extract(a.created, '^[0-9]{{4}}') AS INT),
                try_cast(regexp_extract(i.publication_date, '^[0-9]{{4}}') AS INT)) AS pub_year,
       coalesce(nullif((SELECT count(*) FROM arxiv_authors WHERE paper_id = a.id), 0),
                (SELECT count(*) FROM inspire_authors WHERE paper_id = i.id)) AS n_authors,
       CASE WHEN i.id IS NOT NULL THEN (
           SELECT count(DISTINCT r.id) FROM inspire_references r JOIN inspire_papers USING (id) WHERE r.ref_id = i.id
       ) END AS n_citations
FROM links l LEFT JOIN arxiv_papers a ON a.id = l.arxiv_id LEFT JOIN inspire_papers i ON i.id = l.inspire_id
"""


def unified_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the papers of both catalogues as one denormalized table and read it back."""
    return reports.write_unified_catalog(
        spark,
        inputs.create_seeded_corpus(spark, data_dir).folder,
        new_scratch_folder(spark, "catalog"),
    )


LINK_BY_TITLE_SQL = """
WITH titles AS (
    SELECT true AS wanted, id, title FROM inspire_papers WHERE coalesce(arxiv_id, '') = ''
    UNION ALL SELECT false, id, title FROM arxiv_papers
), words AS (
    SELECT DISTINCT wanted, id, lower(unnest(regexp_extract_all(title, '[A-Za-z0-9]+'))) AS word FROM titles
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY wanted, id) AS size FROM words QUALIFY size >= 4
), pairs AS (
    SELECT i.id AS inspire_id, a.id AS arxiv_id, count(*) / (i.size + a.size - count(*)) AS similarity
    FROM sized i JOIN sized a USING (word) WHERE i.wanted AND NOT a.wanted GROUP BY i.id, a.id, i.size, a.size
)
SELECT * FROM pairs WHERE similarity >= 0.8
QUALIFY row_number() OVER (PARTITION BY inspire_id ORDER BY similarity DESC, arxiv_id) = 1
"""


def link_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each INSPIRE paper without an arXiv id to an e-print by Jaccard similarity of their titles."""
    return linking.link_by_title(
        *read_tables(spark, data_dir, "inspire_papers", "arxiv_papers")
    )


def resolve_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve harvested references that have no INSPIRE id to stored papers."""
    payloads = inspire.parse_page_payloads(inputs.pages(spark, data_dir, "inspire"))
    return linking.resolve_references(
        payloads, read_table(spark, data_dir, "inspire_papers")
    )


def same_work_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the records of both catalogues that describe the same work."""
    return linking.same_work_clusters(
        *read_tables(spark, data_dir, "arxiv_papers", "inspire_papers")
    )


CORPUS_AUDIT_SQL = f"""
WITH {_BOTH_CATALOGUES_SQL}, faults(finding, paper_id) AS (
    SELECT source || '_orphan_author', id FROM author_rows ANTI JOIN papers USING (source, id)
    UNION ALL SELECT source || '_no_author', id FROM papers ANTI JOIN author_rows USING (source, id)
    UNION ALL SELECT 'orphan_reference', id FROM inspire_references ANTI JOIN inspire_papers USING (id)
    UNION ALL SELECT 'null_reference', id FROM inspire_references WHERE ref_id IS NULL
    UNION ALL SELECT 'dangling_reference', id FROM inspire_references
              WHERE ref_id IS NOT NULL AND ref_id NOT IN (SELECT id FROM inspire_papers)
    UNION ALL SELECT 'self_reference', id FROM inspire_references WHERE ref_id = id
    UNION ALL (SELECT 'repeated_reference', id FROM inspire_references WHERE ref_id IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY id, ref_id) > 1)
)
SELECT finding, paper_id, count(*) AS n_rows FROM faults GROUP BY ALL
"""


def corpus_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned rows, missing authors and invalid references in the five tables."""
    return quality.audit_corpus(
        **{table: read_table(spark, data_dir, table) for table in CORPUS_COLUMNS}
    )


CATEGORY_TRENDS_SQL = f"""
WITH dated AS (
    SELECT left(created, 7) AS month, regexp_extract_all(categories, '[^{WHITESPACE_SQL}]+') AS names
    FROM arxiv_papers WHERE regexp_matches(created, '^[0-9]{{4}}-(0[1-9]|1[0-2])')
), listed AS (
    SELECT month, unnest(list_distinct(names)) AS category, names[1] AS main,
           12 * left(month, 4)::INT + right(month, 2)::INT AS month_no
    FROM dated
)
SELECT month, category, count(*) AS n_papers, count(*) FILTER (category = main) AS n_primary,
       (SELECT count(*) FROM listed e
        WHERE e.category = l.category AND e.month_no BETWEEN l.month_no - 11 AND l.month_no) AS n_last_12
FROM listed l GROUP BY month, category, month_no
"""


def category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count e-prints per month and category, with a trailing twelve-month total."""
    return trends.category_trends(read_table(spark, data_dir, "arxiv_papers"))


BEST_HITS_SQL = r"""
WITH occurrences AS (
    SELECT id, lower(unnest(regexp_extract_all(concat_ws(' ', title, abstract), '[A-Za-z0-9]+'))) AS word
    FROM inspire_papers
), postings AS (
    SELECT id, word, count(*) AS f, sum(count(*)) OVER (PARTITION BY id) AS length,
           count(*) OVER (PARTITION BY word) AS n
    FROM occurrences GROUP BY id, word
), totals AS (
    SELECT count(*) AS n_papers, (SELECT count(*) FROM occurrences) / count(*) AS mean_length FROM inspire_papers
), searched AS (
    SELECT DISTINCT id AS query_id, lower(unnest(regexp_extract_all(title, '[A-Za-z0-9]+'))) AS word
    FROM inspire_papers WHERE id IN (SELECT paper_id FROM paper_requests WHERE kind = 'neighbors')
), scored AS (
    SELECT query_id, id,
           sum(ln(1 + (n_papers - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length)))
               AS score
    FROM searched JOIN postings USING (word), totals WHERE id <> query_id GROUP BY query_id, id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id)::INT AS place, id, score
FROM scored QUALIFY place <= 10
"""


def search_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten BM25 matches for the title of each paper in the `neighbors` requests, excluding itself."""
    corpus = inputs.create_seeded_corpus(spark, data_dir)
    index_folder = new_scratch_folder(spark, "index")
    search.write_index(spark, corpus.folder, index_folder)
    query_papers = corpus.table("inspire_papers").join(
        inputs.read_requested_ids(spark, data_dir, "neighbors"), "id", "left_semi"
    )
    return search.search_papers(
        spark,
        index_folder,
        query_papers.selectExpr("id AS query_id", "title AS text"),
        skip_own_id=True,
    )
