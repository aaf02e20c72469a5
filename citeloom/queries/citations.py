"""Citation graph queries."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.feeds import INSPIRE
from citeloom.operators import citations, communities, estimates, related, versions
from citeloom.queries import inputs
from citeloom.queries.inputs import CITATIONS_SQL
from citeloom.sources.tables import read_table, read_tables

_YEARS_SQL = """years AS (
    SELECT id, title, try_cast(regexp_extract(publication_date, '^[0-9]{4}') AS INT) AS year FROM inspire_papers
)"""


def _read_papers_and_references(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "inspire_papers", "inspire_references")


def top_cited_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most cited theory papers, computed directly from the raw MARC pages."""
    entries = versions.filter_accepted(
        INSPIRE.entries(inputs.pages(spark, data_dir, "inspire"))
    )
    return citations.most_cited_entries(
        versions.get_first_records(
            entries.select("id", "page_id", "pos", "title", "ref_ids")
        )
    )


CITATION_COUNTS_SQL = """
SELECT p.id, p.title, count(DISTINCT citing.id) AS n_citations
FROM inspire_papers p
LEFT JOIN inspire_references r ON r.ref_id = p.id
LEFT JOIN inspire_papers citing ON citing.id = r.id
GROUP BY p.id, p.title
"""


def citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored papers that cite each stored paper."""
    return citations.citation_counts(*_read_papers_and_references(spark, data_dir))


CITATION_NEIGHBORS_SQL = """
WITH neighbors AS (
    SELECT id, 'cites' AS direction, ref_id AS other_id FROM inspire_references WHERE ref_id IS NOT NULL
    UNION SELECT ref_id, 'cited_by', id FROM inspire_references
)
SELECT n.*, p.title
FROM neighbors n LEFT JOIN inspire_papers p ON p.id = n.other_id
WHERE n.id IN (SELECT paper_id FROM paper_requests WHERE kind = 'neighbors')
"""


def citation_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outgoing and incoming citations of the papers in `neighbors` requests."""
    ids = inputs.read_requested_ids(spark, data_dir, "neighbors")
    return citations.citation_neighbors(
        *_read_papers_and_references(spark, data_dir), ids
    )


MISSING_CITED_PAPERS_SQL = """
SELECT ref_id, count(DISTINCT id) AS n_citing, rank() OVER (ORDER BY count(DISTINCT id) DESC) AS place
FROM inspire_references JOIN inspire_papers USING (id)
WHERE ref_id IS NOT NULL AND ref_id NOT IN (SELECT id FROM inspire_papers)
GROUP BY ref_id
"""


def missing_cited_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cited ids missing from the corpus, ranked by number of citing papers."""
    return citations.missing_cited_papers(*_read_papers_and_references(spark, data_dir))


CITATION_HISTORY_SQL = f"""
WITH {CITATIONS_SQL}, {_YEARS_SQL}
SELECT cited.id, citing.year AS citing_year, count(*) AS n_citations,
       (sum(count(*)) OVER (PARTITION BY cited.id ORDER BY citing.year))::BIGINT AS n_so_far,
       citing.year - cited.year AS age
FROM citations c JOIN years citing ON citing.id = c.id JOIN years cited ON cited.id = c.ref_id
WHERE citing.year IS NOT NULL
GROUP BY cited.id, cited.year, citing.year
"""


def citation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly and cumulative citation counts for each paper."""
    return citations.citation_history(*_read_papers_and_references(spark, data_dir))


TOP_CITED_PER_YEAR_SQL = f"""
WITH {CITATIONS_SQL}, {_YEARS_SQL}
SELECT citing.year AS citing_year,
       (row_number() OVER (PARTITION BY citing.year ORDER BY count(*) DESC, cited.id))::INT AS place,
       cited.id, cited.title, count(*) AS n_citations
FROM citations c JOIN years citing ON citing.id = c.id JOIN years cited ON cited.id = c.ref_id
WHERE citing.year IS NOT NULL
GROUP BY citing.year, cited.id, cited.title
QUALIFY place <= 10
"""


def top_cited_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most cited papers for each citing year."""
    return citations.top_cited_per_year(*_read_papers_and_references(spark, data_dir))


COCITED_PAPERS_SQL = f"""
WITH {CITATIONS_SQL}
SELECT a.ref_id AS id, b.ref_id AS other_id, count(*) AS n_together,
       (row_number() OVER (PARTITION BY a.ref_id ORDER BY count(*) DESC, b.ref_id))::INT AS place
FROM citations a JOIN citations b ON a.id = b.id AND a.ref_id <> b.ref_id
GROUP BY a.ref_id, b.ref_id HAVING count(*) >= 2
QUALIFY place <= 10
"""


def cocited_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten papers most often co-cited with each paper."""
    _, edges = inputs.load_citation_graph(spark, data_dir)
    return related.cocited_papers(edges)


COUPLED_PAPERS_SQL = """
WITH members AS (
    SELECT DISTINCT id, ref_id FROM inspire_references JOIN inspire_papers USING (id) WHERE ref_id <> id
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM members
)
SELECT a.id AS id_a, b.id AS id_b, count(*) AS n_shared, count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.ref_id = b.ref_id AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size HAVING n_shared >= 3 AND similarity >= 0.5
"""


def coupled_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of papers whose reference lists have high Jaccard similarity (bibliographic coupling)."""
    return related.coupled_papers(*_read_papers_and_references(spark, data_dir))


def citation_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each paper's PageRank in the citation graph."""
    return citations.citation_pagerank(*inputs.load_citation_graph(spark, data_dir))


def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the citation graph's connected components, exposing papers disconnected from the largest one."""
    return citations.citation_components(*inputs.load_citation_graph(spark, data_dir))


def citation_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all papers transitively cited by the papers in `neighbors` requests, with their distance."""
    ids = inputs.read_requested_ids(spark, data_dir, "neighbors")
    return citations.citation_ancestry(
        *inputs.load_citation_graph(spark, data_dir), ids
    )


def citation_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of papers that form citation cycles."""
    _, edges = inputs.load_citation_graph(spark, data_dir)
    return citations.citation_cycles(edges)


def citation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each paper to a community in the citation graph."""
    return communities.citation_communities(
        *inputs.load_citation_graph(spark, data_dir)
    )


def approx_citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of citation counts per publication year."""
    return estimates.approx_citation_quantiles(
        *_read_papers_and_references(spark, data_dir)
    )


def approx_most_referenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cited ids that account for over 0.1% of reference rows, with estimated counts."""
    return estimates.approx_most_referenced(
        read_table(spark, data_dir, "inspire_references")
    )


def approx_citation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many papers transitively cite each paper within three hops."""
    return estimates.approx_citation_reach(*inputs.load_citation_graph(spark, data_dir))
