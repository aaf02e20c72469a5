"""Citation graph analytics: counts, neighbors, histories and structure.

`references` is the raw stored table, including duplicates, self-references, and IDs that are null
or match no stored paper. `citations` is the cleaned subset returned by `stored_citations`. The data
can be heavily skewed, as one paper may receive or make a large share of all references. Rows are
therefore pre-aggregated or deduplicated by pair before being shuffled on a single ID, and joins on
either endpoint are skew-aware.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.identifiers import extract_year
from citeloom.operators import graphs
from citeloom.runtime.ordering import top_n_per_group
from citeloom.runtime.skew import spread_join


def distinct_citation_pairs(references: DataFrame) -> DataFrame:
    """Return the distinct pairs of citing `id` and non-null `ref_id`."""
    return references.filter("ref_id IS NOT NULL").distinct()


def filter_by_stored_citer(papers: DataFrame, pairs: DataFrame) -> DataFrame:
    return spread_join(pairs, papers.select("id"), "id", "left_semi")


def stored_citations(papers: DataFrame, references: DataFrame) -> DataFrame:
    """Return the distinct (`id`, `ref_id`) pairs between stored papers, excluding self-citations."""
    pairs = filter_by_stored_citer(
        papers, distinct_citation_pairs(references.filter("id <> ref_id"))
    )
    return spread_join(
        pairs, papers.selectExpr("id AS ref_id"), "ref_id", "left_semi"
    ).select("id", "ref_id")


def paper_years(papers: DataFrame) -> DataFrame:
    """Return each paper's `id` and `pub_year`, which is null unless the publication date starts with a year."""
    return papers.select("id", extract_year("publication_date").alias("pub_year"))


def count_citations_by_target(pairs: DataFrame) -> DataFrame:
    """Return the `id` and `n_citations` of each cited paper."""
    return pairs.groupBy(F.expr("ref_id AS id")).agg(F.expr("count(*) AS n_citations"))


def citation_counts(papers: DataFrame, references: DataFrame) -> DataFrame:
    """Return each paper's `id`, `title` and `n_citations`, counting distinct stored citers, including itself."""
    counts = count_citations_by_target(
        filter_by_stored_citer(papers, distinct_citation_pairs(references))
    )
    return papers.join(counts, "id", "left").selectExpr(
        "id", "title", "coalesce(n_citations, 0) AS n_citations"
    )


def most_cited_entries(entries: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` most cited entries, counting only citations within `entries`. IDs must be unique.

    Entries and their references share one aggregation, so the input is scanned once and no join is needed.
    """
    exploded = entries.selectExpr(
        "title", "posexplode(concat(array(id), array_distinct(ref_ids))) AS (nth, id)"
    )
    counts = exploded.groupBy("id").agg(
        F.expr("max(IF(nth = 0, title, NULL)) AS title"),
        F.expr("count_if(nth > 0) AS n_citations"),
        F.expr("min(nth) = 0 AS is_paper"),
    )
    top_cited = counts.filter("is_paper").orderBy(F.desc("n_citations"), "id").limit(n)
    return top_cited.selectExpr(
        "row_number() OVER (ORDER BY n_citations DESC, id) AS place",
        "id",
        "title",
        "n_citations",
    )


def citation_neighbors(
    papers: DataFrame, references: DataFrame, ids: DataFrame
) -> DataFrame:
    """Return the papers that each `id` `cites` or is `cited_by`, with titles for those that are stored."""
    bidirectional_edges = references.filter("ref_id IS NOT NULL").selectExpr(
        "stack(2, id, 'cites', ref_id, ref_id, 'cited_by', id) AS (id, direction, other_id)"
    )
    neighbors = spread_join(
        bidirectional_edges, ids.select("id"), "id", "left_semi"
    ).distinct()
    with_titles = spread_join(
        neighbors, papers.selectExpr("id AS other_id", "title"), "other_id", "left"
    )
    return with_titles.select("id", "direction", "other_id", "title")


def missing_cited_papers(papers: DataFrame, references: DataFrame) -> DataFrame:
    """Return the IDs cited by stored papers but missing from `papers`, with `n_citing` and a rank in `place`.

    Ties share a rank. Ranks are computed from a histogram of the counts. The distinct counts sum to
    at most the number of references N, so the histogram has fewer than sqrt(2N) rows, small enough
    for an unpartitioned window and a broadcast join.
    """
    counts = count_citations_by_target(
        filter_by_stored_citer(papers, distinct_citation_pairs(references))
    )
    missing = counts.join(papers, "id", "left_anti").toDF("ref_id", "n_citing")
    ranks = (
        missing.groupBy("n_citing")
        .count()
        .selectExpr(
            "n_citing", "1 + sum(count) OVER (ORDER BY n_citing DESC) - count AS place"
        )
    )
    return missing.join(F.broadcast(ranks), "n_citing").select(
        "ref_id", "n_citing", "place"
    )


def citations_per_year(papers: DataFrame, references: DataFrame) -> DataFrame:
    """Count citations from other stored papers by cited `id` and `citing_year`. The cited paper need not be stored."""
    known_years = paper_years(papers).filter("pub_year IS NOT NULL")
    pairs = spread_join(
        distinct_citation_pairs(references.filter("id <> ref_id")), known_years, "id"
    )
    return (
        pairs.groupBy("ref_id", "pub_year")
        .count()
        .toDF("id", "citing_year", "n_citations")
    )


def citation_history(papers: DataFrame, references: DataFrame) -> DataFrame:
    """Return each paper's citations per year, with the running total `n_so_far` and the paper's `age` that year."""
    yearly_counts = citations_per_year(papers, references).join(
        paper_years(papers), "id"
    )
    return yearly_counts.selectExpr(
        "id",
        "citing_year",
        "n_citations",
        "sum(n_citations) OVER (PARTITION BY id ORDER BY citing_year) AS n_so_far",
        "citing_year - pub_year AS age",
    )


def top_cited_per_year(
    papers: DataFrame, references: DataFrame, n: int = 10
) -> DataFrame:
    """Return the `n` most cited stored papers for each citing year."""
    yearly_counts = citations_per_year(papers, references).join(
        papers, "id", "left_semi"
    )
    top_cited = top_n_per_group(yearly_counts, "citing_year", "n_citations DESC, id", n)
    return top_cited.join(papers, "id").select(
        "citing_year", "place", "id", "title", "n_citations"
    )


def citation_pagerank(papers: DataFrame, citations: DataFrame) -> DataFrame:
    """Compute each paper's PageRank `score`, normalized to a mean of 1."""
    return graphs.pagerank(
        papers.selectExpr("id AS node"), citations.toDF("src", "dst")
    ).toDF("id", "score")


def citation_components(papers: DataFrame, citations: DataFrame) -> DataFrame:
    """Return each paper's connected component, labeled by its minimum ID, and the component's size."""
    components = graphs.cluster_nodes(
        papers.selectExpr("id AS node"), citations.toDF("src", "dst")
    )
    return components.toDF("id", "component", "n_papers")


def citation_ancestry(
    papers: DataFrame, citations: DataFrame, ids: DataFrame
) -> DataFrame:
    """Return all papers reachable from the stored papers in `ids`, with the nearest `start_id` and its `distance`."""
    start_nodes = papers.join(ids, "id", "left_semi").selectExpr(
        "id AS node", "struct(0 AS distance, id AS start_id) AS label"
    )
    next_label_expr = "struct(label.distance + 1 AS distance, label.start_id)"
    return graphs.spread_least(
        citations.toDF("src", "dst"), start_nodes, next_label_expr
    ).selectExpr("node AS id", "label.*")


def citation_cycles(citations: DataFrame) -> DataFrame:
    """Return the papers in citation cycles, grouped into strongly connected components labeled by minimum ID.

    The search exploits the fact that catalog IDs increase over time and papers mostly cite older ones.
    """
    numeric_order_expr = "concat(lpad(length(node), 10, '0'), node)"
    components = graphs.strong_components(
        citations.toDF("src", "dst"), numeric_order_expr
    )
    return graphs.label_groups(components).toDF("id", "group_id", "n_papers")
