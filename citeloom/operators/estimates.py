"""Approximate statistics computed from mergeable sketches, whose size is bounded regardless of row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.citations import (
    distinct_citation_pairs,
    filter_by_stored_citer,
    paper_years,
    count_citations_by_target,
)
from citeloom.runtime.scratch import materialize
from citeloom.runtime.skew import salt_hot_keys, spread_join, ensure_parallelism

# A HyperLogLog sketch with 2^k registers has a standard error of 1.04 / sqrt(2^k). Per-year sketches
# are few and can be precise (0.6% error), while per-paper sketches must stay small (2.3% error).
YEAR_SKETCH_LG_K = 15
REACH_SKETCH_LG_K = 11


def approx_authors_per_year(papers: DataFrame, authors: DataFrame) -> DataFrame:
    """Estimate the number of distinct authors per publication year, both yearly and cumulative."""
    author_hashes = authors.filter("last_name <> ''").selectExpr(
        "paper_id AS id", "xxhash64(last_name, first_name) AS author"
    )
    yearly_sketches = (
        spread_join(author_hashes, paper_years(papers).dropna(), "id")
        .groupBy("pub_year")
        .agg(F.expr(f"hll_sketch_agg(author, {YEAR_SKETCH_LG_K}) AS authors"))
    )
    return yearly_sketches.selectExpr(
        "pub_year",
        "hll_sketch_estimate(authors) AS n_authors",
        "hll_sketch_estimate(hll_union_agg(authors) OVER (ORDER BY pub_year)) AS n_authors_so_far",
    )


def approx_citation_quantiles(
    papers: DataFrame, references: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of citation counts per publication year."""
    counts = count_citations_by_target(
        filter_by_stored_citer(
            papers, distinct_citation_pairs(references.filter("id <> ref_id"))
        )
    )
    quantiles = f"percentile_approx(coalesce(n_citations, 0), array(0.5, 0.9, 0.99), {round(1 / rank_error)}) AS p"
    return (
        paper_years(papers)
        .dropna()
        .join(counts, "id", "left")
        .groupBy("pub_year")
        .agg(F.expr("count(*) AS n_papers"), F.expr(quantiles))
        .selectExpr("pub_year", "n_papers", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )


def approx_most_referenced(
    references: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the `ref_id`s that account for more than `min_share` of the reference rows, with estimated counts.

    The frequent-items sketch never undercounts, and here overcounts by at most a quarter of `min_share`.
    Only sketches are shuffled, and they are merged in two stages so that no single task receives them all.
    """
    top_k = round(2 / min_share)
    sketches = (
        references.filter("ref_id IS NOT NULL")
        .groupBy(F.expr("spark_partition_id() DIV 256"))
        .agg(
            F.expr(f"approx_top_k_accumulate(ref_id, {5 * top_k}) AS sketch"),
            F.expr("count(*) AS n"),
        )
    )
    # Group by a constant so that empty input yields no rows; Spark fails when combining zero sketches.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {5 * top_k}) AS sketch"),
        F.expr("sum(n) AS n"),
    )
    frequent_items = merged.selectExpr(
        "n", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    return frequent_items.filter(f"count > {min_share} * n").selectExpr(
        "item AS ref_id", "count AS n_rows"
    )


def approx_citation_reach(
    papers: DataFrame, citations: DataFrame, max_hops: int = 3
) -> DataFrame:
    """Estimate how many other papers cite each paper, directly or transitively, within `max_hops` hops.

    As in HyperANF (Boldi et al., 2011), each paper keeps a sketch of itself and every paper that reaches
    it, and each iteration merges in the sketches of its citing papers. Paths are never enumerated.
    """
    edges = ensure_parallelism(
        citations.union(papers.selectExpr("id", "id AS ref_id")), "ref_id"
    )
    cited_id = F.expr("ref_id AS id")
    sketches = edges.groupBy(cited_id).agg(
        F.expr(f"hll_sketch_agg(xxhash64(id), {REACH_SKETCH_LG_K}) AS sketch")
    )
    salted_edges = salt_hot_keys(edges, "id")
    for _ in range(max_hops - 1):
        sketches = (
            salted_edges.join(materialize(sketches))
            .groupBy(cited_id)
            .agg(F.expr("hll_union_agg(sketch) AS sketch"))
        )
    return sketches.selectExpr("id", "hll_sketch_estimate(sketch) - 1 AS reach")
