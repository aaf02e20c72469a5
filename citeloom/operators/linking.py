"""Record linkage between arXiv and INSPIRE, and resolution of references to stored papers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions import marc
from citeloom.functions.filenames import base_name, pdf_name
from citeloom.functions.identifiers import (
    normalize_doi,
    normalize_eprint_id,
    extract_year,
)
from citeloom.functions.text import remove_prefix, null_if_empty, words
from citeloom.operators.citations import (
    distinct_citation_pairs,
    filter_by_stored_citer,
    count_citations_by_target,
)
from citeloom.operators.graphs import cluster_nodes
from citeloom.operators.inspire import filter_live_records
from citeloom.operators.titles import best_matches
from citeloom.operators.versions import get_first_records
from citeloom.runtime.scratch import materialize
from citeloom.runtime.skew import spread_join, ensure_parallelism


def link_sources(inspire_papers: DataFrame, arxiv_papers: DataFrame) -> DataFrame:
    """Return each paper's `inspire_id` and `arxiv_id`, with a `status` of `both`, `inspire_only` or `arxiv_only`.

    A full outer join would shuffle all papers with a null e-print id to one task, so this unions
    a left join and an anti join instead.
    """
    inspire_keys = inspire_papers.select(
        F.expr("id AS inspire_id"), normalize_eprint_id("arxiv_id").alias("id")
    )
    arxiv_keys = arxiv_papers.selectExpr("id", "id AS arxiv_id")
    inspire_links = spread_join(inspire_keys, arxiv_keys, "id", "left").selectExpr(
        "inspire_id",
        "arxiv_id",
        "IF(arxiv_id IS NULL, 'inspire_only', 'both') AS status",
    )
    arxiv_only = arxiv_keys.join(
        inspire_keys.select("id").distinct(), "id", "left_anti"
    )
    return inspire_links.union(
        arxiv_only.selectExpr("NULL", "arxiv_id", "'arxiv_only'")
    )


def unified_catalog(
    arxiv_papers: DataFrame,
    arxiv_authors: DataFrame,
    inspire_papers: DataFrame,
    inspire_authors: DataFrame,
    inspire_references: DataFrame,
) -> DataFrame:
    """Merge both sources into one row per linked paper, preferring arXiv values and falling back to INSPIRE."""

    def build_metadata(
        papers: DataFrame, authors: DataFrame, date_col: str, source: str
    ) -> DataFrame:
        with_author_counts = papers.join(
            authors.groupBy("paper_id").count().toDF("id", "n_authors"), "id", "left"
        )
        metadata = F.struct(
            null_if_empty("title").alias("title"),
            null_if_empty("doi").alias("doi"),
            extract_year(date_col).alias("pub_year"),
            "n_authors",
        )
        return with_author_counts.select(
            F.expr(f"id AS {source}_id"), metadata.alias(source)
        )

    citation_counts = count_citations_by_target(
        filter_by_stored_citer(
            inspire_papers, distinct_citation_pairs(inspire_references)
        )
    )
    inspire_metadata = build_metadata(
        inspire_papers, inspire_authors, "publication_date", "inspire"
    )
    inspire_metadata = inspire_metadata.join(
        citation_counts.toDF("inspire_id", "n_citations"), "inspire_id", "left"
    )
    linked = spread_join(
        link_sources(inspire_papers, arxiv_papers),
        inspire_metadata,
        "inspire_id",
        "left",
    )
    return spread_join(
        linked,
        build_metadata(arxiv_papers, arxiv_authors, "created", "arxiv"),
        "arxiv_id",
        "left",
    ).selectExpr(
        "inspire_id",
        "arxiv_id",
        *(
            f"coalesce(arxiv.{col}, inspire.{col}) AS {col}"
            for col in ("title", "doi", "pub_year")
        ),
        "coalesce(arxiv.n_authors, inspire.n_authors, 0) AS n_authors",
        "IF(inspire_id IS NULL, NULL, coalesce(n_citations, 0)) AS n_citations",
    )


def link_by_title(
    inspire_papers: DataFrame,
    arxiv_papers: DataFrame,
    threshold: float = 0.8,
    min_words: int = 4,
) -> DataFrame:
    """Match each INSPIRE paper that has no e-print id to the arXiv paper with the most similar title words.

    Titles with fewer than `min_words` distinct words, such as "Erratum", are never matched.
    """

    def tokenize_titles(papers: DataFrame) -> DataFrame:
        return ensure_parallelism(papers.select("id", "title"), "id").select(
            "id", F.array_distinct(words("title")).alias("words")
        )

    unlinked = inspire_papers.filter("coalesce(arxiv_id, '') = ''")
    matches = best_matches(
        tokenize_titles(unlinked), tokenize_titles(arxiv_papers), threshold, min_words
    )
    return matches.toDF("inspire_id", "arxiv_id", "similarity")


def resolve_references(payloads: DataFrame, papers: DataFrame) -> DataFrame:
    """Resolve references without an INSPIRE id, which are dropped on load, by `eprint` id and then by `doi`.

    Uses the first version of each record and returns one row per such reference field, with the
    smallest matching paper id as `ref_id`.
    """
    reference_fields = f"""transform({marc.fields("999")}, (f, i) -> struct(
        i AS field_no,
        exists({marc.subfields("f", "0")}, value -> value <> '') AS has_id,
        {marc.first_subfield("f", "r")} AS eprint,
        {marc.first_subfield("f", "a")} AS doi))"""
    records = filter_live_records(payloads).selectExpr(
        "id",
        "page_id",
        "pos",
        f"filter({reference_fields}, r -> NOT r.has_id) AS fields",
    )
    references = materialize(
        get_first_records(records).selectExpr("id", "inline(fields)")
    ).withColumns(
        {
            "eprint": null_if_empty(normalize_eprint_id("eprint")),
            "doi": normalize_doi(remove_prefix("doi", "doi:")),
        }
    )
    for key_col, key_expr in (
        ("eprint", normalize_eprint_id("arxiv_id")),
        ("doi", normalize_doi("doi")),
    ):
        references = spread_join(
            references,
            papers.groupBy(key_expr.alias(key_col)).agg(
                F.expr(f"min(id) AS by_{key_col}")
            ),
            key_col,
            "left",
        )
    return references.selectExpr(
        "id",
        "field_no",
        "coalesce(by_eprint, by_doi) AS ref_id",
        "CASE WHEN by_eprint IS NOT NULL THEN 'eprint' WHEN by_doi IS NOT NULL THEN 'doi' END AS matched_by",
    )


def eprint_citations(files: DataFrame, arxiv_papers: DataFrame) -> DataFrame:
    """Return distinct (`id`, `cited_id`) pairs from files with `file_path` and `mentions`, excluding self-citations.

    A file's mentions are attributed to every e-print whose PDF name matches the file's base name.
    """
    mentions = files.select(
        base_name("file_path").alias("name"), F.explode("mentions").alias("cited_id")
    ).distinct()
    pdf_names = arxiv_papers.select("id", pdf_name("id").alias("name"))
    return (
        spread_join(mentions, pdf_names, "name")
        .filter("id <> cited_id")
        .select("id", "cited_id")
    )


def with_catalog_status(
    citations: DataFrame, inspire_papers: DataFrame, references: DataFrame
) -> DataFrame:
    """Add a `status` to citations between e-prints: `known` to INSPIRE, `new` to it, or `unlinked`.

    `unlinked` means that at least one of the two e-prints has no INSPIRE entry.
    """
    id_mapping = inspire_papers.select(
        "id", normalize_eprint_id("arxiv_id").alias("eprint")
    ).dropna()
    eprint_refs = spread_join(references, id_mapping, "id").selectExpr(
        "eprint AS id", "ref_id"
    )
    known_pairs = (
        spread_join(eprint_refs, id_mapping.toDF("ref_id", "cited_id"), "ref_id")
        .select("id", "cited_id")
        .distinct()
    )
    flagged = citations.join(
        known_pairs.selectExpr("*", "true AS is_known"), ["id", "cited_id"], "left"
    )
    for id_col in ("id", "cited_id"):
        linked_ids = id_mapping.selectExpr(
            f"eprint AS {id_col}", f"true AS has_{id_col}"
        ).distinct()
        flagged = spread_join(flagged, linked_ids, id_col, "left")
    status = "CASE WHEN is_known THEN 'known' WHEN has_id AND has_cited_id THEN 'new' ELSE 'unlinked' END AS status"
    return flagged.selectExpr("id", "cited_id", status)


def same_work_clusters(arxiv_papers: DataFrame, inspire_papers: DataFrame) -> DataFrame:
    """Cluster arXiv and INSPIRE entries that are transitively connected by shared e-print ids or DOIs.

    Entries that share an identifier are each linked to the smallest of them rather than pairwise.
    """
    arxiv_entries = arxiv_papers.selectExpr(
        "'arxiv' AS source", "id", "id AS eprint", "doi"
    )
    inspire_entries = inspire_papers.select(
        F.lit("inspire"), "id", normalize_eprint_id("arxiv_id"), "doi"
    )
    entries = arxiv_entries.union(inspire_entries).select(
        "source", "id", "eprint", normalize_doi("doi").alias("doi")
    )
    entries = entries.selectExpr("*", "concat(source, ':', id) AS node")
    identifiers = entries.selectExpr(
        "node AS src",
        "explode(array(concat('e', nullif(eprint, '')), IF(doi LIKE '10.%', doi, NULL))) AS identifier",
    ).filter("identifier IS NOT NULL")
    shared_ids = (
        identifiers.groupBy("identifier")
        .agg(F.expr("min(src) AS dst"), F.expr("count(*) AS n"))
        .filter("n > 1")
    )
    edges = materialize(
        spread_join(identifiers, shared_ids, "identifier")
        .filter("src <> dst")
        .select("src", "dst")
    )
    clusters = cluster_nodes(entries.select("source", "id", "node"), edges)
    return clusters.selectExpr(
        "source", "id", "group AS cluster_id", "size AS n_entries"
    )
