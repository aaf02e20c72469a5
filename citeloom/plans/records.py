"""Add, refresh and delete papers in the citation catalogue by id.

Every job takes a single id, a one-column DataFrame of ids, or an `id_file` with one id per line. Papers,
authors and references are updated in one atomic commit, so an interrupted job leaves no partial changes.
Incoming references belong to the citing papers and are never modified.
"""

import logging
from collections.abc import Mapping
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators import inspire
from citeloom.operators.attempts import resolve_fetches
from citeloom.operators.inspire import THEORY_SUBJECTS, Subjects
from citeloom.operators.lookups import find_undated_papers
from citeloom.operators.versions import (
    filter_accepted,
    prefilter_papers,
    compute_net_changes,
    new_entries,
    materialize_entries,
)
from citeloom.runtime.narrowing import prefilter_by_keys
from citeloom.runtime.scratch import (
    materialize,
    materialize_counting,
    tidy,
    write_and_read_parquet,
)
from citeloom.runtime.skew import spread_join
from citeloom.sources.corpus import Corpus
from citeloom.sources.folders import build_id_table, write_lines
from citeloom.sources.servers import RecordSource
from citeloom.sources.tables import empty_table

log = logging.getLogger(__name__)

_FAILURE_REASON_EXPR = """CASE WHEN http_status IS NULL THEN 'unanswered'
                   WHEN http_status <> 200 THEN 'http_error'
                   WHEN NOT well_formed THEN 'corrupt'
                   ELSE 'no_record' END"""


@tidy
def download_records(
    ids: DataFrame, source: RecordSource, document_folder: str
) -> DataFrame:
    """Download one document per distinct id to a new Parquet folder, without modifying any corpus."""
    ids = build_id_table(ids.sparkSession, ids)
    return write_and_read_parquet(
        resolve_fetches(ids, source.fetch(ids)), document_folder, large_values=True
    )


@tidy
def add_records(
    spark: SparkSession,
    corpus_folder: str,
    source: RecordSource,
    ids: str | DataFrame | None = None,
    id_file: str | None = None,
    subjects: Subjects = THEORY_SUBJECTS,
) -> DataFrame:
    """Fetch records, append those that are accepted and not yet stored, and return the failed fetches.

    A record is stored under its own id, even if that differs from the requested id.
    """
    corpus = Corpus(spark, corpus_folder)
    fetched = _fetch_entries(build_id_table(spark, ids, id_file), source, subjects)
    appended, _ = new_entries(fetched, corpus.table("inspire_papers"))
    _commit_fetch_results(corpus, fetched, appended)
    return _get_failed_fetches(fetched)


@tidy
def refresh_papers(
    spark: SparkSession,
    corpus_folder: str,
    source: RecordSource,
    ids: str | DataFrame | None = None,
    id_file: str | None = None,
    subjects: Subjects = THEORY_SUBJECTS,
) -> DataFrame:
    """Re-fetch and upsert papers. Return the failed fetches, whose papers are left unchanged.

    A paper is deleted from the corpus if its new record is no longer accepted.
    """
    corpus = Corpus(spark, corpus_folder)
    fetched = _fetch_entries(build_id_table(spark, ids, id_file), source, subjects)
    papers = prefilter_papers(
        corpus.table("inspire_papers"),
        fetched.selectExpr("explode(array(id, record_id)) AS id"),
    )
    successful_ids = fetched.filter("id IS NOT NULL").selectExpr("record_id AS id")
    appended, _ = new_entries(fetched, papers.join(successful_ids, "id", "left_anti"))
    _commit_fetch_results(
        corpus,
        fetched,
        appended,
        removed=successful_ids.join(papers, "id", "left_semi"),
    )
    return _get_failed_fetches(fetched)


@tidy
def delete_papers(
    spark: SparkSession,
    corpus_folder: str,
    ids: str | DataFrame | None = None,
    id_file: str | None = None,
) -> DataFrame:
    """Delete papers with their authors and outgoing references. Return the ids that were not found."""
    corpus = Corpus(spark, corpus_folder).require()
    ids = build_id_table(spark, ids, id_file)
    papers = prefilter_papers(corpus.table("inspire_papers"), ids)
    txn = corpus.begin_feed("inspire")
    txn.append("inspire_removed", papers.join(ids, "id", "left_semi"))
    txn.commit()
    return ids.join(papers, "id", "left_anti")


@tidy
def apply_requests(
    corpus: Corpus,
    requests: DataFrame,
    source: RecordSource,
    subjects: Subjects = THEORY_SUBJECTS,
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Apply the net effect of the ordered `add`, `refresh` and `delete` requests in a single commit."""
    requests = requests.filter(
        "kind IN ('add', 'refresh', 'delete') AND paper_id IS NOT NULL"
    )
    requests = materialize(
        requests.selectExpr("request_id", "kind", "paper_id AS record_id")
    )
    fetch_requests = requests.filter("kind <> 'delete'")
    fetched = _fetch_entries(
        fetch_requests.selectExpr("record_id AS id").distinct(), source, subjects
    )
    successful_fetches = fetched.filter("id IS NOT NULL").select(
        "record_id", "id", "rejection"
    )
    resolved_requests = spread_join(fetch_requests, successful_fetches, "record_id")
    refreshed = resolved_requests.filter("kind = 'refresh'").select(requests.columns)
    removals = requests.filter("kind = 'delete'").union(refreshed)
    removed, net_inserts = compute_net_changes(
        removals.selectExpr("record_id AS id", "request_id"),
        filter_accepted(resolved_requests).select("id", "request_id", "record_id"),
        corpus.table("inspire_papers"),
    )
    _commit_fetch_results(
        corpus,
        fetched,
        fetched.join(materialize(net_inserts), "record_id", "left_semi"),
        removed,
        notes,
    )


def repair_dateless_papers(
    spark: SparkSession,
    corpus_folder: str,
    source: RecordSource,
    list_folder: str,
    subjects: Subjects = THEORY_SUBJECTS,
) -> DataFrame:
    """Write the ids of papers without a publication date, refresh them, and return each paper's `outcome`."""
    ids = find_undated_papers(
        Corpus(spark, corpus_folder).require().table("inspire_papers")
    )
    write_lines(ids, list_folder)
    failed = refresh_papers(spark, corpus_folder, source, ids, subjects=subjects)
    papers = (
        Corpus(spark, corpus_folder)
        .overview("inspire")
        .selectExpr("*", "true AS stored")
    )
    results = ids.join(
        failed.selectExpr("record_id AS id", "true AS failed"), "id", "left"
    ).join(papers, "id", "left")
    return results.selectExpr(
        "id",
        """CASE WHEN failed THEN 'fetch_failed'
                WHEN stored IS NULL THEN 'removed'
                WHEN publication_date IS NULL THEN 'still_dateless'
                ELSE 'dated' END AS outcome""",
        "publication_date",
        "datestamp",
        "coalesce(n_authors, 0) AS n_authors",
        "coalesce(n_references, 0) AS n_references",
    )


@tidy
def crawl_missing_citations(
    spark: SparkSession,
    corpus_folder: str,
    source: RecordSource,
    subjects: Subjects = THEORY_SUBJECTS,
) -> DataFrame:
    """Crawl cited papers that are missing from the corpus breadth-first, until a round adds no papers.

    Each round is one commit and follows only the references of the papers added in the previous round.
    No id is requested twice, and failures are recorded in `inspire_failed_fetches`. Returns the
    added papers with the round that added them as `round_no`.
    """
    corpus = Corpus(spark, corpus_folder).require()
    start_version, frontier = corpus.version, None
    requested_ids = empty_table(spark, "id string")
    added_ids = empty_table(spark, "id string, round_no int")
    for round_no in count(1):
        missing, n_missing = materialize_counting(
            _find_missing_cited_ids(corpus, frontier).join(
                requested_ids, "id", "left_anti"
            )
        )
        if not n_missing:
            break
        fetched = _fetch_entries(missing, source, subjects)
        frontier, n_added = new_entries(fetched, corpus.table("inspire_papers"))
        _commit_fetch_results(corpus, fetched, frontier)
        if not n_added:
            break
        requested_ids = requested_ids.union(missing)
        added_ids = added_ids.union(frontier.selectExpr("id", str(round_no)))
    return added_ids.join(
        corpus.overview("inspire", start_version).filter("added"), "id"
    ).drop("added")


def _find_missing_cited_ids(
    corpus: Corpus, citing_papers: DataFrame | None
) -> DataFrame:
    """Return the ids cited by `citing_papers` (all papers if None) that are missing from the corpus.

    The tables are prefiltered by key, so a small `citing_papers` costs only a few lookups.
    """
    papers = corpus.table("inspire_papers").select("id")
    references = corpus.table("inspire_references")

    def get_cited_ids(ids: DataFrame, reference_rows: DataFrame) -> DataFrame:
        return build_id_table(
            corpus.spark,
            spread_join(reference_rows, ids, "id", "left_semi").select("ref_id"),
        )

    if citing_papers is None:
        return get_cited_ids(papers, references).join(papers, "id", "left_anti")
    cited_ids = materialize(
        get_cited_ids(
            citing_papers.select("id"),
            prefilter_by_keys(references, "id", citing_papers.select("id")),
        )
    )
    return cited_ids.join(prefilter_papers(papers, cited_ids), "id", "left_anti")


def _fetch_entries(
    ids: DataFrame, source: RecordSource, subjects: Subjects
) -> DataFrame:
    """Fetch and parse one entry per requested `record_id`. Its `id` is null if and only if the fetch failed."""
    documents = resolve_fetches(ids, source.fetch(ids)).select(
        "record_id", "fetch_id", "http_status", "body"
    )
    return materialize_entries(
        inspire.build_inspire_entries(
            inspire.parse_document_payloads(documents), subjects
        )
    )


def _get_failed_fetches(fetched: DataFrame) -> DataFrame:
    return fetched.filter("id IS NULL").selectExpr(
        "record_id", "http_status", f"{_FAILURE_REASON_EXPR} AS reason"
    )


def _commit_fetch_results(
    corpus: Corpus,
    fetched: DataFrame,
    appended: DataFrame,
    removed: DataFrame | None = None,
    notes: Mapping[str, Any] | None = None,
) -> None:
    """Commit deletions, new entries and failed fetches in a single transaction."""
    tables = inspire.table_rows(appended) | {
        "inspire_failed_fetches": _get_failed_fetches(fetched)
    }
    if removed is not None:
        tables["inspire_removed"] = removed
    txn = corpus.begin_feed("inspire")
    txn.append_all(tables)
    txn.commit(notes)
    if n_failed := txn.n_rows["inspire_failed_fetches"]:
        log.warning(
            "%d records could not be fetched; the table inspire_failed_fetches lists them.",
            n_failed,
        )
