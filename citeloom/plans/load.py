"""Load feed pages into the corpus."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.feeds import FeedConfig
from citeloom.operators.versions import (
    LARGE_COLUMNS,
    filter_accepted,
    new_entries,
    materialize_entries,
    get_superseding_entries,
    with_outcome,
)
from citeloom.runtime.narrowing import prefilter_by_keys
from citeloom.runtime.scratch import materialize, tidy
from citeloom.sources.corpus import Corpus
from citeloom.sources.pages import read_pages

_PAGE_COLUMNS = ("state", "token", "error_code", "broken_body")
_LOCATION_COLUMNS = ("page_id", "file_path", "pos")


@tidy
def load_files(
    spark: SparkSession,
    page_folder: str | None,
    corpus_folder: str,
    feed: FeedConfig,
    dry_run: bool = False,
) -> DataFrame:
    """Append the new papers from a folder of saved responses to a corpus, creating it if absent.

    `feed` defines how records are parsed and which are accepted; use `build_inspire_feed(subjects)` to
    select other subjects. Stored papers are never updated, so the load is idempotent. A dry run writes
    nothing to the corpus. In both modes, the result has each record's `outcome`.
    """
    if not page_folder:
        raise ValueError("A load or dry run needs a folder of saved pages.")
    corpus = Corpus(spark, corpus_folder)
    pages = read_pages(spark, page_folder)
    papers = corpus.table(feed.table("papers"))
    if dry_run:
        return with_outcome(
            materialize(feed.entries(pages).drop(*LARGE_COLUMNS)), papers, dry_run=True
        )
    entries = load_pages(corpus, feed, pages)
    return with_outcome(
        entries.filter("pos IS NOT NULL").drop(
            *LARGE_COLUMNS, *_PAGE_COLUMNS, "entry_no"
        ),
        papers,
    )


def load_pages(
    corpus: Corpus,
    feed: FeedConfig,
    pages: DataFrame,
    notes: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Append the new papers from `pages` in one transaction, and return all entries. The XML is parsed once."""
    entries = materialize_entries(feed.entries(pages, keep_pages=True))
    entries_to_add, _ = new_entries(entries, corpus.table(feed.table("papers")))
    txn = corpus.begin_feed(feed.name)
    txn.append_all(rows_to_append(corpus, feed, entries_to_add, entries))
    txn.commit(notes)
    return entries


def rows_to_append(
    corpus: Corpus, feed: FeedConfig, entries_to_add: DataFrame, entries: DataFrame
) -> dict[str, DataFrame]:
    """Return each table's rows for `entries_to_add`, plus the malformed `entries` not yet quarantined."""
    malformed = build_quarantine_rows(entries)
    location_hash = f"xxhash64({', '.join(_LOCATION_COLUMNS)})"
    quarantined = prefilter_by_keys(
        corpus.table(feed.table("set_aside")),
        location_hash,
        malformed.selectExpr(location_hash),
    )
    join_condition = [
        malformed[name].eqNullSafe(quarantined[name]) for name in _LOCATION_COLUMNS
    ]
    return feed.table_rows(entries_to_add) | {
        feed.table("set_aside"): malformed.join(
            quarantined, join_condition, "left_anti"
        )
    }


def build_quarantine_rows(entries: DataFrame) -> DataFrame:
    """Return malformed pages and records without an id, with a `reason`. Expects entries parsed with `keep_pages`."""
    return entries.filter(
        "IF(pos IS NULL, state = 'corrupt', rejection = 'malformed')"
    ).selectExpr(
        "page_id",
        "file_path" if "file_path" in entries.columns else "NULL AS file_path",
        "pos",
        "identifier",
        "IF(pos IS NULL, 'ill_formed_page', 'no_payload_or_id') AS reason",
        "broken_body AS body",
    )


@tidy
def merge_revisions(
    spark: SparkSession, pages: DataFrame, corpus_folder: str, feed: FeedConfig
) -> DataFrame:
    """Apply the revisions and deletion notices in `pages`, which a regular load ignores.

    Upserts the latest version of each paper in one transaction. A paper whose latest version is not
    accepted is deleted. Returns the resulting papers, each marked `kept`, `updated` or `inserted`.
    """
    corpus = Corpus(spark, corpus_folder)
    base_version = corpus.version
    papers_before = corpus.table(feed.table("papers"))
    latest_entries = materialize(
        get_superseding_entries(feed.entries(pages), papers_before)
    )
    txn = corpus.begin_feed(feed.name)
    txn.append_all(
        feed.table_rows(filter_accepted(latest_entries))
        | {feed.table("removed"): latest_entries}
    )
    txn.commit()
    outcome = F.expr(
        "CASE WHEN NOT added THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END"
    )
    papers_after = corpus.overview(feed.name, base_version).join(
        papers_before.selectExpr("id", "true AS was_stored"), "id", "left"
    )
    return papers_after.withColumn("outcome", outcome).drop("added", "was_stored")
