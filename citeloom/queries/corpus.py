"""Queries that create, load and update the stored corpus."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from citeloom.feeds import ARXIV, FEEDS, INSPIRE, FeedConfig
from citeloom.operators.lookups import union_by_source
from citeloom.operators.quality import profile_columns, id_usage
from citeloom.plans import duplicates, load, records, shipping, snapshots, sync
from citeloom.plans.harvest import harvest, harvest_report, update_corpus
from citeloom.queries import inputs
from citeloom.runtime.ordering import with_row_number
from citeloom.runtime.scratch import (
    materialize_counting,
    new_scratch_folder,
    write_and_read_parquet,
)
from citeloom.runtime.session import run_concurrently
from citeloom.sources.corpus import PAPER_ID_COLUMNS_BY_FEED, Corpus
from citeloom.sources.pages import write_pages
from citeloom.sources.servers import ReplayPageSource, PageSource, PausingPageSource
from citeloom.sources.tables import CORPUS_COLUMNS, empty_table, read_table

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column_no} AS column_no, count(*) AS n_rows,
               count(*) - count({column}) AS n_null, count(*) FILTER ({column} = '') AS n_empty
        FROM {table}"""
    for table, columns in CORPUS_COLUMNS.items()
    for column_no, column in enumerate(columns, 1)
)


def create_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a corpus from the five tables, repeat the call to exercise idempotency, and profile each table by name."""
    folder = new_scratch_folder(spark, "corpus")
    snapshots.create_corpus(
        spark,
        folder,
        {table: read_table(spark, data_dir, table) for table in CORPUS_COLUMNS},
    )
    snapshots.create_corpus(spark, folder)
    return profile_columns({table: spark.table(table) for table in CORPUS_COLUMNS})


def _harvest_feed(spark: SparkSession, data_dir: str, feed: FeedConfig) -> DataFrame:
    corpus = inputs.create_seeded_corpus(spark, data_dir)
    harvest(spark, corpus.folder, feed, inputs.create_page_source(spark, data_dir))
    return inputs.read_papers_after_update(corpus, feed.name)


def arxiv_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest arXiv from the latest stored day, following resumption tokens, and return the resulting papers."""
    return _harvest_feed(spark, data_dir, ARXIV)


def inspire_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest INSPIRE from the latest stored day, following resumption tokens, and return the resulting papers."""
    return _harvest_feed(spark, data_dir, INSPIRE)


def failed_harvests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed INSPIRE harvest with its failure reason and the request the next run resumes from."""
    failures = harvest(
        spark,
        inputs.create_seeded_corpus(spark, data_dir).folder,
        INSPIRE,
        inputs.create_page_source(spark, data_dir),
    )
    return failures.select(
        "harvest_id", "from_day", "until_day", "failure", "step", "sent_token"
    )


def harvest_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update both feeds and report each harvest's outcome and what a retry against `oai_retries` adds."""
    folder = inputs.create_seeded_corpus(spark, data_dir).folder

    def run_harvest(feed: FeedConfig, log_table: str, retry_only: bool) -> DataFrame:
        start_version = Corpus(spark, folder).version
        source = ReplayPageSource(read_table(spark, data_dir, log_table))
        failures = harvest(spark, folder, feed, source, retry_only=retry_only)
        return harvest_report(Corpus(spark, folder), feed, start_version).join(
            failures, "harvest_id", "left"
        )

    def harvest_and_retry(feed: FeedConfig) -> DataFrame:
        initial_report = run_harvest(feed, "oai_pages", retry_only=False)
        retry_report = run_harvest(feed, "oai_retries", retry_only=True).selectExpr(
            "harvest_id", "struct(*) AS second"
        )
        return initial_report.join(retry_report, "harvest_id", "left").selectExpr(
            "harvest_id",
            f"'{feed.name}' AS feed",
            "sent_token AS saved_token",
            "state AS first_state",
            "second.state AS second_state",
            "CASE WHEN complete THEN 'complete' WHEN second.complete THEN 'closed' ELSE 'open' END AS outcome",
            "n_added AS n_first",
            "coalesce(second.n_added, 0) AS n_second",
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, [partial(harvest_and_retry, feed) for feed in FEEDS]),
    )


def live_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial harvest of both feeds and flag the papers visible to readers while each source is paused.

    Each source pauses at the median of its logged responses to resumption-token requests.
    """
    folder = new_scratch_folder(spark, "corpus")
    response_log = read_table(spark, data_dir, "oai_pages")
    visible_ids_by_feed: dict[str, DataFrame] = {}

    def capture_visible_ids(feed: FeedConfig) -> None:
        if feed.name not in visible_ids_by_feed:
            visible_ids = Corpus(spark, folder).table(feed.table("papers")).select("id")
            visible_ids_by_feed[feed.name] = write_and_read_parquet(
                visible_ids, new_scratch_folder(spark, "reading")
            )

    def build_page_source(feed: FeedConfig) -> PageSource:
        pause_page_id = _lower_median(
            response_log.filter(
                f"feed = '{feed.name}' AND sent_token IS NOT NULL"
            ).select("page_id")
        )
        if pause_page_id is None:
            visible_ids_by_feed[feed.name] = empty_table(spark, "id string")
            return ReplayPageSource(response_log)
        return PausingPageSource(
            response_log, pause_page_id, meanwhile=partial(capture_visible_ids, feed)
        )

    def summarize_papers(feed: FeedConfig) -> DataFrame:
        # If no token chain blocked on a delayed response, treat the pause as occurring after the last page.
        capture_visible_ids(feed)
        papers = Corpus(spark, folder).overview(feed.name)
        return papers.join(
            visible_ids_by_feed[feed.name].selectExpr("id", "true AS seen"),
            "id",
            "left",
        ).selectExpr(
            *(
                f"'{feed.name}' AS feed",
                "id",
                "seen IS NOT NULL AS seen_early",
                "n_authors",
            ),
            (
                "n_references"
                if "n_references" in papers.columns
                else "0L AS n_references"
            ),
        )

    update_corpus(
        spark,
        folder,
        *run_concurrently(spark, [partial(build_page_source, feed) for feed in FEEDS]),
    )
    return reduce(DataFrame.union, map(summarize_papers, FEEDS))


def _lower_median(page_ids: DataFrame) -> int | None:
    page_ids, n_pages = materialize_counting(page_ids)
    median_row = (
        with_row_number(page_ids, "page_id", "nth")
        .filter(f"nth = {(n_pages + 1) // 2}")
        .first()
    )
    return median_row.page_id if median_row else None


def _save_pages(spark: SparkSession, data_dir: str, feed: FeedConfig) -> str:
    folder = new_scratch_folder(spark, "pages")
    write_pages(inputs.pages(spark, data_dir, feed.name), folder)
    return folder


def _load_files(spark: SparkSession, data_dir: str, feed: FeedConfig) -> DataFrame:
    corpus = inputs.create_seeded_corpus(spark, data_dir)
    load.load_files(spark, _save_pages(spark, data_dir, feed), corpus.folder, feed)
    return inputs.read_papers_after_update(corpus, feed.name)


def arxiv_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the arXiv responses as files, load them, and return the resulting papers."""
    return _load_files(spark, data_dir, ARXIV)


def inspire_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the INSPIRE responses as files, load them, and return the resulting papers."""
    return _load_files(spark, data_dir, INSPIRE)


def set_aside_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed pages and records without an id that are quarantined when loading both feeds."""
    entries_by_feed = {
        feed.name: feed.entries(
            inputs.pages(spark, data_dir, feed.name), keep_pages=True
        )
        for feed in FEEDS
    }
    quarantined_by_feed = {
        feed: load.build_quarantine_rows(entries)
        for feed, entries in entries_by_feed.items()
    }
    return union_by_source(
        quarantined_by_feed, "page_id", "pos", "identifier", "reason"
    ).withColumnRenamed("source", "feed")


def inspire_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load of the saved MARC pages and return each record's outcome, with date and title for additions."""
    corpus = inputs.create_seeded_corpus(spark, data_dir)
    report = load.load_files(
        spark,
        _save_pages(spark, data_dir, INSPIRE),
        corpus.folder,
        INSPIRE,
        dry_run=True,
    )
    detail_exprs = (
        f"IF(outcome = 'added', {column}, NULL) AS {column}"
        for column in ("publication_date", "title")
    )
    return report.selectExpr("page_id", "pos", "id", "outcome", *detail_exprs)


def add_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the records in `add` requests and return the resulting INSPIRE papers."""
    corpus = inputs.create_seeded_corpus(spark, data_dir)
    ids = inputs.read_requested_ids(spark, data_dir, "add")
    records.add_records(
        spark, corpus.folder, inputs.create_record_source(spark, data_dir), ids
    )
    return inputs.read_papers_after_update(corpus, "inspire")


def refresh_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-download the papers in `refresh` requests and return the resulting INSPIRE papers."""
    corpus = inputs.create_seeded_corpus(spark, data_dir)
    ids = inputs.read_requested_ids(spark, data_dir, "refresh")
    records.refresh_papers(
        spark, corpus.folder, inputs.create_record_source(spark, data_dir), ids
    )
    return inputs.read_papers_after_update(corpus, "inspire")


ID_USAGE_AFTER_DELETION_SQL = """
WITH deleted AS (
    SELECT id FROM inspire_papers WHERE id IN (SELECT paper_id FROM paper_requests WHERE kind = 'delete')
), uses AS (
    SELECT id, 'paper' AS use FROM inspire_papers ANTI JOIN deleted USING (id)
    UNION ALL SELECT paper_id, 'author' FROM inspire_authors ANTI JOIN deleted ON paper_id = id
    UNION ALL SELECT id, 'outgoing' FROM inspire_references ANTI JOIN deleted USING (id)
    UNION ALL SELECT ref_id, 'incoming' FROM inspire_references ANTI JOIN deleted USING (id)
)
SELECT id, bool_or(use = 'paper') AS is_stored, count(*) FILTER (use = 'author') AS n_authors,
       count(*) FILTER (use = 'outgoing') AS n_outgoing, count(*) FILTER (use = 'incoming') AS n_incoming
FROM uses WHERE id IS NOT NULL GROUP BY id
"""


def _build_corpus_after_deletions(spark: SparkSession, data_dir: str) -> Corpus:
    folder = inputs.create_seeded_corpus(spark, data_dir).folder
    records.delete_papers(
        spark, folder, inputs.read_requested_ids(spark, data_dir, "delete")
    )
    return Corpus(spark, folder)


def delete_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the papers in `delete` requests and report where each id still occurs."""
    return id_usage(
        *map(
            _build_corpus_after_deletions(spark, data_dir).table,
            PAPER_ID_COLUMNS_BY_FEED["inspire"],
        )
    )


def compact_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the `delete` requests, compact the corpus files, and return the column profile."""
    corpus = _build_corpus_after_deletions(spark, data_dir)
    corpus.compact()
    return profile_columns({table: corpus.table(table) for table in CORPUS_COLUMNS})


def repair_dateless_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-download the INSPIRE papers without a publication date and return the outcome for each."""
    corpus = inputs.create_seeded_corpus(spark, data_dir)
    source = inputs.create_record_source(spark, data_dir)
    return records.repair_dateless_papers(
        spark, corpus.folder, source, new_scratch_folder(spark, "dateless")
    )


def crawl_missing_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively fetch cited papers missing from the corpus and return the papers added."""
    corpus = inputs.create_seeded_corpus(spark, data_dir)
    added_papers = records.crawl_missing_citations(
        spark, corpus.folder, inputs.create_record_source(spark, data_dir)
    )
    return added_papers.select(
        "id", "round_no", "title", "publication_date", "n_references"
    )


def _merge_revisions(spark: SparkSession, data_dir: str, feed: FeedConfig) -> DataFrame:
    corpus = inputs.create_seeded_corpus(spark, data_dir)
    return load.merge_revisions(
        spark, inputs.pages(spark, data_dir, feed.name), corpus.folder, feed
    )


def upsert_arxiv_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the arXiv feed's revisions, apply its deletions, and return the resulting papers."""
    return _merge_revisions(spark, data_dir, ARXIV)


def upsert_inspire_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the INSPIRE feed's revisions, apply its deletions, and return the resulting papers."""
    return _merge_revisions(spark, data_dir, INSPIRE)


ALL_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, [{', '.join(columns)}] AS row_values FROM {table}"
    for table, columns in CORPUS_COLUMNS.items()
)


def snapshot_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the five tables to a compressed snapshot, restore it, and return every restored row."""
    snapshot_folder = new_scratch_folder(spark, "snapshot")
    snapshots.export_snapshot(
        spark, inputs.create_seeded_corpus(spark, data_dir).folder, snapshot_folder
    )
    restored_corpus = snapshots.restore_snapshot(
        spark, snapshot_folder, new_scratch_folder(spark, "corpus")
    )
    table_dfs = (
        restored_corpus.table(table).selectExpr(
            f"'{table}' AS table_name", "array(*) AS row_values"
        )
        for table in CORPUS_COLUMNS
    )
    return reduce(DataFrame.union, table_dfs)


def ship_corpus_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a day's change set to a replica of the corpus and return the rows whose occurrence count changed.

    The changes are the arXiv feed's revisions and the `refresh` requests followed by the `delete` requests.
    """
    baseline, updated, replica = (
        inputs.create_seeded_corpus(spark, data_dir) for _ in range(3)
    )

    def update_arxiv() -> None:
        load.merge_revisions(
            spark, inputs.pages(spark, data_dir, ARXIV.name), updated.folder, ARXIV
        )

    def update_inspire() -> None:
        refresh_ids, delete_ids = (
            inputs.read_requested_ids(spark, data_dir, kind)
            for kind in ("refresh", "delete")
        )
        records.refresh_papers(
            spark,
            updated.folder,
            inputs.create_record_source(spark, data_dir),
            refresh_ids,
        )
        records.delete_papers(spark, updated.folder, delete_ids)

    run_concurrently(spark, [update_arxiv, update_inspire])
    change_set_folder = new_scratch_folder(spark, "changes")
    shipping.compare_corpora(spark, baseline.folder, updated.folder, change_set_folder)
    shipping.apply_changes(spark, change_set_folder, replica.folder)
    return shipping.diff_corpora(baseline, Corpus(spark, replica.folder)).drop(
        "feed", "id"
    )


MERGED_PAPERS_SQL = """
WITH RECURSIVE entries AS (
    SELECT 'arxiv' AS source, id, id AS eprint, doi FROM arxiv_papers
    UNION ALL SELECT 'inspire', id, regexp_replace(arxiv_id, '^arXiv:', ''), doi FROM inspire_papers
), marks AS (
    SELECT source, id, 'eprint ' || eprint AS mark FROM entries WHERE eprint <> ''
    UNION ALL
    SELECT source, id, translate(doi, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM entries WHERE starts_with(doi, '10.')
), reached(paper, mark) AS (
    SELECT id, mark FROM marks WHERE source = 'inspire'
    UNION
    SELECT paper, other.mark FROM reached JOIN marks one USING (mark) JOIN marks other USING (source, id)
), works AS (
    SELECT p.id, coalesce(min(m.id), p.id) AS merged_into
    FROM inspire_papers p LEFT JOIN reached ON paper = p.id
    LEFT JOIN marks m ON m.mark = reached.mark AND m.source = 'inspire' GROUP BY p.id
), led AS (
    SELECT coalesce(citing.merged_into, r.id) AS citing_id, coalesce(cited.merged_into, r.ref_id) AS cited_id,
           citing_id = r.id AND cited_id IS NOT DISTINCT FROM r.ref_id AS untouched
    FROM inspire_references r LEFT JOIN works citing ON citing.id = r.id LEFT JOIN works cited ON cited.id = r.ref_id
), remaining AS (
    SELECT citing_id, cited_id FROM led WHERE untouched
    UNION ALL (
        SELECT citing_id, cited_id FROM led WHERE citing_id IS DISTINCT FROM cited_id
        EXCEPT SELECT citing_id, cited_id FROM led WHERE untouched
    )
)
SELECT id, merged_into,
       (SELECT count(*) FROM inspire_authors WHERE paper_id = id AND id = merged_into) AS n_authors,
       (SELECT count(*) FROM remaining WHERE citing_id = id) AS n_outgoing,
       (SELECT count(*) FROM remaining WHERE cited_id = id) AS n_incoming
FROM works
"""


def merge_duplicate_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate INSPIRE papers and return each one's canonical id and remaining author and citation counts."""
    original_corpus = inputs.create_seeded_corpus(spark, data_dir)
    id_mapping = duplicates.merge_duplicates(spark, original_corpus.folder)
    usage = id_usage(
        *map(
            Corpus(spark, original_corpus.folder).table,
            PAPER_ID_COLUMNS_BY_FEED["inspire"],
        )
    )
    papers = (
        original_corpus.table("inspire_papers")
        .select("id")
        .join(id_mapping, "id", "left")
        .join(usage, "id", "left")
    )
    count_exprs = (
        f"coalesce({column}, 0) AS {column}"
        for column in ("n_authors", "n_outgoing", "n_incoming")
    )
    return papers.selectExpr(
        "id", "coalesce(merged_into, id) AS merged_into", *count_exprs
    )


def sync_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harvest both feeds, publish the pending chunks, and return each arXiv paper's INSPIRE entries and PDF."""
    page_source = inputs.create_page_source(spark, data_dir)
    return sync.sync_corpus(
        spark,
        inputs.create_seeded_corpus(spark, data_dir).folder,
        arxiv_source=page_source,
        inspire_source=page_source,
        listing=inputs.write_text_listing(spark, data_dir, "source"),
        chunk_source=inputs.create_chunk_source(spark, data_dir),
        destination=inputs.create_destination_with_ledger(spark, data_dir),
    )
