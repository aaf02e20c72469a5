"""Queries over the logged responses from both feeds and from single-record fetches."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from citeloom.feeds import ARXIV, FEEDS, INSPIRE
from citeloom.operators import arxiv, chains, harvests, inspire, oai, versions
from citeloom.plans.harvest import fetch_windows
from citeloom.plans.records import download_records
from citeloom.plans.reports import write_stale_lists
from citeloom.queries import inputs
from citeloom.runtime.scratch import materialize, new_scratch_folder
from citeloom.runtime.skew import ensure_parallelism
from citeloom.sources.tables import CORPUS_COLUMNS, read_table

SELECTED_DAYS = ("2016-01-01", "2017-01-01")

# DOI, title, co-authors' affiliations and journal.
MARC_PATHS = ("024$a", "245$a", "700$u", "773$p")


def _get_page_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return oai.with_page_status(
        ensure_parallelism(read_table(spark, data_dir, "oai_pages"), "page_id")
    ).drop("body")


def _get_harvest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return harvests.harvest_windows(read_table(spark, data_dir, "oai_pages"))


def _marc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = (
        read_table(spark, data_dir, "marc_docs")
        .filter("http_status = 200")
        .select("fetch_id", "body")
    )
    return inspire.parse_marc_records(
        inputs.pages(spark, data_dir, "inspire"),
        ensure_parallelism(documents, "fetch_id"),
    )


def _get_arxiv_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.filter_accepted(
        ARXIV.entries(inputs.pages(spark, data_dir, "arxiv"))
    )


def _get_inspire_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return inspire.filter_live_records(
        INSPIRE.entries(inputs.pages(spark, data_dir, "inspire"))
    )


def oai_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per harvested record, with its header and arrival order."""
    return oai.parse_record_headers(inputs.pages(spark, data_dir))


def oai_page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as a data page, last page, protocol error, malformed XML or HTTP failure."""
    return _get_page_statuses(spark, data_dir).select(
        "feed", "page_id", "state", "n_records", "token", "error_code"
    )


def follow_token_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate through each logged harvest window using resumption tokens and return every request made."""
    steps = fetch_windows(
        _get_harvest_windows(spark, data_dir),
        inputs.create_page_source(spark, data_dir),
        new_scratch_folder(spark, "pages"),
    )
    return steps.select("harvest_id", "step", "page_id", "state", "wait_seconds")


FETCHED_RECORDS_SQL = """
WITH asked AS (
    SELECT DISTINCT paper_id AS record_id FROM paper_requests
    WHERE kind IN ('add', 'refresh') AND paper_id IS NOT NULL
), answers AS (
    SELECT * FROM marc_docs WHERE http_status <> 503
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY fetch_id) = 1
)
SELECT asked.record_id, a.fetch_id, a.http_status, CASE WHEN a.http_status = 200 THEN a.body END AS body,
       count(d.fetch_id) AS n_attempts,
       coalesce(sum(coalesce(d.retry_after, 30)) FILTER (d.http_status = 503), 0)::BIGINT AS wait_seconds
FROM asked
LEFT JOIN answers a ON a.record_id = asked.record_id
LEFT JOIN marc_docs d ON d.record_id = asked.record_id AND d.fetch_id <= coalesce(a.fetch_id, d.fetch_id)
GROUP BY ALL
"""


def fetch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the document for each id in an `add` or `refresh` request, with its attempt count and wait time."""
    ids = inputs.read_requested_ids(spark, data_dir, "add", "refresh")
    return download_records(
        ids,
        inputs.create_record_source(spark, data_dir),
        new_scratch_folder(spark, "documents"),
    )


def select_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter harvested records to each feed's OAI set or its subsets, within the `SELECTED_DAYS` range."""
    records = oai.explode_records(inputs.pages(spark, data_dir))
    filtered_records = oai.filter_records(
        records, {feed.name: feed.set_spec for feed in FEEDS}, *SELECTED_DAYS
    )
    return filtered_records.select("feed", "page_id", "pos", "identifier", "datestamp")


START_DAYS_SQL = "\nUNION ALL\n".join(f"""SELECT '{feed.name}' AS feed,
               coalesce(string_split(max(nullif(datestamp, '')), 'T')[1], '{feed.earliest_day}') AS start_day
        FROM {feed.table("papers")}""" for feed in FEEDS)


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start day of each feed's next harvest."""
    watermarks = []
    for feed in FEEDS:
        watermark = harvests.get_next_start_day(
            read_table(spark, data_dir, feed.table("papers")), feed.earliest_day
        )
        watermarks.append(watermark.selectExpr(f"'{feed.name}' AS feed", "start_day"))
    return reduce(DataFrame.union, watermarks)


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each harvest resumes after stopping: a token, its window start, or the feed's high watermark."""
    return harvests.resume_points(
        _get_page_statuses(spark, data_dir), high_watermark(spark, data_dir)
    )


def harvest_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges that no completed harvest covers and that should be refetched."""
    windows = _get_harvest_windows(spark, data_dir)
    steps = chains.follow_chains(
        materialize(_get_page_statuses(spark, data_dir)),
        harvests.initial_cursors(windows),
    )
    return harvests.coverage_gaps(windows, steps)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a load would add each harvested record from both feeds, or why it would be skipped."""
    reports = []
    for feed in FEEDS:
        entries = feed.entries(inputs.pages(spark, data_dir, feed.name))
        entries = materialize(
            entries.select("feed", "page_id", "pos", "id", "rejection")
        )
        reports.append(
            versions.with_outcome(
                entries, read_table(spark, data_dir, feed.table("papers"))
            )
        )
    return reduce(DataFrame.union, reports).select(
        "feed", "page_id", "pos", "id", "outcome"
    )


def stale_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored papers that have since been revised or deleted upstream, and write them as work lists."""
    corpus = inputs.create_seeded_corpus(spark, data_dir)
    return write_stale_lists(
        spark,
        inputs.pages(spark, data_dir),
        corpus.folder,
        new_scratch_folder(spark, "stale"),
    )


def arxiv_paper_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a paper row for every harvested version of an arXiv paper, whether or not it is stored."""
    return _get_arxiv_entries(spark, data_dir).select(
        "page_id", "pos", *CORPUS_COLUMNS["arxiv_papers"]
    )


def arxiv_author_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author rows for every harvested version of an arXiv paper."""
    return arxiv.explode_authors(_get_arxiv_entries(spark, data_dir), "page_id", "pos")


def inspire_paper_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a paper row for every harvested MARC record, with its rejection reason, if any."""
    return _get_inspire_entries(spark, data_dir).select(
        "page_id", "pos", *CORPUS_COLUMNS["inspire_papers"], "rejection"
    )


def inspire_author_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the author rows for every harvested MARC record, with names split into last and first name."""
    return inspire.author_rows(_get_inspire_entries(spark, data_dir), "page_id", "pos")


def inspire_reference_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the citation edges for every harvested MARC record."""
    return inspire.explode_references(
        _get_inspire_entries(spark, data_dir), "page_id", "pos"
    )


def marc_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the `MARC_PATHS` values from every MARC payload in feed pages and single-record documents."""
    return inspire.extract_marc_values(
        _marc_records(spark, data_dir).drop("datestamp"), MARC_PATHS
    )


def publication_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publication date of every MARC payload and its source field."""
    return inspire.with_publication_dates(_marc_records(spark, data_dir))


def marc_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tags and subfield codes present in the MARC feed, including how often they repeat or are empty."""
    return inspire.profile_fields(
        inspire.parse_page_payloads(inputs.pages(spark, data_dir, "inspire"))
    )
