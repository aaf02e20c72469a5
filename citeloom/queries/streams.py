"""Streaming queries. Each replays a full stored table in several batches, restarting the stream between them."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.feeds import ARXIV, INSPIRE, FeedConfig
from citeloom.plans.bundles import bundle_sizes
from citeloom.plans.pdfs import read_published_files
from citeloom.queries import inputs
from citeloom.queries.citations import CITATION_COUNTS_SQL
from citeloom.queries.files import CLOSED_BUNDLE_MEMBERS_SQL
from citeloom.runtime.scratch import new_scratch_folder
from citeloom.runtime.skew import ensure_parallelism
from citeloom.sources.tables import read_table, read_tables
from citeloom.streaming import figures, files, metadata
from citeloom.streaming.backfill import backfill


def _run_stream_ingest(
    spark: SparkSession, data_dir: str, feed: FeedConfig
) -> DataFrame:
    corpus = inputs.create_seeded_corpus(spark, data_dir)
    responses = read_table(spark, data_dir, "oai_pages").filter(f"feed = '{feed.name}'")
    backfill(
        responses,
        "page_id",
        lambda watch: metadata.stream_ingest(spark, watch, corpus.folder, feed),
    )
    return inputs.read_papers_after_update(corpus, feed.name)


def stream_arxiv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the arXiv feed's responses as a stream and return the resulting papers."""
    return _run_stream_ingest(spark, data_dir, ARXIV)


def stream_inspire_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the INSPIRE feed's responses as a stream and return the resulting papers."""
    return _run_stream_ingest(spark, data_dir, INSPIRE)


def stream_paper_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all add, refresh and delete requests in order and return the resulting INSPIRE papers."""
    corpus = inputs.create_seeded_corpus(spark, data_dir)
    source = inputs.create_record_source(spark, data_dir)
    requests = read_table(spark, data_dir, "paper_requests")
    backfill(
        requests,
        "request_id",
        lambda watch: metadata.stream_paper_changes(
            spark, watch, corpus.folder, source
        ),
    )
    return inputs.read_papers_after_update(corpus, "inspire")


def stream_publish_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the source store's listing as text and return the published files."""
    destination = inputs.create_destination_with_ledger(spark, data_dir)
    source = inputs.create_chunk_source(spark, data_dir)
    corpus = inputs.create_seeded_corpus(spark, data_dir)
    backfill(
        inputs.listing(spark, data_dir, "source"),
        "line_no",
        lambda watch: files.stream_publish_pdfs(
            spark, watch, source, corpus.folder, destination
        ),
        write=lambda lines, folder: lines.select("line_text")
        .write.mode("append")
        .text(folder),
    )
    return read_published_files(spark, destination).selectExpr(
        "target AS file_name", "chunk_url", "n_bytes", "sha256"
    )


CLOSED_BUNDLE_SIZES_SQL = f"""
SELECT replace(archive_name, '.tbz', '') AS month, count(*) AS n_files, sum(n_bytes)::BIGINT AS n_bytes
FROM ({CLOSED_BUNDLE_MEMBERS_SQL}) GROUP BY archive_name
"""


def stream_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger entries and return the file count and byte total of each archive written."""
    working_dir = inputs.working_folder(spark, data_dir)
    destination = new_scratch_folder(spark, "bundles")
    ledger = read_table(spark, data_dir, "chunk_ledger")
    own_listing = inputs.listing(spark, data_dir, "own")
    backfill(
        ledger,
        "seq",
        lambda watch: files.stream_bundles(
            spark, watch, working_dir, destination, own_listing
        ),
    )
    return bundle_sizes(spark, destination)


NONZERO_CITATION_COUNTS_SQL = (
    f"SELECT id, n_citations FROM ({CITATION_COUNTS_SQL}) WHERE n_citations > 0"
)


def stream_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all reference rows out of order and return the stored citation counts."""
    papers, references = read_tables(
        spark, data_dir, "inspire_papers", "inspire_references"
    )
    folder = new_scratch_folder(spark, "figures")
    backfill(
        references,
        "hash(id, ref_id)",
        lambda watch: figures.stream_citation_counts(spark, watch, papers, folder),
    )
    return figures.read_citation_counts(spark, folder)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all responses out of order and return the stored daily metrics for both feeds."""
    responses = ensure_parallelism(read_table(spark, data_dir, "oai_pages"), "page_id")
    folder = new_scratch_folder(spark, "figures")
    backfill(
        responses,
        "hash(page_id)",
        lambda watch: figures.stream_feed_health(spark, watch, folder),
    )
    return figures.read_feed_health(spark, folder)
