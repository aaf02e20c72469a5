"""Streaming queries that update the corpus.

Their only state is the corpus itself. They use no watermark, because late records must not be
dropped and stored ids must not expire.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citeloom.feeds import FeedConfig
from citeloom.operators.inspire import THEORY_SUBJECTS, Subjects
from citeloom.operators.oai import filter_successful_responses
from citeloom.plans.load import load_pages
from citeloom.plans.records import apply_requests
from citeloom.sources.corpus import Corpus
from citeloom.sources.pages import FILE_SCHEMA, files_to_pages
from citeloom.sources.servers import RecordSource
from citeloom.sources.tables import SCHEMAS
from citeloom.streaming.batches import StreamConfig, get_pending_batch_metadata


def stream_ingest(
    spark: SparkSession,
    responses: StreamConfig,
    corpus_folder: str,
    feed: FeedConfig,
    xml_files: bool = False,
) -> StreamingQuery:
    """Ingest a feed's responses as they arrive, with one commit per batch. Replayed batches are skipped.

    The input is a Parquet log with the `oai_pages` schema, or one file per response if `xml_files` is set.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        corpus = Corpus(batch_df.sparkSession, corpus_folder)
        if batch_metadata := get_pending_batch_metadata(corpus, batch_id):
            load_pages(
                corpus,
                feed,
                (
                    files_to_pages(batch_df)
                    if xml_files
                    else filter_successful_responses(batch_df, feed.name)
                ),
                batch_metadata,
            )

    schema, file_format = (
        (FILE_SCHEMA, "binaryFile") if xml_files else (SCHEMAS["oai_pages"], "parquet")
    )
    return responses.start(responses.read(spark, schema, file_format), load_batch)


def stream_paper_changes(
    spark: SparkSession,
    requests: StreamConfig,
    corpus_folder: str,
    source: RecordSource,
    subjects: Subjects = THEORY_SUBJECTS,
) -> StreamingQuery:
    """Apply a queue of add, refresh and delete requests in `request_id` order.

    Each batch is committed atomically with its batch id, so it is never applied twice. Failed fetches
    are written to the corpus table `inspire_failed_fetches`.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        corpus = Corpus(batch_df.sparkSession, corpus_folder)
        if batch_metadata := get_pending_batch_metadata(corpus, batch_id):
            apply_requests(corpus, batch_df, source, subjects, batch_metadata)

    return requests.start(requests.read(spark, SCHEMAS["paper_requests"]), apply_batch)
