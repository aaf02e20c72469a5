"""Streaming queries that publish and bundle PDFs. Both batch jobs skip completed work, so replays are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeloom.functions.filenames import DEFAULT_CATEGORY
from citeloom.plans.bundles import bundle_months
from citeloom.plans.pdfs import publish_pdfs
from citeloom.sources.chunks import ChunkSource
from citeloom.sources.corpus import Corpus
from citeloom.sources.ledger import Ledger
from citeloom.sources.tables import SCHEMAS
from citeloom.streaming.batches import StreamConfig


def stream_publish_pdfs(
    spark: SparkSession,
    listings: StreamConfig,
    source: ChunkSource,
    corpus_folder: str,
    destination: str,
    category: str = DEFAULT_CATEGORY,
    save_locally: bool = False,
) -> StreamingQuery:
    """Publish the PDFs of source chunks as text listings of those chunks arrive in a folder.

    Each batch uses the e-prints in the latest corpus snapshot.
    """

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        papers = (
            Corpus(batch_df.sparkSession, corpus_folder).require().table("arxiv_papers")
        )
        publish_pdfs(
            batch_df.sparkSession,
            batch_df,
            source,
            papers,
            destination,
            category,
            save_locally,
        )

    return listings.start(
        listings.read(spark, "line_text string", "text", lineSep="\n"), publish_batch
    )


def stream_bundles(
    spark: SparkSession,
    ledger: StreamConfig,
    working_folder: str,
    destination: str,
    store_listing: DataFrame | None = None,
    all_months: bool = False,
) -> StreamingQuery:
    """Stream a ledger and bundle each month as soon as a later entry closes it.

    The closing entry may arrive in a later batch than the month's own entries, so each batch is read
    together with all earlier entries. Set `all_months` for a finished download to bundle each month
    as soon as it appears in the ledger.
    """

    def bundle_batch(batch_df: DataFrame, _: int) -> None:
        max_seq = batch_df.agg(F.max("seq")).first()[0]
        if max_seq is not None:
            ledger_df = Ledger(spark, ledger.folder).lines().filter(f"seq <= {max_seq}")
            bundle_months(
                spark, ledger_df, working_folder, destination, all_months, store_listing
            )

    return ledger.start(ledger.read(spark, SCHEMAS["chunk_ledger"]), bundle_batch)
