"""Mirror PDFs from the source store into monthly bundles in a single job."""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from citeloom.functions.filenames import DEFAULT_CATEGORY
from citeloom.operators.files import route_files
from citeloom.plans.pdfs import unpack_chunks
from citeloom.plans.reports import write_listing
from citeloom.sources.chunks import ChunkFiles
from citeloom.sources.ledger import Ledger
from citeloom.streaming.batches import StreamConfig
from citeloom.streaming.files import stream_bundles


@dataclass(frozen=True)
class SourceStore:
    """A folder or bucket of tar chunks. If it mirrors another store, chunk URLs start with `url_prefix`."""

    folder: str
    url_prefix: str | None = None

    @property
    def chunks(self) -> ChunkFiles:
        return ChunkFiles(
            self.folder, (self.url_prefix or self.folder).removesuffix("/") + "/"
        )

    def list_afresh(self, spark: SparkSession, state_folder: str) -> DataFrame:
        """Write a new listing to `<state_folder>/listings/<timestamp>` and return its lines."""
        listing_folder = f"{state_folder}/listings/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        return write_listing(spark, self.folder, listing_folder, self.url_prefix)


def mirror_months(
    spark: SparkSession,
    store: SourceStore,
    papers: DataFrame,
    ledger_folder: str,
    working_folder: str,
    destination: str,
    category: str = DEFAULT_CATEGORY,
    n_batches: int = 3,
) -> DataFrame:
    """List the store, extract the category's PDFs from all pending chunks by month, and bundle every month.

    `papers` holds the category's e-prints. Listings and reports are written to `_download` in the working
    folder. The ledger is then streamed in about `n_batches` micro-batches, each of which bundles the
    months it contains. Every step skips completed work, so an interrupted run can simply be
    restarted. Returns the unreadable chunks, which remain pending.
    """
    ledger = Ledger(spark, ledger_folder)
    state_folder = f"{working_folder}/_download"
    url_expr = r"regexp_extract(line_text, r'(?s)^\S+ \S+ +[0-9]+  (.*)') AS chunk_url"
    listed_chunks = (
        store.list_afresh(spark, state_folder)
        .selectExpr(url_expr)
        .filter("endswith(chunk_url, '.tar')")
    )
    route = partial(route_files, papers=papers, category=category, keep_folders=True)
    unreadable = unpack_chunks(
        ledger.unfinished(listed_chunks),
        store.chunks,
        route,
        working_folder,
        state_folder,
        ledger,
    )
    if n_files := len(ledger.lines().inputFiles()):
        stream_config = StreamConfig(
            ledger_folder,
            f"{destination}/_checkpoint",
            once=True,
            files_per_batch=-(-n_files // n_batches),
        )
        stream_bundles(
            spark, stream_config, working_folder, destination, all_months=True
        ).awaitTermination()
    return unreadable
