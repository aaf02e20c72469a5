"""Extract one category's PDFs from the source store's chunks.

A destination holds both the files and the download state:

    pdfs/         the files, each written atomically
    published/    the source chunk and member of each file
    ledger/       the processed chunks
    unreadable/   the chunks that could not be read, one row per attempt
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from citeloom.functions.filenames import DEFAULT_CATEGORY
from citeloom.operators import files
from citeloom.operators.listings import chunk_manifest, mark_pending
from citeloom.runtime.ordering import with_row_number
from citeloom.runtime.paths import SharedPath
from citeloom.runtime.scratch import (
    materialize,
    materialize_counting,
    materialize_with_metrics,
    tidy,
)
from citeloom.runtime.session import run_concurrently
from citeloom.sources.chunks import (
    EXTRACTED_SCHEMA,
    ChunkSource,
    extract_members,
    index_archives,
)
from citeloom.sources.folders import checksums, copy_files, list_paths, read_listing
from citeloom.sources.ledger import Ledger
from citeloom.sources.tables import read_parquet_or_empty

log = logging.getLogger(__name__)

CHUNKS_PER_BATCH = 25_000


@dataclass(frozen=True)
class ChunkIndex:
    """An index of the members and read status of a set of chunks."""

    rows: DataFrame
    n_readable: int
    n_unreadable: int

    @classmethod
    def of(cls, archives: DataFrame, checksums: bool = False) -> "ChunkIndex":
        rows, counts = materialize_with_metrics(
            index_archives(archives, checksums),
            n_readable="count(*) - count(member_no) - count(problem)",
            n_unreadable="count(problem)",
        )
        return cls(rows, **counts)

    @property
    def pdfs(self) -> DataFrame:
        """The members whose path contains `.pdf` at any position."""
        return self.rows.filter("contains(file_path, '.pdf')").drop(
            "problem", "bytes_read"
        )

    @property
    def archives(self) -> DataFrame:
        """One row per opened chunk, with its `chunk_url`, `problem` and `bytes_read`."""
        return self.rows.filter("member_no IS NULL").select(
            "chunk_url", "problem", "bytes_read"
        )

    @property
    def readable(self) -> DataFrame:
        return self.archives.filter("problem IS NULL").select("chunk_url")

    @property
    def unreadable(self) -> DataFrame:
        return self.rows.filter("problem IS NOT NULL").select("chunk_url", "problem")

    def report_unreadable(self, report_folder: str | None = None) -> None:
        """Log a warning if any archives are unreadable, and append them to `report_folder` if given."""
        if self.n_unreadable:
            log.warning("%d archives are unreadable.", self.n_unreadable)
            if report_folder:
                report = self.unreadable.selectExpr(
                    "*", "current_timestamp() AS tried_at"
                )
                report.write.mode("append").parquet(report_folder)


def publish_pdfs(
    spark: SparkSession,
    listing: str | DataFrame,
    source: ChunkSource,
    papers: DataFrame,
    destination: str,
    category: str = DEFAULT_CATEGORY,
    save_locally: bool = False,
    ledger_folder: str | None = None,
    chunks_per_wave: int = CHUNKS_PER_BATCH,
) -> DataFrame:
    """Extract the category's PDFs from the listed chunks not yet in the ledger, then record those chunks.

    `listing` is a text file or its lines, and `papers` holds the category's e-prints. Files are written
    directly under `<destination>/pdfs`; with `save_locally` they keep their month subfolders, ready for
    bundling. If several files share a name, the latest version is kept, even across runs.

    Chunks are processed in batches, ordered by URL. Each batch writes its files before updating the ledger,
    so an interruption loses at most that batch. Returns the unreadable chunks, which remain pending.
    """
    ledger = Ledger(spark, ledger_folder or f"{destination}/ledger")
    route = partial(
        files.route_files, papers=papers, category=category, keep_folders=save_locally
    )
    chunks = _unfinished_chunks(spark, listing, ledger)
    return unpack_chunks(
        chunks,
        source,
        route,
        f"{destination}/pdfs",
        destination,
        ledger,
        chunks_per_wave,
    )


@tidy
def unpack_chunks(
    chunks: DataFrame,
    source: ChunkSource,
    route: Callable[[DataFrame], DataFrame],
    file_folder: str,
    state_folder: str,
    ledger: Ledger,
    chunks_per_wave: int = CHUNKS_PER_BATCH,
) -> DataFrame:
    """Process the given chunks as described in `publish_pdfs`. `route` adds a `target` to each member to keep."""
    spark, unreadable = chunks.sparkSession, []
    SharedPath(spark, file_folder).make_folder()
    for batch, batch_source in _iter_chunk_batches(chunks, source, chunks_per_wave):
        index = ChunkIndex.of(batch_source.locate(batch))
        index.report_unreadable(f"{state_folder}/unreadable")
        unreadable.append(index.unreadable)
        if index.n_readable:
            write_files = partial(
                write_latest_issues,
                route(index.pdfs),
                batch_source,
                file_folder,
                state_folder,
            )
            _, new_lines = run_concurrently(
                spark, [write_files, partial(ledger.next_lines, index.readable)]
            )
            ledger.append(new_lines)
    return reduce(DataFrame.union, unreadable)


def _iter_chunk_batches(
    chunks: DataFrame, source: ChunkSource, batch_size: int
) -> Iterator[tuple[DataFrame, ChunkSource]]:
    """Yield batches of chunks in URL order, each with a source restricted to the batch's URL range."""
    metric_exprs = {
        "n": "count(*)",
        "first_url": "min(chunk_url)",
        "last_url": "max(chunk_url)",
    }
    chunks, metrics = materialize_with_metrics(chunks, **metric_exprs)
    source = source.between(metrics["first_url"], metrics["last_url"])
    if metrics["n"] <= batch_size:
        yield chunks, source
        return
    numbered = materialize(with_row_number(chunks, "chunk_url", "nth"))
    source = source.for_ranges(chunks)
    for offset in range(0, metrics["n"], batch_size):
        batch, batch_metrics = materialize_with_metrics(
            numbered.filter(f"nth > {offset} AND nth <= {offset + batch_size}"),
            **metric_exprs,
        )
        yield batch.drop("nth"), source.between(
            batch_metrics["first_url"], batch_metrics["last_url"]
        )


def write_latest_issues(
    routed: DataFrame, source: ChunkSource, file_folder: str, state_folder: str
) -> None:
    """Extract the latest version of each `target` in `routed`, unless the same or a newer one was already written."""
    spark = routed.sparkSession
    to_extract, n_to_extract = materialize_counting(
        files.select_members_to_extract(
            routed, read_extraction_log(spark, state_folder)
        )
    )
    if n_to_extract:
        with SharedPath(spark, state_folder).temporary_folder() as staging:
            extracted = extract_members(
                source.locate(to_extract), SharedPath(spark, file_folder).uri, staging
            )
            extracted.write.mode("append").parquet(f"{state_folder}/published")


def read_published_files(
    spark: SparkSession, destination: str, chunks: DataFrame | None = None
) -> DataFrame:
    """Return each published file's `target` path and origin, with the size and checksum read back from storage.

    If `chunks` is given, only the files extracted from those chunks are read, and the folder is not listed.
    """
    folder = f"{destination}/pdfs"
    origins = files.get_latest_files(read_extraction_log(spark, destination)).select(
        "target", "file_path", "chunk_url"
    )
    if chunks is None:
        paths = list_paths(spark, folder)
    else:
        paths = origins.join(chunks, "chunk_url", "left_semi").selectExpr(
            "target AS file_path"
        )
    return (
        checksums(paths, folder)
        .withColumnRenamed("file_path", "target")
        .join(origins, "target", "left")
    )


def read_extraction_log(spark: SparkSession, destination: str) -> DataFrame:
    """Return one row per file write to `destination`, with the file's origin."""
    return read_parquet_or_empty(spark, f"{destination}/published", EXTRACTED_SCHEMA)


def pending_chunks(
    spark: SparkSession, listing: str, ledger_lines: DataFrame
) -> DataFrame:
    """Return the chunks in a text listing of the source store, each with a `pending` flag."""
    return mark_pending(chunk_manifest(read_listing(spark, listing)), ledger_lines)


@tidy
def record_done_chunks(
    spark: SparkSession,
    listing: str | DataFrame,
    source: ChunkSource,
    ledger_folder: str,
) -> DataFrame:
    """Add each pending chunk whose members are all readable to the ledger. Returns the unreadable chunks."""
    ledger = Ledger(spark, ledger_folder)
    pending = materialize(_unfinished_chunks(spark, listing, ledger))
    index = ChunkIndex.of(source.locate(pending), checksums=True)
    index.report_unreadable()
    if index.n_readable:
        ledger.append(ledger.next_lines(index.readable))
    return index.unreadable


def index_pdf_members(
    archives: DataFrame, report_folder: str | None = None
) -> DataFrame:
    """Return the size and checksum of every PDF member in `archives`. Unreadable archives are reported and skipped.

    `archives` has `chunk_url` and either `tar_bytes` or `tar_uri`.
    """
    index = ChunkIndex.of(archives, checksums=True)
    index.report_unreadable(report_folder)
    return index.pdfs.drop("header_at")


def _unfinished_chunks(
    spark: SparkSession, listing: str | DataFrame, ledger: Ledger
) -> DataFrame:
    listing_lines = (
        listing if isinstance(listing, DataFrame) else read_listing(spark, listing)
    )
    return ledger.unfinished(chunk_manifest(listing_lines).select("chunk_url"))


def filter_category_files(
    spark: SparkSession,
    folder: str,
    papers: DataFrame,
    category: str = DEFAULT_CATEGORY,
    keep_only_in: str | None = None,
) -> DataFrame:
    """Return every file under `folder` with a flag for whether it belongs to the category.

    If `keep_only_in` is given, only the category's files are copied to that folder, which must be new
    or empty. The input is never modified, and files are classified without being opened.
    """
    if keep_only_in and SharedPath(spark, keep_only_in).has_entries():
        raise FileExistsError(f"{keep_only_in} is not a new folder.")
    classified = files.classify_files(list_paths(spark, folder), papers, category)
    if keep_only_in:
        copy_files(classified.filter("in_category"), folder, keep_only_in)
    return classified
