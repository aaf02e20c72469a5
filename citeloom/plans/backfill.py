"""Backfill the PDFs that earlier runs skipped or lost.

A file is skipped if its paper reaches the corpus only after its chunk was processed. The source store
charges per byte, so the job opens only the processed chunks for those papers' months, scans only their
headers, and then reads only the selected members.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.filenames import base_name, chunk_month, paper_month
from citeloom.operators.listings import pdf_coverage
from citeloom.plans.pdfs import (
    ChunkIndex,
    read_extraction_log,
    read_published_files,
    write_latest_issues,
)
from citeloom.runtime.paths import SharedPath
from citeloom.runtime.scratch import materialize, materialize_with_metrics, tidy
from citeloom.runtime.skew import spread_join
from citeloom.sources.chunks import ChunkSource
from citeloom.sources.corpus import Corpus
from citeloom.sources.folders import read_listing
from citeloom.sources.ledger import Ledger

log = logging.getLogger(__name__)

_OUTCOME_EXPR = """CASE WHEN sha256 IS NOT NULL THEN 'recovered'
                   WHEN has_unreadable IS NULL THEN 'no_chunk'
                   WHEN has_unreadable THEN 'unreadable'
                   ELSE 'not_found' END AS outcome"""


class BackfillResult(NamedTuple):
    """The outcome for each paper with a missing PDF, and the read cost of each opened chunk.

    `papers` has `id`, `file_name` and `outcome`: `recovered`, `no_chunk`, `unreadable` (a chunk for its month
    is unreadable) or `not_found`. Recovered papers also have the source `chunk_url`, and `n_bytes` and `sha256`
    read back from the written file. `chunks` has `chunk_url`, `bytes_read` and, if unreadable, a `problem`.
    """

    papers: DataFrame
    chunks: DataFrame


@tidy
def backfill_pdfs(
    spark: SparkSession,
    corpus_folder: str,
    listing: str | DataFrame,
    ledger_folder: str,
    source: ChunkSource,
    destination: str,
) -> BackfillResult:
    """Write the PDF of every e-print missing from our own store's `listing` to `<destination>/pdfs`.

    If several members of the ledger's chunks for a paper's month match its file name, the latest version
    is used. The source and the ledger are not modified. A restart skips files already recorded as written.
    """
    listing_lines = (
        listing if isinstance(listing, DataFrame) else read_listing(spark, listing)
    )
    coverage = pdf_coverage(
        Corpus(spark, corpus_folder).require().table("arxiv_papers"), listing_lines
    )
    missing = materialize(
        coverage.filter("status = 'missing'").withColumn(
            "month", paper_month("file_name")
        )
    )
    processed = _with_month(
        Ledger(spark, ledger_folder).lines().select("chunk_url").distinct()
    )
    chunks = materialize(
        spread_join(
            processed, missing.select("month").distinct(), "month", "left_semi"
        ).drop("month")
    )

    index = ChunkIndex.of(source.locate(chunks))
    index.report_unreadable()
    members = _with_month(index.pdfs).withColumn("target", base_name("file_path"))
    matches = spread_join(
        members,
        missing.selectExpr("month", "file_name AS target"),
        ["month", "target"],
        "left_semi",
    )
    SharedPath(spark, f"{destination}/pdfs").make_folder()
    write_latest_issues(matches, source, f"{destination}/pdfs", destination)

    months = (
        _with_month(index.archives)
        .groupBy("month")
        .agg(F.expr("count(problem) > 0 AS has_unreadable"))
    )
    files = read_published_files(spark, destination, chunks).withColumnRenamed(
        "target", "file_name"
    )
    papers = spread_join(missing, months, "month", "left").join(
        files, "file_name", "left"
    )
    outcomes = papers.selectExpr(
        "id", "file_name", _OUTCOME_EXPR, "chunk_url", "n_bytes", "sha256"
    )
    return BackfillResult(
        outcomes, _compute_chunk_costs(index, read_extraction_log(spark, destination))
    )


def _with_month(chunks: DataFrame) -> DataFrame:
    return chunks.withColumn("month", chunk_month("chunk_url"))


def _compute_chunk_costs(index: ChunkIndex, extraction_log: DataFrame) -> DataFrame:
    member_bytes = extraction_log.groupBy("chunk_url").agg(
        F.expr("sum(bytes_read) AS for_members")
    )
    chunks = index.archives.join(member_bytes, "chunk_url", "left")
    chunks, metrics = materialize_with_metrics(
        chunks.selectExpr(
            "chunk_url",
            "bytes_read + coalesce(for_members, 0) AS bytes_read",
            "problem",
        ),
        n="count(*)",
        bytes_read="coalesce(sum(bytes_read), 0)",
    )
    log.info(
        "%d chunks were opened, and %d bytes read from the source.",
        metrics["n"],
        metrics["bytes_read"],
    )
    return chunks
