"""Write reports and tables for users and downstream jobs. Each output goes to a new folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from citeloom.feeds import FEEDS
from citeloom.functions.text import sql_literal
from citeloom.operators import linking, listings, lookups, versions
from citeloom.operators.oai import explode_records
from citeloom.runtime.scratch import materialize, write_and_read_parquet
from citeloom.runtime.session import run_concurrently
from citeloom.sources.corpus import Corpus
from citeloom.sources.folders import list_files, read_listing, write_lines
from citeloom.sources.tables import CORPUS_COLUMNS


def write_listing(
    spark: SparkSession, folder: str, output_folder: str, url_prefix: str | None = None
) -> DataFrame:
    """Write a recursive file listing of a folder in the text format that the PDF jobs read.

    URLs start with the folder's path, or with `url_prefix` if the folder mirrors a remote store.
    """
    prefix = sql_literal((url_prefix or folder).removesuffix("/"))
    line_expr = f"format_string('%s %12d  %s/%s', date_format(modified, 'yyyy-MM-dd HH:mm'), n_bytes, {prefix}, file_path)"
    lines = list_files(spark, folder).selectExpr(f"{line_expr} AS line_text")
    write_lines(lines, output_folder)
    return lines


def write_pdf_catalog(
    spark: SparkSession,
    listing: str,
    output_folder: str,
    public_prefix: str = listings.PUBLIC_PREFIX,
) -> DataFrame:
    """Parse a text listing of the project's store and write the `lines`, `urls` and `ids` lists of its PDFs."""
    catalog = listings.pdf_catalog(read_listing(spark, listing), public_prefix)
    column_by_output = {"lines": "line_text", "urls": "url", "ids": "id"}
    run_concurrently(
        spark,
        [
            partial(write_lines, catalog.select(column), f"{output_folder}/{name}")
            for name, column in column_by_output.items()
        ],
    )
    return catalog


def write_dateless_list(
    spark: SparkSession, corpus_folder: str, output_folder: str
) -> DataFrame:
    """Write the ids of INSPIRE papers without a publication date, for use as the `id_file` of a refresh."""
    ids = lookups.find_undated_papers(
        Corpus(spark, corpus_folder).require().table("inspire_papers")
    )
    write_lines(ids, output_folder)
    return ids


def write_stale_lists(
    spark: SparkSession, pages: DataFrame, corpus_folder: str, output_folder: str
) -> DataFrame:
    """Write the ids of stored papers that `pages` update or delete to `<feed>/refresh` and `<feed>/delete`."""
    corpus = Corpus(spark, corpus_folder).require()
    stored = lookups.union_by_source(
        {feed.name: corpus.table(feed.table("papers")) for feed in FEEDS},
        "id",
        "datestamp",
    )
    stale = materialize(
        versions.find_stale_papers(
            explode_records(pages), stored.withColumnRenamed("source", "feed")
        )
    )

    def write_ids(feed: str, step: str) -> None:
        ids = stale.filter(f"feed = '{feed}' AND next_step = '{step}'").select("id")
        write_lines(ids, f"{output_folder}/{feed}/{step}")

    run_concurrently(
        spark,
        [
            partial(write_ids, feed.name, step)
            for feed in FEEDS
            for step in ("refresh", "delete")
        ],
    )
    return stale


def write_unified_catalog(
    spark: SparkSession, corpus_folder: str, output_folder: str
) -> DataFrame:
    """Write the papers of both catalogues as one denormalized Parquet table and read it back."""
    corpus = Corpus(spark, corpus_folder).require()
    return write_and_read_parquet(
        linking.unified_catalog(
            **{name: corpus.table(name) for name in CORPUS_COLUMNS}
        ),
        output_folder,
    )
