"""Adapters that expose the tables in a data folder, unmodified, in the input formats the jobs expect."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.functions.text import remove_prefix, sql_literal
from citeloom.operators.citations import stored_citations
from citeloom.operators.oai import filter_successful_responses
from citeloom.plans.mirror import SourceStore
from citeloom.runtime.scratch import materialize, new_scratch_folder
from citeloom.sources.chunks import ChunkTable
from citeloom.sources.corpus import Corpus
from citeloom.sources.folders import build_id_table, write_files, write_lines
from citeloom.sources.ledger import Ledger
from citeloom.sources.servers import ReplayPageSource, ReplayRecordSource
from citeloom.sources.tables import (
    CORPUS_COLUMNS,
    read_table,
    read_tables,
    get_table_path,
)

CITATIONS_SQL = """citations AS (
    SELECT DISTINCT r.id, r.ref_id
    FROM inspire_references r
    JOIN inspire_papers citing ON citing.id = r.id
    JOIN inspire_papers cited ON cited.id = r.ref_id
    WHERE r.id <> r.ref_id
)"""

WHITESPACE_SQL = r"\t-\r\x{85}\p{Z}"


def create_seeded_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """Create a corpus in a scratch folder, seeded from the five stored tables, which are never modified."""
    corpus = Corpus(spark, new_scratch_folder(spark, "corpus"))
    corpus.adopt({table: get_table_path(data_dir, table) for table in CORPUS_COLUMNS})
    return corpus


def read_papers_after_update(previous_corpus: Corpus, feed: str) -> DataFrame:
    """Read a feed's current papers, flagging those written since the version of `previous_corpus`."""
    return Corpus(previous_corpus.spark, previous_corpus.folder).overview(
        feed, since=previous_corpus.version
    )


def pages(spark: SparkSession, data_dir: str, feed: str | None = None) -> DataFrame:
    return filter_successful_responses(read_table(spark, data_dir, "oai_pages"), feed)


def create_page_source(spark: SparkSession, data_dir: str) -> ReplayPageSource:
    return ReplayPageSource(read_table(spark, data_dir, "oai_pages"))


def create_record_source(spark: SparkSession, data_dir: str) -> ReplayRecordSource:
    return ReplayRecordSource(read_table(spark, data_dir, "marc_docs"))


def create_chunk_source(spark: SparkSession, data_dir: str) -> ChunkTable:
    return ChunkTable(read_table(spark, data_dir, "pdf_chunks"))


def read_requests(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return read_table(spark, data_dir, "paper_requests").filter(
        f"kind IN ({', '.join(map(sql_literal, kinds))})"
    )


def read_requested_ids(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return build_id_table(
        spark, read_requests(spark, data_dir, *kinds).select("paper_id")
    )


def load_citation_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the INSPIRE papers and the citation edges between them. The edges are materialized for reuse."""
    papers, references = read_tables(
        spark, data_dir, "inspire_papers", "inspire_references"
    )
    return papers, materialize(stored_citations(papers, references))


def listing(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "store_listing")
        .filter(f"store = {sql_literal(store)}")
        .drop("store")
    )


def write_text_listing(spark: SparkSession, data_dir: str, store: str) -> str:
    """Write a store's listing as text to a scratch folder and return its path."""
    folder = new_scratch_folder(spark, "listing")
    write_lines(listing(spark, data_dir, store).select("line_text"), folder)
    return folder


def create_destination_with_ledger(spark: SparkSession, data_dir: str) -> str:
    """Create a destination with no published files and a ledger seeded from `chunk_ledger`."""
    folder = new_scratch_folder(spark, "store")
    Ledger(spark, f"{folder}/ledger").import_lines(
        read_table(spark, data_dir, "chunk_ledger")
    )
    return folder


def working_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the rows of `pdf_files` as files to a scratch folder and return its path."""
    folder = new_scratch_folder(spark, "working")
    write_files(read_table(spark, data_dir, "pdf_files"), folder)
    return folder


def create_source_store(spark: SparkSession, data_dir: str) -> SourceStore:
    """Create a store containing the non-null archives in `pdf_chunks` as files, addressed by URL."""
    store = SourceStore(new_scratch_folder(spark, "source"), "s3://")
    archives = (
        read_table(spark, data_dir, "pdf_chunks")
        .dropna()
        .withColumnRenamed("tar_bytes", "file_bytes")
    )
    write_files(
        archives.withColumn("file_path", remove_prefix("chunk_url", store.url_prefix)),
        store.folder,
    )
    return store


def create_object_store(spark: SparkSession, data_dir: str) -> str:
    """Write the non-null objects in `store_objects` as files to a scratch folder and return its path."""
    folder = new_scratch_folder(spark, "store")
    write_files(
        read_table(spark, data_dir, "store_objects")
        .dropna()
        .toDF("file_path", "file_bytes"),
        folder,
    )
    return folder
