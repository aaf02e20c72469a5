"""Resolve feeds, sources and tables from parsed command-line arguments."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from citeloom.feeds import ARXIV, FeedConfig, build_inspire_feed
from citeloom.sources import servers
from citeloom.sources.chunks import ChunkFiles, ChunkSource, ChunkTable
from citeloom.sources.corpus import Corpus
from citeloom.sources.folders import read_listing
from citeloom.sources.tables import SCHEMAS
from citeloom.streaming.batches import StreamConfig


def feed(args: Namespace) -> FeedConfig:
    return ARXIV if args.feed == "arxiv" else build_inspire_feed(args.subjects)


def parquet(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def build_page_source(
    spark: SparkSession,
    url: str | None,
    log_path: str | None,
    args: Namespace,
    **window_options: object
) -> servers.PageSource:
    if url:
        return servers.OaiServer(
            url, servers.HttpClient(args.max_parallel), **window_options
        )
    responses_df = parquet(spark, "oai_pages", log_path)
    return (
        servers.ReplayPageSource(responses_df, args.bulk)
        if args.bulk
        else servers.SequentialReplaySource(responses_df)
    )


def build_page_sources(
    spark: SparkSession, args: Namespace
) -> list[servers.PageSource]:
    feed_locations = (args.arxiv_url, args.arxiv_log), (
        args.inspire_url,
        args.inspire_log,
    )
    return [
        build_page_source(spark, url, log_path, args)
        for url, log_path in feed_locations
    ]


def build_record_source(spark: SparkSession, args: Namespace) -> servers.RecordSource:
    if args.url:
        return servers.RecordServer(args.url, servers.HttpClient(args.max_parallel))
    return servers.ReplayRecordSource(parquet(spark, "marc_docs", args.log))


def build_chunk_source(spark: SparkSession, args: Namespace) -> ChunkSource:
    return (
        ChunkTable(parquet(spark, "pdf_chunks", args.chunk_table))
        if args.chunk_table
        else ChunkFiles(args.mirror)
    )


def corpus(spark: SparkSession, args: Namespace) -> Corpus:
    return Corpus(spark, args.corpus).require()


def store_listing(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return read_listing(spark, args.store_listing) if args.store_listing else None


def build_stream_config(args: Namespace) -> StreamConfig:
    return StreamConfig(
        args.watched, args.checkpoint, args.once, args.interval, args.files_per_batch
    )
