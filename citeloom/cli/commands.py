"""Subcommand handlers. Each passes its arguments to one job, and its docstring is used as the help text."""

from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from citeloom.cli import chosen
from citeloom.cli.arguments import (
    ALL_MONTHS,
    FEED_SOURCES,
    BULK,
    BUNDLE_ARGS,
    CATEGORY,
    CHUNK_SOURCE,
    CORPUS,
    FEED,
    IDS,
    OUTPUT_FOLDER,
    TARGET_LISTING,
    TARGET_STORE,
    MAX_PARALLEL,
    PUBLISH_ARGS,
    RECORD_SOURCE,
    SAVE_LOCALLY,
    SOURCE_LISTING,
    SUBJECTS,
    URL_PREFIX,
    WATCH_ARGS,
    ArgumentAdder,
    argument,
    mutually_exclusive,
    flag,
)
from citeloom.operators import listings, lookups
from citeloom.operators.oai import filter_successful_responses
from citeloom.plans import (
    backfill,
    bundles,
    duplicates,
    harvest,
    load,
    mirror,
    pdfs,
    records,
    reports,
    search,
    shipping,
    snapshots,
    store,
    sync,
)
from citeloom.queries.index import QUERIES
from citeloom.sources import journal, servers
from citeloom.sources.folders import build_id_table, read_listing
from citeloom.sources.ledger import Ledger
from citeloom.sources.pages import read_pages
from citeloom.sources.tables import CORPUS_COLUMNS, read_table
from citeloom.streaming import figures, metadata
from citeloom.streaming import files as file_streams

Job = Callable[[SparkSession, Namespace], DataFrame | StreamingQuery | None]

COMMANDS: dict[str, tuple[Job, Sequence[ArgumentAdder]]] = {}


def _register_command(name: str, *arguments: ArgumentAdder) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[name] = job, arguments
        return job

    return register


@_register_command(
    "create",
    CORPUS,
    argument("--from-tables", "a folder with the five tables as Parquet"),
)
def _create(spark: SparkSession, args: Namespace) -> None:
    """Create a corpus if one does not already exist in the folder."""
    tables = None
    if args.from_tables:
        tables = {
            table: read_table(spark, args.from_tables, table)
            for table in CORPUS_COLUMNS
        }
    snapshots.create_corpus(spark, args.corpus, tables)


@_register_command(
    "harvest",
    CORPUS,
    FEED,
    mutually_exclusive(
        argument("--url", "a live OAI-PMH endpoint"),
        argument("--log", "a Parquet log of responses to replay"),
    ),
    argument("--set", "the OAI-PMH set, if not the feed's usual one"),
    flag("--retry-only", "take up the failed harvests and start no new ones"),
    argument("--until", "the last day to ask a live server for"),
    argument(
        "--window-days",
        "days per chain of live requests (%(default)s)",
        type=int,
        default=servers.OaiServer.window_days,
    ),
    MAX_PARALLEL,
    BULK,
    SUBJECTS,
)
def _harvest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update one feed's tables and list failed harvests."""
    source = chosen.build_page_source(
        spark,
        args.url,
        args.log,
        args,
        window_days=args.window_days,
        until_day=args.until,
    )
    return harvest.harvest(
        spark, args.corpus, chosen.feed(args), source, args.set, args.retry_only
    )


@_register_command("update", CORPUS, *FEED_SOURCES)
def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the tables of both feeds and list failed harvests."""
    sources = chosen.build_page_sources(spark, args)
    return harvest.update_corpus(
        spark, args.corpus, *sources, args.arxiv_set, args.inspire_set, args.subjects
    )


@_register_command(
    "progress",
    CORPUS,
    FEED,
    SUBJECTS,
    flag("--last-responses", "add each window's last raw response"),
)
def _progress(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the saved page count and resumption token for each harvest window."""
    steps_df = journal.read_journal_steps(
        spark, harvest.journal_folder(chosen.corpus(spark, args), chosen.feed(args))
    )
    progress_df = journal.summarize_journal_progress(steps_df)
    return (
        progress_df.join(journal.last_responses(steps_df), "harvest_id", "left")
        if args.last_responses
        else progress_df
    )


@_register_command(
    "load",
    CORPUS,
    argument("pages", "a saved response or a folder of them"),
    FEED,
    SUBJECTS,
    flag("--dry-run", "store nothing"),
)
def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Insert new papers from saved responses and report each record's outcome."""
    report_df = load.load_files(
        spark, args.pages, args.corpus, chosen.feed(args), args.dry_run
    )
    return report_df.select(
        "file_path",
        "pos",
        "id",
        "outcome",
        "created" if args.feed == "arxiv" else "publication_date",
        "title",
    )


@_register_command(
    "merge",
    CORPUS,
    argument("pages", "a saved response or a folder of them"),
    FEED,
    SUBJECTS,
)
def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply updates and deletes from saved responses."""
    outcomes_df = load.merge_revisions(
        spark, read_pages(spark, args.pages), args.corpus, chosen.feed(args)
    )
    return outcomes_df.groupBy("outcome").count()


@_register_command("add", CORPUS, IDS, *RECORD_SOURCE)
def _add(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch INSPIRE records, insert the new ones and list failed fetches."""
    return records.add_records(
        spark,
        args.corpus,
        chosen.build_record_source(spark, args),
        args.id,
        args.id_file,
        args.subjects,
    )


@_register_command("refresh", CORPUS, IDS, *RECORD_SOURCE)
def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refetch and replace INSPIRE papers, and list failed fetches."""
    return records.refresh_papers(
        spark,
        args.corpus,
        chosen.build_record_source(spark, args),
        args.id,
        args.id_file,
        args.subjects,
    )


@_register_command("delete", CORPUS, IDS)
def _delete(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete INSPIRE papers and list the IDs that were not found."""
    return records.delete_papers(spark, args.corpus, args.id, args.id_file)


@_register_command("repair-dateless", CORPUS, OUTPUT_FOLDER, *RECORD_SOURCE)
def _repair_dateless(spark: SparkSession, args: Namespace) -> DataFrame:
    """List and refetch papers with no publication date."""
    return records.repair_dateless_papers(
        spark,
        args.corpus,
        chosen.build_record_source(spark, args),
        args.folder,
        args.subjects,
    )


@_register_command("crawl", CORPUS, *RECORD_SOURCE)
def _crawl(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch cited papers missing from the corpus, repeating until no more are added."""
    added_df = records.crawl_missing_citations(
        spark, args.corpus, chosen.build_record_source(spark, args), args.subjects
    )
    return added_df.select("id", "round_no", "title")


@_register_command("compact", CORPUS)
def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact the corpus tables by sorting them and purging deleted rows, and list unused folders."""
    corpus = chosen.corpus(spark, args)
    corpus.compact()
    return corpus.unused_folders()


@_register_command("export", CORPUS, OUTPUT_FOLDER)
def _export(spark: SparkSession, args: Namespace) -> None:
    """Write a compressed snapshot of the corpus."""
    snapshots.export_snapshot(spark, args.corpus, args.folder)


@_register_command("restore", argument("snapshot", "the snapshot's folder"), CORPUS)
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Create a corpus from a snapshot."""
    snapshots.restore_snapshot(spark, args.snapshot, args.corpus)


@_register_command(
    "compare",
    argument("old", "the folder of the older corpus"),
    argument("new", "the folder of the newer corpus"),
    OUTPUT_FOLDER,
    argument(
        "--old-version",
        "an earlier version of the older corpus to start from",
        type=int,
    ),
)
def _compare(spark: SparkSession, args: Namespace) -> None:
    """Diff two corpora and write the result as a compressed change set."""
    shipping.compare_corpora(spark, args.old, args.new, args.folder, args.old_version)


@_register_command("apply", argument("changes", "the change set's folder"), CORPUS)
def _apply(spark: SparkSession, args: Namespace) -> None:
    """Apply a change set to a corpus replica, unless it has already been applied."""
    shipping.apply_changes(spark, args.changes, args.corpus)


@_register_command("merge-duplicates", CORPUS)
def _merge_duplicates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge duplicate INSPIRE papers and list each removed ID with its surviving ID."""
    return duplicates.merge_duplicates(spark, args.corpus)


@_register_command("index", CORPUS, OUTPUT_FOLDER, FEED)
def _index(spark: SparkSession, args: Namespace) -> None:
    """Build a search index over the titles and abstracts of one feed's papers."""
    search.write_index(spark, args.corpus, args.folder, f"{args.feed}_papers")


@_register_command(
    "search",
    argument("index", "the folder of the word index"),
    mutually_exclusive(
        argument("--text", "the words to look for"),
        argument("--texts", "a Parquet table of query_id and text"),
    ),
    argument("--hits", "papers per search (%(default)s)", type=int, default=10),
)
def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the most relevant papers for one or more search queries."""
    queries = spark.read.parquet(args.texts) if args.texts else args.text
    return search.search_papers(spark, args.index, queries, args.hits)


@_register_command("lookup", CORPUS, IDS)
def _lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up stored arXiv papers by ID."""
    ids = build_id_table(spark, id_file=args.id_file) if args.id_file else args.id
    return lookups.lookup_papers(chosen.corpus(spark, args).table("arxiv_papers"), ids)


@_register_command(
    "sql", CORPUS, argument("statement", "Spark SQL over the five tables")
)
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a Spark SQL query against the corpus."""
    chosen.corpus(spark, args).register_views()
    return spark.sql(args.statement)


@_register_command("dateless", CORPUS, OUTPUT_FOLDER)
def _dateless(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write an ID file of papers with no publication date."""
    return reports.write_dateless_list(spark, args.corpus, args.folder)


@_register_command(
    "stale", CORPUS, argument("log", "a Parquet log of responses"), OUTPUT_FOLDER
)
def _stale(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write ID files of stored papers that were updated or deleted upstream."""
    return reports.write_stale_lists(
        spark,
        filter_successful_responses(chosen.parquet(spark, "oai_pages", args.log)),
        args.corpus,
        args.folder,
    )


@_register_command("unify", CORPUS, OUTPUT_FOLDER)
def _unify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a single wide table combining arXiv and INSPIRE papers."""
    return reports.write_unified_catalog(spark, args.corpus, args.folder)


@_register_command(
    "publish",
    CORPUS,
    SOURCE_LISTING,
    *PUBLISH_ARGS,
    SAVE_LOCALLY,
    argument("--ledger", "a ledger kept elsewhere"),
    argument(
        "--wave",
        "chunks between entries in the ledger (%(default)s)",
        type=int,
        default=pdfs.CHUNKS_PER_BATCH,
    ),
)
def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the category's PDFs from all pending chunks and list unreadable chunks."""
    source = chosen.build_chunk_source(spark, args)
    papers_df = chosen.corpus(spark, args).table("arxiv_papers")
    return pdfs.publish_pdfs(
        spark,
        args.listing,
        source,
        papers_df,
        args.destination,
        args.category,
        args.save_locally,
        args.ledger,
        args.wave,
    )


@_register_command(
    "backfill",
    CORPUS,
    TARGET_LISTING,
    argument("ledger", "the ledger folder"),
    argument("destination", "the folder for the recovered PDFs"),
    CHUNK_SOURCE,
    argument(
        "--report", "a new folder for the chunks opened, with the bytes read from each"
    ),
)
def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missing PDFs from the processed chunks for their months and report each paper's outcome."""
    source = chosen.build_chunk_source(spark, args)
    outcomes_df, chunks_df = backfill.backfill_pdfs(
        spark, args.corpus, args.listing, args.ledger, source, args.destination
    )
    if args.report:
        chunks_df.write.parquet(args.report)
    return outcomes_df


@_register_command(
    "keep",
    CORPUS,
    argument("folder", "a folder of PDFs"),
    CATEGORY,
    argument("--only-in", "a new folder for the category's files alone"),
)
def _classify_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report which files in a folder belong to the category."""
    return pdfs.filter_category_files(
        spark,
        args.folder,
        chosen.corpus(spark, args).table("arxiv_papers"),
        args.category,
        args.only_in,
    )


@_register_command(
    "bundle", argument("ledger", "the ledger folder"), *BUNDLE_ARGS, ALL_MONTHS
)
def _bundle(spark: SparkSession, args: Namespace) -> DataFrame:
    """Bundle each completed month's PDFs into one archive."""
    return bundles.bundle_months(
        spark,
        args.ledger,
        args.working_folder,
        args.destination,
        args.all,
        chosen.store_listing(spark, args),
    )


@_register_command(
    "import-ledger",
    argument("text", "a file with a finished chunk's URL per line"),
    argument("ledger", "the ledger folder"),
)
def _import_ledger(spark: SparkSession, args: Namespace) -> None:
    """Append processed chunk URLs from a text file to a ledger."""
    Ledger(spark, args.ledger).import_text(args.text)


@_register_command(
    "mirror",
    CORPUS,
    argument("source", "the folder or bucket with the chunks"),
    argument("ledger", "the ledger folder"),
    *BUNDLE_ARGS[:2],
    URL_PREFIX,
    CATEGORY,
)
def _mirror(spark: SparkSession, args: Namespace) -> DataFrame:
    """Scan the source store, save the category's PDFs, bundle every month and list unreadable chunks."""
    source = mirror.SourceStore(args.source, args.url_prefix)
    papers_df = chosen.corpus(spark, args).table("arxiv_papers")
    folders = args.ledger, args.working_folder, args.destination
    return mirror.mirror_months(spark, source, papers_df, *folders, args.category)


@_register_command(
    "verify",
    TARGET_STORE,
    argument("checksums", "a Parquet table of the recorded checksums"),
    OUTPUT_FOLDER,
)
def _verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """List stored files that fail checksum verification and write a list of unreadable bundles."""
    checksums_df = chosen.parquet(spark, "pdf_checksums", args.checksums)
    return store.check_integrity(spark, args.store, checksums_df, args.folder).filter(
        "status <> 'ok'"
    )


@_register_command("extract-text", TARGET_STORE, OUTPUT_FOLDER, CATEGORY)
def _extract_text(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the full text of all stored PDFs into a table."""
    return store.extract_texts(spark, args.store, args.folder, args.category).drop(
        "full_text"
    )


@_register_command("mine-citations", TARGET_STORE, CORPUS, OUTPUT_FOLDER)
def _mine_citations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the citations extracted from stored PDFs and list those missing from INSPIRE."""
    return store.mine_citations(spark, args.store, args.corpus, args.folder).filter(
        "status = 'new'"
    )


@_register_command(
    "list", argument("store", "the folder or bucket to list"), OUTPUT_FOLDER, URL_PREFIX
)
def _list(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a text listing of a store."""
    return reports.write_listing(spark, args.store, args.folder, args.url_prefix)


@_register_command("pdf-catalog", TARGET_LISTING, OUTPUT_FOLDER)
def _pdf_catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the listing lines, public URLs and IDs of the published PDFs."""
    return reports.write_pdf_catalog(spark, args.listing, args.folder)


@_register_command("usage", TARGET_LISTING)
def _usage(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the object count and total bytes under each top-level entry of the store."""
    return listings.storage_usage(read_listing(spark, args.listing, ordered=True))


@_register_command(
    "sync",
    CORPUS,
    SOURCE_LISTING,
    *PUBLISH_ARGS,
    flag("--list-afresh", "take the source store in place of its listing, and list it"),
    URL_PREFIX,
    *FEED_SOURCES,
)
def _sync(spark: SparkSession, args: Namespace) -> DataFrame:
    """Harvest both feeds and then publish the pending PDFs."""
    return sync.sync_corpus(
        spark,
        args.corpus,
        *chosen.build_page_sources(spark, args),
        (
            mirror.SourceStore(args.listing, args.url_prefix)
            if args.list_afresh
            else args.listing
        ),
        chosen.build_chunk_source(spark, args),
        args.destination,
        args.category,
        args.arxiv_set,
        args.inspire_set,
        args.subjects,
    )


@_register_command(
    "watch-pages",
    *WATCH_ARGS,
    CORPUS,
    FEED,
    SUBJECTS,
    flag("--xml", "XML files land, and no Parquet log"),
)
def _watch_pages(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Ingest responses as they arrive."""
    return metadata.stream_ingest(
        spark,
        chosen.build_stream_config(args),
        args.corpus,
        chosen.feed(args),
        args.xml,
    )


@_register_command("watch-requests", *WATCH_ARGS, CORPUS, *RECORD_SOURCE)
def _watch_requests(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Process a queue of add, refresh and delete requests."""
    return metadata.stream_paper_changes(
        spark,
        chosen.build_stream_config(args),
        args.corpus,
        chosen.build_record_source(spark, args),
        args.subjects,
    )


@_register_command("watch-listings", *WATCH_ARGS, CORPUS, *PUBLISH_ARGS, SAVE_LOCALLY)
def _watch_listings(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Publish PDFs as source store listings arrive."""
    return file_streams.stream_publish_pdfs(
        spark,
        chosen.build_stream_config(args),
        chosen.build_chunk_source(spark, args),
        args.corpus,
        args.destination,
        args.category,
        args.save_locally,
    )


@_register_command("watch-ledger", *WATCH_ARGS, *BUNDLE_ARGS, ALL_MONTHS)
def _watch_ledger(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Bundle each month as soon as the ledger shows it is complete."""
    return file_streams.stream_bundles(
        spark,
        chosen.build_stream_config(args),
        args.working_folder,
        args.destination,
        chosen.store_listing(spark, args),
        args.all,
    )


@_register_command(
    "watch-references",
    *WATCH_ARGS,
    CORPUS,
    argument("figures", "the folder of the stored counts"),
)
def _watch_references(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update citation counts as reference rows arrive."""
    return figures.stream_citation_counts(
        spark,
        chosen.build_stream_config(args),
        chosen.corpus(spark, args).table("inspire_papers"),
        args.figures,
    )


@_register_command(
    "watch-health",
    *WATCH_ARGS,
    argument("figures", "the folder of the stored daily figures"),
)
def _watch_health(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Update daily throttling, failure and record metrics as responses arrive."""
    return figures.stream_feed_health(
        spark, chosen.build_stream_config(args), args.figures
    )


@_register_command(
    "query",
    argument("name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="name"),
    argument("data_dir", "a folder of Parquet tables"),
)
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query over a folder of tables."""
    return QUERIES[args.name](spark, args.data_dir)
