"""End-to-end sync: harvest both metadata feeds, then publish the PDFs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.filenames import DEFAULT_CATEGORY, pdf_name
from citeloom.functions.identifiers import normalize_eprint_id
from citeloom.operators.inspire import THEORY_SUBJECTS, Subjects
from citeloom.plans.harvest import update_corpus
from citeloom.plans.mirror import SourceStore
from citeloom.plans.pdfs import publish_pdfs, read_published_files
from citeloom.sources.chunks import ChunkSource
from citeloom.sources.corpus import Corpus
from citeloom.sources.ledger import Ledger
from citeloom.sources.servers import PageSource


def sync_corpus(
    spark: SparkSession,
    corpus_folder: str,
    arxiv_source: PageSource,
    inspire_source: PageSource,
    listing: str | DataFrame | SourceStore,
    chunk_source: ChunkSource,
    destination: str,
    category: str = DEFAULT_CATEGORY,
    arxiv_set: str | None = None,
    inspire_set: str | None = None,
    subjects: Subjects = THEORY_SUBJECTS,
) -> DataFrame:
    """Harvest both feeds into a corpus, creating it if needed, and then publish the pending PDFs.

    PDFs are published last because the e-print table determines which new-style files to select. If
    `listing` is a `SourceStore`, it is re-listed at that point. Completed stages are checkpointed in
    the corpus, so a restart resumes at the interrupted stage.

    Returns one row per e-print: whether this run `added` it, how many INSPIRE papers link to it
    (`n_inspire`), and the `pdf_sha256` of the file that this run published for it.
    """

    def save_checkpoint(**notes: object) -> None:
        Corpus(spark, corpus_folder).begin(tables=()).commit(notes)

    # A run is identified by the corpus version and ledger sequence number that it started from.
    initial_corpus = Corpus(spark, corpus_folder)
    ledger = Ledger(spark, f"{destination}/ledger")
    start_version = initial_corpus.notes.get("sync_since")
    start_seq = initial_corpus.notes.get("sync_since_seq", 0)
    if start_version is None:
        start_version = initial_corpus.version
        start_seq = ledger.last_seq()
        save_checkpoint(sync_since=start_version, sync_since_seq=start_seq)
    if initial_corpus.notes.get("sync_updated") != start_version:
        feed_args = arxiv_source, inspire_source, arxiv_set, inspire_set, subjects
        update_corpus(
            spark, corpus_folder, *feed_args, notes={"sync_updated": start_version}
        )

    corpus = Corpus(spark, corpus_folder)
    if isinstance(listing, SourceStore):
        listing = listing.list_afresh(spark, destination)
    publish_pdfs(
        spark,
        listing,
        chunk_source,
        corpus.table("arxiv_papers"),
        destination,
        category,
    )
    save_checkpoint(sync_since=None)
    return _build_sync_summary(
        corpus,
        start_version,
        read_published_files(
            spark, destination, ledger.lines().filter(f"seq > {start_seq}")
        ),
    )


def _build_sync_summary(
    corpus: Corpus, start_version: int, published_files: DataFrame
) -> DataFrame:
    inspire_counts = (
        corpus.table("inspire_papers")
        .groupBy(normalize_eprint_id("arxiv_id").alias("id"))
        .agg(F.expr("count(*) AS n"))
    )
    return (
        corpus.current_rows("arxiv_papers")
        .join(inspire_counts, "id", "left")
        .withColumn("target", pdf_name("id"))
        .join(published_files, "target", "left")
        .selectExpr(
            "id",
            f"version > {start_version} AS added",
            "coalesce(n, 0) AS n_inspire",
            "sha256 AS pdf_sha256",
        )
    )
