"""PDF file queries: listings, chunks, the ledger, publishing and bundling."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.functions.filenames import DEFAULT_CATEGORY, safe_relative_path
from citeloom.operators import files, listings
from citeloom.plans import backfill, bundles, mirror, pdfs, reports, store
from citeloom.queries import inputs
from citeloom.runtime.scratch import materialize, new_scratch_folder
from citeloom.runtime.skew import ensure_parallelism
from citeloom.sources.ledger import Ledger
from citeloom.sources.tables import read_table

PENDING_CHUNKS_SQL = r"""
WITH urls AS (
    SELECT DISTINCT regexp_extract(line_text, '(?s)s3:.*tar') AS chunk_url FROM store_listing WHERE store = 'source'
)
SELECT chunk_url, string_split(chunk_url, '/')[-1] AS chunk_file,
       nullif(regexp_extract(chunk_url, 'arXiv_pdf_([0-9]+)_([0-9]+)\.tar$', 1), '') AS month,
       nullif(regexp_extract(chunk_url, 'arXiv_pdf_([0-9]+)_([0-9]+)\.tar$', 2), '') AS chunk_no,
       chunk_url NOT IN (SELECT chunk_url FROM chunk_ledger) AS pending
FROM urls WHERE chunk_url <> ''
"""


def pending_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunks in the source store's text listing, flagging those not yet processed."""
    ledger = read_table(spark, data_dir, "chunk_ledger")
    return pdfs.pending_chunks(
        spark, inputs.write_text_listing(spark, data_dir, "source"), ledger
    )


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and checksum of every PDF in the readable source archives."""
    archives = ensure_parallelism(
        read_table(spark, data_dir, "pdf_chunks"), "chunk_url"
    )
    return pdfs.index_pdf_members(archives, new_scratch_folder(spark, "unreadable"))


def unreadable_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed chunks that must be refetched because their archive is missing, not a tar file or truncated."""
    chunk_urls = listings.chunk_manifest(
        inputs.listing(spark, data_dir, "source")
    ).select("chunk_url")
    return pdfs.ChunkIndex.of(
        inputs.create_chunk_source(spark, data_dir).locate(materialize(chunk_urls))
    ).unreadable


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publishing decision, reason and target name for every PDF in the source archives."""
    papers = read_table(spark, data_dir, "arxiv_papers")
    return files.route_files(
        archive_members(spark, data_dir), papers, DEFAULT_CATEGORY, keep_folders=False
    )


def record_done_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every fully readable pending chunk to the ledger and return the updated ledger."""
    ledger = Ledger(
        spark, f"{inputs.create_destination_with_ledger(spark, data_dir)}/ledger"
    )
    last_seq = ledger.last_seq()
    pdfs.record_done_chunks(
        spark,
        inputs.listing(spark, data_dir, "source"),
        inputs.create_chunk_source(spark, data_dir),
        ledger.folder,
    )
    return ledger.lines().selectExpr("*", f"seq > {last_seq} AS added")


def _publish_pdfs(spark: SparkSession, data_dir: str, save_locally: bool) -> DataFrame:
    destination = inputs.create_destination_with_ledger(spark, data_dir)
    pdfs.publish_pdfs(
        spark,
        inputs.write_text_listing(spark, data_dir, "source"),
        inputs.create_chunk_source(spark, data_dir),
        read_table(spark, data_dir, "arxiv_papers"),
        destination,
        save_locally=save_locally,
    )
    return pdfs.read_published_files(spark, destination)


def publish_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the category's PDFs from all pending chunks to a flat folder and list the resulting files."""
    return _publish_pdfs(spark, data_dir, save_locally=False).selectExpr(
        "target AS file_name", "chunk_url", "n_bytes", "sha256"
    )


def save_pdfs_locally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the category's PDFs from all pending chunks to monthly folders and list the resulting files."""
    return _publish_pdfs(spark, data_dir, save_locally=True).select(
        "file_path", "chunk_url", "n_bytes", "sha256"
    )


CLASSIFIED_FILES_SQL = r"""
WITH named AS (SELECT file_path, string_split(file_path, '/')[-1] AS name FROM pdf_files)
SELECT file_path, CASE WHEN regexp_matches(name, '^[A-Za-z]') THEN 'name' ELSE 'catalog' END AS decided_by,
       CASE decided_by WHEN 'name' THEN regexp_matches(name, '^hep-th[0-9]')
                       ELSE regexp_replace(name, '\.pdf', '') IN (SELECT id FROM arxiv_papers) END AS in_category
FROM named
"""


def keep_category_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each file in the working folder belongs to the category, and write matches to a new folder."""
    folder = inputs.working_folder(spark, data_dir)
    papers = read_table(spark, data_dir, "arxiv_papers")
    classified_files = pdfs.filter_category_files(
        spark, folder, papers, keep_only_in=new_scratch_folder(spark, "kept")
    )
    path_mapping = read_table(spark, data_dir, "pdf_files").select(
        "file_path", safe_relative_path("file_path").alias("found_at")
    )
    return path_mapping.join(
        classified_files.withColumnRenamed("file_path", "found_at"), "found_at"
    ).drop("found_at")


STAMPS_SQL = r"""
SELECT file_path,
       list_filter(string_split(page_text, chr(10)), lambda line: regexp_matches(line, '\barXiv:'))[1] AS stamp_line,
       coalesce(regexp_matches(stamp_line, '\bhep-th\b'), false) AS in_category
FROM pdf_files
"""


def classify_by_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each PDF belongs to the category, based on the arXiv stamp in its first-page text."""
    page_texts = read_table(spark, data_dir, "pdf_files").select(
        "file_path", "page_text"
    )
    return files.classify_by_stamp(page_texts).drop("page_text")


CLOSED_MONTHS_SQL = r"""
WITH lines AS (
    SELECT seq, regexp_extract(chunk_url, 'arXiv_pdf_([0-9]+)_[0-9]+\.tar$', 1) AS month FROM chunk_ledger
), followed AS (
    SELECT month, lead(month) OVER (ORDER BY seq) AS next_month, lead(seq) OVER (ORDER BY seq) AS next_seq FROM lines
)
SELECT month, min(next_seq) AS closed_seq FROM followed WHERE month::HUGEINT <> next_month::HUGEINT GROUP BY month
"""


def closed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months whose downloads are complete according to the ledger."""
    return files.find_completed_months(read_table(spark, data_dir, "chunk_ledger"))


_MONTH_FILES_SQL = r"""bundled AS (
    SELECT regexp_extract(line_text, '/compressed_pdfs/([0-9]+)\.tbz$', 1) AS month
    FROM store_listing WHERE store = 'own'
), month_files AS (
    SELECT string_split(file_path, '/')[1] AS month, file_path, octet_length(file_bytes) AS n_bytes,
           sha256(file_bytes) AS sha256
    FROM pdf_files
    WHERE regexp_full_match(file_path, '[0-9]+/[^./][^/]*\.pdf') AND month NOT IN (SELECT month FROM bundled)
)"""

CLOSED_BUNDLE_MEMBERS_SQL = f"""
WITH {_MONTH_FILES_SQL}
SELECT month || '.tbz' AS archive_name, file_path, n_bytes, sha256
FROM month_files JOIN ({CLOSED_MONTHS_SQL}) USING (month)
"""


def _run_bundling(
    spark: SparkSession, data_dir: str, destination: str, all_months: bool
) -> DataFrame:
    ledger = read_table(spark, data_dir, "chunk_ledger")
    store_listing = inputs.listing(spark, data_dir, "own")
    return bundles.bundle_months(
        spark,
        ledger,
        inputs.working_folder(spark, data_dir),
        destination,
        all_months,
        store_listing,
    )


def bundle_closed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle the completed months into archives and read back their members."""
    destination = new_scratch_folder(spark, "bundles")
    _run_bundling(spark, data_dir, destination, all_months=False)
    return _read_archived_files(spark, destination)


def _read_archived_files(spark: SparkSession, destination: str) -> DataFrame:
    members = bundles.read_bundle_members(spark, destination)
    return members.selectExpr(
        "concat(month, '.tbz') AS archive_name", "file_path", "n_bytes", "sha256"
    )


def mirror_pdf_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the mirror pipeline from source archives to monthly bundles and return the members of all bundles."""
    source = inputs.create_source_store(spark, data_dir)
    destination = new_scratch_folder(spark, "bundles")
    ledger_folder = f"{inputs.create_destination_with_ledger(spark, data_dir)}/ledger"
    working_folder = inputs.working_folder(spark, data_dir)
    mirror.mirror_months(
        spark,
        source,
        read_table(spark, data_dir, "arxiv_papers"),
        ledger_folder,
        working_folder,
        destination,
    )
    return _read_archived_files(spark, destination)


def backfill_pdfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each arXiv paper's missing PDF from its month's processed chunks and return the outcome per paper."""
    return backfill.backfill_pdfs(
        spark,
        inputs.create_seeded_corpus(spark, data_dir).folder,
        inputs.listing(spark, data_dir, "own"),
        f"{inputs.create_destination_with_ledger(spark, data_dir)}/ledger",
        inputs.create_source_store(spark, data_dir).chunks,
        new_scratch_folder(spark, "recovered"),
    ).papers


def pdf_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each published or bundled file in the project's object store against its recorded size and checksum."""
    expected_checksums = read_table(spark, data_dir, "pdf_checksums")
    return store.check_integrity(
        spark,
        inputs.create_object_store(spark, data_dir),
        expected_checksums,
        new_scratch_folder(spark, "unreadable"),
    )


def extract_pdf_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the full text of every published or bundled PDF and flag whether its arXiv stamp matches the category."""
    return store.extract_texts(
        spark,
        inputs.create_object_store(spark, data_dir),
        new_scratch_folder(spark, "texts"),
    )


def mine_pdf_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the arXiv papers cited in each paper's stored PDFs and flag the citations already in INSPIRE."""
    corpus = inputs.create_seeded_corpus(spark, data_dir)
    destination = new_scratch_folder(spark, "mined")
    return store.mine_citations(
        spark, inputs.create_object_store(spark, data_dir), corpus.folder, destination
    )


MONTH_OUTCOMES_SQL = rf"""
WITH {_MONTH_FILES_SQL}, months AS (
    SELECT DISTINCT regexp_extract(chunk_url, 'arXiv_pdf_([0-9]+)_[0-9]+\.tar$', 1) AS month FROM chunk_ledger
)
SELECT month,
       CASE WHEN month IN (SELECT month FROM bundled) THEN 'already_bundled'
            WHEN count(file_path) = 0 THEN 'no_files' ELSE 'bundled' END AS outcome,
       count(file_path) AS n_files, coalesce(sum(n_bytes), 0)::BIGINT AS n_bytes
FROM months LEFT JOIN month_files USING (month) GROUP BY month
"""


def bundle_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bundle every month in the ledger, including the last, and return its outcome and new file and byte counts."""
    destination = new_scratch_folder(spark, "bundles")
    outcomes = _run_bundling(spark, data_dir, destination, all_months=True)
    return outcomes.join(
        bundles.bundle_sizes(spark, destination), "month", "left"
    ).fillna(0)


PDF_CATALOG_SQL = r"""
SELECT line_no, line_text, regexp_replace(line_text, '(?s)^.*s3://', 'https://s3.amazonaws.com/') AS url,
       CASE WHEN contains(line_text, 'pdfs/') THEN regexp_extract(line_text, '(?s)^.*pdfs/(.*)\.pdf$', 1) END AS id
FROM store_listing WHERE store = 'own' AND ends_with(line_text, '.pdf')
"""


def pdf_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public URL and paper id of each PDF line in the project's store listing, also writing three lists."""
    reports.write_pdf_catalog(
        spark,
        inputs.write_text_listing(spark, data_dir, "own"),
        new_scratch_folder(spark, "lists"),
    )
    return listings.pdf_catalog(inputs.listing(spark, data_dir, "own"))


STORAGE_USAGE_SQL = """
WITH lines AS (
    SELECT line_no,
           unnest(regexp_extract(line_text, '(?s)^ *[^ ]+ +[^ ]+ +([0-9]{1,15}) +s3://([^/]+)/(.+)$',
                                 ['size', 'bucket', 'key']))
    FROM store_listing WHERE store = 'own'
), objects AS (
    SELECT regexp_extract(key, '^[^/]*/?') AS prefix, arg_max(size, line_no)::BIGINT AS size
    FROM lines WHERE key <> '' GROUP BY bucket, key
)
SELECT prefix, count(*) AS n_objects, coalesce(sum(size), 0)::BIGINT AS n_bytes FROM objects GROUP BY ROLLUP (prefix)
"""


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return object and byte counts per top-level prefix of the project's object store, plus a grand total."""
    return listings.storage_usage(inputs.listing(spark, data_dir, "own"))


PDF_COVERAGE_SQL = r"""
WITH published AS (
    SELECT DISTINCT regexp_extract(line_text, '/pdfs/([^/]*\.pdf)$', 1) AS name
    FROM store_listing WHERE store = 'own' AND name <> ''
)
SELECT id, coalesce(name, replace(id, '/', '') || '.pdf') AS file_name,
       CASE WHEN id IS NULL THEN 'unknown_file' WHEN name IS NULL THEN 'missing' ELSE 'present' END AS status
FROM arxiv_papers FULL JOIN published ON name = replace(id, '/', '') || '.pdf'
"""


def pdf_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile arXiv papers with published files, flagging papers without a file and files without a paper."""
    return listings.pdf_coverage(
        read_table(spark, data_dir, "arxiv_papers"),
        inputs.listing(spark, data_dir, "own"),
    )
