"""Parse object store listings with lines of the form `<date> <time> <size> s3://<bucket>/<key>`.

Patterns use the `\\z` anchor and DOTALL mode, so a stray carriage return is not treated as a line terminator.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.filenames import base_name, chunk_month, chunk_number, pdf_name
from citeloom.functions.text import sql_literal

# Base URL for public objects in the store.
PUBLIC_PREFIX = "https://s3.amazonaws.com/"

_OBJECT_LINE_PATTERN = r"r'(?s)^ *[^ ]+ +[^ ]+ +([0-9]{1,15}) +s3://([^/]+)/(.+)\z'"


def chunk_manifest(listing: DataFrame) -> DataFrame:
    """Return the distinct chunks in the source listing, with `chunk_url`, `chunk_file`, `month` and `chunk_no`."""
    urls = (
        listing.selectExpr("regexp_substr(line_text, '(?s)s3:.*tar') AS chunk_url")
        .dropna()
        .distinct()
    )
    return urls.withColumns(
        {
            "chunk_file": base_name("chunk_url"),
            "month": chunk_month("chunk_url"),
            "chunk_no": chunk_number("chunk_url"),
        }
    )


def mark_pending(chunks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a `pending` flag that is true when the chunk's exact URL is not in the ledger."""
    completed = ledger.selectExpr("chunk_url", "false AS pending").distinct()
    return chunks.join(completed, "chunk_url", "left").fillna({"pending": True})


def listed_bundles(listing: DataFrame) -> DataFrame:
    """Return the distinct months that already have a bundle in the store."""
    month = (
        r"regexp_extract(line_text, r'/compressed_pdfs/([0-9]+)\.tbz\z', 1) AS month"
    )
    return listing.selectExpr(month).filter("month <> ''").distinct()


def pdf_catalog(listing: DataFrame, public_prefix: str = PUBLIC_PREFIX) -> DataFrame:
    """Filter the listing to PDFs, adding the public `url` and the paper `id` parsed from the filename."""
    public_url = (
        f"concat({sql_literal(public_prefix)}, substring_index(line_text, 's3://', -1))"
    )
    paper_id = r"regexp_extract(line_text, r'(?s)^.*pdfs/(.*)\.pdf\z', 1)"
    return listing.filter("endswith(line_text, '.pdf')").selectExpr(
        "*",
        f"IF(contains(line_text, 's3://'), {public_url}, line_text) AS url",
        f"IF(contains(line_text, 'pdfs/'), {paper_id}, NULL) AS id",
    )


def storage_usage(listing: DataFrame) -> DataFrame:
    """Return object and byte counts per top-level `prefix`, plus a grand total row with a null prefix.

    Objects listed more than once are deduplicated, keeping the size from the highest `line_no`.
    """
    objects = listing.filter(f"line_text RLIKE {_OBJECT_LINE_PATTERN}").selectExpr(
        "line_no",
        f"CAST(regexp_extract(line_text, {_OBJECT_LINE_PATTERN}, 1) AS bigint) AS size",
        f"regexp_extract(line_text, {_OBJECT_LINE_PATTERN}, 2) AS bucket",
        f"regexp_extract(line_text, {_OBJECT_LINE_PATTERN}, 3) AS key",
    )
    latest = objects.groupBy("bucket", "key").agg(
        F.expr("max_by(size, line_no) AS size")
    )
    rollup_rows = latest.selectExpr(
        "explode(array(regexp_substr(key, '^[^/]*/?'), NULL)) AS prefix", "size"
    )
    total_placeholder = listing.sparkSession.sql("SELECT NULL, NULL")
    return (
        rollup_rows.union(total_placeholder)
        .groupBy("prefix")
        .agg(
            F.expr("count(size) AS n_objects"),
            F.expr("coalesce(sum(size), 0) AS n_bytes"),
        )
    )


def pdf_coverage(papers: DataFrame, listing: DataFrame) -> DataFrame:
    """Mark each e-print's PDF as `present` or `missing`, and each listed PDF with no e-print as `unknown_file`."""
    file_name = r"regexp_extract(line_text, r'/pdfs/([^/]*\.pdf)\z', 1) AS file_name"
    published = (
        listing.selectExpr(file_name, "true AS published")
        .filter("file_name <> ''")
        .distinct()
    )
    expected = papers.select("id", pdf_name("id").alias("file_name"))
    status = "CASE WHEN id IS NULL THEN 'unknown_file' WHEN published THEN 'present' ELSE 'missing' END AS status"
    return expected.join(published, "file_name", "full").selectExpr(
        "id", "file_name", status
    )
