"""Schemas for all input tables, and helpers for reading them from a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.runtime.paths import SharedPath

CORPUS_COLUMNS = {
    "arxiv_papers": (
        "id",
        "oai_id",
        "title",
        "datestamp",
        "abstract",
        "categories",
        "created",
        "doi",
        "comments",
    ),
    "arxiv_authors": ("first_name", "last_name", "affiliation", "paper_id"),
    "inspire_papers": (
        "id",
        "arxiv_id",
        "arxiv_category",
        "title",
        "datestamp",
        "abstract",
        "publication_date",
        "doi",
    ),
    "inspire_authors": ("first_name", "last_name", "paper_id"),
    "inspire_references": ("id", "ref_id"),
}

CORPUS_SCHEMAS = {
    table: ", ".join(f"{column} string" for column in columns)
    for table, columns in CORPUS_COLUMNS.items()
}

# One row per HTTP attempt to fetch a page of an OAI-PMH feed.
_RESPONSE_SCHEMA = (
    "page_id bigint, feed string, harvest_id bigint, set_spec string, from_day string, until_day string, "
    "sent_token string, fetched_at timestamp_ntz, http_status int, retry_after int, body string"
)

SCHEMAS = CORPUS_SCHEMAS | {
    "oai_pages": _RESPONSE_SCHEMA,
    "oai_retries": _RESPONSE_SCHEMA,
    # One row per HTTP attempt to fetch a single catalogue record.
    "marc_docs": (
        "fetch_id bigint, record_id string, fetched_at timestamp_ntz, http_status int, retry_after int, body string"
    ),
    "paper_requests": "request_id bigint, kind string, paper_id string, last_name string, first_name string",
    "store_listing": "line_no bigint, store string, line_text string",
    "pdf_chunks": "chunk_url string, tar_bytes binary",
    "chunk_ledger": "seq bigint, chunk_url string",
    "pdf_files": "file_path string, file_bytes binary, page_text string",
    "store_objects": "object_path string, file_bytes binary",
    "pdf_checksums": "entry_id bigint, object_path string, member_path string, n_bytes bigint, sha256 string",
}


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows to be empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def read_parquet_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a Parquet folder that jobs append to, or return an empty DataFrame if it does not exist yet."""
    if SharedPath(spark, folder).exists():
        return spark.read.schema(schema).parquet(folder)
    return empty_table(spark, schema)
