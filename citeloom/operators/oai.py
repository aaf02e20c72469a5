"""Validate OAI-PMH response pages and explode them into records.

XML is parsed by `from_xml` with explicit schemas, so ids and tags remain strings. Every element is
declared as an array: a repeated element resolves to its first occurrence, and a missing one (null)
is distinguishable from an empty one (''). Each operator declares only the fields it reads, and the
parser skips the rest.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.text import sql_literal
from citeloom.functions.xml import is_plain, normalize_xml, parse_root_sql
from citeloom.runtime.skew import ensure_parallelism

# Schema for elements that are only checked for presence; their content is ignored.
_PLACEHOLDER_SCHEMA = "array<struct<_unread string>>"

_HEADER_SCHEMA = "array<struct<_status string, identifier array<string>, datestamp array<string>, setSpec array<string>>>"

_TOKEN_EXPR = "nullif(root.ListRecords[0].resumptionToken[0], '')"
_STATUS_EXPRS = {
    "state": f"""CASE WHEN root IS NULL THEN 'corrupt'
                      WHEN root.ListRecords IS NULL THEN 'no_list'
                      WHEN {_TOKEN_EXPR} IS NOT NULL THEN 'more'
                      ELSE 'done' END""",
    "token": _TOKEN_EXPR,
    "error_code": "IF(root.ListRecords IS NULL, root.error[0]._code, NULL)",
}

# Responses with a status other than 200 get a null body and the `http_error` state.
SUCCESS_BODY_EXPR = "IF(http_status = 200, body, NULL) AS body"
RESPONSE_STATE_EXPR = "IF(http_status = 200, state, 'http_error') AS state"


def parse_xml(
    documents: DataFrame,
    schema: str,
    preprocess: Callable[[str], str] = str,
    text: str = "body",
) -> DataFrame:
    """Parse `text` into a `root` column holding the root element's children, or null if the XML is malformed.

    Only documents that fail the `is_plain` check are sent to Python. Parsing is wrapped in a generator
    expression because Catalyst would inline a plain projection into every filter on its result.
    """
    flagged = documents.selectExpr("*", f"{is_plain(text)} AS _is_plain")
    reparsed = flagged.withColumn(
        "_reparsed", normalize_xml(F.expr(f"IF(_is_plain, NULL, {text})"))
    )
    normalized = reparsed.selectExpr(
        "* EXCEPT (_is_plain, _reparsed)", f"IF(_is_plain, {text}, _reparsed) AS _plain"
    )
    return normalized.selectExpr(
        "* EXCEPT (_plain)",
        f"explode_outer({parse_root_sql('_plain', schema, preprocess)}) AS root",
    )


def _page_schema(records_schema: str) -> str:
    list_fields = f"record {records_schema}, resumptionToken array<string>"
    return (
        f"error array<struct<_code string>>, ListRecords array<struct<{list_fields}>>"
    )


def filter_successful_responses(
    responses: DataFrame, feed: str | None = None
) -> DataFrame:
    """Return `feed`, `page_id` and `body` of logged HTTP 200 responses, optionally for a single feed."""
    feed_filter = f" AND feed = {sql_literal(feed)}" if feed else ""
    return ensure_parallelism(
        responses.filter(f"http_status = 200{feed_filter}").select(
            "feed", "page_id", "body"
        ),
        "page_id",
    )


def with_page_status(responses: DataFrame) -> DataFrame:
    """Add `state`, `n_records`, `token` and `error_code` to logged responses.

    The state is `http_error`, `corrupt` (malformed XML), `no_list` (a protocol error or an unexpected
    document), `more` (a page with a resumption token) or `done` (the last page). Distinguishing
    these prevents a failure from being mistaken for the end of the data.
    """
    parsed = parse_xml(
        responses,
        _page_schema(_PLACEHOLDER_SCHEMA),
        text="IF(http_status = 200, body, NULL)",
    )
    return parsed.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _STATUS_EXPRS.items())
    ).selectExpr(
        *responses.columns,
        RESPONSE_STATE_EXPR,
        "CAST(coalesce(array_size(root.ListRecords[0].record), 0) AS bigint) AS n_records",
        "token",
        "error_code",
    )


def explode_records(
    pages: DataFrame,
    metadata_schema: str = "_unread string",
    preprocess: Callable[[str], str] = str,
    keep_pages: bool = False,
) -> DataFrame:
    """Explode pages into one row per record, with the non-body page columns, `pos`, header fields and `metadata`.

    `metadata_schema` declares the payload elements to read. With `keep_pages`, the same parse also
    yields each page's `state`, `token` and `error_code`. A page without records then produces one row
    with a null `pos` and, if the page is malformed, its raw text in `broken_body`.
    """
    schema = _page_schema(
        f"array<struct<header {_HEADER_SCHEMA}, metadata array<struct<{metadata_schema}>>>>"
    )
    passthrough_columns = [column for column in pages.columns if column != "body"]
    page_exprs = (
        _STATUS_EXPRS | {"broken_body": "IF(root IS NULL, coalesce(body, ''), NULL)"}
        if keep_pages
        else {}
    )
    parsed = parse_xml(pages, schema, preprocess).selectExpr(
        *passthrough_columns,
        *(f"{expr} AS {name}" for name, expr in page_exprs.items()),
        "root.ListRecords[0].record AS records",
    )
    records = parsed.selectExpr(
        *passthrough_columns, *page_exprs, "posexplode_outer(records) AS (pos, record)"
    ).selectExpr(
        *passthrough_columns,
        "pos",
        "record.header[0].identifier[0] AS identifier",
        "record.header[0].datestamp[0] AS datestamp",
        "coalesce(record.header[0].setSpec, array()) AS set_specs",
        "record.header[0]._status <=> 'deleted' AS is_deleted",
        "record.metadata[0] AS metadata",
        *page_exprs,
    )
    return records if keep_pages else records.filter("pos IS NOT NULL")


def parse_record_headers(pages: DataFrame) -> DataFrame:
    """Return every record's header fields and a `has_payload` flag, regardless of metadata format."""
    records = explode_records(
        pages, f"arXiv {_PLACEHOLDER_SCHEMA}, record {_PLACEHOLDER_SCHEMA}"
    )
    has_payload = (
        "metadata.arXiv IS NOT NULL OR metadata.record IS NOT NULL AS has_payload"
    )
    return records.selectExpr("* EXCEPT (metadata)", has_payload)


def filter_records(
    records: DataFrame, sets_by_feed: Mapping[str, str], from_day: str, until_day: str
) -> DataFrame:
    """Filter records by set and inclusive date range, as an OAI-PMH server would.

    `sets_by_feed` maps each feed to its requested set. Sets nest with `:`, and a set includes its children.
    """
    when_clauses = " ".join(
        f"WHEN {sql_literal(feed)} THEN {sql_literal(name + ':')}"
        for feed, name in sets_by_feed.items()
    )
    return records.filter(
        f"""exists(set_specs, name -> startswith(concat(name, ':'), CASE feed {when_clauses} END))
            AND left(datestamp, 10) BETWEEN {sql_literal(from_day)} AND {sql_literal(until_day)}"""
    )
