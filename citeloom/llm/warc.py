"""Read and write web archives (WARC 1.1) as DataFrames of chunks.

A record spans one or more rows, keyed by `record_id` and `chunk_no`. Each row holds a bounded slice
of the payload in `data` and the running payload digest in `sha256_so_far`. A page is a single
value in its source table and is split during the scan, so only chunks are ever shuffled, passed
to Python, written or read.
"""

import gzip
import hashlib
import sys
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader
from itertools import chain, count
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.runtime import storage
from citeloom.runtime.paths import SharedPath
from citeloom.runtime.scratch import materialize
from citeloom.runtime.skew import (
    repartition_across_tasks,
    spread_join,
    ensure_parallelism,
)
from citeloom.runtime.tasks import map_partitions

CHUNK_BYTES = 64 << 10
BATCH_BYTES = 16 << 20
PAGE_ID_HEADER = "Page-ID"

# Columns required by the writer. `headers` excludes the record ID and length, which have their own columns.
_WRITE_COLUMNS = (
    "record_id",
    "headers",
    "http_head",
    "payload_bytes",
    "chunk_no",
    "data",
)
_PAYLOAD_CHUNK_SCHEMA = (
    "row_id bigint, page_id bigint, url string, payload_bytes bigint, "
    "chunk_no int, data binary, sha256_so_far string, is_last boolean"
)
_READ_SCHEMA = (
    "path string, record_id string, headers map<string, string>, http_head binary, payload_bytes bigint, "
    "chunk_no int, data binary, sha256_so_far string, is_last boolean, problem string"
)


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build one chunked WARC record per row of `page_id`, `url` and `html`, with the UTF-8 HTML as payload.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest `page_id`
    (nulls last) becomes a response, and the others become revisits that refer to it and have no
    payload. A null `html` is treated as empty, and a null `url` or `page_id` omits that header.
    Duplicate rows produce identical records, and empty input produces none. Payloads and URLs are
    never truncated, and other columns are ignored. A record's chunks are contiguous and in order,
    and only the first has `headers`.
    """
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    pages = pages.selectExpr("*", "bigint(length(payload)) AS payload_bytes")
    single_chunk = ensure_parallelism(
        pages.filter(f"payload_bytes <= {chunk_bytes}").withColumnRenamed(
            "payload", "data"
        )
    ).selectExpr(
        "*", "0 AS chunk_no", "sha2(data, 256) AS sha256_so_far", "true AS is_last"
    )
    multi_chunk = materialize(
        _split_payloads(pages.filter(f"payload_bytes > {chunk_bytes}"), chunk_bytes),
        large_values=True,
    )
    single_chunk = _identified(single_chunk)
    last_chunks = _identified(multi_chunk.filter("is_last"))
    originals = materialize(
        single_chunk.unionByName(last_chunks.drop("row_id"))
        .filter(f"payload_bytes >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(
            F.expr(
                "min(struct(page_id IS NULL AS last, page_id, record_id, uri)) AS first"
            ),
            F.expr("count(*) AS n"),
        )
        .filter("n > 1")
        .selectExpr("digest", "first.record_id AS first_id", "first.uri AS first_uri")
    )
    records = spread_join(
        last_chunks.select("row_id", "page_id", "uri", "digest", "record_id"),
        originals,
        "digest",
        "left",
    )
    multi_chunk = _stored(
        multi_chunk.drop("page_id", "url").join(records, "row_id"),
        captured_at,
        "row_id",
    )
    multi_chunk = (
        multi_chunk.repartition("row_id")
        .sortWithinPartitions("row_id", "chunk_no")
        .drop("row_id")
    )
    return _stored(
        spread_join(single_chunk, originals, "digest", "left"), captured_at
    ).union(multi_chunk)


def write_archives(
    chunks: DataFrame, folder: str, in_order: bool = False, compression_level: int = 1
) -> DataFrame:
    """Eagerly write chunks to a new folder, one gzip member per record, and return each file's `path` and `n_records`.

    By default, chunks are repartitioned by `record_id`, which must be unique per record. Set
    `in_order` to skip the shuffle if each record's chunks are already contiguous and in order, as
    returned by `build_page_chunks` and `read_chunks`. Files are written atomically, and a retried
    task overwrites its own output.
    """
    target = SharedPath(chunks.sparkSession, folder)
    if target.has_entries():
        raise FileExistsError(target.uri)
    chunks = chunks.select(*_WRITE_COLUMNS)
    if not in_order:
        chunks = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    with target.temporary_folder() as staging:
        write_partition = partial(
            _write_file, folder=target.uri, staging=staging, level=compression_level
        )
        return materialize(
            map_partitions(chunks, write_partition, "path string, n_records bigint")
        )


def read_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read all records as chunks from the plain or gzipped archives at the fully qualified URIs in `path`.

    HTTP messages are split into `http_head` and payload. `sha256_so_far` covers the payload up to
    and including the current chunk, so the `is_last` row has the full digest. An empty payload
    produces one empty chunk. Headers are never truncated. For a corrupt archive, the final row
    contains only `path` and the error message in `problem`.
    """

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        return chain.from_iterable(_read_file(row["path"], chunk_bytes) for row in rows)

    paths = repartition_across_tasks(
        files.select("path").filter("path IS NOT NULL"), "path"
    )
    return map_partitions(
        paths,
        read_partition,
        _READ_SCHEMA,
        rows_per_batch=max(BATCH_BYTES // chunk_bytes, 1),
    )


def resolve_archived_pages(chunks: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to` per response or revisit.

    A revisit takes the size, computed digest and page ID of the response it refers to, or nulls if
    that response is missing. A corrupt archive fails the job to avoid silently dropping pages.
    """
    records = materialize(
        chunks.filter(
            "IF(problem IS NULL, is_last, raise_error(concat(path, ': ', problem)))"
        ).selectExpr(
            "record_id",
            f"try_cast(headers['{PAGE_ID_HEADER}'] AS bigint) AS page_id",
            "headers['WARC-Type'] AS record_type",
            "IF(record_type = 'revisit', headers['WARC-Refers-To'], record_id) AS holder",
            "payload_bytes",
            "sha256_so_far AS payload_digest",
        )
    )
    payloads = records.filter("record_type = 'response'").selectExpr(
        "holder", "page_id AS holder_page", "payload_bytes", "payload_digest"
    )
    pages = records.filter("record_type IN ('response', 'revisit')").select(
        "page_id", "record_type", "holder"
    )
    refers_to_expr = "IF(record_type = 'revisit', holder_page, NULL) AS refers_to"
    resolved = spread_join(pages, payloads.distinct(), "holder", "left")
    return resolved.selectExpr(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to_expr
    )


def _split_payloads(pages: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each `payload` into chunks. `row_id` is stable only once materialized, and only the last chunk has `url`."""
    exploded = pages.withColumn("row_id", F.monotonically_increasing_id()).selectExpr(
        "*",
        f"explode(sequence(0, int((payload_bytes - 1) DIV {chunk_bytes}))) AS chunk_no",
    )
    chunks = exploded.selectExpr(
        *("row_id", "page_id", "payload_bytes", "chunk_no"),
        f"substr(payload, chunk_no * {chunk_bytes} + 1, {chunk_bytes}) AS data",
        f"(chunk_no + 1L) * {chunk_bytes} >= payload_bytes AS is_last",
        "IF(is_last, url, NULL) AS url",
    )
    return map_partitions(
        chunks,
        _with_running_digests,
        _PAYLOAD_CHUNK_SCHEMA,
        rows_per_batch=max(BATCH_BYTES // chunk_bytes, 1),
    )


def _with_running_digests(chunks: Iterator[dict]) -> Iterator[dict]:
    for chunk in chunks:
        if chunk["chunk_no"] == 0:
            digest = hashlib.sha256()
        digest.update(chunk["data"])
        yield chunk | {"sha256_so_far": digest.hexdigest()}


def _identified(last_chunks: DataFrame) -> DataFrame:
    """Add each page's `digest`, a `uri` escaped for safe use in a header, and a deterministic `record_id`."""
    uri = F.col("url")
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    record_hash = F.md5(F.to_json(F.struct("page_id", "uri", "digest")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return last_chunks.withColumns(
        {"uri": uri, "digest": F.col("sha256_so_far")}
    ).withColumn("record_id", record_id)


def _stored(chunks: DataFrame, captured_at: datetime, *extra_columns: str) -> DataFrame:
    """Convert chunks to the archive format, adding headers and reducing each revisit to one empty chunk."""
    is_revisit = F.expr("coalesce(first_id <> record_id, false)")
    is_first = F.col("chunk_no") == 0
    http_head = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        "payload_bytes",
    )
    revisit_values = {
        "payload_bytes": 0,
        "data": b"",
        "sha256_so_far": hashlib.sha256().hexdigest(),
        "is_last": True,
    }
    return chunks.filter(is_first | ~is_revisit).select(
        *(*extra_columns, "record_id", "chunk_no"),
        F.when(is_first, _build_headers(is_revisit, captured_at)).alias("headers"),
        F.when(is_first, http_head.cast("binary")).alias("http_head"),
        *(
            F.when(is_revisit, F.lit(value)).otherwise(F.col(name)).alias(name)
            for name, value in revisit_values.items()
        ),
    )


def _build_headers(is_revisit: Column, captured_at: datetime) -> Column:
    revisit_profile = F.lit(
        "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    )
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, revisit_profile),
        "WARC-Refers-To": F.when(is_revisit, F.col("first_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first_uri")),
        PAGE_ID_HEADER: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    header_map = F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values()))
    return F.map_filter(header_map, lambda _, value: value.isNotNull())


def _write_file(
    chunks: Iterator[dict], folder: str, staging: str, level: int
) -> Iterator[dict]:
    if (initial_chunk := next(chunks, None)) is None:
        return
    path = f"{folder}/part-{TaskContext.get().partitionId():05}.warc.gz"
    n_records = 0
    with storage.whole_file(path, staging) as file:
        for first_chunk in chain([initial_chunk], chunks):
            compressor = zlib.compressobj(level, wbits=16 + zlib.MAX_WBITS)
            for part in _serialize_record(first_chunk, chunks):
                file.write(compressor.compress(part))
            file.write(compressor.flush())
            n_records += 1
    yield {"path": path, "n_records": n_records}


def _serialize_record(
    first_chunk: dict, next_chunks: Iterator[dict]
) -> Iterator[bytes]:
    """Yield the bytes of the record starting at `first_chunk`, consuming only its own chunks from `next_chunks`."""
    http_head = first_chunk["http_head"] or b""
    remaining_bytes = first_chunk["payload_bytes"]
    fields = [
        ("WARC-Record-ID", first_chunk["record_id"]),
        *first_chunk["headers"],
        ("Content-Length", len(http_head) + remaining_bytes),
    ]
    yield "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields), "\r\n"]
    ).encode() + http_head
    for chunk_no, chunk in enumerate(chain([first_chunk], next_chunks)):
        if (chunk["record_id"], chunk["chunk_no"]) != (
            first_chunk["record_id"],
            chunk_no,
        ):
            break
        yield chunk["data"]
        remaining_bytes -= len(chunk["data"])
        if not remaining_bytes:
            yield b"\r\n\r\n"
            return
    raise ValueError(
        f"The chunks of {first_chunk['record_id']} are incomplete or out of order."
    )


def _read_file(path: str, chunk_bytes: int) -> Iterator[dict]:
    with BufferedReader(storage.open_file(path), 1 << 20) as file:
        stream = (
            gzip.GzipFile(fileobj=file)
            if file.peek(2).startswith(b"\x1f\x8b")
            else file
        )
        try:
            while line := stream.readline(CHUNK_BYTES):
                if line.startswith(b"WARC/"):
                    yield from (
                        chunk | {"path": path}
                        for chunk in _read_record(stream, chunk_bytes)
                    )
                elif line.strip():
                    raise ValueError("Text stands where a record should begin.")
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield {"path": path, "problem": str(error)}


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunks of one record. The stream must be positioned just after its version line."""
    unfolded_head = _read_head(stream).replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ")
    fields = [
        line.partition(":")
        for line in unfolded_head.decode(errors="replace").split("\n")
        if ":" in line
    ]
    headers = {name: value.strip(" \t\r") for name, _, value in fields}
    original_names = {name.lower(): name for name in headers}
    record_id, length = (
        headers.pop(original_names.get(name), "")
        for name in ("warc-record-id", "content-length")
    )
    if not length.isdecimal():
        raise ValueError(f"The record {record_id} states no length.")
    is_http = headers.get(original_names.get("content-type"), "").startswith(
        "application/http"
    )
    http_head = _read_head(stream, int(length)) if is_http else b""

    remaining_bytes = int(length) - len(http_head)
    digest = hashlib.sha256()
    record = {
        "record_id": record_id,
        "headers": headers,
        "http_head": http_head,
        "payload_bytes": remaining_bytes,
    }
    for chunk_no in count():
        data = stream.read(min(remaining_bytes, chunk_bytes))
        if len(data) < min(remaining_bytes, chunk_bytes):
            raise EOFError(f"The record {record_id} is cut off.")
        remaining_bytes -= len(data)
        digest.update(data)
        yield record | {
            "chunk_no": chunk_no,
            "data": data,
            "sha256_so_far": digest.hexdigest(),
            "is_last": not remaining_bytes,
        }
        if not remaining_bytes:
            return


def _read_head(stream: BinaryIO, max_bytes: int = sys.maxsize) -> bytes:
    """Read header lines through the first blank line, limited to the `max_bytes` remaining in the record."""
    head = bytearray()
    while line := stream.readline(max_bytes - len(head)):
        head += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(head)
