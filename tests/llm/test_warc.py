import gzip
import hashlib
import re
from datetime import UTC, datetime

import pytest

from citeloom.llm import queries, warc
from tests.llm.corpus import sample_rows
from tests.support.sessions import (
    MOUNTED_URI,
    assert_same_rows,
    create_session_with_mount_table,
)

CAPTURE_TIME = datetime(2020, 1, 2, tzinfo=UTC)
PAGE_SCHEMA = "page_id bigint, url string, html string"

# Synthetic test data, including content that mimics WARC record framing.
EDGE_CASE_PAGES = [
    *(
        (page_id, f"https://site.example/{page_id}", "é" * 50)
        for page_id in (7, 3, 10, None)
    ),
    *((page_id, None, "x" * 99) for page_id in (20, 21)),
    (
        -1,
        "https://site.example/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ),
    (30, "", None),
    (31, "https://site.example/é", ""),
    *[(40, "https://site.example/long", "𝔘 long page " * 30_000)] * 2,
    (
        35,
        "https://site.example/" + "long/" * 400_000,
        "a page with a very long address " * 40,
    ),
    (36, "https://site.example/short", "a page with a very long address " * 40),
    *((37 + n_bytes, None, "x" * n_bytes) for n_bytes in (1001, 1002, 2002)),
    (41, "https://site.example/copy", "𝔘 long page " * 30_000),
]


def expected_pages(rows: list[tuple]) -> list[tuple]:
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    return expected


def create_paths_df(spark, *paths):
    return spark.createDataFrame([(path.as_uri(),) for path in paths], "path string")


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    pages_df = spark.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS record_id", "3 AS digest"
    )
    chunks_df = warc.build_page_chunks(pages_df, CAPTURE_TIME, chunk_bytes=1001)
    return warc.write_archives(
        chunks_df, str(tmp_path_factory.mktemp("archives")), in_order=True
    )


def test_query_round_trips_all_pages(spark, data_root):
    rows = sample_rows(data_root, "pages", "page_id", "url", "html")
    assert_same_rows(
        queries.archived_pages(spark, str(data_root / "sf0.01")), expected_pages(rows)
    )


def test_edge_case_pages_round_trip_with_duplicates_as_revisits(archives):
    assert_same_rows(
        warc.resolve_archived_pages(warc.read_chunks(archives)),
        expected_pages(EDGE_CASE_PAGES),
    )


def test_streams_large_payloads_as_chunks_with_running_digests(archives):
    chunks = (
        warc.read_chunks(archives, chunk_bytes=4096)
        .filter("headers['Page-ID'] IN ('40', '41')")
        .collect()
    )
    payload = EDGE_CASE_PAGES[-1][2].encode()
    for chunk in chunks:
        end = (
            4096 * (chunk.chunk_no + 1)
            if chunk.headers["WARC-Type"] == "response"
            else 0
        )
        assert chunk.data == payload[4096 * chunk.chunk_no : end]
        assert chunk.sha256_so_far == hashlib.sha256(payload[:end]).hexdigest()
        assert chunk.is_last == (end >= chunk.payload_bytes)
    assert len(chunks) == 2 * -(-len(payload) // 4096) + 1


def test_builds_chunks_with_running_digests_without_shuffling_full_payloads(
    spread_spark, tmp_path
):
    spread_spark.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages")
    )
    chunks_df = warc.build_page_chunks(
        spread_spark.read.parquet(str(tmp_path / "pages")),
        CAPTURE_TIME,
        chunk_bytes=1001,
    )
    plan = spread_spark._jvm.PythonSQLUtils.explainString(
        chunks_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert any("data#" in columns for columns in shuffle_inputs) and not re.search(
        r"(html|payload)#", "".join(shuffle_inputs)
    )
    for chunk in chunks_df.collect():
        if chunk.chunk_no == 0:
            digest = hashlib.sha256()
        digest.update(chunk.data)
        assert len(chunk.data) <= 1001 and chunk.sha256_so_far == digest.hexdigest()
    files_df = warc.write_archives(chunks_df, str(tmp_path / "archives"), in_order=True)
    assert_same_rows(
        warc.resolve_archived_pages(warc.read_chunks(files_df)),
        expected_pages(EDGE_CASE_PAGES),
    )


def test_100_mb_payload_round_trips_through_mounted_store(spark, tmp_path):
    single_row_df = create_session_with_mount_table(spark, tmp_path).range(
        1, numPartitions=1
    )
    pages_df = single_row_df.selectExpr(
        "id AS page_id",
        "'https://site.example' AS url",
        "repeat('page ', 2e7 + id) AS html",
    )
    files_df = warc.write_archives(
        warc.build_page_chunks(pages_df, CAPTURE_TIME),
        f"{MOUNTED_URI}/archives",
        in_order=True,
    )
    assert_same_rows(
        warc.resolve_archived_pages(warc.read_chunks(files_df)),
        expected_pages([(0, None, "page " * 20_000_000)]),
    )


def test_rewriting_unordered_chunks_preserves_records(archives, tmp_path):
    chunks_df = (
        warc.read_chunks(archives, 5000)
        .dropDuplicates(["record_id", "chunk_no"])
        .repartition(3)
    )
    rewritten_df = warc.write_archives(chunks_df, str(tmp_path))
    assert_same_rows(
        warc.resolve_archived_pages(warc.read_chunks(rewritten_df)),
        expected_pages(list(set(EDGE_CASE_PAGES))),
    )
    for path in tmp_path.iterdir():
        content = gzip.decompress(path.read_bytes())
        assert content.startswith(
            b"WARC/1.1\r\nWARC-Record-ID: <urn:uuid:"
        ) and content.endswith(b"\r\n\r\n")
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks_df, str(tmp_path))


def test_write_fails_on_missing_chunk(archives, tmp_path):
    with pytest.raises(Exception, match="incomplete or out of order"):
        warc.write_archives(
            warc.read_chunks(archives).filter("chunk_no <> 2"),
            str(tmp_path),
            in_order=True,
        )


def test_reads_uncompressed_archives_and_reports_truncated_records(spark, tmp_path):
    # Synthetic test data: a complete record followed by a truncated one.
    record = b"WARC/1.0\r\nwarc-record-id: <a>\r\nNote: two\r\n lines\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "cut.warc").write_bytes(record + record[:-7])
    chunks_df = warc.read_chunks(create_paths_df(spark, tmp_path / "cut.warc"))
    expected = [
        ("<a>", "two lines", b"hello", None),
        (None, None, None, "The record <a> is cut off."),
    ]
    assert_same_rows(
        chunks_df.select("record_id", "headers.Note", "data", "problem"), expected
    )
    with pytest.raises(Exception, match="cut off"):
        warc.resolve_archived_pages(chunks_df)


def test_empty_input_writes_no_files(spark, tmp_path):
    files_df = warc.write_archives(
        warc.build_page_chunks(spark.createDataFrame([], PAGE_SCHEMA), CAPTURE_TIME),
        str(tmp_path),
    )
    assert warc.resolve_archived_pages(
        warc.read_chunks(files_df)
    ).isEmpty() and not list(tmp_path.iterdir())
