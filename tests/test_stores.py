"""Tests for file jobs on a store accessible only through the session's Hadoop configuration. All files are synthetic."""

import io
import json
import random
import tarfile

import pytest

from citeloom.feeds import INSPIRE
from citeloom.plans import pdfs
from citeloom.plans.backfill import backfill_pdfs
from citeloom.plans.bundles import bundle_sizes
from citeloom.plans.load import load_files
from citeloom.plans.mirror import SourceStore, mirror_months
from citeloom.runtime import storage
from citeloom.runtime.tasks import map_partitions
from citeloom.sources import folders
from citeloom.sources.bundles import (
    _compress_parts,
    _finalize_archives,
    _write_parts_at_offsets,
)
from citeloom.sources.chunks import ChunkFiles
from citeloom.sources.corpus import Corpus
from citeloom.sources.ledger import Ledger
from citeloom.sources.pages import write_pages
from tests.support import builders as b
from tests.support.sessions import (
    MOUNTED_URI,
    assert_same_rows,
    to_multiset,
    create_session_with_mount_table,
)


@pytest.fixture
def session(spark, tmp_path):
    return create_session_with_mount_table(spark, tmp_path)


def run_in_task(session, func):
    """Run `func` in a Spark task of the session and return its result after a JSON round trip."""
    result_df = map_partitions(
        session.range(0, 1, 1, 1),
        lambda _: [{"result": json.dumps(func())}],
        "result string",
    )
    return json.loads(result_df.first().result)


def read_data_files(folder) -> dict[str, bytes]:
    """Read the files in a folder, excluding the checksum files that the Hadoop client writes next to local files."""
    return {
        path: content
        for path, content in b.read_folder_files(folder).items()
        if not path.endswith(".crc")
    }


def test_tasks_inherit_all_session_storage_settings(spark):
    # These are dummy credentials.
    settings = {
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.bulk.access.key": "own",
        "fs.s3a.endpoint.region": "eu-west-3",
        "fs.s3a.bucket.bulk.requester.pays.enabled": "true",
        "fs.s3a.acl.default": "PublicRead",
        "fs.gs.requester.pays.mode": "AUTO",
    }
    configured_session = spark.newSession()
    for name, value in settings.items():
        configured_session.conf.set(name, value)

    def read_settings():
        return {
            name: storage.store_of("s3a://bulk/pdf").setting(name) for name in settings
        }

    assert run_in_task(configured_session, read_settings) == settings
    assert not any(run_in_task(spark.newSession(), read_settings).values())


def test_storage_supports_write_overwrite_list_and_range_reads(session, tmp_path):
    name, content = "sub folder/é 100%#𝔘.pdf", random.Random(1).randbytes(3_000_000)

    def run_file_operations():
        for payload in (b"old", content):
            storage.write_bytes(
                f"{MOUNTED_URI}/{name}", payload, f"{MOUNTED_URI}/drafts"
            )
        with storage.open_file(f"{MOUNTED_URI}/{name}") as file:
            file.seek(2_999_990)
            tail = file.read(100)
        with pytest.raises(FileNotFoundError):
            storage.read_bytes(f"{MOUNTED_URI}/absent")
        with pytest.raises(KeyboardInterrupt), storage.whole_file(
            f"{MOUNTED_URI}/{name}", f"{MOUNTED_URI}/drafts"
        ) as writer:
            writer.write(b"half")
            raise KeyboardInterrupt
        entries = [
            entry[:2]
            for folder in ("sub folder", "absent")
            for entry in storage.children(f"{MOUNTED_URI}/{folder}")
        ]
        return (
            tail == content[-10:],
            storage.read_bytes(f"{MOUNTED_URI}/{name}") == content,
            entries,
        )

    assert run_in_task(session, run_file_operations) == [
        True,
        True,
        [[name.partition("/")[2], len(content)]],
    ]
    assert read_data_files(tmp_path) == {name: content}


def test_archive_indexing_reads_only_headers(session, tmp_path):
    archive = b.build_tar(
        *((f"9901/hep-th{number}.pdf", bytes(500_000)) for number in range(4))
    )
    b.write_files(tmp_path, {"whole.tar": archive, "cut.tar": archive[:700_000]})
    chunks_df = b.create_df(
        session,
        "chunk_url string",
        [(f"{MOUNTED_URI}/{name}.tar",) for name in ("whole", "cut", "gone")],
    )
    index = pdfs.ChunkIndex.of(ChunkFiles().locate(chunks_df))
    bytes_by_problem = {row.problem: row.bytes_read for row in index.archives.collect()}
    assert (
        index.pdfs.count() == 4
        and set(bytes_by_problem) == {None, "cut_off", "missing"}
        and max(bytes_by_problem.values()) < 4_000
    )


def test_publishes_and_reads_pdfs_on_mounted_store(session, tmp_path):
    url = b.chunk_url("9901")
    b.write_files(
        tmp_path / "source",
        {
            url.rpartition("/")[2]: b.build_tar(
                ("9901/hep-th1.pdf", b"1"), ("9901/x.pdf", b"")
            )
        },
    )
    listing_df = b.create_df(session, "line_text string", [(url,)])
    papers_df = b.create_df(session, "arxiv_papers", [])
    assert pdfs.publish_pdfs(
        session,
        listing_df,
        ChunkFiles(f"{MOUNTED_URI}/source"),
        papers_df,
        f"{MOUNTED_URI}/own",
    ).isEmpty()
    published_df = pdfs.read_published_files(session, f"{MOUNTED_URI}/own").select(
        "target", "chunk_url", "n_bytes"
    )
    assert_same_rows(published_df, [("hep-th1.pdf", url, 1)])
    assert read_data_files(tmp_path / "own" / "pdfs") == {"hep-th1.pdf": b"1"}


def test_mirrors_months_to_mounted_store(session, tmp_path):
    members = {
        f"9901/hep-th{number}.pdf": bytes([number]) * 700 for number in range(10, 40)
    }
    b.write_files(
        tmp_path, {"source/pdf/arXiv_pdf_9901_1.tar": b.build_tar(*members.items())}
    )
    source_uri, *output_uris = (
        f"{MOUNTED_URI}/{name}" for name in ("source", "ledger", "working", "bundles")
    )
    assert mirror_months(
        session,
        SourceStore(source_uri),
        b.create_df(session, "arxiv_papers", []),
        *output_uris,
    ).isEmpty()
    assert_same_rows(
        bundle_sizes(session, f"{MOUNTED_URI}/bundles"), [("9901", 30, 21_000)]
    )
    with tarfile.open(tmp_path / "bundles" / "9901.tbz") as archive:
        assert {
            member.name: archive.extractfile(member).read() for member in archive
        } == members


def test_saved_pages_are_listed_in_parallel_and_loaded_from_mounted_store(
    session, monkeypatch
):
    pages = [
        (page_id, b.build_oai_page(b.record(b.build_theory_paper(str(page_id)))))
        for page_id in range(0, 120_000, 5_000)
    ]
    write_pages(
        b.create_df(session, "page_id bigint, body string", pages),
        f"{MOUNTED_URI}/pages",
    )
    monkeypatch.setattr(folders, "ENTRIES_PER_TASK", 2 * folders.ENTRIES_PER_FOLDER)
    listing_df = folders.list_files(session, f"{MOUNTED_URI}/pages")
    # Each task that found files wrote one part file of the listing.
    assert listing_df.count() == len(pages) and len(listing_df.inputFiles()) > 4
    load_files(session, f"{MOUNTED_URI}/pages", f"{MOUNTED_URI}/corpus", INSPIRE)
    stored_df = (
        Corpus(session, f"{MOUNTED_URI}/corpus").table("inspire_papers").select("id")
    )
    assert_same_rows(stored_df, [(str(page_id),) for page_id, _ in pages])


def test_file_sizes_in_large_flat_folder_are_fetched_in_parallel(
    spark, tmp_path, monkeypatch
):
    files = {f"{number}.pdf": bytes(number) for number in range(300)} | {
        ".hidden": b"1",
        "sub/deeper/file": b"22",
    }
    folder = b.write_files(tmp_path, files)
    monkeypatch.setattr(folders, "ENTRIES_PER_TASK", folders.ENTRIES_PER_FOLDER + 20)
    listing_df = folders.list_files(spark, folder)
    assert_same_rows(
        listing_df.dropna().select("file_path", "n_bytes"),
        [(path, len(content)) for path, content in files.items()],
    )
    assert max(to_multiset(listing_df.selectExpr("input_file_name()")).values()) < 100
    assert_same_rows(folders.list_paths(spark, folder), zip(files))


@pytest.mark.parametrize("way", ["offsets", "concatenation"])
def test_bundle_assembly_is_idempotent_and_avoids_copying_when_supported(
    spark, tmp_path, way
):
    members = {f"9901/{number}.pdf": bytes([number]) * 900 for number in range(3)}
    working_uri = "file:" + b.write_files(tmp_path / "working", members)
    destination_uri = f"file:{tmp_path}/bundles"

    def assemble_bundle():
        staging_uri = f"{destination_uri}/_staging"
        partitions = ([{"month": "9901", "file_path": path}] for path in members)
        parts = [
            part
            for partition in partitions
            for part in _compress_parts(working_uri, staging_uri, iter(partition))
        ]
        offset = 0
        for part in parts:
            part |= {
                "draft": parts[0]["uri"],
                "offset": offset,
                "is_last": part is parts[-1],
            }
            offset += part["n_bytes"]
        if way == "concatenation":
            # Hadoop's RawLocalFileSystem supports concat, like HDFS.
            hadoop_store = storage.store_of("hdfs:")
            storage.store_of = lambda _: hadoop_store
        # Disable open_file so that the test fails if the task copies the parts itself.
        storage.open_file = None
        for _ in range(2):
            _finalize_archives(
                destination_uri,
                staging_uri,
                list(_write_parts_at_offsets(staging_uri, reversed(parts)))[::-1],
            )

    raw_fs_session = spark.newSession()
    raw_fs_session.conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    raw_fs_session.conf.set("fs.file.impl.disable.cache", "true")
    run_in_task(raw_fs_session, assemble_bundle)
    with tarfile.open(
        fileobj=io.BytesIO((tmp_path / "bundles" / "9901.tbz").read_bytes())
    ) as archive:
        assert {
            member.name: archive.extractfile(member).read() for member in archive
        } == members


def test_backfill_reads_only_required_data_and_is_idempotent(session, tmp_path):
    urls = [
        b.chunk_url(*chunk_key)
        for chunk_key in (
            ("0704", 1),
            ("0704", 2),
            ("0705", 1),
            ("9901", 1),
            ("0704", 3),
        )
    ]
    unrelated_member = ("0704/0704.0009.pdf", bytes(1_000_000))
    archives = [
        b.build_tar(("0704/0704.0001.pdf", b"earlier issue"), unrelated_member),
        b.build_tar(
            unrelated_member,
            ("0704/0704.0001.pdf", b"latest"),
            ("0705/0705.0001.pdf", b"in another month's chunk"),
        ),
        b"<Error/>",
        b.build_tar(("9901/hep-th9901001.pdf", b"published already")),
        b.build_tar(("0704/0704.0002.pdf", b"in an unfinished chunk")),
    ]
    b.write_files(
        tmp_path / "source",
        {url.removeprefix("s3://"): tar for url, tar in zip(urls, archives)},
    )
    ids = ["0704.0001", "0704.0002", "0705.0001", "0801.0001", "hep-th/9901001", "odd"]
    Corpus(session, f"{MOUNTED_URI}/corpus").create(
        {"arxiv_papers": b.create_df(session, "arxiv_papers", zip(ids))}
    )
    Ledger(session, f"{MOUNTED_URI}/ledger").import_lines(
        b.create_df(session, "chunk_ledger", enumerate(urls[:4]))
    )
    listing_df = b.create_df(
        session,
        "line_text string",
        [("2020-01-01 10:00 5 s3://own/pdfs/hep-th9901001.pdf",)],
    )
    source = SourceStore(f"{MOUNTED_URI}/source", "s3://").chunks
    initial_files = b.read_folder_files(tmp_path)
    backfill_args = (
        session,
        f"{MOUNTED_URI}/corpus",
        listing_df,
        f"{MOUNTED_URI}/ledger",
        source,
        f"{MOUNTED_URI}/recovered",
    )

    backfill_pdfs(*backfill_args)
    files_after_first_run = b.read_folder_files(tmp_path)
    papers_df, chunks_df = backfill_pdfs(*backfill_args)
    assert (
        initial_files.items() <= files_after_first_run.items()
        and b.read_folder_files(tmp_path) == files_after_first_run
    )
    assert read_data_files(tmp_path / "recovered" / "pdfs") == {
        "0704.0001.pdf": b"latest"
    }
    outcomes = ["recovered", "not_found", "unreadable", "no_chunk", None, "no_chunk"]
    assert_same_rows(
        papers_df.select("id", "outcome"),
        [pair for pair in zip(ids, outcomes) if pair[1]],
    )
    assert_same_rows(
        chunks_df.select("chunk_url", "problem"), zip(urls, [None, None, "not_a_tar"])
    )
    assert 0 < sum(chunk.bytes_read for chunk in chunks_df.collect()) < 10_000
