"""Check PDF publishing and bundling against the files on disk. Archives are synthetic, some deliberately corrupt."""

import json
import tarfile

import pytest
from pyspark.errors import PySparkException

from citeloom.operators.listings import storage_usage
from citeloom.plans import pdfs, sync
from citeloom.plans.bundles import bundle_months, bundle_sizes
from citeloom.plans.mirror import SourceStore, mirror_months
from citeloom.plans.reports import write_listing, write_pdf_catalog
from citeloom.plans.store import extract_texts
from citeloom.sources.chunks import ChunkFiles, ChunkTable
from citeloom.sources.corpus import Corpus
from citeloom.sources.folders import read_listing
from citeloom.sources.ledger import Ledger
from citeloom.sources.pdf import extract_positioned_strings
from citeloom.sources.servers import ReplayPageSource
from tests.support import builders as b
from tests.support.sessions import assert_same_rows
from tests.support.stops import stopped_at


@pytest.fixture
def papers(spark):
    return b.create_df(spark, "arxiv_papers", [("0704.0001",)])


def mirror(folder, archives: dict[str, bytes | None]) -> tuple[str, ChunkFiles]:
    """Write a listing of all archives and a mirror of the non-None ones; return the listing path and chunk source."""
    (folder / "mirror").mkdir(exist_ok=True)
    for url, content in archives.items():
        if content is not None:
            (folder / "mirror" / url.rpartition("/")[2]).write_bytes(content)
    (folder / "listing.txt").write_text(
        "".join(f"2020-01-01 10:00  5  {url}\n" for url in archives)
    )
    return str(folder / "listing.txt"), ChunkFiles(str(folder / "mirror"))


def test_publish_retries_only_unreadable_chunks_on_rerun(spark, tmp_path, papers):
    urls = [b.chunk_url("0704", number) for number in range(6)]
    late_archive = b.build_tar(
        ("0704/0704.0001.pdf", b"earlier issue"), ("0704/hep-th1.pdf", b"")
    )
    archives = {
        urls[0]: late_archive[:1100],
        urls[1]: b.build_tar(
            ("0704/0704.0001.pdf", b"beaten"),
            ("0704/0704.0001.pdf", b"latest"),
            ("0704/0704.0002.pdf", b"x"),
        ),
        urls[2]: b.build_tar(("0704/index.txt", b"nothing wanted")),
        urls[3]: None,
        urls[4]: b"<Error/>",
        urls[5]: late_archive[:520],
    }
    store = tmp_path / "store"
    ledger = Ledger(spark, str(tmp_path / "store" / "ledger"))
    unreadable = pdfs.publish_pdfs(
        spark, *mirror(tmp_path, archives), papers, str(store), chunks_per_wave=2
    )
    assert dict(unreadable.collect()) == {
        urls[0]: "cut_off",
        urls[3]: "missing",
        urls[4]: "not_a_tar",
        urls[5]: "cut_off",
    }
    assert b.read_folder_files(store / "pdfs") == {"0704.0001.pdf": b"latest"}
    assert_same_rows(ledger.lines(), [(1, urls[1]), (2, urls[2])])

    repaired = {urls[0]: late_archive, urls[1]: b"finished chunks are not opened again"}
    assert pdfs.publish_pdfs(
        spark, *mirror(tmp_path, repaired), papers, str(store)
    ).isEmpty()
    assert b.read_folder_files(store / "pdfs") == {
        "0704.0001.pdf": b"latest",
        "hep-th1.pdf": b"",
    }
    assert_same_rows(ledger.lines(), [(1, urls[1]), (2, urls[2]), (3, urls[0])])


def test_save_locally_prevents_path_traversal_and_resumes_after_interruption(
    spark, tmp_path, papers
):
    paths = [
        "9901/hep-th1.pdf",
        "./9902//hep-th1.pdf",
        "../hep-th2.pdf",
        f"{tmp_path}/hep-th3.pdf",
        "9901/../../hep-th4.pdf",
    ]
    listing, source = mirror(
        tmp_path, {b.chunk_url("9901"): b.build_tar(*((path, b"x") for path in paths))}
    )
    store = tmp_path / "store"
    with stopped_at(Ledger, "append", tmp_path):
        pdfs.publish_pdfs(spark, listing, source, papers, str(store), save_locally=True)
    pdfs.publish_pdfs(spark, listing, source, papers, str(store), save_locally=True)
    assert sorted(tmp_path.rglob("*.pdf")) == [
        store / "pdfs" / month / "hep-th1.pdf" for month in ("9901", "9902")
    ]

    files_before_rerun = b.read_folder_files(store)
    pdfs.publish_pdfs(spark, listing, source, papers, str(store), save_locally=True)
    assert b.read_folder_files(store) == files_before_rerun


def test_restarted_sync_does_not_harvest_again(spark, tmp_path):
    page_source = ReplayPageSource(
        b.create_df(
            spark,
            "oai_pages",
            [
                b.logged(
                    1, b.build_oai_page(b.record(b.eprint("0704.0009"))), feed="arxiv"
                )
            ],
        )
    )
    listing, chunks = mirror(
        tmp_path, {b.chunk_url("0704"): b.build_tar(("0704/0704.0009.pdf", b"new"))}
    )
    corpus = str(tmp_path / "corpus")
    store = tmp_path / "store"
    with pytest.raises(PySparkException):
        sync.sync_corpus(
            spark,
            corpus,
            page_source,
            page_source,
            str(tmp_path / "no listing yet"),
            chunks,
            str(store),
        )
    (paper,) = sync.sync_corpus(
        spark, corpus, None, None, listing, chunks, str(store)
    ).collect()
    assert (paper.id, paper.added) == ("0704.0009", True)
    assert (
        b.read_folder_files(store / "pdfs") == {"0704.0009.pdf": b"new"}
        and paper.pdf_sha256
    )

    (tmp_path / "mirror" / "arXiv_pdf_0704_002.tar").write_bytes(
        b.build_tar(("0704/hep-th1.pdf", b"listed afresh"))
    )
    source = SourceStore(
        str(tmp_path / "mirror"), b.chunk_url("0704").rpartition("/")[0]
    )
    (paper,) = sync.sync_corpus(
        spark, corpus, page_source, page_source, source, source.chunks, str(store)
    ).collect()
    assert (paper.added, paper.pdf_sha256) == (False, None) and (
        store / "pdfs" / "hep-th1.pdf"
    ).exists()


def test_sync_filters_by_set_and_subject(spark, tmp_path):
    def build_gravity_record(record_id: str) -> str:
        return b.record(
            b.marc(
                record_id,
                ("100", [("a", "Vale, Ida")]),
                ("650", [("2", "arXiv"), ("a", "gr-qc")]),
            )
        )

    pages = [
        ("arxiv", "physics:gr-qc", b.build_oai_page(b.record(b.eprint("0704.0001")))),
        ("arxiv", "physics:hep-th", b.build_oai_page(b.record(b.eprint("0704.0002")))),
        (
            "inspire",
            "INSPIRE:Other",
            b.build_oai_page(
                build_gravity_record("1"), b.record(b.build_theory_paper("2"))
            ),
        ),
        ("inspire", "INSPIRE:HEP", b.build_oai_page(build_gravity_record("3"))),
    ]
    rows = [
        b.logged(n, body, harvest_id=n, feed=feed, set_spec=set_spec)
        for n, (feed, set_spec, body) in enumerate(pages)
    ]
    page_source = ReplayPageSource(b.create_df(spark, "oai_pages", rows))
    corpus = str(tmp_path / "corpus")
    filters = {
        "arxiv_set": "physics:gr-qc",
        "inspire_set": "INSPIRE:Other",
        "subjects": [("arXiv", "gr-qc")],
    }
    eprints = sync.sync_corpus(
        spark,
        corpus,
        page_source,
        page_source,
        *mirror(tmp_path, {}),
        str(tmp_path / "store"),
        **filters,
    )
    assert_same_rows(eprints.select("id"), [("0704.0001",)])
    assert_same_rows(
        Corpus(spark, corpus).table("inspire_papers").select("id"), [("1",)]
    )


def test_batches_read_only_their_chunk_range_and_published_files_reflect_corruption(
    spark, tmp_path, papers
):
    archives = {
        b.chunk_url("9901", number): b.build_tar((f"9901/hep-th{number}.pdf", b"whole"))
        for number in range(3)
    }
    listing = mirror(tmp_path, archives)[0]
    table = ChunkTable(b.create_df(spark, "pdf_chunks", archives.items()))
    batches = pdfs._iter_chunk_batches(table.archives.select("chunk_url"), table, 2)
    assert [source.archives.count() for _, source in batches] == [2, 1]

    pdfs.publish_pdfs(
        spark, listing, table, papers, str(tmp_path / "store"), chunks_per_wave=2
    )
    (tmp_path / "store" / "pdfs" / "hep-th0.pdf").unlink()
    (tmp_path / "store" / "pdfs" / "hep-th1.pdf").write_bytes(b"cut")
    published = pdfs.read_published_files(spark, str(tmp_path / "store")).select(
        "target", "n_bytes"
    )
    assert_same_rows(published, [("hep-th1.pdf", 3), ("hep-th2.pdf", 5)])


def test_resumed_mirror_run_bundles_every_month(spark, tmp_path, papers):
    chunks = {
        "pdf/arXiv_pdf_9901_1.tar": b.build_tar(("9901/hep-th1.pdf", b"new")),
        "pdf/arXiv_pdf_9902_1.tar": b"<Error/>",
    }
    source = SourceStore(b.write_files(tmp_path / "source", chunks))
    working_dir = b.write_files(tmp_path / "work", {"9901/a.pdf": b"a"})
    args = (
        spark,
        source,
        papers,
        str(tmp_path / "ledger"),
        working_dir,
        str(tmp_path / "bundles"),
    )
    with stopped_at(Ledger, "append", tmp_path, afterwards=True):
        mirror_months(*args)
    assert [row.problem for row in mirror_months(*args).collect()] == ["not_a_tar"]
    assert_same_rows(bundle_sizes(spark, str(tmp_path / "bundles")), [("9901", 2, 4)])


def test_text_is_extracted_in_reading_order_regardless_of_draw_order(spark, tmp_path):
    content_stream = b"q 1 0 0 1 0 -50 cm BT 1 0 0 1 90 100 Tm (right\\n) Tj ET Q "
    content_stream += b"BT 10 50 Td (left (a) ) Tj 0 20 TD <74 6f7> Tj ET"
    files = {
        "pdfs/a.pdf": b.pdf(
            [content_stream], [], [b"BT 9 TL (one) ' [(tw) -300 (o)] ' ET"]
        ),
        "compressed_pdfs/1.tbz": b"x",
    }
    texts = extract_texts(
        spark, b.write_files(tmp_path / "store", files), str(tmp_path / "out")
    )
    assert_same_rows(
        texts, [("pdfs/a.pdf", None, 3, "top\nleft (a) right\none\ntwo", False)]
    )
    assert (
        spark.read.parquet(str(tmp_path / "out" / "unreadable")).first().object_path
        == "compressed_pdfs/1.tbz"
    )


def test_parser_handles_indirect_contents_array_and_arbitrary_stream_bytes():
    content_stream = b"BT (one endstream endobj 1 0 obj two) Tj ET"
    direct_pdf = b.pdf([content_stream, b"BT (three) Tj ET"])
    extra_objects = (
        b"8 0 obj\n[1 0 R 2 0 R]\nendobj\n9 0 obj\n%d\nendobj\ntrailer"
        % len(content_stream)
    )
    indirect_pdf = direct_pdf.replace(b"[1 0 R 2 0 R]", b"8 0 R").replace(
        b"/Length %d" % len(content_stream), b"/Length 9 0 R"
    )
    for content in (
        direct_pdf,
        indirect_pdf.replace(b"trailer", extra_objects),
        direct_pdf.replace(b"/Length 16", b"/Length 3"),
    ):
        assert [span["text"] for span in extract_positioned_strings(content)[0]] == [
            "one endstream endobj 1 0 obj two",
            "three",
        ]


def test_category_filter_copies_matching_files_without_modifying_input(
    spark, tmp_path, papers
):
    files = {
        "a/b/0704.0001.pdf": b"1",
        "a/._0704.0001.pdf": b"2",
        "_x/gr-qc1.pdf": b"3",
        "hep-th1.pdf": b"4",
    }
    input_dir = b.write_files(tmp_path / "in", files)
    output_dir = tmp_path / "kept"
    assert (
        pdfs.filter_category_files(
            spark, input_dir, papers, "gr-qc", keep_only_in=str(output_dir)
        ).count()
        == 4
    )
    assert b.read_folder_files(output_dir) == {
        "a/b/0704.0001.pdf": b"1",
        "_x/gr-qc1.pdf": b"3",
    }
    assert b.read_folder_files(tmp_path / "in") == files
    with pytest.raises(FileExistsError):
        pdfs.filter_category_files(spark, input_dir, papers, keep_only_in=input_dir)


def test_month_bundled_by_multiple_tasks_is_single_standard_archive(spark, tmp_path):
    large_month_files = {
        f"9912/{'long' * (number % 40)}{number}.pdf": bytes([number]) * number * 9
        for number in range(200)
    }
    working_dir = b.write_files(
        tmp_path / "working",
        large_month_files
        | {"9912/.hidden.pdf": b"", "9912/old/a.pdf": b"", "0001/a.pdf": b"a"},
    )
    (tmp_path / "done.txt").write_text(
        "\n".join(b.chunk_url(month) for month in ("9911", "9912", "0001"))
    )
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    destination = tmp_path / "bundles"
    ledger.import_text(str(tmp_path / "done.txt"))

    outcomes = dict(
        bundle_months(spark, ledger.folder, working_dir, str(destination)).collect()
    )
    assert outcomes == {"9911": "no_files", "9912": "bundled"}
    assert len(json.loads((destination / "_parts" / "9912.json").read_text())) > 1
    with tarfile.open(destination / "9912.tbz", "r:bz2") as archive:
        assert [
            (member.name, archive.extractfile(member).read()) for member in archive
        ] == sorted(large_month_files.items())

    written_at = (destination / "9912.tbz").stat().st_mtime_ns
    outcomes = dict(
        bundle_months(
            spark, ledger.folder, working_dir, str(destination), all_months=True
        ).collect()
    )
    assert outcomes == {
        "9911": "no_files",
        "9912": "already_bundled",
        "0001": "bundled",
    }
    assert (destination / "9912.tbz").stat().st_mtime_ns == written_at


def test_bundle_sizes_reads_archives_from_other_tools(spark, tmp_path):
    (tmp_path / "bundles").mkdir()
    with tarfile.open(tmp_path / "bundles" / "9901.tbz", "w:bz2") as archive:
        archive.add(b.write_files(tmp_path / "9901", {"a.pdf": b"abc"}), "9901")
    assert_same_rows(bundle_sizes(spark, str(tmp_path / "bundles")), [("9901", 1, 3)])


@pytest.mark.parametrize("all_months", [False, True])
def test_malformed_ledger_fails_before_any_write(spark, tmp_path, all_months):
    ledger = b.create_df(
        spark,
        "chunk_ledger",
        [(1, b.chunk_url("9901")), (2, b.chunk_url("9902")), (3, "s3://x/odd.tar")],
    )
    with pytest.raises(PySparkException, match="line 3 names no chunk"):
        bundle_months(
            spark,
            ledger,
            b.write_files(tmp_path / "working", {"9901/a.pdf": b""}),
            str(tmp_path / "bundles"),
            all_months,
        )
    assert not (tmp_path / "bundles").exists()


def test_pdf_catalog_writes_three_lists(spark, tmp_path):
    lines = ["1 2 3 s3://own/pdfs/hep-th1.pdf", "1 2 3 s3://own/in/a.pdf"]
    (tmp_path / "own.txt").write_text("\n".join([*lines, "DIR s3://own/pdfs/"]))
    write_pdf_catalog(
        spark,
        str(tmp_path / "own.txt"),
        str(tmp_path / "lists"),
        "https://files.example/",
    )
    written = {
        name: sorted(
            row.value
            for row in spark.read.text(str(tmp_path / "lists" / name)).collect()
        )
        for name in ("lines", "urls", "ids")
    }
    assert written == {
        "lines": sorted(lines),
        "urls": [
            "https://files.example/own/in/a.pdf",
            "https://files.example/own/pdfs/hep-th1.pdf",
        ],
        "ids": ["hep-th1"],
    }


def test_storage_usage_is_computed_from_written_listing(spark, tmp_path):
    store = b.write_files(
        tmp_path / "store",
        {"pdfs/a.pdf": b"12", "pdfs/old one/.b.pdf": b"345", "top.txt": b""},
    )
    write_listing(spark, store, str(tmp_path / "listing"), "s3://own/")
    usage = storage_usage(read_listing(spark, str(tmp_path / "listing"), ordered=True))
    assert_same_rows(usage, [("pdfs/", 2, 5), ("top.txt", 1, 0), (None, 3, 5)])
