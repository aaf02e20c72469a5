"""Tests for corpus storage and the jobs that modify it. All papers are synthetic."""

import bz2

import pytest

from citeloom.feeds import INSPIRE, build_inspire_feed
from citeloom.plans import records, snapshots
from citeloom.plans.load import load_files, merge_revisions
from citeloom.plans.reports import write_dateless_list, write_stale_lists
from citeloom.sources import versioned
from citeloom.sources.corpus import (
    PAPER_ID_COLUMNS_BY_FEED,
    Corpus,
    DuplicatePaperError,
)
from citeloom.sources.servers import HttpClient, RecordServer, Response
from citeloom.sources.tables import CORPUS_COLUMNS, get_table_path
from citeloom.sources.versioned import Change, ConcurrentModificationError
from tests.support import builders as b
from tests.support.sessions import assert_same_rows, to_multiset
from tests.support.stops import stopped_at

STORED_TABLES = {
    "inspire_papers": [
        {"id": "1", "title": "old"},
        {"id": "2", "title": "old"},
        {"id": "3", "publication_date": ""},
    ],
    "inspire_authors": [("Bo", "Orm", "1"), ("Bo", "Orm", "2"), ("Bo", "Orm", "9")],
    "inspire_references": [("1", "2"), ("2", "3"), ("2", None)],
}


@pytest.fixture
def folder(spark, tmp_path) -> str:
    corpus = Corpus(spark, str(tmp_path / "corpus"))
    b.write_tables(tmp_path, STORED_TABLES)
    corpus.adopt(
        {table: get_table_path(str(tmp_path), table) for table in CORPUS_COLUMNS}
    )
    return corpus.folder


@pytest.fixture
def pages(tmp_path) -> str:
    other_subject_paper = b.marc(
        "5", ("100", []), ("650", [("2", "arXiv"), ("a", "gr-qc")])
    )
    page_files = {
        "page-9.xml": b.build_oai_page(
            b.record(b.build_theory_paper("4", "earlier", cites=["1"])), b.record(None)
        ),
        "page-10.xml": b.build_oai_page(
            b.record(b.build_theory_paper("4", "later")), b.record(other_subject_paper)
        ),
        "page-11.xml": "<cut",
    }
    (tmp_path / "pages").mkdir()
    for name, body in page_files.items():
        (tmp_path / "pages" / name).write_text(body)
    return str(tmp_path / "pages")


def contents(spark, folder, version=None) -> list:
    return [
        to_multiset(Corpus(spark, folder, version).table(table))
        for table in PAPER_ID_COLUMNS_BY_FEED["inspire"]
    ]


def create_record_server(**documents) -> RecordServer:
    def fake_get(url):
        return Response(200, documents[url]) if url in documents else Response(404)

    return RecordServer("record_{id}", HttpClient(max_parallel=2, get=fake_get))


def test_rejects_duplicate_paper_id(spark, tmp_path):
    with pytest.raises(DuplicatePaperError, match="'07'"):
        snapshots.create_corpus(
            spark,
            str(tmp_path),
            {
                "arxiv_papers": b.create_df(
                    spark, "arxiv_papers", [("07",), ("7",), ("07",)]
                )
            },
        )
    assert not Corpus(spark, str(tmp_path)).exists


def test_load_creates_corpus_quarantines_bad_records_and_is_idempotent(
    spark, tmp_path, pages
):
    folder = str(tmp_path / "new")
    load_files(spark, pages, folder, INSPIRE)
    corpus = Corpus(spark, folder)
    after_first_load = contents(spark, folder)
    assert_same_rows(
        corpus.table("inspire_papers").select("id", "title"), [("4", "earlier")]
    )
    assert_same_rows(
        corpus.table("inspire_set_aside").select("page_id", "pos", "reason", "body"),
        [(9, 1, "no_payload_or_id", None), (11, None, "ill_formed_page", "<cut")],
    )
    assert (
        load_files(spark, pages, folder, INSPIRE).filter("outcome = 'added'").isEmpty()
    )
    assert contents(spark, folder) == after_first_load
    assert_same_rows(
        Corpus(spark, folder).table("inspire_set_aside"),
        corpus.table("inspire_set_aside"),
    )


def test_load_processes_every_file_using_its_declared_encoding(spark, tmp_path):
    def build_page_with_encoding(encoding: str, record_id: str) -> str:
        return b.build_oai_page(
            b.record(b.build_theory_paper(record_id, "Gödel"))
        ).replace("UTF-8", encoding)

    page_files = {
        "1.xml": build_page_with_encoding("ISO-8859-1", "1").encode("latin-1"),
        "2.xml": build_page_with_encoding("UTF-16", "2").encode("utf-16"),
        "3.xml": b"",
        "_4.xml": build_page_with_encoding("UTF-8", "4").encode(),
        "5.xml": build_page_with_encoding("UTF-8", "5").encode("latin-1"),
    }
    (tmp_path / "pages").mkdir()
    for name, content in page_files.items():
        (tmp_path / "pages" / name).write_bytes(content)
    load_files(spark, str(tmp_path / "pages"), str(tmp_path / "corpus"), INSPIRE)
    corpus = Corpus(spark, str(tmp_path / "corpus"))
    assert_same_rows(
        corpus.table("inspire_papers").select("id", "title"),
        [(paper_id, "Gödel") for paper_id in "124"],
    )
    assert_same_rows(corpus.table("inspire_set_aside").select("page_id"), [(3,), (5,)])


def test_small_writes_are_compacted_and_preserve_row_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "WRITES_BEFORE_FOLDING", 2)
    tables = versioned.VersionedTables(spark, str(tmp_path), {"numbers": "id bigint"})
    for version in range(1, 12):
        change = tables.begin()
        change.append("numbers", spark.range(version, version + 1))
        change.commit()
    assert tables.n_writes("numbers") == 3
    assert_same_rows(
        tables.rows("numbers"), [(version, version) for version in range(1, 12)]
    )


def test_compaction_sorts_by_paper_id(spark, tmp_path):
    corpus = Corpus(spark, str(tmp_path))
    ids = [f"{number * 7 % 20:02}" for number in range(20)]
    corpus.create(
        {
            "arxiv_papers": b.create_df(
                spark, "arxiv_papers", [(paper_id,) for paper_id in ids]
            )
        }
    )
    corpus.compact()
    files = sorted(corpus.table("arxiv_papers").inputFiles())
    assert [
        row.id for file in files for row in spark.read.parquet(file).collect()
    ] == sorted(ids)


def test_dry_run_filters_by_subject_requires_files_and_writes_nothing(
    spark, tmp_path, folder, pages
):
    files_before = b.read_folder_files(tmp_path / "corpus")
    report_df = load_files(
        spark, pages, folder, build_inspire_feed([("arXiv", "gr-qc")]), dry_run=True
    )
    assert_same_rows(report_df.filter("outcome = 'added'").select("id"), [("5",)])
    assert b.read_folder_files(tmp_path / "corpus") == files_before
    with pytest.raises(ValueError, match="saved pages"):
        load_files(spark, None, folder, INSPIRE, dry_run=True)


def test_delete_keeps_incoming_references_and_reports_unknown_ids(
    spark, tmp_path, folder
):
    (tmp_path / "ids.txt").write_text("2\r\n9\n2\n")
    assert_same_rows(
        records.delete_papers(spark, folder, id_file=str(tmp_path / "ids.txt")),
        [("9",)],
    )
    after_delete = contents(spark, folder)
    assert after_delete[1:] == [
        to_multiset([("Bo", "Orm", "1"), ("Bo", "Orm", "9")]),
        to_multiset([("1", "2")]),
    ]
    assert contents(spark, folder, version=1)[2] == to_multiset(
        STORED_TABLES["inspire_references"]
    )
    Corpus(spark, folder).compact()
    assert contents(spark, folder) == after_delete
    unused_folders = {
        row.folder.rpartition("/")[0]
        for row in Corpus(spark, folder).unused_folders().collect()
    }
    empty_folders = {"arxiv_papers/version=3", "arxiv_authors/version=3"}
    assert unused_folders == {"inspire_removed/version=2"} | empty_folders


def test_refresh_reads_dateless_list_and_keeps_papers_on_fetch_failure(
    spark, tmp_path, folder
):
    write_dateless_list(spark, folder, str(tmp_path / "dateless"))
    source = create_record_server(
        record_1=b.build_marc_collection(b.build_theory_paper("1", "new", cites=["3"]))
    )
    failures_df = records.refresh_papers(
        spark, folder, source, id_file=str(tmp_path / "dateless")
    )
    corpus = Corpus(spark, folder)
    assert (
        to_multiset(failures_df)
        == to_multiset(corpus.table("inspire_failed_fetches"))
        == to_multiset([("2", 404, "http_error")])
    )
    assert_same_rows(
        corpus.table("inspire_papers").select("id", "title"),
        [("1", "new"), ("2", "old"), ("3", None)],
    )
    assert_same_rows(
        corpus.table("inspire_references"), [("1", "3"), ("2", "3"), ("2", None)]
    )


def test_interruption_before_commit_leaves_corpus_unchanged(spark, tmp_path, folder):
    before = contents(spark, folder)
    source = create_record_server(
        record_1=b.build_marc_collection(b.build_theory_paper("1", "new"))
    )
    with stopped_at(Change, "commit", tmp_path):
        records.refresh_papers(spark, folder, source, "1")
    records.delete_papers(spark, folder, "unknown")
    assert contents(spark, folder) == before


def test_concurrent_changes_conflict_only_within_same_feed(spark, folder):
    arxiv_change = Corpus(spark, folder).begin_feed("arxiv")
    inspire_change = Corpus(spark, folder).begin_feed("inspire")
    records.delete_papers(spark, folder, "1")
    arxiv_change.append(
        "arxiv_papers", b.create_df(spark, "arxiv_papers", [("0704.0001",)])
    )
    arxiv_change.commit()
    with pytest.raises(ConcurrentModificationError):
        inspire_change.commit()
    assert [
        Corpus(spark, folder).table(table).count()
        for table in ("arxiv_papers", "inspire_papers")
    ] == [1, 2]


def test_stale_papers_are_listed_and_merging_revisions_is_idempotent(
    spark, tmp_path, folder
):
    revision = b.record(b.build_theory_paper("1", "new"), "oai:x:1")
    tombstone = b.record(None, "oai:x:2", status="deleted")
    pages_df = b.create_df(
        spark,
        "feed string, page_id bigint, body string",
        [("inspire", 1, b.build_oai_page(revision, tombstone))],
    )
    write_stale_lists(spark, pages_df, folder, str(tmp_path / "stale"))
    for action, paper_id in (("refresh", "1"), ("delete", "2")):
        assert_same_rows(
            spark.read.text(str(tmp_path / "stale" / "inspire" / action)), [(paper_id,)]
        )

    assert_same_rows(
        merge_revisions(spark, pages_df, folder, INSPIRE).select("id", "outcome"),
        [("1", "updated"), ("3", "kept")],
    )
    after_first_merge = contents(spark, folder)
    merge_revisions(spark, pages_df, folder, INSPIRE)
    assert contents(spark, folder) == after_first_merge


def test_restore_rejects_snapshot_with_missing_rows(spark, tmp_path, folder):
    files_before = b.read_folder_files(tmp_path / "corpus")
    assert (
        snapshots.export_snapshot(spark, folder, str(tmp_path / "snapshot"))[
            "inspire_authors"
        ]
        == 3
    )
    assert b.read_folder_files(tmp_path / "corpus") == files_before
    with pytest.raises(FileExistsError):
        snapshots.restore_snapshot(spark, str(tmp_path / "snapshot"), folder)

    corrupt_dir = tmp_path / "damaged"
    for name, content in b.read_folder_files(tmp_path / "snapshot").items():
        if not name.endswith(".crc"):
            (corrupt_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (corrupt_dir / name).write_bytes(
                bz2.compress(b"")
                if name.startswith("inspire_authors/part")
                else content
            )
    with pytest.raises(ValueError, match="Expected"):
        snapshots.restore_snapshot(spark, str(corrupt_dir), str(tmp_path / "restored"))
    assert not Corpus(spark, str(tmp_path / "restored")).exists
