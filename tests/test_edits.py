"""Tests for replicating corpus changes and merging duplicate papers. All papers are synthetic."""

import json

import pytest

from citeloom.operators.differences import diff_rows, replicate_rows
from citeloom.plans import shipping
from citeloom.plans.duplicates import merge_duplicates
from citeloom.sources import versioned
from citeloom.sources.corpus import Corpus
from citeloom.sources.tables import CORPUS_COLUMNS, get_table_path
from citeloom.sources.versioned import Change
from tests.support import builders as b
from tests.support.sessions import (
    assert_same_rows,
    to_multiset,
    create_no_broadcast_session,
)
from tests.support.stops import stopped_at

OLD_TABLES = {
    "arxiv_papers": [{"id": "a", "title": None}, {"id": "b", "title": "same"}],
    "arxiv_authors": [
        ("Bo", None, None, "a"),
        ("Bo", "Orm", "", "b"),
        ("Bo", "Orm", "", "b"),
    ],
    "inspire_papers": [{"id": "1", "title": "\u00e9"}, {"id": "2"}],
    "inspire_references": [
        ("1", "2"),
        ("1", "2"),
        ("1", None),
        ("2", "1"),
        ("unstored", "1"),
    ],
}
NEW_TABLES = {
    "arxiv_papers": [{"id": "a", "title": ""}, {"id": "b", "title": "same"}],
    "arxiv_authors": [(None, "Bo", None, "a"), ("Bo", "Orm", "", "b")],
    "inspire_papers": [{"id": "1", "title": "e\u0301"}, {"id": "2"}, {"id": "3"}],
    "inspire_references": [*[("1", "2")] * 5, ("1", None), ("2", "1")],
}


def write_corpus(spark, folder, tables) -> str:
    folder.mkdir()
    b.write_tables(folder, tables)
    Corpus(spark, str(folder / "corpus")).adopt(
        {table: get_table_path(str(folder), table) for table in CORPUS_COLUMNS}
    )
    return str(folder / "corpus")


def contents(spark, folder) -> dict:
    return {
        table: to_multiset(Corpus(spark, folder).table(table))
        for table in CORPUS_COLUMNS
    }


@pytest.fixture(scope="module")
def change_set(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shipping")
    corpus_dirs = write_corpus(spark, folder / "old", OLD_TABLES), write_corpus(
        spark, folder / "new", NEW_TABLES
    )
    files_before = b.read_folder_files(folder)
    row_counts = shipping.compare_corpora(spark, *corpus_dirs, str(folder / "changes"))
    assert (
        list(row_counts.values()) == [2, 3, 3, 0, 2]
        and files_before.items() <= b.read_folder_files(folder).items()
    )
    return folder / "changes"


def test_apply_changes_is_atomic_and_idempotent(spark, tmp_path, change_set):
    replica_dir = write_corpus(spark, tmp_path / "copy", OLD_TABLES)
    expected_dir = write_corpus(spark, tmp_path / "new", NEW_TABLES)
    with stopped_at(Change, "commit", tmp_path):
        shipping.apply_changes(spark, str(change_set), replica_dir)
    assert Corpus(spark, replica_dir).version == 1
    assert shipping.apply_changes(
        create_no_broadcast_session(spark, adaptive=True), str(change_set), replica_dir
    )
    assert not shipping.apply_changes(spark, str(change_set), replica_dir)
    assert Corpus(spark, replica_dir).version == 2 and contents(
        spark, replica_dir
    ) == contents(spark, expected_dir)


def test_rejects_diverged_replica_and_corrupt_change_set(spark, tmp_path, change_set):
    replica_dir = write_corpus(
        spark,
        tmp_path / "copy",
        OLD_TABLES | {"arxiv_papers": [{"id": "a", "title": "changed elsewhere"}]},
    )
    with pytest.raises(shipping.DivergedReplicaError, match="arxiv_papers"):
        shipping.apply_changes(spark, str(change_set), replica_dir)
    files = {
        path: content
        for path, content in b.read_folder_files(change_set).items()
        if not path.endswith(".crc")
    }
    files["changes.json"] = json.dumps(
        dict.fromkeys(CORPUS_COLUMNS, 0) | {"inspire_papers": 4}
    ).encode()
    with pytest.raises(ValueError, match="Expected 4"):
        shipping.apply_changes(
            spark, b.write_files(tmp_path / "damaged", files), replica_dir
        )
    assert Corpus(spark, replica_dir).version == 1


def test_diff_of_versions_sharing_files_is_exact_across_deletes_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "WRITES_BEFORE_FOLDING", 2)
    session = create_no_broadcast_session(spark, adaptive=True)
    folder = write_corpus(
        session,
        tmp_path / "old",
        OLD_TABLES | {"arxiv_authors": [("Same id", "other feed", None, "1")]},
    )
    for rows_by_table in (
        {"inspire_references": [("2", "7")]},
        {
            "inspire_references": [("1", "2"), ("1", None), (None, "1")],
            "inspire_removed": [("1",)],
        },
    ):
        corpus = Corpus(session, folder)
        change = corpus.begin()
        change.append_all(
            {
                table: b.create_df(session, corpus.schemas[table], rows)
                for table, rows in rows_by_table.items()
            }
        )
        change.commit()
    old_corpus = Corpus(session, folder, version=2)
    new_corpus = Corpus(session, folder)
    written_ids_df = old_corpus.ids_written_beyond(new_corpus).union(
        new_corpus.ids_written_beyond(old_corpus)
    )
    assert_same_rows(written_ids_df.distinct(), [("1",), ("2",), (None,)])
    expected = [
        ("inspire_papers", ["1", None, None, "\u00e9", None, None, None, None], 1, 0),
        ("inspire_references", ["1", "2"], 2, 1),
        ("inspire_references", [None, "1"], 0, 1),
    ]
    for candidate_ids_df in (written_ids_df, None):
        assert_same_rows(
            diff_rows(
                old_corpus.all_rows(), new_corpus.all_rows(), "id", candidate_ids_df
            ).drop("feed", "id"),
            expected,
        )

    shipping.compare_corpora(
        spark, folder, folder, str(tmp_path / "changes"), old_version=2
    )
    with pytest.raises(ValueError, match="without a paper id"):
        shipping.apply_changes(spark, str(tmp_path / "changes"), folder)


def test_replicates_rows_in_batches(spark):
    replicated_df = replicate_rows(
        spark.range(9).selectExpr("id", "id AS times"), "times", at_once=3
    )
    assert_same_rows(replicated_df.groupBy("id").count(), [(n, n) for n in range(1, 9)])


def test_merge_duplicates_remaps_references_to_canonical_id_across_successive_merges(
    spark, tmp_path
):
    tables = {
        "arxiv_papers": [{"id": "0704.0001", "doi": "10.1/A"}],
        "inspire_papers": [
            {"id": "5", "arxiv_id": "arXiv:0704.0001"},
            {"id": "6", "doi": "10.1/a"},
            {"id": "9"},
        ],
        "inspire_authors": [("Bo", "Orm", "5"), ("B.", "Orm", "6")],
        "inspire_references": [
            *[
                ("6", "5"),
                ("6", "9"),
                ("6", "9"),
                ("6", None),
                ("9", "6"),
                ("unstored", "6"),
            ],
            *[("5", "5"), ("5", None), ("9", "5"), ("9", "5")],
        ],
    }
    folder = write_corpus(spark, tmp_path / "tables", tables)
    assert_same_rows(merge_duplicates(spark, folder), [("6", "5")])
    after_first_merge = contents(spark, folder)
    assert after_first_merge["inspire_references"] == to_multiset(
        [("5", "9"), ("unstored", "5"), *tables["inspire_references"][6:]]
    )
    assert after_first_merge["inspire_authors"] == to_multiset([("Bo", "Orm", "5")])
    merge_duplicates(spark, folder)
    assert Corpus(spark, folder).version == 2

    change = Corpus(spark, folder).begin()
    change.append(
        "inspire_papers",
        b.create_df(spark, "inspire_papers", [{"id": "10", "arxiv_id": "0704.0001"}]),
    )
    change.commit()
    assert_same_rows(merge_duplicates(spark, folder), [("5", "10"), ("6", "10")])
