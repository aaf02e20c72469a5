"""Tests for streaming jobs under mid-batch failures and late or duplicate input. All rows are synthetic."""

import os
import time
from itertools import count

import pyarrow.parquet as pq
import pytest

from citeloom.feeds import INSPIRE
from citeloom.sources.corpus import Corpus
from citeloom.sources.servers import ReplayRecordSource
from citeloom.sources.versioned import Change
from citeloom.streaming import figures, metadata
from citeloom.streaming.batches import StreamConfig
from tests.support import builders as b
from tests.support.sessions import assert_same_rows
from tests.support.stops import stopped_at


@pytest.fixture
def watch(tmp_path) -> StreamConfig:
    (tmp_path / "landing").mkdir()
    return StreamConfig(
        str(tmp_path / "landing"),
        str(tmp_path / "checkpoint"),
        once=True,
        files_per_batch=1,
    )


@pytest.fixture
def land(watch):
    file_numbers = count()
    return lambda table, rows: pq.write_table(
        b.create_arrow_table(table, rows),
        f"{watch.folder}/{next(file_numbers)}.parquet",
    )


@pytest.fixture
def run_twice(tmp_path):
    """Return a runner that interrupts a stream between a batch commit and its checkpoint, then restarts it."""

    def run_with_restart(start_stream):
        with stopped_at(Change, "commit", tmp_path, afterwards=True):
            start_stream().awaitTermination()
        start_stream().awaitTermination()

    return run_with_restart


def test_ingests_xml_files_in_arrival_order_including_late_data(
    spark, tmp_path, watch, run_twice
):
    corpus_dir = str(tmp_path / "corpus")
    landing_dir = tmp_path / "landing"
    (landing_dir / "1.xml").write_text(
        b.build_oai_page(
            b.record(b.marc("1")),
            b.record(b.build_theory_paper("2", "first")),
            b.record(None),
        )
    )
    late_records = [
        b.record(b.build_theory_paper(paper_id, "late"), datestamp="1990-01-01")
        for paper_id in "12"
    ]
    (landing_dir / "2.xml").write_text(b.build_oai_page(*late_records))
    os.utime(landing_dir / "1.xml", (time.time() - 60,) * 2)
    run_twice(
        lambda: metadata.stream_ingest(
            spark, watch, corpus_dir, INSPIRE, xml_files=True
        )
    )
    corpus = Corpus(spark, corpus_dir)
    assert_same_rows(
        corpus.table("inspire_papers").select("id", "title"),
        [("1", "late"), ("2", "first")],
    )
    assert_same_rows(
        corpus.table("inspire_set_aside").select("page_id", "pos"), [(1, 2)]
    )


def test_replayed_request_batch_is_not_reapplied(
    spark, tmp_path, watch, land, run_twice
):
    corpus_dir = str(tmp_path / "corpus")
    source = ReplayRecordSource(
        b.create_df(
            spark,
            "marc_docs",
            [
                (
                    1,
                    "5",
                    None,
                    200,
                    None,
                    b.build_marc_collection(b.build_theory_paper("5")),
                )
            ],
        )
    )
    land("paper_requests", [(1, "delete", "5"), (2, "add", "5"), (3, "add", "6")])
    run_twice(lambda: metadata.stream_paper_changes(spark, watch, corpus_dir, source))
    corpus = Corpus(spark, corpus_dir)
    assert corpus.version == 1
    assert_same_rows(corpus.table("inspire_authors"), [("Ida", "Vale", "5")])
    assert_same_rows(
        corpus.table("inspire_failed_fetches"), [("6", None, "unanswered")]
    )


def test_deduplicates_citation_pairs_across_batches_restarts_and_compaction(
    spark, tmp_path, watch, land, run_twice, monkeypatch
):
    monkeypatch.setattr(figures, "WRITES_BEFORE_FOLDING", 2)
    output_dir = str(tmp_path / "figures")
    papers_df = b.create_df(spark, "inspire_papers", [("1",), ("2",), ("3",)])
    for rows in (
        [("2", "1"), ("2", "1"), ("9", "1")],
        [("2", "1"), ("1", "1"), ("3", None)],
        [("3", "1"), ("3", "2"), ("3", "9")],
    ):
        land("inspire_references", rows)
    run_twice(
        lambda: figures.stream_citation_counts(spark, watch, papers_df, output_dir)
    )
    assert_same_rows(
        figures.read_citation_counts(spark, output_dir), [("1", 3), ("2", 1)]
    )
