"""Tests that incremental updates scale with the size of the change, not of the corpus. All papers are synthetic."""

from contextlib import contextmanager
from uuid import uuid4

import pytest

from citeloom.feeds import INSPIRE
from citeloom.plans import shipping
from citeloom.plans.load import load_pages
from citeloom.plans.records import crawl_missing_citations, delete_papers
from citeloom.runtime import narrowing
from citeloom.runtime.scratch import materialize
from citeloom.sources.corpus import Corpus
from citeloom.sources.servers import ReplayRecordSource
from citeloom.sources.tables import CORPUS_COLUMNS
from tests.support import builders as b
from tests.support.sessions import assert_same_rows, create_no_broadcast_session

N_STORED, N_FILES = 80_000, 8


@contextmanager
def counting_work(session):
    """Yield a dict that is filled on exit with the `scanned` and `shuffled` row counts of the jobs run in the block."""
    sc = session.sparkContext
    job_group = uuid4().hex
    metrics = {}
    sc.setJobGroup(job_group, "")
    yield metrics
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    stages = [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}
    ]
    metrics["scanned"] = sum(stage.inputRecords() for stage in stages)
    metrics["shuffled"] = sum(stage.shuffleWriteRecords() for stage in stages)


@pytest.fixture
def corpus(spark, tmp_path) -> Corpus:
    """Create a corpus in which every file spans the full id range, so that only a Bloom filter can skip files."""
    session = create_no_broadcast_session(spark, adaptive=True)
    ids_df = session.range(N_STORED).repartition(N_FILES, "id")
    filler_exprs = (
        f"'stored' AS {name}" for name in CORPUS_COLUMNS["inspire_papers"][1:]
    )
    corpus = Corpus(session, str(tmp_path))
    corpus.create(
        {"inspire_papers": ids_df.selectExpr("string(2 * id) AS id", *filler_exprs)}
    )
    return corpus


def load(corpus: Corpus, ids: list[int]) -> dict:
    page = b.build_oai_page(
        *(b.record(b.build_theory_paper(str(paper_id), "new")) for paper_id in ids)
    )
    with counting_work(corpus.spark) as metrics:
        load_pages(
            corpus,
            INSPIRE,
            b.create_df(corpus.spark, "page_id bigint, body string", [(1, page)]),
        )
    added_df = corpus.table("inspire_papers").filter("title = 'new'").select("id")
    assert_same_rows(added_df, [(str(paper_id),) for paper_id in ids if paper_id % 2])
    return metrics


def test_small_batch_scans_only_files_containing_its_ids(corpus):
    metrics = load(corpus, [4242, *range(1, 2 * N_STORED, 3210)])
    assert (
        0 < metrics["shuffled"] < 1_000
        and metrics["scanned"] < N_STORED / N_FILES + 1_000
    )


def test_large_batch_shuffles_only_matching_stored_ids(corpus, monkeypatch):
    monkeypatch.setattr(narrowing, "MAX_LISTED_KEYS", 10)
    assert 0 < load(corpus, list(range(0, 2 * N_STORED, 3211)))["shuffled"] < 1_000


@pytest.mark.parametrize("max_listed_keys", [2_000, 10])
def test_batch_shuffles_only_matching_tombstones(corpus, monkeypatch, max_listed_keys):
    monkeypatch.setattr(narrowing, "MAX_LISTED_KEYS", max_listed_keys)
    change = corpus.begin_feed("inspire")
    change.append("inspire_removed", corpus.spark.range(0, 2 * N_STORED, 4))
    change.commit()
    ids = range(0, 2 * N_STORED, 3211)
    page = b.build_oai_page(
        *(b.record(b.build_theory_paper(str(paper_id), "new")) for paper_id in ids)
    )
    with counting_work(corpus.spark) as metrics:
        load_pages(
            corpus,
            INSPIRE,
            b.create_df(corpus.spark, "page_id bigint, body string", [(1, page)]),
        )
    added_df = corpus.table("inspire_papers").filter("title = 'new'").select("id")
    assert_same_rows(
        added_df, [(str(paper_id),) for paper_id in ids if paper_id % 4 != 2]
    )
    assert 0 < metrics["shuffled"] < 1_000


def test_delete_and_diff_avoid_full_scan_and_shuffle(corpus, tmp_path_factory):
    session = corpus.spark
    changes_dir = str(tmp_path_factory.mktemp("changes"))
    with counting_work(session) as metrics:
        unknown_ids_df = delete_papers(
            session,
            corpus.folder,
            b.create_df(session, "id string", [("4242",), ("4243",)]),
        )
        assert_same_rows(unknown_ids_df, [("4243",)])
        shipping.compare_corpora(
            session, corpus.folder, corpus.folder, changes_dir, old_version=1
        )
    assert_same_rows(
        shipping.read_changes(session, changes_dir).select("id", "n_before", "n_after"),
        [("4242", 1, 0)],
    )
    assert metrics["shuffled"] < 1_000 and metrics["scanned"] < N_STORED


def test_large_batch_result_is_readable_after_job_cleanup(corpus, monkeypatch):
    monkeypatch.setattr(narrowing, "MAX_LISTED_KEYS", 1)
    unknown_ids_df = delete_papers(
        corpus.spark,
        corpus.folder,
        b.create_df(corpus.spark, "id string", [("4242",), ("4243",)]),
    )
    assert_same_rows(unknown_ids_df, [("4243",)])


def test_crawl_shuffles_stored_ids_only_in_first_round(corpus):
    change = corpus.begin_feed("inspire")
    edges = [("0", "1"), ("1", "3"), ("1", "2"), ("3", "5"), ("5", "4"), ("7", "9")]
    change.append(
        "inspire_references", b.create_df(corpus.spark, "inspire_references", edges)
    )
    change.commit()
    responses = [
        (n, str(n), 200, None, b.build_marc_collection(b.build_theory_paper(str(n))))
        for n in (1, 3, 5, 9)
    ]
    schema = "fetch_id bigint, record_id string, http_status int, retry_after int, body string"
    log_df = b.create_df(corpus.spark, schema, responses)
    with counting_work(corpus.spark) as metrics:
        added_df = crawl_missing_citations(
            corpus.spark, corpus.folder, ReplayRecordSource(log_df)
        )
    assert_same_rows(added_df.select("id", "round_no"), [("1", 1), ("3", 2), ("5", 3)])
    assert metrics["shuffled"] < 2 * N_STORED + 1_000


@pytest.mark.parametrize(
    "limits",
    [{}, {"MAX_LISTED_BYTES": 3}, {"MAX_LISTED_KEYS": 1, "MAX_HASHED_KEYS": 1}],
)
def test_every_prefilter_strategy_preserves_all_matches(
    spread_spark, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(narrowing, name, limit)
    keys = ["", "07", "7", "it's \\ ${env:HOME}", "a\nb", "\uff5e", "\U0001d4a9", None]
    source_df = materialize(
        b.create_df(spread_spark, "key string", zip([*keys, *keys, "other"]))
    )
    keys_df = b.create_df(spread_spark, "key string", zip([*keys, "absent"]))
    assert_same_rows(
        narrowing.prefilter_by_keys(source_df, "key", keys_df).join(keys_df, "key"),
        source_df.join(keys_df, "key"),
    )
    assert narrowing.prefilter_by_keys(
        source_df, "key", keys_df.filter("key IS NULL")
    ).isEmpty()
