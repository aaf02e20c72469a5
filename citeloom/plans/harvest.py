"""Incrementally update each feed's tables from its server.

A run proceeds in batches. Each batch fetches some pages, parses them once, and commits their new papers
together with the resumption tokens. Papers are therefore readable during a long run, and a token is
never saved before its page. Within a batch, a source that makes requests saves each response to the
run's journal, so a run interrupted at any point resumes to the same result as an uninterrupted one.

When a paper has several versions, the one with the smallest `page_id` is kept, regardless of batch
boundaries. All token chains in a replayed batch share one `horizon` (an exclusive upper bound on page
ids), and a page is deferred as long as any chain could still reach an earlier page.
"""

import logging
from collections.abc import Mapping
from functools import partial, reduce
from itertools import count
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.feeds import ARXIV, FEEDS, FeedConfig, build_inspire_feed
from citeloom.operators import harvests
from citeloom.operators.chains import follow_chains, walked_steps
from citeloom.operators.inspire import THEORY_SUBJECTS, Subjects
from citeloom.operators.oai import (
    SUCCESS_BODY_EXPR,
    RESPONSE_STATE_EXPR,
    with_page_status,
)
from citeloom.operators.versions import new_entries, materialize_entries
from citeloom.plans.load import rows_to_append
from citeloom.runtime.paths import SharedPath
from citeloom.runtime.scratch import (
    materialize,
    materialize_counting,
    tidy,
    write_and_read_parquet,
)
from citeloom.runtime.session import run_concurrently
from citeloom.sources.corpus import Corpus
from citeloom.sources.servers import FetchBatch, PageSource

log = logging.getLogger(__name__)

_ATTEMPT_COLUMNS = ("page_id", "harvest_id", "sent_token", "http_status", "retry_after")


class _RunState(NamedTuple):
    """Checkpoint of an in-progress run: the corpus version it `began` at, and two page id watermarks.

    All pages below `horizon` have been parsed. Those from `waiting_from` onward are deferred in the `waiting` table.
    """

    began: int
    horizon: int | None = None
    waiting_from: int | None = None


def update_corpus(
    spark: SparkSession,
    corpus_folder: str,
    arxiv_source: PageSource,
    inspire_source: PageSource,
    arxiv_set: str | None = None,
    inspire_set: str | None = None,
    subjects: Subjects = THEORY_SUBJECTS,
    notes: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Harvest both feeds concurrently into a corpus, creating it if absent. Returns the failed harvests by `feed`.

    A restart skips any feed that already finished. `notes` are saved in the update's final commit.
    """

    def update_feed(feed: FeedConfig, source: PageSource, set_spec: str | None) -> None:
        if not Corpus(spark, corpus_folder).notes.get(feed.table("updated")):
            harvest(
                spark,
                corpus_folder,
                feed,
                source,
                set_spec,
                notes={feed.table("updated"): True},
            )

    Corpus(spark, corpus_folder).create({})
    feed_args = (ARXIV, arxiv_source, arxiv_set), (
        build_inspire_feed(subjects),
        inspire_source,
        inspire_set,
    )
    run_concurrently(spark, [partial(update_feed, *args) for args in feed_args])
    corpus = Corpus(spark, corpus_folder)
    corpus.begin(tables=()).commit(
        {feed.table("updated"): False for feed in FEEDS} | dict(notes or {})
    )
    failed = (
        corpus.table(feed.table("cursors")).selectExpr(f"'{feed.name}' AS feed", "*")
        for feed in FEEDS
    )
    return reduce(DataFrame.union, failed)


@tidy
def harvest(
    spark: SparkSession,
    corpus_folder: str,
    feed: FeedConfig,
    source: PageSource,
    set_spec: str | None = None,
    retry_only: bool = False,
    notes: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Fetch the feed's records since the latest stored paper, and append the new papers.

    Returns the failed harvests with their `failure`. A failed harvest keeps the pages it fetched, does
    not block other harvests, and is resumed from its cursor by the next run. With `retry_only`, the run
    only resumes failed harvests. After an interruption, the next run continues with the interrupted
    run's windows. `notes` are committed with the last batch.
    """
    corpus = Corpus(spark, corpus_folder)
    if not corpus.notes.get(feed.table("run")):
        _begin_run(corpus, feed, source, set_spec, retry_only)
    while run := corpus.notes[feed.table("run")]:
        _run_batch(corpus, feed, source, _RunState(*run), notes or {})
    if corpus.n_writes(feed.table("cursors")):
        log.warning(
            "Some %s harvests failed; the table %s lists them.",
            feed.name,
            feed.table("cursors"),
        )
    return corpus.table(feed.table("cursors"))


def harvest_report(corpus: Corpus, feed: FeedConfig, since: int = 0) -> DataFrame:
    """Return the latest `state`, `complete` flag and `n_added` for each harvest that ran after version `since`."""
    history = corpus.current_rows(feed.table("walks")).filter(f"version > {since}")
    return history.groupBy("harvest_id").agg(
        F.expr("max_by(state, version) FILTER (WHERE state IS NOT NULL) AS state"),
        F.expr(
            f"max_by({harvests.IS_FINISHED_EXPR}, version) FILTER (WHERE state IS NOT NULL) AS complete"
        ),
        F.expr("sum(n_added) AS n_added"),
    )


def journal_folder(corpus: Corpus, feed: FeedConfig | None = None) -> str:
    """Return the folder of per-run journals for one feed or both. Journals of finished runs are safe to delete."""
    return (
        f"{corpus.folder}/journals/{feed.name}" if feed else f"{corpus.folder}/journals"
    )


def _begin_run(
    corpus: Corpus,
    feed: FeedConfig,
    source: PageSource,
    set_spec: str | None,
    retry_only: bool,
) -> None:
    """Commit the run's windows before any request is made."""
    cursors = corpus.table(feed.table("cursors")).withColumn(
        "failure", F.expr("string(NULL)")
    )
    if not retry_only:
        start_day = harvests.get_next_start_day(
            corpus.table(feed.table("papers")), feed.earliest_day
        ).first()[0]
        windows = source.windows(corpus.spark, feed, set_spec, start_day).join(
            cursors, "harvest_id", "left_anti"
        )
        cursors = harvests.initial_cursors(windows).unionByName(cursors)
    txn = corpus.begin_feed(feed.name)
    txn.clear(feed.table("cursors"))
    txn.append(feed.table("cursors"), cursors)
    txn.commit({feed.table("run"): _RunState(corpus.version)})


@tidy
def _run_batch(
    corpus: Corpus,
    feed: FeedConfig,
    source: PageSource,
    run: _RunState,
    last_notes: Mapping[str, Any],
) -> None:
    cursors = corpus.table(feed.table("cursors"))
    previous_steps = (
        corpus.table(feed.table("steps"))
        if corpus.n_writes(feed.table("steps"))
        else None
    )
    active_cursors = _with_metadata_prefix(
        cursors.filter("failure IS NULL").withColumn("feed", F.lit(feed.name)), feed
    )
    batch = source.fetch(
        active_cursors, f"{journal_folder(corpus, feed)}/{run.began:010d}", run.horizon
    )
    entries = _collect_pending_entries(corpus, feed, batch, run)
    page_columns = (
        *_ATTEMPT_COLUMNS,
        *batch.walk_columns,
        RESPONSE_STATE_EXPR,
        "token",
        "error_code",
    )
    statuses = entries.filter("coalesce(pos, 0) = 0").selectExpr(*page_columns)
    steps = materialize(_compute_batch_steps(batch, statuses, previous_steps))
    all_steps = steps if previous_steps is None else steps.union(previous_steps)
    cursors = harvests.advance_cursors(cursors, steps)

    waiting_from = (
        None
        if batch.horizon is None
        else harvests.find_first_unreached_page(statuses, all_steps, cursors).first()[0]
    )
    is_ready = (
        "true" if waiting_from is None or batch.stalled else f"page_id < {waiting_from}"
    )
    ready_entries = entries.filter(f"http_status = 200 AND {is_ready}").join(
        all_steps.select("page_id"), "page_id", "left_semi"
    )
    (entries_to_add, _), (cursors, n_active) = run_concurrently(
        corpus.spark,
        [
            partial(new_entries, ready_entries, corpus.table(feed.table("papers"))),
            partial(materialize_counting, cursors, "failure IS NULL"),
        ],
    )
    added_counts = entries_to_add.groupBy("harvest_id").agg(
        F.expr("count(*) AS n_added")
    )
    history = (
        harvests.get_latest_steps(steps)
        .unionByName(added_counts, allowMissingColumns=True)
        .fillna({"n_added": 0})
    )
    progress = {feed.table("cursors"): cursors, feed.table("walks"): history}

    txn = corpus.begin_feed(feed.name)
    txn.clear(feed.table("cursors"))
    if n_active:
        # Steps are kept only until the run ends, to detect cycles in a token chain.
        progress[feed.table("steps")] = steps
        if waiting_from is not None:
            first_unsaved_page = (
                waiting_from if run.horizon is None else max(waiting_from, run.horizon)
            )
            progress[feed.table("waiting")] = _serialize_entries(
                entries.filter(f"page_id >= {first_unsaved_page}")
            )
        notes = {feed.table("run"): _RunState(run.began, batch.horizon, waiting_from)}
    else:
        txn.clear(feed.table("steps"), feed.table("waiting"))
        notes = {feed.table("run"): None, **last_notes}
    txn.append_all(
        rows_to_append(corpus, feed, entries_to_add, ready_entries) | progress
    )
    txn.commit(notes)


def _collect_pending_entries(
    corpus: Corpus, feed: FeedConfig, batch: FetchBatch, run: _RunState
) -> DataFrame:
    """Return the entries parsed from a batch's responses, plus those deferred by earlier batches."""
    entries = feed.entries(
        batch.attempts.selectExpr(
            *_ATTEMPT_COLUMNS, *batch.walk_columns, SUCCESS_BODY_EXPR
        ),
        keep_pages=True,
    )
    if run.waiting_from is not None:
        deferred = corpus.table(feed.table("waiting")).filter(
            f"page_id >= {run.waiting_from}"
        )
        entries = entries.union(
            deferred.select(F.inline(F.array(F.from_json("entry", entries.schema))))
        )
    return materialize_entries(entries)


def _serialize_entries(entries: DataFrame) -> DataFrame:
    return entries.selectExpr(
        "page_id", "to_json(struct(* EXCEPT (entry_no))) AS entry"
    )


def _compute_batch_steps(
    batch: FetchBatch, statuses: DataFrame, previous_steps: DataFrame | None
) -> DataFrame:
    """Return a batch's token chain steps. With a horizon, unanswered requests are omitted, as a response may follow."""
    steps = (walked_steps if batch.walk_columns else follow_chains)(
        statuses, batch.cursors, previous_steps, batch.max_steps
    )
    return steps if batch.horizon is None else steps.filter("state <> 'unanswered'")


def _with_metadata_prefix(cursors: DataFrame, *feeds: FeedConfig) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN '{feed.name}' THEN '{feed.metadata_prefix}'" for feed in feeds
    )
    return cursors.selectExpr("*", f"CASE feed {when_clauses} END AS metadata_prefix")


@tidy
def fetch_windows(
    windows: DataFrame, source: PageSource, page_folder: str
) -> DataFrame:
    """Fetch all pages of each window by following its resumption tokens, without accessing a corpus.

    `windows` has `harvest_id`, `feed`, `set_spec`, `from_day` and `until_day`. Each batch's responses
    are written to `<page_folder>/leg=<n>`, and the result has one row per request made.
    """
    cursors = materialize(harvests.initial_cursors(windows))
    steps = None
    statuses = None
    horizon = None
    feeds = cursors.select("harvest_id", "feed")
    journal = SharedPath(windows.sparkSession, f"{page_folder}/_journal")
    for batch_no in count(1):
        batch = source.fetch(
            _with_metadata_prefix(cursors, *FEEDS), journal.uri, horizon
        )
        responses = write_and_read_parquet(
            with_page_status(batch.attempts),
            f"{page_folder}/leg={batch_no}",
            large_values=True,
        )
        # Attempts for the same request may fall on both sides of a horizon.
        statuses = (
            responses.drop("body")
            if horizon is None
            else materialize(statuses.union(responses.drop("body")))
        )
        batch_steps = _compute_batch_steps(batch, statuses, steps)
        horizon = batch.horizon
        if steps is None and horizon is None and batch.max_steps is None:
            return batch_steps
        steps = materialize(batch_steps if steps is None else steps.union(batch_steps))
        active_cursors = harvests.advance_cursors(cursors, batch_steps).filter(
            "failure IS NULL"
        )
        cursors, n_active = materialize_counting(
            active_cursors.join(feeds, "harvest_id")
        )
        if not n_active:
            return steps
