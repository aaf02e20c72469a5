"""Tests for harvesting against a stubbed transport. No network requests are made, and all pages are synthetic."""

import io
import urllib.error
import urllib.request
from collections import Counter
from dataclasses import dataclass, replace
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from citeloom.feeds import INSPIRE
from citeloom.operators import chains, harvests
from citeloom.operators.oai import with_page_status
from citeloom.plans.harvest import (
    fetch_windows,
    harvest,
    harvest_report,
    journal_folder,
    update_corpus,
)
from citeloom.runtime.scratch import CHECKPOINT_DIR, materialize
from citeloom.sources.corpus import Corpus
from citeloom.sources.journal import (
    last_responses,
    summarize_journal_progress,
    read_journal_steps,
    paginate,
)
from citeloom.sources.servers import (
    NO_RESPONSE_STATUS,
    HttpClient,
    ReplayPageSource,
    SequentialReplaySource,
    OaiServer,
    Response,
    http_get,
)
from tests.support import builders as b
from tests.support.awkward import generate_edge_case_tables
from tests.support.by_hand import ReferenceResults
from tests.support.sessions import assert_same_rows


def build_paper_page(record_id, title="A title", token=None):
    return b.build_oai_page(
        b.record(
            b.build_theory_paper(record_id, title), datestamp="2020-01-05T10:00:00Z"
        ),
        token=token,
    )


def create_scripted_client(request_log, responses) -> HttpClient:
    """Create a client that returns responses in order, keyed by token or start day, and logs requests and sleeps to a file."""
    request_log.touch()

    def append_to_log(line):
        with request_log.open("a") as file:
            file.write(f"{line}\n")

    def fake_get(url):
        params = dict(parse_qsl(urlsplit(url).query))
        n_prior_requests = request_log.read_text().split().count(url)
        append_to_log(url)
        matching_responses = responses[params.get("resumptionToken") or params["from"]]
        return matching_responses[min(n_prior_requests, len(matching_responses) - 1)]

    return HttpClient(
        max_parallel=2,
        max_attempts=3,
        get=fake_get,
        sleep=lambda seconds: append_to_log(f"slept:{seconds}"),
    )


def read_titles(spark, folder) -> dict:
    return dict(
        Corpus(spark, folder).table("inspire_papers").select("id", "title").collect()
    )


def test_live_harvest_backs_off_reports_failures_and_retries_on_next_run(
    spark, tmp_path
):
    folder = str(tmp_path / "corpus")
    request_log = tmp_path / "journal"
    Corpus(spark, folder).create(
        {
            "inspire_papers": b.create_df(
                spark, "inspire_papers", [{"id": "1", "datestamp": "2020-01-01T09"}]
            )
        }
    )
    responses = {
        "2020-01-01": [
            Response(503, retry_after=7),
            Response(503),
            Response(200, build_paper_page("2", token="a&b")),
        ],
        "a&b": [Response(500), Response(200, build_paper_page("3"))],
        "2020-01-04": [Response(200, build_paper_page("4"))],
        "2020-01-05": [Response(200, b.build_error_page("noRecordsMatch"))],
    }
    server = OaiServer(
        "http://oai.example/",
        create_scripted_client(request_log, responses),
        window_days=3,
        until_day="2020-01-05",
    )
    build_initial_url = "http://oai.example/?verb=ListRecords&metadataPrefix=marcxml&set=INSPIRE%3AHEP&from={}&until={}".format
    resume_url = "http://oai.example/?verb=ListRecords&resumptionToken=a%26b"

    (failed_row,) = harvest(spark, folder, INSPIRE, server).collect()
    assert (failed_row.from_day, failed_row.sent_token, failed_row.failure) == (
        "2020-01-01",
        "a&b",
        "http_error",
    )
    assert set(read_titles(spark, folder)) == {"1", "2", "4"}
    first_run_counts = Counter(request_log.read_text().split())
    assert first_run_counts == {
        build_initial_url("2020-01-01", "2020-01-03"): 3,
        build_initial_url("2020-01-04", "2020-01-05"): 1,
        resume_url: 1,
        "slept:7": 1,
        "slept:30": 1,
    }

    assert harvest(spark, folder, INSPIRE, server).isEmpty()
    assert set(read_titles(spark, folder)) == {"1", "2", "3", "4"}
    assert Counter(request_log.read_text().split()) - first_run_counts == {
        resume_url: 1,
        build_initial_url("2020-01-05", "2020-01-05"): 1,
    }


@dataclass(frozen=True)
class FailingLog(ReplayPageSource):
    """Replay source that raises KeyboardInterrupt when harvest 1 requests `token` (None means its initial request)."""

    token: str | None = None

    def fetch(self, cursors, *progress):
        if (1, self.token) in cursors.select("harvest_id", "sent_token").collect():
            raise KeyboardInterrupt
        return super().fetch(cursors, *progress)


LOOPING_LOG = [
    b.logged(1, build_paper_page("1", token="a")),
    b.logged(2, build_paper_page("2", "logged first", token="b"), "a"),
    b.logged(
        3, build_paper_page("2", "logged later"), harvest_id=2, until_day="2020-01-02"
    ),
    b.logged(4, build_paper_page("3", token="a"), "b"),
    b.logged(5, build_paper_page("4"), harvest_id=3, from_day="2020-01-03"),
]


def test_interrupted_harvest_keeps_partial_results_and_resumes_from_saved_tokens(
    spark, tmp_path
):
    folder = str(tmp_path)
    log_df = b.create_df(spark, "oai_pages", LOOPING_LOG)
    with pytest.raises(KeyboardInterrupt):
        harvest(spark, folder, INSPIRE, FailingLog(log_df, pages_per_leg=1, token="a"))
    assert read_titles(spark, folder) == {"1": "A title"}

    (failed_row,) = harvest(
        spark, folder, INSPIRE, FailingLog(log_df, token=None)
    ).collect()
    assert read_titles(spark, folder) == {
        "1": "A title",
        "2": "logged first",
        "3": "A title",
        "4": "A title",
    }
    assert (failed_row.harvest_id, failed_row.failure, failed_row.sent_token) == (
        1,
        "loop",
        "a",
    )


# Page 1 is the last page of the first token chain. Page 2 is unreachable, and page 6 duplicates a successful request.
UNORDERED_LOG = [
    b.logged(1, build_paper_page("1", "least page"), "b"),
    b.logged(2, build_paper_page("2", "never reached"), "lost", harvest_id=2),
    b.logged(3, build_paper_page("1", "reached first", token="c"), harvest_id=2),
    b.logged(4, build_paper_page("2", "least reached page", token="a")),
    b.logged(5, None, "a", http_status=503),
    b.logged(6, build_paper_page("3", "fetched twice")),
    b.logged(7, build_paper_page("2", "later", token="b"), "a"),
]


@pytest.mark.parametrize("pages_per_leg", [1, 3])
def test_any_batch_size_yields_same_corpus_and_parses_each_page_once(
    spark, tmp_path, pages_per_leg
):
    parsed_page_ids = []

    def spy_entries(pages, keep_pages):
        parsed_page_ids.extend(row.page_id for row in pages.select("page_id").collect())
        return INSPIRE.entries(pages, keep_pages)

    source = ReplayPageSource(
        b.create_df(spark, "oai_pages", UNORDERED_LOG), pages_per_leg
    )
    failures_df = harvest(
        spark, str(tmp_path), replace(INSPIRE, entries=spy_entries), source
    )
    assert read_titles(spark, str(tmp_path)) == {
        "1": "least page",
        "2": "least reached page",
    }
    assert len(parsed_page_ids) == len(set(parsed_page_ids))
    assert_same_rows(failures_df.select("harvest_id", "failure"), [(2, "unanswered")])
    report_df = harvest_report(Corpus(spark, str(tmp_path)), INSPIRE)
    assert_same_rows(report_df, [(1, "done", True, 2), (2, "unanswered", False, 0)])


def test_restarted_live_update_skips_completed_requests_and_keeps_last_raw_response(
    spark, tmp_path
):
    folder = str(tmp_path / "corpus")
    request_log = tmp_path / "requests"
    responses = {
        "2007-05-23": [
            Response(200, b.build_oai_page(b.record(b.eprint("0704.0001"))))
        ],
        "1934-10-31": [Response(503), Response(200, build_paper_page("1", token="a"))],
        "a": [Response(200, build_paper_page("2", token="b"))],
        # Returning None instead of a Response crashes the task, which fails the job.
        "b": [None, Response(200, "<cut off é")],
    }
    server = OaiServer(
        "http://oai.example/",
        create_scripted_client(request_log, responses),
        window_days=100_000,
    )
    with pytest.raises(PySparkException):
        update_corpus(spark, folder, server, server)
    journal_dir = journal_folder(Corpus(spark, folder), INSPIRE)
    assert_same_rows(
        summarize_journal_progress(read_journal_steps(spark, journal_dir)).drop(
            "harvest_id"
        ),
        [(2, "b")],
    )
    n_logged_before = len(request_log.read_text().split())

    failures_df = update_corpus(spark, folder, server, server)
    assert request_log.read_text().split()[n_logged_before:] == [
        "http://oai.example/?verb=ListRecords&resumptionToken=b"
    ]
    assert set(read_titles(spark, folder)) == {"1", "2"}
    assert_same_rows(failures_df.select("feed", "failure"), [("inspire", "corrupt")])
    steps_df = read_journal_steps(spark, journal_dir)
    assert_same_rows(
        summarize_journal_progress(steps_df).drop("harvest_id"), [(3, None)]
    )
    assert_same_rows(last_responses(steps_df).select("last_body"), [("<cut off é",)])


def test_timed_out_request_is_retried_after_restart(tmp_path):
    responses = [
        (200, build_paper_page("1", token="a")),
        (NO_RESPONSE_STATUS, None),
        (200, build_paper_page("2")),
    ]
    cursor = {"harvest_id": 1, "step": 1, "sent_token": None}
    requested_tokens = []

    def fetch_page(token):
        status, body = responses[len(requested_tokens)]
        requested_tokens.append(token)
        return [
            b.logged(
                len(requested_tokens), body, token, http_status=status, retry_after=None
            )
        ]

    for last_status in (NO_RESPONSE_STATUS, 200):
        assert [
            attempt["http_status"]
            for attempt in paginate(cursor, fetch_page, f"file:{tmp_path}")
        ] == [200, last_status]
    assert requested_tokens == [None, "a", "a"]


def test_sequential_replay_stores_same_papers_as_bulk_replay(spark, tmp_path):
    harvest(
        spark,
        str(tmp_path),
        INSPIRE,
        SequentialReplaySource(b.create_df(spark, "oai_pages", UNORDERED_LOG)),
    )
    assert read_titles(spark, str(tmp_path)) == {
        "1": "least page",
        "2": "least reached page",
    }
    steps_df = read_journal_steps(
        spark, journal_folder(Corpus(spark, str(tmp_path)), INSPIRE)
    )
    assert_same_rows(
        steps_df.select("harvest_id", "step", "page_id"),
        [(1, 1, 4), (1, 2, 7), (1, 3, 1), (2, 1, 3)],
    )


@pytest.mark.parametrize("shuffled", [False, True])
def test_sequential_and_bulk_replay_yield_same_steps_for_any_log_order(
    spark, tmp_path, monkeypatch, shuffled
):
    log_df = spark.read.parquet(
        str(
            b.write_tables(tmp_path, generate_edge_case_tables(seed=3))
            / "oai_pages.parquet"
        )
    )
    log_df = (
        materialize(log_df.withColumn("page_id", F.xxhash64("page_id")))
        if shuffled
        else log_df
    )
    windows_df = harvests.harvest_windows(log_df)
    bulk_steps = fetch_windows(
        windows_df, ReplayPageSource(log_df), str(tmp_path / "traced")
    ).collect()
    monkeypatch.delattr(chains, "_entry_points")
    assert {"more", "unanswered"} < {step.state for step in bulk_steps}
    assert_same_rows(
        fetch_windows(
            windows_df, SequentialReplaySource(log_df), str(tmp_path / "walked")
        ),
        bulk_steps,
    )


def test_live_pagination_stops_on_token_repeated_from_earlier_batch(spark, tmp_path):
    next_tokens = {"2020-01-01": "a", "a": "b", "b": "a"}
    responses = {
        request_key: [Response(200, build_paper_page("1", token=token))]
        for request_key, token in next_tokens.items()
    }
    client = create_scripted_client(tmp_path / "requests", responses)
    server = OaiServer(
        "http://oai.example/", client, until_day="2020-01-02", pages_per_leg=2
    )
    windows_df = server.windows(spark, INSPIRE, None, "2020-01-01").withColumn(
        "feed", F.lit("inspire")
    )
    steps_df = fetch_windows(windows_df, server, str(tmp_path / "pages")).select(
        "step", "sent_token", "state"
    )
    assert_same_rows(steps_df, [(1, None, "more"), (2, "a", "more"), (3, "b", "loop")])


def test_harvest_cleans_up_scratch_tables(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR, str(tmp_path / "shared"))
    harvest(
        session,
        str(tmp_path / "corpus"),
        INSPIRE,
        ReplayPageSource(b.create_df(session, "oai_pages", LOOPING_LOG)),
    )
    assert read_titles(spark, str(tmp_path / "corpus"))[
        "2"
    ] == "logged first" and not list((tmp_path / "shared").iterdir())
    harvest(
        session,
        str(tmp_path / "walked"),
        INSPIRE,
        SequentialReplaySource(b.create_df(session, "oai_pages", UNORDERED_LOG)),
    )
    assert read_titles(spark, str(tmp_path / "walked"))[
        "1"
    ] == "least page" and not list((tmp_path / "shared").iterdir())


def test_detects_token_loop_across_batches(spark, tmp_path):
    log_df = b.create_df(spark, "oai_pages", LOOPING_LOG)
    steps_df = fetch_windows(
        harvests.harvest_windows(log_df),
        ReplayPageSource(log_df, pages_per_leg=2),
        str(tmp_path),
    )
    assert_same_rows(
        steps_df.select("harvest_id", "step", "state"),
        [
            (1, 1, "more"),
            (1, 2, "more"),
            (1, 3, "loop"),
            (2, 1, "done"),
            (3, 1, "done"),
        ],
    )


def test_follows_token_chains_with_one_request_per_block(spark, tmp_path):
    rows = generate_edge_case_tables(seed=3)["oai_pages"]
    log_df = b.create_df(spark, "oai_pages", rows)
    cursors_df = harvests.initial_cursors(harvests.harvest_windows(log_df))
    steps_df = chains.follow_chains(
        materialize(with_page_status(log_df)), cursors_df, page_ids_per_block=1
    )
    expected = ReferenceResults(
        b.write_tables(tmp_path, {"oai_pages": rows})
    ).follow_token_chains()
    assert_same_rows(
        steps_df.select("harvest_id", "step", "page_id", "state", "wait_seconds"),
        expected,
    )


def test_last_live_window_is_open_ended(spark):
    server = OaiServer("http://oai.example/", window_days=1000)
    windows = server.windows(spark, INSPIRE, "other", "2020-01-01").collect()
    assert windows[0][1:] == ("other", "2020-01-01", "2022-09-26")
    assert windows[1].from_day == "2022-09-27" and windows[-1].until_day is None


def test_throttled_request_stops_retrying_after_max_attempts():
    sleep_calls = []
    client = HttpClient(
        max_attempts=3,
        get=lambda url: Response(503, retry_after=0),
        sleep=sleep_calls.append,
    )
    assert len(list(client.attempts("http://oai.example/"))) == 3 and sleep_calls == [
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (
            urllib.error.HTTPError("", 503, "", {"Retry-After": "12"}, io.BytesIO()),
            Response(503, None, 12),
        ),
        (
            urllib.error.HTTPError(
                "", 503, "", {"Retry-After": "tomorrow"}, io.BytesIO()
            ),
            Response(503),
        ),
        (TimeoutError(), Response(NO_RESPONSE_STATUS)),
    ],
)
def test_http_get_converts_errors_to_responses(monkeypatch, error, expected):
    def failing_urlopen(url, timeout):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert http_get("http://oai.example/") == expected
