"""Pluggable sources of server responses, either fetched live over HTTP or replayed from a log.

A source only produces log rows, one per attempt. The same operators evaluate the responses from every source.
Sources that paginate sequentially also number their steps, so their token chains need not be reconstructed.
"""

import time
import urllib.error
import urllib.request
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from http.client import HTTPException
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple, Protocol
from urllib.parse import quote, urlencode

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.feeds import FeedConfig
from citeloom.functions.text import sql_literal
from citeloom.operators.attempts import (
    DEFAULT_WAIT_SECONDS,
    NO_RESPONSE_STATUS,
    HTTP_THROTTLED,
)
from citeloom.operators.harvests import harvest_windows
from citeloom.runtime import storage
from citeloom.runtime.paths import SharedPath
from citeloom.runtime.scratch import materialize, new_table_folder
from citeloom.runtime.skew import (
    repartition_across_tasks,
    spread_join,
    ensure_parallelism,
)
from citeloom.runtime.tasks import map_partitions
from citeloom.sources.journal import PAGINATED_ATTEMPT_SCHEMA, paginate
from citeloom.sources.pages import decode_xml
from citeloom.sources.tables import SCHEMAS

# The trailing digits of a log ID hold the partition ID of the task that made the request.
MAX_PARALLEL_REQUESTS = 1_000

_WINDOWS_PER_TASK = 12
_PAGES_PER_BATCH = 8


class FetchBatch(NamedTuple):
    """The `attempts` that a source fetches from a set of `cursors` before progress is committed.

    Either each token chain pauses after `max_steps` requests, or all pause at `horizon`, the first `page_id`
    not yet fetched. A `stalled` source has no more responses for now, so callers should not wait for them.
    """

    attempts: DataFrame
    cursors: DataFrame
    max_steps: int | None = None
    horizon: int | None = None
    stalled: bool = False

    @property
    def walk_columns(self) -> list[str]:
        """The pagination columns present in `attempts`. Empty unless the source paginated sequentially."""
        return [name for name in ("step", "ends_walk") if name in self.attempts.columns]


class PageSource(Protocol):
    """A source of feed pages."""

    def windows(
        self,
        spark: SparkSession,
        feed: FeedConfig,
        set_spec: str | None,
        start_day: str,
    ) -> DataFrame:
        """Return the harvest windows from `start_day` to now: `harvest_id`, `set_spec`, `from_day`, `until_day`."""

    def fetch(
        self, cursors: DataFrame, journal: str, since: int | None = None
    ) -> FetchBatch:
        """Fetch the next batch of attempts in the `oai_pages` schema. `since` is the previous batch's horizon.

        A source that makes requests saves each response to the `journal` folder before sending the next request.
        """


class RecordSource(Protocol):
    """A source of individual catalogue records."""

    def fetch(self, ids: DataFrame) -> DataFrame:
        """Return `marc_docs` attempts for each `id`, and possibly for others. The result must be safe to read twice."""


@dataclass(frozen=True)
class _ReplaySource:
    """Base class for replaying a log of feed responses. Retry delays are counted without sleeping."""

    log: DataFrame

    def windows(
        self,
        spark: SparkSession,
        feed: FeedConfig,
        set_spec: str | None,
        start_day: str,
    ) -> DataFrame:
        set_filter = f"set_spec = {sql_literal(set_spec)}" if set_spec else "true"
        date_filter = f"until_day IS NULL OR until_day >= {sql_literal(start_day)}"
        logged_windows = harvest_windows(self.log).filter(
            f"feed = {sql_literal(feed.name)} AND {set_filter} AND ({date_filter})"
        )
        return logged_windows.select("harvest_id", "set_spec", "from_day", "until_day")

    def logged(
        self, cursors: DataFrame, since: int | None, horizon: int | None = None
    ) -> DataFrame:
        """Return the log rows of the cursors' harvests in a `page_id` range, which is pushed down to the scan."""
        rows = self.log if since is None else self.log.filter(f"page_id >= {since}")
        rows = rows if horizon is None else rows.filter(f"page_id < {horizon}")
        return ensure_parallelism(_filter_by_harvests(rows, cursors), "page_id")


@dataclass(frozen=True)
class ReplayPageSource(_ReplaySource):
    """Replays a log in bulk, `pages_per_leg` rows per batch or all at once. A token chain may span tasks."""

    pages_per_leg: int | None = None

    def fetch(
        self, cursors: DataFrame, journal: str, since: int | None = None
    ) -> FetchBatch:
        remaining_ids = self.logged(cursors, since).select("page_id").orderBy("page_id")
        boundary_row = (
            remaining_ids.offset(self.pages_per_leg).first()
            if self.pages_per_leg
            else None
        )
        horizon = boundary_row and boundary_row.page_id
        return FetchBatch(
            self.logged(cursors, since, horizon), cursors, horizon=horizon
        )


@dataclass(frozen=True)
class PausingPageSource(_ReplaySource):
    """Replays a log up to `page_id`, then replays the rest after the `meanwhile` callback returns."""

    page_id: int
    meanwhile: Callable[[], object]

    def fetch(
        self, cursors: DataFrame, journal: str, since: int | None = None
    ) -> FetchBatch:
        if since is None:
            return FetchBatch(
                self.logged(cursors, None, self.page_id),
                cursors,
                horizon=self.page_id,
                stalled=True,
            )
        self.meanwhile()
        return FetchBatch(self.logged(cursors, since), cursors)


@dataclass(frozen=True)
class SequentialReplaySource(_ReplaySource):
    """Replays a log one request at a time, journaling every page as a live harvest does.

    Each harvest streams through a single task in log order. `on_request` is called in that task with
    the `harvest_id` and token of every request that is not served from the journal.
    """

    on_request: Callable[[int, str | None], object] | None = None

    def fetch(
        self, cursors: DataFrame, journal: str, since: int | None = None
    ) -> FetchBatch:
        attempts = _filter_by_harvests(self.log, cursors).selectExpr(
            "harvest_id", "struct(* EXCEPT (harvest_id)) AS attempt"
        )
        replay_rows = attempts.unionByName(
            cursors.selectExpr("harvest_id", "struct(*) AS cursor"),
            allowMissingColumns=True,
        )
        partitioned = repartition_across_tasks(
            replay_rows, "harvest_id"
        ).sortWithinPartitions("harvest_id", "attempt.page_id")
        spill_dir = SharedPath(
            cursors.sparkSession, new_table_folder(cursors.sparkSession)
        ).uri
        replay_partition = partial(
            _replay_harvests, journal, spill_dir, self.on_request
        )
        return FetchBatch(
            map_partitions(
                partitioned,
                replay_partition,
                PAGINATED_ATTEMPT_SCHEMA,
                _PAGES_PER_BATCH,
            ),
            cursors,
        )


@dataclass(frozen=True)
class ReplayRecordSource:
    """Replays a log of single-record fetches. Retry delays are counted without sleeping."""

    log: DataFrame

    def fetch(self, ids: DataFrame) -> DataFrame:
        return self.log


@dataclass(frozen=True)
class Response:
    status: int
    body: str | None = None
    retry_after: int | None = None


def http_get(url: str, timeout_seconds: float = 300) -> Response:
    """Send one GET request. Failures are returned rather than raised, so they stop only their own token chain."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_seconds) as response:
            return Response(response.status, decode_xml(response.read()))
    except urllib.error.HTTPError as error:
        retry_after = error.headers.get("Retry-After", "").strip()
        return Response(
            error.code,
            retry_after=int(retry_after) if retry_after.isdecimal() else None,
        )
    except (OSError, HTTPException):
        return Response(NO_RESPONSE_STATUS)


@dataclass(frozen=True)
class HttpClient:
    """An HTTP client with retry and concurrency settings. At most `max_parallel` requests are in flight at once."""

    max_parallel: int = 1
    max_attempts: int = 20
    get: Callable[[str], Response] = http_get
    sleep: Callable[[float], None] = time.sleep

    def __post_init__(self) -> None:
        if not 1 <= self.max_parallel <= MAX_PARALLEL_REQUESTS:
            raise ValueError(
                f"max_parallel must lie between 1 and {MAX_PARALLEL_REQUESTS}."
            )

    def attempts(self, url: str) -> Iterator[dict]:
        """Yield up to `max_attempts` attempts, retrying while throttled and honoring `Retry-After`."""
        for attempts_left in reversed(range(self.max_attempts)):
            response = self.get(url)
            yield {
                "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
                "http_status": response.status,
                "retry_after": response.retry_after,
                "body": response.body,
            }
            if response.status != HTTP_THROTTLED or not attempts_left:
                return
            self.sleep(
                DEFAULT_WAIT_SECONDS
                if response.retry_after is None
                else response.retry_after
            )


@dataclass(frozen=True)
class OaiServer:
    """A live OAI-PMH endpoint.

    Token pagination is sequential, so only separate windows of `window_days` days can be fetched in
    parallel. The last window is open-ended unless `until_day` is set. Every page is journaled on arrival,
    and its papers become visible once each token chain in the batch has advanced `pages_per_leg` pages.
    """

    base_url: str
    client: HttpClient = HttpClient()
    window_days: int = 30
    until_day: str | None = None
    pages_per_leg: int = 50

    def windows(
        self,
        spark: SparkSession,
        feed: FeedConfig,
        set_spec: str | None,
        start_day: str,
    ) -> DataFrame:
        first_date = f"DATE {sql_literal(start_day)}"
        until_date = (
            f"DATE {sql_literal(self.until_day)}"
            if self.until_day
            else "CAST(NULL AS date)"
        )
        last_date = f"coalesce({until_date}, greatest({first_date}, current_date()))"
        window_end = f"date_add(opens, {self.window_days - 1})"
        window_starts = spark.sql(
            f"SELECT explode(sequence({first_date}, greatest({first_date}, {last_date}), INTERVAL {self.window_days} DAYS)) AS opens"
        )
        windows = window_starts.filter(f"opens <= {last_date}").selectExpr(
            f"{sql_literal(set_spec or feed.set_spec)} AS set_spec",
            "CAST(opens AS string) AS from_day",
            f"CAST(IF({window_end} < {last_date}, {window_end}, {until_date}) AS string) AS until_day",
        )
        return windows.select(F.xxhash64(*windows.columns).alias("harvest_id"), "*")

    def fetch(
        self, cursors: DataFrame, journal: str, since: int | None = None
    ) -> FetchBatch:
        n_partitions = self.client.max_parallel
        batch_cursors = materialize(
            cursors.orderBy("from_day", "harvest_id").limit(
                _WINDOWS_PER_TASK * n_partitions
            )
        )
        partitioned = batch_cursors.repartition(n_partitions).sortWithinPartitions(
            "from_day"
        )
        fetch_partition = partial(
            _walk, self.base_url, self.client, journal, self.pages_per_leg
        )
        return FetchBatch(
            map_partitions(
                partitioned, fetch_partition, PAGINATED_ATTEMPT_SCHEMA, _PAGES_PER_BATCH
            ),
            batch_cursors,
            self.pages_per_leg,
        )


@dataclass(frozen=True)
class RecordServer:
    """A live endpoint for individual MARC records. `url_template` has an `{id}` placeholder for the record ID."""

    url_template: str
    client: HttpClient = HttpClient()

    def fetch(self, ids: DataFrame) -> DataFrame:
        partitioned = ids.repartition(self.client.max_parallel)
        return materialize(
            map_partitions(
                partitioned,
                partial(_download_records, self.url_template, self.client),
                SCHEMAS["marc_docs"],
            )
        )


def _walk(
    base_url: str,
    client: HttpClient,
    journal: str,
    max_steps: int,
    cursors: Iterator[dict],
) -> Iterator[dict]:
    page_ids = _generate_log_ids()

    def fetch_page(cursor: dict, token: str | None) -> Iterator[dict]:
        for attempt in client.attempts(
            f"{base_url}?{_build_query_string(cursor, token)}"
        ):
            yield attempt | {"page_id": next(page_ids)}

    for cursor in cursors:
        yield from paginate(cursor, partial(fetch_page, cursor), journal, max_steps)


def _filter_by_harvests(log: DataFrame, cursors: DataFrame) -> DataFrame:
    return spread_join(log, cursors.select("harvest_id"), "harvest_id", "left_semi")


def _replay_harvests(
    journal: str, aside: str, on_request: Callable | None, script: Iterator[dict]
) -> Iterator[dict]:
    def fetch_page(
        harvest_id: int, reader: _LogReader, token: str | None
    ) -> Iterator[dict]:
        if on_request:
            on_request(harvest_id, token)
        return reader.attempts(token)

    for harvest_id, rows in groupby(script, itemgetter("harvest_id")):
        cursor, reader = next(rows)["cursor"], _LogReader(
            map(itemgetter("attempt"), rows), aside
        )
        yield from paginate(cursor, partial(fetch_page, harvest_id, reader), journal)


class _LogReader:
    """Reads one harvest's log in a single pass, spilling the bodies of out-of-order rows to a shared folder."""

    def __init__(self, rows: Iterator[dict], folder: str):
        self._rows = rows
        self._folder = folder
        self._early = defaultdict(list)

    def attempts(self, token: str | None) -> Iterator[dict]:
        """Yield the attempts for a token, up to and including the first that was not throttled."""
        for attempt in chain(self._passed(token), self._coming(token)):
            yield attempt
            if attempt["http_status"] != HTTP_THROTTLED:
                return

    def _passed(self, token: str | None) -> Iterator[dict]:
        for row, uri in self._early.pop(token, ()):
            yield row | {"body": storage.read_bytes(uri).decode()} if uri else row

    def _coming(self, token: str | None) -> Iterator[dict]:
        for row in self._rows:
            if row["sent_token"] == token:
                yield row
                continue
            if uri := row["body"] and f"{self._folder}/{row['page_id']}":
                storage.write_bytes(uri, row.pop("body").encode(), self._folder)
            self._early[row["sent_token"]].append((row, uri))


def _build_query_string(cursor: dict, token: str | None) -> str:
    """Build a ListRecords query. The first request sends format, set and window; later ones may send only the token."""
    initial_params = {
        "metadataPrefix": cursor["metadata_prefix"],
        "set": cursor["set_spec"],
        "from": cursor["from_day"],
        "until": cursor["until_day"],
    }
    params = {"verb": "ListRecords"} | (
        initial_params if token is None else {"resumptionToken": token}
    )
    return urlencode({name: value for name, value in params.items() if value})


def _download_records(
    url_template: str, client: HttpClient, ids: Iterator[dict]
) -> Iterator[dict]:
    fetch_ids = _generate_log_ids()
    for row in ids:
        for attempt in client.attempts(
            url_template.format(id=quote(row["id"], safe=""))
        ):
            yield attempt | {"fetch_id": next(fetch_ids), "record_id": row["id"]}


def _generate_log_ids() -> Iterator[int]:
    """Yield IDs that increase with arrival time and are unique across tasks."""
    partition_id = TaskContext.get().partitionId()
    micros = 0
    while True:
        micros = max(micros + 1, time.time_ns() // 1_000)
        yield micros * MAX_PARALLEL_REQUESTS + partition_id
