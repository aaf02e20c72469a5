"""Resumption-token pagination that journals every response before sending the next request.

    <journal>/<harvest id>/<step>.xml     the raw response, written before it is parsed
    <journal>/<harvest id>/<step>.json    written afterwards: the attempts, and the next token or null

Pagination replays journaled steps and requests only the missing ones. A killed job or a lost executor
therefore never repeats a completed request, and the raw server responses remain available for inspection.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from itertools import count, islice
from xml.etree import ElementTree

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.text import sql_literal
from citeloom.operators.attempts import NO_RESPONSE_STATUS, HTTP_THROTTLED
from citeloom.runtime import storage
from citeloom.runtime.paths import SharedPath
from citeloom.runtime.skew import repartition_across_tasks
from citeloom.runtime.tasks import map_partitions
from citeloom.sources.folders import list_paths
from citeloom.sources.tables import SCHEMAS, empty_table

PAGINATED_ATTEMPT_SCHEMA = f"{SCHEMAS['oai_pages']}, step int, ends_walk boolean"

_STEP_SCHEMA = "harvest_id bigint, run string, step int, page_id bigint, http_status int, token string, page_uri string"
_JOURNALED_FIELDS = ("page_id", "fetched_at", "http_status", "retry_after")


def paginate(
    cursor: dict,
    fetch_page: Callable[[str | None], Iterable[dict]],
    journal_dir: str,
    max_steps: int | None = None,
) -> Iterator[dict]:
    """Follow resumption tokens from a cursor, yielding each attempt with its `step` and `ends_walk` flag.

    `fetch_page` returns the request attempts for a given token. A request that stays throttled or gets
    no response ends pagination and is not journaled, so a later run retries it.
    """
    token = cursor["sent_token"]
    sent_tokens = set()
    is_saved = True
    for step in islice(count(cursor["step"]), max_steps):
        step_path = f"{journal_dir}/{cursor['harvest_id']}/{step}"
        sent_tokens.add(token)
        is_saved = is_saved and storage.exists(f"{step_path}.json")
        attempts, next_token = (
            _read_step(step_path)
            if is_saved
            else _save_step(
                list(fetch_page(token)), step_path, journal_dir, sent_tokens
            )
        )
        request = {"sent_token": token, "step": step, "ends_walk": next_token is None}
        yield from (cursor | attempt | request for attempt in attempts)
        if (token := next_token) is None:
            return


def read_journal_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per response in the journals under a folder. Each journal is named after its `run`.

    Rows also have `harvest_id`, `step`, `page_id`, `http_status`, the next `token` and the `page_uri` of the body.
    """
    root = SharedPath(spark, folder)
    if not root.exists():
        return empty_table(spark, _STEP_SCHEMA)

    def read_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            step_path = row["uri"].removesuffix(".json")
            (*_, run, harvest_id, step), metadata = step_path.split("/"), json.loads(
                storage.read_bytes(row["uri"])
            )
            step_fields = {
                "harvest_id": int(harvest_id),
                "run": run,
                "step": int(step),
                "token": metadata["token"],
            }
            yield metadata["attempts"][-1] | step_fields | {
                "page_uri": f"{step_path}.xml" if metadata["has_body"] else None
            }

    metadata_files = list_paths(spark, folder).filter("endswith(file_path, '.json')")
    uris = metadata_files.selectExpr(
        f"concat({sql_literal(root.uri)}, '/', file_path) AS uri"
    )
    return map_partitions(
        repartition_across_tasks(uris, "uri"), read_partition, _STEP_SCHEMA
    )


def summarize_journal_progress(steps: DataFrame) -> DataFrame:
    """Aggregate journal steps per `harvest_id` into `n_saved` pages and `saved_token` (null once pagination ends)."""
    return steps.groupBy("harvest_id").agg(
        F.expr("count_if(http_status = 200) AS n_saved"),
        F.expr("max_by(token, struct(run, step)) AS saved_token"),
    )


def last_responses(steps: DataFrame) -> DataFrame:
    """Return `last_page_id` and the raw `last_body` of the latest journaled HTTP 200 response per `harvest_id`."""

    def read_bodies(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            row
            | {
                "last_body": row["page_uri"]
                and storage.read_bytes(row["page_uri"]).decode()
            }
            for row in rows
        )

    latest_page = F.expr(
        "max_by(struct(page_id AS last_page_id, page_uri), struct(run, step)) AS last"
    )
    pages = (
        steps.filter("http_status = 200")
        .groupBy("harvest_id")
        .agg(latest_page)
        .select("harvest_id", "last.*")
    )
    schema = "harvest_id bigint, last_page_id bigint, last_body string"
    return map_partitions(
        repartition_across_tasks(pages, "harvest_id"),
        read_bodies,
        schema,
        rows_per_batch=32,
    )


def _save_step(
    attempts: list[dict], step_path: str, journal_dir: str, sent_tokens: set
) -> tuple[list[dict], str | None]:
    if not attempts or attempts[-1]["http_status"] in (
        HTTP_THROTTLED,
        NO_RESPONSE_STATUS,
    ):
        return attempts, None
    body = attempts[-1]["body"]
    staging_dir = f"{journal_dir}/_drafts"
    if body is not None:
        storage.write_bytes(f"{step_path}.xml", body.encode(), staging_dir)
    token = (
        _parse_resumption_token(body)
        if body and attempts[-1]["http_status"] == 200
        else None
    )
    metadata = {
        "attempts": [
            {name: attempt[name] for name in _JOURNALED_FIELDS} for attempt in attempts
        ],
        "has_body": body is not None,
        "token": None if token in sent_tokens else token,
    }
    storage.write_bytes(
        f"{step_path}.json",
        json.dumps(metadata, default=datetime.isoformat).encode(),
        staging_dir,
    )
    return attempts, metadata["token"]


def _read_step(step_path: str) -> tuple[list[dict], str | None]:
    metadata = json.loads(storage.read_bytes(f"{step_path}.json"))
    for attempt in metadata["attempts"]:
        attempt["fetched_at"] = attempt["fetched_at"] and datetime.fromisoformat(
            attempt["fetched_at"]
        )
    if metadata["has_body"]:
        metadata["attempts"][-1]["body"] = storage.read_bytes(
            f"{step_path}.xml"
        ).decode()
    return metadata["attempts"], metadata["token"]


def _parse_resumption_token(body: str) -> str | None:
    try:
        list_records = ElementTree.fromstring(body).find("{*}ListRecords")
    except ElementTree.ParseError:
        return None
    return (
        None
        if list_records is None
        else list_records.findtext("{*}resumptionToken") or None
    )
