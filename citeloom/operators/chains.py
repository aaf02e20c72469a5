"""Follow chains of resumption tokens through a response log.

A single chain can span most of the log, so chains are never traversed row by row. Window functions
over bounded blocks group consecutive linked requests into *runs*. Chains then only need to be traced
between runs, which pointer doubling does in a logarithmic number of joins.

A source that sends its own requests has already traversed its chains, so its attempts are just aggregated by step.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.attempts import (
    HTTP_THROTTLED,
    WAIT_SECONDS_EXPR,
    resolve_attempts,
)
from citeloom.runtime.scratch import materialize, materialize_with_metrics
from citeloom.runtime.skew import spread_join

# Page IDs are unique, so a window partition of this many consecutive IDs always fits in one task.
PAGE_IDS_PER_BLOCK = 1 << 24

_REQUEST_KEY = ["harvest_id", "request"]
_RESPONSE_COLUMNS = ["page_id", "state", "token", "error_code"]


def follow_chains(
    statuses: DataFrame,
    cursors: DataFrame,
    sent_before: DataFrame | None = None,
    max_steps: int | None = None,
    page_ids_per_block: int = PAGE_IDS_PER_BLOCK,
) -> DataFrame:
    """Return one row per request in the token chain that starts at each cursor.

    `statuses` is a persisted log with the columns of `with_page_status`. `cursors` holds one
    `sent_token` and `step` per `harvest_id`, and `sent_before` holds the tokens sent earlier. A chain
    ends at a response without a token, at an `unanswered` request, or in state `loop` at a token that
    was already sent. If `max_steps` is set, it pauses in state `more` after that many requests.
    """
    requests = materialize(
        _assign_runs(_resolve_requests(statuses, sent_before), page_ids_per_block)
    )
    start_requests = cursors.selectExpr(
        "harvest_id", f"{_request_key_expr('sent_token')} AS request", "step"
    )
    steps = materialize(
        _expand_steps(_entry_points(start_requests, requests), requests)
    )

    # If the last step of a chain still returns a token, that token was already sent, so it is a loop.
    last_steps = steps.groupBy("harvest_id").agg(
        F.expr("max(step) AS step"), F.expr("true AS is_last")
    )
    return (
        _truncate_at_pause(steps, cursors, max_steps)
        .join(last_steps, ["harvest_id", "step"], "left")
        .selectExpr(
            "harvest_id",
            "CAST(step AS int) AS step",
            "IF(request = '', NULL, substr(request, 2)) AS sent_token",
            "page_id",
            "IF(is_last AND state = 'more', 'loop', coalesce(state, 'unanswered')) AS state",
            "token",
            "error_code",
            "coalesce(wait_seconds, 0) AS wait_seconds",
        )
    )


def walked_steps(
    statuses: DataFrame,
    cursors: DataFrame,
    sent_before: DataFrame | None = None,
    max_steps: int | None = None,
) -> DataFrame:
    """Compute the `follow_chains` result in one aggregation, for attempts that already have `step` and `ends_walk`."""
    key_columns = ["harvest_id", "step", "sent_token"]
    response_expr = "struct(page_id, IF(ends_walk AND state = 'more', 'loop', state) AS state, token, error_code)"
    attempts = statuses.selectExpr(
        *key_columns,
        f"IF(http_status = {HTTP_THROTTLED}, NULL, {response_expr}) AS answer",
        f"{WAIT_SECONDS_EXPR} AS wait_seconds",
    )
    # An expected request counts as a step even if no attempt was logged for it.
    next_requests = statuses.filter("state = 'more' AND NOT ends_walk").selectExpr(
        "harvest_id", "step + 1", "token"
    )
    expected_requests = cursors.select(key_columns).union(next_requests)
    steps = (
        _truncate_at_pause(
            attempts.unionByName(expected_requests, allowMissingColumns=True),
            cursors,
            max_steps,
        )
        .groupBy(key_columns)
        .agg(
            F.expr("max(answer) AS answer"), F.expr("sum(wait_seconds) AS wait_seconds")
        )
        .select(*key_columns, "answer.*", "wait_seconds")
        .fillna({"state": "unanswered", "wait_seconds": 0})
    )
    return (
        steps
        if sent_before is None
        else _truncate_at_cycle(steps, statuses, sent_before)
    )


def _truncate_at_pause(
    steps: DataFrame, cursors: DataFrame, max_steps: int | None
) -> DataFrame:
    if max_steps is None:
        return steps
    step_limits = cursors.selectExpr("harvest_id", f"step + {max_steps} AS pause")
    return (
        spread_join(steps, step_limits, "harvest_id")
        .filter("step < pause")
        .drop("pause")
    )


def _truncate_at_cycle(
    steps: DataFrame, statuses: DataFrame, sent_before: DataFrame
) -> DataFrame:
    """Truncate each chain at the first token sent by an earlier traversal, as a traversal tracks only its own tokens."""
    sent_tokens = sent_before.selectExpr("harvest_id", "sent_token AS token")
    loop_responses = spread_join(
        statuses, sent_tokens, sent_tokens.columns, "left_semi"
    )
    loops = loop_responses.groupBy("harvest_id").agg(
        F.expr("min(step) AS closing_step")
    )
    truncated = spread_join(steps, loops, "harvest_id", "left").filter(
        "closing_step IS NULL OR step <= closing_step"
    )
    return truncated.withColumn(
        "state", F.expr("IF(step = closing_step, 'loop', state)")
    ).drop("closing_step")


def _request_key_expr(token: str) -> str:
    """Build the SQL expression for a request's null-safe join key from its optional token."""
    return f"coalesce(concat('=', {token}), '')"


def _resolve_requests(statuses: DataFrame, sent_before: DataFrame | None) -> DataFrame:
    """Return one row per logged request with its response and the key of the `next` request, if any."""
    attempts = statuses.selectExpr("*", f"{_request_key_expr('sent_token')} AS request")
    requests = resolve_attempts(attempts, _REQUEST_KEY, "page_id", _RESPONSE_COLUMNS)
    if sent_before is None:
        return requests.selectExpr("*", "concat('=', token) AS next")
    sent_tokens = sent_before.selectExpr(
        "harvest_id", "sent_token AS token", "true AS spent"
    )
    flagged = spread_join(requests, sent_tokens, ["harvest_id", "token"], "left")
    return flagged.selectExpr(
        "* EXCEPT (spent)", "IF(spent, NULL, concat('=', token)) AS next"
    )


def _assign_runs(requests: DataFrame, page_ids_per_block: int) -> DataFrame:
    """Add each request's `run` ID, the request that follows the run (`exit`), and the distance to it (`to_exit`)."""
    desc_window = f"(PARTITION BY harvest_id, last_attempt DIV {page_ids_per_block} ORDER BY last_attempt DESC)"
    flagged = requests.selectExpr(
        "*",
        f"row_number() OVER {desc_window} AS place",
        f"next = lag(request) OVER {desc_window} AS goes_on",
    )
    run_end_expr = "IF(goes_on, NULL, struct(last_attempt, next, place))"
    return flagged.selectExpr(
        "*", f"last({run_end_expr}, true) OVER {desc_window} AS run_end"
    ).selectExpr(
        *requests.columns,
        "run_end.last_attempt AS run",
        "run_end.next AS exit",
        "CAST(place - run_end.place + 1 AS bigint) AS to_exit",
    )


def _entry_points(start_requests: DataFrame, requests: DataFrame) -> DataFrame:
    """Find the requests where a chain enters a run or leaves the log, with the `step` of the first visit."""
    exits = requests.filter("to_exit = 1").selectExpr("harvest_id", "exit AS request")
    candidates = exits.union(start_requests.select(_REQUEST_KEY)).distinct()
    jumps = requests.filter("exit IS NOT NULL").join(
        candidates, _REQUEST_KEY, "left_semi"
    )
    paths = jumps.selectExpr(
        "harvest_id", "request AS origin", "exit AS request", "to_exit AS step"
    )
    paths = paths.unionByName(start_requests, allowMissingColumns=True)
    n_reached = None
    while True:
        paths, metrics = materialize_with_metrics(
            paths, n_reached="count(*) - count(origin)", n_jumps="count(origin)"
        )
        if not metrics["n_jumps"] or metrics["n_reached"] == n_reached:
            return paths.filter("origin IS NULL").drop("origin")
        paths = _double_paths(paths)
        n_reached = metrics["n_reached"]


def _double_paths(paths: DataFrame) -> DataFrame:
    """Run one round of pointer doubling, extending each path by the next 2^k jumps.

    A path with an `origin` is a segment of 2^k jumps and is replaced by its extension. A path
    without one begins at the start of its harvest and is kept alongside its extension.
    """
    segments = paths.filter("origin IS NOT NULL").selectExpr(
        "harvest_id", "origin AS request", "request AS target", "step AS length"
    )
    extended = spread_join(paths, segments, _REQUEST_KEY).selectExpr(
        "harvest_id", "origin", "target AS request", "step + length AS step"
    )
    combined = extended.unionByName(paths.filter("origin IS NULL"))
    return combined.groupBy("harvest_id", "origin", "request").agg(
        F.expr("min(step) AS step")
    )


def _expand_steps(entry_points: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requests from each entry point to the end of its run, plus entry points missing from the log."""
    # A run has at most two entry points, since a second entry means the chain has formed a cycle.
    run_entries = entry_points.join(requests, _REQUEST_KEY).groupBy("run")
    run_entries = run_entries.agg(
        F.expr("collect_list(struct(step, to_exit)) AS entries")
    )
    upstream_expr = "filter(entries, e -> e.to_exit >= to_exit)"
    step_expr = f"array_min(transform({upstream_expr}, e -> e.step + e.to_exit - to_exit)) AS step"
    logged = spread_join(requests, run_entries, "run").selectExpr(
        *_REQUEST_KEY, *_RESPONSE_COLUMNS, "wait_seconds", step_expr
    )
    unlogged = entry_points.join(requests, _REQUEST_KEY, "left_anti")
    return logged.filter("step IS NOT NULL").unionByName(
        unlogged, allowMissingColumns=True
    )
