"""Resolve each request's attempts to a final response. Throttled attempts are retried; all others are final."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.runtime.scratch import materialize
from citeloom.runtime.skew import spread_join, ensure_parallelism

# The HTTP status that signals throttling, and the default wait when there is no Retry-After header.
HTTP_THROTTLED = 503
DEFAULT_WAIT_SECONDS = 30

# The status logged for a request that got no HTTP response at all.
NO_RESPONSE_STATUS = 0

WAIT_SECONDS_EXPR = f"IF(http_status = {HTTP_THROTTLED}, coalesce(retry_after, {DEFAULT_WAIT_SECONDS}), 0)"


def resolve_attempts(
    attempts: DataFrame,
    key_columns: Sequence[str],
    order_column: str,
    response_columns: Sequence[str],
) -> DataFrame:
    """Return one row per request with the `response_columns` of its first unthrottled attempt, or nulls if none.

    `n_attempts`, `wait_seconds` and `last_attempt` summarize the attempts up to and including that one.
    """
    is_unthrottled = f"http_status <> {HTTP_THROTTLED}"
    first_responses = (
        attempts.filter(is_unthrottled)
        .groupBy(*key_columns)
        .agg(F.min(order_column).alias("_answered"))
    )
    return (
        spread_join(attempts, first_responses, key_columns, "left")
        .filter(f"_answered IS NULL OR {order_column} <= _answered")
        .groupBy(*key_columns)
        .agg(
            F.expr(
                f"first(struct({', '.join(response_columns)})) FILTER (WHERE {is_unthrottled}) AS _answer"
            ),
            F.expr("count(*) AS n_attempts"),
            F.expr(f"sum({WAIT_SECONDS_EXPR}) AS wait_seconds"),
            F.expr(f"max({order_column}) AS last_attempt"),
        )
        .select(*key_columns, "_answer.*", "n_attempts", "wait_seconds", "last_attempt")
    )


def resolve_fetches(ids: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return the fetch outcome for each `id`: final status, body (HTTP 200 only), attempt count and wait time.

    Attempts are resolved without their bodies, and each successful response's body is then joined back once.
    """
    requested_ids = ids.selectExpr("id AS record_id")
    matched_attempts = spread_join(
        attempts.drop("body"), requested_ids, "record_id", "left_semi"
    )
    resolved = resolve_attempts(
        matched_attempts, ["record_id"], "fetch_id", ["fetch_id", "http_status"]
    ).drop("last_attempt")
    outcomes = materialize(
        requested_ids.join(resolved, "record_id", "left").fillna(
            0, ["n_attempts", "wait_seconds"]
        )
    )
    bodies = ensure_parallelism(
        attempts.filter("http_status = 200").select("fetch_id", "body"), "fetch_id"
    )
    return (
        bodies.join(outcomes.filter("http_status = 200"), "fetch_id")
        .unionByName(
            outcomes.filter("NOT http_status <=> 200"), allowMissingColumns=True
        )
        .select(
            "record_id", "fetch_id", "http_status", "body", "n_attempts", "wait_seconds"
        )
    )
