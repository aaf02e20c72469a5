"""Harvest state: start days, pagination cursors, resume points, coverage gaps and server health."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.identifiers import parse_iso_date, truncate_to_day
from citeloom.functions.text import null_if_empty
from citeloom.operators.attempts import HTTP_THROTTLED, WAIT_SECONDS_EXPR
from citeloom.runtime.skew import spread_join

# A request chain has covered its whole window if it reached the last page or the window had no records.
IS_FINISHED_EXPR = "(state = 'done' OR error_code <=> 'noRecordsMatch')"


def get_next_start_day(papers: DataFrame, earliest_day: str) -> DataFrame:
    """Return one row with the next harvest's `start_day`: the day of the latest stored datestamp, or `earliest_day`.

    That day is harvested again because more records may since have received the same datestamp.
    """
    return papers.agg(
        F.coalesce(
            truncate_to_day(F.max(null_if_empty("datestamp"))), F.lit(earliest_day)
        ).alias("start_day")
    )


def harvest_windows(responses: DataFrame) -> DataFrame:
    """Return the feed, set, date range and start time of each logged harvest, taken from its first response."""
    first_response = F.expr(
        "min_by(struct(feed, set_spec, from_day, until_day, fetched_at), page_id) AS opening"
    )
    return (
        responses.groupBy("harvest_id")
        .agg(first_response)
        .select("harvest_id", "opening.*")
    )


def initial_cursors(windows: DataFrame) -> DataFrame:
    """Return the cursor for each window's first request: `step` 1, with null `sent_token` and `failure`."""
    return windows.selectExpr(
        "*", "1 AS step", "string(NULL) AS sent_token", "string(NULL) AS failure"
    )


def get_latest_steps(steps: DataFrame) -> DataFrame:
    """Return the latest step of each harvest."""
    latest = F.expr("max_by(struct(* EXCEPT (harvest_id)), step) AS last")
    return steps.groupBy("harvest_id").agg(latest).select("harvest_id", "last.*")


def find_first_unreached_page(
    statuses: DataFrame, steps: DataFrame, cursors: DataFrame
) -> DataFrame:
    """Return one row with the minimum `page_id` among responses that an active harvest has yet to reach, or null."""
    request_key = "struct(harvest_id, sent_token) AS request"
    responses = statuses.filter(f"http_status <> {HTTP_THROTTLED}").selectExpr(
        "page_id", "harvest_id", request_key
    )
    active = spread_join(
        responses,
        cursors.filter("failure IS NULL").select("harvest_id"),
        "harvest_id",
        "left_semi",
    )
    return spread_join(
        active, steps.selectExpr(request_key), "request", "left_anti"
    ).agg(F.expr("min(page_id) AS page_id"))


def advance_cursors(cursors: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the next request of each harvest still unfinished after `steps`, with its `failure` if any.

    The request sends the latest resumption token or retries the failed request. If the server rejected
    the token, the window restarts from the beginning. A harvest with no steps keeps its current cursor.
    """
    token_expired = "error_code = 'badResumptionToken'"
    cursor_updates = get_latest_steps(steps).selectExpr(
        "harvest_id",
        f"{IS_FINISHED_EXPR} AS finished",
        f"""struct(CASE WHEN {token_expired} THEN 1 WHEN token IS NULL THEN step ELSE step + 1 END AS step,
                   IF({token_expired}, NULL, coalesce(token, sent_token)) AS sent_token,
                   coalesce(error_code, nullif(state, 'more')) AS failure) AS moved""",
    )
    return (
        cursors.join(cursor_updates, "harvest_id", "left")
        .filter("finished IS NOT true")
        .withColumn(
            "moved", F.expr("coalesce(moved, struct(step, sent_token, failure))")
        )
        .select("harvest_id", "set_spec", "from_day", "until_day", "moved.*")
    )


def resume_points(statuses: DataFrame, start_days: DataFrame) -> DataFrame:
    """Determine the `next_step` of each logged harvest from its latest conclusive response.

    A harvest can `resume` from a token, `restart` its window, or `advance` to its feed's start day.
    Transient failures are ignored.
    """
    is_conclusive = (
        f"state = 'more' OR {IS_FINISHED_EXPR} OR error_code = 'badResumptionToken'"
    )
    next_step = f"CASE WHEN state = 'more' THEN 'resume' WHEN {IS_FINISHED_EXPR} THEN 'advance' END"
    harvests = statuses.groupBy("harvest_id").agg(
        F.expr("min_by(feed, page_id) AS feed"),
        F.expr("min_by(from_day, page_id) AS from_day"),
        F.expr(
            f"coalesce(max_by({next_step}, page_id) FILTER (WHERE {is_conclusive}), 'restart') AS next_step"
        ),
        F.expr(f"max_by(token, page_id) FILTER (WHERE {is_conclusive}) AS token"),
    )
    # Safe to broadcast: there is only one start day per feed.
    return harvests.join(F.broadcast(start_days), "feed", "left").selectExpr(
        "harvest_id",
        "feed",
        "next_step",
        "token",
        "CASE next_step WHEN 'restart' THEN from_day WHEN 'advance' THEN start_day END AS start_day",
    )


def coverage_gaps(windows: DataFrame, steps: DataFrame) -> DataFrame:
    """Return each feed's maximal date ranges, within the span of its windows, that no finished harvest covers.

    Windows are aggregated to their boundary days, so each feed's sweep line is bounded by the number of
    days, not the number of harvests. An open-ended window ends on the day it was requested.
    """
    finished = steps.filter(IS_FINISHED_EXPR).selectExpr("harvest_id", "1 AS covers")
    end_day = F.when(F.isnull("until_day"), F.to_date("fetched_at")).otherwise(
        parse_iso_date("until_day")
    )
    intervals = (
        windows.select(
            "harvest_id",
            "feed",
            parse_iso_date("from_day").alias("opens"),
            end_day.alias("closes"),
        )
        .filter("opens <= closes")
        .join(finished, "harvest_id", "left")
    )
    coverage_deltas = (
        intervals.selectExpr(
            "feed",
            "stack(2, opens, covers, date_add(closes, 1), -covers) AS (day, change)",
        )
        .groupBy("feed", "day")
        .agg(F.expr("coalesce(sum(change), 0) AS change"))
    )
    window_spec = "(PARTITION BY feed ORDER BY day)"
    segments = coverage_deltas.selectExpr(
        "feed",
        "day",
        f"lead(day) OVER {window_spec} AS next_day",
        f"sum(change) OVER {window_spec} > 0 AS covered",
    ).selectExpr("*", f"count_if(covered) OVER {window_spec} AS gap")
    return (
        segments.filter("NOT covered AND next_day IS NOT NULL")
        .groupBy("feed", "gap")
        .agg(
            F.expr("min(day) AS first_day"),
            F.expr("date_sub(max(next_day), 1) AS last_day"),
            F.expr("datediff(max(next_day), min(day)) AS n_days"),
        )
        .drop("gap")
    )


def daily_health(statuses: DataFrame) -> DataFrame:
    """Aggregate response, throttling, failure and record counts per feed and day."""
    return statuses.groupBy(
        "feed", F.expr("CAST(fetched_at AS date) AS fetch_day")
    ).agg(
        F.expr("count(*) AS n_responses"),
        F.expr(f"count_if(http_status = {HTTP_THROTTLED}) AS n_throttled"),
        F.expr(f"sum({WAIT_SECONDS_EXPR}) AS wait_seconds"),
        F.expr(f"count_if(http_status NOT IN (200, {HTTP_THROTTLED})) AS n_failed"),
        F.expr("count_if(state = 'corrupt') AS n_corrupt"),
        F.expr("sum(n_records) AS n_records"),
    )
