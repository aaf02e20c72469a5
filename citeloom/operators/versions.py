"""Deduplicate the incoming versions of each paper and compute the resulting changes to the corpus.

Versions are selected with `min_by` or `max_by`. These aggregate map-side before the shuffle, so even
an id with a billion duplicates shuffles only one row per task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.identifiers import extract_oai_paper_id
from citeloom.runtime.narrowing import prefilter_by_keys
from citeloom.runtime.scratch import materialize, materialize_counting
from citeloom.runtime.skew import spread_join

# Columns that determine a record's arrival order, most significant first.
_ARRIVAL_ORDER_COLUMNS = ("request_id", "fetch_id", "page_id", "file_path", "pos")

# Columns that are only needed for entries that will be stored.
LARGE_COLUMNS = ("abstract", "authors", "ref_ids")


def arrival_sort_key(records: DataFrame) -> Column:
    """Return a struct column that sorts records in arrival order."""
    return F.struct(
        *(column for column in _ARRIVAL_ORDER_COLUMNS if column in records.columns)
    )


def get_first_records(records: DataFrame) -> DataFrame:
    """Deduplicate by `id`, keeping the first record to arrive."""
    first_record = F.min_by(F.expr("struct(* EXCEPT (id))"), arrival_sort_key(records))
    return (
        records.groupBy("id").agg(first_record.alias("first")).select("id", "first.*")
    )


def filter_accepted(entries: DataFrame) -> DataFrame:
    return entries.filter("rejection IS NULL")


def materialize_entries(entries: DataFrame) -> DataFrame:
    """Write entries to a scratch table with a unique `entry_no`, nulling `LARGE_COLUMNS` for rejected entries."""
    masked_columns = {
        name: F.expr(f"IF(rejection IS NULL, {name}, NULL)")
        for name in LARGE_COLUMNS
        if name in entries.columns
    }
    return materialize(
        entries.withColumns(
            masked_columns | {"entry_no": F.monotonically_increasing_id()}
        )
    )


def prefilter_papers(papers: DataFrame, entries: DataFrame) -> DataFrame:
    """Prefilter stored papers to those that may match `entries`, so a small batch never shuffles the whole corpus."""
    return prefilter_by_keys(papers, "id", entries.select("id"))


def new_entries(entries: DataFrame, papers: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows for an insert-only load and their count: the first accepted entry per id not in `papers`.

    Rejected versions are dropped first, so they do not block later ones. `entries` must come from
    `materialize_entries`; rows are selected by `entry_no` before their payload columns are shuffled.
    """
    first_entries = (
        filter_accepted(entries)
        .groupBy("id")
        .agg(F.min_by("entry_no", arrival_sort_key(entries)).alias("entry_no"))
    )
    existing_ids = prefilter_papers(papers.select("id"), filter_accepted(entries))
    new_entry_nos, n_new = materialize_counting(
        first_entries.join(existing_ids, "id", "left_anti").select("entry_no")
    )
    return filter_accepted(entries).join(new_entry_nos, "entry_no", "left_semi"), n_new


def with_outcome(
    entries: DataFrame, papers: DataFrame, dry_run: bool = False
) -> DataFrame:
    """Add each entry's load `outcome`: `added`, `known`, or its rejection reason.

    In a real load, an id is `known` once it has been added. A dry run writes nothing, so every
    accepted entry for a new id is reported as `added`. `entries` is scanned more than once.
    """
    entries = entries.withColumn("_arrival", arrival_sort_key(entries))
    known_ids = prefilter_papers(papers, entries).selectExpr(
        "id", "true AS _known", "NULL AS _since"
    )
    if not dry_run:
        candidates = filter_accepted(entries).selectExpr(
            "id", "false AS _known", "_arrival AS _since"
        )
        known_ids = (
            known_ids.union(candidates)
            .groupBy("id")
            .agg(F.expr("max(_known) AS _known"), F.expr("min(_since) AS _since"))
        )
    outcome = """CASE WHEN rejection IN ('deleted', 'malformed') THEN rejection
                      WHEN _known OR _since < _arrival THEN 'known'
                      ELSE coalesce(rejection, 'added') END AS outcome"""
    return spread_join(entries, known_ids, "id", "left").selectExpr(
        "* EXCEPT (_arrival, _known, _since)", outcome
    )


def get_superseding_entries(entries: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the latest record or tombstone for each id, unless the stored row is newer.

    Entries are ordered by datestamp, then by arrival. On a tie, the entry supersedes the stored row.
    """
    versions = entries.withColumn(
        "id",
        F.when(F.col("is_deleted"), extract_oai_paper_id("identifier")).otherwise(
            F.col("id")
        ),
    )
    recency_key = F.struct(
        F.expr("coalesce(datestamp, '')"), arrival_sort_key(versions)
    )
    latest = materialize(
        versions.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.max_by(F.expr("struct(* EXCEPT (id))"), recency_key).alias("newest"))
        .select("id", "newest.*")
    )
    return (
        latest.join(
            prefilter_papers(papers, latest).selectExpr("id", "datestamp AS _stored"),
            "id",
            "left",
        )
        .filter("coalesce(datestamp, '') >= coalesce(_stored, '')")
        .drop("_stored")
    )


def find_stale_papers(headers: DataFrame, papers: DataFrame) -> DataFrame:
    """Find papers (`feed`, `id`, `datestamp`) that their feed updated or deleted after the stored datestamp.

    `next_step` is `delete` if the latest record is a tombstone, otherwise `refresh`.
    """
    per_datestamp = (
        headers.filter("datestamp <> ''")
        .groupBy("feed", extract_oai_paper_id("identifier").alias("id"), "datestamp")
        .agg(
            F.expr("count(*) AS n"),
            F.max_by("is_deleted", arrival_sort_key(headers)).alias("is_deleted"),
        )
    )
    stored_papers = papers.selectExpr("feed", "id", "datestamp AS stored_datestamp")
    return (
        spread_join(per_datestamp, stored_papers, ["feed", "id"])
        .filter("datestamp > coalesce(stored_datestamp, '')")
        .groupBy("feed", "id", "stored_datestamp")
        .agg(
            F.expr("max(datestamp) AS feed_datestamp"),
            F.expr("sum(n) AS n_newer"),
            F.expr(
                "IF(max_by(is_deleted, datestamp), 'delete', 'refresh') AS next_step"
            ),
        )
    )


def compute_net_changes(
    deletes: DataFrame, inserts: DataFrame, papers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ids to delete and the entries to append, equivalent to applying the requests sequentially.

    `deletes` has `id` and `request_id`; `inserts` holds accepted entries with their `request_id`.
    Within a request, deletes are applied first. Only an id's last delete matters, and it takes effect
    if the paper was stored by then. The first insert from that point on is kept.
    """
    events = deletes.selectExpr("id", "request_id AS removal", "NULL AS offer")
    events = events.union(inserts.selectExpr("id", "NULL", "request_id"))
    history = materialize(
        events.groupBy("id")
        .agg(F.expr("max(removal) AS _removed_at"), F.expr("min(offer) AS _offered_at"))
        .join(
            prefilter_papers(papers, events).selectExpr("id", "true AS _stored"),
            "id",
            "left",
        )
    )
    deleted_ids = history.filter(
        "_removed_at IS NOT NULL AND (_stored OR _offered_at < _removed_at)"
    ).select("id")
    insertable_ids = history.filter(
        "_removed_at IS NOT NULL OR _stored IS NULL"
    ).select("id", "_removed_at")
    eligible_inserts = spread_join(inserts, insertable_ids, "id").filter(
        "_removed_at IS NULL OR request_id >= _removed_at"
    )
    return deleted_ids, get_first_records(eligible_inserts.drop("_removed_at"))
