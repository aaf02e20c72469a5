"""Incremental replication of a corpus using change sets.

A change set stores each changed row as its `table_name`, its paper `id` and its `row_values` in column
order, along with its occurrence counts before and after. Like a snapshot, it is bzip2-compressed
JSON Lines with a manifest that is written last. All five tables are processed in a single query plan.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.differences import diff_rows, replicate_rows
from citeloom.runtime.narrowing import prefilter_by_keys
from citeloom.runtime.paths import SharedPath
from citeloom.runtime.scratch import materialize_with_metrics, observe_metrics, tidy
from citeloom.runtime.skew import get_input_bytes, spread_join
from citeloom.sources.corpus import (
    PAPER_ID_COLUMN_BY_TABLE,
    PAPER_ID_COLUMNS_BY_FEED,
    Corpus,
)
from citeloom.sources.tables import CORPUS_COLUMNS

_MANIFEST_FILE = "changes.json"
_CHANGES_SCHEMA = "feed string, id string, table_name string, row_values array<string>, n_before bigint, n_after bigint"
_PAPER_KEY = ["feed", "id"]
_ROW_COUNT_EXPRS = {
    table: f"count_if(table_name = '{table}')" for table in PAPER_ID_COLUMN_BY_TABLE
}


class DivergedReplicaError(ValueError):
    """Raised when a replica matches neither the base version nor the target version of a change set."""


def diff_corpora(old: Corpus, new: Corpus) -> DataFrame:
    """Return the rows of `all_rows` whose counts differ between two corpora, with `n_before` and `n_after`.

    Two versions of a corpus usually share most data files and can differ only in papers that appear in the
    unshared files. In that case only those papers are compared, so the cost scales with the size of the change.
    """
    before, after = old.all_rows(), new.all_rows()
    candidate_ids = old.ids_written_beyond(new).union(new.ids_written_beyond(old))
    mostly_shared = 2 * get_input_bytes(candidate_ids) < get_input_bytes(
        before
    ) + get_input_bytes(after)
    return diff_rows(before, after, "id", candidate_ids if mostly_shared else None)


@tidy
def compare_corpora(
    spark: SparkSession,
    old_folder: str,
    new_folder: str,
    change_folder: str,
    old_version: int | None = None,
) -> dict[str, int]:
    """Write the change set from the old corpus to the new one and return the number of changed rows per table.

    Neither corpus is modified. Pass `old_version` to compare two versions in the same folder.
    """
    old = Corpus(spark, old_folder, old_version).require()
    new = Corpus(spark, new_folder).require()
    changes, observation = observe_metrics(diff_corpora(old, new), **_ROW_COUNT_EXPRS)
    changes.write.json(f"{change_folder}/rows", compression="bzip2")
    row_counts = {table: observation.get[table] for table in PAPER_ID_COLUMN_BY_TABLE}
    SharedPath(spark, f"{change_folder}/{_MANIFEST_FILE}").write_new(
        json.dumps(row_counts, indent=1)
    )
    return row_counts


def read_changes(spark: SparkSession, change_folder: str) -> DataFrame:
    """Read a change set into a scratch table and validate its row counts against the manifest."""
    expected = json.loads(
        SharedPath(spark, f"{change_folder}/{_MANIFEST_FILE}").read_text()
    )
    changes = spark.read.json(f"{change_folder}/rows", _CHANGES_SCHEMA, mode="FAILFAST")
    changes, actual = materialize_with_metrics(changes, **_ROW_COUNT_EXPRS)
    if mismatched := [
        table for table in PAPER_ID_COLUMN_BY_TABLE if actual[table] != expected[table]
    ]:
        errors = (
            f"Expected {expected[table]} changed rows of {table} but read {actual[table]}."
            for table in mismatched
        )
        raise ValueError(" ".join(errors))
    return changes


@tidy
def apply_changes(spark: SparkSession, change_folder: str, corpus_folder: str) -> bool:
    """Apply a change set to a replica of the old corpus in one commit, without reading the source corpus.

    Returns False if the changes are already applied. Raises without modifying the replica if the change set is
    corrupt, a changed row has no paper id, or the replica's changed rows match neither the old nor the new state.
    """
    corpus = Corpus(spark, corpus_folder).require()
    affected_rows, metrics = materialize_with_metrics(
        _get_affected_rows(corpus, read_changes(spark, change_folder)),
        n_ownerless="count_if(id IS NULL)",
        n_pending="count_if(n_held <> n_after)",
        diverged="array_join(sort_array(collect_set(IF(n_held <> n_before, table_name, NULL))), ', ')",
    )
    if metrics["n_ownerless"]:
        raise ValueError("A row without a paper id cannot be changed.")
    if not metrics["n_pending"]:
        return False
    if metrics["diverged"]:
        raise DivergedReplicaError(
            f"{metrics['diverged']} in {corpus.folder} is not what the change set starts from."
        )
    txn = corpus.begin()
    txn.append_all(_build_rows_to_append(affected_rows))
    txn.commit()
    return True


def _get_affected_rows(corpus: Corpus, changes: DataFrame) -> DataFrame:
    """Return the changed rows and all other distinct rows of their papers, with the corpus count as `n_held`."""
    paper_keys = changes.select(_PAPER_KEY).distinct()
    existing_rows = spread_join(
        prefilter_by_keys(corpus.all_rows(), "id", changes.select("id")),
        paper_keys,
        _PAPER_KEY,
    )
    combined = changes.unionByName(
        existing_rows.withColumn("is_held", F.lit(True)), allowMissingColumns=True
    )
    return combined.groupBy(existing_rows.columns).agg(
        F.expr("count(is_held) AS n_held"),
        F.expr("max(n_before) AS n_before"),
        F.expr("max(n_after) AS n_after"),
    )


def _build_rows_to_append(affected_rows: DataFrame) -> Mapping[str, DataFrame]:
    """Build the rows to append per table. Deletes are by paper id, so a paper's unchanged rows are rewritten too."""
    rows = replicate_rows(
        affected_rows.withColumn("n", F.coalesce("n_after", "n_held")), "n"
    )
    rows_by_table = {}
    for feed, tables in PAPER_ID_COLUMNS_BY_FEED.items():
        rows_by_table[f"{feed}_removed"] = (
            affected_rows.filter(f"feed = '{feed}' AND n_held > 0")
            .select("id")
            .distinct()
        )
        for table in tables:
            columns = (
                f"row_values[{index}] AS {name}"
                for index, name in enumerate(CORPUS_COLUMNS[table])
            )
            rows_by_table[table] = rows.filter(f"table_name = '{table}'").selectExpr(
                *columns
            )
    return rows_by_table
