"""Create a corpus, export it as a compressed snapshot, and restore it.

Snapshots use bzip2-compressed JSON Lines because the format is portable, splittable by Spark, and
distinguishes null from ''. The manifest is written last and holds the row counts validated on restore.
"""

import json
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from citeloom.runtime.paths import SharedPath
from citeloom.runtime.scratch import observe_metrics
from citeloom.runtime.session import run_concurrently
from citeloom.runtime.skew import ensure_parallelism
from citeloom.sources.corpus import Corpus
from citeloom.sources.tables import CORPUS_SCHEMAS

_MANIFEST_FILE = "snapshot.json"


def create_corpus(
    spark: SparkSession,
    corpus_folder: str,
    tables: Mapping[str, DataFrame] | None = None,
) -> Corpus:
    """Create a corpus from the given tables if it does not exist, and register its SQL views."""
    corpus = Corpus(spark, corpus_folder)
    corpus.create(tables or {})
    corpus.register_views()
    return corpus


def export_snapshot(
    spark: SparkSession, corpus_folder: str, snapshot_folder: str
) -> dict[str, int]:
    """Write one consistent version of all five tables to a new folder and return their row counts."""
    corpus = Corpus(spark, corpus_folder).require()

    def export_table(table: str) -> int:
        rows, observation = observe_metrics(
            ensure_parallelism(corpus.table(table)), n="count(*)"
        )
        rows.write.json(f"{snapshot_folder}/{table}", compression="bzip2")
        return observation.get["n"]

    row_counts = dict(
        zip(
            CORPUS_SCHEMAS,
            run_concurrently(
                spark, [partial(export_table, table) for table in CORPUS_SCHEMAS]
            ),
        )
    )
    SharedPath(spark, f"{snapshot_folder}/{_MANIFEST_FILE}").write_new(
        json.dumps(row_counts, indent=1)
    )
    return row_counts


def restore_snapshot(
    spark: SparkSession, snapshot_folder: str, corpus_folder: str
) -> Corpus:
    """Restore a snapshot as a new corpus. No corpus is created if the snapshot is incomplete or corrupt."""
    row_counts = json.loads(
        SharedPath(spark, f"{snapshot_folder}/{_MANIFEST_FILE}").read_text()
    )
    tables = {
        table: spark.read.json(f"{snapshot_folder}/{table}", schema, mode="FAILFAST")
        for table, schema in CORPUS_SCHEMAS.items()
    }
    corpus = Corpus(spark, corpus_folder)
    if not corpus.create(tables, expected_rows=row_counts):
        raise FileExistsError(f"{corpus_folder} already holds a corpus.")
    return corpus
