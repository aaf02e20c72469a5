"""Streaming queries that keep stored metrics tables up to date. Late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeloom.operators.citations import count_citations_by_target
from citeloom.operators.harvests import daily_health
from citeloom.operators.oai import with_page_status
from citeloom.runtime.scratch import materialize
from citeloom.runtime.session import SHUFFLE_PARTITIONS, get_task_count, with_defaults
from citeloom.runtime.skew import is_small
from citeloom.sources.tables import SCHEMAS
from citeloom.sources.versioned import VersionedTables
from citeloom.streaming.batches import StreamConfig, get_pending_batch_metadata

# Each batch appends only count deltas. After this many writes, they are summed into a single write.
WRITES_BEFORE_FOLDING = 12

# Each salt bucket replicates the stored paper ids once more in every batch.
CITATION_SALT_BUCKETS = 16

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_SCHEMAS = {
    "citation_counts": "id string, n_citations bigint",
    "feed_health": (
        "feed string, fetch_day date, n_responses bigint, n_throttled bigint, wait_seconds bigint, "
        "n_failed bigint, n_corrupt bigint, n_records bigint"
    ),
}


def stream_citation_counts(
    spark: SparkSession, references: StreamConfig, papers: DataFrame, table_folder: str
) -> StreamingQuery:
    """Incrementally count each stored paper's distinct citing papers from a stream of references.

    State is keyed by the (citing, cited) pair, so a highly cited paper is spread over all state
    partitions, and a pair counts once however far apart its duplicates arrive. `papers` is a static
    snapshot from the start of the stream.
    """

    def update_counts(new_pairs: DataFrame, batch_id: int) -> None:
        new_pairs = materialize(new_pairs)
        tables = VersionedTables(new_pairs.sparkSession, table_folder, _SCHEMAS)
        if batch_metadata := get_pending_batch_metadata(tables, batch_id):
            transaction = tables.begin()
            counts_df = count_citations_by_target(new_pairs)
            if tables.n_writes("citation_counts") >= WRITES_BEFORE_FOLDING:
                counts_df = _sum_citation_counts(
                    counts_df.union(tables.rows("citation_counts").drop("version"))
                )
                transaction.clear("citation_counts")
            transaction.append("citation_counts", counts_df)
            transaction.commit(batch_metadata)

    # Filter out pairs with unknown papers before deduplicating, or they would stay in the state forever.
    pairs = filter_known_citations(
        references.read(spark, SCHEMAS["inspire_references"]), papers
    ).dropDuplicates()
    # State grows with the number of citations, so use RocksDB to keep it on disk instead of on the heap.
    with with_defaults(
        spark,
        {
            _STATE_STORE_PROVIDER_KEY: _ROCKSDB_PROVIDER,
            SHUFFLE_PARTITIONS: str(get_task_count(spark)),
        },
    ):
        return references.start(pairs, update_counts)


def filter_known_citations(references: DataFrame, papers: DataFrame) -> DataFrame:
    """Return `id` and `ref_id` of the references whose citing and cited papers are both in `papers`.

    Adaptive query execution does not split skewed streaming joins. Unless `papers` is small enough to
    broadcast, the join key is therefore salted into `CITATION_SALT_BUCKETS` buckets by the citing id.
    """
    n_buckets = 1 if is_small(papers) else CITATION_SALT_BUCKETS
    known_citing_df = references.join(papers.select("id"), "id", "left_semi")
    salted_df = known_citing_df.selectExpr(
        "id", "ref_id", f"pmod(hash(id), {n_buckets}) AS slice"
    )
    replicated_ids_df = papers.selectExpr(
        "id AS ref_id", f"explode(sequence(0, {n_buckets - 1})) AS slice"
    )
    return salted_df.join(replicated_ids_df, ["ref_id", "slice"], "left_semi").select(
        "id", "ref_id"
    )


def read_citation_counts(spark: SparkSession, table_folder: str) -> DataFrame:
    """Return `id` and `n_citations` for every cited paper, as of the last committed batch."""
    return _sum_citation_counts(
        VersionedTables(spark, table_folder, _SCHEMAS).rows("citation_counts")
    )


def _sum_citation_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("id").agg(F.expr("sum(n_citations) AS n_citations"))


def stream_feed_health(
    spark: SparkSession, responses: StreamConfig, table_folder: str
) -> StreamingQuery:
    """Maintain each feed's daily throttling, failure and record metrics. State is one row per feed and day."""

    def overwrite_metrics(batch_df: DataFrame, _: int) -> None:
        transaction = VersionedTables(
            batch_df.sparkSession, table_folder, _SCHEMAS
        ).begin()
        transaction.clear("feed_health")
        transaction.append("feed_health", batch_df)
        transaction.commit()

    metrics_df = daily_health(
        with_page_status(responses.read(spark, SCHEMAS["oai_pages"]))
    )
    with with_defaults(spark, {SHUFFLE_PARTITIONS: str(get_task_count(spark))}):
        return responses.start(metrics_df, overwrite_metrics, "complete")


def read_feed_health(spark: SparkSession, table_folder: str) -> DataFrame:
    """Return the daily feed health metrics as of the last committed batch."""
    return (
        VersionedTables(spark, table_folder, _SCHEMAS)
        .rows("feed_health")
        .drop("version")
    )
