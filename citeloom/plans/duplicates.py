"""Deduplicate papers in the citation catalogue so that a work's citations are not split across duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.operators.differences import remove_rows
from citeloom.operators.linking import same_work_clusters
from citeloom.runtime.narrowing import prefilter_by_keys
from citeloom.runtime.scratch import materialize, materialize_counting, tidy
from citeloom.runtime.skew import spread_join
from citeloom.sources.corpus import Corpus

MERGED_TABLE = "inspire_merged"


@tidy
def merge_duplicates(spark: SparkSession, corpus_folder: str) -> DataFrame:
    """Keep the paper with the smallest id for each work, and remap its duplicates' references to it.

    Papers belong to the same work if they are transitively linked by shared e-print ids and DOIs. Duplicates
    are deleted along with their authors. References remapped at either end are deduplicated, and dropped if
    they become self-references or already exist. No other rows change, and everything is applied in one commit.

    Returns the corpus table `inspire_merged`, which maps each `id` removed by this or an earlier merge
    to the surviving paper in `merged_into`.
    """
    corpus = Corpus(spark, corpus_folder).require()
    papers, authors, references = (
        corpus.table(f"inspire_{kind}") for kind in ("papers", "authors", "references")
    )
    merges, n_merges = materialize_counting(
        map_duplicates_to_survivors(corpus.table("arxiv_papers"), papers)
    )
    if n_merges:
        affected_refs = materialize(_remap_references(references, merges))
        remapped_refs = (
            affected_refs.select("led.*").filter("NOT id <=> ref_id").distinct()
        )
        inserts = {
            "inspire_references": materialize(
                remove_rows(
                    remapped_refs,
                    prefilter_by_keys(references, "id", remapped_refs.select("id")),
                )
            )
        }
        deletes = {
            "inspire_papers": papers.join(merges, "id", "left_semi"),
            "inspire_authors": spread_join(
                authors, merges.selectExpr("id AS paper_id"), "paper_id", "left_semi"
            ),
            "inspire_references": affected_refs,
        }
        previous_merges = spread_join(
            corpus.table(MERGED_TABLE),
            merges.toDF("merged_into", "survivor"),
            "merged_into",
            "left",
        )
        all_merges = merges.union(
            previous_merges.selectExpr("id", "coalesce(survivor, merged_into)")
        )
        txn = corpus.begin_feed("inspire")
        txn.clear(MERGED_TABLE)
        txn.append_all(
            corpus.edit("inspire", deletes, inserts)
            | {MERGED_TABLE: _deduplicate_merges(all_merges)}
        )
        txn.commit()
    return corpus.table(MERGED_TABLE)


def map_duplicates_to_survivors(
    arxiv_papers: DataFrame, inspire_papers: DataFrame
) -> DataFrame:
    """Map each duplicate catalogue `id` to the smallest id of the same work, as `merged_into`."""
    clusters = same_work_clusters(arxiv_papers, inspire_papers)
    entries = materialize(clusters.filter("source = 'inspire' AND n_entries > 1"))
    survivors = entries.groupBy("cluster_id").agg(F.expr("min(id) AS merged_into"))
    return (
        spread_join(entries, survivors, "cluster_id")
        .filter("id <> merged_into")
        .select("id", "merged_into")
    )


def _remap_references(references: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the distinct references with a merged id at either end, with the remapped row in the `led` struct."""
    for join_key in ("id", "ref_id"):
        references = spread_join(
            references, merges.toDF(join_key, f"new_{join_key}"), join_key, "left"
        )
    remapped_expr = "struct(coalesce(new_id, id) AS id, coalesce(new_ref_id, ref_id) AS ref_id) AS led"
    return (
        references.filter("coalesce(new_id, new_ref_id) IS NOT NULL")
        .selectExpr("id", "ref_id", remapped_expr)
        .distinct()
    )


def _deduplicate_merges(merges: DataFrame) -> DataFrame:
    """Keep one row per `id`, since a removed paper is merged again if a feed redelivers it."""
    return merges.groupBy("id").agg(F.expr("min(merged_into) AS merged_into"))
