"""Find related papers by bibliographic coupling (shared references) and co-citation.

Both searches are exact. Neither shuffles every pair generated by a highly cited paper or a large review.
"""

from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.citations import distinct_citation_pairs, filter_by_stored_citer
from citeloom.operators.overlaps import (
    SLACK,
    fingerprint,
    members_also_in_larger,
    shared_members,
)
from citeloom.runtime.ordering import top_n_per_group
from citeloom.runtime.scratch import materialize, materialize_counting, tidy
from citeloom.runtime.session import get_task_count
from citeloom.runtime.skew import (
    repartition_across_tasks,
    spread_join,
    two_sided_salted_join,
)

# Reference lists longer than this are not expanded into pairs of papers.
LONG_LIST_THRESHOLD = 500

# Target number of long-list entries per block. Each tile combines two blocks.
ENTRIES_PER_BLOCK = 200_000


def coupled_papers(
    papers: DataFrame,
    references: DataFrame,
    min_shared: int = 3,
    threshold: float = 0.5,
) -> DataFrame:
    """Return pairs of stored papers whose reference sets have a Jaccard `similarity` of at least `threshold`.

    Uses prefix filtering (Bayardo et al., 2007; Xiao et al., 2008). With references globally ordered
    from rare to common, two sets can reach the threshold only if their prefixes overlap. Candidate
    pairs are therefore generated from rare references, and common ones are only used for verification.
    """
    # Any global ordering gives exact results, so raw row counts are good enough to estimate rarity.
    ref_counts = references.groupBy("ref_id").agg(F.expr("count(*) AS popularity"))
    citations = filter_by_stored_citer(
        papers, distinct_citation_pairs(references.filter("id <> ref_id"))
    )
    citations = materialize(spread_join(citations, ref_counts, "ref_id"))

    candidates = _find_candidate_pairs(
        materialize(_build_prefixes(citations, min_shared, threshold)), threshold
    )
    shared_refs = members_also_in_larger(candidates, citations.select("id", "ref_id"))
    return (
        shared_refs.groupBy("smaller", "larger", "sizes")
        .count()
        .selectExpr(
            "least(smaller, larger) AS id_a",
            "greatest(smaller, larger) AS id_b",
            "count AS n_shared",
            "count / (sizes - count) AS similarity",
        )
        .filter(f"n_shared >= {min_shared} AND similarity >= {threshold}D")
    )


def _build_prefixes(
    citations: DataFrame, min_shared: int, threshold: float
) -> DataFrame:
    """Return each paper's prefix: the references that could be the rarest one it shares with a match.

    `size` counts the paper's references and `from_here` those at least as popular as the current one.
    Both are computed from a popularity histogram, which has fewer than sqrt(2N) rows per paper for N
    total references, so window partitions do not grow with the length of a reference list.
    """
    histogram = citations.groupBy("id", "popularity").count()
    prefix_buckets = histogram.selectExpr(
        "id",
        "popularity",
        "sum(count) OVER (PARTITION BY id) AS size",
        "sum(count) OVER (PARTITION BY id ORDER BY popularity DESC) AS from_here",
    ).filter(
        f"popularity > 1 AND from_here >= greatest({min_shared}, {threshold}D * size - {SLACK})"
    )
    return spread_join(citations, prefix_buckets, ["id", "popularity"]).select(
        "ref_id", "id", "size", "from_here"
    )


def _find_candidate_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return pairs that share a prefix reference and have enough references remaining to reach the threshold."""
    # The overlap must be at least this fraction of the summed set sizes, so the smaller set needs a shorter prefix.
    overlap_ratio = f"{threshold / (1 + threshold)}D"
    short_prefixes = prefixes.filter(
        f"from_here >= {overlap_ratio} * 2 * size - {SLACK}"
    )
    smaller = short_prefixes.toDF("ref_id", "smaller", "smaller_size", "smaller_rest")
    larger = prefixes.toDF("ref_id", "larger", "larger_size", "larger_rest")
    return (
        two_sided_salted_join(smaller, larger, "ref_id")
        .filter(
            "smaller_size < larger_size OR (smaller_size = larger_size AND smaller < larger)"
        )
        .filter(
            f"least(smaller_rest, larger_rest) >= {overlap_ratio} * (smaller_size + larger_size) - {SLACK}"
        )
        .selectExpr("smaller", "larger", "smaller_size + larger_size AS sizes")
        .distinct()
    )


@tidy
def cocited_papers(
    citations: DataFrame,
    n: int = 10,
    min_together: int = 2,
    long_list: int = LONG_LIST_THRESHOLD,
) -> DataFrame:
    """For each paper `id`, return the `n` papers most often co-cited with it.

    Pairs are generated only from lists of up to `long_list` references, which keeps that step linear
    in the number of citations. Longer lists are still counted in full: they are probed for those
    pairs, and searched in a reduced form for pairs that occur only in long lists.
    """
    frequent_refs = (
        citations.groupBy("ref_id").count().filter(f"count >= {min_together}")
    )
    eligible = spread_join(citations, frequent_refs, "ref_id", "left_semi").select(
        "id", "ref_id"
    )
    long_lists, n_long_lists = materialize_counting(
        citations.groupBy("id").count().filter(f"count > {long_list}")
    )
    if n_long_lists:
        short_list_refs = materialize(
            spread_join(eligible, long_lists, "id", "left_anti")
        )
        long_list_refs = materialize(
            spread_join(eligible, long_lists, "id", "left_semi")
        )
        counts = (
            _symmetrize_pairs(
                _add_long_list_counts(
                    _count_cocitations(short_list_refs), long_list_refs
                )
            )
            .union(_top_partners_from_long_lists(long_list_refs, n, min_together))
            .filter(f"n_together >= {min_together}")
            .groupBy("id", "other_id")
            .agg(F.expr("max(n_together) AS n_together"))
        )
    else:
        counts = _symmetrize_pairs(_count_cocitations(materialize(eligible))).filter(
            f"n_together >= {min_together}"
        )
    return top_n_per_group(counts, "id", "n_together DESC, other_id", n)


def _count_cocitations(citations: DataFrame) -> DataFrame:
    pairs = two_sided_salted_join(
        citations.toDF("list", "id"), citations.toDF("list", "other_id"), "list"
    )
    return (
        pairs.filter("id < other_id")
        .groupBy("id", "other_id")
        .agg(F.expr("count(*) AS n_together"))
    )


def _symmetrize_pairs(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "stack(2, id, other_id, other_id, id) AS (id, other_id)", "n_together"
    )


def _add_long_list_counts(counts: DataFrame, long_list_refs: DataFrame) -> DataFrame:
    """Increment each pair's count by the number of long lists that contain both papers."""
    counts = materialize(counts)
    shared_lists = shared_members(
        counts.select("id", "other_id"), long_list_refs.select("ref_id", "id")
    )
    combined = counts.union(shared_lists.selectExpr("id", "other_id", "1L"))
    return combined.groupBy("id", "other_id").agg(
        F.expr("sum(n_together) AS n_together")
    )


def _top_partners_from_long_lists(
    long_list_refs: DataFrame, n: int, min_together: int
) -> DataFrame:
    """Return each paper's top `n` co-cited papers (possibly `n` + 1), counting long lists only.

    Papers that appear in exactly the same long lists form an equivalence class. They have the same
    partners, and only the first `n` + 1 of them can be in any paper's top `n`. The lists are pruned
    to those papers before the search.
    """
    fingerprints = long_list_refs.groupBy("ref_id").agg(fingerprint("id"))
    fingerprints = materialize(
        fingerprints.filter(f"fingerprint.size >= {min_together}")
    )
    candidates = materialize(
        top_n_per_group(fingerprints, "fingerprint", "ref_id", n + 1)
    )
    top_partners = _top_partners_tiled(
        spread_join(long_list_refs, candidates, "ref_id", "left_semi"), n, min_together
    )

    representatives = candidates.filter("place = 1").selectExpr(
        "fingerprint", "ref_id AS id"
    )
    partners = representatives.join(top_partners, "id").select(
        "fingerprint", "other_id", "n_together"
    )
    partners = partners.union(
        representatives.select("fingerprint", "id", "fingerprint.size")
    )
    per_paper = spread_join(fingerprints, partners, "fingerprint").filter(
        "ref_id <> other_id"
    )
    return per_paper.selectExpr("ref_id AS id", "other_id", "n_together")


def _top_partners_tiled(citations: DataFrame, n: int, min_together: int) -> DataFrame:
    """Return each paper's top `n` co-cited papers without shuffling the full set of pairs.

    Papers are hash-partitioned into blocks, and each tile holds the list entries of two blocks. A tile
    can therefore compute the complete count for each of its pairs and emit only each paper's top `n`.
    """
    entries, n_entries = materialize_counting(
        citations.selectExpr("id AS list", "ref_id AS paper")
    )
    n_blocks = max(
        ceil(n_entries / ENTRIES_PER_BLOCK),
        isqrt(get_task_count(citations.sparkSession) - 1) + 1,
    )
    entries = entries.selectExpr("*", f"pmod(xxhash64(paper), {n_blocks}) AS own")
    replicated = spread_join(
        entries, entries.selectExpr("list", "own AS other").distinct(), "list"
    )
    tile_entries = replicated.selectExpr(
        "list",
        "paper",
        "stack(2, true, own, other, false, other, own) AS (asks, row, column)",
    )
    tiles = repartition_across_tasks(tile_entries, "row", "column").groupBy(
        "row", "column"
    )
    top_per_tile = tiles.applyInArrow(
        lambda tile: _top_partners_in_tile(tile, n, min_together),
        "id string, other_id string, n_together bigint",
    )
    return top_n_per_group(top_per_tile, "id", "n_together DESC, other_id", n)


def _top_partners_in_tile(tile: pa.Table, n: int, min_together: int) -> pa.Table:
    paper_ids = tile["paper"].unique().sort()
    encoded = tile.append_column("number", pc.index_in(tile["paper"], paper_ids))
    build_side = (
        encoded.filter(~pc.field("asks"))
        .group_by("list")
        .aggregate([("number", "list")])
    )
    probe_side = (
        encoded.filter(pc.field("asks"))
        .group_by("number")
        .aggregate([("list", "list")])
    )
    papers_by_list = dict(
        zip(build_side["list"].to_pylist(), build_side["number_list"].to_numpy())
    )
    results = []
    for paper, list_ids in zip(
        probe_side["number"].to_pylist(), probe_side["list_list"].to_pylist()
    ):
        partners, counts = np.unique(
            np.concatenate([papers_by_list[list_id] for list_id in list_ids]),
            return_counts=True,
        )
        eligible = np.flatnonzero((counts >= min_together) & (partners != paper))
        top_indices = eligible[np.argsort(-counts[eligible], kind="stable")[:n]]
        results.append(
            [
                np.full(len(top_indices), paper),
                partners[top_indices],
                counts[top_indices],
            ]
        )
    paper_indices, partner_indices, n_together = np.hstack(results)
    return pa.table(
        {
            "id": paper_ids.take(paper_indices),
            "other_id": paper_ids.take(partner_indices),
            "n_together": n_together,
        }
    )
