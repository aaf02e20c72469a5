"""Near-duplicate detection using a Chosen Path similarity join on sets of word shingles.

Identical sets are deduplicated before the join. Trees built on their MinHash tokens place similar sets in
the same leaf. Small leaves are compared pairwise by sketch, while every set in a dense leaf is a candidate.
Sets connected by candidate pairs form a *candidate cluster* (the `crowd` column). The trees find largely
the same clusters, so overlapping ones are merged, and links are verified on the full shingle sets within
each cluster. Candidate pairs are never materialized as rows.

Only connectivity is needed, so a cluster too large for one task is split into tiles and verified in two
passes. The first compares each tile with the cluster's hubs (a small sample of its sets), which finds most
links. The second compares only the sets outside the largest group with all the others. The cost of a very
large group of near-duplicates is therefore roughly linear in its size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.llm import shingles
from citeloom.llm.arrays import map_text_slices, to_raw_bytes, iter_group_batches
from citeloom.llm.chosen_paths import (
    LeafBatch,
    RecallTarget,
    build_forest,
    build_subtrees,
)
from citeloom.llm.documents import WrappedDocuments, document_key
from citeloom.operators.graphs import connected_components, find_component_roots
from citeloom.runtime.narrowing import prefilter_by_keys
from citeloom.runtime.ordering import top_n_per_group
from citeloom.runtime.scratch import materialize, materialize_counting, tidy
from citeloom.runtime.skew import spread_join, ensure_parallelism

HUBS_PER_CLUSTER = 8

# Number of sets in a cell whose links are held in memory at once.
_SETS_PER_BATCH = 256


@dataclass(frozen=True)
class SimilarityJoinConfig:
    """Settings for linking sets of `shingle_words`-word shingles with Jaccard similarity of at least `threshold`.

    A pair exactly at the threshold is found with probability `recall`, and there are no false positives. The
    other settings bound the work: a small leaf has up to `leaf_sets` sets, and a task holds the sketches of up to
    `task_sets` sets, or two tiles of full sets. A tile is limited to about `tile_sets` sets or `tile_shingles` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    seed: int = 0
    leaf_sets: int = 128
    task_sets: int = 1 << 15
    tile_sets: int = 1 << 10
    tile_shingles: int = 1 << 19

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "Threshold and recall are shares, and the recall is below 1."
            )
        if not (
            1 <= self.leaf_sets <= self.task_sets
            and 1 <= self.tile_sets <= self.tile_shingles
        ):
            raise ValueError(
                "A task must have room for a leaf, and a tile for a shingle of each of its sets."
            )


@tidy
def near_copy_groups(
    docs: DataFrame, join: SimilarityJoinConfig = SimilarityJoinConfig()
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the minimum id in the row's connected component, and `kept` is true if that is the
    row's own id. Text is split on ASCII whitespace with A-Z lowercased, and a text shorter than the shingle
    size forms a single shingle. A text without words, including a null one, is never linked.

    Duplicate rows are preserved, and rows that share an id are grouped by their own texts. A null id is the
    minimum only if its group has no other ids. Texts are never truncated, empty input gives empty output,
    and other columns are dropped. Results are deterministic for a given `seed`.
    """
    return _flag_duplicates(docs, join).select(
        "document.doc_id", "n_shingles", "component_id", "kept"
    )


@tidy
def drop_near_copies(
    docs: DataFrame, join: SimilarityJoinConfig = SimilarityJoinConfig()
) -> DataFrame:
    """Return the rows that `near_copy_groups` marks as kept, preserving all columns regardless of their names.

    All rows that share their group's minimum id are retained, as are texts without words. The anti join uses
    only the keys of the dropped rows, so it shuffles no text as long as they are small enough to broadcast.
    """
    duplicate_keys = materialize(
        _flag_duplicates(docs, join).filter("NOT kept").select("document").distinct()
    )
    wrapped_docs = WrappedDocuments(docs)
    return wrapped_docs.restore(
        spread_join(wrapped_docs.rows, duplicate_keys, "document", "left_anti")
    )


def _flag_duplicates(docs: DataFrame, join: SimilarityJoinConfig) -> DataFrame:
    """Return `document`, `n_shingles`, `component_id` and `kept` for each row."""
    texts = ensure_parallelism(docs.select("doc_id", "text")).select(
        document_key(), "text"
    )
    profile_col = map_text_slices(
        partial(shingles.profiles, shingle_words=join.shingle_words, seed=join.seed),
        shingles.PROFILE_SCHEMA,
    )
    profiles = materialize(
        texts.withColumn("profile", profile_col).select("document", "profile.*")
    )
    sets = materialize(_distinct_sets(profiles, join))
    grouped_sets = _with_groups(
        sets.select("set", "digest", "least_id"), _find_linked_groups(sets, texts, join)
    )
    component_ids = grouped_sets.groupBy("group").agg(
        F.expr("min(least_id) AS component_id")
    )
    components = spread_join(grouped_sets, component_ids, "group").select(
        "digest", "component_id"
    )
    return spread_join(profiles, components, "digest", "left").selectExpr(
        "document",
        "n_shingles",
        "coalesce(component_id, document.doc_id) AS component_id",
        "coalesce(component_id, document.doc_id) <=> document.doc_id AS kept",
    )


def _distinct_sets(rows: DataFrame, join: SimilarityJoinConfig) -> DataFrame:
    """Deduplicate non-empty shingle sets by digest.

    Each `set` has a representative `document`, the minimum id of its documents (`least_id`) and its `load` on a tile.
    """
    load_expr = f"least(greatest(n_shingles, {join.tile_shingles // join.tile_sets}), {join.tile_shingles})"
    representative = F.expr(
        f"first(struct(document, {load_expr} AS load, tokens, sketch)) AS one"
    )
    sets = (
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(representative, F.expr("min(document.doc_id) AS least_id"))
    )
    return sets.select(
        F.monotonically_increasing_id().alias("set"), "digest", "least_id", "one.*"
    )


@tidy
def _find_linked_groups(
    sets: DataFrame, texts: DataFrame, join: SimilarityJoinConfig
) -> DataFrame:
    """Return each linked `set` with a `group` that identifies its connected component."""
    clusters, n_tiled = _build_candidate_clusters(sets, join)
    full_sets = _compute_cluster_shingles(clusters, texts, join)
    tiled_clusters = clusters.filter("n_tiles > 1")
    cells = (
        _build_hub_cells(clusters, tiled_clusters)
        if n_tiled
        else clusters.withColumnRenamed("crowd", "cell")
    )
    groups = _find_components(
        _confirmed(cells.withColumn("group", F.col("set")), full_sets, join)
    )
    if not n_tiled:
        return groups
    cells = _build_outlier_cells(
        _with_groups(tiled_clusters, groups), join.tile_shingles
    )
    return _find_components(_confirmed(cells, full_sets, join).union(groups))


@tidy
def _build_candidate_clusters(
    sets: DataFrame, join: SimilarityJoinConfig
) -> tuple[DataFrame, int]:
    """Return cluster memberships (`crowd`, `set`, `load`, `document`, `n_tiles`) and the count in multi-tile clusters.

    A cluster's id is the minimum hash of its sketches. Each cluster is merged into the overlapping cluster with
    the lowest id, in a single pass, so that a long chain of clusters does not collapse into one.
    """
    recall = RecallTarget(join.threshold, join.recall)
    task_sized_nodes, dense_nodes = build_forest(
        sets, recall, join.task_sets, join.seed
    )
    sorted_nodes = (
        task_sized_nodes.withColumn("name", F.xxhash64("sketch"))
        .repartition("node")
        .sortWithinPartitions("node", "name")
    )
    candidates = sorted_nodes.mapInArrow(
        partial(_find_clusters_in_nodes, recall, join.leaf_sets),
        "crowd bigint, set bigint",
    )
    if dense_nodes is not None:
        dense_cluster_ids = dense_nodes.groupBy("node").agg(
            F.expr("min(xxhash64(sketch)) AS crowd")
        )
        candidates = candidates.union(
            spread_join(dense_nodes, dense_cluster_ids, "node").select("crowd", "set")
        )
    # The collected arrays stay small: a set reaches few nodes and is in at most one cluster per node.
    candidates = candidates.groupBy("set").agg(F.expr("collect_set(crowd) AS crowds"))
    candidates = materialize(
        candidates.join(sets.select("set", "load", "document"), "set")
    )
    candidates = candidates.selectExpr("*", "explode(crowds) AS part")
    merged_ids = candidates.groupBy("part").agg(
        F.expr("min(array_min(crowds)) AS crowd")
    )
    members = (
        spread_join(candidates, merged_ids, "part")
        .select("crowd", "set", "load", "document")
        .distinct()
    )
    tile_counts = members.groupBy("crowd").agg(
        F.expr(f"ceil(sum(load) / {join.tile_shingles}) AS n_tiles")
    )
    return materialize_counting(
        spread_join(members, tile_counts, "crowd"), "n_tiles > 1"
    )


def _compute_cluster_shingles(
    clusters: DataFrame, texts: DataFrame, join: SimilarityJoinConfig
) -> DataFrame:
    """Compute the `shingles` of each `set` in a cluster. Only these texts are re-shingled, once each."""
    candidate_keys = materialize(clusters.select("set", "document").distinct())
    texts = prefilter_by_keys(
        texts, "xxhash64(document)", candidate_keys.select(F.xxhash64("document"))
    )
    packed_shingles = map_text_slices(
        partial(shingles.packed_sets, shingle_words=join.shingle_words), "binary"
    )
    unique_texts = top_n_per_group(
        spread_join(texts, candidate_keys, "document"), "set", "set", 1
    )
    return materialize(
        unique_texts.select("set", packed_shingles.alias("shingles")), large_values=True
    )


def _with_groups(members: DataFrame, groups: DataFrame) -> DataFrame:
    return members.join(groups, "set", "left").withColumn(
        "group", F.coalesce("group", "set")
    )


def _find_components(links: DataFrame) -> DataFrame:
    groups = connected_components(
        links.filter("src <> dst").selectExpr(
            "string(src) AS src", "string(dst) AS dst"
        )
    )
    return groups.selectExpr("bigint(node) AS set", "bigint(group) AS group")


def _build_hub_cells(clusters: DataFrame, tiled_clusters: DataFrame) -> DataFrame:
    """Build one cell (a batch of sets compared pairwise) per tile, adding the hubs if its cluster has several tiles."""
    tile_members = clusters.selectExpr(
        "crowd", "set", "pmod(xxhash64(set), n_tiles) AS tile"
    )
    hubs = top_n_per_group(
        tiled_clusters, "crowd", "xxhash64(set), set", HUBS_PER_CLUSTER
    )
    replicated_hubs = hubs.selectExpr(
        "crowd", "set", "explode(sequence(0, n_tiles - 1)) AS tile"
    )
    return tile_members.union(replicated_hubs).withColumn(
        "cell", F.xxhash64("crowd", "tile")
    )


def _build_outlier_cells(tiled_clusters: DataFrame, tile_load: int) -> DataFrame:
    """Build cells that compare every set outside its cluster's largest group with every set in that cluster.

    These outliers occupy the first tiles, and each cell pairs an outlier tile with itself or a later tile.
    """
    group_loads = tiled_clusters.groupBy("crowd", "group").agg(
        F.expr("sum(load) AS load")
    )
    cluster_stats = group_loads.groupBy("crowd").agg(
        F.expr("max(struct(load, group)).group AS main_group"),
        F.expr(f"ceil(max(load) / {tile_load}) AS n_inner"),
        F.expr(f"ceil((sum(load) - max(load)) / {tile_load}) AS n_outer"),
    )
    tile_expr = "IF(group = main_group, n_outer + pmod(xxhash64(set), n_inner), pmod(xxhash64(set), n_outer)) AS tile"
    other_tiles_expr = "explode(sequence(0, n_outer + IF(group = main_group, 0, n_inner) - 1)) AS other"
    tile_pairs = spread_join(
        tiled_clusters, cluster_stats.filter("n_outer > 0"), "crowd"
    ).selectExpr("*", tile_expr, other_tiles_expr)
    return tile_pairs.withColumn(
        "cell", F.expr("xxhash64(crowd, least(tile, other), greatest(tile, other))")
    )


def _confirmed(
    cells: DataFrame, full: DataFrame, join: SimilarityJoinConfig
) -> DataFrame:
    """Return links (`src`, `dst`) between the groups in each `cell`, verified on the full shingle sets."""
    cell_shingles = spread_join(cells.select("cell", "set", "group"), full, "set").drop(
        "set"
    )
    sorted_cells = cell_shingles.repartition("cell").sortWithinPartitions("cell")
    threshold = Fraction(join.threshold).limit_denominator()
    return materialize(
        sorted_cells.mapInArrow(
            partial(_find_verified_links, threshold), "src bigint, dst bigint"
        ).distinct()
    )


def _find_clusters_in_nodes(
    recall: RecallTarget, leaf_sets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for nodes, starts in iter_group_batches(batches, "node"):
        node_ids = nodes["node"].to_numpy()
        sizes = np.diff(starts, append=len(nodes))
        sketches = to_raw_bytes(nodes["sketch"])[0].reshape(len(nodes), -1)
        small_leaf_rows = np.flatnonzero(sizes.repeat(sizes) <= leaf_sets)
        root = _union_candidate_pairs(
            np.arange(len(nodes)),
            sketches,
            LeafBatch(small_leaf_rows, node_ids[small_leaf_rows], False),
            recall.min_agreeing,
        )
        for start, size in zip(starts[sizes > leaf_sets], sizes[sizes > leaf_sets]):
            node_sketches = sketches[start : start + size]
            local_root = np.arange(size)
            for leaves in build_subtrees(
                node_sketches, int(node_ids[start]), recall, leaf_sets
            ):
                local_root = _union_candidate_pairs(
                    local_root, node_sketches, leaves, recall.min_agreeing
                )
            root[start : start + size] = start + local_root
        members = np.flatnonzero(np.bincount(root)[root] > 1)
        yield pa.record_batch(
            {
                "crowd": nodes["name"].take(root[members]),
                "set": nodes["set"].take(members),
            }
        )


def _union_candidate_pairs(
    root: np.ndarray, sketches: np.ndarray, leaves: LeafBatch, min_agreeing: int
) -> np.ndarray:
    """Return each row's `root` after merging the candidate pairs in `leaves`. Comparisons are vectorized by row offset."""
    rows, leaf_ids, is_dense = leaves
    if is_dense:
        return _union_links(root, rows[:-1], rows[1:])
    positions = np.arange(len(rows))
    candidate_pairs = []
    for offset in count(1):
        positions = positions[positions + offset < len(rows)]
        positions = positions[leaf_ids[positions] == leaf_ids[positions + offset]]
        pairs = rows[[positions, positions + offset]]
        pairs = pairs[:, root[pairs[0]] != root[pairs[1]]]
        candidate_pairs.append(
            pairs[
                :,
                (sketches[pairs[0]] == sketches[pairs[1]]).sum(axis=1, dtype=np.uint8)
                >= min_agreeing,
            ]
        )
        if not len(positions):
            return _union_links(root, *np.hstack(candidate_pairs))


def _union_links(root: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (
        find_component_roots(len(root), root[one], root[other])[root]
        if len(one)
        else root
    )


def _find_verified_links(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells, starts in iter_group_batches(batches, "cell"):
        bounds, group_ids = pairwise([*starts, len(cells)]), cells["group"].to_numpy()
        roots = [
            start + _find_component_roots(cells["shingles"][start:end], threshold)
            for start, end in bounds
        ]
        root_group_ids = group_ids[np.concatenate(roots)]
        yield pa.record_batch(
            {
                "src": root_group_ids[root_group_ids != group_ids],
                "dst": group_ids[root_group_ids != group_ids],
            }
        )


def _find_component_roots(sets: pa.BinaryArray, threshold: Fraction) -> np.ndarray:
    """Return, for each packed set, the lowest index in its connected component at the Jaccard `threshold`."""
    sizes = pc.binary_length(sets).to_numpy().astype(np.int64) // 8
    root = np.arange(len(sets))
    intersections = shingles.count_intersections(sets)
    for start in range(0, len(sets), _SETS_PER_BATCH):
        intersection_sizes = intersections[start : start + _SETS_PER_BATCH].astype(
            np.int64
        )
        union_sizes = (
            sizes[start : start + _SETS_PER_BATCH, None] + sizes - intersection_sizes
        )
        src, dst = np.nonzero(
            np.triu(
                threshold.denominator * intersection_sizes
                >= threshold.numerator * union_sizes,
                start + 1,
            )
        )
        root = _union_links(root, start + src, dst)
    return root
