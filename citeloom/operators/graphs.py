"""Graph algorithms on an edge list (`src`, `dst`) with no duplicate edges or self-loops.

Each iteration joins node state to the edges without reshuffling them, and aggregates messages before the
shuffle. A self-loop is added to every node to carry its previous value forward. An iteration therefore reads
the state only once, consecutive iterations form a linear plan, and state is checkpointed only periodically.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.runtime.scratch import (
    Tables,
    materialize,
    materialize_counting,
    materialize_with_metrics,
    tidy,
)
from citeloom.runtime.session import small_broadcasts
from citeloom.runtime.skew import SlicedRows, salt_hot_keys, spread_join
from citeloom.sources.tables import empty_table

STEPS_PER_CHECKPOINT = 6

# A node does not propagate a score delta until it exceeds this fraction of the tolerance.
NEGLIGIBLE_FRACTION = 0.01

# Number of edges a task merges per batch when computing connected components.
EDGES_PER_MERGE = 1_000_000


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("dst AS src", "src AS dst")


def _edge_endpoints(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) AS node")


@tidy
def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, normalized to a mean of 1.

    Dangling nodes would distribute their score uniformly, which only scales the solution. Their
    contribution is therefore omitted from the iterations and restored by the final normalization.

    A score is the amount already propagated (`sent`) plus a residual (`unsent`). Only residuals are
    propagated, so converged parts of the graph incur no shuffle. Once no residual exceeds
    `tolerance`, every score is within roughly that relative error.

    Residuals decay quickly in graphs with few cycles. If they decay slowly and most nodes remain active,
    scores are rescaled to their extrapolated total, which removes the slowest-decaying error component.
    """
    out_weights = edges.groupBy("src").agg(F.expr(f"{damping}D / count(*) AS share"))
    self_loops = nodes.selectExpr(
        "node AS src", "node AS dst", "0D AS share"
    ).distinct()
    scores = self_loops.selectExpr("src", "0D AS sent", "1D AS unsent")
    last_residual = 1.0
    slow_decay = False
    is_active = f"abs(unsent) > {tolerance * NEGLIGIBLE_FRACTION}D"
    with small_broadcasts(nodes.sparkSession):
        weighted_edges = materialize(
            spread_join(edges, out_weights, "src").unionByName(self_loops)
        )
        with salt_hot_keys(
            weighted_edges, "src"
        ).pinned() as salted_edges, Tables() as checkpoints:
            while True:
                scores, metrics = materialize_with_metrics(
                    _propagate_scores(salted_edges, scores, is_active),
                    change="coalesce(max(abs(unsent)), 0)",
                    gain="avg(unsent)",
                    sending=f"avg(int({is_active}))",
                    mean="coalesce(avg(sent + unsent), 1)",
                )
                checkpoints.keep_only(scores)
                if metrics["change"] <= tolerance:
                    return scores.selectExpr(
                        "src AS node", f"(sent + unsent) / {metrics['mean']}D AS score"
                    )
                slow_decay = (
                    slow_decay
                    or metrics["gain"]
                    > last_residual * damping**STEPS_PER_CHECKPOINT / 2
                )
                last_residual = metrics["gain"]
                if slow_decay and metrics["sending"] > 0.5:
                    scale = f"{1 / (1 - last_residual)}D"
                    rescaled_residual = (
                        f"(unsent - {last_residual}D) * {scale} AS unsent"
                    )
                    scores = scores.selectExpr(
                        "src", f"sent * {scale} AS sent", rescaled_residual
                    )


def _propagate_scores(
    salted_edges: SlicedRows, scores: DataFrame, is_active: str
) -> DataFrame:
    """Run `STEPS_PER_CHECKPOINT` iterations on nodes matching the SQL predicate `is_active` and those they reach."""
    active_scores = scores.filter(is_active)
    for _ in range(STEPS_PER_CHECKPOINT):
        active_scores = (
            salted_edges.join(active_scores)
            .filter(f"{is_active} OR src = dst")
            .groupBy(F.expr("dst AS src"))
            .agg(
                F.expr(
                    f"sum(IF(src = dst, sent + IF({is_active}, unsent, 0), 0)) AS sent"
                ),
                F.expr(f"sum(IF({is_active}, share * unsent, unsent)) AS unsent"),
            )
        )
    scores_by_node = active_scores.union(scores.filter(f"NOT {is_active}")).groupBy(
        "src"
    )
    return scores_by_node.agg(
        F.expr("sum(sent) AS sent"), F.expr("sum(unsent) AS unsent")
    )


@tidy
def spread_least(
    edges: DataFrame, labels: DataFrame, passed_on: str = "label"
) -> DataFrame:
    """Propagate labels along the edges and return the minimum `label` that reaches each `node`.

    `passed_on` is the SQL expression applied to a label at each hop, such as `label + 1` for distances.
    Only labels that changed in the previous iteration are propagated. Unreachable nodes are omitted.
    """
    self_loops = (
        _edge_endpoints(edges)
        .union(labels.select("node"))
        .distinct()
        .selectExpr("node AS src", "node AS dst")
    )
    state = labels.selectExpr("node AS src", "label", "true AS changed")
    min_label = f"min(IF(src = dst, label, {passed_on}))"
    with salt_hot_keys(
        materialize(edges.select("src", "dst").union(self_loops)), "src"
    ).pinned() as salted_edges, Tables() as checkpoints:
        while True:
            for _ in range(STEPS_PER_CHECKPOINT):
                state = (
                    salted_edges.join(state)
                    .filter("changed OR src = dst")
                    .groupBy(F.expr("dst AS src"))
                    .agg(
                        F.expr(f"{min_label} AS label"),
                        F.expr(
                            f"NOT {min_label} <=> min(IF(src = dst, label, NULL)) AS changed"
                        ),
                    )
                )
            state, n_changed = materialize_counting(state, "changed")
            checkpoints.keep_only(state)
            if not n_changed:
                return state.selectExpr("src AS node", "label")


@tidy
def strong_components(edges: DataFrame, first_order: str = "node") -> DataFrame:
    """Return each `node` that lies on a cycle, with its strongly connected component as `group`.

    Nodes in one component have the same ancestors and descendants, so minimum labels are propagated
    forward and then backward, and edges whose endpoints get different labels are dropped. A component is
    complete when both labels agree. The remaining edges are processed again with a new random ordering.

    `first_order` is a SQL expression giving each `node` a unique label for the first pass. It only affects
    speed: if most edges run from higher to lower labels, few labels propagate and one pass resolves most nodes.
    """
    components = empty_table(edges.sparkSession, "node string, group string")
    for iteration in count():
        label_expr = (
            f"concat(xxhash64(node, {iteration}), ' ', node)"
            if iteration
            else first_order
        )
        edges, n_edges = materialize_counting(
            _filter_same_label_edges(edges, edges, label_expr, "forward")
        )
        if not n_edges:
            return components
        edges = _filter_same_label_edges(
            edges, reverse_edges(edges), label_expr, "backward"
        )
        edges, n_unresolved = materialize_counting(edges, "forward <> backward")
        components = components.union(
            edges.filter("forward = backward").select("src", "forward").distinct()
        )
        if not n_unresolved:
            return components
        edges = edges.filter("forward <> backward").select("src", "dst")


def _filter_same_label_edges(
    edges: DataFrame, traversal_edges: DataFrame, label_expr: str, label_col: str
) -> DataFrame:
    """Keep edges whose endpoints receive the same minimum label over `traversal_edges`, adding it as `label_col`."""
    min_labels = spread_least(
        traversal_edges,
        _edge_endpoints(traversal_edges)
        .distinct()
        .selectExpr("node", f"{label_expr} AS label"),
    )
    with_src_label = spread_join(edges, min_labels.toDF("src", label_col), "src")
    return spread_join(
        with_src_label,
        min_labels.toDF("dst", label_col),
        ["dst", label_col],
        "left_semi",
    )


@tidy
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` that has an edge, with its weakly connected component as `group`.

    Each task runs union-find on its range partition of the edges to get local roots. A node with multiple
    roots links them, producing a contracted graph for the next pass. Nodes are ranked randomly, so each
    pass eliminates a constant fraction of them and the number of passes is logarithmic, even for long
    chains. The edges of a high-degree node simply span several partitions.
    """
    levels = []
    for iteration in count():
        roots = _local_roots(edges, seed=iteration)
        level, n_multi_root = materialize_counting(
            roots.selectExpr("*", "array_min(roots) AS group"), "size(roots) > 1"
        )
        levels.append(level.select("node", "group"))
        if not n_multi_root:
            break
        edges = (
            level.selectExpr("group AS src", "explode(roots) AS dst")
            .filter("src <> dst")
            .distinct()
        )

    components = levels.pop()
    for level in reversed(levels):
        with_parent = spread_join(
            level, components.toDF("group", "outer_group"), "group", "left"
        )
        components = materialize(
            with_parent.selectExpr("node", "coalesce(outer_group, group) AS group")
        )
    return components


def _local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return the local `roots` of each `node`: at most one per edge batch that contains the node."""
    # Prefix each node id with eight hex digits of its hash to give it a random rank.
    ranked_endpoints = ", ".join(
        f"concat(lpad(hex(xxhash64({col}, {seed})), 8, '0'), {col})"
        for col in ("src", "dst")
    )
    oriented = edges.selectExpr(
        f"greatest({ranked_endpoints}) AS high", f"least({ranked_endpoints}) AS low"
    )
    # The full sort keeps batches deterministic, so a retried task merges exactly the same edges.
    sorted_edges = oriented.repartitionByRange("high", "low").sortWithinPartitions(
        "high", "low"
    )
    merged = sorted_edges.mapInArrow(_merge_partition, "node string, root string")
    return merged.groupBy(F.expr("substr(node, 9) AS node")).agg(
        F.expr("collect_set(substr(root, 9)) AS roots")
    )


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= EDGES_PER_MERGE:
            yield _merge_edge_batch(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _merge_edge_batch(pa.Table.from_batches(buffer))


def _merge_edge_batch(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a batch of edges to the smallest node it is connected to within that batch."""
    endpoints = pa.concat_arrays(edges["high"].chunks + edges["low"].chunks)
    nodes = endpoints.unique().sort()
    roots = find_component_roots(
        len(nodes), *pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    )
    return pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run in-memory union-find on the edges (`src`, `dst`), mapping each 0-based node to its component's minimum."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def label_groups(members: DataFrame) -> DataFrame:
    """Relabel each `group` with its minimum `node`, and add the group's `size`."""
    group_stats = members.groupBy("group").agg(
        F.expr("min(node) AS least"), F.expr("count(*) AS size")
    )
    return spread_join(members, group_stats, "group").selectExpr(
        "node", "least AS group", "size"
    )


def cluster_nodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's connected component label as `group`, and its `size`. Isolated nodes form singleton groups."""
    with_components = nodes.join(
        label_groups(connected_components(edges)), "node", "left"
    )
    return with_components.selectExpr(
        *nodes.columns, "coalesce(group, node) AS group", "coalesce(size, 1) AS size"
    )
