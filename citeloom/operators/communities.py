"""Community detection: find groups of papers that cite each other more often than expected by chance.

Implements the local moving and aggregation phases of the Louvain method (Blondel et al., 2008) with
synchronous node updates. Modularity discounts an edge by the degrees of both endpoints, so a very
highly cited paper does not collapse the corpus into one community, as it would in label propagation.

The edges of a large graph are partitioned into blocks once. In each step, a block receives the
community assignments of its source nodes and chooses communities for its destination nodes, so
edges are not reshuffled.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.operators.graphs import label_groups
from citeloom.runtime.scratch import Tables, materialize, materialize_with_metrics, tidy
from citeloom.runtime.session import small_broadcasts
from citeloom.runtime.skew import SlicedRows, is_small, spread_join

# Fraction of nodes that skip each step after the first, so that neighbors do not swap communities indefinitely.
SKIP_MOVE_FRACTION = 0.2

LINKS_PER_BLOCK = 1_500_000

# Edges into a node above this degree are partitioned by `src` instead of `dst` to avoid skewed blocks.
HUB_DEGREE = 1_000

# Multiplied by the community ID to break ties in favor of the lower ID, making results independent of row order.
_TIE_BREAK_EPSILON = -1e-25

_COMMUNITY_WEIGHTS_SCHEMA = "dst bigint, community bigint, volume bigint, degree bigint, weight bigint, own boolean, barred boolean"
_CHOICES_SCHEMA = "dst bigint, degree bigint, present bigint, best bigint, share double"


class _Graph(NamedTuple):
    """Graph edges and, if partitioned by `block`, a routing table from each `src`'s `home` partition to its blocks."""

    links: DataFrame
    routes: DataFrame | None = None
    n_blocks: int = 1


@tidy
def find_communities(
    citations: DataFrame, tolerance: float = 0.005, merge: bool = True
) -> DataFrame:
    """Assign a numeric `community` to each paper `id` that appears in a citation.

    Papers start in singleton communities and move until a step improves modularity by no more than
    `tolerance`. If `merge` is set, whole communities then move in the same way, followed by papers
    again, repeating while merging improves modularity by more than `tolerance`.
    """
    endpoints = citations.selectExpr("stack(2, id, ref_id, ref_id, id) AS (id, other)")
    papers, metrics = materialize_with_metrics(
        endpoints.groupBy("id").agg(
            F.expr("xxhash64(id) AS src"), F.expr("count(*) AS degree")
        ),
        total="sum(degree)",
    )
    total = metrics["total"] or 1
    edges = endpoints.selectExpr(
        "xxhash64(id) AS src", "xxhash64(other) AS dst", "1L AS weight"
    )
    with small_broadcasts(citations.sparkSession), _partition_graph(
        _build_links(edges, papers.select("src", "degree"))
    ) as graph:
        state, gain = _move_nodes(
            graph,
            papers.selectExpr("src", "degree AS volume", "src AS community"),
            total,
            tolerance,
        )
        while merge and gain > tolerance:
            state, gain = _merge_communities(graph, state, total, tolerance)
            if gain > tolerance:
                state, _ = _move_nodes(graph, state, total, tolerance)
    return papers.join(state, "src").select("id", "community")


def _build_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the `degree` of `dst` to each edge, plus a zero-weight self-loop per node so it can keep its community."""
    self_loops = nodes.selectExpr("src", "src AS dst", "0L AS weight")
    return materialize(
        spread_join(edges.union(self_loops), nodes.toDF("dst", "degree"), "dst")
    )


@contextmanager
def _partition_graph(links: DataFrame) -> Iterator[_Graph]:
    """Partition a large graph's edges into blocks by `dst` (`src` for edges into hubs) and pin them."""
    if is_small(links):
        yield _Graph(links)
        return
    n_blocks = max(
        ceil(links.count() / LINKS_PER_BLOCK),
        links.sparkSession.sparkContext.defaultParallelism,
    )
    flagged_links = links.selectExpr("*", f"degree > {HUB_DEGREE} AS to_hub")
    links_with_block = flagged_links.selectExpr(
        "*", f"pmod(IF(to_hub, src, dst), {n_blocks}) AS block"
    )
    with SlicedRows(links_with_block, ["block"]).pinned() as blocks:
        block_sources = blocks.rows.select("src", "block", "to_hub").distinct()
        with SlicedRows(
            block_sources.selectExpr("*", f"pmod(src, {n_blocks}) AS home"), ["home"]
        ).pinned() as routes:
            yield _Graph(blocks.rows, routes.rows, n_blocks)


def _move_nodes(
    graph: _Graph, state: DataFrame, total: int, tolerance: float
) -> tuple[DataFrame, float]:
    """Iteratively move each node to the neighboring community with the highest modularity gain.

    `state` has one row per node (`src`) with its `community` and `volume` (weighted degree). Each step
    measures the modularity of its input state. Returns the best state and its gain in modularity.
    """
    modularities, previous_state = [], state
    with Tables() as state_tables:
        for step in count():
            next_state, metrics = materialize_with_metrics(
                _run_move_step(graph, state, total, step), modularity="sum(share)"
            )
            modularities.append(metrics["modularity"] or 0)
            if step and (gain := modularities[-1] - modularities[-2]) <= tolerance:
                return state if gain > 0 else previous_state, max(
                    modularities
                ) - modularities[0]
            previous_state, state = state, next_state
            state_tables.keep_only(previous_state, state)


def _run_move_step(graph: _Graph, state: DataFrame, total: int, step: int) -> DataFrame:
    """Compute the next state, with each node's contribution to the input state's modularity in `share`."""
    community_stats = state.groupBy("community").agg(
        F.expr("sum(volume) AS volume"), F.expr("count(*) = 1 AS lone")
    )
    members = spread_join(
        state.select("src", "community"), community_stats, "community"
    )
    if graph.routes is None:
        joined = graph.links.join(members, "src")
        choices = _choose_communities(
            joined.selectExpr("*", "src = dst AS own", "lone AND src > dst AS barred"),
            total,
        )
    else:
        hub_choices = _choose_communities(
            _map_blocks(
                graph, members, "to_hub", lambda ties: ties, _COMMUNITY_WEIGHTS_SCHEMA
            ),
            total,
        )
        choices = _map_blocks(
            graph,
            members,
            "NOT to_hub",
            partial(_choose_communities_in_block, total=total),
            _CHOICES_SCHEMA,
        )
        choices = choices.unionByName(hub_choices)
    skip_move_expr = f"pmod(xxhash64(dst, '{step}'), 1000) < {SKIP_MOVE_FRACTION * 1000 if step else 0}"
    next_state = choices.selectExpr(
        "dst",
        "degree",
        f"IF({skip_move_expr}, present, coalesce(best, present))",
        "share",
    )
    return next_state.toDF("src", "volume", "community", "share")


def _choose_communities(ties: DataFrame, total: int) -> DataFrame:
    """Return the current (`present`) and `best` community of each `dst`, given partial node-to-community weights.

    To prevent swaps, a node may join a singleton community only if its member has a lower ID (Lu et al., 2015).
    Singletons with a higher ID are `barred`, and `best` is null if one of them has the highest gain.
    """
    ties = ties.groupBy("dst", "community", "volume", "degree", "barred")
    ties = ties.agg(F.expr("sum(weight) AS weight"), F.expr("max(own) AS own"))
    gain_expr = f"weight - degree / {total} * (volume - IF(own, degree, 0)) + community * {_TIE_BREAK_EPSILON}D"
    return ties.groupBy("dst", "degree").agg(
        F.expr("max(IF(own, community, NULL)) AS present"),
        F.expr(f"max_by(IF(barred, NULL, community), {gain_expr}) AS best"),
        F.expr(
            f"sum(IF(own, weight - degree / {total} * volume, 0)) / {total} AS share"
        ),
    )


def _choose_communities_in_block(ties: pa.Table, total: int) -> pa.Table:
    """Compute the `_choose_communities` result in NumPy. Weights must be fully aggregated and sorted by `dst`."""
    dst, community, volume, degree, weight, own, barred = (
        column.to_numpy() for column in ties.columns
    )
    gain = (
        weight
        - degree / total * (volume - own * degree)
        + community * _TIE_BREAK_EPSILON
    )
    _, offsets, counts = np.unique(dst, return_index=True, return_counts=True)
    max_gain_idx = np.flatnonzero(
        gain == np.maximum.reduceat(gain, offsets).repeat(counts)
    )
    best_idx = max_gain_idx[max_gain_idx.searchsorted(offsets)]
    return pa.table(
        {
            "dst": dst[own],
            "degree": degree[own],
            "present": community[own],
            "best": pa.array(community[best_idx], mask=barred[best_idx]),
            "share": (weight - degree / total * volume)[own] / total,
        }
    )


def _map_blocks(
    graph: _Graph,
    members: DataFrame,
    condition: str,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each block's node-to-community weights, using only edges that match the SQL `condition`."""
    n_blocks = graph.n_blocks
    members_with_home = members.selectExpr(
        "src", "community", "volume", "lone", f"pmod(src, {n_blocks}) AS home"
    )
    messages = (
        graph.routes.filter(condition)
        .groupBy("home")
        .cogroup(members_with_home.groupBy("home"))
    )
    messages = messages.applyInArrow(
        _build_block_messages,
        "block bigint, home bigint, n_bytes bigint, packed binary",
    )
    blocks = (
        graph.links.filter(condition)
        .groupBy("block")
        .cogroup(messages.groupBy("block"))
    )
    return blocks.applyInArrow(
        lambda links, block_messages: func(
            _sum_block_weights(links, block_messages, n_blocks)
        ),
        schema,
    )


def _build_block_messages(routes: pa.Table, members: pa.Table) -> pa.Table:
    """Build one message per block with the communities of its source nodes, identified by position in `src` order."""
    members = members.sort_by("src")
    values = np.array(
        [members[column].to_numpy() for column in ("community", "volume", "lone")],
        np.int64,
    )
    routes = routes.sort_by([("block", "ascending"), ("src", "ascending")])
    blocks, offsets = np.unique(routes["block"].to_numpy(), return_index=True)
    routed_values = values[
        :, members["src"].to_numpy().searchsorted(routes["src"].to_numpy())
    ]
    payloads = [
        payload.tobytes() for payload in np.split(routed_values, offsets, axis=1)[1:]
    ]
    return pa.table(
        {
            "block": blocks,
            "home": routes["home"].take(offsets),
            "n_bytes": pa.array(map(len, payloads), pa.int64()),
            "packed": pa.array(
                (pa.compress(payload, "zstd", asbytes=True) for payload in payloads),
                pa.binary(),
            ),
        }
    )


def _sum_block_weights(links: pa.Table, messages: pa.Table, n_blocks: int) -> pa.Table:
    """Sum a block's edge weights by `dst` and source community, returning rows sorted by `dst`."""
    src, dst, degree, weight = (
        links[column].to_numpy() for column in ("src", "dst", "degree", "weight")
    )
    messages = messages.sort_by("home").to_pylist()
    payloads = [
        np.frombuffer(pa.decompress(row["packed"], row["n_bytes"], "zstd"), np.int64)
        for row in messages
    ]
    nodes, src_idx = np.unique(src, return_inverse=True)
    values = np.empty((3, len(nodes)), np.int64)
    values[:, np.argsort(nodes % n_blocks, kind="stable")] = np.hstack(
        [payload.reshape(3, -1) for payload in payloads]
    )

    _, community_idx = np.unique(values[0], return_inverse=True)
    _, dst_idx = np.unique(dst, return_inverse=True)
    _, first_idx, group_idx = np.unique(
        dst_idx << 32 | community_idx[src_idx], return_index=True, return_inverse=True
    )
    community, volume, is_singleton = values[:, src_idx[first_idx]]
    return pa.table(
        {
            "dst": dst[first_idx],
            "community": community,
            "volume": volume,
            "degree": degree[first_idx],
            "weight": np.bincount(group_idx, weight).astype(np.int64),
            "own": np.bincount(group_idx, src == dst) > 0,
            "barred": (is_singleton > 0) & (src > dst)[first_idx],
        }
    )


def _merge_communities(
    graph: _Graph, state: DataFrame, total: int, tolerance: float
) -> tuple[DataFrame, float]:
    """Merge communities by running local moving on a coarsened graph with one node per community."""
    outgoing_edges = spread_join(
        graph.links.filter("src <> dst"), state.select("src", "community"), "src"
    )
    community_edges = (
        spread_join(
            outgoing_edges, state.selectExpr("src AS dst", "community AS other"), "dst"
        )
        .filter("community <> other")
        .groupBy("community", "other")
        .agg(F.expr("sum(weight)"))
        .toDF("src", "dst", "weight")
    )
    community_nodes = state.groupBy("community").agg(
        F.expr("community AS src"), F.expr("sum(volume) AS volume")
    )
    with _partition_graph(
        _build_links(community_edges, community_nodes.drop("community"))
    ) as coarse_graph:
        coarse_state, gain = _move_nodes(
            coarse_graph, community_nodes, total, tolerance
        )
    merged = spread_join(
        state,
        coarse_state.selectExpr("src AS community", "community AS merged"),
        "community",
    )
    return materialize(merged.selectExpr("src", "volume", "merged AS community")), gain


def citation_communities(papers: DataFrame, citations: DataFrame) -> DataFrame:
    """Return each paper's `community`, labeled by its minimum ID, and `n_papers`. Isolated papers are singletons."""
    communities = label_groups(find_communities(citations).toDF("node", "group")).toDF(
        "id", "community", "n_papers"
    )
    return papers.join(communities, "id", "left").selectExpr(
        "id",
        "coalesce(community, id) AS community",
        "coalesce(n_papers, 1) AS n_papers",
    )
