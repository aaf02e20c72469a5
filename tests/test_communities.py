"""Tests for community detection on synthetic citation graphs with known communities."""

import random

from citeloom.operators import communities
from citeloom.operators.communities import find_communities
from citeloom.runtime.scratch import materialize
from tests.support import builders as b
from tests.support.by_hand import group_by_key
from tests.support.sessions import assert_same_rows, create_no_broadcast_session
from tests.test_increments import counting_work


def test_recovers_planted_communities_despite_shared_hub(spark):
    rng = random.Random(6)
    groups = [[f"{group}-{n}" for n in range(40)] for group in range(6)]
    internal_edges = {
        (paper, cited)
        for papers in groups
        for paper in papers
        for cited in rng.sample(papers, 6)
    }
    edges = [edge for edge in internal_edges if edge[0] != edge[1]] + [
        (paper, "hub") for papers in groups for paper in papers
    ]
    assignments = (
        find_communities(b.create_df(spark, "inspire_references", edges))
        .filter("id <> 'hub'")
        .collect()
    )
    members = group_by_key((row.community, row.id) for row in assignments).values()
    assert sorted(map(sorted, members)) == sorted(map(sorted, groups))


def test_large_graph_yields_same_communities_without_shuffling_edges_per_iteration(
    spark, monkeypatch
):
    rng = random.Random(7)
    groups = [[f"{group}-{n}" for n in range(100)] for group in range(3)]
    edges = {
        (paper, cited)
        for papers in groups
        for paper in papers
        for cited in [*rng.sample(papers, 60), "hub"]
    }
    edges = sorted(edge for edge in edges if edge[0] != edge[1])
    session = create_no_broadcast_session(spark, adaptive=True)
    session.conf.unset("spark.citeloom.rowsPerSlice")
    monkeypatch.setattr(communities, "HUB_DEGREE", 200, raising=False)
    with counting_work(session) as metrics:
        assignments = find_communities(
            b.create_df(session, "inspire_references", edges), merge=False
        ).collect()
    assert_same_rows(
        assignments,
        find_communities(b.create_df(spark, "inspire_references", edges), merge=False),
    )
    # The initial partitioning takes two shuffles, each with both directions of every edge.
    assert metrics["shuffled"] < 2.5 * 2 * len(edges)


def test_merging_communities_does_not_shuffle_edges_per_iteration(spark):
    session = create_no_broadcast_session(spark, adaptive=True)
    n_nodes = 400
    community_size = 200
    session.conf.unset("spark.citeloom.rowsPerSlice")
    nodes_df = session.range(n_nodes)
    total_volume = n_nodes * (community_size - 1)
    pairs_df = nodes_df.selectExpr(
        "id", f"explode(sequence(id % 2, {n_nodes - 1}, 2)) AS other"
    ).filter("id <> other")
    edges_df = pairs_df.selectExpr(
        "xxhash64(id) AS src", "xxhash64(other) AS dst", "1L AS weight"
    )
    state_df = materialize(
        nodes_df.selectExpr(
            "xxhash64(id) AS src",
            f"{community_size - 1}L AS volume",
            "xxhash64(id) AS community",
        )
    )
    with communities._partition_graph(
        communities._build_links(edges_df, state_df.drop("community"))
    ) as graph:
        with counting_work(session) as metrics:
            merged_df, _ = communities._merge_communities(
                graph, state_df, total_volume, 0.005
            )
    assert_same_rows(
        merged_df.groupBy("community").count().select("count"),
        [(community_size,), (community_size,)],
    )
    # Building and partitioning the coarsened graph takes five shuffles.
    assert metrics["shuffled"] < 5.5 * total_volume
